"""Find pairs of similar sets with MinHash LSH, without comparing all sets that share a member.

MLlib's ``MinHashLSH`` joins on single hashes, so a member that most sets contain makes most pairs
candidates. Here a candidate pair must match on a whole band of hashes.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets
from reelkin.operators.grid import Grid
from reelkin.operators.joins import lookup_join, join_item_attributes
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize

# Probability of missing a pair that is exactly at the threshold; more similar pairs are missed less often.
FALSE_NEGATIVE_RATE = 0.005
MIN_BAND_SIZE = 3
# A set's signature is computed in chunks of about this many members.
PIECE_SIZE = 4096
# Approximate number of signature bands that one task computes or sorts.
BANDS_PER_TASK = 1_000_000


def choose_lsh_params(
    n_sets: int, threshold: float, background: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Bands are long enough that a set collides with about one other set of only ``background`` similarity per band,
    so false positives do not grow quadratically with the number of sets. There are enough bands to meet
    ``FALSE_NEGATIVE_RATE``.
    """
    band_size = max(
        MIN_BAND_SIZE, math.ceil(math.log(max(n_sets, 1)) / -math.log(background))
    )
    return band_size, (
        1
        if threshold >= 1
        else math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold**band_size)
        )
    )


def find_similar_sets(
    members: DataFrame, min_size: int, threshold: Fraction, background: float
) -> DataFrame:
    """Return pairs ``set_a < set_b`` with a ``jaccard`` of at least ``threshold``, and their overlap ``n_common``.

    ``members`` has ``set_id`` and ``member``; duplicates are ignored. Every reported pair is verified
    exactly. ``background``, the similarity that unrelated sets reach by chance, only affects the cost.

    Identical sets are deduplicated by a 128-bit fingerprint and searched as one representative (``original``).
    A large group of duplicates would otherwise collide in every band.
    """
    members = materialize(members.select("set_id", "member").distinct())
    sets = materialize(
        members.groupBy("set_id")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(member)) AS print_1"),
            F.expr("bit_xor(xxhash64(member, 1)) AS print_2"),
        )
        .filter(f"size >= {min_size}")
    )
    fingerprint_columns = ["size", "print_1", "print_2"]
    distinct_sets = materialize(
        sets.groupBy(*fingerprint_columns).agg(
            F.expr("min(set_id) AS original"), F.expr("count(*) AS n_copies")
        )
    )
    sizes = distinct_sets.selectExpr("original AS set_id", "size")

    candidates = _generate_candidate_pairs(
        lookup_join(members, sizes, "set_id", "inner"), sizes, threshold, background
    )
    self_matches = distinct_sets.filter("n_copies > 1").selectExpr(
        "original", "original", "size", "size"
    )
    matches = _verify_candidate_pairs(candidates, members, threshold).union(
        self_matches
    )

    set_id_mapping = lookup_join(sets, distinct_sets, fingerprint_columns).select(
        "original", "set_id"
    )
    spark = members.sparkSession
    matches = (
        Grid.of(spark, "large", "x")
        .join(matches, set_id_mapping.toDF("small", "x"), "small")
        .drop("block")
    )
    matches = Grid.of(spark, "x", "y").join(
        matches, set_id_mapping.toDF("large", "y"), "large"
    )
    return matches.filter("small <> large OR x < y").selectExpr(
        "least(x, y) AS set_a",
        "greatest(x, y) AS set_b",
        "n_common",
        "n_common / n_either AS jaccard",
    )


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop ``entries`` whose ``bucket`` has no other entry. Most buckets are singletons and cannot form a pair.

    A bucket belongs to one band, so even the largest holds only that band's share of the entries.
    """
    with_counts = entries.selectExpr(
        "*", "count(*) OVER (PARTITION BY bucket) AS n_entries"
    )
    return with_counts.filter("n_entries > 1").drop("n_entries")


def assign_lsh_buckets(
    members: DataFrame, band_size: int, n_bands: int, n_tasks: int
) -> DataFrame:
    """Assign each set (``item_id``) a ``bucket`` in every band. Hashes are shuffled only for multi-chunk sets."""
    minhash_exprs = [
        f"min(xxhash64(member, band, {index}))" for index in range(band_size)
    ]
    chunk_id = F.expr(f"pmod(xxhash64(member), ceil(size / {PIECE_SIZE}))")
    small_set_buckets, large_set_buckets = (
        df.selectExpr("set_id", "member", f"explode(sequence(1, {n_bands})) AS band")
        .groupBy("set_id", "band")
        .agg(F.expr(f"xxhash64(band, {', '.join(minhash_exprs)}) AS bucket"))
        .selectExpr("bucket", "set_id AS item_id")
        for df in (
            members.filter(f"size <= {PIECE_SIZE}").repartition(n_tasks, "set_id"),
            members.filter(f"size > {PIECE_SIZE}").repartition(
                n_tasks, "set_id", chunk_id
            ),
        )
    )
    return small_set_buckets.union(large_set_buckets)


def _generate_candidate_pairs(
    members: DataFrame, sizes: DataFrame, threshold: Fraction, background: float
) -> DataFrame:
    """Return pairs (``small``, ``large``) that share a bucket and are close enough in size, with ``size_sum``."""
    n_sets = sizes.count()
    band_size, n_bands = choose_lsh_params(n_sets, float(threshold), background)
    n_tasks = max(
        parallelism(members.sparkSession), math.ceil(n_sets * n_bands / BANDS_PER_TASK)
    )
    buckets = assign_lsh_buckets(members, band_size, n_bands, n_tasks).repartition(
        n_tasks, "bucket"
    )
    baskets = Baskets(
        drop_singleton_buckets(buckets).selectExpr("*", "1 AS weight"), "bucket"
    )
    pairs = (
        baskets.pairs().filter("item_a < item_b").select("item_a", "item_b").distinct()
    )
    return (
        join_item_attributes(pairs, sizes.withColumnRenamed("set_id", "item_id"))
        .filter(
            f"least(size_a, size_b) * {threshold.denominator} >= greatest(size_a, size_b) * {threshold.numerator}"
        )
        .selectExpr(
            "IF(size_a <= size_b, item_a, item_b) AS small",
            "IF(size_a <= size_b, item_b, item_a) AS large",
            "size_a + size_b AS size_sum",
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidates whose exact Jaccard similarity is at least ``threshold``.

    Looks up the smaller set's members in the larger set. Returns ``small``, ``large``, the intersection size
    ``n_common`` and the union size ``n_either``.
    """
    probes = Grid.of(members.sparkSession, "large", "member").join(
        candidates, members.toDF("small", "member"), "small"
    )
    return (
        lookup_join(
            probes, members.toDF("large", "member"), ["large", "member"], "left_semi"
        )
        .groupBy("small", "large")
        .agg(
            F.expr("count(*) AS n_common"),
            F.expr("max(size_sum) - count(*) AS n_either"),
        )
        .filter(
            f"n_common * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
    )
