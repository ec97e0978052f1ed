"""Near-duplicate detection with MinHash LSH, using star-shaped candidate edges instead of all pairs per bucket.

1. Documents with identical shingle sets are collapsed into one node, however many there are.
2. Each LSH bucket forms a star graph: its members are compared only with the member that has the smallest id.
3. If every edge of a star passes verification, the bucket is connected. If one fails, two members might still
   match each other, so those members are resolved exactly with a prefix filter, again checking star edges first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.components import connected_components, with_component
from reelkin.llm.corpus import (
    deduplicate_by_id,
    select_id_and_text,
    filter_by_ids,
    split_by_bloom_filter,
    exclude_by_ids,
)
from reelkin.llm.shingles import (
    PARITY_WORDS,
    LSHConfig,
    compare,
    compute_lsh_sketches,
    build_shingle_sets,
)
from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize, stored_result

# Each shingle's posting list is salted into slices of about this size to spread the self-join across tasks.
SLICE_SIZE = 512

_PAIR_COLUMNS = ["low", "high"]


@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each ``doc_id``.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Text is split on ASCII whitespace and A-Z is lowercased; a text with fewer words forms
    a single shingle. Every match is verified on the full texts. A match is missed only if the pair shares no LSH
    band, so tune ``banding`` to ``min_percent``.

    A null, empty or blank text has no shingles and forms its own group. Rows with a null id are dropped, and
    duplicate ids resolve to the row with the greatest text. Other columns are ignored. Empty input gives an
    empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100."
        )
    docs = deduplicate_by_id(select_id_and_text(docs))
    sketches = materialize(compute_lsh_sketches(docs, shingle_words, banding))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = materialize(
        by_digest.agg(
            F.expr("min(doc_id) AS node"), F.expr("first(buckets) AS buckets")
        )
    )

    star_edges = _build_star_edges(nodes)
    texts = filter_by_ids(
        docs, materialize(_distinct_nodes(star_edges).toDF("doc_id"))
    ).toDF("node", "text")
    verifier = _PairVerifier(materialize(texts), shingle_words, min_percent)
    compared_pairs = verifier.compare(star_edges.select(*_PAIR_COLUMNS).distinct())

    prefix_index = _Doubtful.of(
        _distinct_nodes(_find_unresolved_star_edges(star_edges, compared_pairs)),
        verifier,
    )
    compared_pairs = compared_pairs.union(
        verifier.compare(
            prefix_index.stars().join(compared_pairs, _PAIR_COLUMNS, "left_anti")
        )
    )
    components = connected_components(compared_pairs.filter("linked"))
    cross_edges = verifier.compare(
        prefix_index.pairs_across(components).join(
            compared_pairs, _PAIR_COLUMNS, "left_anti"
        )
    ).filter("linked")

    doc_nodes = lookup_join(sketches.drop("buckets"), nodes.drop("buckets"), "digest")
    return with_component(
        doc_nodes, _merge_components(components, cross_edges), "node", "component"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, min_percent, banding)
    return exclude_by_ids(deduplicate_by_id(docs), groups.filter("NOT kept"))


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from the smallest node (``low``) in each ``bucket`` to each of its other nodes (``high``)."""
    members = nodes.selectExpr("node AS high", "explode(buckets) AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.expr("min(high) AS low"), F.expr("count(*) AS n_members")
    )
    shared_buckets = materialize(buckets.filter("n_members > 1"))
    candidates, _ = split_by_bloom_filter(members, shared_buckets, "bucket")
    return materialize(
        lookup_join(candidates, shared_buckets, "bucket", "inner").filter("low < high")
    )


def _find_unresolved_star_edges(
    star_edges: DataFrame, compared_pairs: DataFrame
) -> DataFrame:
    """Return all edges of the buckets that have a failed edge and members not yet compared with each other."""
    star_edges = star_edges.filter("n_members > 2")
    failed_buckets = (
        star_edges.join(compared_pairs.filter("NOT linked"), _PAIR_COLUMNS, "left_semi")
        .select("bucket")
        .distinct()
    )
    return lookup_join(star_edges, failed_buckets, "bucket", "left_semi")


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(low, high)) AS node").distinct()


def _normalize_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        df.filter(f"{a} <> {b}")
        .selectExpr(f"least({a}, {b}) AS low", f"greatest({a}, {b}) AS high")
        .distinct()
    )


def _merge_components(components: DataFrame, cross_edges: DataFrame) -> DataFrame:
    if cross_edges.isEmpty():
        return components
    return connected_components(
        cross_edges.select(*_PAIR_COLUMNS).union(components.select("component", "node"))
    )


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate node pairs by exact Jaccard similarity of their materialized ``texts``."""

    texts: DataFrame
    shingle_words: int
    min_percent: int

    def compare(self, pairs: DataFrame) -> DataFrame:
        for side in ("high", "low"):
            pairs = lookup_join(pairs, self.texts.toDF(side, f"{side}_text"), side)
        return materialize(compare(pairs, self.shingle_words, self.min_percent))


@dataclass(frozen=True)
class _Doubtful:
    """Inverted index of the nodes in unresolved buckets, keyed by their rarest shingles (a positional prefix filter).

    Each set is ordered by ascending document frequency. From the first shingle that two matching sets share, both
    must have enough shingles left to meet the required overlap. Each posting of a set of ``size`` shingles
    therefore has a ``reach``, the size of the largest set it could still match, and only the first few postings
    of a set can match anything. Texts that share only boilerplate have no postings. A shingle's ``centre`` is the
    posting with the largest ``reach - size``.
    """

    postings: DataFrame
    parities: DataFrame
    min_percent: int

    @classmethod
    def of(cls, nodes: DataFrame, verifier: _PairVerifier) -> "_Doubtful":
        min_percent = verifier.min_percent
        shingle_sets = materialize(
            build_shingle_sets(
                verifier.texts.join(nodes, "node", "left_semi"), verifier.shingle_words
            )
        )
        node_shingles = shingle_sets.selectExpr(
            "node", "size(shingles) AS size", "shingles"
        )
        node_shingles = node_shingles.selectExpr(
            "node", "size", "explode(shingles) AS shingle"
        )
        shared_shingles = materialize(
            node_shingles.groupBy("shingle").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        postings = materialize(
            lookup_join(node_shingles, shared_shingles, "shingle", "inner")
            .withColumn("n_left", F.row_number().over(frequency_window).cast("bigint"))
            .filter(f"100 * n_left >= {min_percent}L * size")
            .selectExpr(
                "shingle",
                "node",
                "size",
                f"n_left * {100 + min_percent} DIV {min_percent} - size AS reach",
            )
        )
        centres = postings.groupBy("shingle").agg(
            F.expr("min(struct(size - reach AS strain, size, node, reach)) AS centre"),
            F.expr("min(size) AS smallest"),
            F.expr("count(*) AS n_holders"),
        )
        pruned_postings = lookup_join(
            postings, centres.filter("n_holders > 1"), "shingle", "inner"
        ).filter("reach >= smallest")
        return cls(
            materialize(pruned_postings),
            shingle_sets.select("node", "parity"),
            min_percent,
        )

    def stars(self) -> DataFrame:
        """Return candidate pairs of each node with the shingle centres it could match."""
        return _normalize_pairs(
            self.postings.filter("size <= centre.reach AND centre.size <= reach"),
            "node",
            "centre.node",
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs that could still connect two ``components``.

        At least one node of each such pair lies outside the component of its shingle's centre.
        """
        postings = self.postings.filter(
            "n_holders > 2 AND node <> centre.node"
        ).selectExpr(
            "shingle",
            "node",
            "size",
            "reach",
            "centre.node AS hub",
            f"ceil(n_holders / {SLICE_SIZE}) AS n_slices",
        )
        postings = with_component(
            with_component(postings, components, "hub", "hub_group"),
            components,
            "node",
            "own_group",
        )
        postings = materialize(
            postings.withColumn("stray", F.expr("own_group <> hub_group"))
        )
        cross_postings = lookup_join(
            postings,
            postings.filter("stray").select("shingle").distinct(),
            "shingle",
            "left_semi",
        )
        cross_postings = materialize(lookup_join(cross_postings, self.parities, "node"))

        join_keys = ["shingle", "slice"]
        n_partitions = parallelism(components.sparkSession)
        replicated_postings = cross_postings.filter("stray").withColumn(
            "slice", F.expr("explode(sequence(0, n_slices - 1))")
        )
        salted_postings = cross_postings.withColumn(
            "slice", F.expr("pmod(xxhash64(node), n_slices)")
        )
        hamming_distance = " + ".join(
            f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_WORDS)
        )
        candidates = (
            replicated_postings.repartition(n_partitions, *join_keys)
            .alias("a")
            .join(
                salted_postings.repartition(n_partitions, *join_keys).alias("b"),
                join_keys,
            )
            .filter("a.own_group <> b.own_group AND (NOT b.stray OR a.node < b.node)")
            .filter("a.size <= b.reach AND b.size <= a.reach")
            .filter(
                f"({hamming_distance}) * {100 + self.min_percent} <= (a.size + b.size) * {100 - self.min_percent}L"
            )
        )
        return _normalize_pairs(candidates, "a.node", "b.node")
