"""Find frequent or highly similar pairs without counting every pair."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.baskets import Baskets
from reelkin.operators.minhash import find_similar_sets
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import tidy

# Baseline Jaccard similarity of unrelated items and users. It is higher for users, who share a few popular items.
BACKGROUND_AUDIENCE_SIMILARITY = 0.02
BACKGROUND_HISTORY_SIMILARITY = 0.2


@tidy
def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find item pairs watched by at least ``min_share`` of all viewers, without building the full matrix.

    Both items of a frequent pair must be frequent themselves. The number of such items is at most the mean history
    length divided by ``min_share``, regardless of catalog size. Their pairs are partially aggregated within each
    task, which makes counting as cheap as sketching, so ``n_estimate`` is in fact exact.
    """
    baskets = Baskets.distinct(DataCatalog(spark, data_dir).viewings())
    min_support = max(1, math.ceil(baskets.count() * min_share))
    return baskets.supported_pairs(min_support).selectExpr(
        "item_a", "item_b", "support AS n_estimate"
    )


@tidy
def approx_similar_items(
    spark: SparkSession,
    data_dir: str,
    min_viewers: int = 5,
    min_jaccard: Fraction = Fraction(2, 5),
) -> DataFrame:
    """Find item pairs whose viewer sets have a similarity of at least ``min_jaccard``, such as parts of a series.

    The false negative rate is about 0.5% at the threshold; there are no false positives.
    """
    audiences = (
        DataCatalog(spark, data_dir)
        .viewings()
        .selectExpr("item_id AS set_id", "user_id AS member")
    )
    pairs = find_similar_sets(
        audiences, min_viewers, min_jaccard, BACKGROUND_AUDIENCE_SIMILARITY
    )
    return pairs.withColumnsRenamed({"set_a": "item_a", "set_b": "item_b"})


@tidy
def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    min_items: int = 10,
    min_jaccard: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Find possible duplicate users: pairs whose rated item sets have a similarity of at least ``min_jaccard``.

    The false negative rate is about 0.5% at the threshold; there are no false positives.
    """
    histories = (
        DataCatalog(spark, data_dir)
        .ratings()
        .selectExpr("user_id AS set_id", "item_id AS member")
    )
    pairs = find_similar_sets(
        histories, min_items, min_jaccard, BACKGROUND_HISTORY_SIMILARITY
    )
    return pairs.withColumnsRenamed({"set_a": "user_a", "set_b": "user_b"})
