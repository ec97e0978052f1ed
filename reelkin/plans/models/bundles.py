"""Level-wise frequent itemset mining over rated items.

MLlib's FP-growth cannot limit itemset size, so five users with forty items in common make it enumerate
2**40 itemsets. Mining level by level allows stopping at the requested size.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets
from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy

# Maximum number of extensions generated from one projection row. Longer rows are split across tasks.
EXTENSIONS_PER_ROW = 64


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return ``items`` (ascending, comma-separated), ``size`` and ``support`` for each frequent itemset.

    A projection is a frequent itemset (``prefix``) within one basket, plus the basket's higher-ID items that
    could extend it (``rest``). Items that are infrequent with the prefix are pruned from ``rest``, so the cost
    scales with the frequent itemsets rather than all subsets of a long history. The length of ``rest`` is
    bounded by the number of frequent items, which is at most the entry count divided by ``min_support``.
    """
    frequent_items = baskets.item_support.filter(f"support >= {min_support}")
    projections = (
        lookup_join(baskets.entries, frequent_items, "item_id", "left_semi")
        .groupBy(baskets.key)
        .agg(F.expr("sort_array(collect_list(item_id)) AS rest"))
        .selectExpr("CAST(NULL AS STRING) AS prefix", "rest")
    )
    levels = []
    for size in range(2, max_size + 1):
        projections = _extend_prefixes(
            _prune_infrequent_items(projections, levels[-1]) if levels else projections
        )
        if size < max_size:
            projections = materialize(projections)
        counts = (
            projections.selectExpr("prefix", "explode(rest) AS item")
            .groupBy("prefix", "item")
            .agg(F.expr("count(*) AS support"))
        )
        levels.append(
            materialize(
                counts.filter(f"support >= {min_support}").selectExpr(
                    "*", f"{size} AS size"
                )
            )
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "concat_ws(',', prefix, item) AS items", "size", "support"
    )


def _prune_infrequent_items(
    projections: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Filter each ``rest`` array to the items that form a frequent itemset with its prefix."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.expr("collect_list(item) AS extensions")
    )
    matched = lookup_join(
        projections, extensions.filter("size(extensions) > 1"), "prefix", "inner"
    )
    return matched.selectExpr(
        "prefix", "sort_array(array_intersect(extensions, rest)) AS rest"
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """For each item in ``rest`` except the last, emit a row with it appended to the prefix and the items after it.

    Long ``rest`` arrays are first split into position ranges to distribute the quadratic output across tasks.
    """
    return (
        projections.filter("size(rest) > 1")
        .selectExpr(
            "*", f"explode(sequence(1, size(rest) - 1, {EXTENSIONS_PER_ROW})) AS start"
        )
        .selectExpr("prefix", "slice(rest, start, size(rest)) AS rest")
        .repartition(parallelism(projections.sparkSession))
        .selectExpr(
            "*", f"posexplode(slice(rest, 1, {EXTENSIONS_PER_ROW})) AS (position, item)"
        )
        .filter("position + 1 < size(rest)")
        .selectExpr(
            "concat_ws(',', prefix, item) AS prefix",
            "slice(rest, position + 2, size(rest)) AS rest",
        )
    )


@tidy
def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 5,
    min_share: Fraction = Fraction(1, 200),
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_size`` items from ratings, as candidates for box sets.

    An itemset's support must be at least ``min_users`` raters and at least ``min_share`` of all raters.
    """
    baskets = Baskets.distinct(DataCatalog(spark, data_dir).ratings())
    min_support = max(min_users, math.ceil(baskets.count() * min_share))
    return find_frequent_itemsets(baskets, min_support, max_size).toDF(
        "item_ids", "set_size", "n_users"
    )
