"""Item similarity measures: common viewers, viewing transitions, cosine similarity and association rules."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets, symmetrize
from reelkin.operators.joins import join_item_attributes
from reelkin.operators.listing import attach_titles
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.timelines import consecutive_items
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy


def compute_cosine_similarities(ratings: DataFrame, min_raters: int) -> DataFrame:
    """Compute the cosine similarity of mean-rating vectors for item pairs with at least ``min_raters`` common raters.

    Each L2 norm is computed over all of the item's raters. The similarity is null if either norm is zero.
    """
    baskets = Baskets(
        ratings.groupBy("user_id", "item_id").agg(F.expr("avg(rating) AS weight"))
    )
    norms = baskets.entries.groupBy("item_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    pairs = join_item_attributes(
        baskets.supported_pairs(min_raters), materialize(norms)
    )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "support AS n_raters",
        "try_divide(n, length_a * length_b) AS cosine",
    )


def mine_association_rules(
    baskets: Baskets, min_support: int, min_confidence: Fraction
) -> DataFrame:
    """Return rules from ``item_a`` to ``item_b`` that meet ``min_support`` and ``min_confidence``, with ``lift`` > 1.

    Thresholds are checked with exact integer arithmetic, so rounding never drops a rule on the boundary.
    """
    n_baskets = baskets.count()
    rules = join_item_attributes(
        symmetrize(baskets.supported_pairs(min_support)), baskets.item_support
    )
    pair_support = "CAST(support AS DECIMAL(19))"
    antecedent_support = "CAST(support_a AS DECIMAL(19))"
    return (
        rules.filter(
            f"{pair_support} * {min_confidence.denominator} >= {antecedent_support} * {min_confidence.numerator}"
        )
        .filter(f"{pair_support} * {n_baskets} > {antecedent_support} * support_b")
        .selectExpr(
            "item_a",
            "item_b",
            "support",
            "support / support_a AS confidence",
            f"double(support) * {n_baskets} / (double(support_a) * support_b) AS lift",
        )
    )


def find_top_successors(viewings: DataFrame, list_size: int) -> DataFrame:
    """Return the items most often watched directly after each item, ranked by distinct users (``n_viewers``)."""
    transitions = (
        consecutive_items(viewings).filter("item_id <> next_item_id").distinct()
    )
    counts = transitions.groupBy("item_id", "next_item_id").agg(
        F.expr("count(*) AS n_viewers")
    )
    ranked = top_k_per_group(
        counts, "item_id", "n_viewers DESC, next_item_id", list_size, "list_rank"
    )
    return ranked.select("item_id", "list_rank", "next_item_id", "n_viewers")


@tidy
def also_watched(spark: SparkSession, data_dir: str, list_size: int = 10) -> DataFrame:
    """Build the "viewers also watched" list for each item, ranked by distinct common viewers."""
    catalog = DataCatalog(spark, data_dir)
    neighbors = Baskets.distinct(catalog.viewings()).neighbors(list_size)
    return attach_titles(
        neighbors.withColumnRenamed("item_b", "item_id"), catalog.table("titles")
    ).selectExpr(
        "item_a AS item_id",
        "neighbor_rank AS list_rank",
        "item_id AS other_item_id",
        "title AS other_title",
        "n AS n_viewers",
    )


@tidy
def next_watched_items(
    spark: SparkSession, data_dir: str, list_size: int = 10
) -> DataFrame:
    """List the items that users watch directly after each item. Unlike co-occurrence, this is directional."""
    return find_top_successors(DataCatalog(spark, data_dir).viewings(), list_size)


@tidy
def similar_items_cosine(
    spark: SparkSession, data_dir: str, min_raters: int = 3
) -> DataFrame:
    """Compare items by the cosine similarity of their rating vectors, which reduces popularity bias.

    Returns one row per pair ``item_a < item_b`` with at least ``min_raters`` common raters.
    """
    return compute_cosine_similarities(
        DataCatalog(spark, data_dir).ratings(), min_raters
    )


@tidy
def item_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_viewers: int = 5,
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine pairwise association rules from viewings, keeping those with enough support and confidence and lift > 1."""
    baskets = Baskets.distinct(DataCatalog(spark, data_dir).viewings())
    return mine_association_rules(
        baskets, min_viewers, min_confidence
    ).withColumnRenamed("support", "n_viewers")
