"""Backfill short or missing personalized recommendation lists with the most watched items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.histories import union_seen_items
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import with_row_number, top_k_per_group
from reelkin.operators.scoring import LIST_SIZE, build_top_lists, unseen_scores
from reelkin.session import parallelism
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy

# Each user's range of popularity ranks is distributed across tasks in chunks of this size.
CHART_PAGE = 1024


def rank_by_popularity(viewings: DataFrame) -> DataFrame:
    """Rank each watched ``item_id`` by distinct viewers (``place``), breaking ties by the smaller ID."""
    viewer_counts = (
        viewings.select("user_id", "item_id").distinct().groupBy("item_id").count()
    )
    return with_row_number(viewer_counts, [F.desc("count"), "item_id"], "place").drop(
        "count"
    )


def backfill_with_popular_items(
    top_lists: DataFrame,
    seen: DataFrame,
    popular_items: DataFrame,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Pad ``top_lists`` to ``size`` entries with unseen ``popular_items``, which get a null score.

    Covers every user in ``seen``, including those whose rows all have a null item. For a user who has seen k
    items, the top k + ``size`` ranks always contain enough unseen items, so only those are considered and
    the cost stays linear in ``seen``. Users with a full list are filtered out of ``seen`` first.
    """
    top_lists = materialize(top_lists)
    popular_items = materialize(popular_items)
    seen = lookup_join(
        seen,
        top_lists.filter(f"list_rank = {size}").select("user_id"),
        "user_id",
        "left_anti",
    )
    depth_expr = (
        f"least(count_if(NOT listed) + {size}, {popular_items.count()}) AS depth"
    )
    excluded = materialize(
        seen.selectExpr(*USER_ITEM, "false AS listed")
        .distinct()
        .union(top_lists.selectExpr(*USER_ITEM, "true"))
    )
    candidate_ranks = (
        excluded.groupBy("user_id")
        .agg(F.expr("count_if(listed) AS n_listed"), F.expr(depth_expr))
        .filter(f"n_listed < {size} AND depth > 0")
        .selectExpr(
            "user_id", "depth", f"explode(sequence(1L, depth, {CHART_PAGE}L)) AS first"
        )
        .repartition(parallelism(top_lists.sparkSession), "user_id", "first")
        .selectExpr(
            "user_id",
            f"explode(sequence(first, least(first + {CHART_PAGE - 1}, depth))) AS place",
        )
    )
    fallback_items = lookup_join(candidate_ranks, popular_items, "place").join(
        excluded, USER_ITEM, "left_anti"
    )
    candidates = top_lists.withColumnRenamed("list_rank", "place").unionByName(
        fallback_items, allowMissingColumns=True
    )
    ranked = top_k_per_group(
        candidates, "user_id", "score IS NULL, place", size, "list_rank"
    )
    return ranked.select("user_id", "list_rank", "item_id", "score")


@tidy
def popular_fallback(
    spark: SparkSession, data_dir: str, list_size: int = LIST_SIZE
) -> DataFrame:
    """Build top-N lists, backfilled with the most watched unseen items so that cold-start users are covered.

    ``origin`` is ``model`` or ``popular``; only model entries have a ``score``.
    """
    catalog = DataCatalog(spark, data_dir)
    ratings = catalog.ratings()
    viewings = catalog.viewings()
    seen = union_seen_items(
        ratings, catalog.table("watch_log").filter("user_id IS NOT NULL")
    )
    top_lists = build_top_lists(unseen_scores(ratings, viewings), list_size)
    return backfill_with_popular_items(
        top_lists, seen, rank_by_popularity(viewings), list_size
    ).selectExpr(
        "user_id",
        "list_rank",
        "item_id",
        "IF(score IS NULL, 'popular', 'model') AS origin",
        "score",
    )
