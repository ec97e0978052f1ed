"""Monitoring for input anomalies and model drift that may affect recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import utc_date
from reelkin.operators.baskets import Baskets
from reelkin.operators.timelines import split_at
from reelkin.plans.cutoffs import DELIVERY_START
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import tidy


def detect_anomalous_days(
    ratings: DataFrame, min_raters: int, factor: int, baseline_days: int
) -> DataFrame:
    """Find UTC days when an item's rater count is at least ``min_raters`` and at least ``factor`` times its baseline.

    ``usual_raters`` is the mean daily rater count over the preceding ``baseline_days``, and ``usual_rating`` is
    the mean rating over that period. Each user is counted once per item and day. The window runs over daily
    aggregates rather than an item's individual ratings.
    """
    daily_stats = (
        ratings.filter("rated_at IS NOT NULL")
        .groupBy("item_id", F.expr(f"{utc_date('rated_at')} AS day"), "user_id")
        .agg(F.expr("avg(rating) AS rating"))
        .groupBy("item_id", "day")
        .agg(F.expr("count(*) AS n_raters"), F.expr("sum(rating) AS stars"))
    )
    window = f"OVER (PARTITION BY item_id ORDER BY day RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    return (
        daily_stats.selectExpr(
            "*",
            f"coalesce(sum(n_raters) {window}, 0) AS earlier",
            f"sum(stars) {window} AS their_stars",
        )
        .filter(
            f"n_raters >= {min_raters} AND n_raters * {baseline_days} >= {factor} * earlier"
        )
        .selectExpr(
            "item_id",
            "day",
            "n_raters",
            f"earlier / {baseline_days} AS usual_raters",
            "stars / n_raters AS mean_rating",
            "try_divide(their_stars, earlier) AS usual_rating",
        )
    )


def compute_neighbor_churn(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each item's retained, added and removed neighbours, and compute the turnover (Jaccard distance)."""
    join_keys = ["item_a", "item_b"]
    return (
        before.selectExpr(*join_keys, "true AS was")
        .join(after.selectExpr(*join_keys, "true AS is_now"), join_keys, "full")
        .groupBy(F.col("item_a").alias("item_id"))
        .agg(
            F.expr("count_if(was AND is_now) AS n_kept"),
            F.expr("count_if(was IS NULL) AS n_gained"),
            F.expr("count_if(is_now IS NULL) AS n_lost"),
        )
        .selectExpr(
            "*", "(n_gained + n_lost) / (n_kept + n_gained + n_lost) AS turnover"
        )
    )


@tidy
def rating_bursts(
    spark: SparkSession,
    data_dir: str,
    min_raters: int = 3,
    factor: int = 5,
    baseline_days: int = 28,
) -> DataFrame:
    """Detect spikes in an item's rating volume, which may indicate a new release or rating manipulation."""
    return detect_anomalous_days(
        DataCatalog(spark, data_dir).ratings(), min_raters, factor, baseline_days
    )


@tidy
def neighbor_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DELIVERY_START,
    n_neighbors: int = 10,
) -> DataFrame:
    """Measure how ratings received since ``cutoff`` change each item's neighbours, to help schedule model rebuilds."""
    ratings = DataCatalog(spark, data_dir).ratings()
    baseline, _ = split_at(ratings, "received_at", cutoff)
    return compute_neighbor_churn(
        *(Baskets.counted(df).neighbors(n_neighbors) for df in (baseline, ratings))
    )
