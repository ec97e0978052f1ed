"""Approximate distinct counts and quantiles using bounded-size sketches that are merged before each shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import utc_month
from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy

# HyperLogLog with 2**13 registers: at most 8 kB, with a standard error of about 1.2%.
HLL_BITS = 13
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def build_monthly_viewer_sketches(viewings: DataFrame) -> DataFrame:
    """Compute the exact ``n_rows`` and an HLL ``sketch`` of viewers per ``item_id`` and UTC month (``period``)."""
    return (
        viewings.filter("watched_at IS NOT NULL")
        .groupBy("item_id", F.expr(f"{utc_month('watched_at')} AS period"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"hll_sketch_agg(user_id, {HLL_BITS}) AS sketch"),
        )
    )


def estimate_distinct_viewers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct viewers per month, and across all months as period ``all``."""
    overall_sketches = monthly_sketches.groupBy(
        "item_id", F.lit("all").alias("period")
    ).agg(F.expr("sum(n_rows) AS n_rows"), F.expr("hll_union_agg(sketch) AS sketch"))
    return monthly_sketches.unionByName(overall_sketches).selectExpr(
        "item_id",
        "period",
        "n_rows",
        "least(hll_sketch_estimate(sketch), n_rows) AS viewers_estimate",
    )


def estimate_neighbor_counts(viewings: DataFrame) -> DataFrame:
    """Return each item's exact ``n_viewers`` and the approximate number of distinct items those viewers watched.

    Each user's history is sketched once and the sketches are merged per item, which avoids enumerating item pairs.
    """
    pairs = viewings.select("item_id", "user_id").distinct()
    pairs = materialize(
        pairs.repartitionByRange(
            parallelism(viewings.sparkSession), "item_id", "user_id"
        )
    )
    history_sketches = pairs.groupBy("user_id").agg(
        F.expr(f"hll_sketch_agg(item_id, {HLL_BITS}) AS sketch")
    )
    return (
        lookup_join(pairs, history_sketches, "user_id")
        .groupBy("item_id")
        .agg(F.expr("count(*) AS n_viewers"), F.expr("hll_union_agg(sketch) AS sketch"))
        .selectExpr(
            "item_id", "n_viewers", "hll_sketch_estimate(sketch) AS neighbors_estimate"
        )
    )


def estimate_score_quantiles(scores: DataFrame) -> DataFrame:
    """Return each item's exact ``n_scores`` and its approximate median, 90th and 99th percentile scores."""
    return (
        scores.groupBy("item_id")
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr(
                f"percentile_approx(score, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS marks"
            ),
        )
        .selectExpr(
            "item_id",
            "n_scores",
            "marks[0] AS p50",
            "marks[1] AS p90",
            "marks[2] AS p99",
        )
    )


@tidy
def approx_item_viewers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly and total viewers per item, materializing the HyperLogLog sketches to avoid a second scan."""
    return estimate_distinct_viewers(
        materialize(
            build_monthly_viewer_sketches(DataCatalog(spark, data_dir).viewings()),
            output,
        )
    )


@tidy
def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cells per item in the co-occurrence matrix of viewings, without building it."""
    return estimate_neighbor_counts(DataCatalog(spark, data_dir).viewings())


@tidy
def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's median and upper percentiles in ``score_lines``, as thresholds for a high score."""
    return estimate_score_quantiles(DataCatalog(spark, data_dir).records("score_lines"))
