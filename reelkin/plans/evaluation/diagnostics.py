"""Model diagnostics: build cost, rounding loss and item exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.scoring import (
    Model,
    aggregate_terms,
    build_model_from_ratings,
    build_top_lists,
    unseen_scores,
)
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, materialize_narrow, tidy


def history_size_histogram(ratings: DataFrame) -> DataFrame:
    """Bucket users by rating count, rounded down to a power of two, and count the item pairs each bucket generates."""
    buckets = materialize(
        ratings.groupBy("user_id")
        .agg(F.expr("count(*) AS k"))
        .groupBy(F.expr("shiftleft(1L, length(bin(k)) - 1) AS band"))
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr("sum(k) AS n_ratings"),
            F.expr("sum(k * k) AS n_pairs"),
            F.expr("max(k) AS longest"),
            F.expr("min_by(user_id, struct(-k, user_id)) AS heaviest_user_id"),
        )
    )
    pair_share = F.col("n_pairs") / buckets.agg(F.sum("n_pairs")).scalar()
    return buckets.select(
        "band",
        "n_users",
        "n_ratings",
        "n_pairs",
        pair_share.alias("pair_share"),
        "longest",
        "heaviest_user_id",
    )


def rounding_report(ratings: DataFrame, model: Model) -> DataFrame:
    """Report each candidate item's term and score counts, how many round to zero, and rounded and unrounded sums."""
    agg_exprs = {
        "n_terms": "sum(copies)",
        "n_erased": "sum(IF(term <> 0 AND outsized = 0 AND hundredths = 0, copies, 0))",
        "outsized": "sum(copies * outsized)",
        "hundredths": "sum(copies * hundredths)",
        "unrounded": "sum(copies * term)",
    }
    return (
        aggregate_terms(ratings, model, agg_exprs)
        .groupBy("item_id")
        .agg(
            F.expr("sum(n_terms) AS n_terms"),
            F.expr("sum(n_erased) AS n_erased"),
            F.expr("count(*) AS n_scores"),
            F.expr("count_if(outsized + hundredths / 100 = 0) AS n_zero_scores"),
            F.expr("sum(outsized) + sum(hundredths) / 100 AS rounded_sum"),
            F.expr("sum(unrounded) AS unrounded_sum"),
        )
    )


def exposure_report(
    scores: DataFrame, ratings: DataFrame, titles: DataFrame
) -> DataFrame:
    """Count the raters, candidate users and top-N list appearances of each rated or catalogued item."""
    scores = materialize_narrow(scores)
    item_roles = (
        titles.selectExpr("item_id", "'catalog' AS role")
        .union(
            ratings.select("user_id", "item_id")
            .distinct()
            .selectExpr("item_id", "'rater'")
        )
        .union(scores.selectExpr("item_id", "'candidate'"))
        .union(
            build_top_lists(scores).selectExpr(
                "item_id", "IF(list_rank = 1, 'first', 'listed')"
            )
        )
    )
    return item_roles.groupBy("item_id").agg(
        F.expr("any(role = 'catalog') AS in_catalog"),
        F.expr("count_if(role = 'rater') AS n_raters"),
        F.expr("count_if(role = 'candidate') AS n_candidate_users"),
        F.expr("count_if(role IN ('first', 'listed')) AS n_lists"),
        F.expr("count_if(role = 'first') AS n_first"),
    )


@tidy
def pair_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per user with each bucket's share of item pairs, for sizing a model build."""
    return history_size_histogram(DataCatalog(spark, data_dir).ratings())


@tidy
def rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rounded and unrounded terms for each candidate item to assess the impact of ``round_terms``."""
    ratings = DataCatalog(spark, data_dir).ratings()
    return rounding_report(ratings, build_model_from_ratings(ratings))


@tidy
def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's top-N list appearances to identify frequently recommended and never-recommended items."""
    catalog = DataCatalog(spark, data_dir)
    ratings = catalog.ratings()
    return exposure_report(
        unseen_scores(ratings, catalog.viewings()), ratings, catalog.table("titles")
    )
