"""Full score tables: all candidate items for each user, with no ranking or limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.baskets import Baskets
from reelkin.operators.grid import Grid
from reelkin.operators.listing import build_recommendations
from reelkin.operators.lists import count_duplicates
from reelkin.operators.scoring import (
    build_model_from_cells,
    build_model_from_ratings,
    score,
    with_terms,
)
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy


def estimate_ratings(ratings: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Estimate each unrated pair in ``target_pairs`` as the co-occurrence-weighted mean of the user's ratings.

    ``support`` is the sum of the weights; ``estimate`` is null when it is zero. Each target item is joined only
    to its own user's ratings, which is much cheaper than scoring all of that user's candidates. Only the target
    items' matrix rows are built, and they are sent to the partitions holding the joined rows, which are never
    shuffled.
    """
    rated = materialize(
        ratings.groupBy(*USER_ITEM).agg(
            F.expr("count(*) AS weight"), F.expr("sum(rating) AS stars")
        )
    )
    unrated = materialize(
        target_pairs.select(*USER_ITEM).distinct().join(rated, USER_ITEM, "left_anti")
    )
    cells = (
        Baskets(rated)
        .matrix_rows(unrated.select("item_id").distinct())
        .toDF("item_b", "item_a", "n")
    )
    weighted_ratings = _find_contributing_cells(rated, unrated, cells).selectExpr(
        "user_id", "item_b AS item_id", "weight * n AS support", "stars * n AS stars"
    )
    return (
        weighted_ratings.unionByName(unrated, allowMissingColumns=True)
        .groupBy(*USER_ITEM)
        .agg(
            F.expr("coalesce(sum(support), 0) AS support"),
            F.expr("sum(stars) / sum(support) AS estimate"),
        )
    )


def trace_terms(
    ratings: DataFrame, model: DataFrame, target_pairs: DataFrame
) -> DataFrame:
    """Return the score terms, before and after rounding, that ``ratings`` contribute to ``target_pairs``.

    Identical terms from duplicate ratings or cells are collapsed into one row, with their count in ``copies``.
    """
    matched = _find_contributing_cells(
        count_duplicates(ratings, *USER_ITEM, "rating"),
        target_pairs.select(*USER_ITEM).distinct(),
        model,
    )
    return with_terms(matched).selectExpr(
        "user_id",
        "item_a",
        "item_b",
        "rating",
        "n",
        "total",
        (
            "copies * cell_copies AS copies"
            if "cell_copies" in model.columns
            else "copies"
        ),
        "term",
        "outsized + hundredths / 100 AS rounded_term",
    )


def _find_contributing_cells(
    rated: DataFrame, target_pairs: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the matrix cells linking each user's rated items (``item_a``) to their target items (``item_b``)."""
    grid = Grid.of(rated.sparkSession, "item_a", "item_b")
    join_inputs = rated.withColumnRenamed(
        "item_id", "item_a"
    ), target_pairs.withColumnRenamed("item_id", "item_b")
    return grid.join_cells(grid.join(*join_inputs, "user_id"), cells)


@tidy
def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``ratings`` with a model built from them and return all candidates, including rated items."""
    ratings = DataCatalog(spark, data_dir).ratings()
    return score(ratings, build_model_from_ratings(ratings))


@tidy
def score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual terms that the scoring job computes for each user-item pair in ``score_lines``.

    Terms are computed from ``request_lines`` and ``matrix_lines``. Pairs with no terms are omitted.
    """
    catalog = DataCatalog(spark, data_dir)
    model = build_model_from_cells(catalog.records("matrix_lines"))
    return trace_terms(
        catalog.records("request_lines"), model, catalog.records("score_lines")
    )


@tidy
def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full recommender on the typed tables and return all candidates not in ``watch_log``, with titles."""
    catalog = DataCatalog(spark, data_dir)
    return build_recommendations(
        catalog.ratings(), catalog.table("titles"), watched=catalog.viewings()
    )


@tidy
def unrounded_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unrated candidates with full-precision scores, for datasets where most terms are below 0.01."""
    catalog = DataCatalog(spark, data_dir)
    return build_recommendations(
        catalog.ratings(), catalog.table("titles"), round_terms=False
    )


@tidy
def neighbor_rating_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ratings for watched but unrated items from the user's ratings of related items.

    Returns one row per user-item pair that is in ``watch_log`` but not in ``ratings``.
    """
    catalog = DataCatalog(spark, data_dir)
    return estimate_ratings(catalog.ratings(), catalog.viewings())
