"""Top-N lists: the highest-scoring items per user and the highest-scoring users per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.histories import get_latest_ratings, union_seen_items
from reelkin.operators.joins import lookup_join
from reelkin.operators.listing import attach_titles
from reelkin.operators.lists import count_duplicates
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.scoring import (
    LIST_SIZE,
    Model,
    lookup_cells,
    lookup_totals,
    build_model_from_ratings,
    build_pruned_model,
    rounded_sum,
    score,
    build_top_lists,
    unseen_scores,
    with_terms,
)
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, new_scratch_path, tidy
from reelkin.storage.tables import SnapshotTable

TITLED_LISTS_SCHEMA = (
    "user_id bigint, list_rank int, item_id bigint, title string, score double"
)


def explain_recommendations(
    recommendations: DataFrame, ratings: DataFrame, model: Model, n_reasons: int
) -> DataFrame:
    """Given a few ``recommendations`` per user, return the rated items that contribute most to each ``score``."""
    rated = count_duplicates(ratings, "user_id", "item_id", "rating").withColumnRenamed(
        "item_id", "item_a"
    )
    candidates = lookup_totals(
        recommendations.selectExpr("user_id", "item_id AS item_b", "score"), model
    )
    item_pairs = lookup_join(rated, candidates, "user_id", "inner")
    contributions = (
        with_terms(lookup_cells(item_pairs, model))
        .groupBy("user_id", "item_b", "score", "item_a", "n")
        .agg(F.expr(f"{rounded_sum()} AS contribution"))
    )
    reasons = top_k_per_group(
        contributions,
        "user_id, item_b",
        "contribution DESC, item_a",
        n_reasons,
        "reason_rank",
    )
    return reasons.selectExpr(
        "user_id",
        "reason_rank",
        "item_b AS item_id",
        "score",
        "item_a AS because_item_id",
        "n",
        "contribution",
    )


@tidy
def top_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Write each user's top-N recommendations with titles, excluding items they have rated or watched.

    Rerunning with the same ``output`` replaces the lists atomically.
    """
    catalog = DataCatalog(spark, data_dir)
    top_lists = build_top_lists(
        unseen_scores(catalog.ratings(), catalog.viewings()), list_size
    )
    serving_table = SnapshotTable(
        spark, output or new_scratch_path(spark), TITLED_LISTS_SCHEMA
    )
    serving_table.replace(attach_titles(top_lists, catalog.table("titles")))
    return serving_table.read()


@tidy
def explain_best_recommendation(
    spark: SparkSession, data_dir: str, n_reasons: int = 3
) -> DataFrame:
    """Explain each user's top recommendation with the rated items that contribute most to its score."""
    catalog = DataCatalog(spark, data_dir)
    ratings = catalog.ratings()
    model = build_model_from_ratings(ratings)
    top_items = build_top_lists(
        score(
            ratings,
            model,
            exclude=union_seen_items(catalog.viewings()),
            exclude_rated=True,
        ),
        size=1,
    )
    return explain_recommendations(top_items, ratings, model, n_reasons)


@tidy
def pruned_model_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, n_neighbors: int = 50
) -> DataFrame:
    """Build top-N lists from a model pruned to ``n_neighbors`` cells per item, which is small enough for serving.

    The model is written to ``output``. It keeps the full matrix's totals, so pruning does not change the
    remaining terms.
    """
    ratings = DataCatalog(spark, data_dir).ratings()
    model = build_pruned_model(ratings, n_neighbors, output or new_scratch_path(spark))
    return build_top_lists(score(ratings, model, exclude_rated=True))


@tidy
def latest_rating_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-N lists after deduplicating to the latest rating per user and item."""
    latest_ratings = get_latest_ratings(DataCatalog(spark, data_dir).ratings())
    return build_top_lists(
        unseen_scores(
            materialize(latest_ratings.select("user_id", "item_id", "rating"))
        )
    )


@tidy
def item_audiences(
    spark: SparkSession, data_dir: str, audience_size: int = 20
) -> DataFrame:
    """Rank the highest-scoring users for each item, to select the recipients of a promotion.

    Users who have rated or watched the item are excluded; ties are broken by the smaller user ID.
    """
    catalog = DataCatalog(spark, data_dir)
    scores = unseen_scores(
        catalog.ratings(), catalog.viewings(), best_per_item=audience_size
    )
    audiences = top_k_per_group(
        scores, "item_id", "score DESC, user_id", audience_size, "audience_rank"
    )
    return audiences.select("item_id", "audience_rank", "user_id", "score")
