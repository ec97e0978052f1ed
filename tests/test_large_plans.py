"""Test the scoring queries on the edge-case tables with large-table execution plans forced."""

import pytest
from reelkin.plans.evaluation.diagnostics import rounding_loss
from reelkin.plans.evaluation.holdout import (
    holdout_ranking_quality,
    neighborhood_size_search,
)
from reelkin.plans.serving.top_lists import (
    latest_rating_recommendations,
    pruned_model_recommendations,
)
from tests.support import PlanLog, as_if_large, collect_shuffle_metrics

PACKED_QUERIES = [
    "refresh_served_lists",
    "popular_fallback",
    "unrounded_recommendations",
    "top_recommendations",
    "latest_rating_recommendations",
    "explain_best_recommendation",
    "score_users",
    "item_audiences",
    "rounding_loss",
    "neighborhood_size_search",
    "holdout_ranking_quality",
    "pruned_model_recommendations",
    "recommend_after_restart",
]


@pytest.fixture(scope="module")
def plans(spark):
    return PlanLog(spark)


def get_shuffled_columns(query, spark, *args) -> list[set[str]]:
    """Return the columns of each shuffle in the query's final plan."""
    with as_if_large(spark):
        return [
            shuffle.columns for shuffle in collect_shuffle_metrics(query(spark, *args))
        ]


def test_latest_ratings_are_shuffled_to_blocks_only_once(spark, odd_data):
    columns = set.union(
        *get_shuffled_columns(latest_rating_recommendations, spark, odd_data)
    )
    assert "rating" in columns and "_mark" not in columns


def test_model_is_shuffled_to_blocks_once_for_terms_and_totals(spark, odd_data):
    assert (
        sum(
            {"_slice", "block"} <= columns
            for columns in get_shuffled_columns(rounding_loss, spark, odd_data)
        )
        == 1
    )


def test_pruned_cells_are_shuffled_without_totals(spark, odd_data):
    columns_per_shuffle = get_shuffled_columns(
        neighborhood_size_search, spark, odd_data
    )
    assert [
        "total" in columns
        for columns in columns_per_shuffle
        if "neighbor_rank" in columns
    ] == [False]
    assert "_mark" not in set.union(*columns_per_shuffle)


def test_backtest_excludes_training_ratings_without_extra_shuffle(spark, odd_data):
    columns = set.union(*get_shuffled_columns(holdout_ranking_quality, spark, odd_data))
    assert "rating" in columns and "_mark" not in columns


def test_pruned_model_writes_all_columns_but_shuffles_only_counts(
    spark, odd_data, tmp_path
):
    model_path = str(tmp_path / "model")
    columns_per_shuffle = get_shuffled_columns(
        pruned_model_recommendations, spark, odd_data, model_path
    )
    assert [columns for columns in columns_per_shuffle if "n" in columns] == [
        {"item_a", "item_id", "n", "_slice", "block"}
    ]
    assert "_mark" not in set.union(*columns_per_shuffle)
    assert spark.read.parquet(model_path).columns == [
        "item_a",
        "item_b",
        "n",
        "neighbor_rank",
        "total",
    ]
