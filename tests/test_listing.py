from reelkin.plans.serving.scores import recommend, unrounded_recommendations
from tests.support import (
    as_if_large,
    assert_matches_spec,
    get_executed_plan,
    has_shuffle_after_grid_join,
)


def test_title_join_does_not_shuffle_scores(spark, odd_data):
    with as_if_large(spark):
        recommendations = recommend(spark, odd_data)
        assert not has_shuffle_after_grid_join(recommendations)
        assert_matches_spec(recommendations.toArrow(), "recommend", odd_data)


def test_unrounded_scores_join_totals_after_aggregation(spark, odd_data):
    with as_if_large(spark):
        recommendations = unrounded_recommendations(spark, odd_data)
        assert "max(total" not in get_executed_plan(recommendations)
        assert not has_shuffle_after_grid_join(recommendations)
