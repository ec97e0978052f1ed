from collections import Counter, defaultdict
from contextlib import nullcontext
from fractions import Fraction
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.operators import grid
from reelkin.operators.listing import build_recommendations
from reelkin.operators.scoring import (
    lookup_cells,
    build_model_from_cells,
    build_model_from_ratings,
    score,
    build_top_lists,
    unseen_scores,
)
from reelkin.plans.serving.top_lists import top_recommendations
from reelkin.sources.tables import DataCatalog
from tests.support import (
    as_if_large,
    assert_matches_spec,
    get_executed_plan,
    make_df,
    rows,
    get_sample_data_dir,
    collect_shuffle_metrics,
)

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
MATRIX_SCHEMA = "item_a bigint, item_b bigint, n bigint"


def test_recommendations_count_duplicates_keep_zero_scores_and_omit_isolated_users(
    spark,
):
    rows_with_duplicates = [
        (1, 1, 4.0),
        (1, 1, 2.0),
        (1, 2, 3.0),
        (2, 2, 5.0),
        (2, 3, 1.0),
    ]
    zero_score_rows = [(3, 11, 0.0), (4, 11, 4.0), (4, 12, 3.0)]
    ratings = make_df(
        spark, RATINGS_SCHEMA, [*rows_with_duplicates, *zero_score_rows, (5, 21, 5.0)]
    )
    titles = make_df(spark, "item_id bigint, title string", [(1, "One")])
    assert rows(build_recommendations(ratings, titles)) == [
        (1, 3, None, 1.5),
        (2, 1, "One", 1.67),
        (3, 12, None, 0.0),
    ]


def test_saved_matrix_normalizes_by_row_totals_and_rounds_duplicate_cells_separately(
    spark,
):
    asymmetric = [(1, 1, 1), (1, 2, 3), (2, 2, 5)]
    duplicated = [(3, 4, 1), (3, 4, 1), (4, 4, 32)]
    unscorable = [(3, 5, 1), (3, 6, 1), (6, 6, 0)]
    model = build_model_from_cells(
        make_df(spark, MATRIX_SCHEMA, [*asymmetric, *duplicated, *unscorable])
    )
    ratings = make_df(spark, RATINGS_SCHEMA, [(1, 1, 4.0), (2, 3, 4.0)])
    assert rows(score(ratings, model)) == [(1, 1, 1.0), (1, 2, 2.4), (2, 4, 0.24)]
    assert rows(score(ratings, model, round_terms=False))[-1] == (2, 4, 0.25)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 7), st.floats(-1e6, 1e6)),
        min_size=15,
        max_size=40,
    )
)
def test_scores_match_exact_arithmetic_reference(spark, ratings):
    cooccurrences = Counter(
        (a, b)
        for user, a, _ in ratings
        for other_user, b, _ in ratings
        if user == other_user
    )
    expected = defaultdict(int)
    for (a, b), count in cooccurrences.items():
        total = sum(value for (row, _), value in cooccurrences.items() if row == b)
        for user, _, rating in (row for row in ratings if row[1] == a):
            expected[user, b] += round(Fraction(rating * count / total), 2)
    ratings_df = make_df(spark, RATINGS_SCHEMA, ratings)
    scores = rows(score(ratings_df, build_model_from_ratings(ratings_df)))
    assert scores == sorted((*key, float(value)) for key, value in expected.items())


def test_build_top_lists_does_not_shuffle_terms_or_scores(spark, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            build_top_lists(
                unseen_scores(
                    DataCatalog(spark, get_sample_data_dir("sf0.001")).ratings()
                )
            )
        )
    terms_to_limit_plan = plan[
        plan.index("Partial") : plan.index("Generate inline(_pack")
    ]
    assert (
        "HashAggregate" in terms_to_limit_plan and "Exchange" not in terms_to_limit_plan
    )
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_top_recommendations_match_spec_with_large_input_plan(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(grid, "COLUMN_ROWS", 5)
    monkeypatch.setattr(grid, "MAX_STRETCH", 2)
    monkeypatch.setattr(grid, "BLIND_COPIES", 1)
    assert_matches_spec(
        top_recommendations(spark, odd_data).toArrow(), "top_recommendations", odd_data
    )


def test_large_terms_sum_without_overflow_or_precision_loss(spark):
    model = build_model_from_cells(
        make_df(spark, MATRIX_SCHEMA, [(item, 9, 1) for item in (1, 2, 3, 9)])
    )
    orderings = enumerate(permutations([1e15, 0.25, -1e15]))
    ratings = [
        (user, item, rating)
        for user, ordering in orderings
        for item, rating in enumerate(ordering, start=1)
    ]
    ratings += [(6, 1, 1e307), (7, 1, 3e12 + 0.125), (7, 2, 0.01)]
    expected = [
        *((user, 9, 0.25) for user in range(6)),
        (6, 9, 1e307),
        (7, 9, 3000000000000.13),
    ]
    assert rows(score(make_df(spark, RATINGS_SCHEMA, ratings), model)) == expected


@pytest.mark.parametrize(
    ("large", "round_terms"), [(False, True), (True, True), (True, False)]
)
def test_score_omits_rated_items_and_excluded_pairs(spark, large, round_terms):
    rating_rows = [
        (0 if row < 60 else row % 23, row * 7 % 71, float(row % 5))
        for row in range(200)
    ]
    ratings = make_df(
        spark, RATINGS_SCHEMA, [*rating_rows, *rating_rows[:9], (0, 0, 2.0)]
    )
    seen = [
        (None, 1),
        (1, None),
        *((user, item) for user in range(4) for item in range(0, 71, 3)),
    ]
    exclusions = make_df(spark, "user_id bigint, item_id bigint", seen)
    model = build_model_from_ratings(ratings)
    excluded_pairs = {*seen, *(row[:2] for row in rating_rows)}
    expected = [
        row
        for row in rows(score(ratings, model, round_terms=round_terms))
        if row[:2] not in excluded_pairs
    ]
    with as_if_large(spark) if large else nullcontext():
        assert (
            expected
            and rows(score(ratings, model, exclusions, round_terms, exclude_rated=True))
            == expected
        )


def test_lookup_cells_shuffles_only_one_triangle_of_symmetric_matrix(spark):
    model = build_model_from_ratings(
        make_df(spark, RATINGS_SCHEMA, [(1, item, 3.0) for item in [*range(20), 7]])
    )
    pairs = make_df(
        spark,
        "item_a bigint, item_b bigint",
        [(2, 7), (7, 2), (7, 7), (None, 7), (7, None), (7, 99)],
    )
    with as_if_large(spark):
        cells = lookup_cells(pairs, model)
        assert (
            max(shuffle.n_rows for shuffle in collect_shuffle_metrics(cells))
            == 20 * 21 // 2
        )
        assert rows(cells) == [(2, 7, 2, 42), (7, 2, 2, 21), (7, 7, 4, 42)]
