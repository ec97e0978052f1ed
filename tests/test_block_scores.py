import random

import numpy as np
import pytest

from reelkin.functions.numbers import rounded_parts
from reelkin.operators.scoring import (
    aggregate_terms,
    build_model_from_cells,
    rounded_sum,
    score,
)
from tests.support import as_if_large, get_executed_plan, make_df, rows


def test_array_rounding_uses_exact_binary_values():
    ties = np.arange(-4001, 4001, 2) / 200
    values = np.concatenate(
        [ties, np.nextafter(ties, np.inf), np.nextafter(ties, -np.inf)]
    )
    out_of_range, hundredths = rounded_parts(values)
    assert not out_of_range.any() and (hundredths / 100).tolist() == [
        round(value, 2) for value in values.tolist()
    ]


@pytest.mark.parametrize("excluding", [False, True])
def test_large_join_scores_match_without_exploding_terms(spark, excluding):
    rng = random.Random(1)
    rating_values = [0.0, 0.5, 1.0, 3.0, -2.5, 0.015, 1e15, -1e15]
    rating_rows = [
        (
            rng.choice([0, rng.randrange(60)]),
            rng.randrange(45),
            rng.choice(rating_values),
        )
        for _ in range(500)
    ]
    cells = [
        (rng.randrange(40), rng.randrange(42), rng.randrange(4)) for _ in range(1500)
    ]
    ratings_df = make_df(
        spark,
        "user_id bigint, item_id bigint, rating double",
        [*rating_rows, (70, 50, 1e307)],
    )
    model = build_model_from_cells(
        make_df(spark, "item_a bigint, item_b bigint, n bigint", [*cells, (50, 50, 1)])
    )
    seen_pairs = [
        (None, 1),
        (1, None),
        (99, 1),
        (0, 99),
        *(row[:2] for row in rating_rows[::9]),
    ]
    exclude_df = (
        make_df(spark, "user_id bigint, item_id bigint", seen_pairs)
        if excluding
        else None
    )

    expected = rows(
        aggregate_terms(ratings_df, model, {"score": rounded_sum()}, exclude_df)
    )
    with as_if_large(spark):
        scores_df = score(ratings_df, model, exclude_df)
        assert "Generate inline(_pack" not in get_executed_plan(scores_df)
        assert expected and rows(scores_df) == expected
