import pytest

from reelkin.plans.learning.factors import fit_factors
from tests.support import rows


def test_predictions_scale_linearly_with_ratings(spark, tmp_path):
    def get_normalized_predictions(scale: float) -> list[float]:
        rating_expr = f"IF((id DIV 8 + id) % 2 = 0, 5, 1) * {scale!r}D AS rating"
        ratings_df = spark.range(64).selectExpr(
            "id DIV 8 AS user_id", "id % 8 AS item_id", rating_expr
        )
        model = fit_factors(
            ratings_df, str(tmp_path / str(scale)), rank=2, iterations=2
        )
        return [row[-1] / scale for row in rows(model.predict(ratings_df))]

    baseline = get_normalized_predictions(1.0)
    assert max(baseline) - min(baseline) > 1
    assert get_normalized_predictions(1e60) == pytest.approx(baseline, rel=1e-4)
