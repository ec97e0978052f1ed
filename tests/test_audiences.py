import random

import pyarrow.parquet as pq
import pytest

from reelkin.operators import block_scores
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.scoring import build_model_from_ratings, score
from reelkin.plans.serving.top_lists import item_audiences
from reelkin.session import parallelism
from tests.support import as_if_large, make_df, rows, collect_shuffle_metrics


def test_blocks_emit_only_top_k_users_per_item(spark, configured, tmp_path):
    rating_rows = [(0, 2, 1.0), *((user, 1, 4.0) for user in range(500))]
    make_df(
        spark, "user_id bigint, item_id bigint, rating double", rating_rows
    ).write.parquet(f"{tmp_path}/ratings.parquet")
    make_df(spark, "user_id bigint, item_id bigint", [(2, 2)]).write.parquet(
        f"{tmp_path}/watch_log.parquet"
    )
    # Disable Spark's window group limit so the final shuffle includes every row the blocks emit.
    with as_if_large(spark), configured(
        {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}
    ):
        audiences_df = item_audiences(spark, str(tmp_path), audience_size=3)
        [n_scores] = [
            shuffle.n_rows
            for shuffle in collect_shuffle_metrics(audiences_df)
            if "score" in shuffle.columns
        ]
        assert rows(audiences_df) == [(2, 1, 1, 2.0), (2, 2, 3, 2.0), (2, 3, 4, 2.0)]
    assert n_scores <= 3 * parallelism(spark)


@pytest.mark.parametrize("size", [1, 4])
def test_per_block_top_k_preserves_audience_ranks(spark, monkeypatch, size):
    rng = random.Random(2)
    rating_rows = [
        (user, rng.randrange(12), rng.choice([-2.0, 0.0, 0.5, 5.0]))
        for user in range(200)
        for _ in range(2)
    ]
    # These ratings overflow, producing infinite or NaN scores.
    extreme_ratings = {300: (1e308, 1e308), 301: (1e308, -1e308), 302: (-1e308, -1e308)}
    rating_rows += [
        (user + 3 * n, item, values[item])
        for user, values in extreme_ratings.items()
        for item in (0, 1)
        for n in range(6)
    ]
    rating_rows += [
        (user, 20 + rng.randrange(9), rng.choice([-1.0, 0.0, 3.0]))
        for user in [*range(400, 600)] * 2
    ]
    ratings_df = make_df(
        spark,
        "user_id bigint, item_id bigint, rating double",
        [*rating_rows, (700, 50, 1.0)],
    )
    seen_df = make_df(
        spark,
        "user_id bigint, item_id bigint",
        [(user, user % 29) for user in range(600)],
    )
    monkeypatch.setattr(block_scores, "SLICE_TERMS", 50)

    def collect_audiences(scores_df):
        ranked_df = top_k_per_group(
            scores_df, "item_id", "score DESC, user_id", size, "place"
        )
        return rows(
            ranked_df.selectExpr("item_id", "place", "user_id", "string(score)")
        )

    model = build_model_from_ratings(ratings_df)
    expected = collect_audiences(score(ratings_df, model, seen_df, exclude_rated=True))
    with as_if_large(spark):
        assert (
            collect_audiences(
                score(
                    ratings_df, model, seen_df, exclude_rated=True, best_per_item=size
                )
            )
            == expected
        )
    assert "NaN" in {row[-1] for row in expected}


def test_matrix_files_are_sorted_in_row_major_order(spark):
    ratings_df = spark.range(600).selectExpr(
        "id DIV 6 AS user_id", "xxhash64(id % 170) AS item_id", "1D AS rating"
    )
    for requests_df in (None, ratings_df.filter("user_id < 20")):
        file_tables = [
            pq.read_table(file)
            for file in build_model_from_ratings(
                ratings_df, requests_df
            ).cells.inputFiles()
        ]
        cells_per_file = [
            list(zip(table["item_a"].to_pylist(), table["item_b"].to_pylist()))
            for table in file_tables
        ]
        assert any(cells_per_file) and all(
            cells == sorted(cells) for cells in cells_per_file
        )
