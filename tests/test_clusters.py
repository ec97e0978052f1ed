import pytest

from reelkin.operators import clusters, grid
from reelkin.operators.clusters import ClusteredGrid, choose_grid
from reelkin.operators.scoring import compute_candidate_terms
from tests.support import as_if_large, rows, collect_shuffle_metrics


def test_clustered_join_matches_inner_join_and_spreads_hot_row_key(spark):
    left_df = spark.range(400).selectExpr("id % 19 AS key", "IF(id < 250, 0, id) AS x")
    right_df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, id % 17) AS key", "id % 211 AS y", "id AS value"
    )
    markers_df = spark.range(30).selectExpr("0L AS x", "id * 9 AS y")
    with as_if_large(spark):
        clustered_grid = choose_grid(left_df, right_df, "key", "x", "y")
        joined_rows = clustered_grid.join(
            left_df, right_df, "key", markers_df
        ).collect()
    assert isinstance(clustered_grid, ClusteredGrid)
    matches = [
        (row.key, row.x, row.y, row.value) for row in joined_rows if not row.marked
    ]
    assert sorted(matches) == rows(left_df.join(right_df, "key"))
    assert sorted((row.x, row.y) for row in joined_rows if row.marked) == rows(
        markers_df
    )
    assert len({(row.x, row.y, row.block) for row in joined_rows}) == len(
        {(row.x, row.y) for row in joined_rows}
    )
    assert len({row.block for row in joined_rows if row.x == 0}) >= 4


def test_block_size_stays_bounded_with_many_terms(spark, monkeypatch):
    ratings_df = spark.range(4000).selectExpr(
        "id DIV 2 AS user_id", "id AS item_id", "1D AS rating"
    )
    model_df = spark.range(40_000).selectExpr(
        "id DIV 10 item_a", "id DIV 100 * 10 + id % 10 item_b", "1L n", "9L total"
    )
    monkeypatch.setattr(clusters, "SMALL_JOIN_ROWS", 0)
    monkeypatch.setattr(grid, "BLOCK_ROWS", 1000)
    block_sizes = [
        n
        for _, n in rows(
            compute_candidate_terms(ratings_df, model_df).groupBy("block").count()
        )
    ]
    assert (
        sum(block_sizes) == 40_000
        and sum(block_sizes) / len(block_sizes) < 600
        and max(block_sizes) < 1500
    )


def test_dense_join_uses_unclustered_grid(spark, monkeypatch):
    monkeypatch.setattr(grid, "COLUMN_ROWS", 400)
    left_df, right_df = (
        spark.range(600).selectExpr("id % 2 AS key", f"id DIV 2 AS {name}")
        for name in "xy"
    )
    selected_grid = choose_grid(left_df, right_df, "key", "x", "y")
    assert (
        isinstance(selected_grid, grid.Grid)
        and selected_grid.join(left_df, right_df, "key").count() == 2 * 300 * 300
    )


def test_join_size_estimation_shuffles_few_rows_per_key_regardless_of_partitioning(
    spark, monkeypatch
):
    left_df = spark.range(100).selectExpr("id AS key", "id AS x")
    right_df = spark.range(4000, numPartitions=40).selectExpr(
        "id % 100 AS key", "id AS y"
    )
    shuffles = []

    def record_shuffles(df):
        shuffles.extend(collect_shuffle_metrics(df))
        return df

    monkeypatch.setattr(clusters, "materialize_narrow", record_shuffles)
    choose_grid(left_df, right_df, "key", "x", "y")
    assert (
        0
        < sum(shuffle.n_rows for shuffle in shuffles)
        <= 100 * (1 + spark.sparkContext.defaultParallelism)
    )


@pytest.mark.parametrize("few_widths", [True, False])
def test_right_side_avoids_row_level_shuffle_when_few_keys_are_sliced(
    spark, monkeypatch, few_widths
):
    left_df = spark.range(40).selectExpr("id % 19 AS key", "id AS x")
    right_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, id % 17) AS key", "id AS y", "id AS value"
    )
    if not few_widths:
        monkeypatch.setattr(clusters, "BROADCAST_WIDTHS", 0)
    with as_if_large(spark):
        joined_df = (
            choose_grid(left_df, right_df, "key", "x", "y")
            .join(left_df, right_df, "key")
            .select("key", "x", "y", "value")
        )
        assert (
            {"key", "y", "value"}
            not in [shuffle.columns for shuffle in collect_shuffle_metrics(joined_df)]
        ) == few_widths
        assert rows(joined_df) == rows(left_df.join(right_df, "key"))
