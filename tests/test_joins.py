import pytest

from reelkin.operators import grid
from reelkin.operators.grid import Grid
from reelkin.operators.joins import lookup_join
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def sides(spark):
    """Return two skewed DataFrames in which about a third of the rows have join key 0."""
    left_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, id % 17) AS key", "id % 50 AS x"
    )
    right_df = spark.range(240).selectExpr(
        "IF(id % 3 = 0, 0, id % 23) AS key", "id % 41 AS y", "id AS value"
    )
    return left_df, right_df


@pytest.mark.parametrize("in_memory", [False, True])
@pytest.mark.parametrize("shape", [(1, 1), (2, 3), (grid.BLIND_COPIES + 1, 2)])
def test_grid_join_matches_inner_join(sides, shape, in_memory):
    left_df, right_df = sides
    joined_df = Grid(*shape, "x", "y", in_memory).join(left_df, right_df, "key")
    assert rows(joined_df.select("key", "x", "y", "value")) == rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("in_memory", [False, True])
def test_marker_rows_are_colocated_with_their_cell(spark, sides, in_memory):
    markers_df = spark.range(120).selectExpr("id % 60 AS x", "id % 60 AS y")
    joined_df = Grid(2, 3, "x", "y", in_memory).join(*sides, "key", markers_df)
    assert rows(joined_df.filter("marked").select("x", "y")) == rows(
        markers_df.distinct()
    )
    assert (
        joined_df.filter("NOT marked").count() == sides[0].join(sides[1], "key").count()
    )
    assert (
        joined_df.select("x", "y", "block").distinct().count()
        == joined_df.select("x", "y").distinct().count()
    )


def test_grid_spreads_hot_key_across_blocks(spark, sides):
    joined_df = Grid.of(spark, "x", "y").join(*sides, "key")
    block_sizes = [count for _, count in rows(joined_df.groupBy("block").count())]
    assert max(block_sizes) < 0.4 * sum(block_sizes)


@pytest.mark.parametrize(
    ("limit", "column_key", "expected"),
    [
        (1000, "y", (2, True)),
        (50, "y", (8, True)),
        (10, "y", (16, False)),
        (50, "key", (8, False)),
    ],
)
def test_right_side_is_held_in_memory_only_within_size_limit(
    sides, monkeypatch, limit, column_key, expected
):
    monkeypatch.setattr(grid, "COLUMN_ROWS", limit)
    sized_grid = Grid.fitted_to(*sides, "key", "x", column_key)
    assert (sized_grid.n_columns, sized_grid.right_in_memory) == expected


def test_large_join_uses_more_blocks(sides, monkeypatch):
    monkeypatch.setattr(grid, "BLOCK_ROWS", 500)
    left_df, right_df = sides
    assert (
        Grid.fitted_to(left_df, right_df, "key", "x", "y").n_blocks
        >= left_df.join(right_df, "key").count() / 500
    )


def test_block_count_never_decreases_with_join_size():
    sizes = [int(1.2**step) for step in range(160)]
    for fan_out in (1, 30, 3000):
        grids = [
            Grid(14, 14, "x", "y").stretched(size * fan_out, size, size // 200)
            for size in sizes
        ]
        block_counts = [sized_grid.n_blocks for sized_grid in grids]
        assert (
            block_counts == sorted(block_counts)
            and block_counts[-1] >= grid.MAX_STRETCH * 14 * 14
        )
        assert grids[0].right_in_memory and not grids[-1].right_in_memory


def test_join_cells_does_not_reshuffle_grid_join_output(spark, sides):
    square_grid = Grid.of(spark, "x", "y")
    cells_df = spark.range(400).selectExpr("id % 20 AS x", "id DIV 20 AS y", "id AS n")
    joined_df = square_grid.join_cells(
        square_grid.join(*sides, "key"), cells_df
    ).select("key", "value", "n")
    assert rows(joined_df) == rows(
        sides[0]
        .join(sides[1], "key")
        .join(cells_df, ["x", "y"])
        .select("key", "value", "n")
    )
    assert get_executed_plan(joined_df).split("Initial Plan")[0].count("Exchange") == 3


def test_aqe_splits_skewed_partition_in_lookup_join(spark, configured):
    events_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with configured(skew_join_conf):
        joined_df = (
            lookup_join(events_df, events_df.groupBy("key").count(), "key")
            .groupBy("key")
            .max("payload", "count")
        )
        assert "skew=true" in get_executed_plan(joined_df)
