"""Many-to-many joins partitioned by output keys instead of the join key, as in block matrix multiplication."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize

# Up to this replication factor, replicating every row is cheaper than computing which replicas are needed.
BLIND_COPIES = 8
# Approximate maximum number of narrow rows (about 100 MB) for a grid column to be held in memory.
COLUMN_ROWS = 2_000_000
# A block that produces many more joined rows than this is likely to spill during aggregation.
BLOCK_ROWS = 10_000_000
# To meet both limits, a grid may have about this many times the columns or blocks of the near-square grid.
MAX_STRETCH = 8


@dataclass(frozen=True)
class Grid:
    """A 2D join partitioner: the left ``row_key`` selects a grid row and the right ``column_key`` a grid column.

    Each block of the grid is one task, which has two effects. First, a hot join key is spread over the whole
    grid, and a hot row or column key over a whole grid row or column. Second, all joined rows with the same row
    and column key are produced in one task, so grouping by ``block`` and those keys needs no shuffle. Only the
    inputs are shuffled, not the much larger join output.
    """

    n_rows: int
    n_columns: int
    row_key: str
    column_key: str
    right_in_memory: bool = False

    @classmethod
    def of(cls, spark: SparkSession, row_key: str, column_key: str) -> "Grid":
        """Create a near-square grid with about one block per shuffle partition.

        Its join can spill to disk, so it works for inputs of any size.
        """
        n_partitions = parallelism(spark)
        n_rows = math.isqrt(n_partitions)
        return cls(n_rows, n_partitions // n_rows, row_key, column_key)

    @classmethod
    def fitted_to(
        cls, left: DataFrame, right: DataFrame, on: str, row_key: str, column_key: str
    ) -> "Grid":
        """Create a grid sized for one join from the row counts of its inputs.

        The grid has enough columns for each to hold its partition of ``right`` in memory, and enough rows to keep
        the blocks small. If that would take too many columns, or one key is too large for a column, the blocks
        stay just as small but use a sort-merge join. The column count grows in powers of two, so larger inputs
        never get fewer blocks.
        """
        base_grid = cls.of(right.sparkSession, row_key, column_key)
        return base_grid.stretched(*_compute_join_stats(left, right, on, column_key))

    def stretched(self, n_joined: float, n_right: int, max_key_rows: int) -> "Grid":
        """Return this grid scaled up for the row counts of the join, its right side and its largest column key."""
        required_columns = max(math.ceil(n_right / COLUMN_ROWS), min(2, self.n_columns))
        n_columns = (
            1 << (min(required_columns, MAX_STRETCH * self.n_columns) - 1).bit_length()
        )
        n_blocks = min(
            max(n_joined / BLOCK_ROWS, self.n_blocks), MAX_STRETCH * self.n_blocks
        )
        n_rows = max(math.ceil(n_blocks / n_columns), self.n_rows)
        fits_in_memory = required_columns <= n_columns and max_key_rows <= COLUMN_ROWS
        return replace(
            self, n_rows=n_rows, n_columns=n_columns, right_in_memory=fits_in_memory
        )

    @property
    def n_blocks(self) -> int:
        """The number of blocks, which is also the number of tasks."""
        return self.n_rows * self.n_columns

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: str,
        markers: DataFrame | None = None,
        mark_left: bool = False,
    ) -> DataFrame:
        """Inner-join both sides, adding a ``block`` column by which the result is partitioned.

        ``markers`` holds (row key, column key) pairs. Each is added to its block as a marker row with
        ``marked`` true and nulls elsewhere, so that an aggregation can use them without a second join.
        With ``mark_left``, each left row's (row key, join key) pair is also added as a marker, at least once.
        """
        if mark_left:
            left_markers = left.selectExpr(self.row_key, f"{on} AS {self.column_key}")
            markers = (
                left_markers
                if markers is None
                else left_markers.union(markers.select(*left_markers.columns))
            )
        left, right = self._address(
            left, self._pack(right, on) if self.right_in_memory else right, on
        )
        how = "inner" if markers is None else "left"
        if markers is not None:
            block_expr = self._block(self._row, self._column)
            markers = markers.select(self.row_key, self.column_key).distinct()
            markers = markers.selectExpr(
                self.row_key, f"{self.column_key} AS _mark", block_expr
            )
            left = left.unionByName(markers, allowMissingColumns=True)
        left, right = (
            side.repartitionById(self.n_blocks, "block") for side in (left, right)
        )
        if self.right_in_memory:
            joined = self._probe_packs(left, right, on, how)
        else:
            joined = left.join(right.hint("merge"), [on, "block"], how)
        return joined if markers is None else flag_marker_rows(joined, self.column_key)

    def attach(self, joined: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a result of ``join``, or an aggregate of it, with ``lookup_df``.

        ``lookup_df`` has one row per row key, column key or both. If it has a ``block`` column, it comes from
        another join on this grid and is already co-partitioned.
        """
        keys = [
            key
            for key in (self.row_key, self.column_key, "block")
            if key in lookup_df.columns
        ]
        return (
            joined.join(lookup_df.hint("merge"), keys, "left")
            if "block" in keys
            else lookup_join(joined, lookup_df, keys)
        )

    def join_cells(self, joined: DataFrame, cells: DataFrame) -> DataFrame:
        """Join the result of ``join`` with ``cells`` on both keys. Only the cells are shuffled, each to one block."""
        partitioned = cells.selectExpr(
            "*", self._block(self._row, self._column)
        ).repartitionById(self.n_blocks, "block")
        return joined.join(
            partitioned.hint("merge"), [self.row_key, self.column_key, "block"]
        )

    @property
    def _row(self) -> str:
        return f"int(pmod(xxhash64({self.row_key}), {self.n_rows}))"

    @property
    def _column(self) -> str:
        return f"int(pmod(xxhash64({self.column_key}, 1), {self.n_columns}))"

    def _block(self, row_expr: str, column_expr: str) -> str:
        return f"{row_expr} * {self.n_columns} + {column_expr} AS block"

    def _address(
        self, left: DataFrame, right: DataFrame, on: str
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate left rows across their grid row and right rows across their grid column, adding ``block``."""
        if max(self.n_rows, self.n_columns) <= BLIND_COPIES:
            left_replicas = left.selectExpr(
                "*", f"explode(sequence(0, {self.n_columns - 1})) AS _line"
            )
            right_replicas = right.selectExpr(
                "*", f"explode(sequence(0, {self.n_rows - 1})) AS _line"
            )
        else:
            left = materialize(left)
            right = materialize(right)
            left_replicas = _replicate_to_grid_lines(left, right, on, self._column)
            right_replicas = _replicate_to_grid_lines(right, left, on, self._row)
        return (
            left_replicas.selectExpr(*left.columns, self._block(self._row, "_line")),
            right_replicas.selectExpr(
                *right.columns, self._block("_line", self._column)
            ),
        )

    def _pack(self, right: DataFrame, on: str) -> DataFrame:
        """Collect rows into one array per join key and grid column, which is cheaper to replicate than single rows.

        One of the array's column keys is kept as a top-level column, so that the array can be assigned to blocks.
        """
        value_columns = ", ".join(column for column in right.columns if column != on)
        return (
            right.selectExpr("*", f"{self._column} AS _column")
            .repartition(parallelism(right.sparkSession), on, "_column")
            .groupBy(on, "_column")
            .agg(
                F.expr(f"collect_list(struct({value_columns})) AS _pack"),
                F.min(self.column_key).alias(self.column_key),
            )
            .drop("_column")
        )

    def _probe_packs(
        self, left: DataFrame, packed_right: DataFrame, on: str, how: str
    ) -> DataFrame:
        """Hash-join with the packed arrays as the build side, streaming the left side in row key order.

        A downstream aggregation then processes its groups one row key at a time, which improves cache locality.
        """
        left = sort_within_blocks(left, self.row_key, on)
        joined = left.join(
            packed_right.drop(self.column_key).hint("shuffle_hash"), [on, "block"], how
        )
        return joined.selectExpr(*left.columns, "inline_outer(_pack)")


def sort_within_blocks(left: DataFrame, row_key: str, on: str) -> DataFrame:
    """Sort each block of the streamed side of a hash join."""
    # Spark eliminates a sort that directly feeds a join; the no-op explode between them prevents that.
    return left.sortWithinPartitions(row_key).withColumn(on, F.explode(F.array(on)))


def flag_marker_rows(joined: DataFrame, column_key: str) -> DataFrame:
    """Flag the marker rows of a left join as ``marked``, and drop all other unmatched rows."""
    column_exprs = {
        column_key: F.coalesce(column_key, "_mark"),
        "marked": F.expr("_mark IS NOT NULL"),
    }
    return (
        joined.withColumns(column_exprs)
        .filter(f"{column_key} IS NOT NULL")
        .drop("_mark")
    )


def _compute_join_stats(
    left: DataFrame, right: DataFrame, on: str, column_key: str
) -> tuple[float, int, int]:
    """Count the rows in the join output, in ``right``, and for its most frequent column key, in a single job."""
    keys = (
        left.selectExpr(f"{on} AS key", "'left' AS role")
        .union(right.selectExpr(on, "'right'"))
        .union(right.selectExpr(column_key, "'column'"))
    )
    counts = keys.groupBy("key").agg(
        *(
            F.expr(f"count_if(role = '{r}') AS n_{r}")
            for r in ("left", "right", "column")
        )
    )
    return tuple(
        counts.selectExpr(
            "sum(double(n_left) * n_right)", "sum(n_right)", "max(n_column)"
        )
        .fillna(0)
        .first()
    )


def _replicate_to_grid_lines(
    df: DataFrame, other_df: DataFrame, on: str, other_line_expr: str
) -> DataFrame:
    """Replicate each row only to the grid rows or columns (``_line``) where ``other_df`` has a matching join key."""
    lines = other_df.selectExpr(on, f"{other_line_expr} AS _line").distinct()
    lines_by_key = materialize(
        lines.groupBy(on).agg(F.expr("collect_list(_line) AS _lines"))
    )
    return lookup_join(df, lines_by_key, on).selectExpr(
        *df.columns, "explode(_lines) AS _line"
    )
