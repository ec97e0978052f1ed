"""Large, sparse many-to-many joins, partitioned into blocks of bounded size.

In a plain grid, the replication of both sides grows with the number of blocks. Here, row keys that join to similar
sets of column keys share a block, which receives only the right-side rows they need. The number of blocks can
therefore scale with the join, and the number of replicated rows never exceeds the join's output size.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators import grid
from reelkin.operators.grid import Grid, sort_within_blocks, flag_marker_rows
from reelkin.operators.joins import lookup_join
from reelkin.operators.packing import deduplicate_table, pack_by_key
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize, materialize_narrow

# Clustering is not worth its planning overhead for joins within these output and replication row limits.
SMALL_JOIN_ROWS = 25_000_000
MAX_REPLICATED_ROWS = 4_000_000
# Nor is it worthwhile for dense joins, which output at least this many rows per row replicated by a plain grid.
DENSE_JOIN_FANOUT = 32
# Each block combines at least this many cluster fragments, which balances block sizes.
PIECES_PER_BLOCK = 4
# Cost of replicating a left row relative to a right row. Right rows are cheaper because they are shuffled in arrays.
LEFT_ROW_COST = 8
# Approximate maximum number of right-side rows packed into one array.
PACK_ROWS = 16_384
# Broadcast the slice counts of up to this many sliced join keys (about 10 MB) to avoid shuffling the right side.
BROADCAST_WIDTHS = 2**18


def choose_grid(
    left: DataFrame, right: DataFrame, on: str, row_key: str, column_key: str
) -> "AnyGrid":
    """Choose a grid from the input row counts: plain for small or dense joins, clustered otherwise."""
    key_stats = materialize_narrow(_compute_key_stats(left, right, on, column_key))
    row_counts = key_stats.selectExpr(
        "sum(double(_n_left) * _n_right)", "sum(_n_left)", "sum(_n_right)"
    )
    n_joined, n_left, n_right = row_counts.fillna(0).first()
    plain_grid = Grid.of(left.sparkSession, row_key, column_key).stretched(
        n_joined, n_right, n_right
    )
    n_replicated = n_left * plain_grid.n_columns + n_right * plain_grid.n_rows
    if (
        n_joined <= SMALL_JOIN_ROWS
        and n_right <= grid.COLUMN_ROWS
        and min(n_joined, n_replicated) <= MAX_REPLICATED_ROWS
    ):
        return plain_grid
    if n_joined >= DENSE_JOIN_FANOUT * n_replicated and n_right > grid.COLUMN_ROWS:
        return Grid.fitted_to(left, right, on, row_key, column_key)
    return ClusteredGrid(left, key_stats, on, row_key, column_key, n_joined, n_right)


class ClusteredGrid:
    """Assigns each row key ``_span`` consecutive blocks, starting at ``_first``, and hashes its column keys over them.

    Row keys are clustered by the MinHash of the column keys they join to, which affects replication but never the
    result. A large cluster is split by rows and by columns, in the ratio that minimizes replication. A skewed row key
    that would exceed the block size on its own gets a correspondingly larger span.
    """

    def __init__(
        self,
        left: DataFrame,
        key_stats: DataFrame,
        on: str,
        row_key: str,
        column_key: str,
        n_joined: float,
        n_right: int,
    ):
        self.row_key = row_key
        self.column_key = column_key
        n_tasks = parallelism(left.sparkSession)
        self.n_blocks = max(n_tasks, math.ceil(2 * n_joined / grid.BLOCK_ROWS))
        self._n_packers = max(n_tasks, math.ceil(2 * n_right / grid.COLUMN_ROWS))
        self._long_keys = key_stats.selectExpr(
            on, f"{_next_power_of_two(f'_n_right / {PACK_ROWS}')} AS _width"
        )
        self._reached: list[DataFrame] = []

        block_rows = max(1, math.ceil(n_joined / self.n_blocks))
        size_exprs = (
            "sum(_n_right) AS _load",
            "sum(_n_right / _n_left) AS _right_share",
            "count(*) AS _n_left",
        )
        row_key_stats = materialize_narrow(
            lookup_join(left.select(row_key, on), key_stats, on, "inner")
            .groupBy(row_key)
            .agg(F.expr("min(_cluster) AS _cluster"), *map(F.expr, size_exprs))
        )
        n_pieces = f"sum(_load) / {block_rows} * {PIECES_PER_BLOCK}"
        n_columns = f"least({n_pieces}, sqrt({n_pieces} * sum(_right_share) / sum(_n_left) / {LEFT_ROW_COST}))"
        large_clusters = (
            row_key_stats.groupBy("_cluster")
            .agg(
                F.expr(f"{n_pieces} AS _pieces"),
                F.expr(f"{_next_power_of_two(f'{n_columns} / 1.5')} AS _columns"),
            )
            .filter("_pieces > 1")
        )
        offset = f"coalesce(pmod(xxhash64({row_key}), ceil(_pieces / _columns)) * _columns, 0)"
        span = f"greatest(_columns, {_next_power_of_two(f'_load / {block_rows}')})"
        self._homes = materialize_narrow(
            lookup_join(row_key_stats, large_clusters, "_cluster").selectExpr(
                row_key,
                f"int(pmod(hash(_cluster) + {offset}, {self.n_blocks})) AS _first",
                f"least({span}, {1 << (self.n_blocks.bit_length() - 1)}) AS _span",
            )
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: str,
        markers: DataFrame | None = None,
        mark_left: bool = False,
    ) -> DataFrame:
        """Like ``Grid.join``, but limited to the non-null row keys present in the join this grid was planned for."""
        value_columns = [column for column in right.columns if column != on]
        left_blocks, packs = self._deal(left, right, on, markers)
        left_blocks = left_blocks.repartitionById(self.n_blocks, "block")
        if mark_left:
            duplicated = left_blocks.selectExpr(
                "*", "explode(array(false, true)) AS _own"
            )
            marker_columns = {
                on: F.expr(f"IF(_own, NULL, {on})"),
                "_mark": F.expr(f"IF(_own, {_mark(left_blocks, on)}, NULL)"),
            }
            left_blocks = duplicated.withColumns(marker_columns).drop("_own")
        has_markers = "_mark" in left_blocks.columns
        zipped = packs.selectExpr(
            on, "block", "_slice", f"arrays_zip({', '.join(value_columns)}) AS _pack"
        )
        joined = (
            sort_within_blocks(left_blocks, self.row_key, on)
            .join(
                zipped.hint("shuffle_hash"),
                [on, "block"],
                "left" if has_markers else "inner",
            )
            .filter(f"_slice IS NULL OR block = {self._block('_slice')}")
            .selectExpr(
                *left_blocks.drop("_first", "_span").columns, "inline_outer(_pack)"
            )
        )
        return flag_marker_rows(joined, self.column_key) if has_markers else joined

    def map_blocks(
        self,
        left: DataFrame,
        right: DataFrame,
        on: str,
        markers: DataFrame | None,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        attributes: DataFrame | None = None,
        mark_left: bool = False,
    ) -> DataFrame:
        """Cogroup both sides by block and apply a ``function`` that joins and aggregates them into rows of ``schema``.

        The first table holds the left rows and the marker rows, whose column key is in ``_mark``. The second holds
        the right side as one array per column. A left row matches the arrays with its join key for which
        ``_slice % _span = _line``.
        If ``attributes`` (one row per column key) is given, the first table also includes the rows the block needs.
        If ``mark_left`` is set, each left row gets its join key as its ``_mark``.
        """
        left_blocks, packs = self._deal(left, right, on, markers)
        if attributes is not None:
            block_attributes = lookup_join(
                self._reached[-1], attributes, self.column_key, "inner"
            )
            left_blocks = left_blocks.unionByName(
                block_attributes, allowMissingColumns=True
            )
        left_blocks = left_blocks.withColumn(
            "_line", F.expr(f"pmod(block - _first, {self.n_blocks})")
        ).drop("_first")
        left_blocks = left_blocks.repartitionById(self.n_blocks, "block")
        if mark_left:
            left_blocks = left_blocks.withColumn(
                "_mark", F.expr(_mark(left_blocks, on))
            )
        return (
            left_blocks.groupBy("block")
            .cogroup(packs.groupBy("block"))
            .applyInArrow(function, schema)
        )

    def attach(self, joined: DataFrame, attributes: DataFrame) -> DataFrame:
        """Like ``Grid.attach``. Only ``attributes`` is shuffled, with each row sent to the blocks that need it."""
        keys = [
            key for key in (self.row_key, self.column_key) if key in attributes.columns
        ]
        if "block" not in attributes.columns:
            if keys == [self.row_key]:
                routed = self._spread(self._house(attributes))
            elif keys == [self.column_key]:
                block_keys = reduce(DataFrame.union, self._reached)
                routed = lookup_join(
                    block_keys.distinct() if len(self._reached) > 1 else block_keys,
                    attributes,
                    keys,
                    "inner",
                )
            else:
                routed = self._place_pairs(attributes)
            attributes = routed.drop("_first", "_span").repartitionById(
                self.n_blocks, "block"
            )
        return joined.join(
            attributes.hint("shuffle_hash" if len(keys) == 1 else "merge"),
            [*keys, "block"],
            "left",
        )

    def _deal(
        self, left: DataFrame, right: DataFrame, on: str, markers: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the left and marker rows with their ``block``, and the packed right side partitioned by block."""
        with_spans = materialize_narrow(self._house(left))
        packs = self._route_packs(
            with_spans, right, on, [column for column in right.columns if column != on]
        )
        self._reached.append(_distinct_keys_per_block(packs, self.column_key))

        left_blocks = self._spread(with_spans)
        if markers is not None:
            pairs = self._place_pairs(
                markers.select(self.row_key, self.column_key).distinct()
            )
            left_blocks = left_blocks.unionByName(
                pairs.withColumnRenamed(self.column_key, "_mark"),
                allowMissingColumns=True,
            )
        return left_blocks, packs

    def _route_packs(
        self, with_spans: DataFrame, right: DataFrame, on: str, value_columns: list[str]
    ) -> DataFrame:
        """Pack the right side into arrays, with one row per join key, column key ``_slice`` and target ``block``.

        A join key has at least as many slices as the span of any row key that joins to it. Both are powers of two,
        so each slice maps to exactly one block of that span.

        Spark pushes a join's null filters below this shuffle. Applying them here keeps the exchange identical for
        every consumer of the packs, so it runs only once.
        """
        slice_counts = materialize(
            with_spans.selectExpr(on, "_span AS _width")
            .union(self._long_keys)
            .filter("_width > 1")
            .groupBy(on)
            .agg(F.expr("max(_width) AS _width"))
        )
        if slice_counts.count() <= BROADCAST_WIDTHS:
            slice_counts = F.broadcast(slice_counts)
        routes = (
            lookup_join(
                with_spans.select(on, "_first", "_span").distinct(), slice_counts, on
            )
            .selectExpr("*", "explode(sequence(0, coalesce(_width, 1) - 1)) AS _slice")
            .selectExpr(on, "_slice", f"{self._block('_slice')} AS _blocks")
        )
        slice_expr = f"int(pmod({self._column_hash}, coalesce(_width, 1))) AS _slice"
        sliced = lookup_join(right, slice_counts, on).selectExpr(
            on, *value_columns, slice_expr
        )
        return (
            pack_by_key(
                sliced, routes, [on, "_slice"], self.column_key, self._n_packers
            )
            .selectExpr(on, "_slice", *value_columns, "explode(_blocks) AS block")
            .filter(f"{on} IS NOT NULL AND block IS NOT NULL")
            .repartitionById(self.n_blocks, "block")
        )

    @property
    def _column_hash(self) -> str:
        return f"xxhash64({self.column_key}, 1)"

    def _block(self, offset_expr: str) -> str:
        return f"(_first + int(pmod({offset_expr}, _span))) % {self.n_blocks}"

    def _house(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._homes, self.row_key, "inner")

    def _spread(self, with_spans: DataFrame) -> DataFrame:
        replicated = with_spans.selectExpr(
            "*", "explode(sequence(0, _span - 1)) AS _line"
        )
        return replicated.selectExpr(
            *with_spans.columns, f"{self._block('_line')} AS block"
        )

    def _place_pairs(self, pairs: DataFrame) -> DataFrame:
        return self._house(pairs).selectExpr(
            "*", f"{self._block(self._column_hash)} AS block"
        )


AnyGrid = Grid | ClusteredGrid


def _compute_key_stats(
    left: DataFrame, right: DataFrame, on: str, column_key: str
) -> DataFrame:
    """Compute each join key's row count on both sides and the MinHash of its column keys.

    Each task shuffles one partial aggregate per key it sees, and both the task count and the key count grow with
    the input. Each side is therefore coalesced to one partition per core.
    """
    n_cores = left.sparkSession.sparkContext.defaultParallelism
    left_keys = left.selectExpr(on, "int(NULL) AS _hash")
    right_keys = right.selectExpr(on, f"hash({column_key})")
    agg_exprs = (
        "count_if(_hash IS NULL) AS _n_left",
        "count(_hash) AS _n_right",
        "min(_hash) AS _cluster",
    )
    return (
        left_keys.coalesce(n_cores)
        .union(right_keys.coalesce(n_cores))
        .groupBy(on)
        .agg(*map(F.expr, agg_exprs))
    )


def _mark(left_blocks: DataFrame, on: str) -> str:
    """Return SQL for a marker row's column key or a left row's join key.

    This relies on a row key's left rows being replicated to every block in its span.
    """
    return f"coalesce(_mark, {on})" if "_mark" in left_blocks.columns else on


def _distinct_keys_per_block(packs: DataFrame, column_key: str) -> DataFrame:
    """Return the distinct column keys in the packs of each ``block``.

    Reading every column of ``packs`` lets Spark reuse their shuffle. Selecting one column would recompute it.
    """

    def deduplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_tables = []
        for batch in batches:
            blocks = batch["block"].take(pc.list_parent_indices(batch[column_key]))
            key_tables.append(
                deduplicate_table(
                    pa.table({"block": blocks, column_key: batch[column_key].flatten()})
                )
            )
        if key_tables:
            yield from deduplicate_table(pa.concat_tables(key_tables)).to_batches()

    key_type = packs.schema[column_key].dataType.elementType.simpleString()
    return packs.mapInArrow(deduplicate_keys, f"block int, {column_key} {key_type}")


def _next_power_of_two(value_expr: str) -> str:
    return f"shiftleft(1, int(ceil(log2(greatest({value_expr}, 1)))))"
