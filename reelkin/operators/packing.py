"""Pack narrow rows into arrays, which shuffle much faster and take about half the bytes."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows that a task converts to arrays at a time.
STRETCH_ROWS = 2**20


def pack_by_key(
    df: DataFrame, routes: DataFrame, keys: list[str], sort_column: str, n_tasks: int
) -> DataFrame:
    """Return one row per value of ``keys`` present in both inputs, with all other columns collected into arrays.

    The arrays from ``df`` are sorted by ``sort_column``, so that similar arrays compress well. ``routes`` is
    deduplicated. Each of the ``n_tasks`` tasks holds its partition of both inputs in memory.
    """

    def pack_partition(payloads: pa.Table, route_table: pa.Table) -> pa.Table:
        if not len(payloads):
            return pa.table({})
        rows = pa.concat_tables(
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in payloads["_rows"]
        )
        packed = _group_into_lists(rows.combine_chunks().sort_by(sort_column), keys)
        route_table = _group_into_lists(
            deduplicate_table(route_table.drop_columns("_task")), keys
        )
        matches = _index_keys(packed, keys).join(
            _index_keys(route_table, keys, "_way"),
            keys,
            join_type="inner",
            use_threads=False,
        )
        matches = matches.sort_by("_row")
        packed = packed.take(matches["_row"])
        route_table = route_table.drop_columns(keys).take(matches["_way"])
        return pa.table(
            [*packed.columns, *route_table.columns],
            [*packed.column_names, *route_table.column_names],
        )

    task_expr = f"int(pmod(xxhash64({', '.join(keys)}), {n_tasks})) AS _task"
    routes = routes.withColumns(
        {key: routes[key].cast(df.schema[key].dataType) for key in keys}
    )
    sides = _serialize_by_task(
        df.selectExpr("*", task_expr), keys[0]
    ), routes.selectExpr("*", task_expr)
    grouped_payloads, grouped_routes = (
        side.repartitionById(n_tasks, "_task").groupBy("_task") for side in sides
    )
    key_fields = [f"{name} {dtype}" for name, dtype in df.select(*keys).dtypes]
    return grouped_payloads.cogroup(grouped_routes).applyInArrow(
        pack_partition,
        ", ".join(key_fields + _array_fields(df, keys) + _array_fields(routes, keys)),
    )


def deduplicate_table(table: pa.Table) -> pa.Table:
    """Remove duplicate rows from an Arrow table within a task."""
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _serialize_by_task(df: DataFrame, sort_column: str) -> DataFrame:
    """Serialize each chunk of ``df`` into one compressed Arrow table per ``_task``.

    The larger the input, the fewer ids repeat within a chunk, and Spark's default codec only compresses repeats.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            sorted_chunk = chunk.sort_by(sort_column).sort_by("_task")
            task_ids, offsets, lengths = np.unique(
                sorted_chunk["_task"].to_numpy(), return_index=True, return_counts=True
            )
            task_tables = map(
                sorted_chunk.drop_columns("_task").slice, offsets, lengths
            )
            yield pa.record_batch(
                {
                    "_task": task_ids,
                    "_rows": [_compress_table(table) for table in task_tables],
                }
            )

    return df.mapInArrow(serialize_batches, "_task int, _rows binary")


def _compress_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= STRETCH_ROWS:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending).combine_chunks()


def _array_fields(df: DataFrame, keys: list[str]) -> list[str]:
    return [f"{name} array<{dtype}>" for name, dtype in df.dtypes if name not in keys]


def _index_keys(
    table: pa.Table, keys: list[str], index_column: str = "_row"
) -> pa.Table:
    return table.select(keys).append_column(
        index_column, pa.array(np.arange(len(table)))
    )


def _group_into_lists(table: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and collect the other columns into lists, preserving row order."""
    groups = (
        _index_keys(table, keys)
        .group_by(keys, use_threads=False)
        .aggregate([("_row", "list")])
    )
    row_indices = groups["_row_list"].combine_chunks()
    values = table.drop_columns(keys).take(row_indices.flatten())
    list_columns = (
        pa.ListArray.from_arrays(row_indices.offsets, column.combine_chunks())
        for column in values.columns
    )
    return pa.table(
        [*groups.select(keys).columns, *list_columns], [*keys, *values.column_names]
    )
