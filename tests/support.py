"""Helpers for comparing Spark results with DuckDB and with plain Python values."""

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.operators import clusters, grid
from reelkin.sources.tables import LINE_TABLE_FORMATS, SCHEMAS
from reelkin.specs import build_spec_sql

STANDARD_TABLES = (*SCHEMAS, *LINE_TABLE_FORMATS)


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = STANDARD_TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def make_df(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_executed_plan(df: DataFrame) -> str:
    """Run a small query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    n_rows: int
    n_bytes: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Run a small query and return the columns and write metrics of each shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            )
            shuffles.append(
                ShuffleMetrics(set(node.schema().fieldNames()), *write_metrics)
            )
    return shuffles


def has_shuffle_after_grid_join(df: DataFrame) -> bool:
    """Return whether the executed plan of ``df`` has a shuffle downstream of its grid join."""
    plan = get_executed_plan(df)
    return "Exchange" in plan[: plan.index("Generate inline(_pack")]


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small inputs: clustered grids with many blocks and no automatic broadcast joins."""
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    previous_threshold = spark.conf.get(threshold_key)
    spark.conf.set(threshold_key, "-1")
    try:
        with patch.multiple(clusters, SMALL_JOIN_ROWS=0, PACK_ROWS=16), patch.object(
            grid, "BLOCK_ROWS", 3000
        ):
            yield
    finally:
        spark.conf.set(threshold_key, previous_threshold)


class PlanLog:
    """Event log reader that collects the nodes of every plan a session has run, including scratch writes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._read_bytes = 0
        self._steps: dict[str, set[str]] = defaultdict(set)

    def steps(self, tag: str) -> set[str]:
        """Return the names of the plan nodes that ran under a job tag."""
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with next(
            Path(self._spark.conf.get("spark.eventLog.dir")).glob("local-*")
        ).open("rb") as log:
            log.seek(self._read_bytes)
            for line in log:
                if not line.endswith(b"\n"):
                    break
                self._read_bytes += len(line)
                if b"SQLExecutionStart" in line[:100]:
                    event = json.loads(line)
                    for job_tag in event["jobTags"]:
                        self._steps[job_tag] |= _collect_node_names(
                            event["sparkPlanInfo"]
                        )
        return self._steps[tag]


def _collect_node_names(node: dict) -> set[str]:
    return {node["nodeName"]}.union(*map(_collect_node_names, node["children"]))


@contextmanager
def tagged(spark: SparkSession, tag: str) -> Iterator[None]:
    """Tag all Spark jobs that this thread submits within the context."""
    spark.sparkContext.addJobTag(tag)
    try:
        yield
    finally:
        spark.sparkContext.removeJobTag(tag)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_text(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text_files(folder: Path | str) -> list[list[str]]:
    """Return the lines of each part file in an output directory, in file name order."""
    return [
        path.read_text(encoding="utf-8").split("\n")[:-1]
        for path in sorted(Path(folder).glob("part-*"))
    ]


def text_lines(folder: Path | str) -> list[str]:
    """Return the lines of all part files in an output directory as one list, in file name order."""
    return [line for lines in read_text_files(folder) for line in lines]


def assert_matches_spec(
    result: pa.Table,
    spec_name: str,
    data_dir: str,
    tables: Iterable[str] = STANDARD_TABLES,
) -> None:
    """Assert that columns, types and rows match the SQL spec, allowing for floating-point summation error."""
    with connect_duckdb(data_dir, tables) as connection:
        expected = connection.sql(build_spec_sql(spec_name)).to_arrow_table()
    assert result.column_names == expected.column_names
    assert result.num_rows == expected.num_rows
    fields_floats_last = sorted(
        result.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    result = result.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = result[field.name]
        expected_col = expected[field.name]
        if pa.types.is_timestamp(field.type):
            expected_col = expected_col.cast(field.type)
        assert actual_col.type == expected_col.type, field.name
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
