"""Readers for line-oriented input.

A path is a text file, a directory or a glob. A path ending in ``.parquet`` is a line table instead: the same
files archived as rows of ``line_id``, ``file_name`` and ``line``. Every job accepts both.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ranking import with_global_position
from reelkin.sources import formats
from reelkin.sources.formats import LineFormat, OnMalformed
from reelkin.storage.scratch import materialize

LINE_TABLE_SCHEMA = "line_id bigint, file_name string, line string"

TEXT_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line",
)


def is_line_table(path: str) -> bool:
    """Return whether ``path`` is a Parquet line table rather than plain text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read each ``line`` with its ``file_name``. A ``line_id`` column is guaranteed only if ``numbered`` is set."""
    if is_line_table(path):
        return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)
    lines = spark.read.text(path).selectExpr(*TEXT_COLUMNS)
    return number_lines(lines) if numbered else lines


def number_lines(lines: DataFrame, per_file: bool = False) -> DataFrame:
    """Add a 1-based ``line_id`` to freshly scanned lines, either across files in name order or within each file."""
    if "line_id" in lines.columns:
        return lines
    indexed = materialize(
        lines.selectExpr("*", "monotonically_increasing_id() AS position")
    )
    partition_by = ["file_name"] if per_file else []
    numbered = with_global_position(
        indexed, ["file_name", "split_start"], "position", "line_id", partition_by
    )
    return numbered.select("line_id", "file_name", "line")


def read_records(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    on_malformed: OnMalformed = "fail",
    numbered: bool = False,
) -> DataFrame:
    """Read well-formed lines as typed records, including ``line_id`` if ``numbered`` is set."""
    records = formats.parse(
        read_lines(spark, path, numbered), line_format, on_malformed
    )
    return records if numbered else records.drop("line_id")
