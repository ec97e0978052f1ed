"""Data quality checks to run on input files before launching an expensive job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.sources import formats
from reelkin.sources.formats import LineFormat
from reelkin.sources.tables import LINE_TABLE_FORMATS, DataCatalog
from reelkin.sources.text import read_lines
from reelkin.storage.scratch import tidy


def audit_files(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Count the total, malformed and blank numbered ``lines`` per file, and report the first malformed line."""
    parsed = formats.add_parsed_record(lines, line_format).withColumn(
        "blank", formats.trim_whitespace(F.col("line")) == ""
    )
    # Pre-aggregate valid lines into counts. Selecting the first malformed line's text requires a sort-based
    # aggregate, which then only has to process those counts and the malformed lines.
    grouped = parsed.groupBy(
        "file_name",
        "blank",
        F.expr("IF(record IS NULL, struct(line_id, line), NULL) AS fault"),
    )
    return (
        grouped.count()
        .groupBy("file_name")
        .agg(
            F.expr("sum(count) AS n_lines"),
            F.expr("count(fault) AS n_malformed"),
            F.expr("count_if(blank) AS n_blank"),
            F.expr("min(fault).line_id AS first_bad_line_id"),
            F.expr("min(fault).line AS first_bad_line"),
        )
    )


def audit_matrix(cells: DataFrame) -> DataFrame:
    """Report each item's row and column totals, diagonal value, and counts of duplicate and asymmetric cells.

    Cells ``(a, b)`` and ``(b, a)`` are aggregated under the same key, so checking symmetry needs no self-join.
    """
    pairs = cells.groupBy(
        F.expr("least(item_a, item_b) AS low"),
        F.expr("greatest(item_a, item_b) AS high"),
    ).agg(
        F.expr("sum(IF(item_a <= item_b, n, 0)) AS up"),
        F.expr("sum(IF(item_a >= item_b, n, 0)) AS down"),
        F.expr("count_if(item_a <= item_b) AS up_lines"),
        F.expr("count_if(item_a >= item_b) AS down_lines"),
    )
    low_struct = (
        "struct(low AS item_id, up AS in_row, down AS in_column, up_lines AS n_lines)"
    )
    high_struct = "struct(high AS item_id, down AS in_row, up AS in_column, down_lines AS n_lines)"
    item_cells = pairs.selectExpr(
        "low = high AS on_diagonal",
        f"inline(IF(low = high, array({low_struct}), array({low_struct}, {high_struct})))",
    )
    report = item_cells.groupBy("item_id").agg(
        F.expr("sum(in_row) AS row_total"),
        F.expr("sum(in_column) AS column_total"),
        F.expr("sum(IF(on_diagonal, in_row, 0)) AS diagonal"),
        F.expr("count_if(n_lines > 1) AS n_repeated"),
        F.expr("count_if(in_row <> in_column) AS n_unmirrored"),
    )
    return report.selectExpr(
        "*", "diagonal > 0 AND n_repeated = 0 AND n_unmirrored = 0 AS sound"
    )


def audit_missing_keys(
    requests: DataFrame,
    cells: DataFrame,
    scores: DataFrame,
    watched: DataFrame,
    titles: DataFrame,
) -> DataFrame:
    """Find join keys that would have no match during scoring or listing, and count the rows referencing each."""
    key_checks = {
        "no_matrix_row": (requests.select("item_id"), cells.select("item_a")),
        "no_total": (cells.select("item_b"), cells.select("item_a")),
        "no_watch_history": (scores.select("user_id"), watched.select("user_id")),
        "no_title": (scores.select("item_id"), titles.select("item_id")),
    }
    tagged_keys = (
        keys.toDF("missing_id").selectExpr(
            f"'{problem}' AS problem", "missing_id", f"{is_lookup_side} AS supplied"
        )
        for problem, join_sides in key_checks.items()
        for keys, is_lookup_side in zip(join_sides, (False, True))
    )
    return (
        reduce(DataFrame.union, tagged_keys)
        .groupBy("problem", "missing_id")
        .agg(F.expr("count(*) AS n_lines"), F.expr("any(supplied) AS supplied"))
        .filter("NOT supplied")
        .drop("supplied")
    )


@tidy
def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all seven line tables to find files that would fail a run with ``on_malformed="fail"``.

    Returns one row per table (``source``) and file, with its line counts and first malformed line.
    """
    catalog = DataCatalog(spark, data_dir)
    reports = (
        audit_files(
            read_lines(spark, catalog.path(table), numbered=True), line_format
        ).selectExpr(f"'{table}' AS source", "*")
        for table, line_format in LINE_TABLE_FORMATS.items()
    )
    return reduce(DataFrame.union, reports)


@tidy
def audit_saved_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``matrix_lines`` is symmetric, has a positive diagonal and contains no duplicate cells.

    Returns one row per item; ``sound`` is false for items affected by a missing, truncated or duplicated file.
    """
    return audit_matrix(DataCatalog(spark, data_dir).records("matrix_lines"))


@tidy
def missing_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that would silently go unmatched in the scoring and listing joins.

    Returns one row per ``problem`` and ``missing_id``, with the number of lines affected.
    """
    tables = [
        "request_lines",
        "matrix_lines",
        "score_lines",
        "watch_lines",
        "title_lines",
    ]
    return audit_missing_keys(*map(DataCatalog(spark, data_dir).records, tables))
