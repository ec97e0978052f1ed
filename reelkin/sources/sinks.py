"""Writers for the four text outputs.

Every writer fails if the output directory exists. Each file is sorted by its format's key, which needs no shuffle.
With ``ordered=True`` the output is also globally sorted across files in name order. That scans the input
twice, so it is first materialized to scratch space unless the caller marks it as already ``stored``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import format_double
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize

MISSING_TITLE = "null"

# Spark pads file numbers to five digits, so name order matches partition order only up to this many files.
MAX_ORDERED_FILES = 100_000


def write_histories(histories: DataFrame, path: str, ordered: bool = False) -> None:
    """Write packed histories as ``user<TAB>item:rating,...`` in numeric user order."""
    _write(histories, path, ["user_id"], "user_id", "history", ordered, stored=False)


def write_matrix(
    matrix: DataFrame, path: str, ordered: bool = False, stored: bool = False
) -> None:
    """Write cells as ``a:b<TAB>n``, sorted bytewise by the string ``a:b``."""
    pair_expr = "concat(item_a, ':', item_b)"
    _write(
        matrix.selectExpr(f"{pair_expr} AS pair", "n"),
        path,
        ["pair"],
        "pair",
        "n",
        ordered,
        stored,
    )


def write_scores(
    scores: DataFrame, path: str, ordered: bool = False, stored: bool = False
) -> None:
    """Write scores as ``user<TAB>item:score``, sorted bytewise by the string ``user:item``."""
    keyed_scores = scores.selectExpr(
        "concat(user_id, ':', item_id) AS pair", "user_id", "item_id", "score"
    )
    _write(
        keyed_scores,
        path,
        ["pair"],
        "user_id",
        f"concat(item_id, ':', {format_double('score')})",
        ordered,
        stored,
    )


def write_recommendations(
    recommendations: DataFrame, path: str, ordered: bool = False, stored: bool = False
) -> None:
    """Write unquoted ``user<TAB>title:score`` lines, sorted numerically by user, item and score."""
    value_expr = (
        f"concat(coalesce(title, '{MISSING_TITLE}'), ':', {format_double('score')})"
    )
    _write(
        recommendations,
        path,
        ["user_id", "item_id", "score"],
        "user_id",
        value_expr,
        ordered,
        stored,
    )


def _write(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    key: str,
    value: str,
    ordered: bool,
    stored: bool,
) -> None:
    if ordered:
        # The row id lets a range partition boundary split a long run of equal sort keys. It is generated
        # directly after a scan, so it is deterministic across task retries.
        df = (df if stored else materialize(df)).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
        df = df.repartitionByRange(
            min(parallelism(df.sparkSession), MAX_ORDERED_FILES), *sort_keys, "_serial"
        )
    lines = df.sortWithinPartitions(*sort_keys).selectExpr(
        rf"concat({key}, '\t', {value}) AS line"
    )
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)
