"""Per-group ranking and global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import materialize


def top_k_per_group(
    df: DataFrame, partition_by: str, order_by: str, k: int, rank_column: str
) -> DataFrame:
    """Keep each group's first ``k`` rows and number them from 1 in ``rank_column``; ``order_by`` is SQL.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so a group of any size shuffles
    at most ``k`` rows per task. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS {rank_column}",
    )
    return ranked.filter(f"{rank_column} <= {k}")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Number all rows from 1, without gaps, in the given order."""
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _piece",
        "monotonically_increasing_id() AS _position",
    )
    return with_global_position(
        materialize(sorted_df), ["_piece"], "_position", output_column
    ).drop("_piece", "_position")


def with_global_position(
    df: DataFrame,
    partition_keys: Sequence[str],
    position_column: str,
    output_column: str,
    restart_at: Sequence[str] = (),
) -> DataFrame:
    """Convert positions that are consecutive within each partition into row numbers that continue across partitions.

    ``partition_keys`` identify the input that one task read, so the running sum is over one row per task. ``df`` is
    read twice and must be materialized. Numbering restarts at 1 for each value of the ``restart_at`` columns.
    """
    partition_stats = df.groupBy(*partition_keys).agg(
        F.count("*").alias("size"), F.max(position_column).alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*restart_at).orderBy(*partition_keys)
    )
    offsets = materialize(
        partition_stats.select(
            *partition_keys, (cumulative_count - F.col("last")).alias("_shift")
        )
    )
    return (
        lookup_join(df, offsets, partition_keys)
        .selectExpr("*", f"{position_column} + _shift AS {output_column}")
        .drop("_shift")
    )
