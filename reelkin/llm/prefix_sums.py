"""Distributed prefix sums, built from per-partition totals to avoid a single-partition window over all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    restart_at: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each name and SQL expression in ``sum_exprs``, ordered by ``order_by``.

    The sums reset for each value of the ``restart_at`` columns. Rows are range-partitioned into roughly equal
    partitions, splitting large groups and even tied rows. The input is materialized, so keep its schema narrow.
    """
    sort_keys = [*restart_at, *order_by, "_serial"]
    with_row_ids = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id())
    )
    partitioned = with_row_ids.repartitionByRange(
        parallelism(df.sparkSession), *sort_keys
    )
    with_partition_ids = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    return with_partitioned_prefix_sums(
        with_partition_ids, "_range", sort_keys, sum_exprs, restart_at
    ).drop("_serial", "_range")


def with_partitioned_prefix_sums(
    df: DataFrame,
    partition_col: str,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    restart_at: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_prefix_sums``, for materialized rows already split into ordered ranges by integer ``partition_col``."""
    group_keys = [partition_col, *restart_at]

    def exclusive_sum(
        expr: str, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ):
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(F.expr(expr)).over(window), F.lit(0))

    totals = df.groupBy(*group_keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    offsets = totals.select(
        *group_keys,
        *(
            exclusive_sum(name, restart_at, [partition_col]).alias(f"_{name}_base")
            for name in sum_exprs
        ),
    )
    local_sums = df.repartitionById(
        parallelism(df.sparkSession), partition_col
    ).withColumns(
        {
            name: exclusive_sum(expr, group_keys, order_by)
            for name, expr in sum_exprs.items()
        }
    )
    joined = lookup_join(local_sums, materialize(offsets), group_keys)
    return joined.selectExpr(
        *df.columns, *(f"{name} + _{name}_base AS {name}" for name in sum_exprs)
    )
