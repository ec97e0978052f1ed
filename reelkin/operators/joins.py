"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, with a ``lookup_df`` that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    the skewed partitions, but only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A lookup table aggregated by the same key violates the first condition, and a
    downstream aggregation the second. Joining on ``greatest(key, key)`` instead of ``key`` satisfies both,
    because Spark does not recognize it as the partitioning column of the adjacent operators. Do not repartition
    ``df`` immediately before this join, as AQE does not optimize an explicitly requested shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def join_item_attributes(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join the columns of a table keyed by ``item_id`` to both items of each pair, suffixed ``_a`` and ``_b``."""
    for suffix in "ab":
        column_names = [
            f"item_{suffix}" if column == "item_id" else f"{column}_{suffix}"
            for column in items.columns
        ]
        pairs = lookup_join(pairs, items.toDF(*column_names), f"item_{suffix}")
    return pairs
