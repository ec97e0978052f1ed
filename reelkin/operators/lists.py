"""Build one sorted, comma-separated list per key, for formats that require a whole list on one line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize

LONG_LIST_THRESHOLD = 4096


def count_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows on ``columns``, recording the number of occurrences in ``copies``.

    If the input already has a ``copies`` column, its values are summed.
    """
    return df.groupBy(*columns).agg(
        F.expr("sum(copies)" if "copies" in df.columns else "count(*)").alias("copies")
    )


def concat_entries_by_key(
    entries: DataFrame,
    key: str,
    order_by: Sequence[str],
    entry_expr: str,
    sums: Mapping[str, str] | None = None,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Concatenate each key's entries with commas, returning ``key``, ``n_entries``, ``entries`` and the sums.

    ``entries`` has one row per key and ``order_by`` value, with its count in ``copies``. ``entry_expr`` is the SQL
    that formats one entry, and ``sums`` maps extra output columns to expressions summed over all copies.

    Duplicates are shuffled as a single row. A list of more than ``long_list`` distinct entries is range-partitioned
    and then sorted and formatted in parallel, so the key's final task only concatenates preformatted text.
    """
    sums = {"n_entries": "1", **(sums or {})}
    entries = materialize(entries)
    fragments = entries.selectExpr(
        key,
        f"struct({', '.join(order_by)}) AS start",
        f"repeat(concat(',', {entry_expr}), int(copies)) AS text",
        *(f"copies * {value} AS {name}" for name, value in sums.items()),
    )

    def concat_fragments(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr("min(start) AS start"),
            F.expr(
                "array_join(sort_array(collect_list(struct(start, text))).text, '') AS text"
            ),
            *(F.sum(name).alias(name) for name in sums),
        )

    long_list_keys = materialize(
        entries.groupBy(key).count().filter(f"count > {long_list}").select(key)
    )
    if not long_list_keys.isEmpty():
        long_list_fragments = (
            lookup_join(fragments, long_list_keys, key, "left_semi")
            .repartitionByRange(parallelism(entries.sparkSession), key, "start")
            .selectExpr("*", "spark_partition_id() AS part")
        )
        short_list_fragments = lookup_join(fragments, long_list_keys, key, "left_anti")
        fragments = short_list_fragments.unionByName(
            concat_fragments(long_list_fragments, key, "part").drop("part")
        )
    return concat_fragments(fragments, key).selectExpr(
        key, *sums, "substring(text, 2) AS entries"
    )
