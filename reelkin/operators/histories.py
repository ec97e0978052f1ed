"""Transformations of per-user rating and viewing histories."""

from functools import reduce

from pyspark.sql import DataFrame

from reelkin.functions.numbers import format_double
from reelkin.operators.lists import count_duplicates, concat_entries_by_key
from reelkin.operators.ranking import top_k_per_group


def pack_histories(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings into one row per user, with ``user_id``, ``n_entries`` and ``history``.

    ``history`` lists ``item:rating`` entries sorted by item, then rating. Duplicates are preserved.
    """
    entries = count_duplicates(ratings, "user_id", "item_id", "rating")
    entry_expr = f"concat(item_id, ':', {format_double('rating')})"
    return concat_entries_by_key(
        entries, "user_id", ["item_id", "rating"], entry_expr
    ).withColumnRenamed("entries", "history")


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode parsed histories into one row per entry, with ``entry_number``, ``item_id`` and ``rating``."""
    other_columns = [column for column in histories.columns if column != "entries"]
    exploded = histories.selectExpr(
        *other_columns, "posexplode(entries) AS (position, entry)"
    )
    return exploded.selectExpr(
        *other_columns, "position + 1 AS entry_number", "entry.*"
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and item.

    A null ``rated_at`` counts as oldest. Ties are broken by latest ``received_at``, then by highest rating.
    """
    newest_first = "rated_at DESC NULLS LAST, received_at DESC, rating DESC"
    return top_k_per_group(ratings, "user_id, item_id", newest_first, 1, "_age").drop(
        "_age"
    )


def union_seen_items(*sources: DataFrame) -> DataFrame:
    """Union the ``user_id`` and ``item_id`` columns of all sources, without deduplicating."""
    return reduce(DataFrame.union, (df.select("user_id", "item_id") for df in sources))
