"""Aggregate flat tables into one list per key for loading into a key-value store."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.histories import pack_histories
from reelkin.operators.lists import count_duplicates, concat_entries_by_key
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import tidy


def build_neighbor_lists(cells: DataFrame) -> DataFrame:
    """Serialize each matrix row as ``b:n`` entries sorted numerically by ``b`` then ``n``, with entry count and sum."""
    entries = count_duplicates(cells, "item_a", "item_b", "n")
    lists = concat_entries_by_key(
        entries,
        "item_a",
        ["item_b", "n"],
        "concat(item_b, ':', n)",
        sums={"total": "n"},
    )
    return lists.selectExpr("item_a", "entries AS neighbors", "n_entries", "total")


def build_viewing_lists(viewings: DataFrame) -> DataFrame:
    """Concatenate each user's watched item ids in numeric order, with one entry per viewing."""
    lists = concat_entries_by_key(
        count_duplicates(viewings, "user_id", "item_id"),
        "user_id",
        ["item_id"],
        "item_id",
    )
    return lists.selectExpr("user_id", "n_entries AS n_views", "entries AS item_ids")


@tidy
def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``matrix_lines`` to an adjacency list, so that one lookup returns an item's full row and total."""
    return build_neighbor_lists(DataCatalog(spark, data_dir).records("matrix_lines"))


@tidy
def watched_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``watch_log`` into one sorted string of item ids per user, preserving duplicates."""
    return build_viewing_lists(DataCatalog(spark, data_dir).viewings())


@tidy
def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``ratings`` into one string of ``item:rating`` entries per user, in the history job's format."""
    return pack_histories(DataCatalog(spark, data_dir).ratings())
