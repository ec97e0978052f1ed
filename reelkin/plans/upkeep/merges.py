"""Merge changes into stored ratings, catalog files into stored titles, and archives into a saved matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import IDS_NOT_NULL, IS_VALID_RATING, USER_ITEM
from reelkin.operators.histories import get_latest_ratings
from reelkin.operators.joins import lookup_join
from reelkin.plans.batch.jobs import build_matrix_from_history_files, read_titles
from reelkin.sources import sinks
from reelkin.sources.tables import SCHEMAS, DataCatalog
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import materialize, new_scratch_path, tidy
from reelkin.storage.tables import KeyedTable

EDITED_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, change_id bigint"
)


def apply_rating_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Apply ``set``, ``remove`` and ``close`` changes as if replayed in ``change_id`` order.

    The outcome depends only on the latest change per user-item pair and the user's latest account closure, so two
    aggregations replace the replay. Stored rows are compared using the id of the change that set them. Reapplying
    a change feed is therefore idempotent and never overwrites a rating set by a later change.
    """
    closures = (
        changes.filter("change_kind = 'close'")
        .groupBy("user_id")
        .agg(F.expr("max(change_id) AS closed_by"))
    )
    edits = changes.filter(
        f"(change_kind = 'set' AND {IS_VALID_RATING}) OR (change_kind = 'remove' AND {IDS_NOT_NULL})"
    )
    stored = table.read(within=changes.select("user_id").distinct())
    latest_records = (
        edits.selectExpr(
            *USER_ITEM,
            "rating",
            "change_id",
            "change_kind = 'remove' AS removed",
            "true AS edited",
        )
        .union(stored.selectExpr(*USER_ITEM, "rating", "change_id", "false", "false"))
        .groupBy(*USER_ITEM)
        .agg(
            F.expr(
                "max_by(struct(rating, change_id, removed, edited), struct(change_id, NOT edited)) AS last"
            )
        )
        .select(*USER_ITEM, "last.*")
    )
    is_closed = "closed_by IS NOT NULL AND (change_id IS NULL OR change_id < closed_by)"
    net_changes = lookup_join(latest_records, closures, "user_id").filter(
        f"edited OR ({is_closed})"
    )
    table.merge(net_changes, delete_if=f"removed OR ({is_closed})")


def merge_titles(table: KeyedTable, titles: DataFrame) -> DataFrame:
    """Upsert new and changed ``titles`` into the table, and return every item's ``outcome``."""
    stored = table.read().selectExpr("item_id", "title AS old_title", "true AS stored")
    outcome_expr = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN title IS NULL THEN 'kept'
             WHEN title = old_title THEN 'same'
             ELSE 'updated' END AS outcome"""
    report = materialize(
        stored.join(titles, "item_id", "full").selectExpr(
            "item_id", "coalesce(title, old_title) AS title", "old_title", outcome_expr
        )
    )
    table.merge(report.filter("outcome IN ('inserted', 'updated')"))
    return report


def add_matrices(saved: DataFrame, added: DataFrame) -> DataFrame:
    """Return one row per cell of either matrix, with ``n_saved``, ``n_added`` and their sum ``n``."""
    return (
        saved.selectExpr("item_a", "item_b", "n AS n_saved", "0L AS n_added")
        .union(added.selectExpr("item_a", "item_b", "0L", "n"))
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(n_saved) AS n_saved"), F.expr("sum(n_added) AS n_added"))
        .selectExpr("*", "n_saved + n_added AS n")
    )


@tidy
def merge_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge ``rating_changes`` into a stored table with one rating per user and item, and return the table.

    A new table is initialized from the latest ratings. ``change_id`` identifies the change that last set a row.
    """
    catalog = DataCatalog(spark, data_dir)
    table = KeyedTable(
        spark, output or new_scratch_path(spark), EDITED_RATINGS_SCHEMA, USER_ITEM
    )
    table.replace(
        get_latest_ratings(catalog.ratings()).selectExpr(
            "*", "bigint(NULL) AS change_id"
        ),
        "initial-load",
    )
    apply_rating_changes(table, catalog.table("rating_changes"))
    return table.read()


@tidy
def upsert_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ``title_lines`` into a stored copy of ``titles``, without deleting any rows.

    Returns each item's old and new title and its ``outcome``: inserted, updated, same or kept.
    """
    catalog = DataCatalog(spark, data_dir)
    table = KeyedTable(
        spark, output or new_scratch_path(spark), SCHEMAS["titles"], ["item_id"]
    )
    table.replace(catalog.table("titles"), "initial-load")
    return merge_titles(table, read_titles(spark, catalog.path("title_lines"), "skip"))


@tidy
def merge_saved_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the pair counts from ``history_lines`` to ``matrix_lines``, and write the sum for the scoring job."""
    catalog = DataCatalog(spark, data_dir)
    output = output or new_scratch_path(spark)
    require_paths_absent(spark, output)
    history_matrix = build_matrix_from_history_files(
        spark, catalog.path("history_lines"), "skip"
    )
    merged = materialize(add_matrices(catalog.records("matrix_lines"), history_matrix))
    sinks.write_matrix(merged, output)
    return merged
