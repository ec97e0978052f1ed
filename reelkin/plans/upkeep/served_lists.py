"""Refresh served recommendation lists by writing only the entries that changed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import USER_ITEM
from reelkin.operators.scoring import build_top_lists, unseen_scores
from reelkin.operators.timelines import split_at
from reelkin.plans.cutoffs import DELIVERY_START
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, new_scratch_path, tidy
from reelkin.storage.tables import KeyedTable, CommitId


def get_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of served lists at ``path``."""
    return KeyedTable(
        spark,
        path,
        "user_id bigint, list_rank int, item_id bigint, score double",
        USER_ITEM,
    )


def diff_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``deleted`` and ``updated`` entries, with their old and new rank and score."""
    before = old_lists.selectExpr(
        *USER_ITEM, "list_rank AS old_rank", "score AS old_score"
    )
    after = new_lists.selectExpr(
        *USER_ITEM, "list_rank AS new_rank", "score AS new_score"
    )
    outcome_expr = "CASE WHEN old_rank IS NULL THEN 'inserted' WHEN new_rank IS NULL THEN 'deleted' ELSE 'updated' END"
    return (
        before.join(after, USER_ITEM, "full")
        .filter("NOT (old_rank <=> new_rank AND old_score <=> new_score)")
        .selectExpr(
            *USER_ITEM,
            f"{outcome_expr} AS outcome",
            "old_rank",
            "new_rank",
            "old_score",
            "new_score",
        )
    )


def apply_list_changes(
    serving_table: KeyedTable, changes: DataFrame, commit_id: CommitId = None
) -> None:
    """Merge changes into the serving table. The changes hold final values, so the merge is idempotent."""
    entries = changes.selectExpr(
        *USER_ITEM, "new_rank AS list_rank", "new_score AS score", "outcome"
    )
    serving_table.merge(entries, commit_id, delete_if="outcome = 'deleted'")


@tidy
def refresh_served_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DELIVERY_START,
) -> DataFrame:
    """Recompute the top lists, merge the changes into the serving table, and return those changes.

    A new serving table is initialized from the rows received before ``cutoff``. All users are rescored,
    because one new rating changes the totals of every item in that user's history.
    """
    catalog = DataCatalog(spark, data_dir)
    activity = [catalog.ratings(), catalog.viewings()]
    serving_table = get_serving_table(spark, output or new_scratch_path(spark))
    if not serving_table.exists():
        serving_table.replace(
            build_top_lists(
                unseen_scores(
                    *(split_at(df, "received_at", cutoff)[0] for df in activity)
                )
            )
        )
    changes = materialize(
        diff_lists(serving_table.read(), build_top_lists(unseen_scores(*activity)))
    )
    apply_list_changes(serving_table, changes)
    return changes
