"""A stored co-occurrence model that supports adding and removing ratings incrementally."""

import warnings
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.baskets import Baskets, symmetrize
from reelkin.operators.grid import Grid
from reelkin.operators.joins import lookup_join
from reelkin.operators.scoring import compute_row_totals
from reelkin.operators.timelines import split_at
from reelkin.plans.cutoffs import DELIVERY_START
from reelkin.sources.tables import SCHEMAS, DataCatalog
from reelkin.storage.scratch import materialize, new_scratch_path, tidy
from reelkin.storage.tables import RollupTable, CommitId, SnapshotTable


class StoredModel:
    """A model stored as three tables in one directory: user ``histories``, the ``matrix`` and its row ``totals``.

    Each change is committed to the histories first and propagated from there to the other two tables. An
    interrupted change is therefore recovered before the next one starts, without needing its original input.
    """

    def __init__(self, spark: SparkSession, path: str):
        history_schema = "user_id bigint, item_id bigint, weight bigint"
        self.histories = RollupTable(
            spark,
            f"{path}/histories",
            history_schema,
            {"weight": "sum"},
            keep_if="weight <> 0",
            bucket_by="user_id",
        )
        self.matrix = RollupTable(
            spark,
            f"{path}/matrix",
            "item_a bigint, item_b bigint, n bigint",
            {"n": "sum"},
            keep_if="n <> 0",
        )
        self.totals = RollupTable(
            spark,
            f"{path}/totals",
            "item_id bigint, total bigint",
            {"total": "sum"},
            keep_if="total <> 0",
        )

    def read(self) -> DataFrame:
        """Return the model in the schema used for scoring: ``item_a``, ``item_b``, ``n``, ``total``."""
        return lookup_join(
            self.matrix.read(),
            self.totals.read().withColumnRenamed("item_id", "item_b"),
            "item_b",
        )

    def add(self, ratings: DataFrame, commit_id: CommitId) -> None:
        """Add new ratings once per ``commit_id``, pairing them with each other and with their users' stored rows."""
        self._change(
            ratings.groupBy(*USER_ITEM).agg(F.expr("count(*) AS weight")), commit_id
        )

    def catch_up(self, ratings: DataFrame) -> None:
        """Add the rows of a growing table that are missing from the model, regardless of their arrival timestamps.

        Missing rows are found in linear time by comparing row counts per user and item with the stored counts.
        Rows deleted from the source table remain in the model.
        """
        negated_stored = self.histories.read().selectExpr(*USER_ITEM, "-weight")
        combined = ratings.selectExpr(*USER_ITEM, "1L AS weight").union(negated_stored)
        missing = materialize(
            combined.groupBy(*USER_ITEM)
            .agg(F.expr("sum(weight) AS weight"))
            .filter("weight > 0")
        )
        self._change_if_any(missing)

    def remove_users(self, users: DataFrame) -> None:
        """Retract all contributions of ``users``, which must be distinct."""
        self._change_if_any(
            self.histories.read(within=users).withColumn("weight", -F.col("weight"))
        )

    def _change_if_any(self, delta: DataFrame) -> None:
        if delta.isEmpty():
            self._follow_histories()
        else:
            self._change(delta, None)

    def _change(self, delta: DataFrame, commit_id: CommitId) -> None:
        self._follow_histories()
        self.histories.add(delta, commit_id)
        self._follow_histories()

    def _follow_histories(self) -> None:
        """Propagate the latest histories commit to the matrix and totals, unless already applied."""
        commit_id = self.histories.n_changes - 1
        if not self.matrix.has_applied(commit_id):
            new_baskets = Baskets(self.histories.last_added())
            pairs = new_baskets.pairs().drop("user_id")
            if commit_id > 0:
                stored = self.histories.before_last_added(
                    within=new_baskets.entries.select("user_id").distinct()
                )
                pairs = pairs.union(_compute_cross_pairs(new_baskets.entries, stored))
            self.matrix.add(
                symmetrize(
                    pairs.groupBy("item_a", "item_b").agg(F.expr("sum(product) AS n"))
                ),
                commit_id,
            )
        if not self.totals.has_applied(commit_id):
            self.totals.add(compute_row_totals(self.matrix.last_added()), commit_id)


def _compute_cross_pairs(
    new_entries: DataFrame, stored_entries: DataFrame
) -> DataFrame:
    """Pair each user's new and stored entries, and return their contributions to the cells ``item_a <= item_b``.

    Each pair counts in both orders. On the diagonal both map to the same cell, so the product is doubled.
    """
    pairs = Grid.of(new_entries.sparkSession, "x", "y").join(
        new_entries.toDF("user_id", "x", "x_weight"),
        stored_entries.toDF("user_id", "y", "y_weight"),
        "user_id",
    )
    return pairs.selectExpr(
        "least(x, y) AS item_a",
        "greatest(x, y) AS item_b",
        "x_weight * y_weight * IF(x = y, 2, 1) AS product",
    )


def compare_matrices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every cell of either matrix with ``n_before`` and ``n``, using 0 for missing cells."""
    combined = before.selectExpr("item_a", "item_b", "n AS n_before", "0L AS n").union(
        after.selectExpr("item_a", "item_b", "0L", "n")
    )
    return combined.groupBy("item_a", "item_b").agg(
        F.expr("sum(n_before) AS n_before"), F.expr("sum(n) AS n")
    )


def erase_accounts(
    ratings: SnapshotTable, model: StoredModel, changes: DataFrame
) -> list[str]:
    """Delete users with an account closure in ``changes`` from the stored ratings and the model.

    Only rows that are still stored are removed, so the operation is idempotent. Superseded directories written by
    these table instances are deleted. Those from earlier runs are not owned by this run, so their paths are
    returned instead; the erasure is complete only once their owner has removed them.
    """
    closures = changes.filter("change_kind = 'close' AND user_id IS NOT NULL")
    closed_users = materialize(closures.select("user_id").distinct())
    model.remove_users(closed_users)
    return [*model.histories.expunge(closed_users), *ratings.expunge(closed_users)]


@tidy
def update_model_with_new_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DELIVERY_START,
) -> DataFrame:
    """Incrementally add missing ratings to a stored model, computing only the pairs that involve new rows.

    A new model is initialized from the rows received before ``cutoff``. Rerun with the same ``output`` after each
    new batch. Returns every cell with its stored count before (``n_before``) and after (``n``) the update.
    """
    ratings = DataCatalog(spark, data_dir).ratings()
    model = StoredModel(spark, output or new_scratch_path(spark))
    if not model.matrix.exists():
        model.add(split_at(ratings, "received_at", cutoff)[0], "initial-load")
    before = model.matrix.read()
    model.catch_up(ratings)
    return compare_matrices(before, model.matrix.read())


@tidy
def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase closed accounts from the stored ratings and model, as if those users had never rated anything.

    New tables are initialized from all ratings. Returns the changed cells, with ``n`` set to 0 for deleted ones.
    Warns about superseded directories from earlier runs that may still contain erased rows.
    """
    catalog = DataCatalog(spark, data_dir)
    output = output or new_scratch_path(spark)
    ratings = SnapshotTable(spark, f"{output}/ratings", SCHEMAS["ratings"])
    model = StoredModel(spark, f"{output}/model")
    ratings.replace(catalog.ratings(), "initial-load")
    model.add(ratings.read(), "initial-load")
    before = model.matrix.read()
    if stale_paths := erase_accounts(ratings, model, catalog.table("rating_changes")):
        warnings.warn(
            f"Delete these superseded folders to complete the erasure: {stale_paths}",
            stacklevel=2,
        )
    return compare_matrices(before, model.matrix.read()).filter("n <> n_before")
