"""Streaming jobs that update served recommendations from scoring requests and watch events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.lists import count_duplicates
from reelkin.operators.scoring import build_model_from_cells, score, build_top_lists
from reelkin.plans.upkeep.served_lists import (
    apply_list_changes,
    diff_lists,
    get_serving_table,
)
from reelkin.sources import formats
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, new_scratch_path, tidy
from reelkin.storage.tables import KeyedTable, RollupTable, SnapshotTable
from reelkin.streaming.job import StreamJob, read_line_stream


class ScoringJob(StreamJob):
    """Maintains each user's top recommendations by scoring ``user<TAB>item<TAB>rating`` lines against a fixed model.

    The job persists the requests rather than the much larger set of scores, and rescores the users in each
    micro-batch. This also removes a recommended item once the user rates it. The first run stores the model
    bucketed by item, so each batch reads only the model rows for items its users have rated.
    """

    def __init__(self, spark: SparkSession, output: str, model_df: DataFrame):
        super().__init__(spark, output)
        self.model = SnapshotTable(
            spark, f"{output}/model", model_df.schema.toDDL(), bucket_by="item_a"
        )
        self.model.replace(model_df, "initial-load")
        schema = "user_id bigint, item_id bigint, rating double, copies bigint"
        self.requests = RollupTable(
            spark, f"{output}/requests", schema, {"copies": "sum"}, bucket_by="user_id"
        )
        self.lists = get_serving_table(spark, f"{output}/lists")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return formats.parse(stream_df, formats.REQUESTS, "skip")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.requests.add(count_duplicates(batch_df, *USER_ITEM, "rating"), batch_id)
        users_df = materialize(batch_df.select("user_id").distinct())
        requests_df = materialize(self.requests.read(within=users_df))
        model_df = materialize(
            self.model.read(
                within=requests_df.selectExpr("item_id AS item_a").distinct()
            )
        )
        top_lists_df = build_top_lists(
            score(requests_df, model_df, exclude=requests_df)
        )
        apply_list_changes(
            self.lists,
            diff_lists(self.lists.read(within=users_df), top_lists_df),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.lists.read()


class WatchedOfferRemovalJob(StreamJob):
    """Deletes ``offers`` that match ``user,item`` watch events and tracks each user's best remaining offer."""

    def __init__(self, spark: SparkSession, output: str, scores: DataFrame):
        super().__init__(spark, output)
        self.offers = KeyedTable(
            spark,
            f"{output}/offers",
            "user_id bigint, item_id bigint, score double",
            USER_ITEM,
        )
        schema = "user_id bigint, n_retired bigint, n_left bigint, next_item_id bigint, next_score double"
        self.standings = KeyedTable(spark, f"{output}/standings", schema, ["user_id"])
        self.offers.replace(
            scores.groupBy(*USER_ITEM).agg(F.expr("max(score) AS score")),
            "initial-load",
        )
        self.standings.replace(
            _get_best_offers(self.offers.read()).selectExpr("*", "0L AS n_retired"),
            "initial-load",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return formats.parse(stream_df, formats.WATCHED, "skip").select(*USER_ITEM)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.offers.merge(self.offers.read(within=batch_df), batch_id, delete_if="true")
        users_df = batch_df.select("user_id").distinct()
        offer_summary_df = (
            self.standings.read(within=users_df)
            .selectExpr("user_id", "n_retired + n_left AS n_offers")
            .join(
                _get_best_offers(self.offers.read(within=users_df)), "user_id", "left"
            )
            .fillna({"n_left": 0})
        )
        self.standings.merge(
            offer_summary_df.selectExpr("*", "n_offers - n_left AS n_retired"), batch_id
        )

    def read(self) -> DataFrame:
        return self.standings.read()


def _get_best_offers(offers_df: DataFrame) -> DataFrame:
    return offers_df.groupBy("user_id").agg(
        F.expr("count(*) AS n_left"),
        F.expr("min_by(item_id, struct(-score, item_id)) AS next_item_id"),
        F.expr("max(score) AS next_score"),
    )


@tidy
def stream_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``ScoringJob`` on ``request_lines`` against ``matrix_lines`` and return the served recommendations."""
    catalog = DataCatalog(spark, data_dir)
    job = ScoringJob(
        spark,
        output or new_scratch_path(spark),
        build_model_from_cells(catalog.records("matrix_lines")),
    )
    return job.catch_up(read_line_stream(spark, catalog.path("request_lines")))


@tidy
def stream_retire_watched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``WatchedOfferRemovalJob`` on ``watch_lines`` and ``score_lines``; summarize remaining offers per user."""
    catalog = DataCatalog(spark, data_dir)
    job = WatchedOfferRemovalJob(
        spark, output or new_scratch_path(spark), catalog.records("score_lines")
    )
    return job.catch_up(read_line_stream(spark, catalog.path("watch_lines")))
