"""Streaming jobs that maintain user histories, current ratings and the model from the ratings stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import IS_VALID_RATING
from reelkin.operators.lists import count_duplicates, concat_entries_by_key
from reelkin.plans.upkeep.stored_model import StoredModel
from reelkin.sources import formats
from reelkin.sources.tables import DataCatalog
from reelkin.sources.text import LINE_TABLE_SCHEMA, number_lines
from reelkin.storage.scratch import new_scratch_path, tidy
from reelkin.storage.tables import AppendOnlyTable, RollupTable
from reelkin.streaming.job import StreamJob, read_line_stream, read_table_stream


class HistoryIngestionJob(StreamJob):
    """Takes in lines ``user,item,rating``: good ones extend ``histories``, bad ones go to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "user_id bigint, item_id bigint, rating double, copies bigint"
        self.histories = RollupTable(
            spark, f"{output}/histories", schema, {"copies": "sum"}
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", LINE_TABLE_SCHEMA
        )

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return formats.add_parsed_record(
            number_lines(batch_df, per_file=True), formats.RATINGS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings_df = batch_df.filter("record IS NOT NULL").select("record.*")
        self.histories.add(
            count_duplicates(ratings_df, "user_id", "item_id", "rating"), batch_id
        )
        self.quarantine.append(batch_df.filter("record IS NULL"), batch_id)

    def read(self) -> DataFrame:
        sum_columns = {"rating_sum": "rating"}
        lists_df = concat_entries_by_key(
            self.histories.read(),
            "user_id",
            ["item_id", "rating"],
            "item_id",
            sum_columns,
        )
        return lists_df.withColumnRenamed("entries", "item_ids")


class CurrentRatingsJob(StreamJob):
    """Maintains the latest rating per user and item, breaking ties by latest ``received_at``, then highest rating.

    It keeps the maximum ``(rated_at, received_at, rating)``, so a late-arriving older row cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        version_type = (
            "struct<rated_at timestamp, received_at timestamp, rating double>"
        )
        schema = f"user_id bigint, item_id bigint, latest {version_type}"
        self.table = RollupTable(spark, f"{output}/ratings", schema, {"latest": "max"})

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(IS_VALID_RATING)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_rating = F.expr("max(struct(rated_at, received_at, rating)) AS latest")
        self.table.add(
            batch_df.groupBy("user_id", "item_id").agg(latest_rating), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "user_id",
            "item_id",
            "latest.rating",
            "latest.rated_at",
            "latest.received_at",
        )


class ModelUpdateJob(StreamJob):
    """Incrementally updates the co-occurrence matrix and its totals to reflect all ratings received so far."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.model = StoredModel(spark, output)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(IS_VALID_RATING).select("user_id", "item_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.model.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.model.read()


@tidy
def stream_user_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``HistoryIngestionJob`` on ``rating_lines`` and return each user's items and running rating sum."""
    lines_df = read_line_stream(
        spark, DataCatalog(spark, data_dir).path("rating_lines")
    )
    return HistoryIngestionJob(spark, output or new_scratch_path(spark)).catch_up(
        lines_df
    )


@tidy
def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``CurrentRatingsJob`` on ``ratings`` and return the latest rating per user and item."""
    ratings_df = read_table_stream(DataCatalog(spark, data_dir), "ratings")
    return CurrentRatingsJob(spark, output or new_scratch_path(spark)).catch_up(
        ratings_df
    )


@tidy
def stream_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``ModelUpdateJob`` on ``ratings`` and return the matrix cells with each candidate item's total."""
    ratings_df = read_table_stream(DataCatalog(spark, data_dir), "ratings")
    return ModelUpdateJob(spark, output or new_scratch_path(spark)).catch_up(ratings_df)
