"""Streaming jobs that maintain watch history, weekly charts and verified ratings from the viewings stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import IDS_NOT_NULL, IS_VALID_RATING, USER_ITEM
from reelkin.functions.times import utc_week
from reelkin.operators.listing import attach_titles
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.timelines import latest_before
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, new_scratch_path, tidy
from reelkin.storage.tables import KeyedTable, AppendOnlyTable, RollupTable
from reelkin.streaming.job import StreamJob, read_table_stream


class WatchHistoryJob(StreamJob):
    """Maintains the viewing count and the first and last watch times per user and item.

    Viewings are deduplicated by user, item and timestamp.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = RollupTable(
            spark,
            f"{output}/history",
            "user_id bigint, item_id bigint, n_viewings bigint, first_watched_at timestamp, last_watched_at timestamp",
            {"n_viewings": "sum", "first_watched_at": "min", "last_watched_at": "max"},
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(IDS_NOT_NULL)
            .select(*USER_ITEM, "watched_at")
            .dropDuplicates()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = batch_df.groupBy(*USER_ITEM).agg(
            F.expr("count(*) AS n_viewings"),
            F.expr("min(watched_at) AS first_watched_at"),
            F.expr("max(watched_at) AS last_watched_at"),
        )
        self.table.add(batch_stats_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class WeeklyChartsJob(StreamJob):
    """Maintains the top items by distinct viewer count for each UTC week.

    The stream emits only updated counts. Counts never decrease, so a week's new chart can be computed from its
    previous chart and those updates alone.
    """

    def __init__(
        self, spark: SparkSession, output: str, titles: DataFrame, size: int = 20
    ):
        super().__init__(spark, output)
        self.titles = titles
        self.size = size
        schema = "week_start date, list_rank int, item_id bigint, title string, n_viewers bigint"
        self.charts = KeyedTable(
            spark, f"{output}/charts", schema, ["week_start", "list_rank"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(f"{IDS_NOT_NULL} AND watched_at IS NOT NULL")
            .selectExpr(f"{utc_week('watched_at')} AS week_start", *USER_ITEM)
            .dropDuplicates()
            .groupBy("week_start", "item_id")
            .agg(F.expr("count(*) AS n_viewers"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.charts.read(
            within=batch_df.select("week_start").distinct()
        ).select(*batch_df.columns)
        counts_df = (
            batch_df.union(existing_df)
            .groupBy("week_start", "item_id")
            .agg(F.expr("max(n_viewers) AS n_viewers"))
        )
        charts_df = top_k_per_group(
            counts_df, "week_start", "n_viewers DESC, item_id", self.size, "list_rank"
        )
        self.charts.merge(attach_titles(charts_df, self.titles), batch_id)

    def read(self) -> DataFrame:
        return self.charts.read()


class VerifiedRatingsJob(StreamJob):
    """As-of joins each rating to the latest viewing for the same user and item within the preceding ``window``.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, both sides are persisted
    and each micro-batch recomputes the matches for its affected user-item pairs. An existing match can only be
    replaced by a later viewing.
    """

    def __init__(
        self, spark: SparkSession, output: str, window: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, output)
        self.window = window
        id_schema = "user_id bigint, item_id bigint"
        self.viewings = AppendOnlyTable(
            spark,
            f"{output}/viewings",
            f"{id_schema}, watched_at timestamp",
            bucket_by="user_id",
        )
        match_schema = f"{id_schema}, rated_at timestamp, watched_at timestamp"
        self.matches = RollupTable(
            spark,
            f"{output}/matches",
            match_schema,
            {"watched_at": "max"},
            bucket_by="user_id",
        )

    @staticmethod
    def combine(ratings_df: DataFrame, viewings_df: DataFrame) -> DataFrame:
        """Union valid ratings and viewings into one stream where each row has either ``rated_at`` or ``watched_at``."""
        rated_df = ratings_df.filter(
            f"{IS_VALID_RATING} AND rated_at IS NOT NULL"
        ).select(*USER_ITEM, "rated_at")
        watched_df = viewings_df.filter(
            f"{IDS_NOT_NULL} AND watched_at IS NOT NULL"
        ).select(*USER_ITEM, "watched_at")
        return rated_df.unionByName(watched_df, allowMissingColumns=True)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = materialize(batch_df.select(*USER_ITEM).distinct())
        self.viewings.append(batch_df.filter("watched_at IS NOT NULL"), batch_id)
        ratings_df = batch_df.filter("rated_at IS NOT NULL").unionByName(
            self.matches.read(within=affected_keys_df)
        )
        matches_df = latest_before(
            ratings_df.select(*USER_ITEM, "rated_at").distinct(),
            self.viewings.read(within=affected_keys_df),
            USER_ITEM,
            "rated_at",
            "watched_at",
            self.window,
        )
        self.matches.add(matches_df, batch_id)

    def read(self) -> DataFrame:
        return self.matches.read().selectExpr("*", "watched_at IS NOT NULL AS verified")


@tidy
def stream_watch_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``WatchHistoryJob`` on ``watch_log`` and return viewing counts and times per user and item."""
    viewings_df = read_table_stream(DataCatalog(spark, data_dir), "watch_log")
    return WatchHistoryJob(spark, output or new_scratch_path(spark)).catch_up(
        viewings_df
    )


@tidy
def stream_trending_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``WeeklyChartsJob`` on ``watch_log`` and return each week's top 20 items with their titles."""
    catalog = DataCatalog(spark, data_dir)
    job = WeeklyChartsJob(
        spark, output or new_scratch_path(spark), catalog.table("titles")
    )
    return job.catch_up(read_table_stream(catalog, "watch_log"))


@tidy
def stream_verified_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``VerifiedRatingsJob`` on ``ratings`` and ``watch_log``, flagging ratings that have a matching viewing."""
    catalog = DataCatalog(spark, data_dir)
    events_df = VerifiedRatingsJob.combine(
        read_table_stream(catalog, "ratings"), read_table_stream(catalog, "watch_log")
    )
    return VerifiedRatingsJob(spark, output or new_scratch_path(spark)).catch_up(
        events_df
    )
