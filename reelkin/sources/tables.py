"""The standard input tables: one Parquet file or directory each, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import IDS_NOT_NULL, IS_VALID_RATING
from reelkin.sources import formats
from reelkin.sources.text import read_records

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp",
    "watch_log": "user_id bigint, item_id bigint, watched_at timestamp, received_at timestamp",
    "rating_changes": (
        "change_id bigint, user_id bigint, item_id bigint, change_kind string, rating double, changed_at timestamp"
    ),
    "titles": "item_id bigint, title string",
}

LINE_TABLE_FORMATS = {
    "rating_lines": formats.RATINGS,
    "request_lines": formats.REQUESTS,
    "watch_lines": formats.WATCHED,
    "title_lines": formats.TITLES,
    "history_lines": formats.HISTORIES,
    "matrix_lines": formats.MATRIX,
    "score_lines": formats.SCORES,
}


@dataclass(frozen=True)
class DataCatalog:
    """Provides access to the standard tables under a root directory."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a typed table without filtering any rows."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def ratings(self) -> DataFrame:
        """Read the ratings with non-null ids and a finite value, including duplicates."""
        return self.table("ratings").filter(IS_VALID_RATING)

    def viewings(self) -> DataFrame:
        """Read the watch log rows with non-null ids, including duplicates."""
        return self.table("watch_log").filter(IDS_NOT_NULL)

    def records(self, line_table: str, numbered: bool = False) -> DataFrame:
        """Parse a line table using its format, skipping malformed lines."""
        return read_records(
            self.spark,
            self.path(line_table),
            LINE_TABLE_FORMATS[line_table],
            "skip",
            numbered,
        )
