"""Ingest raw text files into typed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.histories import explode_histories
from reelkin.operators.listing import get_latest_titles
from reelkin.sources import formats
from reelkin.sources.tables import DataCatalog
from reelkin.sources.text import read_lines
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import materialize, new_scratch_path, tidy

RATING_SOURCES = {"csv": formats.RATINGS, "tsv": formats.REQUESTS}


def import_rating_files(
    spark: SparkSession, source_paths: Mapping[str, str], output: str
) -> tuple[DataFrame, DataFrame]:
    """Write each input line to the ``ratings`` or ``quarantine`` table under ``output`` and return both tables.

    ``source_paths`` maps a source format, ``"csv"`` or ``"tsv"``, to its files. Quarantined rows keep the raw line.
    """
    require_paths_absent(spark, output)
    parsed_sources = (
        formats.add_parsed_record(
            read_lines(spark, path, numbered=True), RATING_SOURCES[source]
        ).withColumn("source", F.lit(source))
        for source, path in source_paths.items()
    )
    lines = reduce(DataFrame.unionByName, parsed_sources)
    accepted = lines.filter("record IS NOT NULL").select(
        "source", "line_id", "record.*"
    )
    rejected = lines.filter("record IS NULL").select(
        "source", "file_name", "line_id", "line"
    )
    return materialize(accepted, f"{output}/ratings"), materialize(
        rejected, f"{output}/quarantine"
    )


@tidy
def import_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert ``rating_lines`` and ``request_lines`` to Parquet, quarantining malformed lines.

    Returns one row per input line with an ``accepted`` flag. The parsed values are null for rejected lines.
    """
    catalog = DataCatalog(spark, data_dir)
    source_paths = {
        "csv": catalog.path("rating_lines"),
        "tsv": catalog.path("request_lines"),
    }
    ratings, quarantine = import_rating_files(
        spark, source_paths, output or new_scratch_path(spark)
    )
    accepted = ratings.selectExpr(
        "source", "line_id", "true AS accepted", "user_id", "item_id", "rating"
    )
    rejected = quarantine.selectExpr("source", "line_id", "false AS accepted")
    return accepted.unionByName(rejected, allowMissingColumns=True)


@tidy
def unpack_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode ``history_lines`` and write one row per rating, with its line ID and position in the line."""
    histories = DataCatalog(spark, data_dir).records("history_lines", numbered=True)
    ratings = explode_histories(histories).select(
        "line_id", "entry_number", "user_id", "item_id", "rating"
    )
    return materialize(ratings, output)


@tidy
def latest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest title for each item in ``title_lines``.

    ``title`` is truncated at the first comma, as in the recommendation lists; ``full_title`` is the rest of
    the line, untruncated.
    """
    return get_latest_titles(
        DataCatalog(spark, data_dir).records("title_lines", numbered=True)
    )
