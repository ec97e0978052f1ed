"""Text exports that are globally sorted across files, for consumers that merge or search them.

The queries read the export back with line numbers, so their result reflects the order on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets
from reelkin.plans.batch.jobs import build_recommendations_from_score_files
from reelkin.sources import sinks
from reelkin.sources.tables import DataCatalog
from reelkin.sources.text import read_lines
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import new_scratch_path, tidy

# A title may contain tabs and colons, so match it from the first tab to the last colon.
_RECOMMENDATION_LINE_PATTERN = r"(?s)\A([^\t]*)\t(.*):([^:]*)\z"


def read_recommendation_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse exported recommendation lines into ``line_number``, ``user_id``, ``label`` and ``score``."""
    user_id, label, score = (
        F.regexp_extract("line", _RECOMMENDATION_LINE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return read_lines(spark, path, numbered=True).select(
        F.col("line_id").alias("line_number"),
        user_id.cast("bigint").alias("user_id"),
        label.alias("label"),
        score.cast("double").alias("score"),
    )


@tidy
def export_recommendations_ordered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the listing job's recommendations, globally sorted by user, item and score."""
    catalog = DataCatalog(spark, data_dir)
    output = output or new_scratch_path(spark)
    require_paths_absent(spark, output)
    recommendations = build_recommendations_from_score_files(
        spark, *map(catalog.path, ["score_lines", "watch_lines", "title_lines"]), "skip"
    )
    sinks.write_recommendations(recommendations, output, ordered=True)
    return read_recommendation_export(spark, output)


@tidy
def export_matrix_ordered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the co-occurrence matrix of ``ratings``, globally sorted by ``a:b`` in byte order."""
    output = output or new_scratch_path(spark)
    require_paths_absent(spark, output)
    sinks.write_matrix(
        Baskets.counted(DataCatalog(spark, data_dir).ratings()).matrix(),
        output,
        ordered=True,
    )
    return read_lines(spark, output, numbered=True).selectExpr(
        "line_id AS line_number", "line"
    )
