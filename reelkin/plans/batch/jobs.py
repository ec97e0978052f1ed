"""The four jobs of the recommendation pipeline. Each reads text files and writes a new text output directory.

1. Histories: aggregate each user's ratings into one line.
2. Co-occurrence: count how often each pair of items appears in the same history.
3. Scoring: score ratings against a saved matrix.
4. Listing: exclude watched items and replace item ids with titles.

A malformed line fails the job unless ``on_malformed`` is ``"skip"``, which the query entry points use.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.baskets import Baskets
from reelkin.operators.histories import explode_histories, pack_histories
from reelkin.operators.listing import (
    exclude_watched,
    get_latest_titles,
    to_recommendations,
)
from reelkin.operators.scoring import build_model_from_cells, score
from reelkin.sources import formats, sinks
from reelkin.sources.formats import OnMalformed
from reelkin.sources.tables import DataCatalog
from reelkin.sources.text import read_lines, read_records
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import (
    materialize,
    materialize_narrow,
    new_scratch_path,
    tidy,
)


def read_titles(
    spark: SparkSession,
    path: str,
    on_malformed: OnMalformed = "fail",
    full_titles: bool = False,
) -> DataFrame:
    """Read the latest ``title`` for each item, truncated at the first comma unless ``full_titles`` is set."""
    titles = get_latest_titles(
        read_records(spark, path, formats.TITLES, on_malformed, numbered=True)
    )
    return materialize(
        titles.selectExpr(
            "item_id", f"{'full_title' if full_titles else 'title'} AS title"
        )
    )


def build_matrix_from_history_files(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Build the co-occurrence matrix from history files. Each line is a separate history, regardless of user id."""
    records = read_records(spark, path, formats.HISTORIES, on_malformed)
    # Assign the id directly after the scan so that it is deterministic across task retries.
    histories = records.selectExpr(
        "monotonically_increasing_id() AS history_id", "entries"
    )
    return Baskets.counted(explode_histories(histories), "history_id").matrix()


def build_recommendations_from_score_files(
    spark: SparkSession,
    scores: str,
    watched: str,
    titles: str,
    on_malformed: OnMalformed = "fail",
    full_titles: bool = False,
) -> DataFrame:
    """Read saved scores, exclude watched items and join titles."""
    unwatched = exclude_watched(
        read_records(spark, scores, formats.SCORES, on_malformed),
        read_records(spark, watched, formats.WATCHED, on_malformed),
    )
    return to_recommendations(
        unwatched, read_titles(spark, titles, on_malformed, full_titles)
    )


def run_history_job(
    spark: SparkSession,
    ratings: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    ordered: bool = False,
) -> None:
    """Turn lines ``user,item,rating`` into one line ``user<TAB>item:rating,...`` per user."""
    require_paths_absent(spark, output)
    histories = pack_histories(
        read_records(spark, ratings, formats.RATINGS, on_malformed)
    )
    sinks.write_histories(histories, output, ordered)


def run_cooccurrence_job(
    spark: SparkSession,
    histories: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    ordered: bool = False,
) -> None:
    """Build the co-occurrence matrix from packed histories and write it as ``a:b<TAB>n`` lines."""
    require_paths_absent(spark, output)
    sinks.write_matrix(
        build_matrix_from_history_files(spark, histories, on_malformed), output, ordered
    )


def run_scoring_job(
    spark: SparkSession,
    requests: str,
    matrix: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    ordered: bool = False,
    round_terms: bool = True,
) -> None:
    """Score ``user<TAB>item<TAB>rating`` lines against a saved matrix and write ``user<TAB>item:score`` lines."""
    require_paths_absent(spark, output)
    model = build_model_from_cells(
        read_records(spark, matrix, formats.MATRIX, on_malformed)
    )
    requests_df = materialize(
        read_records(spark, requests, formats.REQUESTS, on_malformed)
    )
    sinks.write_scores(
        score(requests_df, model, round_terms=round_terms), output, ordered
    )


def run_listing_job(
    spark: SparkSession,
    scores: str,
    watched: str,
    titles: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    ordered: bool = False,
    full_titles: bool = False,
) -> DataFrame:
    """Write the saved scores of unwatched items as ``user<TAB>title:score`` lines.

    Returns the written rows, including the item ids that the text output omits.
    """
    require_paths_absent(spark, output)
    recommendations = build_recommendations_from_score_files(
        spark, scores, watched, titles, on_malformed, full_titles
    )
    return store_recommendations(recommendations, output, ordered)


def store_recommendations(
    recommendations: DataFrame, output: str, ordered: bool = False
) -> DataFrame:
    """Materialize recommendations, write them as text and return the materialized DataFrame."""
    recommendations = materialize_narrow(recommendations)
    sinks.write_recommendations(recommendations, output, ordered, stored=True)
    return recommendations


@tidy
def user_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the history job on ``rating_lines``, so that each user's ratings can be fetched as one line.

    Returns the written lines as ``user_id``, ``n_entries`` and ``history``.
    """
    output = output or new_scratch_path(spark)
    run_history_job(
        spark, DataCatalog(spark, data_dir).path("rating_lines"), output, "skip"
    )
    split_lines = read_lines(spark, output).selectExpr(r"split(line, '\t') AS half")
    return split_lines.selectExpr(
        "bigint(half[0]) AS user_id",
        "length(half[1]) - length(replace(half[1], ',')) + 1L AS n_entries",
        "half[1] AS history",
    )


@tidy
def cooccurrence_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the co-occurrence job on ``history_lines`` to build a model without reading the raw ratings.

    Returns the written cells as ``item_a``, ``item_b`` and ``n``.
    """
    output = output or new_scratch_path(spark)
    run_cooccurrence_job(
        spark, DataCatalog(spark, data_dir).path("history_lines"), output, "skip"
    )
    return read_records(spark, output, formats.MATRIX)


@tidy
def scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the scoring job on ``request_lines``, reusing the model saved in ``matrix_lines``.

    Returns the written ``score`` for each user and candidate item, including items the user already rated.
    """
    catalog = DataCatalog(spark, data_dir)
    output = output or new_scratch_path(spark)
    run_scoring_job(
        spark,
        catalog.path("request_lines"),
        catalog.path("matrix_lines"),
        output,
        "skip",
    )
    return read_records(spark, output, formats.SCORES)


@tidy
def recommendation_list_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the listing job to convert ``score_lines`` into user-facing recommendations.

    Returns one row, with its title, for each score line whose user-item pair is not in ``watch_lines``.
    """
    catalog = DataCatalog(spark, data_dir)
    output = output or new_scratch_path(spark)
    scores, watched, titles = map(
        catalog.path, ["score_lines", "watch_lines", "title_lines"]
    )
    return run_listing_job(spark, scores, watched, titles, output, "skip")
