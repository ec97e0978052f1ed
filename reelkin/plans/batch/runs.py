"""Pipelines that chain the four jobs. Stages pass typed DataFrames downstream instead of re-parsing text."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.baskets import Baskets
from reelkin.operators.histories import pack_histories
from reelkin.operators.listing import (
    exclude_watched,
    build_recommendations,
    to_recommendations,
)
from reelkin.operators.scoring import (
    SplitModel,
    attach_totals,
    score,
    materialize_totals,
)
from reelkin.plans.batch.jobs import read_titles, store_recommendations
from reelkin.sources import formats, sinks
from reelkin.sources.formats import OnMalformed
from reelkin.sources.tables import DataCatalog
from reelkin.sources.text import read_records
from reelkin.storage.files import compute_listing_digest, require_paths_absent
from reelkin.storage.scratch import (
    materialize,
    materialize_narrow,
    new_scratch_path,
    tidy,
)
from reelkin.storage.tables import SnapshotTable

Stage = Literal["histories", "matrix", "scores", "recommendations"]

STAGE_SCHEMAS: dict[Stage, str] = {
    "histories": "user_id bigint, item_id bigint, rating double",
    "matrix": "item_a bigint, item_b bigint, n bigint",
    "scores": "user_id bigint, item_id bigint, score double",
    "recommendations": "user_id bigint, item_id bigint, title string, score double",
}


def run_model_build(
    spark: SparkSession,
    ratings: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    ordered: bool = False,
) -> None:
    """Build the co-occurrence matrix directly from rating files and write it in the scoring job's input format."""
    require_paths_absent(spark, output)
    baskets = Baskets.counted(
        read_records(spark, ratings, formats.RATINGS, on_malformed)
    )
    sinks.write_matrix(baskets.matrix(), output, ordered)


def run_all_jobs(
    spark: SparkSession,
    ratings: str,
    watched: str,
    titles: str,
    histories_output: str,
    matrix_output: str,
    scores_output: str,
    recommendations_output: str,
    on_malformed: OnMalformed = "fail",
    ordered: bool = False,
    round_terms: bool = True,
    full_titles: bool = False,
) -> DataFrame:
    """Build recommendations from rating, watch and title files, writing each stage's text output.

    All four output paths are checked up front, and a failing stage raises before the next one starts.
    """
    require_paths_absent(
        spark, histories_output, matrix_output, scores_output, recommendations_output
    )

    ratings_df = materialize(
        read_records(spark, ratings, formats.RATINGS, on_malformed)
    )
    sinks.write_histories(pack_histories(ratings_df), histories_output, ordered)

    baskets = Baskets.counted(ratings_df)
    matrix = materialize_narrow(baskets.matrix())
    sinks.write_matrix(matrix, matrix_output, ordered, stored=True)

    scores = materialize_narrow(
        score(
            ratings_df, attach_totals(matrix, baskets.totals()), round_terms=round_terms
        )
    )
    sinks.write_scores(scores, scores_output, ordered, stored=True)

    unwatched = exclude_watched(
        scores, read_records(spark, watched, formats.WATCHED, on_malformed)
    )
    recommendations = to_recommendations(
        unwatched, read_titles(spark, titles, on_malformed, full_titles)
    )
    return store_recommendations(recommendations, recommendations_output, ordered)


def run_for_requests(
    spark: SparkSession,
    ratings: str,
    requests: str,
    watched: str,
    titles: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    round_terms: bool = True,
) -> DataFrame:
    """Generate recommendations for tab-separated ``requests`` using a model built only from ``ratings``."""
    require_paths_absent(spark, output)
    recommendations = build_recommendations(
        ratings=read_records(spark, ratings, formats.RATINGS, on_malformed),
        titles=read_titles(spark, titles, on_malformed),
        watched=read_records(spark, watched, formats.WATCHED, on_malformed),
        requests=read_records(spark, requests, formats.REQUESTS, on_malformed),
        round_terms=round_terms,
    )
    return store_recommendations(recommendations, output)


def run_resumably(
    spark: SparkSession,
    ratings: str,
    titles: str,
    output: str,
    on_malformed: OnMalformed = "fail",
    stop_after: Stage = "recommendations",
) -> DataFrame:
    """Run the stages not yet committed under ``output``, using the ratings as the watch history.

    A stage is complete only once committed, so partial output from an interrupted stage is ignored and the
    stage is recomputed. Histories are stored flat, one row per entry, so row size does not grow with user
    activity. Raises ``FileExistsError`` if a committed stage was built from different input files (compared by
    name, size and modification time). Returns the output of the ``stop_after`` stage.
    """
    if stop_after not in STAGE_SCHEMAS:
        raise ValueError(
            f"stop_after must be one of {list(STAGE_SCHEMAS)}, not {stop_after!r}"
        )
    fingerprint = f"{compute_listing_digest(spark, ratings)} {compute_listing_digest(spark, titles)} {on_malformed}"
    results: dict[Stage, DataFrame] = {}
    stage_builders: dict[Stage, Callable[[], DataFrame]] = {
        "histories": lambda: read_records(
            spark, ratings, formats.RATINGS, on_malformed
        ),
        "matrix": lambda: Baskets.counted(results["histories"]).matrix(),
        "scores": lambda: score(
            results["histories"],
            SplitModel(
                results["matrix"],
                materialize_totals(Baskets.counted(results["histories"])),
            ),
        ),
        "recommendations": lambda: to_recommendations(
            exclude_watched(results["scores"], results["histories"]),
            read_titles(spark, titles, on_malformed),
        ),
    }
    for stage, build_stage in stage_builders.items():
        table = SnapshotTable(spark, f"{output}/{stage}", STAGE_SCHEMAS[stage])
        if not table.exists():
            table.replace(build_stage(), fingerprint)
        elif not table.has_applied(fingerprint):
            raise FileExistsError(f"{table.path} belongs to a run with other inputs")
        results[stage] = table.read()
        if stage == stop_after:
            break
    return results[stop_after]


@tidy
def build_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the matrix directly from ``rating_lines``, without writing intermediate histories.

    Returns the written cells as ``item_a``, ``item_b`` and ``n``.
    """
    output = output or new_scratch_path(spark)
    run_model_build(
        spark, DataCatalog(spark, data_dir).path("rating_lines"), output, "skip"
    )
    return read_records(spark, output, formats.MATRIX)


@tidy
def recommend_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all four jobs on the raw rating, watch and title lines to generate recommendations for all users.

    Each stage writes text to its own subdirectory of ``output``. Items are excluded only if the user watched them
    according to ``watch_lines``; a rating alone does not exclude an item.
    """
    catalog, output = DataCatalog(spark, data_dir), output or new_scratch_path(spark)
    input_paths = map(catalog.path, ["rating_lines", "watch_lines", "title_lines"])
    return run_all_jobs(
        spark, *input_paths, *(f"{output}/{stage}" for stage in STAGE_SCHEMAS), "skip"
    )


@tidy
def recommend_after_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline through the matrix stage, then resume it in a second run.

    The result matches an uninterrupted run: each user's unrated candidate items with title and score.
    """
    catalog = DataCatalog(spark, data_dir)
    output = output or new_scratch_path(spark)
    ratings = catalog.path("rating_lines")
    titles = catalog.path("title_lines")
    run_resumably(spark, ratings, titles, output, "skip", stop_after="matrix")
    return run_resumably(spark, ratings, titles, output, "skip")


@tidy
def recommend_for_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate recommendations for the ratings in ``request_lines`` without adding them to the model.

    The model is built only from ``rating_lines``, so one user's request cannot affect another user's results.
    """
    catalog = DataCatalog(spark, data_dir)
    input_paths = map(
        catalog.path, ["rating_lines", "request_lines", "watch_lines", "title_lines"]
    )
    return run_for_requests(
        spark, *input_paths, output or new_scratch_path(spark), "skip"
    )
