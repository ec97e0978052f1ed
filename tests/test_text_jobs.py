"""Test the four jobs and their pipelines on real text files against hand-computed results."""

from pathlib import Path

import pytest

from reelkin import cli
from reelkin.plans.batch import jobs, runs
from reelkin.plans.intake.imports import import_rating_files
from reelkin.sources import sinks
from reelkin.sources.text import read_lines
from tests.support import rows, read_text_files, text_lines, write_text

ITEM_IDS = range(10001, 10008)

# Five users' ratings of seven films, and the expected scores with per-term rounding.
RATINGS = {
    1: [5.0, 3.0, 2.5, None, None, None, None],
    2: [2.0, 2.5, 5.0, 2.0, None, None, None],
    3: [2.0, None, None, 4.0, 4.5, None, 5.0],
    4: [5.0, None, 3.0, 4.5, None, 4.0, None],
    5: [4.0, 3.0, 2.0, 4.0, 3.5, 4.0, None],
}
SCORES = {
    1: [2.10, 2.42, 2.30, 1.86, 1.55, 1.80, 1.25],
    2: [2.17, 2.50, 2.44, 1.99, 1.55, 2.05, 1.00],
    3: [1.91, 1.43, 1.44, 2.11, 2.60, 1.65, 3.87],
    4: [3.00, 2.84, 3.15, 3.05, 2.60, 3.30, 2.37],
    5: [3.23, 3.27, 3.33, 3.27, 3.20, 3.45, 2.88],
}
CELLS = [
    (user, *cell)
    for user in RATINGS
    for cell in zip(ITEM_IDS, RATINGS[user], SCORES[user])
]
RATING_LINES = [f"{user},{item},{rating}" for user, item, rating, _ in CELLS if rating]
SCORE_LINES = [f"{user}\t{item}:{score}" for user, item, _, score in CELLS]
RECOMMENDATION_LINES = [
    f"{user}\tFilm {item}:{score}" for user, item, rating, score in CELLS if not rating
]
RECOMMENDATION_ROWS = [
    (user, item, f"Film {item}", score)
    for user, item, rating, score in CELLS
    if not rating
]


@pytest.fixture
def ratings(tmp_path):
    write_text(tmp_path / "ratings" / "a.csv", *RATING_LINES[::2])
    write_text(tmp_path / "ratings" / "b.csv", *RATING_LINES[1::2])
    return str(tmp_path / "ratings")


@pytest.fixture
def titles(tmp_path):
    return write_text(
        tmp_path / "titles.csv", *(f"{item},Film {item}" for item in ITEM_IDS)
    )


@pytest.fixture
def outputs(tmp_path):
    return [str(tmp_path / stage) for stage in runs.STAGE_SCHEMAS]


def test_each_job_reads_upstream_output(spark, tmp_path, ratings, titles, outputs):
    histories, matrix, scores, recommendations = outputs
    requests = write_text(
        tmp_path / "requests.tsv", *(line.replace(",", "\t") for line in RATING_LINES)
    )
    jobs.run_history_job(spark, ratings, histories)
    jobs.run_cooccurrence_job(spark, histories, matrix)
    jobs.run_scoring_job(spark, requests, matrix, scores)
    jobs.run_listing_job(spark, scores, ratings, titles, recommendations)

    assert "3\t10001:2.0,10004:4.0,10005:4.5,10007:5.0" in text_lines(histories)
    assert len(text_lines(matrix)) == 43
    assert {"10001:10001\t5", "10004:10006\t2"} <= set(text_lines(matrix))
    assert sorted(text_lines(scores)) == SCORE_LINES
    assert sorted(text_lines(recommendations)) == RECOMMENDATION_LINES


def test_cli_runs_all_jobs_and_retains_stage_outputs(
    spark, ratings, titles, outputs, configured
):
    with configured({"spark.sql.session.timeZone": "UTC"}):
        cli.main(["run_all_jobs", ratings, ratings, titles, *outputs, "--ordered"])
    histories, matrix, scores, recommendations = map(text_lines, outputs)
    assert (len(histories), len(matrix), scores, recommendations) == (
        5,
        43,
        SCORE_LINES,
        RECOMMENDATION_LINES,
    )


def test_request_scores_are_normalized_by_candidate_total(spark, tmp_path):
    training_path = write_text(
        tmp_path / "model.csv", *(line for line in RATING_LINES if line[0] in "12")
    )
    requests_path = write_text(
        tmp_path / "requests.tsv",
        "1\t10001\t10",
        "1\t10002\t8",
        "1\t10003\t7",
        "9\t99999\t5",
    )
    titles_path = write_text(tmp_path / "titles.csv", "10004,Fourth Film")
    runs.run_for_requests(
        spark,
        training_path,
        requests_path,
        training_path,
        titles_path,
        str(tmp_path / "out"),
    )
    assert text_lines(tmp_path / "out") == ["1\tFourth Film:6.25"]


def test_failed_stage_stops_downstream_stages(spark, ratings, titles, outputs):
    write_text(Path(ratings, "c.csv"), "user,item,rating")
    with pytest.raises(Exception, match="Malformed line in .*c.csv"):
        runs.run_all_jobs(spark, ratings, ratings, titles, *outputs)
    assert not any(Path(output).exists() for output in outputs)


def test_jobs_fail_fast_if_output_exists(spark, ratings, titles, outputs):
    Path(outputs[-1]).mkdir()
    with pytest.raises(FileExistsError):
        runs.run_all_jobs(spark, ratings, ratings, titles, *outputs)
    assert not Path(outputs[0]).exists()
    for job, n_inputs in [
        (jobs.run_history_job, 1),
        (jobs.run_cooccurrence_job, 1),
        (jobs.run_scoring_job, 2),
        (jobs.run_listing_job, 3),
        (runs.run_model_build, 1),
        (runs.run_for_requests, 4),
    ]:
        with pytest.raises(FileExistsError):
            job(spark, *[ratings] * n_inputs, outputs[-1])


def test_resumed_run_skips_completed_stages_and_reruns_incomplete_stage(
    spark, tmp_path, ratings, titles
):
    run_dir = tmp_path / "run"
    runs.run_resumably(spark, ratings, titles, str(run_dir), stop_after="matrix")
    original_mtimes = {path: path.stat().st_mtime_ns for path in run_dir.rglob("*")}
    # Simulate orphan files from a scoring stage that crashed before committing.
    uncommitted_scores = spark.sql(
        "SELECT 1L AS user_id, 10007L AS item_id, 99D AS score"
    )
    uncommitted_scores.write.parquet(
        str(run_dir / "scores" / "0000000001-snapshot-dead")
    )

    assert (
        rows(runs.run_resumably(spark, ratings, titles, str(run_dir)))
        == RECOMMENDATION_ROWS
    )
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    with pytest.raises(FileExistsError, match="other inputs"):
        runs.run_resumably(spark, f"{ratings}/a.csv", titles, str(run_dir))


def test_read_titles_keeps_last_title_across_splits_and_files(
    spark, tmp_path, configured
):
    first_file_lines = [
        f"{item},Cut {version}, uncut" for version in range(300) for item in (7, 8)
    ]
    write_text(tmp_path / "catalog" / "b.csv", "8,Final")
    write_text(tmp_path / "catalog" / "a.csv", *first_file_lines)
    titles_path = str(tmp_path / "catalog")
    with configured({"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = rows(
            read_lines(spark, titles_path, numbered=True).select("line_id", "line")
        )
        assert numbered_lines == list(
            enumerate([*first_file_lines, "8,Final"], start=1)
        )
        assert rows(jobs.read_titles(spark, titles_path, full_titles=True)) == [
            (7, "Cut 299, uncut"),
            (8, "Final"),
        ]


def test_output_files_are_sorted_by_key(spark, tmp_path):
    ids = spark.range(144, numPartitions=3).selectExpr(
        "(id * 5) % 12 + 1 AS a", "id DIV 12 + 1 AS b"
    )
    sinks.write_matrix(
        ids.selectExpr("a AS item_a", "b AS item_b", "1 AS n"),
        str(tmp_path / "m"),
        ordered=True,
    )
    sinks.write_scores(
        ids.selectExpr("a AS user_id", "b AS item_id", "1D AS score"),
        str(tmp_path / "s"),
    )
    sinks.write_histories(
        ids.selectExpr("a * b AS user_id", "'1:1.0' AS history"), str(tmp_path / "h")
    )

    keys = [line.split("\t")[0] for line in text_lines(tmp_path / "m")]
    assert len(read_text_files(tmp_path / "m")) > 1
    assert keys == sorted(keys) and keys.index("10:1") < keys.index("1:1") < keys.index(
        "1:10"
    ) < keys.index("2:1")
    for lines in read_text_files(tmp_path / "s"):
        assert lines == sorted(
            lines, key=lambda line: line.replace("\t", ":").rsplit(":", 1)[0]
        )
    for lines in read_text_files(tmp_path / "h"):
        assert lines == sorted(lines, key=lambda line: int(line.split("\t")[0]))


def test_ordered_export_distributes_duplicate_lines_across_files(spark, tmp_path):
    duplicates = spark.range(4000).selectExpr(
        "1 AS user_id", "2 AS item_id", "string(NULL) AS title", "1.25D AS score"
    )
    sinks.write_recommendations(duplicates, str(tmp_path / "out"), ordered=True)
    assert text_lines(tmp_path / "out") == ["1\tnull:1.25"] * 4000
    assert max(map(len, read_text_files(tmp_path / "out"))) < 2000


def test_import_quarantines_malformed_lines_unchanged(spark, tmp_path):
    paths = {
        "csv": write_text(tmp_path / "a.csv", " header ", "1,2,3"),
        "tsv": write_text(tmp_path / "b.tsv", "4\t5\t6"),
    }
    accepted, quarantine = import_rating_files(spark, paths, str(tmp_path / "out"))
    assert rows(accepted) == [("csv", 2, 1, 2, 3.0), ("tsv", 1, 4, 5, 6.0)]
    [(source, file_name, line_id, line)] = rows(quarantine)
    assert (source, Path(file_name).name, line_id, line) == (
        "csv",
        "a.csv",
        1,
        " header ",
    )
