"""Streams reach the batch result from shuffled deliveries, across a clean stop and a crash within a batch."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelkin.catalog import QUERIES
from reelkin.storage import files
from reelkin.streaming.job import read_line_stream
from reelkin.streaming.ratings import HistoryIngestionJob
from tests import odd_tables
from tests.support import rows, write_text

STREAMING_QUERIES = [query for query in QUERIES if query.__name__.startswith("stream_")]
STREAMING_SOURCE_TABLES = [
    "ratings",
    "watch_log",
    "rating_lines",
    "request_lines",
    "watch_lines",
]


@pytest.fixture(scope="module")
def doomed_outputs():
    """A job whose output folder is in this set crashes once, right after its next table commit."""
    doomed, publish = set(), files.publish

    def commit_then_crash(spark, path, text):
        publish(spark, path, text)
        for output in [output for output in list(doomed) if path.startswith(output)]:
            doomed.remove(output)
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish", commit_then_crash)
        yield doomed


@pytest.fixture(scope="module")
def final_results(spark, doomed_outputs, tmp_path_factory):
    tables = odd_tables.generate_tables()
    root = tmp_path_factory.mktemp("streams")

    def run(query):
        folder = root / query.__name__ / "input"
        output = str(root / query.__name__ / "output")
        data_dir = odd_tables.write(
            {
                name: tables[name]
                for name in tables
                if name not in STREAMING_SOURCE_TABLES
            },
            folder,
        )

        def deliver(part: int):
            for name in STREAMING_SOURCE_TABLES:
                odd_tables.write_parquet_file(
                    name,
                    tables[name][part::3],
                    folder / f"{name}.parquet" / f"{part}.parquet",
                )

        deliver(0)
        query(spark, data_dir, output)
        deliver(1)
        doomed_outputs.add(output)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            query(spark, data_dir, output)
        deliver(2)
        return query(spark, data_dir, output).toArrow()

    with ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
        return {query: pool.submit(run, query) for query in STREAMING_QUERIES}


def test_a_running_job_takes_in_text_files_as_they_land(spark, tmp_path):
    inbox = tmp_path / "inbox"
    write_text(inbox / "monday.csv", "1,10,4", "not a rating")
    job = HistoryIngestionJob(spark, str(tmp_path / "output"))
    running = job.start(
        read_line_stream(spark, str(inbox)), interval="100 milliseconds"
    )
    try:
        running.processAllAvailable()
        Path(write_text(tmp_path / "tuesday.csv", "1,9,1", "1,10,4", "")).rename(
            inbox / "tuesday.csv"
        )
        running.processAllAvailable()
    finally:
        running.stop()
    assert rows(job.read()) == [(1, 3, 9.0, "9,10,10")]
    quarantined = [
        (line_id, Path(name).name, line)
        for line_id, name, line in rows(job.quarantine.read())
    ]
    assert quarantined == [(2, "monday.csv", "not a rating"), (3, "tuesday.csv", "")]
