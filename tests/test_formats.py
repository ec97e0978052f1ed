"""Tests for line format parsing. All input lines, including the malformed ones, are synthetic."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from reelkin.operators.histories import explode_histories
from reelkin.sources import formats
from reelkin.sources.tables import LINE_TABLE_FORMATS
from tests.support import rows

EXAMPLES = {
    "rating_lines": {
        "1,2,3.5,extra": (1, 2, 3.5),
        "\t1 , +2,\t.5 ": (1, 2, 0.5),
        "-1,007,4.": (-1, 7, 4.0),
        "9223372036854775807,2,5.0E-4": (2**63 - 1, 2, 5e-4),
        "9223372036854775808,2,3": None,
        **dict.fromkeys(
            [
                "",
                "user,item,rating",
                "1,2",
                "1,2,",
                "1,2,NaN",
                "1,2,1e999",
                "1,2.0,3",
                '"1","2","3"',
            ]
        ),
        **dict.fromkeys(["1\xa0,2,3", "1,2,3f", "1,2,3\x7f", "1,2,3\u2028", "1\t2\t3"]),
    },
    "request_lines": {
        "\t1 \t2\t 3\tx": (1, 2, 3.0),
        "1\t\t2\t3": None,
        "1\t2\t3,": None,
    },
    "watch_lines": {"1,2": (1, 2), "1,2,NaN": (1, 2), "1,": None},
    "matrix_lines": {
        "1 : 2\t 3": (1, 2, 3),
        "1:2:x\t3\ty": (1, 2, 3),
        "1:2\t3.0": None,
        "1\t2:3": None,
    },
    "score_lines": {
        "1\t2:0.5:x": (1, 2, 0.5),
        "1\t2:-1\tx": (1, 2, -1.0),
        "1:2\t3": None,
        "1\t2:\t3": None,
    },
    "title_lines": {
        "7,Salt, Pepper": (7, "Salt, Pepper", "Salt"),
        ' 7 , "Part 2": Return\t': (7, ' "Part 2": Return', ' "Part 2": Return'),
        "7,,1999": (7, ",1999", ""),
        **dict.fromkeys(["7", "7,", "7,,,", "7, \t", "Salt,7"]),
    },
    "history_lines": {
        "1\t2:3, 4 : 5.5:x,,\tremark": (1, [(2, 3.0), (4, 5.5)]),
        **dict.fromkeys(
            ["1\t", "1\t,", "1\t2:3,,4:5", "1\t2:3,4", "1\t2:3,4:NaN", "1\t2:3, \tx"]
        ),
    },
}

SPEC_NAMES = {
    "rating_lines": "parsed_ratings",
    "request_lines": "parsed_requests",
    "watch_lines": "parsed_watched",
    "matrix_lines": "parsed_matrix",
    "score_lines": "parsed_scores",
    "title_lines": "parsed_titles",
    "history_lines": "unpack_histories",
}


def make_line_table(lines) -> pa.Table:
    return pa.table(
        {
            "line_id": range(len(lines)),
            "file_name": ["input.txt"] * len(lines),
            "line": list(lines),
        }
    )


@pytest.mark.parametrize("table", LINE_TABLE_FORMATS)
def test_example_lines_parse_to_expected_records(spark, table):
    parsed_df = formats.add_parsed_record(
        spark.createDataFrame(make_line_table(EXAMPLES[table])),
        LINE_TABLE_FORMATS[table],
    )
    assert {row.line: row.record for row in parsed_df.collect()} == EXAMPLES[table]


def test_parses_very_long_history(spark):
    line = "1\t" + ",".join(f"{item}:4.5" for item in range(100_000))
    parsed_df = formats.parse(
        spark.createDataFrame(make_line_table([line])), formats.HISTORIES
    )
    assert explode_histories(parsed_df).count() == 100_000


def test_malformed_line_raises_even_if_filtered_downstream(spark):
    parsed_df = formats.parse(
        spark.createDataFrame(make_line_table(["1,2,3", "guest,2,3"])), formats.RATINGS
    )
    with pytest.raises(
        PySparkException, match=r"input.txt, expected user,item,rating: \[guest,2,3\]"
    ):
        parsed_df.filter("user_id = 1").count()


def test_rejects_unknown_on_malformed_policy(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        formats.parse(
            spark.createDataFrame(make_line_table(["1,2,3"])), formats.RATINGS, "ignore"
        )
