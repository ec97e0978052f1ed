from datetime import datetime, timezone
from fractions import Fraction

import pytest

from reelkin import cli
from reelkin.catalog import QUERIES


def parse_cli_args(*argv: str):
    return cli.build_parser().parse_args(argv)


def test_options_are_parsed_by_parameter_type():
    options = parse_cli_args(
        "neighborhood_size_search",
        "data",
        "--cutoff",
        "2024-06-01",
        "--sizes",
        "3",
        "7",
    )
    assert (options.cutoff, options.sizes) == (
        datetime(2024, 6, 1, tzinfo=timezone.utc),
        [3, 7],
    )
    assert parse_cli_args(
        "approx_similar_users", "data", "--min-jaccard", "0.8"
    ).min_jaccard == Fraction(4, 5)
    options = parse_cli_args("run_scoring_job", "a", "b", "c", "--no-round-terms")
    assert (options.round_terms, options.on_malformed) == (False, "fail")


def test_unknown_on_malformed_policy_is_usage_error():
    with pytest.raises(SystemExit):
        parse_cli_args("run_history_job", "a", "b", "--on-malformed", "ignore")


def test_help_lists_every_query():
    usage = cli.build_parser().format_help()
    assert all(query.__name__ in usage for query in QUERIES)


def test_query_writes_result_as_parquet(spark, odd_data, tmp_path, configured):
    with configured({"spark.sql.session.timeZone": "UTC"}):
        cli.main(["latest_titles", odd_data, "--result", str(tmp_path / "titles")])
    assert spark.read.parquet(str(tmp_path / "titles")).columns == [
        "item_id",
        "title",
        "full_title",
        "n_lines",
    ]
