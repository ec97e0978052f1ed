"""Every query against its SQL specification or, where it has no fixed result, its guarantee."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.catalog import QUERIES
from reelkin.specs import has_spec
from reelkin.storage.scratch import materialize
from tests import odd_tables
from tests.support import PlanLog, get_sample_data_dir, tagged

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
}


def pytest_generate_tests(metafunc):
    """All queries run on the odd tables. Those judged by accuracy also need the larger sample."""
    if "query" in metafunc.fixturenames:
        cases = [("odd", query) for query in QUERIES]
        if metafunc.config.getoption("exhaustive", default=False):
            cases += [
                (tables, query) for tables in ("sample", "empty") for query in QUERIES
            ]
        else:
            cases += [
                ("sample", query) for query in QUERIES if not has_spec(query.__name__)
            ]
        metafunc.parametrize(
            ("tables", "query"),
            cases,
            ids=[f"{tables}-{query.__name__}" for tables, query in cases],
        )


@pytest.fixture(scope="module")
def folder_of(odd_data, tmp_path_factory):
    empty = odd_tables.write(
        {table: [] for table in odd_tables.generate_tables()},
        tmp_path_factory.mktemp("empty"),
    )
    return lambda tables: {"odd": odd_data, "empty": empty}.get(
        tables
    ) or get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def plans(spark):
    return PlanLog(spark)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder_of):
    """Runs the selected cases a few at a time, since on such small tables each mostly waits for the scheduler."""

    def run(tables, query):
        with tagged(spark, f"{tables}-{query.__name__}"):
            return query(spark, folder_of(tables)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {(case["tables"], case["query"]): pool.submit(run, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_a_cross_join_is_seen_even_behind_a_scratch_table(spark, plans):
    with tagged(spark, "planted"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert plans.steps("planted") & UNSCALABLE_OPERATORS
