"""Test greedy selection with page sizes and candidate sets small enough to require multiple passes."""

from reelkin.plans.serving import variety
from reelkin.storage.scratch import materialize
from tests.support import make_df, rows


def test_diversify_skips_similar_items_across_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(variety, "PAGE_SIZE", 3)
    scores = spark.range(1, 13).selectExpr(
        "1L AS user_id", "id AS item_id", "double(-(id DIV 2)) AS score"
    )
    similar_pairs = make_df(
        spark,
        "item_a bigint, item_b bigint",
        [*((1, item) for item in range(2, 9)), (9, 10), (10, 11)],
    )
    diversified = variety.diversify(scores, similar_pairs, size=3)
    assert rows(diversified) == [
        (1, 1, 1, 1, 0.0),
        (1, 2, 9, 9, -4.0),
        (1, 3, 11, 11, -5.0),
    ]


def test_greedy_max_coverage_selects_better_items_outside_initial_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(variety, "N_CONTENDERS", 2)
    users_by_item = {7: range(10), 8: range(2, 11), 3: range(20, 23), 2: range(30, 33)}
    entries = make_df(
        spark,
        "user_id bigint, item_id bigint",
        [(user, item) for item in users_by_item for user in users_by_item[item]],
    )
    assert variety.greedy_max_coverage(entries, 9) == [(7, 10), (2, 3), (3, 3), (8, 1)]


def test_diversify_does_not_rescan_scores_when_first_page_suffices(spark):
    scores = materialize(
        spark.range(1, 100).selectExpr(
            "1L AS user_id", "id AS item_id", "double(-id) AS score"
        )
    )
    diversified = variety.diversify(
        scores,
        make_df(spark, "item_a bigint, item_b bigint", [(1, 2), (2, 3), (3, 4)]),
        size=3,
    )
    assert rows(diversified) == [
        (1, 1, 1, 1, -1.0),
        (1, 2, 3, 3, -3.0),
        (1, 3, 5, 5, -5.0),
    ]
    assert not set(diversified.inputFiles()) & set(scores.inputFiles())
