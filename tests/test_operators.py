"""Edge-case tests for list aggregation, row numbering, user histories and graph algorithms."""

import itertools
import random
from fractions import Fraction

from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets
from reelkin.operators.lists import count_duplicates, concat_entries_by_key
from reelkin.operators.minhash import drop_singleton_buckets, find_similar_sets
from reelkin.operators.ranking import with_row_number
from reelkin.plans.graph.groups import connected_components, compute_k_core
from reelkin.plans.models import bundles
from reelkin.plans.models.counts import cap_histories
from reelkin.plans.serving import fallback
from reelkin.plans.serving.scores import estimate_ratings, trace_terms
from tests.support import make_df, rows


def test_long_lists_are_concatenated_from_ranges_in_order(spark):
    rng = random.Random(1)
    values = {
        1: [rng.randrange(-300, 300) for _ in range(900)],
        2: [10, 2, 2],
        3: list(range(40, 0, -1)),
    }
    df = make_df(
        spark,
        "key int, value int",
        [(key, value) for key in values for value in values[key]],
    )
    entries = count_duplicates(df, "key", "value")
    lists = concat_entries_by_key(
        entries, "key", ["value"], "value", {"total": "value"}, long_list=5
    )
    assert rows(lists) == [
        (key, len(v), sum(v), ",".join(map(str, sorted(v))))
        for key, v in values.items()
    ]


def test_rows_are_numbered_across_partitions(spark, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(with_row_number(spark.range(500), [F.desc("id")], "place")) == [
            (n, 500 - n) for n in range(500)
        ]


def test_cap_histories_reports_dropped_item_counts(spark):
    rating_rows = [
        (1, 1, None),
        (1, 2, 5),
        (1, 3, 5),
        (1, 4, 1),
        (1, 4, 9),
        (2, 1, None),
    ]
    ratings = make_df(spark, "user_id int, item_id int, rated_at int", rating_rows)
    capped, report = cap_histories(ratings, 2)
    assert (rows(capped), rows(report)) == ([(1, 2), (1, 4), (2, 1)], [(1, 2)])


def test_backfill_paginates_popular_items_until_filled_or_exhausted(spark, monkeypatch):
    monkeypatch.setattr(fallback, "CHART_PAGE", 7)
    popular_items = spark.range(1, 41).selectExpr("id AS item_id", "id AS place")
    seen = (
        [(1, item) for item in range(1, 31)]
        + [(2, item) for item in range(2, 41)]
        + [(3, None)]
    )
    lists = make_df(
        spark,
        "user_id bigint, list_rank int, item_id bigint, score double",
        [(1, 1, 32, -1.0)],
    )
    backfilled = fallback.backfill_with_popular_items(
        lists,
        make_df(spark, "user_id bigint, item_id bigint", seen),
        popular_items,
        size=3,
    )
    expected = {1: [32, 31, 33], 2: [1], 3: [1, 2, 3]}
    assert rows(backfilled.drop("score")) == [
        (user, *entry) for user in expected for entry in enumerate(expected[user], 1)
    ]


def test_connected_components_handles_long_chains(spark):
    edges = (
        spark.range(599)
        .filter("id <> 399")
        .selectExpr("id AS item_a", "id + 1 AS item_b")
    )
    labels = connected_components(spark.range(601).toDF("item_id"), edges)
    component_stats = (
        labels.groupBy("label").agg(F.min("item_id"), F.count("*")).drop("label")
    )
    assert rows(component_stats) == [(0, 400), (400, 200), (600, 1)]


def test_k_core_iteratively_prunes_low_degree_vertices(spark):
    core_edges = [(user, item) for user in (0, 1) for item in (0, 1)]
    chain_edges = [(user, item) for user in range(2, 7) for item in (user - 1, user)]
    hot_user_edges = [(0, item) for item in range(100, 400)]
    edges = make_df(
        spark, "user_id int, item_id int", core_edges + chain_edges + hot_user_edges
    )
    assert rows(compute_k_core(edges, 2)) == [(*edge, 2, 2) for edge in core_edges]


def test_singleton_buckets_are_dropped(spark):
    collisions = [(0, 1), (0, 2), (1, 1), (1, 2), (1, 3)]
    singletons = [(bucket, bucket % 3) for bucket in range(2, 50)]
    assert (
        rows(
            drop_singleton_buckets(
                make_df(spark, "bucket bigint, item_id bigint", collisions + singletons)
            )
        )
        == collisions
    )
    assert (
        rows(
            drop_singleton_buckets(
                make_df(spark, "bucket bigint, item_id bigint", singletons)
            )
        )
        == []
    )


def test_find_similar_sets_pairs_exact_and_near_duplicates(spark):
    sets = (
        dict.fromkeys([9, 2, 5], set(range(10)))
        | dict.fromkeys([1, 7], set(range(1, 11)))
        | {3: set(range(8, 20))}
    )
    members = make_df(
        spark,
        "set_id bigint, member bigint",
        [(key, member) for key in sets for member in sets[key]],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations([1, 2, 5, 7, 9], 2)
    ]
    assert (
        rows(find_similar_sets(members, 10, Fraction(7, 10), background=0.2))
        == expected
    )


def test_mining_long_history_balances_partitions_and_finds_all_itemsets(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "EXTENSIONS_PER_ROW", 2)
    extended = bundles._extend_prefixes(
        spark.sql("SELECT string(NULL) AS prefix, sequence(1, 200) AS rest")
    )
    partition_sizes = [
        n
        for _, n in rows(
            extended.groupBy(F.spark_partition_id()).agg(F.sum(F.size("rest")))
        )
    ]
    assert sum(partition_sizes) == 200 * 199 / 2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )

    identical_baskets = Baskets.distinct(
        spark.range(14).selectExpr("id % 2 AS user_id", "id DIV 2 AS item_id")
    )
    itemsets = [
        items for size in (2, 3) for items in itertools.combinations("0123456", size)
    ]
    assert rows(bundles.find_frequent_itemsets(identical_baskets, 2, 3)) == sorted(
        (",".join(items), len(items), 2) for items in itemsets
    )


def test_estimates_and_terms_are_complete_when_both_join_sides_are_skewed(spark):
    hot_user_rows = [(1, item, float(item % 5)) for item in range(60)]
    overlapping_user_rows = [(2, item, 3.0) for item in range(58, 90)]
    ratings = make_df(
        spark,
        "user_id bigint, item_id bigint, rating double",
        hot_user_rows + overlapping_user_rows,
    )
    requested_pairs = spark.range(60, 120).selectExpr("1L AS user_id", "id AS item_id")
    expected = [
        (1, item, 2, 3.5) if item < 90 else (1, item, 0, None)
        for item in range(60, 120)
    ]
    assert rows(estimate_ratings(ratings, requested_pairs)) == expected

    model = spark.range(200).selectExpr(
        "id % 60 AS item_a", "id AS item_b", "1L AS n", "8L AS total"
    )
    terms = rows(
        trace_terms(ratings, model, requested_pairs).select(
            "user_id", "item_a", "item_b", "rounded_term"
        )
    )
    assert terms == [
        (1, item, item + 60, round(rating / 8, 2)) for _, item, rating in hot_user_rows
    ]
