"""Test pair counting against brute force, using a small slice size to exercise tiling and bulk baskets."""

import random
from collections import Counter, defaultdict

import pytest

from reelkin.operators.baskets import Baskets
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def weights() -> dict[int, dict[int, int]]:
    rng = random.Random(7)
    basket_sizes = [70, 45, 30, 25, 20, 9, 5, *(rng.randint(1, 4) for _ in range(40))]
    return {
        user: {
            item: rng.choice([1, 1, 1, 2, 3])
            for item in rng.sample(range(-5, 85 if size > 9 else 20), size)
        }
        for user, size in enumerate(basket_sizes)
    }


@pytest.fixture(scope="module")
def baskets(spark, weights) -> Baskets:
    entries = [
        (user, item, weight)
        for user, items in weights.items()
        for item, weight in items.items()
    ]
    return Baskets(
        make_df(spark, "user_id bigint, item_id bigint, weight bigint", entries),
        slice_size=4,
    )


@pytest.fixture(scope="module")
def products(weights) -> dict[tuple[int, int], list[int]]:
    products_by_pair = defaultdict(list)
    for items in weights.values():
        for a in items:
            for b in items:
                products_by_pair[a, b].append(items[a] * items[b])
    return products_by_pair


def test_matrix_matches_brute_force(baskets, products):
    assert rows(baskets.matrix()) == sorted(
        (a, b, sum(terms)) for (a, b), terms in products.items()
    )


def test_selected_rows_match_full_matrix(spark, baskets, products):
    expected = [
        (a, b, sum(terms))
        for (a, b), terms in products.items()
        if a in range(0, 200, 9)
    ]
    assert rows(baskets.matrix_rows(spark.range(0, 200, 9).toDF("item_id"))) == sorted(
        expected
    )


def test_totals_equal_row_sums(baskets, products):
    totals = Counter()
    for (a, _), terms in products.items():
        totals[a] += sum(terms)
    expected = [
        (item, sum(products[item, item]), total)
        for item, total in sorted(totals.items())
    ]
    assert rows(baskets.totals().select("item_id", "diagonal", "total")) == expected


@pytest.mark.parametrize("k", [1, 6])
def test_neighbors_are_exact_without_pairing_bulk_baskets(baskets, products, k):
    candidates = defaultdict(list)
    for (a, b), terms in products.items():
        if a != b:
            candidates[a].append((-sum(terms), b))
    expected = [
        (a, b, -n, rank)
        for a in candidates
        for rank, (n, b) in enumerate(sorted(candidates[a])[:k], start=1)
    ]
    assert rows(baskets.neighbors(k)) == sorted(expected)


@pytest.mark.parametrize("min_support", [1, 2, 4])
def test_supported_pairs_are_exact_without_pairing_bulk_baskets(
    baskets, products, min_support
):
    expected = [
        (a, b, len(terms), sum(terms))
        for (a, b), terms in products.items()
        if a < b and len(terms) >= min_support
    ]
    assert expected
    assert rows(baskets.supported_pairs(min_support)) == sorted(expected)


def test_large_basket_pairs_are_spread_across_partitions(baskets):
    partition_counts = (
        baskets.pairs()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 0.4 * sum(
        row["count"] for row in partition_counts
    )


def test_multiple_bulk_baskets_generate_few_pairs(spark, monkeypatch):
    interactions_df = spark.range(5 * 3000).selectExpr(
        "id % 5 AS user_id", "id DIV 5 + id % 5 * 400 AS item_id"
    )
    original_tiled_pairs = Baskets._tiled_pairs
    pair_dfs = []

    def tiled_pairs_spy(self, entries):
        pair_dfs.append(original_tiled_pairs(self, entries))
        return pair_dfs[-1]

    monkeypatch.setattr(Baskets, "_tiled_pairs", tiled_pairs_spy)
    neighbors = rows(Baskets.distinct(interactions_df).neighbors(2))
    assert len(neighbors) == 2 * 4600
    assert neighbors[:2] + neighbors[-2:] == [
        (0, 1, 1, 1),
        (0, 2, 1, 2),
        (4599, 1600, 1, 1),
        (4599, 1601, 1, 2),
    ]
    assert sum(df.count() for df in pair_dfs) < 100
