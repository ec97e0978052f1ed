from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm import mixing
from reelkin.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    draw_mixture,
    allocate_leaf_budgets,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import rows

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "a")
D = ("books", "en", "c")
WEIGHTS = {("web",): 3, (WILDCARD, "en"): 2}


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ([999, 999, 999, 999], [300, 300, 300, 300]),
        ([50, 999, 999, 999], [100, 500, 300, 300]),
        ([50, 100, 999, 999], [100, 200, 600, 300]),
        ([50, 100, 100, 999], [100, 200, 200, 700]),
        ([50, 100, 100, 10], [100, 200, 200, 20]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_parent_level(supplies, expected):
    budgets = allocate_leaf_budgets(
        dict(zip([A, B, C, D], supplies)),
        MixtureConfig(weights=WEIGHTS, total_tokens=1200),
    )
    assert list(budgets.values()) == expected


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.tuples(*[st.sampled_from("xyz")] * 3), st.integers(1, 99)),
    st.integers(0, 2000),
)
def test_budgets_sum_exactly_and_respect_limits(available_tokens, total_tokens):
    weights = {
        ("x",): 0.1,
        (WILDCARD, "y"): 0,
        ("z", "y"): 7,
        (WILDCARD, WILDCARD, "z"): 1 / 3,
    }
    budgets = allocate_leaf_budgets(
        available_tokens,
        MixtureConfig(weights=weights, total_tokens=total_tokens, max_epochs=3),
    )
    limits = {
        leaf: 0 if leaf[1] == "y" and leaf[0] != "z" else 3 * tokens
        for leaf, tokens in available_tokens.items()
    }
    assert sum(budgets.values()) == min(total_tokens, sum(limits.values()))
    assert all(0 <= budgets[leaf] <= limits[leaf] for leaf in available_tokens)


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(spark):
    input_rows = EDGE_CASE_ROWS + [
        (n, prose(n, n % 40), ("en", "en", "de")[n % 3], "aaaabca"[n % 7])
        for n in range(100, 700)
    ]
    config = MixtureConfig(
        {"a": "web", "b": "web", "c": "books"},
        WEIGHTS,
        total_tokens=90_000,
        max_epochs=3,
        seed=5,
    )
    docs = make_documents_df(spark, input_rows)
    actual = rows(draw_mixture(docs, F.col("n_chars"), config).drop("shuffle_key"))

    sizes_by_leaf = defaultdict(dict)
    for doc_id, text, lang, source in input_rows:
        if doc_id is not None:
            leaf = (
                config.domains.get(source, "unknown"),
                lang or "unknown",
                source or "unknown",
            )
            sizes_by_leaf[leaf][doc_id] = len(text or "?")
    epochs_df = docs.selectExpr("doc_id", "explode(array(0, 1, 2)) AS epoch")
    sort_keys_df = epochs_df.selectExpr(
        "epoch", "xxhash64(5L, epoch, doc_id)", "doc_id"
    )
    sampling_order = sorted(set(sort_keys_df.collect()))
    budgets = allocate_leaf_budgets(
        {leaf: sum(sizes.values()) for leaf, sizes in sizes_by_leaf.items()}, config
    )
    expected = []
    for leaf, sizes in sizes_by_leaf.items():
        for epoch, _, doc_id in sampling_order:
            if doc_id in sizes and budgets[leaf] > 0:
                expected.append((doc_id, *leaf, sizes[doc_id], epoch))
                budgets[leaf] -= sizes[doc_id]
    assert actual == sorted(expected)
    assert {row[-1] for row in actual} == {0, 1, 2} and len(
        {row[0] for row in actual}
    ) < 500


def test_raises_when_leaf_count_exceeds_limit(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_LEAVES", 2)
    with pytest.raises(ValueError, match="group the sources"):
        draw_mixture(odd_docs, F.lit(1), MixtureConfig())
