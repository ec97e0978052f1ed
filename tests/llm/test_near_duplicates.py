import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import near_duplicates
from reelkin.llm.components import connected_components
from reelkin.llm.near_duplicates import near_duplicate_groups
from reelkin.llm.shingles import (
    LSHConfig,
    exact_set,
    hash_shingles,
    compute_minhash_signature,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
)
from tests.support import rows


def get_shingles(text: str, n_words: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words, 0) + 1)
    } - {()}


def brute_force_clusters(texts: dict[int, str], n_words: int) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, n_words) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def make_borderline_texts() -> dict[int, str]:
    """Generate edited copies on both sides of the threshold, a chain of overlapping texts, and texts sharing boilerplate."""
    rng, texts = random.Random(5), []
    for copy_index in range(120):
        words = prose(100 + copy_index % 3, 90).split()
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(90)] = f"edit{rng.randrange(40)}"
        texts.append(" ".join(words))
    chain_words = [f"link{index}" for index in range(100)]
    texts += [
        " ".join(chain_words[start : start + 46]) for start in (0, 5, 10, 15, 21, 26)
    ]
    texts += [
        f"{prose(200, 40)} {prose(300 + n_extra, n_extra)}" for n_extra in range(1, 25)
    ]
    texts += texts[:3] * 5
    return dict(zip(rng.sample(range(100, 1000), len(texts)), texts))


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\v\xa0\x00\x1c", max_size=40), max_size=5),
    st.integers(1, 5),
)
def test_hashed_and_exact_shingle_counts_match_reference(texts, n_words):
    expected = [len(get_shingles(text or "", n_words)) for text in texts]
    assert [
        len(hashes) for hashes in hash_shingles(pa.array(texts, pa.string()), n_words)
    ] == expected
    assert [
        len(exact_set((text or "").encode(), n_words)) for text in texts
    ] == expected


@pytest.mark.parametrize("union_size", [5, 50, 2000])
def test_densified_minhash_estimates_jaccard_similarity(union_size):
    rng = np.random.default_rng(1)
    lsh_config = LSHConfig()
    probe_times = lsh_config.probe_times()
    estimates = []
    for _ in range(200):
        union = rng.integers(2**64, size=union_size, dtype=np.uint64)
        signatures = np.stack(
            [
                compute_minhash_signature(np.sort(hashes), probe_times)
                for hashes in (union, union[union_size // 5 :])
            ]
        )
        estimates.append((signatures[0] == signatures[1]).mean())
        assert np.equal(*lsh_config.buckets(signatures)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


@pytest.mark.parametrize("n_words", [2, 5])
def test_clusters_match_brute_force(spark, n_words):
    texts = {
        **make_borderline_texts(),
        9: f"{LONG_TEXT} and a new end",
        10: LONG_TEXT[: len(LONG_TEXT) // 2],
    }
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *texts.items()])
    assert rows(near_duplicate_groups(docs, n_words)) == brute_force_clusters(
        EDGE_CASE_TEXTS | texts, n_words
    )


def test_finds_all_duplicates_when_bucket_representative_has_no_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SLICE_SIZE", 8)
    texts = {0: "a stranger", **make_borderline_texts()}
    single_bucket = lambda self, signatures: np.ones((len(signatures), 1), np.uint64)
    monkeypatch.setattr(LSHConfig, "buckets", single_bucket)
    assert rows(
        near_duplicate_groups(make_documents_df(spark, list(texts.items())), 2)
    ) == brute_force_clusters(texts, 2)


def test_connected_components_handles_paths_with_permuted_node_ids(spark):
    path_edges = (
        spark.range(59)
        .filter("id <> 40")
        .selectExpr("id * 37 % 61 AS a", "(id + 1) * 37 % 61 AS b")
    )
    edges = path_edges.selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
    components = [
        [index * 37 % 61 for index in indices] for indices in (range(41), range(41, 60))
    ]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert rows(connected_components(edges)) == sorted(expected)
