import hashlib
import math
import random
import re
from collections import Counter
from statistics import mean

import pytest

from reelkin.llm import fingerprints
from reelkin.llm.fingerprints import (
    format_signatures,
    build_lexicon,
    fingerprint,
    signature_similarity,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import PlanLog, make_df, rows, tagged

TEXTS = {n: f"The {prose(n, 150)}" for n in range(100, 200)}


def terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        make_documents_df(spark, list(TEXTS.items())), (math.log(10), math.log(50))
    )


def test_lexicon_idf_bounds_are_inclusive(lexicon):
    doc_freqs = Counter(term for text in TEXTS.values() for term in terms(text))
    assert rows(lexicon) == sorted(
        (term, n) for term, n in doc_freqs.items() if 2 <= n <= 10
    )


def test_similarity_ignores_noise_and_decreases_with_edit_size(spark, lexicon):
    lexicon_terms = {term for term, _ in rows(lexicon)}
    edits = [
        lambda n: TEXTS[n],
        lambda n: " ".join(
            [*sorted(terms(TEXTS[n]) - {"the"}) * 2, "unheardof"]
        ).upper(),
        lambda n: f"{TEXTS[n]} {sorted(lexicon_terms - terms(TEXTS[n]))[n]}",
        lambda n: " ".join([*TEXTS[n].split()[:110], prose(n + 500, 40)]),
        lambda n: prose(n + 900, 150),
    ]
    variants = {
        10 * n + index: edit(n) for n in TEXTS for index, edit in enumerate(edits)
    }
    with tagged(spark, "fingerprints"):
        actual = {
            row.doc_id: row
            for row in fingerprint(
                make_documents_df(spark, list(variants.items())), lexicon
            ).collect()
        }
    assert all(
        actual[doc_id].n_terms == len(terms(text) & lexicon_terms)
        for doc_id, text in variants.items()
    )
    assert not [
        step
        for step in PlanLog(spark).steps("fingerprints")
        if "Python" in step or "Arrow" in step
    ]

    pairs = [
        (doc_id % 10, actual[doc_id // 10 * 10].signatures, row.signatures)
        for doc_id, row in actual.items()
    ]
    similarities = rows(
        make_df(spark, "edit int, a array<bigint>, b array<bigint>", pairs).select(
            "edit", signature_similarity("a", "b")
        )
    )
    identical, noisy, term_added, quarter_replaced, unrelated = (
        mean(v for edit, v in similarities if edit == index) for index in range(5)
    )
    assert (
        identical == noisy == 1
        and 1 > term_added > 0.5 > quarter_replaced > 0.05
        and unrelated < 0.02
    )


def test_short_texts_remain_similar_after_edits(spark, lexicon):
    lexicon_terms = [term for term, _ in rows(lexicon)]
    # Synthetic data: texts of eight lexicon terms, and edits that replace two of them.
    term_samples = [random.Random(n).sample(lexicon_terms, 10) for n in range(500)]
    original_df, edited_df = (
        fingerprint(
            make_documents_df(
                spark,
                [
                    (n, " ".join(words[term_slice]))
                    for n, words in enumerate(term_samples)
                ],
            ),
            lexicon,
        )
        for term_slice in (slice(8), slice(2, 10))
    )
    pairs_df = original_df.join(
        edited_df.selectExpr("doc_id", "signatures AS edited"), "doc_id"
    )
    assert (
        mean(
            similarity == 0
            for (similarity,) in rows(
                pairs_df.select(signature_similarity("signatures", "edited"))
            )
        )
        < 0.02
    )


def test_edge_case_fingerprints_match_with_and_without_broadcast(
    odd_docs, lexicon, configured, monkeypatch
):
    def collect_fingerprints() -> list[tuple]:
        df = fingerprint(odd_docs, lexicon)
        return rows(
            df.select(
                *df.columns[:3],
                format_signatures("signatures"),
                signature_similarity("signatures", "signatures"),
            )
        )

    broadcast_rows = collect_fingerprints()
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_fingerprints() == broadcast_rows
    texts = {(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS}
    expected = {
        (doc_id, len(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts
    }
    assert (
        len(broadcast_rows) == len(expected)
        and {row[:3] for row in broadcast_rows} == expected
    )
    assert (
        len({row[3] for row in broadcast_rows})
        == len({row[2:4] for row in broadcast_rows})
        == len({t for _, t in texts})
    )
    assert {row[4] for row in broadcast_rows} == {1.0}


def test_empty_input_returns_no_fingerprints(no_docs):
    assert rows(fingerprint(no_docs, build_lexicon(no_docs))) == []
