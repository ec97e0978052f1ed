import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from reelkin.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text: str, items: list[tuple], window: int) -> tuple:
    words, ngram_index = split_words(text), {}
    for item_id, item_text in items:
        width = min(window, len(split_words(item_text)))
        for start in range(len(split_words(item_text)) - width + 1 if width else 0):
            ngram_index.setdefault(
                split_words(item_text)[start : start + width], set()
            ).add(item_id)
    matches = [
        (i, n)
        for n in set(map(len, ngram_index))
        for i in range(len(words) - n + 1)
        if words[i : i + n] in ngram_index
    ]
    matched_positions = {pos for i, n in matches for pos in range(i, i + n)}
    item_ids = {
        item_id for i, n in matches for item_id in ngram_index[words[i : i + n]]
    } - {None}
    spans = zip(
        sorted(pos for pos in matched_positions if pos - 1 not in matched_positions),
        sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        ),
    )
    return len(words), len(matched_positions), sorted(item_ids), list(spans)


def test_winnowing_selects_a_third_of_ngrams_and_at_least_one_per_window():
    positions, _ = WinnowingConfig().select(
        TokenizedTexts(pa.array([LONG_TEXT]), NOT_ALPHANUMERIC), 10
    )
    assert (
        len(positions) == pytest.approx(40_000 / 3, rel=0.03)
        and np.diff(positions).max() == 5
    )


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(window=7, gram=2)]
)
def test_contamination_matches_brute_force(spark, winnowing):
    # Synthetic benchmark items: long and short texts, one repeated word, and random sequences from a two-word vocabulary.
    rng = random.Random(4)
    passage = prose(50, 40).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:25])),
        (9, "WORD"),
        (None, "greater text of"),
    ]
    items += [
        (2, "la " * 15),
        (3, None),
        (4, "?!"),
        (5, " ".join(LONG_TEXT.split()[-12:])),
        (6, prose(51, 8)),
    ]
    items += [(20 + n, " ".join(rng.choices("xy", k=9 + n))) for n in range(8)] + items[
        :1
    ]
    texts = {
        100 + n: f"Before, {'--'.join(passage[n : n + 8 + n % 5]).title()} (after)"
        for n in range(28)
    }
    texts |= {200 + n: " ".join(rng.choices("xy", k=3 * n)) for n in range(40)}
    texts |= {
        300: "la " * 9,
        301: "la " * 30,
        302: prose(51, 7),
        303: f"{prose(51, 8)} so {prose(51, 8)}",
    }

    benchmark = with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))
    actual = rows(
        find_contamination(
            make_documents_df(spark, [*EDGE_CASE_ROWS, *texts.items()]),
            benchmark,
            winnowing,
        )
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, winnowing.window))
        for doc_id, text in (EDGE_CASE_TEXTS | texts).items()
    ]
    assert actual == sorted(expected)
    assert 25 < sum(row[2] > 0 for row in actual) < len(actual) - 5


def test_empty_benchmark_drops_nothing(spark, odd_docs):
    clean_df = drop_contaminated(odd_docs, make_df(spark, SCHEMAS["benchmark"], []))
    assert clean_df.columns == odd_docs.columns
    assert {row.doc_id: row.text or "" for row in clean_df.collect()} == EDGE_CASE_TEXTS
