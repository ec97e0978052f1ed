import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from reelkin.llm import cross_entropy
from reelkin.llm.cross_entropy import LanguageModelConfig, cross_entropy_difference
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import rows


def split_words(text: str) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())


def brute_force_cross_entropy(
    texts: dict[int, str], target: list[str], config: LanguageModelConfig
) -> dict[int, list[float]]:
    word_counts = Counter(word for text in target for word in split_words(text))
    vocab_size = (
        len(word_counts) if config.vocabulary_size is None else config.vocabulary_size
    )
    cutoff_count = [
        *sorted(word_counts.values(), reverse=True),
        *[0] * (vocab_size + 1),
    ][vocab_size]
    vocabulary = {
        word
        for word, n in word_counts.items()
        if n >= config.min_count and n > cutoff_count
    }

    def get_bigrams(text: str) -> list[tuple]:
        return list(
            pairwise(
                [
                    "end",
                    *(
                        word if word in vocabulary else "unknown"
                        for word in split_words(text)
                    ),
                    "end",
                ]
            )
        )

    def fit_model(corpus: list[str], held_out_fold: int):
        train_texts = [
            text
            for text in corpus
            if not config.cross_fit or zlib.crc32(text.encode()) % 2 != held_out_fold
        ]
        bigram_counts = Counter(
            pair for text in train_texts for pair in get_bigrams(text)
        )
        context_counts, unigram_counts = (
            Counter(pair[index] for pair in bigram_counts.elements())
            for index in (0, 1)
        )
        scale = config.prior / (unigram_counts.total() + len(vocabulary) + 2)
        return lambda pair: (
            bigram_counts[pair] + scale * (unigram_counts[pair[1]] + 1)
        ) / (context_counts[pair[0]] + config.prior)

    models = [
        [fit_model(corpus, fold) for corpus in (target, list(texts.values()))]
        for fold in (0, 1)
    ]
    expected = {}
    for doc_id, text in texts.items():
        bigrams, fold = get_bigrams(text), zlib.crc32(text.encode()) % 2
        entropies = [
            -sum(math.log(model(pair)) for pair in bigrams) / len(bigrams)
            for model in models[fold]
        ]
        expected[doc_id] = [len(bigrams), *entropies, entropies[0] - entropies[1]]
    return expected


@pytest.mark.parametrize(
    "shape",
    [
        LanguageModelConfig(prior=20, local_bigrams=30),
        LanguageModelConfig(vocabulary_size=25, prior=20, cross_fit=False),
    ],
)
def test_entropies_match_brute_force_and_separate_in_domain_documents(spark, shape):
    def make_in_domain_text(seed: int) -> str:
        return " ".join(
            f"Stir the {word} and bake." for word in prose(seed, 12).split()
        )

    target = [*map(make_in_domain_text, range(90)), ""]
    texts = {
        n: prose(n, 60) if n % 5 else make_in_domain_text(n) for n in range(100, 400)
    }
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *texts.items()])
    scored_df = cross_entropy_difference(
        docs,
        make_documents_df(spark, [(None, text or None) for text in target]),
        shape=shape,
    )
    actual = {doc_id: values for doc_id, *values in rows(scored_df)}

    expected = brute_force_cross_entropy(EDGE_CASE_TEXTS | texts, target, shape)
    assert actual == {
        doc_id: pytest.approx(values) for doc_id, values in expected.items()
    }
    assert max(actual[n][-1] for n in texts if n % 5 == 0) < min(
        actual[n][-1] for n in texts if n % 5
    )


def test_vocabulary_includes_all_repeated_words_of_large_target(spark):
    lines = [
        " ".join(f"w{n}" for n in range(start, start + 200))
        for start in range(0, 40_000, 200)
    ]
    target = [*lines, *(f"{line} again{n}" for n, line in enumerate(lines))]
    texts = dict(enumerate([*lines[:20], prose(1, 60)]))
    scored_df = cross_entropy_difference(
        make_documents_df(spark, list(texts.items())),
        make_documents_df(spark, list(enumerate(target))),
    )

    expected = brute_force_cross_entropy(
        texts, target, LanguageModelConfig(vocabulary_size=50_000)
    )
    assert {row[0]: list(row[1:]) for row in rows(scored_df)} == {
        n: pytest.approx(v) for n, v in expected.items()
    }


@pytest.mark.parametrize(("local_words", "cross_fit"), [(0, False), (25, True)])
def test_non_broadcast_words_are_scored_exactly(spark, local_words, cross_fit):
    target = [*(prose(n, 60) for n in range(90)), *["twice in one half"] * 2, ""]
    texts = (
        EDGE_CASE_TEXTS
        | {n: prose(n, 60) for n in range(100, 200)}
        | {200 + n: f"twice {n}" for n in range(9)}
    )
    docs = make_documents_df(spark, list(texts.items()))
    target_df = make_documents_df(spark, [(None, text or None) for text in target])
    config = LanguageModelConfig(
        prior=20, cross_fit=cross_fit, local_bigrams=30, local_words=local_words
    )
    scored_df = cross_entropy_difference(
        docs, target_df, None if cross_fit else docs.select("text"), config
    )

    expected = brute_force_cross_entropy(texts, target, config)
    assert {row[0]: list(row[1:]) for row in rows(scored_df)} == {
        n: pytest.approx(v) for n, v in expected.items()
    }


def test_empty_input_returns_no_scores(no_docs):
    assert rows(cross_entropy_difference(no_docs, no_docs)) == []


def test_rare_word_join_only_processes_bigrams_with_rare_words(spark):
    common_text = "a b c " * 20
    target_df = make_documents_df(
        spark, [(1, f"{common_text} rare odd"), (2, f"{common_text} rare odd")]
    ).select("doc_id", "text")
    vocabulary = cross_entropy._build_vocabulary(
        target_df, LanguageModelConfig(local_words=3)
    )
    texts = {
        1: f"{common_text} rare odd {common_text}",
        2: common_text,
        3: "rare",
        4: "",
    }
    tokenized_df = cross_entropy._tokenize(
        make_documents_df(spark, list(texts.items())).select("doc_id", "text"),
        vocabulary,
    )

    n_bigrams = [
        (row.doc_id, sum(min(pair) >= 0 for pair in pairwise(row.tokens)))
        for row in tokenized_df.collect()
    ]
    assert sorted(n_bigrams) == [(1, 3), (1, 120), (2, 61), (3, 0), (3, 2), (4, 1)]
