import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkin.llm.additive_model import BoostingConfig, fit_additive_model
from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.quality import drop_low_quality, fit_quality_model, quality_score
from reelkin.llm.text_features import FEATURES, extract_features
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    models = [
        fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(rounds=10, n_pairs=n)
        )
        for n in (0, 1)
    ]
    main_effects_accuracy, pairwise_accuracy = (
        ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in models
    )
    assert main_effects_accuracy < 0.6 and pairwise_accuracy > 0.95
    assert models[1].terms[-1].features == (1, 3)


def test_features_cover_full_text_and_are_independent_of_adjacent_rows():
    texts = [
        "Go go go.\nGo go go.\n$5",
        None,
        "",
        "$5",
        LONG_TEXT * 4 + " ####" * 300_000,
    ]
    features = extract_features(pa.array(texts))
    first, last = (dict(zip(FEATURES, row)) for row in features[[0, -1]])
    assert (first["n_words"], first["stutter_share"], first["top_word_share"]) == (
        7,
        2 / 7,
        4 / 7,
    )
    assert (
        first["distinct_line_share"],
        first["symbol_share"],
        first["sentence_end_share"],
    ) == (2 / 3, 1 / 22, 2 / 7)
    assert not features[1:3].any() and last["symbol_share"] > 0.4
    assert np.array_equal(features[3], extract_features(pa.array(["$5"]))[0])


def test_drops_low_quality_documents_and_scores_all_edge_case_rows(
    spark, odd_docs, no_docs
):
    # Synthetic low-quality data: every third text is uppercased with exclamation marks.
    texts = {
        n: prose(n, 20 + n) if n % 3 else prose(n, 20 + n).upper().replace(" ", "!! ")
        for n in range(150)
    }
    labels = [(n, int(n % 3 > 0), 0) for n in range(0, 150, 2)] + [
        (0, 1, 0),
        (1, None, 0),
        (None, 1, 0),
        (999, 0, 0),
    ]
    docs = make_documents_df(spark, list(texts.items()))
    model = fit_quality_model(
        docs,
        with_conflicting_columns(make_df(spark, SCHEMAS["labels"], labels)),
        max_examples=60,
    )

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and rows(
        filtered_df.select("doc_id")
    ) == [(n,) for n in texts if n % 3]
    scores = odd_docs.select("doc_id", quality_score(F.col("text"), model)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert rows(drop_low_quality(no_docs, model)) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1, 0), (7, 1, 0), (7, 1, 0)], 0.75)]
)
def test_score_is_constant_with_fewer_than_two_label_classes(
    spark, odd_docs, labels, expected
):
    model = fit_quality_model(odd_docs, make_df(spark, SCHEMAS["labels"], labels))
    assert model.probabilities(
        extract_features(pa.array(["", "text"]))
    ) == pytest.approx(expected)
