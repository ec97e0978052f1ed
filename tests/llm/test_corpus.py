import pytest

from reelkin.llm import corpus
from tests.llm.samples import with_conflicting_columns
from tests.support import rows


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_id_filters_are_exact_with_broadcast_or_prefilter_false_positives(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", max_broadcast)
    monkeypatch.setattr(corpus, "SIEVE_WORDS", 1)
    docs = with_conflicting_columns(
        spark.range(200).selectExpr("'a text' AS text", "id AS doc_id")
    )
    ids = spark.range(100).selectExpr("int(id DIV 2 * 5) AS doc_id")
    matched_df = corpus.filter_by_ids(docs, ids)
    unmatched_df = corpus.exclude_by_ids(docs, ids)
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert rows(matched_df.select("doc_id")) == [(n,) for n in range(0, 200, 5)]
    assert rows(unmatched_df.select("doc_id")) == [(n,) for n in range(200) if n % 5]
