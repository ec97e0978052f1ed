"""Pipeline tests on a synthetic corpus with injected low-quality texts, duplicates and benchmark passages."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from reelkin.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from reelkin.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows

CLEAN_TEXTS = {n: prose(n, 60 + n % 90) for n in range(100, 220)}
LOW_QUALITY_TEXTS = {
    n: prose(n, 80).upper().replace(" ", "!! ") for n in range(300, 330)
}
DUPLICATE_TEXTS = {400: CLEAN_TEXTS[100], 401: f"{CLEAN_TEXTS[101]} One more line."}
CONTAMINATED_TEXTS = {500: f"{prose(500, 50)} {prose(999, 12)} {prose(501, 20)}"}


def write_data_dir(spark, data_dir: Path, texts: dict[int, str]) -> str:
    tables = {
        "documents": make_documents_df(
            spark,
            [
                (n, text, "en", "src0" if n % 6 else "src16")
                for n, text in texts.items()
            ],
        ),
        "labels": make_df(
            spark,
            SCHEMAS["labels"],
            [(n, int(n not in LOW_QUALITY_TEXTS), 0) for n in texts if n % 3],
        ),
        "benchmark": make_df(spark, SCHEMAS["benchmark"], [(1, prose(999, 30))]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def count_doc_ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, tuple[Counter, Counter]]:
    """Return input and output doc_id counts per stage. Each stage gets the previous output with all edge-case rows re-added."""
    data_dir = write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS,
    )
    current_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        *DOCUMENT_COLUMNS
    )
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.columns == DOCUMENT_COLUMNS
        input_df = with_conflicting_columns(
            current_df.filter("doc_id BETWEEN 100 AND 999")
        ).union(make_documents_df(spark, EDGE_CASE_ROWS))
        input_df = materialize(input_df)
        current_df = materialize(stage(spark, input_df, data_dir))
        counts_by_stage[name] = count_doc_ids(input_df), count_doc_ids(current_df)
    return counts_by_stage


@pytest.mark.parametrize(
    ("name", "planted"),
    [
        ("quality_filter", LOW_QUALITY_TEXTS),
        ("near_dedup", DUPLICATE_TEXTS),
        ("decontamination", CONTAMINATED_TEXTS),
    ],
)
def test_filter_drops_injected_documents_and_keeps_clean_ones(stages, name, planted):
    before, after = stages[name]
    assert set(before - after) - {None, *EDGE_CASE_TEXTS} == set(planted)


def test_id_keyed_stages_deduplicate_by_doc_id(stages):
    assert (
        set(stages["near_dedup"][1].values())
        == set(stages["decontamination"][1].values())
        == {1}
    )
    assert {None, *EDGE_CASE_TEXTS} - set(stages["near_dedup"][1]) == {
        None,
        5,
        2**63 - 1,
    }
    assert {None, *EDGE_CASE_TEXTS} - set(stages["decontamination"][1]) == {None}


def test_mixing_upsamples_small_source_and_all_copies_are_written(stages):
    assert {stages["source_mixing"][1][n] for n in CLEAN_TEXTS if n % 6 == 0} == {2}
    before, after = stages["token_output"]
    assert after == before


def test_empty_corpus_returns_no_rows_and_cleans_up_checkpoints(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    data_dir = write_data_dir(spark, tmp_path, {})
    paths_before = set(checkpoint_dir.iterdir())
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    assert (result.columns, rows(result)) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
