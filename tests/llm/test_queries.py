"""Tests for the predefined corpus queries on the sample tables."""

import zlib
from itertools import accumulate
from statistics import mean

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelkin.llm import queries
from reelkin.llm.byte_pairs import resolve_tokenizer_path
from reelkin.llm.corpus import SCHEMAS
from tests.support import assert_matches_spec, rows, get_sample_data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_data_dir("sf0.01")


def read_column_by_doc_id(data_dir: str, table_name: str, column_name: str) -> dict:
    columns = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(columns["doc_id"], columns[column_name]))


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.benchmark_overlap])
def test_query_matches_sql_spec(spark, folder, query):
    assert_matches_spec(query(spark, folder).toArrow(), query.__name__, folder, SCHEMAS)


def test_quality_is_predicted_for_held_out_documents(spark, folder):
    labels = read_column_by_doc_id(folder, "labels", "quality")
    scored_rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in scored_rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            >= 0.9
        )


def test_stored_token_checksums_match_reference_tokenizer(spark, folder, library_ids):
    ids_by_doc = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items()
    }
    lengths = [len(token_ids) for token_ids in ids_by_doc.values()]
    checksums = [
        zlib.crc32(b"".join(id_.to_bytes(4, "little") for id_ in token_ids))
        for token_ids in ids_by_doc.values()
    ]
    assert rows(queries.stored_tokens(spark, folder)) == list(
        zip(ids_by_doc, accumulate([0, *lengths]), lengths, checksums)
    )


def test_document_lengths_match_reference_tokenizer(spark, folder):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    texts = read_column_by_doc_id(folder, "documents", "text")
    token_counts = {
        doc_id: len(reference.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 2048)
        for doc_id, n in token_counts.items()
    ]
    assert rows(queries.document_lengths(spark, folder)) == expected
