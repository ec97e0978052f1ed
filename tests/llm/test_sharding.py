import zlib
from collections import Counter

import pyarrow.parquet as pq

from reelkin.llm.sharding import assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import PlanLog, rows, tagged


def brute_force_shards(documents: list[tuple], n_shards: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    doc_metadata = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    total_bytes = sum(size for _, size, _ in doc_metadata)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for row in sorted(doc_metadata, key=lambda row: (row[0] is not None, row)):
        shard = (2 * offset + row[1]) * n_shards // (2 * total_bytes)
        assignments.append((*row, offset, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + row[1], shard_counts[shard] + 1
    return assignments


def test_shards_are_contiguous_and_balanced_with_duplicate_rows(spark):
    documents = [(n, prose(n, n % 37)) for n in range(600)] + [
        (77, "the same row")
    ] * 300
    with tagged(spark, "sharding"):
        assignments = sorted(
            rows(assign_shards(make_documents_df(spark, documents), 7)),
            key=lambda row: row[3],
        )
    assert assignments == brute_force_shards(documents, 7)
    shard_sizes = [
        sum(row[1] for row in assignments if row[4] == shard) for shard in range(7)
    ]
    assert max(abs(size - sum(shard_sizes) / 7) for size in shard_sizes) <= max(
        row[1] for row in assignments
    )
    assert not [
        node
        for node in PlanLog(spark).steps("sharding")
        if "Python" in node or "Arrow" in node
    ]


def test_written_shards_contain_all_edge_case_rows_in_slot_order(odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 4)
    written_rows = [
        (
            row["doc_id"],
            int(path.parent.name.removeprefix("shard=")),
            row["slot"],
            row["size"],
        )
        for path in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert written_rows == [
        (row[0], *row[4:], "clash") for row in brute_force_shards(EDGE_CASE_ROWS, 4)
    ]


def test_empty_input_produces_no_shards(no_docs):
    assert rows(assign_shards(no_docs, 3)) == []
