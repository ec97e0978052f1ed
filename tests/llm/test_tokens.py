"""Test token ids and counts against the reference ``tokenizers`` library, and the token store round trip."""

import hashlib
import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from reelkin.llm import byte_pairs
from reelkin.llm.byte_pairs import BPETokenizer, resolve_tokenizer_path
from reelkin.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from reelkin.llm.token_counts import with_token_counts
from reelkin.llm.token_store import TokenStore, write_token_store
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    *"\N{ZERO WIDTH SPACE}\x00\x7f.,!'|<>=×÷¿€…漢\U0001f600",
    *"\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}İΣßÿŸſµǅ\N{ARABIC-INDIC DIGIT THREE}",
    *[" ", " ", "\n", "  ", "the", "The", "É", "é", "x", "12", "'s", "'LL"],
    *["<|endoftext|>", "<|startoftext|>", "</w>"],
]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(6000)
    ]
    codepoint_texts = [
        f"{char} a{char}. {char}B{char}" for char in map(chr, range(0x250))
    ]
    shared_prefix_texts = [
        f"{'q' * length}{suffix}"
        for length in range(20)
        for suffix in ("x", "y", "\x00", "\x00\x00")
    ] * 3
    return [
        None,
        "",
        *random_texts,
        *codepoint_texts,
        *shared_prefix_texts,
        "ab" * 5000,
        " " * 300,
        prose(3, 500),
        "<|ENDOFTEXT|>",
    ]


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_ids_and_counts_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MEMO_IDS", 20_000)
    monkeypatch.setattr(byte_pairs, "MEMO_BITS", 10)
    bpe_tokenizer = BPETokenizer(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = make_edge_case_texts()
    for batch in [[], [None], ["a"], *(texts[start::7] for start in range(7))]:
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            ids.tolist() for ids in bpe_tokenizer.encode(pa.array(batch, pa.string()))
        ] == expected
        assert bpe_tokenizer.count(pa.array(batch, pa.string())).tolist() == list(
            map(len, expected)
        )


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    reference = Tokenizer(
        models.BPE(dict(zip(tokens, range(259))), [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(str(tmp_path / "tiny.json"))
    bpe_tokenizer = BPETokenizer(str(tmp_path / "tiny.json"))
    assert {b"ab", b"bc", b"abc"} - set(bpe_tokenizer.whole_tokens.to_pylist()) == {
        b"abc"
    }
    assert bpe_tokenizer.count(pa.array(["ab", "abc"])).tolist() == [1, 2]

    (tmp_path / "other.json").write_text(
        json.dumps({**json.loads(reference.to_str()), "normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        BPETokenizer(str(tmp_path / "other.json"))


def test_counts_tokens_for_every_row(odd_docs, no_docs, tokenizer, library_ids):
    counts_df = with_token_counts(odd_docs, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(rows(counts_df), key=repr) == sorted(expected, key=repr)
    assert rows(with_token_counts(no_docs, tokenizer)) == []


@pytest.mark.parametrize("n_copies", [1, 400])
def test_store_round_trips_all_rows_in_order(
    spark, tmp_path, tokenizer, library_ids, n_copies
):
    documents = [
        *EDGE_CASE_ROWS,
        *((n, prose(n, n % 60)) for n in range(400, 100, -1)),
        *[(50, "once more")] * n_copies,
    ]
    store = write_token_store(
        make_documents_df(spark, documents),
        str(tmp_path / "a store"),
        tokenizer,
        end_id=0,
    )
    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)

    expected = [(doc_id, [*library_ids(text), 0]) for doc_id, text, *_ in documents]
    assert sorted(((row.doc_id, row.ids) for row in stored_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in documents if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    index = sorted(store.index.collect(), key=lambda row: row.start)
    files = {
        path.name: path.read_bytes()
        for path in sorted(Path(tmp_path, "a store", "frames").iterdir())
    }
    frames = [files[row.file][row.offset : row.offset + row.n_bytes] for row in index]
    assert b"".join(frames) == b"".join(files.values())
    assert max(sum(row.file == name for row in index) for name in files) < 0.45 * len(
        documents
    )
    assert {row.dictionary_sha256 for row in index} == {
        hashlib.sha256(store.dictionary).hexdigest()
    }

    short_docs = [
        (frame, np.array(row.ids, "<u2").tobytes())
        for frame, row in zip(frames, stored_rows)
        if row.n_tokens < 500
    ]
    assert sum(len(frame) for frame, _ in short_docs) < 0.9 * sum(
        len(zstandard.compress(ids)) for _, ids in short_docs
    )
    subset_df = store.read(store.index.filter("doc_id IN (4, 101, 103)")).select(
        "doc_id", "ids"
    )
    assert rows(subset_df) == sorted(
        entry for entry in expected if entry[0] in (4, 101, 103)
    )


def test_store_rejects_mismatched_dictionary_and_existing_directory(
    spark, tmp_path, tokenizer
):
    docs_df = make_documents_df(spark, [(1, "a")])
    path = str(tmp_path / "store")
    store = write_token_store(docs_df, path, tokenizer, end_id=70_000)
    assert rows(store.read()) == [(1, 0, 2, [64, 70_000])]
    with pytest.raises(PythonException, match="another dictionary"):
        TokenStore(
            store.frames_uri, store.index, b"something else", store.id_type
        ).read().collect()
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, path, tokenizer, end_id=0)
