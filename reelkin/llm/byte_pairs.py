"""Batched byte-level BPE that matches the output of the ``tokenizers`` library at a fraction of its cost.

Most text consists of repeated words, and most of those are a single token. Each batch is therefore split into
chunks (pieces), which are pre-tokenized only on a miss in the task's cache. Pre-tokens known to be a single token
are looked up directly, and only the rest go through the library's BPE merges.
"""

import json
import os
import re
import string
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from reelkin.llm.words import to_utf8_bytes, combine, lengths_to_offsets, concat_ranges

# Approximate size of an encoding batch. Encoding uses about 25 times this much memory.
BATCH_BYTES = 2 * 2**20
# Each task caches the token ids of short chunks in 2**MEMO_BITS slots, and resets the cache above MEMO_IDS ids.
MEMO_BITS = 20
MEMO_IDS = 2**23

# The normalizers and pre-tokenizers for which ``_split_into_chunks`` and the plain-word fast path are known to be correct.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_BYTE_LEVEL_PIPELINE = (None, {**_BYTE_LEVEL, "use_regex": True})
_LOWERCASE_WORD_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the others to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_SYMBOL = np.array(
    [
        0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
        for b in range(256)
    ],
    "<u2",
)
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL.tolist())}
_WORD_END_SHIFT = 0x200
_PRE_TOKENS_PER_CALL = 32

# Byte classes. Classes from ``_VISIBLE`` up never start a whitespace character; non-ASCII whitespace starts with
# C2, E1, E2 or E3. ``_STOP`` bytes end a run of letters; "|" is excluded because special tokens contain it.
_UNSURE, _SPACE, _NEWLINE, _VISIBLE, _LETTER, _STOP = range(6)
_BYTE_CLASSES = np.full(256, _VISIBLE, np.uint8)
_BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE, _NEWLINE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.digits + string.punctuation).replace("|", "").encode())] = (
    _STOP
)

# Latin letters, which normalization never composes. U+0130 is excluded because it lowercases to two code points.
_PLAIN_WORD_PATTERN = (
    r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+$"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BPETokenizer:
    """Tokenizer loaded from a ``tokenizers`` JSON file on the driver and serialized with each task.

    It does not add special tokens, truncate or pad. A special token that appears in the text is encoded as one token.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.n_ids = max(hf_tokenizer.get_vocab().values()) + 1
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_strings = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_end = model.get("end_of_word_suffix") or ""
        self._merger = self._bare_merger(model)
        token_to_id = {
            **self._prove_whole_tokens(model["vocab"]),
            **{text.encode(): id_ for text, id_ in special_tokens.items()},
        }
        self.whole_tokens = pa.array(token_to_id, pa.large_binary())
        self._whole_ids = np.array(list(token_to_id.values()))
        self._memo: _TokenCache | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, chunk_offsets, text_bounds = _split_into_chunks(texts)
        _, lengths = self._recall(data, chunk_offsets)
        return np.diff(lengths_to_offsets(lengths)[text_bounds])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        data, chunk_offsets, text_bounds = _split_into_chunks(texts)
        starts, lengths = self._recall(data, chunk_offsets)
        ids = np.frombuffer(self._memo.ids, np.uint32).take(
            concat_ranges(starts, lengths)
        )
        return [
            ids[start:stop]
            for start, stop in pairwise(
                lengths_to_offsets(lengths)[text_bounds].tolist()
            )
        ]

    def _prove_whole_tokens(self, vocabulary: dict[str, int]) -> dict[bytes, int]:
        """Return the vocabulary entries that the merges encode to their own id, which not every entry does."""
        candidates = {
            _symbols_to_bytes(token.removesuffix(self._word_end)): id_
            for token, id_ in vocabulary.items()
            if token.endswith(self._word_end)
        }
        lengths, ids = self._merge(pa.array(candidates, pa.large_binary()))
        results = zip(
            candidates.items(),
            lengths.tolist(),
            ids[lengths_to_offsets(lengths)[:-1]].tolist(),
        )
        return {
            token: id_
            for (token, id_), length, first_id in results
            if (length, first_id) == (1, id_)
        }

    def __getstate__(self) -> dict:
        """Exclude the cache when pickling the tokenizer for tasks."""
        return {**vars(self), "_memo": None}

    def _recall(
        self, data: bytes, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's start and length in the cached ids, encoding and caching any misses."""
        if self._memo is None or len(self._memo.ids) > MEMO_IDS:
            self._memo = _TokenCache()
        keys = _TokenCache.keys_of(data, chunk_offsets)
        starts, lengths, misses = self._memo.look_up(keys)
        chunks = pa.Array.from_buffers(
            pa.large_string(),
            len(chunk_offsets) - 1,
            [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
        )
        distinct = chunks.take(misses).dictionary_encode()
        new_lengths, new_ids = self._encode_pieces(distinct.dictionary)
        indices = distinct.indices.to_numpy()
        starts[misses], lengths[misses] = (
            len(self._memo.ids) + lengths_to_offsets(new_lengths)[indices],
            new_lengths[indices],
        )
        self._memo.add(keys[:, misses], starts[misses], lengths[misses], new_ids)
        return starts, lengths

    def _encode_pieces(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each chunk and the concatenated token ids."""
        pre_tokens, starts, stops = self._pre_tokenize(chunks)
        matches = pc.index_in(pre_tokens, self.whole_tokens).fill_null(-1).to_numpy()
        is_single_token = matches >= 0
        lengths = np.ones(len(pre_tokens), np.int64)
        lengths[~is_single_token], merged_ids = self._merge(
            pre_tokens.filter(~is_single_token)
        )
        ids = np.repeat(self._whole_ids[matches].astype(np.uint32), lengths)
        ids[np.repeat(~is_single_token, lengths)] = merged_ids
        offsets = lengths_to_offsets(lengths)
        chunk_lengths = offsets[stops] - offsets[starts]
        return chunk_lengths, ids[concat_ranges(offsets[starts], chunk_lengths)]

    def _pre_tokenize(
        self, chunks: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the normalized pre-tokens and each chunk's start and stop index into them.

        A plain word is a single pre-token; all other chunks are split by the library.
        """
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        if self._normalizer is not None:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        split_chunks = [
            self._split(chunk.decode(errors="replace"))
            for chunk in to_utf8_bytes(chunks.filter(~is_plain))
        ]
        offsets = len(plain_words) + lengths_to_offsets(
            [len(parts) for parts in split_chunks]
        )
        stops = np.cumsum(is_plain)
        starts = stops - 1
        starts[~is_plain], stops[~is_plain] = offsets[:-1], offsets[1:]
        split_parts = pa.array(
            [part for parts in split_chunks for part in parts], pa.large_binary()
        )
        return (
            pa.concat_arrays([plain_words.cast(pa.large_binary()), split_parts]),
            starts,
            stops,
        )

    def _split(self, piece: str) -> list[bytes]:
        parts = []
        for index, segment in enumerate(self._special_strings.split(piece)):
            if index % 2:
                parts.append(segment.encode())
            else:
                normalized = (
                    segment
                    if self._normalizer is None
                    else self._normalizer.normalize_str(segment)
                )
                parts += [
                    _symbols_to_bytes(part)
                    for part, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return parts

    def _bare_merger(self, model: dict) -> Tokenizer:
        """Build a BPE-only tokenizer with a space symbol that never merges and so separates pre-tokens.

        A word's last symbol and its end-of-word suffix become one character, so that a word can end mid-string.
        """

        def fold_suffix(token: str) -> str:
            stem = token.removesuffix(self._word_end)
            return (
                token
                if stem == token
                else stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
            )

        vocabulary = {
            " ": self.n_ids,
            **{fold_suffix(token): id_ for token, id_ in model["vocab"].items()},
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return Tokenizer(
            BPE(
                vocabulary,
                [(fold_suffix(left), fold_suffix(right)) for left, right in merges],
            )
        )

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges, and return the token count of each pre-token and the concatenated token ids."""
        offsets = lengths_to_offsets(pc.binary_length(pre_tokens).to_numpy())
        symbols = _BYTE_TO_SYMBOL[
            np.frombuffer(pre_tokens.buffers()[2], np.uint8, offsets[-1])
        ]
        if self._word_end:
            symbols[offsets[1:] - 1] += _WORD_END_SHIFT
        delimited = (
            np.insert(symbols, offsets[1:], ord(" ")).tobytes().decode("utf-16-le")
        )
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[:-1:_PRE_TOKENS_PER_CALL].tolist(),
            len(delimited),
        ]
        ids = []
        for start, stop in pairwise(batch_offsets):
            ids += self._merger.encode_batch_fast(
                [delimited[start:stop]], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        return (
            np.diff(np.flatnonzero(ids == self.n_ids), prepend=-1) - 1,
            ids[ids != self.n_ids],
        )


class _TokenCache:
    """Direct-mapped cache of token ``ids`` for chunks of up to 15 bytes. A collision evicts the existing entry.

    Each slot is three integers: two hold the chunk's full bytes and size, and the third holds the range of its ids.
    """

    _KEY_BYTES = 16
    _BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).view(
        np.int64
    )

    def __init__(self):
        self.ids = array("I")
        self._slots = np.zeros((2**MEMO_BITS, 3), np.int64)

    @classmethod
    def keys_of(cls, data: bytes, chunk_offsets: np.ndarray) -> np.ndarray:
        byte_windows = np.ndarray(
            len(data) + 9, "<i8", data + bytes(cls._KEY_BYTES), strides=(1,)
        )
        starts = chunk_offsets[:-1]
        sizes = np.minimum(np.diff(chunk_offsets), cls._KEY_BYTES)
        keys = np.stack(
            [byte_windows[starts] & cls._BYTE_MASKS.take(sizes, mode="clip"), sizes]
        )
        long_indices = np.flatnonzero(sizes > 8)
        keys[1, long_indices] |= (
            byte_windows[starts[long_indices] + 8]
            & cls._BYTE_MASKS[sizes[long_indices] - 8]
        ) << 8
        return keys

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of each chunk's ids, and the indices of the cache misses."""
        key_heads, key_tails, spans = self._slots.take(self._slot_of(keys), axis=0).T
        return (
            spans >> 16,
            spans & 0xFFFF,
            np.flatnonzero((key_heads != keys[0]) | (key_tails != keys[1])),
        )

    def add(
        self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        self.ids.frombytes(ids.tobytes())
        is_cacheable = keys[1] & 0xFF < self._KEY_BYTES
        self._slots[self._slot_of(keys)[is_cacheable]] = np.column_stack(
            [*keys, starts << 16 | lengths]
        )[is_cacheable]

    @staticmethod
    def _slot_of(keys: np.ndarray) -> np.ndarray:
        return (combine(keys.view(np.uint64)) >> (64 - MEMO_BITS)).view(np.int64)


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _split_into_chunks(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the chunk offsets, and the index of each text's first chunk.

    Texts are split only where the pre-tokenizer would split in any context: before a space or on both sides of a
    newline when a visible character follows, and between a Latin-1 letter and a ``_STOP`` byte.
    """
    encoded = to_utf8_bytes(texts)
    data = b"".join(encoded)
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    current_class = byte_classes[:-1]
    next_is_visible = byte_classes[1:] >= _VISIBLE
    next_is_visible[
        text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
    ] = False
    is_line_break = (current_class == _NEWLINE) & next_is_visible
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((current_class == _SPACE) & next_is_visible) | is_line_break
    is_boundary[1:-1] |= is_line_break
    byte_values = np.frombuffer(data, np.uint8)
    stops = np.flatnonzero(byte_classes[2:] == _STOP) + 2
    follows_accented = (byte_values[stops - 2] == 0xC3) & ~np.isin(
        byte_values[stops - 1], list("×÷".encode())
    )
    is_boundary[stops[follows_accented | (byte_classes[stops - 1] == _LETTER)]] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return data, chunk_offsets, np.searchsorted(chunk_offsets, text_offsets)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    special_tokens = pa.array([token["content"] for token in added_tokens], pa.string())
    if (
        (config["normalizer"], config["pre_tokenizer"])
        not in (_BYTE_LEVEL_PIPELINE, _LOWERCASE_WORD_PIPELINE)
        or model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or len(_split_into_chunks(special_tokens)[1]) != len(special_tokens) + 1
    ):
        raise ValueError(
            "Only byte-level BPE with leading spaces, or with lower-case words, is supported."
        )
