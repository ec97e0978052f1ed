"""Cutting a batch of texts into words and hashing them, with array operations inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Work arrays take some tens of bytes per byte of text, so texts are processed about this many bytes at a time.
SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _SPREAD_1, _SPREAD_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _SPREAD_1
    values = (values ^ (values >> 27)) * _SPREAD_2
    return values ^ (values >> 31)


def combine(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row from columns of hashes, whose order matters."""
    total = np.zeros(1, np.uint64)
    for column in columns:
        total = total * _GOLDEN + column
    return mix64(total)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """The lists that ``offsets`` cuts out of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; none for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slice_texts_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Runs of whole texts that exceed ``max_bytes`` by one text at most."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    cuts = [0, *(np.flatnonzero(np.diff(ends // max_bytes)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(cuts) if start < stop]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_texts_by_size(batch["text"], max_bytes)
        )


class TokenizedTexts:
    """The words of some texts, numbered through all of them: runs of bytes between ``separators``, A-Z lower-cased.

    The words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``; ``owners`` leads from a word back to its text.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        raw, gap = to_utf8_bytes(texts), separators[:1]
        self._bytes = gap.join([b"", *raw, gap * 8]).lower()
        in_word = np.frombuffer(
            self._bytes.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in raw])
        )
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(raw)), self.counts)
        self.hashes = self._hash_words()

    def gram_hashes(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words from each word on. It means nothing where they run past their text."""
        padded = np.concatenate([self.hashes, np.zeros(n - 1, np.uint64)])
        return combine(padded[shift : shift + len(self.hashes)] for shift in range(n))

    def last_bytes(self) -> np.ndarray:
        """The last byte of each word."""
        return np.frombuffer(self._bytes, np.uint8)[self._starts + self.lengths - 1]

    def around(self, positions: np.ndarray, steps: np.ndarray) -> pa.ListArray:
        """For each position, the words that lie ``steps`` away from it; null outside its text."""
        wanted = positions[:, None] + steps
        owners = self.owners[positions, None]
        outside = (wanted < self.bounds[owners]) | (wanted >= self.bounds[owners + 1])
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._bytes))),
            pa.py_buffer(self._bytes),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        found = words_and_gaps.take(pa.array(2 * wanted.ravel(), mask=outside.ravel()))
        return build_list_array(
            np.arange(len(positions) + 1) * len(steps), found.cast(pa.binary())
        )

    def _hash_words(self) -> np.ndarray:
        """Hash eight bytes at a time; most words need one such block."""
        from_each_byte = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )

        def blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            surplus_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return mix64(
                (from_each_byte[starts] << surplus_bits)
                + remaining.astype(np.uint64) * _GOLDEN
            )

        hashes = blocks(self._starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        n_more = (self.lengths[long] - 1) // 8
        words = np.repeat(long, n_more)
        skipped = 8 * concat_ranges(1, n_more)
        np.add.at(
            hashes,
            words,
            blocks(self._starts[words] + skipped, self.lengths[words] - skipped),
        )
        return hashes
