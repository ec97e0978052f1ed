"""Word shingling, one-permutation MinHash with LSH banding, and exact Jaccard comparison."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    combine,
    build_list_array,
    lengths_to_offsets,
    mix64,
    split_batches_by_size,
)

PARITY_WORDS = 16


@dataclass(frozen=True)
class LSHConfig:
    """LSH banding parameters for a one-permutation MinHash signature of ``bands * rows`` bins.

    Two sets with Jaccard similarity ``s`` share no band with probability ``(1 - s**rows) ** bands``. With the
    defaults, that is one in eight million at ``s = 0.8``.
    """

    bands: int = 40
    rows: int = 5

    def probe_times(self) -> np.ndarray:
        """Return a matrix where ``[j, i]`` is the attempt at which empty bin ``i`` probes bin ``j``.

        Each bin has its own probe order.
        """
        n_bins = self.bands * self.rows
        hashes = mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        return hashes.argsort(axis=0).astype(np.uint16)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per signature and band, hashed from the band index and the band's rows."""
        by_band = signatures.reshape(len(signatures), self.bands, self.rows)
        return combine(
            [mix64(np.arange(self.bands, dtype=np.uint64)), *np.moveaxis(by_band, 2, 0)]
        )


def compute_minhash_signature(
    sorted_hashes: np.ndarray, probe_times: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``sorted_hashes`` in each equal-width bin, with optimal densification.

    An empty bin copies the first non-empty bin in its own probe order (Shrivastava, 2017).
    """
    n_bins = len(probe_times)
    if not len(sorted_hashes):
        return np.zeros(n_bins, np.uint64)
    bin_starts = np.searchsorted(
        sorted_hashes,
        np.arange(n_bins, dtype=np.uint64) * np.uint64((2**64 - 1) // n_bins),
    )
    is_filled = np.diff(bin_starts, append=len(sorted_hashes)) > 0
    if not is_filled.all():
        bin_starts[~is_filled] = bin_starts[is_filled][
            probe_times[is_filled][:, ~is_filled].argmin(axis=0)
        ]
    return sorted_hashes[bin_starts]


def hash_shingles(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``n_words`` words form one shingle."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    ngram_hashes = words.gram_hashes(n_words)

    def get_distinct_hashes(start: int, stop: int) -> np.ndarray:
        if stop - start >= n_words:
            sorted_hashes = np.sort(ngram_hashes[start : stop - n_words + 1])
            return sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        return (
            combine(words.hashes[start:stop, None])
            if stop > start
            else ngram_hashes[:0]
        )

    return [
        get_distinct_hashes(start, stop)
        for start, stop in pairwise(words.bounds.tolist())
    ]


def exact_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the same shingles as ``hash_shingles``, as word tuples instead of hashes."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(n_words, len(words))))))


def compute_lsh_sketches(
    docs: DataFrame, n_words: int, lsh_config: LSHConfig
) -> DataFrame:
    """Return ``n_shingles``, a ``digest`` of the shingle set, and the LSH ``buckets`` for each ``doc_id``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_times = lsh_config.probe_times()
        for batch in split_batches_by_size(batches):
            shingle_sets = hash_shingles(batch["text"], n_words)
            buckets = lsh_config.buckets(
                np.stack(
                    [
                        compute_minhash_signature(hashes, probe_times)
                        for hashes in shingle_sets
                    ]
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
                    ],
                    "buckets": _to_int64_list_array(buckets),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def build_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    """Return the hashed ``shingles`` of each ``node``'s ``text``, and their ``parity`` bitmap.

    Each bit is the parity of the number of hashes that map to it, so the Hamming distance between two bitmaps is
    a lower bound on the size of the sets' symmetric difference.
    """

    def compute_parity_bitmap(hashes: np.ndarray) -> np.ndarray:
        n_bits = 64 * PARITY_WORDS
        return np.packbits(
            np.bincount((hashes % n_bits).astype(np.int64), minlength=n_bits) & 1
        ).view(np.uint64)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = hash_shingles(batch["text"], n_words)
            parities = _to_int64_list_array(
                [compute_parity_bitmap(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": _to_int64_list_array(shingle_sets),
                    "parity": parities,
                }
            )

    return texts.mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>, parity array<bigint>"
    )


def compare(pairs: DataFrame, n_words: int, min_percent: int) -> DataFrame:
    """Flag each pair as ``linked`` if the exact Jaccard similarity of its two texts is at least ``min_percent`` percent."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_exact_set = lru_cache(maxsize=2)(exact_set)

        def is_match(low_text: pa.Scalar, high_text: pa.Scalar) -> bool:
            low_set = cached_exact_set(low_text.as_py(), n_words)
            high_set = cached_exact_set(high_text.as_py(), n_words)
            n_shared = len(low_set & high_set)
            return 100 * n_shared >= min_percent * (
                len(low_set) + len(high_set) - n_shared
            )

        for batch in batches:
            linked = pa.array(
                map(is_match, batch["low_text"], batch["high_text"]), pa.bool_()
            )
            yield pa.record_batch(
                {"low": batch["low"], "high": batch["high"], "linked": linked}
            )

    binary_pairs = pairs.selectExpr(
        "low", "high", "binary(low_text) AS low_text", "binary(high_text) AS high_text"
    )
    return binary_pairs.mapInArrow(
        compare_batches, "low bigint, high bigint, linked boolean"
    )


def _to_int64_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    return build_list_array(
        lengths_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).view(np.int64),
    )
