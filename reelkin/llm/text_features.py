"""Language-agnostic features that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa

from reelkin.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    to_utf8_bytes,
    concat_ranges,
    slice_texts_by_size,
)

_PROSE_PUNCTUATION = ".,;:'\"-()?"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "prose_mark": _PROSE_PUNCTUATION.encode(),
    "symbol": "".join(
        sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION))
    ).encode(),
    "white_space": WHITE_SPACE,
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3

FEATURES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "n_words",
    "mean_word_length",
    "short_word_share",
    "sentence_end_share",
    "stutter_share",
    "longest_stutter",
    "echo_share",
    "distinct_word_share",
    "top_word_share",
    "words_per_line",
    "distinct_line_share",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per full text and one column per ``FEATURES`` entry. Null or empty texts give zeros."""
    features = np.zeros((len(texts), len(FEATURES)))
    for row_slice in slice_texts_by_size(texts):
        columns = {
            **_extract_byte_features(texts[row_slice]),
            **_extract_word_features(texts[row_slice]),
        }
        features[row_slice] = np.column_stack([columns[name] for name in FEATURES])
    return features


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.stack(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in to_utf8_bytes(texts)
        ]
    )
    n_bytes = np.maximum(counts.sum(axis=1), 1)
    frequencies = counts / n_bytes[:, None]
    features = {
        f"{name}_share": counts[:, list(codes)].sum(axis=1) / n_bytes
        for name, codes in _BYTE_CLASSES.items()
    }
    return {
        **features,
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(axis=1),
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, WHITE_SPACE)
    lines = TokenizedTexts(texts, b"\n")
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, len(texts)) / n_words

    def repeats_at_lag(lag: int) -> np.ndarray:
        return (words.hashes == np.roll(words.hashes, lag)) & (positions >= lag)

    positions = concat_ranges(0, words.counts)
    is_repeat = repeats_at_lag(1)
    max_run_length = np.zeros(len(texts), np.int64)
    run_starts = np.flatnonzero(~is_repeat)
    np.maximum.at(
        max_run_length,
        words.owners[run_starts],
        np.diff(run_starts, append=len(is_repeat)),
    )
    n_distinct, top_count = _compute_repetition_stats(words)
    return {
        "n_words": words.counts,
        "mean_word_length": mean_per_text(words.lengths),
        "short_word_share": mean_per_text(words.lengths <= _SHORT_WORD_BYTES),
        "sentence_end_share": mean_per_text(np.isin(words.last_bytes(), list(b".?"))),
        "stutter_share": mean_per_text(is_repeat),
        "longest_stutter": max_run_length,
        "echo_share": mean_per_text(repeats_at_lag(2) | repeats_at_lag(3)),
        "distinct_word_share": n_distinct / n_words,
        "top_word_share": top_count / n_words,
        "words_per_line": words.counts / n_lines,
        "distinct_line_share": _compute_repetition_stats(lines)[0] / n_lines,
    }


def _compute_repetition_stats(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct tokens and the count of its most frequent token."""
    keys, counts = np.unique(
        (tokens.owners.astype(np.uint64) << 42) | (tokens.hashes >> 22),
        return_counts=True,
    )
    text_indices = (keys >> 42).astype(np.int64)
    top_count = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(top_count, text_indices, counts)
    return np.bincount(text_indices, minlength=len(top_count)), top_count
