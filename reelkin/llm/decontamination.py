"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every sliding window of ``window`` words, the k-gram with the minimum hash is a fingerprint. Identical windows
select the same k-gram, so joining documents and benchmark items on fingerprints finds every shared window using
only a fraction of all k-grams. Each candidate match is then extended in both directions by comparing the words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import deduplicate_by_id, select_id_and_text, exclude_by_ids
from reelkin.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    combine,
    build_list_array,
    split_batches_by_size,
)
from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import materialize, stored_result

# Bloom filter size in 64-bit words per benchmark fingerprint, capped at 32 MB in total.
BLOOM_WORDS_PER_FINGERPRINT = 16
MAX_BLOOM_WORDS = 2**22

_FINGERPRINT_TYPE = "struct<fingerprint: bigint, width: int, position: bigint, before: array<binary>, onward: array<binary>>"


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for matching ``window`` consecutive words via k-grams of ``gram`` words. Shorter items match whole."""

    window: int = 10
    gram: int = 6

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be from 1 to window.")

    def select(
        self, words: TokenizedTexts, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and fingerprints selected by windows of ``width`` words. Ties pick the rightmost."""
        hashes = words.gram_hashes(min(self.gram, width))
        n_windows = max(len(hashes) - width + 1, 0)
        min_hashes = hashes[:n_windows]
        min_offsets = np.zeros(n_windows, np.int32)
        for offset in range(1, width - self.gram + 1):
            candidates = hashes[offset : offset + n_windows]
            min_offsets = np.maximum(
                min_offsets, (candidates <= min_hashes) * np.int32(offset)
            )
            min_hashes = np.minimum(min_hashes, candidates)
        window_starts = np.flatnonzero(
            words.owners[:n_windows] == words.owners[width - 1 :]
        )
        is_selected = np.zeros(len(hashes), bool)
        is_selected[window_starts + min_offsets[window_starts]] = True
        positions = np.flatnonzero(is_selected)
        return positions, combine([hashes[positions], np.uint64(width)])

    def describe(
        self,
        words: TokenizedTexts,
        width: int,
        positions: np.ndarray,
        fingerprints: np.ndarray,
    ) -> pa.StructArray:
        """Return each fingerprint with enough left and right context to cover any window that could select it."""
        columns = {
            "fingerprint": fingerprints.view(np.int64),
            "width": np.full(len(positions), width, np.int32),
            "position": positions - words.bounds[words.owners[positions]],
            "before": words.around(positions, -np.arange(1, width - self.gram + 1)),
            "onward": words.around(positions, np.arange(width)),
        }
        return pa.record_batch(columns).to_struct_array()


@stored_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and the matched ``spans`` for each ``doc_id``.

    A word counts as a hit if it is part of ``window`` consecutive words that also occur in a benchmark item, or of
    a complete occurrence of a shorter item. Words are sequences of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased. A span holds zero-based ``start`` and exclusive ``stop`` word offsets.

    Null and empty texts have no words in either input. Items with a null id produce hits but are not listed, and
    duplicate item ids are listed once. Documents with a null id are dropped, and duplicate ids keep the text that
    sorts last. Other columns are ignored, and an empty benchmark produces no hits.
    """
    item_fingerprints = materialize(_fingerprint_benchmark(benchmark, winnowing))
    widths = sorted(
        row.width for row in item_fingerprints.select("width").distinct().collect()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )
    scanned = materialize(
        _scan(
            deduplicate_by_id(select_id_and_text(docs)), winnowing, widths, bloom_filter
        )
    )

    probes = scanned.filter("probe IS NOT NULL").select("doc_id", "probe.*")
    item_lookup = item_fingerprints.selectExpr(
        "fingerprint",
        "width",
        "item_id",
        "before AS item_before",
        "onward AS item_onward",
    )
    matches = lookup_join(
        probes, item_lookup, ["fingerprint", "width"], "inner"
    ).selectExpr(
        "doc_id",
        "item_id",
        "width",
        f"position - {_common_prefix_length('before', 'item_before')} AS start",
        f"position + {_common_prefix_length('onward', 'item_onward')} AS stop",
    )
    hits_by_doc = (
        matches.filter("stop - start >= width")
        .selectExpr("doc_id", "item_id", "explode(sequence(start, stop - 1)) AS word")
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
            F.expr("sort_array(collect_set(word)) AS hit"),
        )
    )
    span_starts, span_ends = (
        f"filter(hit, (word, i) -> NOT get(hit, i + {step}) <=> word + {step})"
        for step in (-1, 1)
    )
    spans = f"zip_with({span_starts}, {span_ends}, (start, last) -> struct(start AS start, last + 1 AS stop))"
    return (
        scanned.filter("n_words IS NOT NULL")
        .join(hits_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(coalesce(array_size(hit), 0)) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({spans}, array()) AS spans",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no hits, keeping all columns."""
    return exclude_by_ids(
        deduplicate_by_id(docs),
        find_contamination(docs, benchmark, winnowing).filter("n_hit > 0"),
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            widths = np.minimum(words.counts, winnowing.window)
            for width in np.unique(widths[widths > 0]).tolist():
                positions, fingerprints = winnowing.select(words, width)
                has_width = widths[words.owners[positions]] == width
                records = winnowing.describe(
                    words, width, positions[has_width], fingerprints[has_width]
                )
                records_by_item = build_list_array(
                    np.searchsorted(positions[has_width], words.bounds), records
                )
                yield pa.record_batch(
                    {"item_id": batch["item_id"], "found": records_by_item}
                )

    items = benchmark.selectExpr("item_id", "string(text) AS text")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, found array<{_FINGERPRINT_TYPE}>"
    return (
        items.mapInArrow(fingerprint_batches, schema)
        .selectExpr("item_id", "inline(found)")
        .drop("position")
        .distinct()
    )


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a Bloom filter that prunes most document fingerprints before the join, with no false negatives."""
    n_words = min(
        item_fingerprints.count() * BLOOM_WORDS_PER_FINGERPRINT + 1, MAX_BLOOM_WORDS
    )
    nonzero_words = (
        item_fingerprints.groupBy(
            F.expr(f"shiftrightunsigned(fingerprint, 6) % {n_words} AS word")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.uint64)
    bitmap[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bitmap


def _scan(
    docs: DataFrame,
    winnowing: WinnowingConfig,
    widths: list[int],
    bloom_filter: Broadcast,
) -> DataFrame:
    """In one pass, emit an ``n_words`` row per document and a ``probe`` row per fingerprint that passes the filter."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = bloom_filter.value
        for batch in split_batches_by_size(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            tables = [pa.table({"doc_id": batch["doc_id"], "n_words": words.counts})]
            for width in widths or [winnowing.window]:
                positions, fingerprints = winnowing.select(words, width)
                might_match = (
                    bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63)
                ) & 1 > 0
                probes = winnowing.describe(
                    words, width, positions[might_match], fingerprints[might_match]
                )
                doc_ids = batch["doc_id"].take(words.owners[positions[might_match]])
                tables.append(pa.table({"doc_id": doc_ids, "probe": probes}))
            yield from pa.concat_tables(
                tables, promote_options="default"
            ).combine_chunks().to_batches()

    return docs.mapInArrow(
        scan_batches, f"doc_id bigint, n_words bigint, probe {_FINGERPRINT_TYPE}"
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Return SQL for the length of the common prefix of two word arrays. Null elements never match."""
    matches = f"zip_with({left}, {right}, (a, b) -> coalesce(a = b, false))"
    return f"(array_position(array_append({matches}, false), false) - 1)"
