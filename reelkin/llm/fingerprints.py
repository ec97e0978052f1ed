"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004), in DataFrame operations.

Very common terms are uninformative and very rare ones are mostly noise, so the lexicon holds only terms with
mid-range inverse document frequency (IDF). A signature is the hash of a text's sorted, distinct lexicon terms.
Changing one term changes the hash, so additional signatures use random lexicon subsets, some of which omit that term.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import select_id_and_text
from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import materialize

# IDF range, as ln(documents / documents with the term): terms in 1 of 10 down to 1 of 5,000 documents.
IDF_BAND = (math.log(10), math.log(5000))
# Fraction of the lexicon sampled for each signature. Large subsets match only between near-duplicates, while
# smaller ones tolerate larger edits, so the number of matching signatures is a graded similarity measure.
# Short texts have few terms in the small subsets, so they depend on the mid-range rates.
LEXICON_SAMPLE_RATES = tuple(0.83**step for step in range(32))
# With fewer lexicon terms than this, the fingerprints of unrelated texts would collide.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 1_000_000

# Java regexes use a lookup table for individually listed Latin-1 characters, but test ranges sequentially.
_LATIN_DELIMITERS = "".join(
    rf"\x{code:02X}" for code in range(0xC0) if code > 0x7F or not chr(code).isalnum()
)
_TERM_DELIMITER_PATTERN = rf"[{_LATIN_DELIMITERS}\x{{2000}}-\x{{3003}}]"


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, path: str | None = None
) -> DataFrame:
    """Materialize each ``term`` whose IDF over all rows is within ``idf_band``, with its ``n_documents``.

    Terms are lower-cased and split on spaces, punctuation and symbols. Regardless of corpus size, the lexicon size
    is at most the mean number of terms per document times ``exp`` of the upper IDF bound.
    """
    n_documents = docs.count()
    min_doc_freq, max_doc_freq = (
        round(n_documents / math.exp(idf), 6) for idf in reversed(idf_band)
    )
    terms = (
        select_id_and_text(docs)
        .select(F.explode(_distinct_terms()).alias("term"))
        .filter("term <> ''")
    )
    counts = terms.groupBy("term").agg(F.expr("count(*) AS n_documents"))
    return materialize(
        counts.filter(F.col("n_documents").between(min_doc_freq, max_doc_freq)), path
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    sample_rates: Sequence[float] = LEXICON_SAMPLE_RATES,
) -> DataFrame:
    """Return ``n_chars``, ``text_sha256``, ``n_terms`` and ``signatures`` for each distinct ``doc_id`` and text.

    There is one signature per sample rate, which is null if the text has no term in that subset. With fewer than
    ``MIN_TERMS`` lexicon terms, the first signature falls back to a hash of the whole text, so exact duplicates
    still match. Null text is treated as empty, null ids are kept, other columns are ignored, and empty input gives
    empty output.
    """
    # Every text contains the empty term. Its code is null, but it keeps the text from being dropped by the inner join.
    empty_term = lexicon.sparkSession.range(1, numPartitions=1).selectExpr(
        "xxhash64('')", "int(NULL)"
    )
    codes = lexicon.selectExpr("xxhash64(term) AS term", "hash(term) AS code").union(
        empty_term
    )
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        codes = F.broadcast(codes)
    key_cols = ["doc_id", "n_chars", "text_sha256"]
    hashed_docs = select_id_and_text(docs).select(
        "doc_id",
        F.expr("bigint(length(text)) AS n_chars"),
        F.expr("unhex(sha2(text, 256)) AS text_sha256"),
        "text",
    )
    terms = hashed_docs.select(*key_cols, F.explode(_distinct_terms()).alias("term"))
    matched_terms = lookup_join(
        terms.withColumn("term", F.xxhash64("term")), codes, "term", "inner"
    )
    codes_by_doc = matched_terms.groupBy(*key_cols).agg(
        F.expr("sort_array(collect_set(code)) AS codes")
    )

    signatures = [
        _signature_expr(seed, sample_rate)
        for seed, sample_rate in enumerate(sample_rates)
    ]
    signatures[0] = (
        f"IF(size(codes) < {MIN_TERMS}, xxhash64(text_sha256), {signatures[0]})"
    )
    return codes_by_doc.selectExpr(
        "doc_id",
        "n_chars",
        "lower(hex(text_sha256)) AS text_sha256",
        "size(codes) AS n_terms",
        f"array({', '.join(signatures)}) AS signatures",
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of signatures that match, from 0 to 1, ignoring positions where both are null."""
    union_size = F.size(
        F.array_compact(F.zip_with(left, right, lambda a, b: F.coalesce(a, b)))
    )
    return (
        F.size(
            F.filter(
                F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
            )
        )
        / union_size
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as a colon-separated hex string, with an empty field for each null signature."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda value: F.hex(value)), ":", "")
    )


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.split(F.concat(F.lower("text"), F.lit(" ")), _TERM_DELIMITER_PATTERN)
    )


def _sample_codes_expr(codes: str, seed: int, sample_rate: float) -> str:
    return (
        codes
        if sample_rate >= 1
        else f"filter({codes}, code -> hash(code, {seed}) < {int(2**32 * sample_rate) - 2**31})"
    )


def _signature_expr(seed: int, sample_rate: float) -> str:
    """Return SQL that hashes the sorted ``codes`` in one random lexicon subset, or yields null if there are none."""
    subset = _sample_codes_expr("codes", seed, sample_rate)
    return f"nullif(xxhash64({subset}), xxhash64(array()))"
