"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.byte_pairs import BATCH_BYTES, BPETokenizer
from reelkin.llm.words import slice_texts_by_size


def token_count(text: Column, tokenizer: BPETokenizer) -> Column:
    """Return the number of tokens in the full text, or 0 for null.

    On load, the tokenizer verifies which vocabulary strings encode to a single token on their own. Pre-tokens in
    this ``whole_tokens`` set count as 1 directly; BPE merges run once per batch for each other distinct pre-token.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_texts_by_size(texts, BATCH_BYTES):
            counts[row_slice] = tokenizer.count(texts[row_slice])
        return pa.array(counts)

    return count(text.cast("string"))


def with_token_counts(docs: DataFrame, tokenizer: BPETokenizer) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text`` to every row, without a shuffle.

    Null and empty texts count as 0, and long texts are not truncated. Duplicate rows and null ids pass through,
    and existing columns with either name are replaced. Empty input gives an empty result.
    """
    n_bytes = F.expr("bigint(coalesce(octet_length(string(text)), 0))")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(F.col("text"), tokenizer)}
    )
