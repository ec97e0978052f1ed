"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.additive_model import AdditiveModel
from reelkin.llm.byte_pairs import BPETokenizer, resolve_tokenizer_path
from reelkin.llm.corpus import filter_by_ids, read_table
from reelkin.llm.cross_entropy import cross_entropy_difference
from reelkin.llm.decontamination import find_contamination
from reelkin.llm.mixing import WILDCARD, MixtureConfig, draw_mixture
from reelkin.llm.near_duplicates import near_duplicate_groups
from reelkin.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from reelkin.llm.sharding import assign_shards
from reelkin.llm.token_counts import token_count, with_token_counts
from reelkin.llm.token_store import write_token_store
from reelkin.storage.scratch import new_scratch_path, stored_result

TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"

# Selects a 20% holdout set of documents whose labels are never used for training.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# Sources not listed here fall into a fourth domain with weight 1.
DEFAULT_MIXTURE = MixtureConfig(
    domains={
        **{f"src{i}": "web" for i in range(10)},
        **{f"src{i}": "news" for i in range(10, 16)},
        **{f"src{i}": "books" for i in range(16, 20)},
    },
    weights={("web",): 5, ("news",): 3, ("books",): 2, (WILDCARD, "en"): 3},
    max_epochs=2,
)


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def training_token_count(tokenizer_dir: str | None = None) -> Column:
    """Return the number of tokens that a row's ``text`` occupies in a token store, including the EOS token."""
    return (
        token_count(
            F.col("text"),
            BPETokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)),
        )
        + 1
    )


def store_and_verify(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back in full, and return each document's position and token id checksum."""

    def compute_checksums(token_arrays: list[np.ndarray]) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.astype("<u4")) for ids in token_arrays], pa.int64()
        )

    tokenizer = BPETokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    store = write_token_store(
        docs, output or new_scratch_path(docs.sparkSession), tokenizer, EOS_TOKEN_ID
    )
    return store.summarize(compute_checksums, "ids_crc32 bigint")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity (word bigrams by default) and flag one to keep per group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. Use the ``held_out`` rows to evaluate the classifier on unseen labels."""
    score = quality_score(F.col("text"), train_quality_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size.

    Adding a shard would move every shard boundary, so ``grown_shard`` is always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


@stored_result
def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality, non-toxic subset and the full corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(docs, filter_by_ids(docs, target_labels))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to ``output`` and return a summary of the data read back."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def document_lengths(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length ``limit``."""
    tokenizer = BPETokenizer(resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    with_counts = with_token_counts(read_table(spark, data_dir, "documents"), tokenizer)
    return with_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with benchmark items, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    mixture: MixtureConfig = DEFAULT_MIXTURE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample as many training tokens as the corpus has, weighted by ``mixture``. Return one row per sampled copy."""
    return draw_mixture(
        read_table(spark, data_dir, "documents"),
        training_token_count(tokenizer_dir),
        mixture,
    )
