"""Five-stage pipeline that turns raw documents into stored training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
All but the last return the columns of ``documents`` and drop any others. Null text is treated as empty, and empty
input produces empty output. The quality filter and the token store process each row independently. The three stages
between them are keyed by document id: they drop rows with a null id and keep one row per id.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import queries
from reelkin.llm.corpus import DOCUMENT_COLUMNS, read_table
from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.mixing import mix_documents
from reelkin.llm.near_duplicates import drop_near_duplicates
from reelkin.llm.quality import drop_low_quality
from reelkin.storage.scratch import (
    IterationCheckpointer,
    new_scratch_path,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), queries.train_quality_model(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Match the mixture's token weights by downsampling large sources and upsampling small ones."""
    return mix_documents(
        docs.select(*DOCUMENT_COLUMNS),
        queries.training_token_count(),
        queries.DEFAULT_MIXTURE,
    )


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids, and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back."""
    return queries.store_and_verify(docs, output)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet between stages.

    The token store is written to ``output``, by default a new directory under ``spark.checkpoint.dir``.
    Intermediate outputs are deleted.
    """
    *selection_stages, (_, store_stage) = STAGES
    output = output or new_scratch_path(spark)
    checkpointer = IterationCheckpointer()
    with scratch_scope(spark):
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in selection_stages:
            docs = checkpointer.save(stage(spark, docs, sf_dir))
        return store_stage(spark, docs, sf_dir, output)
