"""Corpus table schemas, and helpers that filter documents by id without shuffling every text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Id sets up to this size are broadcast. Larger ones are joined with the documents that pass a Bloom filter of the ids.
MAX_BROADCAST_IDS = 1_000_000
# Bloom filter size in 64-bit words. Only the non-zero words are broadcast.
SIEVE_WORDS = 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    The duplicate check reads only the id column.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.selectExpr("count(*) = count(DISTINCT doc_id)").first()[0]:
        return docs
    keyed = docs.selectExpr(
        "doc_id",
        "struct(*) AS row",
        "struct(text, xxhash64(to_json(struct(*)))) AS precedence",
    )
    return (
        keyed.groupBy("doc_id")
        .agg(F.expr("max_by(row, precedence) AS row"))
        .select("row.*")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    The Bloom filter is a bitmap of the hashed integer keys. Its size is bounded, so more keys only raise the
    false positive rate.
    """

    def word_index(key: str) -> str:
        return f"pmod(shiftright(xxhash64(bigint({key})), 6), {SIEVE_WORDS})"

    def bit_mask(key: str) -> str:
        return f"shiftleft(1L, int(xxhash64(bigint({key})) & 63))"

    bloom_filter = keys.groupBy(F.expr(f"{word_index(on)} AS word")).agg(
        F.expr(f"bit_or({bit_mask(on)}) AS bits")
    )
    might_match = F.expr(
        f"sieve.word = {word_index(f'sifted.{on}')} AND sieve.bits & {bit_mask(f'sifted.{on}')} <> 0"
    )
    df = df.alias("sifted")
    bloom_filter = F.broadcast(bloom_filter.alias("sieve"))
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in the materialized ``ids``, keeping all columns."""
    if ids.count() <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi").to(
            docs.schema
        )
    candidates, _ = split_by_bloom_filter(docs, ids, "doc_id")
    return candidates.join(ids.select("doc_id"), "doc_id", "left_semi").to(docs.schema)


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the materialized ``ids``, keeping all columns."""
    if ids.count() <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_anti").to(
            docs.schema
        )
    candidates, unmatched = split_by_bloom_filter(docs, ids, "doc_id")
    return unmatched.unionByName(
        candidates.join(ids.select("doc_id"), "doc_id", "left_anti")
    )
