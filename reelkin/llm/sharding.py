"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.prefix_sums import with_prefix_sums
from reelkin.operators.joins import lookup_join
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import materialize, scratch_scope, stored_result

ID_BYTES = 8

_TEXT_BYTES = "binary(coalesce(string(text), ''))"
_SIZE_AND_CHECKSUM_EXPRS = [
    "bigint(doc_id) AS doc_id",
    f"bigint(length({_TEXT_BYTES})) + {ID_BYTES} AS size",
    f"crc32({_TEXT_BYTES}) AS text_crc32",
]


@stored_result
def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, byte ``offset`` in the corpus, ``shard`` and ``slot``.

    Rows are ordered by ``doc_id``, and a row's size is its UTF-8 text length plus 8 bytes. The total is split into
    ``n_shards`` equal byte ranges and each row is assigned to the range containing its midpoint, so no shard
    deviates from the mean size by more than the largest row. ``slot`` is the zero-based position within a shard.

    A null text is treated as empty. Every row gets its own slot: null ids sort first, and duplicate ids are ordered
    by size and checksum. Shards can be empty if a text is larger than a shard or there are too few rows. Other
    columns are ignored. Empty input gives an empty result.
    """
    return _split_into_shards(docs.selectExpr(*_SIZE_AND_CHECKSUM_EXPRS), n_shards)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write all rows to a new directory, sharded as in ``assign_shards``: one Parquet file per shard, sorted by slot.

    Input columns are preserved; ``shard`` and ``slot`` are added, replacing any existing columns with those names.
    """
    require_paths_absent(docs.sparkSession, path)
    with_sizes = docs.drop("shard", "slot").selectExpr(
        *_SIZE_AND_CHECKSUM_EXPRS, "struct(*) AS row"
    )
    with scratch_scope(docs.sparkSession):
        with_row_ids = materialize(
            with_sizes.withColumn("serial", F.monotonically_increasing_id())
        )
        assignments = _split_into_shards(with_row_ids.drop("row"), n_shards).select(
            "serial", "shard", "slot"
        )
        sharded = (
            with_row_ids.select("serial", "row")
            .join(assignments, "serial")
            .select("row.*", "shard", "slot")
        )
        ordered = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "slot"
        )
        ordered.write.partitionBy("shard").parquet(path)


def _split_into_shards(sizes: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    with_offsets = materialize(
        with_prefix_sums(sizes, sizes.columns, {"offset": "size", "position": "1"})
    )
    total_bytes = with_offsets.selectExpr("coalesce(sum(size), 1)").first()[0]
    shard_expr = f"int(CAST(2 * offset + size AS DECIMAL(20)) * {n_shards} DIV {2 * total_bytes})"
    sharded = with_offsets.withColumn("shard", F.expr(shard_expr))
    shard_starts = materialize(
        sharded.groupBy("shard").agg(F.expr("min(position) AS first_position"))
    )
    slot_expr = "position - first_position AS slot"
    return lookup_join(sharded, shard_starts, "shard").selectExpr(
        *sizes.columns, "offset", "shard", slot_expr
    )
