"""On-disk storage for token ids: one zstandard frame per document, compressed with a shared dictionary.

A store is a directory with three parts, and any document can be fetched with a single range read:

- ``frames/*.bin``: the concatenated frames, sorted by ``doc_id`` across files in file name order. Each frame
  contains a document's token ids as little-endian integers, plus a checksum.
- ``index``: a Parquet table with each document's ``file``, ``offset`` and ``n_bytes``, its position in the
  global token stream (``start``, ``n_tokens``), and the hash of the dictionary needed to decompress its frame.
- ``header``: a single Parquet row with the dictionary and the integer dtype. It is written last.

Tasks write frames through ``pyarrow.fs``. Each task attempt uses a unique file name, and Spark commits the
index rows of only one attempt, so an orphaned file from a lost executor is never read.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.byte_pairs import BATCH_BYTES, BPETokenizer
from reelkin.llm.corpus import select_id_and_text
from reelkin.llm.prefix_sums import with_partitioned_prefix_sums
from reelkin.llm.words import (
    build_list_array,
    lengths_to_offsets,
    split_batches_by_size,
)
from reelkin.session import parallelism
from reelkin.storage.files import get_qualified_uri, require_paths_absent
from reelkin.storage.scratch import materialize, scratch_scope, stored_result

# Approximate targets for the input text bytes per frame file and the token ids decoded per read batch.
TEXT_BYTES_PER_FILE = 128 * 2**20
IDS_PER_BATCH = 2**21

_LOCATION_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"


@dataclass(frozen=True)
class CompressionConfig:
    """The zstandard ``level`` and the settings for training the dictionary on a bounded sample of short documents.

    Long documents gain little from a dictionary. These settings do not affect the token ids that are read back.
    """

    level: int = 1
    dictionary_bytes: int = 2**16
    sample_documents: int = 2000
    short_bytes: int = 4096


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store, holding its ``index`` and the metadata needed to decode its frames."""

    frames_uri: str
    index: DataFrame
    dictionary: bytes
    id_type: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``."""
        header = spark.read.parquet(f"{path}/header").first()
        index = spark.read.parquet(f"{path}/index")
        return cls(
            get_qualified_uri(spark, f"{path}/frames"),
            index,
            bytes(header.dictionary),
            header.id_type,
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the given index ``entries`` (default: all)."""

        def to_list_array(token_arrays: list[np.ndarray]) -> pa.Array:
            return build_list_array(
                lengths_to_offsets([len(ids) for ids in token_arrays]),
                np.concatenate(token_arrays).astype(np.int32),
            )

        return self.summarize(to_list_array, "ids array<int>", entries)

    def summarize(
        self,
        summary_fn: Callable[[list[np.ndarray]], pa.Array],
        column_ddl: str,
        entries: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but replace ``ids`` with the column ``column_ddl``, computed by ``summary_fn`` while decoding."""
        frames_uri = self.frames_uri
        dictionary = self.dictionary
        id_type = self.id_type

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                if batch["dictionary_sha256"].unique().to_pylist() != [
                    hashlib.sha256(dictionary).hexdigest()
                ]:
                    raise ValueError(
                        "The frames were compressed with another dictionary than the header's."
                    )
                chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // IDS_PER_BATCH
                for chunk_id in np.unique(chunk_ids):
                    chunk = batch.filter(chunk_ids == chunk_id)
                    token_arrays = [
                        np.frombuffer(decompressor.decompress(f), id_type)
                        for f in _read_frames(frames_uri, chunk)
                    ]
                    columns = [
                        chunk["doc_id"],
                        chunk["start"],
                        [len(ids) for ids in token_arrays],
                        summary_fn(token_arrays),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", column_ddl.split()[0]]
                    )

        entries = self.index if entries is None else entries
        partitioned = entries.repartitionById(
            parallelism(entries.sparkSession), F.expr(f"int(start DIV {IDS_PER_BATCH})")
        )
        return partitioned.sortWithinPartitions("start").mapInArrow(
            decode_batches, f"{_LOCATION_SCHEMA}, {column_ddl}"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: BPETokenizer,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory, sorted by ``doc_id``.

    A null or empty text is stored as just ``end_id``. Rows are not deduplicated, so a document repeated by a
    mixture is stored once per copy. Null ids sort first, and duplicate ids are ordered by a hash of their text.
    Other columns are ignored. Empty input gives an empty store.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    require_paths_absent(spark, path)
    id_type = "<u2" if max(tokenizer.n_ids, end_id + 1) <= 2**16 else "<u4"

    def serialize(texts: pa.Array) -> list[bytes]:
        eos_bytes = np.array(end_id, id_type).tobytes()
        return [
            ids.astype(id_type).tobytes() + eos_bytes for ids in tokenizer.encode(texts)
        ]

    is_short = f"octet_length(text) <= {compression.short_bytes}"
    n_short, n_bytes = docs.selectExpr(
        f"count_if({is_short})", "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()
    sample = _sample_texts(docs.filter(is_short), n_short, compression.sample_documents)
    dictionary = _train_dictionary(serialize(sample), compression)

    n_files = max(
        math.ceil(n_bytes / TEXT_BYTES_PER_FILE), spark.sparkContext.defaultParallelism
    )
    writer = _FrameWriter(
        get_qualified_uri(spark, f"{path}/frames"),
        serialize,
        id_type,
        dictionary,
        compression.level,
    )
    with scratch_scope(spark):
        entries = _write_frames(_range_partition(docs, n_files), writer)
        index = with_partitioned_prefix_sums(
            entries, "part", ["offset"], {"start": "n_tokens"}
        ).drop("part")
        index = index.withColumn(
            "dictionary_sha256", F.lit(hashlib.sha256(dictionary).hexdigest())
        )
        index.sortWithinPartitions("start").write.parquet(f"{path}/index")
    header = pa.table(
        {"dictionary": [dictionary], "id_type": [id_type], "end_id": [end_id]}
    )
    spark.createDataFrame(header).write.parquet(f"{path}/header")
    return TokenStore.open(spark, path)


def _sample_texts(docs: DataFrame, n_docs: int, sample_size: int) -> pa.Array:
    """Collect the texts of at most ``sample_size`` documents, sampled by a hash of their ids."""
    hashed = docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    )
    sampled = (
        hashed.filter(F.col("draw") < sample_size / max(n_docs, 1))
        .orderBy("draw", "text")
        .limit(sample_size)
    )
    return sampled.toArrow()["text"].combine_chunks()


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=256, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[: compression.dictionary_bytes]
    return dictionary.as_bytes()


def _range_partition(docs: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as ``part``.

    Partitioning by id is enough unless one id has more rows than the target partition size. To handle that skew,
    unique row ids are materialized so that even identical rows are split across partitions consistently on retry.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    if (
        docs.groupBy("doc_id")
        .count()
        .selectExpr(f"max(count) > ceil(sum(count) / {n_partitions})")
        .first()[0]
    ):
        with_row_ids = materialize(
            docs.withColumn("serial", F.monotonically_increasing_id())
        )
        partitioned = with_row_ids.repartitionByRange(
            n_partitions, *sort_keys, "serial"
        )
    else:
        partitioned = docs.repartitionByRange(n_partitions, "doc_id")
    return partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )


@dataclass(frozen=True)
class _FrameWriter:
    """Writes one partition to a single frame file and yields an index entry for each row."""

    SCHEMA = "doc_id bigint, part int, file string, offset bigint, n_bytes bigint, n_tokens bigint"

    frames_uri: str
    serialize: Callable[[pa.Array], list[bytes]]
    id_type: str
    dictionary: bytes
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        compressor = zstandard.ZstdCompressor(
            self.level,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        file_system, frames_dir = FileSystem.from_uri(self.frames_uri)
        file_name = f"{first_batch['part'][0].as_py():08d}-{uuid.uuid4().hex}.bin"
        file_system.create_dir(frames_dir)
        with file_system.open_output_stream(f"{frames_dir}/{file_name}") as file:
            for batch in split_batches_by_size(
                chain([first_batch], batches), BATCH_BYTES
            ):
                payloads = self.serialize(batch["text"])
                frames = [compressor.compress(payload) for payload in payloads]
                offsets = file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                file.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": batch["part"],
                        "file": [file_name] * len(batch),
                        "offset": offsets[:-1],
                        "n_bytes": np.diff(offsets),
                        "n_tokens": [
                            len(payload) // np.dtype(self.id_type).itemsize
                            for payload in payloads
                        ],
                    }
                )


@stored_result
def _write_frames(ordered: DataFrame, writer: _FrameWriter) -> DataFrame:
    return ordered.mapInArrow(writer.write, writer.SCHEMA)


def _read_frames(frames_uri: str, entries: pa.RecordBatch) -> Iterator[pa.Buffer]:
    """Yield the frames for the given index entries, coalescing adjacent frames into a single read."""
    file_system, frames_dir = FileSystem.from_uri(frames_uri)
    offsets = entries["offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    run_keys = zip(
        entries["file"].to_pylist(), offsets - lengths_to_offsets(sizes)[:-1]
    )
    for (file_name, _), run in groupby(
        zip(run_keys, offsets.tolist(), sizes.tolist()), key=lambda entry: entry[0]
    ):
        _, starts, lengths = zip(*run)
        with file_system.open_input_file(f"{frames_dir}/{file_name}") as file:
            buffer = pa.py_buffer(file.read_at(sum(lengths), starts[0]))
        yield from (
            buffer.slice(start - starts[0], length)
            for start, length in zip(starts, lengths)
        )
