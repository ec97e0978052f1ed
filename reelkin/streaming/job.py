"""File stream readers and the base class for streaming jobs.

The jobs use no watermarks, so late rows are never dropped. Their results match the batch results
regardless of arrival order or micro-batch boundaries.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.session import SHUFFLE_PARTITIONS, fallback_settings, parallelism
from reelkin.sources.tables import SCHEMAS, DataCatalog
from reelkin.sources.text import LINE_TABLE_SCHEMA, TEXT_COLUMNS, is_line_table
from reelkin.storage.scratch import new_scratch_path, scratch_scope

FILES_PER_BATCH = 1000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    catalog: DataCatalog, table_name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a typed table's existing and newly arriving files as a stream."""
    reader = catalog.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(SCHEMAS[table_name]).parquet(
        _to_literal_glob(catalog.path(table_name))
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a directory of text files, or a line table, as a stream of lines."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if is_line_table(path):
        return reader.schema(LINE_TABLE_SCHEMA).parquet(_to_literal_glob(path))
    return reader.text(path).selectExpr(*TEXT_COLUMNS)


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``, so the file stream source accepts either a file or a directory."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables under ``output`` from a stream.

    Spark's checkpoint in the same directory records the files in each micro-batch, and every table commit uses
    the batch ID as its commit ID. On restart, the unfinished batch is replayed and its completed commits are
    skipped, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Apply any preprocessing that depends on the micro-batch's original partitioning."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggered every ``interval`` (e.g. ``"1 minute"``), else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        # Use RocksDB: state is unbounded without a watermark, and the default state store keeps it all on the heap.
        with fallback_settings(
            self.spark,
            {
                _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
                SHUFFLE_PARTITIONS: parallelism(self.spark),
            },
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the input that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators require the batch to be fully evaluated exactly once. Reading it back through the
        # job's own session restores adaptive query execution, which the stateful query's session disables.
        with scratch_scope(self.spark):
            batch_df, staging_path = self.settle(batch_df), new_scratch_path(self.spark)
            batch_df.write.parquet(staging_path)
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
            )
