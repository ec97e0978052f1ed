"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a table there cuts its lineage, lets it outlive any executor, and tells Spark its true size, so
that it is broadcast only when it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelkin.session import fallback_settings, is_local
from reelkin.storage.files import ManagedDirectory

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Maximum records per file for tables with many narrow rows.
NARROW_FILE_ROWS = 2**17
_LOW_FOOTPRINT_SETTINGS = {
    # A table's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_created_table_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "tables_made", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="reelkin-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(Path(temp_dir).as_uri())
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch space without creating it."""
    return f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/reelkin-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Persist results elsewhere before exiting."""
    scope_dir = ManagedDirectory(spark, new_scratch_path(spark))
    token = _scratch_scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scope_dir.remove()


def materialize(
    df: DataFrame, path: str | None = None, **options: int | str
) -> DataFrame:
    """Write ``df`` to a new Parquet directory, in scratch space by default, and read it back."""
    spark = df.sparkSession
    path = path or f"{_create_table_dir(spark).path}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize narrow rows with a per-file record limit, so no task reads more than a few million of them.

    Spark sizes scan partitions by compressed bytes, but limits the number of files per task however small they are.
    IDs in large tables have too high a cardinality for dictionary encoding, and zstd compresses them far better
    than Snappy.
    """
    return materialize(df, path, maxRecordsPerFile=NARROW_FILE_ROWS, compression="zstd")


def _create_table_dir(spark: SparkSession) -> ManagedDirectory:
    table_dir = ManagedDirectory(spark, new_scratch_path(spark))
    created_dirs = _created_table_dirs.get()
    if created_dirs is not None:
        created_dirs.append(table_dir)
    return table_dir


def tidy(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to clean up the scratch tables it created, except those its lazy result still reads.

    The result must not reference a scratch table only through a subquery, as ``inputFiles`` omits those inputs.
    """

    @wraps(query)
    def wrapper(*args, **kwargs) -> DataFrame:
        created_dirs, referenced_names = [], set()
        token = _created_table_dirs.set(created_dirs)
        try:
            df = query(*args, **kwargs)
            referenced_names = {
                name
                for file in (df.inputFiles() if created_dirs else [])
                for name in file.split("/")
            }
            return df
        finally:
            _created_table_dirs.reset(token)
            for table_dir in created_dirs:
                if table_dir.path.rpartition("/")[2] not in referenced_names:
                    table_dir.remove()

    return wrapper


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result as one scratch table and clean up its intermediate tables.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(source: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        result_path = new_scratch_path(spark)
        with scratch_scope(spark), fallback_settings(spark, _LOW_FOOTPRINT_SETTINGS):
            return materialize(job(source, *args, **kwargs), result_path)

    return wrapper


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest ``max_checkpoints`` on disk."""

    def __init__(self, max_checkpoints: int = 1):
        self._keep = max_checkpoints
        self._folders: list[ManagedDirectory] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state, which may depend on any retained checkpoint."""
        table_dir = _create_table_dir(df.sparkSession)
        checkpointed_df = materialize(df, f"{table_dir.path}/state")
        self._folders.append(table_dir)
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return checkpointed_df
