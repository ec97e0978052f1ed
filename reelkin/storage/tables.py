"""Parquet tables with atomic, idempotent commits.

A commit writes its changes to a new directory (a part), then publishes the next version of the table's manifest,
which lists the active parts. Unlisted directories are never read, so a job can safely fail at any point. Concurrency
is optimistic: each version can be published only once, so if two writers start from the same version, the second
fails. The manifest also records commit IDs and repeated commits are skipped, so deliveries and batches can be
replayed.

Parts are merged on read. Compaction is size-tiered: a part is compacted with the newer parts once they outgrow it,
so each row is rewritten only a logarithmic number of times. A table instance sees the version it opened plus its
own commits.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.operators.joins import lookup_join
from reelkin.storage import files

# Compact a part when the total size of the newer parts reaches this multiple of its size.
MERGE_RATIO = 4
# Split large parts into buckets of one to two times this size, so key lookups can use bucket pruning.
BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 2**14

# A commit ID is a name or a monotonically increasing number, such as a micro-batch ID. Only the latest number is
# stored, so the manifest does not grow with a stream. A commit whose ID is ``None`` is never skipped.
CommitId = str | int | None


class _Part(NamedTuple):
    folder: str
    n_bytes: int
    n_buckets: int


class _Manifest(NamedTuple):
    parts: Sequence[_Part] = ()
    names: Sequence[str] = ()
    last_number: int = -1
    n_changes: int = 0


class SnapshotTable:
    """A table that is overwritten in full. It is empty until its first commit.

    ``bucket_by`` is the bucketing column, typically the one that reads filter on.
    """

    _BOOKKEEPING = ""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self._bucket_by = bucket_by
        self._written: dict[str, files.ManagedDirectory] = {}
        self._version = self._latest_version()
        self._manifest = _Manifest()
        if self._version:
            payload = json.loads(
                files.read_text(spark, self._manifest_path(self._version))
            )
            self._manifest = _Manifest(
                **{**payload, "parts": [_Part(*part) for part in payload["parts"]]}
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._version > 0

    @property
    def n_changes(self) -> int:
        """The number of incremental commits, excluding full overwrites."""
        return self._manifest.n_changes

    def has_applied(self, commit_id: CommitId) -> bool:
        """Return whether ``commit_id`` has already been committed."""
        return (
            commit_id <= self._manifest.last_number
            if isinstance(commit_id, int)
            else commit_id in self._manifest.names
        )

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``within`` on all of its columns."""
        return (
            self._fold(self._manifest.parts, within)
            .filter(self._visible)
            .select(*self.columns)
        )

    def replace(self, df: DataFrame, commit_id: CommitId = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has_applied(commit_id):
            self._publish(commit_id, parts=[self._write(df.select(*self.columns))])

    def expunge(self, keys: DataFrame) -> list[str]:
        """Rewrite the table without rows matching ``keys``, and delete obsolete directories this instance wrote.

        Returns the ``obsolete_folders`` left by other runs, which may still contain the deleted rows.
        """
        if not self._scan(self._manifest.parts, keys).isEmpty():
            self.replace(lookup_join(self.read(), keys, keys.columns, "left_anti"))
        for folder in self._written.keys() - {
            part.folder for part in self._manifest.parts
        }:
            self._written.pop(folder).remove()
        return self.obsolete_folders()

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned directories, which their owner can delete once no reader uses them."""
        active_folders = {part.folder for part in self._manifest.parts}
        return [
            f"{self.path}/{folder}"
            for folder in files.list_names(self.spark, self.path)
            if folder[:10].isdigit()
            and int(folder[:10]) <= self._version
            and folder not in active_folders
        ]

    @property
    def _visible(self) -> str:
        return "true"

    def _fold(
        self, parts: Sequence[_Part], within: DataFrame | None = None
    ) -> DataFrame:
        """Merge consecutive parts into one DataFrame with the storage schema, including any metadata columns."""
        return self._scan(parts, within)

    def _change(self, df: DataFrame, commit_id: CommitId) -> None:
        """Commit a new part. Older parts are compacted first, so the latest part contains only this commit."""
        if self.has_applied(commit_id):
            return
        parts = list(self._manifest.parts)
        for index, part in enumerate(parts):
            newer_bytes = sum(newer_part.n_bytes for newer_part in parts[index + 1 :])
            if newer_bytes >= MERGE_RATIO * part.n_bytes:
                compacted_df = self._fold(parts[index:]).filter(
                    "true" if index else self._visible
                )
                parts[index:] = [
                    self._write(
                        compacted_df, self._n_buckets(part.n_bytes + newer_bytes)
                    )
                ]
                break
        self._publish(
            commit_id, parts=[*parts, self._write(df)], n_changes=self.n_changes + 1
        )

    def _scan(
        self, parts: Sequence[_Part], within: DataFrame | None = None
    ) -> DataFrame:
        schema = self.schema + self._BOOKKEEPING
        folders = self._folders(parts, within)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
        return (
            df
            if within is None
            else lookup_join(df, within, within.columns, "left_semi")
        )

    def _folders(self, parts: Sequence[_Part], within: DataFrame | None) -> list[str]:
        """Return the directories to scan, pruning buckets by the keys in ``within`` where possible."""
        max_buckets = max((part.n_buckets for part in parts), default=1)
        if max_buckets == 1 or within is None or self._bucket_by not in within.columns:
            return [f"{self.path}/{part.folder}" for part in parts]
        bucket_ids = [
            bucket
            for (bucket,) in within.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]
        folders = {
            f"{self.path}/{part.folder}"
            + (f"/key_bucket={bucket % part.n_buckets}" if part.n_buckets > 1 else "")
            for part in parts
            for bucket in bucket_ids
        }
        return [
            folder for folder in sorted(folders) if files.exists(self.spark, folder)
        ]

    def _bucket(self, n_buckets: int):
        key = F.col(self._bucket_by).cast(self._fields[self._bucket_by].dataType)
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).alias("key_bucket")

    def _n_buckets(self, n_bytes: int) -> int:
        """Return a power-of-two bucket count, so a key's bucket in a large part gives its bucket in smaller ones."""
        target_buckets = max(n_bytes // BUCKET_BYTES, 1) if self._bucket_by else 1
        return min(1 << (target_buckets.bit_length() - 1), MAX_BUCKETS)

    def _write(self, df: DataFrame, n_buckets: int = 1) -> _Part:
        """Write a part. An unbucketed part is rewritten with bucketing if it turns out to be large."""
        name = f"{self._version + 1:010d}-{uuid.uuid4().hex[:12]}"
        part_dir = self._written[name] = files.ManagedDirectory(
            self.spark, f"{self.path}/{name}"
        )
        if n_buckets > 1:
            bucketed_df = df.select("*", self._bucket(n_buckets)).hint(
                "rebalance", "key_bucket"
            )
            bucketed_df.write.partitionBy("key_bucket").parquet(
                part_dir.path, mode="append"
            )
        else:
            df.write.parquet(part_dir.path, mode="append")
        part = _Part(name, files.n_bytes(self.spark, part_dir.path), n_buckets)
        if n_buckets == 1 and self._n_buckets(part.n_bytes) > 1:
            part = self._write(self._scan([part]), self._n_buckets(part.n_bytes))
            self._written.pop(name).remove()
        return part

    def _publish(self, commit_id: CommitId, **updates) -> None:
        if isinstance(commit_id, int):
            updates["last_number"] = commit_id
        elif commit_id is not None:
            updates["names"] = [*self._manifest.names, commit_id]
        manifest = self._manifest._replace(**updates)
        files.publish(
            self.spark,
            self._manifest_path(self._version + 1),
            json.dumps(manifest._asdict()),
        )
        self._version, self._manifest = self._version + 1, manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


class AppendOnlyTable(SnapshotTable):
    """A table that supports idempotent appends."""

    def append(self, df: DataFrame, commit_id: CommitId) -> None:
        """Append ``df`` unless ``commit_id`` has already been applied."""
        self._change(df.select(*self.columns), commit_id)


class KeyedTable(SnapshotTable):
    """A table with one row per non-null key that supports upserts and deletes, bucketed by its first key column."""

    _BOOKKEEPING = ", _deleted boolean, _version bigint"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, bucket_by=keys[0])
        self.keys = list(keys)

    def merge(
        self,
        changes_df: DataFrame,
        commit_id: CommitId = None,
        delete_if: str = "false",
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key. Rows matching ``delete_if`` delete their key."""
        metadata_exprs = f"{delete_if} AS _deleted", f"{self._version + 1}L AS _version"
        self._change(changes_df.selectExpr(*self.columns, *metadata_exprs), commit_id)

    @property
    def _visible(self) -> str:
        return "_deleted IS NOT TRUE"

    def _fold(
        self, parts: Sequence[_Part], within: DataFrame | None = None
    ) -> DataFrame:
        base_df = self._scan(parts[:1], within)
        if len(parts) < 2:
            return base_df
        changes_df = self._scan(parts[1:], within)
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        if len(parts) > 2:
            latest_record = F.max_by(F.struct(*changes_df.columns), "_version").alias(
                "newest"
            )
            changes_df = (
                changes_df.groupBy(*self.keys).agg(latest_record).select("newest.*")
            )
        return changes_df.unionByName(unchanged_df)


class RollupTable(SnapshotTable):
    """A table of running aggregates, updated incrementally from partial aggregates.

    ``combine`` maps each value column to an associative SQL aggregate, such as ``sum`` or ``max``. All other
    columns form the grouping key. Rows whose aggregated values do not satisfy ``keep_if`` are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Mapping[str, str],
        keep_if: str = "true",
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema, bucket_by)
        self._combine = combine
        self._keep_if = keep_if

    def add(self, df: DataFrame, commit_id: CommitId) -> None:
        """Merge ``df`` (one row per key) into the aggregates unless ``commit_id`` has already been applied."""
        self._change(df.select(*self.columns), commit_id)

    def last_added(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._scan(self._manifest.parts[-1:])

    def before_last_added(self, within: DataFrame | None = None) -> DataFrame:
        """Return the result of ``read`` as it was before the latest commit."""
        return self._fold(self._manifest.parts[:-1], within).filter(self._keep_if)

    @property
    def _visible(self) -> str:
        return self._keep_if

    def _fold(
        self, parts: Sequence[_Part], within: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(parts, within)
        if len(parts) < 2:
            return df
        keys = [column for column in self.columns if column not in self._combine]
        agg_exprs = [
            F.expr(f"{agg_func}({column}) AS {column}")
            for column, agg_func in self._combine.items()
        ]
        return df.groupBy(*keys).agg(*agg_exprs).select(*self.columns)
