from pathlib import Path
from types import SimpleNamespace

import pytest

from reelkin.session import run_concurrently
from reelkin.storage import scratch, tables
from reelkin.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_narrow,
    scratch_scope,
    stored_result,
    tidy,
)
from reelkin.storage.tables import (
    KeyedTable,
    AppendOnlyTable,
    RollupTable,
    SnapshotTable,
)
from tests.support import make_df, rows

SCHEMA = "key bigint, value bigint"


def get_local_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = get_local_input_files(materialize(spark.range(3)))
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
            for path in scoped_files
        )
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_df.count() == 3


def test_concurrent_steps_inherit_callers_scratch_scope(spark):
    with scratch_scope(spark):
        materialized = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        assert [df.count() for df in materialized] == [1, 2]
    assert not any(
        path.exists() for df in materialized for path in get_local_input_files(df)
    )


@pytest.mark.parametrize(
    ("decorator", "last_stays"), [(tidy, True), (stored_result, False)]
)
def test_query_deletes_scratch_tables_not_referenced_by_result(
    spark, decorator, last_stays
):
    materialized = []

    @decorator
    def query(spark):
        materialized.append(materialize(spark.range(3)))
        materialized.append(materialize(materialized[0].selectExpr("id * 2 AS id")))
        return materialized[1].filter("id > 0")

    assert rows(query(spark)) == [(2,), (4,)]
    assert [get_local_input_files(df)[0].exists() for df in materialized] == [
        False,
        last_stays,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first = checkpointer.save(spark.range(3))
    second = checkpointer.save(first.selectExpr("id + 1 AS id"))
    assert rows(second) == [(1,), (2,), (3,)]
    assert not any(path.exists() for path in get_local_input_files(first))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr(
                "id AS key", "IF(id = 8, raise_error('broken'), id) AS value"
            )
        )
    assert rows(SnapshotTable(spark, str(tmp_path), SCHEMA).read()) == [(1, 1)]

    table.replace(make_df(spark, SCHEMA, [(2, 2)]))
    assert rows(table.read()) == [(2, 2)]
    assert len(table.obsolete_folders()) == 2
    assert (
        str(get_local_input_files(table.read())[0].parent)
        not in table.obsolete_folders()
    )


def test_merge_keeps_latest_change_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_RATIO", 1.5)
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]), {}
    for changes in [
        {1: 1, 2: 2, 3: 3},
        {1: None, 2: 5},
        {1: 7, 9: None},
        {3: None},
        {2: None, 4: 4},
    ]:
        table.merge(
            make_df(spark, SCHEMA, list(changes.items())), delete_if="value IS NULL"
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert rows(table.read()) == sorted(expected.items())
    assert len(table.obsolete_folders()) >= 3


def test_rollup_add_is_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_RATIO", 0)

    def open_table() -> RollupTable:
        return RollupTable(
            spark, str(tmp_path), SCHEMA, {"value": "sum"}, keep_if="value <> 0"
        )

    batches = {"a/b:c-d": [(1, 2), (2, 3)], "second": [(1, -2), (2, 1)]}
    for batch_id in [*batches, *batches]:
        open_table().add(make_df(spark, SCHEMA, batches[batch_id]), batch_id)
    assert rows(open_table().read()) == [(2, 4)]


def test_append_only_table_keeps_duplicates_and_supports_filtered_reads(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    for batch_id in "aab":
        table.append(make_df(spark, SCHEMA, [(1, 1), (2, 2)]), batch_id)
    assert rows(table.read(within=make_df(spark, "key bigint", [(2,)]))) == [
        (2, 2),
        (2, 2),
    ]


def test_tombstones_survive_minor_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_RATIO", 0.5)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.range(9000).selectExpr("id AS key", "xxhash64(id) AS value"))
    base_files = set(get_local_input_files(table.read()))
    for key in range(3):
        table.merge(make_df(spark, SCHEMA, [(key, None)]), key, delete_if="true")
    assert table.obsolete_folders() and base_files <= set(
        get_local_input_files(table.read())
    )
    assert rows(table.read().selectExpr("min(key)", "count(*)")) == [(3, 8997)]


def test_reads_prune_buckets_and_small_appends_do_not_rewrite_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 10_000)

    def open_table() -> AppendOnlyTable:
        return AppendOnlyTable(spark, str(tmp_path), SCHEMA, bucket_by="key")

    open_table().append(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"), 0
    )
    base_files = set(get_local_input_files(open_table().read()))
    for batch_id in [*range(1, 8), 3]:
        open_table().append(make_df(spark, SCHEMA, [(5, batch_id)]), batch_id)

    single_key_df = open_table().read(within=make_df(spark, "key int", [(5,)]))
    assert single_key_df.count() == 8
    assert (
        len(base_files) >= 16
        and len(base_files & set(get_local_input_files(single_key_df))) == 1
    )
    assert open_table().obsolete_folders() and base_files <= set(
        get_local_input_files(open_table().read())
    )
    manifests = sorted((tmp_path / "_commits").glob("*.json"))
    assert (
        len(manifests) == 8
        and manifests[-1].stat().st_size < manifests[4].stat().st_size
    )


def test_second_writer_fails_on_version_conflict(spark, tmp_path):
    first_writer, second_writer = (
        AppendOnlyTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    first_writer.append(make_df(spark, SCHEMA, [(1, 1)]), "delivery")
    with pytest.raises(FileExistsError, match="Another writer"):
        second_writer.append(make_df(spark, SCHEMA, [(1, 1)]), "delivery")
    assert rows(AppendOnlyTable(spark, str(tmp_path), SCHEMA).read()) == [(1, 1)]


def test_sparse_ids_are_stored_in_under_four_bytes_per_row(spark, tmp_path):
    ids = spark.range(200_000, numPartitions=1).selectExpr(
        "pmod(xxhash64(id), 1000000) AS item_id"
    )
    assert materialize_narrow(ids, str(tmp_path / "ids")).count() == 200_000
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("ids/*.parquet"))
        < 4 * 200_000
    )
