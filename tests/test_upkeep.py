"""Check that incremental updates are idempotent and match a full rebuild."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from reelkin.operators.baskets import Baskets
from reelkin.plans.batch.runs import run_resumably
from reelkin.plans.serving.top_lists import top_recommendations
from reelkin.plans.upkeep.merges import (
    EDITED_RATINGS_SCHEMA,
    apply_rating_changes,
    merge_titles,
)
from reelkin.plans.upkeep.served_lists import (
    apply_list_changes,
    diff_lists,
    get_serving_table,
)
from reelkin.plans.upkeep.stored_model import (
    StoredModel,
    erase_accounts,
    erase_closed_accounts,
    update_model_with_new_ratings,
)
from reelkin.storage.scratch import materialize
from reelkin.storage.tables import KeyedTable, SnapshotTable
from tests import odd_tables
from tests.support import make_df, rows, write_text

USER_ITEM_SCHEMA = "user_id bigint, item_id bigint"
CHANGES_SCHEMA = "change_id bigint, user_id bigint, item_id bigint, change_kind string, rating double"


def test_change_feed_is_applied_in_order_and_idempotently(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), EDITED_RATINGS_SCHEMA, ["user_id", "item_id"]
    )
    table.replace(
        make_df(
            spark,
            EDITED_RATINGS_SCHEMA,
            [(user, item, 3.0, None) for user in (1, 2) for item in (1, 2)],
        )
    )
    change_feed = [
        (1, 1, 3, "set", 1.0),
        (2, 1, 9, "close", None),
        (3, 1, 2, "set", 5.0),
        (4, 2, 1, "remove", None),
        (5, 2, 2, "set", None),
        (6, 3, 1, "remove", None),
        (7, 3, 1, "set", 2.0),
    ]
    for _ in range(2):
        apply_rating_changes(table, make_df(spark, CHANGES_SCHEMA, change_feed[::-1]))
        assert rows(table.read()) == [(1, 2, 5.0, 3), (2, 2, 3.0, None), (3, 1, 2.0, 7)]


def test_batches_and_erasures_are_idempotent_and_match_full_rebuild(spark, tmp_path):
    batches = {
        "first": [(1, 1), (1, 2), (2, 2), (2, 3)],
        "second": [(1, 1), (1, 1), (1, 4), (2, 4), (3, 2)],
    }
    model = StoredModel(spark, str(tmp_path / "model"))
    ratings = SnapshotTable(spark, str(tmp_path / "ratings"), USER_ITEM_SCHEMA)
    ratings.replace(
        make_df(spark, USER_ITEM_SCHEMA, batches["first"] + batches["second"])
    )
    for batch_id in ["first", "second", "second"]:
        model.add(make_df(spark, USER_ITEM_SCHEMA, batches[batch_id]), batch_id)
    for _ in range(2):
        erase_accounts(
            ratings,
            model,
            make_df(
                spark,
                CHANGES_SCHEMA,
                [(user, user, None, "close", None) for user in (2, 8)],
            ),
        )

    rebuilt = Baskets.counted(ratings.read())
    assert {user for user, _ in rows(ratings.read())} == {1, 3}
    assert rows(model.histories.read()) == rows(rebuilt.entries)
    assert rows(model.matrix.read()) == rows(rebuilt.matrix())
    assert rows(model.totals.read()) == [(1, 15), (2, 6), (4, 5)]


@pytest.mark.parametrize("table", ["matrix", "totals"])
def test_interrupted_update_is_recovered_before_next_update(
    spark, tmp_path, monkeypatch, table
):
    batch = make_df(spark, USER_ITEM_SCHEMA, [(1, 1)])
    failing_model = StoredModel(spark, str(tmp_path))
    monkeypatch.setattr(getattr(failing_model, table), "add", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        failing_model.add(batch, "first")

    model = StoredModel(spark, str(tmp_path))
    for batch_id in ("second", "first"):
        model.add(batch, batch_id)
        assert rows(model.read()) == [(1, 1, 4, 4)]


def test_erasure_purges_closed_accounts_from_all_data_files(spark, odd_data, tmp_path):
    assert erase_closed_accounts(spark, odd_data, str(tmp_path)).count() > 0
    closed_users = {
        user
        for _, user, _, kind, *_ in odd_tables.generate_tables()["rating_changes"]
        if kind == "close"
    }
    users_per_file = [
        pq.read_table(path).to_pydict().get("user_id", [])
        for path in tmp_path.rglob("*.parquet")
    ]
    assert any(users_per_file) and not closed_users & {
        user for users in users_per_file for user in users
    }


def test_erasure_reports_obsolete_dirs_from_earlier_runs_without_deleting_them(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path / "ratings"), USER_ITEM_SCHEMA).replace(
        make_df(spark, USER_ITEM_SCHEMA, [(1, 1), (2, 1)])
    )
    ratings = SnapshotTable(spark, str(tmp_path / "ratings"), USER_ITEM_SCHEMA)
    model = StoredModel(spark, str(tmp_path / "model"))
    [obsolete_dir] = erase_accounts(
        ratings, model, make_df(spark, CHANGES_SCHEMA, [(1, 2, None, "close", None)])
    )
    assert (rows(ratings.read()), spark.read.parquet(obsolete_dir).count()) == (
        [(1, 1)],
        2,
    )


def test_resumed_run_rejects_changed_input(spark, tmp_path):
    write_text(tmp_path / "ratings" / "a.csv", "1,1,4")
    paths = (
        str(tmp_path / "ratings"),
        write_text(tmp_path / "titles.csv", "1,One"),
        str(tmp_path / "run"),
    )
    run_resumably(spark, *paths, stop_after="histories")
    write_text(tmp_path / "ratings" / "b.csv", "2,1,5")
    with pytest.raises(FileExistsError, match="other inputs"):
        run_resumably(spark, *paths)


def test_merge_titles_is_idempotent(spark, tmp_path):
    schema = "item_id bigint, title string"
    table = KeyedTable(spark, str(tmp_path), schema, ["item_id"])
    table.replace(make_df(spark, schema, [(1, "Kept"), (2, None)]))
    incoming = make_df(spark, schema, [(2, "Named"), (3, "New")])
    for expected_outcomes in (
        ["kept", "updated", "inserted"],
        ["kept", "same", "same"],
    ):
        assert [
            row[-1] for row in rows(merge_titles(table, incoming))
        ] == expected_outcomes
        assert rows(table.read()) == [(1, "Kept"), (2, "Named"), (3, "New")]


def test_applying_diff_syncs_serving_table_with_new_lists(spark, tmp_path):
    serving_table = get_serving_table(spark, str(tmp_path))
    serving_table.replace(
        make_df(
            spark,
            serving_table.schema,
            [(1, 1, 10, 2.0), (1, 2, 11, 1.0), (2, 1, 10, 1.0), (3, 1, 10, 1.0)],
        )
    )
    new_rows = [(1, 1, 11, 1.0), (1, 2, 12, 0.5), (2, 1, 10, 1.0)]
    changes = materialize(
        diff_lists(serving_table.read(), make_df(spark, serving_table.schema, new_rows))
    )
    assert changes.count() == 4
    for _ in range(2):
        apply_list_changes(serving_table, changes)
        assert rows(serving_table.read()) == new_rows


def test_republishing_overwrites_recommendations(spark, odd_data, tmp_path):
    top_two = rows(top_recommendations(spark, odd_data, str(tmp_path), list_size=2))
    assert rows(top_recommendations(spark, odd_data, str(tmp_path), list_size=1)) == [
        r for r in top_two if r[1] == 1
    ]
