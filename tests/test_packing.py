from reelkin.operators import packing
from tests.support import make_df, collect_shuffle_metrics


def test_pack_by_key_collects_all_rows_of_routed_keys_in_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_ROWS", 10)
    cells = spark.range(60, numPartitions=3).selectExpr(
        "id % 4 AS key", "-id AS y", "IF(id > 0, id, NULL) AS value"
    )
    routes = make_df(
        spark,
        "key bigint, block int",
        [(0, 5), (0, 5), (0, 6), (2, 7), (9, 1), (None, 1)],
    )
    packed = packing.pack_by_key(cells, routes, ["key"], "y", 8).collect()
    assert sorted((row.key, row.y, row.value, sorted(row.block)) for row in packed) == [
        (0, list(range(-56, 1, 4)), [*range(56, 0, -4), None], [5, 6]),
        (2, list(range(-58, 0, 4)), list(range(58, 0, -4)), [7]),
    ]


def test_sparse_ids_shuffle_in_under_six_bytes_per_row(spark):
    sparse_exprs = (
        "pmod(xxhash64(id), 1000000) AS key",
        "pmod(xxhash64(id, 1), 1000000) AS y",
        "1L AS value",
    )
    cells = spark.range(100_000, numPartitions=1).selectExpr(*sparse_exprs)
    packed = packing.pack_by_key(
        cells, make_df(spark, "key bigint, block int", [(0, 0)]), ["key"], "y", 4
    )
    assert (
        0
        < sum(shuffle.n_bytes for shuffle in collect_shuffle_metrics(packed))
        < 6 * 100_000
    )
