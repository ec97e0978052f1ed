from reelkin.operators import minhash
from tests.support import get_executed_plan, rows


def test_hashes_are_shuffled_only_for_multi_chunk_sets(spark, monkeypatch):
    members = spark.range(60).selectExpr(
        "id % 3 AS set_id", "id AS member", "20 AS size"
    )
    unchunked = minhash.assign_lsh_buckets(members, band_size=3, n_bands=5, n_tasks=4)
    assert get_executed_plan(unchunked).split("Initial Plan")[0].count("Exchange") == 1
    monkeypatch.setattr(minhash, "PIECE_SIZE", 4)
    assert len(rows(unchunked)) == 15 and rows(
        minhash.assign_lsh_buckets(members, 3, 5, 4)
    ) == rows(unchunked)
