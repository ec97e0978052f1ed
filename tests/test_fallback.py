from reelkin.plans.serving import fallback
from reelkin.storage.scratch import materialize
from tests.support import make_df, rows


def test_history_is_not_materialized_for_users_with_full_lists(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(fallback, "materialize", materialize_spy)
    recommendations = [(1, 1, 7, 0.5), (1, 2, 8, 0.25), (2, 1, 7, 0.5)]
    recommendations_df = make_df(
        spark,
        "user_id bigint, list_rank int, item_id bigint, score double",
        recommendations,
    )
    seen_df = make_df(
        spark,
        "user_id bigint, item_id bigint",
        [*((1, item) for item in range(100, 600)), (2, 8)],
    )
    popular_items_df = make_df(
        spark, "item_id bigint, place bigint", [(7, 1), (8, 2), (9, 3)]
    )
    assert rows(
        fallback.backfill_with_popular_items(
            recommendations_df, seen_df, popular_items_df, size=2
        )
    ) == [*recommendations, (2, 2, 9, None)]
    assert max(df.count() for df in materialized_dfs) == 4
