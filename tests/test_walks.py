from reelkin.plans.graph.walks import propagate_interest
from tests.support import make_df, rows, has_shuffle_after_grid_join


def test_propagate_interest_aggregates_user_mass_without_shuffle(spark):
    edges = make_df(
        spark,
        "item_a bigint, item_b bigint, n bigint",
        [(1, 2, 3), (1, 3, 1), (2, 3, 5)],
    )
    seeds = make_df(
        spark,
        "user_id bigint, item_id bigint",
        [(7, 1), (7, 1), (8, 1), (8, 2), (9, 3)],
    )
    propagated = propagate_interest(seeds, edges, n_steps=2, decay=0.5)
    assert not has_shuffle_after_grid_join(propagated)
    assert rows(propagated) == [
        (7, 2, 1, 0.75),
        (7, 3, 1, 0.625),
        (8, 2, 1, 0.75),
        (8, 3, 1, 1.625),
    ]
