from reelkin.operators.baskets import Baskets
from reelkin.plans.graph.groups import propagate_labels
from reelkin.storage.scratch import IterationCheckpointer
from tests.support import get_executed_plan, rows


def test_label_propagation_avoids_broadcast_and_is_independent_of_slice_size(
    spark, monkeypatch
):
    entries_df = spark.range(90).selectExpr(
        "int(sqrt(id * 5)) AS user_id", "id * id % 47 AS item_id", "1L AS weight"
    )
    grid_join_labels = rows(
        propagate_labels(Baskets(entries_df.distinct(), slice_size=4), 3)
    )
    plans = []
    original_save = IterationCheckpointer.save
    monkeypatch.setattr(
        IterationCheckpointer,
        "save",
        lambda self, df: plans.append(get_executed_plan(df)) or original_save(self, df),
    )
    assert rows(propagate_labels(Baskets(entries_df.distinct()), 3)) == grid_join_labels
    assert plans[1:] and not any("Broadcast" in plan for plan in plans[1:])
