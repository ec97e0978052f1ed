"""Random walks over the item graph: PageRank centrality and multi-hop recommendations."""

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets
from reelkin.operators.bipartite import BipartiteGraph
from reelkin.operators.clusters import choose_grid
from reelkin.operators.joins import lookup_join
from reelkin.operators.listing import exclude_watched
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, materialize_narrow, tidy

# Iterations between checkpoints. Planning time grows with plan size, so the lineage is truncated periodically.
CHECKPOINT_INTERVAL = 2


def compute_pagerank(baskets: Baskets, n_steps: int, damping: float) -> DataFrame:
    """Run ``n_steps`` of PageRank from a uniform distribution, with transition probability ``n(a, b) / total(a)``."""
    totals = materialize(baskets.totals().select("item_id", "total"))
    uniform_prob = 1 / max(totals.count(), 1)
    with BipartiteGraph(lookup_join(baskets.entries, totals, "item_id")) as graph:
        items, rank_expr = None, f"{uniform_prob}D"
        for step in range(1, n_steps + 1):
            users = graph.send("item", items, {"flow": f"{rank_expr} * weight / total"})
            items = graph.send("user", users, {"inflow": "flow * weight"})
            rank_expr = f"({(1 - damping) * uniform_prob}D + {damping}D * inflow)"
            if step % CHECKPOINT_INTERVAL == 0 and step < n_steps:
                items = graph.save(items)
        return materialize(
            graph.gather(items).selectExpr("item_id", f"{rank_expr} AS centrality")
        )


def propagate_interest(
    seeds: DataFrame, edges: DataFrame, n_steps: int, decay: float
) -> DataFrame:
    """Propagate unit mass from each of a user's ``seeds`` along ``edges``. Assumes each item has a small out-degree.

    An edge's transition probability is its ``n`` divided by its source item's total. For each user and reached
    item, ``hops`` is the first step that reaches it, and ``score`` is the mass summed over all steps, with each
    step weighted ``decay`` times the previous one.

    Propagation is linear, so the walk is computed once per seed item and summed over each user's seeds.
    """
    adjacency = edges.groupBy("item_a").agg(
        F.expr("collect_list(struct(item_b, n)) AS links"), F.expr("sum(n) AS total")
    )
    out_edges = adjacency.selectExpr("item_a", "total", "inline(links)")
    transitions = materialize_narrow(
        out_edges.selectExpr("item_a AS via", "item_b AS item_id", "n / total AS share")
    )
    seeds = materialize_narrow(
        seeds.selectExpr("user_id", "item_id AS seed").distinct()
    )
    masses = (
        seeds.select("seed")
        .distinct()
        .selectExpr("seed", "seed AS item_id", "1D AS mass")
    )
    step_scores = []
    for step in range(1, n_steps + 1):
        grouped = _join_and_group(
            masses.withColumnRenamed("item_id", "via"), transitions, "via", "seed"
        )
        masses = materialize_narrow(
            grouped.agg(F.expr("sum(mass * share) AS mass")).drop("block")
        )
        step_scores.append(
            masses.selectExpr(
                "seed",
                "item_id",
                f"{step} AS hops",
                f"mass * {decay ** (step - 1)}D score",
            )
        )
    by_user_item = _join_and_group(
        seeds, reduce(DataFrame.union, step_scores), "seed", "user_id"
    )
    return by_user_item.agg(
        F.expr("min(hops) AS hops"), F.expr("sum(score) AS score")
    ).drop("block")


def _join_and_group(
    left: DataFrame, right: DataFrame, on: str, row_key: str
) -> GroupedData:
    """Join ``left`` and ``right``, then group by ``row_key`` and ``item_id`` without shuffling the join output."""
    return (
        choose_grid(left, right, on, row_key, "item_id")
        .join(left, right, on)
        .groupBy(row_key, "item_id", "block")
    )


@tidy
def item_centrality(
    spark: SparkSession, data_dir: str, n_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-occurrence graph as a non-personalized measure of item popularity."""
    return compute_pagerank(
        Baskets.counted(DataCatalog(spark, data_dir).ratings()), n_steps, damping
    )


@tidy
def multi_hop_recommendations(
    spark: SparkSession,
    data_dir: str,
    n_links: int = 10,
    n_steps: int = 3,
    liked_from: float = 4.0,
) -> DataFrame:
    """Recommend items within ``n_steps`` hops of the items a user rated ``liked_from`` or higher.

    The walk follows each item's ``n_links`` highest-weight edges. Items the user already rated are traversed but
    excluded from the result.
    """
    ratings = DataCatalog(spark, data_dir).ratings()
    edges = Baskets.counted(ratings).neighbors(n_links)
    candidates = propagate_interest(
        ratings.filter(F.col("rating") >= liked_from), edges, n_steps, decay=0.5
    )
    return exclude_watched(candidates, ratings)
