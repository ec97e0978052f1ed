"""Cluster users by viewing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets
from reelkin.operators.bipartite import BipartiteGraph
from reelkin.operators.joins import lookup_join
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy

# Dot products are summed in fixed point, as integer multiples of 1 / FIXED_POINT_SCALE. This makes them
# independent of summation order, so users with the same items are always assigned the same segment.
FIXED_POINT_SCALE = 2**40


def segment_users(
    viewings: DataFrame, n_segments: int, n_iterations: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means on L2-normalized watched-item vectors and return each user's ``n_items`` and ``segment``.

    Vectors have one dimension per item. Centroids are stored as a table with one row per item, and both the
    assignment and update steps are aggregations over the viewings, so no full history or centroid has to fit on
    one node. Segments are initialized from a MinHash of each user's items, which tends to group similar users.
    """
    segments = range(n_segments)
    vector_sum_exprs = {
        f"mass_{s}": f"IF(segment = {s}, 1 / sqrt(user_degree), 0D)" for s in segments
    }
    size_exprs = {
        f"members_{s}": f"IF(segment = {s}, 1 / user_degree, 0D)" for s in segments
    }
    edges = Baskets.distinct(viewings).entries
    initial_segments = edges.groupBy("user_id").agg(
        F.expr(f"pmod(min(xxhash64(item_id, {seed})), {n_segments}) AS start")
    )
    with BipartiteGraph(lookup_join(edges, initial_segments, "user_id")) as graph:
        users = graph.send("item", None, {"n_items": "1", "starts": "start"})
        users = users.withColumn("segment", F.expr("int(starts DIV n_items)"))
        for _ in range(n_iterations):
            items = graph.save(
                graph.send("user", users, {**vector_sum_exprs, **size_exprs})
            )
            stat_exprs = (
                f"struct(sum(members_{s}), sum(mass_{s} * mass_{s}))" for s in segments
            )
            cluster_stats = {
                s: stats
                for s, stats in zip(
                    segments, graph.gather(items).selectExpr(*stat_exprs).first()
                )
                if stats[0]
            }
            if not cluster_stats:
                break
            dot_exprs = {
                f"dot_{s}": f"bigint(mass_{s} * {FIXED_POINT_SCALE / size!r}D)"
                for s, (size, _) in cluster_stats.items()
            }
            distance_exprs = ", ".join(
                f"struct({squared_norm / size**2!r}D - {2 / FIXED_POINT_SCALE!r}D * dot_{s} / sqrt(n_items) AS distance, {s} AS segment)"
                for s, (size, squared_norm) in cluster_stats.items()
            )
            users = graph.send("item", items, {"n_items": "1", **dot_exprs})
            users = users.withColumn(
                "segment", F.expr(f"array_min(array({distance_exprs})).segment")
            )
        return materialize(graph.gather(users).select("user_id", "n_items", "segment"))


@tidy
def learned_user_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster viewers into ``n_segments`` segments with k-means, for reporting and campaigns."""
    return segment_users(DataCatalog(spark, data_dir).viewings(), n_segments)
