"""Connected components, community detection and k-core extraction on the rating graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.baskets import Baskets, symmetrize
from reelkin.operators.grid import Grid
from reelkin.operators.joins import lookup_join, join_item_attributes
from reelkin.session import parallelism
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_narrow,
    tidy,
)


def connected_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each of the ``items`` a ``label`` that identifies its connected component.

    Uses randomized graph contraction: each iteration merges vertices into a nearby vertex with a low hash and
    keeps only the edges between different merged vertices. The graph shrinks by a constant factor regardless
    of topology, so even a long path takes a logarithmic number of iterations, each on less data.
    """
    checkpointer = IterationCheckpointer()
    merge_mappings = []
    edges = checkpointer.save(edges.select("item_a", "item_b"))
    while not edges.isEmpty():
        merge_mappings.append(
            materialize(_find_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = checkpointer.save(
            join_item_attributes(edges, merge_mappings[-1])
            .filter("label_a <> label_b")
            .selectExpr(
                "least(label_a, label_b) AS item_a",
                "greatest(label_a, label_b) AS item_b",
            )
            .distinct()
        )
    label_mappings = [items.selectExpr("item_id", "item_id AS label"), *merge_mappings]
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = lookup_join(mapping, labels.toDF("label", "final"), "label")
        labels = resolved.selectExpr("item_id", "coalesce(final, label) AS label")
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with its lowest-hash neighbour or that neighbour's own, whichever has the lower hash."""
    min_neighbors = materialize(
        symmetrize(edges)
        .groupBy("item_a")
        .agg(F.expr(f"min_by(item_b, xxhash64(item_b, {seed})) AS item_b"))
    )
    two_hops = lookup_join(
        min_neighbors.toDF("item_id", "near"), min_neighbors.toDF("near", "far"), "near"
    )
    return two_hops.selectExpr(
        "item_id",
        f"IF(xxhash64(near, {seed}) < xxhash64(far, {seed}), near, far) AS label",
    )


def propagate_labels(baskets: Baskets, n_steps: int) -> DataFrame:
    """Return each item's ``label`` after ``n_steps`` of synchronous label propagation, weighted by co-occurrence.

    Labels start as item ids, so the first iteration assigns each item its strongest neighbour. Iteration stops
    early if the labels converge or oscillate between two states, since the final result is then known.
    """
    checkpointer = IterationCheckpointer()
    top_neighbors = baskets.neighbors(1).selectExpr("item_a AS item_id", "item_b")
    labels = checkpointer.save(
        baskets.item_support.join(top_neighbors, "item_id", "left").selectExpr(
            "item_id", "coalesce(item_b, item_id) AS label", "item_id AS previous"
        )
    )
    short_df, long_df = (
        materialize_narrow(df.select("user_id", "item_id"))
        for df in baskets.split_by_length()
    )
    long_df = None if long_df.isEmpty() else long_df
    for remaining_steps in reversed(range(n_steps - 1)):
        # Force sort-merge joins: labels compress so well that Spark would otherwise broadcast the entire
        # catalog's labels through the driver on every iteration.
        winners = _vote_on_labels(
            short_df, long_df, labels.select("item_id", "label").hint("merge")
        )
        joined = labels.join(winners.hint("merge"), "item_id")
        labels = checkpointer.save(
            joined.selectExpr(
                "item_id",
                "winner AS label",
                "label AS previous",
                "winner <> previous AS fresh",
            )
        )
        if labels.filter("fresh").isEmpty():
            return labels.selectExpr(
                "item_id", f"{'previous' if remaining_steps % 2 else 'label'} AS label"
            )
    return labels.select("item_id", "label")


def _vote_on_labels(
    short_histories: DataFrame, long_histories: DataFrame | None, labels: DataFrame
) -> DataFrame:
    """Return the label with the most neighbour votes for each item as ``winner``.

    Labels are pre-aggregated per user to avoid enumerating item pairs. Each item's own vote is then subtracted.
    Its current label remains a candidate with zero or more votes, so an isolated item keeps its label. Only
    ``long_histories`` uses a grid-partitioned join.
    """
    votes = (
        lookup_join(short_histories, labels, "item_id")
        .repartition(parallelism(short_histories.sparkSession), "user_id")
        .groupBy("user_id", "label")
        .agg(F.expr("collect_list(item_id) AS items"), F.expr("count(*) AS count"))
        .selectExpr(
            "*",
            "collect_list(struct(label AS choice, count)) OVER (PARTITION BY user_id) AS tallies",
        )
        .selectExpr("label", "items", "inline(tallies)")
        .selectExpr(
            "explode(items) AS item_id",
            "choice",
            "count - int(choice = label) AS votes",
        )
    )
    if long_histories is not None:
        labelled_entries = materialize(lookup_join(long_histories, labels, "item_id"))
        label_counts = labelled_entries.groupBy(
            "user_id", F.col("label").alias("choice")
        ).count()
        votes = votes.union(
            Grid.of(long_histories.sparkSession, "choice", "item_id")
            .join(label_counts, labelled_entries, "user_id")
            .groupBy("block", "item_id", "choice")
            .agg(F.expr("sum(count - int(choice = label)) AS votes"))
            .drop("block")
        )
    return (
        votes.groupBy("item_id", "choice")
        .agg(F.expr("sum(votes) AS votes"))
        .groupBy("item_id")
        .agg(F.expr("min_by(choice, struct(-votes, choice)) AS winner"))
    )


def compute_k_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset of distinct ``pairs`` in which every user and item has degree >= ``min_degree``.

    Each pair includes its ``user_degree`` and ``item_degree`` within that subset. Degrees are computed once and
    updated incrementally: each iteration removes vertices below the threshold and decrements their neighbours' degrees.
    """
    pairs = materialize(pairs)
    vertex_key = ["is_user", "id"]
    edges = pairs.selectExpr(
        "true AS is_user", "user_id AS id", "item_id AS partner"
    ).union(pairs.selectExpr("false", "item_id", "user_id"))
    checkpointer = IterationCheckpointer()
    degrees = checkpointer.save(
        edges.groupBy(*vertex_key).agg(F.expr("count(*) AS degree"))
    )
    while not (pruned := degrees.filter(f"degree < {min_degree}")).isEmpty():
        decrements = lookup_join(edges, pruned, vertex_key, "left_semi").selectExpr(
            "NOT is_user AS is_user", "partner AS id"
        )
        remaining = degrees.filter(f"degree >= {min_degree}").join(
            decrements.groupBy(*vertex_key).count(), vertex_key, "left"
        )
        degrees = checkpointer.save(
            remaining.selectExpr(*vertex_key, "degree - coalesce(count, 0) AS degree")
        )
    for side, condition in (("user", "is_user"), ("item", "NOT is_user")):
        core_vertices = degrees.filter(condition).selectExpr(
            f"id AS {side}_id", f"degree AS {side}_degree"
        )
        pairs = lookup_join(pairs, core_vertices, f"{side}_id", "inner")
    return pairs


def _with_group_stats(labels: DataFrame, *agg_exprs: str) -> DataFrame:
    labels = materialize(labels)
    return lookup_join(
        labels, labels.groupBy("label").agg(*map(F.expr, agg_exprs)), "label"
    )


@tidy
def item_components(
    spark: SparkSession, data_dir: str, min_raters: int = 2
) -> DataFrame:
    """Find the connected components of the item co-occurrence graph.

    Two items share an edge if they have at least ``min_raters`` common raters. A component's id is its
    smallest item id.
    """
    baskets = Baskets.distinct(DataCatalog(spark, data_dir).ratings())
    labels = connected_components(
        baskets.item_support, baskets.supported_pairs(min_raters)
    )
    return _with_group_stats(
        labels, "min(item_id) AS component_id", "count(*) AS component_size"
    ).drop("label")


@tidy
def item_communities(
    spark: SparkSession, data_dir: str, n_steps: int = 10
) -> DataFrame:
    """Detect genre-like item communities using label propagation."""
    labels = propagate_labels(
        Baskets.distinct(DataCatalog(spark, data_dir).ratings()), n_steps
    )
    return _with_group_stats(labels, "count(*) AS community_size").withColumnRenamed(
        "label", "community_id"
    )


@tidy
def dense_rating_core(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Extract the k-core by iteratively removing users and items with degree below ``min_degree``.

    Returns the remaining user-item pairs with both degrees, as a dense dataset for experiments. It may be empty.
    """
    return compute_k_core(
        DataCatalog(spark, data_dir).ratings().select("user_id", "item_id").distinct(),
        min_degree,
    )
