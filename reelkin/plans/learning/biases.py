"""Baseline rating predictor: global mean + user bias + item bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.bipartite import BipartiteGraph
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy

MAX_ITERATIONS = 500


def fit_biases(ratings: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """Fit user and item biases to within ``tolerance`` by least squares with an L2 ``penalty``.

    Returns ``kind`` (``user`` or ``item``), ``entity_id``, ``n_ratings``, ``global_mean`` and ``bias``.
    """
    edges = materialize(
        ratings.groupBy("user_id", "item_id").agg(
            F.expr("count(*) AS weight"), F.expr("sum(rating) AS stars")
        )
    )
    global_mean = edges.selectExpr("coalesce(sum(stars) / sum(weight), 0)").first()[0]
    with BipartiteGraph(
        edges.withColumn("excess", F.col("stars") - F.col("weight") * global_mean)
    ) as graph:
        item_biases = _solve_item_biases(graph, penalty, tolerance)
        user_biases = graph.send(
            "item",
            item_biases,
            {
                "n_ratings": "weight",
                "bias": f"(excess - weight * bias) / (user_weight + {penalty}D)",
            },
        )
        user_rows, item_rows = (
            graph.gather(biases).selectExpr(
                f"'{kind}' AS kind",
                f"{kind}_id AS entity_id",
                "n_ratings",
                f"{global_mean}D AS global_mean",
                "bias",
            )
            for kind, biases in (("user", user_biases), ("item", item_biases))
        )
        return materialize(user_rows.union(item_rows))


def _solve_item_biases(
    graph: BipartiteGraph, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations, with the user biases eliminated, by preconditioned conjugate gradients.

    Alternating user and item updates would converge slowly on skewed data. The system is diagonally dominant
    by a margin of ``penalty``, so the error in each bias is at most the largest residual divided by
    ``penalty``, and the stopping criterion guarantees the requested accuracy. Only five scalars are collected
    to the driver per iteration.
    """
    user_diagonal = f"(user_weight + {penalty}D)"
    item_diagonal = f"(n_ratings + {penalty}D)"
    user_means = graph.send("item", None, {"user_bias": f"excess / {user_diagonal}"})
    state = graph.send(
        "user",
        user_means,
        {"n_ratings": "weight", "residual": "excess - weight * user_bias"},
    )
    state = state.selectExpr(
        "*", "0D AS bias", f"residual / {item_diagonal} AS direction"
    )
    static_cols = ["block", "item_id", "replica", "n_ratings"]
    for _ in range(MAX_ITERATIONS):
        user_sums = graph.send(
            "item", state, {"pull": f"weight * direction / {user_diagonal}"}
        )
        item_sums = graph.send("user", user_sums, {"echo": "weight * pull"})
        state = state.join(item_sums.hint("merge"), ["item_id", "block", "replica"])
        state = graph.save(
            state.selectExpr("*", f"{item_diagonal} * direction - echo AS effect")
        )
        stats = (
            graph.gather(state)
            .selectExpr(
                "coalesce(max(abs(residual)), 0) AS worst",
                f"sum(residual * residual / {item_diagonal}) AS residual_norm",
                f"sum(residual * effect / {item_diagonal}) AS overlap",
                f"sum(effect * effect / {item_diagonal}) AS effect_norm",
                "sum(direction * effect) AS curvature",
            )
            .first()
        )
        if stats.worst <= penalty * tolerance:
            return state.select(*static_cols, "bias")
        alpha = stats.residual_norm / stats.curvature
        beta = (
            1
            - (2 * alpha * stats.overlap - alpha**2 * stats.effect_norm)
            / stats.residual_norm
        )
        residual_expr = f"(residual - {alpha}D * effect)"
        state = state.selectExpr(
            *static_cols,
            f"{residual_expr} AS residual",
            f"bias + {alpha}D * direction AS bias",
            f"{residual_expr} / {item_diagonal} + {beta}D * direction AS direction",
        )
    raise RuntimeError(
        f"The biases did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} iterations."
    )


@tidy
def learned_rating_biases(
    spark: SparkSession, data_dir: str, penalty: float = 5.0, tolerance: float = 0.009
) -> DataFrame:
    """Estimate user and item rating biases by ridge regression on all ratings."""
    return fit_biases(DataCatalog(spark, data_dir).ratings(), penalty, tolerance)
