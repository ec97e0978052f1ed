"""Temporal holdout evaluation: build recommendations from earlier ratings and test them against later ones."""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.scoring import (
    LIST_SIZE,
    aggregate_terms,
    build_model_from_ratings,
    build_pruned_model,
    rounded_sum,
    score,
    build_top_lists,
)
from reelkin.operators.timelines import split_at
from reelkin.plans.cutoffs import HOLDOUT_START
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy


def evaluate_ranking(
    train: DataFrame, test: DataFrame, list_size: int = LIST_SIZE
) -> DataFrame:
    """Compute recall and NDCG for each user in ``train`` who has a target item (one they first rated in ``test``)."""
    new_items = (
        test.select(*USER_ITEM)
        .distinct()
        .join(train.select(*USER_ITEM).distinct(), USER_ITEM, "left_anti")
    )
    targets = materialize(
        lookup_join(
            new_items, train.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    eval_histories = lookup_join(
        train, targets.select("user_id").distinct(), "user_id", "left_semi"
    )
    top_lists = build_top_lists(
        score(eval_histories, build_model_from_ratings(train), exclude_rated=True),
        list_size,
    )
    user_metrics = (
        targets.join(top_lists, USER_ITEM, "left")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr("count(list_rank) AS n_hits"),
            F.expr("coalesce(sum(1 / log2(list_rank + 1)), 0) AS gain"),
        )
    )
    ideal_dcg_at_k = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, list_size + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcg_at_k), F.expr(f"int(least(n_targets, {list_size}))")
    )
    return user_metrics.select(
        "user_id",
        "n_targets",
        "n_hits",
        F.expr("n_hits / n_targets AS recall"),
        (F.col("gain") / ideal_dcg).alias("ndcg"),
    )


def compare_neighborhoods(
    train: DataFrame, test: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count the pruned model's cells, recommendations and hits in ``test`` for each neighbourhood size.

    Each smaller model is a subset of the largest, so all sizes are scored in one pass over the largest model's terms.
    """
    model = build_pruned_model(train, max(sizes))
    agg_exprs = {f"top_{k}": rounded_sum(f"neighbor_rank <= {k}") for k in sizes}
    stack_args = ", ".join(f"{k}, top_{k}" for k in sizes)
    scores = (
        aggregate_terms(train, model, agg_exprs, exclude_rated=True)
        .selectExpr(
            *USER_ITEM, f"stack({len(sizes)}, {stack_args}) AS (n_neighbors, score)"
        )
        .filter("score IS NOT NULL")
    )
    hit_counts = (
        top_k_per_group(
            scores,
            "user_id, n_neighbors",
            "score DESC, item_id",
            LIST_SIZE,
            "list_rank",
        )
        .join(test.selectExpr(*USER_ITEM, "true AS hit").distinct(), USER_ITEM, "left")
        .groupBy("n_neighbors")
        .agg(F.expr("count(*) AS n_listed"), F.expr("count(hit) AS n_hits"))
    )
    cell_counts = model.cells.selectExpr(
        *(f"count_if(neighbor_rank <= {k}) AS top_{k}" for k in sizes)
    ).selectExpr(f"stack({len(sizes)}, {stack_args}) AS (n_neighbors, n_cells)")
    return cell_counts.join(hit_counts, "n_neighbors", "left").fillna(0)


@tidy
def holdout_ranking_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Backtest top-N lists built as of ``cutoff``, reporting each user's recall and NDCG on later ratings."""
    return evaluate_ranking(
        *split_at(DataCatalog(spark, data_dir).ratings(), "rated_at", cutoff)
    )


@tidy
def neighborhood_size_search(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_START,
    sizes: Sequence[int] = (5, 20, 100),
) -> DataFrame:
    """Backtest several neighbourhood sizes at once to show the trade-off between model size and hit count."""
    return compare_neighborhoods(
        *split_at(DataCatalog(spark, data_dir).ratings(), "rated_at", cutoff), sizes
    )
