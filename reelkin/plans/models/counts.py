"""The rating co-occurrence model and its capped-history, time-decayed and session-based variants."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import micros
from reelkin.operators.baskets import Baskets
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.scoring import attach_totals
from reelkin.operators.timelines import session_items
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, tidy


def cap_histories(ratings: DataFrame, max_items: int) -> tuple[DataFrame, DataFrame]:
    """Return each user's latest ``max_items`` distinct items, and the count dropped per capped user (``n_left_out``)."""
    last_rated = materialize(
        ratings.groupBy("user_id", "item_id").agg(F.expr("max(rated_at) AS rated_at"))
    )
    recent_items = top_k_per_group(
        last_rated, "user_id", "rated_at DESC NULLS LAST, item_id", max_items, "recency"
    )
    dropped_counts = last_rated.groupBy("user_id").agg(
        F.expr(f"count(*) - {max_items} AS n_left_out")
    )
    return recent_items.select("user_id", "item_id"), dropped_counts.filter(
        "n_left_out > 0"
    )


def count_session_pairs(viewings: DataFrame, gap: timedelta) -> DataFrame:
    """For each pair ``item_a < item_b``, count the sessions containing both items and their distinct users."""
    sessions = session_items(viewings, gap).selectExpr(
        "struct(user_id, session) AS sitting", "item_id"
    )
    return (
        Baskets.distinct(sessions, "sitting")
        .pairs()
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b", "sitting.user_id")
        .count()
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(count) AS n_sessions"), F.expr("count(*) AS n_users"))
    )


def compute_time_decayed_pairs(
    ratings: DataFrame, half_life: timedelta, min_raters: int
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with ``n_raters`` and an exponentially time-decayed ``strength``.

    A user-item pair has weight 1 if last rated at the maximum ``received_at``, and the weight halves for every
    ``half_life`` before that. If ``rated_at`` is null or later than ``received_at``, ``received_at`` is used.
    """
    last_rated = ratings.groupBy("user_id", "item_id").agg(
        F.expr("max(unix_micros(least(rated_at, received_at))) AS last")
    )
    age = ratings.selectExpr("max(unix_micros(received_at))").scalar() - F.col("last")
    baskets = Baskets(
        last_rated.withColumn("weight", F.pow(0.5, age / micros(half_life)))
    )
    return baskets.supported_pairs(min_raters).withColumnsRenamed(
        {"support": "n_raters", "n": "strength"}
    )


@tidy
def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full symmetric co-occurrence matrix of ``ratings``, including the diagonal."""
    return Baskets.counted(DataCatalog(spark, data_dir).ratings()).matrix()


@tidy
def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's score normalization total and rating counts in linear time."""
    totals = Baskets.counted(DataCatalog(spark, data_dir).ratings()).totals()
    return totals.selectExpr(
        "item_id", "weight AS n_ratings", "support AS n_raters", "diagonal", "total"
    )


@tidy
def normalized_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matrix with each cell normalized by its candidate item's total, so consumers only need to multiply.

    The ``weight`` values sum to 1 for each ``item_b``.
    """
    baskets = Baskets.counted(DataCatalog(spark, data_dir).ratings())
    model = attach_totals(baskets.matrix(), baskets.totals())
    return materialize(
        model.selectExpr("item_a", "item_b", "n", "total", "n / total AS weight"),
        output,
    )


@tidy
def capped_history_model(
    spark: SparkSession, data_dir: str, output: str | None = None, max_items: int = 50
) -> DataFrame:
    """Build a co-occurrence matrix from each user's ``max_items`` most recently rated items.

    The cap is a modelling choice that limits the influence of bulk accounts. To keep it auditable, the capped
    users and the number of items dropped for each are written to ``output``.
    """
    recent_items, capped_users = cap_histories(
        DataCatalog(spark, data_dir).ratings(), max_items
    )
    materialize(capped_users, output)
    return Baskets.distinct(recent_items).matrix()


@tidy
def time_decayed_model(
    spark: SparkSession,
    data_dir: str,
    half_life_days: float = 90.0,
    min_raters: int = 1,
) -> DataFrame:
    """Weight item pairs by how recently both were rated, so that the model tracks changing preferences.

    Returns every pair with at least ``min_raters`` common raters.
    """
    return compute_time_decayed_pairs(
        DataCatalog(spark, data_dir).ratings(),
        timedelta(days=half_life_days),
        min_raters,
    )


@tidy
def session_cooccurrence(
    spark: SparkSession, data_dir: str, gap_hours: float = 3.0
) -> DataFrame:
    """Count item co-occurrence within viewing sessions rather than across a user's full history.

    An inactivity gap of more than ``gap_hours`` ends a session.
    """
    return count_session_pairs(
        DataCatalog(spark, data_dir).viewings(), timedelta(hours=gap_hours)
    )
