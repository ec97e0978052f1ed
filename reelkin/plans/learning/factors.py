"""Matrix factorization of ratings, as an alternative to the co-occurrence model."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.vectors import dot
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import with_row_number
from reelkin.operators.timelines import split_at
from reelkin.plans.cutoffs import HOLDOUT_START
from reelkin.session import parallelism
from reelkin.sources.tables import DataCatalog
from reelkin.storage.files import require_paths_absent
from reelkin.storage.scratch import materialize, new_scratch_path, tidy

# Shrinkage strength: each bias is computed as if its user or item had this many extra ratings at the mean.
BIAS_PENALTY = 5
# A prediction is warm if both its user and its item have at least this many training rows.
MIN_WARM_RATINGS = 5


@dataclass(frozen=True)
class FactorModel:
    """A biased matrix factorization model.

    ``users`` and ``items`` hold ``n_ratings``, ``bias`` and ``factors``; ``mean`` is the mean training rating.
    Item biases include the global mean.
    """

    users: DataFrame
    items: DataFrame
    mean: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model that ``fit_factors`` saved to ``path``."""
        users, items = (
            spark.read.parquet(f"{path}/{table_name}")
            for table_name in ("users", "items")
        )
        return cls(
            users,
            items,
            items.selectExpr("coalesce(sum(stars) / sum(n_ratings), 0)").first()[0],
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``warm`` and ``prediction`` to user-item pairs. Unknown users or items fall back to the global mean."""
        joined = pairs
        for side, table in (("user", self.users), ("item", self.items)):
            params = table.selectExpr(
                f"{side}_id", f"struct(n_ratings, bias, factors) AS {side}_facts"
            )
            joined = lookup_join(joined, params, f"{side}_id")
        estimate = F.expr(
            f"user_facts.bias + item_facts.bias + {dot('user_facts.factors', 'item_facts.factors')}"
        )
        is_warm = f"user_facts.n_ratings >= {MIN_WARM_RATINGS} AND item_facts.n_ratings >= {MIN_WARM_RATINGS}"
        return joined.select(
            *pairs.columns,
            F.expr(f"({is_warm}) IS TRUE AS warm"),
            F.coalesce(estimate, F.lit(self.mean)).alias("prediction"),
        )


def fit_factors(
    ratings: DataFrame,
    path: str,
    rank: int = 8,
    regularization: float = 0.35,
    iterations: int = 6,
) -> FactorModel:
    """Fit regularized biases, then ALS factors on the residuals, and save the model to ``path``.

    Duplicate ratings are kept. ALS uses single precision, so the residuals are divided by their mean absolute
    value and ``regularization`` applies on that scale. The item factors are scaled back afterwards.
    """
    spark = ratings.sparkSession
    require_paths_absent(spark, path)
    training = materialize(ratings.select("user_id", "item_id", "rating"))
    global_mean = training.selectExpr("coalesce(avg(rating), 0)").first()[0]
    items, training = _remove_bias(
        training.withColumn("residual", F.col("rating")), "item", prior=global_mean
    )
    users, training = _remove_bias(training, "user", prior=0.0)

    residuals = materialize(training.select("user_number", "item_number", "residual"))
    residual_scale = residuals.selectExpr("avg(abs(residual))").first()[0] or 1.0
    if residuals.isEmpty():
        user_factors = item_factors = spark.createDataFrame(
            [], "id int, features array<float>"
        )
    else:
        als = ALS(
            rank=rank,
            regParam=regularization,
            maxIter=iterations,
            userCol="user_number",
            itemCol="item_number",
        )
        als.setSeed(1).setNumBlocks(parallelism(spark))
        als_model = als.fit(
            residuals.withColumn("rating", F.col("residual") / residual_scale)
        )
        user_factors = als_model.userFactors
        item_factors = als_model.itemFactors
    for name, stats, factors, scale in (
        ("users", users, user_factors, 1.0),
        ("items", items, item_factors, residual_scale),
    ):
        scaled = factors.selectExpr(
            "id AS number", f"transform(features, x -> x * {scale!r}D) AS factors"
        )
        stats.join(scaled, "number").drop("number").write.parquet(f"{path}/{name}")
    return FactorModel.load(spark, path)


def _remove_bias(
    ratings: DataFrame, side: str, prior: float
) -> tuple[DataFrame, DataFrame]:
    """Return per-user or per-item biases, and ``ratings`` with those biases subtracted from ``residual``.

    A bias is the mean ``residual``, shrunk toward ``prior``. Both outputs also get a sequential index, because
    MLlib's ALS only accepts 32-bit IDs.
    """
    key = f"{side}_id"
    stats = ratings.groupBy(key).agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("sum(rating) AS stars"),
        (
            (F.sum("residual") + BIAS_PENALTY * prior) / (F.count("*") + BIAS_PENALTY)
        ).alias("bias"),
    )
    stats = with_row_number(stats, [key], "number")
    ratings = lookup_join(
        ratings, stats.selectExpr(key, "bias", f"number AS {side}_number"), key
    )
    return stats, ratings.withColumn("residual", F.expr("residual - bias")).drop("bias")


@tidy
def learned_rating_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Fit and save a factor model as of ``cutoff``, and return predicted and actual ratings for the holdout set."""
    training, holdout = split_at(
        DataCatalog(spark, data_dir).ratings(), "rated_at", cutoff
    )
    model = fit_factors(training, output or new_scratch_path(spark))
    return model.predict(
        holdout.groupBy("user_id", "item_id").agg(F.expr("avg(rating) AS actual"))
    )
