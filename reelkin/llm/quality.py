"""An interpretable text quality classifier, based on an additive model of a few lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from reelkin.llm.corpus import deduplicate_by_id, select_id_and_text
from reelkin.llm.text_features import FEATURES, extract_features
from reelkin.llm.words import build_list_array
from reelkin.storage.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from text alone, on at most ``max_examples`` labelled documents.

    Examples are sampled by a hash of their ids. Their ``FEATURES`` are extracted on the executors, so no text is
    collected to the driver. Labels other than 0 and 1, or without a matching document, are ignored, and a document
    with both labels is treated as 0. If there are no labels, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return build_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), extract_features(texts).ravel()
        )

    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("double(min(quality)) AS label")
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = deduplicate_by_id(select_id_and_text(docs)).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        table = (
            examples.select("doc_id", "label", featurize("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), boosting)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that the full text is of good quality. A null text is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return score(text.cast("string"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``min_score``, preserving all columns and without a shuffle.

    The filter depends only on the text, so duplicate rows are kept or dropped together and nulls in other columns
    pass through. Empty input gives an empty result.
    """
    return docs.filter(quality_score(F.col("text"), model) >= min_score)
