"""Convert scores into displayable recommendations by excluding watched items and joining titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.clusters import AnyGrid
from reelkin.operators.joins import lookup_join
from reelkin.operators.scoring import build_model_from_ratings, score, build_term_grid
from reelkin.storage.scratch import materialize


def get_latest_titles(title_records: DataFrame) -> DataFrame:
    """Return the ``title`` and ``full_title`` of each ``item_id``'s last catalog line, and its count ``n_lines``."""
    return (
        title_records.groupBy("item_id")
        .agg(
            F.expr("max_by(struct(title, full_title), line_id) AS last"),
            F.expr("count(*) AS n_lines"),
        )
        .select("item_id", "last.*", "n_lines")
    )


def exclude_watched(scores: DataFrame, watched: DataFrame) -> DataFrame:
    """Drop the scores of items the user has already watched. Users with no watch history keep all their scores."""
    return lookup_join(
        scores, watched.select(*USER_ITEM).distinct(), USER_ITEM, "left_anti"
    )


def attach_titles(
    df: DataFrame, titles: DataFrame, grid: AnyGrid | None = None
) -> DataFrame:
    """Add each item's ``title``, or null if it has none. ``titles`` must have one row per item.

    If the rows were scored on a ``grid``, that grid joins the titles within the rows' existing blocks.
    """
    titles = titles.select("item_id", "title")
    return grid.attach(df, titles) if grid else lookup_join(df, titles, "item_id")


def to_recommendations(
    scores: DataFrame, titles: DataFrame, grid: AnyGrid | None = None
) -> DataFrame:
    """Convert scores to the recommendation schema: ``user_id``, ``item_id``, ``title``, ``score``."""
    return attach_titles(scores, titles, grid).select(
        "user_id", "item_id", "title", "score"
    )


def build_recommendations(
    ratings: DataFrame,
    titles: DataFrame,
    watched: DataFrame | None = None,
    requests: DataFrame | None = None,
    round_terms: bool = True,
) -> DataFrame:
    """Return every unwatched candidate with its title and score, using a model built from ``ratings``.

    ``requests`` holds the ratings to score and defaults to ``ratings``. ``watched`` defaults
    to the ratings being scored.
    """
    if requests is None:
        to_score = ratings
        model = build_model_from_ratings(ratings)
    else:
        to_score = materialize(requests)
        model = build_model_from_ratings(ratings, to_score)
    grid = build_term_grid(to_score, model)
    return to_recommendations(
        score(
            to_score, model, to_score if watched is None else watched, round_terms, grid
        ),
        titles,
        grid,
    )
