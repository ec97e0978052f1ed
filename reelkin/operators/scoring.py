"""Score ratings against a co-occurrence model.

A model has the columns ``item_a``, ``item_b``, ``n`` and ``total``, where ``total`` is the matrix row total
of the candidate ``item_b``. A rating of ``item_a`` contributes the term ``rating * n / total`` to each of its
candidates, and a user's score for a candidate is the sum of its terms. By default every term is rounded to
two decimals first, which rounds small terms to zero; pass ``round_terms=False`` on large catalogs.

Scoring counts its inputs before it joins them, so both should be materialized, as the models built
here are.
"""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import round_to_hundredths, high_order_part
from reelkin.operators.baskets import Baskets, symmetrize
from reelkin.operators.block_scores import CELL_COLUMNS, score_block
from reelkin.operators.clusters import AnyGrid, ClusteredGrid, choose_grid
from reelkin.operators.histories import union_seen_items
from reelkin.operators.joins import lookup_join
from reelkin.operators.lists import count_duplicates
from reelkin.operators.ranking import top_k_per_group
from reelkin.storage.scratch import materialize, materialize_narrow

LIST_SIZE = 10

SCORE_NUMERATOR = "sum(copies * rating * n)"
UNROUNDED_SCORE = f"{SCORE_NUMERATOR} / max(total)"


class SplitModel(NamedTuple):
    """A model stored as two tables: ``cells`` (``item_a``, ``item_b``, ``n``) and non-zero per-item ``totals``.

    Scoring joins the small totals table where the cells are used, which avoids a shuffle of the whole matrix.
    Individual cells of a ``symmetric`` matrix are looked up in its upper triangle.
    """

    cells: DataFrame
    totals: DataFrame
    symmetric: bool = False

    def table(self) -> DataFrame:
        """Return the model as a single table by joining the cells with their totals."""
        return lookup_totals(self.cells, self)


Model = DataFrame | SplitModel


def rounded_sum(condition: str | None = None) -> str:
    """Return the SQL aggregate that sums the rounded terms, optionally only those that satisfy ``condition``."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    high_sum = f"sum(copies * outsized){filter_clause}"
    low_sum = f"sum(copies * hundredths){filter_clause}"
    return f"IF(abs({high_sum}) < 4E13, ({high_sum} * 100 + {low_sum}) / 100, {high_sum} + nanvl({low_sum}, 0D) / 100)"


def build_model_from_ratings(
    ratings: DataFrame, requests: DataFrame | None = None
) -> SplitModel:
    """Build a co-occurrence model that counts every rating row, regardless of its value.

    With ``requests``, only the matrix rows needed to score them are built. The totals still cover the full matrix.
    """
    baskets = Baskets.counted(ratings)
    if requests is None:
        cells = symmetrize(
            _materialize_cells(baskets.matrix().filter("item_a <= item_b"))
        )
    else:
        cells = _materialize_cells(
            baskets.matrix_rows(requests.select("item_id").distinct())
        )
    return SplitModel(cells, materialize_totals(baskets), symmetric=requests is None)


def _materialize_cells(cells: DataFrame) -> DataFrame:
    """Materialize matrix cells in row-major order, so that ids repeat and compress well in files and later shuffles.

    In aggregation output order, ids repeat less often as the catalog grows, so each cell takes more and more bytes.
    """
    return materialize_narrow(cells.sortWithinPartitions("item_a", "item_b"))


def materialize_totals(baskets: Baskets) -> DataFrame:
    """Materialize the ``totals`` of a split model whose cells were computed from ``baskets``."""
    return materialize(baskets.totals().select("item_id", "total"))


def build_pruned_model(
    ratings: DataFrame, n_neighbors: int, path: str | None = None
) -> SplitModel:
    """Build a model of only each item's top neighbors, with their ``neighbor_rank`` and the full matrix's totals.

    An item is not its own neighbor. If ``path`` is given, the model is stored there as a single table.
    """
    baskets = Baskets.counted(ratings)
    model = SplitModel(baskets.neighbors(n_neighbors), materialize_totals(baskets))
    return model._replace(
        cells=materialize_narrow(model.table() if path else model.cells, path).drop(
            "total"
        )
    )


def build_model_from_cells(cells: DataFrame) -> DataFrame:
    """Build a model from a saved matrix, which may be asymmetric, incomplete or contain duplicate cells.

    Duplicate cells are collapsed into one row with their count in ``cell_copies``; each still contributes a term.
    """
    cells = materialize(
        count_duplicates(cells, "item_a", "item_b", "n").withColumnRenamed(
            "copies", "cell_copies"
        )
    )
    return attach_totals(
        cells, compute_row_totals(cells.selectExpr("item_a", "n * cell_copies AS n"))
    )


def compute_row_totals(matrix: DataFrame) -> DataFrame:
    """Return each ``item_id`` with the ``total`` of its matrix row, including the diagonal."""
    return matrix.groupBy(F.col("item_a").alias("item_id")).agg(
        F.expr("sum(n) AS total")
    )


def attach_totals(matrix: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each cell with its candidate's total. Candidates with a zero or missing total cannot be scored."""
    divisors = materialize(
        totals.filter("total <> 0").selectExpr("item_id AS item_b", "total")
    )
    return lookup_join(matrix, divisors, "item_b", "inner")


def with_terms(rated_cells: DataFrame) -> DataFrame:
    """Add the ``term`` computed from each row's ``rating``, ``n`` and ``total``, and its rounded value.

    The rounded value is ``outsized + hundredths / 100``. The two parts are summed separately, so that a very large
    term causes neither overflow nor loss of precision in the small ones. Dividing before multiplying would move
    some terms across a rounding boundary.
    """
    terms = rated_cells.selectExpr("*", "rating * n / total AS term")
    terms = terms.selectExpr("*", f"{high_order_part('term')} AS outsized").selectExpr(
        "*", "term - outsized AS rest"
    )
    return terms.selectExpr("*", f"{round_to_hundredths('rest')} AS hundredths").drop(
        "rest"
    )


def lookup_totals(df: DataFrame, model: Model) -> DataFrame:
    """Add the ``total`` of each row's ``item_b``, unless the model's cells already include their totals."""
    if not isinstance(model, SplitModel):
        return df
    return lookup_join(
        df, model.totals.withColumnRenamed("item_id", "item_b"), "item_b", "inner"
    )


def lookup_cells(pairs: DataFrame, model: Model) -> DataFrame:
    """Inner-join ``pairs`` with the model's cells on ``item_a`` and ``item_b``.

    Pairs that already have totals from ``lookup_totals`` keep them.
    """
    if not isinstance(model, SplitModel):
        return lookup_join(pairs, model, ["item_a", "item_b"], "inner")
    if model.symmetric:
        upper_triangle = model.cells.filter("item_a <= item_b").withColumnsRenamed(
            {"item_a": "_low", "item_b": "_high"}
        )
        key_exprs = (
            "IF(item_a <= item_b, item_a, item_b) AS _low",
            "IF(item_a <= item_b, item_b, item_a) AS _high",
        )
        matched = lookup_join(
            pairs.selectExpr("*", *key_exprs),
            upper_triangle,
            ["_low", "_high"],
            "inner",
        ).drop("_low", "_high")
    else:
        matched = lookup_cells(pairs, model.cells)
    return matched if "total" in pairs.columns else lookup_totals(matched, model)


def build_term_grid(ratings: DataFrame, model: Model) -> AnyGrid:
    """Build the grid for computing the terms of ``ratings``, with users as rows and candidates as columns."""
    return _choose_model_grid(_count_distinct_ratings(ratings), model)


def _choose_model_grid(rating_counts: DataFrame, model: Model) -> AnyGrid:
    return choose_grid(
        rating_counts, _get_candidate_cells(model), "item_a", "user_id", "item_id"
    )


def _count_distinct_ratings(ratings: DataFrame) -> DataFrame:
    return count_duplicates(
        ratings.withColumnRenamed("item_id", "item_a"), "user_id", "item_a", "rating"
    )


def _get_candidate_cells(model: Model) -> DataFrame:
    return (model.cells if isinstance(model, SplitModel) else model).withColumnRenamed(
        "item_b", "item_id"
    )


def compute_candidate_terms(
    ratings: DataFrame,
    model: Model,
    markers: DataFrame | None = None,
    grid: AnyGrid | None = None,
    mark_rated: bool = False,
) -> DataFrame:
    """Return one row per distinct rating of ``item_a`` and candidate ``item_id``, representing ``copies`` terms.

    A heavy user's terms are partitioned across several blocks by candidate. ``markers`` is passed to the grid's
    join, which with ``mark_rated`` also marks the rated items.
    """
    rating_counts = (
        _count_distinct_ratings(ratings)
        if grid
        else materialize_narrow(_count_distinct_ratings(ratings))
    )
    grid = grid or _choose_model_grid(rating_counts, model)
    if isinstance(model, SplitModel) and not isinstance(grid, ClusteredGrid):
        model = model.table()
    joined = grid.join(
        rating_counts, _get_candidate_cells(model), "item_a", markers, mark_rated
    )
    if isinstance(model, SplitModel):
        joined = grid.attach(joined, model.totals)
    if "cell_copies" in joined.columns:
        joined = joined.withColumn("copies", F.expr("copies * cell_copies"))
    return with_terms(joined)


def aggregate_terms(
    ratings: DataFrame,
    model: Model,
    aggregates: Mapping[str, str],
    exclude: DataFrame | None = None,
    grid: AnyGrid | None = None,
    exclude_rated: bool = False,
) -> DataFrame:
    """Evaluate SQL ``aggregates`` over the terms of each ``user_id`` and candidate ``item_id``.

    The terms, by far the largest dataset in a run, are computed and aggregated within one task and are never
    shuffled. Pairs of ``user_id`` and ``item_id`` in ``exclude`` are dropped in the same task. ``exclude_rated``
    also drops the pairs in ``ratings``, which avoids shuffling them to that task a second time.

    Given a ``grid`` from ``build_term_grid``, the rows keep their ``block`` column for use with ``grid.attach``.
    """
    aggregated = _aggregate_per_candidate(
        compute_candidate_terms(ratings, model, exclude, grid, exclude_rated),
        aggregates,
    )
    return aggregated if grid else aggregated.drop("block")


def _aggregate_per_candidate(
    terms: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    grouped = terms.groupBy("user_id", "item_id", "block")
    agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    if "marked" not in terms.columns:
        return grouped.agg(*agg_exprs)
    return (
        grouped.agg(*agg_exprs, F.expr("any(marked) AS marked"))
        .filter("NOT marked")
        .drop("marked")
    )


def score(
    ratings: DataFrame,
    model: Model,
    exclude: DataFrame | None = None,
    round_terms: bool = True,
    grid: AnyGrid | None = None,
    exclude_rated: bool = False,
    best_per_item: int | None = None,
) -> DataFrame:
    """Return ``user_id``, ``item_id`` and ``score`` for every candidate with a term, including zero scores.

    The rounded terms of a large, sparse join are summed as arrays. Spark would lose the block partitioning of
    those scores, so when a ``grid`` is given they are computed by ``aggregate_terms`` instead.

    Set ``best_per_item`` if only that many top users per item will be kept, with ties broken by smaller id. The
    array-based path then prunes scores that cannot qualify within each block, so Spark does not have to sort them.
    """
    rating_counts = (
        _count_distinct_ratings(ratings)
        if grid
        else materialize_narrow(_count_distinct_ratings(ratings))
    )
    term_grid = grid or _choose_model_grid(rating_counts, model)
    cells, totals = _get_candidate_cells(model), (
        model.totals if isinstance(model, SplitModel) else None
    )
    cells = cells.select(
        "item_a", *(column for column in CELL_COLUMNS if column in cells.columns)
    )
    if isinstance(term_grid, ClusteredGrid) and round_terms and grid is None:
        schema = f"user_id {dict(rating_counts.dtypes)['user_id']}, item_id {dict(cells.dtypes)['item_id']}, score double"

        def compute_block_scores(
            block_ratings: pa.Table, packed_cells: pa.Table
        ) -> pa.Table:
            return score_block(block_ratings, packed_cells, best_per_item)

        return term_grid.map_blocks(
            rating_counts,
            cells,
            "item_a",
            exclude,
            compute_block_scores,
            schema,
            totals,
            exclude_rated,
        )
    if isinstance(term_grid, ClusteredGrid) and not round_terms and totals is not None:
        # Divide after summing, so that a total is looked up once per score instead of once per term.
        joined = term_grid.join(rating_counts, cells, "item_a", exclude, exclude_rated)
        numerators = _aggregate_per_candidate(joined, {"undivided": SCORE_NUMERATOR})
        scores = term_grid.attach(numerators, totals).selectExpr(
            "user_id", "item_id", "block", "undivided / total AS score"
        )
    else:
        aggregates = {"score": rounded_sum() if round_terms else UNROUNDED_SCORE}
        scores = aggregate_terms(
            ratings, model, aggregates, exclude, term_grid, exclude_rated
        )
    return scores if grid else scores.drop("block")


def unseen_scores(
    ratings: DataFrame, *also_seen: DataFrame, best_per_item: int | None = None
) -> DataFrame:
    """Score ratings against a model built from them, excluding items a user has rated or has in ``also_seen``."""
    seen = union_seen_items(*also_seen) if also_seen else None
    return score(
        ratings,
        build_model_from_ratings(ratings),
        exclude=seen,
        exclude_rated=True,
        best_per_item=best_per_item,
    )


def build_top_lists(scores: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return each user's top candidates as ``user_id``, ``list_rank``, ``item_id`` and ``score``.

    Ties are broken by smaller ``item_id``.
    """
    ranked = top_k_per_group(
        scores, "user_id", "score DESC, item_id", size, "list_rank"
    )
    return ranked.select("user_id", "list_rank", "item_id", "score")
