"""Diversified recommendation lists, and a starter set of items chosen to maximize user coverage."""

from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.columns import USER_ITEM
from reelkin.operators.baskets import Baskets, symmetrize
from reelkin.operators.joins import lookup_join, join_item_attributes
from reelkin.operators.listing import attach_titles
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.scoring import LIST_SIZE, unseen_scores
from reelkin.session import run_concurrently
from reelkin.sources.tables import DataCatalog
from reelkin.storage.scratch import materialize, materialize_narrow, stored_result, tidy

# The number of candidates per user in a page, and the number of items compared per pass over the ratings.
# Both must fit in a 64-bit mask, and neither affects the results.
PAGE_SIZE = 24
N_CONTENDERS = 48

_SCORE_ORDER = "score DESC, item_id"
_PAIR_COLUMNS = ["item_a", "item_b"]
_BLOOM_FILTER_COLUMNS = ["item_id", "sieve"]
_NEEDS_NEXT_PAGE = "has_more AND room > 0"


def find_similar_items(baskets: Baskets, min_overlap: Fraction) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose basket sets have a Jaccard similarity of at least ``min_overlap``."""
    pairs = join_item_attributes(baskets.supported_pairs(1), baskets.item_support)
    is_similar = f"support * {min_overlap.denominator} >= (support_a + support_b - support) * {min_overlap.numerator}"
    return materialize(pairs.filter(is_similar).select(*_PAIR_COLUMNS))


def diversify(
    scores: DataFrame, similar_pairs: DataFrame, size: int = LIST_SIZE
) -> DataFrame:
    """Greedily select each user's top ``size`` items, skipping any that are similar to one already selected.

    ``scores`` must be materialized. Most users need only one page of candidates. For the rest, candidates similar
    to their selected items are dropped before the next page is built. The first item of each page is therefore
    always selected, so at most ``size`` pages are needed.
    """
    bloom_filters = materialize(
        symmetrize(similar_pairs)
        .groupBy("item_a")
        .agg(F.expr(f"bit_or({_bloom_filter_bit('item_b')})"))
        .toDF(*_BLOOM_FILTER_COLUMNS)
    )
    first_page = materialize(
        _select_from_page(
            scores.withColumn("room", F.lit(size)), similar_pairs, bloom_filters
        )
    )
    ranked = first_page.filter(f"NOT ({_NEEDS_NEXT_PAGE})").selectExpr(
        "user_id", "inline(picks) AS (plain_rank, item_id, score)"
    )
    pending_users = materialize(first_page.filter(_NEEDS_NEXT_PAGE).select("user_id"))
    if not pending_users.isEmpty():
        pending_scores = materialize_narrow(
            lookup_join(scores, pending_users, "user_id", "left_semi")
        )
        ranked = ranked.unionByName(
            _select_from_remaining_pages(
                pending_scores,
                first_page.filter(_NEEDS_NEXT_PAGE),
                similar_pairs,
                bloom_filters,
            )
        )
    top_lists = top_k_per_group(ranked, "user_id", "plain_rank", size, "list_rank")
    return top_lists.select("user_id", "list_rank", "item_id", "plain_rank", "score")


def _select_from_remaining_pages(
    scores: DataFrame,
    first: DataFrame,
    similar_pairs: DataFrame,
    bloom_filters: DataFrame,
) -> DataFrame:
    """Return all selected items, with their ``plain_rank``, for users who need more than the ``first`` page."""
    candidates, page_results = scores, [first]
    while True:
        pending_users = (
            page_results[-1]
            .filter(_NEEDS_NEXT_PAGE)
            .selectExpr("user_id", "room", "picks.item_id AS picked")
        )
        remaining = lookup_join(
            candidates.drop("room"), pending_users, "user_id", "inner"
        ).filter("NOT array_contains(picked, item_id)")
        excluded = _filter_similar_pairs(
            remaining.selectExpr(*USER_ITEM, "explode(picked) AS other"), similar_pairs
        )
        candidates = materialize_narrow(
            remaining.drop("picked").join(excluded, USER_ITEM, "left_anti")
        )
        if candidates.isEmpty():
            break
        page_results.append(
            materialize(_select_from_page(candidates, similar_pairs, bloom_filters))
        )

    picks = (
        reduce(DataFrame.union, page_results)
        .groupBy("user_id")
        .agg(F.expr("flatten(collect_list(picks)) AS picks"))
    )
    return (
        lookup_join(scores, picks, "user_id", "inner")
        .selectExpr("*", "explode(picks) AS pick")
        .filter(
            "score > pick.score OR (score = pick.score AND item_id <= pick.item_id)"
        )
        .groupBy("user_id", "pick.item_id", "pick.score")
        .agg(F.expr("int(count(*)) AS plain_rank"))
    )


def _bloom_filter_bit(item: str) -> str:
    return f"shiftleft(1L, int(xxhash64({item}) & 63))"


def _find_candidate_pairs(pages: DataFrame) -> DataFrame:
    """Return possibly similar pairs within a page, where each item passes the other's Bloom filter (``sieve``)."""
    entries = pages.selectExpr("user_id", "page", "inline(page)").filter(
        "sieve IS NOT NULL"
    )
    return (
        entries.selectExpr(
            *USER_ITEM, "place", "sieve", "posexplode(page) AS (index, earlier)"
        )
        .filter(
            f"index < place - 1 AND sieve & {_bloom_filter_bit('earlier.item_id')} <> 0"
        )
        .filter(f"earlier.sieve & {_bloom_filter_bit('item_id')} <> 0")
        .selectExpr(*USER_ITEM, "place", "index", "earlier.item_id AS other")
    )


def _select_from_page(
    candidates: DataFrame, similar_pairs: DataFrame, bloom_filters: DataFrame
) -> DataFrame:
    """Return each user's ``picks`` from their top candidates and the number of unfilled list slots (``room``)."""
    pages = materialize(
        lookup_join(
            top_k_per_group(candidates, "user_id", _SCORE_ORDER, PAGE_SIZE, "place"),
            bloom_filters,
            "item_id",
        )
        .repartition("user_id")
        .groupBy("user_id", "room")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, item_id, score, sieve))) AS page"
            )
        )
    )
    pairs = _find_candidate_pairs(pages)
    conflicts = (
        _filter_similar_pairs(pairs, similar_pairs)
        .groupBy("user_id")
        .agg(F.expr("collect_list(struct(place, index)) AS clashes"))
    )
    has_conflict = "exists(clashes, clash -> clash.place = entry.place AND bit_get(kept, clash.index + 1) = 1) IS TRUE"
    next_mask_expr = f"IF(bit_count(kept) = room OR {has_conflict}, kept, kept | shiftleft(1L, entry.place))"
    picks_expr = "filter(page, entry -> bit_get(mask, entry.place) = 1)"
    return (
        pages.join(conflicts, "user_id", "left")
        .selectExpr(
            "*", f"aggregate(page, 0L, (kept, entry) -> {next_mask_expr}) AS mask"
        )
        .selectExpr(
            "user_id",
            f"transform({picks_expr}, p -> struct(p.place AS place, p.item_id AS item_id, p.score AS score)) AS picks",
            "room - bit_count(mask) AS room",
            f"size(page) = {PAGE_SIZE} AS has_more",
        )
    )


def _filter_similar_pairs(df: DataFrame, similar_pairs: DataFrame) -> DataFrame:
    ordered_pairs = df.selectExpr(
        "*", "least(item_id, other) AS item_a", "greatest(item_id, other) AS item_b"
    )
    return lookup_join(ordered_pairs, similar_pairs, _PAIR_COLUMNS, "left_semi")


def greedy_max_coverage(entries: DataFrame, n_picks: int) -> list[tuple[int, int]]:
    """Greedily select up to ``n_picks`` items by user coverage, returning ``(item_id, marginal gain)`` tuples.

    Each pass over the distinct ``entries`` finds the top candidates and builds a bitmask of them per user. Items
    are then selected from that small table while they beat the best excluded item, whose gain can only decrease.
    """
    picks: list[tuple[int, int]] = []
    while len(picks) < n_picks:
        covered_users = entries.filter(
            F.col("item_id").isin([item for item, _ in picks])
        ).select("user_id")
        uncovered_entries = lookup_join(entries, covered_users, "user_id", "left_anti")
        counts = (
            uncovered_entries.groupBy("item_id")
            .count()
            .selectExpr("-count AS rank", "item_id")
        )
        top_items = [
            tuple(row)
            for row in counts.orderBy("rank", "item_id")
            .limit(N_CONTENDERS + 1)
            .collect()
        ]
        if not top_items:
            break
        best_excluded = top_items.pop() if len(top_items) > N_CONTENDERS else None
        candidates = [item for _, item in top_items]
        bit = (
            F.array_position(F.lit(candidates).cast("array<bigint>"), F.col("item_id"))
            - 1
        ).cast("int")
        bits_by_user = (
            uncovered_entries.select("user_id", bit.alias("bit"))
            .filter("bit >= 0")
            .groupBy("user_id")
        )
        masks = materialize(
            bits_by_user.agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
            .groupBy("mask")
            .count()
        )
        picked_mask = 0
        while len(picks) < n_picks:
            gains = dict(
                masks.filter(f"mask & {picked_mask}L = 0")
                .selectExpr("*", f"explode(sequence(0, {N_CONTENDERS - 1})) AS bit")
                .groupBy("bit")
                .agg(F.expr("sum(count * bit_get(mask, bit))"))
                .collect()
            )
            neg_gain, item = min(
                (-gains.get(index, 0), item) for index, item in enumerate(candidates)
            )
            if neg_gain == 0 or (best_excluded and best_excluded < (neg_gain, item)):
                break
            picks.append((item, -neg_gain))
            picked_mask |= 1 << candidates.index(item)
    return picks


@stored_result
def diversified_recommendations(
    spark: SparkSession,
    data_dir: str,
    list_size: int = LIST_SIZE,
    min_overlap: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Build top lists with no two similar items, so that one series or niche cannot fill a list.

    Items are similar if the Jaccard similarity of their rater sets is at least ``min_overlap``. ``plain_rank`` is
    an item's rank among all of the user's unseen candidates before diversification.
    """
    catalog = DataCatalog(spark, data_dir)
    scores, similar_pairs = run_concurrently(
        spark,
        lambda: materialize_narrow(
            unseen_scores(catalog.ratings(), catalog.viewings())
        ),
        lambda: find_similar_items(Baskets.distinct(catalog.ratings()), min_overlap),
    )
    return diversify(scores, similar_pairs, list_size)


@tidy
def starter_items(spark: SparkSession, data_dir: str, n_picks: int = 20) -> DataFrame:
    """Select onboarding items for new users, so that as many users as possible can rate at least one.

    ``n_new`` is the number of raters that an item newly covers, and ``n_reached`` is the cumulative coverage.
    """
    catalog = DataCatalog(spark, data_dir)
    baskets = Baskets.distinct(catalog.ratings())
    item_gains = greedy_max_coverage(baskets.entries, n_picks)
    coverage = accumulate(n_new for _, n_new in item_gains)
    rows = [
        (number, *pick, n_reached)
        for number, (pick, n_reached) in enumerate(zip(item_gains, coverage), start=1)
    ]
    picks = spark.createDataFrame(
        rows, "pick_number int, item_id bigint, n_new bigint, n_reached bigint"
    )
    return attach_titles(
        picks.join(baskets.item_support, "item_id"), catalog.table("titles")
    ).selectExpr(
        "pick_number",
        "item_id",
        "title",
        "support AS n_raters",
        "n_new",
        "n_reached",
        f"n_reached / {max(baskets.count(), 1)} AS reached_share",
    )
