"""Vectorized aggregation of rounded score terms for one block of a clustered grid, within a Spark task.

A hash aggregate needs a group lookup for every term. Sorting the terms of a few users at a time fits in the CPU
cache and gives the same scores, since sums of integer hundredths are exact in any order.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelkin.functions.numbers import rounded_parts

# Pickle these modules by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[rounded_parts.__module__])

# Approximate number of terms computed per slice. A user is never split across slices.
SLICE_TERMS = 2**16
CELL_COLUMNS = ("item_id", "n", "total", "cell_copies")

# Parallel arrays of users, items and scores.
ScoreArrays = list[np.ndarray]


def score_block(
    left: pa.Table, packs: pa.Table, best_per_item: int | None = None
) -> pa.Table:
    """Compute ``user_id``, ``item_id`` and ``score`` from the two tables passed by ``ClusteredGrid.map_blocks``.

    Marked pairs are excluded. Each user's candidates are sorted by descending score to speed up downstream ranking.
    If ``best_per_item`` is set, return that many top users per item instead, breaking ties by the smaller id.
    """
    columns = {
        name: pc.list_flatten(packs[name])
        for name in CELL_COLUMNS
        if name in packs.column_names
    }
    schema = pa.schema(
        {
            "user_id": left["user_id"].type,
            "item_id": columns["item_id"].type,
            "score": pa.float64(),
        }
    )
    cells = {name: column.to_numpy() for name, column in columns.items()}
    slices = (
        _iter_scores(left, packs, cells, best_per_item)
        if len(left) and len(packs)
        else []
    )
    return pa.Table.from_batches(
        [pa.record_batch(scores, schema=schema) for scores in slices], schema
    ).combine_chunks()


def _iter_scores(
    left: pa.Table,
    packs: pa.Table,
    cells: dict[str, np.ndarray],
    best_per_item: int | None,
) -> Iterator[ScoreArrays]:
    joined = _join_ratings_to_packs(left, packs)
    users = np.unique(joined["user_id"])
    items = np.sort(pc.unique(cells["item_id"]).to_numpy())
    slices = _iter_indexed_scores(left, joined, cells, users, items)
    ranked = (
        map(_sort_by_user_and_score, slices)
        if best_per_item is None
        else _top_k_per_item(slices, len(items), best_per_item)
    )
    return (
        [users[user_idx], items[item_idx], scores]
        for user_idx, item_idx, scores in ranked
    )


def _iter_indexed_scores(
    left: pa.Table,
    joined: dict[str, np.ndarray],
    cells: dict[str, np.ndarray],
    users: np.ndarray,
    items: np.ndarray,
) -> Iterator[ScoreArrays]:
    """Yield scores for a few users at a time, in user order, using indices into ``users`` and ``items`` as ids."""
    user_idx = np.searchsorted(users, joined["user_id"])
    item_idx = _index_of(cells["item_id"], items)
    excluded_keys = _encode_excluded_pairs(left, users, items)
    n = cells["n"].astype(float)
    total = (
        cells["total"] if "total" in cells else _lookup_totals(left, items)[item_idx]
    ).astype(float)

    user_slice_ids = np.cumsum(np.bincount(user_idx, joined["length"])) // SLICE_TERMS
    for start, stop in pairwise(
        [*_run_starts(user_slice_ids[user_idx]), len(user_idx)]
    ):
        lengths = joined["length"][start:stop]
        cell_idx = _concat_ranges(joined["offset"][start:stop], lengths)
        copies = np.repeat(joined["copies"][start:stop], lengths)
        if "cell_copies" in cells:
            copies *= cells["cell_copies"][cell_idx]
        pair_keys, order = _sort_with_indices(
            np.repeat(user_idx[start:stop] * len(items), lengths) + item_idx[cell_idx]
        )
        group_starts = _run_starts(pair_keys)
        with np.errstate(all="ignore"):
            terms = (
                np.repeat(joined["rating"][start:stop], lengths)
                * n[cell_idx]
                / total[cell_idx]
            )
            large, small = (
                np.add.reduceat((copies * part)[order], group_starts) + 0.0
                for part in rounded_parts(terms)
            )
            scores = np.where(
                np.abs(large) < 4e13,
                (large * 100 + small) / 100,
                large + np.where(np.isnan(small), 0, small) / 100,
            )
        pair_keys = pair_keys[group_starts]
        is_included = (
            excluded_keys[np.searchsorted(excluded_keys, pair_keys)] != pair_keys
        )
        yield [*np.divmod(pair_keys[is_included], len(items)), scores[is_included]]


def _sort_by_user_and_score(of_users: ScoreArrays) -> ScoreArrays:
    user_idx, item_idx, scores = of_users
    order = np.lexsort((-scores, user_idx))
    return [user_idx, item_idx[order], scores[order]]


def _top_k_per_item(
    slices: Iterator[ScoreArrays], n_items: int, size: int
) -> Iterator[ScoreArrays]:
    """Yield the top ``size`` scores per item.

    Users arrive in id order, so once an item has ``size`` scores, a later user must strictly exceed the lowest.
    """
    thresholds = np.full(n_items, np.nan)
    candidates = []
    n_retained = 0
    n_pending = 0
    for user_idx, item_idx, scores in slices:
        # Negate the comparison so that a NaN on either side passes the filter.
        is_candidate = ~(scores <= thresholds[item_idx])
        candidates.append(
            [user_idx[is_candidate], item_idx[is_candidate], scores[is_candidate]]
        )
        n_pending += np.count_nonzero(is_candidate)
        if n_pending > n_retained:
            (user_idx, item_idx, scores), ranks = _rank_per_item(candidates, size)
            thresholds[item_idx[ranks == size]] = scores[ranks == size]
            candidates = [[user_idx, item_idx, scores]]
            n_retained = len(ranks)
            n_pending = 0
    if candidates:
        yield _rank_per_item(candidates, size)[0]


def _rank_per_item(
    candidates: list[ScoreArrays], size: int
) -> tuple[ScoreArrays, np.ndarray]:
    """Return each item's top ``size`` scores and their ranks. The sort is stable, and NaN is greatest, as in Spark."""
    user_idx, item_idx, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((-scores, ~np.isnan(scores), item_idx))
    starts = _run_starts(item_idx[order])
    ranks = np.arange(1, len(order) + 1) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    top_idx = order[ranks <= size]
    return [user_idx[top_idx], item_idx[top_idx], scores[top_idx]], ranks[ranks <= size]


def _join_ratings_to_packs(left: pa.Table, packs: pa.Table) -> dict[str, np.ndarray]:
    """Join ratings to their packs in this block, adding each pack's ``offset`` and ``length``, and sort by user."""
    lengths = pc.list_value_length(packs["item_id"]).to_numpy().astype(np.int64)
    keys = {
        "item_a": packs["item_a"].cast(left["item_a"].type),
        "_slice": packs["_slice"],
    }
    pack_index = pa.table(
        {**keys, "offset": np.cumsum(lengths) - lengths, "length": lengths}
    )
    joined = left.join(pack_index, "item_a", join_type="inner", use_threads=False)
    in_block = (
        joined["_slice"].to_numpy() % joined["_span"].to_numpy()
        == joined["_line"].to_numpy()
    )
    matched = joined.filter(in_block).sort_by("user_id")
    return {
        name: matched[name].to_numpy()
        for name in ("user_id", "rating", "copies", "offset", "length")
    }


def _encode_excluded_pairs(
    left: pa.Table, users: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Encode the marked user-item pairs as sorted integer keys, followed by a sentinel greater than any key."""
    sentinel = [len(users) * len(items)]
    if "_mark" not in left.column_names:
        return np.array(sentinel)
    user_idx = _index_of(left["user_id"], users)
    item_idx = _index_of(left["_mark"], items)
    return np.sort(
        np.append(
            (user_idx * len(items) + item_idx)[(user_idx >= 0) & (item_idx >= 0)],
            sentinel,
        )
    )


def _lookup_totals(left: pa.Table, items: np.ndarray) -> np.ndarray:
    """Look up the totals of ``items`` when they arrive as separate rows of ``left`` rather than with the cells."""
    totals = left.select(["item_id", "total"]).drop_null()
    return totals["total"].take(pc.index_in(items, totals["item_id"])).to_numpy()


def _index_of(
    values: pa.ChunkedArray | np.ndarray, value_set: np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index fit in one integer, sorting the bit-packed values is much faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    min_key = keys.min()
    if int(keys.max() - min_key).bit_length() + index_bits > 63:
        return np.sort(keys), np.argsort(keys)
    packed = np.sort((keys - min_key) << index_bits | np.arange(len(keys)))
    return (packed >> index_bits) + min_key, packed & ((1 << index_bits) - 1)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.repeat(starts + lengths - ends, lengths) + np.arange(ends[-1])
