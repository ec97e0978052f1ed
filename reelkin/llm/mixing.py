"""Sample a corpus to target mixture weights over a hierarchy of domains, languages and sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import deduplicate_by_id
from reelkin.llm.prefix_sums import with_prefix_sums
from reelkin.storage.scratch import materialize, stored_result

LEAF_COLUMNS = ["domain", "lang", "source"]
WILDCARD = "*"
UNKNOWN = "unknown"
# Budgets are computed on the driver and broadcast. A larger tree raises an error instead of being truncated.
MAX_LEAVES = 200_000

Path = tuple[str, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    ``domains`` maps each source to its domain. ``weights`` maps a node's path to its weight relative to its siblings,
    such as ``("web",)``, ``("web", "en")`` or, to match a name under any parent, ``(WILDCARD, "en")``. Weights
    default to 1, and a node with weight 0 is never sampled. ``total_tokens`` is the target size and defaults to the
    size of the corpus. No document appears more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 1

    def __post_init__(self):
        if min([self.max_epochs, self.total_tokens or 0, *self.weights.values()]) < 0:
            raise ValueError("Weights, total_tokens and max_epochs cannot be negative.")

    def weight(self, path: Path) -> Fraction:
        """Return a node's weight relative to its siblings."""
        return Fraction(
            self.weights.get(
                path, self.weights.get((WILDCARD,) * (len(path) - 1) + path[-1:], 1)
            )
        )


def allocate_leaf_budgets(
    available_tokens: Mapping[Path, int], recipe: MixtureConfig
) -> dict[Path, int]:
    """Return the integer token budget of each leaf, given its available tokens.

    Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is redistributed
    to its siblings first, and only then to the siblings of its parent. If the total budget exceeds the capacity of
    the whole tree, every leaf is allocated its full capacity.
    """
    capacities = {
        leaf: tokens * recipe.max_epochs
        for leaf, tokens in available_tokens.items()
        if all(recipe.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
    }
    budgets = dict.fromkeys(available_tokens, 0)

    def allocate_subtree(budget: int, leaves: list[Path], depth: int) -> None:
        children = {
            path: list(child_leaves)
            for path, child_leaves in groupby(leaves, key=lambda leaf: leaf[:depth])
        }
        caps = [
            sum(capacities[leaf] for leaf in child_leaves)
            for child_leaves in children.values()
        ]
        shares = _allocate_with_caps(
            budget, [recipe.weight(path) for path in children], caps
        )
        for (path, child_leaves), share in zip(children.items(), shares):
            if path in capacities:
                budgets[path] = share
            else:
                allocate_subtree(share, child_leaves, depth + 1)

    allocate_subtree(
        (
            sum(available_tokens.values())
            if recipe.total_tokens is None
            else recipe.total_tokens
        ),
        sorted(capacities),
        1,
    )
    return budgets


@stored_result
def draw_mixture(docs: DataFrame, n_tokens: Column, recipe: MixtureConfig) -> DataFrame:
    """Return one row per sampled document copy: ``doc_id``, leaf columns, ``n_tokens``, ``epoch`` and ``shuffle_key``.

    Each leaf is sampled in epochs, each with its own seeded order (``shuffle_key``), up to and including the document
    that exhausts its budget. Only the last epoch needs prefix sums, and even a large leaf is spread across tasks.

    ``n_tokens`` is evaluated on each row of ``docs``; null or values below 1 count as 1. Null languages and sources,
    and the domains of sources missing from ``recipe``, become ``unknown``. Rows with a null id are dropped, duplicate
    ids keep the text that sorts last, other columns are ignored, and empty input gives empty output.
    """
    source, lang = (
        F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))
        for name in ("source", "lang")
    )
    domains = F.create_map(
        *(
            F.lit(name)
            for entry in {UNKNOWN: UNKNOWN, **recipe.domains}.items()
            for name in entry
        )
    )
    domain = F.coalesce(F.try_element_at(domains, source), F.lit(UNKNOWN))
    projected = deduplicate_by_id(docs).select(
        "doc_id", domain, lang, source, F.greatest(n_tokens.cast("bigint"), F.lit(1))
    )
    doc_sizes = materialize(projected.toDF("doc_id", *LEAF_COLUMNS, "n_tokens"))

    shuffle_key = F.expr(f"xxhash64({recipe.seed}L, epoch, doc_id)")
    with_budgets = doc_sizes.join(
        F.broadcast(_build_budget_table(doc_sizes, recipe)), LEAF_COLUMNS
    )
    last_epoch = with_budgets.withColumn(
        "epoch", F.expr("int(budget DIV supply)")
    ).withColumn("shuffle_key", shuffle_key)
    with_offsets = with_prefix_sums(
        last_epoch,
        ["shuffle_key", "doc_id"],
        {"tokens_before": "n_tokens"},
        restart_at=LEAF_COLUMNS,
    )
    sampled = with_offsets.withColumn(
        "n_copies", F.expr("epoch + int(tokens_before < budget % supply)")
    ).filter("n_copies > 0")
    copies = sampled.selectExpr(
        *doc_sizes.columns, "explode(sequence(0, n_copies - 1)) AS epoch"
    )
    return copies.withColumn("shuffle_key", shuffle_key)


def mix_documents(
    docs: DataFrame, n_tokens: Column, recipe: MixtureConfig
) -> DataFrame:
    """Return each document once per copy sampled by ``draw_mixture``, keeping all columns."""
    return (
        deduplicate_by_id(docs)
        .join(draw_mixture(docs, n_tokens, recipe).select("doc_id"), "doc_id")
        .to(docs.schema)
    )


def _build_budget_table(doc_sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    totals = (
        doc_sizes.groupBy(*LEAF_COLUMNS)
        .agg(F.sum("n_tokens"))
        .limit(MAX_LEAVES + 1)
        .collect()
    )
    if len(totals) > MAX_LEAVES:
        raise ValueError(
            f"There are over {MAX_LEAVES} pairs of language and source; group the sources first."
        )
    available_tokens = {tuple(leaf): tokens for *leaf, tokens in totals}
    rows = [
        (*leaf, available_tokens[leaf], budget)
        for leaf, budget in allocate_leaf_budgets(available_tokens, recipe).items()
    ]
    fields = [
        *((name, pa.string()) for name in LEAF_COLUMNS),
        ("supply", pa.int64()),
        ("budget", pa.int64()),
    ]
    return doc_sizes.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
    )


def _allocate_with_caps(
    budget: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Split ``budget`` into integer shares proportional to the positive ``weights``, with none exceeding its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    for child in sorted(
        range(len(weights)), key=lambda child: caps[child] / weights[child]
    ):
        shares[child] = min(
            caps[child], remaining_budget * weights[child] / remaining_weight
        )
        remaining_budget = remaining_budget - shares[child]
        remaining_weight = remaining_weight - weights[child]
    return [
        stop - start
        for start, stop in pairwise(map(int, accumulate(shares, initial=0)))
    ]
