"""Message passing on the user-item bipartite graph.

Propagating from items to users and back multiplies by the co-occurrence matrix without building it, at a cost
that is linear in the number of entries instead of quadratic in each history's length.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.session import parallelism
from reelkin.storage.scratch import IterationCheckpointer, materialize

_OTHER_SIDE = {"user": "item", "item": "user"}

# Maximum fraction of a block that the edges of a single vertex may occupy.
MAX_BLOCK_SHARE = 0.25
# A block with fewer edges than this costs more to schedule than to compute.
MIN_BLOCK_EDGES = 50_000


class BipartiteGraph:
    """A graph whose edges are materialized ``entries`` (``user_id``, ``item_id``, ``weight`` and any other columns).

    Each edge is enriched with the degree and total weight of both endpoints: ``user_degree``, ``user_weight``,
    ``item_degree`` and ``item_weight``.

    The edges stay partitioned into blocks, once by user and once by item, so only vertex values move: one
    shuffle per hop. The edges of a high-degree vertex are salted across several blocks, each of which gets a
    replica of its value. Value tables therefore carry ``block`` and ``replica`` columns until ``gather``.
    """

    def __init__(self, entries: DataFrame):
        n_edges = entries.count()
        self._blocks = min(
            parallelism(entries.sparkSession), 2 + n_edges // MIN_BLOCK_EDGES
        )
        self._state = IterationCheckpointer()
        edges_per_replica = max(1, int(n_edges / self._blocks * MAX_BLOCK_SHARE))
        edges = entries
        for side in _OTHER_SIDE:
            vertices = entries.groupBy(f"{side}_id").agg(
                F.expr(f"count(*) AS {side}_degree"),
                F.expr(f"sum(weight) AS {side}_weight"),
                F.expr(
                    f"int(least(ceil(count(*) / {edges_per_replica}), {self._blocks})) AS {side}_replicas"
                ),
            )
            edges = lookup_join(edges, vertices, f"{side}_id")
        edges = materialize(edges)
        self._edges_by = {}
        for side, other in _OTHER_SIDE.items():
            partitioned = self._place(
                edges, side, f"pmod(xxhash64({other}_id, 1), {side}_replicas)"
            )
            self._edges_by[side] = partitioned.sortWithinPartitions(
                f"{side}_id", "block"
            )

    def __enter__(self) -> "BipartiteGraph":
        """Cache the partitioned, sorted edges. Blocks lost with an executor are rebuilt from the materialized table."""
        for edges in self._edges_by.values():
            edges.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *_) -> None:
        for edges in self._edges_by.values():
            edges.unpersist()

    def send(
        self, side: str, values: DataFrame | None, messages: Mapping[str, str]
    ) -> DataFrame:
        """Sum ``messages`` from ``side`` (``"user"`` or ``"item"``) at each vertex of the other side.

        Each message is a SQL expression over the edge columns and, if provided, the source vertex's ``values``.
        """
        other = _OTHER_SIDE[side]
        edges = self._edges_by[side]
        if values is not None:
            edges = edges.join(values.hint("merge"), [f"{side}_id", "block"])
        partial_sums = (
            edges.groupBy("block", f"{other}_id", f"{other}_replicas")
            .agg(*(F.expr(f"sum({sql}) AS {name}") for name, sql in messages.items()))
            .selectExpr(
                f"{other}_id",
                *messages,
                f"explode(sequence(0, {other}_replicas - 1)) AS replica",
            )
        )
        return (
            self._place(partial_sums, other, "replica")
            .groupBy("block", f"{other}_id", "replica")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in messages))
        )

    def save(self, values: DataFrame) -> DataFrame:
        """Checkpoint a value table to truncate its lineage. The previous checkpoint becomes unreadable."""
        return self._state.save(values).repartitionById(self._blocks, "block")

    @staticmethod
    def gather(values: DataFrame) -> DataFrame:
        """Deduplicate a value table to one row per vertex and drop the ``block`` and ``replica`` columns."""
        return values.filter("replica = 0").drop("block", "replica")

    def _place(self, df: DataFrame, side: str, replica_expr: str) -> DataFrame:
        block_expr = f"int((pmod(xxhash64({side}_id), {self._blocks}) + {replica_expr}) % {self._blocks}) AS block"
        return df.selectExpr("*", block_expr).repartitionById(self._blocks, "block")
