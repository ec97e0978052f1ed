"""Item co-occurrence counting.

A basket is any grouping of items: a user, a history line or a session. With ``w(u, i)`` the weight of item
``i`` in basket ``u``, the co-occurrence matrix is ``n(a, b) = sum over u of w(u, a) * w(u, b)``.

A basket of k items contributes to k * k cells, so each method generates as few pairs as its result allows.
``totals`` needs no pairs at all. ``neighbors`` and ``supported_pairs`` give exact results without expanding
the largest baskets into pairs. Only ``matrix`` computes every cell, and it distributes that work over the cluster.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.grid import Grid
from reelkin.operators.joins import lookup_join, join_item_attributes
from reelkin.operators.ranking import top_k_per_group
from reelkin.session import parallelism
from reelkin.storage.scratch import materialize

# Baskets are split into slices of about this many items; a task holds at most two slices of a basket at once.
SLICE_SIZE = 256
# Baskets with more slices than this are "bulk" baskets, excluded from pair generation (up to MAX_BULK_BASKETS).
BULK_SLICES = 4
MAX_BULK_BASKETS = 16


class Baskets:
    """Materialized ``entries``: one row per basket (the ``key`` column) and ``item_id``, with a ``weight``."""

    def __init__(
        self, entries: DataFrame, key: str = "user_id", slice_size: int = SLICE_SIZE
    ):
        self.key = key
        self.slice_size = slice_size
        self.entries = materialize(entries.select(key, "item_id", "weight"))

    @classmethod
    def counted(cls, df: DataFrame, key: str = "user_id") -> "Baskets":
        """Build baskets in which each item is weighted by its row count."""
        return cls(df.groupBy(key, "item_id").agg(F.expr("count(*) AS weight")), key)

    @classmethod
    def distinct(cls, df: DataFrame, key: str = "user_id") -> "Baskets":
        """Build baskets of deduplicated items, each with weight 1."""
        return cls(
            df.select(key, "item_id").distinct().selectExpr("*", "1L AS weight"), key
        )

    @cached_property
    def item_support(self) -> DataFrame:
        """Each ``item_id`` with its ``support``, the number of baskets that contain it."""
        return materialize(
            self.entries.groupBy("item_id").agg(F.expr("count(*) AS support"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.entries.select(self.key).distinct().count()

    def split_by_length(self) -> tuple[DataFrame, DataFrame]:
        """Split the entries into those of single-slice baskets and those of longer baskets."""
        short, long = (
            lookup_join(self.entries, self._long_baskets, self.key, how)
            for how in ("left_anti", "left_semi")
        )
        return short, long

    def pairs(self) -> DataFrame:
        """Return each basket's weight ``product`` for ``item_a <= item_b``. Aggregate the result immediately."""
        return self._tiled_pairs(self.entries)

    def matrix(self) -> DataFrame:
        """Return the symmetric co-occurrence matrix, including the diagonal: ``item_a``, ``item_b``, ``n``."""
        return symmetrize(_aggregate_upper_triangle(self.pairs()))

    def matrix_rows(self, items: DataFrame) -> DataFrame:
        """Compute only the matrix rows for the distinct ``items``, at a cost proportional to those rows."""
        selected = lookup_join(self.entries, items, "item_id", "left_semi").toDF(
            self.key, "item_a", "weight_a"
        )
        return (
            Grid.of(items.sparkSession, "item_a", "item_b")
            .join(selected, self.entries.toDF(self.key, "item_b", "weight_b"), self.key)
            .groupBy("block", "item_a", "item_b")
            .agg(F.expr("sum(weight_a * weight_b) AS n"))
            .drop("block")
        )

    def totals(self) -> DataFrame:
        """Return the summed ``weight``, ``support``, matrix ``diagonal`` and matrix row ``total`` per ``item_id``.

        Each entry adds its weight times its basket's total weight to the row total, so the cost is linear.
        """
        basket_weights = self.entries.groupBy(self.key).agg(
            F.expr("sum(weight) AS basket_weight")
        )
        return (
            lookup_join(self.entries, basket_weights, self.key)
            .groupBy("item_id")
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("count(*) AS support"),
                F.expr("sum(weight * weight) AS diagonal"),
                F.expr("sum(weight * basket_weight) AS total"),
            )
        )

    def neighbors(self, k: int) -> DataFrame:
        """Return each item's top ``k`` other items by co-occurrence: ``item_a``, ``item_b``, ``n``, ``neighbor_rank``.

        Weights must be positive, and ties go to the smaller id. Bulk baskets are not expanded into pairs: an item
        that co-occurs with ``a`` only in bulk baskets can qualify only if it is a top item in those baskets alone.
        """
        pairs = self._tiled_pairs(self._ordinary_entries).drop(self.key)
        if self._bulk:
            candidates = self._bulk.strongest(k + 1)
            pairs = pairs.union(
                candidates.selectExpr(
                    "least(item_a, item_b)", "greatest(item_a, item_b)", "0"
                )
            )
        cells = symmetrize(_aggregate_upper_triangle(pairs.filter("item_a < item_b")))
        if self._bulk:
            cells = self._bulk.attach(cells).selectExpr(
                "item_a", "item_b", "n + bulk_n AS n"
            )
        return top_k_per_group(cells, "item_a", "n DESC, item_b", k, "neighbor_rank")

    def supported_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a < item_b`` found in at least ``min_support`` baskets, with ``support`` and ``n``.

        Infrequent items are pruned first. Bulk baskets are not expanded into pairs: their contribution to each
        pair is looked up, and they only add the pairs that reach ``min_support`` in bulk baskets alone.
        """
        frequent_items = self.item_support.filter(f"support >= {min_support}")
        basket_pairs = self._tiled_pairs(
            lookup_join(self._ordinary_entries, frequent_items, "item_id", "left_semi")
        )
        occurrences = basket_pairs.selectExpr(
            "item_a", "item_b", "1L AS support", "product"
        )
        if self._bulk and min_support <= len(self._bulk.keys):
            occurrences = occurrences.union(
                self._bulk.supported(min_support).selectExpr("*", "0L", "0")
            )
        agg_exprs = F.expr("sum(support) AS support"), F.expr("sum(product) AS n")
        pairs = (
            occurrences.filter("item_a < item_b")
            .groupBy("item_a", "item_b")
            .agg(*agg_exprs)
        )
        if self._bulk:
            candidates = self._bulk.attach(
                pairs.filter(f"support >= {min_support - len(self._bulk.keys)}")
            )
            pairs = candidates.selectExpr(
                "item_a",
                "item_b",
                "support + bulk_support AS support",
                "n + bulk_n AS n",
            )
        return pairs.filter(f"support >= {min_support}")

    @cached_property
    def _long_baskets(self) -> DataFrame:
        slice_count = F.expr(f"int(ceil(count(*) / {self.slice_size})) AS slices")
        return materialize(
            self.entries.groupBy(self.key).agg(slice_count).filter("slices > 1")
        )

    def _tiled_pairs(self, entries: DataFrame) -> DataFrame:
        """Generate item pairs per tile, where a tile is two slices of one basket, or one slice with itself.

        A short basket is a single tile. A long basket produces many tiles, which are distributed across tasks.
        """
        tile_keys = [self.key, "low", "high"]
        tiles = (
            lookup_join(entries, self._long_baskets, self.key)
            .selectExpr(
                self.key,
                "struct(item_id, weight) AS entry",
                "int(pmod(xxhash64(item_id), coalesce(slices, 1))) AS own",
                "explode(sequence(0, coalesce(slices, 1) - 1)) AS other",
            )
            .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
            .repartition(parallelism(entries.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .agg(
                F.expr("collect_list(entry) FILTER (WHERE own = low) AS lows"),
                F.expr("collect_list(entry) FILTER (WHERE own > low) AS highs"),
            )
        )
        return (
            tiles.selectExpr(
                *tile_keys,
                "IF(low = high, lows, highs) AS partners",
                "inline(lows) AS (x, x_weight)",
            )
            .selectExpr(
                *tile_keys, "x", "x_weight", "inline(partners) AS (y, y_weight)"
            )
            .filter("low < high OR x <= y")
            .selectExpr(
                self.key,
                "least(x, y) AS item_a",
                "greatest(x, y) AS item_b",
                "x_weight * y_weight AS product",
            )
        )

    @cached_property
    def _bulk(self) -> "_Bulk | None":
        largest = self._long_baskets.filter(f"slices > {BULK_SLICES}").orderBy(
            F.desc("slices"), self.key
        )
        keys = [row[self.key] for row in largest.limit(MAX_BULK_BASKETS).collect()]
        return _Bulk(self, keys) if keys else None

    @property
    def _ordinary_entries(self) -> DataFrame:
        return (
            self.entries.filter(~F.col(self.key).isin(self._bulk.keys))
            if self._bulk
            else self.entries
        )


class _Bulk:
    """The contribution of a few very large baskets to the co-occurrence matrix.

    Items with identical weights in all of these baskets contribute identical cells, so they form an equivalence
    class (``kind``), identified by its smallest item id. Pairing classes instead of items produces far fewer pairs.
    """

    def __init__(self, baskets: Baskets, keys: list):
        self.keys = keys
        self._baskets = baskets
        self._entries = baskets.entries.filter(F.col(baskets.key).isin(keys))
        self._columns = [f"weight_{index}" for index in range(len(keys))]
        weights = (
            F.max(F.when(F.col(baskets.key) == key, F.col("weight"))) for key in keys
        )
        self._weights = materialize(
            self._entries.groupBy("item_id")
            .agg(*weights)
            .toDF("item_id", *self._columns)
        )

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's ``bulk_support`` and ``bulk_n``."""
        products = [f"{column}_a * {column}_b" for column in self._columns]
        return join_item_attributes(pairs, self._weights).selectExpr(
            *pairs.columns,
            f"{' + '.join(f'int({product} IS NOT NULL)' for product in products)} AS bulk_support",
            f"{' + '.join(f'coalesce({product}, 0)' for product in products)} AS bulk_n",
        )

    def strongest(self, k: int) -> DataFrame:
        """Return the top ``k`` items (``item_b``) by bulk co-occurrence for each ``item_a``, self-pairs included."""
        top_members = top_k_per_group(
            self._members, "kind", "item_id", k, "place"
        ).selectExpr("kind AS item_b", "item_id")
        candidates = lookup_join(self._kinds.matrix(), top_members, "item_b", "inner")
        top_k = top_k_per_group(
            candidates, "item_a", "n DESC, item_id", k, "place"
        ).select("item_a", "item_id")
        return lookup_join(
            self._members.toDF("item_a", "kind"),
            top_k.toDF("kind", "item_b"),
            "kind",
            "inner",
        ).drop("kind")

    def supported(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a <= item_b`` found in at least ``min_support`` bulk baskets. Some appear twice."""
        spark = self._entries.sparkSession
        class_pairs = (
            self._kinds.pairs()
            .groupBy("item_a", "item_b")
            .count()
            .filter(f"count >= {min_support}")
        )
        item_class_pairs = (
            Grid.of(spark, "item_b", "x")
            .join(class_pairs, self._members.toDF("x", "item_a"), "item_a")
            .drop("block")
        )
        pairs = Grid.of(spark, "x", "y").join(
            item_class_pairs, self._members.toDF("y", "item_b"), "item_b"
        )
        return pairs.selectExpr("least(x, y) AS item_a", "greatest(x, y) AS item_b")

    @cached_property
    def _members(self) -> DataFrame:
        profiles = self._weights.select(
            "item_id", F.struct(*self._columns).alias("profile")
        )
        classes = profiles.groupBy("profile").agg(F.expr("min(item_id) AS kind"))
        return materialize(
            lookup_join(profiles, classes, "profile").select("item_id", "kind")
        )

    @cached_property
    def _kinds(self) -> Baskets:
        entries = lookup_join(
            self._entries,
            self._members.filter("item_id = kind"),
            "item_id",
            "left_semi",
        )
        return Baskets(entries, self._baskets.key, self._baskets.slice_size)


def symmetrize(upper_triangle: DataFrame) -> DataFrame:
    """Build a symmetric matrix from its upper triangle (``item_a <= item_b``) in a single scan."""
    value_columns = [
        column
        for column in upper_triangle.columns
        if column not in ("item_a", "item_b")
    ]
    exploded = upper_triangle.selectExpr(
        "*", "explode(IF(item_a = item_b, array(false), array(false, true))) AS flipped"
    )
    return exploded.selectExpr(
        "IF(flipped, item_b, item_a) AS item_a",
        "IF(flipped, item_a, item_b) AS item_b",
        *value_columns,
    )


def _aggregate_upper_triangle(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.expr("sum(product) AS n"))
