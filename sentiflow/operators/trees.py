"""Decision trees, random forests and boosted trees for rows with few of many features.

Spark's own trees open every row into all of its features, which takes twenty kilobytes a row with
5,000 hashed terms.  Here a row keeps only the terms it has.  The values of each feature are parted
into slots, and a row is the list of its slots.  Every pass over the rows grows all trees by one
level: tasks sum up the rows of each node by slot, the sums of a node meet in one group, and that
group picks the node's best split.  What is shuffled depends on the number of features, not of rows.

A tree is an array in heap order: node i has the children 2i + 1 and 2i + 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.features import vector_entries
from sentiflow.session import written

DEPTH = 5
NODES = 2 ** (DEPTH + 1) - 1
#: Slots of a feature at most.
SLOTS = 32
#: Rounds of boosting, and how much each tree after the first counts.
ROUNDS, STEP = 10, 0.1
#: How much a split lowers a node's impurity is compared after rounding to this many decimal places.
GAIN_DECIMALS = 12

_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


@dataclass
class Slots:
    """Each slot's feature, and the value that all its values are above; sorted by both."""

    features: np.ndarray
    above: np.ndarray

    def find(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The slot of each value; -1 for features that have none."""
        keys, wanted = np.empty(len(self.features), complex), np.empty(len(features), complex)
        keys.real, keys.imag, wanted.real, wanted.imag = self.features, self.above, features, values
        at = np.searchsorted(keys, wanted) - 1
        return np.where((at >= 0) & (self.features[at] == features), at, -1) if len(keys) else np.full(len(features), -1)


@dataclass
class Rows:
    """Some rows: their numbers, how often each occurs, their labels, and the slots of all with the row that each belongs to."""

    numbers: np.ndarray
    times: np.ndarray
    labels: np.ndarray
    slots: np.ndarray
    owners: np.ndarray


@dataclass
class Trees:
    """Trees x nodes: feature of the split (-1 in a leaf), the most that goes left, and the node's sums (weight, targets)."""

    features: np.ndarray
    most: np.ndarray
    sums: np.ndarray


def descend(n: int, owners: np.ndarray, features: np.ndarray, values: np.ndarray, absent: np.ndarray, splits: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The node where each of ``n`` sparse rows ends in every tree; ``absent`` is what a feature is worth where a row lacks it."""
    used = np.unique(splits[splits >= 0])
    nodes = np.zeros((len(splits), n), np.int64)
    if not len(used):
        return nodes
    column_of = np.full(max(len(absent), features.max(initial=0) + 1), -1)
    column_of[used] = np.arange(len(used))
    at = column_of[features]
    held = np.flatnonzero(at >= 0)
    opened = np.tile(absent[used], (n, 1))
    opened[owners[held], at[held]] = values[held]
    column = column_of[splits]
    for _ in range(DEPTH):
        right = opened[np.arange(n), np.take_along_axis(column, nodes, 1)] > np.take_along_axis(most, nodes, 1)
        nodes = np.where(np.take_along_axis(splits, nodes, 1) >= 0, 2 * nodes + 1 + right, nodes)
    return nodes


def find_slots(rows: DataFrame) -> Slots:
    """Part the values of each feature in ``rows`` (entries): one slot a value, or ``SLOTS`` of about equal size if there are more."""
    total = rows.count()
    counted = rows.select(F.explode("entries").alias("e")).where("e.value <> 0").groupBy("e.bucket", "e.value").agg(F.count("*").alias("n"))
    zeros = counted.groupBy("bucket").agg((total - F.sum("n")).alias("n")).where("n > 0").select("bucket", F.lit(0.0).alias("value"), "n")
    feature = Window.partitionBy("bucket")
    before = F.sum("n").over(feature.orderBy("value")) - F.col("n")
    slot = F.when(F.count("*").over(feature) <= SLOTS, F.row_number().over(feature.orderBy("value"))).otherwise(F.floor(before * SLOTS / total))
    found = (counted.unionByName(zeros).withColumn("slot", slot).groupBy("bucket", "slot").agg(F.min("value").alias("low"), F.max("value").alias("high"))
             .orderBy("bucket", "slot").toArrow())
    features, low, high = (found[name].to_numpy() for name in ("bucket", "low", "high"))
    above = np.full(len(features), -np.inf)
    above[1:] = np.where(features[1:] == features[:-1], (low[1:] + high[:-1]) / 2, -np.inf)
    return Slots(features.astype(np.int64), above)


def in_slots(rows: DataFrame, slots: Slots) -> DataFrame:
    """``rows`` (label, entries) as number, times, label and slots, written for the passes to come.

    Rows repeated one after the other, as balancing leaves them, become one that occurs several ``times``.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            labels, entries = batch.column(1).to_numpy(), batch.column(2)
            found = slots.find(*(x.to_numpy() for x in entries.flatten().flatten()))
            lengths = entries.value_lengths().to_numpy()
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(found, pa.int32()))
            owners = np.repeat(np.arange(len(lengths)), lengths)
            unlike = np.bincount(owners, found != found[np.arange(len(found)) - lengths[owners]], len(lengths)) > 0
            new = np.flatnonzero(unlike | (np.diff(lengths, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(new)), pa.array(np.diff(new, append=len(lengths))), pa.array(labels[new]),
                                              lists.take(pa.array(new))], ["number", "times", "label", "slots"])

    numbered = rows.select(F.monotonically_increasing_id().alias("number"), "label", "entries")
    placed = written(numbered.mapInArrow(place, "number bigint, times bigint, label double, slots array<int>"), "tree-rows")
    # Each task sends the sums of all slots, so there are no more tasks than cores.
    return placed.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _best_split(sums: np.ndarray, columns: np.ndarray, slots: Slots, absent: np.ndarray) -> tuple[int, np.ndarray]:
    """The slot after which to split a node (-1: none), and the sums of what goes left.

    ``sums`` holds those of each of the slots ``columns`` and, last, of the whole node.
    """
    own, inner = sums[:, -1:], sums[:, :-1].copy()
    if not len(columns):
        return -1, own[:, 0]
    features = slots.features[columns]
    starts = np.flatnonzero(np.diff(features, prepend=-1))
    # Rows that lack a feature are in its slot for 0.
    inner[:, np.searchsorted(columns, absent[features[starts]])] += own - np.add.reduceat(inner, starts, axis=1)
    running = np.cumsum(inner, axis=1)
    left = running - np.repeat(running[:, starts] - inner[:, starts], np.diff(starts, append=len(columns)), axis=1)
    right = own - left
    parted = (left[0] > 0.5) & (right[0] > 0.5)
    purity = sum((side[1:] ** 2).sum(axis=0) / np.maximum(side[0], 1) for side in (left, right))
    # Rounded, so that the first of equally good splits is taken however the rows were summed up.
    gains = np.where(parted, ((purity - (own[1:] ** 2).sum() / own[0, 0]) / own[0, 0]).round(GAIN_DECIMALS), 0)
    best = int(gains.argmax())
    return (int(columns[best]), left[:, best]) if gains[best] > 0 else (-1, own[:, 0])


def grow(rows: DataFrame, slots: Slots, trees: int, aims: Callable[[Rows], Iterator[np.ndarray]], chosen: Callable[[int, int], np.ndarray]) -> Trees:
    """Grow ``trees`` trees on ``rows`` of ``in_slots``, a level of all of them at a time.

    ``aims`` gives for each tree the rows' weights and weighted targets; ``chosen`` the sorted features among which a tree's node may choose.
    """
    width = int(slots.features.max(initial=0)) + 1
    sizes = np.bincount(slots.features, minlength=width)
    begins = np.cumsum(sizes) - sizes
    absent = slots.find(np.arange(width), np.zeros(width)).astype(np.int32)
    features, most = np.full((trees, NODES), -1), np.zeros((trees, NODES), np.int64)
    sums: np.ndarray | None = None
    for level in range(DEPTH):
        first, nodes = 2 ** level - 1, 2 ** level

        def layout(tree: int) -> tuple[np.ndarray, np.ndarray]:
            """Where a tree's sums lie: what to add to a slot for each node and feature (far below 0 if not chosen), and the nodes' bounds."""
            shift, bounds = np.full((nodes, width), -len(slots.features) - 1), np.zeros(nodes + 1, np.int64)
            for node in range(nodes):
                picked = chosen(tree, first + node)
                ends = np.cumsum(sizes[picked])
                shift[node, picked] = bounds[node] + ends - sizes[picked] - begins[picked]
                bounds[node + 1] = bounds[node] + (ends[-1] if len(ends) else 0)
            return shift, bounds

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layouts = [layout(tree) for tree in range(trees)]
            by_slot, by_node = [0] * trees, [0] * trees
            for batch in batches:
                lists = batch.column(3)
                some = Rows(*(batch.column(k).to_numpy() for k in range(3)), lists.flatten().to_numpy(),
                            np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()))
                of_slot = slots.features[some.slots]
                ends = descend(len(lists), some.owners, of_slot, some.slots, absent, features, most) - first
                for tree, aim in enumerate(aims(some)):
                    shift, bounds = layouts[tree]
                    open_rows = (ends[tree] >= 0) & (aim[0] > 0)
                    node = np.where(open_rows, ends[tree], 0)
                    aim = aim * open_rows
                    place = shift[node[some.owners], of_slot] + some.slots
                    asked = np.flatnonzero(place >= 0)
                    place, owners = (place, some.owners) if len(asked) == len(place) else (place[asked], some.owners[asked])
                    by_slot[tree] = by_slot[tree] + np.array([np.bincount(place, x[owners], bounds[-1]) for x in aim])
                    by_node[tree] = by_node[tree] + np.array([np.bincount(node, x, nodes) for x in aim])
            for tree, (_, bounds) in enumerate(layouts):
                held = [node for node in range(nodes) if np.ndim(by_node[tree]) and by_node[tree][0, node] > 0]
                for node in held:
                    of_node = np.column_stack([by_slot[tree][:, bounds[node]:bounds[node + 1]], by_node[tree][:, node]])
                    yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([first + node], pa.int32()), pa.array([len(of_node)], pa.int32()),
                                                      pa.array([of_node.ravel()], pa.list_(pa.float64()))], ["tree", "node", "measures", "sums"])

        def choose(key: tuple, parts: pa.Table) -> pa.Table:
            tree, node = (x.as_py() for x in key)
            added = sum(x.values.to_numpy() for x in parts["sums"]).reshape(parts["measures"][0].as_py(), -1)
            columns = np.flatnonzero(np.isin(slots.features, chosen(tree, node)))
            slot, left = _best_split(added, columns, slots, absent)
            return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()), "slot": pa.array([slot], pa.int32()),
                             "own": pa.array([added[:, -1]], pa.list_(pa.float64())), "left": pa.array([left], pa.list_(pa.float64()))})

        best = (rows.mapInArrow(add_up, "tree int, node int, measures int, sums array<double>").groupBy("tree", "node")
                .applyInArrow(choose, "tree int, node int, slot int, own array<double>, left array<double>").collect())
        grown = features.copy(), most.copy()
        for tree, node, slot, own, left in best:
            if sums is None:
                sums = np.zeros((trees, NODES, len(own)))
            sums[tree, node] = own
            if slot >= 0:
                grown[0][tree, node], grown[1][tree, node] = slots.features[slot], slot
                sums[tree, 2 * node + 1], sums[tree, 2 * node + 2] = left, np.subtract(own, left)
        features, most = grown
        if all(row.slot < 0 for row in best):
            break
    if sums is None:
        raise ValueError("no rows to grow trees on")
    return Trees(features, most, sums)


def _merge_equal_leaves(trees: Trees) -> None:
    """Take back splits whose two leaves name the same class."""
    named = trees.sums[:, :, 1:].argmax(axis=2)
    for node in reversed(range(NODES // 2)):
        left, right = 2 * node + 1, 2 * node + 2
        alike = (trees.features[:, left] < 0) & (trees.features[:, right] < 0) & (named[:, left] == named[:, right])
        trees.features[alike, node] = -1


class SparseTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees: adds ``prediction`` and, unless boosted, ``probability``."""

    classes = Param(Params._dummy(), "classes", "number of classes", typeConverter=TypeConverters.toInt)
    boosted = Param(Params._dummy(), "boosted", "whether the highest sum wins instead of the mean share", typeConverter=TypeConverters.toBoolean)
    splits = Param(Params._dummy(), "splits", "feature that each node splits by, -1 in leaves", typeConverter=TypeConverters.toListInt)
    most = Param(Params._dummy(), "most", "largest value that goes left at each node", typeConverter=TypeConverters.toListFloat)
    values = Param(Params._dummy(), "values", "what each node adds to each class", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol: str = "features", classes: int = 0, boosted: bool = False, splits: list[int] | None = None,
                 most: list[float] | None = None, values: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes, boosted = self.getOrDefault(self.classes), self.getOrDefault(self.boosted)
        splits, most = (np.array(self.getOrDefault(x)).reshape(-1, NODES) for x in (self.splits, self.most))
        values = np.array(self.getOrDefault(self.values)).reshape(len(splits), NODES, classes)
        absent = np.zeros(splits.max(initial=0) + 1)

        @F.arrow_udf("array<double>")
        def score(entries: pa.Array) -> pa.Array:
            buckets, weights = (x.to_numpy() for x in entries.flatten().flatten())
            owners = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
            ends = descend(len(entries), owners, buckets, weights, absent, splits, most)
            totals = sum(values[tree][ends[tree]] for tree in range(len(splits)))
            return pa.ListArray.from_arrays(pa.array(np.arange(len(entries) + 1) * classes, pa.int32()), pa.array(totals.ravel()))

        scored = dataset.withColumn("_scores", score(vector_entries(self.getFeaturesCol())))
        scored = scored.withColumn("prediction", (F.array_position("_scores", F.array_max("_scores")) - 1).cast("double"))
        return (scored if boosted else scored.withColumn("probability", array_to_vector("_scores"))).drop("_scores")


class SparseTrees(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """Learns classes 0, 1, ... with one ``tree``, a ``forest`` or one-vs-rest ``boosted`` trees, of depth 5 at most.

    A forest's trees see each row a random number of times, and each node a random choice of features.
    """

    kind = Param(Params._dummy(), "kind", "tree, forest or boosted", typeConverter=TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "trees of a forest", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, kind: str = "tree", numTrees: int = 50, featuresCol: str = "features", labelCol: str = "label", seed: int = 42):
        super().__init__()
        self._setDefault(kind="tree", numTrees=50, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SparseTreesModel:
        rows = dataset.select(F.col(self.getLabelCol()).cast("double").alias("label"), vector_entries(self.getFeaturesCol()).alias("entries"))
        slots, first = find_slots(rows), dataset.select(self.getFeaturesCol()).first()
        placed = in_slots(rows, slots)
        classes = int(placed.agg(F.max("label")).first()[0] or 0) + 1
        kind = self.getOrDefault(self.kind)
        if kind == "boosted":
            trees, values = _boosted(placed, slots, classes)
        else:
            trees = _voting(placed, slots, classes, self.getOrDefault(self.numTrees) if kind == "forest" else 0, first[0].size, self.getSeed())
            values = trees.sums[:, :, 1:] / np.maximum(trees.sums[:, :, :1], 1) / len(trees.sums)
        # A value goes left up to where the next slot begins.
        most = np.where(trees.features >= 0, np.append(slots.above, 0)[trees.most + 1], 0)
        return SparseTreesModel(featuresCol=self.getFeaturesCol(), classes=classes, boosted=kind == "boosted", splits=trees.features.ravel().tolist(),
                                most=most.ravel().tolist(), values=values.ravel().tolist())


def _voting(rows: DataFrame, slots: Slots, classes: int, forest: int, width: int, seed: int) -> Trees:
    """One tree that sees every row and feature, or a ``forest`` of so many trees that see random ones."""
    known = np.unique(slots.features)

    def aims(some: Rows) -> Iterator[np.ndarray]:
        targets = np.vstack([np.ones(len(some.labels)), some.labels == np.arange(classes)[:, None]])
        for tree in range(forest or 1):
            yield targets * (_times_drawn(some, seed, tree) if forest else some.times)

    def chosen(tree: int, node: int) -> np.ndarray:
        if not forest:
            return known
        return np.intersect1d(np.random.default_rng([seed, tree, node]).choice(width, ceil(sqrt(width)), replace=False), known)

    trees = grow(rows, slots, forest or 1, aims, chosen)
    _merge_equal_leaves(trees)
    return trees


def _times_drawn(some: Rows, seed: int, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree: as often as it occurs on average, always alike for the same row, tree and seed."""
    row = np.repeat(np.arange(len(some.times)), some.times)
    numbers = some.numbers[row] + np.arange(len(row)) - (np.cumsum(some.times) - some.times)[row]
    x = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.random.default_rng([seed, tree]).integers(2**64, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.bincount(row, np.searchsorted(_POISSON, (x ^ (x >> np.uint64(31))) / 2.0**64, "right"), len(some.times))


def _boosted(rows: DataFrame, slots: Slots, classes: int) -> tuple[Trees, np.ndarray]:
    """One tree per class and round, each fitted to what the class's trees before it leave of the logistic loss; and what nodes add to classes."""
    known = np.unique(slots.features)
    absent = slots.find(np.arange(known.max(initial=0) + 1), np.zeros(known.max(initial=0) + 1)).astype(np.int32)
    rounds: list[Trees] = []
    added = np.zeros((0, NODES, classes))
    for number in range(ROUNDS):
        splits, most = (np.concatenate([getattr(x, name) for x in rounds]) if rounds else None for name in ("features", "most"))

        def aims(some: Rows) -> Iterator[np.ndarray]:
            sides = np.where(some.labels == np.arange(classes)[:, None], 1.0, -1.0)
            if splits is not None:
                ends = descend(len(some.labels), some.owners, slots.features[some.slots], some.slots, absent, splits, most)
                margins = sum(added[tree][ends[tree]] for tree in range(len(splits))).T
                sides = 4 * sides / (1 + np.exp(2 * sides * margins))
            for side in sides:
                yield np.vstack([np.ones(len(side)), side]) * some.times

        trees = grow(rows, slots, classes, aims, lambda tree, node: known)
        means = trees.sums[:, :, 1] / np.maximum(trees.sums[:, :, 0], 1)
        rounds.append(trees)
        added = np.concatenate([added, means[:, :, None] * np.eye(classes)[:, None, :] * (STEP if number else 1)])
    return Trees(*(np.concatenate([getattr(x, name) for x in rounds]) for name in ("features", "most", "sums"))), added
