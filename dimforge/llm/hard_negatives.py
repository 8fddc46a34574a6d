"""Mine hard negatives: rows of another label that score almost like a positive.

Vectors are packed into an R-tree by sorting and tiling: Spark cuts the rows
into slabs along one coordinate and sorts each slab along another, and each tile
of a slab is cut again until a leaf holds some 32 vectors.  A leaf's bounding box
gives an interval for the inner product of any query with its vectors, so a
query visits boxes best first and leaves out those outside its score window or
strictly below its k-th best score.  Queries go round in blocks of fixed size;
the packed rows stay where they are.  All results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.common import written
from dimforge.session import work_root

LEAF, TILE = 32, 4096        # vectors of a leaf and of a tile
QUERIES = 20_000             # anchors that are searched for at once
SIDE = 256                   # queries that share a walk through a tile
LARGEST = 1 << 20            # largest component: keeps scores exact in double precision
MATCH = "anchor_id long, asked long, vec_id long, score long"


def _matrix(vectors) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), max([1, *map(len, vectors)])))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: the rows are sorted along the coordinate in
    which they spread most, halved, and the halves treated alike."""
    out, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[points[rows, widest].argsort(kind="stable")]
        half = -(-len(rows) // LEAF) // 2 * LEAF
        open_ += [rows[:half], rows[half:]]
    return out


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TILE):
            tile = batch.iloc[at:at + TILE]
            points, ids, labels = _matrix(tile["vector"].tolist()), tile["vec_id"].to_numpy(), tile["label"].to_numpy()
            leaves = _leaves(points)
            yield pd.DataFrame({"ids": [ids[r] for r in leaves], "labels": [labels[r] for r in leaves],
                                "points": [points[r].astype(np.int32).tobytes() for r in leaves]})


def packed_rows(rows: DataFrame, copies: int) -> DataFrame:
    """The leaves of the R-tree over ``rows`` (``vec_id, label, vector``).

    Rows equal in vector and label always tie, and ties go to smaller ids, so no
    result can name more than the first ``copies`` of them; the others are left
    out before anything is shuffled.  Equal coordinates are told apart by a hash,
    so that no value, however common, makes a slab larger than others.
    """
    first = Window.partitionBy("vector", "label").orderBy("vec_id")
    kept = written(rows.withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= copies)
                   .drop("place").distinct(), "vectors")
    slabs = max(1, round((kept.count() / TILE) ** 0.5))

    def along(coordinate: int):
        share = F.pmod(F.xxhash64("vec_id", F.lit(coordinate)), F.lit(1 << 20)) / (1 << 20)
        return F.coalesce(F.get("vector", F.lit(coordinate)), F.lit(0)) + share

    slabbed = kept.repartitionByRange(slabs, along(0)).sortWithinPartitions(along(1))
    return written(slabbed.mapInPandas(_pack, "ids array<long>, labels array<long>, points binary"), "packed-vectors")


class _Search:
    """The best ``k`` matches so far of each query: highest scores first, ties
    by smaller id.  ``same`` asks for the query's label or for any other."""

    def __init__(self, asked: pd.DataFrame, points: np.ndarray, same: bool, k: int):
        self.points, self.place, self.same, self.k = points, asked["place"].to_numpy(), same, k
        self.anchors, self.labels = asked["anchor_id"].to_numpy(), asked["label"].to_numpy()
        self.low, self.high = asked["low"].to_numpy(float), asked["high"].to_numpy(float)
        self.scores = np.full((len(asked), k), -np.inf)
        self.ids = np.full((len(asked), k), np.iinfo(np.int64).max)

    def walk(self, ids: list, labels: list, points: list[np.ndarray]) -> None:
        """Take the leaves of one tile into account."""
        lows, highs = (np.stack([f(p, axis=0) for p in points]) for f in (np.min, np.max))
        for at in range(0, len(self.anchors), SIDE):
            part = np.arange(at, min(at + SIDE, len(self.anchors)))
            q = self.points[self.place[part]]
            up, down = np.maximum(q, 0), np.minimum(q, 0)
            wanted = up @ highs.max(axis=0) + down @ lows.min(axis=0) >= np.maximum(self.low[part], self.scores[part, -1])
            part, up, down = part[wanted], up[wanted], down[wanted]      # the tile's own box
            if not len(part):
                continue
            most, least = up @ highs.T + down @ lows.T, up @ lows.T + down @ highs.T
            queue, popped, width = np.argsort(-most, axis=1), 0, 4
            while popped < len(points):
                boxes = queue[:, popped:popped + width]
                floor = np.maximum(self.low[part], self.scores[part, -1])[:, None]
                reach = np.take_along_axis(most, boxes, 1) >= floor
                if not reach.any():
                    break                                # every further box is lower still
                useful = reach & (np.take_along_axis(least, boxes, 1) <= self.high[part][:, None])
                self._visit(part[useful.any(axis=1)], np.unique(boxes[useful]), ids, labels, points)
                popped, width = popped + width, width * 2

    def _visit(self, part: np.ndarray, boxes: np.ndarray, ids: list, labels: list, points: list[np.ndarray]) -> None:
        if not len(boxes):
            return
        at = np.concatenate([ids[b] for b in boxes])
        order = at.argsort(kind="stable")               # the first of equal scores has the smallest id
        at, label = at[order], np.concatenate([labels[b] for b in boxes])[order]
        scores = self.points[self.place[part]] @ np.concatenate([points[b] for b in boxes])[order].T
        fits = (scores >= self.low[part][:, None]) & (scores <= self.high[part][:, None])
        fits &= ((label == self.labels[part][:, None]) == self.same) & (at != self.anchors[part][:, None])
        scores[~fits] = -np.inf
        every, found, names = np.arange(len(part)), [self.scores[part]], [self.ids[part]]
        for _ in range(min(self.k, len(at))):
            best = scores.argmax(axis=1)
            found.append(scores[every, best][:, None])
            names.append(at[best][:, None])
            scores[every, best] = -np.inf
        found, names = np.hstack(found), np.hstack(names)
        names[np.isneginf(found)] = np.iinfo(np.int64).max
        # a leaf may be seen twice: its rows are then next to each other
        order = np.lexsort((names, -found), axis=1)
        found, names = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)
        found[:, 1:][names[:, 1:] == names[:, :-1]] = -np.inf
        order = np.lexsort((names, -found), axis=1)[:, :self.k]
        self.scores[part], self.ids[part] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)


def best_matches(leaves: DataFrame, asked: pd.DataFrame, vectors: np.ndarray, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each query of ``asked`` (``anchor_id, asked,
    label, place`` of its vector, ``low`` and ``high`` end of its window)."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            points = [np.frombuffer(p, np.int32).reshape(len(i), -1).astype(float) for p, i in zip(batch["points"], batch["ids"])]
            width = max(vectors.shape[1], *(p.shape[1] for p in points))
            if state is None or state.points.shape[1] < width:
                wide = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                state = state or _Search(asked, wide, same, k)
                state.points = wide
            points = [np.pad(p, ((0, 0), (0, state.points.shape[1] - p.shape[1]))) for p in points]
            ids, labels = batch["ids"].tolist(), batch["labels"].tolist()
            for at in range(0, len(points), TILE // LEAF):
                part = slice(at, at + TILE // LEAF)
                state.walk(ids[part], labels[part], points[part])
        if state is not None:
            row, column = np.isfinite(state.scores).nonzero()
            yield pd.DataFrame({"anchor_id": state.anchors[row], "asked": asked["asked"].to_numpy()[row],
                                "vec_id": state.ids[row, column], "score": state.scores[row, column].astype(np.int64)})

    best = Window.partitionBy("anchor_id", "asked").orderBy(F.col("score").desc(), "vec_id")
    return (leaves.mapInPandas(search, MATCH).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (``vec_id, label, vector``
    of whole numbers), those for which ``is_anchor`` holds.

    An anchor's positives are its ``positives`` best other rows of its label by
    inner product.  For each of them the ``negatives`` best rows of other labels
    are returned that score at least ``percent`` of it and no more than it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id, label, vector or one of its components take no part, nor do
    components above ``LARGEST``.  Shorter vectors count as filled up with
    zeros; repeated rows count once; an anchor without positives has no result.
    """
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
    usable = usable.withColumn("vector", F.col("vector").cast("array<int>"))
    leaves = packed_rows(usable, max(positives + 1, negatives))
    spark, out = rows.sparkSession, work_root(rows.sparkSession, "hard-negatives")
    anchors = written(usable.where(is_anchor).distinct(), "anchors")
    blocks = max(1, -(-anchors.count() // QUERIES))
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        vectors = _matrix(chosen["vector"].tolist())
        asked = pd.DataFrame({"anchor_id": chosen["vec_id"], "asked": 0, "label": chosen["label"], "place": range(len(chosen)),
                              "low": -np.inf, "high": np.inf})
        near = written(best_matches(leaves, asked, vectors, True, positives), "positives")
        windows = near.select("anchor_id", F.col("score").alias("asked")).distinct().toPandas().merge(
            asked.drop(columns="asked"), on="anchor_id")
        windows = windows.assign(low=-(-percent * windows["asked"] // 100), high=windows["asked"])
        found = best_matches(leaves, windows, vectors, False, negatives)
        near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("asked")).join(
            found, ["anchor_id", "asked"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("asked").alias("positive_score"),
            F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.parquet(out)
