"""Near-duplicate embeddings by product quantisation.

Vectors of length one are put into coarse lists around centres.  Each vector
also looks into the other lists whose centres are near it.  Inside a list the
distance to each member is first estimated from tables: the member is known by
its centre and eight codes for the rest.  Since the error of a member's codes
is known, no pair within reach is lost by the estimate; the pairs that pass
are compared exactly.

Links are never written as pairs.  A task counts them per vector and keeps only
as many as join its vectors into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus, whole_groups, written
from dimforge.llm.components import connected_components

LIKENESS = 0.9
SAMPLE = 20_000               # vectors the index is fitted on, at most
LIST_VECTORS = 400            # wanted length of a list; at most MOST_LISTS lists
MOST_LISTS = 2048
PROBES = 24                   # lists a vector looks into, its own included
PARTS, CODES = 8, 64          # subspaces and codes in each
BLOCK = 1024                  # members of a list compared at once


def centres(points: np.ndarray, count: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """``count`` means of ``points``, or fewer when there are fewer points."""
    rng = np.random.default_rng(seed)
    found = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = nearest_centres(points, found, 1)[:, 0]
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        size = np.bincount(nearest, minlength=len(found))
        found[size > 0] = sums[size > 0] / size[size > 0, None]
    return found


def nearest_centres(points: np.ndarray, middle: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centres of each point, nearest first."""
    out = []
    for start in range(0, len(points), 4096):
        far = (middle ** 2).sum(axis=1) - 2 * points[start:start + 4096] @ middle.T
        some = np.argpartition(far, min(count, len(middle)) - 1, axis=1)[:, :count]
        out.append(np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(axis=1, kind="stable"), 1))
    return np.concatenate(out)


class Index:
    """Coarse centres, and codes for what they leave over in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.lists = centres(sample, lists)
        rest = sample - self.lists[nearest_centres(sample, self.lists, 1)[:, 0]]
        self.edges = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        self.books = [centres(rest[:, a:b], CODES) for a, b in zip(self.edges, self.edges[1:])]

    def encode(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in the lists ``own``, and the distance each is off."""
        rest, codes = vectors - self.lists[own], []
        error = np.zeros(len(vectors))
        for (a, b), book in zip(zip(self.edges, self.edges[1:]), self.books):
            codes.append(nearest_centres(rest[:, a:b], book, 1)[:, 0])
            error += ((rest[:, a:b] - book[codes[-1]]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(error)

    def estimate(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to coded members of one list, by table lookup."""
        rest = queries - self.lists[number]
        total = np.zeros((len(queries), len(codes)))
        for part, ((a, b), book) in enumerate(zip(zip(self.edges, self.edges[1:]), self.books)):
            table = ((rest[:, None, a:b] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, part]]
        return np.sqrt(total)


def fit_index(vectors: DataFrame) -> Index:
    """An index fitted on at most ``SAMPLE`` rows of ``node, vector``, chosen by a hash."""
    sample = vectors.orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas()
    return Index(np.stack(sample["vector"].to_numpy()), min(MOST_LISTS, max(1, vectors.count() // LIST_VECTORS)))


def unit_vectors(table: DataFrame) -> DataFrame:
    """``node, copies, embedding, vector``: distinct usable embeddings scaled to
    length one, each under its smallest id.  Null, zero and non-finite vectors
    are left out."""
    wide = F.col("embedding").cast("array<double>")
    rows = table.select(F.col("vec_id").cast("long"), wide.alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    # dividing by the largest component first keeps squares finite
    top = F.expr("array_max(transform(embedding, x -> abs(x)))")
    return (rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("vector", F.transform("embedding", lambda x: x / top))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
            .withColumn("vector", F.transform("vector", lambda x: x / F.col("norm"))).drop("norm"))


def _lookups(vectors: DataFrame, index: Index) -> DataFrame:
    """Each vector once as a member of its list and once per list it looks into."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"].to_numpy())
            probes = nearest_centres(points, index.lists, PROBES)
            codes, error = index.encode(points, probes[:, 0])
            yield batch.assign(list=probes[:, 0], probes=list(probes), codes=[c.tobytes() for c in codes], error=error)

    kept = ("node long, copies long, vector array<double>, list long, probes array<long>, codes binary, error double")
    return written(vectors.select("node", "copies", "vector").mapInPandas(place, kept), "embedding-codes")


def links_found(vectors: DataFrame, index: Index, least: float) -> DataFrame:
    """``node, links, root``: partial numbers of links, and links enough to join
    every group of linked vectors.

    Long lists are dealt into blocks of members and of visitors, so no task
    takes a whole list.
    """
    placed = _lookups(vectors, index)
    visits = placed.withColumn("at", F.explode("probes"))
    members = placed.groupBy(F.col("list").alias("at")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("m"))
    sizes = written(visits.groupBy("at").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("v"))
                    .join(members, "at"), "embedding-lists")          # at most MOST_LISTS rows
    sizes, deal = F.broadcast(sizes), F.xxhash64("node")
    cells = (placed.withColumn("at", F.col("list")).join(sizes, "at")
             .withColumn("i", F.pmod(deal, "m").cast("int")).withColumn("j", F.explode(F.expr("sequence(0, v - 1)")))
             .withColumn("member", F.lit(True))).unionByName(
             visits.join(sizes, "at")
             .withColumn("j", F.pmod(deal, "v").cast("int")).withColumn("i", F.explode(F.expr("sequence(0, m - 1)")))
             .withColumn("member", F.lit(False))).drop("m", "v")
    reach = (2 - 2 * least) ** 0.5

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in whole_groups(batches, ["at", "i", "j"]):
            own, visit = cell[cell["member"]], cell[~cell["member"]]
            if not len(own) or not len(visit):
                continue
            at = int(cell["at"].iloc[0])
            own_ids, own_points = own["node"].to_numpy(), np.stack(own["vector"].to_numpy())
            codes = np.frombuffer(b"".join(own["codes"]), np.uint8).reshape(len(own), -1)
            slack, sees = reach + own["error"].to_numpy() + 1e-9, np.stack(own["probes"].to_numpy())
            own_links, root = np.zeros(len(own), np.int64), np.arange(len(own))
            out = []
            for start in range(0, len(visit), 256):
                part = visit.iloc[start:start + 256]
                ids, points = part["node"].to_numpy(), np.stack(part["vector"].to_numpy())
                q, x = np.nonzero(index.estimate(points, at, codes) <= slack)
                exact = np.einsum("ij,ij->i", points[q], own_points[x]) >= least
                exact &= ids[q] != own_ids[x]
                q, x = q[exact], x[exact]
                # a member that looks into the visitor's list counts the link there
                seen = (sees[x] == part["list"].to_numpy()[q][:, None]).any(axis=1)
                np.add.at(own_links, x[~seen], part["copies"].to_numpy()[q[~seen]])
                counts = np.zeros(len(part), np.int64)
                np.add.at(counts, q, own["copies"].to_numpy()[x])
                # members linked to one visitor are one group: keep a link to the first of each
                for visitor in np.unique(q):
                    linked = np.unique(root[x[q == visitor]])
                    root[np.isin(root, linked)] = linked[0]
                    out += [(ids[visitor], 0, own_ids[r]) for r in linked]
                some = counts > 0
                out += [(n, c, n) for n, c in zip(ids[some], counts[some])]
            out += [(n, c, n) for n, c in zip(own_ids[own_links > 0], own_links[own_links > 0])]
            if out:
                yield pd.DataFrame(out, columns=["node", "links", "root"])

    return written(cells.repartition("at", "i", "j").sortWithinPartitions("at", "i", "j")
                   .mapInPandas(compare, "node long, links long, root long"), "embedding-links")


def near_duplicate_vectors(table: DataFrame, least: float = LIKENESS) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least ``least``.

    ``table`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns per row ``vec_id, n_links, component_id, kept``: the number of
    other vectors linked to it, the smallest id it reaches, and whether that
    is its own.  Equal vectors are compared once and counted each.  Vectors
    that are null, zero or hold null or non-finite numbers link with nothing.
    Only vectors with as many components have a cosine, so each number of
    components, mostly one, is searched with an index of its own.
    """
    vectors = written(unit_vectors(table).withColumn("size", F.size("vector")), "embedding-vectors")
    alike = [vectors.where(F.col("size") == r["size"]) for r in vectors.select("size").distinct().collect()]
    everything = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    if not alike:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, [links_found(same, fit_index(same), least) for same in alike])
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = vectors.select("node", "copies", "embedding").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    return everything.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
