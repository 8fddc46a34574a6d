"""Near-duplicate documents by MinHash with banding.

Every text becomes the set of its distinct five-word shingles.  Many universal
hash functions are applied to the set and the smallest value of each is kept;
documents that agree on all minima of one band are candidates.  Candidates are
screened by their signatures, confirmed on the full shingle sets and joined to
groups by alternating star steps.

Equal sets are reduced to one representative first.  Then two searches run:

1. Each document is compared with the smallest one it shares a bucket with,
   which settles large groups of copies with one comparison per member.
2. Buckets that still hold more than one group are searched in blocks for
   pairs from different groups.  Pairs inside a group are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import BATCH, read_corpus, small_batches, small_side, whole_groups, written
from dimforge.llm.components import connected_components

SHINGLE_WORDS = 5
LIKENESS_PERCENT = 75
BANDS, BAND_ROWS = 32, 4      # a pair at 75 % shares no band once in 190,000 pairs
BLOCK = 256                   # members of a bucket compared at once
SCREEN_SLACK = 0.2            # five standard errors of the signature's estimate

ROW_KEY = "near_duplicate_key"

SKETCH = "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    A-Z are lower-cased and words end at ASCII white space.  A text with
    fewer words is one shingle; a null or blank text has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed ^= hashes[i:len(hashes) - width + 1 + i]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


@lru_cache(maxsize=2)
def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return (rng.integers(1, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, count, np.uint32))


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of ``count`` universal hash functions over a set."""
    factor, offset = _hash_family(count)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), 1024):
        values = keys[start:start + 1024, None] * factor
        values += offset
        np.minimum(best, values.min(axis=0), out=best)
    return best


def sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """One small row per document: set size, set id, band keys and signature."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                if not len(found):
                    out.append((doc_id, 0, None, None, None))
                    continue
                low = minima(found, bands * rows)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63
                        for i, band in enumerate(low.reshape(bands, rows))]
                out.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys,
                            (low >> np.uint32(24) ^ low).astype(np.uint8).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_id", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null").mapInPandas(sketch, SKETCH)


def _shingle_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``node, shingles``: the full shingle sets of the documents in ``ids``."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.DataFrame({"node": batch["node"],
                                "shingles": [shingle_set(t, width).tobytes() for t in batch["text"]]})

    wanted = small_side(written(ids.distinct(), "near-duplicate-ids"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    return written(texts.join(wanted, "node", "left_semi").mapInPandas(sets, "node long, shingles binary"),
                   "near-duplicate-sets", BATCH)


def alike(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have ``percent`` of their union in common."""
    if len(one) > len(two):
        one, two = two, one
    if 100 * len(one) < percent * len(two):
        return False
    both = int((two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one).sum())
    return 100 * both >= percent * (len(one) + len(two) - both)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are at least ``percent`` alike."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            keep = [alike(np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64), percent)
                    for one, two in zip(batch["one"], batch["two"])]
            yield batch.loc[keep, ["a", "b"]]

    table = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, width)
    one = table.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    two = table.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "one", "two").mapInPandas(
        compare, "a long, b long")


def _cells(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Deal the buckets in ``rows`` (``key, node, component``) that hold several
    groups into cells, and add the columns of ``facts`` to each ``node``.

    A bucket's rows of its first group are dealt into blocks, and so are the
    others.  Blocks of others meet all blocks; blocks of the first group never
    meet each other, so a bucket filled by one large group stays linear.
    """
    split = rows.groupBy("key", "component").count()
    sizes = split.join(split.groupBy("key").agg(F.min("component").alias("first"), F.count("*").alias("n"))
                       .where("n > 1"), "key").groupBy("key").agg(
        F.first("first").alias("first"),
        F.ceil(F.sum(F.expr("if(component = first, count, 0)")) / BLOCK).cast("int").alias("n_first"),
        F.ceil(F.sum(F.expr("if(component = first, 0, count)")) / BLOCK).cast("int").alias("n_rest"))
    return (rows.join(sizes, "key").join(facts, "node")
            .withColumn("lead", F.col("component") == F.col("first"))
            .withColumn("own", F.pmod(F.xxhash64("node"), F.when(F.col("lead"), F.col("n_first"))
                                      .otherwise(F.col("n_rest"))).cast("int"))
            # a cell is (i, j): i a block of the first group or -1 - a block of the rest
            .withColumn("cell", F.explode(F.expr("""
                if(lead, transform(sequence(0, n_rest - 1), r -> struct(own as i, r as j)),
                   array_union(transform(sequence(0, n_first - 1), f -> struct(f as i, own as j)),
                               transform(sequence(0, n_rest - 1), r ->
                                         struct(-1 - least(own, r) as i, greatest(own, r) as j))))""")))
            .select("key", "cell.i", "cell.j", "node", "component", "lead", "own",
                    *[c for c in facts.columns if c != "node"])
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))


def _likely_links(cell: pd.DataFrame, groups_of: np.ndarray, screen: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a cell, each with the rows of other groups whose signatures are
    near its own.  A pair turns up only in the first band it shares."""
    key, i, j = cell["key"].iloc[0], cell["i"].iloc[0], cell["j"].iloc[0]
    bands = np.stack(cell["bands"].to_numpy())
    signs = np.frombuffer(b"".join(cell["signature"]), np.uint8).reshape(len(cell), -1)
    left = right = np.arange(len(cell))
    if i >= 0:
        left, right = left[cell["lead"]], right[~cell["lead"]]
    elif -1 - i != j:
        left, right = left[cell["own"] == j], right[cell["own"] != j]
    for x in left:
        likely = right[((signs[right] == signs[x]).sum(axis=1) >= screen) & (groups_of[right] != groups_of[x])]
        yield x, likely[bands[x][(bands[likely] == bands[x]).argmax(axis=1)] == key]


def _across_groups(members: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame,
                   width: int, percent: int, screen: int) -> DataFrame:
    """Links between documents of different groups that share a bucket.

    Cells are searched twice.  The first search has signatures only and names
    the documents that may have a link; the full shingle sets travel for those
    alone.  The second one compares pairs only while nothing found before joins
    their groups; so few links are returned, but every group that any link
    would join is joined.
    """
    def screened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named, waiting = ["key", "node", "component"], []
        for cell in whole_groups(batches, ["key", "i", "j"]):
            if len(cell) < 2:
                continue
            likely = np.zeros(len(cell), bool)
            for x, partners in _likely_links(cell, cell["component"].to_numpy(), screen):
                if len(partners):
                    likely[x] = likely[partners] = True
            if likely.any():
                waiting.append(cell[named].to_numpy()[likely])
            if len(waiting) >= 1000:    # most cells are small: one frame for many
                yield pd.DataFrame(np.concatenate(waiting), columns=named)
                waiting = []
        if waiting:
            yield pd.DataFrame(np.concatenate(waiting), columns=named)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in whole_groups(batches, ["key", "i", "j"]):
            if len(cell) < 2:
                continue
            nodes, groups_of = cell["node"].to_numpy(), cell["component"].to_numpy().copy()
            sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
            found = []
            for x, partners in _likely_links(cell, groups_of, screen):
                for y in partners:
                    if groups_of[x] != groups_of[y] and alike(sets[x], sets[y], percent):
                        groups_of[groups_of == groups_of[y]] = groups_of[x]
                        found.append((nodes[x], nodes[y]))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    named = members.join(groups, members["node"] == groups["g_node"], "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    signatures = classes.select("node", "bands", "signature")
    likely = written(_cells(named, signatures).mapInPandas(screened, "key long, node long, component long").distinct(),
                     "near-duplicate-likely")
    sets = _shingle_sets(likely.select("node"), docs, width)
    return _cells(likely, signatures.join(sets, "node")).mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LIKENESS_PERCENT,
                          bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when their common shingles are at least ``percent``
    of the shingles either has.  Returns ``doc_id, n_shingles, component_id,
    kept`` with one row per input row; ``component_id`` is the smallest id of
    the group and ``kept`` marks that document.  Null and blank texts have no
    shingles and stand alone; rows without an id are left out; an id that is
    repeated is reported as often, its rows forming one group.
    """
    sketched = written(sketches(docs, width, bands, rows), "near-duplicate-sketches", BATCH)
    full = sketched.where("set_id is not null")
    classes = written(full.groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")), "near-duplicate-classes")
    bucketed = classes.select(F.explode("bands").alias("key"), "node")
    leaders = bucketed.groupBy("key").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    # buckets of one document are of no further use
    members = written(bucketed.join(leaders.select("key", "a"), "key"), "near-duplicate-buckets")

    first = written(members.where("a != node").groupBy(F.col("node").alias("b")).agg(F.min("a").alias("a"))
                    .select("a", "b"), "near-duplicate-pairs")
    links = written(_confirmed(first, docs, width, percent), "near-duplicate-links", BATCH)
    groups = written(connected_components(links), "near-duplicate-groups").withColumnRenamed("node", "g_node")

    screen = int(bands * rows * (percent / 100 - SCREEN_SLACK))
    more = written(_across_groups(members, groups, classes, docs, width, percent, screen), "near-duplicate-links",
                   BATCH)
    groups = connected_components(links.union(more))

    # only sets held by several documents or linked to others need a name
    named = written(classes.join(groups, "node", "left").where("copies > 1 or component is not null").select(
        "set_id", F.coalesce("component", "node").alias("component")), "near-duplicate-groups")
    return (sketched.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns
    kept.  Rows that repeat the id of a kept document count as copies too.

    Rows without an id are compared under a hash of their text, above all usual
    ids, so that a copy with an id is kept before them.  Those without words
    all stay.
    """
    text = F.col("text").cast("string")
    own = F.xxhash64(text).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    keyed = docs.withColumn(ROW_KEY, F.coalesce(F.col("doc_id").cast("long"), F.when(
        text.rlike(r"[^ \t\n\x0B\f\r]"), own)))
    groups = written(near_duplicate_groups(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW_KEY), "kept"), "near-duplicate-rows")
    dropped = written(groups.where("not kept").select(ROW_KEY).distinct(), "near-duplicate-dropped")
    left = keyed.join(small_side(dropped), ROW_KEY, "left_anti")
    repeated = written(groups.where("kept").groupBy(ROW_KEY).count().where("count > 1").select(ROW_KEY),
                       "near-duplicate-repeated")
    if not repeated.isEmpty():      # only these rows are shuffled
        repeated = small_side(repeated)
        left = left.join(repeated, ROW_KEY, "left_anti").unionByName(
            left.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]))
    return left.select(*docs.columns)
