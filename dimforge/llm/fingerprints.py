"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its five-word shingles with their counts.
For each sample every term draws two gamma numbers and a uniform one from its
hash, which with its weight give the term's score; the sample is the lowest
score.  Two texts agree on a sample with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum
of the larger ones.  A score depends on the term, its rounded weight and the
sample only, so equal scores stand for equal choices.

Everything is DataFrame work: one shuffle deals the documents into runs of
neighbouring ids, and all later grouping stays inside those runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus

SAMPLES = 64
SHINGLE_WORDS = 5
RUN_DOCUMENTS = 500          # documents in a run of neighbouring ids
MOST_RUNS = 256             # first-level runs; each is split once more into as many
TOGETHER = 8
GAMMA_STEPS = 1024           # the gamma distribution in so many equally likely steps


def gamma_quantiles(steps: int = GAMMA_STEPS) -> list[float]:
    """Midpoint quantiles of the gamma distribution of shape 2 and scale 1."""
    found, x = [], 0.0
    for i in range(steps):
        aim, low, high = (i + 0.5) / steps, x, 50.0
        while high - low > 1e-12:
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < aim else (low, x)
        found.append(x)
    return found


def _numbers(values: list, kind: str) -> Column:
    """An array of numbers as one constant, which keeps the plan small."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def _run_of(docs: DataFrame, key: Column) -> tuple[Column, int]:
    """Number of the run of neighbouring ids that a document belongs to, and
    the number of runs.

    The borders are approximate quantiles of all ids, at most 65,536 numbers.
    They are kept in two levels, so few of them are compared with each id.
    """
    runs = min(MOST_RUNS ** 2, max(1, docs.count() // RUN_DOCUMENTS))
    wide = math.ceil(runs ** 0.5)
    shares = [(i + 1) / (wide * wide) for i in range(wide * wide - 1)]
    borders = shares and docs.agg(F.percentile_approx(key, shares, 100_000)).first()[0]
    if not borders:
        return F.lit(0), 1
    tops = borders[wide - 1::wide]
    top = F.size(F.filter(_numbers(tops, "long"), lambda x: x <= key))
    own = F.filter(F.slice(_numbers(borders, "long"), top * wide + 1, F.lit(wide - 1)), lambda x: x <= key)
    return F.coalesce(top * wide + F.size(own), F.lit(0)), wide * wide


def with_next_document(docs: DataFrame) -> DataFrame:
    """``run, place, doc_id, text, next_text, guest``: every document with the text
    that follows it in ascending ``doc_id``; the first one follows the last.

    Each run also holds the first document of the next run as a guest.  A run
    is the unit of the only shuffle; ``place`` numbers its rows.
    """
    base = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    run, count = _run_of(base, F.col("doc_id"))
    runs = base.withColumn("run", run)
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"))      # one row per run
    order = Window.orderBy("run")
    moved = firsts.select("first_id", F.coalesce(
        F.lag("run").over(order), F.max("run").over(Window.partitionBy())).alias("to_run")).where(
        F.col("to_run").isNotNull())     # always true; both uses of the runs then have one plan and share the shuffle
    guests = (base.join(F.broadcast(moved), base["doc_id"].eqNullSafe(F.col("first_id")))
              .groupBy("to_run", "doc_id").agg(F.min("text").alias("text"))
              .select("doc_id", "text", F.col("to_run").alias("run"), F.lit(True).alias("guest")))
    inside = Window.partitionBy("run").orderBy("guest", "doc_id", "text")
    # about one run a task keeps the counting of terms in memory
    return runs.withColumn("guest", F.lit(False)).unionByName(guests).repartition(count, "run").select(
        "run", F.row_number().over(inside).alias("place"), "doc_id", "text",
        F.lead("text").over(inside).alias("next_text"), "guest")


def _shingles(words: Column, width: int) -> Column:
    """The ``width``-word shingles of a word list; fewer words make one shingle."""
    columns = [F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))) for i in range(width)]
    return F.slice(F.arrays_zip(*columns), F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))


def document_fingerprints(docs: DataFrame, samples: int = SAMPLES, width: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprints of every text and of its edited version.

    The edited text has its last quarter of characters replaced by the start
    of the next document.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next`` per input row.
    ``samples`` is a multiple of eight.  A fingerprint is four hex digits per sample; texts without words, null
    ones included, have an empty one, which is like itself and like no other.
    Repeated rows are fingerprinted one by one.  Other columns are ignored.
    """
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    both = with_next_document(docs).select(
        "run", "place", "doc_id", "guest", "text", n.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), n - quarter),
                 F.substring("next_text", F.lit(1), quarter)).alias("edited"))

    term = F.xxhash64(*[F.col("shingle")[str(i)] for i in range(width)])
    counted = (both.select("run", "place", F.explode(F.array(
                   F.struct(F.lit(1).alias("own"), F.col("text").alias("t")),
                   F.struct(F.lit(0).alias("own"), F.coalesce("edited", F.lit("")).alias("t")))).alias("v"))
               .select("run", "place", "v.own", F.array_remove(F.split("v.t", "[ \t\n\r\f\x0b]+"), "").alias("words"))
               .select("run", "place", "own", F.explode(_shingles(F.col("words"), width)).alias("shingle"))
               .groupBy("run", "place", term.alias("term"))
               .agg(F.ln(F.sum("own")).alias("w1"), F.ln(F.sum(1 - F.col("own"))).alias("w2")))

    gamma = gamma_quantiles()
    r_table, c_table = _numbers(gamma, "double"), _numbers([math.log(x) for x in gamma], "double")
    # Samples are drawn eight at a time: more in one step is code too long for
    # the JVM to compile, fewer means more rows.
    parts = counted.select("w1", "w2", "term", "run", "place",
                           F.explode(F.sequence(F.lit(0), F.lit(samples // TOGETHER - 1))).alias("part"))
    drawn = parts.select("run", "place", "part", "w1", "w2", *[
        F.xxhash64("term", "part", F.lit(k)).alias(f"h{k}") for k in range(TOGETHER)])
    scores = []
    for k in range(TOGETHER):
        h = F.col(f"h{k}")
        r = F.get(r_table, h.bitwiseAND(GAMMA_STEPS - 1).cast("int"))
        c = F.get(c_table, F.shiftright(h, 10).bitwiseAND(GAMMA_STEPS - 1).cast("int"))
        u = F.shiftrightunsigned(h, 20) / float(2 ** 44)
        for w in ("w1", "w2"):
            scores.append(F.min(c - r * (F.floor(F.col(w) / r + u) - u + 1)).alias(f"{w}_{k}"))
    lowest = drawn.groupBy("run", "place", "part").agg(*scores)

    def codes(w: str) -> Column:
        one_each = [F.substring(F.hex(F.xxhash64(f"{w}_{k}")), -4, 4) for k in range(TOGETHER)]
        return F.when(F.col(f"{w}_0").isNotNull(), F.concat(*one_each))

    prints = lowest.select("run", "place", F.struct(
        "part", codes("w1").alias("one"), codes("w2").alias("two")).alias("codes")).groupBy("run", "place").agg(
        F.array_sort(F.collect_list("codes")).alias("codes")).select(
        "run", "place", F.concat_ws("", "codes.one").alias("fingerprint"),
        F.concat_ws("", "codes.two").alias("edited_fingerprint"))

    def likeness(one: str, two: str) -> Column:
        same = F.filter(F.sequence(F.lit(1), F.lit(4 * samples), F.lit(4)),
                        lambda at: F.substr(F.col(one), at, F.lit(4)) == F.substr(F.col(two), at, F.lit(4)))
        return F.when(F.col(one) == F.col(two), 1.0).when((F.col(one) == "") | (F.col(two) == ""), 0.0).otherwise(
            F.size(same) / float(samples))

    known = both.select("run", "place", "doc_id", "guest", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    order = Window.partitionBy("run").orderBy("place")
    return (known.join(prints, ["run", "place"], "left")
            .withColumn("fingerprint", F.coalesce("fingerprint", F.lit("")))
            .withColumn("edited_fingerprint", F.coalesce("edited_fingerprint", F.lit("")))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
            .where("not guest")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next")))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document."""
    return document_fingerprints(read_corpus(spark, data_dir, "documents"))
