"""Quality filter: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of up to
``ORDER`` characters of any script.  All trusted text is counted, with grouped
sums, into a table of n-grams that grows with it.  Texts are scored in pieces
of many documents; a join brings each piece the counts of its distinct n-grams.
Characters serve better than words here: most runs of words occur once, so a
lookup of each would move several times the text itself.

A document is rejected when its perplexity is above or below what trusted
documents of its language reach.  Runs of one word can have the perplexity of
normal text, so a document that repeats its own passages more than trusted ones
do is rejected too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import BATCH, read_corpus, release_memory, small_batches, small_side, written

ORDER = 4
PIECE_CHARS = 6_000_000       # characters scored together, besides the last text's
BLOCK_CHARS = 1 << 20         # characters of a piece that are summed up together, besides the last text's
PASSAGE_STEPS = 4             # passages of 2 ** 4 characters are compared for repeats
PRIOR_CHARS = 100             # short texts are drawn to their language's mean by so many characters
QUANTILES = (0.001, 0.999)    # of trusted documents, per language
SLACK = 0.05                  # in nats a character beyond the quantiles
REPEAT_SLACK = 0.1            # as a share of repeated passages beyond the quantile
FEW = 10                      # trusted documents at which half the spread of all languages is added to the limits

START = "\n" * (ORDER - 1)    # stands before each text
COUNTS = ["n", "follow", "freed", "seen"]


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Dense numbers for ``values`` below ``size``, and how many there are."""
    if size > 2 * len(values) + 1_000:
        distinct, numbers = np.unique(values, return_inverse=True)
        return numbers.astype(np.int32), len(distinct)
    present = np.zeros(size, bool)
    present[values] = True
    numbers = np.cumsum(present, dtype=np.int32) - 1
    return numbers[values], int(numbers[-1]) + 1


class Stream:
    """The characters of several texts in one row, each text after ``START``.

    ``numbers`` numbers the distinct ``ORDER``-grams at the place where they
    end.  For the ``k + 1``-grams of each order, ``places[k]`` has one place
    where each ends, and ``parts[k]`` the numbers of the shorter ones that it
    starts and ends with.  All digits are one character.
    """

    def __init__(self, text: str, sizes: np.ndarray):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).copy()
        codes[(codes >= 48) & (codes <= 57)] = 48
        codes[codes == 0] = 32
        self.codes, self.sizes, self.places, self.parts = codes, sizes, [], []
        chars, kinds = _numbered(codes, 0x110000)
        numbers, count = chars, kinds
        for k in range(ORDER):
            shorter = numbers
            if k:
                pairs = np.empty(len(codes), np.int32 if count * kinds < 2**31 else np.int64)
                pairs[0], pairs[1:] = shorter[0], shorter[:-1]
                pairs *= kinds
                pairs += chars
                numbers, count = _numbered(pairs, count * kinds)
                del pairs
            place = np.empty(count, np.int64)
            place[numbers] = np.arange(len(numbers), dtype=np.int32)
            self.places.append(place)
            self.parts.append((shorter[np.maximum(place - 1, 0)], shorter[place]))
        self.numbers = numbers
        self.lengths = sizes + len(START)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.inside = np.ones(len(codes), bool)
        for i in range(len(START)):
            self.inside[self.starts + i] = False

    def grams(self, k: int) -> np.ndarray:
        """The distinct ``k + 1``-grams as text, by number."""
        padded = np.concatenate([np.full(k, ord("\n"), np.uint32), self.codes])
        return padded[self.places[k][:, None] + np.arange(k + 1)].view(f"U{k + 1}")[:, 0]

    def blocks(self) -> Iterator[tuple[slice, slice]]:
        """Runs of whole texts, each with the place of its characters."""
        firsts = np.unique(self.starts // BLOCK_CHARS, return_index=True)[1].tolist()
        for first, end in zip(firsts, [*firsts[1:], len(self.sizes)]):
            yield slice(first, end), slice(int(self.starts[first]), int(self.starts[end - 1] + self.lengths[end - 1]))

    def repeats(self) -> np.ndarray:
        """For each text, how many of its passages it had before."""
        return np.concatenate([self._repeats(*block) for block in self.blocks()])

    def _repeats(self, texts: slice, chars: slice) -> np.ndarray:
        before = min(chars.start, (1 << PASSAGE_STEPS) - 1)     # the first passages begin there
        key = self.codes[chars.start - before:chars.stop] * np.uint64(0x9E3779B97F4A7C15)
        for step in range(PASSAGE_STEPS):
            turned = key >> np.uint64(29)
            turned ^= key
            np.multiply(turned, np.uint64(0xBF58476D1CE4E5B9), out=key)
            key[1 << step:] += turned[:-(1 << step)]
        del turned
        key = key[before:]
        key >>= np.uint64(24)
        count = texts.stop - texts.start
        key |= np.repeat(np.arange(count, dtype=np.uint64) << np.uint64(40), self.lengths[texts])
        key = key[self.inside[chars]]
        key.sort()
        again = key[1:][key[1:] == key[:-1]] >> np.uint64(40)
        return np.bincount(again.astype(np.int64), minlength=count)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, str, np.ndarray]]:
    """Rows of ``batches`` without their texts, these in one string, and the length of each."""
    def piece() -> tuple[pd.DataFrame, str, np.ndarray]:
        release_memory()
        return pd.concat(rows), START + START.join(parts), np.array([len(p) for p in parts])

    rows, parts, size = [], [], 0
    for batch in small_batches(batches):
        first, others = 0, batch.drop(columns="text")
        for at, text in enumerate(batch["text"], 1):
            parts.append(text or "")
            size += len(parts[-1])
            if size >= PIECE_CHARS:
                rows.append(others.iloc[first:at])
                yield piece()
                first, rows, parts, size = at, [], [], 0
        rows.append(others.iloc[first:])
    if parts:
        yield piece()


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram, n``: how often each run of ``ORDER`` characters ends in the ``text`` column."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, text, sizes in _pieces(batches):
            stream = Stream(text, sizes)
            n = np.bincount(stream.numbers[stream.inside], minlength=len(stream.places[-1]))
            yield pd.DataFrame({"gram": stream.grams(ORDER - 1)[n > 0].astype(object), "n": n[n > 0]})

    return texts.select(F.col("text").cast("string")).mapInPandas(count, "gram string, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def discounts(having: dict[int, int]) -> list[float]:
    """What is taken from counts of 0, 1, 2 and more; ``having`` tells how many
    n-grams have a count of 1, 2, 3 and 4."""
    ones, twos, threes, fours = (max(1, having.get(k, 0)) for k in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    return [0.0, *np.clip([1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos,
                           3 - 4 * share * fours / threes], 0, [1, 2, 3]).tolist()]


class Model:
    """Counts of n-grams as a table, and the few numbers that hold for all.

    ``counts`` has one row per ``gram`` of any order: ``n`` tells how often it
    occurs or, below the highest order, after how many characters; ``follow``
    how often anything follows it, ``freed`` how much the discounts free there,
    and ``seen`` its plain number of occurrences.
    """

    def __init__(self, texts: DataFrame):
        level = written(gram_counts(texts).withColumn("seen", F.col("n")), "quality-counts", BATCH)
        self.taken: list[list[float]] = []
        parts = []
        for size in range(ORDER, 0, -1):
            having = level.where("n <= 4").groupBy("n").count().collect()       # four rows at most
            taken = discounts({r["n"]: r["count"] for r in having})
            self.taken.insert(0, taken)
            freed = F.when(F.col("n") == 1, taken[1]).when(F.col("n") == 2, taken[2]).otherwise(taken[3])
            sums = [F.sum("n").alias("follow"), F.sum(freed).alias("freed"), F.sum("seen").alias("seen")]
            parts.append(level.select("gram", "n", F.lit(0).alias("follow"), F.lit(0.0).alias("freed"), "seen"))
            if size > 1:
                parts.append(level.groupBy(F.substring("gram", 1, size - 1).alias("gram")).agg(*sums).select(
                    "gram", F.lit(0).alias("n"), "follow", "freed", "seen"))
                level = written(level.groupBy(F.substring("gram", 2, size - 1).alias("gram")).agg(
                    F.count("*").alias("n"), F.sum("seen").alias("seen")), "quality-counts")
        total = level.agg(*sums, F.count("*").alias("chars")).first()
        self.total, self.freed, self.chars = total["follow"] or 1, total["freed"] or 1.0, total["chars"] + 1
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.unionByName(part)
        self.counts = written(counts.groupBy("gram").agg(
            *(F.sum(c).cast("double").alias(c) for c in COUNTS[:3]), F.max("seen").cast("double").alias("seen")),
            "quality-model")


def log_chances(stream: Stream, found: list[np.ndarray], taken: list[list[float]], total: float, freed: float,
                chars: int, held_out: bool) -> np.ndarray:
    """Log probability of the last character of each distinct ``ORDER``-gram
    given those before it.  ``found[k]`` has the ``COUNTS`` of ``grams(k)``.

    ``held_out`` is for texts that are part of the model: what was seen once is
    their own and counts as unseen, so that these texts compare with new ones.
    """
    chance = None
    for k, (start, end) in enumerate(stream.parts):
        n, _, _, seen = found[k]
        n = np.where(seen > 1, n, 0) if held_out else n
        left = np.maximum(n - np.array(taken[k])[np.minimum(n, 3).astype(int)], 0)
        if k == 0:
            chance = (left + freed / chars) / total
            continue
        _, follow, handed, seen = found[k - 1][:, start]
        follow = np.where(seen > 1, follow, 0) if held_out else follow
        chance = np.where(follow > 0, (left + handed * chance[end]) / np.maximum(follow, 1), chance[end])
    return np.log(np.maximum(chance, 1e-30))


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang, trusted, n_chars, nats, n_repeated``: mean negative log
    probability a character, and how many passages the text had before.
    ``docs`` has ``doc_id, lang, text, trusted``."""
    taken, total, freed, chars = model.taken, model.total, model.freed, model.chars

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (rows, text, sizes) in enumerate(_pieces(batches)):
            yield pd.DataFrame({
                "piece": [TaskContext.get().partitionId() << 32 | number], "doc_id": [rows["doc_id"].tolist()],
                "lang": [rows["lang"].tolist()], "trusted": [rows["trusted"].tolist()], "n_chars": [sizes.tolist()],
                "text": [zlib.compress(text.encode("utf-8", "replace"), 1)]})

    def stream_of(piece: pd.DataFrame) -> Stream:
        release_memory()
        return Stream(zlib.decompress(piece["text"].iloc[0]).decode("utf-8"), np.array(piece["n_chars"].iloc[0]))

    def ask(piece: pd.DataFrame) -> pd.DataFrame:
        stream = stream_of(piece)
        return pd.DataFrame({"piece": piece["piece"].iloc[0],
                             "gram": np.concatenate([stream.grams(k).astype(object) for k in range(ORDER)])})

    def score(piece: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, stream = piece.iloc[0], stream_of(piece)
        known = pd.Index(answers["gram"])
        values = np.vstack([answers[COUNTS].to_numpy(float), np.zeros(len(COUNTS))]).T    # the last for unknown n-grams
        found = [values[:, known.get_indexer(stream.grams(k).astype(object))] for k in range(ORDER)]
        logs = np.concatenate([log_chances(stream, found, taken, total, freed, chars, held) for held in (False, True)])
        first = np.array(row["trusted"], np.int32) * np.int32(len(logs) // 2)
        sums = np.concatenate([np.add.reduceat(
            logs[stream.numbers[chars] + np.repeat(first[texts], stream.lengths[texts])] * stream.inside[chars],
            stream.starts[texts] - chars.start) for texts, chars in stream.blocks()])
        return pd.DataFrame({"doc_id": row["doc_id"], "lang": row["lang"], "trusted": row["trusted"],
                             "n_chars": stream.sizes, "nats": -sums / np.maximum(stream.sizes, 1),
                             "n_repeated": stream.repeats()})

    # ids travel as text, since pandas would turn those beside a null into floating-point numbers;
    # both uses of the pieces read the same shuffle
    pieces = docs.select(
        F.col("doc_id").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("(none)")).alias("lang"),
        F.col("text").cast("string"), "trusted").mapInPandas(
        cut, "piece long, doc_id array<string>, lang array<string>, trusted array<boolean>, n_chars array<long>, "
             "text binary").repartition("piece")
    answers = pieces.groupBy("piece").applyInPandas(ask, "piece long, gram string").join(model.counts, "gram")
    return pieces.groupBy("piece").cogroup(answers.groupBy("piece")).applyInPandas(
        score, "doc_id string, lang string, trusted boolean, n_chars long, nats double, n_repeated long"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def quality_decisions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, n_chars, perplexity, adjusted, low, high, repeated, accepted`` per row.

    Documents with ``quality = 1`` in ``labels`` are trusted: all of them train
    the model and set the limits.  ``adjusted`` is the log perplexity drawn to
    the language's mean for short texts, so an empty text is never rejected.
    ``repeated`` is the share of repeated passages, drawn to 0 for short texts.
    The fewer trusted documents a language has, the less their range tells, and
    the wider its limits are.  Languages without trusted text use the limits of all languages together;
    without any trusted text everything is accepted.
    """
    trusted = small_side(written(labels.where("quality = 1").select("doc_id").distinct(), "quality-trusted"))
    marked = docs.select("doc_id", "lang", "text").join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left"
                                                        ).withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    model = Model(docs.select("doc_id", "text").join(trusted, "doc_id", "left_semi"))
    scored = written(perplexities(marked, model), "quality-scores", BATCH)
    n = F.col("n_chars")
    repeated = F.col("n_repeated") / (n + PRIOR_CHARS)
    mean = scored.where("trusted").agg(F.avg("nats")).first()[0] or 0.0
    means = small_side(written(scored.where("trusted").groupBy("lang").agg(F.avg("nats").alias("mean")),
                               "quality-means"))
    scored = scored.join(means, "lang", "left").withColumn(
        "adjusted", (F.col("nats") * n + F.coalesce("mean", F.lit(mean)) * PRIOR_CHARS) / (n + PRIOR_CHARS))
    examples = scored.where("trusted")
    ends = F.percentile_approx("adjusted", list(QUANTILES), 10_000)
    every = examples.agg(ends.alias("q"), F.percentile_approx(repeated, QUANTILES[1], 10_000).alias("most")).first()
    least, greatest = every["q"] or (float("-inf"), float("inf"))
    most = float("inf") if every["most"] is None else every["most"] + REPEAT_SLACK
    wider = SLACK + (greatest - least) * FEW / (FEW + F.col("trusted_docs"))
    limits = small_side(written(examples.groupBy("lang").agg(ends.alias("q"), F.count("*").alias("trusted_docs")).select(
        "lang", (F.col("q")[0] - wider).alias("low"), (F.col("q")[1] + wider).alias("high")), "quality-limits"))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "n_chars", F.exp("nats").alias("perplexity"), "adjusted",
        F.coalesce("low", F.lit(least - SLACK)).alias("low"), F.coalesce("high", F.lit(greatest + SLACK)).alias("high"),
        repeated.alias("repeated")).withColumn(
        "accepted", F.col("adjusted").between(F.col("low"), F.col("high")) & (F.col("repeated") <= most))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and decision for every document."""
    return quality_decisions(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents, all columns kept.  Rows without
    an id are told apart by their text."""
    own_id = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(F.coalesce(docs["text"], F.lit(""))))
    decided = quality_decisions(docs.select(own_id.alias("doc_id"), "lang", "text"), labels)
    rejected = small_side(written(decided.where("not accepted").select(F.col("doc_id").alias("rejected_id")).distinct(),
                                  "quality-rejected"))
    return docs.join(rejected, own_id == rejected["rejected_id"], "left_anti").select(*docs.columns)
