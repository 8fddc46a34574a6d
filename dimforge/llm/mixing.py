"""Mix sources, languages and topics to target weights.

Tokens are counted per cell (source, language, topic).  Iterative proportional
fitting rakes the cells: in turn for each of the three columns, a cell's
weight is scaled so that the column's totals meet their targets.  No cell gets
more than the tokens it has.  A document is then sampled with its cell's
share of used tokens.  All work is on DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus, written
from dimforge.session import checkpoint_root

COLUMNS = ("source", "lang", "topic")
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.9}   # below 1 lifts what is rare
SHARE = 0.6                                            # of all tokens that the mix may hold
TOLERANCE = 0.001                                      # largest change of a round that ends the fit

# Words that give a text's topic away, in the corpus's four languages.
LEGAL_WORDS = ("licence", "license", "copyright", "warranty", "lizenz", "licencia", "droits", "garantie")
TECHNICAL_SIGNS = ("http://", "https://", "{", "}", "<", ">", "=", "##")


def _holds_any(text: Column, parts: tuple[str, ...]) -> Column:
    # plain searches read a long text several times faster than one pattern of alternatives
    return reduce(or_, [text.contains(part) for part in parts])


def topic_of(text: Column) -> Column:
    """A coarse topic from the wording: legal, technical, reference or prose."""
    return (F.when(_holds_any(F.lower(text), LEGAL_WORDS), "legal")
            .when(_holds_any(text, TECHNICAL_SIGNS), "technical")
            .when(text.rlike("[0-9]{4}"), "reference")
            .otherwise("prose"))


def cell_columns(docs: DataFrame, topic: Column | None = None, *more: Column) -> DataFrame:
    """Per document: id, the three cell columns (null becomes ``(none)``), tokens
    (words, at least 1), a uniform number from the id and the text, and ``more``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")]
    return docs.select(
        "doc_id", *named, F.coalesce(topic if topic is not None else topic_of(text), F.lit("(none)")).alias("topic"),
        (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("long").alias("tokens"),
        (F.shiftrightunsigned(F.xxhash64("doc_id", text), 11) / float(2 ** 53)).alias("draw"), *more)


def raked_cells(cells: DataFrame, powers: dict[str, float] = POWERS, share: float = SHARE) -> DataFrame:
    """Add ``weight``, the tokens to take, to cells with ``tokens``.

    A column's target shares are its token shares to the given power,
    normalised.  Where a value has fewer tokens than its target, all are
    taken.  The fit ends when a round changes no weight by more than 0.1 %
    of its tokens.
    """
    checkpoint_root(cells.sparkSession)
    parts = cells
    for c in COLUMNS:
        parts = parts.withColumn(f"{c}_own", F.sum("tokens").over(Window.partitionBy(c)))
    # a column value's part is spread over its cells, so that summing cells sums values
    totals = parts.agg(F.sum("tokens").alias("tokens"), *[
        F.sum(F.pow(f"{c}_own", F.lit(powers[c])) * F.col("tokens") / F.col(f"{c}_own")).alias(c)
        for c in COLUMNS]).first()
    budget = share * (totals["tokens"] or 0)
    current = parts.select(*COLUMNS, "tokens", (F.col("tokens") * F.lit(share)).alias("weight"), *[
        (F.pow(f"{c}_own", F.lit(powers[c])) * F.lit(budget / (totals[c] or 1))).alias(f"{c}_target")
        for c in COLUMNS]).checkpoint()
    change = 1.0
    while change > TOLERANCE:
        new = current.withColumn("before", F.col("weight"))
        for c in COLUMNS:
            new = new.withColumn("weight", F.least(
                F.col("tokens").cast("double"),
                F.col("weight") * F.col(f"{c}_target") / F.sum("weight").over(Window.partitionBy(c))))
        current = new.checkpoint()
        change = current.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0] or 0.0
    return current.select(*COLUMNS, "tokens", "weight")


def with_probability(rows: DataFrame, powers: dict[str, float], share: float) -> DataFrame:
    """Add each document's sampling ``probability`` to :func:`cell_columns`.  The
    cells are written first, so Spark knows whether they are small enough to
    go to every task instead of shuffling the documents."""
    cells = written(rows.groupBy(*COLUMNS).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    rates = written(raked_cells(cells, powers, share).select(
        *COLUMNS, (F.col("weight") / F.col("tokens")).alias("probability")), "mixing-rates")
    return rows.join(rates, list(COLUMNS))


def sampling_decisions(docs: DataFrame, powers: dict[str, float] = POWERS, share: float = SHARE,
                       topic: Column | None = None) -> DataFrame:
    """``doc_id, source, lang, topic, tokens, probability, sampled`` per document.

    Null sources and languages form a value of their own.  Equal rows get equal
    decisions, and a rerun repeats them.  Texts are read once.
    """
    rows = written(cell_columns(docs, topic), "mixing-rows")
    return with_probability(rows, powers, share).select(
        "doc_id", *COLUMNS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decision for every document."""
    return sampling_decisions(read_corpus(spark, data_dir, "documents"))


def sampled_documents(docs: DataFrame, powers: dict[str, float] = POWERS, share: float = SHARE) -> DataFrame:
    """The documents of ``docs`` that the mix samples, with all their columns."""
    rows = cell_columns(docs, None, F.struct(*docs.columns).alias("row"))
    return with_probability(rows, powers, share).where("draw < probability").select("row.*")
