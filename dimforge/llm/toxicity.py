"""Toxicity scores learned from toxic examples and unlabelled text.

Confirmed toxic documents are few and the rest is unlabelled, not clean.  The
classifier therefore minimises the non-negative positive-unlabelled risk: with
``p`` the share of toxic text, the loss of calling unlabelled text clean is
corrected by ``p`` times the loss of calling toxic text clean, and the
corrected part may not fall below zero.

The model is a logistic one over the words (and word beginnings) that are more
frequent in toxic examples than chance allows.  It is fitted in numpy on a bounded sample and then
scores every whole text on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus, written

TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3000, 9000   # documents the model is fitted on, at most
VOCABULARY = 20_000                            # most features the model weighs
LEAST_EXAMPLES = 4                             # toxic examples that must hold a feature
LEAST_EXCESS = 4.0                             # standard errors by which it must be more frequent in them
STEM = 5                                       # letters of a word's beginning

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The distinct words of a text and the beginnings of its longer words."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_weights(rows: list[np.ndarray], toxic: np.ndarray, size: int, prior: float,
                rounds: int = 400, decay: float = 2e-3) -> np.ndarray:
    """Logistic weights (the last one is the bias) of lowest non-negative
    positive-unlabelled risk; ``rows`` hold each document's feature numbers."""
    lengths = np.array([len(r) for r in rows])
    columns = np.concatenate([*rows, np.empty(0, int)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    weights, bias = np.zeros(size), np.log(prior / (1 - prior))
    positive, unlabelled = toxic / max(1, toxic.sum()), ~toxic / max(1, (~toxic).sum())
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        score = np.bincount(owner, weights[columns], len(rows)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean_loss = np.logaddexp(0, score)
        # gradients of the losses for calling a document toxic and clean
        as_toxic, as_clean = chance - 1, chance
        corrected = unlabelled - prior * positive
        if (corrected * clean_loss).sum() >= 0:
            pull = prior * positive * as_toxic + corrected * as_clean
        else:  # below zero the corrected part is fitted too closely: step back
            pull = -corrected * as_clean
        slope = np.append(np.bincount(columns, pull[owner], size) + decay * weights / size ** 0.5, pull.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        change = 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - change[:-1], bias - change[-1]
    return np.append(weights, bias)


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Feature weights and bias, learned from rows that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null).  At most
    ``TOXIC_SAMPLE`` toxic and ``UNLABELLED_SAMPLE`` other documents are used,
    chosen by a hash of their id.  The prior is the toxic share of the labels.
    Without toxic examples every document scores 0.
    """
    usable = labels.where(~is_held_out(F.col("doc_id")))
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < prior < 1:
        return {}, -30.0 if prior == 0 else 30.0
    order = F.xxhash64("doc_id")
    toxic = usable.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(TOXIC_SAMPLE)
    others = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id").distinct().orderBy(order)
    sample = written(toxic.withColumn("toxic", F.lit(True)).union(
        others.limit(UNLABELLED_SAMPLE).withColumn("toxic", F.lit(False))), "toxicity-sample")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [sorted(features(t)) for t in batch["text"]]})

    texts = written(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
                    .mapInPandas(split, "toxic boolean, found array<string>"), "toxicity-features")
    sizes = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("rest")).first()
    held = texts.select("toxic", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("n"), F.count_if(~F.col("toxic")).alias("m"))
    rate, spread = (F.col("n") + F.col("m")) / sum(sizes), 1 / max(1, sizes["toxic"]) + 1 / max(1, sizes["rest"])
    excess = (F.col("n") / max(1, sizes["toxic"]) - F.col("m") / max(1, sizes["rest"])) / F.sqrt(
        rate * (1 - rate) * spread + 1e-12)
    known = [r["feature"] for r in held.where((F.col("n") >= LEAST_EXAMPLES) & (excess >= LEAST_EXCESS))
             .orderBy(excess.desc(), "feature").limit(VOCABULARY).collect()]
    number = {w: i for i, w in enumerate(known)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "row": [
                np.array([number[w] for w in found if w in number], np.int32).tobytes() for found in batch["found"]]})

    coded = texts.mapInPandas(encode, "toxic boolean, row binary").orderBy("toxic", "row").toPandas()
    weights = fit_weights([np.frombuffer(r, np.int32) for r in coded["row"]], coded["toxic"].to_numpy(bool),
                          len(known), prior)
    return dict(zip(known, weights[:-1].tolist())), float(weights[-1])


def toxicity_scores(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only the text is scored; a null or empty one gets the score of a text
    without known words.  A null id counts as not held out.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = np.array([bias + sum(map(weights.get, weights.keys() & features(t))) for t in batch["text"]])
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": chance,
                                "predicted": (chance >= 0.5).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
                       .alias("held_out"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, held_out boolean, score double, predicted int")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the label table."""
    docs = read_corpus(spark, data_dir, "documents")
    return toxicity_scores(docs, *train(docs, read_corpus(spark, data_dir, "labels")))
