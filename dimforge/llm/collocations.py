"""Mine collocations: frequent phrases whose words stand together by choice.

Most phrases of a corpus occur once, so phrases are first counted without their
text.  Prefix polynomials over the characters give every n-gram a Rabin-Karp
fingerprint from two lookups.  Each task sends its distinct fingerprints with
counts to the shards they belong to, four bytes each, and the shards mark those
that may be frequent in a bit table of fixed size.  A second pass looks only at
marked phrases, points to an occurrence of each and compares the text behind
the pointers, so fingerprints that collide are told apart; then the few phrases
left are counted by their text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus, small_side, written

LONGEST = 4                  # words of a phrase
MARKS = 28                   # the bit table has 2 ** MARKS bits: 32 MB
SHARD_BYTES = 16_000_000     # text whose n-grams one shard counts
PARTS = 500_000              # phrases that may be sent to every task
BLOCK = 1_000_000            # characters that are hashed at once
BASE = 0x9E3779B97F4A7C15    # odd, so it has an inverse modulo 2 ** 64
INVERSE = pow(BASE, -1, 1 << 64)
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
WORD, BLANK, BREAK = 0, 1, 2

KIND = np.zeros(256, np.uint8)
KIND[list(BLANKS)], KIND[list(BREAKS)] = BLANK, BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** ``bits`` powers of ``base`` modulo 2 ** 64."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of fingerprints over all their bits."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of some texts as stretches of ``text``, which holds single
    spaces between words; ``room[i]`` words follow word ``i`` in its piece."""

    def __init__(self, texts: list[str]):
        raw = LOWER[np.frombuffer("\n".join(texts).encode("utf-8", "replace") + b"\n", np.uint8)]
        kind = KIND[raw]
        ends = ((kind[1:] != WORD) & (kind[:-1] == WORD)).nonzero()[0] + 1
        breaks = np.cumsum(kind == BREAK)
        keep = kind == WORD
        keep[ends] = True                                # one separator after each word
        place = np.cumsum(keep) - 1
        self.text = np.where(kind == WORD, raw, 32)[keep]
        self.end = place[ends]
        self.start = np.concatenate([[0], self.end[:-1] + 1]) if len(ends) else self.end
        piece, at = breaks[ends - 1], np.arange(len(ends))
        self.room = np.searchsorted(piece, piece, side="right") - at - 1

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of (number of words, first words, fingerprints) of all phrases."""
        size = int(max([BLOCK, *(self.end - self.start + 1)])) if len(self.end) else 1
        first = 0
        while first < len(self.end):
            last = max(first + 1, int(np.searchsorted(self.end, self.start[first] + size)))
            low, high = self.start[first], self.end[min(last + LONGEST, len(self.end)) - 1]
            # hash of [s, e) = (prefix[e] - prefix[s]) * BASE ** s, whatever stands before s
            bits, prefix = int(high - low).bit_length(), np.zeros(high - low + 1, np.uint64)
            np.cumsum((self.text[low:high] + np.uint64(1)) * _powers(INVERSE, bits)[:high - low], out=prefix[1:])
            for n in range(1, LONGEST + 1):
                at = first + (self.room[first:last] >= n - 1).nonzero()[0]
                s, e = self.start[at] - low, self.end[at + n - 1] - low
                yield n, at, _mixed((prefix[e] - prefix[s]) * _powers(BASE, bits)[s])
            first = last

    def names(self, first: np.ndarray, n: int) -> list[str]:
        """The phrases of ``n`` words that start at the given words."""
        return [self.text[s:e].tobytes().decode() for s, e in zip(self.start[first], self.end[first + n - 1])]

    def numbers(self) -> np.ndarray:
        """A number for each word, the same for equal words only: words with
        one fingerprint are compared letter by letter with the first of them."""
        prints = np.concatenate([np.zeros(0, np.uint64), *(p for n, _, p in self.phrases() if n == 1)])
        _, first, number = np.unique(prints, return_index=True, return_inverse=True)
        size, pointer = self.end - self.start, first[number]
        differs = size != size[pointer]
        for part in np.array_split(np.arange(len(size)), len(self.text) // BLOCK + 1):
            part = part[~differs[part]]
            letter = np.arange(size[part].sum()) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
            unlike = self.text[np.repeat(self.start[part], size[part]) + letter] != self.text[
                np.repeat(self.start[pointer[part]], size[part]) + letter]
            differs[np.repeat(part, size[part])[unlike]] = True
        own: dict[str, int] = {}
        for word in differs.nonzero()[0]:
            number[word] = own.setdefault(self.names(np.array([word]), 1)[0], len(first) + len(own))
        return number


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The texts of a partition by language, some ``BLOCK`` characters at a time."""
    held: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= BLOCK:
                yield lang, Words(held.pop(lang))
                del size[lang]
    for lang, texts in held.items():
        yield lang, Words(texts)


def _keys(lang: str, prints: np.ndarray) -> np.ndarray:
    """Fingerprints of phrases of one language."""
    return prints ^ _mixed(np.array([zlib.crc32(lang.encode("utf-8", "replace"))], np.uint64))


def _merged(values: list[np.ndarray], counts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order with the sums of their counts, up to ``most``."""
    value, count = np.concatenate(values), np.concatenate(counts)
    order = value.argsort(kind="stable")
    value, count = value[order], count[order]
    first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    return value[first], np.minimum(np.add.reduceat(count, first, dtype=np.int64), most).astype(np.int32)


def frequent_marks(texts: DataFrame, least: int, shards: int) -> np.ndarray:
    """A table of 2 ** ``MARKS`` bits in which the top bits of the fingerprint of
    every n-gram with ``least`` occurrences are set.

    ``shards`` is a power of two.  A shard counts by the 32 bits after its own
    number and returns its stretch of the table; n-grams that share these bits
    are counted together, so none is missed.
    """
    bits = shards.bit_length() - 1
    stretch = 1 << max(3, MARKS - bits)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _by_language(batches):
            found = [_keys(lang, prints) for _, _, prints in words.phrases()]
            if not found:
                continue
            value, count = np.unique(np.concatenate(found) >> np.uint64(32 - bits), return_counts=True)
            shard, value = (value >> np.uint64(32)).astype(np.int64), value.astype(np.uint32)
            often, rows = count > 1, []         # most n-grams occur once and need no count
            borders = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])).tolist() + [len(shard)]
            for a, b in zip(borders, borders[1:]):
                more = often[a:b]
                rows.append((shard[a], value[a:b][~more].tobytes(), value[a:b][more].tobytes(),
                             np.minimum(count[a:b][more], least).astype(np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "once", "often", "count"])

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, value, count = None, np.zeros(0, np.uint32), np.zeros(0, np.int32)

        def marks() -> pd.DataFrame:
            table = np.zeros(stretch, bool)
            table[value[count >= least] // np.uint32((1 << 32) // stretch)] = True
            return pd.DataFrame({"shard": [current], "marks": [np.packbits(table).tobytes()]})

        for batch in batches:
            for shard, group in batch.groupby("shard"):
                if shard != current:
                    if current is not None:
                        yield marks()
                    current, value, count = shard, value[:0], count[:0]
                once, often = ([np.frombuffer(b, np.uint32) for b in group[c]] for c in ("once", "often"))
                counts = [np.frombuffer(b, np.int32) for b in group["count"]]
                value, count = _merged([value, *once, *often], [count, *(np.ones(len(o), np.int32) for o in once), *counts], least)
        if current is not None:
            yield marks()

    sent = texts.mapInPandas(send, "shard long, once binary, often binary, count binary")
    marked = written(sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInPandas(
        mark, "shard long, marks binary"), "phrase-marks")
    table = np.zeros((shards, stretch // 8), np.uint8)
    for row in marked.toLocalIterator():
        table[row.shard] = np.frombuffer(row.marks, np.uint8)
    return table.reshape(-1)


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, count`` of all phrases of up to ``LONGEST`` words that
    occur at least ``least`` times in a language; the empty phrase holds the
    number of its words.  ``texts`` has ``lang`` and ``text`` without nulls."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << max(0, int(size // SHARD_BYTES).bit_length())
    table = frequent_marks(texts, least, shards)
    shift = np.uint64(64 - (len(table) * 8).bit_length() + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _by_language(batches):
            number = words.numbers()
            yield pd.DataFrame({"lang": [lang], "phrase": [""], "count": [len(number)]})
            for n, at, prints in words.phrases():
                top = _keys(lang, prints) >> shift
                marked = (table[top >> np.uint64(3)] << (top & np.uint64(7)).astype(np.uint8)) & 128 > 0
                at, prints = at[marked], prints[marked]
                _, first, group = np.unique(prints, return_index=True, return_inverse=True)
                pointer = at[first][group]
                same = np.logical_and.reduce([number[at + i] == number[pointer + i] for i in range(n)])
                counts = np.bincount(group[same], minlength=len(first))
                yield pd.DataFrame({"lang": lang, "phrase": words.names(at[first], n) + words.names(at[~same], n),
                                    "count": np.append(counts, np.ones((~same).sum(), np.int64))}).astype(
                                        {"lang": object, "phrase": object})

    counted = texts.mapInPandas(count, "lang string, phrase string, count long")
    return (counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` collocations of each language of ``docs``.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation marks and
    line ends, pieces into words at spaces and tabs.  Phrases of 2 to ``LONGEST``
    words with ``a >= least`` occurrences score 2,000,000 a / (l + r), rounded
    down, where ``l`` and ``r`` count the two parts of the phrase at the cut with
    the least score (then the first one).  A phrase within a longer one that has
    ``covered`` percent of its occurrences or more is left out.  Returns ``lang,
    rank, phrase, a, l, r, n, score``, where ``n`` counts the language's words;
    order: score, then ``a``, both descending, then the phrase's bytes.

    A null language is ``und``, a null text is empty, and repeated rows count
    as often as they occur; other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = written(phrase_counts(texts, least), "phrase-counts")
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    known = counts.where("phrase != ''")
    phrases = known.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")

    inner = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1),"
        " i -> array_join(slice(words, i, n), ' '))))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR cast(100 AS decimal(20)) * longer < cast({covered} AS decimal(20)) * a"))

    parts = small_side(known, PARTS)
    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr("(cast(2000000 AS decimal(18)) * a) div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(small_side(total, PARTS), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(read_corpus(spark, data_dir, "documents"))
