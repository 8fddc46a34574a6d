"""Pack tokenised documents into sequences of a fixed length.

Documents are tokenised once and cut into pieces that fit a sequence.  The
histogram of piece lengths, one number per length, is all the planner needs:

1. Patterns of a few length classes that fill a sequence are enumerated.
2. Non-negative least squares fits how often each pattern repeats, so that the
   patterns together use up the histogram.  The counts are rounded down.
3. What rounding leaves over is packed best-fit, longest first.

The plan says which sequence takes the n-th piece of each length, so every
task places its own pieces without seeing those of others.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm.common import BATCH, read_corpus, small_batches, written

SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SIZE_CLASSES = 32             # lengths are planned in classes of a 32nd of a sequence
PATTERN_DOCUMENTS = 4         # most documents in an enumerated pattern

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
          "block int, nth long")
WORD = re.compile(r"[^ \n]+")

# Tokenizers with these rules lower-case a word and encode its runs of letters and
# of marks apart.  PLAIN words are one of each, in letters that no other rule changes.
LOWER_CASED_RUNS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None}
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True  # their strings in a text are ordinary text
    return found


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space.

    No token of such a vocabulary spans a space, so a text's ids are those of
    its words in turn and each word is encoded once.  Where the tokenizer's
    rules allow it, so is each run of letters, whatever its case and the marks
    behind it.  The memory of words serves all tasks of a Python worker and is
    emptied when it holds ``most``.
    """

    def __init__(self, path: str, most: int = 600_000):
        self.path, self.most, self.known = path, most, {}
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.by_runs = all(rules.get(k) == v for k, v in LOWER_CASED_RUNS.items())
        if self.by_runs:
            self.model, to_bytes = _tokenizer(path).model, _tokenizer(path).pre_tokenizer
            self.letters = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}

    def _run(self, run: str) -> bytes:
        """Ids of a run of lower-case letters or of marks."""
        if run not in self.known:
            ids = [token.id for token in self.model.tokenize(run if run.isascii() else run.translate(self.letters))]
            self.known[run] = struct.pack(f"<{len(ids)}I", *ids)
        return self.known[run]

    def _learn(self, words: list[str]) -> None:
        others = words
        if self.by_runs:
            others = []
            for word in words:
                if plain := PLAIN.fullmatch(word):
                    letters, marks = plain.groups()
                    ids = self._run(letters.lower()) if letters else b""
                    self.known[word] = ids + self._run(marks) if marks else ids
                else:
                    others.append(word)
        if others:
            coded = _tokenizer(self.path).encode_batch_fast(others, add_special_tokens=False)
            self.known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(others, coded))

    def encode(self, text: str) -> np.ndarray:
        words = WORD.findall(text)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            if len(self.known) + len(new) > self.most:
                self.known.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                 keep_ids: bool = True) -> DataFrame:
    """Tokenise every text and cut it into pieces of at most ``size`` tokens.

    A document is its token ids followed by one end-of-document id; a null or
    empty text is that id alone.  ``ids`` holds little-endian 32-bit ids (null
    unless ``keep_ids``).  ``block`` is the task that made the piece and
    ``nth`` counts the pieces of the same length in that task.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        encoder, seen, block = _encoder(tokenizer_path), Counter(), TaskContext.get().partitionId()
        for batch in small_batches(batches):
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text or ""), np.array([END_OF_DOCUMENT], "<u4"))
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size].tobytes()
                    length = len(part) // 4
                    out.append((doc_id, piece, start, length, zlib.crc32(part),
                                part if keep_ids else None, block, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32",
                                             "ids", "block", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


def patterns(classes: int, most: int) -> list[tuple[int, ...]]:
    """All descending tuples of up to ``most`` size classes that add up to ``classes``."""
    def fill(room: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if room == 0:
            yield ()
        elif left:
            for first in range(min(room, largest), 0, -1):
                if first * left < room:
                    break
                for rest in fill(room - first, first, left - 1):
                    yield (first, *rest)
    return list(fill(classes, classes, most))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by accelerated projected gradient."""
    gram, aim = a.T @ a, a.T @ b
    step = 1 / np.linalg.norm(a, 2) ** 2
    x = y = np.zeros(a.shape[1])
    speed = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * (gram @ y - aim))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        y = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def packing_plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS, classes: int = SIZE_CLASSES,
                 most: int = PATTERN_DOCUMENTS) -> pd.DataFrame:
    """Where the n-th piece of each length goes.

    ``histogram`` maps lengths from 1 to ``size`` to numbers of pieces.
    Returns runs of sequences that are packed alike: pieces ``first`` to
    ``first + count - 1`` of a ``length`` stand at ``offset`` of the sequences
    from ``sequence`` on, one in each.
    """
    left = {k: n for k, n in histogram.items() if n}
    used, runs, open_runs, next_sequence = Counter(), [], defaultdict(list), 0

    def take(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], count, sequence, offset))
        used[length] += count
        left[length] -= count
        if not left[length]:
            del left[length]

    def longest(room: int, chosen: list[int]) -> int:
        return next((k for k in range(room, 0, -1) if left.get(k, 0) > chosen.count(k)), 0)

    # Patterns: class c holds lengths of up to c / classes of a sequence.
    width = -(-size // classes)
    by_class = defaultdict(list)
    for length in sorted(left, reverse=True):
        by_class[-(-length // width)].append(length)
    shapes = patterns(classes, most)
    matrix = np.zeros((classes, len(shapes)))
    for column, shape in enumerate(shapes):
        for c in shape:
            matrix[c - 1, column] += 1
    amount = np.array([sum(left[k] for k in by_class[c]) for c in range(1, classes + 1)], float)
    repeats = np.floor(nonnegative_least_squares(matrix, amount / max(1, amount.sum()))
                       * max(1, amount.sum()) + 1e-6).astype(int)
    for column in np.argsort(-repeats, kind="stable"):
        todo, shape = int(repeats[column]), shapes[column]
        while todo:
            # the longest lengths left in each class, the last one as long as fits
            chosen, room = [], size
            for slot, c in enumerate(shape):
                if slot == len(shape) - 1 and slot:
                    spare = longest(room, chosen)
                else:
                    spare = next((k for k in by_class[c] if left.get(k, 0) > chosen.count(k)), 0)
                if not spare:
                    break
                chosen.append(spare)
                room -= spare
            if len(chosen) < len(shape):
                break
            count = min([todo, *(left[k] // chosen.count(k) for k in chosen)])
            offset = 0
            for length in chosen:
                take(length, count, next_sequence, offset)
                offset += length
            if offset < size:
                open_runs[size - offset].append((next_sequence, count))
            next_sequence += count
            todo -= count

    # The rest: longest first, each into the least room that holds it.
    rooms = np.zeros(size + 1, bool)
    rooms[list(open_runs)] = True
    while left:
        length = max(left)
        fits = np.flatnonzero(rooms[length:])
        if len(fits):
            room = length + int(fits[0])
            sequence, spare = open_runs[room].pop()
            rooms[room] = bool(open_runs[room])
            count = min(left[length], spare)
            if count < spare:
                open_runs[room].append((sequence + count, spare - count))
                rooms[room] = True
        else:
            room, sequence, count = size, next_sequence, max(1, left[length] // (size // length))
            next_sequence += count
        take(length, count, sequence, size - room)
        if room > length:
            open_runs[room - length].append((sequence, count))
            rooms[room - length] = True
    return pd.DataFrame(runs, columns=["length", "first", "count", "sequence", "offset"])


def packed_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written :func:`token_pieces`.

    Only the histogram of lengths (at most ``size`` numbers) reaches the
    driver.  Each task's pieces of a length follow those of earlier tasks.
    """
    counts = written(pieces.groupBy("block", "length").agg(F.count("*").alias("n")), "packing-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(histogram, size)
    by_length = {k: g.sort_values("first")[["first", "sequence", "offset"]].to_numpy()
                 for k, g in plan.groupby("length")}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")
                             .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("block", "length", F.coalesce(before, F.lit(0)).alias("before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            number = (batch["before"] + batch["nth"]).to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                runs = by_length[length]
                run = np.searchsorted(runs[:, 0], number[rows], side="right") - 1
                sequence[rows] = runs[run, 1] + number[rows] - runs[run, 0]
                offset[rows] = runs[run, 2]
            yield batch.drop(columns=["before", "nth", "block"]).assign(sequence_id=sequence, offset=offset)

    kept = [c for c in pieces.columns if c not in ("block", "nth")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)
    return pieces.join(starts, ["block", "length"]).select(*kept, "block", "nth", "before").mapInPandas(
        place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = written(token_pieces(read_corpus(spark, data_dir, "documents"), path, keep_ids=False).drop("ids"),
                     "packing-pieces", BATCH)
    return packed_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: ``sequence_id, n_tokens, doc_ids, ids``.

    ``ids`` are the token ids of the pieces in place order.  A sequence holds
    at most ``size`` tokens, so a group is never larger.
    """
    placed = packed_pieces(written(token_pieces(docs, tokenizer_path, size), "packing-pieces", BATCH), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids", "length")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.expr("aggregate(parts, 0L, (n, p) -> n + p.length)").alias("n_tokens"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.expr("aggregate(parts, X'', (b, p) -> concat(b, p.ids))").alias("ids"))
