"""Collocations of made-up texts against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from dimforge.llm import collocations as module

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def by_counting(rows, least, top=2000):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        here = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            here.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, here in counts.items():
        often = {p: a for p, a in here.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * here[p[i:i + n]]}
        found = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (here[p[:k]] + here[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), here[p[:k]], here[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    words = ["The", "of", "Über", "été", "new", "york", "city", "a", "b", "x" * 300, "日本", "𝒳", " ", "é"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ; "]
    texts = ["".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randrange(80))) for _ in range(300)]
    texts += [None, "", " \t ", "...", "new york city " * 5000, "word"]
    return [(t, rnd.choice(["en", "fr", None])) for t in texts]


@pytest.mark.parametrize("block,shard", [(2_000_000, 16_000_000), (500, 5_000)])
def test_equals_plain_counting(spark, rows, monkeypatch, block, shard):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "SHARD_BYTES", shard)
    df = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = [tuple(r) for r in module.collocations(df, least=12, top=100).collect()]
    assert len(set(got)) == len(got) and set(got) == by_counting(rows, 12, 100)


def test_colliding_fingerprints_are_told_apart(monkeypatch):
    monkeypatch.setattr(module, "_mixed", lambda x: x % np.uint64(3))
    words = module.Words(["one two three one two four one five one"])
    numbers = words.numbers()
    names = words.names(np.arange(len(numbers)), 1)
    assert len(set(zip(names, numbers))) == len(set(names)) == len(set(numbers))


def test_no_rows_and_no_frequent_phrase(spark):
    assert module.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert module.collocations(spark.createDataFrame([(1, "a b c", "en", "x", 1)], SCHEMA)).collect() == []
