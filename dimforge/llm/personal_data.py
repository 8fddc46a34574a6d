"""Find and redact personal data: e-mail and IP addresses, cards, phones.

Exact rules find the usual forms.  A character tagger finds forms that no rule
lists, such as addresses written with words for their signs, phone numbers
without a country code and cards of fewer than 16 digits.  It is trained on labelled spans, reads overlapping
windows and its tags are joined over the whole text: each character takes its
tag from the window in which it stands most centrally.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import sequence_tagger
from dimforge.llm.common import read_corpus, small_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]      # kind, start, end

# The rules.  Starts are pinned to where a run begins, so that a long run of
# digits or letters is read once; the matches are the leftmost ones all the same.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

WINDOW, STRIDE = 64, 32
CUE = re.compile(r"[0-9@]|[\[(]at[\])]", re.IGNORECASE)   # every kind holds one of these
TAGS = 1 + 2 * len(KINDS)        # outside; first and further characters of each kind

# What spans of the tagger must look like: short cards by their issuers' first
# digits, and phones with an area code, a leading 0 or nine digits in groups.
SHORT_CARD = re.compile(r"4[0-9]{12}|3(?:0[0-5]|[689][0-9])[0-9]{11}|3[47][0-9]{13}")
NATIONAL = re.compile(
    r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
    r"|(?![0-9]{2}([./-])[0-9]{2}\1[0-9]{4})(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}(?: ?[/-] ?|[ .]))[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}"
    r"|[6-9][0-9]{2} [0-9]{3} [0-9]{3}|[6-9][0-9]{2}(?: [0-9]{2}){3}|[89][0-9] [0-9]{3} [0-9]{2} [0-9]{2}")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """Spans by the exact rules, by kind and start, in code points."""
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        number = _digits(m[0])
        if 16 <= len(number) <= 19 and luhn(number):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def symbols(text: str) -> np.ndarray:
    """Small numbers for characters: ASCII signs, and one for everything else.
    The digits 1 to 9 but none of the signs share a number; 0 is padding."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = np.where(points < 127, np.maximum(points, 31) - 30, 97).astype(np.int64)
    out[(points >= 49) & (points <= 57)] = 19
    return out


def labelled_windows(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Made-up windows of text with one labelled span, or with a look-alike
    (date, price, version, order number, hexadecimal key) that is none."""
    rng = np.random.default_rng(seed)

    def pick(*options):
        return options[rng.integers(len(options))]

    def number(length: int) -> str:
        return "".join(map(str, rng.integers(0, 10, length)))

    def word() -> str:
        return "".join(pick(*"bcdfghlmnprst") + pick(*"aeiouéü") for _ in range(rng.integers(1, 5)))

    def name() -> str:
        return "".join(pick(*"abcdefghiklmnoprstuvw") for _ in range(rng.integers(2, 9)))

    def span(kind: int) -> str:
        if kind == 0:
            sign, dot = pick(("@", "."), (" (at) ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"))
            return name() + pick("", ".", "_") + name() + pick("", number(2)) + sign + name() + dot + pick(
                "com", "org", "example", "net")
        if kind == 1:
            return ".".join(str(x) for x in rng.integers(0, 256, 4))
        if kind == 2 and rng.integers(2):
            gap = pick("", " ", "-")
            return pick(number(13), gap.join((number(4), number(6), number(4))),
                        gap.join((number(4), number(6), number(5))))
        if kind == 2:
            return pick("", " ", "-").join(number(4) for _ in range(4))
        if rng.integers(2):
            gap, area = pick(" ", " ", ".", "-"), "0" + number(rng.integers(1, 5))
            return pick(pick(area + pick(" ", "/", "-", " / "), f"({area}) ") + number(rng.integers(6, 9)),
                        pick(area + pick(" ", "/"), f"({area}) ") + number(3) + " " + number(rng.integers(3, 6)),
                        gap.join(("0" + number(1), *(number(2) for _ in range(4)))),
                        pick(*"6789") + " ".join((number(2), number(3), number(3))),
                        pick(*"6789") + " ".join((number(2), number(2), number(2), number(2))),
                        pick(*"89") + " ".join((number(1), number(3), number(2), number(2))))
        area, gap = number(3), pick("-", " ", ".")
        return pick("+" + number(rng.integers(1, 3)) + " ", "", "") + pick(f"({area}) ", area + gap) + number(
            3) + gap + number(4)

    def look_alike() -> str:
        return pick(f"{rng.integers(1900, 2100)}-{number(2)}-{number(2)}", f"{number(2)}.{number(2)}.{number(4)}",
                    number(rng.integers(1, 13)), f"{number(2)},{number(3)}.{number(2)}", f"v{number(1)}.{number(2)}",
                    "".join(pick(*"0123456789ABCDEF") for _ in range(32)), f"@{name()}", f"{number(1)} at {number(2)}")

    windows, tags = np.zeros((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        kind = int(rng.integers(-2, len(KINDS)))
        before = " ".join(word() for _ in range(rng.integers(0, 12))) + pick(" ", " ", ", ", ": ", "\n")
        inner = span(kind) if kind >= 0 else look_alike()
        text = before + inner + pick(" ", ". ", ", ", "\n") + " ".join(word() for _ in range(14))
        shift = int(rng.integers(0, max(1, min(len(before), len(before) + len(inner) - WINDOW + 20))))
        tag = np.zeros(len(text), np.int64)
        if kind >= 0:
            tag[len(before):len(before) + len(inner)] = 2 + 2 * kind
            tag[len(before)] = 1 + 2 * kind
        part = symbols(text)[shift:shift + WINDOW]
        windows[row, :len(part)], tags[row, :len(part)] = part, tag[shift:shift + WINDOW]
    return windows, tags


@lru_cache(maxsize=1)
def trained_tagger(examples: int = 4000) -> sequence_tagger.Model:
    """The tagger, trained once per process on the driver (some seconds)."""
    return sequence_tagger.fit(*labelled_windows(examples), 98, TAGS)


def _plausible(kind: int, text: str) -> bool:
    """Whether a span the tagger proposes has what its kind needs."""
    digits = len(_digits(text))
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+ ?(?:@|[\[(]at[\])]) ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+", text, re.I))
    if kind == 2:
        return bool(SHORT_CARD.fullmatch(_digits(text))) and luhn(_digits(text))
    if kind == 3:
        return bool(NATIONAL.fullmatch(text)) and 8 <= digits <= 12
    return False     # the rule for IP addresses leaves none out


def tagged_spans(texts: list[str], model: sequence_tagger.Model) -> list[list[Span]]:
    """Spans by the tagger.  Windows start every ``STRIDE`` characters; those
    without a digit, an @ or a word for it hold no kind and are left out."""
    places, windows = [], []
    for row, text in enumerate(texts):
        starts = sorted({s for m in CUE.finditer(text) for s in (
            m.start() // STRIDE * STRIDE, (m.start() // STRIDE - 1) * STRIDE)})
        for start in starts:
            part = symbols(text[max(0, start):start + WINDOW])
            window = np.zeros(WINDOW, np.int64)
            window[WINDOW - len(part) if start < 0 else 0:][:len(part)] = part
            places.append((row, start))
            windows.append(window)
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    tags, margin = sequence_tagger.decode(model, np.stack(windows)), (WINDOW - STRIDE) // 2
    joined: dict[int, dict[int, int]] = {}
    for i, (row, start) in enumerate(places):
        here = joined.setdefault(row, {})
        before = i and places[i - 1] == (row, start - STRIDE)
        after = i + 1 < len(places) and places[i + 1] == (row, start + STRIDE)
        for at in range(margin if before else 0, WINDOW - margin if after else WINDOW):
            if tags[i, at]:
                here[start + at] = int(tags[i, at])
    for row, here in joined.items():
        open_kind, first, last = -1, 0, -2
        for at in [*sorted(here), len(texts[row]) + 2]:
            tag = here.get(at, 0)
            if open_kind >= 0 and (at != last + 1 or tag != 2 + 2 * open_kind):
                around = texts[row][max(0, first - 1):first] + texts[row][last + 1:last + 2]
                if _plausible(open_kind, texts[row][first:last + 1]) and not (open_kind > 1 and re.search("[0-9]", around)):
                    found[row].append((open_kind, first, last + 1))
                open_kind = -1
            if tag % 2:
                open_kind, first = (tag - 1) // 2, at
            last = at
    return found


def all_spans(texts: list[str], model: sequence_tagger.Model) -> list[tuple[list[Span], list[Span]]]:
    """For each text its spans by rule, and these with those of the tagger that
    overlap none of them."""
    out = []
    for text, more in zip(texts, tagged_spans(texts, model)):
        base = rule_spans(text)
        new = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        out.append((base, sorted(base + new)))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns ``doc_id``, the number of spans by rule of each kind (``n_email,
    n_ip, n_card, n_phone``), ``base_sha256`` of their list and ``spans``, the
    list with the tagger's additions: ``kind:start:end``, ends exclusive, in
    code points, by kind and start.  A null or empty text has none.
    """
    model = trained_tagger()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, (base, spans) in zip(batch["doc_id"], all_spans([t or "" for t in batch["text"]], model)):
                kinds = [k for k, _, _ in base]
                rows.append((doc_id, *(kinds.count(k) for k in range(len(KINDS))),
                             hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans the first one names the whole stretch."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` (where
    there is such a column) set to the new length; all columns kept."""
    model, schema = trained_tagger(), docs.schema

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            spans = all_spans([t or "" for t in batch["text"]], model)
            yield batch.assign(text=[t if t is None else redact(t, s) for t, (_, s) in zip(batch["text"], spans)])

    out = docs.mapInPandas(replace, schema)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", changed.cast(schema["n_chars"].dataType))
    return out


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(read_corpus(spark, data_dir, "documents"))
