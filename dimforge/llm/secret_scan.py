"""Find secrets in texts: fixed rules, and weak candidates linked by their company.

Three rules find what gives itself away: values assigned to names such as
``token``, access key ids and long hexadecimal keys.  An account name, a random
looking string or an address alone proves nothing; such a weak candidate is
reported only when the parts that complete a credential stand close by.  Every
access identifier opens a scope around itself, and an interval join finds the
secrets and endpoints inside it.  Parts are dealt into bins of their position,
so a text full of candidates is spread over many keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_corpus, written

REACH = 200      # characters on both sides of an identifier that its scope covers
CHUNK = 256      # matches that are placed together

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
# Patterns by kind.  Those of the rules come first; a rule's match must have so
# many characters, in its value if it is an assignment.
RULES = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)" + VALUE + "([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}
ASSIGNED = 8
WEAK = {
    "account": r"(?i:client_?id|access_?key(?:_?id)?|account|user_?name|user|login)" + VALUE + "[A-Za-z0-9@._-]{3,}+",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+",
    "endpoint": r"(?i:https?|wss?|ftps?|s3|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+",
}
# A text without any of these words, in lower case, has no match of the kind.
CUES = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "account": ("client", "access", "account", "user", "login"),
    "endpoint": ("://",),
}
KINDS = [*RULES, *WEAK]
IDENTIFIERS, SECRETS, ENDPOINTS = ("access", "account"), ("assign", "hex", "key"), ("endpoint",)
SPAN = "struct<start:int,kind:int,end:int>"


def _found(kind: str) -> Column:
    """The texts of all matches of a kind; only texts with a cue are searched."""
    search = F.regexp_extract_all("text", F.lit({**RULES, **WEAK}[kind]), F.lit(0))
    cues = [F.col("lower").contains(cue) for cue in CUES.get(kind, ())]
    return F.when(reduce(Column.__or__, cues), search) if cues else search


def _steps(kind: str) -> Column:
    """Every match of a kind as (step, length, kept): the characters from the
    end of the match before to its own end, its length, and whether it counts."""
    pattern = F.lit({**RULES, **WEAK}[kind])
    steps = F.zip_with(kind, F.split("text", pattern, -1), lambda m, gap: F.struct(
        (F.length(gap) + F.length(m)).alias("step"), F.length(m).alias("length"), F.lit(True).alias("kept")))
    if kind == "assign":
        steps = F.zip_with(steps, F.regexp_extract_all("text", pattern, F.lit(1)), lambda s, value: F.struct(
            s["step"].alias("step"), s["length"].alias("length"), (F.length(value) >= ASSIGNED).alias("kept")))
    return F.when(F.size(kind) > 0, F.filter(steps, lambda s: s["step"].isNotNull()))    # the last gap ends no match


def _placed(kind: str) -> Column:
    """Spans of the kept matches of a kind in code points.  Positions are running totals,
    taken chunk by chunk so that the time grows with the number of matches."""
    none, number = F.array().cast(f"array<{SPAN}>"), F.lit(KINDS.index(kind))

    def place(acc: Column, m: Column) -> Column:
        end = acc["at"] + m["step"]
        span = F.struct((end - m["length"]).alias("start"), number.alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["kept"], F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    def chunk(acc: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(acc["at"].alias("at"), none.alias("spans")), place)
        total = F.aggregate(part, acc["at"], lambda at, m: at + m["step"])
        return F.struct(total.alias("at"), F.array_append(acc["spans"], done["spans"]).alias("spans"))

    matches = f"{kind}_steps"
    size = F.size(matches)
    parts = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / CHUNK).cast("int")),
                        lambda i: F.slice(matches, i * CHUNK + 1, F.lit(CHUNK)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("spans"))
    return F.when(size > 0, F.flatten(F.aggregate(parts, start, chunk)["spans"])).otherwise(none)


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once a row, however often and
    wherever later expressions use them."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _meeting(parts: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """Those of ``parts`` that have one of ``others`` of the same text within
    ``reach`` characters beside them or, with a reach of 0, overlap one."""
    def binned(df: DataFrame, margin: int) -> DataFrame:
        first, last = (F.floor(c / REACH) for c in (F.col("start") - margin, F.col("end") + margin))
        return df.withColumn("bin", F.explode(F.sequence(first, last)))

    a, b = binned(parts, reach).alias("a"), binned(others, 0).alias("b")
    overlap = F.expr("a.start < b.end AND b.start < a.end")
    near = F.expr(f"a.start <= b.end + {reach} AND b.start <= a.end + {reach}") & ~overlap if reach else overlap
    return a.join(b, F.expr("a.doc = b.doc AND a.bin = b.bin") & near, "left_semi").drop("bin").distinct()


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak parts of credentials that others complete.

    ``parts`` has ``doc, start, kind, end``.  An identifier counts with a secret
    in its scope, a secret inside the scope of an identifier, and an endpoint
    inside the scope of an identifier that has a secret.  What overlaps a match
    of the rules is part of that match and left out.
    """
    def of(*kinds: str) -> DataFrame:
        return parts.where(F.col("kind").isin([KINDS.index(k) for k in kinds]))

    complete = _meeting(of(*IDENTIFIERS), of(*SECRETS), REACH)
    found = [complete, _meeting(of(*SECRETS), of(*IDENTIFIERS), REACH), _meeting(of(*ENDPOINTS), complete, REACH)]
    weak = reduce(DataFrame.union, found).where(F.col("kind") >= len(RULES))
    return weak.join(_meeting(weak, of(*RULES), 0), parts.columns, "left_anti")


def secrets_in(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``: ``doc_id``, ``by_rule`` and ``linked``,
    arrays of (start, kind, end) with kinds numbered as in ``KINDS`` and ends
    exclusive, in code points.

    A null or empty text has none.  Rows without an id or with a repeated one
    are searched like all others; other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    first = _once(_once(texts, lower=F.lower("text")), **{k: _found(k) for k in (*RULES, "account")})
    # without an identifier there is no scope to look into
    scoped = reduce(Column.__or__, [F.size(k) > 0 for k in IDENTIFIERS])
    matched = _once(first, **{k: F.when(scoped, _found(k)) for k in WEAK if k != "account"})
    steps = _once(matched.select("doc_id", "text", *KINDS), **{f"{k}_steps": _steps(k) for k in KINDS})
    placed = _once(steps, by_rule=F.concat(*[_placed(k) for k in RULES]), weak=F.concat(*[_placed(k) for k in WEAK]))
    open_ = scoped & reduce(Column.__or__, [F.size(k) > 0 for k in SECRETS]) & (F.size("weak") > 0)
    found = written(placed.select("doc_id", "by_rule", F.when(open_, F.col("weak")).alias("weak"), F.when(
        open_, F.sha2(F.concat_ws("\n", F.col("doc_id").cast("string"), "text"), 256)).alias("doc")), "secret-candidates")
    candidates = found.where(F.col("doc").isNotNull())
    parts = candidates.select("doc", F.inline(F.concat("by_rule", "weak"))).distinct()
    linked = linked_parts(parts).groupBy("doc").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))
    none = F.array().cast(f"array<{SPAN}>")
    return (candidates.join(linked, "doc", "left").select("doc_id", "by_rule", F.coalesce("linked", none).alias("linked"))
            .union(found.where(F.col("doc").isNull()).select("doc_id", "by_rule", none)))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many each rule found (``n_assign,
    n_access, n_hex``), ``base_sha256`` of the list of these, and ``spans``, the
    list with linked candidates (see :func:`secrets_in`)."""
    found = secrets_in(read_corpus(spark, data_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("by_rule", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(k) for k in RULES], F.sha2(_listed(F.col("by_rule")), 256).alias("base_sha256"),
                        _listed(F.concat("by_rule", "linked")).alias("spans"))
