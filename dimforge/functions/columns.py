"""Column expressions shared by the operators.  All are Spark built-ins, so
they stay inside whole-stage code generation; none calls back into Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw event times are text 'YYYY-MM-DD HH:MM:SS' with an optional fraction of
# one to six digits, in UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Tier labels of the cumulative dimensions, best first, and the lower bounds a
# value must strictly exceed to earn them; anything else (NULL too) is 'bad'.
TIER_LABELS = ("star", "good", "average", "bad")
SCORING_BOUNDS = ((20.0, "star"), (15.0, "good"), (10.0, "average"))
QUALITY_BOUNDS = ((8.0, "star"), (7.0, "good"), (6.0, "average"))
DEFAULT_TIER = "bad"

# Absence markers in a box-score comment: did not play, did not dress, not with team.
ABSENCE_TOKENS = ("DNP", "DND", "NWT")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_local(col: str | Column) -> Column:
    """Wall-clock time of an event as ``timestamp_ntz``; NULL when unreadable.

    The text is checked against the exact layout first, then cast; a date
    that does not exist (Feb 30) also gives NULL.  No session time zone is
    involved, so the calendar day equals the day written in the text.
    """
    c = _c(col)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def event_day(col: str | Column) -> Column:
    """Calendar day (UTC) of a raw event time, NULL when unreadable."""
    return F.to_date(event_local(col))


def event_instant(col: str | Column) -> Column:
    """A raw UTC event time as an absolute ``timestamp``; NULL when unreadable."""
    c = _c(col)
    # a cast takes a fraction of the time that parsing by a format does
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def classify(metric: str | Column, bounds: Sequence[tuple[float, str]],
             default: str = DEFAULT_TIER) -> Column:
    """Label of the first bound the metric strictly exceeds; NULL gives ``default``."""
    m = _c(metric)
    expr = None
    for bound, label in bounds:
        expr = (F.when(m > F.lit(bound), F.lit(label)) if expr is None
                else expr.when(m > F.lit(bound), F.lit(label)))
    return expr.otherwise(F.lit(default))


def contains_token(text: str | Column, token: str) -> Column:
    """Case-sensitive substring test; NULL text counts as false."""
    return F.coalesce(_c(text).contains(token), F.lit(False))


def clock_minutes(clock: str | Column) -> Column:
    """Minutes played from clock text as a double.

    'MM:SS' gives MM + SS / 60, a bare number ('7', '12.5') is taken as
    minutes, and anything unreadable or NULL gives NULL.
    """
    c = _c(clock)
    minutes = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("double")
    seconds_text = F.regexp_extract(c, "(?s)^[^:]*:(.*)$", 1)   # a second colon is unreadable
    seconds = seconds_text.try_cast("double")
    has_colon = c.contains(":")
    seconds_ok = (~has_colon) | (seconds_text == F.lit("")) | seconds.isNotNull()
    return F.when(minutes.isNotNull() & seconds_ok,
                  minutes + F.coalesce(F.when(has_colon, seconds), F.lit(0.0)) / F.lit(60.0))


def json_object(**fields: Column) -> Column:
    """A JSON object text with exactly these keys; NULL values become JSON null."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})


def null_safe_differs(cols: Sequence[str], prev_prefix: str = "prev_") -> Column:
    """True when any column differs from its ``prev_`` twin, NULLs compared as values."""
    cond = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
        cond = d if cond is None else (cond | d)
    return cond


def key_text(parts: Sequence[str | Column]) -> Column:
    """Key parts joined by '|', numbers in plain digits and NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(_c(p).cast("string"), F.lit("")) for p in parts])
