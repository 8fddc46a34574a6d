"""Sessions: an entity's events grouped by pauses between them.

Events within one time slot as long as the allowed pause always share a
session, so they are reduced to one row per entity and slot before anything is
put in order.  An entity with a third of all events then costs no more than one
row per slot, and only these rows pass through a window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(time: str, pause: dt.timedelta) -> Column:
    """Number of the slot of length ``pause`` that holds a timestamp."""
    return F.floor(F.unix_micros(time) / F.lit(pause // dt.timedelta(microseconds=1)))


def session_starts(slots: DataFrame, keys: Sequence[str], first: str, last: str, pause: dt.timedelta,
                   start_col: str = "session_start") -> DataFrame:
    """Add to each slot row the start of the session it belongs to.

    ``slots`` has one row per entity and slot with the times of its first and
    last event.  A session starts where more than ``pause`` has passed since the
    entity's event before; exactly ``pause`` continues the session.
    """
    in_order = Window.partitionBy(*keys).orderBy(first)
    before = F.lag(last).over(in_order)
    starts = F.when(before.isNull() | (F.col(first) > before + F.lit(pause)), F.col(first))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return slots.withColumn(start_col, starts).withColumn(start_col, F.last(start_col, ignorenulls=True).over(so_far))
