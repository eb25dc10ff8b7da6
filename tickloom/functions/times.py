"""Epoch-millisecond arithmetic, independent of the session time zone."""

import re
import time
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    date_from_unix_date,
    explode,
    explode_outer,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_add,
    try_subtract,
    when,
)

from tickloom.functions.expressions import as_column

SECOND = 1000
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The feed's standard intervals.
POLL_INTERVAL = 5 * SECOND
WINDOW = 2 * MINUTE
LATENESS = 2 * MINUTE
LOOKBACK = 15 * MINUTE

# September 2001. A smaller timestamp was almost certainly written in seconds.
EARLIEST_PLAUSIBLE_MS = 10**12
BEGINNING_OF_TIME = -(2**63)
END_OF_TIME = 2**63 - 1

_UNITS = {"ms": 1, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


class Span(NamedTuple):
    """A time range in epoch milliseconds with inclusive bounds."""

    first_ms: int
    last_ms: int

    @classmethod
    def around(cls, spans: Sequence["Span"]) -> "Span":
        """Return the smallest span that covers all of `spans`."""
        return cls(
            min(span.first_ms for span in spans), max(span.last_ms for span in spans)
        )

    def holds(self, moment: Column | str) -> Column:
        """Check whether the span contains `moment`. Supports predicate pushdown."""
        lower_bound = max(self.first_ms, BEGINNING_OF_TIME)
        upper_bound = min(self.last_ms, END_OF_TIME)
        return (
            as_column(moment).between(lower_bound, upper_bound)
            if lower_bound <= upper_bound
            else lit(False)
        )

    def overlaps(self, other: "Span") -> bool:
        """Check whether the two spans overlap by at least one millisecond."""
        return self.first_ms <= other.last_ms and other.first_ms <= self.last_ms


def in_any_span(moment: Column | str, spans: Sequence[Span]) -> Column:
    """Check whether any span contains `moment`. A balanced OR tree limits expression depth."""
    if len(spans) < 2:
        return spans[0].holds(moment) if spans else lit(False)
    midpoint = len(spans) // 2
    return in_any_span(moment, spans[:midpoint]) | in_any_span(moment, spans[midpoint:])


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def parse_duration(text: str) -> int:
    """Parse a duration such as `500ms`, `5s`, `2m`, `1h` or `7d` into milliseconds."""
    match = re.fullmatch(r"([1-9][0-9]*)(ms|s|m|h|d)", text)
    if not match:
        raise ValueError(
            f"Not a duration: {text!r}. Write one like 500ms, 5s, 2m, 1h or 7d."
        )
    return int(match[1]) * _UNITS[match[2]]


def utc_day_span(start_date: date, end_date: date) -> Span:
    """Return the span covering the UTC days `start_date` through `end_date`, inclusive."""
    epoch = date(1970, 1, 1)
    return Span(
        (start_date - epoch).days * DAY, ((end_date - epoch).days + 1) * DAY - 1
    )


def shift_time(moment: Column | str, offset_ms: int) -> Column:
    """Add `offset_ms` to `moment`, returning null instead of raising on long overflow."""
    return try_add(moment, lit(offset_ms))


def floor_to(moment: Column | str, period_ms: Column | int) -> Column:
    """Round `moment` down to the start of its epoch-aligned period, including before 1970.

    On underflow, the result is clamped to the minimum long value.
    """
    start = try_subtract(moment, pmod(moment, lit(period_ms)))
    return coalesce(start, when(as_column(moment).isNotNull(), BEGINNING_OF_TIME))


def period_end(moment: str, period_ms: int) -> Column:
    """Return the exclusive end of the period containing `moment`, capped at the maximum long."""
    end = try_add(moment, period_ms - pmod(moment, lit(period_ms)))
    return coalesce(end, when(isnotnull(moment), END_OF_TIME))


def ceil_to(moment: Column | str, period_ms: int) -> Column:
    """Round `moment` up to the nearest multiple of `period_ms`."""
    return floor_to(shift_time(moment, period_ms - 1), period_ms)


def explode_overlapping_periods(
    moment: Column | str, duration_ms: int, period_ms: int, and_null: bool = False
) -> Column:
    """Explode into the start of each period that overlaps `[moment, moment + duration_ms]`.

    If `and_null` is set, each input row also produces a row with a null period start.
    """
    first_start = floor_to(moment, period_ms)
    last_start = floor_to(shift_time(moment, duration_ms), period_ms)
    if not and_null:
        return explode(
            sequence(first_start, coalesce(last_start, first_start), lit(period_ms))
        )
    max_start = lit(END_OF_TIME // period_ms * period_ms)
    # The earliest possible period is truncated at the minimum long, so step back from the end.
    period_starts = sequence(
        coalesce(last_start, max_start), first_start, lit(-period_ms)
    )
    return explode_outer(
        concat(array_remove(period_starts, first_start), array(first_start, lit(None)))
    )


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of `moment`, or null outside the years 1 to 9999."""
    epoch_day = (floor_to(moment, DAY) / DAY).cast("int")
    return when(
        utc_day_span(date.min, date.max).holds(moment), date_from_unix_date(epoch_day)
    )
