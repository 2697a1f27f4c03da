"""Schedules as column arithmetic.

A schedule is a sorted, endless series of ticks. Each tick has an integer index, and
the interval of tick ``k`` is the half-open range ``[tick(k), tick(k + 1))``. Every
schedule provides two column expressions:

* ``floor_index(ts)``: the index of the latest tick at or before ``ts``;
* ``tick_time(k)``: the instant of tick ``k``.

Both are plain arithmetic on microseconds since the epoch, so assigning rows to
intervals is a narrow projection (no join against a calendar table) and grouping by the
index is an ordinary aggregate with map-side combine. Listing ticks between two
instants is an integer range, see :func:`sparkmart.operators.relational.explode_range`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
# 1970-01-05, the first Monday after the epoch, anchors weekly schedules.
EPOCH_MONDAY_MICROS = 4 * MICROS_PER_DAY
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _floor_div(x: Column, d: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


class Schedule:
    """Base class; subclasses define the two expressions."""

    def floor_index(self, ts: Column) -> Column:
        raise NotImplementedError

    def tick_time(self, k: Column) -> Column:
        raise NotImplementedError

    def ceil_index(self, ts: Column) -> Column:
        """Index of the earliest tick at or after ``ts``."""
        return self.floor_index(ts - F.expr("INTERVAL 1 MICROSECOND")) + F.lit(1)

    def window_start(self, ts: Column) -> Column:
        return self.tick_time(self.floor_index(ts))

    def window_end(self, ts: Column) -> Column:
        return self.tick_time(self.floor_index(ts) + F.lit(1))


@dataclass(frozen=True)
class Every(Schedule):
    """Ticks every ``period`` microseconds, shifted ``offset`` microseconds from the epoch.

    ``Every.minutes(1)`` is '* * * * *'; ``Every.daily(2, 30)`` is daily at 02:30 UTC.
    """

    period: int
    offset: int = 0

    @staticmethod
    def minutes(n: int = 1) -> "Every":
        return Every(n * MICROS_PER_MINUTE)

    @staticmethod
    def daily(hour: int = 0, minute: int = 0) -> "Every":
        return Every(MICROS_PER_DAY, hour * MICROS_PER_HOUR + minute * MICROS_PER_MINUTE)

    def floor_index(self, ts: Column) -> Column:
        return _floor_div(_micros(ts) - F.lit(self.offset), self.period)

    def tick_time(self, k: Column) -> Column:
        return F.timestamp_micros(k.cast("bigint") * F.lit(self.period) + F.lit(self.offset))


@dataclass(frozen=True)
class Weekly(Schedule):
    """A fixed set of ticks repeated every week, in UTC.

    ``ticks`` holds (weekday, hour, minute) triples, e.g. Fridays at 09:15, 11:15, ...
    21:15 for '15 9-21/2 * * fri'. The interval of the last tick of a week lasts until
    the first tick of the next week.
    """

    ticks: tuple[tuple[str, int, int], ...]

    @staticmethod
    def on(weekday: str, hours: range | list[int], minute: int = 0) -> "Weekly":
        return Weekly(tuple((weekday, h, minute) for h in hours))

    def _offsets(self) -> list[int]:
        offs = sorted(
            WEEKDAYS.index(d) * MICROS_PER_DAY + h * MICROS_PER_HOUR + m * MICROS_PER_MINUTE
            for d, h, m in self.ticks
        )
        if not offs or len(set(offs)) != len(offs):
            raise ValueError("a weekly schedule needs distinct ticks")
        return offs

    def floor_index(self, ts: Column) -> Column:
        offs = self._offsets()
        n = len(offs)
        since = _micros(ts) - F.lit(EPOCH_MONDAY_MICROS)
        week = _floor_div(since, MICROS_PER_WEEK)
        pos = F.pmod(since, F.lit(MICROS_PER_WEEK))
        # Position of the latest tick of this week at or before ``pos``; -1 means the
        # last tick of the previous week.
        slot = F.lit(-1)
        for j, off in enumerate(offs):
            slot = F.when(pos >= F.lit(off), F.lit(j)).otherwise(slot)
        return week * F.lit(n) + slot

    def tick_time(self, k: Column) -> Column:
        offs = self._offsets()
        n = len(offs)
        k = k.cast("bigint")
        week = _floor_div(k, n)
        slot = F.pmod(k, F.lit(n))
        off = F.element_at(F.array(*[F.lit(o) for o in offs]), (slot + F.lit(1)).cast("int"))
        return F.timestamp_micros(F.lit(EPOCH_MONDAY_MICROS) + week * F.lit(MICROS_PER_WEEK) + off)


@dataclass(frozen=True)
class DailyInZone(Schedule):
    """Daily at a wall-clock time in a named zone, following its daylight-saving rules.

    For a zone without daylight saving this equals ``Every.daily`` at the UTC time of
    that wall clock: 07:00 Asia/Jakarta is 00:00 UTC.
    """

    hour: int
    minute: int
    zone: str

    def _shift(self) -> int:
        return self.hour * MICROS_PER_HOUR + self.minute * MICROS_PER_MINUTE

    def floor_index(self, ts: Column) -> Column:
        # from_utc_timestamp moves the instant by the zone's offset, so its epoch
        # microseconds spell the local wall-clock time.
        local_micros = _micros(F.from_utc_timestamp(ts, self.zone))
        return _floor_div(local_micros - F.lit(self._shift()), MICROS_PER_DAY)

    def tick_time(self, k: Column) -> Column:
        local = F.timestamp_micros(k.cast("bigint") * F.lit(MICROS_PER_DAY) + F.lit(self._shift()))
        return F.to_utc_timestamp(local, self.zone)


def schedule_for_prefix(dag_id: Column, rules, fn: str, arg: Column) -> Column:
    """Apply ``fn`` ('floor_index', 'tick_time' or 'ceil_index') of the schedule whose
    prefix starts ``dag_id``; NULL when no rule matches.

    ``rules`` is a sequence of (dag_id prefix, schedule) pairs, tried in order.
    """
    out = None
    for prefix, schedule in rules:
        expr = getattr(schedule, fn)(arg)
        cond = dag_id.startswith(prefix)
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out if out is not None else F.lit(None)
