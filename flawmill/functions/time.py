"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


@dataclass(frozen=True)
class ReportWindow:
    """Lookback window starting ``days`` days before ``as_of``.

    There is no upper bound, so rows with future timestamps caused by clock skew are still included.
    Reports show each timestamp in both UTC and the local time of ``zone`` (Korea Standard Time by default).
    """

    as_of: datetime
    days: int = 30
    zone: str = "+09:00"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    @property
    def start(self) -> datetime:
        return self.as_of.astimezone(timezone.utc) - timedelta(days=self.days)

    def covers(self, time_column: str) -> Column:
        return F.col(time_column) >= F.lit(self.start)

    def covers_date(self, date_column: str) -> Column:
        return F.col(date_column) >= F.lit(self.start.date())

    def hours_ago(self, hours: int) -> Column:
        return F.lit(self.as_of.astimezone(timezone.utc) - timedelta(hours=hours))

    def local(self, timestamp: Column | str) -> Column:
        return F.from_utc_timestamp(timestamp, self.zone)

    def both_zones(self, timestamp: Column, name: str) -> list[Column]:
        """Return the timestamp as UTC and local time columns named ``<name>_utc`` and ``<name>_kst``."""
        return [
            timestamp.alias(f"{name}_utc"),
            self.local(timestamp).alias(f"{name}_kst"),
        ]

    def generated_at(self) -> list[Column]:
        return self.both_zones(F.lit(self.as_of), "generated_at")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    with_seconds = F.regexp_replace(text, f"({_DATETIME_PATTERN})(?!:)", "$1:00")
    with_offset = F.concat(
        with_seconds, F.when(text.rlike(rf"{_UTC_OFFSET_PATTERN}\z"), "").otherwise("Z")
    )
    return F.when(
        text.rlike(rf"{_DATETIME_PATTERN}(:\d\d(\.\d+)?)?{_UTC_OFFSET_PATTERN}?\z"),
        with_offset.try_cast("timestamp"),
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86_400)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, such as ``2026-02-23T00:00:01.000000+00:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    # Unlike date_format, to_csv formats a timestamp_ntz without converting through the session time zone.
    formatted = F.to_csv(
        F.struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return F.concat(formatted, F.lit("+00:00"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, after flooring both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
