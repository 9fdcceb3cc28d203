"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, datetime

from chandlery.functions.sql import floor_div, full_match

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
MICROS_PER_MS = 1000

# 9999-12-31 23:59:59.999 UTC.
LAST_EPOCH_MS = 253_402_300_799_999

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A time without a zone is taken to be UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def timestamp_literal(moment: datetime) -> str:
    """A timestamp literal."""
    return f"TIMESTAMP_LTZ '{as_utc(moment).isoformat()}'"


def from_epoch_ms(ms: str) -> str:
    """Epoch milliseconds as a timestamp; null outside the years 1970 to 9999."""
    return f"timestamp_millis(IF({ms} BETWEEN 0 AND {LAST_EPOCH_MS}, {ms}, NULL))"


def ms_between(earlier: str, later: str) -> str:
    """The difference of two timestamps, each taken as epoch milliseconds."""
    return f"(unix_millis({later}) - unix_millis({earlier}))"


def slot(timestamp: str, length_ms: int) -> str:
    """The number of the fixed-length stretch of time, counted from 1970, that holds a time."""
    return floor_div(f"unix_millis({timestamp})", length_ms)


def floor_timestamp(timestamp: str, length_ms: int) -> str:
    """A timestamp rounded down to a multiple of a length."""
    return f"timestamp_millis({slot(timestamp, length_ms)} * {length_ms})"


def epoch_day_to_date(epoch_day: str) -> str:
    """The date of a day counted from 1970-01-01."""
    return f"date_from_unix_date(int({epoch_day}))"


def epoch_ms_to_date(ms: str) -> str:
    """The UTC date of epoch milliseconds."""
    return epoch_day_to_date(floor_div(ms, DAY_MS))


def utc_date(timestamp: str) -> str:
    """The UTC date of a timestamp."""
    return epoch_day_to_date(slot(timestamp, DAY_MS))


def utc_wall_time(timestamp: str) -> str:
    """What a UTC clock shows at a timestamp, as a time without a zone."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"


def utc_hour(timestamp: str) -> str:
    """The UTC hour of the day, from 0 to 23."""
    return f"int(pmod({slot(timestamp, HOUR_MS)}, 24))"


def midnight_ms(date: str) -> str:
    """The first millisecond of a UTC date."""
    return f"(bigint(unix_date({date})) * {DAY_MS})"


def parse_iso_date(text: str) -> str:
    """A real day, in year 1 or later, written exactly YYYY-MM-DD; otherwise null."""
    return f"IF({full_match(text, '(?!0000)' + ISO_DATE_PATTERN)}, try_cast({text} AS date), NULL)"
