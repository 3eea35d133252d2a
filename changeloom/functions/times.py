"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# First and last epoch millisecond of the years 1 to 9999.
_MIN_EPOCH_MILLIS = -62135596800000
_MAX_EPOCH_MILLIS = 253402300799999


def valid_millis(millis: str) -> str:
    """Return SQL that replaces epoch milliseconds outside the years 1 to 9999 with null."""
    return f"IF({millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}, {millis}, NULL)"


def from_millis(millis: str) -> str:
    """Return SQL that converts valid epoch milliseconds to a timestamp."""
    return f"({_EPOCH} + ({millis}) * INTERVAL '0.001' SECOND)"


def period_start(millis: str, minutes: int) -> str:
    """Return SQL for the start of the tumbling window of ``minutes`` that contains the epoch milliseconds."""
    return from_millis(f"{millis} - pmod({millis}, {minutes * 60_000})")


def to_micros(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch microseconds."""
    return f"CAST({_epoch_seconds(timestamp)} * 1000000 AS BIGINT)"


def to_millis(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounded down."""
    return f"CAST(floor({_epoch_seconds(timestamp)} * 1000) AS BIGINT)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of whole seconds elapsed from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def _epoch_seconds(timestamp: str) -> str:
    return f"CAST({timestamp} - {_EPOCH} AS DECIMAL(19, 6))"
