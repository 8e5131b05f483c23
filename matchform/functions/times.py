"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`timestampdiff` and `date_trunc` convert through that zone and shift timestamps that fall in a daylight-saving gap.
"""


def elapsed_days(start: str, end: str) -> str:
    """Count whole 24-hour periods from `start` to `end`: Saturday 20:00 to next Saturday 12:30 is 6."""
    return f"bigint(extract(DAY FROM {end} - {start}))"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before `timestamp`."""
    return f"trunc(date({timestamp}), 'week')"


def month_start(timestamp: str) -> str:
    """Return the first day of the month containing `timestamp`."""
    return f"trunc(date({timestamp}), 'month')"


def season_year(timestamp: str) -> str:
    """Return the start year of the July-to-June season containing `timestamp`."""
    return f"(year({timestamp}) - int(month({timestamp}) < 7))"


def time_slot(timestamp: str, hours: int) -> str:
    """Return the index of the tumbling window of length `hours` that contains `timestamp`."""
    return f"floor((24L * unix_date(date({timestamp})) + hour({timestamp})) / {hours})"
