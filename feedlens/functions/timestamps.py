"""Event-time parsing of landed text timestamps.

Exports carry event times in several textual forms.  Each accepted form is
guarded by an anchored pattern (so the whole text must have the form) and
parsed with Spark's strict datetime parser, which rejects impossible dates
such as 2026-02-30.  Naive forms are read as UTC (the session zone is pinned
to UTC by the jobs); forms with an offset are converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (anchored shape, Spark datetime pattern) for every accepted event-time form.
EVENT_TIME_FORMS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ssXXX"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ssXXX"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", "yyyy/MM/dd HH:mm"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
]

# Tweet style, always in UTC: English weekday, month name, day, time, offset, year.
# Spark's parser does not accept the weekday field, so it is checked by the
# pattern and cut off before parsing.
TWEET_TIME_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4})$"
)
TWEET_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tweet_time(c: Column | str) -> Column:
    """UTC instant of 'EEE MMM dd HH:mm:ss +0000 yyyy', else NULL."""
    t = _col(c)
    rest = F.regexp_extract(t, TWEET_TIME_SHAPE, 2)
    return F.when(
        t.rlike(TWEET_TIME_SHAPE), F.try_to_timestamp(rest, F.lit(TWEET_TIME_PATTERN))
    )


def parse_event_time(c: Column | str) -> Column:
    """UTC instant of a text in any accepted form; NULL for anything else."""
    t = _col(c)
    parsed = [
        F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(pattern)))
        for shape, pattern in EVENT_TIME_FORMS
    ]
    return F.coalesce(*parsed, parse_tweet_time(t))


def epoch_to_timestamp(c: Column | str, unit: str) -> Column:
    """Timestamp from an epoch number in ``'ms'`` or ``'s'``."""
    if unit == "ms":
        return F.timestamp_millis(_col(c).cast("long"))
    if unit == "s":
        return F.timestamp_seconds(_col(c))
    raise ValueError("unit must be 'ms' or 's'")
