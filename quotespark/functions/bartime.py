"""Parsing of the bar provider's start times.

The provider writes a bar's start as local time with its UTC offset,
``YYYY-MM-DD HH:MM:SS+HH:MM`` (or ``-HH:MM``). The same instant can come with
different offsets, so the stored key is the instant (local minus offset).
Any other text, ``NaT``, empty text and NULL do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_START_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
BAR_START_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def parse_bar_start(c: str | Column) -> Column:
    """The instant of a provider bar start, or NULL when the text does not parse.

    The shape is checked first, so a lenient parser cannot accept other forms;
    an impossible calendar value (month 13) also gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(BAR_START_PATTERN), F.try_to_timestamp(c, F.lit(BAR_START_FORMAT)))


def utc_hour(c: str | Column) -> Column:
    """The start of the UTC hour holding the instant."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("hour", c)
