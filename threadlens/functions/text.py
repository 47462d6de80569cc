"""String functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentiment input is cut to this many characters (Unicode code points, so an emoji counts once).
TEXT_LIMIT = 512


def truncate_text(text: Column, limit: int = TEXT_LIMIT) -> Column:
    """The first ``limit`` code points of ``text``; the stored text itself stays whole."""
    return F.substring(text, 1, limit)


def was_truncated(text: Column, limit: int = TEXT_LIMIT) -> Column:
    """True when ``text`` has more than ``limit`` code points, null for null text."""
    return F.length(text) > limit


def profile_text(*parts: Column) -> Column:
    """Fields joined by single spaces with null fields left out: the text a community is searched
    and embedded by (name, title, description)."""
    return F.concat_ws(" ", *parts)
