"""Metadata carried in a staged file's key.

A key reads ``<dir>/<any>_<file type>_<dataset type>_<yyyyMMdd>_<tail>``.
Tokens are counted from the right after trailing underscores are dropped,
so directory names are part of the leftmost token and a key with too few
tokens gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_token(key: Column | str, k: int) -> Column:
    """The k-th ``_``-separated token of ``key`` counted from the right.

    Built from ``rtrim`` and ``substring_index`` rather than a regular
    expression, since it runs once per feed line.
    """
    s = F.rtrim(_col(key), F.lit("_"))
    separators = F.length(s) - F.length(F.replace(s, F.lit("_"), F.lit("")))
    token = F.substring_index(F.substring_index(s, "_", -k), "_", 1)
    return F.when(separators >= k - 1, token)


def date_token(key: Column | str) -> Column:
    """Token -2: the feed date as written, ``yyyyMMdd`` when well formed."""
    return key_token(key, 2)


def dataset_type_token(key: Column | str) -> Column:
    """Token -3: ``Cookie`` for cookie feeds, anything else means devices."""
    return key_token(key, 3)


def file_type_token(key: Column | str) -> Column:
    """Token -4: the file type (``incr`` for incremental files)."""
    return key_token(key, 4)


def strict_date(token: Column | str) -> Column:
    """``yyyyMMdd`` text as a date: exactly eight digits forming a real day.

    Anything else (``20240231``, ``2024-03-22``, ``202403``, null) is null.
    """
    t = _col(token)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def feed_date(key: Column | str) -> Column:
    """The feed date of a staged key as a date, null when not valid."""
    return strict_date(date_token(key))


def feed_date_text(key: Column | str) -> Column:
    """The feed date of a staged key as ``yyyy-MM-dd`` text."""
    return F.date_format(feed_date(key), "yyyy-MM-dd")
