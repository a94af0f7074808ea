"""Splitting raw log and dictionary lines into fields.

A line is split at every separator into at most as many fields as it has
characters, the last field keeping the rest. Trailing empty fields are kept,
quotes are ordinary characters, and an empty line has one empty field. So a
line of exactly 84 commas has 84 fields, not 85.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, separator: str = ",") -> Column:
    """Array of the fields of a line, split with the line length as the limit."""
    v = _col(value)
    return F.split(v, re.escape(separator), F.length(v))


def field_count(value: Column | str, separator: str = ",") -> Column:
    """Number of fields of a line under the same rule, as an int."""
    return F.size(split_fields(value, separator)).cast("int")
