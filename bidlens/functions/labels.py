"""Labels that reports group by.

The label texts are data: they must merge with the same text in the input, so
they are kept in the original language.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label texts: "other", "unknown", "phone" and "tablet".
OTHER = "其他"
UNKNOWN = "未知"
PHONE = "手机"
TABLET = "平板"

# Device type codes and their labels; anything else, NULL included, is OTHER.
DEVICE_LABELS = {1: PHONE, 2: TABLET}
# Client (operating system) codes and their labels; anything else is OTHER.
OS_LABELS = {1: "android", 2: "ios"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_label(code: Column | str, labels: Mapping[int, str], default: str = OTHER) -> Column:
    """Map integer codes to labels; unmapped codes and NULL get ``default``."""
    c = _col(code)
    out = None
    for value, text in labels.items():
        out = F.when(c == value, F.lit(text)) if out is None else out.when(c == value, F.lit(text))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def isp_label(ispname: Column | str = "ispname") -> Column:
    """Carrier name with exactly UNKNOWN folded into OTHER; all else, '' and NULL included, stays."""
    c = _col(ispname)
    return F.when(c == UNKNOWN, F.lit(OTHER)).otherwise(c)


def device_label(devicetype: Column | str = "devicetype") -> Column:
    """1 phone, 2 tablet, anything else (NULL included) other."""
    return code_label(devicetype, DEVICE_LABELS)


def os_label(client: Column | str = "client") -> Column:
    """1 android, 2 ios, anything else (NULL included) other."""
    return code_label(client, OS_LABELS)
