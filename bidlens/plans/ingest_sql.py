"""Reference SQL for the ingestion jobs, for checking them in tests (DuckDB).

The number of fields of a line split at commas with the line length as the
limit is the smaller of (commas + 1) and the length, and 1 for an empty line.
"""

from bidlens.functions.coerce import _DIGITS_FROM, _DIGITS_TO
from bidlens.schema import AD_LOG_FIELDS
from bidlens.schema import FIELD_INDEX as _INDEX
from bidlens.schema import NUMERIC_FIELDS

FIELD_COUNT_SQL = "CAST(least(len(string_split(value, ',')), greatest(length(value), 1)) AS INTEGER)"

REJECTED_LINES_SQL = f"""
SELECT line_no, file_name, value, {FIELD_COUNT_SQL} AS field_count
FROM ad_lines WHERE {FIELD_COUNT_SQL} < 85
"""

SUMMARY_BY_FILE_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE {FIELD_COUNT_SQL} >= 85) AS kept_lines,
  count(*) FILTER (WHERE {FIELD_COUNT_SQL} < 85) AS dropped_lines,
  min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM ad_lines GROUP BY file_name
"""

# Kept lines with their fields (1-based list in DuckDB).
KEPT_LINES_SQL = f"""
SELECT line_no, arrived_at, string_split(value, ',') AS f FROM ad_lines WHERE {FIELD_COUNT_SQL} >= 85
"""

_INT_OK = (
    "(regexp_full_match({t}, '[+-]?\\p{{Nd}}+') AND "
    f"TRY_CAST(translate({{t}}, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS INTEGER) IS NOT NULL)"
)
_TRIMMED = "regexp_replace({t}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DOUBLE_OK = (
    "regexp_full_match(" + _TRIMMED + ", "
    "'[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    "|(0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))')"
)


def _audit_row(index: int, name: str, kind: str) -> str:
    t = f"f[{index + 1}]"
    ok = (_INT_OK if kind == "int" else _DOUBLE_OK).format(t=t)
    return (
        f"SELECT '{name}' AS column_name, '{kind}' AS column_type, "
        f"count(*) FILTER (WHERE {t} = '') AS empty_values, "
        f"count(*) FILTER (WHERE {t} <> '' AND NOT {ok}) AS bad_values FROM kept"
    )


COERCION_AUDIT_SQL = (
    f"WITH kept AS ({KEPT_LINES_SQL})\n"
    + "\nUNION ALL\n".join(_audit_row(_INDEX[name], name, kind) for name, kind in NUMERIC_FIELDS)
)


def _int_field(name: str) -> str:
    t = f"f[{_INDEX[name] + 1}]"
    return (
        f"CASE WHEN {_INT_OK.format(t=t)} THEN "
        f"TRY_CAST(translate({t}, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS INTEGER) ELSE 0 END"
    )


UNDEFINED_AUCTIONS_SQL = f"""
SELECT line_no, sessionid, iswin, adorderid FROM (
  SELECT line_no, f[1] AS sessionid,
    {_int_field('iseffective')} AS iseffective, {_int_field('isbilling')} AS isbilling,
    {_int_field('isbid')} AS isbid, {_int_field('iswin')} AS iswin, {_int_field('adorderid')} AS adorderid
  FROM ({KEPT_LINES_SQL})
) t
WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND (iswin NOT IN (0, 1) OR (iswin = 1 AND adorderid <> 1))
"""

LATE_LINES_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS arrival_day, count(*) AS kept_lines,
  count(delay) AS dated_lines,
  count(*) FILTER (WHERE delay > 86400000000) AS late_lines,
  CAST(max(floor(delay / 1000000)) AS BIGINT) AS max_delay_seconds
FROM (
  SELECT arrived_at,
    epoch_us(arrived_at) - epoch_us(CASE WHEN regexp_full_match(f[12],
        '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}) [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime(replace(substr(f[12], 1, 10), '/', '-') || substr(f[12], 11), '%Y-%m-%d %H:%M:%S') END)
      AS delay
  FROM ({KEPT_LINES_SQL})
) t
GROUP BY arrival_day
"""


def _typed_field(name: str, kind: str) -> str:
    """One field of a kept line, typed as ingestion types it."""
    t = f"f[{_INDEX[name] + 1}]"
    if kind == "string":
        value = t
    elif kind == "int":
        value = _int_field(name)
    else:
        trimmed = _TRIMMED.format(t=t)
        value = (
            f"CASE WHEN {_DOUBLE_OK.format(t=t)} "
            f"THEN coalesce(TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END"
        )
    return f'{value} AS "{name}"'


_TYPED = ",\n  ".join(_typed_field(name, kind) for name, kind in AD_LOG_FIELDS)
_KEPT_SPLIT = f"SELECT line_no, string_split(value, ',') AS f FROM ad_lines WHERE {FIELD_COUNT_SQL} >= 85"

# Every kept line as a typed 85-column record, with its line number.
TYPED_LINES_SQL = f"SELECT line_no,\n  {_TYPED}\nFROM ({_KEPT_SPLIT})"

# The typed event table that ingestion writes.
INGESTED_EVENTS_SQL = f"SELECT\n  {_TYPED}\nFROM ({_KEPT_SPLIT})"

COERCED_INTS_SQL = "SELECT line_no, " + ", ".join(
    _typed_field(n, k) for n, k in AD_LOG_FIELDS if k == "int"
) + f" FROM ({_KEPT_SPLIT})"

COERCED_DOUBLES_SQL = "SELECT line_no, " + ", ".join(
    _typed_field(n, k) for n, k in AD_LOG_FIELDS if k == "double"
) + f" FROM ({_KEPT_SPLIT})"
