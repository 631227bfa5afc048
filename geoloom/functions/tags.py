"""Tag-store text (``"key"=>"value","k2"=>"v2"``) to a map column and back.

Keys and values are double-quoted; inside quotes ``\\"`` and ``\\\\`` are escapes, and commas or
``=>`` belong to the text. A key repeated in one row keeps its first value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_Q = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
PAIR = _Q + r"\s*=>\s*" + _Q


def _unescape(c: Column) -> Column:
    return F.regexp_replace(c, r"\\(.)", "$1")


def parse_tags(text) -> Column:
    """Tag text to ``MAP<STRING, STRING>``; NULL text gives an empty map."""
    t = F.col(text) if isinstance(text, str) else text
    t = F.coalesce(t, F.lit(""))
    keys = F.transform(F.regexp_extract_all(t, F.lit(PAIR), 1), _unescape)
    vals = F.transform(F.regexp_extract_all(t, F.lit(PAIR), 2), _unescape)
    pairs = F.zip_with(keys, vals, lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    first = F.filter(pairs, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.map_from_entries(first)


def _escape(c: Column) -> Column:
    return F.regexp_replace(c, r'([\\"])', r"\\$1")


def format_tags(tags) -> Column:
    """Map back to tag text, keys in ascending code-point order, quotes and backslashes escaped."""
    m = F.col(tags) if isinstance(tags, str) else tags
    entries = F.array_sort(F.map_entries(m))
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.lit('"'), _escape(e["key"]), F.lit('"=>"'), _escape(e["value"]), F.lit('"'))), ",")


def tags_json(tags) -> Column:
    """Map as a JSON object text."""
    m = F.col(tags) if isinstance(tags, str) else tags
    return F.to_json(m)


def whole_number(v: Column) -> Column:
    """Whole number from messy text: keep digits and '.', cut at the first '.', parse; '' is NULL."""
    digits = F.split(F.regexp_replace(v, r"[^0-9.]", ""), r"\.").getItem(0)
    return F.when(digits != "", digits.try_cast("int"))
