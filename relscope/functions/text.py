"""Scalar text functions: normalization, lengths and label rendering.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_NAMES

# White space removed from both ends of a normalized query: the Unicode
# white-space code points U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000 (29 in all).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_query(c: Column | str) -> Column:
    """Lower-case by full Unicode rules, then strip outer white space.

    Inner white space is kept and null stays null.  Spark's ``lower`` applies
    the full Unicode case mapping (final sigma, dotted capital I), and
    ``btrim`` with an explicit character set removes tabs, newlines and
    ideographic spaces that plain ``trim`` would keep.
    """
    return F.btrim(F.lower(_col(c)), F.lit(WHITESPACE))


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.length(_col(c))


def stringify(c: Column | str) -> Column:
    """Render a value as text, a null becoming the word ``None``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def label_name(c: Column | str) -> Column:
    """Map a grade code to its full name; other values pass through unchanged."""
    c = _col(c)
    mapped = None
    for code, name in LABEL_NAMES.items():
        mapped = (F if mapped is None else mapped).when(c == F.lit(code), F.lit(name))
    return mapped.otherwise(c)


def terms(c: Column | str) -> Column:
    """The runs of letters, marks and numbers in lower-cased text, in order; null stays null."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
