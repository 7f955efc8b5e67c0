"""Column-level functions shared by the operators (all built-in Spark SQL)."""

from relscope.functions.text import (
    WHITESPACE,
    label_name,
    normalize_query,
    stringify,
    terms,
    text_length,
)
from relscope.functions.labels import LABEL_NAMES, LABEL_WEIGHTS, LABELS

__all__ = [
    "WHITESPACE",
    "LABELS",
    "LABEL_NAMES",
    "LABEL_WEIGHTS",
    "label_name",
    "normalize_query",
    "stringify",
    "terms",
    "text_length",
]
