"""Table sources: a name-to-path registry, lazy loading and file audits."""

from relscope.sources.registry import (
    RELEVANCE_TABLES,
    TableRegistry,
)

__all__ = [
    "RELEVANCE_TABLES",
    "TableRegistry",
]
