"""The relevance grades and the weights of the quality score."""

from __future__ import annotations

# Relevance grades, in the order the score adds them up:
# Exact, Substitute, Complement, Irrelevant.
LABELS = ("E", "S", "C", "I")

# Full name of each grade code.
LABEL_NAMES = {"E": "Exact", "S": "Substitute", "C": "Complement", "I": "Irrelevant"}

# Business value of each grade in the quality score (per percent of labeled rows).
LABEL_WEIGHTS = {"E": 1.0, "S": 0.8, "C": 0.6, "I": -0.5}
