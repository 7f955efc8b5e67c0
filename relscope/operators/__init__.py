"""Analytic operators: profiling, labels, search queries, overlap and integrity."""
