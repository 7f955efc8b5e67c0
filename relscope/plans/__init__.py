"""Composite plans: threshold rules and the reports built from the operators."""
