"""Reusable ``DataFrame -> DataFrame`` transformations for extracts, loads and reports."""
