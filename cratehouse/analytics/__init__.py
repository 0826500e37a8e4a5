"""Analyses beyond the dashboard: extracts, drill-downs, audits, customer behaviour and market baskets.

As in ``reports``, each analysis is a function that takes a ``Star`` or DataFrames, and its ``run_`` wrapper takes a
SparkSession and a data directory.
"""
