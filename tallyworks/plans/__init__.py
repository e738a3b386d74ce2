"""Predefined queries and reports. Each takes a SparkSession and an input path.

A module ``name`` may have a companion ``name_sql`` with equivalent DuckDB reference queries. Tests compare
the two; the reference SQL never runs in production.
"""
