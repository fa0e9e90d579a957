"""Predefined jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that can be expressed in SQL have an equivalent `*_SQL` constant alongside them; see `shared_sql`.
"""
