"""Predefined jobs over a folder of the project's tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs write any output to ``out`` or a new path in the shared folder, and never modify the input tables.
Each module has a matching ``<module>_sql`` with equivalent DuckDB queries; the tests compare their results.
"""
