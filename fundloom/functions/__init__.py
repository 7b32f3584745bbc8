"""Spark SQL expression builders for strings, dates and exact arithmetic.

Each builder takes and returns SQL strings. These need no SparkSession, so cleaning rules and table
constraints can be declared at module level, and they compile to built-in expressions only.
"""
