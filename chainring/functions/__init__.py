"""Scalar column functions. Like Spark's built-in functions, they take columns or column names and return a column.

None of them depends on the session's time zone or ANSI mode.
"""
