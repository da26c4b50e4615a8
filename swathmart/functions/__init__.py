"""Column expressions shared by the operators, using only Spark built-in functions.

A `str` argument is a column name or a SQL expression. User input and data values are never
interpolated into SQL; they are passed as literal columns.
"""
