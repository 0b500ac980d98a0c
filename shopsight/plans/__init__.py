"""The analyses, as functions from DataFrames to a DataFrame.

Each module holds one family of analyses and, beside each analysis, the
DuckDB SQL that states the same result independently for the tests.
"""
