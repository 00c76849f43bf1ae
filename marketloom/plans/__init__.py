"""The jobs, by area.

In each area the modules turn DataFrames into DataFrames, and ``queries`` binds them to a data
folder. ``sql`` holds independent DuckDB statements of the same results, which the tests compare with.
"""
