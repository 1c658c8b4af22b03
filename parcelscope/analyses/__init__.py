"""Analyses grouped by subject. Each takes a `Network` and returns a DataFrame.

Each analysis has a `.sql` file of the same name with a reference implementation in plain DuckDB
SQL, using default parameters. The tests compare the two results.
"""
