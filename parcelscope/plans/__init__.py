"""Logical plans shared by several analyses.

Facts join to a station through a chain of foreign keys: attempt, package, route, station. Any of
those keys may be heavily skewed, so wherever counts are sufficient, rows are pre-aggregated by the
join key before each join. Both sides then have one row per key, and the join reuses the
aggregation's shuffle. Use `facts` for results that need row-level data.
"""
