"""Predefined queries over a directory of input tables, each a function of ``(spark, folder)``.

Queries that persist state accept an ``output`` path. If it is omitted, they start from scratch in
shared storage. Rerunning with the same path resumes from the saved state.

Each module has a companion ``_sql`` module with the equivalent queries in DuckDB SQL.
"""
