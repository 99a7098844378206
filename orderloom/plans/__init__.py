"""Predefined queries: each takes a session and a lake directory, runs one job or report, and returns its result.

Queries never modify the lake. Those that write tables use a new warehouse in the cluster's shared directory,
seeded with copies of the lake's tables, so they are safe trial runs of the job. The `.sql` files next to the queries
specify in DuckDB SQL what they return or estimate; the tests validate each query against its file.
"""
