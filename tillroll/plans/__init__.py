"""The analyses: pure functions from input DataFrames to a lazy result DataFrame.

Queries with an exact definition ship the DuckDB SQL they must agree with as
``<query>.sql`` in this folder (see ``tillroll.reference``).
"""

from tillroll.reference import has_reference_sql, reference_sql

__all__ = ["has_reference_sql", "reference_sql"]
