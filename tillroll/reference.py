"""Reference SQL shipped beside the code of each query.

A query with an exact definition has ``<query>.sql`` next to the module that computes it
(in ``plans``, ``sources`` or ``streaming``): DuckDB SQL over the tables of a data set,
registered under their own names, stating the rows the query must return.  Tests run both
and compare them.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tillroll.plans", "tillroll.plans.blocks", "tillroll.sources", "tillroll.streaming")


def _find(name: str):
    for package in PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate
    return None


def has_reference_sql(name: str) -> bool:
    return _find(name) is not None


def reference_sql(name: str) -> str:
    found = _find(name)
    if found is None:
        raise KeyError(f"no reference SQL for {name}")
    return found.read_text()
