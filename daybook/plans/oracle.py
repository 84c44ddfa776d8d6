"""All reference SQL by report name, for running the same report in DuckDB."""

from __future__ import annotations

from daybook.plans import energy_sql, grid_sql, sales_sql


def oracle_queries() -> dict[str, str]:
    """Report name to DuckDB SQL over the stored tables registered as views."""
    out: dict[str, str] = {}
    for module in (energy_sql, grid_sql, sales_sql):
        out.update(module.QUERIES)
    return out
