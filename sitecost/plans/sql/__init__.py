"""DuckDB statements that state what some jobs return, one file per job.

Each ``<job>.sql`` is a plain SELECT over views named like the ledger tables
(``contracts``, ``contract_items``, ...). They are written independently of
the Spark plans, with exact integer arithmetic wherever a quotient is rounded,
and serve as test oracles: the job and its statement must return the same bag
of rows with the same column types.
"""

from __future__ import annotations

from importlib import resources


# Jobs that keep a result current and end with what another job computes at once.
SAME_RESULT = {
    "report_incremental_upsert": "combined_cost_report",
    "stream_average_price_approved": "average_price_approved",
    "stream_executed_qty": "executed_qty",
}


def statement(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{SAME_RESULT.get(name, name)}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    files = {p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")}
    return sorted(files | set(SAME_RESULT))
