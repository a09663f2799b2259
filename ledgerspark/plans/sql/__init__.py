"""Plain-SQL statements of what the jobs compute, for cross-checking them.

Each ``<job>.sql`` states one job's result in standard SQL over the raw
tables, written independently of the DataFrame plan (``EXISTS`` probes and
self-joins where the plan uses aggregates and windows). Files starting with
``_`` are shared fragments, inserted where a statement names them in braces.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Period test of the fraud statistics per statement: six months, or all history.
_PERIODS = {
    "fraud_report": "day >= DATE '2023-12-31'",
    "fraud_report_fan_out": "day >= DATE '2023-12-31'",
    "fraud_report_lifetime": "TRUE",
    "customer_profile": "day >= DATE '2023-12-31'",
}


def _fragment(name: str) -> str:
    return (_HERE / f"_{name}.sql").read_text().split("\n", 1)[1].strip()


def statement(name: str) -> str:
    """The SQL statement for job ``name`` with its shared fragments filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    parts = {"ledger": _fragment("ledger"), "decisions": _fragment("decisions")}
    if "{signals}" in text:
        parts["signals"] = _fragment("fraud_signals").replace(
            "{in_period}", _PERIODS.get(name, "TRUE"))
    for key, value in parts.items():
        text = text.replace("{" + key + "}", value)
    return text


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
