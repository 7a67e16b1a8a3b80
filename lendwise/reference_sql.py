"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each ``.sql`` file sits beside the module whose result it states.  A file may
begin with ``-- uses: a b`` naming other files it reads as relations; the
loader puts those in front as ``WITH`` clauses.  The SQL reads the raw tables
``food_orders``, ``shop_locations`` and ``order_reviews`` under those names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE / "sources", _HERE / "operators")

# Query name -> SQL file stating its result.
REFERENCE_FILES = {
    "read_orders": "typed_orders",
    "order_rejects": "order_rejects",
    "fraud_model_run": "fraud_model_run",
    "faked_rate": "faked_rate",
    "canonical_shop_name": "canonical_shop_name",
    "shops_missing_location": "shops_missing_location",
    "shop_duration": "shop_duration",
    "access_model_run": "access_model_run",
    "warning_model_run": "warning_model_run",
    "yearly_day_average_sales": "yearly_day_average_sales",
    "monthly_sales": "monthly_sales",
    "credit_model_run": "credit_model_run",
    "fraud_indicator_summary": "fraud_indicator_summary",
    "latest_review_verdicts": "latest_review_verdicts",
    "duplicate_order_ids": "duplicate_order_ids",
}


def _path(name: str) -> Path:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    return first.split(":", 1)[1].split() if first.startswith("-- uses:") else []


def _collect(name: str, seen: dict[str, str]) -> None:
    if name in seen:
        return
    text = _path(name).read_text()
    for dep in _uses(text):
        _collect(dep, seen)
    seen[name] = text


def reference_sql(name: str) -> str:
    """Self-contained SQL of the piece ``name`` with its dependencies as WITH clauses."""
    pieces: dict[str, str] = {}
    _collect(name, pieces)
    body = pieces.pop(name)
    if not pieces:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{text}\n)" for dep, text in pieces.items())
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip()[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{code.lstrip()[5:]}"
    return f"WITH {ctes}\n{code}"


def reference_queries() -> dict[str, str]:
    return {query: reference_sql(piece) for query, piece in REFERENCE_FILES.items()}
