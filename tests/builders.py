"""Builders for small test tables. All names, tax IDs, phone numbers and addresses in the tests are fictitious."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from growthwatch.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}

ROUTES = [
    {
        "metric": metric,
        "sender": "notices@example.invalid",
        "recipients": ["desk@example.invalid", None, "lead@example.invalid"],
        "subject": f"{metric} went up",
        "title": f"100% <{metric}> & more",
    }
    for metric in ("headcount", "purchases", "sales")
]

_snapshot_ids = count(1)


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to one Parquet file. Omitted columns are null; dates, timestamps and decimals may be strings."""

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in PARSERS:
            values = [
                None if value is None else PARSERS[data_type](str(value))
                for value in values
            ]
        return pa.array(values, ARROW_TYPES[data_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: build_column(name, data_type)
                for name, data_type in SCHEMAS[table].items()
            }
        ),
        path,
    )


def write_source_tables(folder: Path | str, **tables: Sequence[dict] | None) -> str:
    """Write a source directory. Omitted tables are empty, except `alert_routes`; pass None to skip a table."""
    for table, rows in (
        dict.fromkeys(SCHEMAS, ()) | {"alert_routes": ROUTES} | tables
    ).items():
        if rows is not None:
            write_table(Path(folder, f"{table}.parquet"), table, rows)
    return str(folder)


def make_company(company_id: int, tax_id: str | None, **overrides: object) -> dict:
    names = {"short_name": f"Shop {company_id}", "legal_name": f"Shop {company_id} Ltd"}
    return {
        "company_id": company_id,
        "tax_id": tax_id,
        **names,
        "status": "A",
        **overrides,
    }


def make_client(tax_id: str, **overrides: object) -> dict:
    return {"tax_id": tax_id, "phone": "", **overrides}


def staff(company_id: int, size: int) -> list[dict]:
    return [
        {"company_id": company_id, "employee_id": employee_id}
        for employee_id in range(1, size + 1)
    ]


def leave(
    company_id: int, employee_id: int, leave_type: int | None = 8, **overrides: object
) -> dict:
    return {
        "company_id": company_id,
        "employee_id": employee_id,
        "leave_type": leave_type,
        **overrides,
    }


def make_document(
    company_id: int,
    amount: object,
    doc_date: object = "2026-02-10",
    **overrides: object,
) -> dict:
    booked_at = f"{doc_date or '2026-02-10'} 12:00"
    return {
        "company_id": company_id,
        "amount": amount,
        "doc_date": doc_date,
        "booked_at": booked_at,
        **overrides,
    }


def make_snapshot(
    tax_id: str | None, total: object, snapshot_ts: str = "2026-02-10 09:00"
) -> dict:
    return {
        "snapshot_id": next(_snapshot_ids),
        "tax_id": tax_id,
        "total": total,
        "snapshot_ts": snapshot_ts,
    }
