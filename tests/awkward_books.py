"""Synthetic source tables that cover the edge cases the schemas allow.

Values are sampled from short lists, so ties, exact thresholds, zero sums and duplicate rows are common.
All names, tax IDs and phone numbers are fictitious, and malformed values are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from growthwatch.settings import Period, shift_month
from tests.builders import ROUTES

HOT_COMPANY, HOT_TAX_ID = 58, "11111111000100"
TAX_IDS = [
    *(
        f"{root}{branch:04d}00"
        for root in ("22222222", "33333333", "04444444")
        for branch in (1, 2)
    ),
    *(f"5000000{company}000100" for company in range(8)),
    "22.222.222/0001-00",
    "22222222000100 ",
    "4444444000100",
    "555555550001001",
    "00000000000000",
    "0",
    "１２３",
    "None",
    "",
    " ",
    None,
]
NAMES = [
    " padded ",
    'a "b", c;',
    "A & <B>",
    "line\nbreak",
    "cr\rlf\r\n",
    "back\\slash | 100%",
    "😀",
    "～",
    "",
    None,
]
CITIES = ["Vila", "vila", "Vila ", "São", "São", "😀", "～", "", None]
PHONES = ["", "", "none", "555-01", "555-02", "555-03", "555-03 "]
AMOUNTS = [
    0,
    1,
    20,
    100,
    100,
    120,
    144,
    -100,
    -120,
    "0.01",
    "1.20",
    "119.99",
    "98765432109.87",
    None,
]
MONTHS = Period.parse("2024-12..2026-03").months()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    company_ids = [*range(-1, 45), HOT_COMPANY, 2**63 - 1, -(2**63)]

    def random_company_id() -> int:
        return (
            HOT_COMPANY if rng.random() < 1 / 3 else rng.choice([*company_ids[3:], 999])
        )

    def random_tax_id() -> str | None:
        return HOT_TAX_ID if rng.random() < 1 / 3 else rng.choice(TAX_IDS)

    def random_date() -> date | None:
        if rng.random() < 0.05:
            return rng.choice(
                [None, None, date(26, 2, 3), date(2016, 2, 29), date(2036, 2, 1)]
            )
        month = rng.choice([*MONTHS, date(2026, 1, 1), date(2026, 2, 1)])
        month_end = shift_month(month, 1) - timedelta(days=1)
        return rng.choice([month, month_end - timedelta(days=1), month_end])

    def random_boundary_timestamp(day: date) -> datetime:
        boundary = shift_month(day, rng.choice([0, 0, 0, 1, 1, 2])).replace(
            day=rng.choice([1, 10])
        )
        return datetime(boundary.year, boundary.month, boundary.day) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )

    def generate_documents() -> list[dict]:
        rows = [
            {
                "company_id": random_company_id(),
                "doc_id": rng.choice([1, 2, 3, 4, None]),
                "doc_date": day,
                "amount": rng.choice(AMOUNTS),
                "booked_at": random_boundary_timestamp(
                    day if day and day.replace(day=1) in MONTHS else MONTHS[-2]
                ),
            }
            for day in (random_date() for _ in range(1800))
        ]
        return rows + rng.choices(rows, k=150)

    def generate_snapshots(totals: list, allow_null_key: bool) -> list[dict]:
        rows = [
            {
                "snapshot_id": snapshot_id,
                "tax_id": random_tax_id(),
                "total": rng.choice(totals),
                "snapshot_ts": random_boundary_timestamp(rng.choice(MONTHS)),
            }
            for snapshot_id in rng.sample(range(10_000), 260)
        ]
        excluded_tax_ids = rng.sample(TAX_IDS, 4)
        return [
            row
            for row in rows
            if row["tax_id"] not in excluded_tax_ids
            and (allow_null_key or row["tax_id"] is not None)
        ]

    employee_keys = sorted(
        {(random_company_id(), rng.randint(1, 12)) for _ in range(600)}
    )
    return {
        "companies": [
            {
                "company_id": company_id,
                "tax_id": HOT_TAX_ID if company_id == HOT_COMPANY else random_tax_id(),
                "short_name": rng.choice(NAMES),
                "legal_name": rng.choice([*NAMES, "long é " * 600]),
                "city": rng.choice(CITIES),
                "municipality_id": rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, None]),
                "status": rng.choice(["A"] * 8 + ["I", "a", "A ", None]),
            }
            for company_id in company_ids
        ],
        "municipalities": [
            {"municipality_id": i, "state_id": state_id}
            for i, state_id in enumerate([1, 2, 3, 9, None], 1)
        ],
        "states": [
            {"state_id": i, "state_code": code}
            for i, code in enumerate(["AA", "BB", None], 1)
        ],
        "employees": [
            {
                "company_id": company_id,
                "employee_id": employee_id,
                "hired_on": random_date(),
            }
            for company_id, employee_id in employee_keys
        ],
        "employee_leaves": [
            {
                "company_id": random_company_id(),
                "employee_id": rng.randint(2, 13),
                "leave_type": rng.choice([8, 8, 3, 80, None]),
                "leave_date": random_date(),
            }
            for _ in range(500)
        ],
        "purchase_docs": generate_documents(),
        "sales_docs": generate_documents(),
        "client_registry": [
            {
                "tax_id": tax_id,
                "client_name": rng.choice(NAMES),
                "state_code": rng.choice(["AA", None]),
                "city": rng.choice(CITIES),
                "phone": rng.choice(PHONES),
            }
            for tax_id in [HOT_TAX_ID, "former client", *rng.sample(TAX_IDS[:-1], 17)]
        ],
        "headcount_snapshots": generate_snapshots(
            [0, 1, 5, 5, 10, None], allow_null_key=True
        ),
        "purchase_snapshots": generate_snapshots(AMOUNTS, allow_null_key=False),
        "sales_snapshots": generate_snapshots(AMOUNTS, allow_null_key=False),
        "alert_routes": ROUTES,
    }
