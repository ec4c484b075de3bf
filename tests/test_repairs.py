from __future__ import annotations

from datetime import datetime

import pytest
from growthwatch.plans.repairs import run_rollback, tax_id_migration
from growthwatch.settings import Run
from tests.builders import make_client, make_company, make_document, make_snapshot
from tests.object_store import killed_after
from tests.stored_files import fingerprint

PLAIN = "01234567000189"
DOTTED = "01.234.567/0001-89"
SHORT = "1234567000189"
APRIL_RUN = Run(datetime(2026, 4, 10))


@pytest.fixture
def misspelled_books(make_books):
    return make_books(
        companies=[
            make_company(1, SHORT),
            make_company(2, "000"),
            make_company(3, None),
        ],
        client_registry=[
            make_client(tax_id, phone=str(n))
            for n, tax_id in enumerate([DOTTED, PLAIN, "7 ", " 7"], 1)
        ],
        sales_docs=[make_document(1, 150)],
        sales_snapshots=[make_snapshot(DOTTED, 100)],
    )


def test_migration_crash_at_start_leaves_no_files(spark, misspelled_books, workspace):
    with killed_after(0):
        tax_id_migration(spark, misspelled_books, workspace=workspace)
    assert fingerprint(workspace) == {}
