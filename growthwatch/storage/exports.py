"""Export reports as CSV for spreadsheets and other tools."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from growthwatch.storage.folders import Folder
from growthwatch.storage.scratch import materialize_with_position

logger = logging.getLogger(__name__)

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sorted(df: DataFrame, folder: Folder) -> None:
    """Overwrite the folder with `df` as CSV. Each part file has a header, and row order is preserved across files.

    A failed write leaves the previous export in place.
    """
    with folder.staging() as staging_dir:
        df.write.options(**CSV_OPTIONS).csv(staging_dir.path)
        folder.replace_with(staging_dir)


def should_export(df: DataFrame, folder: Folder) -> bool:
    """Return whether `df` has any rows. If not, the previous export stays in place."""
    if not df.isEmpty():
        return True
    folder.recover()
    logger.warning("the report is empty, so %s stays as it is", folder.path)
    return False


def export_report(
    df: DataFrame, folder: Folder, *, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Export `df` unless it is empty, and return the exported columns. `df` is computed only once.

    The sort is distributed, and `order` may use columns that are not exported.
    """
    report = materialize_with_position(df.select(*dict.fromkeys([*columns, *order])))
    if should_export(report, folder):
        export_sorted(report.orderBy(*order, "position").select(*columns), folder)
    return report.select(*columns)
