"""Render alerts as HTML digests without collecting them all into a single task or value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError
from growthwatch.functions.text import alert_row_html, escape_html
from growthwatch.metrics import Metric
from growthwatch.operators.joins import union_all
from growthwatch.operators.ordering import with_row_number

DOCUMENT_HEADER = """<!DOCTYPE html>
<html>
<head><meta charset="utf-8"><title>%1$s</title></head>
<body>
<h1>%1$s</h1>
<table>
<thead>
<tr>%2$s<th>Company</th><th>Tax id</th><th>Name</th><th>Baseline</th><th>Current</th><th>Growth</th></tr>
</thead>
<tbody>"""
RULE_HEADING = "<th>Rule</th>"
DOCUMENT_FOOTER = "</tbody>\n</table>\n</body>\n</html>"


def _digest_order(metric: Metric) -> list[Column]:
    return [*metric.report_order(), F.asc("alert_type")]


def _render_alert_rows(alerts: DataFrame, metric: Metric, labelled: bool) -> DataFrame:
    row_html = alert_row_html(metric.total_type, labelled=labelled).alias("row_html")
    return alerts.select(
        "month_start", "current_total", "company_id", "alert_type", row_html
    )


def build_digest_rows(
    alerts: DataFrame, metric: Metric, *, labelled: bool = False
) -> DataFrame:
    """Render each alert as `row_html` and assign its `line_no` in the digest."""
    return with_row_number(
        _render_alert_rows(alerts, metric, labelled),
        "line_no",
        order=_digest_order(metric),
    )


def build_digest_pages(alerts: DataFrame, metric: Metric, page_size: int) -> DataFrame:
    """Concatenate the digest rows into pages of at most `page_size` alerts."""
    if page_size < 1:
        raise InvalidParameterError("a page holds at least one alert")
    page_no = F.expr(f"(line_no - 1) div {page_size:d} + 1").alias("page_no")
    lines = F.sort_array(F.collect_list(F.struct("line_no", "row_html")))
    return (
        build_digest_rows(alerts, metric)
        .groupBy(page_no)
        .agg(
            F.count("*").alias("alert_count"),
            F.array_join(lines["row_html"], "").alias("rows_html"),
        )
    )


def build_digest_document(
    alerts: DataFrame, route: DataFrame, metric: Metric, *, labelled: bool = False
) -> DataFrame:
    """Build an HTML document with the route's title, as sorted fragments that can be written in parallel.

    If `labelled` is set, add a rule column to show why a company may appear twice.
    """
    header = F.format_string(
        DOCUMENT_HEADER,
        escape_html(F.col("title")),
        F.lit(RULE_HEADING if labelled else ""),
    )
    header_and_footer = F.array(
        F.struct(F.lit(0).alias("section"), header.alias("row_html")),
        F.struct(F.lit(2).alias("section"), F.lit(DOCUMENT_FOOTER).alias("row_html")),
    )
    body = _render_alert_rows(alerts, metric, labelled).withColumn("section", F.lit(1))
    fragments = union_all([body, route.select(F.inline(header_and_footer))])
    return fragments.orderBy("section", *_digest_order(metric)).select("row_html")
