"""Spark jobs that detect fast-growing businesses in payroll and accounting data."""

from growthwatch.metrics import HEADCOUNT, METRICS, PURCHASES, SALES, Metric
from growthwatch.settings import Period, Run

__all__ = ["HEADCOUNT", "METRICS", "PURCHASES", "SALES", "Metric", "Period", "Run"]
