"""Helpers for inspecting the executed physical plan of a Spark query."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    """Yield the executed plan's nodes in pre-order, unwrapping adaptive plans and query stages."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        for i in range(node.children().size()):
            yield from _walk_plan(node.children().apply(i))


def _is_scan_of(node: JavaObject, folder: str) -> bool:
    return (
        node.nodeName().startswith("Scan parquet")
        and folder in node.relation().location().rootPaths().toString()
    )


class ExecutedPlan:
    """The physical plan of a DataFrame, captured after collecting its rows."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = df.collect()
        self.nodes = list(_walk_plan(df._jdf.queryExecution().executedPlan()))

    def scans(self, folder: str) -> list[JavaObject]:
        """Return the Parquet scans whose root paths contain `folder` as a substring."""
        return [node for node in self.nodes if _is_scan_of(node, folder)]

    def measured(self, folder: str, metric: str) -> list[int]:
        """Return the value of a Spark metric for each scan of `folder`."""
        return [scan.metrics().apply(metric).value() for scan in self.scans(folder)]

    def steps_after(self, folder: str) -> list[str]:
        """Return the names of the operators downstream of the only scan of `folder`, in execution order."""
        (scan,) = self.scans(folder)
        ancestors = [
            node
            for node in self.nodes
            if any(descendant.id() == scan.id() for descendant in _walk_plan(node))
        ]
        return [node.nodeName() for node in reversed(ancestors)][1:]

    def steps_before_join(self, folder: str) -> list[str]:
        operators = self.steps_after(folder)
        return operators[
            : next(i for i, name in enumerate(operators) if "Join" in name)
        ]
