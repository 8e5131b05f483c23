"""Helpers for reading scan and shuffle metrics from a query's executed plan."""

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows output by its file scans."""
    return _sum_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of shuffle records written."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    query = df.select("*")
    query.toArrow()
    total = 0
    nodes = [query._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == operator:
            total += node.metrics().apply(metric).value()
    return total
