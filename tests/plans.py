"""Helpers for reading shuffle metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute a DataFrame and return the row count and partition count of each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    shuffle_metrics = {}
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "ReusedExchange":
            stack.append(node.child())
        elif name == "Exchange":
            shuffle_metrics[node.shuffleId()] = (
                node.metrics().apply("shuffleRecordsWritten").value(),
                node.numPartitions(),
            )
    return list(shuffle_metrics.values())


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total row count of all shuffles reported by :func:`collect_shuffle_metrics`."""
    return sum(row_count for row_count, _ in collect_shuffle_metrics(df))
