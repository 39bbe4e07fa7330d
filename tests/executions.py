"""Helpers for inspecting the Spark SQL metrics of completed queries."""

from contextlib import contextmanager


@contextmanager
def rows_made(spark, step: str):
    """Collect output row counts of executed plan nodes whose description contains ``step``.

    The yielded list is populated when the context exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    row_counts = []
    first_execution_id = get_latest_execution_id() + 1
    yield row_counts
    for execution_id in range(first_execution_id, get_latest_execution_id()):
        metrics = status_store.executionMetrics(execution_id).toSeq()
        values = {metric._1(): metric._2() for metric in as_java(metrics)}
        row_counts.extend(
            int(values[metric.accumulatorId()].replace(",", ""))
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if step in node.desc()
            for metric in as_java(node.metrics())
            if metric.name() == "number of output rows"
            and metric.accumulatorId() in values
        )
