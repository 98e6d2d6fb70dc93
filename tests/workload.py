"""Capture query plans and stage metrics for a block of code from Spark's status store."""

from contextlib import contextmanager
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError


@contextmanager
def workload(spark):
    """Yield metrics set on exit: `plans`, `read_rows`, `shuffled_rows` and `shuffled_bytes`."""
    jvm_context = spark.sparkContext._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        jvm_context.listenerBus().waitUntilEmpty()
        return sql_store.executionsList().last().executionId()

    def get_stage(stage_id):
        try:
            return jvm_context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
            return None

    spark.range(1).collect()
    start_id = get_last_execution_id() + 1
    metrics = SimpleNamespace()
    yield metrics
    executions = [
        sql_store.execution(i).get()
        for i in range(start_id, get_last_execution_id() + 1)
    ]
    stage_ids = {
        stage_id for execution in executions for stage_id in as_java(execution.stages())
    }
    # In a long session the status store evicts skipped stages first, then the oldest. If the stage
    # preceding the block is still retained, so is every stage that ran inside the block.
    baseline_stage_ids = as_java(sql_store.execution(start_id - 1).get().stages())
    assert all(get_stage(stage_id) is not None for stage_id in baseline_stage_ids)
    stages = [stage for stage in map(get_stage, stage_ids) if stage is not None]
    metrics.plans = "\n".join(
        execution.physicalPlanDescription() for execution in executions
    )
    metrics.read_rows = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
