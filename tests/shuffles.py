"""Test helper for measuring shuffle writes."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records its stages wrote."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
