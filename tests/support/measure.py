"""Spark execution metrics: job counts, rows read or shuffled, and files rewritten."""

import uuid

import pyarrow.parquet as pq

from tests.support.compare import local_path


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def count_rows_read(frame):
    """Count rows decoded by Parquet scans. The DataFrame must already have been collected."""
    return _sum_metric(frame, "FileSourceScanExec", "numOutputRows")


def count_rows_shuffled(frame):
    """Count shuffle records written. The DataFrame must already have been collected."""
    return _sum_metric(frame, "ShuffleExchangeExec", "shuffleRecordsWritten")


def workers_per_task(frame):
    """Return the maximum number of Python operators chained in one stage; each needs a worker."""
    return _max_chain_length(frame._jdf.queryExecution().executedPlan(), 0)


def list_table_files(snapshot, name):
    """Return a set of (path, modification time) pairs for a table's Parquet files."""
    files = (
        file
        for uri in snapshot.folders(name)
        for file in local_path(uri).glob("*.parquet")
    )
    return {(file, file.stat().st_mtime_ns) for file in files}


def compute_rewritten_fraction(before, after):
    """Return the fraction of rows in new or modified files, given two `list_table_files` results."""
    row_counts = {entry: pq.read_metadata(entry[0]).num_rows for entry in after}
    return sum(row_counts[entry] for entry in after - before) / sum(row_counts.values())


def _sum_metric(frame, node_type, metric):
    nodes = _iter_plan_nodes(frame._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for name, node in nodes
        if name == node_type
    )


def _max_chain_length(plan, chain_length):
    name = plan.getClass().getName()
    if name.endswith("AdaptiveSparkPlanExec"):
        return _max_chain_length(plan.initialPlan(), chain_length)
    chain_length = (
        0 if name.endswith("ExchangeExec") else chain_length + (".python." in name)
    )
    children = map(plan.children().apply, range(plan.children().size()))
    return max(
        [chain_length, *(_max_chain_length(child, chain_length) for child in children)]
    )


def _iter_plan_nodes(plan):
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(plan.plan())
    else:
        yield name, plan
        for index in range(plan.children().size()):
            yield from _iter_plan_nodes(plan.children().apply(index))
