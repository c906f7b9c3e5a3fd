"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes and splits skewed partitions; the session time zone is pinned
# so that casts between timestamps and dates never shift a day.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the session's checkpoint directory, falling back to the
    ``spark.checkpoint.dir`` setting. Raises when neither is set: jobs that cut
    lineage need a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks, return_exceptions: bool = False):
    """Run independent driver-side steps as concurrent Spark jobs; return their results.

    ``tasks`` maps names to zero-argument callables. Spark schedules jobs
    submitted from several driver threads side by side, so small jobs fill
    executor slots that one job alone would leave idle. Every task runs to the
    end; then the first failure (in ``tasks`` order) is raised, or with
    ``return_exceptions`` failures are returned in place of results.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for future in futures.values():
            future.exception()
    if return_exceptions:
        return {name: future.exception() or future.result() for name, future in futures.items()}
    return {name: future.result() for name, future in futures.items()}
