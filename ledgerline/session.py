"""Session helpers: where jobs keep their tables and state, and running
independent actions side by side.

Jobs that write tables, load batches or streaming checkpoints need a folder
that every executor can reach. That is the folder the cluster names in
``spark.checkpoint.dir``; the warehouse folder is the fallback. Nothing here
picks a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "lineage"))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A fixed folder under the shared folder, for tables replaced on rerun."""
    return os.path.join(shared_dir(spark), "ledgerline", *parts)


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's state (loads, stream checkpoints)."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return job_dir(spark, "runs", f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")


def audit_time() -> datetime:
    """One processing time per run, stamped on every row the run writes."""
    return datetime.now().replace(microsecond=0)


def run_together(steps: list) -> list:
    """Run independent Spark actions from separate threads; results in order.

    Spark schedules jobs from several threads side by side, so small report
    jobs do not leave the cluster idle waiting for each other. Any failure is
    raised after all steps finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
