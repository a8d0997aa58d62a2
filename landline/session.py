"""Session helpers: where jobs write their tables.

Jobs that persist tables (stage tables, quarantines, stream checkpoints, exports) write under a
*work root*. On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the job
reads it from the session. Only when the setting is absent and Spark runs in local mode (tests,
a laptop) does the job pick a fresh temporary folder and record it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting a local one only if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; on a cluster jobs need a shared folder for their tables"
        )
    root = tempfile.mkdtemp(prefix="landline-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root; never reused across runs."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the reloaded DataFrame.

    Used where one expensive intermediate result (for example JSON parsed out of whole files) feeds
    several later plans: they read the checkpoint instead of recomputing it, and the lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
