"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the session's checkpoint folder.

    The folder is the one that ``spark.checkpoint.dir`` names, shared by all machines, so later
    steps survive the loss of executors.  Only a local session that names none gets a temporary
    folder; on a cluster its absence is an error.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="beamtable-checkpoints-"))
    return df.checkpoint()
