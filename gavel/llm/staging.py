"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gavel.sources.workspace import new_run_folder


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once to the cluster's shared folder and read it back.

    The written table cuts the lineage: losing an executor later costs only the
    tasks it ran, and no step is computed twice.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
