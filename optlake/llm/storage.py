"""Results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from optlake.session import shared_dir


def saved(frame: DataFrame) -> DataFrame:
    """The rows, written once to the cluster's shared folder; they outlive lost executors."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()
