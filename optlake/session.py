"""Spark session settings and the shared working folder for lake writes and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every optlake job relies on: adaptive execution (runtime broadcast decisions with
# measured sizes, skew-join splitting, partition coalescing), UTC session time, Arrow transfer
# for the one vectorised Python step (the implied-volatility solver), and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# HotSpot leaves methods above 8,000 bytes of bytecode to the interpreter.  Spark's generated
# code for long arithmetic, such as the Greeks, can exceed that and then runs several times
# slower; this JVM option has such methods compiled too.
COMPILE_HUGE_METHODS = "-XX:-DontCompileHugeMethods"


def session_settings(conf: dict[str, str] | None = None, compile_huge_methods: bool = False) -> dict[str, str]:
    """optlake's defaults overridden by ``conf``, with the huge-method JVM option appended to
    the driver and executor options when asked for."""
    settings = {**DEFAULT_CONF, **(conf or {})}
    if compile_huge_methods:
        for key in ("spark.driver.extraJavaOptions", "spark.executor.extraJavaOptions"):
            settings[key] = " ".join(o for o in (settings.get(key, ""), COMPILE_HUGE_METHODS) if o)
    return settings


def build_session(master: str | None = None, app_name: str = "optlake",
                  conf: dict[str, str] | None = None, compile_huge_methods: bool = False) -> SparkSession:
    """Create (or reuse) a session with optlake's defaults; ``conf`` overrides them.

    ``compile_huge_methods`` adds :data:`COMPILE_HUGE_METHODS` to the driver and executor JVM
    options.  It appends to options given in ``conf``; a session builder setting replaces the
    cluster's default JVM options, so pass those in ``conf`` to keep them.  It takes effect only
    for JVMs this call starts.
    """
    settings = session_settings(conf, compile_huge_methods)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session may name none: it
    gets a private temporary folder, registered as the checkpoint folder so that later calls
    agree on it.  On a cluster that folder would be a different one on each machine, so a
    missing setting raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    folder = tempfile.mkdtemp(prefix="optlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/optlake-runs/{label}-{uuid.uuid4().hex[:12]}"
