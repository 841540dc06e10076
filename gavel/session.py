"""Session settings the jobs are designed for.

Adaptive execution measures shuffle outputs at run time: it broadcasts a join
side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
splits skewed join partitions (a trader holding a large share of all bids)
and coalesces small shuffle partitions. Timestamps are handled in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "gavel", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
