"""Session settings suited to reconciliation runs, from a laptop to a large cluster.

The plans rely on adaptive execution: it coalesces the many small shuffles of
the aggregated relations, turns joins with small derived lookups into
broadcast joins once their real size is known, and splits skewed partitions
(a placeholder project can hold a large share of the lines).  Settings
passed by the caller take precedence.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after coalescing; large enough that
    # thousands of executors do not schedule tiny tasks at 100 TB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of the project lines.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Decimal money sums and text parsing rely on ANSI semantics.
    "spark.sql.ansi.enabled": "true",
    # Timestamps of landed files and rules are compared in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, settings: dict | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and ``settings``) to a session builder."""
    for key, value in {**RECOMMENDED, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder
