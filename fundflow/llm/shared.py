"""Intermediate results in the folder that the whole cluster shares, and small filters of bounded size."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a key filter: 2 MB, whatever the number of keys.
FILTER_SLOTS = 1 << 24


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary one, a cluster must name it."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that the whole cluster shares")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder in the shared one that nothing else uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS)) + 1


def key_filter(keys: DataFrame) -> DataFrame:
    """A bitmap of the hashes of a one-column table, in rows of 4 KB; never more than 2 MB."""
    slot = _slot(F.col(keys.columns[0]))
    return keys.select(F.bitmap_bucket_number(slot).alias("_part"), F.bitmap_bit_position(slot).alias("_bit")).groupBy(
        "_part"
    ).agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def with_filter(rows: DataFrame, key: Column, bits: DataFrame, name: str) -> DataFrame:
    """Adds a flag: false where the key is certainly not among the filter's keys. Rows stay where they are."""
    position = F.bitmap_bit_position(F.col("_slot"))
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_slot", _slot(key))
        .join(F.broadcast(bits), F.bitmap_bucket_number(F.col("_slot")) == F.col("_part"), "left")
        .withColumn(name, F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
        .drop("_slot", "_part", "_bits")
    )
