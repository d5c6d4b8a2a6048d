"""Continuous ingestion with Structured Streaming.

Sheets are read as they were delivered (CSV text, plain or gzip) with
``sources.csv_files.stream_landed_lines``, or as stored lines with
``landed_lines``.  The query's checkpoint records which files each micro-batch
took, so a restarted query resumes after the last committed batch.  Each
micro-batch is written by ``foreachBatch`` in a way that is safe to repeat
(a batch replayed after a failure adds nothing twice), which gives
exactly-once results.

* ``stream_change_orders`` appends the long rows of every landed sheet to the
  stored change-order table.
* ``refresh_on_arrival`` keeps only the newest sheet by landing time as the
  stored snapshot, and can rebuild downstream outputs after each change.
* ``stream_latest_awards`` upserts letting rows into the keyed store of awards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundflow.config import DEFAULT, Programme
from fundflow.plans import change_orders as co
from fundflow.plans.maintenance import award_rows, merge_awards
from fundflow.sources.feeds import LETTINGS
from fundflow.sources.store import Warehouse, load_start

# Rows of landed files: one CSV record per row.
LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line_text", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

CHANGE_ORDERS_LONG = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def landed_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed lines from Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(LANDED_LINES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         once: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_change_orders(lines: DataFrame, checkpoint: str, store: Warehouse,
                         cfg: Programme = DEFAULT, once: bool = True,
                         table: str = "change_orders_long") -> StreamingQuery:
    """Append the long rows of each landed change-order sheet to a stored table.

    ``lines`` streams the sheets' lines.  A sheet lands as one file, so its
    header and data lines are in the same micro-batch.  Each batch is a named
    load of the table, so a replayed batch appends nothing twice.
    """
    store.ensure(table, CHANGE_ORDERS_LONG)

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append_once(table, co.load_change_orders(batch, load_start(), cfg), f"{checkpoint}#{batch_id}")

    return _run(lines, append, checkpoint, once)


def refresh_on_arrival(spark: SparkSession, landing: str, checkpoint: str, store: Warehouse,
                       rebuild: Callable[[Warehouse], None] | None = None,
                       cfg: Programme = DEFAULT, files_per_batch: int | None = None,
                       once: bool = True, table: str = "change_orders") -> StreamingQuery:
    """Keep ``table`` equal to the long rows of the newest matching sheet by landing time.

    For each micro-batch, the newest matching sheet of the batch replaces the
    stored snapshot only when it landed later than the sheet stored now (a late
    revision of an older month still wins when it lands last).  The snapshot is
    replaced through the warehouse, so a failed refresh leaves the old one in
    place; ``rebuild`` then recomputes the downstream outputs.
    """
    source_table = f"{table}_source"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        newest = co.landed_files(batch, cfg).where(F.col("newest")).first()
        if newest is None:
            return
        if store.exists(source_table):
            current = store.read(source_table).first()
            if current is not None and (current["landed_at"], current["file_path"]) >= (
                    newest["landed_at"], newest["file_path"]):
                return
        lines = batch.where(F.col("file_path") == newest["file_path"])
        store.replace(table, co.load_change_orders(lines, load_start(), cfg))
        if rebuild is not None:
            rebuild(store)
        # Recorded last: a batch that fails before this point is replayed in full
        # after a restart, snapshot and rebuild included.
        store.replace(source_table, spark.createDataFrame(
            [(newest["file_path"], newest["landed_at"])], "file_path string, landed_at timestamp"))

    return _run(landed_lines(spark, landing, files_per_batch), refresh, checkpoint, once)


def stream_latest_awards(spark: SparkSession, landing: str, checkpoint: str, store: Warehouse,
                         table: str = "awards", files_per_batch: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Upsert letting rows arriving as Parquet files into the keyed store of awards.

    The merge keeps, per key, the newest award under a total order, so a
    replayed or re-ordered batch leaves the same store.
    """
    raw = T.StructType([T.StructField(c, T.StringType()) for c in LETTINGS.names])
    reader = spark.readStream.schema(raw).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_awards(store, table, award_rows(batch))

    return _run(reader.parquet(landing), upsert, checkpoint, once)
