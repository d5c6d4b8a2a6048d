"""Readers for delivered CSV files.

* ``read_csv_positional`` reads a fixed-layout feed: one header row that is
  skipped, fields bound to the declared columns by position (short rows padded
  with NULL, extra fields dropped), ``"`` quoting with doubled quotes, all as
  text.  The result feeds the typed loaders of ``fundflow.sources.feeds``.
* ``read_landed_lines`` reads landed files whose columns vary (the change-order
  sheets) as rows of (file_path, line_no, line_text, landed_at), the shape the
  change-order parser works on.  Files are selected by a regular expression on
  their name; gzip files are read transparently.  ``stream_landed_lines`` is
  its continuous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.sources.feeds import FeedSpec


def read_csv_positional(spark: SparkSession, path: str, spec: FeedSpec,
                        encoding: str = "UTF-8", timestamp_format: str | None = None) -> DataFrame:
    """Text fields of a fixed-layout CSV feed, named by position after the header row.

    ``encoding`` names the file's character set; legacy Windows code pages
    such as ``windows-1252`` need ``spark.sql.legacy.javaCharsets`` enabled in
    the session.  Trimming and null tokens are applied later by the loader, so
    the reader keeps every field as delivered.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.names])
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("enforceSchema", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("mode", "PERMISSIVE")
              .option("encoding", encoding))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def _lines_of(files: DataFrame, name_pattern: str | None) -> DataFrame:
    """Numbered lines of files read whole; see ``read_landed_lines``."""
    files = files.select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_name").alias("_name"),
                         F.col("_metadata.file_modification_time").alias("landed_at"),
                         F.col("value"))
    if name_pattern is not None:
        files = files.where(F.regexp_like("_name", F.lit("\\A(?:" + name_pattern + ")\\z")))
    lines = F.split(F.regexp_replace("value", "\r\n", "\n"), "\n", -1)
    exploded = files.select("file_path", "landed_at", F.posexplode(lines).alias("_pos", "line_text"))
    # Blank lines (such as the one after a final line break) carry no record.
    return (exploded.where((F.col("line_text") != "") | (F.col("_pos") == 0))
            .select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line_text",
                    "landed_at"))


def read_landed_lines(spark: SparkSession, folder: str, name_pattern: str | None = None) -> DataFrame:
    """Lines of the files landed in ``folder``, numbered from 1 (the header).

    Each file is read whole and split into lines, so records must not hold
    line breaks inside quotes.  ``landed_at`` is the file's modification time.
    ``name_pattern`` keeps only files whose name (after the last ``/``)
    matches it entirely.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    return _lines_of(reader.text(folder, wholetext=True), name_pattern)


def stream_landed_lines(spark: SparkSession, folder: str, name_pattern: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream of the lines that ``read_landed_lines`` gives, for files as they land in ``folder``.

    A file's lines arrive together.  Files must appear complete (written
    elsewhere and renamed).  A file counts as new however old its
    modification time is, since copies often keep that of the original.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _lines_of(reader.text(folder, wholetext=True), name_pattern)
