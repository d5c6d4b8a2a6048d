"""Exact copies among documents, found by progressive refinement.

Texts are compared after each run of white space is replaced by one space. Only texts that share their length with
another are looked at again; of those, only the ones that also share a hash of their beginning are hashed in full.
Groups pass from one scan to the next as a bitmap of bounded size, so texts are never shuffled to find copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.shared import key_filter, stored, with_filter

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _repeated(keys: DataFrame) -> DataFrame:
    """Filter of the keys that occur more than once."""
    return key_filter(keys.groupBy("_key").count().where("count > 1").select("_key"))


def _length() -> Column:
    return F.length("_text").cast("string")


def _beginning() -> Column:
    return F.concat_ws(":", _length(), F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)))


def possible_copies(docs: DataFrame, text: str) -> DataFrame:
    """Filter of the lengths with beginnings that several texts share, kept so that later scans can share it."""
    prepared = docs.select(normalised(F.col(text)).alias("_text"))
    by_length = _repeated(prepared.select(_length().alias("_key")))
    same_length = with_filter(prepared, _length(), by_length, "_again")
    return stored(_repeated(same_length.where("_again").select(_beginning().alias("_key"))))


def with_digest(docs: DataFrame, text: str, possible: DataFrame, every: bool = False) -> DataFrame:
    """Adds _again: whether another document may have the same text, and then its _digest; else null, or for every row."""
    prepared = docs.withColumn("_text", normalised(F.col(text)))
    digest = F.sha2(F.col("_text").cast("binary"), 256)
    refined = with_filter(prepared, _beginning(), possible, "_again")
    return refined.withColumn("_digest", digest if every else F.when(F.col("_again"), digest)).drop("_text")


def find_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", every_digest: bool = False) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and digest.

    Of equal texts the row with the smallest id stays. Null and empty texts equal each other. A null id gives way to
    any other; of rows that repeat the same id and text, one stays. The digest is null where a text certainly has no
    copy, unless every_digest asks for all. Other columns are left out.
    """
    return _groups(with_digest(_narrow(docs, id, text), "_source", possible_copies(docs, text), every_digest), id)


def _narrow(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(F.col(id).alias("_id"), F.col(text).alias("_source"))


def _groups(digests: DataFrame, id: str) -> DataFrame:
    """The result of find_copies from the rows of with_digest."""
    alone = F.concat(F.lit("alone:"), F.xxhash64("_id").cast("string"))
    rows = (
        digests.withColumn("_group", F.when(F.col("_again"), F.col("_digest")).otherwise(alone))
        .groupBy("_group", "_again", "_digest", "_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    groups = rows.groupBy("_group").agg(F.min("_id").alias("keep_id"), F.sum("_rows").alias("group_size"))
    return (
        rows.join(groups, "_group")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
        .select(
            F.col("_id").alias(id),
            F.when(F.col("_again"), F.col("keep_id")).otherwise(F.col("_id")).alias("keep_id"),
            F.when(F.col("_again"), F.col("group_size")).otherwise(1).cast("long").alias("group_size"),
            (~F.col("_again") | (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1))).alias("kept"),
            F.col("_digest").alias("digest"),
        )
    )


def keep_first(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay when exact copies go, with all their columns, whatever those are called.

    Follows find_copies. Where rows repeat the same id and text, any one of them stays.
    """
    possible = possible_copies(docs, text)
    suspects = with_digest(_narrow(docs, id, text), "_source", possible).where("_again")
    found = _groups(suspects, id)
    verdicts = found.groupBy(F.col(id).alias("_id"), F.col("digest").alias("_of")).agg(
        F.max("kept").alias("_stays"), F.count(F.lit(1)).alias("_rows")
    ).where("not _stays or _rows > 1")
    rows = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_own"), F.col(text).alias("_source"))
    marked = with_digest(rows, "_source", possible).join(
        verdicts, (F.col("_digest") == F.col("_of")) & F.col("_own").eqNullSafe(F.col("_id")), "left"
    )
    single = marked.where("_stays is null").select("_row.*")
    repeated = marked.where("_stays").dropDuplicates(["_digest", "_id"]).select("_row.*")
    return single.unionByName(repeated)
