"""Mixes sources to target weights along a curriculum.

Each source gets a share of all words by its weight, but no more than a few times what it has. Its documents are read
again and again in a random order until the share is reached. When in training a document comes is set by a schedule
of the source's weight over time: the schedule's integral says which part of the share is due by any moment, and its
inverse turns a document's place in the source's word count into a moment of the training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.shared import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Change of each source's weight over the training: from (1 - slope) to (1 + slope) times its mean.
SLOPES = (-0.5, 0.0, 0.5)
#: A document is used this many times at most.
MOST_REPEATS = 3
#: Parts of a source that are put in order side by side.
PARTS = 1024
#: Documents with a larger share of their source come first, largest first, so that none is cut off by a wide margin.
LARGE_SHARE = 0.01


def word_count(text: Column) -> Column:
    """Words between white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _cycle(values: tuple, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))


def targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number in code-point order (null last), size and target.

    Targets share the total size by weight. Where a target passes the limit of repeats, it stops there and the excess
    goes to the others by weight. The sources are few and aggregated, so they are ranked in one place: in order of the
    words they can give per unit of weight, the full ones come first, and the rest share what these leave.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", _cycle(tuple(map(float, WEIGHTS)), F.col("source_no")))
    room = F.col("source_size") * MOST_REPEATS
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    return (
        ranked.withColumn("room", room)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("room") / F.col("weight") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("weight") * F.col("level"), F.col("room").cast("double")))
        .select("source", "source_no", "source_size", "target")
    )


def _moment(due: Column, slope: Column) -> Column:
    """The time in 0..1 by which a share of a source is due, if its weight runs from 1 - slope to 1 + slope."""
    start = 1 - slope
    return 2 * due / (start + F.sqrt(start * start + 4 * slope * due))


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document in training order: id, size, source_size, target, taken, and positions (times in 0..1).

    A document has a position for each time that it is used; taken counts its words as often. Documents that the mix
    leaves out have no position and come last. A source's words end within half a document of its target. The order is
    a function of the rows alone, so that runs agree; rows that repeat one another are interchangeable. Documents
    without words (null and empty texts) take nothing. Other columns are left out.
    """
    sizes = stored(
        docs.select(F.col(id).alias("_id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"))
    )
    large = F.col("size") > LARGE_SHARE * F.col("source_size")
    placed = (
        sizes.withColumnRenamed("source", "_source")
        .join(targets(sizes), F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("order", F.xxhash64("_id", "size"))
        .withColumn("large", F.when(large, F.col("size")).otherwise(0))
        .withColumn("part", F.when(large, F.lit(0)).otherwise(1 + F.pmod("order", F.lit(PARTS))))
    )
    in_source = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("source_no", "part")
        .agg(F.sum("size").alias("part_size"))
        .withColumn("before_part", F.coalesce(F.sum("part_size").over(in_source), F.lit(0)))
        .select("source_no", "part", "before_part")
    )
    in_part = Window.partitionBy("source_no", "part").orderBy(F.desc("large"), "order", "_id", "size")
    before = F.coalesce(F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middles = F.transform(
        F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)),
        lambda round: round * F.col("source_size") + F.col("before_part") + F.col("before") + F.col("size") / 2,
    )
    used = F.when(F.col("size") > 0, F.filter("middles", lambda middle: middle <= F.col("target"))).otherwise(F.array())
    return (
        placed.withColumn("before", before)
        .join(parts, ["source_no", "part"])
        .withColumn("middles", middles)
        .withColumn("used", used)
        .select(
            F.col("_id").alias(id),
            "size",
            "source_size",
            "target",
            (F.size("used") * F.col("size")).alias("taken"),
            F.transform("used", lambda at: _moment(at / F.col("target"), _cycle(SLOPES, F.col("source_no")))).alias("positions"),
        )
        .orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), id)
    )


def training_order(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix in training order, each as often as it is used, with all their columns.

    Rows with the same id are told apart by their number of words.
    """
    uses = (
        mix(docs, id, text, source)
        .where(F.size("positions") > 0)
        .select(F.col(id).alias("_id"), F.col("size").alias("_size"), F.col("positions").alias("_positions"))
        .dropDuplicates(["_id", "_size"])
    )
    rows = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_own"), word_count(F.col(text)).alias("_words"))
    return (
        rows.join(uses, F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))
        .withColumn("_position", F.explode("_positions"))
        .orderBy("_position", "_id")
        .select("_row.*")
    )
