"""Repair of planning organisations that funding lines misspell or leave out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.numbers import exact_sum

# More edits than this make a name unknown rather than misspelt.
MOST_EDITS = 3


def _compared(name: Column) -> Column:
    return F.lower(F.trim(name))


def nearest_names(names: DataFrame, mpo_lookup: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Adds ``proposed_description`` and ``distance`` to rows of distinct ``mpo_description``.

    distance counts the single-character edits to the nearest lookup
    description, spaces around and case aside; the smallest text wins a tie.
    No description is proposed beyond ``most_edits``.  The lookup is a small
    reference table, so every row carries its descriptions as one list; the
    search for close names gives up on a candidate as soon as it has too many
    edits, and only names without a close one are measured in full.
    """
    known = mpo_lookup.where(F.col("mpo_description").isNotNull()).agg(F.collect_set("mpo_description").alias("_known"))
    name = _compared(F.col("mpo_description"))

    def nearest(most: int | None) -> Column:
        measured = F.transform("_known", lambda k: F.struct(
            F.levenshtein(name, _compared(k), most).alias("distance"), k.alias("description")))
        return F.array_min(F.filter(measured, lambda m: m["distance"] >= 0))

    close = names.crossJoin(F.broadcast(known)).withColumn("_close", nearest(most_edits))
    found = close.withColumn("_far", F.when(F.col("_close").isNull(), nearest(None)["distance"]))
    return found.select(*names.columns, F.col("_close.description").alias("proposed_description"),
                        F.coalesce("_close.distance", "_far").alias("distance"))


def repair_mpo_names(eligible: DataFrame, mpo_lookup: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """The names on lines that the lookup does not know, with the likely right one and the money they affect."""
    seen = (eligible.where(F.col("mpo_description").isNotNull()).groupBy("mpo_description")
            .agg(F.count(F.lit(1)).alias("lines"), exact_sum("authorized_amount").alias("amount")))
    known = mpo_lookup.select(_compared(F.col("mpo_description")).alias("_name")).distinct()
    unknown = seen.join(known, _compared(seen["mpo_description"]) == known["_name"], "left_anti")
    return nearest_names(unknown, mpo_lookup, most_edits).select(
        "mpo_description", "proposed_description", "distance", "lines", "amount")


def only_organisation(mpo_lookup: DataFrame) -> DataFrame:
    """Per district (trimmed, lower-cased): how many organisations it has, and one of them."""
    return mpo_lookup.groupBy(_compared(F.col("district")).alias("_d_key")).agg(
        F.countDistinct("mpo_description").alias("_n"), F.min("mpo_description").alias("_desc"))


def repaired_lines(classified: DataFrame, repairs: DataFrame, mpo_lookup: DataFrame) -> DataFrame:
    """Classified lines with their organisation put right; the delivered name stays as ``delivered_mpo_description``.

    A misspelt name takes its proposal in ``repairs``.  A line that needs an
    organisation and has none takes the only one of its district, if there is
    just one.  Both lists hold names alone, so they are sent to the lines;
    whole lines are never shuffled by their few names.
    """
    proposals = repairs.where(F.col("proposed_description").isNotNull()).select(
        F.col("mpo_description").alias("_misspelt"), F.col("proposed_description").alias("_right"))
    single = only_organisation(mpo_lookup).where(F.col("_n") == 1)
    missing = F.col("mpo_description").isNull() & (F.col("org_scope") == "MPO")
    lines = (classified.join(F.broadcast(proposals), F.col("mpo_description") == F.col("_misspelt"), "left")
             .join(F.broadcast(single), missing & (_compared(F.col("district_division")) == F.col("_d_key")), "left"))
    repaired = F.coalesce("_right", "mpo_description", "_desc")
    return lines.select(*[repaired.alias(c) if c == "mpo_description" else F.col(c) for c in classified.columns],
                        F.col("mpo_description").alias("delivered_mpo_description"))
