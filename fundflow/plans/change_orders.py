"""Change-order sheets: select landed files, parse their varying columns, map to labels.

A landed file is stored as rows of (file_path, line_no, line_text, landed_at).
Each file's header row names its own columns, so parsing works per file
without ever collecting the data: the header of every file becomes one small
row (an array of cleaned names), joined back to the file's data lines, and
``transform``/``explode`` pair each field with its header inside one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.config import DEFAULT, Programme
from fundflow.functions.numbers import exact_sum, is_plain_decimal, parse_decimal
from fundflow.functions.text import full_match, sql_case, sql_literal
from fundflow.sources.store import ntz_literal

LONG_COLUMNS = ["file_path", "district", "metric_name", "metric_value", "ingested_at"]
LABELLED_COLUMNS = ["district", "district_mpo_division", "category", "metric_name",
                    "change_orders_amount"]

# A comma outside double quotes: followed by an even number of quotes.
CSV_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def csv_fields_sql(line: str) -> str:
    """SQL for the fields of one CSV record: comma-separated, ``"``-quoted, ``""``
    inside quotes.  Each field is trimmed of spaces, unquoted, trimmed again,
    and an empty field becomes NULL."""
    sep = sql_literal(CSV_FIELD_SEPARATOR)
    return (f"transform(split({line}, {sep}, -1), f -> nullif(trim(CASE "
            "WHEN trim(f) RLIKE '^\".*\"$' AND length(trim(f)) >= 2 "
            "THEN replace(regexp_replace(substring(trim(f), 2), '\"$', ''), '\"\"', '\"') "
            "ELSE trim(f) END), ''))")


def csv_fields(line: Column) -> Column:
    """Fields of one CSV record: comma-separated, ``"``-quoted, ``""`` inside quotes.

    Each field is trimmed of spaces, unquoted, trimmed again, and an empty
    field becomes NULL.
    """
    def clean(f: Column) -> Column:
        t = F.trim(f)
        quoted = t.rlike('^".*"$') & (F.length(t) >= 2)
        inner = F.regexp_replace(F.substring(t, 2, 1 << 30), '"$', "")
        u = F.trim(F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(t))
        return F.when(u != "", u)

    return F.transform(F.split(line, CSV_FIELD_SEPARATOR, -1), clean)


def metric_name(header: Column) -> Column:
    """Cleaned metric name: `` - `` becomes ``_``, then each space ``_``."""
    return F.replace(F.replace(header, F.lit(" - "), F.lit("_")), F.lit(" "), F.lit("_"))


def file_inventory(files: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """One row per landed file: landing time, line count and whether its name matches."""
    inv = files.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"),
                                         F.count(F.lit(1)).alias("lines"))
    matches = F.coalesce(full_match(file_name(F.col("file_path")), cfg.change_order_file_pattern,
                                    ignore_case=False), F.lit(False))
    return inv.withColumn("matches", matches)


def landed_files(files: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Inventory of landed files: landing time, line count, whether the load reads
    the file (name matches the pattern) and whether it is the newest such file."""
    inv = file_inventory(files, cfg)
    newest = F.broadcast(newest_files(files, cfg).withColumn("newest", F.lit(True)))
    j = inv.join(newest, "file_path", "left")
    return j.select("file_path", "landed_at", "lines", "matches",
                    F.coalesce(F.col("newest"), F.lit(False)).alias("newest"))


def matching_lines(files: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Lines of the files the change-order load reads."""
    return files.where(full_match(file_name(F.col("file_path")), cfg.change_order_file_pattern,
                                  ignore_case=False))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: cleaned header names and the 0-based district position (-1 if none)."""
    head = lines.where(F.col("line_no") == 1).selectExpr(
        "file_path", "landed_at", f"{csv_fields_sql('line_text')} AS _raw_headers")
    return head.selectExpr(
        "file_path", "landed_at", "_raw_headers",
        "transform(_raw_headers, h -> replace(replace(h, ' - ', '_'), ' ', '_')) AS _headers",
        "CAST(array_position(transform(_raw_headers, h -> lower(h)), 'district') AS INT) - 1"
        " AS _district_pos")


def change_order_cells(lines: DataFrame) -> DataFrame:
    """Every (data line, metric) cell of the given files, with its cleaned raw text.

    Each data line meets its file's header row (one small row per file) and
    ``transform``/``explode`` pair each field with its header name by position.
    """
    headers = file_headers(lines).select("file_path", "_headers", "_district_pos")
    data = lines.where(F.col("line_no") > 1).selectExpr(
        "file_path", "line_no", f"{csv_fields_sql('line_text')} AS _fields")
    j = data.join(headers, "file_path", "inner")
    return j.selectExpr(
        "file_path", "line_no",
        "CASE WHEN _district_pos >= 0 THEN get(_fields, _district_pos) END AS district",
        "explode(filter(transform(_headers, (h, i) -> named_struct('metric_name', h, "
        "'raw_value', get(_fields, i), 'pos', i)), c -> c.pos <> _district_pos)) AS _cell"
    ).selectExpr("file_path", "line_no", "district", "_cell.metric_name AS metric_name",
                 "_cell.raw_value AS raw_value")


def load_change_orders(files: DataFrame, ingested_at=None, cfg: Programme = DEFAULT) -> DataFrame:
    """Long rows (file, district, metric, value) of every matching landed file.

    Only non-NULL cells give rows; a cell that is not a plain decimal number
    counts 0.  ``ingested_at`` is one literal for the load.
    """
    cells = change_order_cells(matching_lines(files, cfg)).where(F.col("raw_value").isNotNull())
    stamp = ntz_literal(ingested_at) if ingested_at is not None else F.lit(None).cast(
        "timestamp_ntz")
    return cells.select(
        "file_path", "district", "metric_name",
        F.coalesce(parse_decimal("raw_value"), F.lit(0.0)).alias("metric_value"),
        stamp.alias("ingested_at"))


def change_order_headers(files: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Per matching file: the district header as written and the metric names in order."""
    h = file_headers(matching_lines(files, cfg))
    metrics = F.filter(F.transform("_headers", lambda x, i: F.struct(x.alias("n"), i.alias("i"))),
                       lambda s: s["i"] != F.col("_district_pos"))
    names = F.transform(metrics, lambda s: s["n"])
    return h.select(
        "file_path", "landed_at",
        F.when(F.col("_district_pos") >= 0, F.get(F.col("_raw_headers"), F.col("_district_pos")))
        .alias("district_header"),
        F.array_join(names, ",").alias("metric_columns"),
        F.size(names).cast("int").alias("metric_count"))


def unparsed_change_order_cells(files: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Cells that silently count 0 because they are not plain decimal numbers."""
    cells = change_order_cells(matching_lines(files, cfg))
    return cells.where(F.col("raw_value").isNotNull() & ~is_plain_decimal("raw_value")).select(
        "file_path", F.col("line_no").cast("int"), "district", "metric_name", "raw_value")


def newest_files(files: DataFrame, cfg: Programme = DEFAULT, rank: int = 1) -> DataFrame:
    """Path of the matching file at position ``rank`` by landing time (1 = newest).

    A top-``rank`` over the file inventory (kept per partition before it is
    merged), so the result has at most one row and is safe to broadcast.
    """
    inv = file_inventory(files, cfg).where(F.col("matches"))
    top = inv.orderBy(F.col("landed_at").desc(), F.col("file_path").desc()).limit(rank)
    last = top.agg(F.min(F.struct("landed_at", "file_path")).alias("_last"),
                   F.count(F.lit(1)).alias("_n"))
    return last.where(F.col("_n") == rank).select(F.col("_last.file_path").alias("file_path"))


def snapshot(long: DataFrame, files: DataFrame, cfg: Programme = DEFAULT, rank: int = 1) -> DataFrame:
    """Rows (lines or parsed cells) of the matching file at landing position ``rank`` (1 = newest)."""
    pick = F.broadcast(newest_files(files, cfg, rank))
    return long.join(pick, "file_path", "left_semi")


# -- mapping to categories and labels ----------------------------------------
def _like_case(column: str, rules, default: str = "NULL") -> str:
    """SQL CASE mapping a column by case-insensitive LIKE patterns, first match wins."""
    return sql_case([(f"{column} ILIKE {sql_literal(r.pattern)}", sql_literal(r.value))
                     for r in rules], default)


def _rolled_up(co: DataFrame, cfg: Programme) -> DataFrame:
    """Renamed metrics with the families summed per district, in one aggregation.

    Other metrics keep their own values (their repeats collapse, which the
    final de-duplication of the labelled change orders does anyway).
    """
    renamed = co.selectExpr("district", f"{_like_case('metric_name', cfg.metric_renames, 'metric_name')}"
                            " AS metric_name", "metric_value")
    family = _like_case("metric_name", cfg.metric_families)
    keyed = renamed.selectExpr(
        "district", f"coalesce({family}, metric_name) AS metric_name",
        f"{family} IS NOT NULL AS _family",
        f"CASE WHEN {family} IS NULL THEN metric_value END AS _single_value", "metric_value")
    g = keyed.groupBy("district", "metric_name", "_family", "_single_value").agg(
        exact_sum("metric_value").alias("_sum"))
    return g.selectExpr("district", "metric_name",
                        "CASE WHEN _family THEN _sum ELSE _single_value END AS metric_value")


def _category_sql(cfg: Programme) -> str:
    base = "split_part(metric_name, '_', 1)"
    refined = [(f"{base} = {sql_literal(c)} AND metric_name ILIKE {sql_literal(p)}", sql_literal(v))
               for c, p, v in cfg.metric_categories]
    return sql_case(refined, base)


def resolved_districts(districts: DataFrame, eligible: DataFrame, mpo_lookup: DataFrame,
                       cfg: Programme = DEFAULT) -> DataFrame:
    """Abbreviation and name of each change-order district (one row per resolution).

    The abbreviation comes from the distinct (abbreviation, district) pairs of
    eligible project lines, compared trimmed and lower-cased, else from the
    organisation whose change-order alias equals the district.  The name is
    that organisation's short name, else the district with an initial capital.
    Configured districts are forced onto a given abbreviation and name.
    """
    pairs = (eligible.select(F.col("district_division_abbr").alias("_pd_abbr"),
                             F.col("district_division").alias("_pd_district")).distinct()
             .select("_pd_abbr", F.lower(F.trim("_pd_district")).alias("_pd_key")))
    d = districts.join(pairs, F.lower(F.trim(districts["district"])) == pairs["_pd_key"], "left")
    mpo = mpo_lookup.select(F.col("change_orders_mpo").alias("_alias"),
                            F.col("district_abbr").alias("_mpo_abbr"),
                            F.col("mpo_short").alias("_mpo_short"))
    d = d.join(mpo, d["district"] == mpo["_alias"], "left")
    forced_abbr = [(f"district = {sql_literal(x)}", sql_literal(a)) for x, a, _ in cfg.district_overrides]
    forced_name = [(f"district = {sql_literal(x)}", sql_literal(n)) for x, _, n in cfg.district_overrides]
    forced = " OR ".join(f"district = {sql_literal(x)}" for x, _, _ in cfg.district_overrides)
    name = ("CASE WHEN district = _alias AND _alias <> '' THEN _mpo_short "
            "ELSE concat(upper(substring(district, 1, 1)), lower(substring(district, 2))) END")
    return d.selectExpr(
        *[f"`{c}`" for c in districts.columns],
        f"{sql_case(forced_abbr, 'coalesce(_pd_abbr, _mpo_abbr)')} AS district_division_abbr",
        f"{sql_case(forced_name, name)} AS name",
        f"coalesce({forced or 'false'}, false) AS _forced")


def change_orders_by_label(current: DataFrame, eligible: DataFrame, mpo_lookup: DataFrame,
                           cfg: Programme = DEFAULT) -> DataFrame:
    """Current change orders by district, category, metric and reporting label.

    Renames metrics, sums the metric families per district, takes the
    category from the metric name (dropping the excluded category), resolves
    the district and labels the row; duplicates are removed at the end.
    """
    co = _rolled_up(current.select("district", "metric_name", "metric_value"), cfg)
    co = co.selectExpr("*", f"{_category_sql(cfg)} AS category").where(
        F.col("category") != cfg.dropped_category)
    resolved = resolved_districts(co, eligible, mpo_lookup, cfg)
    generic = "concat(district_division_abbr, ' - ', name)"
    label = sql_case([("_forced", generic)]
                     + [(f"metric_name ILIKE {sql_literal(r.pattern)}", sql_literal(r.value))
                        for r in cfg.metric_labels], generic)
    return resolved.selectExpr(
        "district", f"{label} AS district_mpo_division", "category", "metric_name",
        "metric_value AS change_orders_amount").distinct()


def district_label_crosswalk(current: DataFrame, eligible: DataFrame, mpo_lookup: DataFrame,
                             cfg: Programme = DEFAULT) -> DataFrame:
    """Each distinct change-order district with the abbreviation(s) and name it resolves to."""
    districts = current.select("district").distinct()
    r = resolved_districts(districts, eligible, mpo_lookup, cfg)
    return r.select("district", "district_division_abbr", "name",
                    F.concat("district_division_abbr", F.lit(" - "), "name").alias("generic_label")
                    ).distinct()


def totals_with_change_orders(balanced: DataFrame, co_labelled: DataFrame,
                              cfg: Programme = DEFAULT) -> DataFrame:
    """Attach base-year change orders to the balanced totals (label case ignored).

    Base-year rows are fully joined with the change orders and grouped by
    every other column, summing the change orders; there, missing measures
    count 0.  Rows of other years keep their values (NULLs and duplicates
    included) with 0 change orders; rows without a year are dropped, as is
    the dropped category (and a NULL category).

    One pass over the totals: the year test is part of the join condition,
    and the grouping counts each group's rows, so rows of other years (which
    are never merged) are restored exactly by repeating them.
    """
    c = co_labelled.selectExpr("category AS _c_category", "district_mpo_division AS _c_label",
                               "change_orders_amount AS _c_amount")
    b = balanced
    j = b.join(c, (b["category"] == c["_c_category"])
               & (F.lower(b["district_mpo_division"]) == F.lower(c["_c_label"]))
               & (b["fy"] == cfg.base_year), "full")
    # The programmed amount is never NULL on the totals side: it marks presence.
    base = f"(total_authorized_amount IS NULL OR fy = {cfg.base_year})"
    measures = ["total_authorized_amount", "total_targets", "carryovers",
                "targets_carryovers_combined"]
    rows = j.selectExpr(
        "coalesce(category, _c_category) AS category",
        "coalesce(district_mpo_division, _c_label) AS district_mpo_division",
        f"CASE WHEN total_authorized_amount IS NOT NULL THEN fy ELSE {cfg.base_year} END AS fy",
        *[f"CASE WHEN {base} THEN coalesce({m}, 0D) ELSE {m} END AS {m}" for m in measures],
        "coalesce(_c_amount, 0D) AS _c_amount", f"{base} AS _base")
    rows = rows.where(f"fy IS NOT NULL AND category <> {sql_literal(cfg.dropped_category)}")
    keys = ["category", "district_mpo_division", "fy"] + measures
    grouped = rows.groupBy(*keys, "_base").agg(
        exact_sum("_c_amount").alias("change_orders_amount"), F.count(F.lit(1)).alias("_n"))
    return grouped.selectExpr(
        *keys, "change_orders_amount",
        "explode(array_repeat(0, CAST(CASE WHEN _base THEN 1 ELSE _n END AS INT))) AS _copy"
    ).drop("_copy")


def change_order_snapshot_diff(long: DataFrame, files: DataFrame,
                               cfg: Programme = DEFAULT) -> DataFrame:
    """Per district and metric: the two newest snapshots side by side and their delta."""
    def summed(rank: int, name: str) -> DataFrame:
        return (snapshot(long, files, cfg, rank).groupBy("district", "metric_name")
                .agg(exact_sum("metric_value").alias(name)))

    cur, prev = summed(1, "current_value"), summed(2, "previous_value")
    prev = prev.select(F.col("district").alias("_p_district"),
                       F.col("metric_name").alias("_p_metric"), "previous_value")
    j = prev.join(cur, prev["_p_district"].eqNullSafe(cur["district"])
                  & (prev["_p_metric"] == cur["metric_name"]), "full")
    j = j.withColumn("district", F.coalesce("district", "_p_district")).withColumn(
        "metric_name", F.coalesce("metric_name", "_p_metric"))
    delta = (F.coalesce("current_value", F.lit(0.0)).cast("decimal(38,6)")
             - F.coalesce("previous_value", F.lit(0.0)).cast("decimal(38,6)")).cast("double")
    return j.select("district", "metric_name", "previous_value", "current_value",
                    delta.alias("delta"))
