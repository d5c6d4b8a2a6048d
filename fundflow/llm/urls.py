"""Filters pages by explicit rules for hosts and paths, and else by the reputation of the host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, start of the path): the longest that fits a page decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Public suffixes of two parts under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in")

#: A page goes if its host's rate of bad pages is above this limit beyond reasonable doubt.
MOST_BAD = 0.4
#: Standard deviations from the mean to the bound of "beyond reasonable doubt" (95 % on one side).
CERTAINTY = 1.645
#: Least and most labelled pages that a prior counts as.
PRIOR_PAGES = (2.0, 1000.0)


def host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty where there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...], value: int | None = None) -> Column:
    """The longest rule that fits, as text, or one of its parts; null where none fits."""
    found = F.lit(None).cast("string")
    for parts in sorted(rules, key=lambda parts: (len(parts[1] + parts[2]), parts)):
        fits = ((host == parts[1]) | host.endswith("." + parts[1])) & path.startswith(parts[2])
        found = F.when(fits, F.lit(parts[1] + parts[2] if value is None else parts[value])).otherwise(found)
    return found


def suffix(host: Column) -> Column:
    """The part of a host under which names are registered."""
    parts = F.split(host, r"\.")
    last_two = F.concat_ws(".", F.slice(parts, -2, 2))
    return F.when((F.size(parts) > 1) & last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.element_at(parts, -1))


def registered_domain(host: Column) -> Column:
    """The registered name that a host belongs to: its suffix and one part more."""
    parts = F.split(host, r"\.")
    wanted = F.size(F.split(suffix(host), r"\.")) + 1
    return F.concat_ws(".", F.slice(parts, -F.least(wanted, F.size(parts)), F.least(wanted, F.size(parts))))


def _pages_of_prior(counts: DataFrame, group: list[str]) -> DataFrame:
    """One row: how many pages the prior of a group's members counts as, by the spread of their rates.

    If members differ no more than chance allows, the prior is strong; if they differ much, it is weak. The spread is
    that of a beta-binomial, by the method of moments.
    """
    groups = counts.groupBy(*group).agg(F.sum("bad").alias("_bad"), F.sum("n").alias("_n"))
    joined = counts.join(groups, group) if group else counts.crossJoin(groups)
    rate = F.col("_bad") / F.col("_n")
    sums = joined.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * rate, 2) - F.col("n") * rate * (1 - rate)).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * rate * (1 - rate)).alias("scale"),
    )
    alike = F.when((F.col("scale") > 0) & (F.col("excess") > 0), F.col("scale") / F.col("excess") - 1).otherwise(PRIOR_PAGES[1])
    return sums.select(F.greatest(F.lit(PRIOR_PAGES[0]), F.least(F.lit(PRIOR_PAGES[1]), alike)).alias("prior_pages"))


def reputation(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Posterior rates of bad pages per host, registered domain, suffix and overall, from (host, bad) rows.

    Each level's rate is shrunk towards that of the level above: (bad + prior * rate above) / (n + prior). The tables
    have rate and n; n counts the labelled pages and the prior's.
    """
    hosts = (
        outcomes.where(F.col("bad").isNotNull() & (F.col("host") != ""))
        .groupBy("host")
        .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count(F.lit(1)).alias("n"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", suffix(F.col("host")))
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    overall = suffixes.agg(
        ((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("rate"),
        (F.coalesce(F.sum("n"), F.lit(0)) + 2).cast("double").alias("n"),
    )

    def shrunk(counts: DataFrame, above: DataFrame, key: str | None, name: str) -> DataFrame:
        above = above.select(*([key] if key else []), F.col("rate").alias("above"))
        joined = counts.join(above, key) if key else counts.crossJoin(F.broadcast(above))
        group = [key] if key else []
        return joined.crossJoin(F.broadcast(_pages_of_prior(counts, group))).select(
            name,
            ((F.col("bad") + F.col("prior_pages") * F.col("above")) / (F.col("n") + F.col("prior_pages"))).alias("rate"),
            (F.col("n") + F.col("prior_pages")).alias("n"),
        )

    by_suffix = shrunk(suffixes, overall, None, "suffix")
    by_domain = shrunk(domains, by_suffix, "suffix", "domain")
    return shrunk(hosts, by_domain, "domain", "host"), by_domain, by_suffix, overall


def judge(pages: DataFrame, outcomes: DataFrame, id: str = "page_id", url: str = "url", rules: tuple = RULES) -> DataFrame:
    """One row per page: id, host, path, the rule that fits, verdict, and the host's rate of bad pages with its bound.

    outcomes has url and bad (true or false) for pages whose quality is known; nulls there are passed over. A page
    without a rule is blocked if the lower bound of its host's rate is above the limit. A host without known pages has
    the rate of its registered domain, else of its suffix, else of all. A null url, or one without ://, has an empty
    host, fits no rule and has the overall rate. Repeated pages are each judged; other columns are left out.
    """
    by_host, by_domain, by_suffix, overall = reputation(outcomes.select(host(F.col("url")).alias("host"), "bad"))
    rows = pages.select(F.col(id).alias("_id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    distinct = rows.select("host").distinct()
    known = (
        distinct.withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", suffix(F.col("host")))
        .join(by_host.select("host", F.struct("rate", "n").alias("h")), "host", "left")
        .join(by_domain.select("domain", F.struct("rate", "n").alias("d")), "domain", "left")
        .join(by_suffix.select("suffix", F.struct("rate", "n").alias("s")), "suffix", "left")
        .crossJoin(F.broadcast(overall.select(F.struct("rate", "n").alias("o"))))
        .select("host", F.coalesce("h", "d", "s", "o").alias("known"))
    )
    rate, n = F.col("known.rate"), F.col("known.n")
    bound = F.greatest(F.lit(0.0), rate - CERTAINTY * F.sqrt(rate * (1 - rate) / (n + 1)))
    judged = rows.join(known, "host").withColumn("least_bad", bound)
    by_rule = rule(F.col("host"), F.col("path"), rules, 0)
    return judged.select(
        F.col("_id").alias(id),
        "host",
        "path",
        rule(F.col("host"), F.col("path"), rules).alias("rule"),
        F.coalesce(by_rule, F.when(F.col("least_bad") > MOST_BAD, "block").otherwise("allow")).alias("verdict"),
        rate.alias("bad_rate"),
        "least_bad",
    )
