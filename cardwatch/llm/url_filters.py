"""URL filter lists applied as they stood when each page was fetched.

A list is a log of dated entries: at some time a pattern was set to an action such as "block" or "allow", or lifted (a null
action).  Each entry holds until the pattern's next one, which makes validity intervals.  A capture is joined with the
entries that were active at its fetch time.  A pattern is a host, which covers its subdomains, or a host and a path, which
covers what lies below that path.  The longest active pattern decides, so an allowed folder can lie on a blocked host.

Defined results: a capture without a url, host, fetch time or active pattern has a null action and pattern.  Of entries for
one pattern at the same time the one with the alphabetically first action holds, a lift only when alone.  Repeated captures
stay.  Paths are compared with case, hosts without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.main_text import host


def normal_pattern(pattern: Column) -> Column:
    """A pattern with its host in lower case and without closing slashes, as covering_patterns() writes them."""
    name = F.regexp_extract(pattern, r"^\s*([^/\s]*)", 1)
    return F.concat(F.lower(name), F.regexp_extract(pattern, r"^\s*[^/\s]*(/.*?)?[/\s]*$", 1))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, action, begins, ends) from the log (pattern, action, at); ends is null for what still holds."""
    listed = entries.withColumn("pattern", normal_pattern(F.col("pattern"))).where("pattern != '' and at is not null")
    changes = listed.groupBy("pattern", "at").agg(F.min("action").alias("action"))
    following = F.lead("at").over(Window.partitionBy("pattern").orderBy("at"))
    return (changes.select("pattern", "action", F.col("at").alias("begins"), following.alias("ends"))
            .where("action is not null"))


def covering_patterns(url: Column) -> Column:
    """All patterns that cover a url: its host, the domains above it, and the host with each folder of the path."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^?#]*)", 1)
    parts = F.split(path, "/")
    folders = F.transform(F.slice(parts, 2, F.size(parts)), lambda _, i: F.concat(
        host(url), F.array_join(F.slice(parts, 1, i + 2), "/")))
    return F.filter(F.array_distinct(F.concat(domains, folders)), lambda p: (p != "") & ~p.endswith("/"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """captures (page_id, url, fetched_at) with the action and pattern that held for them."""
    asked = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = asked.select("*", F.explode(covering_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("begins")) & (F.col("ends").isNull() | (F.col("fetched_at") < F.col("ends")))
    held = asked.join(validity_intervals(entries), "pattern").where(active)
    best = held.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("pattern").alias("size"), "pattern", "action", "begins")).alias("best"))
    best = best.select("url", "fetched_at", "best.action", "best.pattern", F.col("best.begins").alias("listed_at"))
    return captures.select("page_id", "url", "fetched_at").join(best, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "action", "pattern", "listed_at")
