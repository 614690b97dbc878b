"""URL filters by dated lists: was an address listed when it was fetched?

Lists change.  Their dated additions and removals become intervals in which an
entry was active, and every capture is judged by the entries active at the
time of its fetch, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import saved


def url_host(url: Column) -> Column:
    """The host in lower case, without user, port and trailing dot; '' when there is none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:\d*)?$", ""))


def host_suffixes(host: Column) -> Column:
    """The host and its parent domains: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    parts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return F.when(host != "", parts).otherwise(F.array().cast("array<string>"))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, domain, active_from, active_to`` from dated list changes.

    ``changes`` has ``list_name, domain, changed_at`` and ``listed`` (true for an
    addition, false for a removal).  Repeated additions and removals change
    nothing; of changes at the same time, an addition wins; a domain that is not
    removed stays active (``active_to`` is null).  Intervals of one entry are
    disjoint and half-open.  Rows with a null are left out.
    """
    columns = ["list_name", "domain", "changed_at"]
    domain = F.lower(F.regexp_replace(F.trim("domain"), r"^\.+|\.+$", ""))
    states = changes.dropna(subset=[*columns, "listed"]).withColumn("domain", domain)
    states = states.groupBy(*columns).agg(F.max("listed").alias("listed"))
    in_order = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    turns = states.withColumn("was", F.lag("listed", 1, False).over(in_order)).where(F.col("was") != F.col("listed"))
    until = F.lead("changed_at").over(in_order)
    spans = turns.select("list_name", "domain", F.col("changed_at").alias("active_from"), until.alias("active_to"), "listed")
    return spans.where("listed").drop("listed")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``lists``: the lists that held the host, or
    a parent domain of it, when the page was fetched.

    Needs ``page_id, url, fetched_at``; columns named like the results are
    replaced.  Captures without a host, an id or a time match no entry.  A capture meets at
    most one interval per list and domain, so a busy host gives no more rows than
    it has captures; skewed hosts are split by adaptive execution.
    """
    captures = captures.select(*[c for c in captures.columns if c not in ("blocked", "lists")])
    intervals = saved(entry_intervals(changes), "list-intervals")
    asked = captures.select("page_id", "url", "fetched_at", F.explode(host_suffixes(url_host(F.col("url")))).alias("domain"))
    active = (F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    matched = asked.join(intervals, "domain").where(active)
    lists = matched.groupBy("page_id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    judged = captures.join(lists, ["page_id", "url", "fetched_at"], "left")
    names = F.coalesce("lists", F.array().cast("array<string>"))
    return judged.select(*captures.columns, (F.size(names) > 0).alias("blocked"), names.alias("lists"))
