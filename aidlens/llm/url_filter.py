"""Filtering of page captures by dated URL lists, with DataFrame functions only.

List entries come and go. Each change is an event (entry, category, action, changed_at), where an entry is a host, which
also covers its subdomains, or a host with a path prefix. The events of an entry become validity intervals, and a capture is
judged by the entries that were active when it was fetched.

Intervals are spread over the calendar months they touch, and captures join on entry and month. So an entry with a long
history, or a host with a large part of all captures, is divided by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(events: DataFrame) -> DataFrame:
    """(entry, category, since, until) from events; ``until`` is exclusive, and null while the entry is active.

    An ``add`` opens an interval if none is open and a ``remove`` closes it. Of events with equal entry, category and
    time, ``remove`` counts last. Events with a null in any of these columns do not count.
    """
    order = Window.partitionBy("entry", "category").orderBy("changed_at", "action")
    rows = events.select(F.lower("entry").alias("entry"), "category", "action", "changed_at").dropna()
    changes = rows.filter(F.col("action").isin("add", "remove")).withColumn("before", F.lag("action", 1, "remove").over(order))
    changes = changes.filter("action <> before").withColumn("until", F.lead("changed_at").over(order))
    return changes.filter("action = 'add' AND (until IS NULL OR until > changed_at)").select(
        "entry", "category", F.col("changed_at").alias("since"), "until")


def _host(url: Column) -> Column:
    """The host in lower case, without the dot that a fully qualified name may end with."""
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(F.lower(host), r"\.$", "")


def _month(time: Column) -> Column:
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def entries_for(url: Column) -> Column:
    """All entries that would cover ``url``: its host and parent domains, and its host with each leading part of the path."""
    labels = F.split(_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.filter(F.split(F.lower(F.regexp_extract(url, r"//[^/?#]+/([^?#]*)", 1)), "/"), lambda part: part != "")
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(path), F.lit(1))), lambda n: F.concat_ws("/", _host(url), F.slice(path, 1, n)))
    return F.when(_host(url) != "", F.array_distinct(F.concat(domains, prefixes)))


def judge(captures: DataFrame, events: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched_at): page_id, blocked, entries and categories active at fetch time.

    A capture without a readable host or without a fetch time matches nothing. Rows that repeat a page_id are one capture.
    """
    pages = captures.select("page_id", "url", "fetched_at")
    last = pages.agg(F.max("fetched_at").alias("last"))
    active = intervals(events).crossJoin(F.broadcast(last)).filter("since <= last")
    through = F.least(F.coalesce("until", "last"), "last")
    active = active.withColumn("month", F.explode(F.sequence(_month(F.col("since")), _month(through)))).drop("last")
    keyed = pages.select("page_id", "fetched_at", _month(F.col("fetched_at")).alias("month"), F.explode(entries_for(F.col("url"))).alias("entry"))
    hits = keyed.join(active, ["entry", "month"]).filter("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
    marks = hits.select("page_id", "entry", "category").unionByName(
        pages.select("page_id", F.lit(None).cast("string").alias("entry"), F.lit(None).cast("string").alias("category")))
    listed = marks.groupBy("page_id").agg(F.sort_array(F.collect_set("entry")).alias("entries"),
                                          F.sort_array(F.collect_set("category")).alias("categories"))
    return listed.select("page_id", (F.size("entries") > 0).alias("blocked"), "entries", "categories")
