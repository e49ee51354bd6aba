"""Was a page's address on a filter list at the time when the page was fetched?

Filter lists change: an entry is added, later withdrawn, perhaps added again. Each pattern's
dated entries become validity intervals, and every capture is joined to the intervals that
hold its fetch time, so that an old crawl is judged by the list of its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ADDRESS = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?(/[^?#]*)?"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``action``, ``valid_from`` and ``valid_to`` (null: until now) from dated entries.

    ``entries`` has ``pattern`` (a domain, or a domain with a path), ``action`` and ``since``. An
    entry holds until the pattern's next one. Of entries with the same time, the action that
    sorts last holds. Entries without a pattern or time are left out.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"/+$", "")
    known = entries.where("pattern is not null and since is not null").select(pattern.alias("pattern"), "since", "action")
    dated = known.groupBy("pattern", "since").agg(F.max("action").alias("action"))
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return dated.select("pattern", "action", F.col("since").alias("valid_from"), following.alias("valid_to"))


def patterns_of(url: Column) -> Column:
    """Every pattern that covers an address: its domain, the domains above, and its own paths."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _ADDRESS, 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.array_remove(F.split(F.lower(F.regexp_extract(url, _ADDRESS, 2)), "/+"), "")
    count = F.size(steps)
    paths = F.transform(F.when(count > 0, F.sequence(F.lit(1), F.greatest(count, F.lit(1)))).otherwise(F.array().cast("array<int>")), lambda i: F.concat_ws("/", host, F.slice(steps, 1, i)))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame, allow: str = "allow") -> DataFrame:
    """The list entry that decided about each capture at its fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns these with ``pattern`` and
    ``action`` of the most specific entry in force (null: none was) and ``blocked``: an action
    other than ``allow`` was in force. Captures without an address or time are not blocked.
    Repeated captures give one row; other columns are ignored.
    """
    pages = captures.select("page_id", "url", "fetched_at")
    probes = pages.select("*", F.explode_outer(patterns_of(F.col("url"))).alias("probe"))
    active = validity_intervals(entries)
    then = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    met = probes.join(active, (F.col("probe") == F.col("pattern")) & then, "left")
    found = F.max(F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern").alias("length"), "pattern", "action"))).alias("found")
    judged = met.groupBy("page_id", "url", "fetched_at").agg(found)
    return judged.select(
        "page_id", "url", "fetched_at", "found.pattern", "found.action", F.coalesce(F.col("found.action") != allow, F.lit(False)).alias("blocked")
    )
