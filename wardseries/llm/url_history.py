"""URL filters as they stood when each page was fetched.

A block list changes over time. Its dated entries become validity intervals, and
each capture is matched with the entries that were active at its fetch time, not
with today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//[^/?#]*([^?#]*)"


def url_keys(url: Column) -> Column:
    """Everything a list may name to cover ``url``: its host, the domains above it, and its leading paths.

    ``https://a.b.org/x/y?q`` has b.org, a.b.org, org, a.b.org/x and a.b.org/x/y.
    Hosts are lower-cased; scheme, user, port, query and fragment don't count. A
    null url or one without a host has no keys.
    """
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    keys = F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))
    return F.when(F.length(host) > 0, keys).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals: ``entry``, ``category``, ``valid_from`` and ``valid_to``.

    ``entries`` has ``entry`` (a domain, or a host with a leading path), ``category``,
    ``changed_at`` and ``listed`(true when added or confirmed, false when taken off).
    Case counts in paths but not in hosts, and slashes at the end don't count. An interval ends before the entry's next change, or never (null). Of changes at
    the same moment, one that lists wins. Changes without entry or time don't count.
    """
    host = F.substring_index("entry", "/", 1)
    entry = F.regexp_replace(F.concat(F.lower(host), F.substr("entry", F.length(host) + 1)), "/+$", "")
    order = Window.partitionBy("entry", "category").orderBy("changed_at")
    changes = (entries.where("entry is not null and changed_at is not null")
               .groupBy(entry.alias("entry"), "category", "changed_at").agg(F.max("listed").alias("listed")))
    return (changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge each capture by the list entries active when it was fetched.

    ``captures`` has ``page_id`` (unique), ``url`` and ``fetched_at``. Returns for
    every capture ``page_id``, ``url``, ``fetched_at``, ``blocked``, ``matches``
    (active entries that cover it), and the longest of these as ``entry`` with its
    ``category`` (ties to the first by alphabet). Captures without url or fetch
    time match nothing. The join is on equal keys, so a host with very many
    captures can be split, and each key meets only its own intervals.
    """
    keyed = captures.select("page_id", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = (keyed.join(validity_intervals(entries), "entry")
              .where((F.col("fetched_at") >= F.col("valid_from"))
                     & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))))
    best = F.min(F.struct((-F.length("entry")).alias("shortness"), F.col("entry"), F.col("category")))
    found = active.groupBy("page_id").agg(F.count("*").alias("matches"), best.alias("best"))
    return (captures.select("page_id", "url", "fetched_at").join(found, "page_id", "left")
            .select("page_id", "url", "fetched_at", F.col("matches").isNotNull().alias("blocked"),
                    F.coalesce("matches", F.lit(0)).alias("matches"), "best.entry", "best.category"))
