"""Resolving "not modified" captures of a web archive to the response they refer to."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowcast.session import staged

#: Query parameters that track the visitor and don't select content.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid|sessionid|phpsessid|jsessionid|sid)(=|$)"
#: Headers that describe one message or its encoding; a 304 response doesn't update them.
NOT_MERGED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """The form in which two addresses of one resource agree.

    Scheme, ``www.``, default port, fragment, trailing slashes and tracking parameters are
    dropped, the host is lower-cased and parameters are sorted.  Null for null or blank input.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    full = F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(F.trim(url) != "", full)


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ only in case, the last wins."""
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    last = F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"])
    return F.map_from_arrays(names, last)


def _same_validators(found: Column, asked: Column) -> Column:
    """A revisit confirms a response unless an entity tag or modification date of both differs.

    Entity tags are compared weakly.  If both messages have one, the date doesn't matter.
    """
    tag = lambda h: F.regexp_replace(F.trim(h["etag"]), "^W/", "")
    date = lambda h: F.trim(h["last-modified"])
    return F.coalesce(tag(found) == tag(asked), date(found) == date(asked), F.lit(True))


def _merged(found: Column, asked: Column) -> Column:
    updates = F.map_filter(asked, lambda k, v: ~k.isin(*NOT_MERGED) & v.isNotNull())
    kept = F.map_filter(found, lambda k, v: ~F.map_contains_key(updates, k))
    return F.map_concat(kept, updates)


def _carry_forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each sorted capture the last full response of its URL before it, within the partition."""
    url, newest = None, None
    for rows in batches:
        found = []
        for u, full, capture in zip(rows["url"], rows["is_full"], rows["capture_id"]):
            if u != url:
                url, newest = u, None
            found.append(newest)
            if full:
                newest = capture
        yield rows.assign(response_id=pd.Series(found, index=rows.index, dtype="object"))


def earlier_responses(captures: DataFrame) -> DataFrame:
    """As-of join within ``url, time, capture_id, is_full``: adds ``response_id``.

    That is the last full response of the same URL before the capture, in the order of time
    and then id, or null.  Captures are dealt out by ranges of URL and time, so a URL with
    very many captures spans many partitions.  Only the first URL of a partition can have
    begun in an earlier one, and what it needs from there is one row per partition.
    """
    order = ["url", "time", "capture_id"]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([*ordered.schema, StructField("response_id", StringType())])
    found = staged(ordered.mapInPandas(_carry_forward, schema).withColumn("part", F.spark_partition_id()), "captures")
    latest = F.when(F.col("is_full"), F.col("capture_id")).otherwise(F.col("response_id")).alias("latest")
    edges = found.groupBy("part").agg(F.min("url").alias("first"), F.max(F.struct(*order, latest)).alias("last"))
    marks = edges.select("part", F.col("last.url").alias("url"), F.col("last.latest").alias("latest"), F.lit(1).alias("end"))
    marks = marks.union(edges.select("part", "first", F.lit(None).cast("string"), F.lit(0)))
    so_far = Window.partitionBy("url").orderBy("part", "end").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marks.withColumn("carried", F.last("latest", ignorenulls=True).over(so_far))
        .where("end = 0 AND carried IS NOT NULL")
        .select("part", "url", "carried")
    )
    return (
        found.join(carried, ["part", "url"], "left")
        .withColumn("response_id", F.coalesce("response_id", "carried"))
        .drop("part", "carried")
    )


def resolve_revisits(
    captures: DataFrame,
    id_col: str = "record_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
    revisit_col: str = "is_revisit",
    headers_col: str = "headers",
) -> DataFrame:
    """Finds the stored response behind every revisit record and the headers it now has.

    ``captures`` holds full responses and revisits ("304 Not Modified"), with their HTTP headers
    as ``map<string,string>``.  Returns one row per revisit: ``record_id, canonical_url,
    response_id, outcome, headers``.  The outcome is

    - ``resolved``: the latest earlier full response of the canonical URL has the same entity tag
      (or, without one, modification date); ``headers`` are its own, updated by those of the
      revisit that a 304 response may change;
    - ``changed``: that response has other validators, so its body isn't what the revisit confirmed;
    - ``missing``: there is no earlier full response, or the revisit has no URL or time.

    For the last two, ``headers`` are those of the revisit.  Header names become lower-case.  Null
    headers count as none.  Records without an id are left out, and of records with the same id one
    is used.  An empty table gives an empty result.  The body is found in ``captures`` by
    ``response_id``; it isn't moved here.
    """
    no_headers = F.create_map().cast("map<string,string>")
    records = (
        captures.select(
            F.col(id_col).cast("string").alias("capture_id"),
            canonical_url(F.col(url_col)).alias("url"),
            F.col(time_col).cast("timestamp").alias("time"),
            (~F.coalesce(F.col(revisit_col), F.lit(False))).alias("is_full"),
            _lower_keys(F.coalesce(F.col(headers_col), no_headers)).alias("headers"),
        )
        .where("capture_id IS NOT NULL")
        .dropDuplicates(["capture_id"])
    )
    records = staged(records, "web-records")
    placed = records.where("url IS NOT NULL AND time IS NOT NULL").select("url", "time", "capture_id", "is_full")
    links = earlier_responses(placed).where("NOT is_full").select("capture_id", "response_id")
    stored = records.where("is_full").select(F.col("capture_id").alias("response_id"), F.col("headers").alias("stored"))
    found = records.where("NOT is_full").join(links, "capture_id", "left").join(stored, "response_id", "left")
    same = _same_validators(F.col("stored"), F.col("headers"))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    return found.withColumn("outcome", outcome).select(
        F.col("capture_id").alias("record_id"),
        F.col("url").alias("canonical_url"),
        "response_id",
        "outcome",
        F.when(F.col("outcome") == "resolved", _merged(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
