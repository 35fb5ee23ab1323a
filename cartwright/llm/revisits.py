"""Resolving web-archive records of pages that were not modified.

A crawler that asks for a page it has, and is told that nothing changed, stores a revisit record
without a body. The body is that of the latest earlier full response for the same page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may renew in the stored response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
SLICE_SECONDS = 3600


def canonical_url(url: Column | str) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, default port, fragment, campaign
    parameters or closing slash, and a lower-case host."""
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    rest = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    tail = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(tail, "[/?&]+$", ""))


def header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: k == name)), 0)


def lower_names(headers: Column | str) -> Column:
    """Headers with lower-case names; of names that then coincide the first stays."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The response that each revisit record stands for.

    ``records`` has record_id, url, kind (``response`` or ``revisit``), fetched_at, status, headers
    (a map) and payload_digest. For each revisit this returns record_id, url, fetched_at, outcome,
    refers_to, status, headers and payload_digest of the latest response with status 200 fetched
    earlier for the same canonical URL (of several at one time the greatest record_id). The outcome is

    * resolved: the validators agree. The ETag decides, weak or strong, where both have one, else
      Last-Modified. Headers are the response's, renewed by those a 304 may send.
    * changed: the validators differ; no_validator: there is none to compare; no_response: there is no
      such response. Except for outcome and the revisit's own columns all are then null.

    A page can hold a large share of all records, so its history is cut into slices of time: slices
    are searched on their own, and then get the last response of the slices before them. A revisit
    without url or fetched_at has no_response. Repeated rows are each resolved; further columns are
    ignored.
    """
    rows = records.select(
        "record_id", "url", "kind", "fetched_at", canonical_url("url").alias("page"),
        F.unix_micros("fetched_at").alias("at"), lower_names("headers").alias("headers"), "status",
        "payload_digest")
    rows = rows.select(
        "record_id", "url", "kind", "fetched_at", "page", "at", "headers",
        F.floor(F.col("at") / (slice_seconds * 1_000_000)).alias("slice"),
        F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct(
            "at", "record_id", "status", "payload_digest", F.map_entries("headers").alias("headers"))
        ).alias("full"))
    timed = rows.where("page IS NOT NULL AND at IS NOT NULL")
    before = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("page", "slice").agg(F.max("full").alias("full")).select(
        "page", "slice", F.max("full").over(earlier).alias("carried"))
    linked = timed.withColumn("found", F.max("full").over(before)).where("kind = 'revisit'").join(
        carried, ["page", "slice"]).withColumn("found", F.coalesce("found", "carried"))
    adrift = rows.where("kind = 'revisit' AND (page IS NULL OR at IS NULL)").withColumn(
        "found", F.lit(None).cast(linked.schema["found"].dataType))
    own = F.col("headers")
    stored = F.map_from_entries("found.headers")
    tag = [F.regexp_replace(header(h, "etag"), "^W/", "") for h in (own, stored)]
    date = [header(h, "last-modified") for h in (own, stored)]
    outcome = (F.when(F.col("found").isNull(), "no_response")
               .when(tag[0] == tag[1], "resolved").when(tag[0] != tag[1], "changed")
               .when(date[0] == date[1], "resolved").when(date[0] != date[1], "changed")
               .otherwise("no_validator"))
    renewed = F.map_filter(own, lambda k, v: k.isin(*RENEWED))
    kept = F.map_filter(stored, lambda k, v: ~F.coalesce(F.map_contains_key(renewed, k), F.lit(False)))
    columns = ["record_id", "url", "fetched_at", "headers", "found"]
    both = linked.select(columns).unionByName(adrift.select(columns)).withColumn("outcome", outcome)
    done = F.col("outcome") == "resolved"
    return both.select(
        "record_id", "url", "fetched_at", "outcome",
        F.when(done, F.col("found.record_id")).alias("refers_to"),
        F.when(done, F.col("found.status")).alias("status"),
        F.when(done, F.map_concat(kept, renewed)).alias("headers"),
        F.when(done, F.col("found.payload_digest")).alias("payload_digest"))
