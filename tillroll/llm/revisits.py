"""Resolve not-modified revisits of a web archive to the response they stand for.

A crawler that asks again for a known page may be told "304 Not Modified". The
archive then holds a revisit record without a body. It stands for the latest
earlier full response of the same address, if the validators that both name
(ETag, Last-Modified) agree; the new headers then update the stored ones, as a
cache would do it.

The latest earlier response is found with running maxima, first over days and
then inside each day, so an address with very many captures is not sorted in
one task. Bodies are joined last, and only to the revisits that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer must not change: they describe its own message, or the stored body.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """The address with lower-case scheme and host, without default port and fragment, and with at least the path "/"."""
    whole = F.regexp_replace(F.trim(url), r"#.*$", "")
    origin = F.lower(F.regexp_extract(whole, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(whole, F.length(origin) + 1, F.length(whole))
    bare = F.regexp_replace(F.regexp_replace(origin, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.when(origin == "", whole).otherwise(F.concat(bare, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def lower_headers(headers: Column) -> Column:
    """A map of headers with lower-case names; of several spellings of a name the last in order counts. Never null."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    name = lambda e: F.lower(e["key"])
    last = F.filter(entries, lambda e, at: ~F.exists(F.slice(entries, at + 2, F.size(entries)), lambda later: name(later) == name(e)))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(name(e), e["value"])))


def _validator(headers: Column, name: str) -> Column:
    value = F.trim(F.element_at(headers, F.lit(name)))
    return F.when(value != "", F.regexp_replace(value, "^W/", "") if name == "etag" else value)


def merge_headers(stored: Column, update: Column) -> Column:
    """The stored headers, with those of the update that it may change."""
    allowed = F.map_filter(update, lambda name, _: ~name.isin(*KEPT_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name))
    return F.map_concat(kept, allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, state, response_id, headers and body.

    captures needs record_id (different for each row), url, captured_at
    (timestamp), kind ("response" or "revisit"), headers (map of strings) and
    body; other kinds and columns are left out. state is

    - resolved: response_id names the response, headers are merged, body is its body;
    - changed: a validator that both name differs; response_id is given, headers and body are null;
    - unknown: there is no earlier full response, or url or captured_at is null; all three are null.

    Of responses at the same time the one with the larger record_id counts as
    later; a response at the revisit's own time is not earlier. A response
    whose body is null is not a full one.
    """
    rows = captures.select("record_id", "captured_at", "kind", "url", canonical_url(F.col("url")).alias("address"), lower_headers(F.col("headers")).alias("headers"), "body")
    revisits = rows.where(F.col("kind") == "revisit").drop("body", "kind")
    responses = rows.where((F.col("kind") == "response") & F.col("body").isNotNull() & F.col("address").isNotNull() & F.col("captured_at").isNotNull())

    day, pointer = F.to_date("captured_at").alias("day"), F.struct("captured_at", "record_id")
    timed = responses.select("address", day, "captured_at", pointer.alias("response"), F.lit(None).cast(captures.schema["record_id"].dataType).alias("asks"))
    asked = revisits.where(F.col("address").isNotNull() & F.col("captured_at").isNotNull()).select("address", day, "captured_at", F.lit(None).cast(timed.schema["response"].dataType).alias("response"), F.col("record_id").alias("asks"))
    events = timed.unionByName(asked)
    earlier_days = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("address", "day").agg(F.max("response").alias("latest")).withColumn("latest", F.max("latest").over(earlier_days))
    # a range frame ending before the current row's time leaves out responses at the same time
    micros = F.unix_micros("captured_at")
    earlier = Window.partitionBy("address", "day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        events.withColumn("same_day", F.max("response").over(earlier))
        .where(F.col("asks").isNotNull())
        .join(days, ["address", "day"])
        .select(F.col("asks").alias("record_id"), F.coalesce("same_day", "latest")["record_id"].alias("response_id"))
    )

    stored = responses.select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body")
    both = revisits.join(found, "record_id", "left").join(stored, "response_id", "left")
    differs = [F.coalesce(_validator(F.col("headers"), v) != _validator(F.col("stored"), v), F.lit(False)) for v in ("etag", "last-modified")]
    state = F.when(F.col("response_id").isNull(), "unknown").when(differs[0] | differs[1], "changed").otherwise("resolved")
    resolved = F.col("state") == "resolved"
    return both.withColumn("state", state).select(
        "record_id", "url", "captured_at", "state", "response_id",
        F.when(resolved, merge_headers(F.col("stored"), F.col("headers"))).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
