"""Web-archive records that say "not modified", resolved to the response they stand for.

A crawler that is told 304 Not Modified stores a revisit record with headers
only. Its content is that of the latest earlier full response of the same
canonical address, provided the validators agree. The search is an as-of join
written as a running "last response so far" in time order. An address captured
very often would put all its records in one task, so time is cut into days:
each day starts with the last response of the days before, and days are then
independent.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 response may bring up to date.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Address without scheme, fragment, user, default port, leading ``www.`` and final slash; host in lower case."""
    text = F.regexp_replace(F.trim(url), r"#[\s\S]*$", "")
    host = F.regexp_extract(text, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/?]*)", 1)
    rest = F.regexp_replace(text, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    return F.concat(host, F.regexp_replace(rest, r"/+(?=\?|$)", ""))


def header(headers: Column, name: str) -> Column:
    """Value of a header field whatever its case; null if absent."""
    return F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)[0]["value"]


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of fields that differ only in case the first stays."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(
        n.alias("key"), F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"].alias("value"))))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """A row per revisit record of ``captures`` with the response it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map) and ``payload_digest``; other columns are left out.
    Status 200 is a full response and 304 a revisit; others are ignored.

    Returns ``record_id``, ``url``, ``captured_at``, ``refers_to`` (the
    response's record), ``payload_digest`` (its content), ``headers`` (the
    response's, with the fields a 304 may change taken from the revisit) and
    ``outcome``:

    * ``resolved``: the entity tags agree, weakly compared, or without tags on
      both sides the modification dates do;
    * ``unverified``: neither can be compared, and the latest response is taken;
    * ``changed``: the validators differ, so the content isn't known;
    * ``missing``: the address has no earlier response.

    The last two leave ``refers_to``, ``payload_digest`` and ``headers`` null.
    Of responses at one instant the greatest record_id counts, a null one last; a revisit may
    refer to a response of its own instant. Records with a null address or
    time are never joined: such revisits are ``missing``. Repeated rows give
    repeated results.
    """
    names = lower_names(F.col("headers"))
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", (F.col("status") == 304).alias("revisit"), canonical_url(F.col("url")).alias("address"),
        F.to_date("captured_at").alias("day"), names.alias("headers"), "payload_digest")
    response = F.struct("record_id", "headers", "payload_digest")
    placed = rows.where("address is not null and captured_at is not null")

    # The last response of each day, and with it the one that each later day starts from.
    full = placed.where(~F.col("revisit"))
    closing = full.groupBy("address", "day").agg(F.max(F.struct("captured_at", "record_id")).alias("last"))
    days = placed.where("revisit").select("address", "day").distinct().join(closing, ["address", "day"], "full")
    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumn("last", F.last("last", ignorenulls=True).over(before)).where("last is not null")
    opening = opening.select(F.col("address").alias("of"), F.col("day").alias("starts"), F.col("last.captured_at").alias("at"),
                             F.col("last.record_id").alias("record")).distinct()
    same = (F.col("address") == F.col("of")) & (F.col("captured_at") == F.col("at")) & F.col("record_id").eqNullSafe(F.col("record"))
    carried = full.join(opening, same).dropDuplicates(["address", "starts"]).select(
        "address", F.col("starts").alias("day"), F.lit(None).cast("timestamp").alias("captured_at"), "record_id",
        F.lit(False).alias("revisit"), F.lit(None).cast("string").alias("url"), "headers", "payload_digest")

    in_day = Window.partitionBy("address", "day").orderBy("captured_at", "revisit", "record_id")
    found = F.last(F.when(~F.col("revisit"), response), ignorenulls=True).over(in_day)
    columns = ["record_id", "url", "captured_at", "headers", "found"]
    joined = placed.unionByName(carried).withColumn("found", found).where("revisit").select(*columns)
    adrift = rows.where("revisit and (address is null or captured_at is null)")
    joined = joined.unionByName(adrift.withColumn("found", F.lit(None).cast(joined.schema["found"].dataType)).select(*columns))

    tag, old_tag = (F.regexp_replace(h["etag"], "^W/", "") for h in (F.col("headers"), F.col("found.headers")))
    date, old_date = F.col("headers")["last-modified"], F.col("found.headers")["last-modified"]
    outcome = (F.when(F.col("found").isNull(), "missing")
               .when(tag.isNotNull() & old_tag.isNotNull(), F.when(tag == old_tag, "resolved").otherwise("changed"))
               .when(date.isNotNull() & old_date.isNotNull(), F.when(date == old_date, "resolved").otherwise("changed"))
               .otherwise("unverified"))
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("found.headers", lambda name, _: ~F.map_contains_key(updates, name))
    known = F.col("outcome").isin("resolved", "unverified")
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(known, F.col("found.record_id")).alias("refers_to"),
        F.when(known, F.col("found.payload_digest")).alias("payload_digest"),
        F.when(known, F.map_concat(kept, updates)).alias("headers"), "outcome")
