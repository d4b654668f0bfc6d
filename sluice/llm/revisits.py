"""Resolve not-modified captures of web pages to the full response they refer to.

A crawler that gets "not modified" stores headers without a body. The body is
that of the latest earlier full response of the same canonical URL. Captures
are sorted by URL and time into ranges, so that a page captured very often
spans many ranges; the response is carried forward within a range, and over its
edge from the few URLs that go on in the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.shared import prepare, staged

#: Headers that a not-modified answer may change in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """URL without scheme, default port and fragment, host in lower case, ``/`` for an empty path."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#[\s\S]*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r":(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([\s\S]*)$", 1)
    return F.concat(host, F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)))


def _validators_agree(revisit: Column, response: Column) -> Column:
    """Whether the first validator that both sides have is equal; true if they have none in common."""
    tag = lambda side: F.regexp_replace(side["etag"], "^W/", "")
    return F.coalesce(
        tag(revisit) == tag(response),
        revisit["last_modified"] == response["last_modified"],
        revisit["digest"] == response["digest"],
        F.lit(True),
    )


def _merged(response: Column, revisit: Column) -> Column:
    """The stored headers with those that the revisit may change."""
    lower = lambda headers: F.transform_keys(F.coalesce(headers, F.create_map().cast("map<string,string>")), lambda k, _: F.lower(k))
    new = F.map_filter(lower(revisit), lambda k, v: k.isin(*PERMITTED_HEADERS) & v.isNotNull())
    old = F.map_filter(lower(response), lambda k, _: ~F.array_contains(F.map_keys(new), k))
    return F.map_concat(old, new)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """The full response behind every revisit: ``record_id, url, outcome, response_id, digest, headers``.

    ``captures`` has ``record_id, url, captured_at, kind`` (``response`` or
    ``revisit``), ``etag, last_modified, digest`` and a map ``headers``.
    ``outcome`` is ``resolved``, ``changed`` if the validators of the latest
    earlier response disagree, or ``missing`` if there is none; then the last
    three columns are null. Of responses at one time the largest
    ``record_id`` counts, and a response at the revisit's own time is not
    earlier. Revisits without URL or time are ``missing``. Repeated rows are
    each returned.
    """
    columns = ("record_id", "etag", "last_modified", "digest", "headers")
    rows = captures.select(
        canonical_url(F.col("url")).alias("url"),
        F.unix_micros("captured_at").alias("at"),
        "kind",
        F.struct(*columns).alias("capture"),
    )
    usable = F.col("url").isNotNull() & F.col("at").isNotNull()
    ranged = staged(
        rows.where(usable).repartitionByRange("url", "at").withColumn("range", F.spark_partition_id()), "captures"
    )
    response = F.when(F.col("kind") == "response", F.struct("at", "capture"))
    newest = F.when(F.col("kind") == "response", F.struct("at", F.col("capture.record_id").alias("id")))
    earlier = Window.partitionBy("range", "url").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("found", F.max_by(response, newest).over(earlier))

    # One row per URL and range; only URLs that go on in a later range have several.
    last = ranged.groupBy("url", "range").agg(F.max_by(response, newest).alias("last"))
    before = Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("url", "range", F.last("last", ignorenulls=True).over(before).alias("carried")).where(
        "carried IS NOT NULL"
    )

    revisit = F.col("capture")
    found = (
        within.where("kind = 'revisit'")
        .join(carried, ["url", "range"], "left")
        .select("url", "capture", F.coalesce("found", "carried")["capture"].alias("response"))
        .unionByName(
            rows.where(~usable & (F.col("kind") == "revisit")).select("url", "capture", F.lit(None).alias("response")),
        )
    )
    outcome = F.when(F.col("response").isNull(), "missing").when(_validators_agree(revisit, F.col("response")), "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        F.col("capture.record_id").alias("record_id"),
        "url",
        "outcome",
        F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.col("response.digest")).alias("digest"),
        F.when(resolved, _merged(F.col("response.headers"), F.col("capture.headers"))).alias("headers"),
    )


def resolved_captures(captures: DataFrame) -> DataFrame:
    """:func:`resolve_revisits` with the headers as JSON text, for sinks without maps."""
    prepare(captures.sparkSession)
    return resolve_revisits(captures).withColumn("headers", F.to_json("headers"))
