"""Web captures that say "not modified", completed from earlier full responses.

A crawler that asks for a page again and gets status 304 stores a revisit: new
headers, no content. To use it, one needs the latest earlier full response of
the same page. Its validators must match the revisit's, else the content has
changed in between; then the headers that a 304 may renew replace the old ones.

The join is as of the time of capture. One page can have a large part of all
captures, so these are split by page and time into runs of equal size, each run
looks up its own responses, and what a run needs from before comes from a table
with at most one row for each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import saved

# Header fields that a "not modified" response renews.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """A URL without what doesn't change the page.

    Scheme, host case, ``www.``, default ports, fragments, tracking parameters,
    the order of parameters and a slash at the end don't count.
    """
    address = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^([^/?]*)", 1)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(address, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(?i)(utm_\w+|ref|fbclid|gclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the response it repeats.

    ``captures`` has ``capture_id``, ``url``, ``captured_at`` (timestamp),
    ``status``, ``headers`` (a map with lower-case names) and
    ``content_sha256``. Status 304 is a revisit, 200 a full response. Of
    responses at the same latest time before the revisit, the largest id counts.

    Columns: ``capture_id``, ``page`` (canonical URL), ``captured_at``,
    ``response_id``, ``content_sha256``, ``headers`` and ``state``:

    * ``resolved``: a validator that both have is equal: the entity tag, or
      without two tags the time of the last change;
    * ``changed``: it differs, ``unverified``: they share none, ``missing``:
      there is no earlier response. These three have no ``content_sha256`` and
      their own headers only.

    Captures without a URL or time, and other statuses, take no part.
    """
    known = captures.where("status IN (200, 304) AND url IS NOT NULL AND captured_at IS NOT NULL").select(
        "capture_id",
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        (F.col("status") == 200).alias("full"),
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        "content_sha256",
    )
    known = saved(known.repartitionByRange("page", "at").withColumn("run", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.struct("capture_id", "headers", "content_sha256"))
    order = F.when(F.col("full"), F.struct("at", F.coalesce("capture_id", F.lit(-1)).alias("id")))
    # The last response of each page in each run, and from it the last one before a run.
    last = known.groupBy("page", "run").agg(F.max_by(response, order).alias("response"), F.max(order).alias("order"))
    runs_before = Window.partitionBy("page").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select("page", "run", F.max_by("response", "order").over(runs_before).alias("before"))
    # Only the first page of a run can go on from another run.
    before = F.broadcast(before.where("before IS NOT NULL"))
    earlier = Window.partitionBy("run", "page").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("within", F.max_by(response, order).over(earlier)).where("NOT full")
    found = found.join(before, ["page", "run"], "left").withColumn("response", F.coalesce("within", "before"))

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    old, new = F.col("response.headers"), F.col("headers")
    same = F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])
    state = F.when(F.col("response").isNull(), "missing").when(same.isNull(), "unverified")
    found = found.withColumn("state", state.when(same, "resolved").otherwise("changed"))
    renewed = F.map_filter(new, lambda name, _: name.isin(RENEWED))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    resolved = F.col("state") == "resolved"
    return found.select(
        "capture_id",
        "page",
        "captured_at",
        F.col("response.capture_id").alias("response_id"),
        F.when(resolved, F.col("response.content_sha256")).alias("content_sha256"),
        F.when(resolved, merged).otherwise(new).alias("headers"),
        "state",
    )
