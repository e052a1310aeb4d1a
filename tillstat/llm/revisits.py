"""Web captures that only say "not modified", completed from the page they refer to.

A revisit record holds headers but no page.  It is joined to the latest earlier full response with the
same canonical URL, if their validators agree, and gets that page and its headers, updated by those that a
"not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" answer that do not replace stored ones: they describe the connection or the stored page.
FIXED_HEADERS = (
    "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range", "content-type",
)
#: Bits that mark the responses asked for: 8 MB, enough to leave out most others among tens of millions.
MARKS = 1 << 26
#: Query parameters that do not choose a page.
TRACKING = r"(utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url: Column) -> Column:
    """Host in lower case, without scheme, "www.", default port, fragment, tracking parameters and final slash; other parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^(?i){TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """One entry per name in lower case; of names that differ in case alone the least entry counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    ordered = F.array_sort(pairs)
    first = F.filter(ordered, lambda e, i: (i == 0) | (F.get(ordered, i - 1)["key"] != e["key"]))
    return F.coalesce(F.map_from_entries(first), F.map_from_entries(F.array().cast("array<struct<key:string,value:string>>")))


def _same_page(own: Column, stored: Column) -> Column:
    """The first validator that the revisit names decides; without any, the page is taken as unchanged."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.when(own["etag"].isNotNull(), tag(own).eqNullSafe(tag(stored))).when(own["last-modified"].isNotNull(), own["last-modified"].eqNullSafe(stored["last-modified"])).otherwise(True)


def _asked_for(stored: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of `stored` whose response_id is in `asked`, and perhaps a few more, found without moving any page.

    The ids asked for are marked in a bitmap of fixed size that every task gets; others that fall on a marked bit stay too.
    """
    place = F.pmod(F.xxhash64("response_id"), F.lit(MARKS))
    part, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit(32_767))
    marks = asked.where(F.col("response_id").isNotNull()).groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return stored.withColumn("part", part).join(F.broadcast(marks), "part").where(marked).drop("part", "marks")


def resolve_revisits(records: DataFrame, slice_by: str = "day") -> DataFrame:
    """One row per revisit in `records`: record_id, url, captured_at, outcome, response_id, headers, html.

    `records` has record_id, kind ("response" or "revisit"), url, captured_at, headers (map) and html.  outcome is
    "resolved", "changed" (the validators differ; no page is given) or "no response" (none is earlier, or the url
    or time is null).  Of responses at one time the one with the greatest record_id counts; one at the revisit's own time is not earlier.
    A response that is stored twice counts once.

    Captures of one URL are searched in slices of time, and the last response of each slice is carried into the
    later ones, so a URL with very many captures is shared by many tasks.  Pages join only after the match,
    and only those of responses that some revisit refers to are moved.
    """
    keyed = records.select("record_id", "kind", "url", "captured_at", _lower_keys(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("page"))
    keyed = keyed.withColumns({"slice": F.date_trunc(slice_by, "captured_at"), "micros": F.unix_micros("captured_at")})
    response = F.when((F.col("kind") == "response") & F.col("page").isNotNull() & F.col("micros").isNotNull(), F.struct("micros", "record_id"))

    slices_before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.groupBy("page", "slice").agg(F.max(response).alias("last")).select("page", "slice", F.max("last").over(slices_before).alias("carried"))
    earlier = Window.partitionBy("page", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    revisits = keyed.withColumn("inside", F.max(response).over(earlier)).where("kind = 'revisit'")
    asked = revisits.join(carried, ["page", "slice"], "left").withColumn("response_id", F.coalesce("inside", "carried")["record_id"])

    stored = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("stored"), "html")
    stored = _asked_for(stored, asked.select("response_id")).withColumn("dealt", F.xxhash64("response_id")).dropDuplicates(["response_id", "dealt"])
    # Revisits without a response match nothing; the second key deals them over all tasks instead of one.
    dealt = F.when(F.col("response_id").isNull(), F.xxhash64("record_id", "captured_at")).otherwise(F.xxhash64("response_id"))
    found = asked.withColumn("dealt", dealt).join(stored, ["response_id", "dealt"], "left").withColumn(
        "outcome", F.when(F.col("response_id").isNull(), "no response").when(_same_page(F.col("headers"), F.col("stored")), "resolved").otherwise("changed")
    )
    sent = F.map_filter("headers", lambda k, v: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda k, v: ~F.map_contains_key(sent, k))
    resolved = F.col("outcome") == "resolved"
    return found.select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(resolved, F.map_concat(kept, sent)).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("html")).alias("html"),
    )
