"""Recorded HTTP exchanges of API sessions: their pages in order, and what each request carried.

An exchange is one request with its response; a session is one fetch of a
resource.  Sessions are followed with joins over all of them at once, so a long
session is spread over many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.incremental import exclusive_running_max
from tidewater.sources.paging import next_page, records_of

_PAGES = "session_id long, exchange_id long, resource string, request_url string, next_url string, records array<string>"


def _header(headers: str, name: str) -> Column:
    """The first value of a header, whatever the case of its name."""
    return F.expr(f"get(filter({headers}, h -> lower(h.name) = '{name}' AND h.value IS NOT NULL), 0).value")


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        next_urls, records = [], []
        for url, link, text in zip(rows["request_url"], rows.pop("link"), rows.pop("body"), strict=True):
            try:
                body = json.loads(text)
            except ValueError:
                body = None
            next_urls.append(next_page(url, link, body))
            found = records_of(body)
            records.append(None if found is None else [json.dumps(r) for r in found])
        yield pa.record_batch({**{name: batch.column(name) for name in rows}, "next_url": pa.array(next_urls, pa.string()),
                               "records": pa.array(records, pa.list_(pa.string()))})


def session_pages(exchanges: DataFrame) -> DataFrame:
    """The pages of every session in the order in which they follow each other.

    A page is a successful ``GET``, the earliest of its URL.  The first one's URL ends
    with the resource's name, and each names the next.  A session ends without a
    next page, or at one that was never received or already visited.  ``missing``
    holds the URL of a page that was never received.

    Chains are followed by doubling: after each turn every page knows the page
    twice as many steps on, so turns grow with the logarithm of the longest session.
    """
    ok = exchanges.filter("method = 'GET' AND http_status = 200").withColumn("link", _header("response_headers", "link"))
    first = F.min(F.struct("sent_at", "exchange_id", "resource", "link", "body")).alias("e")
    pages = ok.groupBy("session_id", "request_url").agg(first).select(
        "session_id", "e.exchange_id", "e.resource", "request_url", "e.link", "e.body").mapInArrow(_parsed, _PAGES)
    pages = pages.checkpoint(eager=True)
    jump = pages.select(F.col("exchange_id").alias("page_id"), "session_id", F.col("next_url").alias("request_url")).join(
        pages.select("session_id", "request_url", F.col("exchange_id").alias("to")), ["session_id", "request_url"]).select(
        "page_id", "to")
    reached = pages.filter(F.expr("endswith(request_url, concat('/', resource))")).select(
        "session_id", F.col("exchange_id").alias("page_id"), F.lit(0).alias("page")).checkpoint(eager=True)
    known, steps = reached.count(), 1
    while True:
        further = reached.join(jump, "page_id").select("session_id", F.col("to").alias("page_id"), (F.col("page") + steps).alias("page"))
        # A page met again keeps its first place; whatever follows it was visited too.
        reached = reached.unionByName(further).groupBy("session_id", "page_id").agg(F.min("page").alias("page")).checkpoint(eager=True)
        now = reached.count()
        if now == known:
            break
        known, steps = now, 2 * steps
        jump = jump.join(jump.toDF("to", "then"), "to").select("page_id", F.col("then").alias("to")).checkpoint(eager=True)
    received = pages.select("session_id", F.col("request_url").alias("next_url"), F.lit(True).alias("_received"))
    missing = F.when(F.col("_received").isNull(), F.col("next_url"))
    return reached.withColumnRenamed("page_id", "exchange_id").join(pages, ["session_id", "exchange_id"]).join(
        received, ["session_id", "next_url"], "left").select(
        "session_id", "resource", "page", "exchange_id", "request_url", "records", missing.alias("missing"))


def page_records(pages: DataFrame) -> DataFrame:
    """One raw record per row of ordered pages; a page without a record array fails the job."""
    found = F.when(F.col("records").isNull(), F.raise_error(F.concat(
        F.lit("no records found in the page of exchange "), F.col("exchange_id").cast("string"))).cast("array<string>"))
    return pages.select("session_id", "resource", "page", "exchange_id", F.posexplode(
        F.coalesce(found, "records")).alias("idx", "record"))


def request_audit(exchanges: DataFrame, auth: DataFrame) -> DataFrame:
    """Whether each ``GET`` carried what its definition asks for, and what followed a rejection.

    ``auth`` has ``spec_id``, ``auth_kind`` and ``header_names``.  Only the scheme of a
    credential is ever read.  For a 401, ``token_renewed`` tells whether a token request
    succeeded before the session's next ``GET``, and ``repeated_by`` names the first later
    success of the same URL.
    """
    # Seen backwards in time, the nearest later exchange is the greatest one before a row.
    events = exchanges.select(
        "exchange_id", "session_id", "spec_id", "method", "request_url", "http_status",
        F.expr("transform(filter(coalesce(request_headers, array()), h -> h.name IS NOT NULL AND h.value IS NOT NULL), h -> lower(h.name))").alias("sent"),
        F.lower(F.regexp_extract(_header("request_headers", "authorization"), r"^\s*(\S+)", 1)).alias("sent_scheme"),
        (-F.unix_micros("sent_at")).alias("_time"), (-F.col("exchange_id")).alias("_nr"))
    is_get = F.col("method") == "GET"
    token = (F.col("method") == "POST") & (F.col("http_status") == 200) & F.col("request_url").endswith("/token")
    place, in_url = F.struct("session_id", "_time", "_nr"), F.struct("session_id", "request_url", "_time", "_nr")
    events = exclusive_running_max(events.withColumn("_get", F.when(is_get, place)), ["session_id", "_time", "_nr"], "_get", "_next_get")
    events = exclusive_running_max(events.withColumn("_token", F.when(token, place)), ["session_id", "_time", "_nr"], "_token", "_next_token")
    success = F.when(is_get & (F.col("http_status") == 200), in_url)
    events = exclusive_running_max(events.withColumn("_ok", success), ["session_id", "request_url", "_time", "_nr"], "_ok", "_next_ok")
    same = lambda c: F.coalesce(F.col(f"{c}.session_id") == F.col("session_id"), F.lit(False))
    renewed = same("_next_token") & (~same("_next_get") | (F.col("_next_token") > F.col("_next_get")))
    repeated = F.when(same("_next_ok") & (F.col("_next_ok.request_url") == F.col("request_url")), -F.col("_next_ok._nr"))
    scheme = F.when(F.col("auth_kind").isin("bearer", "oauth2_client_credentials"), "bearer").when(
        F.col("auth_kind") == "http_basic", "basic")
    sent_scheme = F.nullif("sent_scheme", F.lit(""))
    missing = F.expr("array_sort(filter(coalesce(header_names, array()), n -> NOT array_contains(sent, lower(n))))")
    rejected = F.col("http_status") == 401
    return events.filter(is_get).join(auth.select("spec_id", "auth_kind", "header_names"), "spec_id", "left").select(
        "exchange_id", "session_id", "spec_id", "http_status", scheme.alias("expected_scheme"), sent_scheme.alias("sent_scheme"),
        missing.alias("missing_headers"), (scheme.eqNullSafe(sent_scheme) & (F.size(missing) == 0)).alias("auth_ok"),
        F.when(rejected, renewed).alias("token_renewed"), F.when(rejected, repeated).alias("repeated_by"))
