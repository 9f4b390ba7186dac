"""Paged REST APIs: recorded responses, paging checks and records.

Responses (one row per HTTP response, with the body as JSON text) are turned
into raw records -- the top-level array, or the array under ``data`` -- that
the normalise stage types.  Retried pages are deduplicated by content, failed
responses are matched with their later successful retries, offset-paged
fetch runs are checked against the reported total, and link-paged responses
are ordered by walking their ``Link: rel="next"`` chains.  Bodies are parsed
once with ``parse_json``; everything else is joins and aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.incremental import exclusive_running_max

PAGE_KEY = ["spec_id", "resource", "request_url"]
# The URL inside <...> of the Link entry whose rel is "next" (RFC 8288).
NEXT_LINK = r'<([^>]*)>\s*;\s*rel="?next"?'


def _records_array(body: Column) -> Column:
    v = F.parse_json(body)
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return F.when(is_object, F.try_variant_get(v, "$.data", "array<variant>")).otherwise(
        F.try_variant_get(v, "$", "array<variant>")
    )


def _page_groups(pages: DataFrame) -> DataFrame:
    """Successful responses with a content key: equal key and body means the same page."""
    return pages.where(F.col("http_status") == 200).withColumn("_body_hash", F.sha2("body", 256))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Each successful page once: the earliest fetch (then lowest response id) of equal pages."""
    best = _page_groups(pages).groupBy(*PAGE_KEY, "_body_hash").agg(
        F.min(F.struct("fetched_at", "response_id", "body", "link_header", "page_no")).alias("k")
    )
    return best.select(
        F.col("k.response_id").alias("response_id"), *PAGE_KEY,
        F.col("k.page_no").alias("page_no"), F.col("k.link_header").alias("link_header"),
        F.col("k.fetched_at").alias("fetched_at"), F.col("k.body").alias("body"),
    )


def page_records(pages: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """One raw record per row: ``response_id, spec_id, resource, idx, record`` (JSON text)."""
    kept = distinct_pages(pages)
    extra = ["fetched_at"] if with_fetched_at else []
    exploded = kept.select(
        "response_id", "spec_id", "resource", *extra,
        F.posexplode(_records_array(F.col("body"))).alias("idx", "value"),
    )
    return exploded.select(
        "response_id", "spec_id", "resource", F.col("idx").cast("int").alias("idx"),
        F.to_json("value").alias("record"), *extra,
    )


def page_retry_dedup(pages: DataFrame) -> DataFrame:
    """Responses that repeat an already recorded page, with the kept one and the delay."""
    groups = _page_groups(pages)
    key = PAGE_KEY + ["_body_hash"]
    kept = groups.groupBy(*key).agg(
        F.min(F.struct("fetched_at", "response_id")).alias("k"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    return groups.join(kept, key).where(F.col("response_id") != F.col("k.response_id")).select(
        "response_id",
        F.col("k.response_id").alias("kept_response_id"),
        ((F.unix_micros("fetched_at") - F.unix_micros("k.fetched_at")) / 1e6).alias("seconds_after"),
    )


def api_error_summary(pages: DataFrame) -> DataFrame:
    """Responses per definition, resource and status; failed ones later retried successfully."""
    last_ok = pages.where(F.col("http_status") == 200).groupBy("spec_id", "request_url").agg(
        F.max("fetched_at").alias("_last_ok")
    )
    return (
        pages.join(last_ok, ["spec_id", "request_url"], "left")
        .groupBy("spec_id", "resource", "http_status")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.col("_last_ok") > F.col("fetched_at"), 1)).alias("_recovered"),
        )
        .select(
            "spec_id", "resource", "http_status", "responses",
            F.when(F.col("http_status") != 200, F.col("_recovered")).alias("recovered"),
        )
    )


def offset_fetch_runs(pages: DataFrame, resource: str = "tickets") -> DataFrame:
    """Offset-paged fetch runs checked against the total the API reported.

    A run starts at each response with offset 0 and holds the following
    responses of its definition (in fetch order) up to the next start.  Run
    membership comes from a distributed running maximum over fetch order, so
    a definition with many pages is not held in one task.
    """
    kept = distinct_pages(pages.where(F.col("resource") == resource))
    v = F.parse_json("body")
    parsed = kept.select(
        "spec_id", "response_id", "fetched_at",
        F.try_variant_get(v, "$.offset", "bigint").alias("offset"),
        F.try_variant_get(v, "$.total", "bigint").alias("total"),
        F.try_variant_get(v, "$.limit", "int").alias("page_limit"),
        F.size(F.try_variant_get(v, "$.data", "array<variant>")).alias("records"),
    )
    start = F.when(F.col("offset") == 0, F.struct("spec_id", "fetched_at", "response_id"))
    marked = parsed.withColumn("_start", start)
    ordered = exclusive_running_max(marked, ["spec_id", "fetched_at", "response_id"], "_start", "_before")
    run = F.greatest(F.col("_start"), F.col("_before"))
    in_run = ordered.withColumn("_run", run).where(F.col("_run.spec_id") == F.col("spec_id"))
    per_offset = in_run.groupBy("spec_id", "_run", "offset").agg(
        F.min_by("records", F.struct("fetched_at", "response_id")).alias("records")
    )
    head = in_run.where(F.col("offset") == 0).groupBy("spec_id", "_run").agg(
        F.min_by(F.struct("total", "page_limit"), F.struct("fetched_at", "response_id")).alias("h")
    )
    per_run = per_offset.join(head, ["spec_id", "_run"])
    limit, total = F.col("h.page_limit"), F.col("h.total")
    aligned = (F.col("offset") >= 0) & (F.col("offset") < total) & (F.col("offset") % limit == 0)
    return per_run.groupBy("spec_id", "_run", "h").agg(
        F.count(F.lit(1)).alias("pages_received"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.when(aligned, 1)).alias("_aligned"),
    ).select(
        "spec_id",
        F.col("_run.fetched_at").alias("started_at"),
        total.alias("total"),
        limit.alias("page_limit"),
        F.ceil(total / limit).cast("bigint").alias("pages_expected"),
        "pages_received",
        "records",
        (F.col("_aligned") == F.ceil(total / limit)).alias("complete"),
    )


def link_chains(pages: DataFrame, resource: str = "contacts") -> DataFrame:
    """Walk each chain of ``rel="next"`` links from its first page, detecting loops.

    The next page of a response is the response of the same definition with
    the linked URL and the earliest fetch at or after it (a join).  Chains are
    then unrolled by pointer doubling: each round doubles the hops every
    chain has reached, so ``log2(pages)`` joins cover the longest chain.  A
    chain is cut before the first page whose URL it already visited.
    """
    ok = pages.where((F.col("http_status") == 200) & (F.col("resource") == resource))
    nodes = ok.select(
        "spec_id", "response_id", "request_url", "fetched_at",
        F.nullif(F.regexp_extract(F.coalesce("link_header", F.lit("")), NEXT_LINK, 1), F.lit("")).alias("next_url"),
        F.size(_records_array(F.col("body"))).cast("int").alias("records"),
    )
    a, b = nodes.alias("a"), nodes.alias("b")
    cand = a.join(
        b,
        (F.col("a.spec_id") == F.col("b.spec_id")) & (F.col("b.request_url") == F.col("a.next_url"))
        & (F.col("b.fetched_at") >= F.col("a.fetched_at")),
    )
    step = cand.groupBy(F.col("a.response_id").alias("src")).agg(
        F.min(F.struct(F.col("b.fetched_at"), F.col("b.response_id"))).alias("m")
    ).select("src", F.col("m.response_id").alias("dst"))
    total = nodes.count()
    rounds = max(1, math.ceil(math.log2(total + 1)))
    starts = nodes.where(~F.col("request_url").contains("?")).select(
        F.col("response_id").alias("chain_id"), F.lit(0).alias("hop"), F.col("response_id").alias("node")
    )
    path, jump, span = starts, step, 1
    for _ in range(rounds):
        moved = path.join(jump.withColumnRenamed("src", "node"), "node").select(
            "chain_id", (F.col("hop") + span).alias("hop"), F.col("dst").alias("node")
        )
        # Each round reuses the previous one twice; checkpoints keep the plans from doubling.
        path = path.unionByName(moved).distinct().checkpoint(eager=True)
        j1, j2 = jump.alias("j1"), jump.alias("j2")
        jump = j1.join(j2, F.col("j1.dst") == F.col("j2.src")).select(
            F.col("j1.src").alias("src"), F.col("j2.dst").alias("dst")).checkpoint(eager=True)
        span *= 2
    info = nodes.select(F.col("response_id").alias("node"), "request_url", "next_url", "records")
    walked = path.join(info, "node")
    first_hop = walked.groupBy("chain_id", "request_url").agg(F.min("hop").alias("_first"))
    cut = walked.join(first_hop, ["chain_id", "request_url"]).where(F.col("hop") > F.col("_first")) \
        .groupBy("chain_id").agg(F.min("hop").alias("_cut"))
    visited = walked.join(cut, "chain_id", "left").where(F.col("_cut").isNull() | (F.col("hop") < F.col("_cut")))
    last = visited.groupBy("chain_id").agg(F.max("hop").alias("_last"))
    seen_urls = visited.select("chain_id", F.col("request_url").alias("next_url")).distinct() \
        .withColumn("_seen", F.lit(True))
    out = visited.join(last, "chain_id").join(seen_urls, ["chain_id", "next_url"], "left")
    return out.select(
        "chain_id",
        F.col("node").alias("response_id"),
        F.col("hop").cast("int").alias("hop"),
        "records",
        F.when(F.col("hop") == F.col("_last"), F.coalesce(F.col("_seen"), F.lit(False))).alias("ends_in_loop"),
    )
