"""Recorded API sessions against a plain version that follows each session by itself."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import  loads
from tidewater.sources import exchanges
from tidewater.sources.paging import next_page, records_of

BASE = "https://api.example.org/v1/items"


@pytest.mark.parametrize(("link", "body", "expected"), [
    ('<https://api.example.org/v1/items?p=0>; rel="prev", </v1/items?p=2>; rel="next"', [], f"{BASE}?p=2"),
    ("<?p=2>; rel=next", {"next": "?p=9"}, f"{BASE}?p=2"),
    ('<?p=2>; title="a; b"; rel="last next"', [], f"{BASE}?p=2"),
    ("<?p=2>; rel=nextish", {"next": None, "links": {"next": "items?p=3"}}, f"{BASE}?p=3"),
    (None, {"next": "", "next_cursor": "a/b+c="}, f"{BASE}?p=1&cursor=a%2Fb%2Bc%3D"),
    (None, {"next_cursor": ""}, None), (None, [1], None), ("", None, None),
])
def test_the_next_page_is_found(link, body, expected):
    assert next_page(f"{BASE}?p=1", link, body) == expected


def test_the_records_of_a_page_are_found():
    assert records_of([{"a": 1}]) == [{"a": 1}]
    assert records_of({"facets": ["x"], "results": [{"a": 1}], "errors": []}) == [{"a": 1}]
    assert records_of({"facets": ["x"], "results": []}) == []
    assert records_of({"a": [{"x": 1}], "b": [{"x": 2}]}) is None
    assert records_of({"error": "x"}) is None and records_of("x") is None


def by_session(rows):
    sessions = {}
    for r in sorted(rows, key=lambda r: (r.sent_at, r.exchange_id)):
        sessions.setdefault(r.session_id, []).append(r)
    return sessions


def header(headers, name):
    return next((h.value for h in headers or [] if h.name and h.name.lower() == name and h.value is not None), None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detected_pages_are_loaded(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/api_exchanges.parquet").collect()
    expected = set()
    for session, sent in by_session(rows).items():
        pages = {}
        for r in sent:
            if r.method == "GET" and r.http_status == 200:
                pages.setdefault(r.request_url, r)
        url = next((u for u, r in pages.items() if u.endswith(f"/{r.resource}")), None)
        page, visited = 0, set()
        while url in pages and url not in visited:
            visited.add(url)
            body = json.loads(pages[url].body)
            expected |= {(session, page, k, pages[url].exchange_id, r["id"], r["label"]) for k, r in enumerate(records_of(body))}
            url, page = next_page(url, header(pages[url].response_headers, "link"), body), page + 1
    got = loads.rest_detected_load(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:6] for r in got} == expected and all(r.updated and r.amount is not None for r in got)


def test_missing_pages_and_loops(spark):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(s, 10 * s + k, "items", "GET", f"{BASE}{url}", 200, at, json.dumps({"next": then, "data": [{"id": k}]}))
            for s, chain in ((1, [("", "?p=1"), ("?p=1", "?p=2")]), (2, [("", "?p=1"), ("?p=1", "?p=2"), ("?p=2", "?p=1")]))
            for k, (url, then) in enumerate(chain)]
    sent = spark.createDataFrame(rows, "session_id long, exchange_id long, resource string, method string, request_url string, "
                                       "http_status int, sent_at timestamp, body string").withColumn(
        "response_headers", F.lit(None).cast("array<struct<name:string,value:string>>"))
    pages = sorted((r.session_id, r.page, r.missing) for r in exchanges.session_pages(sent).collect())
    assert pages == [(1, 0, None), (1, 1, f"{BASE}?p=2"), (2, 0, None), (2, 1, None), (2, 2, None)]
    without = sent.withColumn("body", F.lit('{"error": "made up"}'))
    with pytest.raises(Exception, match="no records found"):
        exchanges.page_records(exchanges.session_pages(without)).collect()
