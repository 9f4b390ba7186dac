"""REST pages: link chains, offset runs, records, and the fetching data source."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pandas as pd
import pytest
from tidewater.sources.rest_api import DirectoryTransport, read_api

NEXT = re.compile(r'<([^>]*)>\s*;\s*rel="?next"?')


def walk_chains(pages: pd.DataFrame) -> set:
    ok = pages[(pages.resource == "contacts") & (pages.http_status == 200)]
    out = set()
    for _, start in ok[~ok.request_url.str.contains(r"\?")].iterrows():
        cur, visited, hop = start, set(), 0
        while True:
            visited.add(cur.request_url)
            m = NEXT.search(cur.link_header or "")
            nxt_url = m.group(1) if m else None
            body = json.loads(cur.body)
            items = body.get("data") if isinstance(body, dict) else body
            loop = nxt_url is not None and nxt_url in visited
            cand = ok[(ok.spec_id == cur.spec_id) & (ok.request_url == nxt_url) & (ok.fetched_at >= cur.fetched_at)]
            last = nxt_url is None or loop or cand.empty
            out.add((start.response_id, cur.response_id, hop, len(items or []), loop if last else None))
            if last:
                break
            cur = cand.sort_values(["fetched_at", "response_id"]).iloc[0]
            hop += 1
    return out


def _serve(folder, url, body, headers=None, status=None):
    path = os.path.join(folder, DirectoryTransport.file_name(url))
    with open(path, "w") as fh:
        fh.write(json.dumps(body))
    if headers:
        with open(path + ".headers", "w") as fh:
            json.dump(headers, fh)
    if status:
        with open(path + ".status", "w") as fh:
            fh.write(str(status))


def test_data_source_pages_offsets_in_parallel_and_follows_links(spark):
    # Made-up API responses for the test: 7 offset pages of 3 records and a 3-page link chain.
    folder = tempfile.mkdtemp(prefix="pages-")
    base = "https://api.test.invalid/v1"
    total = 20
    for page in range(7):
        data = [{"id": page * 3 + i} for i in range(3) if page * 3 + i < total]
        _serve(folder, f"{base}/items?offset={page * 3}&limit=3", {"data": data, "total": total})
    _serve(folder, f"{base}/people", [{"n": 1}], {"Link": f'<{base}/people?c=2>; rel="next"'})
    _serve(folder, f"{base}/people?c=2", [{"n": 2}, {"n": 3}],
           {"Link": f'<{base}/people>; rel="prev", <{base}/people?c=3>; rel="next"'})
    _serve(folder, f"{base}/people?c=3", [])
    resources = [
        {"name": "items", "endpoint": "items", "paginator": {"type": "offset", "limit": 3}},
        {"name": "people", "endpoint": "people", "paginator": "header_link"},
    ]
    df = read_api(spark, base, resources, {"api_key": "made-up-token"}, transport=f"dir:{folder}", max_partitions=3)
    assert df.rdd.getNumPartitions() == 4
    rows = df.collect()
    items = sorted(json.loads(r["record"])["id"] for r in rows if r["resource"] == "items")
    people = sorted(json.loads(r["record"])["n"] for r in rows if r["resource"] == "people")
    assert items == list(range(total))
    assert people == [1, 2, 3]


def test_data_source_fails_on_a_looping_chain(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    base = "https://api.test.invalid/v1"
    _serve(folder, f"{base}/loop", [{"n": 1}], {"Link": f'<{base}/loop>; rel="next"'})
    df = read_api(spark, base, [{"name": "loop", "endpoint": "loop"}], {}, transport=f"dir:{folder}")
    with pytest.raises(Exception, match="repeats"):
        df.collect()


def test_data_source_retries_rate_limited_pages(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    base = "https://api.test.invalid/v1"
    _serve(folder, f"{base}/slow", {"error": "rate limited"}, {"Retry-After": "0"}, status=429)
    df = read_api(spark, base, [{"name": "slow", "endpoint": "slow"}], {}, transport=f"dir:{folder}")
    with pytest.raises(Exception, match="attempts"):
        df.collect()
