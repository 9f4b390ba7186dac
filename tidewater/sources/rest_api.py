"""Fetching paged REST APIs on the executors, and replaying recorded responses.

:class:`RestApiDataSource` is a Spark Python data source.  Planning (on the
driver) turns each resource into input partitions: offset- or page-paged
resources are split into page ranges from the total the first page reports
(or into stripes of pages read until the first empty page when there is no
total); link-paged resources are one serial chain each.  Each task fetches its
own pages: auth headers (bearer, HTTP basic, or an OAuth2 client-credentials
token fetched per task and refreshed on 401), extra headers, a request rate
limit, and retries on 429 and 5xx that honour ``Retry-After``.  A repeated
next link is an error.  HTTP goes through a replaceable transport; the
directory transport serves responses stored as files, for tests and replays.

:class:`RecordedApi` replays responses already recorded in a table, each
distinct successful page once.
"""

from __future__ import annotations

import base64
import json
import math
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from typing import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidewater.sources.paging import next_page, records_of
from tidewater.sources.rest import page_records

RECORD_SCHEMA = "resource string, page_url string, page bigint, idx int, record string, fetched_at timestamp"


@dataclass
class Response:
    status: int
    headers: dict
    body: str


class HttpTransport:
    """Plain HTTP(S) with the standard library."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def request(self, method: str, url: str, headers: dict, data: bytes | None = None) -> Response:
        req = urllib.request.Request(url, data=data, headers=headers, method=method)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return Response(resp.status, {k.lower(): v for k, v in resp.headers.items()},
                                resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            return Response(err.code, {k.lower(): v for k, v in (err.headers or {}).items()},
                            err.read().decode("utf-8", "replace"))


class DirectoryTransport:
    """Responses stored as files named by their URL; ``<name>.status``/``.headers`` are optional."""

    def __init__(self, root: str):
        self.root = root

    @staticmethod
    def file_name(url: str) -> str:
        """The file of a URL; query parameters are sorted, so their order does not matter."""
        parts = urllib.parse.urlsplit(url)
        query = urllib.parse.urlencode(sorted(urllib.parse.parse_qsl(parts.query)))
        return urllib.parse.quote(urllib.parse.urlunsplit(parts._replace(query=query)), safe="")

    def request(self, method: str, url: str, headers: dict, data: bytes | None = None) -> Response:
        path = os.path.join(self.root, self.file_name(url))
        if not os.path.exists(path):
            return Response(404, {}, "")
        with open(path, encoding="utf-8") as fh:
            body = fh.read()
        status, extra = 200, {}
        if os.path.exists(path + ".headers"):
            with open(path + ".headers", encoding="utf-8") as fh:
                extra = {k.lower(): v for k, v in json.load(fh).items()}
        if os.path.exists(path + ".status"):
            with open(path + ".status", encoding="utf-8") as fh:
                status = int(fh.read().strip())
        return Response(status, extra, body)


def make_transport(spec: str):
    if spec.startswith("dir:"):
        return DirectoryTransport(spec[4:])
    return HttpTransport()


class ApiClient:
    """One task's view of an API: auth, extra headers, rate limit and retries."""

    def __init__(self, transport, credentials: dict, max_retries: int = 4, min_interval: float = 0.0,
                 max_wait: float = 60.0):
        self.transport = transport
        self.credentials = credentials
        self.max_retries = max_retries
        self.min_interval = min_interval
        self.max_wait = max_wait
        self._token: str | None = None
        self._last = 0.0

    def _oauth_token(self, refresh: bool = False) -> str | None:
        auth = self.credentials.get("auth") or {}
        if auth.get("type") != "oauth2_client_credentials":
            return None
        if self._token and not refresh:
            return self._token
        form = urllib.parse.urlencode({
            "grant_type": "client_credentials", "client_id": auth.get("client_id", ""),
            "client_secret": auth.get("client_secret", ""),
        }).encode()
        resp = self.transport.request("POST", auth["access_token_url"],
                                      {"Content-Type": "application/x-www-form-urlencoded"}, form)
        if resp.status != 200:
            raise RuntimeError(f"token request failed with HTTP {resp.status}")
        self._token = json.loads(resp.body)["access_token"]
        return self._token

    def headers(self, refresh: bool = False) -> dict:
        headers = {"Accept": "application/json"}
        extra = self.credentials.get("headers")
        if isinstance(extra, dict):
            headers.update({str(k): str(v) for k, v in extra.items()})
        auth = self.credentials.get("auth") if "auth" in self.credentials else None
        if auth:
            kind = auth.get("type")
            if kind == "bearer":
                headers["Authorization"] = f"Bearer {auth.get('token', '')}"
            elif kind == "http_basic":
                raw = f"{auth.get('username', '')}:{auth.get('password', '')}".encode()
                headers["Authorization"] = "Basic " + base64.b64encode(raw).decode()
            elif kind == "api_key":
                headers[auth.get("name", "X-API-Key")] = str(auth.get("api_key", ""))
            elif kind == "oauth2_client_credentials":
                headers["Authorization"] = f"Bearer {self._oauth_token(refresh)}"
        elif "auth" not in self.credentials and "api_key" in self.credentials:
            headers["Authorization"] = f"Bearer {self.credentials['api_key']}"
        return headers

    def get(self, url: str) -> Response:
        refreshed = False
        for attempt in range(self.max_retries + 1):
            wait = self.min_interval - (time.monotonic() - self._last)
            if wait > 0:
                time.sleep(wait)
            self._last = time.monotonic()
            resp = self.transport.request("GET", url, self.headers())
            if resp.status == 401 and not refreshed and self._token is not None:
                self._oauth_token(refresh=True)
                refreshed = True
                continue
            if resp.status == 429 or resp.status >= 500:
                if attempt == self.max_retries:
                    break
                time.sleep(_asked_wait(resp.headers.get("retry-after"), min(2 ** attempt, self.max_wait)))
                continue
            return resp
        raise RuntimeError(f"GET failed after {self.max_retries + 1} attempts with HTTP {resp.status}")


def _asked_wait(retry_after: str | None, otherwise: float) -> float:
    """Seconds that a ``Retry-After`` header asks for, given as a number or a date."""
    try:
        return max(0.0, float(retry_after))
    except (TypeError, ValueError):
        pass
    try:
        return max(0.0, (parsedate_to_datetime(retry_after) - datetime.now(timezone.utc)).total_seconds())
    except (TypeError, ValueError):
        return otherwise


def _with_params(url: str, params: dict) -> str:
    if not params:
        return url
    parts = urllib.parse.urlsplit(url)
    query = dict(urllib.parse.parse_qsl(parts.query))
    query.update({k: str(v) for k, v in params.items()})
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def _records(body: str, data_path: str | None) -> tuple[list, dict]:
    """A page's records, and its body if that is an object."""
    value = json.loads(body)
    meta = value if isinstance(value, dict) else {}
    items = meta.get(data_path) or [] if data_path else records_of(value)
    if not isinstance(items, list):
        raise RuntimeError("no records found in the page")
    return items, meta


class PagePlan(InputPartition):
    """The pages one task fetches: explicit page numbers, a stripe, or a whole link chain."""

    def __init__(self, resource: dict, kind: str, pages=None, stripe=None):
        super().__init__(json.dumps([resource.get("name"), kind, pages, stripe]))
        self.resource, self.kind, self.pages, self.stripe = resource, kind, pages, stripe


class RestApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options["base_url"].rstrip("/")
        self.resources = json.loads(options.get("resources", "[]"))
        self.credentials = json.loads(options.get("credentials", "{}"))
        self.transport_spec = options.get("transport", "http")
        self.max_partitions = int(options.get("max_partitions", "8"))
        self.min_interval = float(options.get("min_interval_seconds", "0"))
        self.since_param = options.get("since_param")
        self.since = options.get("since")

    def _client(self) -> ApiClient:
        return ApiClient(make_transport(self.transport_spec), self.credentials, min_interval=self.min_interval)

    def _url(self, res: dict, extra: dict | None = None) -> str:
        params = dict(res.get("params") or {})
        if self.since_param and self.since is not None:
            params[self.since_param] = self.since
        params.update(extra or {})
        return _with_params(f"{self.base_url}/{res['endpoint'].lstrip('/')}", params)

    @staticmethod
    def _paginator(res: dict) -> dict:
        pag = res.get("paginator")
        if isinstance(pag, str):
            return {"type": pag}
        return pag or {"type": "auto"}

    def partitions(self):
        plans = []
        for res in self.resources:
            pag = self._paginator(res)
            kind = pag.get("type")
            if kind in ("offset", "page_number"):
                limit = int(pag.get("limit", (res.get("params") or {}).get("limit", 100)))
                first = self._client().get(self._url(res, self._page_params(pag, 0, limit)))
                total = None
                if first.status == 200:
                    _, meta = _records(first.body, res.get("data_path"))
                    total = meta.get(pag.get("total_path", "total"))
                n = max(1, self.max_partitions)
                if isinstance(total, int):
                    count = max(1, math.ceil(total / limit))
                    pages = list(range(count))
                    for i in range(min(n, count)):
                        plans.append(PagePlan(res, kind, pages=pages[i::n]))
                else:
                    for i in range(n):
                        plans.append(PagePlan(res, kind, stripe=(i, n)))
            else:
                plans.append(PagePlan(res, "link"))
        return plans

    @staticmethod
    def _page_params(pag: dict, page: int, limit: int) -> dict:
        if pag.get("type") == "page_number":
            return {pag.get("page_param", "page"): page + int(pag.get("base_page", 1)),
                    pag.get("limit_param", "per_page"): limit}
        return {pag.get("offset_param", "offset"): page * limit, pag.get("limit_param", "limit"): limit}

    def read(self, partition: PagePlan) -> Iterator[tuple]:
        client = self._client()
        res = partition.resource
        name = res["name"]
        if partition.kind == "link":
            yield from self._read_chain(client, res)
            return
        pag = self._paginator(res)
        limit = int(pag.get("limit", (res.get("params") or {}).get("limit", 100)))
        pages = partition.pages if partition.pages is not None else _stripe(*partition.stripe)
        for page in pages:
            url = self._url(res, self._page_params(pag, page, limit))
            resp = client.get(url)
            if resp.status != 200:
                raise RuntimeError(f"{name}: HTTP {resp.status} for page {page}")
            items, _ = _records(resp.body, res.get("data_path"))
            if not items and partition.pages is None:
                return
            now = datetime.now(timezone.utc)
            for i, item in enumerate(items):
                yield (name, url, page, i, json.dumps(item), now)

    def _read_chain(self, client: ApiClient, res: dict) -> Iterator[tuple]:
        url, visited, page = self._url(res), set(), 0
        while url:
            if url in visited:
                if res.get("on_repeat") == "stop":
                    return
                raise RuntimeError(f"{res['name']}: next link repeats {url}")
            visited.add(url)
            resp = client.get(url)
            if resp.status != 200:
                raise RuntimeError(f"{res['name']}: HTTP {resp.status}")
            items, meta = _records(resp.body, res.get("data_path"))
            now = datetime.now(timezone.utc)
            for i, item in enumerate(items):
                yield (res["name"], url, page, i, json.dumps(item), now)
            url = next_page(url, resp.headers.get("link"), meta)
            page += 1


def _stripe(start: int, step: int):
    page = start
    while True:
        yield page
        page += step


class RestApiDataSource(DataSource):
    """``spark.read.format("tidewater_rest")``: records of a REST API's resources."""

    @classmethod
    def name(cls) -> str:
        return "tidewater_rest"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestApiReader(self.options)


def read_api(spark, base_url: str, resources: list, credentials: dict, transport: str = "http",
             max_partitions: int = 8, since_param: str | None = None, since=None) -> DataFrame:
    """Records of every resource, fetched in parallel on the executors."""
    spark.dataSource.register(RestApiDataSource)
    reader = (
        spark.read.format("tidewater_rest")
        .option("base_url", base_url)
        .option("resources", json.dumps(resources))
        .option("credentials", json.dumps(credentials))
        .option("transport", transport)
        .option("max_partitions", str(max_partitions))
    )
    if since_param and since is not None:
        reader = reader.option("since_param", since_param).option("since", str(since))
    return reader.load()


class RecordedApi:
    """An API replayed from recorded responses: each distinct successful page once.

    ``as_of`` limits the replay to pages fetched before that instant, i.e. the
    API as a loader running then would have seen it.  Without ``spec_id`` the pages
    of all definitions are replayed as one API.
    """

    def __init__(self, pages: DataFrame, spec_id: str | None, as_of: datetime | None = None):
        self.pages = pages if spec_id is None else pages.where(F.col("spec_id") == spec_id)
        if as_of is not None:
            self.pages = self.pages.where(F.col("fetched_at") < F.lit(as_of))
        self.requests: list[dict] = []

    def records(self, resource: str, since_param: str | None = None, since=None) -> DataFrame:
        """``response_id, idx, fetched_at, record`` of one resource.

        A cursor bound given as ``since`` is sent as request parameter
        ``since_param``, as a live request would carry it; it is kept in
        ``requests``.  Recorded pages cannot be narrowed by it, so the loader
        still filters the records.
        """
        params = {since_param: since} if since_param and since is not None else {}
        self.requests.append({"resource": resource, "params": params})
        recs = page_records(self.pages.where(F.col("resource") == resource), with_fetched_at=True)
        return recs.select("response_id", "idx", "fetched_at", "record")
