"""Live scans of paginated JSON APIs, run on executors.

Each scan takes a DataFrame of work (report requests, seed URLs or URL rows)
and fetches it with ``mapInPandas``: requests are spread over tasks by
repartitioning the input, and every HTTP call retries inside its task under a
``RetryPolicy``.  The HTTP client is a *transport*: a picklable callable
``transport(method, url, headers, body) -> Response`` created on the executor
by a factory, so tests and recorded-traffic replays plug in without a network.

The scans have side effects (a report POST creates a report), so persist or
land their result before using it twice, and keep speculative execution off.
Credentials are used only inside the tasks and never appear in an output row.
"""

from __future__ import annotations

import base64
import dataclasses
import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from pageloom.functions.jsonudf import ship_package


@dataclasses.dataclass
class Response:
    status: int
    headers: dict
    body: str | None


Transport = Callable[[str, str, dict, str | None], Response]


class UrllibTransport:
    """Plain HTTP(S) transport with a timeout; connection failures raise ``OSError``."""

    def __init__(self, timeout_s: float = 60.0):
        self.timeout_s = timeout_s

    def __call__(self, method, url, headers, body):
        data = body.encode("utf-8") if body is not None else None
        req = urllib.request.Request(url, data=data, method=method, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                text = resp.read().decode("utf-8")
                return Response(resp.status, dict(resp.headers.items()), text or None)
        except urllib.error.HTTPError as err:
            text = err.read().decode("utf-8", "replace") if err.fp else None
            return Response(err.code, dict(err.headers.items()) if err.headers else {}, text)


@dataclasses.dataclass(frozen=True)
class RetryPolicy:
    """How often and how long to wait before retrying one call."""

    retries: int = 3
    delay_s: float = 10.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    retry_server_errors: bool = True

    def transient(self, status: int) -> bool:
        return status in self.retry_statuses or (self.retry_server_errors and 500 <= status <= 599)


@dataclasses.dataclass(frozen=True)
class ClientCredentials:
    """OAuth client-credentials grant; the secret stays inside the tasks."""

    token_url: str
    client_id: str
    client_secret: str

    def basic(self) -> str:
        raw = f"{self.client_id}:{self.client_secret}".encode("ascii")
        return "Basic " + base64.b64encode(raw).decode("ascii")


class CallFailed(RuntimeError):
    """A call whose retries ran out; ``error`` is ``http_<status>``, ``no_response`` or ``unreadable``."""

    def __init__(self, error: str, url: str, status: int | None = None):
        super().__init__(f"{error} for {url}")
        self.error, self.url, self.status = error, url, status


def call(transport: Transport, policy: RetryPolicy, method: str, url: str, headers: dict,
         body: str | None = None, retry_status: bool = True, json_body: bool = False) -> Response:
    """One call with retries: failed and broken-off connections always, transient statuses optionally.

    With ``json_body`` a successful response must hold a JSON object, or the call is retried.
    """
    for attempt in range(policy.retries + 1):
        if attempt:
            time.sleep(policy.delay_s)
        try:
            resp = transport(method, url, headers, body)
            if retry_status and policy.transient(resp.status):
                failure = CallFailed(f"http_{resp.status}", url, resp.status)
            elif json_body and resp.status in (200, 201) and not isinstance(json.loads(resp.body or ""), dict):
                failure = CallFailed("unreadable", url, resp.status)
            else:
                return resp
        except (OSError, http.client.HTTPException):
            failure = CallFailed("no_response", url)
        except (ValueError, RecursionError):
            failure = CallFailed("unreadable", url)
    raise failure


# Link header entries: <target> followed by parameters up to the next '<'.
_ENTRY = re.compile(r"<([^>]*)>([^<]*)")
_REL = re.compile(r"(?i)(?:^|;)\s*rel\s*=\s*(\"[^\"]*\"|[^;,]*)")
_ORIGIN = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)")


def next_link(link: str | None, page_url: str) -> str | None:
    """Target of the first Link entry whose relation types include ``next``."""
    if not link:
        return None
    for target, params in _ENTRY.findall(link):
        rel = _REL.search(params)
        if rel and "next" in rel.group(1).replace('"', "").strip().lower().split():
            if target.startswith("/"):
                origin = _ORIGIN.match(page_url)
                target = (origin.group(1) if origin else "") + target
            return target
    return None


def _header(headers: dict, name: str) -> str | None:
    for key, value in headers.items():
        if key.lower() == name.lower():
            return value
    return None


def _same_origin(a: str, b: str) -> bool:
    pa, pb = urllib.parse.urlsplit(a), urllib.parse.urlsplit(b)
    return (pa.scheme, pa.netloc) == (pb.scheme, pb.netloc)


PAGE_SCHEMA = ("key string, hop int, url string, status int, body string, error string")


def link_scan_live(seeds: DataFrame, key_col: str, url_col: str, headers: dict,
                   transport_factory: Callable[[], Transport] = UrllibTransport,
                   policy: RetryPolicy = RetryPolicy(retries=5, delay_s=5.0,
                                                     retry_statuses=(),
                                                     retry_server_errors=False),
                   partitions: int | None = None) -> DataFrame:
    """Follow ``Link: rel=next`` from every seed URL; one row per page, the first included.

    Only connection failures are retried.  A chain ends at a page without a next
    link, at an HTTP error (kept as an ``http_<status>`` row), before a URL it
    already visited, or at a link to another origin (headers are not sent there).
    """
    def chain(transport: Transport, key, start: str) -> Iterator[tuple]:
        seen, hop, url = set(), 0, start
        while url is not None and url not in seen:
            seen.add(url)
            try:
                resp = call(transport, policy, "GET", url, headers, retry_status=False)
            except CallFailed as failure:
                yield str(key), hop, url, None, None, failure.error
                return
            ok = 200 <= resp.status <= 299
            yield str(key), hop, url, resp.status, resp.body, None if ok else f"http_{resp.status}"
            following = next_link(_header(resp.headers, "Link"), url) if ok else None
            url = following if following and _same_origin(start, following) else None
            hop += 1

    return _fetched(seeds.select(key_col, url_col), chain, transport_factory, PAGE_SCHEMA, partitions)


def _fetched(work: DataFrame, session: Callable[..., Iterator[tuple]], transport_factory: Callable[[], Transport],
             schema: str, partitions: int | None) -> DataFrame:
    """The rows that ``session(transport, *row)`` gives for every row of work, each as soon as it arrives.

    Work is dealt over all cores unless a number of ``partitions`` is given.
    """
    names = [column.split()[0] for column in schema.split(", ")]
    whole = {name: "Int32" for name in ("hop", "page", "status") if name in names}

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            for given in batch.itertuples(index=False, name=None):
                for row in session(transport, *given):
                    yield pd.DataFrame([row], columns=names).astype(whole)

    ship_package(work.sparkSession)
    return (work.repartition(partitions or work.sparkSession.sparkContext.defaultParallelism)
            .mapInPandas(fetch, schema))


def fetch_json_live(rows: DataFrame, key_col: str, url_col: str, headers: dict,
                    transport_factory: Callable[[], Transport] = UrllibTransport,
                    policy: RetryPolicy = RetryPolicy(retries=5, delay_s=5.0, retry_statuses=(),
                                                      retry_server_errors=False),
                    partitions: int | None = None) -> DataFrame:
    """One GET per row of a URL table: ``key, url, status, body, error``."""
    def fetch(transport: Transport, key, url: str) -> Iterator[tuple]:
        try:
            resp = call(transport, policy, "GET", url, headers, retry_status=False)
        except CallFailed as failure:
            yield str(key), url, None, None, failure.error
            return
        yield str(key), url, resp.status, resp.body, None if 200 <= resp.status <= 299 else f"http_{resp.status}"

    return _fetched(rows.select(key_col, url_col), fetch, transport_factory,
                    "key string, url string, status int, body string, error string", partitions)


REPORT_HEADERS = {"Content-Type": "application/json", "accept": "application/hal+json"}


def _token(transport, policy, auth: ClientCredentials) -> str:
    form = urllib.parse.urlencode({"grant_type": "client_credentials",
                                   "client_id": auth.client_id})
    resp = call(transport, policy, "POST", auth.token_url,
                {"Authorization": auth.basic(),
                 "Content-Type": "application/x-www-form-urlencoded"}, form, json_body=True)
    token = json.loads(resp.body).get("access_token") if resp.status == 200 else None
    if not token:
        raise CallFailed(f"http_{resp.status}", auth.token_url, resp.status)
    return f"Bearer {token}"


def _member(value, *keys: str):
    """A member within nested objects; None where a step is missing or no object."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _session(transport, policy, auth, request_id, url, body):
    """One report session: POST, then pages 1..total_pages.

    The last row is an error if the session could not be finished.
    """
    token, page, target = None, 0, None

    def authed(method, to, payload=None):
        nonlocal token
        for refreshed in (False, True):
            token = token or _token(transport, policy, auth)
            resp = call(transport, policy, method, to, {**REPORT_HEADERS, "Authorization": token}, payload,
                        json_body=True)
            if resp.status != 401 or refreshed:
                return resp
            token = None

    try:
        resp = authed("POST", url, body)
        good = resp.status in (200, 201, 204)
        yield (request_id, 0, None, resp.status, resp.body, None if good else f"http_{resp.status}")
        if resp.status not in (200, 201):
            return
        report = json.loads(resp.body)
        total = _member(report, "metadata", "total_pages") or 0
        page, target = 1, _member(report, "_links", "next" if total > 1 else "last", "href")
        while target and page <= total:
            resp = authed("GET", target)
            yield (request_id, page, target, resp.status, resp.body,
                   None if resp.status == 200 else f"http_{resp.status}")
            if resp.status != 200:
                return
            found = json.loads(resp.body)
            if (_member(found, "metadata", "current_page") or page) >= total:
                return
            page, target = page + 1, _member(found, "_links", "next", "href")
    except CallFailed as failure:
        yield request_id, page, target, failure.status, None, failure.error


def report_scan_live(requests: DataFrame, auth: ClientCredentials,
                     transport_factory: Callable[[], Transport] = UrllibTransport,
                     policy: RetryPolicy = RetryPolicy(), on_error: str = "row",
                     partitions: int | None = None) -> DataFrame:
    """Run each request's report session; rows ``request_id, page, url, status, body, error``.

    ``requests`` carries ``request_id, url, body`` (see ``build_report_requests``).
    Page 0 is the report handle.  Transient failures (connection errors, 429,
    5xx, broken-off or unreadable bodies) are retried per call; a 401 refreshes the token
    once; any other error, or running out of retries, ends that session with an error row
    (``on_error="row"``) or the job (``on_error="raise"``).  Pages are passed on as they arrive.
    """
    def session(transport: Transport, request_id: str, url: str, body: str) -> Iterator[tuple]:
        for row in _session(transport, policy, auth, request_id, url, body):
            if row[-1] and on_error == "raise":
                raise CallFailed(row[-1], row[2] or url, row[3])
            yield row

    return _fetched(requests.select("request_id", "url", "body").filter("url is not null"), session, transport_factory,
                    "request_id string, page int, url string, status int, body string, error string", partitions)
