"""A Spark data source that fetches the paged JSON feed from a live service.

The driver probes the service's health route and fetches page 1 of each run
to learn ``total_pages``; the pages are then split into ranges that executors
fetch in parallel.  Each page gets up to three attempts: a 503 waits for its
Retry-After header (1 s when absent), any other failure (other status,
timeout, unparseable body) waits 0.5 s.  A page that fails three times is
reported as one ``dead`` row instead of failing the job, so the caller can
fall back to a snapshot for that run.  Without ``total_pages`` the pages are
followed through ``has_more`` in a single partition.

Task retries refetch pages and a changing feed can shift them, so a fetched
feed should be landed once (written to a table) before use.

The service answers at ``<url>/health`` and ``<url>/events?page=<n>&page_size=<k>``.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from riskflow.rules import RAW_FIELDS

SCHEMA = ("run_id long, page int, position int, attempt int, status string, "
          + ", ".join(f"{f} string" for f in RAW_FIELDS))


@dataclass
class Response:
    status: int | None  # None: timed out
    retry_after: float | None
    body: dict | None  # None: not parseable


class HttpTransport:
    def __init__(self, url: str, page_size: int, timeout: float, health_timeout: float):
        self.url, self.page_size, self.timeout, self.health_timeout = url.rstrip("/"), page_size, timeout, health_timeout

    def _get(self, path: str, timeout: float) -> Response:
        try:
            with urllib.request.urlopen(f"{self.url}{path}", timeout=timeout) as r:
                raw = r.read()
                try:
                    return Response(r.status, None, json.loads(raw, parse_float=str, parse_int=str))
                except ValueError:
                    return Response(r.status, None, None)
        except urllib.error.HTTPError as e:
            ra = e.headers.get("Retry-After") if e.headers else None
            return Response(e.code, float(ra) if ra and ra.replace(".", "", 1).isdigit() else None, None)
        except (urllib.error.URLError, TimeoutError, OSError):
            return Response(None, None, None)

    def healthy(self, run_id: int) -> bool:
        return self._get("/health", self.health_timeout).status == 200

    def fetch(self, run_id: int, page: int, attempt: int) -> Response:
        return self._get(f"/events?page={page}&page_size={self.page_size}", self.timeout)


def fetch_page(transport, run_id: int, page: int, max_attempts: int, wait) -> tuple[int, dict | None]:
    """Up to ``max_attempts`` attempts; returns (attempt, body) or (attempts, None) when dead."""
    for attempt in range(1, max_attempts + 1):
        resp = transport.fetch(run_id, page, attempt)
        if resp.status == 200 and resp.body is not None and isinstance(resp.body.get("results"), list):
            return attempt, resp.body
        if attempt < max_attempts:
            wait(resp.retry_after if resp.status == 503 and resp.retry_after is not None
                 else (1.0 if resp.status == 503 else 0.5))
    return max_attempts, None


def _rows(run_id: int, page: int, attempt: int, body: dict | None):
    if body is None:
        yield (run_id, page, None, attempt, "dead", *([None] * len(RAW_FIELDS)))
        return
    for pos, rec in enumerate(body["results"], start=1):
        rec = rec or {}
        yield (run_id, page, pos, attempt, "ok", *[None if rec.get(f) is None else str(rec.get(f))
                                                  for f in RAW_FIELDS])


class PageRange(InputPartition):
    def __init__(self, run_id: int, first: int, last: int | None, fetched: tuple[int, dict | None] | None = None):
        """``fetched``: what planning already got for the first page, so that it is not fetched again."""
        super().__init__(None)
        self.run_id, self.first, self.last, self.fetched = run_id, first, last, fetched


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.max_attempts = int(options.get("max_attempts", 3))
        self.pages_per_partition = int(options.get("pages_per_partition", 8))
        self.runs = [int(x) for x in options.get("run_ids", "0").split(",") if x.strip()]

    def _transport(self):
        o = self.options
        return HttpTransport(o["url"], int(o.get("page_size", 50)), float(o.get("timeout", 5)),
                             float(o.get("health_timeout", 2)))

    def partitions(self):
        transport, parts = self._transport(), []
        for run_id in self.runs:
            if not transport.healthy(run_id):
                continue
            fetched = fetch_page(transport, run_id, 1, self.max_attempts, time.sleep)
            total = fetched[1].get("total_pages") if fetched[1] else None
            if total is None:
                parts.append(PageRange(run_id, 1, None, fetched))
                continue
            for first in range(1, max(1, int(total)) + 1, self.pages_per_partition):
                last = min(max(1, int(total)), first + self.pages_per_partition - 1)
                parts.append(PageRange(run_id, first, last, fetched if first == 1 else None))
        return parts or [PageRange(-1, 1, 0)]

    def read(self, partition: PageRange):
        if partition.run_id < 0:
            return
        transport = self._transport()
        page = partition.first
        while partition.last is None or page <= partition.last:
            known = partition.fetched if page == partition.first else None
            attempt, body = known or fetch_page(transport, partition.run_id, page, self.max_attempts, time.sleep)
            yield from _rows(partition.run_id, page, attempt, body)
            if body is None or (partition.last is None and body.get("has_more") is not True):
                return
            page += 1


class PagedFeedDataSource(DataSource):
    """``spark.read.format("riskflow_paged_feed")``: the paged feed of one or more runs."""

    @classmethod
    def name(cls) -> str:
        return "riskflow_paged_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(dict(self.options))
