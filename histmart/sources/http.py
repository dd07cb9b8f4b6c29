"""The requests that a task sends to the live service."""

import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from histmart.model import INT, LONG, STRING, struct_type

PAGE_SCHEMA = struct_type(crawl_id=LONG, uri=STRING, body=STRING)
RESPONSE_SCHEMA = struct_type(attempts=LONG, status=INT, body=STRING, error=STRING)

_ROWS_PER_BATCH = 256

# The HTTP statuses after which a request is worth repeating.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


def http_get(url: str, timeout: float = 30) -> tuple[int, str]:
    """The status and body of a GET request. Urls come from the service, so only HTTP is followed."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP url: {url}")
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as refusal:
        response = refusal
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Client:
    """Calls ``fetch`` with up to ``connections`` requests in flight, each up to ``attempts`` times."""

    fetch: Callable[[str], tuple[int, str]] = http_get
    connections: int = 4
    attempts: int = 3
    backoff_seconds: float = 0.5

    def request(self, url: str) -> dict:
        """Fetch ``url``, with growing pauses after passing failures. A failure is an answer too."""
        for attempt in range(1, self.attempts + 1):
            answer = {"attempts": attempt, "status": None, "body": None, "error": None}
            try:
                answer["status"], answer["body"] = self.fetch(url)
            except Exception as failure:
                answer["error"] = f"{type(failure).__name__}: {failure}"
            if attempt == self.attempts or answer["status"] not in (
                None,
                *_RETRYABLE_STATUSES,
            ):
                break
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return answer

    def answer_requests(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append the answer's columns to rows with a ``url``."""
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _ROWS_PER_BATCH):
                    requests = batch.slice(offset, _ROWS_PER_BATCH)
                    fetched = list(pool.map(self.request, requests["url"].to_pylist()))
                    answers = pa.RecordBatch.from_pylist(
                        fetched, to_arrow_schema(RESPONSE_SCHEMA)
                    )
                    yield pa.record_batch(
                        requests.columns + answers.columns,
                        requests.schema.names + RESPONSE_SCHEMA.names,
                    )

    def walk_listings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Turn rows (crawl_id, start_uri) into the pages that following ``next`` leads to."""
        crawls = (crawl for batch in batches for crawl in batch.to_pylist())
        pages = (page for crawl in crawls for page in self._walk(**crawl))
        for chunk in batched(pages, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(PAGE_SCHEMA))

    def _walk(
        self, crawl_id: int, start_uri: str, known: list[str] | None = None
    ) -> Iterator[dict]:
        visited, uri = set(known or ()), start_uri
        while isinstance(uri, str) and uri not in visited:
            visited.add(uri)
            body = self.request(uri)["body"]
            yield {"crawl_id": crawl_id, "uri": uri, "body": body}
            uri = _parse_next_uri(body)


def _parse_next_uri(body: str | None) -> object:
    try:
        page = json.loads(body or "")
    except (ValueError, RecursionError):
        return None
    return page.get("next") if isinstance(page, dict) else None
