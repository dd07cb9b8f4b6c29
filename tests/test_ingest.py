"""Test crawling against a fake service. No network requests are made."""

import io
import json
from urllib.error import HTTPError

import pytest

from histmart.jobs.ingest import Ingest, check_fetches, create_crawls
from histmart.plans import listing
from histmart.sources import http
from histmart.sources.http import Client, http_get
from histmart.sources.service import LiveService
from histmart.sources.tables import Table
from tests.building import day, make_df, fail_once_per_write
from tests.comparing import assert_same_rows


def make_page_json(next_uri: object, *urls: str | None) -> str:
    return json.dumps({"next": next_uri, "results": [{"url": url} for url in urls]})


@pytest.fixture
def service():
    bodies = {
        "list/1": make_page_json("list/2", "a", None, "b"),
        "list/2": make_page_json("list/1", "a", "down", "html"),
        "a": '{"id": 1,\n"habitat": "bog"}',
        "b": '{"name": "keyless"}',
        "html": "<html>Bad Gateway</html>",
    }
    return LiveService(
        Client(lambda url: (200, bodies[url]), backoff_seconds=0), workers=2
    )


@pytest.fixture
def crawls(spark):
    return lambda now: create_crawls(
        make_df(spark, [("list/1",), ("gone",)], "start_uri string"), now
    )


LANDED_LINES = ['{"id": 1, "habitat": "bog"}'] * 2 + ['{"name": "keyless"}']


def test_every_fetch_is_landed_in_full_or_recorded_as_failed(
    service, crawls, landing, tmp_path
):
    ingest = Ingest(service, landing, f"{tmp_path}/state")
    (folder,) = ingest.run(crawls(day(0.5)))
    assert folder == f"{landing.path}/current_timestamp=2024-01-01 12%3A00%3A00.000000"
    assert_same_rows(
        landing.read().select("stamp_time", "body"),
        [(day(0.5), body) for body in LANDED_LINES],
    )
    assert_same_rows(
        ingest.failures.read().select("url", "reason", "attempts", "error"),
        [("down", "no_body", 3, "KeyError: 'down'"), ("html", "not_json", 1, None)],
    )
    crawls_df = ingest.landed_crawls.read().select(
        "start_uri", "visited_pages", "end_reason"
    )
    assert_same_rows(crawls_df, [("list/1", 2, "cycle"), ("gone", 0, "unreadable")])


def test_crawls_land_exactly_once_across_interrupted_runs(
    service, crawls, landing, tmp_path, monkeypatch
):
    def fail_publish(*args: object) -> None:
        raise OSError("power cut")

    ingest = Ingest(service, landing, f"{tmp_path}/state")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_publish", fail_publish)
        ingest.run(crawls(day(1)))
    ingest.fetch(crawls(day(1)))
    assert landing.read().isEmpty()

    assert len(ingest.run(crawls(day(1)).union(crawls(day(2))))) == 2
    assert ingest.run(crawls(day(2))) == []
    assert_same_rows(
        landing.read().select("stamp_time", "body"),
        [(day(n), b) for n in (1, 2) for b in LANDED_LINES],
    )


def test_retry_lands_failed_fetches_once_without_refetching_successes(
    spark, landing, tmp_path, monkeypatch
):
    def make_ingest(bodies: dict) -> Ingest:
        def fetch(url: str) -> tuple[int, str]:
            with open(f"{tmp_path}/asked", "a") as log:
                print(url, file=log)
            return 200, bodies[url]

        return Ingest(
            LiveService(Client(fetch, attempts=1), workers=1),
            landing,
            f"{tmp_path}/state",
            strict=True,
        )

    crawls_df = create_crawls(make_df(spark, [("list/1",)], "start_uri string"), day(1))
    make_ingest(
        {
            "list/1": make_page_json("list/2", "a", "b", "b", "dead"),
            "a": '{"id": 1}',
            "b": "{}",
        }
    ).run(crawls_df)
    retry_job = make_ingest(
        {
            "list/2": make_page_json("list/1", "a", "c"),
            "b": '{"id": 2}',
            "c": '{"id": 3}',
            "dead": "Bad Gateway",
        }
    )
    fail_once_per_write(monkeypatch)
    with pytest.raises(OSError, match="power cut"):
        retry_job.retry()
    with pytest.raises(OSError, match="power cut"):
        retry_job.retry()
    monkeypatch.undo()
    retry_job.retry()

    assert_same_rows(
        landing.read().select("stamp_time", "body"),
        [(day(1), f'{{"id": {n}}}') for n in (1, 2, 3)],
    )
    assert_same_rows(
        retry_job.failures.read().select("url", "reason", "attempts"),
        [("dead", "not_json", 2)],
    )
    assert_same_rows(
        retry_job.landed_crawls.read().select("visited_pages", "end_reason"),
        [(2, "cycle")],
    )
    requested_urls = (tmp_path / "asked").read_text().split()
    assert requested_urls.count("list/1") == requested_urls.count("a") == 1


def test_non_string_next_link_is_not_followed(spark):
    crawls_df = make_df(
        spark, [(1, "1"), (2, "1")], "crawl_id bigint, start_uri string"
    )
    responses = [
        (1, "1", make_page_json(2, "a")),
        (1, "2", make_page_json(None)),
        (2, "1", '{"next": null, "count": "many"}'),
    ]
    pages_df = listing.number_pages(
        crawls_df, make_df(spark, responses, "crawl_id bigint, uri string, body string")
    )
    assert_same_rows(
        listing.visited_pages(pages_df), [(1, 1, "1", "2", 1), (2, 1, "1", None, 0)]
    )
    audit_df = listing.audit_pagination(crawls_df, pages_df)
    assert_same_rows(
        audit_df.select("crawl_id", "end_reason"), [(1, "missing"), (2, "complete")]
    )
    assert "Python" not in pages_df._jdf.queryExecution().executedPlan().toString()


def test_failed_urls_are_written_to_retry_list(spark, service, crawls, tmp_path):
    check_fetches(crawls(day(1)), service, f"{tmp_path}/retry")
    retries_df = spark.read.parquet(f"{tmp_path}/retry").select("url", "outcome")
    assert_same_rows(
        retries_df, [("b", "no_id"), ("down", "no_body"), ("html", "not_json")]
    )


@pytest.mark.parametrize(
    ("statuses", "attempts"), [([200], 1), ([404], 1), ([503, 200], 2), ([429] * 9, 3)]
)
def test_only_transient_failures_are_retried(statuses, attempts):
    status_iter = iter(statuses)
    response = Client(
        lambda url: (next(status_iter), "body"), backoff_seconds=0
    ).request("a")
    assert (response["attempts"], response["status"]) == (
        attempts,
        statuses[attempts - 1],
    )


def test_http_get_returns_error_responses_and_rejects_non_http_urls(monkeypatch):
    def raise_not_found(request, timeout):
        raise HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO(b"no such creature")
        )

    monkeypatch.setattr(http, "urlopen", raise_not_found)
    assert http_get("https://creatures.example/0") == (404, "no such creature")
    with pytest.raises(ValueError, match="not an HTTP url"):
        http_get("file:///creatures/0")
