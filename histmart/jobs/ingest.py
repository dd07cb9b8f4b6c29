"""Ingest paginated listings from their start URIs into timestamped JSON snapshots in the landing folder."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.times import time_literal, format_timestamp, utc_now
from histmart.model import INT, LONG, STRING, TIMESTAMP, struct_type
from histmart.operators.skew import latest_per_key, lookup_join
from histmart.plans import listing
from histmart.runtime import cached
from histmart.sources.landing import Landing, line_digest
from histmart.sources.scratch import scratch_scope, stage
from histmart.sources.service import Service
from histmart.sources.tables import Batch, Table, to_tombstones, commit_in_order

_FETCH_FIELDS = {"crawl_id": LONG, "page_no": INT, "entry_no": INT}
FAILED_FETCH_SCHEMA = struct_type(
    **_FETCH_FIELDS, url=STRING, reason=STRING, attempts=LONG, status=INT, error=STRING
)
LANDED_CRAWL_SCHEMA = struct_type(
    crawl_id=LONG,
    run_at=TIMESTAMP,
    start_uri=STRING,
    visited_pages=LONG,
    end_reason=STRING,
    stopped_at=STRING,
)
LANDED_URL_SCHEMA = struct_type(
    crawl_id=LONG,
    url=STRING,
    attempts=LONG,
    landed_by=STRING,
    run_at=TIMESTAMP,
    line_digest=STRING,
)
VISITED_PAGE_SCHEMA = struct_type(crawl_id=LONG, page_no=INT, uri=STRING)


def create_crawls(listings: DataFrame, now: datetime | None = None) -> DataFrame:
    """Create one crawl per distinct start_uri in ``listings``, all with the current UTC timestamp.

    Passing the ``now`` of an interrupted run reproduces the same crawls.
    """
    run_at = time_literal(now or utc_now())
    start_uris = listings.select("start_uri").distinct().withColumn("run_at", run_at)
    return start_uris.withColumn("crawl_id", F.xxhash64("run_at", "start_uri"))


class Ingest:
    """Lands ``service`` responses and maintains ``landed_crawls``, ``landed_urls`` and ``failures`` under ``folder``.

    If pagination ends early, the partial listing is landed with an ``end_reason`` other than 'complete'.
    With ``one_per_creature``, each snapshot keeps only the latest response per id. A ``strict``
    job deduplicates listed URLs and treats a document without an id as a failure.
    """

    def __init__(
        self,
        service: Service,
        landing: Landing,
        folder: str,
        one_per_creature: bool = False,
        strict: bool = False,
    ):
        self._service = service
        self._landing = landing
        self._one_per_creature = one_per_creature
        self._strict = strict
        self.landed_crawls = Table(
            landing.spark,
            f"{folder}/landed_crawls",
            LANDED_CRAWL_SCHEMA,
            key=["crawl_id"],
        )
        self.landed_urls = Table(
            landing.spark, f"{folder}/landed_urls", LANDED_URL_SCHEMA
        )
        self.failures = Table(
            landing.spark,
            f"{folder}/failures",
            FAILED_FETCH_SCHEMA,
            key=list(_FETCH_FIELDS),
        )
        self._visited = Table(
            landing.spark, f"{folder}/visited_pages", VISITED_PAGE_SCHEMA
        )

    def run(self, crawls: DataFrame) -> list[str]:
        """Ingest the ``crawls`` (crawl_id, run_at, start_uri) that have not landed yet.

        Returns the snapshot folders that received files.
        """
        self.fetch(crawls)
        return list(self.release())

    def fetch(self, crawls: DataFrame) -> None:
        """Paginate the listings, fetch every listed URL and write the documents without publishing them."""
        with scratch_scope(self._landing.spark):
            pending = stage(
                crawls.join(self.landed_crawls.read(), "crawl_id", "left_anti")
            )
            if not pending.isEmpty():
                new_crawls = pending.selectExpr(
                    "*", "0L as visited_pages", "start_uri as stopped_at"
                )
                self._ask(
                    new_crawls, self.failures.read().limit(0), pending, "first_run"
                )

    def retry(self) -> list[str]:
        """Retry failed URLs and resume listings that stopped at a failed page.

        Recovered documents land under their crawl's original timestamp, and successful requests are
        not repeated. Returns the snapshot folders that received files.
        """
        with scratch_scope(self._landing.spark):
            crawls = stage(self.landed_crawls.read())
            failures = stage(self.failures.read())
            resumable_crawls = crawls.filter(
                "stopped_at is not null and end_reason != 'cycle'"
            )
            if not (resumable_crawls.isEmpty() and failures.isEmpty()):
                self._ask(resumable_crawls, failures, crawls, "retry")
        return list(self.release())

    def release(self) -> Iterator[str]:
        """Publish the fetched snapshots one at a time, yielding the folder of each."""
        for run_id in self._landing.prepared_runs():
            if self.landed_urls.has(Batch(run_id, 0)):
                yield from self._landing.release(run_id)

    def _ask(
        self,
        unfinished_crawls: DataFrame,
        prior_failures: DataFrame,
        crawls: DataFrame,
        run_name: str,
    ) -> None:
        """Resume ``unfinished_crawls``, then fetch their new URLs and those in ``prior_failures``.

        The write to ``landed_urls`` is the commit point. If the run is interrupted before it, nothing
        lands; if after, the next :meth:`release` completes the work, so no URL lands twice.
        """
        pages, updated_crawls = self._walk_on(unfinished_crawls)
        retries = prior_failures.selectExpr(
            *_FETCH_FIELDS,
            "url",
            "attempts as earlier_attempts",
            "struct(reason, status, error) as earlier",
        )
        requests = listing.explode_listed_urls(pages).unionByName(
            retries, allowMissingColumns=True
        )
        if self._strict or run_name == "retry":
            requests = latest_per_key(
                requests, ["crawl_id", "url"], "earlier_attempts", "page_no", "entry_no"
            )
        requests = lookup_join(
            requests, self.landed_urls.read(), ["crawl_id", "url"], "left_anti"
        )
        requests = lookup_join(
            requests, crawls.select("crawl_id", "run_at"), ["crawl_id"], "inner"
        )
        responses = listing.with_outcome(
            self._service.answer(requests.fillna({"earlier_attempts": 0}))
        )
        derived_columns = {
            "stamp": format_timestamp("run_at"),
            "attempts": F.expr("earlier_attempts + attempts"),
            "last": F.expr(
                "coalesce(if(attempts = 0, earlier, null), struct(outcome as reason, status, error))"
            ),
        }
        batch = Batch.once()
        is_success = F.expr("outcome = 'ok'" if self._strict else "is_document")
        with cached(responses.withColumns(derived_columns)) as responses:
            self._landing.prepare(
                self._to_land(responses.filter(is_success)), batch.origin
            )
            failures = responses.filter(~is_success).select(
                *_FETCH_FIELDS, "url", "attempts", "last.*"
            )
            tombstones = to_tombstones(
                prior_failures.select(*_FETCH_FIELDS).join(
                    failures, list(_FETCH_FIELDS), "left_anti"
                )
            )
            landed = responses.filter(is_success).withColumn(
                "landed_by", F.lit(run_name)
            )
            writes = {
                self.landed_urls: landed.select("*", line_digest()),
                self.failures: failures.unionByName(
                    tombstones, allowMissingColumns=True
                ).hint("rebalance"),
                self._visited: pages,
                self.landed_crawls: updated_crawls,
            }
            commit_in_order(writes, batch)

    def _walk_on(self, crawls: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Resume pagination from each crawl's ``stopped_at``, and return the new pages and the updated crawls."""
        start_uris = crawls.selectExpr("crawl_id", "stopped_at as start_uri")
        progress = crawls.select("crawl_id", "visited_pages")
        # An interrupted run may have recorded pages beyond its crawl's committed progress.
        visited = lookup_join(
            self._visited.read(), progress, ["crawl_id"], "inner"
        ).filter("page_no <= visited_pages")
        visited = visited.selectExpr(
            "crawl_id", "uri", "true as is_readable"
        ).distinct()
        unvisited = self._service.listing_pages(start_uris, visited).join(
            visited, ["crawl_id", "uri"], "left_anti"
        )
        pages = stage(listing.number_pages(start_uris, unvisited))

        stop_reasons = listing.add_crawl_stop_reason(
            start_uris, pages.unionByName(visited, allowMissingColumns=True)
        )
        stop_reasons = stop_reasons.selectExpr(
            "crawl_id", "visited_pages as new_pages", "end_reason", "stopped_at"
        )
        updated_crawls = crawls.drop("end_reason", "stopped_at").join(
            stop_reasons, "crawl_id"
        )
        pages = lookup_join(pages.filter("page_no is not null"), progress, ["crawl_id"])
        return (
            pages.withColumn("page_no", F.expr("int(visited_pages + page_no)")),
            updated_crawls.withColumn(
                "visited_pages", F.expr("visited_pages + new_pages")
            ),
        )

    def _to_land(self, documents: DataFrame) -> DataFrame:
        if not self._one_per_creature:
            return documents
        latest = latest_per_key(
            documents.filter("id is not null"), ["stamp", "id"], "response_id"
        )
        return latest.unionByName(documents.filter("id is null"))


def check_fetches(crawls: DataFrame, service: Service, retry_path: str) -> DataFrame:
    """Fetch each listed URL once and return its outcome. Outcomes other than 'ok' are written to ``retry_path``."""
    pages = listing.number_pages(crawls, service.listing_pages(crawls))
    urls = listing.explode_listed_urls(pages).select("crawl_id", "url").distinct()
    responses = listing.with_outcome(service.answer(urls))
    outcomes = stage(
        responses.select("crawl_id", "url", "attempts", "status", "outcome", "id")
    )
    outcomes.filter("outcome != 'ok'").drop("id").write.parquet(retry_path)
    return outcomes
