"""Access to the creature listing web service, either live or replayed from recorded responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.operators.skew import latest_per_key, lookup_join, top_n_per_key
from histmart.operators.timeline import count_before, scan_timelines
from histmart.plans.listing import with_outcome
from histmart.sources.documents import with_document
from histmart.sources.http import RESPONSE_SCHEMA, PAGE_SCHEMA, Client
from histmart.sources.scratch import stage


class Service(Protocol):
    """The service interface required by the ingest job."""

    def listing_pages(
        self, crawls: DataFrame, visited: DataFrame | None = None
    ) -> DataFrame:
        """Return at least the pages (crawl_id, uri, body) each crawl reaches before an already ``visited`` page."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add attempts, status, body, error and response_id to each request (crawl_id, url, ...)."""


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded pages and responses from tables, using the latest record for each request."""

    pages: DataFrame
    responses: DataFrame

    def listing_pages(
        self, crawls: DataFrame, visited: DataFrame | None = None
    ) -> DataFrame:
        return latest_per_key(self.pages, ["crawl_id", "uri"], "page_id").select(
            *PAGE_SCHEMA.names
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        latest_responses = self.responses.groupBy("crawl_id", "url").agg(
            F.count("*").alias("attempts"),
            F.expr("max_by(struct(status, body, response_id), response_id)").alias(
                "latest"
            ),
        )
        return lookup_join(requests, latest_responses, ["crawl_id", "url"]).selectExpr(
            *requests.columns,
            "zeroifnull(attempts) as attempts",
            "string(null) as error",
            "latest.*"
        )


@dataclass(frozen=True)
class RecordedRetryService:
    """Simulates retries by replaying recorded pages and responses in order, one per attempt.

    A request is tried once or, if ``persistent``, until it succeeds or exhausts its recorded responses. Requests
    must be distinct, with ``earlier_attempts`` set to the number of responses already consumed.
    """

    pages: DataFrame
    responses: DataFrame
    persistent: bool = False

    def listing_pages(
        self, crawls: DataFrame, visited: DataFrame | None = None
    ) -> DataFrame:
        pages = with_document(
            lookup_join(
                self.pages, crawls.select("crawl_id"), ["crawl_id"], "left_semi"
            )
        )
        should_retry = F.col("document").isNull() & self.persistent
        return top_n_per_key(
            pages, ["crawl_id", "uri"], [should_retry, F.asc("page_id")], 1
        ).select(*PAGE_SCHEMA.names)

    def answer(self, requests: DataFrame) -> DataFrame:
        join_keys = ["crawl_id", "url"]
        matched_responses = lookup_join(
            self.responses,
            requests.select(*join_keys, "earlier_attempts"),
            join_keys,
            "inner",
        )
        numbered_responses = scan_timelines(
            stage(matched_responses), join_keys, ["response_id"], before=count_before()
        )
        attempts = numbered_responses.withColumn(
            "attempts", F.expr("before + 1 - earlier_attempts")
        )
        outcomes = with_outcome(
            attempts.filter("attempts >= 1" if self.persistent else "attempts = 1")
        )
        first_success_or_last = [
            F.expr("if(outcome = 'ok', attempts, null)").asc_nulls_last(),
            F.desc("attempts"),
        ]
        final_responses = top_n_per_key(
            outcomes, join_keys, first_success_or_last, 1
        ).select(*join_keys, "attempts", "status", "body", "response_id")
        return (
            lookup_join(requests, final_responses, join_keys)
            .fillna({"attempts": 0})
            .withColumn("error", F.expr("string(null)"))
        )


@dataclass(frozen=True)
class LiveService:
    """Calls the live service from ``workers`` tasks, each with a ``client``.

    Responses are staged in the shared folder immediately, so downstream steps never repeat a request.
    """

    client: Client = Client()
    workers: int = 64

    def listing_pages(
        self, crawls: DataFrame, visited: DataFrame | None = None
    ) -> DataFrame:
        """Fetch listings in parallel. Pagination within a listing is sequential, as each page links to the next."""
        crawl_starts = crawls.select("crawl_id", "start_uri")
        if visited is not None:
            crawl_starts = lookup_join(
                crawl_starts,
                visited.groupBy("crawl_id").agg(F.collect_list("uri").alias("known")),
                ["crawl_id"],
            )
        return stage(
            crawl_starts.repartition(self.workers).mapInArrow(
                self.client.walk_listings, PAGE_SCHEMA
            )
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *RESPONSE_SCHEMA])
        responses = requests.repartition(self.workers).mapInArrow(
            self.client.answer_requests, schema
        )
        return stage(
            responses.withColumn("response_id", F.monotonically_increasing_id())
        )
