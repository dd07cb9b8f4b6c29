"""Ingestion queries: listing pagination, detail fetches and landing snapshots."""

from pyspark.sql import DataFrame, SparkSession

from histmart.functions.creatures import move_count
from histmart.jobs.ingest import Ingest, check_fetches
from histmart.operators.skew import lookup_join
from histmart.plans import listing
from histmart.plans.inference import infer_leaf_types
from histmart.queries.common import load_recorded_service
from histmart.sources.dataset import read_table
from histmart.sources.documents import parse_creature_fields
from histmart.sources.landing import Landing, line_digest
from histmart.sources.scratch import new_temp_path
from histmart.sources.service import RecordedRetryService


def _load_numbered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    crawls = read_table(spark, data_dir, "crawl_runs")
    return listing.number_pages(
        crawls, load_recorded_service(spark, data_dir).listing_pages(crawls)
    )


def listing_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable from each crawl's first page, numbered in pagination order."""
    return listing.visited_pages(_load_numbered_pages(spark, data_dir))


def listing_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's creature URLs in fetch order."""
    return listing.build_url_list(_load_numbered_pages(spark, data_dir))


def listing_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl completed pagination, or why it stopped early."""
    return listing.audit_pagination(
        read_table(spark, data_dir, "crawl_runs"), _load_numbered_pages(spark, data_dir)
    )


def detail_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch outcome for each listed URL, and write the failures to a retry list."""
    crawls = read_table(spark, data_dir, "crawl_runs")
    return check_fetches(
        crawls,
        load_recorded_service(spark, data_dir),
        new_temp_path(spark, "retry-list"),
    )


def ingest_snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the recorded responses, and read the landed documents back."""
    landing = Landing(spark, new_temp_path(spark, "landing"))
    ingest = Ingest(
        load_recorded_service(spark, data_dir), landing, new_temp_path(spark, "ingest")
    )
    ingest.run(read_table(spark, data_dir, "crawl_runs"))
    return _summarise_landed_creatures(landing)


def ingest_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl with one attempt per request, retry the failures in a second run, and return each URL's outcome."""
    landing = Landing(spark, new_temp_path(spark, "landing"))
    state_dir = new_temp_path(spark, "ingest")
    recordings = [
        read_table(spark, data_dir, name)
        for name in ("listing_pages", "detail_responses")
    ]
    Ingest(RecordedRetryService(*recordings), landing, state_dir, strict=True).run(
        read_table(spark, data_dir, "crawl_runs")
    )
    retry_job = Ingest(
        RecordedRetryService(*recordings, persistent=True),
        landing,
        state_dir,
        strict=True,
    )
    retry_job.retry()

    documents = parse_creature_fields(landing.read(), "id", "name", "weight")
    documents = documents.select(
        "stamp_time", line_digest(), "id", "name", "weight"
    ).distinct()
    landed_df = retry_job.landed_urls.read().withColumnRenamed("run_at", "stamp_time")
    landed_df = lookup_join(
        landed_df, documents, ["stamp_time", "line_digest"], "inner"
    ).selectExpr(
        "crawl_id",
        "url",
        "attempts",
        "'ok' as outcome",
        "landed_by",
        "stamp_time",
        "id",
        "name",
        "weight",
    )
    failed_df = retry_job.failures.read().selectExpr(
        "crawl_id", "url", "attempts", "reason as outcome"
    )
    return landed_df.unionByName(failed_df, allowMissingColumns=True)


def _summarise_landed_creatures(landing: Landing) -> DataFrame:
    """Return a summary row for each document in a landing directory."""
    documents = parse_creature_fields(
        landing.read(), "id", "name", "height", "weight", "moves"
    )
    return documents.select(
        "stamp_time", "id", "name", "height", "weight", move_count().alias("move_count")
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of each run's responses, reported per leaf field."""
    runs = read_table(spark, data_dir, "crawl_runs").select("crawl_id", "run_at")
    responses = lookup_join(
        read_table(spark, data_dir, "detail_responses"), runs, ["crawl_id"], "inner"
    )
    return infer_leaf_types(responses, "run_at")
