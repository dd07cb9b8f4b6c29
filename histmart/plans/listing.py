"""Traverse paginated listings and classify the responses for the listed URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions import json_values
from histmart.model import LONG, STRING, struct_array_type
from histmart.operators.chains import traverse_chains
from histmart.operators.skew import lookup_join, with_group_aggregates
from histmart.operators.timeline import scan_timelines, sum_before
from histmart.sources.documents import parse_creature_fields, parse_fields
from histmart.sources.scratch import stage

# The declared type of each JSON key of a listing page.
_PAGE_SCHEMA = {"count": LONG, "next": STRING, "results": struct_array_type(url=STRING)}


def number_pages(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse each crawl's ``pages`` (crawl_id, uri, body) and number them in pagination order.

    Traversal follows ``next`` from the crawl's start_uri and stops before a page that is missing,
    unparseable or already visited. ``page_no`` starts at 1 and is null for unvisited pages. A non-string
    ``next`` is not followed: it appears as JSON in ``next_uri``, and ``successor`` is null.
    """
    parsed = parse_fields(
        pages, _PAGE_SCHEMA, ["declared_count", "successor", "results"]
    )
    mismatches = json_values.find_schema_mismatches(
        json_values.extract_members(F.col("body"), F.lit(["next"])), _PAGE_SCHEMA
    )
    next_uri = F.coalesce(
        "successor",
        F.when(F.expr("is_document and not all_fit"), F.get(mismatches, 0)["text"]),
    )
    parsed = parsed.withColumn("next_uri", next_uri).selectExpr(
        "crawl_id",
        "uri",
        "is_document as is_readable",
        "next_uri",
        "successor",
        "results.url urls",
        "declared_count",
    )
    parsed = stage(
        lookup_join(
            parsed, crawls.select("crawl_id", "start_uri"), ["crawl_id"], "inner"
        )
    )
    links = parsed.filter("is_readable").selectExpr(
        "crawl_id", "uri as node", "successor", "uri = start_uri as is_first"
    )
    visited = traverse_chains(links, ["crawl_id"]).selectExpr(
        "crawl_id", "node as uri", "int(step) as page_no"
    )
    return parsed.drop("start_uri").join(visited, ["crawl_id", "uri"], "left")


def visited_pages(numbered_pages: DataFrame) -> DataFrame:
    """Return the pages reached by pagination, with their entry counts."""
    return numbered_pages.filter("page_no is not null").selectExpr(
        "crawl_id",
        "page_no",
        "uri",
        "next_uri",
        "zeroifnull(array_size(urls)) as entry_count",
    )


def explode_listed_urls(numbered_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each visited page's non-null URLs, including duplicates, with a zero-based ``entry_no`` per page."""
    return numbered_pages.filter("page_no is not null").selectExpr(
        "crawl_id",
        "page_no",
        *extra_columns,
        "posexplode(array_compact(urls)) as (entry_no, url)"
    )


def build_url_list(numbered_pages: DataFrame) -> DataFrame:
    """Number the listed URLs sequentially within each crawl and flag duplicates after the first occurrence."""
    pages = stage(
        numbered_pages.filter("page_no is not null").select(
            "crawl_id", "page_no", "urls"
        )
    )
    url_offset = sum_before(F.array_size(F.array_compact("urls")))
    pages = scan_timelines(pages, ["crawl_id"], ["page_no"], earlier_urls=url_offset)
    urls = explode_listed_urls(pages, "earlier_urls").withColumn(
        "url_no", F.expr("earlier_urls + entry_no + 1")
    )
    urls = with_group_aggregates(urls, ["crawl_id", "url"], first_no=F.min("url_no"))
    return urls.selectExpr(
        "crawl_id", "url_no", "page_no", "url", "url_no > first_no as is_repeat"
    )


def add_crawl_stop_reason(crawls: DataFrame, numbered_pages: DataFrame) -> DataFrame:
    """Add each crawl's page counts, the count declared by its listing, and the reason pagination stopped.

    ``stopped_at`` is the URI that could not be followed, if any.
    """
    crawl_stats = numbered_pages.groupBy("crawl_id").agg(
        F.count("page_no").alias("visited_pages"),
        F.expr("count_if(page_no is null)").alias("unvisited_pages"),
        F.min_by("declared_count", "page_no").alias("declared_count"),
        F.max_by(F.struct("next_uri", "successor"), "page_no").alias("last_page"),
    )
    summary = (
        crawls.join(crawl_stats, "crawl_id", "left")
        .fillna(0, ["visited_pages", "unvisited_pages"])
        .withColumn(
            "uri", F.expr("if(visited_pages = 0, start_uri, last_page.successor)")
        )
    )
    end_reason_sql = """case when coalesce(uri, last_page.next_uri) is null then 'complete'
                         when is_readable is null then 'missing'
                         when is_readable then 'cycle' else 'unreadable' end"""
    summary = lookup_join(
        summary,
        numbered_pages.select("crawl_id", "uri", "is_readable"),
        ["crawl_id", "uri"],
    )
    summary = summary.withColumn(
        "end_reason", F.expr(end_reason_sql)
    ).withColumnRenamed("uri", "stopped_at")
    return summary.drop("last_page", "is_readable")


def audit_pagination(crawls: DataFrame, numbered_pages: DataFrame) -> DataFrame:
    """Return one row per crawl with its stop reason and listing coverage."""
    pages = stage(numbered_pages)
    url_counts = (
        explode_listed_urls(pages)
        .groupBy("crawl_id")
        .agg(F.count_distinct("url").alias("distinct_urls"))
    )
    audit = (
        add_crawl_stop_reason(crawls, pages)
        .join(url_counts, "crawl_id", "left")
        .fillna(0, ["distinct_urls"])
    )
    return audit.select(
        "crawl_id",
        "end_reason",
        "visited_pages",
        "unvisited_pages",
        "distinct_urls",
        "declared_count",
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add the creature's ``id`` and an ``outcome``. Only 'ok' and 'no_id' responses contain a document."""
    outcome_sql = """case when attempts = 0 then 'unanswered' when body is null then 'no_body'
                      when not is_document then 'not_json' when id is null then 'no_id' else 'ok' end"""
    return parse_creature_fields(responses, "id").withColumn(
        "outcome", F.expr(outcome_sql)
    )
