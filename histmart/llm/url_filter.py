"""URL allowlists and blocklists, matched by equi-join rather than by testing every rule.

Each URL is expanded into the candidate expressions (host suffix + path prefix) that a rule could match.
Candidates are joined to the rules on the first four bytes of their SHA-256. Each match is then verified
against the full digest, and the most specific rule applies. Only host label counts and path lengths found
in the rules are expanded, so the work per URL is bounded by the rule list rather than the URL's length.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from histmart.llm.frames import (
    broadcast_if_small,
    text_or_empty,
    with_struct_fields,
    with_lookup_columns,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``. ``rules`` has the columns verdict, host and path. A rule matches its
    host and all subdomains by path prefix. The longest rule takes precedence, then the longer host, then
    ``block`` over ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null, empty or missing ``://`` has an empty host and path. Rules without a host or verdict
    are ignored, rules without a path match every path, and rules are deduplicated. Duplicate pages are kept,
    and empty input gives empty output. Other columns are preserved unless a result column overwrites them.
    """
    rules = rules.select(
        "verdict",
        _ascii_lower("host").alias("host"),
        text_or_empty("path").alias("path"),
    )
    rules = rules.filter("host != '' and verdict is not null")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule_stats = _collect_rule_stats(rules)
    expression = F.concat("host", "path")
    precedence = F.struct(
        F.length(expression), F.length("host"), expression.alias("rule"), "verdict"
    )
    hashed_rules = rules.select(
        _hash_host_path(F.col("host"), F.col("path")).alias("rule_digest"),
        precedence.alias("precedence"),
    )
    hashed_rules = hashed_rules.withColumn(
        "prefix", F.substring("rule_digest", 1, prefix_bytes)
    )

    host, path = (
        F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, group)
        for group in (1, 2)
    )
    pages = with_struct_fields(
        pages, F.struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )
    candidates = _candidate_digests(pages.select("host", "path").distinct(), rule_stats)
    prefix_matches = candidates.withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    ).join(broadcast_if_small(hashed_rules, rule_stats.short_rows), "prefix")
    best_matches = (
        prefix_matches.filter("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("best"))
    )
    join_keys = {name: pages[name] for name in ("host", "path")}
    result = with_lookup_columns(
        pages,
        join_keys,
        best_matches.select("host", "path", "best.rule", "best.verdict"),
    )
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _hash_host_path(host: Column, path: Column) -> Column:
    # A host never contains a question mark, so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rules' distinct host label counts and path lengths, and their size in 100-byte rows."""
    is_folder = F.col("path").endswith("/")
    return rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("label_counts"),
        F.collect_set(F.when(is_folder, F.length("path"))).alias("folder_lengths"),
        F.collect_set(F.when(~is_folder, F.length("path"))).alias("other_lengths"),
        F.expr(
            "coalesce(sum(1 + octet_length(host || path || verdict) div 100), 0)"
        ).alias("short_rows"),
    ).first()


def _candidate_digests(urls: DataFrame, rule_stats: Row) -> DataFrame:
    """Compute a ``digest`` for each host suffix and path prefix pair whose label count and length occur in the rules."""
    host, path = F.col("host"), F.col("path")
    label_counts, folder_lengths, other_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_stats[:3]
    )
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.filter(label_counts, lambda count: count <= F.size(labels)),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    prefix_lengths = F.array_union(
        F.filter(folder_lengths, lambda length: F.substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    expanded = urls.withColumn("suffix", F.explode(suffixes)).withColumn(
        "length", F.explode(prefix_lengths)
    )
    return expanded.select(
        host,
        path,
        _hash_host_path(F.col("suffix"), F.left(path, "length")).alias("digest"),
    )
