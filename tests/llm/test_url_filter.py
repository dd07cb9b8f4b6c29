import random
import re

import pytest

from histmart.llm.url_filter import evaluate_urls
from histmart.runtime import BROADCAST_KEYS
from tests.comparing import assert_same_rows
from tests.conftest import setting
from tests.llm.corpus import with_conflicting_columns

# All hosts and rules in this module are synthetic test data.
_EDGE_CASE_URLS = [
    None,
    "",
    "a.com/x/",
    "://",
    "http://A.Com",
    "http://a.com?x=/x/",
    "http://a.com#/x/",
    "http://İ.a.com:80/x/",
    "http://xa.com/x/\n/y?u=http://b.net/",
    "http://.a..com/X/",
    "http://" + "a." * 5000 + "com" + "/x" * 50_000,
]


def brute_force(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "host",
        "verdict",
        "prefix",
    )
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    return evaluate_urls(pages_df, rules_df, **options).select(
        "host", "path", "rule", "verdict"
    )


@pytest.mark.parametrize(
    "prefix_bytes, broadcast_limit",
    [(4, 1000), (1, 0)],
    ids=["usual", "colliding and shuffled"],
)
def test_verdicts_match_brute_force(spark, prefix_bytes, broadcast_limit):
    rng = random.Random(prefix_bytes)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "b", "www"], k=rng.randrange(4)),
                rng.choice(["com", "net"]),
            ]
        )

    def generate_path():
        return "/" + "".join(rng.choices(["x", "y", "x/", "y/"], k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ] + [("block", "b.net", "")]
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x', '#y'])}"
        for _ in range(600)
    ] + _EDGE_CASE_URLS * 2
    with setting(spark, BROADCAST_KEYS, broadcast_limit):
        result_df = run_url_filter(spark, urls, rules, prefix_bytes=prefix_bytes)
        assert_same_rows(result_df, [brute_force(url, rules) for url in urls])


def test_conflicting_rules_and_null_fields(spark):
    rules = [
        ("allow", "A.com", None),
        ("block", "a.com", ""),
        (None, "a.com", "/x"),
        ("allow", None, "/x"),
    ]
    assert_same_rows(
        run_url_filter(spark, ["http://a.com/x"], rules),
        [("a.com", "/x", "a.com", "block")],
    )


def test_empty_tables(spark):
    assert_same_rows(
        run_url_filter(spark, ["http://a.com/"], [], default="block"),
        [("a.com", "/", None, "block")],
    )
    assert run_url_filter(spark, [], [("allow", "com", "/")]).collect() == []
