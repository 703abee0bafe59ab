import random
import re

from skysweep.llm import url_filter
from skysweep.llm.url_filter import DEFAULT_RULES, UrlFilter
from tests.llm import support
from tests.llm.support import ASCII_LOWERCASE_MAP, table
from tests.support.compare import assert_same_rows
from tests.support.plans import settings

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (match[1].translate(ASCII_LOWERCASE_MAP), match[2]) if match else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_verdicts_match_brute_force(spark):
    rng = random.Random(4)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("x/.😀", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (random_host(3), random_path(4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [("deep", "/" + "x" * n, ("allow", "block")[n % 2]) for n in range(140)]
    urls = [
        f"https://{random_host(4)}{random_path(6)}{rng.choice(['', '?a/x', '#x'])}"
        for _ in range(900)
    ]
    urls += [f"http://www.DEEP/{'x' * n}" for n in (0, 62, 63, 64, 127, 128, 50_000)]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://a",
        "http://a./",
        "http://a?u=http://b/",
        *urls[:50],
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        verdicts_df = UrlFilter(table(spark, rules, RULES)).judge(
            table(spark, enumerate(urls), PAGES)
        )
        assert_same_rows(
            verdicts_df,
            [(n, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)],
        )


def test_edge_case_rules_bare_hosts_and_extra_columns(spark):
    rules = [("GOOD.example", None, "allow"), (None, "/", "allow"), ("", "", "allow")]
    rules += [
        ("both.example", "/", "allow"),
        ("both.example", "/", "block"),
        ("example", "", None),
    ]
    pages = [(1, "http://me@good.example.:8080")] * 2 + [(None, "ftp://good.example/a")]
    pages += [
        (2, "http://both.example/"),
        (3, None),
        (4, "http://good.example@notgood.example/"),
    ]
    allowlist_filter = UrlFilter(
        table(spark, rules, RULES), default="block", bare_hosts=True
    )
    allowed_rows = allowlist_filter.keep(
        support.with_conflicting_columns(table(spark, pages, PAGES))
    ).collect()
    assert_same_rows([row[:1] for row in allowed_rows], [(1,), (1,), (None,)])
    support.assert_conflicting_columns_preserved(allowed_rows)


def test_empty_rules_or_pages(spark):
    verdicts_df = UrlFilter(table(spark, [], RULES)).judge(
        table(spark, [(1, "x://a/b")], PAGES)
    )
    assert_same_rows(verdicts_df, [(1, "a", "/b", None, "allow")])
    assert (
        UrlFilter(table(spark, DEFAULT_RULES, RULES))
        .judge(table(spark, [], PAGES))
        .isEmpty()
    )


def test_run_matches_reference_sql(spark, data_dir):
    support.assert_matches_reference_sql(spark, url_filter, data_dir)
