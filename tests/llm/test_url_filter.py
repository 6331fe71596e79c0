"""Tests for URL filtering. All URLs and rules are synthetic."""

import random

import pytest

from tabflow.llm import queries
from tabflow.llm.url_filter import apply_url_rules, create_rule_table
from tests.support import ordered, get_physical_plan, rows, run_sql, save_table

RULE_SCHEMA = "verdict string, host string, path string"
LONG_HOST = "a." * 50_000 + "org"
LONG_PATH = "/fr/" + "b/" * 50_000
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://A.Net": ("a.net", "", None, "allow"),
    "http://É.NET/?q": ("É.net", "/", "net/", "block"),
    "://net/x\ny#z": ("net", "/x\ny", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://m.example.net/en/a": ("m.example.net", "/en/a", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://a.org?to=http://a.net/": ("a.org", "", None, "allow"),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "org/fr/", "allow"),
}


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_bytes"),
    [(4, 1 << 20), (1, 0)],
    ids=["broadcast", "colliding"],
)
def test_matches_brute_force(table, settings, prefix_bytes, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def generate_host_and_path(max_size: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_size)))
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=5)))[: rng.randint(0, max_size + 1)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(80)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(400)] + [
        generate_host_and_path(4)
    ] * 200
    expected = []
    for host, path in url_parts:
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matches),
            default=("block", None),
        )
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    urls_df = table("url string", [row[0] for row in expected])
    result_df = apply_url_rules(
        urls_df,
        table(RULE_SCHEMA, rules),
        "url",
        "block",
        prefix_bytes,
        broadcast_bytes,
    )
    assert rows(result_df) == ordered(expected)


def test_handles_edge_case_rules_column_name_collisions_and_empty_tables(spark, table):
    rules = table(
        RULE_SCHEMA,
        [
            ("block", "NET", None),
            ("block", None, "/"),
            (None, "org", "/"),
            ("block", "o", "rg"),
        ],
    )
    pages_df = table(
        "host string, verdict int, digest int",
        [("x://a.net", 1, 2), ("x://org/", 1, 2)],
    )
    result_df = apply_url_rules(pages_df, rules, url_col="host")
    assert result_df.columns == ["host", "digest", "path", "rule", "verdict"]
    assert rows(result_df) == [
        ("a.net", 2, "", "net", "block"),
        ("org", 2, "/", None, "allow"),
    ]
    assert (
        apply_url_rules(pages_df, create_rule_table(spark, []), "host")
        .filter("verdict = 'allow'")
        .count()
        == 2
    )
    assert apply_url_rules(pages_df.limit(0), rules, "host").count() == 0


def test_query_and_reference_sql_handle_edge_case_urls(spark, table, tmp_path):
    save_table(
        tmp_path,
        "pages",
        table("page_id bigint, url string", list(enumerate(EDGE_CASE_URLS))),
    )
    expected = [
        (page_id, *fields) for page_id, fields in enumerate(EDGE_CASE_URLS.values())
    ]
    assert rows(queries.url_verdicts(spark, str(tmp_path))) == expected
    assert (
        ordered(run_sql(str(tmp_path), queries.expected_sql("url_verdicts"))[1])
        == expected
    )


def test_query_matches_reference_sql_without_python_udfs(spark, medium):
    result_df = queries.url_verdicts(spark, medium)
    columns, expected = run_sql(medium, queries.expected_sql("url_verdicts"))
    assert (result_df.columns, rows(result_df)) == (columns, ordered(expected))
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )
