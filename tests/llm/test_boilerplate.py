"""Tests for per-host boilerplate removal against a pure-Python reference. All pages are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tests.support import assert_same_rows, collect_sorted_rows
from visitmill.llm.boilerplate import MAX_SHARE, extract_host, remove_boilerplate
from visitmill.runtime import create_summary_df


@pytest.mark.parametrize("max_share", [0.3, MAX_SHARE])
@pytest.mark.parametrize("broadcasts", [True, False])
def test_removes_lines_by_per_host_document_frequency(
    spark, request, broadcasts, max_share
):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(3)
    choices = [
        "menu",
        "menu",
        " menu\r",
        "Menu",
        "footer",
        "",
        " ",
        *map(str, range(30)),
    ]
    pages = [
        (host, rng.choices(choices, k=rng.randrange(12)))
        for host in ["big", "big", "a", "b", None] * 40
    ]
    pages += [
        ("edge", ["three of ten"] * (n < 3) + ["four of ten"] * 2 * (n < 4))
        for n in range(10)
    ]
    pages += [("tiny", ["twice"])] * 2 + [
        ("big", ["menu", *map(str, range(100, 20_000))])
    ]

    n_pages = Counter(host for host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for host, lines in pages
        if host
        for line in set(map(str.strip, lines))
        if line
    )
    boilerplate = {
        (host, line)
        for (host, line), n in doc_freq.items()
        if n >= 3 and n / n_pages[host] > max_share
    }
    expected = []
    for host, lines in pages:
        content = [line for line in lines if (host, line.strip()) not in boilerplate]
        expected.append(
            (
                host,
                "\n".join(content),
                sum(bool(line.strip()) for line in lines),
                len(lines) - len(content),
            )
        )

    rows = [
        (host and f"https://{host}/{rng.randrange(99)}", "\n".join(lines) or None)
        for host, lines in pages
    ]
    cleaned_df = remove_boilerplate(
        create_summary_df(spark, rows, "url string, text string"), max_share
    )
    assert_same_rows(collect_sorted_rows(cleaned_df.drop("url")), expected)
    assert {("big", "menu"), ("edge", "four of ten")} < boilerplate


def test_removes_rotating_boilerplate_but_keeps_rarely_repeated_content_on_large_host(
    spark,
):
    stories = ["reprinted story"] * 5 + [f"story {n}" for n in range(995)]
    rows = [
        (f"//big/{n}", f"menu {n % 10}\nad {n % 60}\n{story}\nfooter {n % 150}")
        for n, story in enumerate(stories)
    ]
    cleaned_df = remove_boilerplate(
        create_summary_df(spark, rows, "url string, text string")
    )
    assert Counter(row.text for row in cleaned_df.collect()) == Counter(stories)


def test_removes_any_number_of_shared_lines(spark):
    rows = [
        (f"//host{n_shared}", "\n".join([*map(str, range(n_shared)), f"own {page}"]))
        for n_shared in (*range(10), 15, 16, 17, 100_000)
        for page in range(3)
    ]
    cleaned_df = remove_boilerplate(
        create_summary_df(spark, rows, "url string, text string")
    )
    assert Counter(row.text for row in cleaned_df.collect()) == {
        f"own {page}": len(rows) // 3 for page in range(3)
    }


def test_extracts_host_from_edge_case_urls(spark):
    expected_hosts = {
        "HTTPS://User:pw@Www.Example.org:8080/a@b?c": "www.example.org",
        " //example.org#top": "example.org",
        "example.org/a b": "example.org",
        "http://[::1]:80/": "[::1]",
        "/only/a/path": None,
        "": None,
    }
    urls = create_summary_df(spark, [(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls.select("url", extract_host(col("url"))).collect()) == expected_hosts
    )
