"""URL rules and learnt path templates. The hosts are made up for the tests."""

from pyspark.sql.functions import col

from hoptrail.llm import queries
from hoptrail.llm.urls import ALLOW, BLOCK, TemplateTreeConfig, UrlRule, filter_urls
from tests.llm.support import (
    assert_native_plan,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def create_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, is_bad boolean").coalesce(2)


def make_slug(seed: int) -> str:
    return prose(seed, 4).replace(" ", "_")


def test_parses_urls_and_applies_rules(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/#/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "x://Ä.COM/de/\n://b.org/": ("Ä.com", "/de/\n://b.org/", "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        pages=[(page_id, url, None) for page_id, url in enumerate(cases)],
    )
    result_df = queries.evaluate_urls(spark, corpus_dir)
    assert_native_plan(result_df)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())


def test_templates_generalise_and_merge_per_host(spark):
    rows = []
    for n in range(20):
        for language in ("de", "en"):
            rows += [
                (f"http://a/{language}/tag/{make_slug(n)}", n > 0),
                (f"http://a/{language}/story/{n}", n == 0),
            ]
        rows += [
            (f"http://b/en/tag/{make_slug(n)}", False),
            (f"http://a/help/tag/{make_slug(n)}", None),
        ]
    rows.append(("http://c/1", True))
    unlabelled_cases = {
        "http://a/de/tag/new": ("/{de..en}/tag/*", BLOCK),
        "http://a/en/story/99": ("/{de..en}/story/{n}", ALLOW),
        "http://a/en/tag/pardoned": ("/{de..en}/tag/*", ALLOW),
        "http://a/help/tag/new": ("/help/tag/*", ALLOW),
        "http://b/en/tag/new": ("/en/tag/*", ALLOW),
        "http://c/2": ("/*", ALLOW),
    }
    pages_df = create_labelled_urls_df(
        spark, rows + [(url, None) for url in unlabelled_cases]
    )
    verdicts_df = filter_urls(
        pages_df, pages_df, [UrlRule(ALLOW, "a", "/en/tag/pard")]
    ).filter(col("url").isin(*unlabelled_cases))
    result = collect_sorted_rows(verdicts_df, "url", "template", "verdict", "bad_share")
    assert {
        url: (template, verdict) for url, template, verdict, _ in result
    } == unlabelled_cases
    assert result[0][-1] == (38 + 0.5) / (40 + 5)


def test_handles_null_empty_and_very_long_urls(spark):
    long_url = "http://a" + "/x" * 50_000
    pages_df = create_labelled_urls_df(
        spark, [(None, None), ("", True), *[(long_url, True)] * 20]
    )
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "shape", "row"),
        pages_df,
        tree=TemplateTreeConfig(levels=2),
    )
    assert (
        collect_sorted_rows(verdicts_df, "host", "verdict", "shape")
        == [("", ALLOW, "extra")] * 2 + [("a", BLOCK, "extra")] * 20
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            create_labelled_urls_df(spark, []),
            create_labelled_urls_df(spark, [("http://a/", True)]),
        ).count()
        == 0
    )
