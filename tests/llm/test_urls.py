import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_corpus_df, random_words, collect_checked_rows
from wakeline.llm.boosting import BoostingConfig, fit_boosted_trees
from wakeline.llm.queries import URL_RULES
from wakeline.llm.urls import fit_url_model, classify_urls, label_by_host_words
from wakeline.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("no_python_tasks")

SMALL_BOOSTING_CONFIG = BoostingConfig(trees=3, depth=2)


def make_pages_df(spark, urls):
    """Build a pages DataFrame from URLs. All URLs in these tests are fictional."""
    return make_corpus_df(spark, enumerate(urls)).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def test_trees_learn_feature_interaction_and_route_nulls_right(spark):
    points = [
        (x, y, x < 6 and (y is None or y > 3))
        for x in range(10)
        for y in (*range(10), None)
    ]
    train_df = create_local_df(
        spark, [*points * 3, (0, 0, None)], "x int, y int, label boolean"
    )

    model = fit_boosted_trees(train_df, ["x", "y"], SMALL_BOOSTING_CONFIG)

    assert train_df.where((model.probability() > 0.5) != col("label")).isEmpty()


def test_classifies_held_out_urls_by_lexical_features(spark):
    rng, labelled = random.Random(1), []
    for i in range(900):
        domain, page = random_words(i, 2)
        plain_url = f"https://{domain}.example/{page}"
        tracking_query = f"?id={rng.getrandbits(80)}&s=1&t=2"
        variants = (
            (plain_url, False),
            (plain_url + tracking_query, True),
            (f"https://{domain}.invalid/{page}", True),
        )
        labelled.append(variants[i % 3])

    model = fit_url_model(
        create_local_df(
            spark, [*labelled[:600], (None, True)], "url string, blocked boolean"
        ),
        SMALL_BOOSTING_CONFIG,
    )

    rows = collect_checked_rows(
        classify_urls(make_pages_df(spark, [url for url, _ in labelled[600:]]), model)
    )
    assert {(row.url, row.verdict == "block") for row in rows} == set(labelled[600:])


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://WWW.Éxample.NET/En/?a=/en/": (
            "www.Éxample.net",
            "/En/",
            "net/",
            "block",
        ),
        "http://a.example.net/en/1#top": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?next=http://net/": ("example.net", "", None, "allow"),
        "http://example.com/de/a\nb": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    model = fit_url_model(label_by_host_words(make_pages_df(spark, [])))

    rows = collect_checked_rows(
        classify_urls(
            make_pages_df(spark, [*expected] * 2).selectExpr("*", "1 AS host"),
            model,
            URL_RULES,
        )
    )

    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values()
    ] * 2
    assert classify_urls(make_pages_df(spark, []), model, URL_RULES).isEmpty()


def test_weak_labels_match_whole_words_in_host_only(spark):
    pages_df = make_pages_df(
        spark, ["http://Best-Casino7.example/", "http://roads.example/casino", None]
    )
    assert [row.blocked for row in label_by_host_words(pages_df).collect()] == [
        True,
        False,
    ]
