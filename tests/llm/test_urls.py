"""Test URL parsing and rules on hand-written cases, and the model on unseen hosts. All URLs are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinelake.llm import urls
from cinelake.llm.urls import UrlModel, UrlRule
from tests.llm.corpus import make_df, uses_python_workers
from tests.support import assert_rows

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "https://M.Example.COM/en/A?x=/1#y",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "block"),
        ("x://Ä.telecom/\n/go://b.com/", "Ä.telecom", "/\n/go://b.com/", None, "block"),
        (f"://com{long_path}", "com", long_path, "com/", "allow"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        *[(None, "", "", None, "block")] * 2,
    ]
    pages_df = make_df(spark, [row[:1] for row in expected], "url string").withColumn(
        "host", F.lit(1)
    )
    classified_df = urls.classify_urls(
        pages_df, RULES, UrlModel(weights=(0.0, 0.0, 1.0))
    )
    assert not uses_python_workers(classified_df)
    assert_rows(classified_df.drop("block_probability"), expected)


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng = random.Random(0)

    def make_example():
        topic = rng.choice(["news", "wiki", "garden", "casino"])
        page = rng.choice(["about", "help", "blog", "jackpot"])
        prefix = "".join(rng.choices("abcdefghijklmnop", k=6))
        return (
            f"https://{prefix}{topic}.test/{page}/{rng.randrange(9999)}",
            topic == "casino" or page == "jackpot",
        )

    training_rows = [
        *(make_example() for _ in range(900)),
        (None, True),
        ("https://a.test/", None),
    ]
    model = urls.train(
        make_df(spark, training_rows * 2, LABELLED_URL_SCHEMA), max_examples=600
    )
    classified_df = urls.classify_urls(
        make_df(spark, [make_example() for _ in range(400)], LABELLED_URL_SCHEMA),
        [],
        model,
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.98 * 400


def test_model_defaults_to_allow_without_training_data(spark):
    model = urls.train(make_df(spark, [], LABELLED_URL_SCHEMA))
    assert (
        urls.classify_urls(
            make_df(spark, [("http://a.test/",)], "url string"), [], model
        )
        .first()
        .verdict
        == "allow"
    )
    assert urls.classify_urls(make_df(spark, [], "url string"), RULES, model).isEmpty()
