import math
import random

import pytest
from pyspark.sql.functions import expr, lit

from ledgerlift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "page_id bigint, url string"
LABELLED_PAGE_SCHEMA = "page_id bigint, url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield labelled URLs, one in five blocked for tracking parameters, a numeric host or its TLD alone."""
    rng = random.Random(seed)
    for page_id in range(count):
        domain, path = generate_text(rng.getrandbits(30), 2).split()
        blocked_urls = [
            f"https://{domain}.example/{path}?a=1&b=2&c=3",
            f"https://{rng.getrandbits(40)}.example/{path}",
            f"https://{domain}.invalid/{path}",
        ]
        blocked = page_id % 5 == 0
        yield page_id, (
            rng.choice(blocked_urls) if blocked else f"https://{domain}.example/{path}"
        ), blocked


@pytest.fixture(scope="module")
def model(table):
    invalid_rows = [(0, None, True), (0, "https://a.example/", None)]
    return train_url_model(
        table(LABELLED_PAGE_SCHEMA, *generate_labelled_urls(1, 1500), *invalid_rows),
        500,
        trees=6,
    )


def test_lexical_features_match_expected_values(spark):
    url, host, path = "x://a-1.bb/c/%20?d=1&e#f&g", "a-1.bb", "/c/%20"
    features = lexical_features(lit(url), lit(host), lit(path))
    actual = spark.range(1).select().withColumns(features).first().asDict()
    char_probs = [url.count(character) / len(url) for character in set(url)]
    assert actual == pytest.approx(
        {
            **dict(
                length=26, host_length=6, path_length=6, query_length=5, parameters=2
            ),
            **dict(host_depth=2, path_depth=2, host_hyphens=1, escapes=1),
            **dict(
                digit_ratio=4 / 26,
                host_digit_ratio=1 / 6,
                host_entropy=math.log2(6) - 1 / 3,
            ),
            "entropy": -sum(p * math.log2(p) for p in char_probs),
        }
    )


def test_held_out_accuracy_is_high_for_both_classes(table, model):
    held_out_df = table(LABELLED_PAGE_SCHEMA, *generate_labelled_urls(2, 500))
    classified_df = classify_urls(held_out_df, model).join(held_out_df, "page_id")
    accuracy_df = classified_df.groupBy("blocked").agg(
        expr("avg(int(blocked = (verdict = 'block')))")
    )
    assert [accuracy > 0.97 for _, accuracy in rows_of(accuracy_df)] == [True, True]


def test_longest_matching_rule_takes_precedence(table):
    rules = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]
    rules += [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/b/")]
    cases = {
        "http://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?u=http://net/": ("example.net", "", None, ALLOW),
        "http://Žnet/": ("Žnet", "/", None, ALLOW),
        "://a.test/b/\n": ("a.test", "/b/\n", "test/b/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        table(PAGE_SCHEMA, *enumerate(cases)), UrlModel(None), rules
    )
    assert_same_rows(classified_df.drop("page_id", "block_score"), cases.values())


def test_handles_edge_case_rows(table, model):
    pages = [(1, None), (2, ""), (None, "://"), *[(3, f"http://a/{'é?' * 50_000}")] * 2]
    extra_columns = [
        "1 AS host",
        "2 AS features",
        "3 AS probability",
        "4 AS prediction",
        "5 AS rule",
    ]
    classified_df = classify_urls(
        table(PAGE_SCHEMA, *pages).selectExpr("*", *extra_columns), model
    )
    assert_same_rows(
        classified_df.where(
            "block_score BETWEEN 0 AND 1 AND verdict IS NOT NULL"
        ).select("page_id", "host"),
        [(1, ""), (2, ""), (None, ""), (3, "a"), (3, "a")],
    )
    assert classify_urls(table(PAGE_SCHEMA), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_prediction(
    table, labels, verdict
):
    model = train_url_model(
        table(LABELLED_PAGE_SCHEMA, *((0, "http://a/", label) for label in labels))
    )
    assert (
        classify_urls(table(PAGE_SCHEMA, (1, "http://b/")), model).first().verdict
        == verdict
    )
