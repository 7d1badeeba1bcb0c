"""Tests for URL filtering and word segmentation. All hostnames are fictional."""

from functools import partial
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macropanel.llm.segmentation import Segmenter, viterbi, word_cost
from macropanel.llm.settings import URL_RULES
from macropanel.llm.url_filter import NaiveBayes, Rule, classify_urls
from tests.llm.helpers import to_sorted_tuples, make_documents_df, with_clashing_columns

WORDS = "free bets casino lucky spin garden news city library alphabets com org".split()


@pytest.fixture(scope="module")
def segmenter(spark):
    return Segmenter.fit(make_documents_df(spark, [(1, " ".join(50 * WORDS))]))


def make_pages_df(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return with_clashing_columns(df)


@given(st.text("abn", min_size=1, max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(name):
    counts = {"a": 40, "an": 30, "ban": 9, "banana": 2, "nab": 5, "bb": 1}
    cost = partial(word_cost, counts=counts, total=100)
    splits = [
        [name[start:end] for start, end in pairwise([0, *boundaries, len(name)])]
        for count in range(len(name))
        for boundaries in combinations(range(1, len(name)), count)
    ]
    actual = viterbi(name, counts, 100)
    min_cost = min(sum(map(cost, split)) for split in splits)
    assert "".join(actual) == name and sum(map(cost, actual)) == pytest.approx(min_cost)


def test_segmenter_learns_vocabulary_from_texts(spark):
    texts = make_documents_df(spark, [(1, "City news, city NEWS; rare."), (2, None)])
    names = spark.createDataFrame(
        [["citypokernews"], ["rarexyzcity"], ["qq"], [""]], "name string"
    )
    assert dict(Segmenter.fit(texts, ["poker", "city"]).split(names).collect()) == {
        "citypokernews": ["city", "poker", "news"],
        "rarexyzcity": ["rare", "xyz", "city"],
        "qq": ["qq"],
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(
    spark, segmenter, either_size
):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        (
            "://É.example.com/de/://\nc",
            "É.example.com",
            "/de/://\nc",
            "example.com/de/",
            "block",
        ),
        ("ftp://casino.org/fr/#x", "casino.org", "/fr/", "org/fr/", "allow"),
        (f"http://x.org/{'news' * 2000}", "x.org", f"/{'news' * 2000}", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_pages_df(spark, [url for url, *_ in cases])
    actual = classify_urls(pages.union(pages), URL_RULES, segmenter)
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert to_sorted_tuples(actual.select(actual.columns[:5])) == to_sorted_tuples(
        2 * expected
    )
    with pytest.raises(ValueError):
        Rule("maybe", "com")


def test_classifier_detects_known_words_in_unseen_urls(spark, segmenter):
    blocked = ["freebets", "luckycasino", "freespin"]
    allowed = ["citynews", "gardenlibrary", "alphabets"]
    labelled = [
        (f"http://{name}.com/", name in blocked) for name in 3 * (blocked + allowed)
    ]
    examples = spark.createDataFrame(
        [*labelled, (None, None)], "url string, blocked boolean"
    )
    urls = [
        "http://LuckySpin7.org/",
        "http://x.org/free%20casino",
        "http://city.org/alphabets",
    ]
    actual = sorted(
        classify_urls(make_pages_df(spark, urls), [], segmenter, examples).collect()
    )
    assert [row.verdict for row in actual] == ["block", "block", "allow"]
    assert actual[0].host_words == ["lucky", "spin", "0", "org"]


def test_blocklist_words_provide_labels_when_no_examples_are_given(spark, segmenter):
    urls = ["http://luckyspincasino.com/"] * 8 + ["http://citynews.com/"] * 20
    actual = classify_urls(
        make_pages_df(spark, [*urls, "http://spinlucky.com/"]), [], segmenter
    ).collect()
    assert {row.host for row in actual if row.verdict == "allow"} == {"citynews.com"}
    assert classify_urls(make_pages_df(spark, []), URL_RULES, segmenter).isEmpty()


def test_naive_bayes_matches_hand_computed_probability(spark):
    labelled = [
        (["a", "a", "b"], True),
        (["b", "c"], False),
        (["c"], False),
        (["a", "z"], None),
    ]
    df = spark.createDataFrame(labelled, "words array<string>, label boolean")
    df = df.withColumn("row", F.hash("words"))
    predicted = NaiveBayes.fit(df, F.col("label")).predict(df, "chance")
    odds = 2 / 3 * (2 + 0.5) / (0 + 0.5)
    assert predicted.filter("label IS NULL").first().chance == pytest.approx(
        odds / (1 + odds)
    )
