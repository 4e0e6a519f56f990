"""Tests for URL list matching against hand-computed cases, and rule mining against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from rollmark.llm.queries import URL_LIST, labelled_urls
from rollmark.llm.url_filter import classify_urls, mine_rules, tokenize_url
from rollmark.session import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import with_clashing_columns


def make_pages_df(spark, urls):
    return with_clashing_columns(
        create_local_df(
            spark, [(None, url) for url in urls], "page_id long, url string"
        )
    )


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "url string, blocked boolean")
    )


def test_longest_matching_list_entry_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.net/es/"
        + "x/" * 50_000: ("a.net", "/es/" + "x/" * 50_000, "net/es/", "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    empty_rules_df = mine_rules(make_labelled_df(spark, []))
    classified_df = classify_urls(
        make_pages_df(spark, [*cases] * 2), URL_LIST, empty_rules_df
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert classify_urls(make_pages_df(spark, []), [], empty_rules_df).isEmpty()


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    # Synthetic sites where blocking depends on specific token combinations.
    rng, rows = random.Random(1), []
    for i in range(600):
        prefix, suffix, path = (
            rng.choice(vocab.split())
            for vocab in ("free town old", "bets news shop", "win faq map")
        )
        blocked = (
            (prefix, suffix) == ("free", "bets")
            or (suffix, path) == ("shop", "win")
            or rng.random() < 0.03
        )
        rows.append((f"http://{prefix}-{suffix}.example.org/{path}/{i}", blocked))
    labelled_df = make_labelled_df(
        spark, [*rows, (None, True), ("http://free.example/", None)]
    )

    totals, blocked = Counter(), Counter()
    for tokens, label in (
        labelled_df.dropna(subset="blocked")
        .select(tokenize_url(col("url")), "blocked")
        .collect()
    ):
        itemsets = [
            itemset
            for size in range(1, len(tokens) + 1)
            for itemset in combinations(tokens, size)
        ]
        totals.update(itemsets)
        blocked.update(itemsets * label)
    candidates = [
        itemset
        for itemset, n in blocked.items()
        if n >= 0.02 * 601 and n >= 0.9 * totals[itemset]
    ]
    minimal = {
        itemset: blocked[itemset] / totals[itemset]
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    }

    rules_df = mine_rules(labelled_df, min_support=0.02)
    assert {
        tuple(rule.condition): rule.confidence for rule in rules_df.collect()
    } == minimal and len(minimal) == 2
    sites = (
        "bets.free.test/",
        "free.test/bets",
        "shop.free-bets.test/win",
        "free-bets.com/",
    )
    urls = [f"http://{site}" for site in sites]
    assert_rows(
        classify_urls(make_pages_df(spark, urls), URL_LIST, rules_df).select(
            "host", "verdict", "mined_rule"
        ),
        [
            ("bets.free.test", "block", "host:bets & host:free"),
            ("free.test", "allow", None),
            ("shop.free-bets.test", "block", "host:bets & host:free"),
            ("free-bets.com", "allow", None),
        ],
    )


def test_mines_frequent_urls_with_many_tokens(spark):
    path = "/".join(f"part{i}" for i in range(60))
    rows = [
        (f"http://a.test/{path}/spam", True),
        (f"http://a.test/{path}/ham", False),
    ] * 20
    assert [
        rule.condition for rule in mine_rules(make_labelled_df(spark, rows)).collect()
    ] == [["path:spam"]]


TEMPLATE_URL = "http://hot.test/" + "/".join(f"part{i}" for i in range(12))


def test_mines_token_pair_despite_individually_stronger_tokens(spark):
    # A synthetic site with half its pages blocked, where two tokens predict blocking only in combination.
    pages_per_path = {
        ("free/bets", True): 10,
        ("free", False): 15,
        ("bets", False): 15,
        ("", True): 20,
    }
    rows = [
        (f"{TEMPLATE_URL}/{path}", blocked)
        for (path, blocked), n in pages_per_path.items()
        for _ in range(n)
    ]
    rules_df = mine_rules(make_labelled_df(spark, rows)).select(
        array_join("condition", " "), "confidence", "support"
    )
    assert_rows(rules_df, [("path:bets path:free", 1.0, 10 / 60)])


def test_allowed_urls_with_many_tokens_lower_rule_confidence(spark):
    # Synthetic data: "offer" is blocked on six small sites but allowed on the large one.
    rows = [(TEMPLATE_URL, True), (f"{TEMPLATE_URL}/offer", False)] * 14
    rows += [(f"http://site{i}.test/offer", True) for i in range(6)]
    assert mine_rules(make_labelled_df(spark, rows)).isEmpty()


def test_rule_length_is_not_capped(spark):
    # Synthetic pages that are blocked only when all twelve path tokens are present.
    rows = [(TEMPLATE_URL, True)] * 5 + [
        (f"{TEMPLATE_URL}/".replace(f"/part{i}/", "/"), False) for i in range(12)
    ]
    assert_rows(
        mine_rules(make_labelled_df(spark, rows)).select(
            F.size("condition"), "confidence"
        ),
        [(12, 1.0)],
    )


def test_url_label_uses_list_then_falls_back_to_document_label(spark):
    labels_df = create_local_df(
        spark,
        [(1, 1, 0), (2, 0, 0), (3, 1, 1), (3, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    expected = {
        "http://a.com/2": False,
        "http://a.org/1": False,
        "http://a.org/2.html": True,
        "http://a.org/3/?x": True,
    }
    assert_rows(
        labelled_urls(
            make_pages_df(spark, [*expected, "http://a.org/4", None]), labels_df
        ),
        list(expected.items()),
    )
