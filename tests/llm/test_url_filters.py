"""Tests for URL filtering with indexed pattern rules. All URLs are synthetic."""

from ledgerloom.llm.queries import SITE_RULES, url_verdicts
from ledgerloom.llm.url_filters import (
    ALLOW,
    BLOCK,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from ledgerloom.runtime.frames import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import URLS, collect_by_id


def test_verdicts_match_brute_force(spark, corpus_dir):
    expected = {}
    for index, url in enumerate(URLS):
        (host, path), rule = brute_force.split_host_and_path(
            url
        ), brute_force.match_site_rule(url, SITE_RULES)
        expected[index] = (
            host,
            path,
            rule,
            SITE_RULES.get(rule, BLOCK if "casino" in host else ALLOW),
        )
    assert (
        collect_by_id(
            url_verdicts(spark, corpus_dir), "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_wildcards_boundaries_and_rule_precedence(spark):
    rules = [
        *(
            ("a.net/*.exe^", BLOCK, 0),
            ("*track*/", BLOCK, 0),
            ("*^ad^*/", BLOCK, None),
            ("A.net/(x)+", BLOCK, 0),
        ),
        *(
            ("tie.net/", ALLOW, 0),
            ("tie.net/", BLOCK, 0),
            ("tie.net/", BLOCK, 0),
            ("tie.net/ok", ALLOW, 0),
        ),
        *(("safe.net", ALLOW, 1), (None, BLOCK, 9), ("net/", None, 9)),
    ]
    expected = {
        "http://a.net/get/me.exe": ("a.net/*.exe^", BLOCK),
        "http://a.net/get/me.exercise": (None, "review"),
        "http://a.net/(x)+y": ("A.net/(x)+", BLOCK),
        "http://a.net/xx": (None, "review"),
        "http://soundtracks.net/": ("*track*/", BLOCK),
        "http://b.net/track/": (None, "review"),
        "http://my-ad.net/": ("*^ad^*/", BLOCK),
        "http://road.net/": (None, "review"),
        "http://tie.net/no": ("tie.net/", BLOCK),
        "http://tie.net/okay": ("tie.net/ok", ALLOW),
        "http://track.safe.net/": ("safe.net", ALLOW),
        "http://safe.network/": (None, "review"),
    }
    pages_df = create_local_df(spark, [(url,) for url in expected], "url string")
    assert (
        collect_by_id(
            apply_url_rules(pages_df, create_rule_table(spark, rules), "review"),
            "pattern",
            "verdict",
        )
        == expected
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules_df = create_rule_table(
        spark,
        [
            (pattern, BLOCK, 0)
            for pattern in ("shop.com/de/", "shop.com/rare", "com/", "*rare*/")
        ],
    )
    lookups_df = create_local_df(
        spark,
        [(token,) for token in ["", "com"] * 5 + ["shop"] * 3 + ["de"]],
        "token string",
    )
    token_by_pattern = dict(
        collect_sorted_rows(index_rules(rules_df, lookups_df), "pattern", "token")
    )
    assert token_by_pattern == {
        "shop.com/de/": "de",
        "shop.com/rare": "shop",
        "com/": "com",
        "*rare*/": "",
    }
