import random
from collections import Counter
from statistics import mean

import pytest

from cartwright.llm.queries import url_verdicts
from cartwright.llm.reputation import UrlRule, classify_urls
from tests.llm.support import assert_keeps_columns, write_corpus, with_clashing_columns
from tests.support import collect_multiset, make_df


def classify_test_hosts(spark, hosts, label_counts, rules=()):
    """Classify synthetic hosts, given (good, bad) page counts for the labelled ones."""
    pages_df = with_clashing_columns(
        make_df(spark, "url string", [(f"http://{h}/",) for h in hosts])
    )
    label_rows = [
        (f"https://{host}/{i}", i < n_good)
        for host, (n_good, n_bad) in label_counts.items()
        for i in range(n_good + n_bad)
    ]
    labelled_df = make_df(
        spark, "url string, good boolean", [*label_rows, (None, True), ("x://y", None)]
    )
    classified_df = classify_urls(pages_df, labelled_df, rules)
    assert_keeps_columns(classified_df, pages_df)
    return {row.host: row for row in classified_df.collect()}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [
        (
            "http://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/es/a://b/\n", "net", "/es/a://b/\n", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://Éİ.org/" + "9" * 50_000, "Éİ.org", "/" + "9" * 50_000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    corpus_dir = write_corpus(
        tmp_path, pages=[(page_id, case[0], None) for page_id, case in indexed_cases]
    )
    verdicts_df = url_verdicts(spark, corpus_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert collect_multiset(verdicts_df) == Counter(
        (page_id, *case[1:]) for page_id, case in indexed_cases
    )


def test_host_scores_use_domain_and_suffix_priors(spark, as_if_large):
    hosts = [f"h{i}" for i in range(4)]
    label_counts = {
        f"{h}.d{d}.{s}": (19, 1)
        for h in hosts
        for d in range(5)
        for s in ("org", "co.uk")
    }
    label_counts |= {f"{h}.d{d}.junk": (1, 19) for h in hosts for d in range(12)}
    label_counts |= {f"{h}.spam.co.uk": (1, 19) for h in hosts}
    label_counts |= {"unlucky.d0.org": (0, 1), "lucky.spam.co.uk": (1, 0)}
    expected = {
        "unlucky.d0.org": "allow",
        "new.d0.co.uk": "allow",
        "new.new.co.uk": "allow",
        "192.0.2.1": "allow",
        "lucky.spam.co.uk": "block",
        "user@new.spam.co.uk.:8080": "block",
        "new.d1.junk": "block",
        # Domains within a suffix vary widely here, so an unseen one scores low but is not blocked.
        "new.new.junk": "allow",
        "h0.d0.junk": "allow",
    }
    results = classify_test_hosts(
        spark, expected, label_counts, [UrlRule("allow", "d0.junk", "/")]
    )
    assert {host: row.verdict for host, row in results.items()} == expected
    assert (
        results["new.new.junk"].good_share
        < 0.3
        < 0.6
        < results["new.new.co.uk"].good_share
    )
    assert all(0 < row.good_share < row.upper_bound <= 1 for row in results.values())


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng = random.Random(6)
    true_rates = {}
    label_counts = {}
    for domain in range(25):
        domain_mean = rng.betavariate(4, 2)
        for host in (f"h{i}.d{domain}.org" for i in range(8)):
            true_rates[host] = rng.betavariate(15 * domain_mean, 15 * (1 - domain_mean))
            n_good = sum(rng.random() < true_rates[host] for _ in range(5))
            label_counts[host] = (n_good, 5 - n_good)
    results = classify_test_hosts(spark, true_rates, label_counts)
    raw_mse = mean(
        (label_counts[host][0] / 5 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        mean(
            (results[host].good_share - rate) ** 2 for host, rate in true_rates.items()
        )
        < raw_mse / 2
    )
    assert (
        mean(rate <= results[host].upper_bound for host, rate in true_rates.items())
        > 0.88
    )


def test_empty_input_and_invalid_verdict(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_test_hosts(spark, [], {}, [UrlRule("deny", "org", "/")])
