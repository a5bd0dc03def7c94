"""Test URL rule matching, and compare host reputations with a pure Python beta-binomial model."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import with_conflicting_columns
from tierline.frames import create_local_df
from tierline.llm import joins
from tierline.llm.queries import URL_RULES
from tierline.llm.url_filter import HostReputation, is_likely_spam


def judge(spark, urls, host_counts, rules=(), **settings):
    """Return a verdict for each URL. ``host_counts`` maps each host to its (bad, total) page counts."""
    pages_df = with_conflicting_columns(
        create_local_df(spark, list(enumerate(urls)), "page_id long, url string")
    )
    rows = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    labelled_df = create_local_df(
        spark, [*rows, ("http://unrated.test/", None)], "url string, bad boolean"
    )
    return HostReputation(**settings).judge(pages_df, labelled_df, rules)


def test_applies_longest_matching_rule_without_python_udfs(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://net/fr/x\ny": ("net", "/fr/x\ny", "net/fr/", "block"),
        "http://Ü.net:80/es/": ("Ü.net:80", "/es/", None, "allow"),
        "a?b://c.net/es/://d.com/": ("c.net", "/es/://d.com/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = judge(spark, [*cases, *cases], {}, URL_RULES)
    assert_rows_equal(
        result_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_blocks_host_only_with_enough_evidence_or_bad_parent_domain(spark):
    host_counts = {
        f"h{host}.good{domain}.co.uk": (1, 30)
        for domain in range(8)
        for host in range(4)
    }
    host_counts |= {f"h{host}.spam.co.uk": (29, 30) for host in range(5)}
    host_counts |= {"unlucky.good0.co.uk": (1, 1), "huge.good1.co.uk": (1_900, 2_000)}
    verdicts = {
        "unlucky.good0.co.uk": "allow",
        "huge.good1.co.uk": "block",
        "me@HUGE.good1.co.uk.:8080": "block",
        "new.good1.co.uk": "allow",
        "new.spam.co.uk": "block",
        "new.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    result_df = judge(
        spark,
        [f"http://{host}/" for host in verdicts],
        host_counts,
        strength_range=(10.0, 20.0),
    )
    assert_rows_equal(
        result_df.select("page_id", "verdict"), enumerate(verdicts.values())
    )


def test_posteriors_match_reference_and_recover_prior_strength(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", 4)
    rng, nodes = np.random.default_rng(0), {}
    for host_id in range(600):
        mean, total = 0.1 + 0.1 * (host_id % 6), int(rng.integers(1, 40))
        path = f"s{host_id % 2}", f"d{host_id % 6}", f"h{host_id}"
        nodes[path] = rng.binomial(total, rng.beta(8 * mean, 8 * (1 - mean))), total

    def compute_posteriors(nodes):
        counts_by_parent = defaultdict(list)
        for path, counts in nodes.items():
            counts_by_parent[path[:-1]].append(counts)
        excess_variance = max_excess = 0
        for bad, total in (
            np.array(child_counts, float).T
            for child_counts in counts_by_parent.values()
        ):
            mean = bad.sum() / total.sum()
            excess_variance += (total * (bad / total - mean) ** 2).sum() - mean * (
                1 - mean
            ) * (len(total) - 1)
            max_excess += (
                mean
                * (1 - mean)
                * (total.sum() - total @ total / total.sum() - len(total) + 1)
            )
        strength = (
            np.clip(max_excess / excess_variance - 1, 2, 1_000)
            if excess_variance > 0
            else 1_000
        )
        parents = {
            path: sum(
                np.array(counts) * (strength + 1) / (counts[1] + strength)
                for counts in child_counts
            )
            for path, child_counts in counts_by_parent.items()
        }
        priors = (
            {(): (parents[()][0] + 0.5) / (parents[()][1] + 1)}
            if () in parents
            else compute_posteriors(parents)[0]
        )
        return {
            p: (bad + strength * priors[p[:-1]]) / (total + strength)
            for p, (bad, total) in nodes.items()
        }, strength

    bad_rates, strength = compute_posteriors(nodes)
    assert strength == pytest.approx(8, rel=0.25)
    host_counts = {".".join(reversed(path)): counts for path, counts in nodes.items()}
    actual = sorted(
        judge(spark, [f"http://{host}" for host in host_counts], host_counts).collect()
    )
    for row, (path, rate) in zip(actual, bad_rates.items(), strict=True):
        lower_bound = max(
            0,
            rate
            - 1.645 * math.sqrt(rate * (1 - rate) / (nodes[path][1] + strength + 1)),
        )
        assert (row.bad_share, row.lower_bound) == pytest.approx((rate, lower_bound))


def test_spam_labels_use_only_visible_text(spark):
    # The spam samples are synthetic.
    cases = {
        "<p>Plain words &amp; more &#38; more</p><script>casino($$$)</script><!-- casino -->": False,
        "<a href='/casino'>Alphabets and spills</a>": False,
        "<p>" + "word " * 100_000 + "Best CASINO</p>": True,
        "<p>buy$$$ now###</p>": True,
        "<script>never closed casino": None,
        "": None,
        None: None,
    }
    pages_df = create_local_df(spark, [(html,) for html in cases], "html string")
    assert [
        row[0] for row in pages_df.select(is_likely_spam("html")).collect()
    ] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert judge(spark, [], {}).isEmpty()
