"""Tests for URL filtering. All hostnames are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from shipledger.llm.queries import URL_RULES
from shipledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    compute_likelihood_ratios,
)
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import collect_rows


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "ftp://É.net/fr/a\nb://c": ("É.net", "/fr/a\nb://c", "net/fr/", BLOCK),
        "http://net/es/"
        + "x" * 20_000: ("net", "/es/" + "x" * 20_000, "net/es/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/": ("example.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = sorted(collect_rows(filter_urls(pages(spark, expected), URL_RULES)))
    for row, expected_fields in zip(rows, expected.values(), strict=True):
        assert row[1 : len(expected_fields) + 1] == expected_fields
    assert {row[4] for row in rows} == {ALLOW, BLOCK}


def test_likelihood_ratios_match_reference_markov_models(split_spark, draw):
    urls = [
        "".join(draw.choices("ab/\U0001f69a", k=draw.randrange(12))) for _ in range(80)
    ]
    verdict_by_url = {url: draw.choice([ALLOW, BLOCK, None]) for url in urls}
    transitions = {
        url: re.findall("(?=(..)(.))", f"\x02\x02{url}\x03") for url in verdict_by_url
    }
    transition_counts = defaultdict(Counter)
    for url, verdict in verdict_by_url.items():
        for context, character in transitions[url]:
            for offset in range(3):
                transition_counts[verdict, context[offset:]][character] += 1

    def log_probability(verdict: str, context: str, character: str) -> float:
        probability = 1 / 256
        for offset in (2, 1, 0):
            if (
                next_char_counts := transition_counts[verdict, context[offset:]]
            ).total() >= 3:
                num_distinct = len(next_char_counts)
                probability = (
                    next_char_counts[character] + num_distinct * probability
                ) / (next_char_counts.total() + num_distinct)
        return math.log2(probability)

    result_df = compute_likelihood_ratios(
        create_local_dataframe(
            split_spark, verdict_by_url.items(), "url string, verdict string"
        ),
        2,
        3,
    )
    expected = {
        url: fmean(
            log_probability(BLOCK, *step) - log_probability(ALLOW, *step)
            for step in transitions[url]
        )
        for url in verdict_by_url
    }
    assert dict(collect_rows(result_df)) == pytest.approx(expected)


def test_unmatched_urls_are_classified_like_similar_rule_matched_urls(spark, draw):
    vocabulary = {
        ALLOW: "library science history archive".split(),
        BLOCK: "jackpot w1nbig freexx bonus777".split(),
    }

    def generate_url(verdict: str, domain: str) -> str:
        first_word, second_word, page = draw.choices(vocabulary[verdict], k=3)
        return (
            f"https://{first_word}-{second_word}.{domain}/{page}/{draw.randrange(999)}"
        )

    verdicts = [ALLOW, BLOCK] * 50
    urls = [generate_url(verdict, "other.test") for verdict in verdicts]
    urls += [generate_url(verdict, f"{verdict}.test") for verdict in verdicts * 3]
    rules = [UrlRule(verdict, f"{verdict}.test", "/") for verdict in vocabulary]
    unmatched_rows = (
        filter_urls(pages(spark, urls), rules)
        .where("rule IS NULL")
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in unmatched_rows] == verdicts
    assert (
        fmean(
            (row.block_probability - (row.verdict == BLOCK)) ** 2
            for row in unmatched_rows
        )
        < 0.05
    )
