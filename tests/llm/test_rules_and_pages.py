"""Cutoffs of the quality rules keep their guarantee; articles keep their sections, titles and lists. Pages are made up."""

from __future__ import annotations

import random
from math import comb

import pytest

from motorlot.llm import main_text, quality_rules

ARTICLE = "<p>First, plain, text.</p><p>Second, long, line, of it.</p>"


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<article><h2 id="related-work">Related work</h2>{ARTICLE}</article>', "Related work {}"),
        (f"<article><h2 id=search>Search</h2>{ARTICLE}</article>", "Search {}"),
        (f'<article>{ARTICLE}<section id="social-history"><p>Third.</p></section><section id=comments><p>Nice.</p></section></article>', "{} Third."),
        (f"<div><h1>Title</h1><div>{ARTICLE}</div><ul><li>One</li><li>Two</li></ul><ul><li><a href=/>Menu</a></li></ul></div>", "Title {} One Two"),
    ],
)
def test_parts_of_the_article_stay(page, text):
    expected = text.format("First, plain, text. Second, long, line, of it.")
    assert main_text.extract_main_text(f"<body><nav><a href=/>Home</a></nav>{page}<footer>End</footer></body>") == expected


def _measured(spark, rows):
    """Texts (doc_id, n_symbols) of 100 words without anything else to count."""
    frame = spark.createDataFrame(rows, "doc_id long, n_symbols long")
    zero = ", ".join(f"0L as {c}" for c in quality_rules.COUNTS if c not in ("n_words", "n_symbols", "word_chars"))
    return frame.selectExpr("*", "100L as n_words", "500L as word_chars", zero.split(", ")[0], *zero.split(", ")[1:], "false as base_failed")


def test_cutoffs_are_certified_by_the_exact_binomial_bound(spark):
    rng = random.Random(1)
    good, bad = [(k, rng.randrange(5)) for k in range(600)], [(k, 20) for k in range(600, 700)]
    measured = _measured(spark, good + bad)
    labels = spark.createDataFrame([(k, int(k < 600)) for k, _ in good + bad] + [(None, 1), (3, None)], "doc_id long, label int")
    cutoffs = quality_rules.fit_cutoffs(measured, labels)
    kept = {r.doc_id for r in quality_rules.apply_rules(measured, cutoffs).where("kept").collect()}
    assert {k for k, _ in bad}.isdisjoint(kept)
    assert sum(k not in kept for k, _ in good) <= quality_rules.MAX_FALSE_REJECTION * len(good)


def test_few_or_no_labels_allow_no_cutoff(spark):
    measured = _measured(spark, [(k, 20 * (k % 2)) for k in range(200)])
    few = spark.createDataFrame([(k, 1 - k % 2) for k in range(200)], "doc_id long, label int")
    assert quality_rules.fit_cutoffs(measured, few) == {}
    assert quality_rules.fit_cutoffs(measured, few.limit(0)) == {}


def test_binomial_probability_is_exact():
    for k, n, p in ((0, 10, 0.02), (3, 200, 0.02), (200, 200, 0.5)):
        assert quality_rules.at_most(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
