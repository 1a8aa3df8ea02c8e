"""What an article keeps and loses, and pages with broken markup. All pages are made up for these tests."""

from __future__ import annotations

import time

import pytest

from cohortflow.llm.page_text import main_text


def article(inside: str) -> str:
    return f"<body><nav>Menu</nav><article><p>{'Long opening text. ' * 20}</p>{inside}<p>End.</p></article></body>"


def middle(inside: str) -> list[str]:
    return main_text(article(inside)).split("\n\n")[1:-1]


@pytest.mark.parametrize("names", ["search-results-explained", "social-history", "formula", "commentary", "headline"])
def test_names_about_the_subject_stay(names):
    assert middle(f'<div class="{names}"><p>Kept.</p></div>') == ["Kept."]


@pytest.mark.parametrize("names", ["comments", "reader-comments", "share-buttons", "x ad-slot", "relatedPosts", "cookie-notice"])
def test_names_of_other_parts_go(names):
    assert middle(f'<div class="{names}"><p>Gone.</p></div>') == []


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert middle(f"<p>So {formula} holds.</p>") == ["So x=2 holds."]


def test_many_stray_end_tags_take_seconds():
    started = time.monotonic()
    text = main_text("<p>a</b>" * 125_000)
    assert text.count("a") == 125_000 and time.monotonic() - started < 20
