"""Pages that wrap or mark up their article in unusual ways, and notices of licences that read much alike; all texts are made up."""

from __future__ import annotations

import time

import pytest

from pitseq.llm import html_text, licences

TEXT = "This is a sentence of the article which is long enough to count as text. " * 4


def page(inside: str) -> str:
    return f"<html><body><header>Site</header><nav><a href=/>Home</a></nav>{inside}<footer>(c)</footer></body></html>"


@pytest.mark.parametrize("inside, expected", [
    (f"<form action=/><div><p>{TEXT}</p><p>{TEXT}</p></div></form>", [TEXT, TEXT]),
    (f"<article><p>{TEXT}</p><form>Your mail <input></form><p>{TEXT}</p></article>", [TEXT, TEXT]),
    (f"<article><p data-id='related' data-x=\"a class=menu\">{TEXT}</p><p>{TEXT}</p></article>", [TEXT, TEXT]),
    (f"<article><p>{TEXT}</p><p><a href=a>One source</a> and <a href=b>another source</a></p><ul><li><a href=c>First</a><li><a href=d>Second</a></ul></article>", [TEXT, "One source and another source", "First", "Second"]),
    (f"<article><p title=\"5\"\">{TEXT}</p><p>{TEXT}</p></article>", [TEXT, TEXT]),
    (f"<article><p>{TEXT}</p></article><!-- never closed <p>hidden</p>", [TEXT]),
])
def test_article_text_is_kept(inside, expected):
    assert html_text.main_text(page(inside)) == "\n\n".join(t.strip() for t in expected)


def test_unclosed_tags_take_time_in_proportion():
    for start in ("<a ", "<a x=\"", "<!", "</", "<p>x", "<div class='a'"):
        begun = time.perf_counter()
        html_text.main_text(f"<p>{TEXT}</p>" + start * (1_000_000 // len(start)))
        assert time.perf_counter() - begun < 6, start


def test_extracted_pages(spark):
    rows = [(1, "u", page(f"<article>{TEXT}é</article>"), 9), (1, "u", None, 9), (2, None, "", 9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    found = [tuple(r) for r in html_text.extract_pages(pages).collect()]
    assert sorted(found, key=repr) == sorted([(1, "u", f"{TEXT}é", len(TEXT) + 1), (1, "u", "", 0), (2, None, "", 0)], key=repr)
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_every_template_is_found_under_its_own_name(corpus):
    notices = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]
    found = {r.doc_id: r.licences for r in licences.scan_licences(corpus([(i, f"words before\n{text}\nand after") for i, (_, text) in enumerate(notices)])).collect()}
    assert {i: list(names) for i, names in found.items()} == {i: [name] for i, (name, _) in enumerate(notices)}
