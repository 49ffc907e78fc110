"""Article extraction from pages that are made up for the test."""

import re
from html import escape, unescape

import pyarrow.parquet as pq
import pytest

from loomkit.llm.main_text import extract_main_text, main_text

SENTENCE = "The river rose for three days, carried the old bridge away, and left the town without a road."
MENU = "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(8)) + "</ul>"


def paragraphs(count):
    return "".join(f"<p>{n} {SENTENCE}</p>" for n in range(count))


def expected(count):
    return "\n\n".join(f"{n} {SENTENCE}" for n in range(count))


@pytest.mark.parametrize(
    "html",
    [
        # An article among named parts of the page.
        f"<header><h1>The Daily</h1></header><nav>{MENU}</nav><article>{paragraphs(3)}</article><aside>{paragraphs(5)}</aside>"
        f"<footer>Imprint</footer>",
        # The same parts named by class and id only.
        f"<div id='top-nav'>{MENU}</div><div class='CookieNotice'>{paragraphs(2)}</div><div class=content>{paragraphs(3)}</div>"
        f"<section class='reader-comments'>{paragraphs(9)}</section><div class=\"ad\">{paragraphs(4)}</div>",
        # A menu without any name, and a form.
        f"<body>{MENU}<div>{paragraphs(3)}</div>{MENU}<form>{SENTENCE}<input value=x></form></body>",
        # Sections of one article, one of which holds most of the text.
        f"<article><section><p>0 {SENTENCE}</p></section><section><p>1 {SENTENCE}<p>2 {SENTENCE}</section></article>",
        # Scripts, styles, comments and hidden elements with misleading content.
        f"<div><script>if (a<b) x='</p><p>{SENTENCE}'</script><!-- <p>{SENTENCE}</p> --><style>p>a{{}}</style>{paragraphs(3)}"
        f"<p hidden>{SENTENCE}</p><p style='display: none'>{SENTENCE}</p></div>",
        # Upper case, unclosed and superfluous tags, and quotes that hold brackets.
        f"<BODY><DIV><P TITLE='a > b'>0 {SENTENCE}<P>1 <B>{SENTENCE}</I></SPAN><P>2 {SENTENCE}",
        # Topics in the classes of an article, and comments that are articles.
        f"<main><article class='post tag-newsletter'>{paragraphs(3)}</article><article class=comment>{paragraphs(6)}</article></main>",
    ],
)
def test_only_the_article_stays(html):
    assert main_text(html) == expected(3)


def test_text_is_decoded_and_spaced():
    html = "<article><header><h1>A &amp;lt; B</h1></header><p> caf&eacute;\n\t au<b>l</b>ait<br>&#8364;&nbsp;5 </p><p> </p><ul><li>one<li>two</ul></article>"
    assert main_text(html) == "A &lt; B\n\ncafé aulait € 5\n\none\n\ntwo"


@pytest.mark.parametrize("html", [None, "", "<nav>a</nav>", "<!-- a", "<script>a", "<title>a</title>", "<", "</p>"])
def test_pages_without_an_article(html):
    assert main_text(html) in ("", "<")


def test_plain_text_and_short_articles():
    assert main_text("just  words\n here") == "just words here"
    assert main_text("<nav><a>x</a></nav><article><p>Hi.</p></article><footer>Long text, " + "word " * 99 + "</footer>") == "Hi."


@pytest.mark.parametrize("piece", ["<", "<!--", "<p", "<a href=\"", "<a b='", "<div>", "<b>", "</b>", "<p><b>", "&", "<li>", "<table>", "= '"])
def test_long_runs_of_broken_markup_end(piece):
    main_text(piece * 20_000)


def test_pages_of_a_table(spark, sf001):
    path = f"{sf001}/pages.parquet"
    got = {r.page_id: r for r in extract_main_text(spark.read.parquet(path).withColumnRenamed("missing", "text")).collect()}
    for row in pq.read_table(path).to_pylist():
        article = re.search("<article>(.*)</article>", row["html"] or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        plain = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert got[row["page_id"]].text == "\n\n".join(filter(None, plain))
        assert got[row["page_id"]].n_chars == len(got[row["page_id"]].text)


def test_odd_tables_of_pages(spark):
    rows = [(1, None, None, 5), (1, None, None, 5), (None, "u", "<p>a</p>", 6), (2, "u", escape("<p>") + "é" * 300_000, 7)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = sorted((r.page_id or 0, r.url or "", r.n_chars) for r in extract_main_text(frame).collect())
    assert got == [(0, "u", 1), (1, "", 0), (1, "", 0), (2, "u", 300_003)]
    assert extract_main_text(frame.limit(0)).count() == 0
