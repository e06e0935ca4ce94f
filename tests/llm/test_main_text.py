"""Tests for main text extraction. All pages and hosts are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantledger.llm.main_text import find_consensus_paths, extract_main_text
from plantledger.llm.page_tree import Page
from tests.llm.corpus import TextGenerator, collect_multiset, table

PAGE_SCHEMA = "page_id long, url string, html string"
CHROME = """<!DOCTYPE html><html><head><title>Tab</title><style>p{margin:0}</style>
<script>var t="</p><p>code";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookieNotice"><p>We use cookies.</p></div>
<div><a href="/">Home</a> | <a href='/a>b'>About</a></div><!-- <p>hidden</p> -->
{}<aside><p>Elsewhere on this site there is much more to read.</p></aside>
<section class="comments"><article><p>A reader has a great deal to say about this.</p></article>
</section><form><p>Write to us</p><button>Send</button></form><footer>&copy; Site</footer>"""


def extract_best_path_text(html):
    page = Page(html)
    return page.text_at(page.best_path() or "")


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>Title</h1><p>One &amp; two.</p><p>Three</p></article>",
        "<ARTICLE><H1>Title</H1><P><b>One\n &#38;&nbsp;t<i>w</i>o.<br><p> Three </ARTICLE>",
        "<main><header><h1>Title</h1></header>"
        "<div>One & two.<div class='ad'>Buy</div>Three</div></main>",
        "<div class='with-sidebar'><h1>Title</h1><p>One & two.<div class=body><p>Three</div></div>",
        "<article><h1>Title</h1><ul><li>One & two.<li>Three<span hidden>!</span></ul></article>",
        "<form><main><h1>Title</h1><p>One & two.<p><a href=x>Three</a></main></form>",
        "<article><h1 id=comments>Title</h1><section><div>One & two.</div></section>Three"
        "<ul><li><a>Share</a><li><a>Print</a></ul><article>A reply</article></article>",
    ],
)
def test_extracts_article_without_boilerplate(article):
    assert (
        extract_best_path_text(CHROME.replace("{}", article))
        == "Title\nOne & two.\nThree"
    )


def test_preserves_code_comments_and_quote_attributions():
    article = (
        "<article><h1>Title</h1><pre><code>x = 1 <span class='token comment'># one</span></code>"
        "</pre><blockquote><p>Well said.<footer>A speaker</footer></blockquote>"
        "<span class='comments'>3 comments</span><footer>Filed under news</footer></article>"
    )
    assert (
        extract_best_path_text(CHROME.replace("{}", article))
        == "Title\nx = 1 # one\nWell said.\nA speaker"
    )


@given(
    st.lists(
        st.sampled_from("< > </ p div td li a b svg h1 <!-- = ' x &".split() + [" "])
    )
)
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = extract_best_path_text("".join(fragments))
    assert all(line == " ".join(line.split()) and line for line in text.splitlines())


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_best_path_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_best_path_text("<p><b>line" * 20_000) == "\n".join(["line"] * 20_000)


def test_host_consensus_path_overrides_long_comment_thread(scattered):
    generator = TextGenerator(12)
    template = '<div class="c post-{}"><p>{}</p></div><div class="t"><p>{}</p></div>'
    texts = [
        (generator.text(80), generator.text(900 if n == 0 else 10)) for n in range(8)
    ]
    rows = [
        (n, f"https://{'WWW.' * (n % 2)}blog.test:80/{n}", template.format(n, *pair))
        for n, pair in enumerate(texts)
    ]
    rows += [
        (8, "http://blog.test/", "<td>Another template</td>"),
        (9, "//lone.test", rows[0][2]),
    ]
    pages = table(scattered, rows, PAGE_SCHEMA)

    assert find_consensus_paths(pages).collect() == [
        ("blog.test", ["body div.c.post-#"])
    ]
    result = dict(extract_main_text(pages).select("page_id", "text").collect())
    assert result == {n: pair[0] for n, pair in enumerate(texts)} | {
        8: "Another template",
        9: texts[0][1],
    }


def test_handles_null_duplicate_and_non_ascii_pages(spark):
    rows = [(1, None, "<p>é\U0001fae0"), (2, "", None), (None, "?", "<nav>x")]
    pages = table(spark, [*rows, *[(3, "a.test", "x")] * 2], PAGE_SCHEMA)
    assert collect_multiset(
        extract_main_text(pages), "page_id", "url", "text", "n_chars"
    ) == {
        (1, None, "é\U0001fae0", 2): 1,
        (2, "", "", 0): 1,
        (None, "?", "", 0): 1,
        (3, "a.test", "x", 1): 2,
    }


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
