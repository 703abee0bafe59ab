"""Tests for HTML extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

from skysweep.llm import html_extraction
from skysweep.llm.html_extraction import HtmlExtractor
from skysweep.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

ARTICLE_TEXT = random_text("story", 60)
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9))

LAYOUTS = {
    f"""<html><head><title>Site</title><style>p>b{{}}</style><script>x="</p><p>no"</script>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><!-- <p>no -->
    <div id="cookieNotice">We use cookies</div><main><article><h1>Title</h1><p>{ARTICLE_TEXT}
    <div class="ad-slot">Buy</div><p hidden>no<p>Last <span class="share">Share</span>line
    <form><label>Mail</label></form></article><section id="comments"><article>{random_text(1, 400)}
    </article></section></main><aside>{random_text(2, 300)}</aside><footer>Bye</footer>""": (
        f"Title {ARTICLE_TEXT} Last line"
    ),
    f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><h2>Title</h2><p>{ARTICLE_TEXT}</div><div>Imprint</div>": (
        f"Title {ARTICLE_TEXT}"
    ),
    f"<form><div class='sidebar-layout'><div><h1>Title</h1>{ARTICLE_TEXT}</div></div></form>": (
        f"Title {ARTICLE_TEXT}"
    ),
    f"<div class=part1>{ARTICLE_TEXT}</div><div class=promo>Buy</div><div class=part2>End</div>": (
        f"{ARTICLE_TEXT} End"
    ),
    f"""<header><h1>Site</h1></header><article><header><h1>The <em>title</em></h1><p>By Us</header>
    <p>{ARTICLE_TEXT}<footer>Tags</footer></article>""": f"The title {ARTICLE_TEXT}",
    f"""<div class=site-header><h1>Site</h1></div><div class=post><div class=post-header>
    <h1>Title</h1>Monday</div><div class='body ad-free'><h2 class=section-header>One</h2>{ARTICLE_TEXT}
    <h2 id=side-effects>Two</h2><p style='VISIBILITY: hidden'>no</div></div>""": (
        f"Title One {ARTICLE_TEXT} Two"
    ),
    f"<b>Welcome<div class=ad>Buy</b> now</div><article>{ARTICLE_TEXT}</article>": ARTICLE_TEXT,
    f"<font size=2><article>{ARTICLE_TEXT}</font> end</article>": f"{ARTICLE_TEXT} end",
    f"<article>{ARTICLE_TEXT} <a class=share href=/share/>Share</a></article>": ARTICLE_TEXT,
    f"<div class=col-8><p>{ARTICLE_TEXT}</div><div class=col-4><p>About us</div>": ARTICLE_TEXT,
    f"""<title>Cats &amp; dogs | Site</title><div><div class=c1>Welcome</div><div class=c2>
    <h2>Cats &amp; dogs</h2><p>{ARTICLE_TEXT}<p>End</div><div class=c3><p>{random_text(3, 100)}</div></div>""": (
        f"Cats & dogs {ARTICLE_TEXT} End"
    ),
    f"<article><div><h1>Title</h1><p>Lead<p>Monday</div><div><p>{ARTICLE_TEXT}</div></article>": (
        f"Title Lead Monday {ARTICLE_TEXT}"
    ),
    f"""<article><p>{ARTICLE_TEXT}<div class=commentlist>Nice</div><div class=adbox>Buy</div>
    <p class=alert>Closed today<div id=sitefooter>Bye</div><p class='lead footnote'>Source""": (
        f"{ARTICLE_TEXT} Source"
    ),
    f"<article><p>{ARTICLE_TEXT}<section><h2>Comments (2)</h2><p>{random_text(4, 300)}</section>": ARTICLE_TEXT,
    f"<article><p>{ARTICLE_TEXT}<h2>Comments</h2><p>End<section><h2>Comments on style</h2><p>Be brief": (
        f"{ARTICLE_TEXT} Comments End Comments on style Be brief"
    ),
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_TEXT}<tr><td>Imprint</table>": ARTICLE_TEXT,
    "<P title='a>b'>un<B>bro</b>ken\n\t&lt;i&gt; &amp;amp; &#x1F600;<BR>1 < 2<ul><li>a<li>b</ul>": (
        "unbroken <i> &amp; 😀 1 < 2 a b"
    ),
    "a<![broken]>b &#" + "9" * 5000 + ";</div><a href='never closed": "ab \ufffd",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>word" * 50_000: " ".join(["word"] * 50_000),
    f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>Bye</footer>": "",
    "": "",
    None: "",
}


def make_pages_df(spark, rows):
    return table(spark, rows, SCHEMAS["pages"])


def test_extracts_main_content_without_host_context(spark):
    rows = [(n, None, page) for n, page in enumerate(LAYOUTS)] + [
        (None, "no host", "<p>a")
    ] * 2
    actual = HtmlExtractor().extract(
        with_conflicting_columns(make_pages_df(spark, rows))
    )
    expected = [*enumerate(LAYOUTS.values()), (None, "a"), (None, "a")]
    assert_same_rows(actual.select("page_id", "text"), expected)


def test_host_majority_vote_overrides_page_with_more_comments_than_article_text(spark):
    def make_page(n: int, article: str, comments: str) -> str:
        return f"<body><div class='c{n} t'><p>{article}</div><div class='u'><p>{comments}</div>"

    rows = [
        (n, f"http://A.example:80/{n}", make_page(n, ARTICLE_TEXT, "Nice"))
        for n in range(5)
    ]
    rows += [(5, "https://a.example/", make_page(5, "Short", ARTICLE_TEXT))]
    rows += [(6, "https://b.example/", make_page(6, "Short", ARTICLE_TEXT))]
    rows += [(7, "https://a.example/other-layout", "<main>Own choice</main>")]
    pages = make_pages_df(spark, rows)
    extractor = HtmlExtractor()
    expected_texts = [ARTICLE_TEXT] * 5 + ["Short", ARTICLE_TEXT, "Own choice"]
    assert_same_rows(
        extractor.extract(pages).select("page_id", "text"), enumerate(expected_texts)
    )
    assert_same_rows(
        extractor.host_paths(pages), [("a.example", "/body/div.c.t", 5, 5 / 6)]
    )


def test_host_majority_vote_distinguishes_siblings_with_numbered_classes(spark):
    def make_page(article: str, sidebar: str) -> str:
        return f"<body><div class=col-8><p>{article}</div><div class=col-4><p>{sidebar}</div>"

    contents = [(ARTICLE_TEXT, "About us")] * 4 + [("Short", ARTICLE_TEXT)]
    rows = [
        (n, f"https://a.example/{n}", make_page(*content))
        for n, content in enumerate(contents)
    ]
    actual = (
        HtmlExtractor().extract(make_pages_df(spark, rows)).select("text", "container")
    )
    assert_same_rows(actual, [(article, "/body/div.col-8") for article, _ in contents])


def test_empty_input(spark):
    assert HtmlExtractor().extract(make_pages_df(spark, [])).collect() == []


def test_matches_reference_on_sample_data(spark, data_dir):
    expected = []
    for page_id, url, page in read_corpus(spark, data_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(html_extraction.run(spark, data_dir), expected)
