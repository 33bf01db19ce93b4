"""Main text of web pages: made-up pages with furniture of many kinds, broken markup, and odd rows."""

from __future__ import annotations

import pytest

from salesmart.llm import tag_paths

FIRST = "The council met on Monday, and after a long debate, it agreed to repair the old bridge over the river."
SECOND = "Work begins in spring; until then, walkers should use the path by the mill. Nobody knows, though, how long it takes."
ARTICLE = f"Bridge to be repaired {FIRST} So be it. {SECOND}"
BODY = f"<h1>Bridge to be repaired</h1><p>{FIRST}</p><p>So be it.</p><p>{SECOND}</p>"

PAGES = {
    "article": f"""<html><head><title>Bridge</title><style>p{{margin:0}}</style></head><body><header>My Town, daily.</header>
        <nav><ul><li><a href=/a>Home</a></li></ul></nav><article>{BODY}</article><script>if (a < b) go("</p>");</script>
        <aside>Read this, too.</aside><footer>&copy; Town.</footer></body></html>""",
    "named boxes": f"""<html><body><div id="top-menu">Home, News.</div><div class="post">{BODY}</div>
        <div class="cookieNotice">We use cookies, as everybody does, to make this page better for you and others.</div>
        <div class="user-comments"><p>{FIRST} I do not like it at all, really; who pays for that, please?</p></div></body></html>""",
    "unnamed boxes": f"""<html><body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div><div>{BODY}</div>
        <div><ul><li><a href=4>Older</a></li><li><a href=5>Newer</a></li></ul></div></body></html>""",
    "article in a box with a sidebar": f"""<html><body><div class="content has-sidebar"><div>{BODY}</div>
        <div class="sidebar"><p>Read this, too.</p></div></div></body></html>""",
    "parts with such names": f"""<html><body><div class="menu">Home, News.</div><div><h1 id="market-share">Bridge to be repaired</h1><p>{FIRST}</p>
        <section id="related-work"><p>So be it.</p><p>{SECOND}</p></section></div></body></html>""",
    "comments in the article": f"""<body><article>{BODY}<div id="comments"><h2>Two comments</h2><article class="comment-body"><p>{SECOND}</p></article>
        <article class="comment-body"><p>{FIRST} Really?</p></article></div></article></body>""",
    "advert in the article": f"""<body><article><h1>Bridge to be repaired</h1><p>{FIRST}</p><div class="ad-box">Buy new boots today, sturdy and cheap, at
        Miller's. You will like them.</div><p>So be it.</p><p>{SECOND}</p></article></body>""",
    "newsletter in the article": f"""<body><article>{BODY}<section class="newsletterSignup"><p>Never miss a story, on any day: read our letter, which is
        free.</p></section></article></body>""",
    "share links in the article": f"""<body><article>{BODY}<ul class="share-links"><li><a href=1>Post</a></li><li>Print</li></ul></article></body>""",
    "comments beside the content of main": f"""<body><main><div>{BODY}</div><div class="comments"><p>{FIRST} I do not like it.</p></div></main></body>""",
    "sections of the article with such names": f"""<body><article class="post promo"><h1 id="notice">Bridge to be repaired</h1><p>{FIRST}</p>
        <section id="related-work"><p>So be it.</p></section><section class="share"><p>{SECOND}</p></section></article></body>""",
    "all in a box with such a name": f"""<body><div class="notice"><div>{BODY}</div></div><p><a href=1>Home</a></p></body>""",
    "unclosed": f"<body><nav><a href=x>Home</a></nav><article><h1>Bridge to be repaired</h1><p><b>{FIRST}<br><p>So be it.<p>{SECOND}</article><footer>x",
    "cut off": f"<body><article>{BODY}</article><footer>Town</footer><div class='ad",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone_is_left(name):
    assert tag_paths.main_text(PAGES[name]) == ARTICLE


def test_characters_and_white_space():
    page = "<article><p>a &amp; b&nbsp;&lt;c&gt;\n\n d<i>e</i> &#233;</p><!-- <p>no</p> --><p>5 < 6, yes.</p></article>"
    assert tag_paths.main_text(page) == "a & b <c> de é 5 < 6, yes."


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (None, PAGES["article"], 1), (3, "<nav>Home</nav>", 1), (4, "<p>Twice, then.</p>", 1),
            (4, "<p>Twice, then.</p>", 1), (5, "<div>" * 3_000 + "Deep, deep text." + "<" * 50_000, 1), (6, "<p>A, b.</p>" * 20_000, 1)]
    got = tag_paths.extract_texts(spark.createDataFrame(rows, "page_id long, html string, text int"), "page_id").collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 8 and texts[1] == texts[2] == texts[3] == "" and texts[None] == ARTICLE and texts[4] == "Twice, then."
    assert texts[5].startswith("Deep, deep text.") and texts[6].count("A, b.") == 20_000
