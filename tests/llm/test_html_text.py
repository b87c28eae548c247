import time

import pytest

from strata.llm.html_text import extract_main_text, main_text


def test_article_without_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>
      <div class="ad">Buy</div><article><h1>Title &amp; more</h1><p>One\n two&nbsp;<b>thr</b>ee<p>A <a href="x">link</a><br>end
      <aside>see also</aside><div class="ad-box"><div>x</div>y</div><p>Last &lt;p&gt;</p></article>
      <div id="comments"><p>First!</p></div><form>Mail <input></form><script>var t="</p><p>no</p>";</script><footer>(c)</footer>"""
    assert main_text(page) == "Title & more\nOne two three\nA link end\nLast <p>"


def test_page_without_article_element():
    page = "<body><div class='menu'>a<br>b</div><p>Long text of the page</p><p>ends here.</p><div>1</div>" + \
        "<div class=sidebar>s</div>" * 4 + "<p>stray</p>"
    assert main_text(page) == "Long text of the page\nends here.\n1"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (2, "u", "", 5), (2, "u", "<nav>only", 5), (3, "u", "no markup", 5)],
                                  "page_id bigint, url string, html string, n_chars int")
    rows = sorted(tuple(r) for r in extract_main_text(pages).fillna("").collect())
    assert rows == [(1, "", "", 0), (2, "u", "", 0), (2, "u", "", 0), (3, "u", "no markup", 9)]
    assert extract_main_text(pages.limit(0)).count() == 0


STORY = "A sentence of the story that goes on for a while. " * 6


def test_wrappers_do_not_hide_the_article():
    story = STORY.strip()
    for wrapper in ('div class="wrapper has-sidebar"', 'div class="no-sidebar"', 'div class="sidebar-left layout"', "form id=f"):
        tag = wrapper.split()[0]
        for inner in (f"<p>{story}</p>", f"<article><p>{story}</p></article>"):
            assert main_text(f"<body><nav>Home</nav><{wrapper}><nav>Menu</nav>{inner}</{tag}><p>(c)</p>").split("\n")[0] == story
    for tag in ("div", "section", "aside"):
        assert main_text(f'<{tag} class="widget"><p>Ad</p><article>Short</article></{tag}>') == "Short"


def test_open_paragraphs_and_items_end_at_the_next():
    assert main_text('<article><p>One<p class="ad">Buy<p>Two<ul><li class="promo">Buy<li>Three</ul><p>Four</article>') == \
        "One\nTwo\nThree\nFour"
    assert main_text("<head><title>T</title><p>No body tag") == "No body tag"


def test_long_comments_stay_hidden():
    comments = f"<div class='comment'><p>{STORY}</p></div>" * 9
    assert main_text(f"<article>{STORY}</article><div id='comments'>{comments}</div>") == STORY.strip()


def test_furniture_inside_the_article_does_not_split_it():
    related = "<ul class='related'><li>a<li>b<li>c</ul>"
    texts = ["a" * 100, "b" * 100, "c" * 300, "d" * 200]
    first, second = ("".join(f"<p>{t}</p>" for t in part) for part in (texts[:2], texts[2:]))
    assert main_text(f"<body>{first}{related}{second}") == "\n".join(texts)
    assert main_text(f"<div><h1>Title</h1>{related}{first}{related}{second}{related}<p>End</p></div>{related}<p>stray</p>") == \
        "\n".join(["Title", *texts, "End"])


def test_teasers_in_article_elements_do_not_replace_the_story():
    story = "\n".join([STORY.strip()] * 4)
    paragraphs = f"<p>{STORY}</p>" * 4
    teasers = "<article><h3>Other news</h3><p>What happened elsewhere.</p></article>" * 8
    assert main_text(f"<div id='story'>{paragraphs}</div>{teasers}") == story
    assert main_text(f"<main><h1>Title</h1><div>{paragraphs}</div><section>{teasers}</section></main>") == f"Title\n{story}"
    assert main_text(f"<main><h1>Title</h1><article>{paragraphs}</article></main><aside>{teasers}</aside>") == f"Title\n{story}"


def test_articles_side_by_side_are_all_kept():
    assert main_text(f"<article>{STORY}</article><article>Short</article><p>stray</p>") == f"{STORY.strip()}\nShort"


def test_names_of_topics_are_no_furniture():
    page = """<article><h1>Title</h1><p>Text.</p><h2 id="related-work">Related work</h2><p>More text.</p>
      <section id="search"><h2>Search</h2><p>How to search.</p></section><p class="share-price">It rose.</p>
      <div class="related-articles"><a>Other</a></div><p class="ad">Buy</p><div class="share-box">Share</div>
      <section class="comments"><p>First!</p></section></article>"""
    assert main_text(page) == "Title\nText.\nRelated work\nMore text.\nSearch\nHow to search.\nIt rose."


@pytest.mark.parametrize("piece", ["<a ", "<p class='x", '<a ">"', "<p>word ", "</p", "<!-", "<script", "a < b <", "<div class=ad>", '<p title="a>b" id=\'">'])
def test_broken_markup_is_read_in_one_go(piece):
    start = time.process_time()
    main_text(f"<p>{STORY}</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 8


def test_text_after_a_broken_tag_stays():
    assert main_text(f'<p title="open>{STORY}</p><p>And <b>on</b>.</p>') == f"{STORY.strip()}\nAnd on."
