"""Main text of small made-up pages."""

from villaledger.llm.webtext import extract_main_text, main_text

LONG = "This sentence of the article is long enough to be its text, and it has no tags at all."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='ad-free'>{body}</body></html>"


def test_article_without_what_surrounds_it():
    html = page(f"""<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li>{LONG}</ul></nav>
        <div class="side-bar sidebar">{LONG}<div>{LONG}</div></div><!-- {LONG} --><script>var t="<p>{LONG}</p>";</script>
        <article><h1>Title &amp; more</h1><p><b>{LONG}<br><p>Short.</p><p>two\n  &nbsp; words<br>here<div class="ad">{LONG}</div>
        <form><p>{LONG}</form><ul><li>item</ul></article><div id="comments"><p>{LONG}</p></div><footer>{LONG}</footer>""")
    assert main_text(html) == f"Title & more\n{LONG}\nShort.\ntwo words here\nitem"


def test_regions_of_short_links_go_and_of_text_stay():
    links = "".join(f"<div><a href='{i}'>Link {i}</a></div>" for i in range(12))
    html = page(f"<div>{links}</div><div><p>{LONG}</p><p>{LONG}</p><p>Yes.</p></div><div>{links}</div>")
    assert main_text(html) == f"{LONG}\n{LONG}\nYes."


def test_short_parts_of_an_article_stay():
    parts = """<table><tr><th>Width</th><td>12 cm</td></tr><tr><th>Height<td><a href=/h>9 cm</a></table><div>Short.</div>
        <section><h2>Parts</h2><ul><li>lid<li>box</ul></section><div><div><p>Yes.</p></div></div>"""
    want = f"{LONG}\nWidth\n12 cm\nHeight\n9 cm\nShort.\nParts\nlid\nbox\nYes.\n{LONG}"
    for block in ("article", "main", "div", "section", "div role=main", "div class=entry-content"):
        html = f"<{block}><p>{LONG}</p>{parts}<p>{LONG}</p></{block.split()[0]}>"
        assert main_text(page(html)) == want, block
    assert main_text(page(f"<article><div>{LONG}</div><div>Short.</div></article>")) == f"{LONG}\nShort."


def test_short_parts_outside_an_article_stay_unless_they_are_links():
    links = "<div>" + "".join(f"<div><a href='{i}'>Link {i}</a></div>" for i in range(12)) + "</div>"
    assert main_text(page(f"{links}<p>{LONG}</p><table><tr><th>Width<td>12 cm</table>{links}")) == f"{LONG}\nWidth\n12 cm"
    between = f"<div>{LONG}</div><div>Short.</div>{links}<div>{LONG}</div>"
    for html in (between, f"<div>{between}</div>", f"<div id=content>{links}{between}</div>"):
        assert main_text(page(html)) == f"{LONG}\nShort.\n{LONG}"


def test_names_do_not_remove_the_article():
    rest = f"<div class=comments><article class=comment><p>{LONG * 9}</article></div><div class=ad>{LONG}</div>"
    for start in ("div class='content has-sidebar'", "main class=no-sidebar", "article class='post comment-open'",
                  "article class='post share'", "main id=search", "div class='post with-ads'"):
        html = f"<{start}><h1>Title</h1><p>{LONG}</p><p class=ad>{LONG}</p></{start.split()[0]}>"
        assert main_text(page(html + rest)) == f"Title\n{LONG}", start
    for start in ("div class='page sidebar'", "div class=widget><div class=notice", "section id=search"):
        html = f"<{start}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p class=ad>No.</p></{start.split()[0]}></div>"
        assert main_text(page(html + "<div class=ad>No.</div>")) == f"Title\n{LONG}\n{LONG}", start
    inner = f"<main><h1>Title</h1><div class=widget><p>{LONG}</p><p>{LONG}</p></div></main>"
    assert main_text(page(inner + rest)) == f"Title\n{LONG}\n{LONG}"
    assert main_text(page("<div class=menu><a href=/>Home</a> <a href=/b>Blog</a></div>")) == ""
    reply = f"<article><p>{LONG}</p><article class=comment><p>{LONG}</p></article></article>"
    assert main_text(page(reply)) == LONG


def test_missing_end_tags_hide_no_more_than_their_element():
    for aside in (f"<p class=ad>{LONG}", f"<p class=notice><b>{LONG}", f"<ul><li class=share>{LONG}<li>item</ul>",
                  f"<div><span class=ad>{LONG}</div>", f"<div><aside>{LONG}</div>", f"<div><form><p>{LONG}</div></form>",
                  f"<table><tr><td class=ad>{LONG}<tr><td>item</table>", f"<div class=ad><p>{LONG}</span></p></b>{LONG}</div>"):
        text = main_text(f"<html><head><title>T</title><body><main>{aside}<p>{LONG}<p>Yes.")
        assert text == ("item\n" if "item" in aside else "") + f"{LONG}\nYes.", aside
    assert main_text(f"<head><meta charset=utf-8><style>p{{}}</style><p>{LONG}") == LONG
    assert main_text(f"<h2>{LONG} <span class=ad>no</h2><p>{LONG}") == f"{LONG}\n{LONG}"


def test_odd_pages(spark):
    bodies = [None, "", "<p>", "plain &lt;text&gt;", "<script>unclosed", "<p>one</b></div></p>two", page(f"<p>{LONG}</p>" * 5000),
              "<article>One word</article>", "< & >", "<nav>only a menu</nav>"]
    pages = spark.createDataFrame([(i, b, "gone") for i, b in enumerate(bodies)] * 2, "page_id long, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    want = ["", "", "", "plain <text>", "", "one\ntwo", "\n".join([LONG] * 5000), "One word", "< & >", ""]
    assert [t for _, t, _ in got[::2]] == want == [t for _, t, _ in got[1::2]]
    assert all(n == len(t) for _, t, n in got)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_that_are_one_form():
    for inner in (f"<article><p>{LONG}</p></article>", f"<div id=content><p>{LONG}</p></div>", f"<div><p>{LONG}</p></div>",
                  f"<main><p>{LONG}</p><form><label>Name</label><input><p>Send us a word.</p></form></main>"):
        html = page(f"<form id=aspnetForm><input type=hidden value=x><nav>{LONG}</nav><div class=sidebar>Ad.</div>{inner}</form>")
        assert main_text(html) == LONG, inner
    assert main_text(page("<form><label>Name <input></label><button>Send</button></form>")) == ""


def test_short_articles_beat_long_text_around_them():
    legal = f"<div class=legal><p>{LONG * 5}</p></div>"
    assert main_text(page(f"<article><h1>News</h1><p>Shop is shut.</p></article>{legal}")) == "News\nShop is shut."
    assert main_text(page(f"<article><p>{LONG}</p></article><article><p>Short one.</p></article>{legal}")) == f"{LONG}\nShort one."
    teasers = "<article><a href=/1>Another article to read</a></article>"
    assert main_text(page(f"<article><p>{LONG}</p></article>{teasers}")) == LONG


def test_comments_and_cookie_notices_in_compound_names():
    for aside in ("ol class=commentlist", "div class=cookieconsent", "div id=consent-dialog", "div class='cookieBanner top'"):
        assert main_text(page(f"<article><p>{LONG}</p><{aside}><li>Nice!</li></{aside.split()[0]}></article>")) == LONG, aside
        assert main_text(page(f"<{aside}><p>We use them.</p></{aside.split()[0]}><div><p>{LONG}</p></div>")) == LONG, aside


def test_unfinished_tags_take_no_time():
    assert main_text(f"<p>{LONG}</p>1 < 2 " + "<a href='" * 100_000) == f"{LONG}\n1 < 2"
