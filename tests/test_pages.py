"""Page parsing on small pages written here (made up for the tests)."""

from villaledger.functions.htmltree import parse
from villaledger.functions.pages import container_links, detail_fragments, index_page
from villaledger.operators.pages import with_fragments, with_index_page

SALE_PAGE = """<h1 class="name"> Garden Villa </h1>
<span class="code">V1</span>
<div class="regular-price">IDR 4,500,000,000</div>
<div class="colswidth20">place
Location
Canggu</div>
<div class="colswidth20">key
Status
lease hold
/ 25 years</div>
<div class="available"><i>bed</i><span>Rooms</span><i>bed</i><span>Bedrooms
3</span><i>bath</i><span>2</span></div>
<div class="property-description-row flexbox"><p>Code</p><p>Area</p><p>Status</p><p>Land Size
4.5</p></div>
<div class="property-description-row flexbox"><p>View</p><p>Year Built: 2019</p><p>Building Size
220</p><p>Furnished
semi frunished</p></div>
<div class="flexbox-wrap"><p class="available">
<i>pool</i>Pool</p><p><i>car</i>Parking</p></div>
"""

INDEX_PAGE = """<div id="box">
<div class="box property-item"><a href="https://homes.example/p/V1">One</a><a href="/other">x</a></div>
<div class="box advert"><a href="/ad">Ad</a></div>
<div class="property-item box wide"><a href="https://homes.example/p/V2">Two</a></div>
</div>
<ul id="pagination"><li class="page-item">Prev</li><li class="page-item">1</li>
<li class="page-item">2</li><li class="page-item">3</li><li class="page-item">Next</li></ul>"""


def test_sale_page_fragments():
    assert detail_fragments(SALE_PAGE) == {
        "names": ["Garden Villa"], "codes": ["V1"], "prices": ["IDR 4,500,000,000"],
        "summary": ["place\nLocation\nCanggu", "key\nStatus\nlease hold\n/ 25 years"],
        "description": ["Code", "Area", "Status", "Land Size\n4.5", "View", "Year Built: 2019",
                        "Building Size\n220", "Furnished\nsemi frunished"],
        "rooms": ["bed", "Rooms", "bed", "Bedrooms\n3", "bath", "2", "", "pool", "Pool"],
        "facilities": ["\npoolPool"],
    }


def test_unavailable_class_counts_as_available():
    page = SALE_PAGE.replace('<p class="available">\n<i>pool', '<p class="unavailable">\n<i>pool')
    assert detail_fragments(page)["facilities"] == ["\npoolPool"]


def test_missing_elements_give_empty_lists():
    f = detail_fragments("<html><body><p>skeleton</p></body></html>")
    assert all(v == [] for v in f.values())
    assert detail_fragments(None)["names"] == []


def test_text_skips_comments_scripts_and_decodes_entities():
    page = ('<script>var x = "</p><span class=\'code\'>X</span>";</script>'
            '<span class="code">A&amp;B<!-- hidden --> &#67;</span><style>.code{}</style>')
    assert detail_fragments(page)["codes"] == ["A&B C"]


def test_whitespace_only_text_collapses():
    root = parse("<div id='x'>  <b>a</b> \n\t <b>b</b> </div>")
    div = root.find(id_="x")
    assert div.text == " a\nb "


def test_unclosed_paragraphs_close_like_a_browser():
    page = ('<div class="property-description-row flexbox"><p>Code<p>Area<p>Land Size\n4.5</div>'
            '<div class="property-description-row flexbox"><p>View<br><p>Year Built: 2019</div>')
    assert detail_fragments(page)["description"] == ["Code", "Area", "Land Size\n4.5", "View", "Year Built: 2019"]


def test_index_page_cards_and_pagination():
    assert index_page(INDEX_PAGE) == {
        "page_items": ["Prev", "1", "2", "3", "Next"],
        "links": ["https://homes.example/p/V1", "https://homes.example/p/V2"],
    }


def test_card_without_link_and_entity_in_href():
    page = ('<div id="box"><div class="box property-item"><span>no link</span></div>'
            '<div class="box property-item"><a href="/p?a=1&amp;b=2">x</a></div></div>')
    assert index_page(page)["links"] == [None, "/p?a=1&b=2"]


def test_class_tokens_are_case_sensitive():
    page = '<div id="box"><div class="Box property-item"><a href="/a">a</a></div></div>'
    assert index_page(page)["links"] == []


def test_container_links_on_untidy_markup():
    page = ("<NAV><ul><li><a href='/a'>A</a><li><a>none</a><a href='/b'>B</a>"
            "<li><nav><li><a href='/c'>C</a></li></nav></ul></NAV>"
            "<ul><li><a href='/outside'>x</a></li></ul>"
            "<script>document.write('<nav><li><a href=\"/fake\">f</a></li></nav>')</script>"
            "<!-- <nav><li><a href='/comment'></a></li></nav> -->")
    # The third item holds a nested container whose item links /c: both items count.
    assert container_links(page, "nav", "li") == ["/a", "/b", "/c", "/c"]


def test_pages_reach_the_parser_in_small_groups(spark):
    pages = spark.createDataFrame([(1, SALE_PAGE), (2, INDEX_PAGE), (3, None)], "id int, html string")
    for parsed in (with_fragments(pages), with_index_page(pages)):
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan  # an Arrow batch holds up to 10,000 pages
    assert {r.id: r.codes for r in with_fragments(pages).collect()} == {1: ["V1"], 2: [], 3: []}
    assert {r.id: len(r.links) for r in with_index_page(pages).collect()} == {1: 0, 2: 2, 3: 0}
