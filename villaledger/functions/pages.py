"""What the page rules read from one page, as plain Python on one HTML string.

These run inside UDFs (see ``villaledger.operators.pages``);
everything after them is native Spark expressions.
"""

from __future__ import annotations

from villaledger.functions.htmltree import Element, node_text, parse

# CSS classes the site's templates use, by role.
NAME_CLASS = "name"
CODE_CLASS = "code"
PRICE_CLASS = "regular-price"
SUMMARY_CLASS = "colswidth20"
DESCRIPTION_ROW_CLASSES = ("property-description-row", "flexbox")
AVAILABLE_CLASS = "available"
FACILITIES_CLASS = "flexbox-wrap"
CARD_CLASSES = ("box", "property-item")
CARD_CONTAINER_ID = "box"
PAGINATION_ID = "pagination"
PAGE_ITEM_CLASS = "page-item"
POOL_FACILITY = "\npoolPool"


def _with_classes(index: dict[str, list[Element]], *tokens: str) -> list[Element]:
    """Elements carrying every class token, in document order."""
    first, *rest = tokens
    return [e for e in index.get(first, []) if all(t in e.classes for t in rest)]


def _texts(index: dict[str, list[Element]], cls: str) -> list[str]:
    return [e.text.strip() for e in index.get(cls, [])]


def detail_fragments(html: str | None) -> dict[str, list[str]]:
    """The seven ordered lists of element text the listing rules read."""
    root = parse(html)
    index = root.class_index()
    description = [p.text.strip()
                   for row in _with_classes(index, *DESCRIPTION_ROW_CLASSES)
                   for p in row.find_all("p")]
    rooms = [node_text(child).strip()
             for e in index.get(AVAILABLE_CLASS, [])
             for child in e.children]
    facilities = [p.text
                  for box in index.get(FACILITIES_CLASS, [])
                  for p in box.find_all("p")
                  if AVAILABLE_CLASS in p.markup()]
    return {
        "names": _texts(index, NAME_CLASS),
        "codes": _texts(index, CODE_CLASS),
        "prices": _texts(index, PRICE_CLASS),
        "summary": _texts(index, SUMMARY_CLASS),
        "description": description,
        "rooms": rooms,
        "facilities": facilities,
    }


def first_href(item: Element) -> str | None:
    """``href`` of the first ``a`` inside ``item``; None when that ``a`` has none."""
    a = item.find("a")
    if a is None:
        return None
    return a.attrs.get("href")


def index_page(html: str | None) -> dict[str, list]:
    """Pagination item texts (stripped) and listing card links of an index page.

    Cards are the elements inside ``#box`` whose classes include both ``box``
    and ``property-item``, in document order; a card without a link gives None.
    """
    root = parse(html)
    pagination = root.find(id_=PAGINATION_ID)
    items = [] if pagination is None else [
        li.text.strip() for li in pagination.find_all("li", classes=(PAGE_ITEM_CLASS,))]
    box = root.find(id_=CARD_CONTAINER_ID)
    links = [] if box is None else [first_href(card) for card in box.find_all(classes=CARD_CLASSES)]
    return {"page_items": items, "links": links}


def container_links(html: str | None, container: str = "nav", item: str = "li") -> list[str]:
    """``href`` of the first ``a`` with an ``href`` in every ``item`` element that
    lies inside some ``container`` element, in document order; each item counts
    once however deeply its containers nest.  Tag names match case-insensitively."""
    root = parse(html)
    container, item = container.lower(), item.lower()
    out: list[str] = []
    for e in root.iter():
        if e.tag != item or not _inside(e, container):
            continue
        href = next((a.attrs["href"] for a in e.find_all("a") if "href" in a.attrs), None)
        if href is not None:
            out.append(href)
    return out


def _inside(e: Element, tag: str) -> bool:
    p = e.parent
    while p is not None:
        if p.tag == tag:
            return True
        p = p.parent
    return False
