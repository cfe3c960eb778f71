"""A small HTML tree for the per-row parsing helpers.

Captured pages are raw server HTML, often untidy: void and unclosed tags,
entities, comments, markup-like text inside scripts.  This module builds a
tree with the standard library's tokenizer and closes elements where a
browser would (a new ``p`` or block closes an open ``p``, a new ``li`` closes
the open ``li``, an end tag closes everything opened inside it).  Element
text follows the usual conventions of HTML scraping:

* descendant text joined in document order, entities decoded;
* comments and the contents of ``script`` and ``style`` are not text;
* a text node made only of ASCII white space becomes one newline if it has
  one, else one space (outside ``pre`` and ``textarea``).

It supports exactly what the page rules need: tag, id and class matching and
descendant search.  It is not a general selector engine.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
PRESERVE_WS = frozenset(("pre", "textarea"))
# Start tags that close an open <p>.
CLOSES_P = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul li dd dt
    listing plaintext xmp search""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that bound the search for an open element to close.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
SPECIAL = frozenset("""address applet area article aside base basefont bgsound blockquote body br button caption
    center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3
    h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav noembed
    noframes noscript object ol p param plaintext pre script search section select source style summary table tbody
    td template textarea tfoot th thead title tr track ul wbr xmp""".split())
ASCII_SPACES = " \t\n\r\f"


class Text(str):
    """A text node; ``hidden`` marks script/style contents."""
    hidden = False


class Comment(str):
    pass


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def has_classes(self, *names: str) -> bool:
        mine = self.classes
        return all(n in mine for n in names)

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = (), id_: str | None = None):
        for e in self.iter():
            if tag is not None and e.tag != tag:
                continue
            if id_ is not None and e.attrs.get("id") != id_:
                continue
            if classes and not e.has_classes(*classes):
                continue
            yield e

    def class_index(self) -> dict[str, list[Element]]:
        """Descendant elements by class token, each list in document order (one traversal)."""
        index: dict[str, list[Element]] = {}
        for e in self.iter():
            cls = e.attrs.get("class")
            if cls:
                for token in set(cls.split()):
                    index.setdefault(token, []).append(e)
        return index

    def find(self, tag: str | None = None, classes: tuple[str, ...] = (), id_: str | None = None):
        return next(self.find_all(tag, classes, id_), None)

    @property
    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif isinstance(node, Text) and not node.hidden:
                parts.append(node)
        return "".join(parts)

    def markup(self) -> str:
        """The element serialised back to HTML (attributes as parsed, text escaped)."""
        out: list[str] = []
        self._markup(out)
        return "".join(out)

    def _markup(self, out: list[str]) -> None:
        attrs = "".join(f' {k}="{_escape_attr(v)}"' for k, v in self.attrs.items())
        out.append(f"<{self.tag}{attrs}>")
        if self.tag in VOID:
            return
        for c in self.children:
            if isinstance(c, Element):
                c._markup(out)
            elif isinstance(c, Comment):
                out.append(f"<!--{c}-->")
            else:
                out.append(c if c.hidden else _escape_text(c))
        out.append(f"</{self.tag}>")


def node_text(node) -> str:
    """Text of any child node: an element's text, a text node itself, '' for comments and hidden text."""
    if isinstance(node, Element):
        return node.text
    if isinstance(node, Text) and not node.hidden:
        return str(node)
    return ""


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return _escape_text(s).replace('"', "&quot;")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]
        self.buffer: list[str] = []

    # --- text -----------------------------------------------------------
    def _flush(self) -> None:
        if not self.buffer:
            return
        data = "".join(self.buffer)
        self.buffer = []
        current = self.stack[-1]
        hidden = current.tag in RAW_TEXT
        if not hidden and not data.strip(ASCII_SPACES) and not any(e.tag in PRESERVE_WS for e in self.stack):
            data = "\n" if "\n" in data else " "
        node = Text(data)
        node.hidden = hidden
        current.children.append(node)

    def handle_data(self, data: str) -> None:
        self.buffer.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()
        self.stack[-1].children.append(Comment(data))

    # --- elements -------------------------------------------------------
    def _in_scope(self, tag: str, boundaries: frozenset) -> int | None:
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                return i
            if node.tag in boundaries:
                return None
        return None

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _close_implied(self, tag: str) -> None:
        if tag in CLOSES_P:
            i = self._in_scope("p", BUTTON_SCOPE)
            if i is not None:
                self._pop_to(i)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if tag in ("li", "dd", "dt"):
            siblings = ("li",) if tag == "li" else ("dd", "dt")
            for i in range(len(self.stack) - 1, 0, -1):
                node = self.stack[i]
                if node.tag in siblings:
                    self._pop_to(i)
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
        if tag == "a":
            i = self._in_scope("a", SCOPE)
            if i is not None:
                self._pop_to(i)
        if tag in ("td", "th"):
            for cell in ("td", "th"):
                i = self._in_scope(cell, frozenset(("table", "html", "template")))
                if i is not None:
                    self._pop_to(i)
        if tag == "tr":
            i = self._in_scope("tr", frozenset(("table", "html", "template")))
            if i is not None:
                self._pop_to(i)
        if tag == "option" and self.stack[-1].tag == "option":
            self.stack.pop()

    def handle_starttag(self, tag: str, attrs) -> None:
        self._flush()
        self._close_implied(tag)
        merged: dict[str, str] = {}
        for k, v in attrs:
            if k not in merged:
                merged[k] = "" if v is None else v
        element = Element(tag, merged, self.stack[-1])
        self.stack[-1].children.append(element)
        if tag not in VOID:
            self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag in VOID:
            if tag == "br":
                self.handle_starttag("br", [])
            return
        if tag == "p":
            i = self._in_scope("p", BUTTON_SCOPE)
            if i is None:
                self.stack[-1].children.append(Element("p", {}, self.stack[-1]))
            else:
                self._pop_to(i)
            return
        if tag in SPECIAL:
            boundaries = LIST_SCOPE if tag == "li" else SCOPE
            i = self._in_scope(tag, boundaries)
            if i is not None:
                self._pop_to(i)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                self._pop_to(i)
                return
            if node.tag in SPECIAL:
                return

    def close(self) -> None:
        super().close()
        self._flush()


def parse(html: str | None) -> Element:
    """Parse a page into a tree; never raises on malformed markup."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
    builder.close()
    return builder.root
