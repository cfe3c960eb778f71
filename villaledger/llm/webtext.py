"""The main text of web pages, by the ratio of text to tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never main text.
ASIDES = frozenset(
    "aside button canvas datalist dialog fieldset footer head header iframe label legend menu nav noscript object script "
    "select style svg template textarea title".split())
#: The same for elements with such a word in their class, id or role, unless they hold the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment commentform commentlist "
    "comments complementary consent contentinfo cookie cookiebanner cookiebar cookieconsent cookienotice cookies disclaimer "
    "disqus footer gdpr header masthead menu nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related replies reply respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Words that begin or end a class which tells an element's state and doesn't name it, such as has-sidebar.
STATE_STARTS = frozenset("has hide no not show with without".split())
STATE_ENDS = frozenset("closed disabled enabled free open".split())
#: An element with this share of the text is no aside, whatever its name.
MOST = 0.8
#: Elements that hold one region of a page.
REGIONS = frozenset("article body div main section td".split())
#: Elements and roles that hold one article: all in them is one region.
ARTICLES = frozenset(["article", "main"])
#: Words in the class or id of other regions that hold an article.
CONTENT_NAMES = frozenset("article content entry main post story".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: a sibling's start ends them, within the given parents.
OPTIONAL_ENDS = [(frozenset(siblings.split()), frozenset(parents.split())) for siblings, parents in [
    ("li", "ul ol menu"), ("dt dd", "dl"), ("option", "select datalist"), ("td th", "tr table"), ("tr", "table"),
    ("thead tbody tfoot", "table")]]
PARAGRAPH, HEAD = frozenset(["p"]), frozenset(["head"])
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
#: Only a table's own end tags reach out of its cells.
CELLS, TABLE = frozenset("td th caption".split()), frozenset("caption table tbody td tfoot th thead tr".split())
#: A tag that begins after the page's last ``>`` never ends; the parser would look for its end again from each such tag.
UNFINISHED = re.compile(r"<[A-Za-z/!?]")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: The Gaussian weights of lines one and two away.
KERNEL = np.exp(-0.5 * np.arange(1, 3) ** 2)


@lru_cache(4096)
def _words(names: str) -> frozenset[str]:
    """The lower-case words of classes, ids and roles, without those that tell a state."""
    tokens = [[x.lower() for x in NAME.findall(token)] for token in names.split()]
    return frozenset(x for words in tokens if words and not (
        len(words) > 1 and (words[0] in STATE_STARTS or words[-1] in STATE_ENDS)) for x in words)


@dataclass
class _Named:
    """An element named as an aside, or a form: the one around it, its characters outside links, in all and in articles,
    and whether it is a form around an article, as on pages that are one form."""
    around: int
    chars: int = 0
    article: int = 0
    is_form: bool = False
    wraps_article: bool = False


@dataclass
class _Region:
    """Part of a page: the region around it, its kind (an element of REGIONS or content), and its characters."""
    parent: int
    kind: str
    chars: int = 0
    linked: int = 0  # characters in links


class _Lines(HTMLParser):
    """Collects a page's lines from parser events: text, tags met in it, and region.

    Elements named as asides are left out, but for those whose numbers are in ``kept``.
    """

    def __init__(self, kept: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags, self.region = 1, 0
        self.regions = [_Region(0, "body")]  # an outer region comes before those in it
        self.kept = kept
        self.named = [_Named(0)]  # the first one stands for the page
        # Open elements: name, region, whether they are left out, the innermost one named as an aside (-1 within
        # elements that are never text), and whether an article holds them that no such name surrounds.
        self.open = [("", 0, False, 0, False)]
        self.names = Counter()  # of the open elements

    def end_line(self) -> None:
        """Ends the line, unless what is open is left out and the line may go on after it."""
        if self.open[-1][2]:
            return
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.region))
            self.tags = 1
        self.parts = []

    def end_elements(self, names: frozenset[str], within: frozenset[str]) -> None:
        """Ends the innermost open element of ``names`` and all inside it, unless one of ``within`` comes first."""
        if names.isdisjoint(self.names):
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in names:
                for ended, *_ in self.open[at:]:
                    self.names[ended] -= 1
                    if not self.names[ended]:
                        del self.names[ended]
                del self.open[at:]
                return
            if name in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self.end_elements(HEAD, BLOCKS)
        if tag in BLOCKS:
            self.end_line()
            self.end_elements(PARAGRAPH, BLOCKS)
            for siblings, parents in OPTIONAL_ENDS:
                if tag in siblings:
                    self.end_elements(siblings, parents)
            self.end_line()
        _, region, left_out, named, article = self.open[-1]
        if not left_out:
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
        if tag in EMPTY:
            return
        words = _words(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        roles = " ".join(v for k, v in attrs if v and k == "role").lower().split()
        kind = "main" if "main" in roles or "article" in roles else tag
        outer = self.regions[region].kind
        if tag in ASIDES:
            left_out, named = True, -1
        elif tag == "form" or tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(words):
            # An article in another one may be a comment on it; any other is more than its name.
            if named >= 0 and (kind not in ARTICLES or outer == "article"):
                self.named.append(_Named(named, is_form=tag == "form"))
                named = len(self.named) - 1
                left_out = left_out or named not in self.kept
        elif tag in REGIONS and kind not in ARTICLES and tag != "body" and not CONTENT_NAMES.isdisjoint(words):
            kind = "content"
        elif kind in ARTICLES and named > 0 and self.named[named].is_form:
            self.named[named].wraps_article = True
        if tag in REGIONS and not left_out and outer not in ARTICLES:
            self.regions.append(_Region(region, kind))
            region = len(self.regions) - 1
        article = article or named == 0 and tag in REGIONS and (kind in ARTICLES or kind == "content")
        self.open.append((tag, region, left_out, named, article))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.open[-1][2]
        if tag in BLOCKS:
            self.end_line()
        within = frozenset() if tag in TABLE else CELLS if tag in BLOCKS or tag in ASIDES else BLOCKS
        self.end_elements(frozenset([tag]), within)
        if tag in BLOCKS:
            self.end_line()

    def handle_data(self, data: str) -> None:
        _, region, left_out, named, article = self.open[-1]
        size = len(data.strip())
        if named >= 0 and "a" not in self.names:
            self.named[named].chars += size
            self.named[named].article += size * article
        if not left_out:
            self.parts.append(data)
            self.region = region
            self.regions[self.region].chars += size
            self.regions[self.region].linked += size * ("a" in self.names)


def _misnamed(named: list[_Named]) -> frozenset[int]:
    """Which elements named as asides hold most of the articles' text, or of the page's if it has no article."""
    for element in reversed(named[1:]):
        named[element.around].chars += element.chars
        named[element.around].article += element.article
    page = named[0]
    return frozenset(i for i, x in enumerate(named) if i and (
        x.wraps_article or x.article >= MOST * page.article if page.article else x.chars >= MOST * page.chars > 0))


def _read(html: str, kept: frozenset[int] = frozenset()) -> _Lines:
    if cut := UNFINISHED.search(html, html.rfind(">") + 1):
        html = html[:cut.start()]
    page = _Lines(kept)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def _content_regions(lines: list[tuple[str, int, int]]) -> set[int]:
    """Regions with a line whose smoothed text-to-tag ratio is in the upper of two clusters."""
    ratio = np.array([len(text) / tags for text, tags, _ in lines])
    regions = np.array([region for _, _, region in lines])
    total, weight = ratio.copy(), np.ones(len(ratio))
    for gap, share in enumerate(KERNEL, 1):
        near = (regions[gap:] == regions[:-gap]) * share  # a region's lines don't lend weight to the next one's
        total[gap:] += near * ratio[:-gap]
        total[:-gap] += near * ratio[gap:]
        weight[gap:] += near
        weight[:-gap] += near
    smooth = total / weight
    threshold = smooth.mean()
    while True:
        upper = smooth >= threshold
        centre = smooth[upper].mean() / 2 if upper.all() else (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if centre >= threshold - 1e-9:
            break
        threshold = centre
    return set(regions[smooth >= threshold].tolist())


def _articles(regions: list[_Region]) -> set[int]:
    """The page's article and main elements with text, but for those made of links, such as teasers."""
    return {i for i, r in enumerate(regions) if r.kind in ARTICLES and r.chars and 2 * r.linked <= r.chars}


def _with_nested(regions: list[_Region], content: set[int]) -> set[int]:
    """``content`` and the regions that belong to it, however short their lines are.

    These are all regions within one of ``content``, and what lies between two
    regions with content or beside one in a block named as content.  There and in
    the page's body, which may hold menus too, regions made of links stay out.
    """
    chars, linked = [r.chars for r in regions], [r.linked for r in regions]
    first, last = {}, {}  # the parts of a region that have content
    for i in range(len(regions) - 1, 0, -1):
        parent = regions[i].parent
        chars[parent] += chars[i]
        linked[parent] += linked[i]
        if i in content or i in first:
            first[parent] = i
            last.setdefault(parent, i)
    kept, whole = set(content), set()
    for i, region in enumerate(regions):
        parent = region.parent
        if parent in whole or i in content and region.kind != "body":
            whole.add(i)
        elif region.kind == "content" and i in first or i and 2 * linked[i] <= chars[i] and (
                parent in kept or first.get(parent, i) < i < last.get(parent, i)):
            kept.add(i)
    return kept | whole


def main_text(html: str | None) -> str:
    """The page's content lines, joined by line breaks."""
    page = _read(html or "")
    if kept := _misnamed(page.named):
        page = _read(html, kept)
    if not page.lines:
        return ""
    content = _articles(page.regions) or _with_nested(page.regions, _content_regions(page.lines))
    return "\n".join(text for text, _, region in page.lines if region in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``text`` of their whole ``html``, and ``n_chars`` of it.

    Text is read line by line, a line being what stands between the tags of
    block elements, with white space collapsed and character references
    decoded.  Menus, forms, scripts, adverts, comments and the like are known
    by element, class, id or role; a name alone removes neither an article nor
    an element with most of the text, and a form around an article or most of
    the text is no form but the page.  If the page has article or main elements
    with text, they are its content.  Otherwise those regions are kept that
    have a line with much text for its tags: the ratio is smoothed over
    the region's neighbouring lines and split into two clusters.  All lines of a kept region
    and of the regions in it stay, short ones too, in page order: an article
    keeps its tables, lists and sections.  A null or empty page, or one without
    content, gives an empty text.  Every row gives one row; clashing columns
    are replaced.
    """
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.drop("text", "n_chars").withColumn("text", F.pandas_udf(texts, "string")("html")) \
                .withColumn("n_chars", F.length("text").cast("long"))
