"""Main text of web pages by tree scoring.

Every block of text passes points for its length and commas to the elements
around it, fewer the farther away they are, discounted by the share of its text
that is links. The element with the most points is the article's container; it
is kept with those siblings that score well or are its titles, lists or
paragraphs. Elements
that by their tag, role or class hold menus, adverts, forms, comments and the
like are left out beforehand, unless the article itself stands in them: a page's
wrapper may be named after the sidebar that it also holds.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import text_blocks, widened

ship_by_value(__name__)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no markup; it ends only at their own end tag.
_RAW = frozenset("script style title textarea noscript iframe template svg math".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_CONTAINERS = frozenset("article blockquote body div html main section td".split())
# Elements that an opening tag of the same group ends, and the elements that shield them.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_ENDS = {tag: (frozenset(ended.split()), frozenset(shield.split())) for tag, (ended, shield) in _ENDS.items()}
_P = (frozenset(["p"]), frozenset("article aside blockquote body div main section table td".split()))

_TITLES = frozenset("h1 h2 h3 h4 h5 h6".split())
# Parts of an article that may stand beside its container.
_BESIDE = frozenset("ul ol dl table figure pre blockquote".split())

_LEFT_OUT = frozenset("head nav footer aside form button select dialog object canvas menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
# Words in class and id that mark parts around an article.
_AROUND = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|comments?|disqus|respond|replies|cookies?|consent|gdpr|notices?"
    r"|newsletter|subscri\w*|share|sharing|social|related|recommended|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer"
    r"|masthead|popup|modal|overlay|login|signup|search|widget|toolbar|skip)(?![a-z])"
)


# Names that say what an element also holds, or that it lacks it.
_HOLDS = re.compile(r"(?:has|have|with|without|no)[-_]")
# Parts that are never a wrapper of the article, however much text they have.
_NOTICE = re.compile(r"(?<![a-z])(?:cookies?|consent|gdpr|popup|modal|login|signup)(?![a-z])")


def _left_out(tag: str, attributes: str, in_article: bool) -> float | None:
    """None for an element to keep; else the share of its text to weigh against the rest of the page before it goes."""
    if tag in _LEFT_OUT or tag == "header" and not in_article:
        return 0.1 if tag == "form" else 0.0
    if not attributes or tag in ("body", "html", "main"):
        return None
    if _HIDDEN.search(_ATTRIBUTE.sub(" ", attributes)):
        return 0.0
    shares = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "role" and value in _ROLES or name == "aria-hidden" and value == "true":
            return 0.0
        # Headings and paragraphs are text, and their ids are anchors; so are most ids in an article.
        if name == "class" and tag not in _TITLES or name == "id" and tag not in _TITLES and tag != "p":
            for word in value.split():
                if name == "id" and in_article and not _AROUND.fullmatch(word):
                    continue
                if _AROUND.search(word) or not in_article and re.search(r"(?<![a-z])header(?![a-z])", word):
                    shares.append(1.0 if _HOLDS.match(word) else 0.0 if _NOTICE.search(word) else 0.1)
    return min(shares, default=None)


class _Page:
    """The elements of a page in the order they open, and its pieces of text."""

    def __init__(self, page: str):
        self.tags, self.parents, self.ends = ["html"], [-1], [0]
        self.pieces: list[tuple[int, str]] = []  # element, text
        self.open = [0]
        self.out: dict[int, float] = {}  # elements to leave out with all they hold, as ``_left_out`` weighs them
        at = 0
        while at < len(page):
            tag = _TAG.search(page, at)
            begin = tag.start() if tag else len(page)
            if begin > at:
                self.pieces.append((self.open[-1], page[at:begin]))
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if tag[1]:
                self._close(frozenset([name]), frozenset())
            elif name in _RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name in _VOID:
                if name in ("br", "hr"):
                    self.pieces.append((self.open[-1], " "))
            else:
                if name not in _INLINE:
                    self._close(*_ENDS.get(name, _P))
                in_article = any(self.tags[k] in ("article", "main") for k in self.open)
                self.tags.append(name)
                self.parents.append(self.open[-1])
                self.ends.append(0)
                self.open.append(len(self.tags) - 1)
                if (share := _left_out(name, tag[3], in_article)) is not None:
                    self.out[self.open[-1]] = share
        while self.open:
            self.ends[self.open.pop()] = len(self.tags)
        if self.out:
            self._leave_out()

    def _leave_out(self) -> None:
        """Drop the text of elements in ``out``, but for those that hold the article."""
        count = len(self.tags)
        linked, sizes = [False] * count, [0] * count
        for k in range(1, count):
            linked[k] = self.tags[k] == "a" or linked[self.parents[k]]
        for element, text in self.pieces:
            if not linked[element]:
                sizes[element] += len(text.strip())
        # Text in each element, without that of elements in it that are to be left out.
        for k in range(count - 1, 0, -1):
            if k not in self.out:
                sizes[self.parents[k]] += sizes[k]
        rest = sizes[0]

        def keep(element: int) -> int:
            kept = 0
            while element > 0:
                if self.out.pop(element, None) is not None:
                    kept += sizes[element]
                element = self.parents[element]
            return kept

        articles = [k for k in range(1, count) if self.tags[k] in ("article", "main") and k not in self.out and sizes[k]]
        if articles:
            longest = max(articles, key=lambda k: (self.tags[k] == "main", sizes[k]))
            if self.tags[longest] == "main" or sizes[longest] > rest:
                rest += keep(longest)
        if self.out:
            wrapper = max(self.out, key=lambda k: self.out[k] * sizes[k])
            if self.out[wrapper] * sizes[wrapper] > rest:
                keep(wrapper)
        gone = [False] * count
        for k in range(1, count):
            gone[k] = k in self.out or gone[self.parents[k]]
        self.pieces = [(element, text) for element, text in self.pieces if not gone[element]]

    def _close(self, ended: frozenset[str], shield: frozenset[str]) -> None:
        """End the innermost open element of these tags, and all inside it, unless a shielding one comes first."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in ended:
                for element in self.open[k:]:
                    self.ends[element] = len(self.tags)
                del self.open[k:]
                return
            if tag in shield:
                return

    def blocks(self) -> list[tuple[int, str, int]]:
        """Texts between block boundaries with their block element and the characters that are links."""
        found: list[tuple[int, str, int]] = []
        texts: list[str] = []
        links, current, last = 0, -1, -1
        for element, text in [*self.pieces, (-1, "")]:
            block, link = element, False
            while block > 0 and self.tags[block] in _INLINE:
                link = link or self.tags[block] == "a"
                block = self.parents[block]
            # A block element that opened in between also ends the text.
            if block != current or any(self.tags[k] not in _INLINE for k in range(last + 1, element + 1)):
                if joined := " ".join(html.unescape("".join(texts)).split()):
                    found.append((current, joined, links))
                texts, links, current = [], 0, block
            texts.append(text)
            links += len(text) if link else 0
            last = max(last, element)
        return found


def extract_main_text(page: str | None) -> str:
    """The article's text: white space is single spaces, blocks are joined by a space."""
    if not page:
        return ""
    tree = _Page(page)
    blocks = tree.blocks()
    if not blocks:
        return ""
    points, chars, linked = {}, {}, {}
    for block, text, links in blocks:
        share = max(0.0, 1 - links / len(text))
        own = (text.count(",") + min(len(text) / 100, 3)) * share
        element = block if tree.tags[block] in _CONTAINERS else tree.parents[block]
        distance = 1.0
        while element >= 0:
            points[element] = points.get(element, 0) + own / distance
            chars[element] = chars.get(element, 0) + len(text)
            linked[element] = linked.get(element, 0) + links
            element, distance = tree.parents[element], distance * 2
    score = {k: v * max(0.0, 1 - linked[k] / chars[k]) for k, v in points.items()}
    best = max(score, key=lambda k: (score[k], -k))
    # An article element holds the whole article, whichever part of it scores best.
    above = best
    while above > 0:
        if tree.tags[above] == "article":
            best = above
        above = tree.parents[above]
    kept = [best]
    if tree.tags[best] != "article":
        for k in range(1, len(tree.tags)):
            if tree.parents[k] == tree.parents[best] and k != best:
                listed = tree.tags[k] in _BESIDE and linked.get(k, 1) < 0.25 * chars.get(k, 0)
                if listed or score.get(k, 0) >= 0.2 * score[best]:
                    kept.append(k)
        for block, text, links in blocks:
            own = tree.tags[block] == "p" or tree.tags[block] in _TITLES
            if own and tree.parents[block] == tree.parents[best] and links < 0.25 * len(text):
                kept.append(block)
    return " ".join(text for block, text, _ in blocks if any(k <= block < tree.ends[k] for k in kept))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` without html but with ``text``, its main text, and ``n_chars``, the text's code points.

    A null, empty or textless page has an empty text. Broken and cut-off
    markup is read as far as it goes. Pages are independent, so repeated rows
    and null ids change nothing; columns named like a result are replaced.
    """
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]

    def extract(batches):
        for batch in text_blocks(batches, "html"):
            texts = [extract_main_text(page) for page in batch.column("html").to_pylist()]
            columns = [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    return pages.mapInArrow(extract, widened(pages.drop("html").schema, text="string", n_chars="long"))
