"""Lenient, browser-style HTML parsing of a web page into containers and text blocks."""

import re
from html import unescape

from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("dl ol ul".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS | _LIST_TAGS).union(
    "address blockquote br caption dd details dialog dt fieldset figcaption figure hgroup hr li "
    "menu p pre summary table tbody tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Optional end tags: maps a start tag to (tags it implicitly closes, tags that stop the search).
_CELLS = ({"td", "th"}, {"table", "tr"})
_TERMS = ({"dd", "dt"}, {"dl"})
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "dd": _TERMS,
    "dt": _TERMS,
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": _CELLS,
    "th": _CELLS,
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Classes containing these words describe an element's state or topic rather than its role.
_STATE_CLASS_RE = re.compile(
    r"(?<![a-z])(?:and|category|has|is|no|tag|with|without)[-_]"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_RE = re.compile(
    rf"([^<]+)|<!--.*?(?:-->|\Z)|<({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|<[!?/][^>]*>?|(<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 256


class Element:
    """An HTML element with its subtree's text statistics and its range of the page's blocks."""

    unseen = in_link = in_main = in_article = False
    characters = linked = headed = links = first = end = 0
    score, weight = 0.0, 1

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = self.step = tag
        self.parent = parent
        self.furniture = tag in _BOILERPLATE_TAGS
        self.is_header = tag == "header"
        self.holds_title = tag == "h1"
        self.holds_main = tag == "main"
        self.is_main = tag in ("article", "main")
        self.block = self if tag in _BLOCK_TAGS else parent.block
        if parent is not None:
            self.unseen = parent.unseen or tag in _IGNORED_TAGS
            self.in_link = parent.in_link
            # Treat a nested article as a user comment, which is boilerplate.
            self.in_article = parent.in_article or parent.tag == "article"
            self.furniture |= self.in_article and tag == "article"
        if attributes:
            self._read(attributes)

    def _read(self, attributes: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        classes, element_id = sorted(attrs.get("class", "").split()), attrs.get(
            "id", ""
        )
        classes = [name for name in classes if not _STATE_CLASS_RE.search(name)]
        self.step = ".".join([self.tag, *(classes or element_id.split())])
        words = {
            word.lower()
            for word in _NAME_WORD_RE.findall(" ".join([*classes, element_id]))
        }
        matched_keywords = (
            set() if self.tag in _HEADING_TAGS else words & _BOILERPLATE_KEYWORDS
        )
        role = attrs.get("role", "").lower()
        self.furniture |= bool(matched_keywords) or role in _BOILERPLATE_ROLES
        self.is_header |= matched_keywords == {"header"}
        self.holds_main |= role == "main" or attrs.get("itemprop") == "articleBody"
        self.is_main |= self.holds_main
        self.unseen |= "hidden" in attrs or bool(
            _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        )
        if self.tag == "a" and "href" in attrs:
            self.in_link, self.links = True, 1

    @property
    def prose(self) -> int:
        """The number of characters outside links and headings."""
        return self.characters - self.linked - self.headed

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent is not None:
            ancestors.append(ancestors[-1].parent)
        return ancestors

    def path(self) -> str:
        """Return the path of container tags and classes from the body down to this element."""
        return ">".join(
            e.step for e in reversed(self.lineage()) if e.tag in _CONTAINER_TAGS
        )


class Page:
    """A parsed page whose ``containers`` are scored as candidates for the main content."""

    def __init__(self, html: str):
        self._body = Element("body", "", None)
        self._elements, self._open = [self._body], [self._body]
        self._blocks: list[tuple[Element, str]] = []
        self._parts: list[str] = []
        self._linked = 0
        for text, _, closing, tag, attributes, bracket in _TOKEN_RE.findall(html):
            if not tag:
                self._add_text(text or bracket)
            elif (tag := tag.lower()) not in ("body", "head", "html"):
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._end_block()
        self._close_from(0)
        self._mark_furniture()
        self._score()
        self.containers = [
            e for e in self._elements if e.tag in _CONTAINER_TAGS and not e.unseen
        ]

    def best_container(self) -> Element | None:
        """Return the top-scoring container, expanded to the full article, or None if no text."""
        best = max(self.containers, key=lambda container: container.score)
        if not best.score:
            return None
        selected = best
        for outer in [e for e in best.lineage()[1:] if e.tag in _CONTAINER_TAGS]:
            if selected.tag == "article":
                break
            if (
                outer.tag == "article"
                or not selected.holds_title
                and self._completes(outer, selected)
            ):
                selected = outer
        return selected

    def text(self, container: Element) -> str:
        """Return a container's text blocks in document order, one per line, without boilerplate.

        Headings in a header inside the container are kept because they are the article's title.
        """
        lines = []
        for element, text in self._blocks[container.first : container.end]:
            current, boilerplate = element, []
            while current is not container and current is not None:
                if current.furniture:
                    boilerplate.append(current)
                current = current.parent
            is_title = element.tag in _HEADING_TAGS and container is not self._body
            if not boilerplate or is_title and all(e.is_header for e in boilerplate):
                lines.append(text)
        return "\n".join(lines)

    def _completes(self, outer: Element, inner: Element) -> bool:
        """Return whether ``outer`` extends ``inner`` with same-class siblings or just a title."""
        if outer is self._body:
            return False
        children = [e for e in self.containers if e.parent is outer and e.score]
        same_class = [child for child in children if child.step == inner.step]
        if "." in inner.step and inner in same_class and len(same_class) > 1:
            return True
        extra_chars = (
            len(self.text(outer))
            - len(self.text(inner))
            - (outer.headed - inner.headed)
        )
        return outer.holds_title and extra_chars <= 0.1 * inner.characters + 2

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if text and not current.unseen:
            self._parts.append(text := unescape(text))
            self._linked += len(text) if current.in_link else 0

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self._open[-1].block
            self._blocks.append((block, text))
            link_chars = min(self._linked, len(text))
            block.characters += len(text)
            block.linked += link_chars
            block.headed += len(text) - link_chars if block.tag in _HEADING_TAGS else 0
            block.score += len(text) - link_chars
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._open[-1].block.tag == "p":
                self._close_nearest({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        if len(self._open) > _MAX_DEPTH:
            self._close_from(_MAX_DEPTH)
        element = Element(tag, attributes, self._open[-1])
        element.first = len(self._blocks)
        self._elements.append(element)
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close_nearest({tag})

    def _close_nearest(self, tags: set[str], stop_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return self._close_from(depth)
            if self._open[depth].tag in stop_tags:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            element.end = len(self._blocks)
            if (parent := element.parent) is not None:
                parent.characters += element.characters
                parent.linked += element.linked
                parent.headed += element.headed
                parent.links += element.links
                parent.holds_title |= element.holds_title
                parent.holds_main |= element.holds_main

    def _mark_furniture(self) -> None:
        """Flag link-dense elements as boilerplate and unflag misleadingly named content wrappers."""
        for element in self._elements[1:]:
            if element.furniture:
                has_most_prose = (
                    2 * element.prose > self._body.prose and not element.is_header
                )
                element.furniture = not (
                    element.holds_main or element.holds_title and has_most_prose
                )
            elif element.links > 1 and (
                element.tag in _CONTAINER_TAGS or element.tag in _LIST_TAGS
            ):
                is_link_dense = element.linked >= 0.8 * (
                    element.characters - element.headed
                )
                element.furniture = is_link_dense and element.prose < 4 * element.links

    def _score(self) -> None:
        """Score each container as its non-link text length plus half its child containers' scores.

        Sections count in full because they are parts of the same text. Boilerplate adds nothing to
        its parent, and its descendants score zero. Scores are boosted by main-content markup, and
        within the innermost element that has both the title and over 10% of the page's prose.
        """
        for element in reversed(self._elements[1:]):
            if not element.furniture:
                is_discounted = (
                    element.tag in _CONTAINER_TAGS and element.tag != "section"
                )
                element.parent.score += (
                    element.score / 2 if is_discounted else element.score
                )
        with_title = [
            e
            for e in self._elements
            if e.holds_title and 10 * e.prose > self._body.prose
        ]
        innermost = set(with_title) - {element.parent for element in with_title}
        for element in self._elements[1:]:
            parent = element.parent
            element.in_main = parent.in_main or element.is_main
            element.weight = 0 if element.furniture else parent.weight
            element.weight *= 3 if element in innermost else 1
            element.score *= element.weight * (2 if element.in_main else 1)
