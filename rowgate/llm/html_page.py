"""Parse a web page into an element tree, detect boilerplate and content, and compute element paths.

The parser is non-recursive and tolerates unclosed, unmatched and truncated tags.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from string import digits

import xxhash

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?P<grid>\bcol-[a-z-]*\d+)|\d{3,}|(?<=[-_])\d+")

# Tags grouped by HTML parsing behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article center div form main section td".split())
_BLOCK_TAGS = (_HEADING_TAGS | _CONTAINER_TAGS).union(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"br"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"})

# Tags and class, id or role keywords used to classify an element as boilerplate or content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad adbox ads adsbygoogle adslot adunit alert alertdialog aside complementary consent
    contentinfo copyright dialog disclaimer disqus foot gdpr login masthead modal nav notice pager
    pagination popup promo rail recommended related replies reply respond share sharing side sidenav
    signup social subnav subscribe toolbar topbar topnav widget""".split()
)
_BOILERPLATE_STEMS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|navbar|navigation|newsletter"
    "|sidebar|sponsor"
)
_CONTENT_WORDS = set("article content entry main post story".split())
_MODIFIER_WORDS = set("category has no tag with without".split())

# A container propagates this fraction of its subtree's best score, so a parent outscores its
# children by combining several of them.
_SCORE_PROPAGATION_FACTOR = 0.6
_ARTICLE_BONUS = 3.0
_HEADLINE_BONUS = 2.4
_NAME_BONUS = 1.3
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` hashes the tags and normalized names from the root down to it."""

    tag: str
    parent: "Element | None" = None
    name: str = ""
    path: int = 0
    first_run: int = 0
    end_run: int = 0
    in_link: bool = False
    in_content: bool = False
    in_furniture: bool = False
    in_headline_box: bool = False
    is_named_content: bool = False
    is_suspect: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    has_main: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    score: float = 0.0
    best_inside: float = 0.0
    bonus: float = 1.0

    @property
    def step(self) -> str:
        """The path segment: tag and name, with page-specific serial numbers replaced by ``#``."""
        if not self.name:
            return self.tag
        return f"{self.tag}.{_SERIAL_NUMBER.sub(lambda match: match['grid'] or '#', self.name)}"

    @property
    def is_container(self) -> bool:
        """Whether the element could contain a whole article. An unnamed section is only a part."""
        return (
            not self.parent
            or self.tag in _CONTAINER_TAGS
            and (self.tag, self.name) != ("section", "")
        )

    def readable_path(self) -> str:
        """Return the path as a string, such as ``body>div.post-#>article``."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return ">".join(reversed(segments))


class Page:
    """A parsed page. ``containers`` lists those with non-boilerplate text, by descending score."""

    def __init__(self, html: str) -> None:
        self._elements = [Element("body")]
        self._open = self._elements[:]
        self._open_blocks = [0]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        # Text runs paired with their elements. None marks a block boundary.
        self._runs: list[tuple[Element, str] | None] = []
        self._read(html)
        self._elements[0].end_run = len(self._runs)
        self._close_from(1)
        self._score()
        candidates = [
            e
            for e in self._elements
            if e.is_container and e.chars and not e.is_furniture
        ]
        self.containers = sorted(candidates, key=lambda element: -element.score)

    def text(self, container: Element) -> str:
        """Extract a container's non-boilerplate text, one block per line.

        For a named container or an article, siblings with the same tag and name are included.
        """
        include_siblings = container.name or container.tag == "article"
        matching_elements = [
            other
            for other in self._elements
            if other is container
            or include_siblings
            and (other.parent, other.tag, other.name)
            == (container.parent, container.tag, container.name)
        ]
        blocks: list[list[str]] = [[]]
        for element in matching_elements:
            for run in [None, *self._runs[element.first_run : element.end_run]]:
                if run is None:
                    blocks.append([])
                elif not run[0].is_furniture:
                    blocks[-1].append(unescape(run[1]))
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _read(self, html: str) -> None:
        pos = 1 if html.startswith("\N{BYTE ORDER MARK}") else 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if tag in (None, "html", "head", "body"):
                continue
            if is_end_tag:
                self._end(tag)
            elif tag in _NON_TEXT_END_PATTERNS:
                if not attributes.endswith("/"):
                    pos = _NON_TEXT_END_PATTERNS[tag].search(html, pos).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.in_headline_box:
            self._runs.append((element, text))
            num_chars = len(text.strip())
            element.chars += num_chars
            if element.in_link:
                element.link_chars += num_chars
            else:
                element.score += num_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _CLOSED_BY.get(self._open[self._open_blocks[-1]].tag, ()):
                self._close_from(self._open_blocks[-1])
            self._runs.append(None)
        elif tag == "a":
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        element = _create_element(tag, attributes, self._open[-1])
        element.first_run = len(self._runs)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(len(self._open))
        self._open_at[tag].append(len(self._open))
        self._open.append(element)
        self._elements.append(element)

    def _end(self, tag: str) -> None:
        depths = self._open_at[tag]
        closes_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == "a"
        if depths and (closes_blocks or depths[-1] > self._open_blocks[-1]):
            self._close_from(depths[-1])
        if tag in _BLOCK_TAGS:
            self._runs.append(None)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end_run = len(self._runs)
            self._open_at[element.tag].pop()
            if element.tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self._runs.append(None)

    def _score(self) -> None:
        """Aggregate non-boilerplate scores bottom-up, then propagate boilerplate flags top-down."""
        page_chars = sum(
            element.chars - element.link_chars for element in self._elements
        )
        headlines = (e for e in self._elements if e.has_headline and not e.in_furniture)
        headline_tag = "h1" if any(headlines) else "h2"
        for element in self._elements[:0:-1]:
            if element.tag == headline_tag:
                element.bonus = _HEADLINE_BONUS
            # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
            is_wrapper = (
                element.has_main
                or element.has_headline
                and 2 * element.chars > page_chars
            )
            is_menu = (
                element.links >= _MENU_LINKS
                and element.link_chars > _MENU_LINK_SHARE * element.chars
                and not (
                    element.has_headline or element.in_content and element.tag == "p"
                )
            )
            element.is_furniture |= (element.is_suspect or is_menu) and not is_wrapper
            if element.is_furniture:
                continue
            parent = element.parent
            if element.is_container:
                element.best_inside = max(element.best_inside, element.score)
                parent.score += _SCORE_PROPAGATION_FACTOR * element.best_inside
                element.score *= element.bonus * (
                    _NAME_BONUS if element.is_named_content else 1
                )
            else:
                parent.score += element.score
                parent.bonus = max(parent.bonus, element.bonus)
            parent.best_inside = max(parent.best_inside, element.best_inside)
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main
        for element in self._elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    """Create an element and classify it from its tag and attributes."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = sorted(values.get("class", "").split())
    words = set()
    for label in filter(None, [*classes, values.get("id"), values.get("role")]):
        for word in map(str.lower, _NAME_WORD.findall(label)):
            if word in _MODIFIER_WORDS:
                break
            words.add(word.rstrip(digits))
    if tag in _HEADING_TAGS:
        # A heading's id repeats its text, so it does not indicate the element's purpose.
        words = words if classes else set()

    element = Element(tag, parent, name=".".join(classes) or values.get("id", ""))
    element.path = xxhash.xxh3_64_intdigest(element.step.encode(), parent.path) >> 1
    element.links = int(tag == "a" and "href" in values)
    element.in_link = parent.in_link or bool(element.links)
    element.has_headline = tag == "h1"
    element.has_main = tag == "main" or values.get("role") == "main"
    element.is_named_content = element.has_main or not words.isdisjoint(_CONTENT_WORDS)
    element.in_content = (
        parent.in_content or element.is_named_content or tag == "article"
    )
    element.in_furniture = parent.in_furniture or parent.is_furniture
    element.bonus = _ARTICLE_BONUS if tag == "article" else 1.0
    # Keep only the headings of an article header. A page header is boilerplate.
    is_header = (tag == "header" or "header" in words) and tag not in _HEADING_TAGS | {
        "tr",
        "th",
    }
    element.in_headline_box = (
        parent.in_headline_box or is_header
    ) and tag not in _HEADING_TAGS
    element.is_suspect = tag == "form" or any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(word) for word in words
    )
    element.is_furniture = (
        tag in _BOILERPLATE_TAGS
        or (is_header and not parent.in_content)
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(values.get("style", "")))
    )
    return element
