"""Parse a web page into text blocks and scored containers. Tolerates any malformed HTML."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import Enum
from functools import lru_cache
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_PART_PATTERN = re.compile(r"\d[^\W_]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that describe a page's state or topic rather than the element's purpose.
_MODIFIER_PATTERN = re.compile(r"(?:has|no|with|is|tag|category|author|lang)[-_]")

_CONTAINER_TAGS = frozenset("article div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MENU_LINK_DENSITY = 0.7


class _Role(Enum):
    PLAIN = "nothing speaks against it"
    HEADER = "chrome, unless it is inside the article"
    SUSPECT = "chrome, unless the article is inside it"
    CHROME = "never part of the article"


@lru_cache(maxsize=4096)
def _classify_element(tag: str, classes: str, name: str) -> tuple[str, _Role]:
    """Return an element's path step (numbers masked) and its role based on tag, classes and id."""
    class_names = [
        token for token in classes.split() if not _MODIFIER_PATTERN.match(token)
    ]
    step = ".".join(
        [
            tag,
            *sorted({_NUMBERED_PART_PATTERN.sub("#", token) for token in class_names}),
        ]
    )
    words = {
        part.lower()
        for part in _NAME_PART_PATTERN.findall(" ".join([*class_names, name]))
    }
    if tag in _BOILERPLATE_TAGS:
        return step, _Role.CHROME
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return step, _Role.SUSPECT
    is_header = (tag == "header" or "header" in words) and not words & _ARTICLE_WORDS
    return step, _Role.HEADER if is_header else _Role.PLAIN


def _parse_tag(tag: str, attributes: str) -> tuple[str, _Role]:
    if not attributes:
        return _classify_element(tag, "", "")
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading and anchor ids: they mirror the element's text rather than its purpose.
    element_id = (
        values.get("id", "")
        if tag in _CONTAINER_TAGS or tag in ("ol", "p", "ul")
        else ""
    )
    step, role = _classify_element(tag, values.get("class", ""), element_id)
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return step, (
        _Role.CHROME if is_hidden or values.get("role") in _BOILERPLATE_ROLES else role
    )


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM node. ``block`` and ``container`` are the nearest ancestor-or-self of each type."""

    tag: str
    step: str
    role: _Role
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    prose: int = 0
    linked: int = 0
    links: int = 0
    has_headline: bool = False
    has_main: bool = False
    is_dropped: bool = False


class _PageParser:
    """Parses HTML into elements and text blocks. Each block is a list of (element, text) pairs."""

    def __init__(self, html: str):
        root = _Element("body", "body", _Role.PLAIN)
        root.block = root.container = root
        self.elements, self.blocks = [root], [[]]
        self._stack = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)

        parts = _MARKUP_PATTERN.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag:
                tag = tag.lower()
                if tag in _BLOCK_TAGS and self.blocks[-1]:
                    self.blocks.append([])
                if slash:
                    self._close(tag)
                elif tag not in _NO_CONTENT_TAGS and not (
                    tag == "svg" and attributes.endswith("/")
                ):
                    self._open(tag, attributes)
        self._add_text(parts[-1])

    def _add_text(self, text: str) -> None:
        element, text = self._stack[-1], unescape(text)
        self.blocks[-1].append((element, text))
        if self._depths["a"]:
            element.linked += len(text.strip())
        else:
            element.prose += len(text.strip())

    def _is_inside(self, tag: str, other_tag: str) -> bool:
        return bool(self._depths[tag] or self._depths[other_tag])

    def _role_here(self, tag: str, role: _Role) -> _Role:
        """Adjust a tag's default role based on its open ancestors."""
        if role is _Role.PLAIN:
            return (
                _Role.SUSPECT if tag == "article" and self._depths["article"] else role
            )
        if role is _Role.HEADER:
            return _Role.PLAIN if self._is_inside("article", "main") else _Role.SUSPECT
        # Syntax highlighting uses classes such as "comment", and a quote's footer cites its source.
        is_code = (
            role is _Role.SUSPECT and tag == "span" and self._is_inside("pre", "code")
        )
        is_citation = tag == "footer" and self._stack[-1].tag in (
            "blockquote",
            "figure",
        )
        return _Role.PLAIN if is_code or is_citation else role

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        step, role = _parse_tag(tag, attributes)
        parent = self._stack[-1]
        element = _Element(tag, step, self._role_here(tag, role), parent)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)
        self.elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline tag closes blocks only if it is CHROME."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        element = self._stack[depth]
        if (
            tag in _BLOCK_TAGS
            or element.role is _Role.CHROME
            or element.block is self._stack[-1].block
        ):
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()


def _drop_boilerplate(elements: list[_Element]) -> None:
    for element in elements[:0:-1]:
        element.has_headline |= element.tag == "h1"
        is_main_article = element.tag == "article" and element.has_headline
        element.has_main |= element.tag == "main" or is_main_article
        if element.role is not _Role.CHROME:
            parent = element.parent
            parent.prose += element.prose
            parent.linked += element.linked
            parent.links += element.links + (element.tag == "a")
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main

    for element in elements[1:]:
        if element.parent.is_dropped or element.role is _Role.CHROME:
            element.is_dropped = True
        elif element.role is _Role.SUSPECT:
            has_article = element.has_headline and 2 * element.prose > elements[0].prose
            element.is_dropped = not (
                element.has_main or has_article and element.tag != "header"
            )
        elif element.links > 1 and element.tag in (
            "div",
            "ol",
            "section",
            "table",
            "ul",
        ):
            is_menu = element.linked > _MENU_LINK_DENSITY * (
                element.linked + element.prose
            )
            element.is_dropped = is_menu and not (
                element.has_main or element.has_headline
            )


class Page:
    """A parsed page with boilerplate removed. A path lists the steps from root to container."""

    def __init__(self, html: str):
        parser = _PageParser(html)
        _drop_boilerplate(parser.elements)
        self._containers = [
            e for e in parser.elements if e.container is e and not e.is_dropped
        ]
        self._blocks: list[tuple[_Element, str]] = []
        for fragments in parser.blocks:
            if words := "".join(
                [text for node, text in fragments if not node.is_dropped]
            ).split():
                self._blocks.append((fragments[0][0].block, " ".join(words)))
        self._scores = self._score()

    def _score(self) -> dict[_Element, float]:
        """Score each container as its own text length plus half of its child containers' scores.

        An <article> gives all children full weight. Any other non-root container that holds an
        <h1> gives full weight to its highest-scoring child.
        """
        scores = dict.fromkeys(reversed(self._containers), 0.0)
        child_scores: dict[_Element, list[float]] = defaultdict(list)
        headline_containers = {
            block.container for block, _ in self._blocks if block.tag == "h1"
        }
        for block, text in self._blocks:
            scores[block.container] += len(text)
        for container in scores:
            scores[container] += sum(child_scores[container]) / (
                1 if container.tag == "article" else 2
            )
            if container.parent:
                if container in headline_containers and container.tag != "article":
                    scores[container] += max(child_scores[container], default=0) / 2
                child_scores[container.parent.container].append(scores[container])
        return scores

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if the page has no text."""
        container = max(self._scores, key=self._scores.get)
        steps = [container.step]
        while container.parent:
            container = container.parent.container
            steps.append(container.step)
        return " ".join(reversed(steps)) if self._blocks else None

    def text_at(self, path: str) -> str:
        """Return the text of all containers matching ``path``.

        If they contain no <h1>, the nearest preceding one is prepended.
        """
        steps = path.split(" ")
        match_depths = {self._containers[0]: 1}
        for container in self._containers[1:]:
            depth = match_depths.get(container.parent.container)
            if depth == len(steps) or depth and container.step == steps[depth]:
                match_depths[container] = min(depth + 1, len(steps))

        blocks = self._blocks
        selected = [
            i
            for i, (b, _) in enumerate(blocks)
            if match_depths.get(b.container) == len(steps)
        ]
        if selected and not any(blocks[i][0].tag == "h1" for i in selected):
            selected[:0] = [i for i in range(selected[0]) if blocks[i][0].tag == "h1"][
                -1:
            ]
        return "\n".join([blocks[i][1] for i in selected])
