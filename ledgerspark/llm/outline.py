"""Parse an HTML page into text blocks and their enclosing containers."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest as _hash

# HTML tag categories: containers of other blocks, block-level elements and void elements.
# All other elements are inline. Raw text elements contain code or data rather than markup.
_CONTAINER_TAGS = set(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table td""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li
    ol p pre summary tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noframes"

# Elements implied on every page, and the open elements that each start tag implicitly closes.
_IMPLIED_TAGS = {"html", "head", "body"}
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = set("article body content entry main post story text".split())
# Class names containing these words describe an element's state or features, not its purpose.
_STATE_WORDS = set(
    "category closed enabled free has layout no open tag with without".split()
)

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGIT_BEFORE_LETTER = re.compile(r"[0-9][A-Za-z]")
_DIGIT = re.compile(r"[0-9]")
# Python limits the length of integer strings, so long numeric character references are truncated
# to their leading significant digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")


class ElementInfo(NamedTuple):
    """An element's classification and path segments.

    ``general`` is the ``step`` segment without class names or ids that contain a digit.
    """

    tag: str
    step: str
    general: str
    is_furniture: bool = False
    is_header: bool = False
    suggests_article: bool = False


@dataclass(slots=True, eq=False)
class Container:
    """An element containing the blocks in the index range ``[first, last)``.

    ``paths`` holds two hashes of the container path from the root. The specific hash uses each
    container's ``step``, plus the sibling position for bare tags. The general hash uses only the
    ``general`` segments. ``furniture`` is the boilerplate depth: the number of boilerplate elements
    (menus, ads, etc.) among this element and its ancestors.
    """

    kind: ElementInfo
    paths: tuple[int, int]
    parent: "Container | None"
    furniture: int
    first: int
    last: int = 0
    bare_children: int = 0

    def child(
        self, info: ElementInfo, boilerplate_depth: int, first_block: int
    ) -> "Container":
        is_bare = info.step == info.tag
        self.bare_children += is_bare
        segment = f"{info.tag}:{self.bare_children}" if is_bare else info.step
        paths = (
            _hash(segment, self.paths[0]) >> 1,
            _hash(info.general, self.paths[1]) >> 1,
        )
        return Container(info, paths, self, boilerplate_depth, first_block)


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    container: Container


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> ElementInfo:
    """Classify an element and build its path segment from its tag and classes (or else its id)."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names_by_attr = {"class": set(), "id": set(), "role": set()}
    words = set()
    for attribute, names in names_by_attr.items():
        for name in attrs.get(attribute, "").split():
            parts = {part.lower() for part in _NAME_WORD.findall(name)}
            if parts.isdisjoint(_STATE_WORDS):
                names.add(name)
                words |= set() if _DIGIT_BEFORE_LETTER.search(name) else parts
    selectors = [f".{name}" for name in names_by_attr["class"]] or [
        f"#{name}" for name in names_by_attr["id"]
    ]
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return ElementInfo(
        tag,
        tag + "".join(sorted(selectors)),
        tag
        + "".join(
            sorted(selector for selector in selectors if not _DIGIT.search(selector))
        ),
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS),
        tag == "header" or "header" in words,
        tag in ("article", "main") or not words.isdisjoint(_ARTICLE_WORDS),
    )


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    block: str
    furniture: int
    in_link: bool
    in_article: bool


@dataclass
class Outline:
    """The ``containers`` of a page, outermost first, and its ``blocks`` in document order."""

    containers: list[Container]
    blocks: list[Block] = field(default_factory=list)


class _OutlineParser:
    """Linear-time parser that tracks a stack of open elements and tolerates malformed HTML."""

    def __init__(self):
        body = Container(ElementInfo("body", "body", "body"), (0, 1), None, 0, 0)
        self.outline = Outline([body])
        self._open = [_OpenElement("body", body, "body", 0, False, False)]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._within = self._open[0]

    def text(self, text: str) -> None:
        current = self._open[-1]
        # Discard text in non-container boilerplate elements, which can never be the article.
        if current.furniture == current.container.furniture:
            self._pieces.append(
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text.strip()) if current.in_link else 0
            self._within = current

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                block_tag := self._open[-1].block
            ) == "p" or block_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.end(block_tag)
        elif tag == "br":
            self.text(" ")
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        _, container, block_tag, boilerplate_depth, in_link, in_article = self._open[-1]
        info = _classify_element(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        # A header is page-level unless it is inside an article or has an article keyword.
        is_page_header = info.is_header and not (in_article or info.suggests_article)
        boilerplate_depth += info.is_furniture or is_page_header
        if tag in _CONTAINER_TAGS:
            container = container.child(
                info, boilerplate_depth, len(self.outline.blocks)
            )
            self.outline.containers.append(container)
        block_tag = tag if tag in _BLOCK_TAGS else block_tag
        in_link = in_link or tag == "a"
        in_article = in_article or tag == "article"
        self._open.append(
            _OpenElement(
                tag, container, block_tag, boilerplate_depth, in_link, in_article
            )
        )
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags never close a block."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags.get(tag) and (
            tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            closed.container.last = len(self.outline.blocks)
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                element = self._within
                self.outline.blocks.append(
                    Block(text, link_chars, element.block, element.container)
                )
            self._pieces, self._link_chars = [], 0

    def finish(self) -> Outline:
        self.end_block()
        for element in self._open:
            element.container.last = len(self.outline.blocks)
        return self.outline


def outline(html: str) -> Outline:
    """Parse any string as HTML, decoding entities and collapsing whitespace within each block."""
    parser = _OutlineParser()
    leading_text, *parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(1, 5)), strict=True
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()
