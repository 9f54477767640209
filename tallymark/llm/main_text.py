"""Extract the main content of a web page by scoring its DOM tree.

Each text block is scored by length and comma count, and the score is propagated to its ancestors. A container's score
is discounted by its link density. The top-scoring container is kept, along with siblings that continue the article.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column

from tallymark.llm.corpus import map_column_blocks, text_or_empty

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dt dd figcaption caption summary address".split()
)
_TEXT_GROUP_TAGS = set(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr details".split()
)
_BOILERPLATE_TAGS = set("nav aside header footer form menu dialog fieldset".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _TEXT_GROUP_TAGS
    | _BOILERPLATE_TAGS
    | set("article main section div center td th".split())
)
_IGNORED_TAGS = set(
    "title noscript noframes noembed template svg canvas iframe object video audio".split()
)
_CONTROL_TAGS = set("button label select datalist".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search skip
    header masthead footer contentinfo copyright sidebar aside complementary widget widgets related recommended
    share sharing social tags comment comments reply replies respond discussion disqus
    cookie cookies consent gdpr notice alert alertdialog dialog disclaimer popup modal overlay
    newsletter subscribe signup login""".split()
)
_ARTICLE_WORDS = set("article content entry main post story body text".split())
# Boilerplate keywords that also match as substrings, as in "commentlist" or "adbox".
_BOILERPLATE_SUBSTRING = re.compile(
    r"comment(?!ar|at)|sidebar|footer|advert|cookie|newsletter|\bad(?=box|slot|unit|sby|sense)"
)
# Names like "has-sidebar", "comments-open" or "tag-social" describe an element's state or topic, not its role.
_MODIFIER_WORDS = set(
    "has with without no open closed enabled disabled tag category".split()
)
_COMMENTS_HEADING = re.compile(
    r"(?P<counted>\d+ (comments?|responses?|repl(y|ies))( (on|to) .*)?|comments \(\d+\)|leave a (comment|reply))"
    r"|((readers?'?|user) )?comments:?",
    re.IGNORECASE,
)

# Matches a comment, raw text element, tag or declaration. As in a browser, unterminated markup consumes the rest of
# the page. A match cannot fail once started, so parsing takes linear time even on adversarial input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|textarea)[\s/>].*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<closes>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# Eight digits already exceed the maximum code point, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",،、，"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
# A form with an <h1> and at least this many non-link characters is assumed to wrap the whole page.
_FORM_CHARS = 300


@dataclass(eq=False)
class _Element:
    """A DOM node. ``chars``, ``link_chars``, ``points`` and ``holds`` cover its subtree; ``score`` is propagated up."""

    tag: str
    parent: "_Element | None" = None
    classes: str | None = None
    words: frozenset[str] = frozenset()
    heading: str = ""
    children: list["_Element"] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    chars: int = 0
    link_chars: int = 0
    points: float = 0
    score: float = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_marked(self) -> bool:
        """Whether the tag or keywords mark this element as article content."""
        return self.tag in ("article", "main") or bool(self.words & _ARTICLE_WORDS)

    @property
    def is_text(self) -> bool:
        return self.tag in _PARAGRAPH_TAGS or self.tag in _TEXT_GROUP_TAGS


@dataclass
class _Block:
    element: _Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        return (
            min(len(self.text) / 25, 1)
            + min(len(self.text) / 100, 3)
            + sum(map(self.text.count, _COMMAS))
        )


def _tokenize_name(name: str) -> set[str]:
    return {
        *map(str.lower, _NAME_WORD.findall(name)),
        *_BOILERPLATE_SUBSTRING.findall(name.lower()),
    }


def _get_element_keywords(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return keywords for an element's role. Includes custom tag names; skips heading ids, which repeat the text."""
    keys = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    names = " ".join(attributes.get(key, "") for key in keys).split() + [tag] * (
        "-" in tag
    )
    keywords = frozenset(
        word
        for words in map(_tokenize_name, names)
        if not words & _MODIFIER_WORDS
        for word in words
    )
    return (
        keywords - {"header"}
        if tag in _HEADING_TAGS or tag in ("thead", "tr", "th")
        else keywords
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )


def _is_inline_boilerplate(tag: str, keywords: frozenset[str]) -> bool:
    if tag == "a":
        return bool(keywords & _ADVERT_WORDS)
    return (tag in ("span", "ins", "small") or "-" in tag) and bool(
        keywords & _BOILERPLATE_WORDS
    )


class _Page:
    """A parsed page: its block-level elements (parents first) and its visible text blocks in document order."""

    def __init__(self, html: str):
        self.elements = [_Element("body")]
        self.blocks = []
        # Stack of open tags, as (tag name, enclosing block element, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        position = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["closes"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            self.blocks.append(_Block(element, text, min(self._link_chars, len(text))))
            if element.tag in _HEADING_TAGS:
                element.heading = text
        self._pieces, self._link_chars = [], 0

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or raw_attributes.endswith("/")
            and tag != "a"
        ):
            return
        while tag in _BLOCK_TAGS and (
            (parent_tag := self._open[-1][1].tag) == "p"
            or parent_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close_through(parent_tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        keywords = (
            _get_element_keywords(tag, attributes)
            if attributes or "-" in tag
            else frozenset()
        )
        is_boilerplate = _is_inline_boilerplate(tag, keywords) and not (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        hides_text = (
            is_boilerplate
            or tag in _IGNORED_TAGS
            or tag in _CONTROL_TAGS
            or _is_hidden(attributes)
        )
        _, element, parent_hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            element = _Element(tag, element, attributes.get("class"), keywords)
            element.parent.children.append(element)
            self.elements.append(element)
        elif not (
            hides_text
            or self._open_tags[tag]
            or tag == "code"
            or tag == "a"
            and "href" in attributes
        ):
            # Plain formatting tags do not affect the text, so skip them and tolerate any incorrect nesting.
            return
        self._open.append((tag, element, parent_hidden or hides_text))
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(tag)
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            text = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#0\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0


def _accumulate_element_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    for element in elements:
        element.chars = element.link_chars = element.points = 0
        element.holds = set()
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
        block.element.points += block.points
    for element in reversed(elements[1:]):
        if element.chars and element.tag in ("h1", "main", "article"):
            element.holds.add(element.tag)
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.points += element.points
        element.parent.holds |= element.holds


def _has_boilerplate_name(element: _Element, page_points: float) -> bool:
    """Check for boilerplate keywords, except on sections named after their heading or wrappers after their sidebar."""
    if not (matched_keywords := element.words & _BOILERPLATE_WORDS):
        return False
    if (
        element.tag == "section"
        and element.children
        and matched_keywords != element.words
        and element.link_density < 0.3
    ):
        return element.words != _tokenize_name(element.children[0].heading)
    if matched_keywords == {"sidebar"}:
        non_sidebar = [
            child
            for child in element.children
            if child.tag != "aside" and "sidebar" not in child.words
        ]
        return (
            len(non_sidebar) == len(element.children)
            or sum(child.points for child in non_sidebar) <= page_points / 2
        )
    return True


def _is_boilerplate(element: _Element, page_points: float) -> bool:
    """Check whether tag, keywords or link density indicate boilerplate. Wrappers around the article are exempt."""
    if "main" in element.holds:
        return False
    if "h1" in element.holds and (
        element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
    ):
        is_long_form = (
            element.tag == "form" and element.chars - element.link_chars >= _FORM_CHARS
        )
        if (
            is_long_form
            or "article" in element.holds
            or element.points > page_points / 2
        ):
            return False
    is_link_list = (
        element.tag in ("ul", "ol", "div")
        and element.link_density > 0.8
        and "h1" not in element.holds
    )
    is_link_list = is_link_list and all(
        child.link_density > 0.5 for child in element.children if child.chars > 25
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or _has_boilerplate_name(element, page_points)
        or is_link_list
    )


def _find_comment_sections(siblings: list[_Element]) -> Iterator[_Element]:
    """Yield each reader comments heading and the siblings after it, up to the next heading of equal or higher rank.

    A heading with no comment count could also start an article section about comments, so it is treated as content
    when followed by a plain paragraph.
    """
    section_tag = None
    for element, next_sibling in zip(siblings, [*siblings[1:], None]):
        if element.heading and (section_tag is None or element.tag <= section_tag):
            match = element.tag != "h1" and _COMMENTS_HEADING.fullmatch(element.heading)
            is_article_section = next_sibling and next_sibling.tag in _PARAGRAPH_TAGS
            section_tag = (
                element.tag
                if match and (match["counted"] or not is_article_section)
                else None
            )
        if section_tag:
            yield element


def _collect_subtrees(
    elements: list[_Element], roots: Iterable[_Element]
) -> set[_Element]:
    collected = set(roots)
    for element in elements:
        if element.parent in collected:
            collected.add(element)
    return collected


def _remove_boilerplate(page: _Page) -> list[_Block]:
    elements = page.elements
    _accumulate_element_stats(elements, page.blocks)
    boilerplate = {
        element for element in elements if _is_boilerplate(element, elements[0].points)
    }
    article_elements = _collect_subtrees(
        elements, (element for element in elements if element.tag == "article")
    )
    # In the article's own headers, keep the headings but drop the bylines.
    article_headers = {
        element
        for element in boilerplate
        if {element.tag, *element.words} & _BOILERPLATE_WORDS == {"header"}
        and (element.parent.is_marked or element.parent in article_elements)
    }
    boilerplate -= article_headers
    for heading_parent in {element.parent for element in elements if element.heading}:
        boilerplate.update(_find_comment_sections(heading_parent.children))
    bylines = {
        element
        for element in _collect_subtrees(elements, article_headers)
        if element.tag not in _HEADING_TAGS
    }
    dropped = _collect_subtrees(elements, boilerplate) | bylines
    return [block for block in page.blocks if block.element not in dropped]


def _propagate_score(block: _Block, containers: dict[_Element, _Element]) -> None:
    """Add a block's points to its ancestors. A text-only element counts as a paragraph unless marked as the article."""
    element, points = block.element, block.points
    is_container = element.children or not element.parent or element.is_marked
    ancestor = containers[element if is_container else element.parent]
    for weight in _ANCESTOR_WEIGHTS:
        ancestor.score += weight * points
        if not ancestor.parent:
            break
        ancestor = containers[ancestor.parent]


def _score_container(element: _Element, headline_tag: str) -> float:
    """Return the score discounted by link density. Article markup boosts it, especially together with the headline."""
    has_headline = any(
        child.tag == headline_tag and 0 < child.chars < element.chars
        for child in element.children
    )
    bonus = (
        25 if element.tag == "article" and "h1" in element.holds else 3 * has_headline
    )
    return (element.score * (1 + element.is_marked + has_headline) + bonus) * (
        1 - element.link_density
    )


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Check whether a sibling continues the article.

    A container with its own headline is usually complete, so only similar siblings can continue it.
    """
    if sibling.link_density > 0.5 or not sibling.chars:
        return False
    has_high_score = sibling.score * (1 - sibling.link_density) >= max(
        _SIBLING_SHARE * best.score, _SIBLING_POINTS
    )
    if best.tag in ("article", "main"):
        return (
            sibling.tag == best.tag
            and has_high_score
            or sibling.tag == "h1"
            and "h1" not in best.holds
        )
    if (sibling.tag, sibling.classes) == (best.tag, best.classes) and (
        best.classes or best.tag == "section"
    ):
        return True
    if "h1" in best.holds:
        return (
            has_high_score and sum(child.tag == "p" for child in sibling.children) > 1
        )
    return has_high_score or sibling.is_text or "h1" in sibling.holds


def _select_article_elements(
    elements: list[_Element], blocks: list[_Block]
) -> list[_Element]:
    """Return the best container, expanded to its enclosing article or bare wrappers, and siblings that continue it."""
    _accumulate_element_stats(elements, blocks)
    containers, articles = {}, {}
    for element in elements:
        containers[element] = containers[element.parent] if element.is_text else element
        articles[element] = (
            element if element.tag == "article" else articles.get(element.parent)
        )
    for block in blocks:
        _propagate_score(block, containers)
    headline_tag = min(
        _HEADING_TAGS & {block.element.tag for block in blocks}, default="h1"
    )
    best = max(elements, key=lambda element: _score_container(element, headline_tag))
    best = articles[best] or best
    while (
        best.parent
        and best.parent.chars == best.chars
        and best.tag not in ("article", "main")
    ):
        best.parent.score = best.score
        best = best.parent
    siblings = best.parent.children if best.parent else []
    return [
        best,
        *(sibling for sibling in siblings if _is_article_continuation(sibling, best)),
    ]


def extract(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(html)
    blocks = _remove_boilerplate(page)
    article_elements = _collect_subtrees(
        page.elements, _select_article_elements(page.elements, blocks)
    )
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )


def _extract_batch(pages: pa.Array) -> tuple:
    return ([extract(html) for html in pages.to_pylist()],)


def extract_main_text(html: str | Column = "html") -> Column:
    """Extract article text from full pages, removing markup, menus, headers, footers, sidebars, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; ``<br>`` ends a block. Unclosed and unmatched tags are tolerated at any depth. Returns an empty
    string if the page is null, empty or has no article. Rows are processed independently, so duplicate rows and empty
    input are supported. Other columns are unaffected, and no shuffle is required.
    """
    return map_column_blocks(text_or_empty(html), _extract_batch, "text string")["text"]
