"""Parse a web page into a flat list of text blocks with features for boilerplate classification."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

BLOCK_SCHEMA = (
    "struct<text: string, n_words: int, link_density: double, is_heading: boolean, is_boxed: boolean,"
    " is_before_headline: boolean, furniture: int, article: int>"
)

# Values of ``furniture``: how strongly the markup suggests that a block is boilerplate.
NO_HINT, WEAK_HINT, STRONG_HINT = range(3)
# Values of ``article``: outside the marked article, on a page with no article markup, or inside the article.
OUTSIDE, UNMARKED, INSIDE = range(3)
# Thresholds as fractions of the page's prose words, which exclude headings and links.
_MINOR_SHARE, _NEARLY_ALL = 0.1, 0.95

# HTML elements grouped by how they affect text flow.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags and class, id or role tokens that identify the sections of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)
_OUTER_BOILERPLATE_NAMES = _BOILERPLATE_NAMES | {"header"}
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Layout-only tokens are ignored. Any other extra token, as in "social-security", may mean the name is a topic.
_LAYOUT_NAMES = frozenset(
    """area bar block body bottom box button buttons container inner item left links list media page primary right
    section site slot text top unit widget wrap wrapper""".split()
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# As in a browser, unterminated markup extends to the end of the page, which keeps matching linear in time.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(iframe|noembed|noframes|noscript|script|style|textarea|title)[\s>].*?(?:</\1\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")


@dataclass
class _HintSpan:
    """The block range ``[start, end)`` covered by an element with a boilerplate hint."""

    strength: int
    start: int
    end: int = 0

    def part_of(self, prefix_sums: list[float]) -> float:
        """Return the sum over this span, given the page's prefix sums."""
        return prefix_sums[self.end] - prefix_sums[self.start]


@dataclass
class _TextBuffer:
    """The buffered text of the current block and the number of its characters inside links."""

    parts: list[str] = field(default_factory=list)
    n_linked: int = 0


class _Element(NamedTuple):
    """An open element and the state it inherits or sets. ``is_inset`` flags inline boilerplate."""

    tag: str = ""
    mark: _HintSpan | None = None
    block_tag: str = ""
    in_article: bool = False
    is_inset: bool = False
    is_link: bool = False
    is_unread: bool = False


def parse_text_blocks(html: str) -> list[dict]:
    """Return the non-empty blocks in page order, with character references decoded and whitespace collapsed."""
    html, page, pos = _OVERLONG_CHAR_REF.sub("&#0", html), _PageState(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            page.add_text(html[pos : markup.start()])
        if markup["end"]:
            page.close(markup["tag"].lower())
        elif markup["tag"]:
            page.open(markup["tag"].lower(), markup["attributes"])
        pos = markup.end()
    page.add_text(html[pos:])
    page.finish()
    return _resolve_page_hints(page.blocks, page.marks)


def _get_element_hints(
    tag: str, attributes: dict[str, str], in_article: bool
) -> tuple[int, bool]:
    """Return an element's boilerplate hint strength and whether it is marked as the article."""
    labels = (
        []
        if tag in ("html", "body")
        else [attributes.get(name, "") for name in ("class", "id", "role")]
    )
    boilerplate = _BOILERPLATE_NAMES if in_article else _OUTER_BOILERPLATE_NAMES
    strength = STRONG_HINT * (tag in _BOILERPLATE_TAGS or tag in boilerplate)
    is_article = tag in _ARTICLE_NAMES
    for label in " ".join(labels).split():
        tokens = set(map(str.lower, _NAME_TOKEN.findall(label))) - _LAYOUT_NAMES
        if tokens & boilerplate:
            strength = max(
                strength,
                WEAK_HINT if tokens - boilerplate - _ARTICLE_NAMES else STRONG_HINT,
            )
        is_article = is_article or bool(tokens) and tokens <= _ARTICLE_NAMES
    return strength, is_article


def _resolve_page_hints(blocks: list[dict], spans: list[_HintSpan]) -> list[dict]:
    """Fill in the block features that depend on the whole page.

    Boilerplate hints are ignored on elements that wrap the main text, regardless of their names. Excluding minor
    boilerplate, a wrapper contains every block marked as article, and either the headline or nearly all the prose.
    """
    prose_sums = _prefix_sums(map(_count_prose_words, blocks))
    _apply_hint_spans(
        blocks,
        [
            span
            for span in spans
            if span.part_of(prose_sums) <= _MINOR_SHARE * prose_sums[-1]
        ],
    )

    prose_sums = _prefix_sums(
        _count_prose_words(block) * _is_content_candidate(block) for block in blocks
    )
    article_sums, headline_idx = _prefix_sums(
        block["article"] == INSIDE and _is_content_candidate(block) for block in blocks
    ), _find_headline_index(blocks)

    def is_content_wrapper(span: _HintSpan) -> bool:
        has_headline = (
            article_sums[-1] > 0
            if headline_idx is None
            else span.start <= headline_idx < span.end
        )
        return span.part_of(article_sums) == article_sums[-1] and (
            has_headline or span.part_of(prose_sums) > _NEARLY_ALL * prose_sums[-1]
        )

    _apply_hint_spans(blocks, [span for span in spans if not is_content_wrapper(span)])
    has_article, headline_idx = any(
        block["article"] == INSIDE and _is_content_candidate(block) for block in blocks
    ), _find_headline_index(blocks)
    body_sums = _prefix_sums(
        _count_prose_words(block)
        * _is_content_candidate(block)
        * (not block["is_boxed"])
        for block in blocks
    )
    has_leading_h1 = (
        headline_idx is not None
        and blocks[headline_idx]["tag"] == "h1"
        and 2 * body_sums[headline_idx] <= body_sums[-1]
    )
    for idx, block in enumerate(blocks):
        block["is_before_headline"] = (
            has_leading_h1 and idx < headline_idx and block["article"] != INSIDE
        )
        block["article"] = (
            OUTSIDE
            if has_article and block["article"] == UNMARKED
            else block["article"]
        )
    return blocks


def _prefix_sums(values: Iterable[float]) -> list[float]:
    return [0, *accumulate(values)]


def _count_prose_words(block: dict) -> float:
    return 0 if block["is_heading"] else block["n_words"] * (1 - block["link_density"])


def _is_content_candidate(block: dict) -> bool:
    return block["furniture"] < STRONG_HINT


def _find_headline_index(blocks: list[dict]) -> int | None:
    """Return the index of the first highest-level heading outside boilerplate, preferring one in the article."""
    heading_indices = [
        idx
        for idx, block in enumerate(blocks)
        if block["is_heading"] and _is_content_candidate(block)
    ]
    return min(
        heading_indices,
        key=lambda idx: (blocks[idx]["tag"], -blocks[idx]["article"]),
        default=None,
    )


def _apply_hint_spans(blocks: list[dict], spans: list[_HintSpan]) -> None:
    """Assign each block the strongest hint covering it, in linear time regardless of nesting depth."""
    for strength in {span.strength for span in spans}:
        deltas = [0] * (len(blocks) + 1)
        for span in spans:
            deltas[span.start] += span.strength == strength
            deltas[span.end] -= span.strength == strength
        for block, depth in zip(blocks, accumulate(deltas)):
            block["furniture"] = max(block["furniture"], strength * (depth > 0))


class _PageState:
    """Parser state: the blocks parsed so far, their hint spans and the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[dict] = []
        self.marks: list[_HintSpan] = []
        self._open, self._n_open = [_Element()], Counter()
        self._text = _TextBuffer()
        self._inset = _TextBuffer()

    def open(self, tag: str, attribute_text: str) -> None:
        is_embedded = self._open[-1].is_unread and any(
            self._n_open[name] for name in _SKIPPED_TAGS
        )
        if tag in _BLOCK_TAGS and not is_embedded:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.close(self._open[-1].block_tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and attribute_text.endswith("/")):
            return
        _, _, block_tag, in_article, is_inline_boilerplate, is_link, is_skipped = (
            self._open[-1]
        )
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        (strength, is_article), span = (
            _get_element_hints(tag, attributes, in_article),
            None,
        )
        if tag in _BLOCK_TAGS:
            # Treat a nested article as a reader comment.
            if strength := (
                STRONG_HINT if tag == "article" and self._n_open[tag] else strength
            ):
                self.marks.append(span := _HintSpan(strength, len(self.blocks)))
            block_tag = tag
            in_article = in_article or is_article
        elif attributes:
            is_inline_boilerplate = is_inline_boilerplate or strength == STRONG_HINT
            is_link = is_link or (tag == "a" and "href" in attributes)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_skipped = is_skipped or is_hidden or tag in _SKIPPED_TAGS
        self._open.append(
            _Element(
                tag,
                span,
                block_tag,
                in_article,
                is_inline_boilerplate,
                is_link,
                is_skipped,
            )
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close ``tag`` and any elements still open inside it. Unmatched end tags are ignored."""
        n_remaining = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > n_remaining:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.mark:
                element.mark.end = len(self.blocks)

    def finish(self) -> None:
        """Flush the last block and extend the hint spans of unclosed elements to the end of the page."""
        self.end_block()
        for span in filter(None, (element.mark for element in self._open)):
            span.end = len(self.blocks)

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            buffer = self._inset if element.is_inset else self._text
            buffer.parts.append(unescape(raw_text))
            if element.is_link:
                buffer.n_linked += sum(map(len, buffer.parts[-1].split()))

    def end_block(self) -> None:
        """Flush the buffered text as one block and any inline boilerplate as another."""
        for buffer, strength in ((self._text, NO_HINT), (self._inset, STRONG_HINT)):
            if buffer.parts and (words := "".join(buffer.parts).split()):
                text, element = " ".join(words), self._open[-1]
                self.blocks.append(
                    {
                        "text": text,
                        "tag": element.block_tag,
                        # Estimate the word count from byte length for languages written without spaces.
                        "n_words": max(len(words), len(text.encode()) // 12),
                        "link_density": buffer.n_linked / (len(text) - len(words) + 1),
                        "is_heading": element.block_tag in _HEADINGS,
                        "is_boxed": element.block_tag in _CONTAINER_TAGS,
                        "furniture": strength,
                        "article": INSIDE if element.in_article else UNMARKED,
                    }
                )
            buffer.parts, buffer.n_linked = [], 0
