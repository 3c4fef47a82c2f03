"""Split an HTML page into text blocks and classify each block from its markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, chain, filterfalse
from zlib import crc32

# HTML tag groups: block boundaries, headings, void elements and elements that never contain prose.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Maps a start tag to the open elements it implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_COMMENT_WORDS = frozenset("comment comments replies".split())

# Words that only describe position or structure, as in "top-ad" and "share-buttons".
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container entry form global
    header icons inline inner item items left link links list main outer page panel post posts
    primary reader right secondary section signup site slot stories story text thread tools top unit
    user wrap wrapper""".split()
)

# Matches text or markup. Unterminated markup consumes the rest of the page, keeping parsing linear.
_IN_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![A-Za-z/!?]))++)
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <(?i:(?P<raw>script|style)(?=[\s>]){_IN_TAG}(?<!/)>.*?(?:</(?P=raw)[^>]*+>?|\Z))
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>{_IN_TAG})>?
    | <[^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE)
_SELF_CLOSING = ('"/', "'/", " /")

# Used to truncate long numeric entities. Eight digits already exceed the Unicode range, and Python
# rejects integer strings with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_MODIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block kinds, ordered from least to most likely to be main content.
FURNITURE, SUSPECT, UNMARKED, CORE, ARTICLE, HEADLINE = range(6)


@dataclass
class _Element:
    """An HTML element that spans the block range ``[first, stop)``."""

    tag: str
    path: int = 0
    first: int = 0
    stop: int = 0
    kind: int = UNMARKED
    about_comments: bool = False
    mute: bool = False
    in_content: bool = False
    in_label: bool = False

    def holds(self, other: _Element) -> bool:
        return self.first <= other.first and other.stop <= self.stop


class _BlockParser:
    """Collects text blocks and their enclosing elements. Tolerates stray and missing end tags."""

    def __init__(self, html: str):
        self.texts = []
        self.paths = []
        self.linked = []
        self.elements = []
        self._open = [_Element("")]
        self._n_open = defaultdict(int)
        self._pieces = []
        self._n_sure = 0
        self._linked = 0
        for text, _, is_end, tag, attributes in map(
            re.Match.groups, _TOKEN.finditer(html)
        ):
            if text:
                self._add_text(text)
            elif is_end:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
                if attributes == "/" or attributes.endswith(_SELF_CLOSING):
                    self._end_tag(tag.lower())
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = _Element(
            tag,
            crc32(tag.encode(), parent.path) if is_block else parent.path,
            first=len(self.texts),
            mute=parent.mute or tag in _IGNORED_TAGS,
            in_content=parent.in_content or tag in _CONTENT_WORDS,
            in_label=parent.in_label,
        )
        if (
            attributes
            and tag not in ("html", "body")
            and _RELEVANT_ATTRIBUTE.search(attributes)
        ):
            pairs = _ATTRIBUTE.findall(attributes)
            self._read_attributes(
                element, {name.lower(): "".join(value) for name, *value in pairs}
            )
        if tag in _BOILERPLATE_TAGS or tag == "header" and not element.in_content:
            element.kind = FURNITURE
        self._open.append(element)
        self._n_open[tag] += 1

    def _read_attributes(self, element: _Element, attributes: dict[str, str]) -> None:
        """Update an element's classification, visibility and path from its attributes.

        A class, id or role with a boilerplate keyword marks the element ``FURNITURE`` if all its
        words are boilerplate or layout words, and ``SUSPECT`` otherwise. An article's own names and
        its section ids describe topics, so they only count as ``SUSPECT``.
        """
        classes = _MODIFIER.sub("", attributes.get("class", "")).split()
        id_and_role = [
            name for name in (attributes.get("id"), attributes.get("role")) if name
        ]
        words_by_name = {
            name: set(map(str.lower, _NAME_WORD.findall(name)))
            for name in classes + id_and_role
        }
        element.in_content |= any(
            words & _CONTENT_WORDS for words in words_by_name.values()
        )
        may_be_anchor = element.in_content and element.tag != "div"
        for name, words in words_by_name.items():
            if (
                words & _BOILERPLATE_WORDS
                or "header" in words
                and not element.in_content
            ):
                element.about_comments |= bool(words & _COMMENT_WORDS)
                is_anchor = (
                    may_be_anchor
                    and name == attributes.get("id")
                    and name not in classes
                )
                is_ambiguous = is_anchor or words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                element.kind = min(element.kind, SUSPECT if is_ambiguous else FURNITURE)
        if element.tag == "article" and not element.about_comments:
            element.kind = max(element.kind, SUSPECT)

        element.mute |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if element.tag in _BLOCK_TAGS:
            class_signature = " ".join(_NAME_WORD.findall(" ".join(classes)))
            element.path = crc32(class_signature.encode(), element.path)
        elif element.kind == FURNITURE and not (
            self._n_open["pre"] or self._n_open["code"]
        ):
            element.in_label = True

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def _add_text(self, text: str) -> None:
        """Append text to the current block. Inline boilerplate is kept only between other text."""
        element = self._open[-1]
        if element.mute or element.in_label and not self._n_sure:
            return
        if "&" in text:
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._pieces.append(text)
        if not (element.in_label or text.isspace()):
            self._n_sure = len(self._pieces)
            self._linked += len(text.strip()) if self._n_open["a"] else 0

    def _close(self, tag: str) -> None:
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            element.stop = len(self.texts)
            if element.first < element.stop and element.tag in _BLOCK_TAGS:
                self.elements.append(element)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces[: self._n_sure]).split()):
            self.texts.append(text)
            self.paths.append(self._open[-1].path)
            self.linked.append(self._linked)
        self._pieces, self._n_sure, self._linked = [], 0, 0


class _Layout:
    """Computes each block's classification (``kinds``) and headline distance (``rings``)."""

    def __init__(self, page: _BlockParser):
        self._elements = page.elements
        self._ends = [0, *accumulate(map(len, page.texts))]
        self._linked = [0, *accumulate(page.linked)]
        self.kinds = [UNMARKED] * len(page.texts)
        self._mark_furniture()

        headlines = self._visible("h1") or self._visible("h2")
        article = self._find_article()
        whole_page = _Element("", stop=len(self.kinds))
        container = article or max(
            self._visible("main"), key=self._size, default=whole_page
        )
        preceding = (
            headline for headline in headlines if headline.stop == container.first
        )
        self._headline = next(
            chain(filter(container.holds, headlines), preceding), None
        )
        self.rings = [0] * len(self.kinds) if article else self._rings()
        for block, (text, n_link_chars) in enumerate(
            zip(page.texts, page.linked, strict=True)
        ):
            is_headline = self._headline and block == self._headline.first
            is_link_dense = 2 * n_link_chars > len(text) and not article
            if (
                is_link_dense or not container.first <= block < container.stop
            ) and not is_headline:
                self.kinds[block] = FURNITURE

        self._weigh_hints(container, is_framed=container is not whole_page)
        if article:
            self._mark_article(article)
        else:
            self._mark_core(is_framed=container is not whole_page)

    def _find_article(self) -> _Element | None:
        """Return the main article element, if any. Other articles are treated as teasers.

        Prefers the largest article with an h1, and falls back to the largest that is at least a
        third the size of the unmarked text.
        """
        h1_bounds = {
            bound for h1 in self._visible("h1") for bound in (h1.first, h1.stop)
        }
        articles = self._visible("article")
        titled = [
            el for el in articles if not h1_bounds.isdisjoint(range(el.first, el.stop))
        ]
        min_size = sum(self._plain_sizes().values()) / 3
        large_articles = [
            article for article in articles if self._size(article) >= min_size
        ]
        return max(titled or large_articles, key=self._size, default=None)

    def _rings(self) -> list[int]:
        """For each block, count the headline's ancestors that do not contain the block."""
        deltas = [0] * (len(self.kinds) + 1)
        for element in self._elements if self._headline else []:
            if element.holds(self._headline) and not self._headline.holds(element):
                deltas[0] += 1
                deltas[element.first] -= 1
                deltas[element.stop] += 1
        return list(accumulate(deltas[:-1]))

    def _mark_furniture(self) -> None:
        """Mark the blocks of boilerplate elements, skipping page wrappers.

        A wrapper contains either the main element, or the headline and most of the page's text.
        """
        main = max(self._visible("main"), key=self._size, default=None)
        boilerplate = [
            element
            for element in self._elements
            if element.kind == FURNITURE and not (main and element.holds(main))
        ]
        titles = self._visible("h1")
        for element in filterfalse(self._is_large, boilerplate):
            self._mark(element, FURNITURE)
        landmarks = list(titles)
        if not (main or self._visible("h1")):
            landmarks += (self._visible("article") or self._visible("h2"))[:1]
        for element in filter(self._is_large, boilerplate):
            if not any(
                map(element.holds, titles if element.about_comments else landmarks)
            ):
                self._mark(element, FURNITURE)

    def _weigh_hints(self, container: _Element, is_framed: bool) -> None:
        """Mark suspect elements, as boilerplate only if link-dense or outside the main content."""
        suspects = [
            element
            for element in self._elements
            if element.kind == SUSPECT
            and not element.holds(self._headline or container)
            and (element.about_comments or not self._is_large(element))
        ]
        for element in suspects:
            self._mark(element, SUSPECT)
        unmarked = list(self._plain_sizes())
        body = unmarked[1:] if self._headline else unmarked
        for element in suspects if body else []:
            is_before = element.stop <= unmarked[0]
            is_after = element.first > unmarked[-1]
            is_outside = (
                is_before
                or is_after
                and (self.rings[element.first] or not self._headline)
            )
            n_link_chars = self._linked[element.stop] - self._linked[element.first]
            is_link_dense = (
                3 * n_link_chars > self._size(element)
                and element.tag not in _HEADING_TAGS
            )
            if (
                is_link_dense
                or is_after
                and element.about_comments
                or is_outside
                and not is_framed
            ):
                self._mark(element, FURNITURE)

    def _mark_article(self, article: _Element) -> None:
        """Mark the article's blocks and headline.

        Nested articles are treated as comments if they start after the article's own text does and
        make up less than half of it.
        """
        nested = [
            element
            for element in self._visible("article")
            if article.holds(element) and not element.holds(self._headline or article)
        ]
        nested_blocks = {
            block for element in nested for block in range(element.first, element.stop)
        }
        blocks = [
            i for i in range(article.first, article.stop) if self.kinds[i] == UNMARKED
        ]
        body = [block for block in blocks if block not in nested_blocks]
        for block in blocks:
            self.kinds[block] = ARTICLE
        if self._headline:
            self.kinds[self._headline.first] = HEADLINE
            body = [block for block in body if block >= self._headline.stop]
        for element in nested:
            if (
                body
                and body[0] < element.first
                and 2 * self._size(element) < self._size(article)
            ):
                self._mark(element, FURNITURE)

    def _mark_core(self, is_framed: bool) -> None:
        """Mark the main content of a page without a main article as ``CORE``.

        Uses the unmarked blocks in the headline's ring if they hold most, but not all, of the
        unmarked text. Otherwise uses all unmarked blocks if the page has a content container.
        """
        unmarked = self._plain_sizes()
        innermost = {
            block: size for block, size in unmarked.items() if not self.rings[block]
        }
        is_dominant = (
            sum(unmarked.values()) < 2 * sum(innermost.values())
            and innermost != unmarked
        )
        for block in innermost if is_dominant else unmarked if is_framed else []:
            self.kinds[block] = CORE

    def _mark(self, element: _Element, kind: int) -> None:
        blocks = slice(element.first, element.stop)
        self.kinds[blocks] = [
            min(current_kind, kind) for current_kind in self.kinds[blocks]
        ]

    def _visible(self, tag: str) -> list[_Element]:
        matches = (element for element in self._elements if element.tag == tag)
        return [el for el in matches if UNMARKED in self.kinds[el.first : el.stop]]

    def _plain_sizes(self) -> dict[int, int]:
        unmarked = (block for block, kind in enumerate(self.kinds) if kind == UNMARKED)
        return {block: self._ends[block + 1] - self._ends[block] for block in unmarked}

    def _size(self, element: _Element) -> int:
        return self._ends[element.stop] - self._ends[element.first]

    def _is_large(self, element: _Element) -> bool:
        return 2 * self._size(element) > self._ends[-1]


def parse_blocks(html: str) -> dict:
    """Parse a page into its ``text`` (one line per block) and each block's path, kind and ring.

    A path is a hash of the tags and classes of the block's ancestors. A ring is the number of
    levels to go up from the headline to reach an element containing the block. The kinds are:

    - ``FURNITURE``: boilerplate such as menus, footers, comments and link lists;
    - ``SUSPECT``: in an element with an ambiguous boilerplate name, such as "related-work";
    - ``CORE``: in the main element, or in the headline's ring if that holds most of the text;
    - ``ARTICLE`` and ``HEADLINE``: the content and title of the page's main article element;
    - ``UNMARKED``: all other blocks.
    """
    page = _BlockParser(html)
    layout = _Layout(page)
    text = "\n".join(page.texts)
    return {
        "text": text,
        "paths": page.paths,
        "kinds": layout.kinds,
        "rings": layout.rings,
    }
