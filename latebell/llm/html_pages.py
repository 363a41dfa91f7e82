"""Per-page HTML processing within a task: tokenization and article selection from a template's slots."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from html import unescape

import xxhash

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_CHAR_PATTERN = re.compile(r"\w")

# HTML tags grouped by how they structure text. All other tags are treated as inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption figure hgroup li p pre summary".split()
)
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_CONTAINER_TAGS = _CELLS | set(
    "article center details div dl fieldset form main ol section table tbody tfoot thead tr ul".split()
)
_EMBEDDED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright cta dialog disclaimer discussion disqus feedback
    foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond responses search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_LINK_DENSITY_THRESHOLD = 0.7
_ARTICLE_BONUS = 3


def hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _describe_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's kind, the keywords in its class, id and role, and whether it is hidden.

    The kind is a signature built from the tag, class, id and role, with serial numbers removed.
    """
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = re.sub(
        r"[-_]\d{3,}",
        "",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role")),
    ).split()
    # Ignore names that describe other parts of the page, such as "has-comments", or "sidebar-left" next to "content".
    own_names = [
        name
        for name in names
        if not re.search(r"(^|[-_])(has|no|with|without|tag|category)[-_]", name)
    ]
    if _ARTICLE_KEYWORDS.intersection(names):
        own_names = [name for name in own_names if name.isalpha()]
    hidden_by_css = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    hidden = (
        "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(hidden_by_css)
    )
    return (
        " ".join([tag, *sorted(names)]),
        set(re.findall("[a-z]+", " ".join(own_names))),
        hidden,
    )


class Element:
    """A block-level element. Its `token` hashes its path, using the sibling index for containers of the same kind."""

    def __init__(
        self,
        parent: "Element | None",
        tag: str,
        kind: str,
        words: set[str],
        position: int,
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.kind = kind
        self.position = position
        self.children: dict[str, list[Element]] = {}
        self.inline: Counter[str] = Counter()
        self.chars = self.link_chars = self.links = self.blocks = self.breaks = (
            self.token
        ) = 0
        self.slot, self.article = self, (
            self if tag == "article" else parent and parent.article
        )
        self.in_link = bool(parent and (parent.in_link or parent.inline["a"]))
        self.in_article = tag in ("article", "main") or bool(
            words & _ARTICLE_KEYWORDS or parent and parent.in_article
        )
        is_header = tag == "header" or "header" in words
        self.furniture = (
            not self.in_article
            if is_header
            else tag in _BOILERPLATE_TAGS or tag in _EMBEDDED_TAGS
        )
        # Suspected boilerplate is kept if it turns out to contain the headline.
        self.suspect = is_header or tag == "form" or bool(words & _BOILERPLATE_KEYWORDS)
        if parent:
            siblings = parent.children.setdefault(kind, [])
            self.token = hash_text(
                kind if tag in _PARAGRAPH_TAGS else f"{kind}/{len(siblings)}",
                parent.token,
            )
            siblings.append(self)

    @property
    def is_link_list(self) -> bool:
        return self.link_chars > _LINK_DENSITY_THRESHOLD * self.chars and (
            self.tag not in _PARAGRAPH_TAGS or self.links > 2
        )

    def lineage(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class Block:
    """A run of text between two block-level tags. It belongs to the slot of the nearest container."""

    def __init__(
        self, element: Element, text: str, link_chars: int, position: int
    ) -> None:
        self.element = element
        self.text = text
        self.position = position
        self.token = 0
        self.link_chars = min(link_chars, len(text))
        self.prose = 0 if element.tag in _HEADING_TAGS else len(text) - self.link_chars


def _are_paragraphs(siblings: list[Element]) -> bool:
    """Return whether sibling containers of the same kind act as paragraphs.

    They do if most contain at most one text block, and those siblings account for most of the prose.
    """
    single_block = [
        element for element in siblings if element.blocks <= 1 and element.breaks <= 1
    ]
    single_block_prose, total_prose = (
        sum(e.chars - e.link_chars for e in group) for group in (single_block, siblings)
    )
    return (
        5 * len(single_block) >= 4 * len(siblings)
        and 3 * single_block_prose >= 2 * total_prose
    )


class Page:
    """A page parsed into elements and text blocks in document order. Accepts any string, including malformed HTML."""

    def __init__(self, html: str, host: int) -> None:
        self._current = Element(None, "", "", set(), 0)
        self._current.token = host
        self.elements, self.blocks = [self._current], []
        self._open_tags: Counter[str] = Counter()
        self._pieces, self._link_chars, offset = [], 0, 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._end_block()
        self._settle()

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _add_text(self, raw: str) -> None:
        # Truncate numeric character references: Python refuses to parse integers with thousands of digits,
        # and eight digits already exceed the largest code point.
        text = unescape(
            re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw) if "&#" in raw else raw
        )
        self._pieces.append(text)
        if (
            self._current.in_link
            or self._current.inline["a"]
            or self._link_chars
            and not _WORD_CHAR_PATTERN.search(text)
        ):
            self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, self._link_chars, self._position())
                )
            self._pieces, self._link_chars = [], 0

    def _leave(self) -> str:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _EMBEDDED_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self._pieces.append(" ")
                self._current.breaks += 1
            return
        attr_match = (
            re.search(r"(?i)class|id|role|style", attributes) if attributes else None
        )
        kind, words, hidden = (
            _describe_element(tag, attributes) if attr_match else (tag, set(), False)
        )
        if tag not in _BLOCK_TAGS and not (
            hidden
            or tag in _EMBEDDED_TAGS
            or words & _BOILERPLATE_KEYWORDS
            and not self._in_code()
        ):
            self._current.inline[tag] += tag != "a" or "href" in attributes.lower()
            self._current.links += tag == "a"
            return
        while tag in _BLOCK_TAGS and self._current.tag in {
            "p",
            *_HEADING_TAGS,
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._leave()
        self._end_block()
        self._current = Element(self._current, tag, kind, words, self._position())
        self._current.furniture |= hidden
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _in_code(self) -> bool:
        return bool(self._open_tags["pre"] or self._current.inline["code"])

    def _end(self, tag: str) -> None:
        if self._current.inline[tag]:
            self._current.inline[tag] -= 1
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _settle(self) -> None:
        """Aggregate text counts bottom-up, then propagate boilerplate flags and slot assignments top-down."""
        for block in self.blocks:
            block.element.blocks += 1
            block.element.chars += len(block.text)
            block.element.link_chars += block.link_chars
        protected = set()
        for element in reversed(self.elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            if not element.furniture and (
                element.tag in ("h1", "main") or element in protected
            ):
                protected |= {element, element.parent}
        for parent in self.elements:
            for siblings in parent.children.values():
                are_paragraphs = (
                    len(siblings) > 1
                    and protected.isdisjoint(siblings)
                    and _are_paragraphs(siblings)
                )
                for element in siblings:
                    element.furniture |= (
                        parent.furniture or element.suspect and element not in protected
                    )
                    element.slot = (
                        parent.slot
                        if are_paragraphs or element.tag in _PARAGRAPH_TAGS
                        else element
                    )
        self.blocks = [block for block in self.blocks if not block.element.furniture]
        for block in self.blocks:
            block.token = hash_text(f">{block.text}", block.element.slot.token)

    def fitting(self, template: Mapping[int, float]) -> list[Element]:
        """Return the elements that match the template and whose ancestors all match it too."""
        matches = {None: True}
        for element in self.elements:
            matches[element] = matches[element.parent] and element.token in template
        return [element for element in self.elements if matches[element]]

    def tokens(self) -> Iterator[tuple[int, int, int | None, int, int]]:
        """Yield (token, parent token, prose length, first position, count) for each distinct token.

        The prose length is None for non-text tokens.
        """
        occurrences = [
            (e.token, (e.parent or e).token, None, e.position) for e in self.elements
        ]
        occurrences += [
            (b.token, b.element.slot.token, b.prose, b.position) for b in self.blocks
        ]
        counts = Counter(entry[0] for entry in occurrences)
        return (
            (*entry, counts.pop(entry[0]))
            for entry in occurrences
            if entry[0] in counts
        )


def _find_main_slot(
    page: Page, blocks: list[Block], template: Mapping[int, float]
) -> tuple[Element, Block | None]:
    """Return the slot that contains the article and the preceding headline, if any.

    Slots are scored by their prose length on this page and, if they are in the template, across the host's pages.
    Comments can be longer than the article but come after it, so the first slot after the headline with a high
    enough score is selected.
    """
    prose_chars, starts = Counter(), {}
    for block in blocks:
        prose_chars[block.element.slot] += block.prose
        if block.prose:
            starts.setdefault(block.element.slot, block.position)
    scores = {
        **prose_chars,
        **{
            slot: (prose_chars[slot] + template[slot.token]) / 2
            for slot in page.fitting(template)
        },
    }
    scores = {
        slot: score * (_ARTICLE_BONUS if slot.in_article else 1)
        for slot, score in scores.items()
    }
    best = max(scores, key=scores.get)
    headlines = [
        b
        for b in blocks
        if b.element.tag == "h1" and b.position <= starts.get(best, b.position)
    ]
    if not headlines:
        return (
            next((slot for slot in starts if 2 * scores[slot] >= scores[best]), best),
            None,
        )
    headline = headlines[-1]
    if article := headline.element.article:
        best = max(
            (slot for slot in scores if slot.article is article),
            key=scores.get,
            default=best,
        )
    candidates = (
        slot
        for slot, position in starts.items()
        if position > headline.position and best in starts
    )
    return (
        next((slot for slot in candidates if 4 * scores[slot] >= scores[best]), best),
        headline,
    )


def extract_article_text(page: Page, template: Mapping[int, float]) -> str:
    """Extract the page's article text, given a mapping of template tokens to the mean prose length in their slots.

    Text that is not part of the template is slot content. The article consists of the main slot and the siblings
    that continue it, or its enclosing <article>, plus the lead-in starting at the headline.
    Link lists and containers labelled with template text are skipped.
    """
    blocks = [block for block in page.blocks if block.token not in template]
    labelled = {block.element.slot for block in page.blocks if block.token in template}
    if not any(block.prose for block in blocks):
        blocks, labelled = page.blocks, set()
    if not blocks:
        return ""
    main, headline = _find_main_slot(page, blocks, template)
    ancestors = set(main.lineage())
    prose_slots = {block.element.slot for block in blocks if block.prose}
    under_headline = (
        headline and headline.element.slot is main.parent and main.parent.parent
    )
    include_siblings = main.kind != main.tag or main.tag == "section" or under_headline
    siblings = main.parent.children[main.kind] if include_siblings else []
    included = {main, main.article or main, *prose_slots.intersection(siblings)}
    for element in page.elements:
        if element.parent in included and (
            element in ancestors or not (element in labelled or element.is_link_list)
        ):
            included.add(element)
    lead_range = range(headline.position, main.position) if headline else ()
    lead_in = {
        headline,
        *(
            b
            for b in blocks
            if b.position in lead_range and b.element.slot in ancestors
        ),
    }
    article_blocks = (
        block for block in blocks if block.element in included or block in lead_in
    )
    return " ".join(
        block.text
        for block in article_blocks
        if main in prose_slots or not block.link_chars
    )
