"""Segmentation of HTML pages into text blocks annotated with their markup context."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from itertools import filterfalse
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Content regions declared by the markup, from least to most specific.
ANYWHERE, IN_MAIN, IN_ARTICLE = 0, 1, 2

_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th"})

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class name or id.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe topbar widget""".split()
)
_HEADER_NAME = re.compile(
    r"(?<!\S)(?:(?:global|main|page|site|top)[-_]?)?header(?!\S)", re.I
)
# Matches the heading of a comment section in English, French, German or Spanish.
_DISCUSSION_HEADING = re.compile(
    r"(?:\d+ |readers?['’]? |user )?(?:comments|commentaires|kommentare|comentarios)[ :(\d)]*"
    r"|\d+ (?:comment|replies|reply|responses?)|leave a (?:comment|reply)",
    re.I,
)
# Names such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, so further digits can safely be truncated.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block and its markup context.

    ``parent``, ``article`` and ``suspect`` are ids of enclosing elements, or 0 if there is none.
    ``article`` is the outermost article. ``suspect`` is the innermost form or element whose class
    or id suggests boilerplate. ``furniture`` flags the block as boilerplate.
    """

    text: str
    link_density: float
    tag: str
    parent: int
    region: int
    furniture: bool
    article: int
    suspect: int


class _ElementContext(NamedTuple):
    """Parser state inside an open element. Blocks with the same ``parent`` are siblings."""

    tag: str = "body"
    number: int = 0
    parent: int = 0
    region: int = ANYWHERE
    furniture: bool = False
    article: int = 0
    suspect: int = 0
    form: bool = False
    header: bool = False
    unseen: bool = False
    link: bool = False


def parse_page_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space, and two in a row end a block. Unclosed tags are tolerated.
    """
    segmenter = _Segmenter()
    # HTMLParser may raise on "<![", which starts a comment, and on very long numeric references.
    segmenter.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    blocks = segmenter.finish()
    exempt_ids = {0, *_find_layout_wrappers(blocks)}
    return [
        b if b.suspect in exempt_ids else b._replace(furniture=True) for b in blocks
    ]


def _find_layout_wrappers(blocks: list[Block]) -> set[int]:
    """Return ids of suspected boilerplate elements that wrap the headline and most of the text."""
    text_lengths: Counter[int] = Counter()
    for block in blocks:
        text_lengths[block.suspect] += (
            0 if block.furniture else len(block.text) * (1 - block.link_density)
        )
    headlines = [block for block in blocks if block.tag == "h1"]
    return {
        b.suspect
        for b in headlines
        if text_lengths[b.suspect] - len(b.text) > text_lengths[0]
    }


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__()
        self._blocks: list[Block] = []
        self._open = [("", _ElementContext())]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked = self._n_elements = 0
        self._after_break = False
        self._discussion: _ElementContext | None = None

    def finish(self) -> list[Block]:
        if not re.match(
            r"<[A-Za-z/!?]", self.rawdata
        ):  # Don't flush truncated markup as text.
            self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            while (
                self._context.tag == "p"
                or self._context.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._context.tag)
            if not self._context.unseen:
                self._end_block()
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._inside(tag, dict(attrs))))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, context = self._open[-1]
            if closed_tag in _BLOCK_TAGS and not context.unseen:
                self._end_block()
            if self._discussion and closed_tag in _BLOCK_TAGS:
                if context.number == self._discussion.parent:
                    self._discussion = None
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._context.unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._n_linked += len("".join(data.split())) if self._context.link else 0

    @property
    def _context(self) -> _ElementContext:
        return self._open[-1][1]

    def _inside(self, tag: str, attributes: dict[str, str | None]) -> _ElementContext:
        parent = self._context
        role = (attributes.get("role") or "").lower()
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        flagged_by_name = tag not in ("html", "body") and _has_boilerplate_name(names)
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        invisible = parent.unseen or tag in _INVISIBLE_TAGS or bool(hidden)
        if tag not in _BLOCK_TAGS:
            in_link = parent.link or tag == "a" and "href" in attributes
            in_code = (
                self._n_open["pre"] or self._n_open["code"]
            )  # Code comments are content.
            flagged = flagged_by_name or role in _BOILERPLATE_ROLES
            return parent._replace(
                unseen=invisible or flagged and not in_code, link=in_link
            )

        self._n_elements += 1
        element_id = self._n_elements
        region = parent.region
        article = parent.article
        is_boilerplate = (
            parent.furniture or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        )
        suspect, in_form = parent.suspect, parent.form
        if "main" in (tag, role):
            region = max(region, IN_MAIN)
            is_boilerplate = False
            suspect = 0
            flagged_by_name = False
        elif "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
            region = IN_ARTICLE
            article = article or element_id
        if flagged_by_name or tag == "form":
            suspect, in_form = element_id, not flagged_by_name and not suspect
        elif in_form and region > parent.region:
            # Some sites wrap the whole page in a form, which then does not indicate boilerplate.
            suspect, in_form = 0, False
        in_header = parent.header or tag == "header" or bool(_HEADER_NAME.search(names))
        fields = tag, element_id, parent.number, region
        return _ElementContext(
            *fields,
            is_boilerplate,
            article,
            suspect,
            in_form,
            in_header,
            invisible,
            parent.link,
        )

    def _line_break(self) -> None:
        if self._after_break and not self._context.unseen:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            context, text = self._context, " ".join(words)
            if context.tag in HEADINGS:
                self._follow_heading(context, text)
            # Headers are boilerplate, except for headings inside a content region.
            is_headline = context.region > ANYWHERE and context.tag in HEADINGS
            is_boilerplate = (
                context.furniture
                or bool(self._discussion)
                or context.header
                and not is_headline
            )
            link_density = self._n_linked / sum(map(len, words))
            fields = context.tag, context.parent, context.region, is_boilerplate
            self._blocks.append(
                Block(text, link_density, *fields, context.article, context.suspect)
            )
        self._parts, self._n_linked = [], 0

    def _follow_heading(self, heading: _ElementContext, text: str) -> None:
        """Track whether this heading starts or ends a comment section.

        A section runs from its heading until the parent element closes, or until the next ``h1``
        or sibling heading of equal or higher rank.
        """
        section_heading = self._discussion
        if (
            section_heading
            and heading.parent == section_heading.parent
            and heading.tag <= section_heading.tag
        ):
            self._discussion = None
        if heading.tag == "h1":
            self._discussion = None
        elif not self._discussion and _DISCUSSION_HEADING.fullmatch(text):
            # Ignore linked headings: a comment count link may appear directly above the article.
            self._discussion = None if self._n_linked else heading


@lru_cache(2**10)
def _has_boilerplate_name(names: str) -> bool:
    words = _NAME_WORD.findall(
        " ".join(filterfalse(_DESCRIPTIVE_NAME.search, names.split()))
    )
    return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
