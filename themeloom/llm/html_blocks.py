"""Split an HTML page into a sequence of text blocks, each with its tag path."""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that do not end a block, plus tags that carry no structural information.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i img input ins kbd link "
    "mark meta nobr picture q ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
# The subset of inline tags that enclose either no text or the entire page.
UNTRACKED_TAGS = frozenset("body head html img input link meta source wbr".split())
# Standard structural elements. Unrecognised tags are treated like class names.
STRUCTURAL_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header label li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements that end a block.
BREAK_TAGS = frozenset("area base col embed hr param track".split())
# Elements whose content is never rendered as text.
HIDDEN_TAGS = "audio iframe noscript script select style svg template textarea title video".split()
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
IMPLIED_END_TAGS = {
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "li": {"p", "li"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in tags, classes, ids and role attributes that suggest an element's role. These are
# only features: the labeller learns when they are reliable.
ROLE_WORDS = {
    "story": "article blogpost content entry main post prose story",
    "discussion": "comment commentlist comments discussion disqus replies reply respond reviews",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "furniture": (
        "alert aside banner breadcrumb breadcrumbs button complementary consent contentinfo cookie "
        "cookies copyright dialog disclaimer foot footer form gdpr header hidden legal login "
        "masthead menu modal nav navbar navigation newsletter notice pager pagination popup rail "
        "recommended related search share sharing side sidebar signup social subscribe tags "
        "toolbar topbar trending widget"
    ),
}
# Generic layout words that describe an element's position or container rather than its role.
FILLER_WORDS = frozenset(
    "area articles bar block body bottom box container inline inner item items left link links "
    "list outer page panel posts right section site slot text tools top unit wrap wrapper".split()
)
# Attribute that labels an element of a training page as main text ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main-text"
NAME_BUCKETS = 64

_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-comments", "menu-open" or "tag-social" describe an element's state or topic
# rather than its role.
_STATE_OR_SUBJECT = re.compile(
    r"(?:category|has|no|tag|with|without)[-_A-Z].*|.*[-_](?:closed|disabled|enabled|open)"
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")
_END_TAGS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.I) for name in HIDDEN_TAGS
}


class Path(NamedTuple):
    """A summary of a text's ancestor elements whose size is independent of nesting depth.

    ``tag`` is the innermost element and ``holder`` the innermost non-inline one. ``tokens`` holds
    the structural tags and roles of all ancestors, and ``names`` is a bitmask of the hashed words
    in their names. ``nearest`` holds the hints of the nearest ancestor with a role, and ``doubts``
    those of the nearest ancestor suspected to be boilerplate.
    """

    tag: str = ""
    holder: str = ""
    tokens: frozenset[str] = frozenset()
    names: int = 0
    nearest: frozenset[str] = frozenset()
    doubts: frozenset[str] = frozenset()
    label: bool | None = None


@dataclass
class Region:
    """Block range ``[first, end)`` of a suspected boilerplate element; -1 means end of page."""

    first: int = 0
    end: int = -1


class Block(NamedTuple):
    """A run of text and its structural context.

    ``closed`` and ``opened`` count the elements closed and opened since the previous block. Blocks
    in sibling elements share a ``family``. ``region`` is the range of the nearest suspected
    boilerplate ancestor. ``spaced`` indicates a space between this block and the previous one, and
    can only be false next to an inline element.
    """

    text: str
    path: Path
    link_share: float
    closed: int
    opened: int
    family: int
    region: Region
    spaced: bool


class _Element(NamedTuple):
    path: Path
    start: int
    family: int
    region: Region


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _extract_roles(name: str) -> Iterator[tuple[str, str]]:
    """Yield each role in a name with its match type: whole name, last word or partial."""
    if not _STATE_OR_SUBJECT.fullmatch(name):
        roles = [
            _ROLE_BY_WORD.get(word) for word in _words(name) if word not in FILLER_WORDS
        ]
        for role in filter(None, roles):
            yield role, (
                "whole" if all(roles) else "last" if role == roles[-1] else "part"
            )


def _build_child_path(parent: Path, tag: str, raw_attrs: str) -> tuple[Path, bool]:
    """Return a child element's path and whether the element is suspected boilerplate."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    kind = (
        "inline" if tag in INLINE_TAGS else tag if tag in STRUCTURAL_TAGS else "custom"
    )
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    names += [tag] * (kind == "custom")
    role_matches = {hint for name in names for hint in _extract_roles(name)}
    if kind in _ROLE_BY_WORD:
        role_matches.add((_ROLE_BY_WORD[kind], "tag"))
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        role_matches.add(("hidden", "tag"))
    roles = {role for role, _ in role_matches}
    hints = frozenset([*roles, *map(":".join, role_matches), f"on:{kind}"])
    buckets = {
        zlib.crc32(word.encode()) % NAME_BUCKETS
        for name in names
        for word in _words(name)
    }
    maybe_boilerplate = bool(roles - {"story"})
    path = Path(
        tag,
        parent.holder if kind == "inline" else kind,
        parent.tokens | {kind, *(f"role:{role}" for role in roles)},
        parent.names | sum(1 << bucket for bucket in buckets),
        hints if roles else parent.nearest,
        hints if maybe_boilerplate else parent.doubts,
        attrs[LABEL_ATTRIBUTE] == "1" if LABEL_ATTRIBUTE in attrs else parent.label,
    )
    return path, maybe_boilerplate


class _BlockSplitter:
    """Parser state: completed blocks, the stack of open elements and buffered text."""

    def __init__(self, known_paths: dict):
        self.known_paths = known_paths
        self.blocks: list[Block] = []
        self.elements = [_Element(Path(), 0, 0, Region(0, 0))]
        self.still_open = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.spaced = True
        self.lowest = self.depth_before = 1

    def read_text(self, fragment: str) -> None:
        self.pieces.append(unescape(_OVERLONG_CHAR_REF.sub("&#0", fragment)))
        self.linked += self.in_link * len(fragment.strip())

    def end_block(self, inline: bool = False) -> None:
        if raw_text := "".join(self.pieces):
            if text := " ".join(raw_text.split()):
                path, _, family, region = self.elements[-1]
                deltas = (
                    self.depth_before - self.lowest,
                    len(self.elements) - self.lowest,
                )
                link_density = min(self.linked / len(text), 1)
                spaced = self.spaced or raw_text[0].isspace()
                self.blocks.append(
                    Block(text, path, link_density, *deltas, family, region, spaced)
                )
                self.lowest = self.depth_before = len(self.elements)
            self.pieces, self.linked, self.spaced = [], 0, raw_text[-1].isspace()
        self.spaced |= not inline

    def leave_element(self) -> None:
        element = self.elements.pop()
        self.still_open[element.path.tag] -= 1
        self.lowest = min(self.lowest, len(self.elements))
        if element.region is not self.elements[-1].region:
            element.region.end = len(self.blocks)

    def read_end_tag(self, tag: str) -> None:
        if tag not in INLINE_TAGS or self.still_open[tag]:
            self.end_block(tag in INLINE_TAGS)
        target_open_count = max(self.still_open[tag] - 1, 0)
        while self.still_open[tag] > target_open_count:
            self.leave_element()

    def read_start_tag(self, tag: str, raw_attrs: str, position: int) -> None:
        inline = tag in INLINE_TAGS
        if not inline:
            self.end_block()
            while self.elements[-1].path.holder in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.leave_element()
        if tag in BREAK_TAGS or tag in UNTRACKED_TAGS:
            return
        parent = self.elements[-1]
        cache = self.known_paths
        key = parent.path, tag, raw_attrs
        path, maybe_boilerplate = cache.get(key) or cache.setdefault(
            key, _build_child_path(*key)
        )
        if inline:
            # Track an ordinary inline element only if the same tag is open, to match end tags.
            if not maybe_boilerplate and not self.still_open[tag]:
                return
            self.end_block(inline=True)
        region = Region(len(self.blocks)) if maybe_boilerplate else parent.region
        offsets = (parent.start, parent.family) if inline else (position, parent.start)
        self.elements.append(_Element(path, *offsets, region))
        self.still_open[tag] += 1


def split_blocks(page: str, known_paths: dict | None = None) -> list[Block]:
    """Split a page into ordered blocks, decoding character references and collapsing whitespace.

    An inline element suspected to be boilerplate becomes its own block. Any string is accepted, at
    any nesting depth: unclosed elements end with their parent, and unmatched end tags are ignored.
    Sharing the ``known_paths`` cache speeds up parsing of pages from the same site.
    """
    splitter = _BlockSplitter({} if known_paths is None else known_paths)
    position = 0
    while match := _MARKUP.search(page, position):
        if position < match.start():
            splitter.read_text(page[position : match.start()])
        closing, tag, raw_attrs = match.groups("")
        position, tag = match.end(), tag.lower()
        if tag == "a":
            splitter.in_link = not closing
        if tag == "br":
            splitter.read_text(" ")
        elif tag in _END_TAGS:
            if not closing and not raw_attrs.endswith("/"):
                position = _END_TAGS[tag].search(page, position).end()
        elif closing:
            splitter.read_end_tag(tag)
        elif tag:
            splitter.read_start_tag(tag, raw_attrs, position)
    splitter.read_text(page[position:])
    splitter.end_block()
    return splitter.blocks
