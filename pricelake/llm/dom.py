"""One page's block elements as a table of features, with the text that each of them holds."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

# Elements that start and end a block of text; all others are inline.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Not the head: all that it may hold is silent or void itself, and its end tag may be left out.
SILENT = frozenset(
    "script style noscript template title button select option textarea datalist svg iframe object canvas".split()
)
# A start tag of the key closes an open element of the values, up to the nearest boundary.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDARIES = frozenset("ul ol menu dl table body html".split())
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r"[.,;:!?]")


class Page(HTMLParser):
    """Parses leniently: unclosed and stray tags never fail.

    Unknown ``<![`` sections are comments, as browsers read them. A comment that is never closed ends
    with the page.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.tokens, self.wanted = [-1], ["root"], [frozenset()], [None]
        self.own = [[0, 0, 0, 0]]
        self.open: list[tuple[str, int]] = [("root", 0)]
        self.pieces: list[tuple[int, int, str]] = []
        self.segment = self.links = self.silent = 0
        self.feed(html or "")
        self.close()

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.links -= tag == "a"
            self.silent -= tag in SILENT
        del self.open[at:]

    def _close_open(self, tags: set[str], boundaries: frozenset[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self._pop(at)
                return
            if self.open[at][0] in boundaries:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append((self.open[-1][1], self.segment, " "))
            return
        if tag in BLOCKS:
            self.segment += 1
            self._close_open({"p"}, frozenset({"td", "th", "body", "li", "div", "article", "section"}))
            if tag in CLOSES:
                self._close_open(CLOSES[tag], BOUNDARIES)
            named = dict(attrs)
            words = " ".join(named.get(k) or "" for k in ("class", "id", "role", "itemprop", "aria-label"))
            self.parent.append(self.open[-1][1])
            self.tag.append(tag)
            self.tokens.append(frozenset([f"<{tag}>", *(w.lower() for w in _TOKEN.findall(words))]))
            self.wanted.append(named.get("data-wanted"))
            self.own.append([0, 0, 0, 0])
        else:
            self.own[self.open[-1][1]][3] += 1
        self.links += tag == "a"
        self.silent += tag in SILENT
        self.open.append((tag, len(self.parent) - 1 if tag in BLOCKS else self.open[-1][1]))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # Only these end there; in HTML's own elements the slash means nothing.
            self._pop(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        self.segment += tag in BLOCKS
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._pop(at)
                return

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        node = self.open[-1][1]
        self.pieces.append((node, self.segment, data))
        size = len(data) if not data.isspace() else 0
        own = self.own[node]
        own[0] += size
        own[1] += size if self.links else 0
        own[2] += len(_MARK.findall(data))

    def text(self, keep: np.ndarray) -> str:
        """The kept nodes' text: white space collapsed within a block, one line per block."""
        blocks: dict[int, list[str]] = {}
        for node, segment, data in self.pieces:
            if keep[node]:
                blocks.setdefault(segment, []).append(data)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)

    def features(self, odds: dict[str, float]) -> np.ndarray:
        """(node, feature): density of the subtree, names here and above, depth and comparison with siblings."""
        n = len(self.parent)
        parent = self.parent
        total = [[*own, 1] for own in self.own]
        depth, children, before, seen = [0] * n, [0] * n, [0] * n, 0
        place = [0] * n
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
            place[i] = children[parent[i]]
            children[parent[i]] += 1
            seen += self.own[i - 1][0]
            before[i] = seen
        for i in range(n - 1, 0, -1):
            up, down = total[parent[i]], total[i]
            for k in range(5):
                up[k] += down[k]
        page = max(1, total[0][0])
        rows = []
        # The clearest names among the elements that a block lies in, for and against.
        best, worst = [0.0] * n, [0.0] * n
        for i in range(n):
            size, linked, marks, inline, blocks = total[i]
            above = total[max(parent[i], 0)][0]
            known = [odds[t] for t in self.tokens[i] if t in odds]
            siblings = children[parent[i]] if i else 1
            outer = (best[parent[i]], worst[parent[i]]) if i else (0.0, 0.0)
            best[i], worst[i] = max(outer[0], *known, 0.0), min(outer[1], *known, 0.0)
            rows.append(
                (
                    size, linked / max(1, size), 100 * marks / max(1, size), 100 * (inline + blocks) / max(1, size), blocks,
                    sum(known), max(known, default=0.0), min(known, default=0.0),
                    depth[i], siblings, place[i] / siblings, size / max(1, above), size / page, before[i] / page, *outer,
                )
            )
        return np.array(rows, np.float32)
