"""Parse HTML pages, including malformed ones, into one flat forest of block elements and text blocks."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

from flintmill.llm.main_text.markup import (
    BLOCK_KINDS,
    Hint,
    NodeKind,
    get_attribute_hints,
)

# Elements without an end tag, document structure elements, and elements whose content is not body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object rp script select style svg template textarea "
    "title video".split()
)
_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# A start tag implicitly closes the innermost open element in the first tuple, unless one in the second is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, ())),
}

# Text state is a bitmask: the hints of the enclosing inline elements, plus flags for link text and non-content text.
_HINT_MASK = (1 << len(Hint)) - 1
_LINKED = _HINT_MASK + 1
_MUTED = 2 * (_HINT_MASK + 1)
_INVISIBLE_MASK = _MUTED | int(Hint.HIDDEN)
_TEXT = int(NodeKind.TEXT)
_BOX = int(NodeKind.BOX)


@dataclass(frozen=True)
class Forest:
    """DOM nodes stored in preorder. Each node's subtree extends up to its ``end`` index (exclusive).

    Every page has a root, which is its own ``parent``. Only ``TEXT`` nodes have text, with whitespace collapsed,
    and a count of ``linked`` characters. Elements with the same tag and class share a ``style`` id.
    """

    texts: list[str]
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    style: np.ndarray
    linked: np.ndarray
    controls: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, pages: Iterable[str]) -> "Forest":
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page)
        return cls(
            builder.texts, *np.array(builder.nodes, np.int64).reshape(-1, 8).T.copy()
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    @property
    def is_only_child(self) -> np.ndarray:
        return (self.parent == np.arange(len(self.parent)) - 1) & (
            self.end == self.end[self.parent]
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page, breaking ties by document order."""
        roots, nodes = self.roots, np.arange(len(scores))
        page_sizes = self.end[roots] - roots
        is_best = scores == np.repeat(np.maximum.reduceat(scores, roots), page_sizes)
        return np.repeat(
            np.minimum.reduceat(np.where(is_best, nodes, len(nodes)), roots), page_sizes
        )


class _ForestBuilder(HTMLParser):
    """Parses pages, appending each node's numeric ``Forest`` fields to ``nodes`` and its text to ``texts``."""

    _DEPTH, _CONTROL_COUNT, _END = 1, 6, 7

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._styles: dict[tuple, int] = {}
        self._open: list[tuple[str, int, int]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, int]] = []
        self._after_break = False

    def add_page(self, page: str) -> None:
        self.reset()
        self._push("", self._add_node(len(self.nodes), 0, _BOX), 0)
        # Browsers treat a marked section such as '<![if IE]>' as a comment, but it can make HTMLParser raise.
        self.feed(page.replace("<![", "<!_["))
        self.close()
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CONTROL_TAGS:
            self.nodes[self._open[-1][1]][self._CONTROL_COUNT] += 1
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append((" ", 0))
            self._after_break = True
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        hints = 0
        for name, value in attrs:
            hints |= get_attribute_hints(name, value)
        kind = BLOCK_KINDS.get(
            tag, _BOX if "-" in tag and not self._places["p"] else None
        )
        if kind is None or self._open[-1][2] & _MUTED:
            _, node, state = self._open[-1]
            is_link = tag == "a" and "href" in dict(attrs)
            self._push(
                tag,
                node,
                state | hints | _MUTED * (tag in _NON_CONTENT_TAGS) | _LINKED * is_link,
            )
            return

        self._close_innermost(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close_innermost(*_IMPLIED_END_TAGS[tag])
        self._end_block()
        _, parent, state = self._open[-1]
        style = self._styles.setdefault(
            (tag, dict(attrs).get("class")), len(self._styles) + 1
        )
        node = self._add_node(
            parent, self.nodes[parent][self._DEPTH] + 1, kind, hints, style
        )
        self._push(tag, node, state & _LINKED)

    def handle_endtag(self, tag: str) -> None:
        self._close_innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if tag == "p" and not self._open[-1][2] & _MUTED:
            self._end_block()

    def handle_data(self, data: str) -> None:
        state = self._open[-1][2]
        if not state & _INVISIBLE_MASK:
            self._pieces.append((data, state))
            self._after_break &= data.isspace()

    def _push(self, tag: str, node: int, state: int) -> None:
        """Push an element onto the stack of open elements. Inline elements share their enclosing block's ``node``."""
        self._places[tag].append(len(self._open))
        self._open.append((tag, node, state))

    def _innermost(self, tags: tuple[str, ...]) -> int:
        stack_idx = 0
        for tag in tags:
            if self._places[tag]:
                stack_idx = max(stack_idx, self._places[tag][-1])
        return stack_idx

    def _close_innermost(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()
    ) -> None:
        stack_idx = self._innermost(tags)
        if stack_idx > self._innermost(scope_tags):
            tag, node, _ = self._open[stack_idx]
            if node == self._open[-1][1] or node != self._open[stack_idx - 1][1]:
                self._close_from(stack_idx)
            elif tag == "a":
                # Closing an inline element does not close the blocks that were opened inside it.
                self._open[-1] = (*self._open[-1][:2], self._open[-1][2] & ~_LINKED)

    def _close_from(self, stack_idx: int) -> None:
        if not stack_idx or self._open[stack_idx - 1][1] != self._open[-1][1]:
            self._end_block()
        while len(self._open) > stack_idx:
            tag, node, _ = self._open.pop()
            self._places[tag].pop()
            self.nodes[node][self._END] = len(self.nodes)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        hints, link_chars = _HINT_MASK, 0
        for fragment, state in self._pieces:
            if not fragment.isspace():
                hints &= state
                link_chars += len(fragment) if state & _LINKED else 0
        if text := " ".join(
            "".join([fragment for fragment, _ in self._pieces]).split()
        ):
            parent = self._open[-1][1]
            self._add_node(
                parent,
                self.nodes[parent][self._DEPTH] + 1,
                _TEXT,
                hints,
                0,
                min(link_chars, len(text)),
                text,
            )
        self._pieces.clear()

    def _add_node(
        self,
        parent: int,
        depth: int,
        kind: int,
        hints: int = 0,
        style: int = 0,
        link_chars: int = 0,
        text: str = "",
    ) -> int:
        self.nodes.append(
            [parent, depth, kind, hints, style, link_chars, 0, len(self.nodes) + 1]
        )
        self.texts.append(text)
        return len(self.nodes) - 1
