"""Compute language-independent numeric features for every node in a DOM forest."""

import numpy as np

from flintmill.llm.main_text.dom import Forest
from flintmill.llm.main_text.markup import Hint, NodeKind

_CONTAINER_KINDS = [
    NodeKind.BOX,
    NodeKind.CELL,
    NodeKind.ARTICLE,
    NodeKind.MAIN,
    NodeKind.FORM,
]
# Outside a paragraph, a block with fewer characters than this is usually a label, such as a name or a date.
_SHORT_TEXT_THRESHOLD = 25


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    stats = _NodeStats(forest)
    feature_groups = (
        stats.own(),
        stats.density(),
        stats.siblings(),
        stats.ancestry(),
        stats.regions(),
    )
    feature_groups += stats.bearings(stats.headline), stats.bearings(stats.core)
    return np.array(
        [feature for group in feature_groups for feature in group], np.float32
    )


class _NodeStats:
    """Subtree aggregates and per-page anchor nodes (headline and core container) used to compute the features."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.index = np.arange(len(forest.kind))
        self.root = forest.nearest(forest.depth == 0)
        # Single-child wrappers carry no signal, so they do not count towards a node's depth.
        self.depth = forest.above(~forest.is_only_child)
        self.length = np.fromiter(map(len, forest.texts), np.int64, len(forest.texts))
        self.chars, self.prose = forest.below(self.length), forest.below(
            self.length - forest.linked
        )
        self.link_density = 1 - _safe_ratio(self.prose, self.chars)
        self.blocks = forest.below(forest.kind == NodeKind.TEXT)
        outside_paragraph = np.isin(
            forest.kind[forest.parent],
            [NodeKind.BOX, NodeKind.ARTICLE, NodeKind.HEADING],
        )
        self.brief_blocks = forest.below(
            (forest.kind == NodeKind.TEXT)
            & outside_paragraph
            & (self.length < _SHORT_TEXT_THRESHOLD)
        )
        self.lookalikes = _group_sizes(forest.parent << 32 | forest.style)

        self.is_landmark = np.isin(forest.kind, [NodeKind.ARTICLE, NodeKind.MAIN])
        self.is_header = (forest.kind == NodeKind.HEADER) | self._hinted(Hint.HEADER)
        self.is_clutter = (forest.kind >= NodeKind.FOOTER) | self._hinted(
            ~(Hint.CONTENT | Hint.HEADER)
        )
        self.is_content = (
            self.is_landmark | self._hinted(Hint.CONTENT)
        ) & ~self.is_clutter
        # A header outside any content node cannot belong to the article, so treat it as boilerplate.
        self.is_clutter |= self.is_header & (forest.above(self.is_content) == 0)
        self.is_firm_clutter = self.is_clutter & ~self._could_be_wrapper()
        self.in_clutter = forest.above(self.is_firm_clutter) > 0
        self.clean_length = (self.length - forest.linked) * ~self.in_clutter
        self.clean_prose = forest.below(self.clean_length)
        headline = self._find_headline()
        self.core = self._find_core(headline)
        self.headline = np.where(headline == self.root, self.core, headline)

    def own(self) -> list[np.ndarray]:
        """Return features of the node itself: its kind, attribute hints, depth and position in the page."""
        forest = self.forest
        char_offset = np.cumsum(self.length) - self.length
        return [
            forest.kind,
            *map(self._hinted, Hint),
            self.is_firm_clutter,
            self.depth,
            _safe_ratio(char_offset - char_offset[self.root], self.chars[self.root]),
            _safe_ratio(
                char_offset + self.chars - char_offset[self.root], self.chars[self.root]
            ),
        ]

    def density(self) -> list[np.ndarray]:
        """Return text length, text density and link density features for the node's subtree."""
        forest = self.forest
        return [
            self.chars,
            self.blocks,
            self.link_density,
            _safe_ratio(self.chars, forest.end - self.index),
            _safe_ratio(self.clean_prose, self.chars),
            _safe_ratio(self.clean_prose, self.clean_prose[self.root]),
            _safe_ratio(
                forest.below(
                    [text.endswith((".", "!", "?", "。")) for text in forest.texts]
                ),
                self.blocks,
            ),
            forest.below(["©" in text for text in forest.texts]),
            forest.below(forest.controls),
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return features that compare the node with its siblings."""
        parent = self.forest.parent
        sibling_count = _group_sizes(parent)
        return [
            sibling_count,
            self.lookalikes,
            _safe_ratio(self.lookalikes, sibling_count),
            _safe_ratio(self.chars, self.chars[parent]),
            _safe_ratio(
                np.bincount(parent, self.forest.kind == NodeKind.PARAGRAPH)[parent],
                sibling_count,
            ),
            self.link_density[parent],
            self.forest.kind[parent],
        ]

    def ancestry(self) -> list[np.ndarray]:
        """Return features of the node's ancestors and its nearest enclosing container."""
        forest = self.forest
        header = forest.nearest(self.is_header)
        container = forest.nearest(forest.kind >= NodeKind.BOX)
        in_content = forest.above(self.is_content)
        return [
            self.in_clutter,
            forest.above(self.is_clutter),
            forest.above(
                self.is_header
                & ~self.is_content
                & (forest.above(forest.kind == NodeKind.ARTICLE) == 0)
            ),
            in_content,
            in_content[header],
            forest.above(forest.kind == NodeKind.ARTICLE),
            forest.above(self.is_landmark)
            + forest.below(self.is_landmark & ~self.in_clutter),
            forest.below(self.is_landmark & ~self.in_clutter)[self.root],
            self.link_density[container],
            self.link_density[forest.nearest(forest.kind >= NodeKind.LIST)],
            forest.below(forest.controls)[container],
            self.blocks[container],
            forest.style[container] == forest.style[self.core],
            self.depth[container] - self.depth[self.core],
        ]

    def bearings(self, anchor: np.ndarray) -> list[np.ndarray]:
        """Return the node's position relative to ``anchor``, and features of its branch below their common ancestor."""
        forest, on_path = self.forest, self._holds(anchor)
        common_ancestor = forest.nearest(on_path)
        branch = forest.nearest(on_path[forest.parent])
        return [
            on_path,
            np.sign(self.index - anchor),
            self.depth[anchor] - self.depth[common_ancestor],
            self.depth - self.depth[common_ancestor],
            forest.kind[branch],
            self.link_density[branch],
            _safe_ratio(self.clean_prose[branch], self.clean_prose[common_ancestor]),
            _safe_ratio(self.brief_blocks[branch], self.blocks[branch]),
        ]

    def regions(self) -> list[np.ndarray]:
        """Return membership features for the core, its common ancestor with the headline, and the headline's article."""
        forest = self.forest
        contains_headline = self._holds(self.headline)
        contains_core = self._holds(self.core)
        common_ancestor = forest.best_of_page(
            (contains_headline & contains_core) * forest.depth
        )
        content_root = np.where(
            self.chars[common_ancestor] < self.chars[self.root],
            common_ancestor,
            self.core,
        )
        article = forest.nearest(forest.kind == NodeKind.ARTICLE)[self.headline]
        on_anchor_path = (
            contains_headline
            | contains_core
            | (self._within(self.headline) & ~self.in_clutter)
        )
        region_masks = (
            self._within(self.core),
            self._within(content_root),
            self._within(article) & (article != self.root),
        )
        depth_gap = (
            self.depth[self.core]
            - self.depth[common_ancestor]
            - (self.headline == self.core)
        )
        return [
            *(on_anchor_path | (mask & ~self.in_clutter) for mask in region_masks),
            depth_gap,
        ]

    def _holds(self, anchor: np.ndarray) -> np.ndarray:
        return (self.index <= anchor) & (anchor < self.forest.end)

    def _within(self, anchor: np.ndarray) -> np.ndarray:
        return (anchor <= self.index) & (self.index < self.forest.end[anchor])

    def _could_be_wrapper(self) -> np.ndarray:
        """Flag likely layout wrappers, on which a class name such as 'has-sidebar' is a weak boilerplate signal.

        These contain a headline or ``<main>``, or both a content node and most of the page's text.
        """
        forest = self.forest
        is_generic_container = np.isin(forest.kind, _CONTAINER_KINDS) & ~self._hinted(
            Hint.COMMENTS
        )
        covers_most_text = (forest.below(self.is_content) > 0) & (
            _safe_ratio(self.chars, self.chars[self.root]) > 0.6
        )
        return (
            forest.below(np.isin(forest.kind, [NodeKind.HEADLINE, NodeKind.MAIN])) > 0
        ) | (is_generic_container & covers_most_text)

    def _find_headline(self) -> np.ndarray:
        """Return each page's most likely ``<h1>`` headline, falling back to the root.

        An ``<h1>`` in the site header or among links is treated as the site name and excluded.
        """
        forest = self.forest
        container = forest.nearest(self.blocks > 1)
        in_content = forest.above(self.is_content & ~self.is_header) > 0
        among_links = (self.link_density[container] > 0.5) & ~in_content
        is_site_name = (
            forest.above(self.is_header & self.is_clutter) > 0
        ) | among_links
        penalty = (
            (forest.above(self.is_header) > 0)
            + self.link_density
            + self.link_density[container]
        )
        score = 4 + 2 * in_content + (forest.above(self.is_landmark) > 0) - penalty
        return forest.best_of_page(
            (forest.kind == NodeKind.HEADLINE) * ~is_site_name * score
        )

    def _find_core(self, headline: np.ndarray) -> np.ndarray:
        """Return the container with the most direct body text per page, discounted by distance from the headline."""
        forest = self.forest
        is_container = np.isin(forest.kind, _CONTAINER_KINDS) & (
            (self.blocks > 1) | self.is_content
        )
        direct_text_length = np.bincount(
            forest.nearest(is_container), self.clean_length, len(self.index)
        )
        common_ancestor = forest.nearest(self._holds(headline))
        distance = (
            self.depth[headline]
            - self.depth[common_ancestor]
            + (forest.end <= headline)
        )
        distance += 2 * (
            forest.depth[common_ancestor]
            < forest.depth[forest.nearest(self.is_landmark)[headline]]
        )
        has_content_markup = self.is_content | (
            forest.above((forest.kind == NodeKind.ARTICLE) & (self.lookalikes == 1)) > 0
        )
        return forest.best_of_page(
            direct_text_length * 0.2 ** np.minimum(distance - has_content_markup, 50)
        )

    def _hinted(self, hints: Hint) -> np.ndarray:
        return self.forest.hints & int(hints) != 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _group_sizes(keys: np.ndarray) -> np.ndarray:
    _, group_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return sizes[group_ids]
