"""Block features for main text extraction: text, ancestor tags and names, and page position.

The meaning of a name (a class, id, role, etc.) depends on context. On an element that contains the
headline and most of the prose, ``sidebar`` describes the page layout; on an adjacent box, it
identifies the sidebar itself. Each page is therefore split into a *spine* (the elements enclosing
the headline and the largest body of prose) and *branches* (the subtrees off the spine), and every
tag and name feature records which of the two it belongs to.

The meanings of tags and names are not hard-coded here. They are learned as model weights.
"""

import re
from collections import Counter
from functools import lru_cache

from tenantlens.llm.html_blocks import LeafBlock, Page

APART, SAME_CONTAINER, SAME_BRANCH, SIBLINGS = STEP_KINDS = range(4)

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Tags that structure body text rather than page layout.
_CONTENT_FLOW_TAGS = frozenset(
    [
        *_HEADINGS,
        *"blockquote dd dl dt figcaption figure hgroup li ol p pre span ul".split(),
    ]
)
# Common phrases in notices, ads and footers.
_BOILERPLATE_PATTERN = re.compile(
    "©|all rights reserved|advertisement|cookies|sponsored|subscribe"
)
_NOTICE_CHARS = 300
_NAME_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_NAME_STEM_LENGTH = 6
# Maximum number of features a block inherits from its ancestors, nearest first.
_MAX_INHERITED = 64
_PARAGRAPH_CHARS = 60


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the type of transition from the previous block."""
    if not page.blocks:
        return [], []
    structure = _PageStructure(page)
    inherited: list[tuple[str, ...]] = [()] * len(page.elements)
    for idx in structure.filled:
        current = (*structure.features(idx), *inherited[page.elements[idx].parent])
        inherited[idx] = tuple(dict.fromkeys(current))[:_MAX_INHERITED]

    features, step_kinds, previous = [], [], 0
    for block_idx, block in enumerate(page.blocks):
        current = block.element
        features.append(
            [
                *_text_features(block),
                *structure.bearings(block_idx),
                *inherited[current],
            ]
        )
        step_kinds.append(structure.step_kind(previous, current))
        previous = current
    return features, step_kinds


def _text_features(block: LeafBlock) -> list[str]:
    text = block.text
    link_bucket = round(3 * block.link_share)
    features = [
        f"block={block.tag}",
        f"block={block.tag} links={link_bucket}",
        f"length={min(max(len(text).bit_length(), 4), 10)}",
        f"links={link_bucket}",
    ]
    if text.endswith((".", "!", "?", "。")):
        features.append("ends a sentence")
    return features


@lru_cache(maxsize=4096)
def _extract_stems(names: str) -> tuple[str, ...]:
    return tuple(word.lower()[:_NAME_STEM_LENGTH] for word in _NAME_WORD.findall(names))


class _PageStructure:
    """A page's spine and branches, and the range of blocks that each element spans."""

    def __init__(self, page: Page):
        self.blocks, self.elements = page
        self._measure()
        self.headline = self._headline()
        self.titled = self._titled_element()
        self.leading = self._leading_container()
        self.body = self._body()
        prose_root = max(
            elem_id
            for elem_id in (0, *self.filled)
            if not elem_id or self._share(elem_id) > 0.6
        )
        self.around_title = self._lineage(self.titled)
        self.around_prose = self._lineage(self.leading) | self._lineage(prose_root)
        spine = self.around_title | self.around_prose
        self.marked = max(
            elem_id for elem_id in spine if not elem_id or self._is_marked(elem_id)
        )

        self.branch = [0] * len(self.elements)
        for elem_id in self.filled:
            if elem_id not in spine:
                self.branch[elem_id] = (
                    self.branch[self.elements[elem_id].parent] or elem_id
                )
        self.likes = Counter(map(self._signature, self.filled))
        self.spine_signatures = set(map(self._signature, spine))

    def features(self, elem_id: int) -> list[str]:
        """Return the features that all blocks inside an element inherit from it."""
        _, tag, names = self.elements[elem_id]
        first_block, stems = self.blocks[self.first[elem_id]], _extract_stems(names)
        if (
            stems
            and first_block.tag in _HEADINGS
            and len(first_block.text) < _NOTICE_CHARS
        ):
            if len(stems) > 1 and stems == _extract_stems(first_block.text):
                stems = ("as its heading",)
        features = [f"tag={tag}", *(f"name={stem}" for stem in stems)]
        is_compound = self.first[elem_id] < self.last[elem_id] and (
            tag == "li" or tag not in _CONTENT_FLOW_TAGS
        )
        if is_compound and self.likes[self._signature(elem_id)] > 1:
            features.append(f"record={tag} opening={self._opening(elem_id)}")
        if not self.branch[elem_id]:
            has_h1_headline = (
                elem_id in self.around_title and self.blocks[self.headline].tag == "h1"
            )
            content_kind = (
                "the story"
                if has_h1_headline or self._share(elem_id) > 0.9
                else "prose"
            )
            return [f"around {content_kind} {feature}" for feature in features]
        if len(stems) <= (1 if tag == "section" else 2):
            features += (f"short name={stem}" for stem in stems)
        return (
            [*features, *self._branch_features(elem_id)]
            if self.branch[elem_id] == elem_id
            else features
        )

    def bearings(self, block_idx: int) -> list[str]:
        """Return a block's positional features, relative to the headline and the spine."""
        marked, titled, leading = (
            (
                "none"
                if not elem_id
                else (
                    "in"
                    if self.first[elem_id] <= block_idx <= self.last[elem_id]
                    else "out"
                )
            )
            for elem_id in (self.marked, self.titled, self.leading)
        )
        headline_feature, (text, _, tag, elem_id) = (
            "no headline",
            self.blocks[block_idx],
        )
        if self.headline is not None:
            side = (block_idx > self.headline) - (block_idx < self.headline)
            headline_feature = f"headline={side} {self.blocks[self.headline].tag}"
        containment_feature = f"marked={marked} titled={titled} leading={leading}"
        features = [
            containment_feature,
            headline_feature,
            f"{headline_feature} {containment_feature}",
        ]
        if block_idx in (0, len(self.blocks) - 1):
            features.append(
                f"first={not block_idx} last={block_idx == len(self.blocks) - 1} {marked}"
            )
        if not self.branch[elem_id]:
            features.append(f"{tag} on the spine")
        if len(text) < _NOTICE_CHARS and _BOILERPLATE_PATTERN.search(text.lower()):
            features.append(
                f"stock phrase {tag} in {self.elements[self.marked].tag}={marked}"
            )
        return features

    def step_kind(self, prev_id: int, elem_id: int) -> int:
        """Classify the transition between adjacent blocks by how their elements are related."""
        previous = self.elements[prev_id]
        current = self.elements[elem_id]
        is_matching_flow = {
            previous.tag,
            current.tag,
        } <= _CONTENT_FLOW_TAGS and previous.names == current.names
        if is_matching_flow and previous.parent == current.parent != 0:
            return SIBLINGS
        if self.branch[elem_id] == self.branch[prev_id] != 0:
            return SAME_BRANCH
        return (
            SAME_CONTAINER
            if self.container[elem_id] == self.container[prev_id]
            else APART
        )

    def _branch_features(self, elem_id: int) -> list[str]:
        parent, tag, names = self.elements[elem_id]
        if self.container[parent] == self.leading:
            placement = "inset"
        else:
            placement = "beside" if self.titled and parent >= self.titled else "apart"
        side = (self.first[elem_id] > self.body[1]) - (
            self.last[elem_id] < self.body[0]
        )
        signature = self._signature(elem_id)
        repeat_bucket = (
            "spine"
            if signature in self.spine_signatures
            else min(self.likes[signature], 3)
        )
        category = "flow" if tag in _CONTENT_FLOW_TAGS and tag != "span" else tag
        link_bucket = round(3 * (1 - self.prose[elem_id] / self.chars[elem_id]))
        category += " of links" * (link_bucket > 1)
        return [
            f"{placement} {category} share={int(5 * self._share(elem_id))}",
            f"{placement} side={side} {category} named={bool(names)}",
            f"{placement} side={side} {category} opening={self._opening(elem_id)}",
            f"{placement} side={side} links={link_bucket}",
            f"{placement} {category} likes={repeat_bucket} named={bool(names)}",
            f"{placement} {category} from={self.elements[parent].tag}",
        ]

    def _measure(self) -> None:
        """Compute each element's block range, total and non-link character counts, and container."""
        n = len(self.elements)
        first, last = self.first, self.last = [len(self.blocks)] * n, [-1] * n
        chars, prose = self.chars, self.prose = [0] * n, [0.0] * n
        for block_idx, (text, link_share, _, elem_id) in enumerate(self.blocks):
            first[elem_id], last[elem_id] = min(first[elem_id], block_idx), block_idx
            chars[elem_id] += len(text)
            prose[elem_id] += len(text) * (1 - link_share)
        for elem_id in range(n - 1, 0, -1):
            parent = self.elements[elem_id].parent
            first[parent] = min(first[parent], first[elem_id])
            last[parent] = max(last[parent], last[elem_id])
            chars[parent] += chars[elem_id]
            prose[parent] += prose[elem_id]
        self.filled = [elem_id for elem_id in range(1, n) if chars[elem_id]]
        self.container = [0] * n
        for elem_id in self.filled:
            parent, tag, _ = self.elements[elem_id]
            is_container = tag not in _CONTENT_FLOW_TAGS and (
                first[elem_id] < last[elem_id] or self._is_marked(elem_id)
            )
            self.container[elem_id] = (
                elem_id if is_container else self.container[parent]
            )

    def _headline(self) -> int | None:
        """Find the heading closely followed by the most prose, favouring h1 over h2 over h3."""
        best_score = 0.0
        headline = None
        following_prose = 0.0
        for block_idx in range(len(self.blocks) - 1, -1, -1):
            text, link_share, tag, _ = self.blocks[block_idx]
            if (
                tag in _HEADINGS[:3]
                and (score := (following_prose + 1) / 5 ** int(tag[1])) >= best_score
            ):
                best_score, headline = score, block_idx
            following_prose = (
                0.0
                if tag == "h1"
                else 0.8 * following_prose + len(text) * (1 - link_share)
            )
        return headline

    def _titled_element(self) -> int:
        """Find the innermost element containing the headline and a paragraph of text after it."""
        if self.headline is None:
            return 0
        end, chars = self.headline, 0.0
        while end + 1 < len(self.blocks) and chars < _PARAGRAPH_CHARS:
            end += 1
            chars += len(self.blocks[end].text) * (1 - self.blocks[end].link_share)
        elem_id = self.blocks[self.headline].element
        while self.last[elem_id] < end and not self._is_marked(elem_id):
            elem_id = self.elements[elem_id].parent
        return elem_id

    def _leading_container(self) -> int:
        """Find the container with the most prose, discounted by depth and boosted near the headline."""
        scores: Counter[int] = Counter()
        for block_idx, (text, link_share, _, elem_id) in enumerate(self.blocks):
            near_headline = (
                self.first[self.titled] <= block_idx <= self.last[self.titled]
            )
            score = len(text) * (1 - link_share) * (1 + 2 * near_headline)
            elem_id = self.container[elem_id]
            for depth in range(4):
                scores[elem_id] += score / 2.5**depth
                if not elem_id:
                    break
                elem_id = self.container[self.elements[elem_id].parent]
        return max(scores, key=scores.get)

    def _body(self) -> tuple[int, int]:
        """Return the first and last block index of the article body.

        The leading container's paragraph-length children are grouped by signature, and the group
        with the most prose is taken as the body.
        """
        children = [
            elem_id
            for elem_id in self.filled
            if self.elements[elem_id].parent == self.leading
            and self.prose[elem_id] >= _PARAGRAPH_CHARS
        ]
        prose_by_signature: Counter[tuple] = Counter()
        for elem_id in children:
            prose_by_signature[self._signature(elem_id)] += self.prose[elem_id]
        top_signature = max(
            prose_by_signature, key=prose_by_signature.get, default=None
        )
        body_ids = [
            elem_id for elem_id in children if self._signature(elem_id) == top_signature
        ] or [self.leading]
        return self.first[body_ids[0]], self.last[body_ids[-1]]

    def _lineage(self, elem_id: int) -> set[int]:
        lineage = {elem_id}
        while elem_id:
            lineage.add(elem_id := self.elements[elem_id].parent)
        return lineage

    def _is_marked(self, elem_id: int) -> bool:
        return self.elements[elem_id].tag in ("article", "main")

    def _share(self, elem_id: int) -> float:
        return self.prose[elem_id] / max(self.prose[0], 1)

    def _signature(self, elem_id: int) -> tuple:
        parent, tag, names = self.elements[elem_id]
        return parent, tag, () if tag == "section" else _extract_stems(names)[:2]

    def _opening(self, elem_id: int) -> str:
        text, _, tag, _ = self.blocks[self.first[elem_id]]
        return (
            tag
            if tag in _HEADINGS
            else "short" if len(text) < _PARAGRAPH_CHARS else "long"
        )
