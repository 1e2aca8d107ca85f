"""Apply a wrapper to a single page: locate the content region and remove the template text inside it."""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

from deedbook.llm.extraction.markup import ARTICLE_TAGS, LAYOUT_TAGS
from deedbook.llm.extraction.matching import digest, slots_of
from deedbook.llm.extraction.pages import TextBlock, Page

# Narrow the region to a child with this share of the variable text, unless there is prose alongside that child.
_REGION_SHARE = 0.6
_PROSE_SHARE = 0.2
_HEADLINE_BONUS = 3
# Minimum variable text (about a sentence) to continue the article outside the region; less is a label or teaser.
_MIN_PROSE_CHARS = 80
# Text in repeated containers, such as comments or teasers, is weighted lower than prose.
_REPEATED_NODE_WEIGHT = 0.25
_MENU_LINK_SHARE = 0.7


class TemplateSlot(NamedTuple):
    """A slot in a host's template: variable characters per page, link density and hashes of constant texts."""

    varying: float
    link_share: float
    constants: frozenset[int] = frozenset()


def main_text(html: str, wrapper: str | None) -> str:
    """Return the article's text blocks, one per line. Without a wrapper, all text is treated as variable."""
    page = Page(html)
    blocks = [block for block in page.blocks if not page.furniture[block.node]]
    slots = page_slots = _infer_page_slots(blocks)
    if wrapper:
        exemplar, wrapper_slots = _parse_wrapper(wrapper)
        slot_ids = slots_of(page.shape(), exemplar)
        slots = {
            node: wrapper_slots.get(slot_ids[node], slot)
            for node, slot in page_slots.items()
        }

    region = _find_content_region(page, slots)
    in_region = [node == region for node in range(len(page.tags))]
    for node in range(region + 1, len(in_region)):
        in_region[node] = in_region[page.parents[node]]
    has_article_tag = page.tags[region] in ARTICLE_TAGS
    if has_article_tag and not any(
        slot.varying for node, slot in slots.items() if in_region[node]
    ):
        # Every page on the host has the same article, so fall back to the page's own slots.
        slots = page_slots

    def is_content(block: TextBlock) -> bool:
        slot = slots[block.node]
        tag = page.tags[block.node]
        if tag == "h1" and in_region[block.node] and region:
            return True
        is_menu = (
            slot.link_share > _MENU_LINK_SHARE
            and not has_article_tag
            and not (tag == "p" and region)
        )
        return not is_menu and not (
            slot.constants and digest(block.text) in slot.constants
        )

    blocks = list(filter(is_content, blocks))
    body = [i for i, block in enumerate(blocks) if in_region[block.node]]
    headlines = [i for i, block in enumerate(blocks) if page.tags[block.node] == "h1"]
    # A headline before the region is part of the article, as is the lead text between them.
    lead = range(headlines[-1], body[0]) if headlines and body else ()
    is_continuation = _find_continuations(page, slots, region)
    continuations = [i for i, block in enumerate(blocks) if is_continuation[block.node]]
    return "\n".join(blocks[i].text for i in sorted({*lead, *body, *continuations}))


@lru_cache(1024)
def _parse_wrapper(wrapper: str) -> tuple[str, dict[int, TemplateSlot]]:
    fields = json.loads(wrapper)
    return fields["exemplar"], {
        s["slot"]: TemplateSlot(
            s["varying"], s["link_share"], frozenset(s["constants"])
        )
        for s in fields["slots"]
    }


def _infer_page_slots(blocks: list[TextBlock]) -> dict[int, TemplateSlot]:
    char_counts: dict[int, tuple[int, int]] = {}
    for node, text, link_chars in blocks:
        chars, links = char_counts.get(node, (0, 0))
        char_counts[node] = chars + len(text), links + link_chars
    return {
        node: TemplateSlot(chars - links, links / chars)
        for node, (chars, links) in char_counts.items()
    }


def _find_content_region(page: Page, slots: dict[int, TemplateSlot]) -> int:
    """Find the content node by descending from the root while one layout child holds most of the variable text."""
    nodes = range(len(page.tags))
    variable_chars = [slots[node].varying if node in slots else 0 for node in nodes]
    subtree_chars = page.totals(
        [
            weight * chars
            for weight, chars in zip(_compute_text_weights(page), variable_chars)
        ]
    )
    headlines = page.totals(
        [page.tags[node] == "h1" and variable_chars[node] > 0 for node in nodes]
    )
    h1_counts = page.totals(
        [page.tags[node] == "h1" and node in slots for node in nodes]
    )
    articles = page.totals(
        [page.tags[node] in ARTICLE_TAGS and h1_counts[node] > 0 for node in nodes]
    )
    children: list[list[int]] = [[] for _ in nodes]
    for node in nodes[1:]:
        if page.tags[node] in LAYOUT_TAGS and not page.furniture[node]:
            children[page.parents[node]].append(node)

    def score(node: int) -> float:
        return subtree_chars[node] * (
            _HEADLINE_BONUS if headlines[node] or page.tags[node] in ARTICLE_TAGS else 1
        )

    region = 0
    while page.tags[region] != "article" and children[region]:
        best = max(children[region], key=lambda node: (articles[node] > 0, score(node)))
        prose_chars = subtree_chars[region] - sum(
            subtree_chars[node] for node in children[region]
        )
        label_count = sum(
            page.repeats[node]
            for node in children[region]
            if page.labels[node] == page.labels[best]
        )
        is_repeated = page.repeats[best] > 1 or (
            label_count > 1 and best not in page.parents
        )
        is_dominant = (
            score(best)
            >= _REGION_SHARE
            * (score(best) + subtree_chars[region] - subtree_chars[best])
            > 0
        )
        if not articles[best] and (
            is_repeated or not is_dominant or prose_chars > _PROSE_SHARE * score(best)
        ):
            break
        region = best
    return region


def _find_continuations(
    page: Page, slots: dict[int, TemplateSlot], region: int
) -> list[bool]:
    """Flag the nodes in sibling subtrees of the region, or of its ancestors, that contain variable prose.

    Menus and repeated containers do not count as prose. An article never continues outside its ``<article>`` or
    ``<main>`` element.
    """
    is_continuation = [False] * len(page.tags)
    path = [region]
    while path[-1] and page.tags[path[-1]] not in ARTICLE_TAGS:
        path.append(page.parents[path[-1]])
    if not (ancestors := set(path[1:])):
        return is_continuation

    prose_chars = [0.0] * len(page.tags)
    weights = _compute_text_weights(page)
    for node, slot in slots.items():
        if weights[node] == 1 and slot.link_share <= _MENU_LINK_SHARE:
            prose_chars[node] = slot.varying
    totals = page.totals(prose_chars)
    for node, parent in enumerate(page.parents):
        if node in ancestors:
            is_continuation[node] = prose_chars[node] >= _MIN_PROSE_CHARS
        elif node != region:
            is_continuation[node] = (
                totals[node] >= _MIN_PROSE_CHARS
                if parent in ancestors
                else is_continuation[parent]
            )
    return is_continuation


def _compute_text_weights(page: Page) -> list[float]:
    weights = [1.0] * len(page.tags)
    for node, parent in enumerate(page.parents):
        in_repeated_container = page.repeats[parent] > 1 and page.tags[parent] in (
            "article",
            "div",
            "li",
        )
        weights[node] = (
            _REPEATED_NODE_WEIGHT if in_repeated_container else weights[parent]
        )
    return [0 if tag == "h1" else weight for tag, weight in zip(page.tags, weights)]
