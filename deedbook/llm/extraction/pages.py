"""Parse HTML, however malformed, into a tree of block elements and a list of text blocks.

Similar siblings, such as the paragraphs of an article, are merged into one node. Pages built from the same
template therefore have nearly the same small tree regardless of their length.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from deedbook.llm.extraction import markup

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.S | re.I | re.X | re.A,
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{32,};?")

# Beyond these limits, deeper elements attach to an ancestor and extra siblings are merged. No text is dropped.
_MAX_DEPTH = 100
_MAX_SIBLINGS = 32
_DIVIDERS = ("div", "table", "td", "tr")


class TextBlock(NamedTuple):
    """Contiguous text between block boundaries, with the number of characters inside links."""

    node: int
    text: str
    link_chars: int


class Page:
    """A parsed page. Nodes are numbered in document order (root is 0), and ``repeats`` counts elements per node."""

    def __init__(self, html: str) -> None:
        self.tags = ["body"]
        self.labels = ["body"]
        self.parents = [0]
        self.furniture, self.repeats = [False], [1]
        self.blocks: list[TextBlock] = []

        self._children: list[dict] = [{}]
        self._open = [("body", 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = self._muted_depth = (
            self._muted_nesting
        ) = 0
        self._muted_tag = ""

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._settle_furniture()

    def shape(self) -> str:
        """Serialize the tree structure, without text, as one ``parent:label`` entry per node."""
        return " ".join(
            f"{parent}:{label}" for parent, label in zip(self.parents, self.labels)
        )

    def totals(self, values: list[float]) -> list[float]:
        """Sum the per-node ``values`` over each node's subtree."""
        totals = list(values)
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += totals[node]
        return totals

    def _start(self, tag: str, attributes: str) -> None:
        if tag in markup.BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in markup.CLOSED_BY.get(
                tag, ()
            ):
                self._close_innermost()
            self._open.append((tag, self._node_for(tag, attributes)))
            self._open_tags[tag] += 1
        elif tag in markup.BREAK_TAGS:
            self._end_block()
        elif self._muted_depth:
            self._muted_nesting += tag == self._muted_tag
        elif tag not in markup.VOID_TAGS:
            if markup.describe(tag, attributes, True)[1] and not attributes.endswith(
                "/"
            ):
                self._muted_tag, self._muted_depth, self._muted_nesting = (
                    tag,
                    len(self._open),
                    1,
                )
            elif tag == "a":
                self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag in markup.BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_nesting -= 1
            self._muted_depth *= self._muted_nesting > 0
        elif tag == "a":
            self._link_depth = 0

    def _close_innermost(self) -> str:
        """Close the innermost block, along with any inline element left open inside it, and return its tag."""
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._link_depth *= self._link_depth <= len(self._open)
        self._muted_depth *= self._muted_depth <= len(self._open)
        return tag

    def _node_for(self, tag: str, attributes: str) -> int:
        parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)][1]
        siblings = self._children[parent]
        label, boilerplate = markup.describe(
            tag, attributes, self._open_tags["article"] + self._open_tags["main"] > 0
        )
        if len(siblings) >= _MAX_SIBLINGS:
            label = tag
        # Containers with no class, role or id keywords can only be distinguished by position.
        position = (
            len(siblings)
            if label in _DIVIDERS and len(siblings) < _MAX_SIBLINGS
            else None
        )
        node = siblings.setdefault((label, boilerplate, position), len(self.tags))
        if node == len(self.tags):
            columns = (
                self.tags,
                self.labels,
                self.parents,
                self.furniture,
                self.repeats,
                self._children,
            )
            for column, value in zip(columns, (tag, label, parent, boilerplate, 0, {})):
                column.append(value)
        self.repeats[node] += 1
        return node

    def _add_text(self, text: str) -> None:
        if self._muted_depth:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._pieces.append(text)
        self._link_chars += len(text) if self._link_depth else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, except from containers with the headline and most text."""
        chars = [0] * len(self.tags)
        for block in self.blocks:
            chars[block.node] += (
                len(block.text) - block.link_chars
                if self.tags[block.node] != "h1"
                else 0
            )
        chars = self.totals(chars)
        content_tag_counts = self.totals([tag in ("h1", "main") for tag in self.tags])
        for node in range(1, len(self.tags)):
            wraps_content = content_tag_counts[node] > 0 and 2 * chars[node] > chars[0]
            self.furniture[node] = self.furniture[self.parents[node]] or (
                self.furniture[node] and not wraps_content
            )
