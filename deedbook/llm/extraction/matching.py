"""Simple tree matching (Yang, 1991): the optimal alignment of two trees that preserves depth and sibling order."""

from functools import lru_cache

from xxhash import xxh3_64_intdigest

# Nodes match if their tags are equal. A match gets this score instead of 1 if the labels are equal too.
_LABEL_MATCH_SCORE = 3


class _Tree:
    def __init__(self, shape: str) -> None:
        nodes = [node.split(":") for node in shape.split(" ")]
        self.parents = [int(parent) for parent, _ in nodes]
        self.labels = [label for _, label in nodes]
        self.tags = [label.partition(".")[0] for label in self.labels]
        self.children: list[list[int]] = [[] for _ in nodes]
        for node in range(1, len(nodes)):
            self.children[self.parents[node]].append(node)


def digest(text: str) -> int:
    """Return a 63-bit hash of the text that is stable across processes."""
    return xxh3_64_intdigest(text.encode()) >> 1


def align_trees(shape: str, exemplar: str) -> dict[int, int]:
    """Align two ``Page.shape`` trees, mapping each matched node in ``shape`` to its node in ``exemplar``."""
    return dict(_match_subtrees(_Tree(shape), 0, _Tree(exemplar), 0)[1])


@lru_cache(1024)
def slots_of(shape: str, exemplar: str) -> tuple[int, ...]:
    """Return a host-wide slot id per node: its exemplar node, or a hash of the path from the nearest match above."""
    tree, slot_ids = _Tree(shape), []
    if shape == exemplar:
        return tuple(range(len(tree.labels)))
    alignment = align_trees(shape, exemplar)
    for node, (parent, label) in enumerate(zip(tree.parents, tree.labels)):
        slot_ids.append(
            alignment[node]
            if node in alignment
            else digest(f"{slot_ids[parent]}/{label}")
        )
    return tuple(slot_ids)


def _match_subtrees(
    left: _Tree, left_node: int, right: _Tree, right_node: int
) -> tuple[int, list[tuple[int, int]]]:
    if left.tags[left_node] != right.tags[right_node]:
        return 0, []
    rows = left.children[left_node]
    columns = right.children[right_node]
    child_matches = [
        [_match_subtrees(left, row, right, column) for column in columns]
        for row in rows
    ]
    scores = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in reversed(range(len(rows))):
        for j in reversed(range(len(columns))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + child_matches[i][j][0],
            )

    pairs, i, j = [(left_node, right_node)], 0, 0
    while scores[i][j]:
        if (
            child_matches[i][j][0]
            and scores[i][j] == scores[i + 1][j + 1] + child_matches[i][j][0]
        ):
            pairs += child_matches[i][j][1]
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return (
        scores[0][0]
        + (
            _LABEL_MATCH_SCORE
            if left.labels[left_node] == right.labels[right_node]
            else 1
        ),
        pairs,
    )
