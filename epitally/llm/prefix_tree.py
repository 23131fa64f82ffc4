"""Jaccard similarity self-join over a bounded number of sets, using a path-compressed prefix tree.

Each set lists its grams in the same global order, most frequent first, so similar sets share
prefixes. A probe computes its overlap with a prefix once for all sets under it, and prunes a
subtree when even its longest suffix could not reach the threshold.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, repeat
from typing import NamedTuple


class GramSet(NamedTuple):
    """A set of `size` shingles, as ascending `grams` with their shingle counts in `weights`.

    Shingles unique to this set count towards the size but are not listed. Sets with the same
    `label` are known to be in the same connected component.
    """

    doc_id: int
    label: int
    size: int
    grams: list[int]
    weights: list[int]


@dataclass(slots=True)
class _Node:
    grams: list[int]
    least_size: int
    most_left: int = 0
    labels: set[int] = field(default_factory=set)
    ending: list[GramSet] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class PrefixTree:
    """An index for finding sets whose Jaccard similarity to a probe meets a threshold."""

    def __init__(self, threshold: Fraction):
        # Two sets match if their overlap is at least `_share / _whole` of their combined size.
        self._share = threshold.numerator
        self._whole = threshold.numerator + threshold.denominator
        self._root = _Node([], 0)
        self._weights: dict[int, int] = {}

    def add(self, entry: GramSet) -> None:
        """Insert a set, which must list at least one gram."""
        suffix_weights = _suffix_weights(entry)
        node, depth = self._root, 0
        while depth < len(entry.grams):
            child = node.children.get(entry.grams[depth])
            if child is None:
                child = _Node(entry.grams[depth:], entry.size)
            elif (
                segment := entry.grams[depth : depth + len(child.grams)]
            ) != child.grams:
                child = self._split(child, segment)
            node.children[entry.grams[depth]] = child
            node, depth = child, depth + len(child.grams)
            node.least_size = min(node.least_size, entry.size)
            node.most_left = max(node.most_left, suffix_weights[depth])
            node.labels.add(entry.label)
        node.ending.append(entry)
        self._weights.update(zip(entry.grams, entry.weights))

    def similar(
        self, probe: GramSet, skip_label: Callable[[int], bool]
    ) -> Iterator[tuple]:
        """Yield `(set, overlap)` for each match, excluding labels where `skip_label` is true."""
        get_weight = dict(zip(probe.grams, probe.weights)).get
        suffix_weights = _suffix_weights(probe)
        stack = [(child, 0) for child in self._root.children.values()]
        while stack:
            node, overlap = stack.pop()
            if all(map(skip_label, node.labels)):
                continue
            overlap += sum(map(get_weight, node.grams, repeat(0)))
            max_remaining = min(
                node.most_left,
                suffix_weights[bisect_right(probe.grams, node.grams[-1])],
            )
            if not self._suffices(
                overlap + max_remaining, probe.size + node.least_size
            ):
                continue
            for other in node.ending:
                if self._suffices(overlap, probe.size + other.size) and not skip_label(
                    other.label
                ):
                    yield other, overlap
            stack.extend((child, overlap) for child in node.children.values())

    def _suffices(self, overlap: int, combined_size: int) -> bool:
        return overlap * self._whole >= combined_size * self._share

    def _split(self, node: _Node, grams: list[int]) -> _Node:
        """Split `node` and return a new parent holding its common prefix with `grams`."""
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(node.grams, grams)) if a != b), len(grams)
        )
        prefix, node.grams = node.grams[:prefix_len], node.grams[prefix_len:]
        max_suffix_weight = node.most_left + sum(map(self._weights.get, node.grams))
        return _Node(
            prefix,
            node.least_size,
            max_suffix_weight,
            set(node.labels),
            [],
            {node.grams[0]: node},
        )


def similar_pairs(
    sets: Iterable[GramSet], threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield each matching pair once, as `(smaller id, larger id, Jaccard similarity)`."""
    tree = PrefixTree(threshold)
    for probe in sets:
        for other, overlap in tree.similar(probe, lambda label: False):
            ids = sorted((probe.doc_id, other.doc_id))
            yield *ids, overlap / (probe.size + other.size - overlap)
        tree.add(probe)


def connect(sets: Iterable[GramSet], threshold: Fraction) -> dict[int, int]:
    """Map each label to the smallest label in its connected component, using union-find.

    A probe skips subtrees that are already in its component, so a group of near duplicates costs
    about one comparison per member.
    """
    parents: dict[int, int] = {}

    def find(label: int) -> int:
        while (parent := parents.setdefault(label, label)) != label:
            parents[label] = parents[parent]
            label = parents[parent]
        return label

    tree = PrefixTree(threshold)
    for probe in sets:
        for other, _ in tree.similar(
            probe, lambda label: find(label) == find(probe.label)
        ):
            min_root, max_root = sorted((find(probe.label), find(other.label)))
            parents[max_root] = min_root
        tree.add(probe._replace(label=find(probe.label)))
    return {label: find(label) for label in parents}


def _suffix_weights(entry: GramSet) -> list[int]:
    """Return the suffix sums of the gram weights, with a trailing 0."""
    return list(accumulate(reversed(entry.weights), initial=0))[::-1]
