"""Chain exact matches between two texts and align the surrounding words."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

# Stop extending an alignment after this many consecutive edits without a score improvement.
_MAX_STALLED_EDITS = 4


class Match(NamedTuple):
    """An exact match of `length` words at `start` in a document and `source_start` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A pair of aligned word spans with `n_equal` matching words and `n_edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_equal: int
    n_edits: int


class MaxFenwickTree:
    """Fenwick tree with O(log n) updates and prefix maximum queries."""

    def __init__(self, size: int, min_value):
        self._tree = [min_value] * (size + 1)

    def raise_to(self, position: int, value) -> None:
        """Update the zero-based `position` to `value` if that exceeds its current value."""
        position += 1
        while position < len(self._tree) and self._tree[position] < value:
            self._tree[position] = value
            position += position & -position

    def among_first(self, prefix_length: int):
        """Return the maximum value in the first `prefix_length` positions."""
        max_value = self._tree[0]
        while prefix_length:
            max_value = max(max_value, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_value


def chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and its predecessor index (-1 if none).

    `matches` must be sorted by start. A chain's score is its matched word count minus `gap_cost`
    per word skipped in either text. The gap penalty separates into one term per match, so the best
    predecessor can be found with a prefix maximum query.
    """
    ends = [(match.end, match.source_end) for match in matches]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    score_tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while ends[pending[-1]][0] <= start:
            index = pending.pop()
            adjusted_score = scores[index] + gap_cost * sum(ends[index])
            score_tree.raise_to(
                bisect_left(source_ends, ends[index][1]), (adjusted_score, index)
            )
        adjusted_score, best_index = score_tree.among_first(
            bisect_right(source_ends, source_start)
        )
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(best_index if gain > 0 else -1)
    return scores, predecessors


def chains(
    matches: Sequence[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Yield chains from matches sorted by start, best first, splitting at gaps over `max_gap`."""
    scores, predecessors = chain_scores(matches, gap_cost)
    visited = set()
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        reversed_chain = []
        while index >= 0 and index not in visited:
            visited.add(index)
            if (
                reversed_chain
                and max(_gaps(matches[index], reversed_chain[-1])) > max_gap
            ):
                yield reversed_chain[::-1]
                reversed_chain = []
            reversed_chain.append(matches[index])
            index = predecessors[index]
        if reversed_chain:
            yield reversed_chain[::-1]


def align(
    chain: Sequence[Match],
    words: Sequence,
    source: Sequence,
    edit_cost: float,
    max_extension: int,
) -> Iterator[Alignment]:
    """Yield alignments for the longest chain segments where `n_equal >= edit_cost * n_edits`.

    Gaps are aligned exactly, and each segment is extended by up to `max_extension` words per side.
    """
    cum_equal, cum_edits = [0], [0]
    for left, right in pairwise(chain):
        gap = (
            words[left.end : right.start],
            source[left.source_end : right.source_start],
        )
        distance = edit_distance(*gap)
        cum_equal.append(cum_equal[-1] + left.length + max(map(len, gap)) - distance)
        cum_edits.append(cum_edits[-1] + distance)
    start_scores = [
        n_equal - edit_cost * n_edits for n_equal, n_edits in zip(cum_equal, cum_edits)
    ]
    end_scores = [score + match.length for score, match in zip(start_scores, chain)]
    suffix_maxima = list(accumulate(reversed(end_scores), max))

    first = 0
    while first < len(chain):
        last = len(chain) - 1 - bisect_left(suffix_maxima, start_scores[first])
        head, tail = chain[first], chain[last]
        left_len, source_left_len, left_edits = _extend_alignment(
            words[max(head.start - max_extension, 0) : head.start][::-1],
            source[max(head.source_start - max_extension, 0) : head.source_start][::-1],
            edit_cost,
        )
        right_len, source_right_len, right_edits = _extend_alignment(
            words[tail.end : tail.end + max_extension],
            source[tail.source_end : tail.source_end + max_extension],
            edit_cost,
        )
        extension_matches = (
            max(left_len, source_left_len)
            + max(right_len, source_right_len)
            - left_edits
            - right_edits
        )
        yield Alignment(
            head.start - left_len,
            tail.end + right_len,
            head.source_start - source_left_len,
            tail.source_end + source_right_len,
            cum_equal[last] + tail.length - cum_equal[first] + extension_matches,
            cum_edits[last] - cum_edits[first] + left_edits + right_edits,
        )
        first = last + 1


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Return the Levenshtein distance between `a` and `b`.

    Each column of the dynamic programming matrix is encoded as two bit vectors holding its
    positive and negative vertical deltas (Myers, 1999).
    """
    position_masks = _position_bitmasks(a)
    full_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in b:
        match_or_neg = position_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def lcs_length(a: Sequence, b: Sequence) -> int:
    """Return the longest common subsequence length using bit vectors (Crochemore et al., 2001)."""
    position_masks = _position_bitmasks(a)
    full_mask = (1 << len(a)) - 1
    unmatched = full_mask
    for word in b:
        if match_mask := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + match_mask | unmatched - match_mask) & full_mask
    return len(a) - unmatched.bit_count()


def _position_bitmasks(words: Sequence) -> dict:
    masks = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _extend_alignment(
    a: Sequence, b: Sequence, edit_cost: float
) -> tuple[int, int, int]:
    """Return the lengths of the best-scoring prefixes of `a` and `b`, and their edit distance."""
    best_extension, best_score = (0, 0, 0), 0
    if set(a[: _MAX_STALLED_EDITS + 1]).isdisjoint(b[: _MAX_STALLED_EDITS + 1]):
        return best_extension
    for n_edits, wavefront in zip(count(), _wavefronts(a, b)):
        for diagonal, offset in wavefront.items():
            score = offset + max(diagonal, 0) - (1 + edit_cost) * n_edits
            if score > best_score:
                best_extension = (offset, offset + diagonal, n_edits)
                best_score = score
        if n_edits >= best_extension[2] + _MAX_STALLED_EDITS:
            break
    return best_extension


def _wavefronts(a: Sequence, b: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching offset in `a` on each diagonal for 0, 1, 2, ... edits."""
    wavefront = {0: 0}
    while True:
        for diagonal, offset in wavefront.items():
            limit = min(len(a), len(b) - diagonal)
            while offset < limit and a[offset] == b[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = min(offset, limit)
        yield wavefront
        wavefront = {
            diagonal: max(
                wavefront.get(diagonal - 1, -1),
                wavefront.get(diagonal, -2) + 1,
                wavefront.get(diagonal + 1, -2) + 1,
            )
            for diagonal in range(
                max(min(wavefront) - 1, -len(a)), min(max(wavefront) + 1, len(b)) + 1
            )
        }


def _gaps(left: Match, right: Match) -> tuple[int, int]:
    return right.start - left.end, right.source_start - left.source_end
