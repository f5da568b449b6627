"""Exact edit distance threshold checks for strings of any length.

Spark's built-in ``levenshtein`` fills a banded matrix cell by cell, which takes seconds for one pair of long lines.
"""

from collections import defaultdict, deque

_ANCHOR_LENGTH = 12


def within_edits(one: str, other: str, limit: int) -> bool:
    """Check whether the Levenshtein distance between ``one`` and ``other``, in code points, is at most ``limit``."""
    return is_evidently_within(one, other, limit) or edit_distance(one, other) <= limit


def is_evidently_within(one: str, other: str, limit: int) -> bool:
    """Fast path for near-duplicates: align on common substrings until the distance upper bound is within ``limit``."""
    unaligned = deque([(one, other)])
    upper_bound = max(len(one), len(other))
    while unaligned and upper_bound > limit:
        one, other = unaligned.popleft()
        for quarter in (2, 1, 3, 0, 4) if len(one) >= _ANCHOR_LENGTH else ():
            start = (len(one) - _ANCHOR_LENGTH) * quarter // 4
            match_pos = _find_nearest_anchor(
                other, one[start : start + _ANCHOR_LENGTH], start, limit
            )
            if match_pos >= 0:
                upper_bound -= max(len(one), len(other))
                for one_part, other_part in (
                    (one[:start], other[:match_pos]),
                    (
                        one[start + _ANCHOR_LENGTH :],
                        other[match_pos + _ANCHOR_LENGTH :],
                    ),
                ):
                    if one_part != other_part:
                        upper_bound += max(len(one_part), len(other_part))
                        unaligned.append((one_part, other_part))
                break
    return upper_bound <= limit


def _find_nearest_anchor(text: str, anchor: str, pos: int, max_offset: int) -> int:
    """Return the start index of ``anchor`` in ``text`` nearest to ``pos``, or -1 if none is within ``max_offset``."""
    after = text.find(anchor, pos, pos + _ANCHOR_LENGTH + max_offset)
    before = text.rfind(
        anchor,
        max(pos - (max_offset if after < 0 else after - pos), 0),
        pos + _ANCHOR_LENGTH,
    )
    return after if before < 0 else before


def edit_distance(one: str, other: str) -> int:
    """Compute the Levenshtein distance one column at a time with the bit-parallel algorithm (Myers, 1999)."""
    char_masks: dict[str, int] = defaultdict(int)
    for index, character in enumerate(one):
        char_masks[character] |= 1 << index
    full_mask = (1 << len(one)) - 1
    # Bit vectors of the +1 and -1 vertical deltas in the current column of the distance matrix.
    vert_pos, vert_neg = full_mask, 0
    for character in other:
        match_mask = char_masks[character] | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | full_mask ^ (diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(other) + vert_pos.bit_count() - vert_neg.bit_count()
