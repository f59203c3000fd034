"""Levenshtein distance for verifying near-duplicate lines."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    distinct_per_run,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
)

_PAIRS_PER_BATCH = 2048
# Rows of the distance matrix per strip, one for each bit of a machine word.
_STRIP_BITS = 64
# The scalar path is faster for fewer pairs or longer lines.
_FEWEST_IN_STEP = 32
_MAX_VECTORIZED_LENGTH = 4096
_MAX_VECTORIZED_COUNT = 1 << 12
_MAX_VECTORIZED_CELLS = 1 << 21
_COLUMNS_PER_BATCH = 16
# One scalar comparison costs about as much as adding this many columns to every strip.
_COLUMNS_PER_PAIR = 12
# The scalar path shifts its band down the distance matrix after this many columns.
_BAND_COLUMNS = 128
# Word offsets to try when realigning two lines after a mismatch, smallest total first.
_SKIP_OFFSETS = sorted(
    ((left, right) for left in range(4) for right in range(4)), key=sum
)[1:]


def edit_distance(first: str, second: str, limit: int | None = None) -> int:
    """Return the character-level Levenshtein distance between two strings.

    Uses Myers' bit-parallel algorithm: `vp` and `vn` hold the positive and negative vertical deltas
    of a distance matrix column. With a `limit`, only the diagonal band reachable within that many
    edits is computed, and a result above the limit means only that the distance exceeds it.
    """
    if len(first) < len(second):
        first, second = second, first
    limit = len(first) if limit is None else limit
    lower_bound = length_diff = len(first) - len(second)
    margin = (limit - length_diff) // 2
    char_masks = _build_char_bitmasks(first, set(second))
    top = height = corner_score = vp = vn = 0
    for start in range(0, len(second), _BAND_COLUMNS):
        if lower_bound > limit:
            break
        characters = second[start : start + _BAND_COLUMNS]
        dropped_rows = max(start - margin, 0) - top
        corner_score += _sum_vertical_deltas(vp, vn, dropped_rows) + len(characters)
        top, retained_rows = top + dropped_rows, height - dropped_rows
        diagonal = start + len(characters) + length_diff - top
        height = min(diagonal + margin, len(first) - top)
        band_mask = (1 << height) - 1
        vp = vp >> dropped_rows | band_mask >> retained_rows << retained_rows
        vn = vn >> dropped_rows
        matches = {
            character: char_masks[character] >> top & band_mask
            for character in set(characters)
        }
        for character in characters:
            xv = matches[character] | vn
            d0 = (((xv & vp) + vp) ^ vp | xv) & band_mask
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | band_mask ^ (d0 | hp)) & band_mask
            vn = d0 & hp
        # Scores are non-decreasing along the diagonal that ends in the final cell.
        lower_bound = corner_score + _sum_vertical_deltas(vp, vn, diagonal)
    return lower_bound


def is_similar(first: str, second: str, similarity: float) -> bool:
    """Return whether 1 - edit distance / length of the longer string is at least `similarity`."""
    max_edits = int((1 - similarity) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > max_edits:
        return False
    return (
        _word_diff_within_limit(first, second, max_edits)
        or edit_distance(first, second, max_edits) <= max_edits
    )


def may_be_similar(lines: list[str], similarity: float) -> np.ndarray:
    """Return a pairwise candidate matrix, false only where bigram counts rule out `is_similar`.

    With a sentinel at each end, n characters give n + 1 bigrams, and an edit changes at most two.
    """
    lengths = np.array(list(map(len, lines)), np.int32)
    codes = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    offsets = lengths_to_offsets(lengths + 1)
    bigrams, counts, _ = distinct_per_run(mix64(codes[:-1] << 32 | codes[1:]), offsets)
    occurrence_keys = bigrams.repeat(counts) + ranges(0, counts).view(np.uint64)
    unique_keys, columns = np.unique(occurrence_keys, return_inverse=True)
    rows = offsets_to_run_ids(offsets)
    shared_counts = np.zeros((len(lines), len(lines)), np.int32)
    batch_ids, columns = np.divmod(columns, _PAIRS_PER_BATCH)
    for batch_id in range(batch_ids.max() + 1):
        incidence = np.zeros(
            (len(lines), min(len(unique_keys), _PAIRS_PER_BATCH)), np.float32
        )
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    min_shared = lengths + 1 - 2 * ((1 - similarity) * lengths + 1e-9).astype(np.int32)
    return shared_counts >= np.where(
        lengths[:, None] > lengths, min_shared[:, None], min_shared
    )


class EncodedLines:
    """Lines encoded as one array of compact character ids for vectorized pairwise comparison."""

    def __init__(self, lines: list[str]):
        self._lines = lines
        self._lengths = np.array(list(map(len, lines)), np.int64)
        self._starts = (
            lengths_to_offsets(self._lengths + _STRIP_BITS)[:-1]
            + _STRIP_BITS
            + _MAX_VECTORIZED_LENGTH
        )
        # A common suffix does not affect the distance, so the last strip can extend into padding.
        padded = (" " * _STRIP_BITS).join(
            [" " * _MAX_VECTORIZED_LENGTH, *lines, " " * _MAX_VECTORIZED_LENGTH]
        )
        codes = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        is_used = np.zeros(codes.max() + 1, bool)
        is_used[codes] = True
        self._letters = np.count_nonzero(is_used)
        self._text = (np.cumsum(is_used) - 1).astype(np.min_scalar_type(self._letters))[
            codes
        ]

    def are_similar(
        self, first: np.ndarray, second: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Evaluate `is_similar` for each pair of line indexes."""
        is_shorter = self._lengths[first] <= self._lengths[second]
        pairs = np.where(is_shorter, [first, second], [second, first])
        starts = self._starts[pairs]
        lengths = self._lengths[pairs]
        max_edits = ((1 - similarity) * lengths[1] + 1e-9).astype(np.int64)
        prefix_lengths = _common_prefix_lengths(self._text, starts, lengths[0])
        starts = starts + prefix_lengths
        lengths = lengths - prefix_lengths
        lengths -= _common_prefix_lengths(
            self._text[::-1], len(self._text) - starts - lengths, lengths[0]
        )
        lower = lengths[1] - lengths[0]
        upper = lengths[1].copy()
        candidates = np.flatnonzero(
            (lower <= max_edits)
            & (max_edits < upper)
            & (upper <= _MAX_VECTORIZED_LENGTH)
        )
        candidates = candidates[np.argsort(-max_edits[candidates])]
        candidates = candidates[_count_scalar_fallback_pairs(max_edits[candidates]) :]
        batch_size = min(_MAX_VECTORIZED_COUNT, _MAX_VECTORIZED_CELLS // self._letters)
        for batch in np.array_split(candidates, len(candidates) // batch_size + 1):
            lower[batch], upper[batch] = self._bounds(
                starts[:, batch], lengths[:, batch], max_edits[batch]
            )
        similar = upper <= max_edits
        for pair in np.flatnonzero((lower <= max_edits) & ~similar):
            left = self._lines[first[pair]]
            right = self._lines[second[pair]]
            similar[pair] = is_similar(left, right, similarity)
        return similar

    def _bounds(
        self, starts: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a lower estimate and an upper bound for each pair's edit distance.

        The estimate exceeds `max_edits` only if the distance does. Myers' algorithm runs strip by
        strip over the diagonals reachable within `max_edits`. Scores are non-decreasing along the
        diagonal that ends in the final cell, so most pairs exit before their last strip.
        """
        length_diff = lengths[1] - lengths[0]
        margin = (max_edits - length_diff) // 2
        lower = length_diff.copy()
        upper = lengths[1].copy()
        corner_score = margin.copy()
        active = np.arange(len(max_edits))
        columns = np.arange(_STRIP_BITS + max_edits.max(initial=0))[:, None]
        deltas = np.where(columns < margin, np.int8(-1), np.int8(1))
        row_offset = 0
        while len(active) >= _FEWEST_IN_STEP:
            rows = starts[0, active] + row_offset
            first_columns = starts[1, active] + row_offset - margin[active]
            deltas = deltas[: _STRIP_BITS + max_edits[active[0]]]
            self._cross_strip(
                rows, first_columns, _STRIP_BITS + max_edits[active], deltas
            )
            row_offset += _STRIP_BITS
            before_diagonal = (
                columns[: len(deltas)] < (_STRIP_BITS + length_diff + margin)[active]
            )
            lower[active] = (
                corner_score[active]
                + _STRIP_BITS
                + (deltas * before_diagonal).sum(axis=0, dtype=np.int16)
            )
            upper[active] = lower[active] + np.maximum(
                lengths[0, active] - row_offset, 0
            )
            corner_score[active] += _STRIP_BITS + deltas[:_STRIP_BITS].sum(
                axis=0, dtype=np.int16
            )
            is_undecided = (lower[active] <= max_edits[active]) & (
                max_edits[active] < upper[active]
            )
            active = active[is_undecided]
            retained_deltas = deltas[_STRIP_BITS:].compress(is_undecided, axis=1)
            deltas = np.vstack(
                [retained_deltas, np.ones((_STRIP_BITS, len(active)), np.int8)]
            )
        return lower, upper

    def _cross_strip(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        widths: np.ndarray,
        deltas: np.ndarray,
    ) -> None:
        """Propagate horizontal `deltas` in place from the top of each pair's strip to its bottom.

        Pairs are sorted by descending width, so those that reach a column always form a prefix.
        """
        table_offsets = np.arange(len(rows)) * self._letters
        char_masks = np.zeros(len(rows) * self._letters, np.int64)
        mask_indexes = (
            sliding_window_view(self._text, _STRIP_BITS)[rows] + table_offsets[:, None]
        )
        np.add.at(
            char_masks,
            mask_indexes.ravel(),
            np.tile(1 << np.arange(_STRIP_BITS), len(rows)),
        )
        windows = sliding_window_view(self._text, _COLUMNS_PER_BATCH)
        vp = np.full(len(rows), -1)
        vn = np.zeros(len(rows), np.int64)
        for start in range(0, widths[0], _COLUMNS_PER_BATCH):
            count = np.count_nonzero(widths > start)
            batch_deltas = deltas[start : start + _COLUMNS_PER_BATCH, :count]
            char_ids = windows[columns[:count] + start].T[: len(batch_deltas)]
            matches = char_masks.take(
                np.add(char_ids, table_offsets[:count], order="C")
            )
            vp, vn = _advance_columns(matches, batch_deltas, vp[:count], vn[:count])


def _advance_columns(
    matches: np.ndarray, deltas: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `vp` and `vn` after a batch of columns, updating horizontal `deltas` in place."""
    # `not_hp` marks non-positive horizontal deltas and `hn` marks negative ones.
    all_not_hp = (deltas <= 0).astype(np.int64)
    all_hn = (deltas < 0).astype(np.int64)
    for eq, not_hp, hn in zip(matches, all_not_hp, all_hn):
        carry_starts = eq & vp
        shifted_hn = (carry_starts + vp + hn) ^ carry_starts ^ vp
        d0 = shifted_hn | eq | vn
        np.bitwise_and(d0, vp, hn)
        next_not_hp = (d0 | vp) ^ vn
        shifted_not_hp = next_not_hp + next_not_hp | not_hp
        not_hp[:] = next_not_hp
        d0_not_hp = d0 & shifted_not_hp
        vp = shifted_not_hp ^ d0_not_hp | shifted_hn
        vn = d0 ^ d0_not_hp
    np.subtract((all_not_hp >= 0).view(np.int8), (all_hn < 0).view(np.int8), out=deltas)
    return vp, vn


def _count_scalar_fallback_pairs(max_edits: np.ndarray) -> int:
    """Count the widest pairs for which the scalar path is cheaper than widening every strip."""
    widest = max_edits[:_FEWEST_IN_STEP]
    costs = widest + np.arange(len(widest)) * _COLUMNS_PER_PAIR
    return int(costs.argmin()) if len(costs) else 0


def _build_char_bitmasks(text: str, characters: set[str]) -> dict[str, int]:
    """Map each of the `characters` to a bitmask of its positions in `text`."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return {
        character: int.from_bytes(
            np.packbits(codes == ord(character), bitorder="little"), "little"
        )
        for character in characters
    }


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    """Return the net score change over the first `num_rows` rows of a column."""
    mask = (1 << num_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _common_prefix_lengths(
    text: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of `starts` in `text`, capped at `limits`."""
    windows = sliding_window_view(text, _STRIP_BITS)
    counts = np.zeros_like(limits)
    active = np.flatnonzero(limits)
    while len(active):
        mismatches = np.not_equal(*windows[starts[:, active] + counts[active]])
        has_mismatch = mismatches.any(axis=1)
        counts[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIP_BITS)
        active = active[~has_mismatch & (counts[active] < limits[active])]
    return np.minimum(counts, limits)


def _word_diff_within_limit(first: str, second: str, max_edits: int) -> bool:
    """Check in linear time whether a greedy word diff costs at most `max_edits` character edits."""
    left, right = first.split(" "), second.split(" ")
    i = j = cost = 0
    while i < len(left) and j < len(right) and cost <= max_edits:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        skips = (
            (a, b)
            for a, b in _SKIP_OFFSETS
            if left[i + a : i + a + 2] == right[j + b : j + b + 2]
        )
        a, b = next(skips, (1, 1))
        cost += max(_width(left[i : i + a]), _width(right[j : j + b]))
        i, j = i + a, j + b
    return cost + _width(left[i:]) + _width(right[j:]) <= max_edits


def _width(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)
