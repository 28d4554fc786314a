"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP (PLCP) array.

The algorithms are from Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix
Array Construction", and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array".
A text is an array of small integers terminated by a zero sentinel that occurs nowhere else.
"""

import numpy as np

_UNFILLED = -1
# Batches of these sizes fit in the CPU cache.
_SWEEP_BATCH_SIZE = 1 << 14
_COMPARE_BATCH_SIZE = 1 << 17


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``text``, in lexicographic suffix order."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    order = _induced_sort(text, is_s_type, lms_positions)
    lms_order = np.cumsum(is_lms, dtype=np.int32)[order[is_lms[order]]] - 1
    del order
    reduced_text = _name_lms_substrings(text, lms_positions, lms_order)
    if int(reduced_text.max()) + 1 < len(reduced_text):
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def build_plcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, indexed by text position.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining, irreducible values are computed by direct comparison.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    previous_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(previous_symbols != previous_symbols[predecessors])
    match_ends = np.arange(len(text))
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text)
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[ends] < text[ends + 1], np.diff(ends, prepend=-1)), True
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the seeds at their bucket tails, then induce the L-type and S-type suffixes in turn."""
    type_counts = np.bincount(
        2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_sizes = type_counts[::2] + type_counts[1::2]
    bucket_ends = np.cumsum(bucket_sizes)
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), type_counts)
    # Reversing the array and the alphabet turns filling from bucket tails into filling from heads.
    inverted_text = text.max() - text
    tails = len(text) - bucket_ends[::-1]

    # Suffix 0 induces nothing, so it is a safe placeholder in slots the first sweep must skip.
    order = np.where(is_l_slot, _UNFILLED, 0)
    _append_to_buckets(
        order[::-1], tails.copy(), seeds[::-1], inverted_text[seeds[::-1]]
    )
    _sweep(order, bucket_ends - bucket_sizes, text, ~is_s_type)
    order[1:][~is_l_slot[1:]] = _UNFILLED
    order = order[::-1].copy()
    _sweep(order, tails, inverted_text, is_s_type)
    return order[::-1]


def _sweep(
    order: np.ndarray, heads: np.ndarray, text: np.ndarray, type_mask: np.ndarray
) -> None:
    """Scan ``order`` once, appending each suffix's predecessor to its bucket if in ``type_mask``.

    All entries before the first unfilled slot are final, so they are processed as one batch.
    """
    # Nothing is ever induced into the first bucket, so zero can mark a masked-out predecessor.
    previous_symbols = np.insert((text * type_mask)[:-1], 0, 0)
    offset, lookahead = 0, 1
    while offset < len(order):
        batch = order[offset : offset + lookahead]
        first_unfilled = batch.argmin()
        if batch[first_unfilled] == _UNFILLED:
            batch = batch[:first_unfilled]
        offset += len(batch)
        lookahead = min(2 * len(batch) + 1024, _SWEEP_BATCH_SIZE)
        symbols = previous_symbols.take(batch)
        [inducing_indices] = (symbols != 0).nonzero()
        _append_to_buckets(
            order, heads, batch[inducing_indices] - 1, symbols[inducing_indices]
        )


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Write suffixes at their symbols' bucket heads, in input order, and advance the heads."""
    bucket_order = symbols.argsort(kind="stable")
    symbols = symbols[bucket_order].astype(np.intp)
    indices = np.arange(len(symbols))
    # Buckets never overflow, so head minus index peaks at the first suffix of each bucket.
    slots = np.maximum.accumulate(heads[symbols] - indices) + indices
    order[slots] = suffixes[bucket_order]
    heads[symbols] = slots + 1


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each LMS substring among the distinct ones."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    is_equal = lengths[1:] == lengths[:-1]
    ties = np.flatnonzero(is_equal)
    tie_lengths = lengths[ties]
    is_equal[ties] = (
        _common_prefix_lengths(text, starts[ties], starts[ties + 1], tie_lengths)
        >= tie_lengths
    )
    ranks = np.concatenate([[0], np.cumsum(~is_equal)])
    reduced_text = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_order] = ranks
    return reduced_text


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, exact up to ``limit`` symbols."""
    max_width = 512
    padded = np.pad(text, (0, max_width))
    limit = np.broadcast_to(limit, len(left))
    lengths = np.zeros(len(left), np.intp)
    pending, width = np.arange(len(left)), 8
    while len(pending):
        # View the block of symbols at each position as one void scalar to fetch it in one copy.
        blocks = np.ndarray(
            len(text), f"V{width * text.itemsize}", padded, strides=text.itemsize
        )
        next_pending = []
        for pairs in np.array_split(
            pending, len(pending) * width // _COMPARE_BATCH_SIZE + 1
        ):
            matched = lengths[pairs]
            lhs, rhs = (
                blocks[side[pairs] + matched].view(text.dtype) for side in (left, right)
            )
            mismatches = (lhs != rhs).reshape(-1, width)
            first_mismatch = mismatches.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[pairs] = matched = matched + np.where(
                is_full_match, width, first_mismatch
            )
            next_pending.append(pairs[is_full_match & (matched < limit[pairs])])
        pending = np.concatenate(next_pending)
        width = min(4 * width, max_width)
    return lengths
