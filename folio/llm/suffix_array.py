"""Suffix order and common prefixes of one text held in memory, in numpy."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, size: int) -> np.ndarray:
    """The eight bytes that begin at each of the first ``size`` positions, as a big-endian number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((size,), ">u8", padded, strides=(1,)).astype(np.uint64)


def _order(*keys: tuple[np.ndarray, int]) -> np.ndarray:
    """Indices that sort by the keys, first one first, ties by index. Each key comes with its width in bits."""
    size = len(keys[0][0])
    bits = max(1, size.bit_length())
    if bits + sum(width for _, width in keys) > 64:
        return np.lexsort([key for key, _ in reversed(keys)])
    packed = np.zeros(size, np.uint64)
    for key, width in keys:
        packed = (packed << np.uint64(width)) | key.astype(np.uint64)
    packed = (packed << np.uint64(bits)) | np.arange(size, dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes, ties by start.

    Larsson-Sadakane refinement: suffixes are sorted by a short prefix, then only
    groups that are still tied are sorted again, by the rank of the suffix one
    sorted length further on, which doubles that length each time.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int64)
    bits, wide, sorted_to = size.bit_length(), (size + 2 * depth + 6).bit_length(), 5
    key = words_at(text, size) >> np.uint64(24)
    order = _order((key, 40))
    key = key[order]
    tied = np.concatenate([[False], key[1:] == key[:-1]])  # with the suffix before it
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(tied, 0, slots))
    while sorted_to < depth:
        slots = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(slots):
            break
        members = order[slots]
        ahead = members + sorted_to
        # A suffix that ends within the sorted length precedes those it begins, the shorter first.
        following = np.where(ahead < size, rank[np.minimum(ahead, size - 1)] + sorted_to + 1, size - members)
        group = rank[members]
        again = _order((group, bits), (following, wide))
        members, group, following = members[again], group[again], following[again]
        order[slots] = members
        tied[slots] = np.concatenate([[False], (group[1:] == group[:-1]) & (following[1:] == following[:-1])])
        rank[members] = np.maximum.accumulate(np.where(tied[slots], 0, slots))
        sorted_to *= 2
    return order


def _common(text: np.ndarray, words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at each pair of starts."""
    size = len(text)
    length = np.zeros(len(left), np.int64)
    room = size - np.maximum(left, right)
    open_ = np.arange(len(left))
    for at in range(0, 64, 8):
        differ = words[left[open_] + at] ^ words[right[open_] + at]
        same = sum((differ >> np.uint64(shift) == 0).astype(np.int64) for shift in range(0, 64, 8))
        length[open_] = at + same
        open_ = open_[(same == 8) & (at + 8 < room[open_])]
    for pair in open_:  # long copies, in blocks that double
        i, j, at, block = left[pair], right[pair], 64, 256
        while at < room[pair]:
            end = min(at + block, room[pair])
            differ = text[i + at : i + end] != text[j + at : j + end]
            if differ.any():
                at += int(differ.argmax())
                break
            at, block = end, block * 2
        length[pair] = at
    return np.minimum(length, room)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the length of the prefix shared with the suffix before it; 0 for the first.

    Kasai's rule: where both suffixes of a pair move on by one byte, their common
    prefix is one byte shorter. Only pairs that begin such a chain are compared.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int64)
    words = words_at(text, size)
    before = np.full(size, -2, np.int64)
    before[order[1:]] = order[:-1]
    begins = np.concatenate([[True], before[1:] != before[:-1] + 1])
    shared = np.zeros(size, np.int64)
    at = np.arange(size)
    for _ in range(2):  # the second time for chains that ran out
        todo = np.flatnonzero(begins & (before >= 0))
        shared[todo] = _common(text, words, todo, before[todo])
        head = np.maximum.accumulate(np.where(begins, at, 0))
        chained = shared[head] - (at - head)
        begins = begins | (chained <= 0)
        shared = np.where(begins, shared, chained)
    todo = np.flatnonzero((chained <= 0) & (before >= 0))
    shared[todo] = _common(text, words, todo, before[todo])
    shared[order[0]] = 0
    return shared[order]
