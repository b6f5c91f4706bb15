"""Burrows-Wheeler transforms of string collections, merged without sorting suffixes again.

Strings end in a sentinel (symbol 0; text bytes count from 1).  A transform holds,
for each suffix in order, the few symbols before it.  Merging starts from the
shards' transforms one after the other and refines the interleaving: one stable
pass by preceding symbols orders all suffixes by that many more characters.  Each
pass also splits the blocks of suffixes that agree so far, so at the end the
blocks are exactly the groups with a common prefix of the depth asked for.
"""

from __future__ import annotations

import numpy as np

#: Symbols that fit one 64-bit word, at nine bits each.
_WORD = 7


def _words(symbols: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` symbols from each place on as one number, with zeros behind a sentinel."""
    padded = np.concatenate([symbols, np.zeros(width, dtype=symbols.dtype)])
    word, inside = np.zeros(len(symbols), dtype=np.uint64), np.ones(len(symbols), dtype=bool)
    for at in range(width):
        here = padded[at:at + len(symbols)]
        inside &= here != 0
        word = (word << np.uint64(9)) | (here * inside)
    return word


def _stable_order(numbers: np.ndarray) -> np.ndarray:
    """Stable sort order of numbers below 2^32, by halves, since short numbers sort in linear time."""
    order = np.argsort((numbers & 0xFFFF).astype(np.uint16), kind="stable")
    high = (numbers >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def shard_transform(symbols: np.ndarray, depth: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Transform (``width`` preceding symbols) and suffix array of one shard, in order of ``depth`` symbols or more."""
    ends = np.flatnonzero(symbols == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))  # symbols before the sentinel
    word = np.concatenate([_words(symbols, _WORD), np.zeros(depth, dtype=np.uint64)])
    keys = [np.where(left >= at, word[at:at + len(symbols)], 0) for at in range(0, depth, _WORD)]
    suffixes = np.lexsort(keys[::-1])
    return _words(symbols, width)[(suffixes - width) % len(symbols)], suffixes


def merge_transforms(transforms: list[np.ndarray], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaving (which shard each merged suffix is from) and block numbers after some passes."""
    shard = np.repeat(np.arange(len(transforms), dtype=np.int32), [len(t) for t in transforms])
    distinct, whole = np.unique(np.concatenate(transforms), return_inverse=True)
    whole = whole.astype(np.uint32)
    ended = distinct & np.uint64(511) == 0
    block, place = np.zeros(len(shard), dtype=np.int32), np.empty(len(shard), dtype=np.int32)
    for _ in range(passes):
        place[_stable_order(shard)] = np.arange(len(shard), dtype=np.int32)  # place in the concatenated transforms
        before = whole[place]
        order = _stable_order(before)
        before, came = before[order], block[order]
        # What holds a sentinel is a block of its own: strings never match beyond their ends.
        new = ended[before]
        new[1:] |= (before[1:] != before[:-1]) | (came[1:] != came[:-1])
        shard, block = shard[order], np.cumsum(new, dtype=np.int32)
    return shard, block


def repeated_prefixes(symbols: np.ndarray, depth: int, shard_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix positions of a sentinel-separated collection, and the number of the block of each.

    Suffixes share a block if and only if they agree in their first ``depth``
    symbols, none of them a sentinel.
    """
    ends = np.flatnonzero(symbols == 0) + 1
    cuts = [0]
    for end in ends:
        if end - cuts[-1] >= shard_symbols or end == len(symbols):
            cuts.append(int(end))
    width = next(w for w in range(_WORD, 0, -1) if depth % w == 0)
    shards = [shard_transform(symbols[a:b], depth, width) for a, b in zip(cuts, cuts[1:])]
    shard, block = merge_transforms([t for t, _ in shards], depth // width)
    positions = np.empty(len(symbols), dtype=np.int64)
    for i, (_, suffixes) in enumerate(shards):
        positions[shard == i] = suffixes + cuts[i]
    return positions, block
