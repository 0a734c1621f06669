"""Simple-8b word-aligned coding of token ids, vectorised over blocks.

Every 64-bit word holds a 4-bit selector and 60 bits of data: 3 ids of 20 bits,
4 of 15, and so on up to 60 ids of one bit.  Ids are coded in blocks of
``BLOCK`` so that many blocks are encoded and decoded side by side and any block
can be decoded alone from its word offset.  An id of more than 20 bits is an
escape: its place in the words holds zero and its value is kept in a list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 240
COUNTS = np.array([3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = 60 // COUNTS
_WIDEST = int(COUNTS[-1])


@dataclass
class Coded:
    """One run of ids: their number, words, first word of each block, and escapes."""

    n_ids: int
    words: np.ndarray
    block_offsets: np.ndarray
    escape_at: np.ndarray
    escape_ids: np.ndarray


def encode(ids: np.ndarray) -> Coded:
    """Code ids (unsigned integers of up to 64 bits)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    ids = np.asarray(ids)
    escape_at = np.flatnonzero(ids >> int(BITS[0]))
    escape_ids = ids[escape_at].astype(np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint32)
    flat[:n] = ids & ((1 << int(BITS[0])) - 1)
    flat[escape_at] = 0
    # Zeros behind each block let its last word be filled up.
    row = BLOCK + _WIDEST
    values = np.zeros((blocks, row), np.uint32)
    values[:, :BLOCK] = flat.reshape(blocks, BLOCK)

    # For each position, the selector that fits the most ids from there on.
    width = np.frexp(values.astype(np.float32))[1].astype(np.uint8)
    best = np.zeros((blocks, BLOCK), np.uint8)
    most = width[:, :BLOCK].copy()
    for span in range(2, _WIDEST + 1):
        np.maximum(most, width[:, span - 1 : span - 1 + BLOCK], out=most)
        if span > COUNTS[0] and span in COUNTS:
            best += most <= BITS[np.flatnonzero(COUNTS == span)[0]]  # a longer run fits only if shorter ones do

    # All blocks take one word at a time, until each has reached its end.
    block, at = np.arange(blocks), np.zeros(blocks, np.int64)
    taken = [(block[:0], at[:0], best[:0, 0])]
    while len(block):
        selector = best[block, at]
        taken.append((block, at, selector))
        at = at + COUNTS[selector]
        going = at < BLOCK
        block, at = block[going], at[going]
    block, at, selector = (np.concatenate(x) for x in zip(*taken))
    order = np.argsort(block * BLOCK + at)
    block, at, selector = block[order], at[order], selector[order]

    words = selector.astype(np.uint64) << np.uint64(60)
    first, flat = block * row + at, values.reshape(-1)
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        rows = np.flatnonzero(selector == s)
        start, packed = first[rows], words[rows]
        for i in range(count):
            packed |= flat.take(start + i).astype(np.uint64) << np.uint64(i * bits)
        words[rows] = packed
    return Coded(n, words, np.searchsorted(block, np.arange(blocks)), escape_at, escape_ids)


def decode(coded: Coded) -> np.ndarray:
    """The ids of a run, as unsigned 64-bit integers."""
    blocks = len(coded.block_offsets)
    out = np.zeros((blocks, BLOCK + _WIDEST), np.uint64)
    if blocks:
        selector = (coded.words >> np.uint64(60)).astype(np.int64)
        before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
        per_block = np.diff(np.append(coded.block_offsets, len(coded.words)))
        first = np.repeat(before[coded.block_offsets], per_block)
        place = np.repeat(np.arange(blocks), per_block) * out.shape[1] + before - first
        flat = out.reshape(-1)
        for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
            rows = np.flatnonzero(selector == s)
            for i in range(count):
                flat[place[rows] + i] = coded.words[rows] >> np.uint64(i * bits) & np.uint64((1 << int(bits)) - 1)
    ids = np.ascontiguousarray(out[:, :BLOCK]).reshape(-1)[: coded.n_ids]
    ids[coded.escape_at] = coded.escape_ids
    return ids
