"""Simple-8b coding of token ids: as many ids to a 64-bit word as fit.

The top four bits of a word hold a selector: how many ids the word holds, and
so how many of the other 60 bits each has.  Ids are cut into blocks of a fixed
length; every block starts a new word, and its first word's offset is kept, so
that blocks are encoded and decoded side by side by vector operations.
An id of more than 60 bits is an escape: its word only marks the place, and the
whole id stands in a separate list, in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 256
ESCAPE = 0
# Ids per word for selectors 1 to 14, and the bits that each id gets.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(blocks: np.ndarray) -> np.ndarray:
    """For each id, the index in COUNTS of the fullest word that could start there."""
    size = blocks.shape[1]
    # The fullest word that each id fits into, then the greatest of these over as many ids as a word holds.
    needed = np.zeros((len(blocks), size + COUNTS[0]), "uint8")
    for bits in BITS[:-1]:
        needed[:, :size] += blocks >= np.uint64(1 << int(bits))
    best = np.full(blocks.shape, len(COUNTS) - 1, "uint8")
    held = 1
    for choice in range(len(COUNTS) - 2, -1, -1):
        more = COUNTS[choice] - held  # never more than are held
        needed = np.maximum(needed[:, :-more], needed[:, more:])
        held = COUNTS[choice]
        best -= needed[:, :size] <= choice
    return best


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the concatenated ids of several documents.

    Returns the words, the number of words of every block, and the escaped ids.
    A document of n ids has ceil(n / BLOCK_IDS) blocks.
    """
    ids, lengths = np.asarray(ids, "uint64"), np.asarray(lengths, "int64")
    block_lengths = lengths_of_blocks(lengths)
    n = len(block_lengths)
    if not n:
        return np.zeros(0, "uint64"), np.zeros(0, "int64"), np.zeros(0, "uint64")
    filled = np.arange(BLOCK_IDS) < block_lengths[:, None]
    blocks = np.zeros((n, BLOCK_IDS), "uint64")
    blocks[filled] = ids
    large = blocks > _PAYLOAD
    escapes = blocks[large]
    blocks[large] = _PAYLOAD  # widest, so that it gets a word of its own

    best = _selectors(blocks)
    blocks[large] = 0
    starts = np.zeros(blocks.shape, bool)
    rows, at = np.arange(n), np.zeros(n, "int64")
    while len(rows):
        starts[rows, at] = True
        at = at + COUNTS[best[rows, at]]
        going = at < block_lengths[rows]
        rows, at = rows[going], at[going]

    first = np.flatnonzero(starts)
    choice = best.ravel()[first]
    word = np.cumsum(starts.ravel()) - 1
    shift = np.minimum((np.arange(blocks.size) - first[word]) * BITS[choice][word], 63)
    words = np.add.reduceat(blocks.ravel() << shift.astype("uint64"), first)
    selector = np.where(large.ravel()[first], ESCAPE, choice.astype("int64") + 1)
    return words | (selector.astype("uint64") << np.uint64(60)), starts.sum(axis=1), escapes


def pack_each(documents: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(words, block_words, escapes) of each document, packed together for speed."""
    lengths = np.array([len(ids) for ids in documents], "int64")
    words, block_words, escapes = pack(np.concatenate(documents), lengths)
    word = block = escape = 0
    for blocks in -(-lengths // BLOCK_IDS):
        sizes = block_words[block : block + blocks]
        own = words[word : word + sizes.sum()]
        escaped = int((own >> np.uint64(60) == ESCAPE).sum())
        yield own, sizes, escapes[escape : escape + escaped]
        word, block, escape = word + len(own), block + blocks, escape + escaped


def unpack(words: np.ndarray, block_words: np.ndarray, lengths: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The concatenated ids that ``pack`` was given."""
    if not len(words):
        return np.zeros(0, "uint64")
    words = np.asarray(words, "uint64")
    selector = (words >> np.uint64(60)).astype("int64")
    choice = np.where(selector == ESCAPE, len(COUNTS), selector) - 1
    held = COUNTS[choice]
    # The last word of a block may have room to spare.
    last = np.cumsum(block_words) - 1
    before = np.cumsum(held)
    in_block = before[last] - np.concatenate([[0], before[last[:-1]]])
    held[last] -= in_block - lengths_of_blocks(np.asarray(lengths, "int64"))
    word = np.repeat(np.arange(len(words)), held)
    place = np.arange(len(word)) - np.repeat(np.cumsum(held) - held, held)
    bits = BITS[choice][word]
    ids = (words[word] & _PAYLOAD) >> (place * bits).astype("uint64")
    ids &= (np.uint64(1) << bits.astype("uint64")) - np.uint64(1)
    escaped = (selector == ESCAPE)[word]
    if escaped.any():
        ids[escaped] = escapes
    return ids


def lengths_of_blocks(lengths: np.ndarray) -> np.ndarray:
    """Ids in every block of documents with these numbers of ids."""
    blocks = -(-lengths // BLOCK_IDS)
    sizes = np.full(blocks.sum(), BLOCK_IDS)
    some = blocks > 0
    sizes[np.cumsum(blocks)[some] - 1] = (lengths - (blocks - 1) * BLOCK_IDS)[some]
    return sizes
