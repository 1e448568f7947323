"""Hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from thermowatch.llm.batches import mix, utf8

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z, and the number of words of each text."""
    data, offsets = utf8(texts)
    separator = np.zeros(256, bool)
    separator[list(SEPARATORS)] = True
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    begin = np.append(0, starts)  # bytes before the first word count from the start of the data
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    letters = mix(lower_table()[data].astype(np.uint64) | place.astype(np.uint64) << np.uint64(8))
    letters[~inside] = 0
    return np.add.reduceat(letters, starts), counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, and their number per text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    room = ends[owner] - np.arange(len(words))  # words from here to the end of the text
    padded = np.append(words, np.zeros(width, np.uint64))
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        part = padded[i:i + len(words)] * np.uint64(0x9E3779B97F4A7C15 + 2 * i) + np.uint64(i + 1)
        hashes += np.where(room > i, mix(part), np.uint64(0))
    whole = (room >= width) | (room == counts[owner])
    hashes, owner = mix(hashes[whole]), owner[whole]
    first = np.sort(np.unique(hashes ^ mix(owner), return_index=True)[1])
    return hashes[first], np.bincount(owner[first], minlength=len(counts))
