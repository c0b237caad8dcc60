"""Arrow helpers for functions that work once per distinct word instead of once per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of some texts: ``codes`` index ``distinct``; text i has those from
    ``starts[i]`` up to ``starts[i + 1]``."""
    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of texts of about ``size`` bytes each, so that memory does not grow with the batch.
    A longer text is a slice of its own.  Null texts become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + size, "right")))
        yield texts.slice(low, high - low)
        low = high


def words_of(texts: pa.Array) -> Words:
    """Split at ASCII white space and number the distinct words.  Empty strings can be among
    the words, where a text starts or ends with white space."""
    parts = pc.ascii_split_whitespace(texts)
    starts = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    return Words(coded.indices.to_numpy(), starts - starts[0], coded.dictionary)


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts (with the end appended)."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join(words.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    return points, np.concatenate([[0], np.cumsum(sizes)])


class Trie:
    """Strings as numbered nodes (0 is the root).  Edges are a sorted array of numbers
    made of node and letter, so many look-ups run at once."""

    def __init__(self, strings: list[str]):
        edges, self.parent, self.letter = {}, [-1], [0]
        self.node_of = {"": 0}
        self.depth = max(map(len, strings), default=0)
        for string in strings:
            node = 0
            for letter in map(ord, string):
                key = node << 21 | letter
                if key not in edges:
                    edges[key] = len(self.parent)
                    self.parent.append(node)
                    self.letter.append(letter)
                node = edges[key]
            self.node_of[string] = node
        self.edges = edges
        keys = np.array(sorted(edges), np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.targets = np.array([edges[k] for k in keys] + [-1], np.int64)

    def step(self, nodes: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The node after each letter, or -1."""
        wanted = nodes << 21 | letter
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.targets[at], -1)
