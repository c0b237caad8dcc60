"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut only if they are longer than a sequence.  Pieces are dealt at random into
groups of bounded size, so that every group has lengths like the whole, and each group is
packed by itself: best fit first, then a local search that moves and swaps pieces between
underfull sequences.  Every step makes the sum of squared fills grow, which empties some
sequences into others.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from opsdeck.llm import textcols, wordtable

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
# Pieces packed together, about.
GROUP_PIECES = 20_000
# A special token of the tokenizer; it parts words that are encoded together.
SEPARATOR = "<|endoftext|>"
END_OF_DOCUMENT = 0


# Words of Latin letters, with or without common signs after them.
PLAIN_WORD = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#|]*)$"


class Encoder:
    """The tokenizer of a file, and a fast merger of the same vocabulary for plain words.

    The merger works on bytes, with a zero byte as the mark for the end of a word; ids in the
    vocabulary are in merge order, so they serve as its ranks.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.separator = self.full.token_to_id(SEPARATOR)
        letters = set(ByteLevel.alphabet())
        printed = [b for b in range(256) if chr(b) in letters]
        others = sorted(letters - {chr(b) for b in printed})
        byte_of = {chr(b): b for b in printed} | dict(
            zip(others, (b for b in range(256) if b not in printed)))
        ranks = {}
        for token, number in self.full.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>") or token
            ranks[bytes(byte_of[c] for c in stem) + b"\0" * (stem != token)] = number
        self.ends = np.zeros(len(ranks), bool)
        for token, number in ranks.items():
            self.ends[number] = token.endswith(b"\0")
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks,
                                       special_tokens={})

    def encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of words that match ``PLAIN_WORD``: the letters, then the signs."""
        split = pc.replace_substring_regex(pc.utf8_lower(words), r"([^\pL]+)$", "\0\\1")
        parts = 1 + pc.match_substring_regex(words, r"[^\pL]$").to_numpy(zero_copy_only=False)
        ids = np.array(self.plain.encode_ordinary("\0".join([*split.to_pylist(), ""])), np.uint32)
        ends = np.flatnonzero(self.ends[ids])[np.cumsum(parts) - 1]
        return ids, np.diff(ends, prepend=-1)

    def encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of any words.  Many are encoded at once, with a special token between them,
        but for words that seem to hold a special token themselves."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        texts = words.to_pylist()
        for low in range(0, len(texts), 5_000):
            part = texts[low:low + 5_000]
            if any("<|" in w for w in part):
                found = [self.full.encode(w, add_special_tokens=False).ids for w in part]
                ids += [np.array(f, np.uint32) for f in found]
                sizes.append(np.array([len(f) for f in found], np.int64))
                continue
            found = np.array(self.full.encode(SEPARATOR.join([*part, ""]),
                                              add_special_tokens=False).ids, np.uint32)
            sizes.append(np.diff(np.flatnonzero(found == self.separator), prepend=-1) - 1)
            ids.append(found[found != self.separator])
        return np.concatenate(ids), np.concatenate(sizes)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_words(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all words, and where each word's ids start and how many they are.

    No token of this tokenizer spans white space, so words can be encoded apart from their text.
    """
    plain = pc.match_substring_regex(words, PLAIN_WORD)
    first, first_sizes = encoder(path).encode_plain(words.filter(plain)) if pc.any(plain).as_py() \
        else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    rest, rest_sizes = encoder(path).encode_any(words.filter(pc.invert(plain)))
    sizes = np.concatenate([first_sizes, rest_sizes])
    plain = plain.to_numpy(zero_copy_only=False)
    order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
    return np.concatenate([first, rest]), (np.cumsum(sizes) - sizes)[order], sizes[order]


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each followed by the end-of-document id, and where each
    text starts (with the end appended)."""
    words = wordtable.words_of(texts)
    ids, begin, size = encode_words(words.distinct, path)
    begin, size = np.append(begin, len(ids)), np.append(size, 1)
    ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
    codes = np.insert(words.codes, words.starts[1:], len(begin) - 1)
    sizes = size[codes]
    ends = np.cumsum(sizes)
    flat = ids[np.repeat(begin[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    last = words.starts[1:] + np.arange(len(texts))
    return flat, np.concatenate([[0], ends[last]])


def pieces(text: Column, path: str, length: int = SEQUENCE_LENGTH) -> Column:
    """Array of pieces of each text: piece (from 0), start, length and CRC-32 of its ids as
    little-endian 32-bit numbers.  A null or empty text is one piece, of the end id alone."""
    fields = ["piece", "start", "length", "ids_crc32"]
    schema = T.ArrayType(T.StructType([T.StructField(f, T.LongType()) for f in fields]))

    @F.arrow_udf(schema)
    def cut(texts: pa.Array) -> pa.Array:
        rows, counts = [], [0]
        for part in wordtable.slices(texts):
            ids, starts = token_ids(part, path)
            data = memoryview(ids.astype("<u4").tobytes())
            for low, high in zip(starts.tolist(), starts[1:].tolist()):
                counts.append(-(-(high - low) // length))
                for n, at in enumerate(range(low, high, length)):
                    end = min(at + length, high)
                    rows.append((n, at - low, end - at, zlib.crc32(data[4 * at:4 * end])))
        table = np.array(rows, np.int64).reshape(-1, len(fields))
        values = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(fields))],
                                            names=fields)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), values)
    return cut(text)


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest sequence that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free places and bin, sorted
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at == len(room):
            free, b = length, len(bins)
            bins.append([])
        else:
            free, b = room.pop(at)
        bins[b].append(i)
        if free > size:
            insort(room, (free - size, b))
    return bins


def empty_bins(sizes: np.ndarray, bins: list[list[int]], length: int, patience: int = 50) -> list[list[int]]:
    """Local search between underfull bins.

    The emptiest bin gives its pieces away: each is moved to the fullest bin with room, or
    swapped for one or two smaller pieces of another bin, whichever fills that bin most.  Every
    step raises the sum of squared fills.  The search ends when no packing can need fewer
    bins, or when ``patience`` bins in a row could not be emptied.
    """
    least = -(-int(sizes.sum()) // length)
    fill = np.array([int(sizes[b].sum()) for b in bins], np.int64)
    owner = np.full(len(sizes), -1)
    for b, held in enumerate(bins):
        if fill[b] < length:
            owner[held] = b
    active = np.flatnonzero(owner >= 0)
    open_bins, failed, stuck = len(bins), 0, np.zeros(len(bins), bool)
    while open_bins > least and failed < patience:
        candidates = np.flatnonzero((fill > 0) & (fill < length) & ~stuck)
        if len(candidates) < 2:
            break
        source = int(candidates[fill[candidates].argmin()])
        if not give_away(source, sizes, owner, fill, active, length):
            stuck[source], failed = True, failed + 1
            continue
        stuck[:] = False
        if fill[source] == 0:
            open_bins, failed = open_bins - 1, 0
    moved: dict[int, list[int]] = {}
    for i in active.tolist():
        moved.setdefault(int(owner[i]), []).append(i)
    whole = [held for held in bins if owner[held[0]] < 0]
    return whole + list(moved.values())


def give_away(source: int, sizes: np.ndarray, owner: np.ndarray, fill: np.ndarray,
              active: np.ndarray, length: int) -> bool:
    """Take one step that makes ``source`` emptier and another bin fuller; false if there is none."""
    own = active[owner[active] == source]
    others = active[(owner[active] != source) & (fill[owner[active]] < length)]
    if not len(others):
        return False
    bins = owner[others]
    for i in own[np.argsort(-sizes[own], kind="stable")]:
        size = int(sizes[i])
        # Move: the fullest bin with room for the piece.
        fits = fill[bins] + size <= length
        if fits.any():
            shift([int(i)], int(bins[fits][fill[bins[fits]].argmax()]), [], source, sizes, owner, fill)
            return True
        # One for one: the swap that leaves the other bin fullest.
        after = fill[bins] + size - sizes[others]
        good = (after <= length) & (sizes[others] < size) & (after > fill[source])
        if good.any():
            j = int(others[good][after[good].argmax()])
            shift([int(i)], int(owner[j]), [j], source, sizes, owner, fill)
            return True
        # Two for one: neighbours by size within a bin.
        order = np.lexsort((sizes[others], bins))
        a, b = others[order][:-1], others[order][1:]
        both = sizes[a] + sizes[b]
        after = fill[owner[a]] + size - both
        good = (owner[a] == owner[b]) & (after <= length) & (both < size) & (after > fill[source])
        if good.any():
            k = int(np.flatnonzero(good)[after[good].argmax()])
            shift([int(i)], int(owner[a[k]]), [int(a[k]), int(b[k])], source, sizes, owner, fill)
            return True
    return False


def shift(out: list[int], target: int, back: list[int], source: int, sizes: np.ndarray,
          owner: np.ndarray, fill: np.ndarray) -> None:
    change = int(sizes[out].sum() - sizes[back].sum()) if back else int(sizes[out].sum())
    owner[out], fill[target], fill[source] = target, fill[target] + change, fill[source] - change
    if back:
        owner[back] = source


def pack(parts: DataFrame, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a column ``length`` (1 to ``length``).

    ``parts`` should be stored rows, as it is counted first.  A group leaves at most a few
    sequences underfull, whatever the number of groups.
    """
    groups = max(1, -(-parts.count() // group_pieces))
    schema = T.StructType([*parts.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="pack_group")
        sizes = rows["length"].to_numpy(np.int64)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for b, held in enumerate(empty_bins(sizes, best_fit(sizes, length), length)):
            sequence[held] = (int(key[0]) << 32) + b
            offset[held] = np.cumsum(sizes[held]) - sizes[held]
        return rows.assign(sequence_id=sequence, offset=offset)

    # Numbers of stored rows stay the same, and equal rows have different ones.
    by = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return parts.withColumn("pack_group", by).groupBy("pack_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every row of ``docs`` is packed, repeated ones and those with null ids or texts too.
    """
    parts = docs.select(F.col(id_col).alias("doc_id"), F.explode(pieces(F.col(text_col), path, length))
                        .alias("p")).select("doc_id", "p.*")
    return pack(textcols.written(parts), length)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(textcols.read_table(spark, tables_dir, "documents"), path)
