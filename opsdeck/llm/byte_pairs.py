"""Byte-level BPE: texts to token ids and back, by DuckDB queries inside Spark tasks.

A text is cut into words by the vocabulary's split pattern.  A recursive query starts from one row
per byte of each distinct word, joins neighbouring rows with the table of merges, and contracts the
leftmost pair of the lowest rank until no pair is left.  Decoding joins ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdeck.llm import textcols, wordtable

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of words, and ids to decode, that one query takes; a longer word is a query's only one.
BLOCK_BYTES, BLOCK_IDS = 1 << 20, 1 << 19
# Bytes of texts that are split into words at once.
SLICE_BYTES = 4 << 20
# Words that a process remembers with their ids before it starts afresh.
REMEMBERED = 500_000
# Words of more bytes go to the query that contracts all pairs of a kind at once.
LONG_WORD = 256

# Both queries take rows of bytes (word, pos, id, next, next_pos) and give the rows of tokens left.
# ``next`` is the id of the following token, null at the end of a word.
WORD_MERGES = """
WITH RECURSIVE tokens(word, pos, id, next, next_pos, open) AS (
  SELECT word, pos, id, next, next_pos, true FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT t.*, m.id AS merged FROM (SELECT * FROM tokens WHERE open) t
     LEFT JOIN merges m ON m.a = t.id AND m.b = t.next),
   best AS (
     SELECT word, min((merged::BIGINT << 32) | pos) AS best, arg_min(next_pos, (merged::BIGINT << 32) | pos) AS gone
     FROM pairs WHERE merged IS NOT NULL GROUP BY word),
   step AS (
     SELECT b.word, (best & 4294967295)::INT AS first_pos, (best >> 32)::INT AS merged, gone, t.next, t.next_pos
     FROM best b JOIN tokens t ON t.word = b.word AND t.pos = b.gone)
   SELECT p.word, p.pos, CASE WHEN p.pos = first_pos THEN s.merged ELSE p.id END,
          CASE WHEN p.pos = first_pos THEN s.next WHEN p.next_pos = first_pos THEN s.merged ELSE p.next END,
          CASE WHEN p.pos = first_pos THEN s.next_pos ELSE p.next_pos END, s.word IS NOT NULL
   FROM pairs p LEFT JOIN step s ON s.word = p.word WHERE s.word IS NULL OR p.pos <> gone))
SELECT word, pos, id FROM tokens WHERE NOT open
"""

# A long word would need a round for each of its tokens.  Here a round contracts all pairs of the
# lowest rank, in runs of equal tokens every other one.  That equals one pair at a time
# unless the new token has a merge of lower rank (``once``); then only the leftmost pair is taken.
LONG_WORD_MERGES = """
WITH RECURSIVE tokens(word, pos, id, next, next_pos, open) AS (
  SELECT word, pos, id, next, next_pos, true FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT t.*, m.id AS merged, m.once FROM (SELECT * FROM tokens WHERE open) t
     LEFT JOIN merges m ON m.a = t.id AND m.b = t.next),
   best AS (SELECT word, min((merged::BIGINT << 32) | pos) AS best FROM pairs WHERE merged IS NOT NULL GROUP BY word),
   found AS (
     SELECT p.word, p.pos, p.next_pos, p.merged, p.id = p.next AS alike
     FROM pairs p JOIN best b ON p.word = b.word AND p.merged = (b.best >> 32)
     WHERE NOT once OR p.pos = (b.best & 4294967295)),
   runs AS (
     SELECT *, pos - (next_pos - pos) * row_number() OVER (PARTITION BY word ORDER BY pos) AS run
     FROM found WHERE alike),
   taken AS (
     SELECT word, pos, next_pos, merged FROM found WHERE NOT alike
     UNION ALL
     SELECT word, pos, next_pos, merged FROM (
       SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY pos) AS nth FROM runs) WHERE nth % 2 = 1),
   ends AS (
     SELECT p.word, p.pos, coalesce(t.merged, p.id) AS id, p.next, b.word IS NOT NULL AS open,
            CASE WHEN t.word IS NULL THEN p.next_pos ELSE g.next_pos END AS next_pos
     FROM pairs p LEFT JOIN best b ON b.word = p.word
     LEFT JOIN taken t ON t.word = p.word AND t.pos = p.pos
     LEFT JOIN tokens g ON g.word = t.word AND g.pos = t.next_pos
     WHERE NOT EXISTS (FROM taken x WHERE x.word = p.word AND x.next_pos = p.pos))
   SELECT e.word, e.pos, e.id, n.id, e.next_pos, e.open
   FROM ends e LEFT JOIN ends n ON n.word = e.word AND n.pos = e.next_pos))
SELECT word, pos, id FROM tokens WHERE NOT open
"""

# The vocabulary's bytes are held as characters of the same numbers.
DECODE = """
SELECT text, array_to_string(list(bytes ORDER BY pos), '') AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


class Merger:
    """A rank file as tables of an in-memory database, one for each Python process."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = pa.array(list(ranks), pa.binary()), np.array(list(ranks.values()), np.int32)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        halves = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        columns = np.array(halves, np.int32).reshape(-1, 3)
        # A task has one core, and blocks are small, so nothing is written to local disks.
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.register("pairs", pa.table({n: columns[:, i] for i, n in enumerate(["a", "b", "id"])}))
        self.database.execute("""
            CREATE TABLE merges AS
            SELECT a, b, id, coalesce(lowest < id, false) AS once FROM pairs LEFT JOIN (
              SELECT token, min(id) AS lowest
              FROM (SELECT a AS token, id FROM pairs UNION ALL SELECT b, id FROM pairs) GROUP BY token)
            ON token = id""")
        self.database.register("names", pa.table({"id": self.tokens[1], "bytes": [t.decode("latin-1") for t in ranks]}))
        self.database.execute("CREATE TABLE vocabulary AS FROM names")
        self.forget()

    def forget(self) -> None:
        """Know only the vocabulary: a word that is a token itself has that one id."""
        self.words, self.ids = self.tokens
        self.starts = np.arange(len(self.ids) + 1)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if len(self.words) > REMEMBERED:
            self.forget()
        words = words.cast(pa.binary())
        place = pc.index_in(words, self.words)
        new = place.is_null().to_numpy(zero_copy_only=False)
        place = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        if new.any():
            place[new] = len(self.words) + np.arange(new.sum())
            self.learn(words.filter(pa.array(new)))
        counts = np.diff(self.starts)[place]
        shift = np.repeat(self.starts[place] - np.cumsum(counts) + counts, counts)
        return self.ids[shift + np.arange(len(shift))], counts

    def learn(self, words: pa.Array) -> None:
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        counts, found = np.zeros(len(words), np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for query, chosen in ((WORD_MERGES, sizes <= LONG_WORD), (LONG_WORD_MERGES, sizes > LONG_WORD)):
            for block in blocks(np.flatnonzero(chosen & (sizes > 0)), sizes):
                ids, held = self.merge(query, words.take(pa.array(block)), sizes[block])
                counts[block] = held
                found.append((np.repeat(block, held), ids))
        owner, ids = (np.concatenate(f) for f in zip(*found))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, ids[np.argsort(owner, kind="stable")]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def merge(self, query: str, words: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters = self.byte_ids[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        ends = np.cumsum(sizes)
        pos = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        last = np.zeros(len(letters), bool)
        last[ends - 1] = True
        self.database.register("bytes", pa.table({
            "word": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), "pos": pos.astype(np.int32),
            "id": letters, "next": pa.array(np.roll(letters, -1), mask=last),
            "next_pos": pa.array((pos + 1).astype(np.int32), mask=last)}))
        rows = self.database.sql(query).to_arrow_table()
        word, pos, ids = (rows[name].to_numpy() for name in ("word", "pos", "id"))
        return ids[np.argsort(word.astype(np.int64) << 32 | pos)], np.bincount(word, minlength=len(sizes))

    def decode(self, ids: np.ndarray, owner: np.ndarray, texts: int) -> list[bytes]:
        """The bytes of ``texts`` texts, whose ids follow each other; ``owner`` is each id's text.
        Ids that the vocabulary lacks add nothing."""
        parts: list[list[bytes]] = [[] for _ in range(texts)]
        for low in range(0, len(ids), BLOCK_IDS):
            part = slice(low, low + BLOCK_IDS)
            self.database.register("ids", pa.table({
                "id": ids[part], "text": owner[part], "pos": np.arange(len(ids[part]), dtype=np.int32)}))
            rows = self.database.sql(DECODE).to_arrow_table()
            for text, data in zip(rows["text"].to_pylist(), rows["bytes"].to_pylist()):
                parts[text].append(data.encode("latin-1"))
        return [b"".join(p) for p in parts]


def blocks(chosen: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """``chosen`` in runs of about ``BLOCK_BYTES`` each."""
    number = np.cumsum(sizes[chosen]) // BLOCK_BYTES
    return [b for b in np.split(chosen, np.flatnonzero(np.diff(number)) + 1) if len(b)]


@lru_cache(maxsize=2)
def merger(path: str) -> Merger:
    return Merger(path)


def encode_texts(texts: pa.Array, path: str, pattern: str) -> pa.Array:
    split = regex.compile(pattern)
    values, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in wordtable.slices(texts, SLICE_BYTES):
        words = [split.findall(t) for t in part.to_pylist()]
        coded = pa.array([w for found in words for w in found], pa.string()).dictionary_encode()
        flat, counts = merger(path).encode(coded.dictionary)
        codes = coded.indices.to_numpy()
        sizes = counts[codes]
        done = np.cumsum(sizes)
        shift = (np.cumsum(counts) - counts)[codes] - (done - sizes)
        values.append(flat[np.repeat(shift, sizes) + np.arange(sizes.sum())])
        last = np.cumsum([len(found) for found in words])
        ends.append(ends[-1][-1] + np.concatenate([[0], done])[last])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()),
                                    pa.array(np.concatenate(values), pa.int32()))


def decode_ids(arrays: pa.Array, path: str) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(arrays.flatten(), -1).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(arrays), dtype=np.int32), sizes)
    return pa.array(merger(path).decode(flat, owner, len(arrays)), pa.binary())


def encode(text: Column, path: str, pattern: str = PATTERN) -> Column:
    """Token ids of each text as an array; a null or empty text has none.  Special tokens in a text
    are ordinary text."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, path, pattern)
    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes of each array of token ids; none for a null or empty array.  They are the UTF-8
    form of the text if the ids came from one."""
    @F.arrow_udf(T.BinaryType())
    def data(arrays: pa.Array) -> pa.Array:
        return decode_ids(arrays, path)
    return data(ids)


def round_trip(text: Column, path: str, pattern: str = PATTERN) -> Column:
    """The ``ids`` that ``encode`` gives each text, with the ``bytes`` that ``decode`` gives for them.
    Spark would encode every text twice if ``decode`` were applied to a column of ``encode``."""
    @F.arrow_udf("ids array<int>, bytes binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:  # given back in slices, so that memory does not grow with the batch
            for part in wordtable.slices(texts, SLICE_BYTES):
                ids = encode_texts(part, path, pattern)
                yield pa.StructArray.from_arrays([ids, decode_ids(ids, path)], ["ids", "bytes"])
    return both(text)


def document_byte_pairs(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = textcols.read_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", round_trip(F.col("text"), path).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
