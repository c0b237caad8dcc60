"""Source divergence audit: how far the sources of a language differ in their words.

A first pass counts exactly in how many documents of a language each term occurs, and keeps the
frequent ones.  They become minimal perfect hashes, built in shards: a term's slot follows from
two hashes and a small number stored for its bucket, and the term stored at the slot tells
whether the word is a kept one at all.  The second pass sends the shards to every task, which counts
words in arrays with one slot per kept term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsdeck.llm import textcols, wordtable
from opsdeck.operators.ranking import top_n_per_group

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Terms of a shard, about.
SHARD_TERMS = 4096
# Terms sent to the tasks at once, about; more terms take another pass over the documents.
PASS_TERMS = 4_000_000
# Slots that a task holds for all its groups before it hands their counts on.
HELD_SLOTS = 8_000_000
# Probabilities are whole numbers of billionths, plus one.
UNIT = 1_000_000_000

LANG_SOURCE = "lang string, source string"
SHARD = "lang string, shard int, shards int, terms array<string>, pilots array<int>"


# ---------------------------------------------------------------- words

# Bytes of a UTF-8 text: A-Z to lower case, other letters as they are, all else blank.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256)], np.uint8)


def letter_runs(texts: pa.Array) -> pa.Array:
    """The texts with blanks between their terms.  ``texts`` holds no null."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    clean = pa.py_buffer(LETTERS[np.frombuffer(data, np.uint8)])
    return pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, clean], offset=texts.offset)


def known(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` (lang, text) to lang, term: the terms in at least ``least`` documents of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, row = batch["lang"].dictionary_encode(), 0
            names = langs.dictionary
            for part in wordtable.slices(letter_runs(batch["text"])):
                words = wordtable.words_of(part)
                size = len(words.distinct)
                owner = np.repeat(np.arange(len(part)), np.diff(words.starts))
                once = np.unique(owner * size + words.codes)
                lang = langs.indices.to_numpy()[row:row + len(part)]
                found, times = np.unique(lang[once // max(size, 1)] * np.int64(size) + once % max(size, 1),
                                         return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(found // max(size, 1))), words.distinct.take(pa.array(found % max(size, 1))),
                     pa.array(times)], names=["lang", "term", "n"])
                row += len(part)

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long") \
        .where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least).select("lang", "term")


# ---------------------------------------------------------------- perfect hashes

def spread(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit numbers so that near ones end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each term; the first equals Spark's ``xxhash64``."""
    data = [t.encode() for t in terms.to_pylist()]
    return tuple(np.frombuffer(b"".join(digests), ">u8").astype(np.uint64) for digests in (
        [xxhash.xxh64_digest(d, 42) for d in data], [xxhash.xxh3_64_digest(d) for d in data]))


def slot_of(second: np.ndarray, pilots: np.ndarray, size) -> np.ndarray:
    return spread(second + pilots.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % size


def perfect_hash(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pilots of the buckets, and the order in which the terms fill the slots 0 to n - 1.

    Terms fall into buckets of about four.  The largest buckets choose first: each takes the lowest
    pilot that sends all its terms to free slots.
    """
    first, second = hashes(terms)
    size = np.uint64(len(terms))
    bucket = (spread(first) % np.uint64(len(terms) // 4 + 1)).astype(np.int64)
    counts = np.bincount(bucket, minlength=len(terms) // 4 + 1)
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(counts)[:-1])
    pilots, order = np.zeros(len(counts), np.int32), np.full(len(terms), -1, np.int64)
    for b in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].tolist():
        held, low, step = members[b], 0, 64
        while True:
            tried = np.arange(low, low + step)
            slots = slot_of(second[held][None, :], tried[:, None], size).astype(np.int64)
            ordered = np.sort(slots, axis=1)
            free = (order[slots] < 0).all(axis=1) & (ordered[:, 1:] > ordered[:, :-1]).all(axis=1)
            if free.any():
                chosen = int(free.argmax())
                pilots[b], order[slots[chosen]] = tried[chosen], held
                break
            low, step = low + step, min(2 * step, 1 << 14)
    return pilots, order


def build_shards(terms: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """``terms`` (lang, term) to one perfect hash per row: lang, shard, shards (of the language),
    terms (by slot) and pilots."""
    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).cast("int").alias("shards"))
    # One row per language, so a large language is not gathered in one task.
    dealt = terms.join(F.broadcast(sizes), "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards").cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        held = shard["term"].combine_chunks()
        pilots, order = perfect_hash(held)
        return pa.table({
            **{c: shard[c].slice(0, 1) for c in ("lang", "shard", "shards")},
            "terms": pa.array([held.take(pa.array(order)).to_pylist()], pa.list_(pa.string())),
            "pilots": pa.array([pilots], pa.list_(pa.int32()))})

    return dealt.groupBy("lang", "shard").applyInArrow(build, SHARD)


class Slots:
    """The shards of one language that a pass sends out.  Their slots are numbered in a row."""

    def __init__(self, rows: pa.Table):
        numbers = rows["shard"].to_numpy()
        terms, pilots = rows["terms"].combine_chunks(), rows["pilots"].combine_chunks()
        self.shards = rows["shards"][0].as_py()
        self.terms, self.pilots = terms.flatten(), pilots.flatten().to_numpy()
        sizes, buckets = (pc.list_value_length(a).to_numpy().astype(np.int64) for a in (terms, pilots))
        # By shard: size, first slot, buckets and first bucket; size 0 for shards of other passes.
        self.layout = np.zeros((4, self.shards), np.int64)
        self.layout[:, numbers] = sizes, np.cumsum(sizes) - sizes, buckets, np.cumsum(buckets) - buckets
        self.shard = np.repeat(numbers, sizes).astype(np.int32)
        self.slot = (np.arange(len(self.terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)

    def find(self, words: pa.Array, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Slot of each word, or -1 if it is no kept term."""
        size, begin, buckets, first_bucket = self.layout[:, first.view(np.int64) % self.shards]
        there = np.flatnonzero(size)
        bucket = first_bucket[there] + (spread(first[there]) % buckets[there].astype(np.uint64)).astype(np.int64)
        slots = begin[there] + slot_of(second[there], self.pilots[bucket], size[there].astype(np.uint64)).astype(np.int64)
        same = pc.equal(self.terms.take(pa.array(slots)), words.take(pa.array(there)))
        found = np.full(len(words), -1)
        found[there] = np.where(same.to_numpy(zero_copy_only=False), slots, -1)
        return found


# ---------------------------------------------------------------- second pass

def count_terms(docs: DataFrame, shards: DataFrame, pass_terms: int = PASS_TERMS,
                held_slots: int = HELD_SLOTS) -> DataFrame:
    """Occurrences of kept terms in ``docs`` (lang, source, text): lang, source, shard, slot, n.

    Each pass sends shards of about ``pass_terms`` terms through the driver to all tasks.  ``shards``
    should be stored rows.
    """
    total = shards.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    passes = -(-total // pass_terms)
    counted = [docs.sparkSession.createDataFrame([], f"{LANG_SOURCE}, shard int, slot int, n long")]
    for number in range(passes):
        chosen = shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == number).toArrow()
        tables = {lang: Slots(chosen.filter(pc.equal(chosen["lang"], lang)))
                  for lang in pc.unique(chosen["lang"]).to_pylist()}
        sent = docs.sparkSession.sparkContext.broadcast(tables)
        counted.append(docs.select("lang", "source", "text").mapInArrow(
            lambda batches, sent=sent: group_counts(batches, sent.value, held_slots), counted[0].schema))
    rows = counted[0]
    for more in counted[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def group_counts(batches: Iterator[pa.RecordBatch], tables: dict[str, Slots],
                 held_slots: int) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], np.ndarray] = {}
    held = 0
    for batch in batches:
        # Documents of one group come together, so their words do too.
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        keys, row = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())), 0
        for part in wordtable.slices(letter_runs(batch["text"])):
            words = wordtable.words_of(part)
            first, second = hashes(words.distinct)
            slots, low = {}, 0
            while low < len(part):
                lang, source = key = keys[row + low]
                high = low + 1
                while high < len(part) and keys[row + high] == key:
                    high += 1
                if lang in tables:
                    if lang not in slots:
                        slots[lang] = tables[lang].find(words.distinct, first, second)
                    if key not in counts:
                        counts[key] = np.zeros(len(tables[lang].terms), np.int64)
                        held += len(counts[key])
                    hit = slots[lang][words.codes[words.starts[low]:words.starts[high]]]
                    np.add.at(counts[key], hit[hit >= 0], 1)
                low = high
                if held > held_slots:
                    yield from emptied(counts, tables)
                    held = 0
            row += len(part)
    yield from emptied(counts, tables)


def emptied(counts: dict[tuple[str, str], np.ndarray], tables: dict[str, Slots]) -> Iterator[pa.RecordBatch]:
    while counts:
        (lang, source), held = counts.popitem()
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()),
             pa.array(tables[lang].shard[used]), pa.array(tables[lang].slot[used]), pa.array(held[used])],
            names=["lang", "source", "shard", "slot", "n"])


# ---------------------------------------------------------------- divergence

def probabilities(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / total), exact for totals up to 9 * 10**15: the quotient is
    found three decimal places at a time."""
    rest, result = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // total
        rest %= total
    return result + 1


def compare_sources(groups: pa.Table, terms: pa.Table, top: int) -> pa.Table:
    """Differences over the terms of one shard: between each two sources, and from each source to its
    language for the ``top`` terms that it uses more."""
    names = terms["terms"][0].as_py() if terms.num_rows else []
    sources, size = groups["source"].to_pylist(), groups["kept"][0].as_py()
    counts = np.zeros((len(sources), len(names)), np.int64)
    for i, (slots, n) in enumerate(zip(groups["slots"].to_pylist(), groups["n"].to_pylist())):
        if slots:
            counts[i, slots] = n
    p = probabilities(counts, groups["total"].to_numpy()[:, None] + size)
    q = probabilities(counts.sum(axis=0), groups["lang_total"][0].as_py() + size)
    by_name = np.argsort(np.argsort(np.array([n.encode() for n in names], object))) if names else np.zeros(0, int)
    rows = []
    for i, source in enumerate(sources):
        gaps = ((p[i] - p) ** 2 // p).sum(axis=1)
        rows += [(source, "pair", other, int(gap)) for j, (other, gap) in enumerate(zip(sources, gaps)) if j != i]
        more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        value = (p[i, more] - q[more]) ** 2 // q[more]
        best = np.lexsort((by_name[more], -value))[:top]
        rows += [(source, "term", names[k], int(v)) for k, v in zip(more[best].tolist(), value[best])]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(rows), pa.string()),
                     **{name: pa.array(column, kind) for name, column, kind in zip(
                         ("source", "part", "item", "value"), columns, [pa.string()] * 3 + [pa.int64()])}})


def audit(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
          least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source of a language apart.

    Part ``pair`` compares a source with each other one; part ``term`` lists the terms that a source
    uses more than its language does.  A value is the sum of (p - q)² / q, rounded down per term.
    Nulls count as empty strings, also as a language and a source; repeated rows count each time.  A
    language without a kept term has pairs of value 0 and no terms.
    """
    rows = known(docs, lang_col, source_col, text_col)
    shards = textcols.written(build_shards(frequent_terms(rows, least)))
    counts = textcols.written(count_terms(rows, shards))
    by_group = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = rows.select("lang", "source").distinct().join(by_group, ["lang", "source"], "left") \
        .select("lang", "source", F.coalesce("total", none).alias("total"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(
        shards.groupBy("lang").agg(F.sum(F.size("terms")).cast("long").alias("kept")), "lang", "left") \
        .select("lang", "lang_total", F.coalesce("kept", none).alias("kept"))
    # Shard -1 holds no term; it gives pairs to languages that have no other.
    parts = shards.select("lang", "shard").unionByName(langs.select("lang", F.lit(-1).alias("shard")))
    held = counts.groupBy("lang", "source", "shard").agg(F.collect_list(F.struct("slot", "n")).alias("held"))
    compared = groups.join(langs, "lang").join(parts, "lang").join(held, ["lang", "source", "shard"], "left") \
        .select("lang", "shard", "source", "total", "lang_total", "kept",
                F.col("held.slot").alias("slots"), F.col("held.n").alias("n"))
    values = compared.groupBy("lang", "shard").cogroup(shards.select("lang", "shard", "terms").groupBy("lang", "shard")) \
        .applyInArrow(lambda group, terms: compare_sources(group, terms, top),
                      f"{LANG_SOURCE}, part string, item string, value long")
    values = textcols.written(values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = [F.desc("value"), F.asc("item")]
    pairs = values.where("part = 'pair'").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    return pairs.unionByName(top_n_per_group(values.where("part = 'term'"), ["lang", "source"], order, top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of each language apart, over all documents."""
    return audit(textcols.read_table(spark, tables_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
k AS (SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM d)
      GROUP BY ALL HAVING count(*) >= 3),
g AS (SELECT DISTINCT lang, source FROM d),
o AS (SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM d) GROUP BY ALL),
c AS (SELECT g.lang, g.source, k.term, coalesce(o.n, 0) AS n
      FROM g JOIN k USING (lang) LEFT JOIN o ON o.lang = g.lang AND o.source = g.source AND o.term = k.term),
p AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 1))
             // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p FROM c),
l AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 1))
             // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q
      FROM (SELECT lang, term, sum(n) AS n FROM c GROUP BY ALL)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
                 coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
          FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
          LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value
          FROM p JOIN l USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(row_number() OVER (
         PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 200
"""
