"""License scans: blocks of text that contain a license notice.

A block is a line, or the words on either side of a line break; so a notice is found however its lines
are wrapped.  Blocks are little longer than the notices looked for, whatever the length of a line, so words
scattered over a long text are no notice.  Short notices and whole license texts have blocks of their own
sizes.  An exact set-similarity join finds
every block holding at least a given share of the distinct words of a notice.  Words are ordered
by how many documents of the corpus use them, rarest first, so a block and a notice are compared
only if they share one of the notice's rarest words; length and position filters prune further
before the overlap is counted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.llm import textcols

# Phrases that name a license by themselves, as words in a row.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License.
"""

# License texts and headers, and lines that stand for them.
NOTICES = [
    ("mit", MIT_TEXT), ("isc", ISC_TEXT), ("bsd", BSD_TEXT), ("apache-2", APACHE_HEADER),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "it under the terms of the GNU General Public License as published by"),
    ("bsd", "Redistribution and use in source and binary forms, with or without"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public"),
]

CONTAINMENT = 0.9


def words_of(text: Column) -> Column:
    return textcols.words(textcols.ascii_lower(text), textcols.NON_WORD)


def rarest_first(docs: DataFrame, text_col: str, notices: DataFrame) -> list[str]:
    """The distinct words of all notices, by the number of documents that use them."""
    vocabulary = [r.word for r in notices.select(F.explode("words").alias("word"))
                  .distinct().collect()]
    if not vocabulary:
        return []
    known = F.array(*[F.lit(w) for w in vocabulary])
    counts = docs.select(F.explode(F.array_intersect(words_of(F.col(text_col)), known))
                         .alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in counts.collect()}
    return sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))


def reach_of(notice: str) -> int:
    """Length class of a notice: the words that the longest notice of its class may have."""
    reach, length = 16, len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", notice))
    while reach < length:
        reach *= 4
    return reach


def text_blocks(text: Column, reach: int) -> Column:
    """Blocks in which a notice of up to ``reach`` words can stand: every line, and around every
    line break the last ``reach`` words of the line and the next ones after it, from however many
    lines.  Longer lines count as broken after every ``reach`` words.  An array of structs: line_no, words,
    and those of the words that follow the break (``after``).  Lines without words are passed over."""
    whole = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("line_no"), words_of(line).alias("words"))), lambda line: F.size(line["words"]) > 0)
    lines = F.flatten(F.transform(whole, lambda line: F.transform(
        F.sequence(F.lit(1), F.size(line["words"]), F.lit(reach)), lambda at: F.struct(
            line["line_no"].alias("line_no"), F.slice(line["words"], at, F.lit(reach)).alias("words")))))
    none = F.expr("cast(array() as array<string>)")

    def blocks(known: Column) -> Column:
        def of_line(line: Column, i: Column) -> Column:
            heads = F.transform(F.slice(known, i + 2, F.lit(reach)),
                                lambda x: F.slice(x["words"], 1, reach))
            after = F.slice(F.flatten(heads), 1, reach)
            last = F.slice(line["words"], F.greatest(F.size(line["words"]) - reach + 1, F.lit(1)),
                           F.lit(reach))
            return F.array(
                F.struct(line["line_no"].alias("line_no"), line["words"].alias("words"), none.alias("after")),
                F.struct(line["line_no"].alias("line_no"), F.concat(last, after).alias("words"),
                         after.alias("after")))
        return F.flatten(F.transform(known, of_line))

    # An array of one element, so that the lines are split once and not again for each line.
    return F.flatten(F.transform(F.array(lines), blocks))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: Sequence[tuple[str, str]] = NOTICES,
                 containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and label found: doc_id, text_hash, label, line_no (from 0, where the
    best block begins), share (of the notice's distinct words that the block holds).

    Texts that are null, empty or without words match nothing.  The notices are a fixed
    library given by the caller; their vocabulary is part of the plan.
    """
    classes: dict[int, list[tuple[str, str]]] = {}
    for label, notice in notices:
        classes.setdefault(reach_of(notice), []).append((label, notice))
    found = [notices_of(docs, id_col, text_col, held, reach, containment) for reach, held in sorted(classes.items())]
    best = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash", "label").agg(
        F.max(F.struct("share", -F.col("line_no"))).alias("best"))
    return best.select("doc_id", "text_hash", "label", (-F.col("best.col2")).alias("line_no"),
                       F.col("best.share").alias("share"))


def notices_of(docs: DataFrame, id_col: str, text_col: str, notices: Sequence[tuple[str, str]], reach: int,
               containment: float) -> DataFrame:
    """The documents and lines that hold notices of up to ``reach`` words: doc_id, text_hash, label, line_no, share."""
    spark = docs.sparkSession
    library = spark.createDataFrame(list(notices), "label string, notice string") \
        .select("label", words_of(F.col("notice")).alias("all")) \
        .select("label", F.array_distinct("all").alias("words")) \
        .where(F.size("words") > 0)
    order = rarest_first(docs, text_col, library)
    ranked = F.array(*[F.lit(w) for w in order]).cast("array<string>")
    needed = F.ceil(F.size("sorted") * F.lit(containment) - F.lit(1e-9)).cast("int")
    wanted = library.select("label", F.array_intersect(ranked, "words").alias("sorted")) \
        .withColumn("needed", F.greatest(needed, F.lit(1)))
    prefix = wanted.select("label", "sorted", "needed", F.posexplode(F.slice(
        "sorted", F.lit(1), F.size("sorted") - F.col("needed") + 1)).alias("i", "word"))
    # Only a document that holds enough words of a notice somewhere can have a block that does.
    least = F.array(*[F.struct(F.array(*map(F.lit, r.sorted)).alias("words"), F.lit(r.needed).alias("needed"))
                      for r in wanted.collect()]).cast("array<struct<words:array<string>,needed:int>>")

    blocks = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                         F.col(text_col).alias("text")) \
        .where(F.exists(F.transform(F.array(F.array_intersect(ranked, words_of(F.col("text")))),
                                    lambda held: F.exists(least, lambda n: F.size(
                                        F.array_intersect(n["words"], held)) >= n["needed"])),
                        lambda enough: enough)) \
        .select("doc_id", "text_hash", F.explode(text_blocks(F.col("text"), reach)).alias("block")) \
        .select("doc_id", "text_hash", "block.line_no", "block.after",
                F.array_intersect(ranked, F.col("block.words")).alias("held"))
    tokens = blocks.select("doc_id", "text_hash", "line_no", "after", "held",
                           F.posexplode("held").alias("j", "word"))
    # Words still to come on either side, this one included, must reach the overlap needed.
    pairs = tokens.join(F.broadcast(prefix), "word").where(
        F.least(F.size("sorted") - F.col("i"), F.size("held") - F.col("j")) >= F.col("needed"))
    overlap = F.size(F.array_intersect("sorted", "held"))
    # A line that adds no word to those after the break is not where the notice begins.
    begins = overlap > F.size(F.array_intersect("sorted", "after"))
    return pairs.where((overlap >= F.col("needed")) & begins) \
        .select("doc_id", "text_hash", "label", "line_no", (overlap / F.size("sorted")).alias("share"))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Word positions (from 0) where the words of ``phrase`` stand in a row."""
    parts = phrase.split()
    held = F.lit(True)
    for part in dict.fromkeys(sorted(parts, key=len, reverse=True)):
        held = held & F.array_contains(words, part)

    def here(i: Column) -> Column:
        same = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & (F.get(words, i + k) == part)
        return F.coalesce(same, F.lit(False))

    return F.when(held, F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)) \
        .otherwise(F.expr("cast(array() as array<int>)"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document: those named by a phrase, and those whose notice
    a block of text contains.  ``score`` is 1 for a phrase, else the best share of a notice found."""
    docs = textcols.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_notices(docs).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                      words_of(F.col("text")).alias("w"))
    starts = F.array(*[phrase_starts(F.col("w"), p) for p, _ in PHRASES])
    own = own.select("doc_id", "text_hash", F.size("w").cast("long").alias("n_words"),
                     starts.alias("starts"))
    places = F.flatten("starts")
    labels = F.array_compact(F.array(*[F.when(F.size(F.get("starts", F.lit(i))) > 0, F.lit(label))
                                       for i, (_, label) in enumerate(PHRASES)]))
    own = own.select("doc_id", "text_hash", "n_words", F.size(places).cast("long").alias("n_base"),
                     F.array_min(places).cast("long").alias("first_word"),
                     F.array_max(places).cast("long").alias("last_word"),
                     F.array_sort(F.array_distinct(labels)).alias("base"))
    same = own["doc_id"].eqNullSafe(found["doc_id"]) & (own["text_hash"] == found["text_hash"])
    more = F.coalesce("more", F.expr("cast(array() as array<string>)"))
    return own.join(found, same, "left").select(
        own["doc_id"], "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0)))
        .alias("score"))
