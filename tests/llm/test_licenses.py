import math
import textwrap

from opsdeck.llm import licenses
from tests.llm.test_decontaminate import words_of

LINES = ["Released under the MIT License.", "under the BSD license, released", "CC BY-NC 4.0, licensed under",
         "permission is hereby granted free of charge to any person obtaining a COPY of it",
         "version 3 of the GNU General Public License: licensed under the terms", "mit mit mit license",
         "Apache License, Version 2.0", "under the mit license under the mit license"]


def plain(text):
    words, places, labels = words_of(text), [], set()
    for phrase, label in licenses.PHRASES:
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    more = set(labels)
    for label, notice in licenses.NOTICES:
        want, reach = set(words_of(notice)), licenses.reach_of(notice)
        lines = [words_of(line) for line in (text or "").split("\n")]
        lines = [line[i:i + reach] for line in lines for i in range(0, len(line), reach)]
        ends = [sum(map(len, lines[:i + 1])) for i in range(len(lines))]
        around = [lines[i][-reach:] + words[end:end + reach] for i, end in enumerate(ends)]
        for block in lines + around:
            if len(want & set(block)) >= math.ceil(licenses.CONTAINMENT * len(want) - 1e-9):
                more.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels)), ",".join(sorted(more)))


def check(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    key = lambda r: str(r)
    want = sorted(((r.doc_id, *plain(r.text)) for r in docs), key=key)
    got = licenses.license_scan(spark, folder).collect()
    assert sorted((tuple(r[:7]) for r in got), key=key) == want
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in got)
    return got


def test_scan_matches_a_plain_search(spark, sf_small, odd_documents, tables):
    assert any(r.labels for r in check(spark, sf_small))
    texts = LINES + ["\n".join(LINES), "\n\n".join(x.upper() for x in LINES), " ".join(LINES)]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    check(spark, tables(documents=odd_documents.unionByName(made, allowMissingColumns=True)))


def test_notices_are_found_however_they_are_wrapped(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
              "software and associated documentation files, to deal in the Software")
    usual = notice.replace("obtaining ", "obtaining\n")
    texts = [usual] + ["Copyright\n\n" + "\n".join(f" * {x}" for x in textwrap.wrap(notice, width))
                       for width in (12, 20, 33, 47, 60, 72)]
    texts += [notice.replace(" ", "\n\n"), "free of charge\n" + "other words\n" * 20 + notice[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in licenses.find_notices(docs).collect()}
    assert {i: (r.label, r.line_no, r.share) for i, r in found.items()} == {
        i: ("mit", 2 if 0 < i < 7 else 0, 1.0) for i in range(8)}


def test_scattered_words_are_no_notice_and_whole_texts_are(spark):
    filler = "made up words stand here for the test "
    scattered = (filler * 9).join(["released ", "under ", "the ", "MIT ", "license "])
    texts = [scattered * 3, filler * 40 + "Released under the MIT License " + filler * 40,
             filler * 50 + " ".join(licenses.ISC_TEXT.split()), "\n".join(textwrap.wrap(licenses.BSD_TEXT, 70)),
             filler * 5 + licenses.APACHE_HEADER.replace("required", "wanted")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r.doc_id, r.label) for r in licenses.find_notices(docs).collect()}
    assert found == {(1, "mit"), (2, "isc"), (3, "bsd"), (4, "apache-2")}


def test_lower_threshold_and_empty_table(spark, odd_documents):
    docs = spark.createDataFrame([(1, "no\npermission granted free of charge to any person")],
                                 "doc_id long, text string")
    notices = [("mit", "permission is hereby granted free of charge to any person")]
    assert licenses.find_notices(docs, notices=notices).count() == 0
    row = licenses.find_notices(docs, notices=notices, containment=0.8).collect()[0]
    assert (row.label, row.line_no, round(row.share, 2)) == ("mit", 1, 0.8)
    assert licenses.find_notices(odd_documents.limit(0)).count() == 0
    assert licenses.find_notices(docs, notices=[("none", "")]).count() == 0
