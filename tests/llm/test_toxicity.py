import random

from pyspark.sql import functions as F

from opsdeck.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng, terms = random.Random(4), ("idiot", "scum", "moron", "morons", "clown")
    words = ["", "i", *terms]
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "o", "n", "é", "c"])
        words.append("".join(word))
    find = toxicity.TermAutomaton(dict.fromkeys(terms, 2.0), {"cret": 1.5}).find
    for word in words:
        near = [d for t in terms if (d := distance(word, t)) <= (len(t) >= 5)]
        assert find(word) == ((2.0, min(near)) if near else (0, 0)), word
    assert find("cretinous") == (1.5, 0) and find("cre") == (0, 0)


def test_quotation_is_told_from_abuse(spark):
    # Insults are made up for the test.
    texts = ["you are an idiot and a clowm", 'he shouted "idiot" at the wall', "She called him a moron.",
             "“what an idiot” was the title", "it is a fine day", None, "", "IDIOT!! scums"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    terms = dict.fromkeys(toxicity.LEXICON, 1.0)
    got = df.select("i", toxicity.insult_weights(F.col("text"), terms, {}).alias("n"))
    assert [tuple(r.n)[:3] for r in got.orderBy("i").collect()] == [
        (1, 1, 0), (0, 0, 1), (0, 0, 1), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)]


def test_learned_insults_are_found_when_misspelled(spark):
    # Insults and texts are made up for the test; none of the insults is in the lexicon.
    insults = ["schwachkopf", "drecksack", "hohlbirne"]
    rows = [(i, f"du {insults[i % 3] if i % 4 == 0 else 'guter'} tag {chr(97 + i % 26)} {chr(97 + i // 26)}x",
             int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.train(docs, docs.select("doc_id", "toxic"))
    texts = ["du schwachkopf", "du schwchkopf", "du scwachkopf", "du dreksack", "du drecksakk", "du xrecksack",
             "du guter tag", "der garten"]
    new = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.toxicity >= 0.5 for r in toxicity.add_score(new, scorer).orderBy("i").collect()]
    assert got == [True] * 6 + [False] * 2


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    tally = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    right, missed = tally.get((1, 1), 0), tally.get((1, 0), 0)
    assert right / (right + missed) > 0.9
    assert tally.get((0, 1), 0) / tally[0, 0] < 0.01


def test_odd_rows_and_missing_labels(spark, odd_documents, tables):
    labels = spark.createDataFrame([(3, 0, 1), (3, 0, 0), (None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    rows = toxicity.document_toxicity(spark, tables(documents=odd_documents, labels=labels)).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)
    scorer = toxicity.train(odd_documents, labels.limit(0))
    assert toxicity.add_score(odd_documents.limit(0), scorer).count() == 0
