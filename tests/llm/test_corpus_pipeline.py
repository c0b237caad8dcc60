import corpus_pipeline
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = ("the quiet river number {0} ran past {0} old mills and {1} fields where {1} people worked "
         "until evening {0} then walked home with {1} lamps")


def test_each_stage_keeps_clean_rows(spark, tables):
    # Texts made up for the test.
    texts = [PROSE.format(i, i * 7) for i in range(40)]
    passage = "these ten words in a row belong to the benchmark only"
    texts += [texts[3], "you idiot you moron you pathetic clown", f"{texts[5]} {passage} {texts[6]}",
              f"write to ann.b@example.com about {texts[8]}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
    folder = tables(documents=docs, benchmark=spark.createDataFrame([(1, passage)], "item_id long, text string"),
                    labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    duplicate, toxic, leaked, personal, null, empty = range(40, 46)
    assert kept[0] == set(range(46)) - {toxic}
    assert kept[1] == kept[0] - {duplicate, empty}
    assert kept[2] == kept[1] - {leaked} and kept[3] == kept[2] and null in kept[3]
    assert docs.where(F.col("doc_id") == personal).first().text.startswith("write to [EMAIL] about")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == kept[3]


def test_odd_rows_and_empty_tables(spark, odd_documents, tables):
    docs = odd_documents.select("doc_id", "text", "lang", "source", F.lit(None).cast("long").alias("n_chars"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([(None, None, None)], "doc_id long, quality int, toxic int")
    folder = tables(documents=docs, benchmark=benchmark, labels=labels)
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
