import json

import pytest
from pyspark.sql import functions as F

from opsdeck.operators.ranking import global_row_number, rank_within_groups
from opsdeck.plans import catalogue, health, migration, shop
from opsdeck.sources.files import read_dump
from opsdeck.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (health.health_alert_report, health.HEALTH_ALERT_REPORT_SQL),
    (health.session_metrics_export, health.SESSION_METRICS_EXPORT_SQL),
    (health.saved_log_searches, health.SAVED_LOG_SEARCHES_SQL),
    (migration.copy_reconciliation, migration.COPY_RECONCILIATION_SQL),
    (shop.order_date_range, shop.ORDER_DATE_RANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, fn, sql):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), base, sql)


def test_numbering_has_no_gaps_on_large_inputs(spark):
    rows = spark.range(3_000_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("v"),
                                         F.concat(F.lit("extra "), "id").alias("more"))
    check = [F.min("n"), F.max("n"), F.count_distinct("n")]
    ranked = rank_within_groups(rows, ["g"], [F.col("v")], "n").groupBy("g").agg(*check).collect()
    assert [tuple(r)[1:] for r in ranked] == [(1, 1_500_000, 1_500_000)] * 2
    assert tuple(global_row_number(rows, [F.col("v")], "n").agg(*check).first()) == (1, 3_000_000, 3_000_000)


def test_dump_escapes_and_column_order(spark, tmp_path):
    (tmp_path / "d.sql").write_text(
        "SET x;\nCOPY public.t (note, \"id\") FROM stdin;\n"
        "C:\\\\new\\\\table\\\\red\t1\nline\\nbreak\\ttab\\\\\\n\t2\n\\N\t3\n\\.\nafter\t9\n"
        "COPY other (id) FROM stdin;\n7\n\\.\n")
    rows = read_dump(spark, str(tmp_path), "t", "id INT, note STRING, missing INT").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "C:\\new\\table\\red", None), (2, "line\nbreak\ttab\\\n", None),
                                        (3, None, None)]


def test_json_rows_keep_every_value(spark, sf_small):
    written = shop.table_rows_as_json(spark, sf_small).where("table_name = 'shop_customers'").collect()
    times = sorted(json.loads(r.row_json)["created_at"] for r in written)
    source = read_table(spark, sf_small, "shop_customers").select("created_at").collect()
    assert times == sorted(r.created_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for r in source)


def test_vectors_have_unit_length_and_questions_get_prompts(spark, sf_small):
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    for df in (catalogue.product_embed(spark, sf_small), catalogue.refresh_embeddings(spark, sf_small)):
        assert df.where(F.abs(norm - 1) > 1e-5).count() == 0
    prompts = catalogue.help_prompts(spark, sf_small)
    asked = read_table(spark, sf_small, "help_texts").where("kind = 'question'").count()
    assert prompts.count() == asked > 0


def test_recommendations_do_not_depend_on_catalogue_size(spark, sf_small, monkeypatch):
    def result():
        rows = catalogue.recommend_products(spark, sf_small).collect()
        return {(r.customer_id, r.rank): (r.product_id, round(r.similarity, 6)) for r in rows}

    whole = result()
    monkeypatch.setattr("opsdeck.operators.vectors.MAX_BROADCAST_VECTORS", 20)
    assert result() == whole and whole
