import datetime as dt

from opsdeck.plans.migration import convert_types
from opsdeck.sources.files import read_dump

# A small plain dump made up for the test: a preamble, two COPY blocks of two
# tables, escapes, a null and a trailing comment.
DUMP = "\n".join([
    "--",
    "-- dump made up for the test",
    "SET client_encoding = 'UTF8';",
    "COPY public.items (id, name, price) FROM stdin;",
    "1\tdesk\t10.50",
    "2\tlamp\\twith tab\t\\N",
    "3\tback\\\\slash\t7",
    "\\.",
    "",
    "COPY public.tags (id, tag) FROM stdin;",
    "1\tnew",
    "\\.",
    "-- end",
])


def test_read_dump_blocks(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(DUMP)
    items = read_dump(spark, str(tmp_path), "items", "id BIGINT, name STRING, price DECIMAL(10,2)")
    got = sorted((r.id, r.name, None if r.price is None else float(r.price))
                 for r in items.collect())
    assert got == [(1, "desk", 10.5), (2, "lamp\twith tab", None), (3, "back\\slash", 7.0)]
    tags = read_dump(spark, str(tmp_path), "tags", "id BIGINT, tag STRING").collect()
    assert [(r.id, r.tag) for r in tags] == [(1, "new")]


def test_convert_types_rules(spark):
    # Source rows made up for the test.
    rows = [(1, "1", "2025-07-01 10:00:00", "0000-00-00", "abc"),
            (2, "0", "0000-00-00 00:00:00", "2025-01-31", "x"),
            (3, "2", None, None, None)]
    df = spark.createDataFrame(rows, "id int, flag string, at string, day string, name string")
    out = convert_types(df, {"flag": "tinyint(1)", "at": "datetime", "day": "date",
                             "name": "varchar(3)"}, zone="Europe/Madrid").orderBy("id").collect()
    assert [r.flag for r in out] == [True, False, False]
    assert out[0].at.replace(tzinfo=dt.timezone.utc) == \
        dt.datetime(2025, 7, 1, 8, 0, tzinfo=dt.timezone.utc)
    assert out[1].at is None and out[0].day is None and out[1].day == dt.date(2025, 1, 31)
    assert out[2].at is None and out[2].name is None
