import datetime as dt

from opsdeck.sources import versions

SCHEMA = "id long, at timestamp"


def day(number, hour=0):
    return dt.datetime(2025, 12, number, hour, tzinfo=dt.timezone.utc)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_purge_rewrites_only_the_day_that_is_cut(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = [(1, day(1)), (2, day(2, 5)), (3, day(2, 7)), (3, day(2, 7)), (4, day(3)), (5, None)]
    versions.add_rows(spark.createDataFrame(rows[:4], SCHEMA), root, "at")
    versions.add_rows(spark.createDataFrame(rows[4:], SCHEMA), root, "at")
    assert ids(versions.read_version(spark, root, SCHEMA)) == [1, 2, 3, 3, 4, 5]
    before = {d.folder for d in versions._listed(spark, root)[1]}
    assert versions.purge_before(spark, root, SCHEMA, "at", day(2, 6)) == 3
    after = versions._listed(spark, root)[1]
    assert ids(versions.read_version(spark, root, SCHEMA)) == [3, 3, 4]
    assert {d.day.day for d in after if d.folder in before} == {3}
    # Earlier versions stay as they were; a cutoff at midnight writes no rows at all.
    assert ids(versions.read_version(spark, root, SCHEMA, 1)) == [1, 2, 3, 3]
    assert versions.purge_before(spark, root, SCHEMA, "at", day(3)) == 2
    assert [d.folder for d in versions._listed(spark, root)[1]] == [d.folder for d in after if d.day.day == 3]


def test_purge_of_everything_and_of_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    assert ids(versions.read_version(spark, root, SCHEMA)) == []
    versions.add_rows(spark.createDataFrame([(1, day(1))], SCHEMA), root, "at")
    versions.add_rows(spark.createDataFrame([], SCHEMA), root, "at")
    assert versions.purge_before(spark, root, SCHEMA, "at", day(1)) == 0
    assert versions.purge_before(spark, root, SCHEMA, "at", day(9, 3)) == 1
    assert ids(versions.read_version(spark, root, SCHEMA)) == []
