import pytest

from opsdeck.functions.geo import utm
from opsdeck.sources.files import read_logs


def test_read_logs_with_labels(spark, tmp_path):
    # Log lines made up for the test.
    (tmp_path / "a.log").write_text("2025-12-01 00:00:00.000 UTC [1] LOG:  start\n\tmore\n")
    df = read_logs(spark, str(tmp_path), labels={"job": "postgres", "node": "primary"})
    rows = df.collect()
    assert [r.line for r in rows] == ["2025-12-01 00:00:00.000 UTC [1] LOG:  start", "\tmore"]
    assert all(r.job == "postgres" and r.file_name.endswith("a.log") for r in rows)


def test_utm_zone_30(spark):
    # Madrid, Puerta del Sol: a published UTM 30N position, to about a metre.
    df = spark.createDataFrame([(-3.703790, 40.416775), (-3.0, 0.0)], "lon double, lat double")
    x, y = utm("lon", "lat", 30)
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert rows[0].x == pytest.approx(440291.0, abs=3) and rows[0].y == pytest.approx(4474254.0, abs=3)
    assert rows[1].x == pytest.approx(500000.0, abs=1e-6) and rows[1].y == pytest.approx(0.0, abs=1e-6)
