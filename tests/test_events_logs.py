import pytest

from opsdeck.plans import events


def test_event_endpoint_latency_matches_pairs(spark, sf_small):
    """The weighted-sum plan equals the literal pair join."""
    from tests.compare import duckdb_frame
    got = {(r.origin, r.event_type): r for r in
           events.event_endpoint_latency(spark, sf_small, k=1000).collect()}
    want = duckdb_frame(sf_small, """
        WITH e AS (SELECT DISTINCT * FROM app_events
                   WHERE created_at > TIMESTAMPTZ '2025-12-24 00:00:00+00'),
        l AS (SELECT DISTINCT * FROM app_logs WHERE endpoint IS NOT NULL)
        SELECT e.origin, e.event_type, count(*) AS pairs,
               round(avg(l.response_time_ms), 2) AS r,
               round(avg(CASE WHEN json_valid(e.payload) THEN
                   TRY_CAST(json_extract_string(e.payload, '$.latency_ms') AS DOUBLE) END), 2) AS p
        FROM e JOIN l ON contains(l.endpoint, split_part(e.origin, '-', 1))
        GROUP BY 1, 2""")
    assert len(got) == len(want)
    for row in want.itertuples():
        g = got[(row.origin, row.event_type)]
        assert g.pairs == row.pairs
        assert g.avg_response_ms == pytest.approx(row.r, abs=0.011)


def test_substring_join_trigram_path(spark, monkeypatch):
    # Made-up needles and texts; force the trigram path.
    monkeypatch.setattr(events, "MAX_BROADCAST_TOKENS", 0)
    needles = spark.createDataFrame([("pay",), ("ab",), ("zzzz",), ("ord",)], "token string")
    texts = spark.createDataFrame([("/api/payments",), ("/orders/ab",), ("/x",),
                                   ("/payord",)], "endpoint string")
    got = sorted(tuple(r) for r in events.substring_join(
        needles, texts, "token", "endpoint").select("token", "endpoint").collect())
    assert got == sorted([("pay", "/api/payments"), ("ab", "/orders/ab"), ("ord", "/orders/ab"),
                          ("pay", "/payord"), ("ord", "/payord")])
