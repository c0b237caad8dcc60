"""Fleet reports against plain calculations over the exported lists."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from opsdeck.plans import inventory


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, pq.read_table(f"{base}/server_inventory.parquet").to_pylist()


def unique(rows):
    return [dict(r) for r in dict.fromkeys(tuple(r.items()) for r in rows or [])]


def test_role_hierarchy_has_one_row_per_path(spark, case):
    base, servers = case
    want = []
    for server in servers:
        below, members = defaultdict(set), set()
        for m in unique(server["memberships"]):
            if not m["role"].startswith("pg_") and not m["member"].startswith("pg_"):
                below[m["role"]].add(m["member"])
                members.add(m["member"])
        roles = {a["account"] for a in server["accounts"] if not a["account"].startswith("pg_")} | set(below)
        paths = [[role] for role in roles - members]
        while paths:
            path = paths.pop()
            want.append((server["instance"], path[-1], path[-2] if len(path) > 1 else None, len(path) - 1,
                         " > ".join(path)))
            paths += [path + [m] for m in below[path[-1]] if m not in path]
    got = [tuple(r) for r in inventory.role_hierarchy(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert max(r[3] for r in got) > 1


def test_account_risks(spark, case):
    base, servers = case
    want = {}
    for server in servers:
        now = max(s["captured_at"] for s in server["settings"])
        for a in server["accounts"]:
            left = None if a["valid_until"] is None else (a["valid_until"] - now).total_seconds() / 86400
            login, hashed = a["can_login"], a["password_hash"]
            risks = {"weak_hash": hashed == "md5", "no_password": login and hashed is None,
                     "no_expiry": login and left is None, "expired": login and left is not None and left < 0,
                     "expires_soon": login and left is not None and 0 <= left < 30,
                     "elevated": a["is_superuser"] or a["can_create_role"],
                     "unencrypted": any(s["client_addr"] and not s["encrypted"] for s in a["sessions"])}
            if any(risks.values()):
                want[server["instance"], a["account"]] = [r for r, met in risks.items() if met]
        if any(g["grantee"] == "PUBLIC" for g in server["grants"]):
            want[server["instance"], "PUBLIC"] = ["public_grants"]
    got = {(r.instance, r.account): r.risks for r in inventory.account_risk(spark, base).collect()}
    assert got == want


def test_compliance(spark, case):
    base, servers = case
    rows = defaultdict(dict)
    for r in inventory.compliance_score(spark, base).collect():
        rows[r.instance][r.control] = r
    assert set(rows) == {s["instance"] for s in servers}
    rank = ["PASS", "WARN", "FAIL"]
    for server in servers:
        found = rows[server["instance"]]
        now = max(s["captured_at"] for s in server["settings"])
        settings = {s["name"]: s["value"] for s in server["settings"] if s["captured_at"] == now}
        log = settings.get("pgaudit.log", "")
        assert found["audit_installed"].status == ("PASS" if "pgaudit" in settings else "FAIL")
        assert found["audit_covers_changes"].status == ("PASS" if "write" in log and "ddl" in log else "WARN")
        assert found["connections_logged"].status == ("PASS" if settings["log_connections"] == "on" else "WARN")
        md5 = any(a["password_hash"] == "md5" for a in server["accounts"])
        assert found["no_md5_hashes"].status == ("WARN" if md5 else "PASS")
        passed = sum(r.status == "PASS" for r in found.values())
        for r in found.values():
            same = [x.status for x in found.values() if x.category == r.category]
            assert r.category_status == max(same, key=rank.index)
            assert abs(r.passed_pct - 100 * passed / len(found)) <= 0.0501


def test_versions_compare_by_number(spark):
    rows = spark.createDataFrame([("1.9", "1.10"), ("1.10", "1.9"), ("3.5", "3.5"), ("2", "2.0.1")], "a string, b string")
    assert [r[0] for r in rows.select(inventory.older_version(rows.a, rows.b)).collect()] == [True, False, False, True]


def test_bloat(spark, case):
    base, servers = case
    want = {}
    for server in servers:
        columns = defaultdict(list)
        for c in unique(server["columns"]):
            columns[c["schema_name"], c["table_name"]].append((float(c["null_frac"]), c["avg_width"]))
        for t in unique(server["relations"]):
            widths = columns.get((t["schema_name"], t["table_name"]))
            if t["index_name"] is None and widths:
                data = sum((1 - n) * w for n, w in widths)
                header = 8 * math.ceil((24 + sum(n > 0 for n, _ in widths) // 8) / 8)
                row = 24 + 8 * math.ceil(data / 8 - 1e-12) + max(n for n, _ in widths) * header + 4
                pages, needed = math.ceil(t["size_bytes"] / 8192), math.ceil(t["row_estimate"] * row / 8172)
                want[server["instance"], t["schema_name"], t["table_name"]] = (pages, needed)
    got = {(r.instance, r.schema_name, r.table_name): r for r in inventory.bloat_estimate(spark, base).collect()}
    assert set(got) == set(want)
    for key, (pages, needed) in want.items():
        assert got[key].pages == pages and abs(got[key].expected_pages - needed) <= 1
        assert got[key].wasted_bytes == max(pages - got[key].expected_pages, 0) * 8192


def test_storage(spark, case):
    base, servers = case
    rows = inventory.storage_usage(spark, base).collect()
    sizes, unused, schemas = defaultdict(int), defaultdict(list), defaultdict(int)
    for server in servers:
        for r in unique(server["relations"]):
            key = server["instance"], r["schema_name"], r["table_name"]
            sizes[key] += r["size_bytes"]
            schemas[key[:2]] += r["size_bytes"]
            if r["index_name"] and not r["index_scans"]:
                unused[key].append(r["index_name"])
    tables = {(r.instance, r.schema_name, r.table_name): r for r in rows if r.level == "table"}
    assert {k: r.bytes for k, r in tables.items()} == sizes
    assert {k: r.unused_indexes for k, r in tables.items() if r.unused_indexes} == {k: sorted(v) for k, v in unused.items()}
    assert {(r.instance, r.schema_name): r.bytes for r in rows if r.level == "schema"} == schemas
