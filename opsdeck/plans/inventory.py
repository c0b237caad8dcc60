"""Fleet reports over the exported server catalogues: role membership, account risks, hardening
controls, table bloat and storage.

``server_inventory`` has one row per server, with its catalogue as lists.  Every report explodes one list
or reduces it in place, so the work spreads over servers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.functions.common import round_half_up
from opsdeck.operators.graph import hierarchy
from opsdeck.operators.ranking import top_n_per_group
from opsdeck.sources.tables import read_table

BLOCK_BYTES = 8192
# Sizes in a PostgreSQL page: page header, row header, row pointer, and the alignment of both parts of a row.
PAGE_HEADER, ROW_HEADER, ROW_POINTER, ALIGNMENT = 20, 23, 4, 8
# Accounts that servers need and that the controls on people's accounts leave out.
SERVICE_ACCOUNTS = ("postgres", "replicator")


def _listed(spark: SparkSession, base: str, column: str) -> DataFrame:
    """One row per entry of a list column, with the server's instance; repeated entries once."""
    return read_table(spark, base, "server_inventory") \
        .select("instance", F.explode(F.array_distinct(column)).alias("e")).select("instance", "e.*")


# ---------------------------------------------------------------- roles and accounts

def role_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Members below every role that belongs to no other role: one row per server and path, with the parent
    role and the level (0 for the top).  Built-in ``pg_`` roles are left out."""
    built_in = F.col("role").startswith("pg_") | F.col("member").startswith("pg_")
    links = _listed(spark, base, "memberships").where(~built_in).select(
        F.struct("instance", F.col("role").alias("name")).alias("parent"),
        F.struct("instance", F.col("member").alias("name")).alias("child"))
    roles = _listed(spark, base, "accounts").where(~F.col("account").startswith("pg_")) \
        .select(F.struct("instance", F.col("account").alias("name")).alias("node"))
    nodes = roles.unionByName(links.select(F.col("parent").alias("node"))) \
        .unionByName(links.select(F.col("child").alias("node")))
    return hierarchy(nodes, links).select(
        F.col("node.instance").alias("instance"), F.col("node.name").alias("role"),
        F.col("parent.name").alias("parent"), "level",
        F.array_join(F.transform("path", lambda p: p["name"]), " > ").alias("path"))


def _exported_at() -> Column:
    """When a server's catalogue was exported: the time of its latest settings."""
    return F.array_max(F.transform("settings", lambda s: s["captured_at"]))


def account_risk(spark: SparkSession, base: str, soon_days: int = 30) -> DataFrame:
    """Accounts with at least one risk, judged at the time of the export.

    Risks: ``weak_hash`` (MD5) and ``no_password``; for accounts that can log in ``no_expiry``, ``expired`` and
    ``expires_soon``; ``elevated`` (superuser or may create roles); ``unencrypted`` (open network sessions
    without encryption).  Tables open to everybody appear as account ``PUBLIC`` with ``public_grants``.
    """
    servers = read_table(spark, base, "server_inventory")
    a = F.col("a")
    login, until, at = a["can_login"], a["valid_until"], F.col("at")
    plain = F.size(F.filter(a["sessions"], lambda s: s["client_addr"].isNotNull() & ~s["encrypted"]))
    risks = {
        "weak_hash": a["password_hash"].startswith("md5"),
        "no_password": login & a["password_hash"].isNull(),
        "no_expiry": login & until.isNull(),
        "expired": login & (until < at),
        "expires_soon": login & (until >= at) & (until < at + F.make_dt_interval(F.lit(soon_days))),
        "elevated": a["is_superuser"] | a["can_create_role"],
        "unencrypted": plain > 0,
    }
    accounts = servers.select("instance", _exported_at().alias("at"), F.explode("accounts").alias("a")).select(
        "instance", a["account"].alias("account"),
        F.array_compact(F.array(*[F.when(met, F.lit(name)) for name, met in risks.items()])).alias("risks"),
        until.alias("valid_until"), F.greatest(plain, F.lit(0)).alias("unencrypted_sessions"),
        F.lit(0).alias("public_tables"))
    opened = F.array_distinct(F.transform(F.filter("grants", lambda g: g["grantee"] == "PUBLIC"),
                                          lambda g: F.struct(g["schema_name"], g["table_name"])))
    public = servers.select(
        "instance", F.lit("PUBLIC").alias("account"), F.array(F.lit("public_grants")).alias("risks"),
        F.lit(None).cast("timestamp").alias("valid_until"), F.lit(0).alias("unencrypted_sessions"),
        F.size(opened).alias("public_tables")).where("public_tables > 0")
    return accounts.where(F.size("risks") > 0).unionByName(public)


# ---------------------------------------------------------------- hardening controls

def _controls() -> list[tuple[str, str, Column]]:
    """Category, control and status.  A setting or extension that the export lacks has no value."""
    def setting(name: str) -> Column:
        return F.col("parameters")[name]

    def check(passed: Column, otherwise: str) -> Column:
        return F.when(F.coalesce(passed, F.lit(False)), "PASS").otherwise(otherwise)

    def no_account(test) -> Column:
        return ~F.exists("accounts", lambda a: F.coalesce(test(a), F.lit(False)))

    def people(a: Column) -> Column:
        return a["can_login"] & ~a["account"].isin(*SERVICE_ACCOUNTS)

    outdated = F.exists("extensions", lambda e: older_version(e["value"], e["available_version"]))
    return [
        ("authentication", "scram_passwords", check(setting("password_encryption") == "scram-sha-256", "FAIL")),
        ("authentication", "no_md5_hashes", check(no_account(lambda a: a["password_hash"].startswith("md5")), "WARN")),
        ("authentication", "encrypted_connections", check(setting("ssl") == "on", "FAIL")),
        ("authentication", "recent_tls", check(
            setting("ssl_min_protocol_version").isin("TLSv1.2", "TLSv1.3"), "FAIL")),
        ("authentication", "idle_transactions_end", check(
            setting("idle_in_transaction_session_timeout").try_cast("long") > 0, "WARN")),
        ("roles", "no_other_superusers", check(no_account(
            lambda a: a["can_login"] & a["is_superuser"] & (a["account"] != "postgres")), "FAIL")),
        ("roles", "passwords_expire", check(no_account(lambda a: people(a) & a["valid_until"].isNull()), "WARN")),
        ("roles", "connection_limits", check(no_account(lambda a: people(a) & (a["connection_limit"] < 0)), "WARN")),
        ("roles", "no_public_grants", check(~F.exists("grants", lambda g: g["grantee"] == "PUBLIC"), "FAIL")),
        ("audit", "audit_installed", check(F.exists("extensions", lambda e: e["name"] == "pgaudit"), "FAIL")),
        ("audit", "audit_covers_changes", check(
            setting("pgaudit.log").contains("write") & setting("pgaudit.log").contains("ddl"), "WARN")),
        ("audit", "audit_parameters", check(setting("pgaudit.log_parameter") == "on", "WARN")),
        ("audit", "connections_logged", check(setting("log_connections") == "on", "WARN")),
        ("updates", "extensions_current", check(~outdated, "WARN")),
    ]


def older_version(installed: Column, available: Column) -> Column:
    """Whether a dotted version number is lower than another, part by part."""
    def parts(version: Column) -> Column:
        return F.transform(F.split(version, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(0)))
    return F.coalesce(parts(installed) < parts(available), F.lit(False))


def compliance_score(spark: SparkSession, base: str) -> DataFrame:
    """PASS, WARN or FAIL per server and hardening control, from the latest settings, with the worst status of
    the control's category and the percentage of the server's controls that pass."""
    latest = F.filter("settings", lambda s: s["captured_at"] == F.col("at"))
    servers = read_table(spark, base, "server_inventory").withColumn("at", _exported_at()) \
        .withColumn("latest", F.array_distinct(latest)).select(
            "instance", "accounts", "grants",
            F.filter("latest", lambda s: s["kind"] == "extension").alias("extensions"),
            F.map_from_entries(F.transform(F.filter("latest", lambda s: s["kind"] == "parameter"),
                                           lambda s: F.struct(s["name"], s["value"]))).alias("parameters"))
    results = servers.select("instance", F.array(*[
        F.struct(F.lit(category).alias("category"), F.lit(control).alias("control"), status.alias("status"))
        for category, control, status in _controls()]).alias("results"))
    passed = F.size(F.filter("results", lambda r: r["status"] == "PASS"))
    return results.select("instance", "results", F.explode("results").alias("r"),
                          round_half_up(passed * 100.0 / F.size("results"), 1).alias("passed_pct")) \
        .select("instance", "r.*", _worst(F.transform(F.filter(
            "results", lambda x: x["category"] == F.col("r.category")), lambda x: x["status"]))
            .alias("category_status"), "passed_pct")


def _worst(statuses: Column) -> Column:
    return F.when(F.array_contains(statuses, "FAIL"), "FAIL") \
        .when(F.array_contains(statuses, "WARN"), "WARN").otherwise("PASS")


# ---------------------------------------------------------------- storage

def bloat_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Pages a table would need for its rows, from column widths and null fractions, against the pages it has:
    bloat ratio and wasted bytes.  Tables without column statistics are left out."""
    def aligned(size: Column) -> Column:
        return F.ceil(size / ALIGNMENT) * ALIGNMENT

    columns = _listed(spark, base, "columns").groupBy("instance", "schema_name", "table_name").agg(
        F.sum((1 - F.col("null_frac").cast("double")) * F.col("avg_width")).alias("data"),
        F.max(F.col("null_frac").cast("double")).alias("nulls"),
        F.count_if(F.col("null_frac") > 0).alias("nullable"))
    tables = _listed(spark, base, "relations").where("index_name is null")
    # The share of rows with nulls is charged for a header with a bitmap of the nullable columns.
    bitmap = F.col("nulls") * aligned(ROW_HEADER + 1 + F.floor(F.col("nullable") / 8))
    row = aligned(F.lit(ROW_HEADER)) + aligned(F.col("data")) + bitmap + ROW_POINTER
    expected = F.ceil(F.col("row_estimate") * row / (BLOCK_BYTES - PAGE_HEADER))
    pages = F.ceil(F.col("size_bytes") / BLOCK_BYTES)
    return tables.join(columns, ["instance", "schema_name", "table_name"]).select(
        "instance", "schema_name", "table_name", pages.alias("pages"), expected.alias("expected_pages"),
        round_half_up(F.try_divide(pages, expected), 2).alias("bloat_ratio"),
        (F.greatest(pages - expected, F.lit(0)) * BLOCK_BYTES).cast("long").alias("wasted_bytes"))


def readable_size(size: Column) -> Column:
    """Bytes as text with the largest unit that leaves at least 1."""
    text = F.concat(size.cast("string"), F.lit(" B"))
    for power, unit in enumerate(["KB", "MB", "GB", "TB"], 1):
        text = F.when(size >= 1024 ** power, F.format_string(f"%.1f {unit}", size / 1024.0 ** power)).otherwise(text)
    return text


def storage_usage(spark: SparkSession, base: str, most_cached: int = 20) -> DataFrame:
    """Size of every table with its indexes and of every schema, per server.

    Tables also have the share of scans that use an index, their indexes that were never used with the bytes
    those take, and their rank among the server's ``most_cached`` tables by cached blocks.
    """
    key = ["instance", "schema_name", "table_name"]
    own, used = F.col("index_name").isNull(), F.col("index_scans")
    unused = F.col("index_name").isNotNull() & (F.coalesce(used, F.lit(0)) == 0)
    tables = _listed(spark, base, "relations").groupBy(*key).agg(
        F.sum("size_bytes").alias("bytes"), F.sum(F.when(~own, F.col("size_bytes"))).alias("index_bytes"),
        F.max(F.when(own, used / (used + F.col("seq_scans") + 1))).alias("share"),
        F.array_sort(F.collect_set(F.when(unused, F.col("index_name")))).alias("unused_indexes"),
        F.coalesce(F.sum(F.when(unused, F.col("size_bytes"))), F.lit(0)).alias("unused_bytes"),
        F.max(F.when(own, F.col("cached_blocks"))).alias("cached_blocks"))
    cached = top_n_per_group(tables.select(*key, "cached_blocks").where("cached_blocks is not null"), ["instance"],
                             [F.desc("cached_blocks"), F.asc("schema_name"), F.asc("table_name")], most_cached) \
        .select(*key, F.col("rank").alias("cached_rank"))
    per_table = tables.join(cached, key, "left").select(
        F.lit("table").alias("level"), *key, "bytes", readable_size(F.col("bytes")).alias("size"), "index_bytes",
        round_half_up("share", 4).alias("index_scan_share"), "unused_indexes", "unused_bytes", "cached_blocks",
        "cached_rank")
    per_schema = tables.groupBy("instance", "schema_name").agg(
        F.sum("bytes").alias("bytes"), F.sum("index_bytes").alias("index_bytes"),
        F.sum("unused_bytes").alias("unused_bytes"), F.sum("cached_blocks").alias("cached_blocks"))
    return per_table.unionByName(per_schema.select(
        F.lit("schema").alias("level"), "*", readable_size(F.col("bytes")).alias("size")), allowMissingColumns=True)
