"""Typed scans of the shop, telemetry and fleet tables.

Each table is read with a declared schema, so a scan over many files never
infers types from footers, and Catalyst pushes column pruning and filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsdeck.session import ensure_utc

# Declared schemas of the exported tables (Spark DDL).
SCHEMAS = {
    "shop_customers": (
        "customer_id BIGINT, email STRING, name STRING, segment STRING, "
        "country STRING, created_at TIMESTAMP"),
    "products": (
        "product_id BIGINT, sku STRING, name STRING, description STRING, "
        "category STRING, price DECIMAL(10,2), stock INT, created_at TIMESTAMP, "
        "embedding ARRAY<FLOAT>"),
    "shop_orders": (
        "order_id BIGINT, customer_id BIGINT, status STRING, total DECIMAL(12,2), "
        "region STRING, payment STRING, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "order_lines": (
        "line_id BIGINT, order_id BIGINT, product_id BIGINT, qty INT, "
        "unit_price DECIMAL(10,2)"),
    "app_events": (
        "event_id BIGINT, event_type STRING, severity STRING, origin STRING, "
        "user_id BIGINT, payload STRING, processed BOOLEAN, created_at TIMESTAMP, "
        "processed_at TIMESTAMP"),
    "app_logs": (
        "log_id BIGINT, ts TIMESTAMP, log_level STRING, application STRING, "
        "environment STRING, server STRING, message STRING, http_method STRING, "
        "http_status INT, endpoint STRING, response_time_ms INT, user_id STRING, "
        "session_id STRING, ip_address STRING, stack_trace STRING, "
        "additional_data STRING, created_at TIMESTAMP"),
    "server_log_lines": "file_name STRING, line_no BIGINT, line STRING",
    "statement_stats": (
        "instance STRING, captured_at TIMESTAMP, queryid BIGINT, dbname STRING, "
        "username STRING, query STRING, calls BIGINT, total_exec_time DOUBLE, "
        "min_exec_time DOUBLE, max_exec_time DOUBLE, mean_exec_time DOUBLE, "
        "stddev_exec_time DOUBLE, rows BIGINT, shared_blks_hit BIGINT, "
        "shared_blks_read BIGINT, temp_blks_written BIGINT, blk_read_time DOUBLE, "
        "blk_write_time DOUBLE, wal_records BIGINT, wal_bytes BIGINT"),
    "activity_samples": (
        "sample_id BIGINT, sampled_at TIMESTAMP, instance STRING, pid INT, "
        "usename STRING, datname STRING, application_name STRING, "
        "client_addr STRING, state STRING, wait_event_type STRING, "
        "wait_event STRING, backend_start TIMESTAMP, xact_start TIMESTAMP, "
        "query_start TIMESTAMP, queryid BIGINT, query STRING, "
        "blocking_pids ARRAY<INT>"),
    "locks": (
        "lock_id BIGINT, sampled_at TIMESTAMP, instance STRING, pid INT, locktype STRING, "
        "relation STRING, mode STRING, granted BOOLEAN"),
    "help_texts": (
        "text_id BIGINT, kind STRING, content STRING, answer STRING, category STRING, "
        "document_name STRING, chunk_index INT, embedding ARRAY<FLOAT>"),
    "map_features": (
        "feature_id BIGINT, kind STRING, name STRING, category STRING, city STRING, "
        "rating DECIMAL(3,2), position STRUCT<lon: DOUBLE, lat: DOUBLE>, "
        "readings ARRAY<STRUCT<ts: TIMESTAMP, pm25: DECIMAL(6,2), pm10: DECIMAL(6,2), "
        "temperature: DECIMAL(5,2)>>, group_name STRING, population BIGINT, "
        "ring ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>, path ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>, "
        "speed_kmh INT, direction STRING, cost DOUBLE, reverse_cost DOUBLE"),
    "server_inventory": (
        "server_id BIGINT, instance STRING, "
        "settings ARRAY<STRUCT<captured_at: TIMESTAMP, kind: STRING, name: STRING, value: STRING, "
        "available_version: STRING>>, "
        "accounts ARRAY<STRUCT<account: STRING, can_login: BOOLEAN, is_superuser: BOOLEAN, "
        "can_create_role: BOOLEAN, connection_limit: INT, password_hash: STRING, valid_until: TIMESTAMP, "
        "sessions: ARRAY<STRUCT<client_addr: STRING, encrypted: BOOLEAN>>>>, "
        "memberships ARRAY<STRUCT<role: STRING, member: STRING>>, "
        "grants ARRAY<STRUCT<grantee: STRING, schema_name: STRING, table_name: STRING, privilege: STRING>>, "
        "relations ARRAY<STRUCT<schema_name: STRING, table_name: STRING, index_name: STRING, "
        "size_bytes: BIGINT, row_estimate: BIGINT, seq_scans: BIGINT, index_scans: BIGINT, "
        "cached_blocks: BIGINT>>, "
        "columns ARRAY<STRUCT<schema_name: STRING, table_name: STRING, column_name: STRING, "
        "avg_width: INT, null_frac: DECIMAL(5,4)>>"),
    "metric_samples": (
        "metric STRING, instance STRING, job STRING, datname STRING, "
        "relname STRING, ts TIMESTAMP, value DOUBLE"),
    "gps_fixes": (
        "fix_id BIGINT, vehicle_id BIGINT, ts TIMESTAMP, "
        "position STRUCT<lon: DOUBLE, lat: DOUBLE>, speed_kmh DECIMAL(6,2), "
        "heading DECIMAL(5,2), altitude_m DECIMAL(8,2)"),
    "row_changes": (
        "change_id BIGINT, table_name STRING, op STRING, row_key BIGINT, "
        "node STRING, username STRING, commit_ts TIMESTAMP, lsn BIGINT, "
        "old_data STRING, new_data STRING"),
}

# Keys that identify a row; rows equal in these columns are redelivered copies.
COPY_KEYS = {
    "shop_orders": ["order_id"],
    "app_events": ["event_id"],
    "app_logs": ["log_id"],
    "gps_fixes": ["fix_id"],
    "row_changes": ["change_id"],
    "server_log_lines": ["file_name", "line_no"],
    "statement_stats": ["instance", "captured_at", "queryid", "dbname", "username"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_distinct(spark: SparkSession, base_dir: str, name: str, where=None) -> DataFrame:
    """Scan a table and keep one row per copy key (copies are identical).

    ``where`` is applied before the de-duplication: copies agree on every
    column, so filtering first gives the same rows, and the predicate reaches
    the Parquet reader instead of waiting behind a shuffle of the whole
    table."""
    df = read_table(spark, base_dir, name)
    if where is not None:
        df = df.where(where)
    # De-duplicating on the key alone hashes only the key columns; a
    # whole-row distinct was measured slower on the wide log tables.
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df
