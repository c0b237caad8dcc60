"""Row policies as data filters: which orders a principal may see, and which
proposed writes it may make.

Permissive policies combine with OR, restrictive ones with AND.  The region
entitlement reads the payment JSON's top-level region (not the region
column); an unset tenant grants nothing.  This is a reporting filter, not a
security boundary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.functions.common import clean_lower
from opsdeck.functions.jsonfields import field_is_string, field_text
from opsdeck.sources.tables import read_distinct


@dataclass(frozen=True)
class Principal:
    name: str
    tenant: str | None = None
    admin: bool = False
    regions: tuple[str, ...] = field(default_factory=tuple)


# The regional agent of the north: no tenant, not admin, entitled to two regions.
AGENT_NORTH = Principal("agent_north", tenant=None, admin=False, regions=("north", "east"))


def _region_granted(p: Principal) -> Column:
    granted = F.lit(False)
    for region in p.regions:
        granted = granted | field_is_string("payment", "region", region)
    return granted


def visible(p: Principal, tenant_col: str | None = None) -> Column:
    """Permissive (tenant OR admin OR region) AND restrictive (not cancelled)."""
    tenant = F.lit(False)
    if p.tenant is not None and tenant_col is not None:
        tenant = F.coalesce(F.col(tenant_col) == F.lit(p.tenant), F.lit(False))
    permissive = tenant | F.lit(p.admin) | _region_granted(p)
    restrictive = F.coalesce(clean_lower("status") != "cancelled", F.lit(False))
    return permissive & restrictive


def apply_row_policies(orders: DataFrame, p: Principal) -> DataFrame:
    """Rows of ``orders`` visible to principal ``p``."""
    return orders.where(visible(p))


def row_policy_view(spark: SparkSession, base: str) -> DataFrame:
    """Orders visible to the northern regional agent."""
    orders = read_distinct(spark, base, "shop_orders")
    return apply_row_policies(orders, AGENT_NORTH).select(
        "order_id", "customer_id", clean_lower("status").alias("status"),
        field_text("payment", "region").alias("json_region"))


ROW_POLICY_VIEW_SQL = """
SELECT order_id, customer_id, lower(trim(status)) AS status,
       json_extract_string(payment, '$.region') AS json_region
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE CASE WHEN json_valid(payment) THEN json_type(payment, '$.region') = 'VARCHAR'
           AND json_extract_string(payment, '$.region') IN ('north', 'east') ELSE false END
  AND lower(trim(status)) <> 'cancelled'
"""


def check_writes(rows: DataFrame, p: Principal) -> DataFrame:
    """Accept a write when the row would be visible to the writer; otherwise
    reject it with the first failing rule (region, then cancelled)."""
    region_ok = _region_granted(p) | F.lit(p.admin)
    not_cancelled = F.coalesce(clean_lower("status") != "cancelled", F.lit(False))
    reason = F.when(~region_ok, "region").when(~not_cancelled, "cancelled")
    return rows.select("order_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def write_policy_check(spark: SparkSession, base: str) -> DataFrame:
    """Every order taken as a write by the northern agent, accepted or rejected."""
    return check_writes(read_distinct(spark, base, "shop_orders"), AGENT_NORTH)


WRITE_POLICY_CHECK_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT order_id, coalesce(CASE WHEN json_valid(payment) THEN json_type(payment, '$.region') = 'VARCHAR'
                                AND json_extract_string(payment, '$.region') IN ('north', 'east') END, false) AS region_ok,
             coalesce(lower(trim(status)) <> 'cancelled', false) AS open FROM o)
SELECT order_id, region_ok AND open AS accepted,
       CASE WHEN NOT region_ok THEN 'region' WHEN NOT open THEN 'cancelled' END AS reason
FROM r
"""
