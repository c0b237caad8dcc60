import pytest

from opsdeck.plans import shop
from tests.compare import assert_same

CASES = [
    (shop.orders_by_status, shop.ORDERS_BY_STATUS_SQL),
    (shop.top_customers, shop.TOP_CUSTOMERS_SQL),
    (shop.top_products, shop.TOP_PRODUCTS_SQL),
    (shop.recent_orders, shop.RECENT_ORDERS_SQL),
    (shop.revenue_by_category, shop.REVENUE_BY_CATEGORY_SQL),
    (shop.sales_by_segment, shop.SALES_BY_SEGMENT_SQL),
    (shop.payment_stats, shop.PAYMENT_STATS_SQL),
    (shop.order_details, shop.ORDER_DETAILS_SQL),
    (shop.orphan_rows, shop.ORPHAN_ROWS_SQL),
    (shop.last_order_per_customer, shop.LAST_ORDER_PER_CUSTOMER_SQL),
    (shop.newest_orders_per_customer, shop.NEWEST_ORDERS_PER_CUSTOMER_SQL),
    (shop.priciest_products, shop.PRICIEST_PRODUCTS_SQL),
    (shop.orders_page_offset, shop.ORDERS_PAGE_OFFSET_SQL),
    (shop.orders_page_keyset, shop.ORDERS_PAGE_KEYSET_SQL),
    (shop.orders_with_status, shop.ORDERS_WITH_STATUS_SQL),
    (shop.table_row_counts, shop.TABLE_ROW_COUNTS_SQL),
    (shop.duplicate_customers, shop.DUPLICATE_CUSTOMERS_SQL),
    (shop.null_audit, shop.NULL_AUDIT_SQL),
    (shop.load_order_correlation, shop.LOAD_ORDER_CORRELATION_SQL),
    (shop.migration_validation, shop.MIGRATION_VALIDATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sf_mid, sql)


def test_orders_with_status_binds_value(spark, sf_small):
    # An injection-shaped value is data: it matches no status.
    out = shop.orders_with_status(spark, sf_small, status="x' OR '1'='1")
    assert out.count() == 0


def test_order_sample_is_reproducible(spark, sf_small):
    a = shop.order_sample(spark, sf_small, n=50).orderBy("order_id").collect()
    b = shop.order_sample(spark, sf_small, n=50).orderBy("order_id").collect()
    assert a == b and len(a) == 50
    assert len({r.order_id for r in a}) == 50


def test_column_profile_shape(spark, sf_small):
    out = {r.column_name: r for r in shop.column_profile(spark, sf_small).collect()}
    assert set(out) == {"order_id", "customer_id", "status", "total", "region",
                        "payment", "created_at", "updated_at"}
    assert out["order_id"].null_frac == 0.0
    assert len(out["status"].top_values) <= 5
