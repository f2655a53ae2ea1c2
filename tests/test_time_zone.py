"""Zone-free timestamps give the same results whatever the session time zone."""

import pytest

from helpers import assert_same
from larder.plans import cleaning, extracts, incremental, quality, reports, warehouse

CASES = [
    (quality.source_freshness, quality.SOURCE_FRESHNESS_SQL),
    (reports.delivery_kpis, reports.DELIVERY_KPIS_SQL),
    (reports.trailing_kpis, reports.TRAILING_KPIS_SQL),
    (reports.traffic_kpis, reports.TRAFFIC_KPIS_SQL),
    (cleaning.fill_event_country, cleaning.EVENT_COUNTRY_FILLS_SQL),
    (extracts.payment_docs_normalize, extracts.NORMALIZED_PAYMENTS_SQL),
    (extracts.events_half_open_extract, extracts.EVENTS_HALF_OPEN_SQL),
    (incremental.orders_watermark_extract, incremental.ORDERS_BY_BATCH_SQL),
    (warehouse.scd2_merge_daily, warehouse.CUSTOMER_DIMENSION_SQL),
    (warehouse.fact_orders, warehouse.ORDER_FACTS_SQL),
]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_session_zone(new_york, sf001, job, sql):
    assert_same(job(new_york, sf001), sf001, sql)
