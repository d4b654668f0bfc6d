from pyspark.sql import functions as F

from sluice.plans.delivery import VENDOR_HOURLY_DELIVERY_SQL, vendor_hourly_delivery

from sql_check import assert_same


def test_vendor_hourly_delivery_totals(spark, sf_small):
    df = vendor_hourly_delivery(spark, sf_small)
    r = df.agg(
        F.count("*"), F.sum("records_in"), F.sum("delivered"), F.sum("errors"),
        F.sum(F.when(F.col("vendor").isNull(), F.col("records_in"))),
    ).first()
    assert tuple(r) == (7211, 10000, 8018, 2014, 1877)


def test_vendor_hourly_delivery_matches_sql(spark, sf_tiny):
    assert_same(vendor_hourly_delivery(spark, sf_tiny), VENDOR_HOURLY_DELIVERY_SQL, sf_tiny, ["events", "nation"])


def test_flagship_uses_broadcast_and_no_python(spark, sf_tiny):
    plan = vendor_hourly_delivery(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan
