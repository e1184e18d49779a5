import pytest
from staylens.operators import quality


def test_listing_landed_twice_counts_once(spark):
    rows = [(1, 7, "A", 50.0, 200.0), (1, 7, "A", 50.0, 200.0), (1, 8, "B", 30.0, 10.0)]
    enriched = spark.createDataFrame(
        rows, "host_id long, listing_id long, neighbourhood string, listing_price double, estimated_revenue double"
    )
    assert [tuple(r) for r in quality.host_portfolio(enriched).collect()] == [(1, 2, 2, 40.0, 110.0, 1.0)]
