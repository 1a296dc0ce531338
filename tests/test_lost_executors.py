"""Check that results are unchanged when Spark recomputes lost shuffle output."""

import pytest

from mealmill.queries import insights, loading, streams
from tests.support import assert_matches_sql
from tests.test_queries import REFERENCE_SQL


@pytest.mark.usefixtures("as_if_huge", "losing_shuffle_output")
@pytest.mark.parametrize(
    "query",
    [
        loading.upsert_orders,
        loading.double_submits,
        loading.price_outliers,
        insights.restaurant_overlap,
        streams.stream_dedup,
    ],
)
def test_query_matches_reference_after_shuffle_output_loss(spark, odd_snapshot, query):
    assert_matches_sql(query(spark, odd_snapshot), odd_snapshot, REFERENCE_SQL[query])
