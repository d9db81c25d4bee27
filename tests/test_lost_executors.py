"""Test that results are unchanged when data is recomputed after executor loss."""

import pytest

from cardledger.jobs import billing, customers, listings
from tests.support import NO_BROADCAST, NO_COALESCING, collect_multiset, settings


def lose_half_of_the_executor_data(spark):
    """Simulate executor loss by dropping all cached blocks and every other map output."""
    context = spark.sparkContext._jsc
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = context.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().iterator()
    n_lost = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, shuffle._2().numAvailableMapOutputs(), 2):
            shuffle._2().removeMapOutput(map_index, block_manager_id)
            n_lost += 1
    tracker.incrementEpoch()
    return n_lost


@pytest.mark.parametrize(
    "job",
    [
        listings.join_customer_txn,
        listings.txns_with_address_at_time,
        listings.txns_by_zip_month,
        billing.monthly_bill_lines,
        customers.resolve_ssn_changes,
    ],
)
def test_recomputation_after_executor_loss_is_deterministic(spark, odd_bank, job):
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        result = job(spark, odd_bank)
        expected = collect_multiset(result)
        assert lose_half_of_the_executor_data(spark) > 0
        assert collect_multiset(result) == expected
