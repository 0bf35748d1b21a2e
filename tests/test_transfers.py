"""Test transfer pairing against a sequential greedy reference implementation."""

import random
from collections import defaultdict

import pytest

from ledgerloom.operators.pairing import pair_legs
from ledgerloom.operators.queues import pair_queues
from ledgerloom.plans.matching import match_internal_transfers
from ledgerloom.spec import prepend_shared_ctes
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import query_rows, rows

LEG_SCHEMA = (
    "leg string, id long, account string, day int, outgoing boolean, match_key int"
)


def greedy_pairs(legs):
    """Greedily match ``LEG_SCHEMA`` rows and return ``(outgoing leg, incoming leg, gap)`` tuples."""
    incoming_legs = defaultdict(list)
    for leg, row_id, account, day, is_outgoing, match_key in legs:
        if not is_outgoing:
            incoming_legs[match_key, day].append((row_id, leg, account))
    candidates = sorted(
        (gap, row_id, in_row_id, leg, in_leg)
        for leg, row_id, account, day, is_outgoing, match_key in legs
        for gap in range(4)
        for in_row_id, in_leg, in_account in incoming_legs[match_key, day + gap]
        if is_outgoing and account != in_account
    )
    matched_legs, pairs = set(), []
    for gap, _, _, leg, in_leg in candidates:
        if not {leg, in_leg} & matched_legs:
            matched_legs |= {leg, in_leg}
            pairs.append((leg, in_leg, gap))
    return sorted(pairs)


def generate_legs(seed, keys, size, days):
    """Generate random legs, varying the account distribution and outgoing ratio per match key."""
    rng = random.Random(seed)
    legs = []
    for match_key in range(keys):
        accounts = rng.choice(["a", "ab", "aaab", "abc", "aabcd"])
        outgoing_ratio = rng.uniform(0.2, 0.8)
        for row_id in rng.sample(range(10_000), rng.randrange(size)):
            fields = (
                rng.choice(accounts),
                rng.choice(days),
                rng.random() < outgoing_ratio,
            )
            legs.append((f"{match_key}-{row_id}", row_id, *fields, match_key))
    return legs


@pytest.mark.parametrize("block_legs", [100_000, 60])
def test_small_and_oversized_blocks_match_greedy_reference(spark, block_legs):
    legs = generate_legs(seed=5, keys=30, size=150, days=range(-6, 20))
    result_df = pair_legs(spark.createDataFrame(legs, LEG_SCHEMA), 3, block_legs)
    assert rows(result_df, "out_leg", "in_leg", "gap") == greedy_pairs(legs)


def test_long_single_day_queues_match_greedy_reference(spark):
    legs = generate_legs(seed=6, keys=60, size=300, days=[0])
    result_df = pair_queues(
        spark.createDataFrame(legs, LEG_SCHEMA).withColumnRenamed("match_key", "cell")
    )
    assert rows(result_df, "out_leg", "in_leg") == [
        pair[:2] for pair in greedy_pairs(legs)
    ]


def test_full_ledger_transfers_match_greedy_reference(spark, sample, tables):
    legs_sql = prepend_shared_ctes("""
        SELECT transaction_id, id, account_id, date - DATE '1970-01-01', amount > 0,
               user_id || '/' || abs(amount)
        FROM owned WHERE NOT pending AND amount <> 0
    """)
    for folder in (sample, tables(**generate_edge_case_tables(seed=2)), tables()):
        result_df = match_internal_transfers(spark, folder)
        assert rows(
            result_df, "out_transaction_id", "in_transaction_id", "gap_days"
        ) == greedy_pairs(query_rows(folder, legs_sql))
