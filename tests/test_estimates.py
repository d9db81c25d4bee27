"""Check that approximate results stay within their documented error bounds."""

import bisect
import random

from cardledger.jobs import quality, reports
from cardledger.jobs.listings import txn_journal
from cardledger.jobs.sql import get_job_sql
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_transaction,
    collect_tuples,
    write_bank_inputs,
)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_branch_customers_are_within_tolerance(spark, large_bank, odd_bank):
    for data_dir in (large_bank, odd_bank):
        exact = connect_duckdb(data_dir).sql(f"""
            SELECT branch_code, date_trunc('month', timeid)::DATE AS month, count(DISTINCT cust_ssn)
            FROM ({get_job_sql(txn_journal)})
            WHERE branch_code IS NOT NULL AND timeid IS NOT NULL AND cust_ssn IS NOT NULL
            GROUP BY branch_code, ROLLUP (month)
        """)
        counts = {(code, month): n for code, month, n in exact.fetchall()}
        estimates = collect_tuples(reports.approx_branch_customers(spark, data_dir))
        assert len(estimates) == len(counts)
        assert all(is_close(n, counts[code, month]) for code, month, n in estimates)


def test_approx_quantiles_are_input_values_within_rank_error(
    spark, large_bank, odd_bank
):
    for data_dir in (large_bank, odd_bank):
        sorted_values = connect_duckdb(data_dir).sql("""
            SELECT transaction_type, list(transaction_value ORDER BY transaction_value)
            FROM card_transactions
            WHERE transaction_type IS NOT NULL AND transaction_value IS NOT NULL
            GROUP BY transaction_type
        """)
        values_by_type = dict(sorted_values.fetchall())
        rows = collect_tuples(reports.approx_value_quantiles(spark, data_dir))
        assert len(rows) == len(values_by_type)
        for txn_type, n, *estimates in rows:
            assert n == len(values_by_type[txn_type]) and estimates == sorted(estimates)
            for q, estimate in zip((0.5, 0.9, 0.99), estimates):
                min_rank = bisect.bisect_left(values_by_type[txn_type], estimate) + 1
                max_rank = bisect.bisect_right(values_by_type[txn_type], estimate)
                tolerance = 0.001 * n + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= q * n <= max_rank + tolerance
                )


def test_finds_frequent_cards_just_above_support_threshold(spark, tmp_path):
    cards = (
        ["hot"] * 7000
        + ["over"] * 21
        + ["under"] * 20
        + [str(n) for n in range(12_959)]
    )
    random.Random(4).shuffle(cards)
    rows = [make_transaction(1, credit_card_no=card) for card in [*cards, None]]
    data_dir = write_bank_inputs(tmp_path, files=4, card_transactions=rows)
    result_df = reports.approx_frequent_cards(spark, data_dir)
    assert sorted(collect_tuples(result_df)) == [("hot", 7000), ("over", 21)]
    assert_matches_sql(result_df, reports.approx_frequent_cards, data_dir)


def test_column_profiles(spark, large_bank, odd_bank, empty_bank):
    for data_dir in (large_bank, odd_bank, empty_bank):
        connection = connect_duckdb(data_dir)
        profiles = collect_tuples(quality.profile_columns(spark, data_dir))
        assert len(profiles) == 14 + 8 + 10 + 11
        for table, column, n_rows, n_null, n_distinct in profiles:
            count_exprs = (
                f"count(*), count(*) - count({column}), count(DISTINCT {column})"
            )
            (exact,) = connection.sql(f"SELECT {count_exprs} FROM {table}").fetchall()
            assert (n_rows, n_null) == exact[:2] and is_close(n_distinct, exact[2])
