"""Test sketches, audit sampling and address matching against exact reference results."""

import math
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from stockflow.plans import estimates
from stockflow.plans.requests import audit_sample
from stockflow.queries import branches, requests, sales
from stockflow.queries.definitions import definition
from tests.compare import assert_same_rows, connect


def run_reference_sql(folder, statement):
    with connect(folder) as connection:
        return connection.sql(statement).fetchall()


def test_seller_estimates_are_within_tolerance_at_every_cube_level(spark, any_folder):
    exact_counts = run_reference_sql(
        any_folder,
        """
        SELECT vsp[:4] AS division, date_trunc('month', dt)::DATE AS first, count(DISTINCT tab_num)
        FROM stored_sales WHERE dt IS NOT NULL AND vsp IS NOT NULL AND tab_num IS NOT NULL
        GROUP BY CUBE (division, first) HAVING count(*) > 0
        """,
    )
    actual = sales.approx_active_sellers(spark, any_folder).collect()
    assert_same_rows((row[:2] for row in actual), (row[:2] for row in exact_counts))
    approx_counts = {row[:2]: row.sellers for row in actual}
    assert all(
        abs(approx_counts[row[:2]] - row[2]) <= max(2, 0.03 * row[2])
        for row in exact_counts
    )


def test_merges_sketches_from_separate_batches(sample):
    batches = (
        sample.sales.filter(predicate)
        for predicate in ("day(dt) <= 15", "day(dt) > 15")
    )
    first, second = map(estimates.seller_sketches, batches)
    approx_count = (
        estimates.estimate_active_sellers(first.union(second))
        .agg(F.max("sellers"))
        .first()[0]
    )
    exact_count = (
        sample.sales.dropna(subset=["dt", "vsp"])
        .agg(F.count_distinct("tab_num"))
        .first()[0]
    )
    assert math.isclose(approx_count, exact_count, rel_tol=0.03)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    def estimate_sellers(df):
        return estimates.estimate_active_sellers(
            estimates.seller_sketches(df)
        ).collect()

    sale_exprs = ["STRING(id) AS tab_num", "'A' AS vsp", "DATE '2020-01-01' AS dt"]
    sales_df = spark.range(50_000).selectExpr(*sale_exprs)
    assert all(
        math.isclose(row.sellers, 50_000, rel_tol=0.03)
        for row in estimate_sellers(sales_df)
    )
    assert_same_rows(
        estimate_sellers(sales_df.coalesce(1)),
        estimate_sellers(sales_df.union(sales_df).repartition(97)),
    )


def test_quantiles_are_within_rank_error_bound(spark, any_folder):
    daily_units = run_reference_sql(
        any_folder,
        """
        SELECT vsp[:4], list(units ORDER BY units) FROM (
            SELECT vsp, dt, coalesce(sum(expense_cnt), 0) AS units FROM stored_sales
            WHERE vsp IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
        """,
    )
    quantiles_df = sales.approx_daily_sales_quantiles(spark, any_folder)
    actual = {row.division: row[1:] for row in quantiles_df.collect()}
    assert len(actual) == len(daily_units)
    for division, units in daily_units:
        count, *quantiles = actual[division]
        assert count == len(units)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in units
            assert bisect_right(units, value) >= math.floor(
                (probability - 0.001) * count
            )
            assert bisect_left(units, value) + 1 <= math.ceil(
                (probability + 0.001) * count
            )


def test_finds_all_heavy_hitters(spark, any_folder):
    heavy_hitters = run_reference_sql(
        any_folder,
        """
        SELECT urf_code_uni, product_id, count(*) AS n, sum(n) OVER () AS total
        FROM branch_operations WHERE urf_code_uni IS NOT NULL AND product_id IS NOT NULL
        GROUP BY urf_code_uni, product_id QUALIFY n >= 0.0015 * total
        """,
    )
    assert_same_rows(sales.approx_busiest_branches(spark, any_folder), heavy_hitters)


def test_finds_heavy_hitter_in_long_tailed_data(spark):
    branch_code = F.when(F.col("id") % 500 == 0, "busy").otherwise(
        F.col("id").cast("string")
    )
    operations = spark.range(100_000).withColumns(
        {"urf_code_uni": branch_code, "product_id": F.lit(1)}
    )
    assert_same_rows(
        estimates.find_busiest_branches(operations), [("busy", 1, 200, 100_000)]
    )


def test_audit_sample_size_eligibility_and_weights(spark, any_folder):
    eligible = run_reference_sql(
        any_folder,
        """
        SELECT vsp[:4], list(id) FROM stored_requests
        WHERE order_type = 0 AND vsp IS NOT NULL AND status IN ('Закрыто', 'Выполнено') GROUP BY ALL
        """,
    )
    sampled = requests.audit_sample(spark, any_folder, per_division=5).collect()
    assert (
        len({row.id for row in sampled})
        == len(sampled)
        == sum(min(5, len(stratum[1])) for stratum in eligible)
    )
    for row in sampled:
        ids = dict(eligible)[row.division]
        assert row.id in ids
        assert (row.eligible, row.weight) == (len(ids), len(ids) / min(5, len(ids)))


def test_audit_sample_is_deterministic_per_seed_and_unbiased(spark, sample):
    def sample_ids(df, seed):
        return {row.id for row in audit_sample(df, 400, seed).collect()}

    closed_df = sample.requests.filter(
        "order_type = 0 AND status = 'Закрыто' AND vsp IS NOT NULL"
    )
    constant_columns = {
        name: F.lit(value)
        for name, value in closed_df.drop("id").first().asDict().items()
    }
    requests_df = spark.range(4000).withColumns(
        {**constant_columns, "id": F.format_string("R%04d", "id")}
    )
    assert (
        sample_ids(requests_df, 1)
        == sample_ids(requests_df.repartition(5), 1)
        != sample_ids(requests_df, 2)
    )
    assert (
        160 < sum(ticket_id < "R2000" for ticket_id in sample_ids(requests_df, 1)) < 240
    )


def test_address_matches_equal_brute_force_results(spark, any_folder):
    def extract_trigrams(address):
        text = re.sub("[^a-zа-я0-9]", "", (address or "").lower().replace("ё", "е"))
        return {text[start : start + 3] for start in range(len(text) - 2)}

    master_sql = f"SELECT vsp_mod, fact_address FROM ({definition('master_addresses')})"
    master_branches = [
        (key, extract_trigrams(address))
        for key, address in run_reference_sql(any_folder, master_sql)
        if key
    ]
    known_keys = {key for key, _ in master_branches}
    expected = {}
    for ticket_id, key, address in run_reference_sql(
        any_folder, "SELECT id, vsp, address FROM stored_requests"
    ):
        if key not in known_keys and (request_trigrams := extract_trigrams(address)):
            for master_key, master_trigrams in master_branches:
                similarity = len(request_trigrams & master_trigrams) / len(
                    request_trigrams | master_trigrams
                )
                if similarity >= max(0.7, expected.get((ticket_id, master_key), 0)):
                    expected[ticket_id, master_key] = similarity
    matches = branches.match_request_addresses(spark, any_folder)
    assert matches.columns == ["id", "vsp_mod", "similarity"]
    assert_same_rows(
        matches, [(*pair, similarity) for pair, similarity in expected.items()]
    )
