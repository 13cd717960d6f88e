"""Tests that models beat baselines on held-out data, avoid leakage and handle insufficient data."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.models import demand, fulfilment, lead_time, segments, topics
from stockflow.models.artifacts import read_metrics
from stockflow.queries import models
from tests.builders import create_df
from tests.compare import assert_same_rows, connect

CUTOFF, SPLIT = date(2020, 3, 6), date(2020, 1, 1)

# Per model: the prediction column, its upper bound, and reference SQL for the remaining columns.
OUTCOMES = {
    models.demand_forecast: (
        "forecast",
        math.inf,
        """
        SELECT
            vsp,
            coalesce(sum(expense_cnt) FILTER (dt BETWEEN '2020-03-07' AND '2020-03-20'), 0),
            coalesce(sum(expense_cnt) FILTER (dt BETWEEN '2020-02-22' AND '2020-03-06'), 0)
        FROM stored_sales WHERE vsp IS NOT NULL GROUP BY vsp HAVING min(dt) <= '2020-03-06'
        """,
    ),
    models.fulfilment_model: (
        "score",
        1,
        """
        SELECT id, (id IN (SELECT id FROM stored_deliveries))::INTEGER
        FROM stored_requests WHERE order_type = 0 AND dttm >= '2020-01-01'
        """,
    ),
    models.lead_time_model: (
        "predicted_days",
        math.inf,
        """
        SELECT id, dt - dttm::DATE AS wait FROM stored_requests JOIN stored_deliveries USING (id)
        WHERE wait >= 0 AND dttm >= '2020-01-01'
        """,
    ),
}


@pytest.mark.parametrize("model", OUTCOMES)
def test_predictions_are_in_range_and_labels_match_reference(spark, any_folder, model):
    prediction_col, upper_bound, reference_sql = OUTCOMES[model]
    predictions_df = model(spark, any_folder)
    assert all(
        0 <= row[prediction_col] < upper_bound for row in predictions_df.collect()
    )
    with connect(any_folder) as connection:
        assert_same_rows(
            predictions_df.drop(prediction_col),
            connection.sql(reference_sql).fetchall(),
        )


def test_forecast_beats_baseline_without_data_leakage(spark, sample, tmp_path):
    forecast_df = demand.forecast_demand(sample.sales, CUTOFF, str(tmp_path / "all"))
    metrics = read_metrics(spark, str(tmp_path / "all"))
    assert metrics["forecast_mae"] < 0.9 * metrics["baseline_mae"]
    past_sales_df = sample.sales.filter(F.col("dt") <= CUTOFF)
    past_only_forecast_df = demand.forecast_demand(
        past_sales_df, CUTOFF, str(tmp_path / "past")
    )
    assert dict(past_only_forecast_df["vsp", "forecast"].collect()) == pytest.approx(
        dict(forecast_df["vsp", "forecast"].collect())
    )


def test_forecast_falls_back_to_last_period_with_insufficient_history(spark, tmp_path):
    sales_df = create_df(
        spark, schemas.SALES, "vsp dt expense_cnt", ("A", CUTOFF, 5), ("B", CUTOFF, -2)
    )
    forecast_df = demand.forecast_demand(sales_df, CUTOFF, str(tmp_path))
    assert_same_rows(forecast_df, [("A", 5.0, 0, 5), ("B", 0.0, 0, -2)])
    assert read_metrics(spark, str(tmp_path))["repeats_baseline"]


@pytest.mark.parametrize("periods", [2, 40])
def test_forecast_trains_on_all_available_periods(spark, tmp_path, periods):
    days = [CUTOFF - timedelta(demand.PERIOD_DAYS * lag) for lag in range(periods)]
    rows = ((str(branch), day, 10 * branch) for branch in range(1, 31) for day in days)
    sales_df = create_df(spark, schemas.SALES, "vsp dt expense_cnt", *rows)
    forecast_df = demand.forecast_demand(sales_df, CUTOFF, str(tmp_path))
    metrics = read_metrics(spark, str(tmp_path))
    assert (metrics["examples"], metrics["repeats_baseline"]) == (
        30 * (periods - 1),
        False,
    )
    assert forecast_df.filter("vsp = '5'").first().forecast == pytest.approx(
        50, rel=0.01
    )


def test_fulfilled_requests_rank_higher(spark, sample, tmp_path):
    rows = fulfilment.rank_requests(sample.history, SPLIT, str(tmp_path)).collect()
    positive_scores, negative_scores = (
        np.array([r.score for r in rows if r.served == label]) for label in (1, 0)
    )
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert roc_auc > 0.7
    assert read_metrics(spark, str(tmp_path))["roc_auc"] == pytest.approx(
        roc_auc, abs=0.01
    )


def test_fulfilment_features_exclude_future_data_and_own_delivery(spark, awkward):
    def get_features(history):
        return (
            fulfilment.build_request_features(history)
            .filter("id = 'own'")
            .first()
            .inputs
        )

    requested_at = datetime(2020, 2, 10, 12)
    branch = "0017_00005"
    request_df = create_df(
        spark,
        schemas.REQUESTS,
        "id vsp dttm order_type",
        ("own", branch, requested_at, 0),
    )
    early_delivery = ("own", branch, date(2020, 2, 8), 500)
    misdated_df = create_df(
        spark, schemas.DELIVERIES, "id vsp dt delivery_cnt", early_delivery
    )
    full_history = replace(
        awkward.history,
        requests=awkward.requests.union(request_df.fillna(0)),
        deliveries=awkward.deliveries.union(misdated_df),
    )
    point_in_time_history = replace(
        full_history,
        requests=full_history.requests.filter(
            "dttm <= TIMESTAMP_NTZ '2020-02-10 12:00:00'"
        ),
        deliveries=awkward.deliveries.filter(F.col("dt") < requested_at.date()),
        sales=full_history.sales.filter(F.col("dt") < requested_at.date()),
    )
    assert get_features(full_history) == get_features(point_in_time_history)


def test_single_class_training_data_gives_constant_score(awkward, tmp_path):
    history = replace(awkward.history, deliveries=awkward.deliveries.limit(0))
    scores_df = fulfilment.rank_requests(history, SPLIT, str(tmp_path))
    assert_same_rows(scores_df.select("score").distinct(), [(0.0,)])


def test_lead_time_model_beats_global_median(spark, sample, tmp_path):
    lead_time.predict_lead_times(
        sample.requests, sample.deliveries, SPLIT, str(tmp_path)
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert metrics["model_mae"] < 0.8 * metrics["median_mae"]


def test_lead_time_falls_back_from_division_to_order_type_to_global_to_zero(spark):
    train_rows = (
        [("0001_1", 0, 2)] * 3 + [("0002_1", 0, 8)] * 4 + [("0003_1", 1, 0)] * 2
    )
    train_df = spark.createDataFrame(
        train_rows, "vsp string, order_type int, wait_days int"
    )
    cases = [("0001_9", 0, 2.0), ("0009_1", 0, 8.0), (None, 0, 8.0), ("0003_1", 1, 2.0)]
    test_df = spark.createDataFrame(
        [case[:2] for case in cases], "vsp string, order_type int"
    )
    assert_same_rows(
        lead_time.score(lead_time.train(train_df), test_df).drop("median_days"), cases
    )
    fallback_df = lead_time.score(lead_time.train(train_df.limit(0)), test_df)
    assert {row.predicted_days for row in fallback_df.collect()} == {0.0}


def test_segments_match_reference_calculation(spark, any_folder):
    weekday_shares_sql = ", ".join(
        f"coalesce(sum(expense_cnt) FILTER (isodow(dt) = {day}), 0) / units"
        for day in range(1, 8)
    )
    reference_sql = f"""
        SELECT vsp, sum(expense_cnt) AS units, [{weekday_shares_sql}] FROM stored_sales
        WHERE vsp IS NOT NULL AND dt IS NOT NULL AND expense_cnt > 0
        GROUP BY vsp HAVING units >= 100 ORDER BY vsp
    """
    with connect(any_folder) as connection:
        expected = connection.sql(reference_sql).fetchall()
    rows = models.branch_segments(spark, any_folder).orderBy("vsp").collect()
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    labels = np.array([row.segment for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(4 if rows else 0))
    profiles = np.array([row[2] for row in expected])
    for row, profile in zip(rows, profiles):
        centroid = profiles[labels == row.segment].mean(axis=0)
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - centroid), abs=1e-9
        )
        assert row.weekend_share == pytest.approx(profile[5:].sum())


def test_segments_explain_most_variance_and_are_saved(spark, sample, tmp_path):
    segments_df = segments.segment_branches(sample.sales, str(tmp_path))
    profiles = np.array(
        segments.build_weekday_profiles(sample.sales, 100)[*segments.WEEKDAYS].collect()
    )
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        sum(row.distance**2 for row in segments_df.collect())
        < 0.4 * total_sum_of_squares
    )
    saved_df = spark.read.parquet(str(tmp_path / "segments"))
    assert_same_rows(
        saved_df["segment", "branches"], segments_df.groupBy("segment").count()
    )


def test_identical_profiles_form_one_segment(spark, tmp_path):
    rows = ((branch, CUTOFF, 100 * len(branch)) for branch in ("A", "BB", "CCC"))
    sales_df = create_df(spark, schemas.SALES, "vsp dt expense_cnt", *rows)
    segments_df = segments.segment_branches(sales_df, str(tmp_path))
    assert_same_rows(segments_df["segment", "distance"], [(0, 0.0)] * 3)


def test_topics_group_word_forms_and_count_each_ticket_once(spark):
    reasons = [
        ("1", "север", "черновик"),
        ("1", "север", "Брак партии"),
        ("2", "север", "часть с браком; опять брак"),
        (None, "юг", "нашли брак, поставка не пришла"),
        (None, None, "задержали поставку"),
        ("3", "юг", "ждём поставки Остаток: 5 Отделение: 38-17-5, поправка"),
        ("4", "юг", "ярмарка"),
    ]
    rows = (
        (row_no, ticket_id, tb, "Заказ SIM-карт", f"Причина: {reason} Остаток: 1")
        for row_no, (ticket_id, tb, reason) in enumerate(reasons)
    )
    planned_ticket = (99, "5", "юг", "Плановое", "Причина: брак Остаток: 1")
    columns = "row_no id tb short_desc full_desc"
    tickets_df = create_df(spark, schemas.TICKET_EXPORT, columns, *rows, planned_ticket)
    assert_same_rows(
        topics.extract_reason_topics(tickets_df).drop("example"),
        [
            ("север", "брак", 2, 1.0),
            ("юг", "брак", 1, 1 / 3),
            ("юг", "поставки", 2, 2 / 3),
            ("юг", "other", 1, 1 / 3),
            ("unknown", "поставки", 1, 1.0),
        ],
    )


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_topics_include_both_reasons_from_repeated_form(spark, gap):
    description = (
        f"Причина: брак Остаток: 1 Отделение: 38-17-5{gap}Причина: ярмарка Остаток: 2"
    )
    ticket = (1, "север", "Заказ SIM-карт", description)
    tickets_df = create_df(
        spark, schemas.TICKET_EXPORT, "row_no tb short_desc full_desc", ticket
    )
    topics_df = topics.extract_reason_topics(tickets_df, least_tickets=1).select(
        "topic", "tickets"
    )
    assert_same_rows(topics_df, [("брак", 1), ("ярмарка", 1)])


def test_topics_are_unique_per_region(spark, any_folder):
    rows = models.request_reason_topics(spark, any_folder).collect()
    assert len({(row.tb, row.topic) for row in rows}) == len(rows)
    assert all(0 < row.share <= 1 for row in rows)
