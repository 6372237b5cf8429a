"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from costloom.plans.analytics import sketches
from costloom.plans.models.amounts import cost_estimate, sale_price_range
from costloom.plans.models.inbound import inbound_forecast
from costloom.plans.models.restocks import restock_prediction
from costloom.sources.sql import build_statement
from tests.support import catalogue_entry, purchase, collect_sorted_rows, run_sql


def exact(folder, query):
    return run_sql(folder, build_statement(query))[1]


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_approx_distinct_products_within_tolerance(spark, medium_folder):
    periods_expr = "unnest([strftime(dated, '%Y-%m'), year(dated) || '-Q' || quarter(dated), 'all'])"
    expected = exact(
        medium_folder,
        f"""SELECT period, count(*), count(DISTINCT product), count(DISTINCT (tenant_id, product))
        FROM (SELECT *, {periods_expr} AS period FROM bought WHERE identified AND dated IS NOT NULL) GROUP BY period""",
    )
    expected_approx = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in expected
    ]
    assert (
        collect_sorted_rows(sketches.approx_distinct_products(spark, medium_folder))
        == expected_approx
    )


def test_approx_cost_gap_quantiles_within_rank_error(spark, medium_folder):
    expected = exact(
        medium_folder,
        """SELECT tenant_id, list_sort(list(p.cost / h.cost)) FROM bought p JOIN heads h USING (tenant_id, product)
        WHERE p.identified AND p.cost > 0 AND h.cost > 0 GROUP BY tenant_id""",
    )
    actual = collect_sorted_rows(
        sketches.approx_cost_gap_quantiles(spark, medium_folder)
    )
    for (tenant_id, ratios), (actual_tenant_id, count, *estimates) in zip(
        expected, actual, strict=True
    ):
        assert (actual_tenant_id, count) == (tenant_id, len(ratios))
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert ratios[min_rank - 1] <= estimate <= ratios[max_rank - 1]


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_approx_most_bought_products_matches_exact_counts(spark, medium_folder, share):
    expected = exact(
        medium_folder,
        f"""SELECT product, count(*) AS named, sum(named) OVER () AS total FROM bought WHERE identified
        GROUP BY product QUALIFY named >= {share} * total""",
    )
    assert (
        collect_sorted_rows(
            sketches.approx_most_bought_products(spark, medium_folder, share)
        )
        == expected
    )


def test_cost_estimates_outperform_median_baseline(spark, medium_folder):
    train_filter = "coalesce(dated < DATE '2025-04-01' AND cost > 0, false)"
    query = f"SELECT median(cost) FILTER ({train_filter}), count_if(NOT {train_filter}) FROM bought"
    [(median, holdout_count)] = exact(medium_folder, query)
    pdf = to_pandas(cost_estimate(spark, medium_folder))
    assert len(pdf) == holdout_count
    assert np.isfinite(np.log(pdf.estimate)).all()
    assert (
        np.log(pdf.estimate / pdf.known_cost).abs().mean()
        < 0.3 * np.log(median / pdf.known_cost).abs().mean()
    )


def test_price_ranges_are_narrow_and_cover_most_prices(spark, medium_folder):
    pdf = to_pandas(sale_price_range(spark, medium_folder))
    assert ((pdf.low > 0) & (pdf.low <= pdf.high) & np.isfinite(pdf.high)).all()
    labelled_pdf = pdf.dropna()
    assert (
        0.75
        < labelled_pdf.known_price.between(labelled_pdf.low, labelled_pdf.high).mean()
        < 0.9
    )
    assert (labelled_pdf.high / labelled_pdf.low).median() < 1.5


def test_amount_models_do_not_train_on_holdout_rows(spark, make_tables):
    holdout_rows = [
        purchase(n, asin, "900", sale_price=None, date_text="4/1/2025")
        for n, asin in enumerate(["A", "Z", None])
    ]
    holdout_only_folder = make_tables(purchases=holdout_rows).folder
    assert cost_estimate(spark, holdout_only_folder).isEmpty()
    assert sale_price_range(spark, holdout_only_folder).isEmpty()
    train_and_holdout_folder = make_tables(
        purchases=[*holdout_rows, purchase(9, "A", "5", date_text="3/31/2025")]
    ).folder
    assert (
        collect_sorted_rows(cost_estimate(spark, train_and_holdout_folder), "estimate")
        == [(pytest.approx(5, rel=0.01),)] * 3
    )


def test_restock_probabilities_outperform_baselines_on_auc_and_brier_score(
    spark, medium_folder
):
    predictions_df = restock_prediction(spark, medium_folder)
    assert collect_sorted_rows(predictions_df.drop("probability")) == exact(
        medium_folder,
        """SELECT tenant_id, product, max(dated) FILTER (dated < DATE '2025-04-01') AS last_day,
            bool_or(dated BETWEEN DATE '2025-04-01' AND DATE '2025-05-31')
        FROM bought WHERE identified GROUP BY tenant_id, product HAVING last_day IS NOT NULL""",
    )
    pdf = to_pandas(predictions_df)
    recency = pdf.last_day.map(dt.date.toordinal)
    assert area_under_curve(pdf.probability, pdf.bought_again) > area_under_curve(
        recency, pdf.bought_again
    )
    assert ((pdf.probability - pdf.bought_again) ** 2).mean() < statistics.pvariance(
        map(int, pdf.bought_again)
    )


def test_restock_probabilities_do_not_leak_future_data_even_without_training_rows(
    spark, make_tables
):
    rows = [purchase(n, asin, date_text="3/20/2025") for n, asin in enumerate("AB")]
    rows.append(purchase(3, "A", date_text="4/1/2025"))
    restocked, not_restocked = collect_sorted_rows(
        restock_prediction(spark, make_tables(purchases=rows).folder)
    )
    assert (restocked[3], not_restocked[3]) == (True, False)
    assert 0 < restocked[4] == not_restocked[4] < 1


def test_forecast_outperforms_naive_four_week_baseline(spark, medium_folder):
    pdf = to_pandas(inbound_forecast(spark, medium_folder))
    assert (pdf.forecast_units >= 0).all()
    forecast_error, naive_error = (
        (pdf[column] - pdf.actual_units).abs().sum()
        for column in ("forecast_units", "naive_units")
    )
    assert forecast_error < 0.8 * naive_error


def test_forecast_of_constant_series_ignores_holdout_weeks(spark, make_tables):
    days = ["4/13/2025", "4/14/2025", "4/27/2025", "5/4/2025"]
    rows = [
        purchase(i, date_text=day, amount_purchased="9") for i, day in enumerate(days)
    ]
    rows += [
        purchase(8, date_text="5/5/2025", amount_purchased="500"),
        purchase(9, date_text="5/5/2025", tenant_id=2),
    ]
    weeks = [dt.date(2025, 5, day) for day in (5, 12, 19, 26)]
    expected = [
        (1, week, actual, 9, pytest.approx(9))
        for week, actual in zip(weeks, [500, 0, 0, 0])
    ]
    assert (
        collect_sorted_rows(inbound_forecast(spark, make_tables(purchases=rows).folder))
        == expected
    )
