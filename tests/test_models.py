"""Validate models against holdout data and NumPy reference implementations of their formulas."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit

from tests.support import (
    assert_results_equal,
    make_clean_df,
    run_reference_sql,
    make_raw_line,
    collect_sorted_rows,
)
from tillmark.models.clusters import cluster_customers
from tillmark.models.likelihood import log_gamma, maximize_likelihood
from tillmark.models.next_quarter import CHURN_FACTORS, build_training_examples
from tillmark.models.rule_tuning import (
    DEFAULT_GUARDRAILS,
    Guardrails,
    tune_segment_rules,
    generate_widened_rules,
)
from tillmark.models.seasons import SeasonalModel, revenue_forecast
from tillmark.operators.orders import purchase_days
from tillmark.operators.what_if import with_cutoff
from tillmark.plans import training
from tillmark.queries import models
from tillmark.queries.inputs import build_master, read_lines
from tillmark.rules import (
    CATCH_ALL,
    SCORE_CELLS,
    SCORE_COLUMNS,
    SegmentRule,
    cell_labels,
)
from tillmark.sources.tables import read_table

lgamma = np.vectorize(math.lgamma)


def spend_by_day(data_folder):
    """Return daily spend per identified customer, with `ago` as days before the latest date."""
    lines = run_reference_sql("clean_transactions", data_folder).to_pandas()
    days = lines.invoice_date.dt.normalize()
    lines["ago"] = (days.max() - days).dt.days
    return lines.groupby(["customer_id", "ago"], as_index=False).total_price.sum()


def to_pandas_by_customer(df):
    return df.toPandas().sort_values("customer_id", ignore_index=True)


def read_stored_row(spark, folder, name):
    return read_table(spark, str(folder), name).first()


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def find_maximum(objective, n_params):
    """Return the maximum over positive arguments, using compass search starting from all ones."""
    point, step = np.ones(n_params), 1.0
    best = objective(*point)
    while step > 1e-3:
        trials = [
            point * np.exp(step * direction)
            for direction in [*np.eye(n_params), *-np.eye(n_params)]
        ]
        values = [objective(*trial) for trial in trials]
        if max(values) > best + 1e-8:
            point, best = trials[np.argmax(values)], max(values)
        else:
            step /= 2
    return best


def hypergeometric(a, b, c, z):
    term = total = np.ones_like(z)
    for k in range(5000):
        term = term * (a + k) * (b + k) / (c + k) * z / (k + 1)
        total = total + term
    return total


def test_log_gamma(spark):
    points = [1e-6, 0.5, 1.0, 7.25, 1e3, 1e9]
    [result] = collect_sorted_rows(
        spark.range(1).selectExpr(*[log_gamma(f"double({x})") for x in points])
    )
    assert result == pytest.approx(lgamma(points), rel=1e-12, abs=1e-8)


def test_optimizer_finds_known_maximum_and_reports_non_convergence(spark):
    waits_df = spark.range(1, 100).selectExpr("double(id) AS wait")
    model = "ln(rate) - rate * wait", {"rate": [5.0]}
    fit = maximize_likelihood(waits_df, *model)
    assert fit.converged and fit.parameters["rate"] == pytest.approx(1 / 50, rel=0.01)
    assert not maximize_likelihood(waits_df, *model, max_passes=3).converged


def test_purchase_model_fit_and_predictions_match_bg_nbd_reference(
    spark, data_folder, tmp_path
):
    lines = read_lines(spark, data_folder)
    result = to_pandas_by_customer(training.train_purchase_model(lines, str(tmp_path)))
    days_ago = spend_by_day(data_folder).groupby("customer_id").ago
    x, t_x, age = np.array(
        [days_ago.size() - 1, days_ago.max() - days_ago.min(), days_ago.max()]
    )
    histories = result[["repeat_purchases", "last_age_days", "age_days"]]
    assert np.array_equal(histories.T, [x, t_x, age])

    def dropout_log_odds(r, alpha, a, b):
        log_odds = np.log(a / (b + np.maximum(x, 1) - 1))
        return np.where(
            x > 0, log_odds + (r + x) * np.log((alpha + age) / (alpha + t_x)), -np.inf
        )

    def log_likelihood(r, alpha, a, b):
        rate_term = (
            lgamma(r + x)
            - lgamma(r)
            + r * np.log(alpha)
            - (r + x) * np.log(alpha + age)
        )
        survival_term = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
        return np.mean(
            rate_term
            + survival_term
            + np.logaddexp(0, dropout_log_odds(r, alpha, a, b))
        )

    r, alpha, a, b = params = result.filter(like="param_").iloc[0].tolist()
    assert log_likelihood(*params) >= find_maximum(log_likelihood, 4) - 1e-4
    stored = read_stored_row(spark, tmp_path, "purchase_model")
    assert stored.converged and stored.mean_log_likelihood == pytest.approx(
        log_likelihood(*params)
    )

    p_alive = np.exp(-np.logaddexp(0, dropout_log_odds(*params)))
    z = 365 / (alpha + age + 365)
    series = hypergeometric(r + x, b + x, a + b + x - 1, z)
    expected = p_alive * (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (r + x) * series)
    assert list(result.p_alive) == pytest.approx(p_alive, abs=1e-9)
    assert list(result.expected_purchases) == pytest.approx(
        expected, rel=1e-4, abs=1e-7
    )


def test_spend_model_fit_and_clv_match_gamma_gamma_reference(spark, data_folder):
    result = to_pandas_by_customer(models.probabilistic_clv(spark, data_folder))
    spend = spend_by_day(data_folder).groupby("customer_id").total_price
    n = spend.size().to_numpy()
    mean = spend.mean().to_numpy()
    assert list(result.purchases) == list(n) and list(
        result.avg_spend
    ) == pytest.approx(mean)

    def log_likelihood(p, q, gamma):
        shape_term = lgamma(p * n + q) - lgamma(p * n) - lgamma(q) + q * np.log(gamma)
        data_term = (
            p * n * np.log(n * mean)
            - np.log(mean)
            - (p * n + q) * np.log(gamma + n * mean)
        )
        return np.mean(shape_term + data_term)

    p, q, gamma = result.filter(like="param_").iloc[0]
    best = find_maximum(
        lambda p, q_minus_one, gamma: log_likelihood(p, 1 + q_minus_one, gamma), 3
    )
    assert q > 1 and log_likelihood(p, q, gamma) >= best - 1e-4
    expected = p * (gamma + n * mean) / (p * n + q - 1) * result.expected_purchases
    assert list(result.expected_clv) == pytest.approx(list(expected))


def test_holdout_features_and_labels_match_pandas_reference(spark, odd_folder):
    daily_spend = spend_by_day(odd_folder)
    history = daily_spend[daily_spend.ago >= 91].groupby("customer_id")
    holdout_spend = (
        daily_spend[daily_spend.ago < 91].groupby("customer_id").total_price.sum()
    )
    holdout_spend = holdout_spend.reindex(history.size().index, fill_value=0)
    churn = to_pandas_by_customer(models.churn_propensity(spark, odd_folder))
    assert list(churn.days_silent) == list(history.ago.min() - 91)
    assert list(churn.churned) == list(holdout_spend == 0)
    assert churn.churn_probability.between(0, 1).all()

    spend = to_pandas_by_customer(models.future_spend_model(spark, odd_folder))
    baseline = (
        history.total_price.sum()
        * 91
        / (history.ago.max() - history.ago.min()).clip(lower=30)
    )
    assert list(spend.actual_spend) == pytest.approx(list(holdout_spend))
    assert list(spend.formula_spend) == pytest.approx(list(baseline))
    assert spend.predicted_spend.between(0, 1e12).all()


def test_predicted_spend_is_finite_when_price_overflows(spark, tmp_path):
    # Synthetic record with a corrupt price.
    lines = make_clean_df(
        spark,
        [
            make_raw_line(on="2023-01-01", quantity="10", unit_price="1e308"),
            make_raw_line(),
        ],
    )
    [(spend,)] = collect_sorted_rows(
        training.train_spend_model(lines, str(tmp_path)), "predicted_spend"
    )
    assert math.isfinite(spend)


def test_churn_model_beats_baselines_on_holdout(spark, sample_folder, tmp_path):
    result = training.train_churn_model(
        read_lines(spark, sample_folder), str(tmp_path)
    ).toPandas()
    auc = area_under_roc(result.churn_probability, result.churned)
    mse = ((result.churn_probability - result.churned) ** 2).mean()
    assert auc > area_under_roc(result.days_silent, result.churned)
    assert mse < result.churned.var(ddof=0)
    metrics = read_stored_row(spark, tmp_path, "churn_model_quality")
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert metrics.mean_squared_error == pytest.approx(mse)


def test_spend_model_beats_baselines_on_holdout(spark, sample_folder, tmp_path):
    result = training.train_spend_model(
        read_lines(spark, sample_folder), str(tmp_path)
    ).toPandas()
    mae = result.sub(result.actual_spend, axis="index").abs().mean()
    rank_correlation = result.rank().corr().actual_spend
    assert mae.predicted_spend < mae.formula_spend
    assert rank_correlation.predicted_spend >= rank_correlation.past_spend
    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.15
    )
    metrics = read_stored_row(spark, tmp_path, "spend_model_quality")
    assert metrics.mean_abs_error == pytest.approx(mae.predicted_spend)


@pytest.mark.parametrize(
    ("train", "prediction"),
    [
        (training.train_churn_model, "churn_probability"),
        (training.train_spend_model, "predicted_spend"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_folder, tmp_path, train, prediction
):
    lines = read_lines(spark, sample_folder)
    [(last_day,)] = collect_sorted_rows(
        run_reference_sql("clean_date_range", sample_folder), "reference_day"
    )
    days_ago = datediff(lit(last_day), col("invoice_date").cast("date"))
    full_predictions, filtered_predictions = (
        to_pandas_by_customer(train(df, str(tmp_path)))[prediction]
        for df in (lines, lines.where(~days_ago.between(1, 90)))
    )
    assert list(filtered_predictions) == pytest.approx(list(full_predictions), rel=1e-9)


def test_training_examples_cover_every_quarter_since_first_purchase(spark, tmp_path):
    last_day = date(2024, 12, 31)
    days = [last_day - timedelta(91 * quarters) for quarters in (20, 19, 0)]
    lines = make_clean_df(spark, [make_raw_line(on=str(day)) for day in days])
    examples = build_training_examples(with_cutoff(purchase_days(lines), 0))
    assert [
        row[1] for row in collect_sorted_rows(examples, "origin", "actual_purchases")
    ] == [1, *[0] * 18, 1]
    training.train_outlook_models(lines, str(tmp_path))
    assert read_stored_row(spark, tmp_path, "spend_model").examples == 20


@pytest.mark.parametrize("seasonal", [True, False])
def test_seasonal_flag_controls_terms_even_with_short_history(
    spark, odd_folder, tmp_path, seasonal
):
    lines = read_lines(spark, odd_folder).where("date(invoice_date) >= '2024-04-01'")
    training.train_churn_model(lines, str(tmp_path), seasonal)
    terms = read_stored_row(spark, tmp_path, "churn_model").terms
    assert any(term.name.startswith("season") for term in terms) == seasonal


def test_stored_model_counts_rows_excluded_from_fit(spark, tmp_path):
    # Synthetic record with a corrupt price.
    overflow_line = make_raw_line(9, on="2024-02-01", quantity="10", unit_price="1e308")
    valid_lines = [
        make_raw_line(1, on="2024-02-01"),
        make_raw_line(1),
        make_raw_line(2, on="2024-02-01"),
    ]
    lines = make_clean_df(spark, [overflow_line, *valid_lines])
    training.train_churn_factors(lines, str(tmp_path))
    training.train_value_model(lines, str(tmp_path))
    for name in ("churn_factor_model", "purchase_value_model"):
        assert read_stored_row(spark, tmp_path, name).left_out == 1


def test_stored_models_reproduce_training_predictions(spark, odd_folder, tmp_path):
    lines = read_lines(spark, odd_folder)
    folder = str(tmp_path)
    churn = training.train_churn_model(lines, folder)
    spend = training.train_spend_model(lines, folder)
    # An anonymous sentinel row makes the cutoff the latest date without changing customer histories.
    [(cutoff,)] = lines.selectExpr("date(max(invoice_date)) - 91").collect()
    sentinel_df = make_clean_df(spark, [make_raw_line("walk-in", on=str(cutoff))])
    history_df = lines.where(col("invoice_date").cast("date") <= cutoff).union(
        sentinel_df
    )
    columns = ["customer_id", "days_silent", "churn_probability", "predicted_spend"]
    outlook = training.score_outlook(history_df, folder)
    assert_results_equal(
        outlook.select(columns), churn.join(spend, "customer_id").select(columns)
    )


def test_outlook_predicts_next_quarter_of_stream_data(spark, sample_folder):
    result = (
        models.next_quarter_outlook(spark, sample_folder)
        .toPandas()
        .set_index("customer_id")
    )
    [scored_on] = result.scored_on.unique()
    feed = run_reference_sql("stream_clean_transactions", sample_folder).to_pandas()
    feed["ahead"] = (
        feed.invoice_date.dt.normalize() - np.datetime64(scored_on)
    ).dt.days
    quarter = feed[feed.ahead.between(1, 91) & feed.customer_id.isin(result.index)]
    churned = result.index.to_series().isin(quarter.customer_id).eq(False)
    assert area_under_roc(result.churn_probability, churned) > area_under_roc(
        result.days_silent, churned
    )
    # Orders in the feed are 20% smaller for all customers, a shift the training data cannot predict.
    assert 0.8 * result.predicted_spend.sum() == pytest.approx(
        quarter.total_price.sum(), rel=0.15
    )


def test_seasonal_model_recovers_trend_and_seasonality_despite_outliers():
    def daily_total(day):
        level = 100 + (day - date(2022, 1, 1)).days / 5
        return level * (2 if day.month == 11 else 1) * (day.weekday() < 6)

    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(1095)]
    history = {day: daily_total(day) for day in days[:1000] if daily_total(day)}
    model = SeasonalModel.fit({**history, date(2001, 1, 1): 5.0, days[3]: math.inf})
    expected = [daily_total(day) for day in days[1000:]]
    assert [model.predict(day) for day in days[1000:]] == pytest.approx(
        expected, rel=0.03
    )


@pytest.mark.parametrize(("scale", "share"), [("sf0.01", 1), ("sf0.1", 0.5)])
def test_revenue_forecast_beats_flat_baseline(
    spark, sample_data, tmp_path, scale, share
):
    lines = read_lines(spark, str(sample_data / scale))
    result = training.forecast_revenue(lines, str(tmp_path)).toPandas()
    assert (
        list(result.actual_revenue.notna())
        == list(result.is_test)
        == [True] * 91 + [False] * 91
    )
    metrics = read_stored_row(spark, tmp_path, "revenue_forecast_quality")
    assert metrics.mean_abs_error < share * metrics.flat_abs_error
    assert metrics.predicted_total == pytest.approx(metrics.actual_total, rel=0.2)


def test_forecast_ignores_transactions_after_cutoff(spark):
    lines = [
        make_raw_line(on="2024-01-01", unit_price="91"),
        make_raw_line("?", 2, "2024-04-01", unit_price="182"),
    ]
    result = collect_sorted_rows(revenue_forecast(make_clean_df(spark, lines)))
    assert result[0] == (date(2024, 1, 2), True, 0, 1, 91)
    assert result[90] == (date(2024, 4, 1), True, 182, 1, 91)
    assert result[-1][:4] == (date(2024, 7, 1), False, None, 2)


def test_churn_factors_are_additive_in_log_odds_with_expected_signs(
    spark, sample_folder
):
    result = models.churn_drivers(spark, sample_folder).toPandas()
    customers = result.sort_values("risk_rank").groupby("customer_id")
    assert (customers.size() == len(CHURN_FACTORS)).all()
    assert customers.risk_effect.is_monotonic_decreasing.all()
    p_churn = customers.churn_probability.first()
    assert np.ptp(np.log(p_churn / (1 - p_churn)) - customers.risk_effect.sum()) < 1e-6

    effects = result.groupby(["segment", "factor"])
    segment_effects = effects.segment_risk_effect.first()
    assert list(segment_effects) == pytest.approx(list(effects.risk_effect.mean()))
    for factor in ("days_silent", "purchase_days"):
        assert (
            segment_effects["Champions", factor]
            < 0
            < segment_effects["Hibernating", factor]
        )


def test_clusters_have_lower_inertia_than_segments_and_are_deterministic(
    spark, sample_folder, tmp_path
):
    master = build_master(spark, sample_folder)
    result = to_pandas_by_customer(training.train_clusters(master, str(tmp_path)))
    rfm = to_pandas_by_customer(master.where("recency IS NOT NULL"))[
        ["recency", "frequency", "monetary"]
    ]
    log_rfm = np.log1p(rfm)
    features = result[["r_z", "f_z", "m_z"]]
    assert np.allclose(features, (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0))

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(result.cluster_no).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == list(range(1, 10))
        and centroids.m_z.is_monotonic_decreasing
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result.cluster_no) >= 0.95
    assert compute_inertia(result.cluster_no) < compute_inertia(result.segment)
    stored = read_table(spark, str(tmp_path), "cluster_centres")
    assert np.allclose(
        collect_sorted_rows(stored, "cluster_no", *features), centroids.reset_index()
    )
    assert stored.first().converged
    repartitioned_result = to_pandas_by_customer(
        cluster_customers(master.repartition(5)).customers
    )
    assert list(repartitioned_result.cluster_no) == list(result.cluster_no)


def test_identical_customers_form_one_cluster_at_origin(spark):
    master = spark.range(1000, numPartitions=7).selectExpr(
        "int(id) AS customer_id", "'Lost' AS segment", "5 AS recency", "2 AS frequency"
    )
    result = cluster_customers(master.withColumn("monetary", lit(10.1))).customers
    assert set(collect_sorted_rows(result, "r_z", "f_z", "m_z", "cluster_no")) == {
        (0, 0, 0, 1)
    }


@pytest.mark.parametrize("count", [1, 3, 8])
def test_fewer_customers_than_clusters_yields_singleton_clusters(spark, count):
    master = spark.range(1, count + 1).selectExpr(
        "int(id) AS customer_id",
        "'Lost' AS segment",
        "id AS recency",
        "id AS frequency",
    )
    result = cluster_customers(
        master.withColumn("monetary", 100 / master.frequency)
    ).customers
    assert collect_sorted_rows(result, "customer_id", "cluster_no") == [
        (i, i) for i in range(1, count + 1)
    ]


def test_tuned_rules_shrink_catch_all_segment_within_guardrails(spark, sample_folder):
    result = (
        models.segment_rule_tuning(spark, sample_folder).orderBy("rule_rank").collect()
    )
    *rule_rows, catch_all = result
    assert catch_all.customers_after < catch_all.customers_before
    for row in rule_rows:
        churn_shift = abs(row.churn_rate_pct_after - row.churn_rate_pct_before)
        assert churn_shift <= DEFAULT_GUARDRAILS.max_churn_shift_pct
        assert (
            abs(row.avg_monetary_after / row.avg_monetary_before - 1)
            <= DEFAULT_GUARDRAILS.max_spend_shift
        )

    labels = dict(
        zip(SCORE_CELLS, cell_labels([SegmentRule(*row[1:8]) for row in rule_rows]))
    )
    master = run_reference_sql("customer_master", sample_folder)
    tuned_labels = [
        labels[cell]
        for cell in collect_sorted_rows(master, "r_score", "f_score", "m_score")
    ]
    assert all(row.customers_after == tuned_labels.count(row.segment) for row in result)


@pytest.mark.parametrize("last_label", ["C", "A"])
def test_rule_tuning_matches_exhaustive_search(spark, sample_folder, last_label):
    rules = (
        SegmentRule("A", r_min=4, f_min=4),
        SegmentRule("B", r_max=2, f_min=4, m_min=4),
        SegmentRule(last_label, r_min=3, r_max=3, m_max=2),
    )
    limits = Guardrails(0.8, 25, 0.3)
    master = build_master(spark, sample_folder)
    customers = master.toPandas()
    cell_indices = [
        SCORE_CELLS.index(cell)
        for cell in zip(*(customers[score] for score in SCORE_COLUMNS))
    ]
    churned = customers.churn_status == "Churned"
    spend = customers.monetary
    old_labels = np.array(cell_labels(rules))[cell_indices]

    def satisfies_guardrails(old_mask, new_mask):
        return (
            new_mask[old_mask].mean() >= limits.min_kept_share
            and 100 * abs(churned[new_mask].mean() - churned[old_mask].mean())
            <= limits.max_churn_shift_pct
            and abs(spend[new_mask].mean() / spend[old_mask].mean() - 1)
            <= limits.max_spend_shift
        )

    catch_all_sizes = []
    for candidate in product(
        *([widened for _, widened in generate_widened_rules(rule)] for rule in rules)
    ):
        new_labels = np.array(cell_labels(candidate))[cell_indices]
        if all(
            satisfies_guardrails(old_labels == rule.label, new_labels == rule.label)
            for rule in rules
        ):
            catch_all_sizes.append(sum(new_labels == CATCH_ALL))
    *_, catch_all = tune_segment_rules(master, rules, limits).collect()
    assert (
        catch_all.customers_after == min(catch_all_sizes) < catch_all.customers_before
    )
