"""Tests that evaluate models against simple baselines on held-out data and cover edge-case and empty inputs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, run_sql
from tierhouse.models.cancellation import cancellation_model
from tierhouse.models.categories import category_from_name, predict_labels
from tierhouse.models.forecast import brand_sales_forecast, forecast_units
from tierhouse.models.recommendations import product_recommendations, recommend
from tierhouse.models.segments import customer_segments
from tierhouse.operators.baskets import build_memberships
from tierhouse.reports.customers_sql import COMPLETED_ORDERS
from tierhouse.reports.sales_sql import BRAND_SALES, ENRICHED_LINES
from tierhouse.sql_parts import current


@pytest.fixture(params=["medium_archive", "odd_archive", "empty_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


def log_loss(cancelled, probability) -> float:
    return -np.log(
        np.where(cancelled.astype(bool), probability, 1 - probability)
    ).mean()


def test_cancellation_model_outperforms_category_rate_baseline(spark, folder):
    sql = f"""
        SELECT id_pedido, id_produto, cancelled,
               (count(*) FILTER (cancelled AND is_past) OVER category + 1)
                   / (count(cancelled) FILTER (is_past) OVER category + 2) AS baseline
        FROM (
            SELECT *, data < DATE '2024-01-01' AS is_past,
                   CASE upper(flg_cancelado) WHEN 'S' THEN true WHEN 'N' THEN false END AS cancelled
            FROM {ENRICHED_LINES}
        )
        WINDOW category AS (PARTITION BY categoria) QUALIFY NOT is_past
    """
    scored = cancellation_model(spark, folder).toArrow()
    expected = run_sql(folder, sql)
    assert_same_table(
        scored.drop_columns("p_cancel"), expected.drop_columns("baseline")
    )
    assert all(0 < probability < 1 for probability in scored["p_cancel"].to_pylist())
    model_pdf, baseline_pdf = (
        table.to_pandas().dropna(subset="cancelled") for table in (scored, expected)
    )
    if len(model_pdf) >= 2000:
        assert log_loss(model_pdf.cancelled, model_pdf.p_cancel) < log_loss(
            baseline_pdf.cancelled, baseline_pdf.baseline
        )


def test_forecast_is_no_worse_than_previous_month_mean(spark, folder):
    sql = f"""
        SELECT id_marca, day::DATE AS data,
               coalesce(sum(qtd_produto) FILTER (sold.data = day), 0)::BIGINT AS actual_units,
               coalesce(sum(qtd_produto) FILTER (month_id = '2024-1'), 0) / 31 AS baseline
        FROM {BRAND_SALES} sold, range(DATE '2024-02-01', DATE '2024-03-01', INTERVAL 1 DAY) days(day)
        GROUP BY id_marca, day HAVING min(sold.data) < DATE '2024-02-01'
    """
    forecasts = brand_sales_forecast(spark, folder, date(2024, 2, 1)).toArrow()
    expected = run_sql(folder, sql)
    assert_same_table(
        forecasts.drop_columns("forecast_units"), expected.drop_columns("baseline")
    )
    model_pdf = forecasts.to_pandas()
    baseline_pdf = expected.to_pandas()
    assert model_pdf.forecast_units.between(0, 1e9).all()
    errors = (
        model_pdf.forecast_units - model_pdf.actual_units,
        baseline_pdf.baseline - baseline_pdf.actual_units,
    )
    assert (errors[0] ** 2).sum() <= (errors[1] ** 2).sum()


def test_forecast_is_unaffected_by_outliers_and_future_data(spark):
    start = date(2024, 2, 1)
    day = F.date_add(F.lit(start), F.col("id").cast("int")).alias("data")
    units = (
        F.when((F.col("id") == -3) | (F.col("id") >= 0), 10**6)
        .otherwise(50)
        .alias("units")
    )
    forecasts_df = forecast_units(
        spark.range(-200, 7).select(F.lit(1).alias("id_marca"), day, units), start, 7
    )
    assert [row.forecast_units for row in forecasts_df.collect()] == pytest.approx(
        [50] * 7
    )


def test_forecast_reflects_level_shifts_returns_and_old_sales(spark):
    start = date(2024, 2, 1)
    level_shift_rows = [
        (1, start - timedelta(days_ago), 1000 if days_ago <= 14 else 10)
        for days_ago in range(1, 800)
    ]
    rows_with_returns = [
        (2, start - timedelta(days_ago), 10 if days_ago % 2 else -10)
        for days_ago in range(1, 800)
    ]
    daily_df = spark.createDataFrame(
        [*level_shift_rows, *rows_with_returns, (3, date(2021, 1, 1), 5)],
        "id_marca int, data date, units int",
    )
    means = dict(
        forecast_units(daily_df, start, 28)
        .groupBy("id_marca")
        .avg("forecast_units")
        .collect()
    )
    assert 700 < means[1] < 1000 and means[2] < 1 and 0 < means[3] < 0.01


def test_category_accuracy_is_comparable_to_first_word_baseline(spark, folder):
    sql = f"""
        WITH products AS (
            SELECT id, nullif(lower(trim(categoria, ' ')), '') AS label, split_part(lower(nome), ' ', 1) AS word,
                   label IS NOT NULL AND id % 5 <> 0 AS teaches
            FROM {current("produto", "id IS NOT NULL")} WHERE nome IS NOT NULL
        )
        SELECT id, label, coalesce(mode(label) FILTER (teaches) OVER (PARTITION BY word),
                                   mode(label) FILTER (teaches) OVER ()) AS predicted
        FROM products QUALIFY NOT teaches
    """
    predictions = category_from_name(spark, folder).toArrow()
    expected = run_sql(folder, sql)
    assert_same_table(
        predictions.drop_columns("predicted"), expected.drop_columns("predicted")
    )
    assert predictions["predicted"].null_count == 0
    model_pdf, baseline_pdf = (
        table.to_pandas().dropna(subset="label") for table in (predictions, expected)
    )
    if len(model_pdf) >= 100:
        assert (model_pdf.predicted == model_pdf.label).mean() >= (
            baseline_pdf.predicted == baseline_pdf.label
        ).mean() - 0.02


def test_predict_labels_handles_large_first_word_vocabulary(spark):
    name_expr = "concat('w', id % 30000, ' size', id % 11) AS nome"
    label_expr = "string(id % 30000 % 7) AS label"
    products_df = spark.range(150_000).selectExpr("id", name_expr, label_expr)
    predictions_df = predict_labels(
        products_df.where("id >= 30000"), products_df.where("id < 30000")
    )
    assert predictions_df.where("predicted = label").count() == 30_000


def test_predict_labels_falls_back_to_other_words_when_first_is_unseen(spark):
    examples = [
        ("Bola campo", "futebol"),
        ("Chuteira campo", "futebol"),
        ("Touca piscina", "natacao"),
    ]
    products_df = spark.createDataFrame(
        [("Boia piscina",), ("Bola piscina",), ("Novo",)], "nome string"
    )
    predictions_df = predict_labels(
        spark.createDataFrame(examples, "nome string, label string"), products_df
    )
    assert dict(predictions_df.collect()) == {
        "Boia piscina": "natacao",
        "Bola piscina": "futebol",
        "Novo": "futebol",
    }


@pytest.mark.parametrize(
    ("examples", "expected"), [([], None), ([("Bola azul", "futebol")], "futebol")]
)
def test_predict_labels_handles_empty_or_single_class_training_data(
    spark, examples, expected
):
    products_df = spark.createDataFrame([("",), ("Touca",)], "nome string")
    predictions_df = predict_labels(
        spark.createDataFrame(examples, "nome string, label string"), products_df
    )
    assert [row.predicted for row in predictions_df.collect()] == [expected] * 2


def test_segments_converge_with_inertia_no_worse_than_quadrant_baseline(spark, folder):
    sql = f"""
        SELECT customer_id, count(*) AS orders, avg(amount) AS mean_total
        FROM {COMPLETED_ORDERS} WHERE amount >= 0 GROUP BY ALL
    """
    segmented = customer_segments(spark, folder).toArrow()
    assert_same_table(segmented.drop_columns("segment"), run_sql(folder, sql))
    customers_pdf = segmented.to_pandas()
    if customers_pdf.empty:
        return
    features = np.log1p(customers_pdf[["orders", "mean_total"]])
    features = ((features - features.mean()) / features.std()).fillna(0)
    centroids = features.groupby(customers_pdf.segment).mean()
    nearest_segments = centroids.index[
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    ]

    def compute_inertia(groups) -> float:
        return (
            (features - features.groupby(groups).transform("mean")) ** 2
        ).values.sum()

    assert set(customers_pdf.segment) <= {0, 1, 2, 3}
    assert (nearest_segments == customers_pdf.segment).mean() >= 0.98
    assert (
        compute_inertia(customers_pdf.segment)
        <= compute_inertia([features.orders > 0, features.mean_total > 0]) + 1e-9
    )


def test_every_product_gets_distinct_recommendations_from_catalog(spark, folder):
    catalog_ids = set(
        run_sql(folder, "SELECT DISTINCT id FROM produto WHERE id IS NOT NULL")[
            0
        ].to_pylist()
    )
    recommendations_pdf = product_recommendations(spark, folder).toPandas()
    assert set(recommendations_pdf.id_produto) == catalog_ids
    for product_id, rows in recommendations_pdf.groupby("id_produto"):
        assert sorted(rows.place) == list(range(1, len(rows) + 1))
        assert rows.recommended_id.is_unique and set(
            rows.recommended_id
        ) <= catalog_ids - {product_id}
        assert len(rows) == 10 or len(catalog_ids) <= 10


def test_recommendations_outperform_best_sellers_on_held_out_orders(spark):
    rng = random.Random(8)
    bundles = [range(start, start + 4) for start in range(10, 210, 4)]
    orders = [
        [*rng.sample(rng.choice(bundles), 2), rng.randrange(5)] for _ in range(3000)
    ]
    train_orders = orders[:2500]
    test_orders = orders[2500:]
    lines_df = spark.createDataFrame(
        [(n, item) for n, order in enumerate(train_orders) for item in order],
        "n long, item long",
    )
    catalog_df = spark.range(210).selectExpr("id AS item", "string(id % 3) AS category")
    recommended_pairs = {
        (row.item, row.partner)
        for row in recommend(
            build_memberships(lines_df, "n", "item"), catalog_df, 3
        ).collect()
    }
    best_sellers = dict(
        Counter(item for order in train_orders for item in order).most_common(3)
    )
    hits = sum((first, second) in recommended_pairs for first, second, _ in test_orders)
    assert (
        hits
        > 0.85 * len(test_orders)
        > sum(second in best_sellers for _, second, _ in test_orders)
    )
