"""Tests for ML models, evaluated on held-out data. The review texts are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from paytally.learning import anomalies, categories, review_text
from paytally.learning.break_risk import break_risk_model
from paytally.learning.categories import product_category_inference
from paytally.learning.freight import estimate_freight, freight_estimate_model
from paytally.learning.linear import LinearModel
from paytally.learning.segments import Segments, buyer_segments
from paytally.learning.themes import billing_complaint_topics
from paytally.models.dimensions import dim_products
from paytally.operators.rows import create_report_df
from paytally.sources.schemas import SOURCES
from paytally.sources.tables import Table
from tests.support.tables import (
    assert_rows,
    executed_plan,
    make_item,
    order,
    make_payment,
    read_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

TRAIN_CUTOFF = datetime(2023, 10, 1)


def area_under_curve(labels, scores):
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def read_quality_metrics(spark, output_dir):
    return {
        row.measure: (row.model, row.baseline)
        for row in Table(spark, f"{output_dir}/quality").read().collect()
    }


def write_modified_copy(root, output_dir, source, transform_row):
    tables = {name: read_rows(root, name) for name in SOURCES}
    return write_tables(
        output_dir, **tables | {source: map(transform_row, tables[source])}
    )


def split_order_labels(root):
    """Return (train, test) break labels keyed by order ID, split at TRAIN_CUTOFF."""
    order_dates = {
        row["order_id"]: row["ordered_at"]
        for row in run_reference_sql(root, "dim_orders")
    }
    splits = ({}, {})
    for row in run_reference_sql(root, "order_balances"):
        if None not in (
            row["total_paid"],
            row["order_value"],
            order_dates.get(row["order_id"]),
        ):
            splits[order_dates[row["order_id"]] >= TRAIN_CUTOFF][row["order_id"]] = (
                row["recon_status"] != "reconciled"
            )
    return splits


def test_every_holdout_order_gets_a_break_probability(spark, any_root):
    scored_df = break_risk_model(spark, any_root)
    assert_rows(
        scored_df.where("break_probability BETWEEN 0 AND 1").drop("break_probability"),
        split_order_labels(any_root)[1].items(),
    )


@pytest.mark.parametrize("size", ["shop_root", "large_root"])
def test_break_risk_beats_baselines(spark, request, tmp_path, size):
    root = request.getfixturevalue(size)
    order_ids, labels, probabilities = map(
        np.array, zip(*break_risk_model(spark, root, str(tmp_path)).collect())
    )
    installments = defaultdict(int)
    for row in read_rows(root, "order_payments"):
        installments[row["order_id"]] = max(
            installments[row["order_id"]], row["payment_installments"] or 0
        )
    auc_values = [
        area_under_curve(labels, scores)
        for scores in (
            probabilities,
            [installments[order_id] for order_id in order_ids],
        )
    ]
    mse_values = [
        np.mean((prediction - labels) ** 2)
        for prediction in (
            probabilities,
            np.mean(list(split_order_labels(root)[0].values())),
        )
    ]
    assert auc_values[0] > auc_values[1] and mse_values[0] < mse_values[1]
    assert read_quality_metrics(spark, tmp_path) == {
        "area_under_roc": pytest.approx(auc_values),
        "mean_squared_error": pytest.approx(mse_values),
    }


def test_break_risk_has_no_leakage_from_holdout_payment_values(
    spark, shop_root, tmp_path
):
    holdout_labels = split_order_labels(shop_root)[1]
    modified_root = write_modified_copy(
        shop_root,
        tmp_path,
        "order_payments",
        lambda row: (
            row | {"payment_value": 1.0} if row["order_id"] in holdout_labels else row
        ),
    )
    original_scores, modified_scores = (
        dict(break_risk_model(spark, root).drop("is_break").collect())
        for root in (shop_root, modified_root)
    )
    assert original_scores == pytest.approx(modified_scores, abs=1e-6)


def is_training_line(line):
    order_date = line["order_date"]
    freight = line["freight"]
    return (
        None not in (order_date, freight)
        and order_date < TRAIN_CUTOFF.date()
        and freight >= 0
    )


def test_every_non_training_line_gets_a_freight_estimate(spark, any_root):
    in_range_df = freight_estimate_model(spark, any_root).where(
        "expected_freight BETWEEN 0 AND 1e9"
    )
    actual_df = in_range_df.drop("expected_freight")
    expected_lines = [
        line
        for line in run_reference_sql(any_root, "fact_order_items")
        if not is_training_line(line)
    ]
    assert_rows(
        actual_df,
        [{name: line[name] for name in actual_df.columns} for line in expected_lines],
    )


def test_saved_freight_model_beats_weight_only_linear_baseline(
    spark, shop_root, tmp_path
):
    products = [
        row
        for row in read_rows(shop_root, "products")
        if None not in (row["product_id"], row["product_weight_g"])
    ]
    weights = dict(
        sorted((row["product_id"], row["product_weight_g"]) for row in products)
    )
    train_lines = [
        line
        for line in run_reference_sql(shop_root, "fact_order_items")
        if is_training_line(line) and line["product_id"] in weights
    ]
    baseline_model = np.poly1d(
        np.polyfit(
            [weights[line["product_id"]] for line in train_lines],
            [line["freight"] for line in train_lines],
            1,
        )
    )
    predictions = (
        freight_estimate_model(spark, shop_root, str(tmp_path))
        .where("freight >= 0")
        .collect()
    )
    eval_matrix = np.array(
        [
            (row.expected_freight, baseline_model(weights[row.product_id]), row.freight)
            for row in predictions
            if row.product_id in weights
        ]
    )
    rmse_values = np.sqrt(((eval_matrix[:, :2] - eval_matrix[:, 2:]) ** 2).mean(axis=0))
    assert rmse_values[0] < 0.9 * rmse_values[1]
    assert read_quality_metrics(spark, tmp_path) == {
        "root_mean_squared_error": pytest.approx(tuple(rmse_values))
    }
    parcels_df = create_report_df(
        spark,
        [(100.0, None, None), (9000.0, None, None)],
        "weight_g double, volume_cm3 double, within_state boolean",
    )
    light, heavy = estimate_freight(
        parcels_df, LinearModel.load(spark, f"{tmp_path}/model")
    ).collect()
    assert 0 < light.expected_freight < heavy.expected_freight


def test_every_product_gets_a_known_category(spark, any_root):
    products = [
        (row["product_id"], row["category"])
        for row in run_reference_sql(any_root, "dim_products")
        if row["product_id"] is not None
    ]
    category_by_product = dict(sorted(products, reverse=True))
    predictions_df = product_category_inference(spark, any_root)
    assert_rows(predictions_df.drop("predicted_category"), category_by_product.items())
    assert {row.predicted_category for row in predictions_df.collect()} <= set(
        category_by_product.values()
    ) - {"unknown"}


def test_category_model_beats_majority_class_baseline(spark, shop_root, tmp_path):
    labeled_rows = (
        product_category_inference(spark, shop_root, str(tmp_path))
        .where("category != 'unknown'")
        .collect()
    )
    accuracy = np.mean([row.category == row.predicted_category for row in labeled_rows])
    baseline = max(Counter(row.category for row in labeled_rows).values()) / len(
        labeled_rows
    )
    assert accuracy > 3 * baseline
    assert read_quality_metrics(spark, tmp_path) == {
        "accuracy": pytest.approx((accuracy, baseline))
    }


def test_multi_block_model_gives_same_predictions_without_a_join(spark, filled_root):
    features_df = categories.build_product_features(dim_products(spark, filled_root))
    model = categories.fit_categories(features_df)
    expected = collect_tuples(categories.predict_categories(features_df, model))
    multi_block_df = categories.predict_categories(
        features_df, model, block_rows=model.count() // 2
    )
    assert_rows(multi_block_df, expected)
    assert "Join" not in executed_plan(multi_block_df)


def test_product_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    products = [
        {
            "product_id": f"p{n}",
            "product_category_name": f"only {n}",
            "product_weight_g": 10.0**n,
        }
        for n in range(12)
    ]
    predictions_df = product_category_inference(
        spark, write_tables(tmp_path, products=products)
    )
    assert predictions_df.where("predicted_category != category").count() == 12


def test_every_non_training_review_with_a_message_is_scored(spark, any_root):
    expected = []
    for review_id, order_id, score, _, message, created_at, _ in {
        tuple(row.values()) for row in read_rows(any_root, "order_reviews")
    }:
        is_low = score <= 2 if score in range(1, 6) else None
        if message is not None and (
            is_low is None or created_at is None or created_at >= TRAIN_CUTOFF
        ):
            expected.append((review_id, order_id, is_low))
    scored_df = review_text.low_review_model(spark, any_root)
    assert_rows(
        scored_df.where("low_probability BETWEEN 0 AND 1").drop("low_probability"),
        expected,
    )


def test_saved_review_model_detects_complaints_anywhere_in_message(
    spark, shop_root, tmp_path
):
    scored_df = review_text.low_review_model(spark, shop_root, str(tmp_path)).where(
        "is_low IS NOT NULL"
    )
    auc = area_under_curve(
        *zip(*scored_df.select("is_low", "low_probability").collect())
    )
    assert auc > 0.85 and read_quality_metrics(spark, tmp_path)["area_under_roc"][
        0
    ] == pytest.approx(auc)
    messages_df = create_report_df(
        spark,
        [("o péssimo",), ("O PÉSSIMO",), ("o " * 50_000 + "péssimo",), ("o ótimo",)],
        "comment_message string",
    )
    model = review_text.load_review_model(spark, f"{tmp_path}/model")
    lowercase_prob, uppercase_prob, long_text_prob, praise_prob = (
        row.low_probability
        for row in review_text.score_reviews(messages_df, model).collect()
    )
    assert lowercase_prob == uppercase_prob == long_text_prob > praise_prob


@pytest.mark.parametrize("score", [1, 5])
def test_models_handle_single_class_training_data(spark, tmp_path, score):
    order_dates = {"early": datetime(2023, 1, 1), "late": datetime(2023, 12, 1)}
    root = write_tables(
        tmp_path,
        orders=[
            order(order_id, order_date) for order_id, order_date in order_dates.items()
        ],
        order_items=[make_item(order_id, 4, 1) for order_id in order_dates],
        order_payments=[make_payment(order_id, score) for order_id in order_dates],
        order_reviews=[
            {
                "review_score": score,
                "review_comment_message": "ok",
                "review_creation_date": order_date,
            }
            for order_date in order_dates.values()
        ],
    )
    assert break_risk_model(spark, root).first().break_probability == (score == 1)
    assert review_text.low_review_model(spark, root).first().low_probability == (
        score == 1
    )
    assert freight_estimate_model(
        spark, root
    ).first().expected_freight == pytest.approx(1)


def test_every_paying_buyer_gets_a_segment(spark, any_root):
    paid_by_order = {
        row["order_id"]: row["total_paid"] or 0
        for row in run_reference_sql(any_root, "int_order_payments")
    }
    orders_by_buyer = defaultdict(list)
    for row in run_reference_sql(any_root, "dim_orders"):
        if (
            None not in (row["customer_unique_id"], row["ordered_at"])
            and paid_by_order.get(row["order_id"], 0) > 0
        ):
            orders_by_buyer[row["customer_unique_id"]].append(
                (row["ordered_at"].date(), paid_by_order[row["order_id"]])
            )
    as_of_date = max(
        (max(orders)[0] for orders in orders_by_buyer.values()), default=date.min
    )
    expected = [
        (
            buyer_id,
            (as_of_date - max(orders)[0]).days,
            len(orders),
            round(sum(value for _, value in orders), 2),
        )
        for buyer_id, orders in orders_by_buyer.items()
    ]
    assert_rows(
        buyer_segments(spark, any_root)
        .where("segment BETWEEN 0 AND 4")
        .drop("segment"),
        expected,
    )


@pytest.mark.parametrize("size", ["tiny_root", "shop_root", "large_root"])
def test_segment_clusters_are_compact_and_converged(spark, request, tmp_path, size):
    segmented_df = buyer_segments(spark, request.getfixturevalue(size), str(tmp_path))
    rows = np.array(segmented_df.drop("customer_unique_id").collect())
    log_features = np.log1p(rows[:, :3])
    segments = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.98
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert_rows(
        Segments.load(spark, f"{tmp_path}/model").assign(segmented_df.drop("segment")),
        collect_tuples(segmented_df),
    )


def test_all_orders_are_ranked_by_anomaly_score(spark, any_root):
    ranked_rows = anomalies.payment_anomaly_ranking(spark, any_root).collect()
    assert sorted(row.order_id for row in ranked_rows) == sorted(
        row["order_id"] for row in run_reference_sql(any_root, "order_balances")
    )
    scores = np.array([row.anomaly_score for row in ranked_rows])
    assert all(
        row.anomaly_rank == 1 + (scores > row.anomaly_score).sum()
        for row in ranked_rows
    )


def test_reconciled_order_with_anomalous_payments_ranks_first(spark, tmp_path):
    normal_payments = [make_payment(f"o{i}", 100) for i in range(50)]
    anomalous_payments = [make_payment("odd", 5, "voucher", i) for i in range(1, 21)]
    items = [
        make_item(order_id, 100)
        for order_id in {
            row["order_id"] for row in normal_payments + anomalous_payments
        }
    ]
    ranked_df = anomalies.payment_anomaly_ranking(
        spark,
        write_tables(
            tmp_path,
            order_items=items,
            order_payments=normal_payments + anomalous_payments,
        ),
    )
    (top_anomaly,) = ranked_df.where("anomaly_score > 0").collect()
    assert (
        top_anomaly.order_id,
        top_anomaly.recon_status,
        top_anomaly.anomaly_rank,
    ) == ("odd", "reconciled", 1)
    assert top_anomaly.anomaly_score == pytest.approx(2 * math.log(50))
    assert top_anomaly.main_reason == "number_of_payments"


def test_synthetic_complaints_are_grouped_into_expected_topics(spark, tmp_path):
    # Each entry is (order count, amount paid, review title, review message).
    scenarios = [
        (30, 110, None, "O produto é bom. Apareceram JUROS!"),
        (20, 90, None, "O produto é bom.\n" * 2000 + "Cupom recusado"),
        (12, 80, "Boleto vencido", None),
        (10, 200, None, "Cobrado duas vezes"),
        (9, 200, None, "Debitaram duas vezes"),
        (8, 200, None, "Fui cobrado em dobro"),
        (5, 90, None, "O produto é bom."),
        (30, 90, None, "Frouxo"),
        (40, 90, None, "Rachado"),
        (35, 100, None, "Frouxo"),
        (45, 100, None, "Rachado"),
        (400, 100, "Bom", "O produto é bom."),
    ]
    orders = {
        f"{scenario_id} {i}": fields
        for scenario_id, (count, *fields) in enumerate(scenarios)
        for i in range(count)
    }
    reviews = [
        {
            "order_id": order_id,
            "review_comment_title": title,
            "review_comment_message": message,
        }
        for order_id, (_, title, message) in orders.items()
    ]
    root = write_tables(
        tmp_path,
        order_items=[make_item(order_id, 100) for order_id in orders],
        order_payments=[
            make_payment(order_id, amount_paid)
            for order_id, (amount_paid, _, _) in orders.items()
        ],
        order_reviews=reviews * 2,
    )
    assert_rows(
        billing_complaint_topics(spark, root).drop("odds_ratio"),
        [
            (
                "apareceram juros",
                30,
                300.0,
                "overpaid_or_interest",
                "juros, apareceram",
            ),
            ("cupom recusado", 20, 200.0, "underpaid", "cupom, recusado"),
            ("boleto vencido", 12, 240.0, "underpaid", "boleto, vencido"),
            (
                "cobrado duas vezes",
                27,
                2700.0,
                "overpaid_or_interest",
                "duas, vezes, cobrado, debitaram, dobro",
            ),
            ("(general discontent)", 70, 700.0, "underpaid", "rachado, frouxo"),
            ("(other)", 5, 50.0, "underpaid", None),
        ],
    )


def test_every_unreconciled_order_with_review_text_has_one_topic(spark, any_root):
    unreconciled_ids = {
        row["order_id"]
        for row in run_reference_sql(any_root, "order_balances")
        if row["recon_status"] != "reconciled"
    }
    reviews = read_rows(any_root, "order_reviews")
    texts = [
        (row["order_id"], row[f"review_comment_{field}"] or "")
        for row in reviews
        for field in ("title", "message")
    ]
    ids_with_text = {
        order_id for order_id, text in texts if any(map(str.isalnum, text))
    }
    assert sum(
        row.order_count for row in billing_complaint_topics(spark, any_root).collect()
    ) == len(unreconciled_ids & ids_with_text)
