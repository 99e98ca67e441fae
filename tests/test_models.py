"""Tests for the ML jobs: holdout accuracy, target leakage and edge-case inputs."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    CANCELLED,
    DELIVERED,
    HOME,
    PREMIUM,
    SALES_SQL,
    at,
    query_rows,
    collect_sorted_rows,
    get_sample_folder,
)
from tillworks.plans.baskets.recommendations import recommend_products
from tillworks.plans.catalogue.categories import suggest_product_category
from tillworks.plans.customers.lapse import predict_customer_lapse
from tillworks.plans.customers.value import segment_customers
from tillworks.plans.migration.matching import match_legacy_customers
from tillworks.plans.orders.cancellation_risk import predict_cancellation
from tillworks.plans.reviews.authenticity import (
    predict_fake_reviews,
    score_fake_reviews,
)
from tillworks.plans.reviews.rating_model import predict_review_rating
from tillworks.plans.stock.forecast import forecast_product_demand


@pytest.fixture
def sample() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture
def tables() -> dict[str, list[tuple]]:
    return generate_edge_case_tables(seed=7)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_results_close(expected_df, actual_df) -> None:
    rows = collect_sorted_rows(expected_df)
    assert rows
    assert collect_sorted_rows(actual_df) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-6)) for row in rows
    ]


def before(tables: dict, day: str) -> dict:
    earlier_orders = [row for row in tables["customer_orders"] if row[2] < at(day)]
    return tables | {"customer_orders": earlier_orders}


def get_purchases_by_customer(source: str, period_filter: str) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    query = f"""SELECT customer_id, product_id FROM {SALES_SQL}
        WHERE customer_id IS NOT NULL AND {period_filter}"""
    for customer_id, product_id in query_rows(source, query):
        purchases[customer_id].add(product_id)
    return purchases


def test_recommendations_outperform_popularity_baseline(spark, sample):
    history = get_purchases_by_customer(sample, "order_ts < '2024-12-01'")
    holdout = get_purchases_by_customer(sample, "order_ts >= '2024-12-01'")
    buyer_counts = pd.Series(
        [product_id for purchased in history.values() for product_id in purchased]
    ).value_counts()
    bestsellers = sorted(
        buyer_counts.index,
        key=lambda product_id: (-buyer_counts[product_id], product_id),
    )
    baseline_hits = sum(
        len(
            holdout[customer_id].intersection(
                [
                    product_id
                    for product_id in bestsellers
                    if product_id not in purchased
                ][:10]
            )
        )
        for customer_id, purchased in history.items()
    )
    recommendations = collect_sorted_rows(recommend_products(spark, sample))
    hits = sum(
        product_id in holdout[customer_id]
        for customer_id, _, product_id, _ in recommendations
    )
    assert hits >= 1.5 * baseline_hits


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, shop_with, tables
):
    source = shop_with(**tables)
    history = get_purchases_by_customer(source, "order_ts < '2024-12-01'")
    recommendations_df = recommend_products(spark, source)
    rows = collect_sorted_rows(recommendations_df)
    sold = set().union(*history.values())
    assert {row[0] for row in rows} <= set(history)
    for customer_id, purchased in history.items():
        ranks, product_ids, scores = (
            [row[n] for row in rows if row[0] == customer_id] for n in (1, 2, 3)
        )
        assert ranks == list(range(1, min(10, len(sold - purchased)) + 1))
        assert len(set(product_ids) & (sold - purchased)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    assert_results_close(
        recommendations_df,
        recommend_products(spark, shop_with(**before(tables, "2024-12-01"))),
    )


def test_wholesale_orders_alone_produce_no_association_rules(spark, shop_with):
    baskets = [range(300), range(300), [1], [500, 501], [500, 501], [500]]
    source = shop_with(
        customer_orders=[
            (n, n, at("2024-01-01"), DELIVERED) for n in range(len(baskets))
        ],
        order_items=[
            (n, item, item, 1) for n, basket in enumerate(baskets) for item in basket
        ],
    )
    rule_based_df = recommend_products(spark, source).where("score > 0")
    assert collect_sorted_rows(rule_based_df.select("customer_id", "product_id")) == [
        (5, 501)
    ]


def test_cancellation_model_meets_auc_threshold(spark, sample):
    labelled_pdf = predict_cancellation(spark, sample).dropna().toPandas()
    assert (
        area_under_roc(labelled_pdf.was_cancelled, labelled_pdf.cancel_probability)
        >= 0.7
    )


def test_holdout_statuses_do_not_leak_into_cancellation_model(spark, shop_with, tables):
    orders = tables["customer_orders"]
    relabelled_orders = [
        (*row[:3], CANCELLED, row[4]) if row[2] >= at("2024-09-01") else row
        for row in orders
    ]
    sources = [
        shop_with(**tables | {"customer_orders": rows})
        for rows in (orders, relabelled_orders)
    ]
    original_df, relabelled_df = (
        predict_cancellation(spark, source).drop("was_cancelled") for source in sources
    )
    assert_results_close(original_df, relabelled_df)
    holdout_count = sum(row[2] >= at("2024-09-01") for row in orders)
    assert (
        original_df.where("cancel_probability BETWEEN 0 AND 1").count() == holdout_count
    )


def test_lapse_model_outperforms_constant_baseline(spark, sample):
    scored_pdf = predict_customer_lapse(spark, sample).toPandas()
    assert area_under_roc(scored_pdf.lapsed, scored_pdf.lapse_probability) >= 0.85
    assert (
        (scored_pdf.lapse_probability - scored_pdf.lapsed) ** 2
    ).mean() < 0.7 * scored_pdf.lapsed.var()


def test_holdout_orders_do_not_leak_into_lapse_model(spark, shop_with, sample):
    tables = {"customer_orders": query_rows(sample, "SELECT * FROM customer_orders")}
    full_df, pre_cutoff_df = (
        predict_customer_lapse(spark, shop_with(**input_tables)).drop("lapsed")
        for input_tables in (tables, before(tables, "2024-12-01"))
    )
    assert_results_close(full_df, pre_cutoff_df)


def test_lapse_window_is_ninety_days_from_midnight(spark, shop_with):
    reorder_times = {
        1: "2024-12-01",
        2: "2025-02-28T23:59:59",
        3: "2025-03-01",
        4: "2024-11-30T23:59:59",
    }
    orders = [
        (customer_id, customer_id, at("2024-11-01"), CANCELLED)
        for customer_id in reorder_times
    ]
    orders += [
        (10 + customer_id, customer_id, at(ts), 99)
        for customer_id, ts in reorder_times.items()
    ]
    orders += [(20, None, at("2024-01-01"), 1), (21, 5, at("2024-12-01"), 1)]
    actual = collect_sorted_rows(
        predict_customer_lapse(spark, shop_with(customer_orders=orders))
    )
    assert actual == [
        (1, 1, False, 0.5),
        (2, 1, False, 0.5),
        (3, 1, True, 0.5),
        (4, 2, True, 0.5),
    ]


def test_forecast_outperforms_naive_last_week_baseline(spark, sample):
    forecast_pdf = forecast_product_demand(spark, sample).toPandas()
    last_week_query = f"""SELECT product_id, sum(quantity)::BIGINT FROM {SALES_SQL}
        WHERE order_ts >= '2025-01-20' AND order_ts < '2025-01-27' GROUP BY product_id"""
    baseline_units = forecast_pdf.product_id.map(
        dict(query_rows(sample, last_week_query))
    ).fillna(0)
    total_abs_error = (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    assert total_abs_error < (baseline_units - forecast_pdf.actual_units).abs().sum()
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.15
    )


def test_holdout_sales_are_reported_but_do_not_leak_into_forecast(
    spark, shop_with, tables
):
    source = shop_with(**tables)
    forecast_df = forecast_product_demand(spark, source)
    weekly_query = f"""SELECT product_id, date_trunc('week', order_ts)::DATE, sum(quantity)
        FROM {SALES_SQL} GROUP BY ALL"""
    weekly_units = {
        (product_id, week): units
        for product_id, week, units in query_rows(source, weekly_query)
    }
    weeks = [date(2025, 1, 27) + timedelta(weeks=offset) for offset in range(4)]
    known_ids = sorted(
        {product_id for product_id, week in weekly_units if week < weeks[0]}
    )
    expected = [
        (product_id, week, weekly_units.get((product_id, week), 0))
        for product_id in known_ids
        for week in weeks
    ]
    assert (
        collect_sorted_rows(
            forecast_df.where("forecast_units >= 0").drop("forecast_units")
        )
        == expected
    )
    pre_cutoff_df = forecast_product_demand(
        spark, shop_with(**before(tables, "2025-01-27"))
    )
    assert_results_close(
        forecast_df.drop("actual_units"), pre_cutoff_df.drop("actual_units")
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    segments_pdf = segment_customers(spark, sample).toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment - 1].sum()
        <= 0.3 * (features.values**2).sum()
    )


def test_identical_customers_share_a_segment_on_small_input(spark, shop_with):
    orders = [
        (n, n, at("2025-01-01" if n < 4 else "2026-01-01"), DELIVERED) for n in range(5)
    ]
    source = shop_with(
        customer_orders=orders, order_items=[(n, 1, 10, -1, 5) for n in range(5)]
    )
    assert [
        row[-1] for row in collect_sorted_rows(segment_customers(spark, source))
    ] == [2, 2, 2, 2, 1]


def test_rating_model_outperforms_mean_baseline(spark, sample):
    scored_pdf = (
        predict_review_rating(spark, sample).where("rating BETWEEN 1 AND 5").toPandas()
    )
    mae = (scored_pdf.predicted_rating - scored_pdf.rating).abs().mean()
    assert mae <= 0.6 * (scored_pdf.rating.mean() - scored_pdf.rating).abs().mean()


@pytest.mark.parametrize(
    "lessons", [[], [(5, "good")], [(4, "!"), (2, "?")], [(5, "good"), (1, "bad")] * 3]
)
def test_predicted_ratings_stay_in_range_for_edge_case_text(spark, shop_with, lessons):
    # Synthetic reviews; `lessons` holds the (rating, text) training examples.
    texts = ["good " * 4000, "unseen", "unseen", "📦", "\n"]
    reviews = [
        (100 + n, 1, 1, rating, text, at("2024-01-01"))
        for n, (rating, text) in enumerate(lessons)
    ]
    for review_id, text in enumerate([*texts, " ", None]):
        reviews += [(review_id, None, None, 9, text, at("2024-01-01"))] * 2
    actual = collect_sorted_rows(
        predict_review_rating(spark, shop_with(review_submissions=reviews))
    )
    assert [row[0] for row in actual] == list(range(len(texts)))
    assert all(1 <= row[2] <= 5 for row in actual) and actual[1][2] == actual[2][2]


def test_category_suggestions_meet_accuracy_threshold(spark, sample):
    labelled_pdf = (
        suggest_product_category(spark, sample)
        .dropna(subset="category_name")
        .toPandas()
    )
    assert (
        labelled_pdf.category_name == labelled_pdf.suggested_category
    ).mean() >= 0.85


def test_product_category_does_not_leak_into_its_own_suggestion(spark, shop_with):
    def suggest_categories(*products: tuple) -> list[str | None]:
        suggestions_df = suggest_product_category(spark, shop_with(products=products))
        return [row[2] for row in collect_sorted_rows(suggestions_df)]

    assert suggest_categories((1, "lamp", HOME), (2, None, 99)) == [None, "Home"]
    other_products = [
        (2, "desk lamp", HOME),
        (3, "floor lamp", HOME),
        (4, "gold watch", PREMIUM),
    ]
    for category_id in (HOME, PREMIUM, None):
        assert (
            suggest_categories((1, "gold watch x1", category_id), *other_products)[0]
            == "Premium"
        )


def test_customer_matching_meets_precision_and_recall_thresholds(spark, sample):
    matches_pdf = (
        match_legacy_customers(spark, sample).dropna(subset="customer_id").toPandas()
    )
    reference_rows = query_rows(
        sample,
        "SELECT customer_id FROM legacy_customers WHERE updated_ts < '2022-10-01'",
    )
    true_positives = (matches_pdf.customer_id == matches_pdf.matched_customer_id).sum()
    assert true_positives >= 0.97 * matches_pdf.matched_customer_id.notna().sum()
    assert (
        true_positives
        >= 0.9 * matches_pdf.customer_id.isin([row[0] for row in reference_rows]).sum()
    )


def test_matching_uses_attributes_and_ignores_placeholders_and_supplied_ids(
    spark, shop_with
):
    # These customer records are synthetic.
    birth_date = date(1980, 5, 5)
    reference_ts = at("2021-01-01")
    placeholder_email = "none@shop.example"
    records = [
        (
            1,
            "store",
            10,
            "Ann Lee",
            placeholder_email,
            "+999 11",
            birth_date,
            None,
            None,
            reference_ts,
        ),
        (
            2,
            "store",
            20,
            "Bo Ek",
            placeholder_email,
            "+999 22",
            None,
            None,
            None,
            reference_ts,
        ),
        (3, "store", 20, " LEE, Ann"),
        (4, "store", None, "Anm Lee", placeholder_email, None, birth_date),
        (5, "store", 10, None, None, "999-22"),
        (6, "store", 10, None, placeholder_email),
        (7, "store", 10),
        (7, "store", 10),
    ]
    actual = collect_sorted_rows(
        match_legacy_customers(spark, shop_with(legacy_customers=records))
    )
    assert [(row[0], row[2]) for row in actual] == [
        (3, 10),
        (4, 10),
        (5, 20),
        (6, None),
        (7, None),
    ]


def test_copied_reviews_get_higher_fake_scores_than_genuine_reviews(spark, shop_with):
    # These reviews are synthetic: accounts 1 to 3 praise two products they never bought.
    review_ts = at("2025-01-10")
    join_date = date(2020, 1, 1)
    copied_reviews = [
        (
            n,
            n % 3 + 1,
            10 + n // 3,
            5,
            "Best  EVER" if n % 2 else "best ever",
            review_ts,
        )
        for n in range(6)
    ]
    genuine_reviews = [
        (6, 4, 10, 4, "works well", review_ts),
        (7, 4, 10, 5, None, review_ts),
    ]
    source = shop_with(
        customers=[
            (n, None, None, None, None, None, join_date, True) for n in range(1, 5)
        ],
        customer_orders=[(1, 4, at("2025-01-01"), DELIVERED)],
        order_items=[(1, 1, 10, 1)],
        review_submissions=copied_reviews
        + genuine_reviews * 2
        + [(8, None, None, None, None, review_ts)],
    )
    actual = score_fake_reviews(spark, source).orderBy("place").collect()
    assert [row.place for row in actual] == list(range(1, 10))
    assert [row.review_id for row in actual] == [0, 1, 2, 3, 4, 5, 8, 7, 6]
    assert actual[0].fake_score > 0.95 > 0.05 > actual[-1].fake_score
    assert "repeat_copier" in actual[0].signs and actual[-1].signs == ""


def test_recommendations_handle_two_hundred_tied_co_purchases(spark, shop_with):
    baskets = [range(201), range(201), [0]]
    source = shop_with(
        customer_orders=[
            (n, n, at("2024-01-01"), DELIVERED) for n in range(len(baskets))
        ],
        order_items=[
            (n, item, item, 1) for n, basket in enumerate(baskets) for item in basket
        ],
    )
    assert (
        recommend_products(spark, source).where("customer_id = 2 AND score > 0").count()
        == 10
    )


def test_matching_disambiguates_customers_with_shared_contact_details(spark, shop_with):
    # These customer records are synthetic.
    reference_ts = at("2021-01-01")
    birth_date = date(1980, 5, 5)
    email = "family@shop.example"
    records = [
        (1, "store", 10, None, email, "+999 1", None, None, None, reference_ts),
        (2, "store", 10, None, None, None, birth_date, None, None, reference_ts),
        (
            3,
            "store",
            20,
            None,
            email,
            "+999 1",
            date(1950, 1, 1),
            None,
            None,
            reference_ts,
        ),
        (4, "store", None, None, email, "+999 1", birth_date),
    ]
    assert collect_sorted_rows(
        match_legacy_customers(
            spark, shop_with(legacy_customers=records), min_probability=0
        )
    ) == [(4, None, 10)]


def test_fake_review_model_meets_holdout_auc_threshold(spark, sample):
    labelled_rows = predict_fake_reviews(spark, sample).dropna().collect()
    genuine_scores, fake_scores = (
        [row.fake_probability for row in labelled_rows if row.is_fake == label]
        for label in (0, 1)
    )
    assert (
        sum((a > b) + (a == b) / 2 for a in fake_scores for b in genuine_scores)
        > 0.8 * len(fake_scores) * len(genuine_scores)
        > 0
    )
