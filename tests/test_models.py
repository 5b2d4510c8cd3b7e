"""Test the models against simple baselines on held-out data and against brute-force implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NOON,
    assert_same_table,
    line,
    order,
    run_sql,
    collect_sorted_rows,
    view,
    write_tables,
)
from tidemart.models.evaluation import compute_classification_metrics
from tidemart.models.forecast import forecast_daily_totals, hourly_dau_forecast
from tidemart.models.propensity import device_return_scores, purchase_propensity
from tidemart.models.recommendations import (
    PRIOR_PURCHASES,
    UNSOLD_BUYER_PSEUDOCOUNT,
    product_recommendations,
    recommend,
)
from tidemart.models.segments import buyer_segments
from tidemart.plans.orders import load_sold_lines
from tidemart.plans.product_affinity import product_browse_rank
from tidemart.sinks.tables import Table

CUTOFF = NOON - 6.5 * DAY
BEFORE_CUTOFF = "epoch(arrived_at) < epoch(TIMESTAMP '2025-02-22')"


def make_synthetic_shop_tables() -> dict[str, list[dict]]:
    """Generate shop tables for users with varying visit and order rates and one preferred category each."""
    rng = Random(6)
    views = [
        view(-1, None),
        view(-2, "", ts=None),
        view(-3, "x", NOON - 9 * DAY, user_id="007"),
    ]
    orders = []
    lines = []
    for user in range(700):
        visit_probability, preferred_category = rng.betavariate(0.7, 4), rng.randrange(
            10
        )
        for day in (day for day in range(35) if rng.random() < visit_probability):
            ts = NOON - day * DAY + rng.choice([-3, 0, 8, 8]) * HOUR
            views.append(
                view(
                    len(views),
                    f"device {user}",
                    ts,
                    user_id=str(user),
                    province_id=str(user % 7),
                )
            )
            if rng.random() < 0.5:
                category = rng.choice(
                    [preferred_category, preferred_category, rng.randrange(10)]
                )
                orders.append(
                    order(
                        len(orders),
                        len(orders),
                        ts,
                        user_id=user,
                        total_amount=rng.randrange(1, 900),
                    )
                )
                lines.append(
                    line(
                        len(lines),
                        len(lines),
                        len(lines),
                        ts,
                        sku_id=category * 12 + rng.randrange(12),
                    )
                )
    orders += [
        order(-1, -1, user_id=1, create_time="soon"),
        order(-2, -2),
        order(-3, -3, user_id=-1, total_amount=-5),
    ]
    return {
        "page_log": views + views[:50],
        "order_info": orders + orders[:50],
        "order_detail": [*lines, line(-1, -1, 1, sku_id=404), line(-2, -2, None)],
        "user_info": [{"id": user} for user in range(690)],
        "base_province": [{"id": province} for province in (*range(6), 30)],
        "sku_info": [
            {"id": sku, "category_name": f"kind {sku // 12}" if sku >= 12 else None}
            for sku in range(120)
        ],
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **make_synthetic_shop_tables())


@pytest.fixture(params=["made up", "stored"])
def data_dir(request, shop, stored_data) -> str:
    return shop if request.param == "made up" else str(stored_data / "sf0.1")


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels: pd.Series, scores) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_purchase_propensity_is_competitive_with_order_count_baseline(
    spark, tmp_path, data_dir
):
    baseline_sql = f"""
        SELECT id AS user_id,
            (SELECT count(DISTINCT o.id) FROM order_info o WHERE user_id = u.id AND {BEFORE_CUTOFF}) AS placed
        FROM user_info u
        WHERE CAST(id AS VARCHAR) IN (SELECT user_id FROM page_log WHERE {BEFORE_CUTOFF})"""
    scores = purchase_propensity(spark, data_dir, metrics=str(tmp_path)).toPandas()
    users = scores.merge(
        run_sql(data_dir, baseline_sql).to_pandas(), how="outer", validate="1:1"
    )
    assert (
        users.notna().all(axis=None)
        and users.score.between(0, 1, inclusive="neither").all()
    )
    assert log_loss(users.ordered, users.score) < log_loss(
        users.ordered, users.ordered.mean()
    )
    assert (
        roc_auc(users.ordered, users.score)
        >= roc_auc(users.ordered, users.placed) - 0.02
    )

    saved_metrics = Table(spark, tmp_path).read().first()
    assert saved_metrics.log_loss == pytest.approx(log_loss(users.ordered, users.score))
    assert saved_metrics.roc_auc == pytest.approx(roc_auc(users.ordered, users.score))


def test_device_return_scores_beat_recency_baseline(spark, data_dir):
    baseline_sql = f"""
        SELECT mid, max(epoch(arrived_at)) FILTER ({BEFORE_CUTOFF}) AS seen,
            bool_or(CAST(epoch_ms(ts) AS DATE) BETWEEN '2025-02-22' AND '2025-02-28') AS returned
        FROM page_log
        WHERE mid IS NOT NULL AND last_page_id IS NULL AND ts BETWEEN 0 AND 253402300799999
        GROUP BY mid
        HAVING seen IS NOT NULL"""
    scores = device_return_scores(spark, data_dir).toPandas()
    devices = scores.merge(
        run_sql(data_dir, baseline_sql).to_pandas(), how="outer", validate="1:1"
    )
    assert (
        devices.notna().all(axis=None)
        and devices.score.between(0, 1, inclusive="neither").all()
    )
    assert log_loss(devices.returned, devices.score) < log_loss(
        devices.returned, devices.returned.mean()
    )
    assert roc_auc(devices.returned, devices.score) >= roc_auc(
        devices.returned, devices.seen
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(purchase_propensity, "ordered"), (device_return_scores, "returned")],
)
def test_models_beat_constant_baseline_with_six_days_of_history(
    spark, tmp_path, model, outcome
):
    recent_tables = {
        table: [row for row in rows if row.get("arrived_at", NOON) >= CUTOFF - 6 * DAY]
        for table, rows in make_synthetic_shop_tables().items()
    }
    scores = model(spark, write_tables(tmp_path, **recent_tables)).toPandas()
    assert log_loss(scores[outcome], scores.score) < log_loss(
        scores[outcome], scores[outcome].mean()
    )


def test_roc_auc_preserves_ranking_of_very_small_scores(spark):
    scores_df = spark.createDataFrame(
        [(1e-7, False), (2e-7, True), (2e-7, False), (3e-7, True)], ["score", "label"]
    )
    assert compute_classification_metrics(scores_df, "label").first().roc_auc == 0.875


@pytest.mark.parametrize(
    ("model", "outcome", "unseen_from"),
    [
        (purchase_propensity, "ordered", CUTOFF),
        (device_return_scores, "returned", CUTOFF),
        (product_recommendations, "none", CUTOFF),
        (hourly_dau_forecast, "actual", CUTOFF - DAY),
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, tmp_path, shop, model, outcome, unseen_from
):
    training_tables = {
        table: [
            row
            for row in rows
            if "arrived_at" not in row or row["arrived_at"] < unseen_from
        ]
        for table, rows in make_synthetic_shop_tables().items()
    }
    without_holdout, with_holdout = (
        model(spark, folder).drop(outcome).toArrow()
        for folder in (write_tables(tmp_path, **training_tables), shop)
    )
    assert_same_table(without_holdout, with_holdout)


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    catalogue = set(run_sql(data_dir, "SELECT id FROM sku_info")["id"].to_pylist())
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for user, sku, day in collect_sorted_rows(
        load_sold_lines(spark, data_dir), "user_id", "sku_id", "create_date"
    ):
        if user is not None and sku in catalogue:
            (train_skus if day < "2025-02-22" else holdout_skus)[user].add(sku)
    model_recs = defaultdict(set)
    for user, sku in collect_sorted_rows(
        product_recommendations(spark, data_dir), "user_id", "sku_id"
    ):
        model_recs[user].add(sku)
    assert {
        user: len(skus & catalogue - train_skus[user])
        for user, skus in model_recs.items()
    } == dict.fromkeys(train_skus, 10)

    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    best_sellers = sorted(catalogue, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_recs = {
        user: set([sku for sku in best_sellers if sku not in skus][:10])
        for user, skus in train_skus.items()
    }
    model_hits, baseline_hits = (
        sum(bool(recs[user] & holdout_skus[user]) for user in train_skus)
        for recs in (model_recs, baseline_recs)
    )
    assert model_hits >= 1.05 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(7)
    category_by_sku = {sku: rng.choice(["a", "b", "c", None]) for sku in range(30)}
    purchases = {
        user: rng.sample(range(28), size)
        for user, size in enumerate([1, 1, 2, 3, 8, 15, 28])
    }
    weights = {
        sku: UNSOLD_BUYER_PSEUDOCOUNT + sum(sku in skus for skus in purchases.values())
        for sku in category_by_sku
    }

    def compute_score(skus: list[int], sku: int) -> float:
        category_skus = [
            other
            for other in category_by_sku
            if category_by_sku[other] == category_by_sku[sku]
        ]
        category_affinity = len(set(category_skus) & set(skus)) / sum(
            weights[other] for other in category_skus
        )
        return (
            weights[sku]
            * (category_affinity + PRIOR_PURCHASES / sum(weights.values()))
            / (len(skus) + PRIOR_PURCHASES)
        )

    pairs = [(user, sku) for user, skus in purchases.items() for sku in skus]
    purchases_df = spark.createDataFrame(pairs, "user_id BIGINT, sku_id BIGINT")
    recs = collect_sorted_rows(
        recommend(
            purchases_df,
            spark.createDataFrame(
                category_by_sku.items(), "id BIGINT, category_name STRING"
            ),
            4,
        )
    )
    for user, skus in purchases.items():
        top_scores = sorted(
            (compute_score(skus, sku) for sku in category_by_sku if sku not in skus),
            reverse=True,
        )[:4]
        assert [row[3] for row in recs if row[0] == user] == pytest.approx(top_scores)
        assert [
            compute_score(skus, row[2]) for row in recs if row[0] == user
        ] == pytest.approx(top_scores)


def test_segment_inertia_is_close_to_best_of_many_k_means_runs(spark, data_dir):
    buyers = buyer_segments(spark, data_dir).toPandas()
    points = np.log1p(
        buyers[["recency_days", "orders", "amount"]].clip(lower=0).to_numpy(float)
    )
    points = (points - points.mean(0)) / points.std(0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((points - points[labels == k].mean(0)) ** 2).sum(1)
                for k in np.unique(labels)
            ]
        ).T

    def compute_k_means_inertia(seed: int) -> float:
        labels = (
            ((points[:, None] - np.random.default_rng(seed).choice(points, 5)) ** 2)
            .sum(2)
            .argmin(1)
        )
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(1)
        return compute_squared_distances(labels).min(1).sum()

    labels = buyers.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(1) == labels).mean() >= 0.98
    assert compute_squared_distances(labels)[
        np.arange(len(labels)), labels
    ].sum() <= 1.15 * min(map(compute_k_means_inertia, range(20)))


def test_identical_buyers_share_one_segment(spark, tmp_path):
    orders = [
        order(1, 1, NOON - 3 * DAY, user_id=1),
        order(2, 2, NOON - 3 * DAY, user_id=2),
    ]
    ignored_orders = [
        order(3, 3, NOON + DAY, user_id=1),
        order(4, 4),
        order(0, 2, user_id=9),
    ]
    segments_df = buyer_segments(
        spark, write_tables(tmp_path, order_info=orders + ignored_orders)
    )
    assert collect_sorted_rows(segments_df) == [(1, 3, 1, 0.0, 0), (2, 3, 1, 0.0, 0)]


def test_all_segments_are_used_for_five_nearly_identical_buyers(spark, tmp_path):
    orders = [
        order(n, n, user_id=n, total_amount=amount)
        for n, amount in enumerate([1, 100, 100.01, 100.02, 100.03])
    ]
    assert collect_sorted_rows(
        buyer_segments(spark, write_tables(tmp_path, order_info=orders)), "segment"
    ) == list(zip(range(5)))


def test_forecast_uses_old_history(spark, tmp_path):
    views = [
        view(n, f"device {n}", NOON - 100 * DAY, province_id="1") for n in range(3)
    ]
    forecast_df = hourly_dau_forecast(
        spark, write_tables(tmp_path, page_log=views, base_province=[{"id": 1}])
    )
    assert (
        collect_sorted_rows(forecast_df.where("forecast > 0"), "hr", "forecast")
        == [("12", 3.0)] * 7
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    previous_week_df = hourly_dau_forecast(spark, data_dir, "2025-02-14")
    actual, forecast = np.array(
        [row[3:] for row in collect_sorted_rows(hourly_dau_forecast(spark, data_dir))]
    ).T
    naive_forecast = np.array([row[3] for row in collect_sorted_rows(previous_week_df)])
    expected_total_sql = """
        SELECT count(*) FROM (
            SELECT first(province_id ORDER BY msg_offset) AS place FROM page_log
            WHERE mid IS NOT NULL AND last_page_id IS NULL AND ts // 86400000 BETWEEN 20140 AND 20146
            GROUP BY mid, ts // 86400000
        ) JOIN base_province ON place = CAST(id AS VARCHAR)"""
    assert [(actual.sum(),)] == collect_sorted_rows(
        run_sql(data_dir, expected_total_sql)
    )
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(
        naive_forecast - actual
    )


def test_daily_forecast_ignores_sale_day_outlier_but_keeps_weekend_seasonality():
    totals = {
        f"2025-02-{day:02d}": 150 if day % 7 in (1, 2) else 100 for day in range(1, 28)
    } | {"2025-02-25": 900}
    assert forecast_daily_totals(totals, ["2025-03-01", "2025-03-04"]) == {
        "2025-03-01": 150,
        "2025-03-04": 100,
    }


def test_browse_rank_matches_exact_pagerank(spark, tmp_path):
    """The graph has a hub, a closed cycle, dangling nodes, and transitions that must be ignored."""
    rng = Random(8)
    edges = [
        (rng.randrange(20), rng.choice([0, rng.randrange(30)])) for _ in range(200)
    ]
    edges += [(31, 32), (32, 31)]
    transitions = [(str(a), str(b), 30 * MINUTE) for a, b in edges] + [
        ("1", "39", 31 * MINUTE),
        ("1", "039", MINUTE),
    ]
    views = [
        view(
            2 * day + step,
            f"device {day % 3}",
            NOON + day * DAY + step * gap,
            page_id="detail",
            page_item=item,
        )
        for day, (*items, gap) in enumerate(transitions)
        for step, item in enumerate(items)
    ]
    edge_counts = np.zeros((40, 40))
    for source, target in edges:
        edge_counts[target, source] += source != target
    out_degree = edge_counts.sum(0)
    transition_matrix = np.where(
        out_degree > 0, edge_counts / np.maximum(out_degree, 1), 1 / 40
    )
    expected_scores = np.linalg.solve(
        np.eye(40) - 0.85 * transition_matrix, np.full(40, 0.15 / 40)
    )

    data_dir = write_tables(
        tmp_path,
        page_log=views + views[:9],
        sku_info=[{"id": sku} for sku in range(40)],
    )
    _, in_degree, scores = zip(
        *collect_sorted_rows(product_browse_rank(spark, data_dir))
    )
    assert list(in_degree) == list(edge_counts.sum(1))
    assert scores == pytest.approx(expected_scores, rel=0.001) and sum(
        scores
    ) == pytest.approx(1)
