"""The models reach their quality on held-out data, ignore the future, and score the same after being loaded."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.dataset import Dataset
from ledgerloom.learning import (
    forecasts,
    fraud,
    queries,
    suspensions,
    transaction_types,
)
from ledgerloom.learning.account_profiles import AccountProfiles
from ledgerloom.learning.anomalies import compute_anomaly_scores
from ledgerloom.learning.evaluation import ranking_quality
from ledgerloom.learning.recommendations import Recommender, explode_ranks
from ledgerloom.learning.segments import Segments
from ledgerloom.learning.trees import LabelModel, RiskModel
from ledgerloom.models.silver import cast_transactions
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.table import Table
from tests import made_up
from tests.compare import assert_same_rows, collect_sorted_rows, select


@pytest.fixture
def data(spark, data_dirs):
    return Dataset(spark, data_dirs["medium"])


def area_under_roc(pairs):
    yes, no = (
        np.array([score for score, outcome in pairs if outcome is wanted])
        for wanted in (True, False)
    )
    return (np.sign(yes[:, None] - no[None, :]).mean() + 1) / 2


VERDICT_SQL = """(SELECT is_fraud FROM fraud_reviews r
              WHERE r.transaction_id = t.transaction_id AND r.transaction_id <> '' AND is_fraud IS NOT NULL
              ORDER BY reviewed_at DESC, review_id DESC LIMIT 1)"""
HOLDOUT_FILTER = "load_date > (SELECT max(load_date) - 28 FROM transactions)"


def test_the_type_classifier_recalls_the_main_types(spark, data, folder):
    predictions = queries.unresolved_type_classifier(spark, data.folder, folder.path)
    rows = predictions.collect()
    main_types = ("PURCHASE", "PAYMENT", "FEE", "INTEREST")
    recalls = {
        kind: np.mean([r.predicted_type == kind for r in rows if r.known_type == kind])
        for kind in main_types
    }
    assert np.mean(list(recalls.values())) >= 0.85
    assert all(0 <= row.confidence <= 1 for row in rows)
    reported = dict(
        collect_sorted_rows(Table(folder / "quality").read(), "known_type", "recall")
    )
    assert {kind: reported[kind] for kind in main_types} == pytest.approx(recalls)

    truth = select(
        data.folder,
        f"""SELECT load_date, _source_row_number, transaction_code,
                   (SELECT min(transaction_type) FROM codes WHERE transaction_code = t.transaction_code) AS known
            FROM transactions t WHERE {HOLDOUT_FILTER} OR known IS NULL""",
    )
    assert_same_rows([row[:4] for row in rows], [row.values() for row in truth])

    columns = ("load_date", "_source_row_number", "predicted_type", "confidence")
    again = transaction_types.predict(
        LabelModel.load(folder / "model"), cast_transactions(data.transactions)
    )
    assert predictions.select(*columns).exceptAll(again.select(*columns)).isEmpty()


def test_fraud_scores_rank_fraud_first(spark, data, folder):
    scores = queries.fraud_score_model(spark, data.folder, folder.path)
    area = area_under_roc(collect_sorted_rows(scores, "fraud_score", "verdict"))
    assert area >= 0.85
    assert Table(folder / "quality").read().first().area_under_roc == pytest.approx(
        area
    )

    identity = "load_date, _source_row_number, transaction_id, account_id"
    truth = select(
        data.folder,
        f"SELECT {identity}, {VERDICT_SQL} FROM transactions t WHERE {HOLDOUT_FILTER}",
    )
    assert_same_rows(
        scores.drop("fraud_score").collect(), [row.values() for row in truth]
    )

    typed = cast_transactions(data.transactions)
    newest = fraud.with_features(
        typed.where(F.col("load_date") > data.before_last_load(28)), typed
    )
    columns = ("load_date", "_source_row_number", "fraud_score")
    again = fraud.score(RiskModel.load(folder / "model"), newest)
    assert_same_rows(
        collect_sorted_rows(again, *columns), collect_sorted_rows(scores, *columns)
    )

    later = F.col("load_date") > data.before_last_load(14)
    others = {"amount": 999.0, "merchant_name": "Elsewhere", "channel": "ONLINE"}
    changed = typed.withColumns(
        {
            name: F.when(later, value).otherwise(F.col(name))
            for name, value in others.items()
        }
    )
    earlier = fraud.with_features(
        changed.where(~later & (F.col("load_date") > data.before_last_load(28))),
        changed,
    )
    again = fraud.score(RiskModel.load(folder / "model"), earlier)
    assert_same_rows(
        collect_sorted_rows(again, *columns),
        collect_sorted_rows(scores.where(~later), *columns),
    )


def test_suspension_risk_ranks_suspended_accounts_first(spark, data, folder):
    risks = queries.account_suspension_risk(spark, data.folder, folder.path)
    assert area_under_roc(collect_sorted_rows(risks, "risk", "was_suspended")) >= 0.7

    truth = select(
        data.folder,
        """SELECT account_id, cut, count(*) FILTER (snapshot_date > cut AND account_status = 'SUSPENDED') > 0 AS hit
           FROM (SELECT *, max(snapshot_date) OVER () - 28 AS cut FROM snapshots) GROUP BY account_id, cut
           HAVING arg_max_null(account_status, snapshot_date) FILTER (snapshot_date <= cut) = 'ACTIVE'""",
    )
    assert collect_sorted_rows(risks, "account_id", "was_suspended") == sorted(
        (row["account_id"], row["hit"]) for row in truth
    )
    profiles = suspensions.build_account_features(
        data.facts, data.history, [truth[0]["cut"]]
    )
    again = suspensions.score(RiskModel.load(folder / "model"), profiles)
    assert_same_rows(
        collect_sorted_rows(again, "account_id", "risk"),
        collect_sorted_rows(risks, "account_id", "risk"),
    )


def test_segments_are_compact(spark, data, folder):
    segments = queries.account_segments(spark, data.folder, folder.path)
    rows = collect_sorted_rows(segments)
    profiles = select(
        data.folder,
        """SELECT account_id, count(*), avg(abs(spend))::DOUBLE, count(*) FILTER (channel = 'ONLINE') / count(*)
           FROM purchases GROUP BY 1""",
    )
    assert_same_rows(
        [row[:4] for row in rows], [profile.values() for profile in profiles]
    )

    traits = np.array(
        [
            (np.log1p(count), np.log1p(spend), share)
            for _, count, spend, share, _ in rows
        ]
    )
    points = (traits - traits.mean(0)) / traits.std(0)
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == set(range(5))
    centres = np.array([points[labels == label].mean(0) for label in range(5)])
    assert (
        ((points[:, None] - centres) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.97
    assert ((points - centres[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (
        collect_sorted_rows(
            Segments.load(folder / "model").assign(segments.drop("segment"))
        )
        == rows
    )


def test_identical_accounts_form_one_segment(spark):
    profiles = create_local_df(
        spark,
        [(3, 9.99, 0.5)] * 4,
        "purchase_count long, mean_spend double, online_share double",
    )
    assert (
        collect_sorted_rows(Segments.fit(profiles).assign(profiles), "segment")
        == [(0,)] * 4
    )


def test_the_forecast_beats_repeating_the_previous_week(spark, data, folder):
    result = queries.weekly_spend_forecast(spark, data.folder, folder.path)
    rows = result.collect()
    error = sum(abs(row.forecast_spend - float(row.actual_spend)) for row in rows)
    ratio = error / float(
        sum(abs(row.previous_spend - row.actual_spend) for row in rows)
    )
    assert ratio <= 0.9 and min(row.forecast_spend for row in rows) >= 0
    assert Table(folder / "quality").read().first().error_ratio == pytest.approx(ratio)

    truth = select(
        data.folder,
        """SELECT account_id, monday,
                  sum(if(week_start_date = monday - 7 AND load_date < monday, spend, 0)) AS previous,
                  sum(if(week_start_date = monday, spend, 0)) AS actual
           FROM (SELECT *, (SELECT date_trunc('week', max(load_date) - 6)::DATE FROM transactions) AS monday
                 FROM purchases)
           GROUP BY 1, 2 HAVING bool_or(load_date < monday AND transaction_date < monday)""",
    )
    assert_same_rows(
        result.drop("forecast_spend").collect(), [row.values() for row in truth]
    )
    histories = forecasts.build_spend_histories(data.facts, truth[0]["monday"])
    again = forecasts.forecast_spend(Table(folder / "model").read(), histories)
    assert_same_rows(again.collect(), rows)


def test_the_last_full_week_may_end_today():
    assert [
        forecasts.get_last_full_week(date(2025, 3, day)).day for day in (9, 10, 15, 16)
    ] == [3, 3, 3, 10]


def split_merchants_at_cutoff(data_dir):
    """Per account, the merchants it bought from up to the cut, and those after it."""
    pairs = select(
        data_dir,
        """SELECT DISTINCT load_date > (SELECT max(load_date) - 28 FROM transactions) AS later,
                  account_id, merchant_name
           FROM purchases WHERE merchant_name <> ''""",
    )
    known, later = defaultdict(set), defaultdict(set)
    for pair in pairs:
        (later if pair["later"] else known)[pair["account_id"]].add(
            pair["merchant_name"]
        )
    return known, later


def test_offers_beat_the_most_popular_merchants(spark, data, folder):
    offers = queries.merchant_recommendations(spark, data.folder, folder.path).collect()
    known, later = split_merchants_at_cutoff(data.folder)
    buyers = Counter(merchant for merchants in known.values() for merchant in merchants)
    popular = sorted(buyers, key=lambda merchant: (-buyers[merchant], merchant))
    baseline = sum(
        len(later[a].intersection([m for m in popular if m not in known[a]][:10]))
        for a in known
    )
    assert all(
        offer.bought_later == (offer.merchant_name in later[offer.account_id])
        for offer in offers
    )
    assert sum(offer.bought_later for offer in offers) >= 1.1 * baseline
    *earlier, last = Recommender(folder / "model").moves()
    assert last <= 0.02 * len(known) or last >= 0.9 * earlier[-1]


def test_offers_are_exactly_the_best_new_merchants_by_score(spark, data_dirs, folder):
    offers = collect_sorted_rows(
        queries.merchant_recommendations(spark, data_dirs["small"], folder.path)
    )
    known, _ = split_merchants_at_cutoff(data_dirs["small"])
    community = dict(
        collect_sorted_rows(
            Table(folder / "model/members").read(), "account_id", "community"
        )
    )
    buyers = Counter(merchant for merchants in known.values() for merchant in merchants)
    for account, merchants in known.items():
        peers = [other for other in known if community[other] == community[account]]
        scores = {
            merchant: (
                sum(merchant in known[peer] for peer in peers) + 20 * count / len(known)
            )
            / (len(peers) + 20)
            for merchant, count in buyers.items()
            if merchant not in merchants
        }
        made = [offer for offer in offers if offer[0] == account]
        assert [rank for _, rank, *_ in made] == list(range(1, 11)) and len(
            {offer[2] for offer in made}
        ) == 10
        assert [offer[3] for offer in made] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert [offer[3] for offer in made] == pytest.approx(
            [scores[offer[2]] for offer in made]
        )
    assert collect_sorted_rows(Recommender(folder / "model").offers()) == [
        offer[:4] for offer in offers
    ]


def test_anomaly_scores_find_fraud_without_labels(spark, data):
    scores = queries.transaction_anomaly_scores(spark, data.folder).toArrow()
    assert scores.num_rows == data.transactions.count()
    fraudulent = {
        row.transaction_id
        for row in data.reviews.where("is_fraud AND transaction_id <> ''").collect()
    }
    pairs = [
        (row["anomaly_score"], row["transaction_id"] in fraudulent)
        for row in scores.to_pylist()
    ]
    assert area_under_roc(pairs) >= 0.8


def test_each_kind_of_anomaly_is_named_as_the_main_reason(spark, folder):
    habit = [
        {"transaction_date": f"2025-01-{day:02d}", "amount": str(9 + day % 3)}
        for day in range(1, 29)
    ]
    odd = {
        "AMOUNT": {"amount": "95"},
        "MERCHANT": {"merchant_name": "Elsewhere"},
        "CHANNEL": {"channel": "PHONE"},
    }
    rows = [
        {"transaction_id": why, "transaction_date": f"2025-02-0{n}", **odd[why]}
        for n, why in enumerate(odd, 1)
    ]
    rows += [{"transaction_id": "TIMING", "transaction_date": "2025-02-10"}] * 8
    rows += [{"transaction_id": "STANDING", "transaction_date": "2025-03-01"}]
    history = made_up.history(
        spark, {}, {"dated": "2025-03-01", "account_status": "CLOSED"}
    )
    scores = compute_anomaly_scores(
        made_up.transactions(spark, *habit, *rows),
        made_up.codes(spark),
        history,
        folder,
    )
    highest = scores.orderBy(F.desc("anomaly_score")).take(len(rows))
    assert [row.main_reason for row in highest] == [
        row.transaction_id for row in highest
    ]


# For each model: its output columns that must not change when the data it may not learn from does.
LEAKAGE_FREE_QUERIES = {
    queries.unresolved_type_classifier: (
        "load_date",
        "_source_row_number",
        "predicted_type",
        "confidence",
    ),
    queries.fraud_score_model: ("load_date", "_source_row_number", "fraud_score"),
    queries.account_suspension_risk: ("account_id", "risk"),
    queries.weekly_spend_forecast: ("account_id", "forecast_spend"),
    queries.merchant_recommendations: (
        "account_id",
        "offer_rank",
        "merchant_name",
        "score",
    ),
}


@pytest.mark.parametrize(
    "query", LEAKAGE_FREE_QUERIES, ids=lambda query: query.__name__
)
def test_scores_depend_on_neither_later_data_nor_row_order(
    spark, data_dirs, tmp_path, query
):
    tables = made_up.generate_edge_case_tables()

    def set_in_march(table, dated_by, **values):
        rows = (dict(zip(made_up.SCHEMAS[table].names, row)) for row in tables[table])
        return [
            (row | values if "2025-03" in str(row[dated_by]) else row).values()
            for row in rows
        ]

    changed = {
        **tables,
        "bronze_transactions": set_in_march(
            "bronze_transactions", "load_date", transaction_code="FEE"
        ),
        "bronze_accounts": set_in_march(
            "bronze_accounts", "_source_file", account_status="SUSPENDED"
        ),
        "fraud_reviews": set_in_march("fraud_reviews", "reviewed_at", is_fraud=True),
    }
    other_future = made_up.write_tables(
        tmp_path, {name: rows[::-1] for name, rows in changed.items()}
    )
    results = run_concurrently(
        spark,
        [partial(query, spark, at) for at in (data_dirs["awkward"], other_future)],
    )
    before, after = (
        collect_sorted_rows(result, *LEAKAGE_FREE_QUERIES[query]) for result in results
    )
    assert before and before == after
    assert None not in {value for row in before for value in row}


@pytest.mark.parametrize(
    "query",
    [
        *LEAKAGE_FREE_QUERIES,
        queries.account_segments,
        queries.transaction_anomaly_scores,
        queries.new_load_anomaly_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_give_no_rows(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []


def test_awkward_rows_all_get_a_segment_and_an_anomaly_score(spark, data_dirs):
    data = Dataset(spark, data_dirs["awkward"])
    scores = [
        row.anomaly_score
        for row in queries.transaction_anomaly_scores(spark, data.folder).collect()
    ]
    assert (
        len(scores) == data.transactions.count()
        and np.isfinite(scores).all()
        and min(scores) >= 0
    )
    assert {
        row.segment for row in queries.account_segments(spark, data.folder).collect()
    } <= set(range(5))


def test_the_area_under_the_curve_is_exact_for_tiny_scores(spark):
    chance = np.random.default_rng(0)
    pairs = [
        (int(level) * 1e-7, bool(level + chance.integers(30) > 25))
        for level in chance.integers(20, size=300)
    ]
    quality = ranking_quality(
        create_local_df(spark, pairs, "score double, outcome boolean"),
        "score",
        "outcome",
    )
    assert quality.first().area_under_roc == pytest.approx(area_under_roc(pairs))


def test_old_suspensions_and_old_facts_are_learned_from(spark):
    suspended = {"dated": "2023-02-01", "account_status": "SUSPENDED"}
    history = made_up.history(
        spark, {"dated": "2023-01-01"}, suspended, {"dated": "2025-01-01"}
    )
    facts = made_up.facts(spark, {"transaction_code": "PAY", "loaded": "2023-01-02"})
    days = suspensions.select_training_dates(date(2023, 1, 1), date(2025, 3, 1))
    profiles = (
        suspensions.build_account_features(facts, history, days)
        .orderBy("as_of")
        .collect()
    )
    assert [profile.as_of.year for profile in profiles if profile.was_suspended] == [
        2023,
        2023,
    ]
    assert (
        profiles[-1].days_since_payment > 700
        and profiles[-1].daily_payments > profiles[-1].payments == 0
    )


def test_weeks_of_long_ago_shape_the_forecast_rules(spark):
    mondays = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(40)]
    rising = (
        {"transaction_date": str(day), "amount": str(round(1.1**week, 2))}
        for week, day in enumerate(mondays)
    )
    rules = forecasts.fit(
        forecasts.build_spend_histories(made_up.facts(spark, *rising), date(2025, 3, 3))
    )
    assert (4, 4, 1.1) in collect_sorted_rows(rules)


def test_a_new_merchant_is_the_more_surprising_the_longer_the_record(spark, folder):
    rows = [{"account_id": str(count)} for count in (150, 600) for _ in range(count)]
    rows += [
        {"account_id": str(count), "merchant_name": "New", "transaction_id": "new"}
        for count in (150, 600)
    ]
    scores = compute_anomaly_scores(
        made_up.transactions(spark, *rows),
        made_up.codes(spark),
        made_up.history(spark),
        folder,
    )
    (_, shorter), (_, longer) = collect_sorted_rows(
        scores.where("transaction_id = 'new'"), "account_id", "merchant_surprise"
    )
    assert longer > shorter + 1


def test_the_charts_of_an_account_that_knows_most_merchants_are_read_by_many_tasks(
    spark,
):
    places = explode_ranks(
        create_local_df(spark, [("pooled", 200_000)], "account_id string, known long"),
        F.col("known"),
    )
    per_task = collect_sorted_rows(
        places.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        places.select("place").distinct().count()
        == sum(count for (count,) in per_task)
        == 200_000
    )
    assert max(per_task)[0] < 200_000 / 3


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_new_loads_are_scored_against_everything_loaded_before(
    spark, data_dirs, tables
):
    scores = queries.new_load_anomaly_scores(spark, data_dirs[tables])
    earlier = "SELECT count(*) FROM transactions WHERE account_id = t.account_id AND load_date < t.load_date"
    truth = select(
        data_dirs[tables],
        f"""SELECT load_date, _source_row_number, transaction_id, account_id, ({earlier}) AS profile,
                   ({earlier} AND merchant_name = t.merchant_name), ({earlier} AND channel = t.channel), {VERDICT_SQL}
            FROM transactions t
            WHERE load_date IN (SELECT DISTINCT load_date FROM transactions ORDER BY 1 DESC LIMIT 3)""",
    )
    assert_same_rows(
        scores.drop("anomaly_score").collect(), [row.values() for row in truth]
    )
    pairs = collect_sorted_rows(scores, "anomaly_score", "verdict")
    assert all(0 <= score < np.inf for score, _ in pairs)
    assert tables == "awkward" or area_under_roc(pairs) >= 0.75


def test_a_load_date_is_scored_from_its_own_rows_and_learned_once(
    spark, folder, monkeypatch
):
    def offer(day):
        profiles.add_load(
            made_up.transactions(spark, {"loaded": f"2025-01-0{day}"}),
            date(2025, 1, day),
        )

    profiles = AccountProfiles(folder, made_up.codes(spark))
    profiles.start(made_up.transactions(spark, {}, {}), date(2025, 1, 6))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(profiles.types, "overwrite", lambda *_, **__: 1 / 0)
        offer(7)
    for day in (7, 7, 9):
        offer(day)
    with pytest.raises(ValueError, match="already cover"):
        offer(8)
    assert collect_sorted_rows(profiles.scores.read(), "profile_rows") == [(2,), (3,)]
