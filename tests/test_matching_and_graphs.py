"""Test exact reports that cannot be expressed in plain SQL against brute-force reference implementations."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.analytics import queries
from ledgerloom.analytics.charges import match_refunds
from tests import brute_force, made_up
from tests.compare import assert_same_rows, select

DATASETS = ["awkward", "small", "empty"]


@pytest.mark.parametrize("tables", DATASETS)
def test_refund_matching(spark, data_dirs, tables):
    events = select(
        data_dirs[tables],
        """SELECT account_id, merchant_name, abs(net) AS size, transaction_id AS id, transaction_date AS day,
                  net > 0 AS refund
           FROM postings WHERE merchant_name <> '' AND net <> 0 AND transaction_type = if(net > 0, 'REFUND', 'PURCHASE')
           ORDER BY transaction_date, load_date, _source_row_number""",
    )
    unmatched, expected = defaultdict(list), []
    for event in events:
        if not event["refund"]:
            unmatched[
                event["account_id"], event["merchant_name"], event["size"]
            ].append((event["id"], event["day"]))
    for account, merchant, amount, refund_id, refund_date, _ in (
        event.values() for event in events if event["refund"]
    ):
        candidates = unmatched[account, merchant, amount]
        eligible = [
            index
            for index, (_, purchase_date) in enumerate(candidates)
            if purchase_date <= refund_date
        ]
        purchase_id, purchase_date = (
            candidates.pop(eligible[-1]) if eligible else (None, None)
        )
        days_between = purchase_date and (refund_date - purchase_date).days
        expected.append(
            (
                account,
                merchant,
                refund_id,
                refund_date,
                amount,
                purchase_id,
                purchase_date,
                days_between,
            )
        )
    assert_same_rows(
        queries.refund_matching(spark, data_dirs[tables]).collect(), expected
    )


def test_refunds_match_in_lifo_order_within_large_group_of_equal_charges(spark):
    rng = random.Random(6)
    rows = [
        {
            "transaction_code": rng.choice(["PUR", "REF"]),
            "transaction_date": f"2025-01-{rng.randint(10, 28)}",
        }
        for _ in range(400)
    ]
    purchase_stack, expected = [], []
    for _, code, row_number in sorted(
        (r["transaction_date"], r["transaction_code"], n) for n, r in enumerate(rows, 1)
    ):
        if code == "PUR":
            purchase_stack.append(f"t{row_number}")
        else:
            expected.append(
                (f"t{row_number}", purchase_stack.pop() if purchase_stack else None)
            )
    assert_same_rows(
        match_refunds(made_up.facts(spark, *rows))
        .select("refund_id", "purchase_id")
        .collect(),
        expected,
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_merchant_name_clusters(spark, data_dirs, tables):
    rows = select(
        data_dirs[tables],
        "SELECT merchant_name FROM transactions WHERE merchant_name <> ''",
    )
    counts = Counter(row["merchant_name"] for row in rows)
    normalized = {
        name: re.sub(
            r" #[0-9]+\Z",
            "",
            re.sub(" +", " ", name.encode().lower().decode()).strip(" "),
        )
        for name in counts
    }

    def is_fuzzy_match(a, b):
        return a == b or (
            min(len(a), len(b)) >= 8 and brute_force.is_one_edit_apart(a, b)
        )

    edges = [
        (a, b)
        for a, b in itertools.combinations(counts, 2)
        if is_fuzzy_match(normalized[a], normalized[b])
    ]
    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda x: (-counts[x], x)),
            len(group),
            sum(map(counts.get, group)),
        )
        for group in brute_force.groups(counts, edges)
        for name in group
    ]
    assert_same_rows(
        queries.merchant_name_clusters(spark, data_dirs[tables]).collect(), expected
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_fraud_risk_propagation(spark, data_dirs, tables):
    purchases = select(
        data_dirs[tables],
        """SELECT account_id, merchant_name,
                  (SELECT is_fraud FROM fraud_reviews r
                   WHERE r.transaction_id = nullif(p.transaction_id, '') AND is_fraud IS NOT NULL
                   ORDER BY reviewed_at DESC, review_id DESC LIMIT 1) AS verdict
           FROM purchases p WHERE merchant_name <> ''""",
    )
    edges = {
        (("ACCOUNT", row["account_id"]), ("MERCHANT", row["merchant_name"]))
        for row in purchases
    }
    seed_nodes = {("ACCOUNT", row["account_id"]) for row in purchases if row["verdict"]}
    adjacency = brute_force.build_adjacency(edges)
    risk_scores = brute_force.page_rank(edges, seed_nodes, steps=10)
    expected = [
        (*node, len(adjacency[node]), node in seed_nodes, score)
        for node, score in risk_scores.items()
    ]
    assert_same_rows(
        queries.fraud_risk_propagation(spark, data_dirs[tables]).collect(), expected
    )
