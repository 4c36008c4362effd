"""Edge-case tests for Silver and Gold business rules, one per rule. All test data is synthetic."""

from decimal import Decimal

from ledgerloom.models.gold import build_daily_summary, build_weekly_account_summary
from ledgerloom.models.silver import build_transaction_facts
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import day


def test_negative_debit_has_positive_signed_amount(spark):
    assert collect_sorted_rows(
        made_up.facts(spark, {"amount": "-5"}), "_signed_amount"
    ) == [(5.0,)]


def test_non_null_indicator_resolves_fact_but_signed_amount_requires_valid_indicator(
    spark,
):
    indicators = {"valid": "CR", "lower": "cr", "": "", "missing": None, None: "CR"}
    codes = made_up.codes(
        spark,
        [(code, "", indicator, "FEE", "") for code, indicator in indicators.items()],
    )
    df = build_transaction_facts(
        made_up.transactions(
            spark, *({"transaction_code": code} for code in indicators)
        ),
        codes,
    )
    assert collect_sorted_rows(
        df, "transaction_code", "_is_resolvable", "_signed_amount"
    ) == [
        (None, False, None),
        ("", True, None),
        ("lower", True, None),
        ("missing", False, None),
        ("valid", True, 10.0),
    ]


def test_duplicate_lookup_code_fans_out_facts(spark):
    codes = made_up.codes(spark, made_up.CODE_LIST * 2)
    assert build_transaction_facts(made_up.transactions(spark, {}), codes).count() == 2


def test_amounts_are_rounded_to_decimal_scale_before_daily_sum(spark):
    facts = made_up.facts(spark, *[{"amount": "0.00005"}] * 3)
    assert collect_sorted_rows(build_daily_summary(facts), "total_signed_amount") == [
        (Decimal("-0.0003"),)
    ]


def test_late_arriving_row_is_aggregated_by_transaction_date(spark):
    facts = made_up.facts(spark, {}, {"loaded": "2025-06-01"})
    assert collect_sorted_rows(
        build_daily_summary(facts), "transaction_date", "total_transactions"
    ) == [(day("2025-01-06"), 2)]


def test_weekly_sum_is_null_only_when_all_facts_match_its_type_and_have_null_amounts(
    spark,
):
    invalid_payment = {"transaction_code": "PAY", "amount": "n/a"}
    facts = made_up.facts(
        spark,
        invalid_payment,
        invalid_payment | {"account_id": "b"},
        {"account_id": "b"},
    )
    weekly_df = build_weekly_account_summary(facts, made_up.history(spark))
    assert collect_sorted_rows(
        weekly_df, "account_id", "total_payments", "total_fees"
    ) == [("a", None, 0.0), ("b", 0.0, 0.0)]


def test_weekly_closing_balance_uses_sunday_snapshot_not_following_monday(spark):
    history = made_up.history(
        spark,
        *({"dated": f"2025-01-{n}", "current_balance": str(n)} for n in (11, 12, 13)),
    )
    assert collect_sorted_rows(
        build_weekly_account_summary(made_up.facts(spark, {}), history),
        "closing_balance",
    ) == [(12.0,)]
