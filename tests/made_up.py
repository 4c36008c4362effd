"""Test data builders. All names, accounts, amounts and malformed values are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.feeds import ACCOUNTS, CODES, TRANSACTIONS
from ledgerloom.models.silver import build_account_history, build_transaction_facts
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.deliveries import DropFolder

INGESTED_AT = datetime(2025, 1, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "bronze_transactions": to_arrow_schema(TRANSACTIONS.bronze_schema()),
    "bronze_accounts": to_arrow_schema(ACCOUNTS.bronze_schema()[:-1]),
    "bronze_transaction_codes": to_arrow_schema(CODES.bronze_schema()),
    "inbox_files": pa.schema(
        {
            "file_name": pa.string(),
            "header_line": pa.string(),
            "delivered_at": _TIMESTAMP_TYPE,
        }
    ),
    "inbox_records": pa.schema(
        {"record_id": pa.int64(), "file_name": pa.string(), "record_text": pa.string()}
    ),
    "fraud_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "transaction_id": pa.string(),
            "reviewed_at": _TIMESTAMP_TYPE,
            "is_fraud": pa.bool_(),
        }
    ),
    "bronze_receipts": pa.schema(
        {
            "receipt_id": pa.int64(),
            "feed": pa.string(),
            "source_file": pa.string(),
            "rows_written": pa.int64(),
        }
    ),
}

CODE_LIST = [
    ("PUR", "Purchase", "DR", "PURCHASE", "true"),
    ("PAY", "Payment", "CR", "PAYMENT", "TRUE"),
    ("FEE", "Fee", "DR", "FEE", "False"),
    ("INT", "Interest", "DR", "INTEREST", "yes"),
    ("REF", "Refund", "CR", "REFUND", "true"),
]

_DEFAULT_TRANSACTION = {
    "account_id": "a",
    "transaction_date": "2025-01-06",
    "amount": "10",
    "transaction_code": "PUR",
    "merchant_name": "Shop",
    "channel": "ONLINE",
    "loaded": "2025-01-06",
}
_DEFAULT_ACCOUNT = {
    "account_id": "a",
    "account_status": "ACTIVE",
    "credit_limit": "100",
    "dated": "2025-01-01",
}


def make_transaction_rows(changes):
    """Build Bronze transaction rows in arrival order; each dict overrides fields of the default purchase."""
    rows = (
        {"transaction_id": f"t{row_number}", **_DEFAULT_TRANSACTION, **overrides}
        for row_number, overrides in enumerate(changes, 1)
    )
    return [
        (
            row_number,
            *map(row.get, TRANSACTIONS.columns),
            *_audit_values("transactions", row["loaded"]),
            day(row["loaded"]),
        )
        for row_number, row in enumerate(rows, 1)
    ]


def transactions(spark, *changes):
    return create_local_df(
        spark, make_transaction_rows(changes), TRANSACTIONS.bronze_schema()
    )


def accounts(spark, *changes):
    """Build a Bronze accounts DataFrame in file order; each dict overrides fields of the default active account."""
    rows = [
        (
            row_number,
            *map(row.get, ACCOUNTS.columns),
            *_audit_values("accounts", row["dated"]),
            day(row["dated"]),
        )
        for row_number, row in enumerate(
            ({**_DEFAULT_ACCOUNT, **overrides} for overrides in changes), 1
        )
    ]
    return create_local_df(spark, rows, ACCOUNTS.bronze_schema())


def codes(spark, rows=CODE_LIST):
    return create_local_df(spark, _make_code_rows(rows), CODES.bronze_schema())


def facts(spark, *changes):
    return build_transaction_facts(transactions(spark, *changes), codes(spark))


def history(spark, *changes):
    return build_account_history(accounts(spark, *changes))


def day(text):
    return date.fromisoformat(text)


def drop_folder(folder, files):
    """Write ``{name: text}`` as files in ``folder`` and return it as a ``DropFolder``."""
    Path(folder.path).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        Path(folder.path, name).write_bytes(text.encode())
    return DropFolder(folder)


def make_feed_csv(feed, *records):
    return "".join(f"{line}\n" for line in (",".join(feed.columns), *records))


def csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_tables(folder, tables):
    """Write ``{table: rows}`` as Parquet files; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def _audit_values(feed, file_date):
    return f"{feed}_{file_date}.csv", INGESTED_AT, f"run-{file_date}"


def _make_code_rows(rows):
    return [
        (row_number, *row, CODES.file_name(), INGESTED_AT, "run-codes")
        for row_number, row in enumerate(rows, 1)
    ]


_IDS = ["hot"] * 6 + ["a", "A", "a ", "b", "c", "d", "é", "", None]
_NUMBERS = ["10", "10.00", "25.5", "25.5", "9.99"] * 4 + [
    *(
        "0",
        "-10",
        "+.5",
        "7.",
        "1.2E+01",
        " 83.86 ",
        "2.00005",
        "-2.00005",
        "900",
        "12345678901234.5678",
    ),
    *(
        "",
        " ",
        None,
        "n/a",
        "5.00d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1,200",
        "5\n",
        "\t5",
        "٥",
    ),
]
_BAD_DATES = [
    "",
    None,
    "2025",
    "2025-02-30",
    "31.12.2024",
    "2025-01/02",
    "2025-01-05x",
    "0000-01-01",
]
_MERCHANTS = ["Corner Shop"] * 8 + [
    *(
        "corner  shop #12",
        "Corner Shoq",
        "Corner Sho",
        "Café Nord",
        "Café Nord",
        "😀 Emporium",
        "～ Emporium",
    ),
    *(
        'Big "Box", Inc',
        "Two\nLines",
        "Till \\ 4\\",
        "Ab",
        "Ac",
        "m1",
        "m2",
        "NA",
        " ",
        "",
        None,
    ),
]
_USED_CODES = (
    ["PUR"] * 14
    + ["REF"] * 4
    + ["PAY", "FEE", "INT", "TWO", "MIX", "BAD", "NIL", "ANY", "pur", "", None]
)
_EDGE_CASE_CODES = [
    ("TWO", "Listed twice", "DR", "PURCHASE", "true"),
    ("TWO", "Listed twice", "DR", "PURCHASE", "false"),
    ("MIX", "Both sides", "DR", "PURCHASE", "true"),
    ("MIX", "Both sides", "CR", "PURCHASE", " true"),
    ("BAD", "Invalid side", "dr", "PAYMENT", "true"),
    ("NIL", "No side", None, "FEE", None),
    ("ANY", "No type", "CR", None, "true"),
    ("OLD", "Unused", "DR", "FEE", "true"),
    ("", "Empty code", "", "UNCODED", ""),
    (None, "Null code", "DR", "FEE", "true"),
]


def generate_edge_case_tables(seed=7):
    """Generate low-cardinality tables with many malformed values, so ties, duplicates, nulls and near matches are common."""
    rng = random.Random(seed)
    choice = rng.choice
    load_dates = [
        date(2024, 11, 4) + timedelta(offset)
        for offset in (0, 30, 31, 58, 62, 89, 90, 93, 121, 127, 128)
    ]

    def make_transaction(load_date):
        transaction_date = load_date - timedelta(
            choice([0, 0, 0, 0, 1, 2, 3, 5, 7, 11, 30, 400, -2])
        )
        date_text = choice(
            [str(transaction_date)] * 9
            + [
                f" {transaction_date}T08:00:00 ",
                f"{transaction_date.year}/{transaction_date.month}/{transaction_date.day}",
            ]
        )
        return (
            choice([f"t{rng.randrange(500)}"] * 12 + ["again", "", None]),
            choice([*_IDS, "unlisted"]),
            date_text if rng.random() < 0.93 else choice(_BAD_DATES),
            choice(_NUMBERS),
            choice(_USED_CODES),
            choice(_MERCHANTS),
            choice(["ONLINE", "ONLINE", "IN_STORE", "online", "ATM", "", None]),
        )

    def make_account(account_id):
        return (
            account_id,
            choice(["Some One"] * 8 + ["some one", None]),
            choice(["ACTIVE"] * 6 + ["SUSPENDED", "CLOSED", "active", "", None]),
            choice(["20", "20.0", "20", "20", "200", "200", "0", "none", None]),
            choice(_NUMBERS),
            choice(["2020-01-15", "2020/1/2", "2025-01-20", "2020", None]),
            choice(["1", "14.5", "-0.5", "3000000000", "EOM"]),
            choice(["1", "15", "29", "30.5", "31", "0", "45", "", None]),
        )

    transaction_rows = [
        (
            2 * index,
            *make_transaction(load_date),
            *_audit_values("transactions", load_date),
            load_date,
        )
        for load_date in load_dates
        for index in range(1, choice([20, 120, 120]))
    ]
    unknown_code_fields = ("lone", "a", "2022-05-05", "1", "ZZZ", "", "")
    untyped_code_fields = ("untyped", "a", "2022-06-06", "1", "ANY", "", "")
    for row_number, fields in ((1, unknown_code_fields), (3, untyped_code_fields)):
        transaction_rows.append(
            (
                row_number,
                *fields,
                *_audit_values("transactions", load_dates[0]),
                load_dates[0],
            )
        )

    account_files = [
        f"accounts_{load_date + timedelta(offset)}.csv"
        for load_date in load_dates[::2]
        for offset in (-1, 3)
    ]
    account_files += [
        "accounts_2025-02-02_extra.csv",
        "accounts_2025-02-02.csv",
        "accounts_2025-02-30.csv",
        "manual.csv",
    ]
    account_rows = [
        (row_number, *make_account(choice(_IDS)), name, INGESTED_AT, name)
        for name in account_files
        for row_number in range(1, 14)
    ]
    account_rows.append(
        (
            20,
            "idle",
            "Some One",
            "ACTIVE",
            "20",
            "0",
            "2020-01-15",
            "1",
            "31",
            account_files[0],
            INGESTED_AT,
            "r",
        )
    )
    rng.shuffle(transaction_rows)
    rng.shuffle(account_rows)

    def make_csv_lines(feed, load_date, columns):
        rows = (
            (
                make_transaction(load_date)
                if feed is TRANSACTIONS
                else make_account(choice(_IDS))
            )
            for _ in range(25)
        )
        records = [
            csv_record(
                dict(zip(feed.columns, row)).get(name, "extra") for name in columns
            )
            for row in rows
        ]
        return [
            ",".join(columns),
            *records[:9],
            "",
            "   ",
            "short,record",
            '""',
            *records[9:],
        ]

    def make_daily_file(feed, day_of_march, *extra_records, columns=None):
        load_date = date(2025, 3, day_of_march)
        return feed.file_name(load_date), [
            *make_csv_lines(feed, load_date, columns or feed.columns),
            *extra_records,
        ]

    revised_codes = [
        *CODE_LIST[:3],
        ("pur", "Lower,\ncase", "CR", "PAYMENT", "NA"),
        ("BAD", "Fixed", "DR", "PURCHASE", ""),
    ]
    inbox = dict(
        [
            make_daily_file(TRANSACTIONS, 12),
            make_daily_file(TRANSACTIONS, 13, 'open,"quote', 'next,"quoted, field"'),
            make_daily_file(ACCOUNTS, 13),
            make_daily_file(
                TRANSACTIONS,
                19,
                columns=(
                    "Extra.Column",
                    *reversed(TRANSACTIONS.columns),
                    "extra.column",
                ),
            ),
            make_daily_file(
                TRANSACTIONS,
                15,
                'inch,a,2025-03-15,1,PUR,12" pizza,',
                'ltd,a,,1,PUR,"two\nlines" Ltd,ATM\r',
                "\r",
            ),
            make_daily_file(
                TRANSACTIONS,
                16,
                'open,a,,1,PUR,"Shop',
                "swallowed,a,,1,PUR,,",
                'closing,a,,1,PUR,Pizza 12"',
            ),
            make_daily_file(ACCOUNTS, 15, columns=ACCOUNTS.columns[:5]),
            make_daily_file(TRANSACTIONS, 18),
            make_daily_file(ACCOUNTS, 20, columns=(*ACCOUNTS.columns, "_run_id")),
            make_daily_file(TRANSACTIONS, 21, "1,2,3,4,5,6,7,"),
            make_daily_file(TRANSACTIONS, 25),
            (
                "transactions_2025-03-22.csv",
                [",".join([*TRANSACTIONS.columns, "never_filled"])],
            ),
            ("transactions_2025-02-30.csv", ["a", "1"]),
            ("odd: name/100%.csv", ["a", "1"]),
            (
                CODES.file_name(),
                [",".join(CODES.columns), *map(csv_record, revised_codes)],
            ),
        ]
    )
    record_texts = [
        (name, text) for name, lines in inbox.items() for text in lines[1:]
    ] + [("accounts_2025-03-14.csv", "x")]
    records = [
        (3 * index, name, text) for index, (name, text) in enumerate(record_texts)
    ]
    rng.shuffle(records)
    late_files = (
        "transactions_2025-03-18.csv",
        "accounts_2025-03-15.csv",
        "transactions_2025-03-25.csv",
    )
    delivery_times = {
        name: INGESTED_AT + timedelta(index + 100 * (name in late_files))
        for index, name in enumerate(inbox)
    }
    receipt_row_counts = {
        account_files[1]: [13],
        account_files[2]: [6, 6, 1],
        account_files[3]: [7, 7],
        account_files[4]: [12],
        account_files[5]: [13, None],
    }
    receipt_row_counts |= {
        "gone.csv": [5],
        "header_only.csv": [0, 0],
        account_files[6].upper(): [13],
    }
    receipts = [
        ("accounts", name, rows_written)
        for name, counts in receipt_row_counts.items()
        for rows_written in counts
    ]
    review_times = [INGESTED_AT + timedelta(days) for days in (0, 20, 80)]
    return {
        "bronze_transactions": transaction_rows,
        "bronze_accounts": account_rows,
        "bronze_transaction_codes": _make_code_rows([*CODE_LIST, *_EDGE_CASE_CODES]),
        "inbox_files": [
            (name, lines[0], delivery_times[name]) for name, lines in inbox.items()
        ],
        "bronze_receipts": [
            (receipt_id, *receipt)
            for receipt_id, receipt in enumerate(
                [*receipts, ("transactions", account_files[1], 13)]
            )
        ],
        "inbox_records": records,
        "fraud_reviews": [
            (
                review_id,
                choice([f"t{rng.randrange(12)}"] * 5 + ["", None]),
                choice(review_times),
                choice([True, False, None]),
            )
            for review_id in range(40)
        ],
    }
