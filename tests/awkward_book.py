"""Generate a small synthetic account dataset with as many edge cases as the inputs allow.

The data is heavily skewed toward one customer, one balance and one feed account. It includes nulls
in any column, duplicate rows and IDs, tied values, malformed lists and CSV records, and late,
out-of-order and redelivered feed events.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from bookgauge.schema import ACCOUNT_STATE_COLUMNS, SOURCE_COLUMNS, SourceColumn
from tests.rows import account, csv_records, make_posting, make_update

TIERS = ["Low", "Medium", "High", "low", ""]
REGIONS = ["North", "South", "O'Hare", "Žale, Upper", "Closed"]
PRODUCTS = ["checking", "savings", "credit", "investment", " credit"]

_DATE_LITERALS = [
    "'2024-01-31'",
    "'2024-02-29'",
    "'2024-04-01'",
    "'2024-12-05'",
    "'2023-02-29'",
    "None",
]
_AMOUNT_LITERALS = [
    "0.0",
    "0.0",
    "0",
    "12.5",
    "-3.25",
    "700",
    "None",
    "nan",
    "1.234",
    "1e3",
    "",
]
_EDGE_CASE_TEXTS = [
    'say "hi"',
    "a,b",
    "line\nbreak",
    "two\r\nlines",
    "back\\slash\\",
    " é漢字 ",
    "\n",
    '"',
]
_EDGE_CASE_NUMBERS = [
    "N/A",
    "$12.00",
    "48,000",
    "1.005",
    "1.500",
    "007",
    "+1",
    " 1",
    "1e2",
    "9" * 20,
    "5.",
]
_OTHER_POSTING_KINDS = [
    "transfer",
    "international_transfer",
    "investment",
    "DEPOSIT",
    None,
]


def generate_edge_case_tables(seed: int, size: int = 150) -> dict[str, list]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    rows = [_random_extract_row(rng, index) for index in range(size)]
    return {
        "account_extract": _shuffled(rng, rows + rows[:6] + [rows[7]] * 3),
        "csv_records": _shuffled(rng, _random_csv_archive(rng)),
        "saved_selections": _SELECTIONS,
        "lookup_requests": [(i, _random_account_id(rng, size)) for i in range(30)],
        "account_updates": _add_duplicates(
            rng, [_random_update(rng, i, size) for i in range(2 * size)]
        ),
        "account_postings": _add_duplicates(
            rng, [_random_posting(rng, i, size) for i in range(2 * size)]
        ),
    }


_SELECTIONS = [
    (1, "whole book", [], None, []),
    (2, "one tier", ["Low"], [], []),
    (3, "every region", [], [*REGIONS, "Planned"], ["savings", "credit"]),
    (4, "repeats", ["High"] * 9, ["North", "O'Hare", "North"], None),
    (5, "nothing", [], ["Planned"], []),
    (6, "only zeros", None, ["Closed"], None),
    (7, "everything ticked", TIERS, REGIONS, PRODUCTS),
    (8, None, [""], None, None),
    (9, "a null among the values", ["Low", None], None, None),
]


def _random_extract_row(rng: Random, index: int) -> dict:
    def random_amount(*common_values: float) -> float:
        long_tail = round(rng.lognormvariate(7, 2), 2)
        clustered = 1000 + rng.randrange(99) / 100
        return rng.choice([*common_values, long_tail, clustered])

    list_length = rng.choice([0, 1, 3, 8])
    row = account(
        index,
        customer_id=rng.choice([1, 1, index, index, index, index // 2]),
        activity_customer_id=rng.choice([index, index, index + 1]),
        account_id=100 + rng.choice([index] * 8 + [index // 3, 0]),
        age=rng.choice([rng.randrange(18, 90)] * 9 + [999]),
        risk_tolerance=rng.choice(TIERS[:3] * 3 + TIERS),
        region=rng.choice(REGIONS),
        account_type=rng.choice(PRODUCTS[:4] * 2 + PRODUCTS),
        loan_status=rng.choice(["approved", "pending", "rejected"] * 3 + ["Approved"]),
        balance=random_amount(0, 500, 500, 500, -40.5),
        deposits=random_amount(0, 100),
        withdrawals=random_amount(100, 100, -1),
        investments=random_amount(0),
        loan_amount=random_amount(0, 5000, 10000, 20000, 20000),
        income_level=random_amount(0, -10000, 10000, 10000, 20000),
        interest_rate=rng.choice([0, 1, 7.5] + [rng.randrange(200_000) / 1e6] * 9),
        transaction_threshold=random_amount(500),
        address=rng.choice(_EDGE_CASE_TEXTS),
        transaction_description=rng.choice(_EDGE_CASE_TEXTS)
        * rng.choice([1, 1, 1, 2000]),
        ts_dates=_random_list_literal(rng, _DATE_LITERALS, list_length),
        ts_transactions=_random_list_literal(rng, _AMOUNT_LITERALS, list_length),
        ts_repayments=_random_list_literal(rng, _AMOUNT_LITERALS, list_length),
    )
    if row["customer_id"] == 1 and row["region"] == "Closed":
        row["region"] = "North"
    if row["region"] == "Closed":
        row |= {"balance": 0, "customer_id": -index}
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _random_list_literal(rng: Random, items: list[str], length: int) -> str:
    text = f"[{', '.join(rng.choices(items, k=length + (rng.random() < 0.04)))}]"
    return text[:-1] if rng.random() < 0.04 else text


def _random_csv_archive(rng: Random) -> list[tuple]:
    def generate_csv_records(columns: list[SourceColumn], num_rows: int) -> list[str]:
        rows = [
            _random_extract_row(rng, rng.randrange(500, 560)) for _ in range(num_rows)
        ]
        for row in rows[::3]:
            raw_number = rng.choice(_EDGE_CASE_NUMBERS)
            row[rng.choice(["age", "account_id", "balance", "interest_rate"])] = (
                raw_number
            )
        return csv_records(rows, columns)

    unknown_column = SourceColumn("Export.branch", "occupation", "string")
    plain_records = generate_csv_records(list(SOURCE_COLUMNS), 40)
    full_record = plain_records[2]
    plain_records[5:5] = [
        "",
        "too,few",
        f"{full_record},extra",
        'cut,"off\nin the middle',
        full_record,
        f'a"{full_record}',
    ]
    files = {
        "plain.csv": plain_records,
        "other order 100%.csv": generate_csv_records(
            _shuffled(rng, [*SOURCE_COLUMNS, unknown_column]), 30
        ),
        "_lacks+columns.csv": generate_csv_records(
            [c for c in SOURCE_COLUMNS if c.name != "balance"], 10
        ),
        "header only.csv": generate_csv_records(list(SOURCE_COLUMNS), 0),
    }
    records = ((name, text) for name, texts in files.items() for text in texts)
    return [(i, *record) for i, record in enumerate(records)]


def _random_account_id(rng: Random, size: int) -> int | None:
    if rng.random() < 0.05:
        return None
    return 100 + rng.choice([0, *rng.choices(range(size + 20), k=2)])


def _random_timestamps(rng: Random) -> tuple[datetime, datetime]:
    """Return a random event time and its arrival time. Event times never fall in March."""
    event_time = datetime(2025, rng.choice([1, 2, 4, 7]), rng.randrange(1, 29))
    event_time += rng.choice(
        [timedelta(), timedelta(hours=23, microseconds=rng.randrange(3))]
    )
    return event_time, event_time + timedelta(days=rng.choice([0, 0, 0, 0, 20, -0.01]))


def _random_update(rng: Random, update_id: int, size: int) -> dict:
    changed_at, received_at = _random_timestamps(rng)
    extract_row = _random_extract_row(rng, update_id)
    values = {
        name: extract_row[name] for name in ("customer_id", *ACCOUNT_STATE_COLUMNS)
    }
    if rng.random() < 0.6:
        values |= {"risk_tolerance": "Low", "region": None, "account_type": "savings"}
    if rng.random() < 0.15:
        values = {"change_type": "delete"}
    account_id = _random_account_id(rng, size)
    return make_update(
        update_id, account_id, changed_at, received_at=received_at, **values
    )


def _random_posting(rng: Random, posting_id: int, size: int) -> dict:
    posted_at, received_at = _random_timestamps(rng)
    return make_posting(
        posting_id,
        _random_account_id(rng, size),
        posted_at,
        received_at=received_at,
        kind=rng.choice(["deposit", "withdrawal"] * 3 + _OTHER_POSTING_KINDS),
        amount=rng.choice(
            [None, -20, 500, 500.01] + [round(rng.lognormvariate(6, 1), 2)] * 6
        ),
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return _shuffled(rng, rows + rng.choices(rows, k=len(rows) // 5))


def _shuffled(rng: Random, items: list) -> list:
    return rng.sample(items, len(items))
