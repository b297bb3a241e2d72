"""Small test tables. All users, transactions, verdicts and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.declared import TABLE_SPECS
from riskloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# This local time does not exist in New York because it falls in the daylight saving time gap.
DST_GAP_TIMESTAMP = datetime(2018, 3, 11, 2, 30)
SIGN_UP_TIMESTAMP = datetime(2018, 3, 10, 3)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.replace("`", "").split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as three Parquet files.

    Rows with the same ``file_id`` go to the same file. Omitted tables are written empty.
    """
    for name in SCHEMAS:
        for part in range(3):
            indexed_rows = enumerate(tables.get(name, []))
            rows = [row for i, row in indexed_rows if row.get("file_id", i) % 3 == part]
            write_rows(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet", name, rows
            )
    return str(data_dir)


def uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def transaction(transaction_no: int, user_no: int = 1, **overrides) -> dict:
    return {
        "id": uuid(transaction_no),
        "currency": "AAA",
        "amount": 250,
        "state": "SETTLED",
        "created_date": DST_GAP_TIMESTAMP,
        "merchant_category": "cafe",
        "merchant_country": "XAA",
        "entry_method": "chip",
        "user_id": uuid(user_no),
        "type": "PURCHASE",
        "source": "TILL",
        "amount_usd": 700,
    } | overrides


def user(user_no: int, **overrides) -> dict:
    return {
        "id": uuid(user_no),
        "has_email": True,
        "phone_country": "xa||xb",
        "is_fraudster": False,
        "terms_version": date(2018, 1, 1),
        "created_date": SIGN_UP_TIMESTAMP,
        "state": "OPEN",
        "country": "xa",
        "birth_year": 1971,
        "kyc": "verified",
        "failed_sign_in_attempts": 0,
    } | overrides


def event(
    event_id: int, minute: int, transaction_no: int, user_no: int = 1, **overrides
) -> dict:
    received_at = datetime(2019, 12, 1) + timedelta(minutes=minute)
    metadata = {"event_id": event_id, "received_at": received_at}
    return transaction(transaction_no, user_no, **overrides) | metadata


def make_score_row(
    transaction_no: int, user_no: int, score: float | None, model="m", hour=0
) -> dict:
    return {
        "transaction_id": uuid(transaction_no),
        "model_name": model,
        "user_id": uuid(user_no),
        "score": score,
        "scored_at": DST_GAP_TIMESTAMP + timedelta(hours=hour),
    }


def review(
    review_id: int, transaction_no: int, verdict: str | None, hour: int = 0
) -> dict:
    return {
        "review_id": review_id,
        "transaction_id": uuid(transaction_no),
        "agent": None,
        "verdict": verdict,
        "reviewed_at": DST_GAP_TIMESTAMP + timedelta(hours=hour),
    }


def make_fraudster_rows(*user_numbers: int | None) -> list[dict]:
    return [
        {"user_id": None if user_no is None else uuid(user_no)}
        for user_no in user_numbers
    ]


def header(table: str) -> str:
    return ",".join(TABLE_SPECS[table].names).upper()


def csv_line(table: str, row: dict) -> str:
    """Format a row as a CSV line in schema order, without quoting or validation."""
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in TABLE_SPECS[table].names
    )


def delivery(
    table: str, file_id: int, *lines: str | dict, head: str | None = None
) -> list[dict]:
    raw_lines = [header(table) if head is None else head]
    raw_lines += [
        csv_line(table, line) if isinstance(line, dict) else line for line in lines
    ]
    return [
        {"table_name": table, "file_id": file_id, "line_no": line_no, "line": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]


CURRENCIES = [
    {"ccy": "AAA", "exponent": 2, "is_crypto": False},
    {"ccy": "BBB", "exponent": 0, "is_crypto": False},
    {"ccy": "CCC", "exponent": None, "is_crypto": True},
]

COUNTRIES = [
    dict(zip(TABLE_SPECS["countries"].names, row))
    for row in [
        ("XA", "Ørland", "XAA", 4, 93),
        ("XA", "Ørland", "XAA", 4, 93),
        ("xb", "Zeta, Republic of", "xbb", 93, 1),
        ("XB", "beta", None, None, 1),
        ("NA", 'The "North"', "NAN", 7, None),
        ("XN", None, "XNN", 8, 9),
        (None, "Nowhere", None, None, 4),
    ]
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with ties, duplicates, nulls and boundary values. User 1 is the hot key."""
    rng = random.Random(5)
    choice = rng.choice
    known_codes = ["XAA", "xa", "XB", "xbb", "NA", "nan"]

    def make_random_transaction(transaction_no: int) -> dict:
        offset_hours = choice([0, 0, 1, -1, 24, 168, 169, -25, rng.randrange(9000)])
        jitter_us = choice([0, 0, 1, -1])
        return transaction(
            transaction_no,
            choice([1, rng.randrange(1, 24)]),
            currency=choice(["AAA"] * 5 + ["BBB", "CCC", "aaa", "AA "]),
            amount=rng.randrange(-500, 10**6),
            state=choice(["SETTLED", "DECLINED", "declined", "DECLINED "]),
            created_date=DST_GAP_TIMESTAMP
            + timedelta(hours=offset_hours, microseconds=jitter_us),
            merchant_category=choice(["café", "CAFÉ", "", None, "食料品"]),
            merchant_country=choice(
                known_codes * 2 + ["XNN", "4", "93", "1", "04", None]
            ),
            type=choice(["PURCHASE", "purchase", "WIRE"]),
            amount_usd=choice(
                [0, -5, 499, 500, 510, 511, 1500, 1501, 10**12, rng.randrange(2000)]
            ),
        )

    transactions = [
        make_random_transaction(transaction_no) for transaction_no in range(1000, 1500)
    ]
    transactions += [
        transaction(1500, 30),
        transaction(1501, 31),
        transaction(1502, 31),
    ]
    nullable_columns = [
        "phone_country",
        "country",
        "birth_year",
        "kyc",
        "failed_sign_in_attempts",
    ]
    users = [
        user(
            user_no,
            has_email=user_no % 3 > 0,
            is_fraudster=user_no in (2, 5, 26),
            state=["dormant", "OPEN", "locked", "LOCKED "][user_no % 4],
            country=choice(["xa", "XB", "NA"]),
            birth_year=1950 + user_no,
            terms_version=choice([None, date(2018, 5, 25)]),
        )
        | ({nullable_columns[user_no - 15]: None} if 15 <= user_no < 20 else {})
        for user_no in [*range(1, 22), 25, 26]
    ]

    events = []
    for event_id in range(200):
        row = make_random_transaction(choice([1000, 1500, rng.randrange(1450, 1560)]))
        if rng.random() < 0.2:
            row[choice(list(row))] = None
        events += [event(event_id, rng.randrange(5), 0) | row] * choice([1, 1, 2])
    events += [event(200, 9, 1600, 31)] * 60

    scores = []
    for row in [*transactions[:300], transaction(9000, 40)]:
        transaction_no, user_no = int(row["id"][-12:]), int(row["user_id"][-12:])
        model_scores = {
            "tenths": choice(
                [rng.randrange(11) / 10] * 6 + [None, -1.0, 1.5, float("nan")]
            ),
            "Smooth": 0.5 + rng.uniform(-1e-9, 1e-9),
            "quiet": None if user_no in (2, 3, 4, 23) else 0.1,
        }
        for model in rng.sample(sorted(model_scores), choice([1, 2, 3])):
            hour = choice([0, 0, 5, 900])
            scores += [
                make_score_row(
                    transaction_no, user_no, model_scores[model], model, hour
                )
            ] * choice([1, 2])

    verdicts = ["fraud", " FRAUD ", "genuine", "Genuine ", "unsure", "\tfraud", None]
    reviews = []
    for review_id in range(150):
        transaction_no = choice(
            [1001, rng.randrange(990, 1120), rng.randrange(990, 1120)]
        )
        reviews += [
            review(review_id, transaction_no, choice(verdicts), choice([0, 0, 4000]))
        ] * choice([1, 2])

    return {
        "bank_transactions": transactions,
        "users": users,
        "fraudsters": make_fraudster_rows(2, 2, 3, 4, 23, 50, None),
        "currency_details": CURRENCIES,
        "countries": COUNTRIES,
        "csv_lines": make_edge_case_deliveries(users),
        "incoming_transactions": rng.sample(events, len(events)),
        "score_log": rng.sample(scores, len(scores)),
        "reviews": rng.sample(reviews, len(reviews)),
    }


def make_edge_case_deliveries(users: list[dict]) -> list[dict]:
    """Build CSV deliveries with overlapping keys, duplicates and violations of every rule."""
    transactions_table = "bank_transactions"
    # Synthetic malformed and boundary values.
    edge_values = {
        "amount": [
            "1.0",
            " 1",
            "+007",
            "9223372036854775808",
            "-9223372036854775808",
            "١",
            '""',
        ],
        "currency": ["AAA  ", "AAAA", "   ", " AAA"],
        "created_date": [
            "2019-02-29 00:00:00",
            "2019-01-01 24:00:00",
            "2019-01-01T10:00:00",
            "2019-01-01 10:00:00.1234567",
            "2019-01-01 10:00:00.5",
            "2019-01-01",
        ],
        "merchant_category": [
            '"a, ""b"""',
            'a"b',
            '"a"b',
            '"open',
            "NA",
            "x" * 101,
            "a\rb",
        ],
        "entry_method": ["😀😀😀😀", "chips"],
        "user_id": [uuid(1).upper(), uuid(1)[:-1], uuid(1).replace("-", "")],
        "amount_usd": ["7\r", "7,8"],
    }
    overrides = [
        {column: value} for column, values in edge_values.items() for value in values
    ]
    edge_rows = [
        transaction(3000 + i, **override) for i, override in enumerate(overrides)
    ]
    renumbered = [
        line | {"line_no": 5 * line["line_no"]}
        for line in delivery(
            transactions_table, 15, transaction(2900), transaction(2901)
        )
    ]
    files = [
        delivery(
            transactions_table,
            1,
            transaction(2000),
            "",
            transaction(2001),
            transaction(1000),
        ),
        delivery(transactions_table, 2, transaction(2001, amount=1), transaction(2002)),
        delivery(transactions_table, 3, transaction(2002, amount=2), transaction(2003)),
        delivery(
            transactions_table,
            4,
            transaction(2003, id=uuid(2003).upper()),
            transaction(2004),
        ),
        delivery(transactions_table, 5, *[transaction(2005)] * 70),
        delivery(
            transactions_table,
            6,
            *edge_rows,
            header(transactions_table),
            transaction(2000, state="", amount="x"),
        ),
        delivery(
            transactions_table,
            7,
            *(transaction(transaction_no) for transaction_no in range(3000, 3080)),
        ),
        delivery(transactions_table, 8),
        delivery(
            transactions_table,
            9,
            transaction(2100),
            head=header(transactions_table).lower(),
        ),
        delivery(
            transactions_table,
            10,
            transaction(2101),
            head='"' + header(transactions_table),
        ),
        delivery(transactions_table, 11, transaction(2102), head=""),
        delivery(
            transactions_table,
            12,
            transaction(2103),
            head="\N{BYTE ORDER MARK}" + header(transactions_table),
        ),
        renumbered,
        delivery("users", 20, users[0], users[1] | {"kyc": None}, user(22), user(15)),
        delivery(
            "users", 21, user(22, has_email="T"), user(22, has_email="0", country="NA")
        ),
        delivery(
            "users", 22, user(3, has_email="yes"), user(4, birth_year=2**31), user(60)
        ),
        delivery("users", 23, user(5, terms_version="2019-2-1")),
        delivery("users", 24, user(6, terms_version="2020-02-29")),
        delivery("fraudsters", 30, uuid(1), uuid(1), '""', ""),
        delivery(
            "fraudsters", 31, f"x,{uuid(2)},y", ",,", head='NOTE,"USER_ID",USER_ID'
        ),
        delivery(
            "currency_details",
            40,
            "false,AAA,2",
            "1,aaa,",
            head="IS_CRYPTO,CCY,EXPONENT",
        ),
        delivery(
            "countries",
            50,
            'NA,"North, ""Upper""",NAN,007,',
            "XA,Ørland,XAA,4,93",
            ",,,,",
        ),
        delivery("countries", 51, 'XL,"' + 'long ""text"" ' * 4000 + '",XLL,1,1'),
        delivery("unknown_table", 60, "1,2", head="A,B"),
    ]
    return [line for lines in files for line in lines]
