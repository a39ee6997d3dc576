"""Source table builders for tests. All data here is synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from subtide.sources.schemas import SOURCE_TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SENTENCES = (
    "My credit card was declined for the invoice.",
    "This is not a billing matter",
    "The page FAILS  to\tload with a 502 error",
    "need help, the export has a timeout",
    "help needed on how to configure the report after the crash",
    "I cannot reset password and I'm locked out",
    "no SSO error, login working",
    "Great product, would like a\u00a0darker theme",
    "Café fee\u0301 éfee ﬁnal tax_id",
    "Ошибка bugж \U0001f680bug",
    "See you on Monday",
    "",
    " \r\n",
)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Omitted columns are null; dates and timestamps may be ISO strings."""
    columns = SOURCE_TABLES[table]
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

    def parse_value(name: str, value: object) -> object:
        return (
            parsers[columns[name]](value)
            if columns[name] in parsers and isinstance(value, str)
            else value
        )

    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [
            {name: parse_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def make_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with a source table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table, rows), to_ddl(SOURCE_TABLES[table])
    )


def append_source_file(source: str | Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a source table so running streams never read a partial file."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def make_subscription(
    subscription_id: str,
    account_id: str | None,
    start: str | date | None,
    end: str | date | None = None,
    **overrides,
) -> dict:
    """Build a subscription row, defaulting to a paid Basic plan with an MRR of 100."""
    base_fields = {
        "subscription_id": subscription_id,
        "account_id": account_id,
        "start_date": start,
        "end_date": end,
    }
    return (
        base_fields
        | {"plan_tier": "Basic", "seats": 2, "mrr_amount": 100.0, "is_trial": False}
        | overrides
    )


def generate_skewed_tables(
    seed: int, null_fraction: float = 0.1
) -> dict[str, list[dict]]:
    """Generate random tables with low-cardinality keys and dates, where each hot key covers about a third of the rows."""
    rng = random.Random(seed)
    account_ids = [f"A{i:02d}" for i in range(30)]
    subscription_ids = [f"S{i:03d}" for i in range(300)]
    days = sorted(
        date(2022, 11, 1) + timedelta(days=rng.randrange(850)) for _ in range(14)
    )
    days += [
        date(2023, 4, 30),
        date(2023, 5, 1),
        date(2024, 3, 10),
        date(2024, 7, 2),
        date(2024, 8, 31),
    ]
    days = sorted({*days, date(2024, 9, 30)})

    def sample_nullable(*values: object) -> object:
        return None if rng.random() < null_fraction else rng.choice(values)

    def sample_skewed(values: list) -> object:
        return (
            values[len(values) // 2]
            if rng.random() < 1 / 3
            else sample_nullable(*values)
        )

    def sample_account_id() -> object:
        return sample_skewed([*account_ids[:26], "unknown", "a01"])

    def sample_flags(*names: str) -> dict:
        return {name: sample_nullable(True, False) for name in names}

    def sample_timestamp() -> datetime | None:
        day = sample_skewed(days)
        return day and datetime(
            day.year,
            day.month,
            day.day,
            rng.choice([0, 2, 23]),
            30,
            0,
            rng.choice([0, 999_999]),
        )

    def sample_text() -> str | None:
        return sample_nullable(" ".join(rng.choices(_SENTENCES, k=rng.randrange(1, 4))))

    def generate_subscription(subscription_id: str) -> dict:
        start = sample_skewed(days)
        later_days = [day for day in days if start and day > start]
        mrr = sample_nullable(0.0, -20.0, 19.99, 100.0, 250.5, 0.1)
        return {
            "subscription_id": subscription_id,
            "account_id": sample_account_id(),
            "start_date": start,
            "end_date": sample_nullable(
                *later_days[:1] * 4, *later_days[:3], start, rng.choice(days)
            ),
            "plan_tier": sample_nullable(
                "Basic", "Basic", "Pro", "Pro", "Enterprise", "pro", "Basic "
            ),
            "seats": sample_nullable(1, 3, 12, 0, -1, 25_000),
            "mrr_amount": mrr,
            "arr_amount": sample_nullable(mrr and 12 * mrr, 7.0),
            "is_trial": sample_nullable(True, False, False, False),
            "billing_frequency": sample_nullable("monthly", "annual", "Monthly"),
            **sample_flags(
                "upgrade_flag", "downgrade_flag", "churn_flag", "auto_renew_flag"
            ),
        }

    def generate_update(update_id: int) -> dict:
        subscription_id = (
            sample_skewed([*subscription_ids[::9], "new1", "new2"]) or "new3"
        )
        change = {
            "update_id": update_id,
            "changed_at": datetime(2025, 1, rng.randrange(1, 30, 3)),
            "is_deleted": False,
        }
        return change | (
            {"subscription_id": subscription_id, "is_deleted": True}
            if rng.random() < 0.25
            else generate_subscription(subscription_id)
        )

    accounts = [
        {
            "account_id": account_id,
            "account_name": sample_nullable(
                "Acme", " Acme ", "", 'Say "hi", \\ bye', "NA"
            ),
            "industry": sample_nullable("Retail", "Clinics", "retail"),
            "country": sample_nullable("NA", "DE"),
            "signup_date": sample_nullable(*days),
            "referral_source": sample_nullable("ads", "partner", "event", "Unknown"),
            "plan_tier": sample_nullable("Basic", "Pro", "Enterprise", "Legacy", "pro"),
            "seats": sample_nullable(5, 0, 25_000),
            **sample_flags("is_trial", "churn_flag"),
        }
        for account_id in account_ids
    ]
    churn_events = [
        {
            "churn_event_id": f"C{i:03d}",
            "account_id": sample_account_id(),
            "churn_date": sample_skewed(days[2:]),
            "reason_code": sample_nullable(
                "budget", "support", "pricing", "merger", "Budget"
            ),
            "refund_amount_usd": sample_nullable(0.0, 12.345, -5.0, 99.9),
            "feedback_text": sample_text(),
            **sample_flags(
                "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation"
            ),
        }
        for i in rng.sample(range(90), 90)
    ]
    usage = [
        {
            "usage_id": sample_nullable(*[f"U{i}"] * 9, "reused"),
            "subscription_id": sample_skewed([*subscription_ids, "unknown"]),
            "usage_date": sample_nullable(
                *[
                    day - timedelta(days=rng.choice([0, 1, 30, 31, 60, 61]))
                    for day in days
                ]
            ),
            "feature_name": sample_nullable(
                "boards", "boards", "Boards", "search", "search ", "édition", "export"
            ),
            "usage_count": sample_nullable(1, 5, 0, -1),
            "usage_duration_secs": sample_nullable(30, 610, 0, -1),
            "error_count": sample_nullable(0, 2),
            "is_beta_feature": sample_nullable(*[False] * 60, True),
        }
        for i in range(500)
    ]
    usage += [
        {
            "usage_id": "only",
            "subscription_id": subscription_ids[0],
            "feature_name": "rare",
        }
    ]
    tickets = [
        {
            "ticket_id": f"T{i:03d}",
            "account_id": sample_account_id(),
            "submitted_at": sample_timestamp(),
            "closed_at": sample_timestamp(),
            "resolution_time_hours": sample_nullable(0.5, 26.25, -3.0),
            "priority": sample_nullable("low", "high", "High", "critical"),
            "first_response_time_minutes": sample_nullable(5, 90, 1441),
            "satisfaction_score": sample_nullable(0, 2, 3, 4, 5, 10, None),
            "subject": sample_text(),
            "body": sample_text(),
            **sample_flags("escalation_flag"),
        }
        for i in range(150)
    ]
    updates = [generate_update(i) for i in range(120)]
    tables = {
        "accounts": accounts,
        "subscriptions": [
            generate_subscription(subscription_id)
            for subscription_id in subscription_ids
        ],
        "churn_events": churn_events,
        "feature_usage": usage + rng.choices(usage, k=20) + [usage[3]] * 250,
        "support_tickets": tickets,
        "subscription_updates": updates + rng.choices(updates, k=30),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
