"""Generate a synthetic warehouse of edge cases that satisfies only the data contracts the jobs may rely on."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INTEGER = pa.int64()
TEXT = pa.string()
FLAG = pa.bool_()
REAL = pa.float64()
DAY = pa.date32()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)
DELIVERED_STRUCT = pa.struct([("delivered", INTEGER)])

# Dates on and adjacent to the boundaries defined by the default report settings.
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        *(
            "2025-09-30",
            "2025-10-01",
            "2025-11-30",
            "2025-12-01",
            "2025-12-31",
            "2026-01-01",
            "2026-01-31",
        ),
        *(
            "2026-02-01",
            "2026-03-08",
            "2026-04-21",
            "2026-04-22",
            "2026-04-25",
            "2026-04-26",
            "2026-05-03",
        ),
    )
]
BLANK_STRINGS = [None, "", " ", "\t", "\u00a0", "\u3000\n"]
# Deliberately malformed numbers and synthetic free-text values.
INVALID_NUMBERS = [
    "n/a",
    "nan",
    "inf",
    "1d",
    "1_000",
    "1,250",
    "0x1p3",
    "1e999",
    "1 2",
    "-",
    ".",
    "١",
]
EDGE_CASE_STRINGS = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "cr\rcr",
    " padded ",
    "#1",
    "🙂",
    "é",
    "e\u0301",
]
# Fragments concatenated to generate synthetic, mostly invalid SQL.
SQL_FRAGMENTS = [
    *(
        "select *",
        "SELECT\u00a0*",
        "select",
        "*",
        "from a, b",
        "FROM é ,配",
        "from a x, b",
        "from",
        "where",
        "limit",
    ),
    *(
        "order by",
        "order",
        "by",
        "or",
        "or or OR",
        "upper (",
        "date(",
        "update(",
        "rate_limit",
        "éfrom",
        "𠀀from t",
    ),
    *("(", "((", ")", ")))", ";", "\n", "\r", "\r\n", "'", "--"),
]


class RandomValueGenerator(random.Random):
    """Generate random column values, about 10% of which are null."""

    def __init__(self, seed: int, users: int) -> None:
        super().__init__(seed)
        self.users = users

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def user(self) -> int | None:
        return (
            1 if self.random() < 1 / 3 else self.maybe(self.randint(-2, self.users + 2))
        )

    def day(self) -> date | None:
        return self.pick(
            self.choice(BOUNDARY_DATES),
            date(2025, 11, 1) + timedelta(days=self.randrange(180)),
        )

    def moment(self) -> datetime | None:
        day = self.day()
        offset = self.choice([0, 2.5 * 3600, 86399.999999, self.randrange(86400)])
        return day and datetime(day.year, day.month, day.day) + timedelta(
            seconds=offset
        )

    def money(self) -> Decimal | None:
        return self.pick(
            *map(Decimal, (-1, -50, 0, 56, 63, 70, 200)),
            Decimal(self.randrange(15000)) / 100,
        )

    def count(self) -> int | None:
        return self.pick(-3, 0, 1, 5, 40)

    def cell(self, number: float) -> str | None:
        formatted = self.choice(
            ["{}", "{}", "{}", " {}\t", "\u00a0{}", "{:+}", "{:e}", "{}\n"]
        ).format(number)
        return self.choices(
            [formatted, self.choice(BLANK_STRINGS), self.choice(INVALID_NUMBERS)],
            [30, 1, 1],
        )[0]


def write_edge_case_warehouse(folder: Path, seed: int, size: int) -> str:
    """Write all tables as Parquet for about ``size`` users and return the directory path."""
    rng = RandomValueGenerator(seed, size)

    def write(
        table_name: str,
        num_rows: int,
        spec: dict,
        key: str | None = None,
        repeats: bool = True,
    ) -> None:
        records = [
            {column: generate() for column, (_, generate) in spec.items()}
            for _ in range(num_rows)
        ]
        fields = [(column, data_type) for column, (data_type, _) in spec.items()]
        if key:
            records = [
                {key: pk} | record
                for pk, record in zip(
                    rng.sample(range(-2, num_rows), num_rows), records
                )
            ]
            fields.insert(0, (key, INTEGER))
        if repeats and records:
            records += rng.choices(records, k=num_rows // 4) + records[:1] * (
                num_rows // 2
            )
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            folder / f"{table_name}.parquet",
        )

    user_id_spec = {"user_id": (INTEGER, rng.user)}
    write("users", size, _users_spec(rng), key="user_id", repeats=False)
    write("connections", size * 4, user_id_spec | _connections_spec(rng))
    write("user_week", size * 15, user_id_spec | _user_week_spec(rng))
    write("user_month", size * 8, user_id_spec | _user_month_spec(rng))
    write("purchases", size * 8, user_id_spec | _purchases_spec(rng), key="order_id")
    write("feature_actions", size * 4, user_id_spec | _feature_actions_spec(rng))
    write("message_sends", size * 10, user_id_spec | _message_sends_spec(rng))
    write(
        "churn",
        size // 2,
        user_id_spec
        | {
            "churned_on": (DAY, rng.day),
            "reason": (TEXT, lambda: rng.pick(*EDGE_CASE_STRINGS)),
        },
    )
    write("events", size * 5, user_id_spec | _events_spec(rng), key="event_id")
    write(
        "account_export",
        size * 7,
        _account_export_spec(rng),
        key="row_id",
        repeats=False,
    )
    write(
        "kpi_definitions", size, _kpi_definitions_spec(rng), key="kpi_id", repeats=False
    )
    write(
        "experiment_runs",
        size * 2,
        _experiment_runs_spec(rng),
        key="run_id",
        repeats=False,
    )
    write("query_log", size * 8, _query_log_spec(rng), key="query_id")
    return str(folder)


def _users_spec(rng: RandomValueGenerator) -> dict:
    return {
        "signed_up_at": (TIME, rng.moment),
        "primary_plan_type": (
            TEXT,
            lambda: rng.pick("free", "free", "free", "Free", "monthly", "prepaid", ""),
        ),
        "signup_source": (TEXT, lambda: rng.pick("ads", "Ads", "search", "")),
        "marketing_spend": (MONEY, rng.money),
    }


def _connections_spec(rng: RandomValueGenerator) -> dict:
    return {
        "name": (
            TEXT,
            lambda: rng.pick(
                "alpha", "Alpha", "beta", "BETA", "alpha ", "gamma", "all"
            ),
        ),
        "type": (
            TEXT,
            lambda: rng.pick("oauth2", "oauth2", "oauth2", "oauth2", "OAuth2"),
        ),
        "created_at": (TIME, rng.moment),
        "user_created_at": (TIME, rng.moment),
        "is_deleted": (FLAG, lambda: rng.pick(True, False)),
        "deleted_at": (TIME, rng.moment),
    }


def _user_week_spec(rng: RandomValueGenerator) -> dict:
    def generate_week() -> date | None:
        sunday = date(2026, 4, 26) - timedelta(
            weeks=rng.choice([0, rng.randrange(30), rng.randrange(30)])
        )
        return rng.pick(sunday, sunday, sunday, sunday + timedelta(days=1))

    return {
        "week": (DAY, generate_week),
        "wau": (FLAG, lambda: rng.pick(True, False)),
        "loaded_on": (DAY, lambda: rng.choice(BOUNDARY_DATES)),
    }


def _user_month_spec(rng: RandomValueGenerator) -> dict:
    months = (
        [date(2026, 4, 1)] * 3
        + [date(2026, 1, 1)] * 3
        + [date(2025, 10, 1), date(2026, 3, 31), date(2026, 4, 2)]
    )
    return {
        "month": (DAY, lambda: rng.pick(*months)),
        "monthly_plan": (
            TEXT,
            lambda: rng.pick(
                "standard", "standard", "premium", "Premium", "free", "", None
            ),
        ),
        "treated": (FLAG, lambda: rng.pick(True, False)),
        "feature_eligible": (FLAG, lambda: rng.pick(True, False)),
        "industry": (TEXT, lambda: rng.pick("retail", "Retail", "arts", "", " ")),
        "ecomm_level": (TEXT, lambda: rng.pick("pro", "", " ", None)),
        "is_high_value": (FLAG, lambda: rng.pick(True, False)),
        "country": (
            TEXT,
            lambda: rng.pick(
                "NA", "", *(f"{rng.choice('AZaÉ🙂ｚ')}{digit}" for digit in range(8))
            ),
        ),
        "language": (TEXT, lambda: rng.pick("en", "EN", "de", "")),
        "subscription_status": (
            TEXT,
            lambda: rng.pick("active", "active", "Active", "paused"),
        ),
        "subscription_amount": (MONEY, rng.money),
    }


def _purchases_spec(rng: RandomValueGenerator) -> dict:
    return {
        "ordered_at": (TIME, rng.moment),
        "amount": (MONEY, rng.money),
        "new_conversion": (FLAG, lambda: rng.pick(True, False, False, False)),
        "days_from_signup_to_order": (INTEGER, rng.count),
    }


def _feature_actions_spec(rng: RandomValueGenerator) -> dict:
    return {
        "action_date": (DAY, rng.day),
        "action_type": (
            TEXT,
            lambda: rng.pick(
                "segment_create", "saved_segment_use", "Segment_Preview", "tag_add"
            ),
        ),
        "all_action_count": (INTEGER, rng.count),
    }


def _message_sends_spec(rng: RandomValueGenerator) -> dict:
    def generate_delivery() -> dict | None:
        return rng.maybe({"delivered": rng.count()})

    count_fields = ("attempted", "delivered", "opened")
    return {
        "send_date": (DAY, rng.day),
        "product": (
            TEXT,
            lambda: rng.choice(
                ["email"] * 3 + ["automation", "sms", "txn", "chat", "Email"]
            ),
        ),
        "campaign_id": (INTEGER, rng.count),
        "sends": (
            pa.struct(dict.fromkeys(count_fields, INTEGER)),
            lambda: rng.maybe({key: rng.count() for key in count_fields}),
        ),
        "metrics": (
            pa.struct({"message": pa.struct({"outbound": DELIVERED_STRUCT})}),
            lambda: rng.maybe(
                {"message": rng.maybe({"outbound": generate_delivery()})}
            ),
        ),
        "sent": (INTEGER, rng.count),
        "is_chat": (FLAG, lambda: rng.pick(True, False)),
        "delivery": (DELIVERED_STRUCT, generate_delivery),
        "loaded_on": (DAY, lambda: rng.choice(BOUNDARY_DATES)),
    }


def _events_spec(rng: RandomValueGenerator) -> dict:
    return {
        "ts": (TIME, rng.moment),
        "event_type": (TEXT, lambda: rng.pick("view", "purchase", "Purchase")),
    }


def _account_export_spec(rng: RandomValueGenerator) -> dict:
    def make_text_sampler(*values):
        return lambda: rng.choice([*values, *values, rng.choice(BLANK_STRINGS)])

    def make_int_sampler(low: int, high: int):
        return lambda: rng.cell(rng.randint(low, high))

    def make_lognormal_sampler(scale: float):
        return lambda: rng.cell(round(rng.lognormvariate(0, 1) * scale - 1, 2))

    generators = {
        "account_ref": lambda: f"ref-{rng.getrandbits(60)}",
        "signup_date": lambda: str(rng.day()),
        "region": make_text_sampler(
            "north", "North", "north ", "Unknown", "île", "i\u0302le"
        ),
        "plan_tier": make_text_sampler("free", "standard", "premium"),
        "postal_code": lambda: rng.pick(
            "10115", "10117", "10119", "QX-1", f"Z{rng.randrange(999)}"
        ),
        "seats": make_int_sampler(1, 9),
        "contacts": make_lognormal_sampler(900),
        "logins_30d": make_int_sampler(0, 30),
        "tickets": make_int_sampler(2, 2),
        "tenure_months": make_int_sampler(0, 40),
        "open_rate": make_lognormal_sampler(1),
        "nps": lambda: rng.choice(
            [rng.choice(BLANK_STRINGS), "", rng.cell(rng.randint(0, 10))]
        ),
        "balance": make_int_sampler(-90, 90),
        "discount_pct": make_text_sampler("0", "-0", "5", "5.", ".5"),
        "spend_before": make_lognormal_sampler(50),
        "spend_after": make_lognormal_sampler(50),
        "spend_estimate": make_int_sampler(0, 100),
        "experiment": lambda: make_text_sampler(
            "big", "big", "Big ", f"pilot_{rng.randrange(25)}"
        )(),
        "arm": make_text_sampler(
            "control", "control", "treatment", "treatment", "holdout", "Control"
        ),
        "lead_score": lambda: rng.cell(rng.randint(0, 10) / 10),
        "converted": lambda: rng.cell(rng.choice([0, 0, -0.0, 1, 1.0, 2])),
        "churned": make_int_sampler(0, 1),
        "format_version": lambda: "3",
        "fax": lambda: rng.choice(BLANK_STRINGS),
        "notes": make_text_sampler(*EDGE_CASE_STRINGS),
    }
    return {name: (TEXT, generate) for name, generate in generators.items()}


def _kpi_definitions_spec(rng: RandomValueGenerator) -> dict:
    columns = ["seats", "seats", "balance", "nps", "fax", "region", "Seats", "x.y"]
    aggregations = (
        "sum",
        "mean",
        "average",
        "count",
        "count_distinct",
        "min",
        "max",
        "median",
        "SUM",
        "",
    )
    return {
        "name": (TEXT, lambda: rng.choice(EDGE_CASE_STRINGS)),
        "column_name": (TEXT, lambda: rng.choice(columns)),
        "aggregation": (TEXT, lambda: rng.pick(*aggregations)),
        "target": (REAL, lambda: rng.pick(0, 5, 5.5, 10, -95)),
        "warning_pct": (REAL, lambda: rng.pick(0, 0.7, 0.95, None)),
        "critical_pct": (REAL, lambda: rng.pick(0.5, 0.9, None)),
        "higher_is_better": (FLAG, lambda: rng.pick(True, False)),
    }


def _experiment_runs_spec(rng: RandomValueGenerator) -> dict:
    def make_map_sampler(keys: list[str], *values):
        return lambda: rng.maybe(
            [
                (key, rng.pick(*values))
                for key in rng.sample(keys, rng.randint(0, len(keys)))
            ]
        )

    return {
        "name": (
            TEXT,
            lambda: rng.choice(
                ["sweep", "sweep", "Sweep", "", f"lone_{rng.randrange(20)}"]
            ),
        ),
        "logged_at": (TIME, lambda: datetime(2026, 1, 1)),
        "parameters": (
            pa.map_(TEXT, TEXT),
            make_map_sampler(["rate", "Rate", "f1", ""], "0.1", "", "[1, 2]"),
        ),
        "metrics": (
            pa.map_(TEXT, REAL),
            make_map_sampler(
                ["f1", "F1", "auc"], 0.5, 0.75, -1, float("nan"), float("inf")
            ),
        ),
        "tags": (
            pa.list_(TEXT),
            lambda: rng.maybe(
                [rng.pick("a", "A", "") for _ in range(rng.randrange(4))]
            ),
        ),
        "notes": (TEXT, lambda: rng.pick(*EDGE_CASE_STRINGS)),
    }


def _query_log_spec(rng: RandomValueGenerator) -> dict:
    def generate_sql() -> str | None:
        fragments = rng.choices(SQL_FRAGMENTS, k=rng.randrange(14))
        return rng.maybe(
            "".join(
                fragment + rng.choice([" ", " ", " ", ""]) for fragment in fragments
            )
        )

    return {"submitted_at": (TIME, rng.moment), "sql_text": (TEXT, generate_sql)}
