import datetime as dt
import decimal
import os
import tempfile

import pytest

from recurra.sources.schemas import SOURCE_SCHEMAS
from recurra.sources.tables import Tables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD[ HH:MM[:SS]]'."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(value) -> decimal.Decimal:
    return decimal.Decimal(str(value)).quantize(decimal.Decimal("0.01"))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from recurra.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    session = build_session(
        "recurra-tests", master="local[4]", shuffle_partitions=4, conf={"spark.checkpoint.dir": work}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from recurra.session import fresh_run_dir

    return fresh_run_dir(spark, "test")


class Rows:
    """Builds source tables from a few named fields, filling the rest with plain defaults."""

    DEFAULTS = {
        "companies": dict(name="Acme", industry="Software", company_size=10, plan_tier="starter",
                          customer_stage="active", signup_date=d("2025-01-01"), created_at=ts("2025-01-01")),
        "users": dict(email="a@example.com", role="member", first_login_at=None, last_login_at=None,
                      is_active=True, created_at=ts("2025-01-01")),
        "subscriptions": dict(plan_name="starter", mrr_amount=money(99), billing_cycle="monthly", status="active",
                              start_date=d("2025-01-01"), end_date=None, created_at=ts("2025-01-01"),
                              updated_at=ts("2025-01-01")),
        "subscription_events": dict(event_date=d("2025-01-01"), event_type="new_subscription", previous_plan=None,
                                    new_plan="starter", mrr_change=money(0)),
        "product_events": dict(user_id=1, company_id=1, event_name="feature_used", feature_name=None,
                               session_duration=60, device_type="desktop"),
        "support_tickets": dict(user_id=None, subject="help", priority="low", status="open", resolved_at=None),
        "marketing_spend": dict(amount=decimal.Decimal("0.00")),
    }

    def __init__(self, spark):
        self.spark = spark

    def frame(self, table: str, rows: list[dict]):
        schema = SOURCE_SCHEMAS[table]
        out = []
        for i, row in enumerate(rows, start=1):
            full = {schema.fieldNames()[0]: i, **self.DEFAULTS[table], **row}
            if table == "product_events":
                full.setdefault("received_at", full["timestamp"])
            if "mrr_change" in full:
                full["mrr_change"] = money(full["mrr_change"])
            if "mrr_amount" in full:
                full["mrr_amount"] = money(full["mrr_amount"])
            if table == "marketing_spend":
                full["amount"] = decimal.Decimal(str(full["amount"])).quantize(decimal.Decimal("0.01"))
            out.append(tuple(full.get(f) for f in schema.fieldNames()))
        return self.spark.createDataFrame(out, schema)

    def tables(self, **tables: list[dict]) -> Tables:
        frames = {name: self.frame(name, rows) for name, rows in tables.items()}
        for name in SOURCE_SCHEMAS:
            frames.setdefault(name, self.spark.createDataFrame([], SOURCE_SCHEMAS[name]))
        return Tables.from_frames(self.spark, **frames)


@pytest.fixture(scope="session")
def rows(spark):
    return Rows(spark)
