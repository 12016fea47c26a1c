"""Rule checks over the source tables: keys, references, value lists, subscription rules.

Reference checks reduce the fact table to one row per referenced key (with its
row count) before the anti join, so the join sees at most one row per company or
user no matter how the usage log is skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions import rules
from recurra.sources.schemas import PRIMARY_KEYS
from recurra.sources.tables import Tables

# (table, column, allowed values) of every value-list rule.
DOMAIN_RULES = [
    ("companies", "plan_tier", rules.PLANS),
    ("companies", "customer_stage", rules.CUSTOMER_STAGES),
    ("subscriptions", "billing_cycle", rules.BILLING_CYCLES),
    ("subscriptions", "status", rules.SUBSCRIPTION_STATUSES),
    ("subscription_events", "event_type", rules.LEDGER_EVENT_TYPES),
    ("product_events", "device_type", rules.DEVICE_TYPES),
    ("support_tickets", "priority", rules.TICKET_PRIORITIES),
    ("support_tickets", "status", rules.TICKET_STATUSES),
]
COMPANY_REFERENCES = ["users", "subscriptions", "subscription_events", "product_events", "support_tickets"]
USER_REFERENCES = ["product_events", "support_tickets"]


def _row(table: str, rule: str, count_col) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), count_col.cast("bigint").alias("violations")]


def _orphans(keyed: DataFrame, col: str, parent: DataFrame, parent_key: str, skip_null: bool) -> DataFrame:
    """Rows whose ``col`` has no parent, from a frame of (col, n) row counts."""
    counts = keyed.groupBy(col).agg(F.sum("n").alias("n"))
    parents = parent.select(F.col(parent_key).alias(col))
    missing = counts.join(parents, col, "left_anti")
    # NULL references are left out after the anti join, not before: a filter here
    # would be pushed below the shared (company_id, user_id) reduction and split it.
    n = F.when(F.col(col).isNotNull(), F.col("n")) if skip_null else F.col("n")
    return missing.agg(F.coalesce(F.sum(n), F.lit(0)).alias("v"))


def constraint_violations(tables: Tables) -> DataFrame:
    """One row per (table_name, rule) with the number of violating rows, zeros included.

    Each table is read at most twice, each time for only the columns a check
    needs: one aggregate counts rows, distinct keys and every value-list breach;
    one reduction to (company_id, user_id) row counts serves both reference
    checks, so the anti joins see one row per referenced key.
    """
    parts: list[DataFrame] = []
    for table, key in PRIMARY_KEYS.items():
        df = tables.get(table)
        rules_here = [(col, allowed) for t, col, allowed in DOMAIN_RULES if t == table]
        counters = [F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")]
        counters += [
            F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(allowed)).alias(f"domain_{col}")
            for col, allowed in rules_here
        ]
        if table == "subscriptions":
            counters += [
                F.count_if((F.col("status") == "canceled") & F.col("end_date").isNull()).alias("canceled_without_end_date"),
                F.count_distinct("company_id").alias("companies"),
            ]
        stats = df.agg(*counters)
        rows = [F.array(F.struct(*_row(table, "primary_key", F.col("rows") - F.col("keys"))))]
        rows += [F.array(F.struct(*_row(table, f"domain_{col}", F.col(f"domain_{col}")))) for col, _ in rules_here]
        if table == "subscriptions":
            rows.append(F.array(F.struct(*_row(table, "canceled_without_end_date", F.col("canceled_without_end_date")))))
            rows.append(F.array(F.struct(*_row(table, "extra_subscriptions", F.col("rows") - F.col("companies")))))
        parts.append(stats.select(F.inline(F.concat(*rows))))
        refs = [c for c in ("company_id", "user_id") if (table in COMPANY_REFERENCES and c == "company_id")
                or (table in USER_REFERENCES and c == "user_id")]
        if refs:
            keyed = df.groupBy(*refs).agg(F.count(F.lit(1)).alias("n"))
            if "company_id" in refs:
                missing = _orphans(keyed, "company_id", tables.companies, "id", skip_null=False)
                parts.append(missing.select(*_row(table, "fk_company", F.col("v"))))
            if "user_id" in refs:
                missing = _orphans(keyed, "user_id", tables.users, "id", skip_null=True)
                parts.append(missing.select(*_row(table, "fk_user", F.col("v"))))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "rule")
