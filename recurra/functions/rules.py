"""Rule tables: value domains, weights, scores, labels and action topics.

These values define the metrics; changing one changes results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value lists of the source schema, in their declared order.
PLANS = ["free", "starter", "professional", "enterprise"]
CUSTOMER_STAGES = ["trial", "onboarding", "active", "growing", "power_user", "at_risk", "churned"]
BILLING_CYCLES = ["monthly", "annual"]
SUBSCRIPTION_STATUSES = ["active", "canceled", "trialing", "past_due"]
LEDGER_EVENT_TYPES = ["new_subscription", "upgrade", "downgrade", "cancellation", "renewal"]
DEVICE_TYPES = ["desktop", "mobile", "tablet"]
TICKET_PRIORITIES = ["low", "medium", "high", "urgent"]
TICKET_STATUSES = ["open", "closed", "pending"]
PREDICTION_TYPES = ["churn_probability", "segment"]

# Support penalty per ticket priority; other priorities weigh 0.
PRIORITY_WEIGHTS = {"low": 1, "medium": 2, "high": 3, "urgent": 5}

# Revenue sub-score per current plan; other plans score 0, halved when past due.
PLAN_SCORES = {"free": 5.0, "starter": 12.0, "professional": 18.0, "enterprise": 25.0}

# Model features in their fixed order: five scores, then tenure and recency.
SCORE_FEATURES = ["usage_score", "adoption_score", "support_score", "revenue_score", "seat_penetration_score"]
MODEL_FEATURES = SCORE_FEATURES + ["tenure_days", "recency_days"]
HEALTH_SUBSCORES = ["usage_score", "adoption_score", "support_score", "revenue_score"]

# Segment driver labels, one per score feature, in feature order.
SEGMENT_DRIVER_LABELS = [
    "High Product Usage",
    "Strong Feature Adoption",
    "Low Support Burden",
    "High Plan Value",
    "Deep Organizational Adoption",
]

# Churn driver labels, one per model feature, in feature order.
CHURN_DRIVER_LABELS = [
    "Low Product Usage",
    "Weak Feature Adoption",
    "Elevated Support Activity",
    "Low Plan Value",
    "Low Organizational Adoption",
    "Short Tenure",
    "Inactive Recently",
]

# Action topic per weakest health sub-score, in sub-score order.
HEALTH_TOPICS = ["reengage", "feature_training", "support_checkin", "renewal_review"]

# Action topic per churn driver label; unknown drivers get the fallback topic.
CHURN_TOPICS = {
    "Low Product Usage": "reengage",
    "Weak Feature Adoption": "feature_training",
    "Elevated Support Activity": "support_checkin",
    "Low Plan Value": "renewal_review",
    "Low Organizational Adoption": "team_rollout",
    "Short Tenure": "onboarding",
    "Inactive Recently": "outreach",
}
CHURN_FALLBACK_TOPIC = "account_review"

# Persona names, in summary order.
PERSONAS = ["Power Users", "Expansion Opportunity", "High Value, Low Engagement", "At Risk"]

# Funnel stages in cascade order.
FUNNEL_STAGES = ["signup", "first_login", "first_feature_usage", "product_adoption", "paid_conversion"]

# Readable text for the action codes.
ACTION_TEXT = {
    "maintain": "Maintain the relationship",
    "upgrade_discussion": "Discuss an upgrade",
    "reengage": "Re-engage inactive users",
    "feature_training": "Offer feature training",
    "support_checkin": "Check in on support issues",
    "renewal_review": "Review the renewal and plan",
    "team_rollout": "Help roll out to more of the team",
    "onboarding": "Strengthen onboarding",
    "outreach": "Reach out to the account",
    "account_review": "Review the account",
}


def literal_map(mapping: dict) -> Column:
    """A literal ``map`` column built from a Python dict."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """``mapping[key]`` with a default for keys outside the table (NULL keys included)."""
    found = F.try_element_at(literal_map(mapping), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def next_step(code: Column) -> Column:
    """What an action code asks for, as a sentence; urgent codes say so."""
    sentences = {code: f"{text}." for code, text in ACTION_TEXT.items()}
    urgent = {f"urgent_{code}": f"This week: {text[0].lower()}{text[1:]}." for code, text in ACTION_TEXT.items()}
    return lookup(sentences | urgent, code)
