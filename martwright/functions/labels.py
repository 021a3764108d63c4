"""Business labels for customers and sessions, defined as ordered rules where the first match wins."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum lifetime revenue in USD for each loyalty tier.
LOYALTY_TIERS = {"PLATINUM": 10000, "GOLD": 5000, "SILVER": 1000}
DEFAULT_LOYALTY_TIER = "BRONZE"

# Maximum spend quartile (1 is the highest spend) and minimum order count for each customer segment.
SPEND_SEGMENTS = {"VIP": (1, 10), "High Value": (2, 0), "Regular": (4, 5)}
DEFAULT_SPEND_SEGMENT = "Standard"

# Funnel stages, deepest first, with the session metric that must be positive to reach each.
FUNNEL_STAGES = {
    "PURCHASED": "session_revenue",
    "CHECKOUT_DROP": "checkout_events",
    "CART_DROP": "add_to_cart_events",
}
DEFAULT_FUNNEL_STAGE = "BROWSE_ONLY"


def first_matching_label(
    rules: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching (label, condition) rule. A null condition counts as false."""
    case_expr = F.when(F.lit(False), default)
    for label, condition in rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def concat_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Join the names of all matching (name, condition) pairs with commas; return an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions)
    )


def loyalty_tier(revenue_usd: Column) -> Column:
    return first_matching_label(
        (
            (tier, revenue_usd >= min_revenue)
            for tier, min_revenue in LOYALTY_TIERS.items()
        ),
        DEFAULT_LOYALTY_TIER,
    )


def spend_segment(quartile: Column, order_count: Column) -> Column:
    rules = (
        (name, (quartile <= max_quartile) & (order_count >= min_orders))
        for name, (max_quartile, min_orders) in SPEND_SEGMENTS.items()
    )
    return first_matching_label(rules, DEFAULT_SPEND_SEGMENT)


def funnel_stage() -> Column:
    """Return the deepest funnel stage reached, based on the row's session metric columns."""
    return first_matching_label(
        ((stage, F.col(metric) > 0) for stage, metric in FUNNEL_STAGES.items()),
        DEFAULT_FUNNEL_STAGE,
    )
