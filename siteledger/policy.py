"""Business parameters for the procurement rules: dates, thresholds and weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import NamedTuple

# Default dates for the latest report, the period close and the train/test split.
REPORTING_DATE = date(2025, 4, 30)
CLOSING_DATE = date(2025, 6, 30)
TRAINING_CUTOFF = date(2025, 1, 1)


class Weights(NamedTuple):
    """Component weights of a vendor's composite score, in summation order.

    ``track_record`` is also based on deliveries, so delivery has a total weight of 35% by default.
    """

    price: float = 0.30
    delivery: float = 0.25
    quality: float = 0.20
    responsiveness: float = 0.10
    track_record: float = 0.10
    tax_standing: float = 0.05


class Targets(NamedTuple):
    """Company KPI targets. Alert and amendment targets are upper limits; spend has no target."""

    on_time_pct: float = 90
    overall_saving_pct: float = 20
    total_pos: float = 40
    inventory_accuracy_pct: float = 92
    three_way_match_pct: float = 90
    replenish_alerts: float = 5
    total_value_lakhs: float = 0
    amended_pct: float = 16
    preferred_vendors_pct: float = 70
    scored_vendors_pct: float = 80


@dataclass(frozen=True)
class Policy:
    """Configurable business parameters. Override as needed: ``Policy(alert_below_days=10)``."""

    # Orders delivered on or before this date are closed and count as goods receipts.
    as_of: date = REPORTING_DATE

    # Lower bounds of the order value bands, in rupees.
    high_value_inr: int = 500_000
    medium_value_inr: int = 100_000

    # Maximum fraction by which a quote may exceed the buyer's target price and still be selected.
    selection_tolerance: Decimal = Decimal("0.02")

    # Issued stock is assumed to have been consumed over this many days.
    usage_days: int = 30
    alert_below_days: int = 7

    # Upper bounds of the stock health bands, in days of cover. The last is the reorder target.
    critical_days: int = 3
    low_days: int = 7
    adequate_days: int = 14

    # Vendor scoring: tax standing scores (out of 10) and the lower bounds of the tiers.
    weights: Weights = Weights()
    verified_tax_score: float = 10.0
    unverified_tax_score: float = 5.0
    preferred_from: float = 8.0
    approved_from: float = 6.5

    targets: Targets = Targets()

    # Externally supplied KPI values, such as audited savings, that override the computed ones.
    # Keys are the field names of ``Targets``.
    stated_kpis: Mapping[str, float] = field(default_factory=dict)


DEFAULT_POLICY = Policy()
