"""Business settings that the transforms take as parameters."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

from churnhouse.functions.bins import (
    CONTRACT_TENURE_BINS,
    PURCHASE_COUNT_BINS,
    TURNOVER_BINS,
    WEIGHTED_COUNT_BINS,
    Bins,
)


@dataclass(frozen=True)
class Rules:
    """Everything the warehouse hard-codes as business policy.

    The defaults describe the business the extracts come from: it runs on
    Prague local time, charges 20 % VAT and sells or rents the categories
    ``rent`` and ``product``.
    """

    # Local time zone of the business; raw instants become calendar dates here.
    time_zone: str = "Europe/Prague"
    # VAT multiplier between net and gross amounts.
    vat_rate: Decimal = Decimal("1.2")
    # An invoice counts as issued when its workflow status is below this code.
    issued_status_below: int = 100
    # Product categories the core layer keeps (exact, case-sensitive match).
    kept_categories: tuple[str, ...] = ("rent", "product")
    # End date given to a purchase that has a start but no end.
    open_end_date: _dt.date = _dt.date(2035, 12, 31)
    # A purchase span ending on or after this date counts as unlimited ...
    unlimited_from: _dt.date = _dt.date(2035, 1, 1)
    # ... and is given this many months of purchase tenure.
    unlimited_months: int = 150
    # A contract ended before this date is lost; a product whose last end lies
    # before it is finished (discontinued).
    churn_cutoff: _dt.date = _dt.date(2024, 10, 1)
    # A contract whose products all ended before this date is lost.
    inactivity_cutoff: _dt.date = _dt.date(2024, 7, 1)
    # Labelled ranges of the report metrics.
    contract_tenure_bins: Bins = CONTRACT_TENURE_BINS
    purchase_tenure_bins: Bins = CONTRACT_TENURE_BINS
    purchase_count_bins: Bins = PURCHASE_COUNT_BINS
    turnover_bins: Bins = TURNOVER_BINS
    weighted_count_bins: Bins = WEIGHTED_COUNT_BINS
    # Hash buckets of new stored, upsertable tables; a store keeps its own number.
    store_buckets: int = 16


DEFAULT_RULES = Rules()
