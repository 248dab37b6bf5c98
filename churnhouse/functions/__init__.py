"""Column-level expressions shared by the layer transforms.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none depends on the session time zone.
"""

from churnhouse.functions.bins import (
    CONTRACT_TENURE_BINS,
    PURCHASE_COUNT_BINS,
    TURNOVER_BINS,
    WEIGHTED_COUNT_BINS,
    bin_label,
)
from churnhouse.functions.codes import invoice_type_label, is_issued, true_or_false
from churnhouse.functions.dates import (
    local_date,
    month_diff,
    utc_date,
    wall_clock_text_to_utc_date,
)
from churnhouse.functions.money import gross_of_vat, net_of_vat, to_money, weighted_count

__all__ = [
    "CONTRACT_TENURE_BINS",
    "PURCHASE_COUNT_BINS",
    "TURNOVER_BINS",
    "WEIGHTED_COUNT_BINS",
    "bin_label",
    "gross_of_vat",
    "invoice_type_label",
    "is_issued",
    "local_date",
    "month_diff",
    "net_of_vat",
    "to_money",
    "true_or_false",
    "utc_date",
    "wall_clock_text_to_utc_date",
    "weighted_count",
]
