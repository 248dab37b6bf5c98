"""Decoding of coded columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice type codes of the accounting system and their labels; any other
# code, or none, is 'unknown'.
INVOICE_TYPES = {1: "invoice", 2: "return", 3: "credit_note", 4: "other"}
UNKNOWN_INVOICE_TYPE = "unknown"
# The code of an ordinary invoice, the only type that makes turnover.
INVOICE_CODE = 1


def first_match(cases, otherwise: Column | None = None) -> Column:
    """``CASE WHEN`` over ``(condition, value)`` pairs, first match wins."""
    (cond, value), *rest = cases
    expr = F.when(cond, value)
    for cond, value in rest:
        expr = expr.when(cond, value)
    return expr if otherwise is None else expr.otherwise(otherwise)


def invoice_type_label(code: Column) -> Column:
    """Label of an invoice type code; 'unknown' for other codes and NULL."""
    cases = [(code == value, F.lit(label)) for value, label in INVOICE_TYPES.items()]
    return first_match(cases, F.lit(UNKNOWN_INVOICE_TYPE))


def true_or_false(cond: Column) -> Column:
    """A condition as a boolean where NULL counts as false."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def is_issued(status: Column, issued_below: int) -> Column:
    """An invoice is issued when its status code is below the bound; NULL is not."""
    return true_or_false(status < issued_below)
