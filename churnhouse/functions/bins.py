"""Binning of report metrics into labelled ranges.

Bins are data, kept in the business settings. They are checked in order: the first that
holds a value gives the label, NULL input gives NULL, and a value in no bin
gets the fallback label. Most ranges are closed on the right, which is why
``pyspark.ml.feature.Bucketizer`` (closed on the left) is not used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bin:
    """A label and the bounds of its values; bounds left out don't apply."""

    label: str
    above: int | None = None
    least: int | None = None
    most: int | None = None
    below: int | None = None

    def holds(self, value: Column) -> Column:
        tests = []
        if self.above is not None:
            tests.append(value > self.above)
        if self.least is not None:
            tests.append(value >= self.least)
        if self.most is not None:
            tests.append(value <= self.most)
        if self.below is not None:
            tests.append(value < self.below)
        out = F.lit(True)
        for test in tests:
            out = out & test
        return out


@dataclass(frozen=True)
class Bins:
    bins: tuple[Bin, ...]
    fallback: str


# Contract and purchase tenure in months. The fallback label keeps the
# warehouse's own spelling ('unkown').
CONTRACT_TENURE_BINS = Bins(
    (
        Bin("a. 0-3 months", most=3),
        Bin("b. 4-6 months", most=6),
        Bin("c. 7-12 months", most=12),
        Bin("d. 1-2 years", most=24),
        Bin("e. more than 2 years", below=150),
        Bin("f. unlimited", least=150, most=150),
    ),
    "g. unkown",
)

# Number of purchases of a contract.
PURCHASE_COUNT_BINS = Bins(
    (
        Bin("a. 1 product", least=1, most=1),
        Bin("b. 2-5 products", most=5),
        Bin("c. 6-10 products", most=10),
        Bin("d. 11-15 products", most=15),
        Bin("e. more than 15 products", above=15),
    ),
    "f. unknown",
)

# Net turnover of a contract in USD.
TURNOVER_BINS = Bins(
    (
        Bin("a. 0.00 usd", least=0, most=0),
        Bin("b. 0.01 to 4000.00 usd", above=0, most=4000),
        Bin("c. 4000.01 to 8000.00 usd", above=4000, most=8000),
        Bin("d. 8000.01 to 12000.00 usd", above=8000, most=12000),
        Bin("e. 12001.00 to 16000.00 usd", above=12000, most=16000),
        Bin("f. more than 16001.00 usd", above=16000),
    ),
    "g. unknown",
)

# Purchases per 1,000 USD of turnover, after rounding to 2 places.
WEIGHTED_COUNT_BINS = Bins(
    (
        Bin("a. financial benefit 0-1 (the best)", above=0, most=1),
        Bin("b. financial benefit 1-5", above=1, most=5),
        Bin("c. financial benefit 5-10", above=5, most=10),
        Bin("d. financial benefit 10-50", above=10, most=50),
        Bin("e. financial benefit 50-100", above=50, most=100),
        Bin("f. financial benefit > 100 (the worst)", above=100),
    ),
    "g. unknown",
)


def bin_label(value: Column, bins: Bins) -> Column:
    """Label of the first bin that holds the value; NULL for NULL input."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for one in bins.bins:
        expr = expr.when(one.holds(value), F.lit(one.label))
    return expr.otherwise(F.lit(bins.fallback))
