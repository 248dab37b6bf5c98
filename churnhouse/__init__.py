"""churnhouse: a Spark-native subscription warehouse and churn analytics library.

Raw CRM, accounting and lookup extracts are refined through four layers
(raw, staging, core, serving), checked for quality on the way, and turned
into reports that answer three business questions: which customers leave and
when, whether they buy little or much, and whether the products they held
still exist.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst sees one declarative plan per query.
"""

from churnhouse.settings import Rules

__all__ = ["Rules"]
