"""All layers of the warehouse over one set of raw extracts, built lazily.

``Layers`` holds the raw extracts and builds each staged view, core table,
metric model and serving table on first use, so a query pays only for the
layers it reads, and shared layers are planned once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from churnhouse.plans import core, metrics, serving, staging
from churnhouse.session import materialize
from churnhouse.settings import DEFAULT_RULES, Rules
from churnhouse.sources.raw import Extracts


class Layers:
    def __init__(self, extracts: Extracts, rules: Rules = DEFAULT_RULES):
        self.raw = extracts
        self.rules = rules

    # L1 staging
    @cached_property
    def stage_branch(self) -> DataFrame:
        return staging.stage_branch(self.raw.branch)

    @cached_property
    def stage_package_status(self) -> DataFrame:
        return staging.stage_package_status(self.raw.package_status)

    @cached_property
    def stage_product(self) -> DataFrame:
        return staging.stage_product(self.raw.product)

    @cached_property
    def stage_contract(self) -> DataFrame:
        return staging.stage_contract(self.raw.contract, self.rules)

    @cached_property
    def stage_invoice(self) -> DataFrame:
        return staging.stage_invoice(self.raw.invoice, self.rules)

    @cached_property
    def stage_purchase(self) -> DataFrame:
        return staging.stage_purchase(
            self.raw.product_purchase, self.stage_package_status, self.stage_product, self.rules
        )

    # L2 core
    @cached_property
    def core_contract(self) -> DataFrame:
        return core.core_contract(self.stage_contract)

    @cached_property
    def core_product(self) -> DataFrame:
        return core.core_product(self.stage_product, self.rules)

    @cached_property
    def core_purchase(self) -> DataFrame:
        return core.core_purchase(self.stage_purchase, self.rules)

    @cached_property
    def core_invoice(self) -> DataFrame:
        return core.core_invoice(self.stage_invoice, self.core_contract, self.rules)

    @cached_property
    def issued_invoices(self) -> DataFrame:
        """Issued invoices of any contract, to be summed before they meet the contracts."""
        return core.issued_invoices(self.stage_invoice, self.rules)

    @cached_property
    def invoices_for_turnover(self) -> DataFrame:
        """Core invoice rows without the sequence number: counts need no order,
        so they skip the range partitioning that numbering requires."""
        return core.kept_invoices(self.stage_invoice, self.core_contract, self.rules)

    @cached_property
    def contract_turnover(self) -> DataFrame:
        return core.contract_turnover(self.core_contract, self.issued_invoices)

    # L3 serving
    @cached_property
    def purchase_summary(self) -> DataFrame:
        """Stored on first use, since several steps of a report read it."""
        return materialize(metrics.purchase_summary(self.core_purchase, self.core_contract))

    @cached_property
    def churn_model(self) -> metrics.ChurnModel:
        return metrics.build_churn_model(
            self.core_contract, self.core_purchase, self.issued_invoices, self.rules, self.purchase_summary
        )

    @cached_property
    def churn_model_without_turnover(self) -> metrics.ChurnModel:
        return metrics.build_churn_model(
            self.core_contract, self.core_purchase, None, self.rules, self.purchase_summary
        )

    @cached_property
    def customer_report(self) -> DataFrame:
        return serving.customer_report(self.churn_model)

    @cached_property
    def purchase_report(self) -> DataFrame:
        return serving.purchase_report(self.churn_model)
