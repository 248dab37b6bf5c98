"""Descriptions, key roles and lineage of every published table and column."""

from __future__ import annotations

# name -> (layer, kind, description, inputs it is built from)
TABLES: dict[str, tuple[str, str, str, tuple[str, ...]]] = {
    "branch": ("L0", "table", "Branch lookup sheet as delivered.", ()),
    "package_status": ("L0", "table", "Purchase-status lookup sheet as delivered.", ()),
    "product": ("L0", "table", "Package-template lookup sheet as delivered.", ()),
    "contract": ("L0", "table", "CRM contract extract as delivered.", ()),
    "product_purchase": ("L0", "table", "CRM purchased packages as delivered.", ()),
    "invoice": ("L0", "table", "Accounting-system invoices as delivered.", ()),
    "stage_branch": ("L1", "view", "Branches without junk ids, id as an integer.", ("branch",)),
    "stage_package_status": ("L1", "view", "One lower-cased label per status id.", ("package_status",)),
    "stage_product": ("L1", "view", "One row per package template id.", ("product",)),
    "stage_contract": ("L1", "view", "Contracts with business names and local dates.", ("contract",)),
    "stage_invoice": (
        "L1",
        "view",
        "Invoices with local dates, exact money, decoded type and issued flag.",
        ("invoice",),
    ),
    "stage_purchase": (
        "L1",
        "view",
        "Purchases with parsed validity, exact price, status and product attributes.",
        ("product_purchase", "stage_package_status", "stage_product"),
    ),
    "core_contract": ("L2", "table", "Registered contracts with a filled start date.", ("stage_contract",)),
    "core_product": ("L2", "table", "Templates of the kept categories.", ("stage_product",)),
    "core_purchase": (
        "L2",
        "table",
        "Purchases of kept categories, open ends filled, gross price and unlimited flag.",
        ("stage_purchase",),
    ),
    "core_invoice": (
        "L2",
        "table",
        "Issued invoices of core contracts with net amount and per-contract sequence.",
        ("stage_invoice", "core_contract"),
    ),
    "purchase_report": (
        "L3",
        "table",
        "One row per purchase of a known contract with churn, tenure, turnover and discontinuation metrics.",
        ("core_contract", "core_purchase", "core_invoice"),
    ),
    "customer_report": (
        "L3",
        "table",
        "One row per report contract with its contract-level metrics.",
        ("purchase_report",),
    ),
}

# (table, column) -> key role; columns not listed carry none.
KEY_ROLES: dict[tuple[str, str], str] = {
    ("branch", "id_branch"): "PK",
    ("package_status", "id_status"): "PK",
    ("product", "id_product"): "PK",
    ("contract", "id_contract"): "PK",
    ("contract", "id_branch"): "FK branch",
    ("product_purchase", "id_package"): "PK",
    ("product_purchase", "id_contract"): "FK contract",
    ("product_purchase", "id_package_template"): "FK product",
    ("product_purchase", "package_status"): "FK package_status",
    ("invoice", "id_invoice"): "PK",
    ("invoice", "invoice_id_contract"): "FK contract",
    ("invoice", "id_invoice_old"): "FK invoice",
    ("stage_branch", "branch_id"): "PK",
    ("stage_package_status", "product_status_id"): "PK",
    ("stage_product", "product_id"): "PK",
    ("stage_contract", "contract_id"): "PK",
    ("stage_invoice", "invoice_id"): "PK",
    ("stage_invoice", "contract_id"): "FK stage_contract",
    ("stage_purchase", "product_purchase_id"): "PK",
    ("stage_purchase", "contract_id"): "FK stage_contract",
    ("stage_purchase", "product_id"): "FK stage_product",
    ("core_contract", "contract_id"): "PK",
    ("core_product", "product_id"): "PK",
    ("core_purchase", "product_purchase_id"): "PK",
    ("core_purchase", "contract_id"): "FK core_contract",
    ("core_invoice", "invoice_id"): "PK",
    ("core_invoice", "contract_id"): "FK core_contract",
    ("purchase_report", "product_purchase_id"): "PK",
    ("purchase_report", "contract_id"): "FK customer_report",
    ("customer_report", "contract_id"): "PK",
}

COLUMNS: dict[str, str] = {
    "contract_id": "Contract (customer) id.",
    "branch_id": "Branch code.",
    "branch_name": "Branch name as written in the lookup.",
    "product_status_id": "Purchase status code.",
    "product_status_name": "Purchase status label, lower case.",
    "product_status": "Purchase status label, lower case; NULL for an unknown code.",
    "product_id": "Package template id.",
    "product_name": "Commercial name of the template.",
    "product_type": "Template type (internet, tv, router, ...).",
    "product_category": "Template category (product, rent, service, fee).",
    "contract_valid_from": "First day of the contract, local date.",
    "contract_valid_to": "Last day of the contract, local date; NULL while open.",
    "registred_date": "Registration date, local.",
    "signed_date": "Signature date, local.",
    "activation_process_date": "Activation date, local.",
    "prolongation_date": "Prolongation date, local.",
    "registration_end_reason": "Free-text reason the contract ended.",
    "flag_prolongation": "Whether the contract was prolonged.",
    "flag_send_email": "Whether invoices are sent by e-mail.",
    "contract_status": "Contract status as delivered.",
    "invoice_id": "Invoice id.",
    "invoice_previous_id": "Earlier invoice this one replaces.",
    "date_issue": "Issue date, local.",
    "due_date": "Due date, local.",
    "paid_date": "Payment date, local; NULL while unpaid.",
    "start_date": "First day of the billed period, local.",
    "end_date": "Last day of the billed period, local.",
    "amount_w_vat_usd": "Gross amount incl. VAT, USD.",
    "amount_wo_vat_usd": "Net amount excl. VAT, USD; 0 for non-positive gross.",
    "invoice_type_id": "Invoice type code.",
    "invoice_type": "Decoded invoice type.",
    "return_w_vat": "Cancelled gross amount, USD.",
    "insert_date": "Booking date, local.",
    "invoice_status_id": "Workflow status code.",
    "flag_invoice_issued": "Whether the invoice was issued.",
    "update_date": "Last change, UTC date.",
    "invoice_order": "Sequence of the invoice within its contract by issue date.",
    "product_purchase_id": "Purchase id.",
    "create_date": "Purchase creation date, local.",
    "product_valid_from": "First day the purchase is valid.",
    "product_valid_to": "Last day the purchase is valid; open ends filled in the core layer.",
    "price_wo_vat_usd": "Monthly net price, USD.",
    "price_w_vat_usd": "Monthly gross price, USD.",
    "date_update": "Last change of the purchase, local date.",
    "flag_unlimited_product": "Whether the purchase runs without end.",
    "contract_length_in_months": "Calendar months from contract start to end; NULL while open.",
    "contract_turnover_wo_vat_usd": "Net invoiced turnover of the contract; NULL without invoices.",
    "product_purchase_count": "Purchases of the contract.",
    "turnover_weighted_product_purchase_count": "Purchases per 1,000 USD of net turnover.",
    "lost_or_existing": "Whether the customer is lost or existing.",
    "impact_of_product_cancellation_to_customer": "Why a lost customer left.",
    "min_product_template_valid_from": "Earliest purchase end of the product.",
    "max_product_template_valid_to": "Latest purchase end of the product.",
    "is_product_finished": "Whether the product is discontinued.",
    "products_finished_leading_to_customer_left": "Whether a discontinued product made the customer leave.",
    "min_product_valid_from": "First purchase start of the contract.",
    "max_product_valid_to": "Last purchase end of the contract.",
    "is_last_product": "Whether the purchase ends when the contract's activity ends.",
    "product_purchase_length_in_months": "Months the contract held products; 150 when unlimited.",
    "product_purchase_length_category": "Bin of the purchase tenure.",
    "contract_length_in_months_category": "Bin of the contract tenure.",
    "count_product_purchase_category": "Bin of the purchase count.",
    "contract_turnover_wo_vat_category": "Bin of the net turnover.",
    "turnover_weighted_product_purchase_count_category": "Bin of the weighted purchase count.",
}


# Raw extract columns as delivered; (table, column) entries override the
# column-name entries where one name means different things.
RAW_COLUMNS: dict[str, str] = {
    "id_branch": "Branch code (text in the lookup, a number elsewhere).",
    "branch_name": "Branch name.",
    "date_update": "Last change of the row.",
    "id_status": "Purchase status code.",
    "name": "Name or label as delivered.",
    "id_product": "Package template id.",
    "is_vat_applicable": "Whether VAT applies to the template.",
    "type": "Template type as delivered.",
    "category": "Template category as delivered.",
    "id_contract": "Contract (customer) id.",
    "date_contract_valid_from": "Contract start instant.",
    "date_contract_valid_to": "Contract end instant; NULL while open.",
    "date_registered": "Registration instant.",
    "date_signed": "Signature instant.",
    "activation_process_date": "Activation instant.",
    "prolongation_date": "Prolongation instant.",
    "registration_end_reason": "Free-text reason the contract ended.",
    "flag_prolongation": "Whether the contract was prolonged.",
    "flag_send_inv_email": "Whether invoices are sent by e-mail.",
    "contract_status": "Contract status as delivered.",
    "load_date": "Date of the delivery the row came in.",
    "id_package": "Purchase id.",
    "id_package_template": "Package template of the purchase.",
    "date_insert": "Creation (booking) instant.",
    "start_date": "Start of validity or of the billed period.",
    "end_date": "End of validity or of the billed period.",
    "fee": "Monthly net price, USD.",
    "package_status": "Purchase status code.",
    "measure_unit": "Unit the fee is charged per.",
    "id_invoice": "Invoice id.",
    "id_invoice_old": "Earlier invoice this one replaces.",
    "invoice_id_contract": "Contract the invoice bills.",
    "date": "Issue instant.",
    "scadent": "Due instant.",
    "date_paid": "Payment instant; NULL while unpaid.",
    "value": "Gross amount incl. VAT, USD.",
    "number": "Document number.",
    "invoice_type": "Invoice type code.",
    "flag_paid_currier": "Whether paid to a courier.",
    "payed": "Amount paid, USD.",
    "value_storno": "Cancelled amount, USD.",
    "status": "Workflow status code; below 100 means issued.",
}


def column_docs(table: str, columns: list[str]) -> dict[str, str]:
    """Descriptions of a table's columns, prefixed with the key role and source."""
    layer, _, _, sources = TABLES.get(table, ("", "", "", ()))
    described = RAW_COLUMNS if layer == "L0" else COLUMNS
    out = {}
    for c in columns:
        text = described.get(c)
        if text is None:
            continue
        role = KEY_ROLES.get((table, c))
        parts = [role] if role else []
        if sources:
            parts.append("Source: " + ", ".join(sources))
        parts.append(text)
        out[c] = "; ".join(parts)
    return out
