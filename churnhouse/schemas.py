"""Declared schemas of the six raw extracts, in file order, all nullable.

Types are frozen here once so that loading never guesses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DDL = {
    "branch": "id_branch STRING, branch_name STRING, date_update DATE",
    "package_status": "id_status BIGINT, name STRING, date_update DATE",
    "product": (
        "id_product BIGINT, name STRING, is_vat_applicable BOOLEAN, type STRING, "
        "category STRING, date_update DATE"
    ),
    "contract": (
        "id_contract BIGINT, id_branch BIGINT, date_contract_valid_from TIMESTAMP, "
        "date_contract_valid_to TIMESTAMP, date_registered TIMESTAMP, date_signed TIMESTAMP, "
        "activation_process_date TIMESTAMP, prolongation_date TIMESTAMP, "
        "registration_end_reason STRING, flag_prolongation BOOLEAN, flag_send_inv_email BOOLEAN, "
        "contract_status STRING, load_date DATE"
    ),
    "product_purchase": (
        "id_package BIGINT, id_contract BIGINT, id_package_template BIGINT, date_insert TIMESTAMP, "
        "start_date STRING, end_date STRING, fee DOUBLE, date_update TIMESTAMP, "
        "package_status BIGINT, measure_unit STRING, id_branch BIGINT, load_date DATE"
    ),
    "invoice": (
        "id_invoice BIGINT, id_invoice_old BIGINT, invoice_id_contract BIGINT, date TIMESTAMP, "
        "scadent TIMESTAMP, date_paid TIMESTAMP, start_date TIMESTAMP, end_date TIMESTAMP, "
        "value DOUBLE, number STRING, invoice_type BIGINT, flag_paid_currier BOOLEAN, "
        "payed DOUBLE, value_storno DOUBLE, date_insert TIMESTAMP, status BIGINT, "
        "date_update TIMESTAMP, id_branch BIGINT"
    ),
}

RAW_TABLES = tuple(RAW_DDL)

# The key column of each raw extract.
RAW_KEYS = {
    "branch": "id_branch",
    "package_status": "id_status",
    "product": "id_product",
    "contract": "id_contract",
    "product_purchase": "id_package",
    "invoice": "id_invoice",
}


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def raw_schema(table: str) -> T.StructType:
    """The declared, all-nullable schema of one raw extract."""
    fields = []
    for column in RAW_DDL[table].split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)
