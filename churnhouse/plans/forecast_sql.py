"""Reference SQL (DuckDB dialect) of the customers that a churn forecast covers, and what became of them."""

from churnhouse.plans.reference_sql import LAYERS_CTE

FORECAST_OUTCOMES_SQL = LAYERS_CTE + """,
days AS (SELECT unnest([DATE '2023-10-01', DATE '2024-10-01']) AS as_of),
active AS (
  SELECT DISTINCT d.as_of, c.contract_id
  FROM days d JOIN core_contract c ON c.contract_valid_to IS NULL OR c.contract_valid_to >= d.as_of
  JOIN core_purchase p ON p.contract_id = c.contract_id
    AND p.product_valid_from < d.as_of AND p.product_valid_to >= d.as_of - INTERVAL 3 MONTH
)
SELECT a.as_of, a.contract_id, CASE WHEN a.as_of = DATE '2023-10-01' THEN b.contract_id IS NULL END AS left_within_year
FROM active a LEFT JOIN active b ON a.contract_id = b.contract_id AND b.as_of = DATE '2024-10-01'
"""
