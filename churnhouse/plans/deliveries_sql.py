"""Reference SQL (DuckDB dialect) of what a delivery changes in the customer table."""

from churnhouse.plans.reference_sql import CUSTOMER_REPORT_SQL

SERVING_DELIVERY_CHANGES_SQL = f"""
WITH
latest AS (
  SELECT max(load_date) AS day
  FROM (SELECT load_date FROM contract UNION ALL SELECT load_date FROM product_purchase)
),
earlier_contract AS (SELECT * FROM contract WHERE load_date < (SELECT day FROM latest)),
earlier_purchase AS (SELECT * FROM product_purchase WHERE load_date < (SELECT day FROM latest)),
after AS ({CUSTOMER_REPORT_SQL}),
before AS ({CUSTOMER_REPORT_SQL
    .replace("FROM contract\n", "FROM earlier_contract\n")
    .replace("FROM product_purchase ", "FROM earlier_purchase ")}),
differing AS (SELECT * FROM after EXCEPT SELECT * FROM before)
SELECT a.contract_id, CASE WHEN b.contract_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.lost_or_existing AS lost_or_existing_before, a.lost_or_existing AS lost_or_existing_after,
       b.product_purchase_count AS product_purchase_count_before, a.product_purchase_count AS product_purchase_count_after
FROM differing a LEFT JOIN before b ON a.contract_id = b.contract_id
"""
