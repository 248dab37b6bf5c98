"""Reference SQL of the movement reports, written month by month and pair by pair."""

from churnhouse.plans.reference_sql import LAYERS_CTE

RECURRING_REVENUE_BRIDGE_SQL = LAYERS_CTE + """,
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(product_valid_from)), TIMESTAMP '2024-09-01',
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM report_purchase
),
fees AS (
  SELECT m.month, p.contract_id, sum(coalesce(p.price_wo_vat_usd, 0)) AS fee
  FROM months m JOIN report_purchase p ON p.product_valid_from <= last_day(m.month)
  JOIN core_contract c ON c.contract_id = p.contract_id
  WHERE coalesce(p.product_valid_to, DATE '9999-12-31') >= last_day(m.month)
    AND coalesce(c.contract_valid_to, DATE '9999-12-31') >= last_day(m.month)
  GROUP BY ALL
),
firsts AS (SELECT contract_id, min(month) AS first_month FROM fees GROUP BY 1),
steps AS (
  SELECT coalesce(n.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
         coalesce(n.contract_id, b.contract_id) AS contract_id, n.fee AS now_fee, b.fee AS old_fee
  FROM fees n FULL JOIN fees b
    ON n.contract_id = b.contract_id AND b.month = CAST(n.month - INTERVAL 1 MONTH AS DATE)
)
SELECT m.month, count(now_fee) AS active_contracts,
       CAST(coalesce(sum(old_fee), 0) AS DECIMAL(38,9)) AS opening_usd,
       CAST(coalesce(sum(now_fee) FILTER (old_fee IS NULL AND first_month = m.month), 0) AS DECIMAL(38,9)) AS new_usd,
       CAST(coalesce(sum(now_fee) FILTER (old_fee IS NULL AND first_month < m.month), 0) AS DECIMAL(38,9)) AS returned_usd,
       CAST(coalesce(sum(now_fee - old_fee) FILTER (now_fee > old_fee), 0) AS DECIMAL(38,9)) AS expansion_usd,
       CAST(coalesce(sum(now_fee - old_fee) FILTER (now_fee < old_fee), 0) AS DECIMAL(38,9)) AS contraction_usd,
       CAST(coalesce(sum(-old_fee) FILTER (now_fee IS NULL), 0) AS DECIMAL(38,9)) AS lost_usd,
       CAST(coalesce(sum(now_fee), 0) AS DECIMAL(38,9)) AS closing_usd
FROM months m LEFT JOIN steps s ON s.month = m.month LEFT JOIN firsts f ON f.contract_id = s.contract_id
GROUP BY m.month
"""

DISCONTINUED_PRODUCT_SUCCESSORS_SQL = LAYERS_CTE + """,
exits AS (
  SELECT p.product_id, p.contract_id, max(p.product_valid_to) AS exit
  FROM report_purchase p JOIN product_lifetime l ON l.product_id = p.product_id AND l.is_product_finished
  GROUP BY ALL HAVING max(p.product_valid_to) IS NOT NULL
),
outcomes AS (
  SELECT e.product_id, e.contract_id,
         (SELECT o.product_id FROM report_purchase o
          WHERE o.contract_id = e.contract_id AND o.product_id <> e.product_id AND o.product_valid_from >= e.exit
          ORDER BY o.product_valid_from, o.product_id LIMIT 1) AS next_product_id,
         EXISTS (SELECT 1 FROM report_purchase o JOIN core_contract c ON c.contract_id = o.contract_id
                 WHERE o.contract_id = e.contract_id AND o.product_id <> e.product_id AND o.product_valid_to > e.exit
                   AND coalesce(c.contract_valid_to > e.exit, true)) AS keeps
  FROM exits e
)
SELECT product_id,
       CASE WHEN next_product_id IS NOT NULL THEN 'switched' WHEN keeps THEN 'kept others' ELSE 'left' END AS outcome,
       next_product_id, count(*) AS contracts
FROM outcomes GROUP BY ALL
"""
