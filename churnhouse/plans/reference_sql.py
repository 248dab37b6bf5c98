"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement reads the six raw extracts, registered as views under their
own names, and returns the same rows as the Spark job of the same name. They
exist to check the jobs with a second engine; the jobs never run them.

DuckDB divides decimals in floating point, so exact money uses integer
arithmetic on amounts scaled by 10^9: the net of a positive gross ``g`` with
``u = g * 10^9`` is ``(10u + 6) // 12`` units, and a purchase count ``n`` per
1,000 of a positive turnover scaled to ``u`` is, in hundredths,
``((2n * 10^18 + u) // (2u) + 5000) // 10000``.
"""

from churnhouse.schemas import RAW_DDL


# Staged and core layers as common table expressions.
LAYERS_CTE = """
WITH
stage_branch AS (
  SELECT CAST(id_branch AS BIGINT) AS branch_id, branch_name
  FROM branch WHERE id_branch IS NOT NULL AND id_branch NOT IN ('NULL', '0')
),
stage_package_status AS (
  SELECT product_status_id, product_status_name FROM (
    SELECT id_status AS product_status_id, lower(name) AS product_status_name,
           row_number() OVER (PARTITION BY id_status ORDER BY lower(name) NULLS FIRST) AS rn
    FROM package_status WHERE id_status IS NOT NULL AND name IS NOT NULL) WHERE rn = 1
),
stage_product AS (
  SELECT product_id, product_name, product_type, product_category FROM (
    SELECT id_product AS product_id, name AS product_name, type AS product_type, category AS product_category,
           row_number() OVER (PARTITION BY id_product
                              ORDER BY name NULLS LAST, type NULLS LAST, category NULLS LAST) AS rn
    FROM product WHERE id_product IS NOT NULL) WHERE rn = 1
),
stage_contract AS (
  SELECT id_contract AS contract_id, id_branch AS branch_id,
         CAST(timezone('Europe/Prague', date_contract_valid_from) AS DATE) AS contract_valid_from,
         CAST(timezone('Europe/Prague', date_contract_valid_to) AS DATE) AS contract_valid_to,
         CAST(timezone('Europe/Prague', date_registered) AS DATE) AS registred_date,
         CAST(timezone('Europe/Prague', date_signed) AS DATE) AS signed_date,
         CAST(timezone('Europe/Prague', activation_process_date) AS DATE) AS activation_process_date,
         CAST(timezone('Europe/Prague', prolongation_date) AS DATE) AS prolongation_date,
         registration_end_reason, flag_prolongation, flag_send_inv_email AS flag_send_email, contract_status
  FROM contract
),
stage_invoice AS (
  SELECT id_invoice AS invoice_id, id_invoice_old AS invoice_previous_id, invoice_id_contract AS contract_id,
         CAST(timezone('Europe/Prague', date) AS DATE) AS date_issue,
         CAST(timezone('Europe/Prague', scadent) AS DATE) AS due_date,
         CAST(timezone('Europe/Prague', date_paid) AS DATE) AS paid_date,
         CAST(timezone('Europe/Prague', start_date) AS DATE) AS start_date,
         CAST(timezone('Europe/Prague', end_date) AS DATE) AS end_date,
         CAST(value AS DECIMAL(28,9)) AS amount_w_vat_usd,
         invoice_type AS invoice_type_id,
         CASE invoice_type WHEN 1 THEN 'invoice' WHEN 2 THEN 'return' WHEN 3 THEN 'credit_note'
                           WHEN 4 THEN 'other' ELSE 'unknown' END AS invoice_type,
         CAST(value_storno AS DECIMAL(28,9)) AS return_w_vat,
         CAST(timezone('Europe/Prague', date_insert) AS DATE) AS insert_date,
         status AS invoice_status_id,
         coalesce(status < 100, false) AS flag_invoice_issued,
         CAST(timezone('UTC', date_update) AS DATE) AS update_date,
         id_branch AS branch_id
  FROM invoice
),
stage_purchase AS (
  SELECT p.id_package AS product_purchase_id, p.id_contract AS contract_id, p.id_package_template AS product_id,
         CAST(timezone('Europe/Prague', p.date_insert) AS DATE) AS create_date,
         CAST(timezone('UTC', timezone('Europe/Prague', CAST(substr(p.start_date, 1, 19) AS TIMESTAMP))) AS DATE)
           AS product_valid_from,
         CAST(timezone('UTC', timezone('Europe/Prague', CAST(substr(p.end_date, 1, 19) AS TIMESTAMP))) AS DATE)
           AS product_valid_to,
         CAST(p.fee AS DECIMAL(28,9)) AS price_wo_vat_usd,
         CAST(timezone('Europe/Prague', p.date_update) AS DATE) AS date_update,
         p.package_status AS product_status_id,
         s.product_status_name AS product_status,
         d.product_name, d.product_type, d.product_category
  FROM product_purchase p
  LEFT JOIN stage_package_status s ON p.package_status = s.product_status_id
  LEFT JOIN stage_product d ON p.id_package_template = d.product_id
),
core_contract AS (
  SELECT contract_id, branch_id,
         coalesce(contract_valid_from, registred_date, signed_date, activation_process_date) AS contract_valid_from,
         contract_valid_to, registred_date, signed_date, activation_process_date, prolongation_date,
         registration_end_reason, flag_prolongation, flag_send_email, contract_status
  FROM stage_contract WHERE registred_date IS NOT NULL
),
core_product AS (
  SELECT * FROM stage_product WHERE product_category IN ('rent', 'product')
),
core_purchase AS (
  SELECT product_purchase_id, contract_id, product_id, create_date, product_valid_from,
         CASE WHEN product_valid_from IS NOT NULL AND product_valid_to IS NULL THEN DATE '2035-12-31'
              ELSE product_valid_to END AS product_valid_to,
         price_wo_vat_usd,
         CAST(round(price_wo_vat_usd * CAST(1.2 AS DECIMAL(2,1)), 9) AS DECIMAL(28,9)) AS price_w_vat_usd,
         date_update, product_name, product_type,
         coalesce(year(CASE WHEN product_valid_from IS NOT NULL AND product_valid_to IS NULL
                            THEN DATE '2035-12-31' ELSE product_valid_to END) >= 2035, false)
           AS flag_unlimited_product
  FROM stage_purchase WHERE product_category IN ('rent', 'product')
),
core_invoice_rows AS (
  SELECT invoice_id, contract_id, date_issue, due_date, paid_date, start_date, end_date, amount_w_vat_usd,
         CASE WHEN amount_w_vat_usd IS NULL THEN NULL
              WHEN amount_w_vat_usd <= 0 THEN CAST(0 AS DECIMAL(28,9))
              ELSE CAST(CAST((CAST(amount_w_vat_usd * 1000000000 AS HUGEINT) * 10 + 6) // 12 AS DECIMAL(28,0))
                        * 0.000000001 AS DECIMAL(28,9)) END AS amount_wo_vat_usd,
         insert_date, update_date, branch_id
  FROM stage_invoice
  WHERE flag_invoice_issued AND invoice_type = 'invoice'
    AND contract_id IN (SELECT contract_id FROM core_contract)
),
contract_turnover AS (
  SELECT c.contract_id, CAST(t.turnover AS DECIMAL(38,9)) AS contract_turnover_wo_vat_usd
  FROM core_contract c LEFT JOIN (
    SELECT contract_id, sum(amount_wo_vat_usd) AS turnover FROM core_invoice_rows GROUP BY contract_id) t
  ON c.contract_id = t.contract_id
),
report_purchase AS (
  SELECT * FROM core_purchase WHERE contract_id IN (SELECT contract_id FROM core_contract)
),
product_lifetime AS (
  SELECT product_id, min(product_valid_to) AS min_product_template_valid_from,
         max(product_valid_to) AS max_product_template_valid_to,
         coalesce(max(product_valid_to) < DATE '2024-10-01', false) AS is_product_finished
  FROM report_purchase GROUP BY product_id
),
span AS (
  SELECT c.contract_id, c.branch_id, c.contract_valid_to, c.registred_date, c.registration_end_reason,
         c.flag_prolongation, c.flag_send_email, c.contract_status,
         coalesce(c.contract_valid_from, a.first_start) AS contract_valid_from,
         coalesce(a.first_start, c.contract_valid_from) AS min_product_valid_from,
         coalesce(a.last_end, c.contract_valid_to) AS max_product_valid_to,
         a.n AS product_purchase_count
  FROM core_contract c JOIN (
    SELECT contract_id, min(product_valid_from) AS first_start, max(product_valid_to) AS last_end,
           count(DISTINCT product_purchase_id) AS n
    FROM report_purchase GROUP BY contract_id) a ON c.contract_id = a.contract_id
),
contract_metrics AS (
  SELECT s.*,
         CAST((year(s.contract_valid_to) - year(s.contract_valid_from)) * 12
              + month(s.contract_valid_to) - month(s.contract_valid_from) AS BIGINT) AS contract_length_in_months,
         CAST(CASE WHEN s.max_product_valid_to >= DATE '2035-01-01' THEN 150
                   ELSE (year(s.max_product_valid_to) - year(s.min_product_valid_from)) * 12
                        + month(s.max_product_valid_to) - month(s.min_product_valid_from) END AS BIGINT)
           AS product_purchase_length_in_months,
         CASE WHEN (s.contract_valid_to IS NOT NULL AND s.contract_valid_to < DATE '2024-10-01')
                   OR s.max_product_valid_to < DATE '2024-07-01' THEN 'lost' ELSE 'existing' END AS lost_or_existing,
         t.contract_turnover_wo_vat_usd
  FROM span s JOIN contract_turnover t ON s.contract_id = t.contract_id
),
purchase_effect AS (
  SELECT p.product_purchase_id, p.contract_id, p.product_id, l.is_product_finished,
         l.min_product_template_valid_from, l.max_product_template_valid_to,
         coalesce(p.product_valid_to = m.max_product_valid_to, false) AS is_last_product,
         CASE WHEN l.is_product_finished AND coalesce(p.product_valid_to = m.max_product_valid_to, false)
                   AND m.lost_or_existing = 'lost' THEN 'leading to customer_left'
              WHEN l.is_product_finished AND NOT coalesce(p.product_valid_to = m.max_product_valid_to, false)
                   THEN 'not leading to customer left' END AS products_finished_leading_to_customer_left,
         CASE WHEN m.lost_or_existing = 'lost' AND coalesce(p.product_valid_to = m.max_product_valid_to, false)
              THEN CASE WHEN l.is_product_finished THEN 'left due to product cancellation'
                        ELSE 'left for another reason' END END AS cause_label
  FROM report_purchase p JOIN product_lifetime l ON p.product_id = l.product_id
  JOIN contract_metrics m ON p.contract_id = m.contract_id
),
customer AS (
  SELECT m.*,
         CASE WHEN m.contract_turnover_wo_vat_usd > 0 THEN
           CAST(CAST(((2 * CAST(m.product_purchase_count AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT)
                       + CAST(m.contract_turnover_wo_vat_usd * 1000000000 AS HUGEINT))
                      // (2 * CAST(m.contract_turnover_wo_vat_usd * 1000000000 AS HUGEINT)) + 5000) // 10000
                     AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS turnover_weighted_product_purchase_count,
         c.impact_of_product_cancellation_to_customer
  FROM contract_metrics m JOIN (
    SELECT contract_id, max(cause_label) AS impact_of_product_cancellation_to_customer
    FROM purchase_effect GROUP BY contract_id) c ON m.contract_id = c.contract_id
),
customer_report AS (
  SELECT contract_id, branch_id, contract_valid_from, contract_valid_to, contract_length_in_months,
         registration_end_reason, flag_prolongation, flag_send_email, contract_status,
         contract_turnover_wo_vat_usd, product_purchase_count, turnover_weighted_product_purchase_count,
         lost_or_existing, impact_of_product_cancellation_to_customer, min_product_valid_from, max_product_valid_to,
         product_purchase_length_in_months,
         CASE WHEN product_purchase_length_in_months IS NULL THEN NULL
              WHEN product_purchase_length_in_months <= 3 THEN 'a. 0-3 months'
              WHEN product_purchase_length_in_months <= 6 THEN 'b. 4-6 months'
              WHEN product_purchase_length_in_months <= 12 THEN 'c. 7-12 months'
              WHEN product_purchase_length_in_months <= 24 THEN 'd. 1-2 years'
              WHEN product_purchase_length_in_months < 150 THEN 'e. more than 2 years'
              WHEN product_purchase_length_in_months = 150 THEN 'f. unlimited'
              ELSE 'g. unkown' END AS product_purchase_length_category,
         CASE WHEN contract_length_in_months IS NULL THEN NULL
              WHEN contract_length_in_months <= 3 THEN 'a. 0-3 months'
              WHEN contract_length_in_months <= 6 THEN 'b. 4-6 months'
              WHEN contract_length_in_months <= 12 THEN 'c. 7-12 months'
              WHEN contract_length_in_months <= 24 THEN 'd. 1-2 years'
              WHEN contract_length_in_months < 150 THEN 'e. more than 2 years'
              WHEN contract_length_in_months = 150 THEN 'f. unlimited'
              ELSE 'g. unkown' END AS contract_length_in_months_category,
         CASE WHEN product_purchase_count IS NULL THEN NULL
              WHEN product_purchase_count = 1 THEN 'a. 1 product'
              WHEN product_purchase_count <= 5 THEN 'b. 2-5 products'
              WHEN product_purchase_count <= 10 THEN 'c. 6-10 products'
              WHEN product_purchase_count <= 15 THEN 'd. 11-15 products'
              WHEN product_purchase_count > 15 THEN 'e. more than 15 products'
              ELSE 'f. unknown' END AS count_product_purchase_category,
         CASE WHEN contract_turnover_wo_vat_usd IS NULL THEN NULL
              WHEN contract_turnover_wo_vat_usd = 0 THEN 'a. 0.00 usd'
              WHEN contract_turnover_wo_vat_usd > 0 AND contract_turnover_wo_vat_usd <= 4000
                THEN 'b. 0.01 to 4000.00 usd'
              WHEN contract_turnover_wo_vat_usd > 4000 AND contract_turnover_wo_vat_usd <= 8000
                THEN 'c. 4000.01 to 8000.00 usd'
              WHEN contract_turnover_wo_vat_usd > 8000 AND contract_turnover_wo_vat_usd <= 12000
                THEN 'd. 8000.01 to 12000.00 usd'
              WHEN contract_turnover_wo_vat_usd > 12000 AND contract_turnover_wo_vat_usd <= 16000
                THEN 'e. 12001.00 to 16000.00 usd'
              WHEN contract_turnover_wo_vat_usd > 16000 THEN 'f. more than 16001.00 usd'
              ELSE 'g. unknown' END AS contract_turnover_wo_vat_category,
         CASE WHEN turnover_weighted_product_purchase_count IS NULL THEN NULL
              WHEN turnover_weighted_product_purchase_count > 0 AND turnover_weighted_product_purchase_count <= 1
                THEN 'a. financial benefit 0-1 (the best)'
              WHEN turnover_weighted_product_purchase_count > 1 AND turnover_weighted_product_purchase_count <= 5
                THEN 'b. financial benefit 1-5'
              WHEN turnover_weighted_product_purchase_count > 5 AND turnover_weighted_product_purchase_count <= 10
                THEN 'c. financial benefit 5-10'
              WHEN turnover_weighted_product_purchase_count > 10 AND turnover_weighted_product_purchase_count <= 50
                THEN 'd. financial benefit 10-50'
              WHEN turnover_weighted_product_purchase_count > 50 AND turnover_weighted_product_purchase_count <= 100
                THEN 'e. financial benefit 50-100'
              WHEN turnover_weighted_product_purchase_count > 100 THEN 'f. financial benefit > 100 (the worst)'
              ELSE 'g. unknown' END AS turnover_weighted_product_purchase_count_category,
         registred_date
  FROM customer
)
"""

STAGE_BRANCH_SQL = LAYERS_CTE + "SELECT * FROM stage_branch"
STAGE_PACKAGE_STATUS_SQL = LAYERS_CTE + "SELECT * FROM stage_package_status"
STAGE_PRODUCT_SQL = LAYERS_CTE + "SELECT * FROM stage_product"
STAGE_CONTRACT_SQL = LAYERS_CTE + "SELECT * FROM stage_contract"
STAGE_INVOICE_SQL = LAYERS_CTE + "SELECT * FROM stage_invoice"
STAGE_PURCHASE_SQL = LAYERS_CTE + "SELECT * FROM stage_purchase"
CORE_CONTRACT_SQL = LAYERS_CTE + "SELECT * FROM core_contract"
CORE_PRODUCT_SQL = LAYERS_CTE + "SELECT * FROM core_product"
CORE_PURCHASE_SQL = LAYERS_CTE + "SELECT * FROM core_purchase"
CONTRACT_TURNOVER_SQL = LAYERS_CTE + "SELECT * FROM contract_turnover"
CORE_INVOICE_SQL = LAYERS_CTE + """
SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY date_issue NULLS FIRST, invoice_id) AS invoice_order
FROM core_invoice_rows
"""

CUSTOMER_REPORT_SQL = LAYERS_CTE + "SELECT * EXCLUDE (registred_date) FROM customer_report"

CONTRACT_ACTIVITY_SPAN_SQL = LAYERS_CTE + (
    "SELECT contract_id, contract_valid_from, min_product_valid_from, max_product_valid_to FROM span"
)
CHURN_STATUS_SQL = LAYERS_CTE + (
    "SELECT contract_id, contract_valid_to, max_product_valid_to, lost_or_existing FROM contract_metrics"
)
CONTRACT_TENURE_SQL = LAYERS_CTE + (
    "SELECT contract_id, contract_length_in_months, contract_length_in_months_category FROM customer_report"
)
PURCHASE_TENURE_SQL = LAYERS_CTE + (
    "SELECT contract_id, product_purchase_length_in_months, product_purchase_length_category FROM customer_report"
)
CHURN_CAUSE_SQL = LAYERS_CTE + (
    "SELECT contract_id, lost_or_existing, impact_of_product_cancellation_to_customer FROM customer_report"
)
PRODUCT_LIFETIME_SQL = LAYERS_CTE + "SELECT * FROM product_lifetime"
DISCONTINUATION_EFFECT_SQL = LAYERS_CTE + (
    "SELECT product_purchase_id, contract_id, product_id, is_product_finished, is_last_product, "
    "products_finished_leading_to_customer_left FROM purchase_effect"
)
PURCHASE_INTENSITY_METRICS_SQL = LAYERS_CTE + (
    "SELECT contract_id, product_purchase_count, turnover_weighted_product_purchase_count, "
    "count_product_purchase_category, turnover_weighted_product_purchase_count_category FROM customer_report"
)
CONTRACT_TURNOVER_BINS_SQL = LAYERS_CTE + (
    "SELECT contract_id, contract_turnover_wo_vat_usd, contract_turnover_wo_vat_category FROM customer_report"
)
CHURN_TURNOVER_SUMMARY_SQL = LAYERS_CTE + """
SELECT lost_or_existing, count(*) AS contracts, count(contract_turnover_wo_vat_usd) AS invoiced_contracts,
       CAST(sum(contract_turnover_wo_vat_usd) AS DECIMAL(38,9)) AS turnover_wo_vat_usd
FROM customer_report GROUP BY lost_or_existing
"""
CHURN_PROFILE_BY_BRANCH_SQL = LAYERS_CTE + """
SELECT r.branch_id, b.branch_name, count(*) AS contracts,
       count(*) FILTER (WHERE lost_or_existing = 'lost') AS lost_contracts,
       CAST(count(*) FILTER (WHERE lost_or_existing = 'lost') AS DOUBLE) / count(*) AS lost_share
FROM customer_report r LEFT JOIN stage_branch b ON r.branch_id = b.branch_id
GROUP BY r.branch_id, b.branch_name
"""
CHURN_BY_LOSS_MONTH_SQL = LAYERS_CTE + """
SELECT CAST(date_trunc('month', least(
         CASE WHEN contract_valid_to < DATE '2024-10-01' THEN contract_valid_to END,
         CASE WHEN max_product_valid_to < DATE '2024-07-01' THEN max_product_valid_to END)) AS DATE) AS loss_month,
       count(*) AS lost_contracts, avg(CAST(contract_length_in_months AS DOUBLE)) AS avg_contract_length_in_months
FROM customer_report WHERE lost_or_existing = 'lost' GROUP BY 1
"""
TENURE_SUMMARY_SQL = LAYERS_CTE + """
SELECT lost_or_existing, count(*) AS contracts, count(contract_length_in_months) AS measured_contracts,
       CAST(median(CAST(contract_length_in_months AS DOUBLE)) AS DOUBLE) AS median_months,
       avg(CAST(contract_length_in_months AS DOUBLE)) AS mean_months,
       CAST(median(CAST(product_purchase_length_in_months AS DOUBLE)) AS DOUBLE) AS median_purchase_months,
       avg(CAST(product_purchase_length_in_months AS DOUBLE)) AS mean_purchase_months
FROM customer_report GROUP BY lost_or_existing
"""
PURCHASE_INTENSITY_BY_BIN_SQL = LAYERS_CTE + """
SELECT bin_kind, bin_label, count(*) AS contracts,
       count(*) FILTER (WHERE lost_or_existing = 'lost') AS lost_contracts,
       CAST(sum(product_purchase_count) AS BIGINT) AS purchases,
       CAST(sum(contract_turnover_wo_vat_usd) AS DECIMAL(38,9)) AS turnover_wo_vat_usd
FROM (
  SELECT 'count' AS bin_kind, count_product_purchase_category AS bin_label, * FROM customer_report
  UNION ALL
  SELECT 'turnover', contract_turnover_wo_vat_category, * FROM customer_report
  UNION ALL
  SELECT 'weighted', turnover_weighted_product_purchase_count_category, * FROM customer_report
) GROUP BY bin_kind, bin_label
"""
PRODUCT_DISCONTINUATION_SQL = LAYERS_CTE + """
SELECT l.product_id, n.product_name, l.max_product_template_valid_to, l.is_product_finished,
       CAST(coalesce(e.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(e.contracts, 0) AS BIGINT) AS contracts,
       CAST(coalesce(e.lost_contracts, 0) AS BIGINT) AS lost_contracts
FROM product_lifetime l
LEFT JOIN (
  SELECT product_id, count(*) AS purchases, count(DISTINCT contract_id) AS contracts,
         count(DISTINCT CASE WHEN products_finished_leading_to_customer_left = 'leading to customer_left'
                             THEN contract_id END) AS lost_contracts
  FROM purchase_effect GROUP BY product_id) e ON l.product_id = e.product_id
LEFT JOIN core_product n ON l.product_id = n.product_id
"""
TOP_PRODUCTS_BY_LOST_CONTRACTS_SQL = PRODUCT_DISCONTINUATION_SQL.replace(
    LAYERS_CTE, LAYERS_CTE.rstrip() + ",\nproduct_discontinuation AS (", 1
) + """)
SELECT CAST(row_number() OVER (ORDER BY lost_contracts DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, lost_contracts
FROM product_discontinuation WHERE lost_contracts > 0
ORDER BY lost_contracts DESC, product_id LIMIT 10
"""
CHURN_CAUSE_SUMMARY_SQL = LAYERS_CTE + """
SELECT impact_of_product_cancellation_to_customer, count(*) AS contracts,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM customer_report WHERE lost_or_existing = 'lost' GROUP BY 1
"""
REGISTRATION_COHORT_CHURN_SQL = LAYERS_CTE + """
SELECT CAST(date_trunc('month', registred_date) AS DATE) AS cohort_month, count(*) AS contracts,
       count(*) FILTER (WHERE lost_or_existing = 'lost') AS lost_contracts,
       count(*) FILTER (WHERE lost_or_existing <> 'lost') AS existing_contracts,
       CAST(count(*) FILTER (WHERE lost_or_existing = 'lost') AS DOUBLE) / count(*) AS lost_share
FROM customer_report GROUP BY 1
"""
END_REASON_PROFILE_SQL = LAYERS_CTE + """
SELECT lower(regexp_replace(registration_end_reason, '^\\s+|\\s+$', '', 'g')) AS reason, count(*) AS contracts,
       count(*) FILTER (WHERE lost_or_existing = 'lost') AS lost_contracts
FROM customer_report GROUP BY 1
"""
MONTHLY_NET_TURNOVER_SQL = LAYERS_CTE + """
SELECT CAST(date_trunc('month', date_issue) AS DATE) AS issue_month, count(*) AS invoices,
       count(DISTINCT contract_id) AS contracts,
       CAST(sum(amount_wo_vat_usd) AS DECIMAL(38,9)) AS net_turnover_wo_vat_usd,
       CAST(sum(amount_w_vat_usd) AS DECIMAL(38,9)) AS gross_w_vat_usd
FROM core_invoice_rows GROUP BY 1
"""
BRANCH_TURNOVER_BY_YEAR_SQL = LAYERS_CTE + """
SELECT c.branch_id, CAST(year(i.date_issue) AS INTEGER) AS issue_year, b.branch_name, count(*) AS invoices,
       count(DISTINCT i.contract_id) AS contracts, CAST(sum(i.amount_wo_vat_usd) AS DECIMAL(38,9))
         AS net_turnover_wo_vat_usd
FROM core_invoice_rows i JOIN core_contract c ON i.contract_id = c.contract_id
LEFT JOIN stage_branch b ON c.branch_id = b.branch_id
GROUP BY c.branch_id, year(i.date_issue), b.branch_name
"""
CONTRACT_INVOICE_SEQUENCE_SQL = LAYERS_CTE + """
SELECT contract_id, CAST(sum(n) AS BIGINT) AS invoices, min(date_issue) AS first_issue, max(date_issue) AS last_issue,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
FROM (
  SELECT contract_id, date_issue, n,
         date_issue - lag(date_issue) OVER (PARTITION BY contract_id ORDER BY date_issue) AS gap
  FROM (SELECT contract_id, date_issue, count(*) AS n FROM core_invoice_rows
        WHERE date_issue IS NOT NULL GROUP BY ALL))
GROUP BY contract_id
"""
PURCHASE_STATUS_BREAKDOWN_SQL = LAYERS_CTE + """
SELECT product_status, count(*) AS purchases,
       count(*) FILTER (WHERE contract_id IN (SELECT contract_id FROM core_contract)) AS with_contract
FROM stage_purchase WHERE product_category IN ('rent', 'product') GROUP BY product_status
"""
PRODUCT_LIFETIME_BY_START_SQL = LAYERS_CTE + """
SELECT product_id, min(product_valid_from) AS first_valid_from, max(product_valid_to) AS last_valid_to,
       count(*) AS purchases,
       count(*) FILTER (WHERE product_valid_to IS NULL OR product_valid_to >= DATE '2024-10-01')
         AS active_after_cutoff
FROM report_purchase GROUP BY product_id
"""
CORE_INVOICE_RECONCILIATION_SQL = LAYERS_CTE + """
SELECT s.n AS source_rows, k.n AS kept_rows, r.n AS rejected_rows, k.n + r.n = s.n AS balanced
FROM (SELECT count(*) AS n FROM stage_invoice) s,
     (SELECT count(*) AS n FROM core_invoice_rows) k,
     (SELECT count(*) AS n FROM stage_invoice i LEFT JOIN (SELECT DISTINCT contract_id FROM core_contract) c
        ON i.contract_id = c.contract_id
      WHERE NOT i.flag_invoice_issued OR i.invoice_type <> 'invoice' OR i.contract_id IS NULL
            OR c.contract_id IS NULL) r
"""
CORE_PURCHASE_RECONCILIATION_SQL = LAYERS_CTE + """
SELECT s.n AS source_rows, k.n AS kept_rows, r.n AS rejected_rows, k.n + r.n = s.n AS balanced
FROM (SELECT count(*) AS n FROM stage_purchase) s, (SELECT count(*) AS n FROM core_purchase) k,
     (SELECT count(*) AS n FROM stage_purchase
      WHERE product_category IS NULL OR product_category NOT IN ('rent', 'product')) r
"""
CORE_PRODUCT_RECONCILIATION_SQL = LAYERS_CTE + """
SELECT s.n AS source_rows, k.n AS kept_rows, r.n AS rejected_rows, k.n + r.n = s.n AS balanced
FROM (SELECT count(*) AS n FROM stage_product) s, (SELECT count(*) AS n FROM core_product) k,
     (SELECT count(*) AS n FROM stage_product
      WHERE product_category IS NULL OR product_category NOT IN ('rent', 'product')) r
"""
LAYER_ROW_COUNTS_SQL = LAYERS_CTE + """
SELECT * FROM (VALUES
  ('branch', 'L0', (SELECT count(*) FROM branch)), ('branch', 'L1', (SELECT count(*) FROM stage_branch)),
  ('status', 'L0', (SELECT count(*) FROM package_status)),
  ('status', 'L1', (SELECT count(*) FROM stage_package_status)),
  ('product', 'L0', (SELECT count(*) FROM product)), ('product', 'L1', (SELECT count(*) FROM stage_product)),
  ('product', 'L2', (SELECT count(*) FROM core_product)),
  ('contract', 'L0', (SELECT count(*) FROM contract)), ('contract', 'L1', (SELECT count(*) FROM stage_contract)),
  ('contract', 'L2', (SELECT count(*) FROM core_contract)),
  ('purchase', 'L0', (SELECT count(*) FROM product_purchase)),
  ('purchase', 'L1', (SELECT count(*) FROM stage_purchase)),
  ('purchase', 'L2', (SELECT count(*) FROM core_purchase)),
  ('invoice', 'L0', (SELECT count(*) FROM invoice)), ('invoice', 'L1', (SELECT count(*) FROM stage_invoice)),
  ('invoice', 'L2', (SELECT count(*) FROM core_invoice_rows))
) AS t(entity, layer, row_count)
"""
ORPHAN_PURCHASE_BOUNDARY_SQL = LAYERS_CTE + """
SELECT CAST(coalesce(o.position, p.position) AS INTEGER) AS position, o.orphan_contract_id, p.lowest_contract_id
FROM (SELECT row_number() OVER (ORDER BY k DESC) AS position, k AS orphan_contract_id
      FROM (SELECT DISTINCT contract_id AS k FROM core_purchase WHERE contract_id IS NOT NULL
            AND contract_id NOT IN (SELECT contract_id FROM core_contract)) ORDER BY k DESC LIMIT 10) o
FULL JOIN (SELECT row_number() OVER (ORDER BY k) AS position, k AS lowest_contract_id
      FROM (SELECT DISTINCT contract_id AS k FROM core_contract) ORDER BY k LIMIT 10) p
ON o.position = p.position
"""

# Queries over the raw extracts alone.
DUPLICATE_INVOICE_IDS_SQL = """
SELECT id_invoice, count(*) AS occurrences FROM invoice WHERE id_invoice IS NOT NULL
GROUP BY id_invoice HAVING count(*) > 1
"""
DUPLICATE_PRODUCT_ROWS_SQL = """
SELECT * FROM product WHERE id_product IN (
  SELECT id_product FROM product WHERE id_product IS NOT NULL GROUP BY id_product HAVING count(*) > 1)
"""
ORPHAN_PURCHASES_SQL = """
SELECT id_package, id_contract FROM product_purchase p
WHERE id_contract IS NULL OR NOT EXISTS (SELECT 1 FROM contract c WHERE c.id_contract = p.id_contract)
"""
UNEXPECTED_INVOICE_TYPES_SQL = """
SELECT invoice_type, count(*) AS occurrences FROM invoice WHERE invoice_type NOT IN (1, 2, 3, 4)
GROUP BY invoice_type
"""
PREVIOUS_INVOICE_REPEAT_PROFILE_SQL = """
SELECT id_invoice_old, count(*) AS occurrences FROM invoice GROUP BY id_invoice_old HAVING count(*) > 1
"""
PRODUCT_CATEGORY_DOMAIN_SQL = """
SELECT category, count(*) AS rows, coalesce(category IN ('rent', 'product'), false) AS kept
FROM product GROUP BY category
"""
LATE_INVOICE_PROFILE_SQL = """
SELECT CASE WHEN d <= 0 THEN 'same day' WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30'
            WHEN d <= 90 THEN '31-90' WHEN d <= 365 THEN '91-365' ELSE 'over 365' END AS delay_band,
       count(*) AS invoices, max(d) AS max_delay_days
FROM (SELECT CAST(floor((epoch(date_insert) - epoch(date)) / 86400) AS BIGINT) AS d FROM invoice
      WHERE date IS NOT NULL AND date_insert IS NOT NULL) GROUP BY 1
"""
ORPHAN_INVOICE_BOUNDARY_SQL = """
SELECT CAST(coalesce(o.position, p.position) AS INTEGER) AS position, o.orphan_contract_id, p.lowest_contract_id
FROM (SELECT row_number() OVER (ORDER BY k DESC) AS position, k AS orphan_contract_id
      FROM (SELECT DISTINCT invoice_id_contract AS k FROM invoice WHERE invoice_id_contract IS NOT NULL
            AND invoice_id_contract NOT IN (SELECT id_contract FROM contract)) ORDER BY k DESC LIMIT 10) o
FULL JOIN (SELECT row_number() OVER (ORDER BY k) AS position, k AS lowest_contract_id
      FROM (SELECT DISTINCT id_contract AS k FROM contract) ORDER BY k LIMIT 10) p
ON o.position = p.position
"""
REFERENTIAL_INTEGRITY_SUMMARY_SQL = """
WITH rel AS (
  SELECT 'purchase_contract' AS relation, id_contract IN (SELECT id_contract FROM contract) AS hit
    FROM product_purchase
  UNION ALL SELECT 'purchase_product', id_package_template IN (SELECT id_product FROM product) FROM product_purchase
  UNION ALL SELECT 'purchase_status', package_status IN (SELECT id_status FROM package_status) FROM product_purchase
  UNION ALL SELECT 'invoice_contract', invoice_id_contract IN (SELECT id_contract FROM contract) FROM invoice
  UNION ALL SELECT 'contract_branch', CAST(id_branch AS VARCHAR) IN (SELECT id_branch FROM branch) FROM contract
  UNION ALL SELECT 'purchase_branch', CAST(id_branch AS VARCHAR) IN (SELECT id_branch FROM branch)
    FROM product_purchase
  UNION ALL SELECT 'invoice_branch', CAST(id_branch AS VARCHAR) IN (SELECT id_branch FROM branch) FROM invoice
)
SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE hit) AS matched_rows,
       count(*) FILTER (WHERE hit IS NOT TRUE) AS orphan_rows
FROM rel GROUP BY relation
"""
CONTRACT_DELIVERY_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_contract ORDER BY load_date DESC) AS rn
  FROM contract WHERE id_contract IS NOT NULL) WHERE rn = 1
"""
INVOICE_DEDUP_MERGE_SQL = """
SELECT DISTINCT * FROM invoice WHERE id_invoice IS NOT NULL
"""
INVOICE_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM invoice
WHERE id_invoice IS NOT NULL AND invoice_id_contract IS NOT NULL AND date IS NOT NULL
"""
INVOICE_QUARANTINE_SQL = """
SELECT id_invoice, CASE WHEN id_invoice IS NULL THEN 'null_id' WHEN invoice_id_contract IS NULL THEN 'null_contract'
                        ELSE 'null_issue_date' END AS reason
FROM invoice WHERE id_invoice IS NULL OR invoice_id_contract IS NULL OR date IS NULL
"""
STREAM_CONTRACT_TURNOVER_SQL = LAYERS_CTE + """
SELECT contract_id, count(*) AS invoices, CAST(sum(amount_wo_vat_usd) AS DECIMAL(38,9))
         AS contract_turnover_wo_vat_usd
FROM core_invoice_rows GROUP BY contract_id
"""
STREAM_MONTHLY_INVOICE_TOTALS_SQL = LAYERS_CTE + """
SELECT CAST(date_trunc('month', date_issue) AS DATE) AS issue_month, invoice_type, count(*) AS invoices,
       count(*) FILTER (WHERE flag_invoice_issued) AS issued_invoices,
       CAST(sum(amount_w_vat_usd) AS DECIMAL(38,9)) AS gross_w_vat_usd
FROM stage_invoice GROUP BY 1, 2
"""

PURCHASE_REPORT_SQL = LAYERS_CTE + """
SELECT c.contract_id, c.branch_id, c.contract_valid_from, c.contract_valid_to, c.contract_length_in_months,
       c.registration_end_reason, c.flag_prolongation, c.flag_send_email, c.contract_status,
       c.contract_turnover_wo_vat_usd, c.product_purchase_count, c.turnover_weighted_product_purchase_count,
       c.lost_or_existing, c.impact_of_product_cancellation_to_customer, p.product_purchase_id, p.product_id,
       e.min_product_template_valid_from, e.max_product_template_valid_to, e.is_product_finished,
       e.products_finished_leading_to_customer_left, p.product_name, p.product_type, p.product_valid_from,
       p.product_valid_to, c.min_product_valid_from, c.max_product_valid_to, e.is_last_product,
       c.product_purchase_length_in_months, p.price_wo_vat_usd, p.price_w_vat_usd, p.flag_unlimited_product,
       c.product_purchase_length_category, c.contract_length_in_months_category, c.count_product_purchase_category,
       c.contract_turnover_wo_vat_category, c.turnover_weighted_product_purchase_count_category
FROM report_purchase p
JOIN purchase_effect e ON p.product_purchase_id = e.product_purchase_id
JOIN customer_report c ON p.contract_id = c.contract_id
"""

# One row per (table, check): the raw-layer suite.
RAW_QUALITY_SUITE_SQL = """
WITH dup AS (
  SELECT 'branch' AS t, count(*) AS n FROM (SELECT id_branch FROM branch WHERE id_branch IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'package_status', count(*) FROM (SELECT id_status FROM package_status
    WHERE id_status IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'product', count(*) FROM (SELECT id_product FROM product WHERE id_product IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'contract', count(*) FROM (SELECT id_contract FROM contract WHERE id_contract IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'product_purchase', count(*) FROM (SELECT id_package FROM product_purchase
    WHERE id_package IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'invoice', count(*) FROM (SELECT id_invoice FROM invoice WHERE id_invoice IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
)
SELECT t AS table_name, 'duplicate_key' AS check_name, n AS failing_rows FROM dup
UNION ALL SELECT 'branch', 'null_key', count(*) FILTER (WHERE id_branch IS NULL) FROM branch
UNION ALL SELECT 'package_status', 'null_key', count(*) FILTER (WHERE id_status IS NULL) FROM package_status
UNION ALL SELECT 'package_status', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM package_status
UNION ALL SELECT 'product', 'null_key', count(*) FILTER (WHERE id_product IS NULL) FROM product
UNION ALL SELECT 'contract', 'null_key', count(*) FILTER (WHERE id_contract IS NULL) FROM contract
UNION ALL SELECT 'product_purchase', 'null_key', count(*) FILTER (WHERE id_package IS NULL) FROM product_purchase
UNION ALL SELECT 'product_purchase', 'null_start', count(*) FILTER (WHERE start_date IS NULL) FROM product_purchase
UNION ALL SELECT 'product_purchase', 'null_end', count(*) FILTER (WHERE end_date IS NULL) FROM product_purchase
UNION ALL SELECT 'product_purchase', 'orphan_contract', count(*) FROM product_purchase
  WHERE id_contract IS NOT NULL AND id_contract NOT IN (SELECT id_contract FROM contract WHERE id_contract IS NOT NULL)
UNION ALL SELECT 'product_purchase', 'orphan_product', count(*) FROM product_purchase
  WHERE id_package_template IS NOT NULL
    AND id_package_template NOT IN (SELECT id_product FROM product WHERE id_product IS NOT NULL)
UNION ALL SELECT 'product_purchase', 'orphan_status', count(*) FROM product_purchase
  WHERE package_status IS NOT NULL
    AND package_status NOT IN (SELECT id_status FROM package_status WHERE id_status IS NOT NULL)
UNION ALL SELECT 'invoice', 'null_key', count(*) FILTER (WHERE id_invoice IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'orphan_contract', count(*) FROM invoice
  WHERE invoice_id_contract IS NOT NULL
    AND invoice_id_contract NOT IN (SELECT id_contract FROM contract WHERE id_contract IS NOT NULL)
UNION ALL SELECT 'invoice', 'unexpected_type', count(*) FROM invoice
  WHERE invoice_type IS NOT NULL AND invoice_type NOT IN (1, 2, 3, 4)
"""

STAGING_QUALITY_SUITE_SQL = LAYERS_CTE + """
SELECT * FROM (
  SELECT 'stage_branch' AS table_name, 'duplicate_key' AS check_name,
         (SELECT count(*) FROM (SELECT branch_id FROM stage_branch WHERE branch_id IS NOT NULL GROUP BY 1
          HAVING count(*) > 1)) AS failing_rows
  UNION ALL SELECT 'stage_branch', 'null_key', (SELECT count(*) FROM stage_branch WHERE branch_id IS NULL)
  UNION ALL SELECT 'stage_branch', 'rows_removed', (SELECT count(*) FROM branch) - (SELECT count(*) FROM stage_branch)
  UNION ALL SELECT 'stage_package_status', 'duplicate_key', (SELECT count(*) FROM (SELECT product_status_id
    FROM stage_package_status WHERE product_status_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_package_status', 'null_key',
    (SELECT count(*) FROM stage_package_status WHERE product_status_id IS NULL)
  UNION ALL SELECT 'stage_package_status', 'rows_removed',
    (SELECT count(*) FROM package_status) - (SELECT count(*) FROM stage_package_status)
  UNION ALL SELECT 'stage_product', 'duplicate_key', (SELECT count(*) FROM (SELECT product_id FROM stage_product
    WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_product', 'null_key', (SELECT count(*) FROM stage_product WHERE product_id IS NULL)
  UNION ALL SELECT 'stage_product', 'rows_removed', (SELECT count(*) FROM product) - (SELECT count(*) FROM stage_product)
  UNION ALL SELECT 'stage_contract', 'duplicate_key', (SELECT count(*) FROM (SELECT contract_id FROM stage_contract
    WHERE contract_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_contract', 'null_key', (SELECT count(*) FROM stage_contract WHERE contract_id IS NULL)
  UNION ALL SELECT 'stage_contract', 'rows_removed',
    (SELECT count(*) FROM contract) - (SELECT count(*) FROM stage_contract)
  UNION ALL SELECT 'stage_purchase', 'duplicate_key', (SELECT count(*) FROM (SELECT product_purchase_id
    FROM stage_purchase WHERE product_purchase_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_purchase', 'null_key',
    (SELECT count(*) FROM stage_purchase WHERE product_purchase_id IS NULL)
  UNION ALL SELECT 'stage_purchase', 'rows_removed',
    (SELECT count(*) FROM product_purchase) - (SELECT count(*) FROM stage_purchase)
  UNION ALL SELECT 'stage_invoice', 'duplicate_key', (SELECT count(*) FROM (SELECT invoice_id FROM stage_invoice
    WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_invoice', 'null_key', (SELECT count(*) FROM stage_invoice WHERE invoice_id IS NULL)
  UNION ALL SELECT 'stage_invoice', 'rows_removed', (SELECT count(*) FROM invoice) - (SELECT count(*) FROM stage_invoice)
  UNION ALL SELECT 'stage_purchase', 'orphan_contract', (SELECT count(*) FROM stage_purchase WHERE contract_id IS NOT NULL
    AND contract_id NOT IN (SELECT contract_id FROM stage_contract WHERE contract_id IS NOT NULL))
  UNION ALL SELECT 'stage_purchase', 'unmatched_product', (SELECT count(*) FROM stage_purchase
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stage_product))
  UNION ALL SELECT 'stage_purchase', 'unmatched_status', (SELECT count(*) FROM stage_purchase
    WHERE product_status_id IS NOT NULL
      AND product_status_id NOT IN (SELECT product_status_id FROM stage_package_status))
  UNION ALL SELECT 'stage_invoice', 'orphan_contract', (SELECT count(*) FROM stage_invoice WHERE contract_id IS NOT NULL
    AND contract_id NOT IN (SELECT contract_id FROM stage_contract WHERE contract_id IS NOT NULL))
  UNION ALL SELECT 'stage_invoice', 'unknown_type', (SELECT count(*) FROM stage_invoice WHERE invoice_type = 'unknown')
)
"""

CORE_QUALITY_SUITE_SQL = LAYERS_CTE + """
SELECT * FROM (
  SELECT 'core_contract' AS table_name, 'duplicate_key' AS check_name,
         (SELECT count(*) FROM (SELECT contract_id FROM core_contract WHERE contract_id IS NOT NULL GROUP BY 1
          HAVING count(*) > 1)) AS failing_rows
  UNION ALL SELECT 'core_contract', 'null_key', (SELECT count(*) FROM core_contract WHERE contract_id IS NULL)
  UNION ALL SELECT 'core_product', 'duplicate_key', (SELECT count(*) FROM (SELECT product_id FROM core_product
    WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'core_product', 'null_key', (SELECT count(*) FROM core_product WHERE product_id IS NULL)
  UNION ALL SELECT 'core_purchase', 'duplicate_key', (SELECT count(*) FROM (SELECT product_purchase_id
    FROM core_purchase WHERE product_purchase_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'core_purchase', 'null_key', (SELECT count(*) FROM core_purchase WHERE product_purchase_id IS NULL)
  UNION ALL SELECT 'core_invoice', 'duplicate_key', (SELECT count(*) FROM (SELECT invoice_id FROM core_invoice_rows
    WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'core_invoice', 'null_key', (SELECT count(*) FROM core_invoice_rows WHERE invoice_id IS NULL)
  UNION ALL SELECT 'core_purchase', 'orphan_contract', (SELECT count(*) FROM core_purchase WHERE contract_id IS NOT NULL
    AND contract_id NOT IN (SELECT contract_id FROM core_contract))
  UNION ALL SELECT 'core_purchase', 'null_contract', (SELECT count(*) FROM core_purchase WHERE contract_id IS NULL)
  UNION ALL SELECT 'core_invoice', 'orphan_contract', (SELECT count(*) FROM core_invoice_rows
    WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM core_contract))
  UNION ALL SELECT 'core_invoice', 'unreconciled', CASE WHEN (SELECT count(*) FROM stage_invoice)
    = (SELECT count(*) FROM core_invoice_rows) + (SELECT count(*) FROM stage_invoice
       WHERE NOT flag_invoice_issued OR invoice_type <> 'invoice' OR contract_id IS NULL
             OR contract_id NOT IN (SELECT contract_id FROM core_contract)) THEN 0 ELSE 1 END
  UNION ALL SELECT 'core_purchase', 'unreconciled', CASE WHEN (SELECT count(*) FROM stage_purchase)
    = (SELECT count(*) FROM core_purchase) + (SELECT count(*) FROM stage_purchase
       WHERE product_category IS NULL OR product_category NOT IN ('rent', 'product')) THEN 0 ELSE 1 END
  UNION ALL SELECT 'core_product', 'unreconciled', CASE WHEN (SELECT count(*) FROM stage_product)
    = (SELECT count(*) FROM core_product) + (SELECT count(*) FROM stage_product
       WHERE product_category IS NULL OR product_category NOT IN ('rent', 'product')) THEN 0 ELSE 1 END
)
"""

CHURN_BY_TENURE_BIN_SQL = LAYERS_CTE + """
SELECT contract_length_in_months_category, count(*) AS contracts,
       count(*) FILTER (WHERE lost_or_existing = 'lost') AS lost_contracts,
       CAST(count(*) FILTER (WHERE lost_or_existing = 'lost') AS DOUBLE) / count(*) AS lost_share
FROM customer_report GROUP BY 1
"""
PAYMENT_DELAY_PROFILE_SQL = LAYERS_CTE + """
SELECT CAST(year(date_issue) AS INTEGER) AS issue_year, count(*) AS issued_invoices,
       count(*) FILTER (WHERE paid_date IS NOT NULL) AS paid_invoices,
       count(*) FILTER (WHERE paid_date IS NOT NULL AND paid_date > due_date) AS paid_late,
       count(*) FILTER (WHERE paid_date IS NULL) AS unpaid_invoices,
       avg(CAST(paid_date - date_issue AS DOUBLE)) AS avg_days_to_pay,
       CAST(max(paid_date - date_issue) AS INTEGER) AS max_days_to_pay
FROM stage_invoice WHERE flag_invoice_issued GROUP BY 1
"""

LAST_PRODUCT_TYPE_CHURN_SQL = LAYERS_CTE + """
SELECT product_type, count(*) AS contracts, count(*) FILTER (WHERE lost_or_existing = 'lost') AS lost_contracts,
       CAST(count(*) FILTER (WHERE lost_or_existing = 'lost') AS DOUBLE) / count(*) AS lost_share
FROM (SELECT DISTINCT p.product_type, e.contract_id, m.lost_or_existing
      FROM purchase_effect e JOIN report_purchase p ON e.product_purchase_id = p.product_purchase_id
      JOIN contract_metrics m ON e.contract_id = m.contract_id
      WHERE e.is_last_product)
GROUP BY product_type
"""

CONTRACT_TURNOVER_TREND_SQL = LAYERS_CTE + """
SELECT *, CAST(last_12_months_usd - previous_12_months_usd AS DECIMAL(38,9)) AS change_usd FROM (
  SELECT m.contract_id, m.lost_or_existing, m.contract_valid_from, m.last_activity,
         CAST(coalesce(sum(i.amount_wo_vat_usd) FILTER (
           WHERE i.date_issue > m.last_activity - INTERVAL 12 MONTH AND i.date_issue <= m.last_activity), 0)
           AS DECIMAL(38,9)) AS last_12_months_usd,
         CAST(coalesce(sum(i.amount_wo_vat_usd) FILTER (
           WHERE i.date_issue > m.last_activity - INTERVAL 24 MONTH
             AND i.date_issue <= m.last_activity - INTERVAL 12 MONTH), 0) AS DECIMAL(38,9)) AS previous_12_months_usd
  FROM (SELECT *, least(contract_valid_to, max_product_valid_to, DATE '2024-10-01') AS last_activity
        FROM contract_metrics) m
  LEFT JOIN core_invoice_rows i ON i.contract_id = m.contract_id
  GROUP BY ALL)
"""
CUSTOMER_SURVIVAL_CURVE_SQL = LAYERS_CTE + """
, ended AS (
  SELECT *, CASE WHEN lost_or_existing = 'existing' THEN DATE '2024-10-01' ELSE least(
    CASE WHEN contract_valid_to < DATE '2024-10-01' THEN contract_valid_to END,
    CASE WHEN max_product_valid_to < DATE '2024-07-01' THEN max_product_valid_to END) END AS until
  FROM contract_metrics
), tenure AS (
  SELECT lost_or_existing, (year(until) - year(contract_valid_from)) * 12
         + month(until) - month(contract_valid_from) AS months FROM ended
), curve AS (
  SELECT CAST(m.month AS BIGINT) AS tenure_months,
         (SELECT count(*) FROM tenure WHERE months >= m.month) AS at_risk,
         (SELECT count(*) FROM tenure WHERE months = m.month AND lost_or_existing = 'lost') AS lost_contracts
  FROM (SELECT unnest(range(0, (SELECT max(months) FROM tenure) + 1)) AS month) m
)
SELECT *, product(1 - lost_contracts / at_risk) OVER (ORDER BY tenure_months) AS survival_share FROM curve
"""


def _references_sql() -> str:
    relations = [
        ("stage_contract_branch", "stage_contract", "branch_id", "stage_branch"),
        ("stage_invoice_branch", "stage_invoice", "branch_id", "stage_branch"),
        ("core_contract_branch", "core_contract", "branch_id", "stage_branch"),
        ("core_invoice_branch", "core_invoice_rows", "branch_id", "stage_branch"),
        ("core_purchase_product", "core_purchase", "product_id", "core_product"),
    ]
    return "\nUNION ALL ".join(
        f"""SELECT '{relation}' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE {key} IN (SELECT {key} FROM {parent})) AS matched_rows,
  count(*) FILTER (WHERE {key} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {parent})) AS unknown_rows,
  count(DISTINCT {key}) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {parent})) AS unknown_keys
FROM {child}"""
        for relation, child, key, parent in relations
    )


def _attribute_gaps_sql() -> str:
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
  (SELECT count(*) FROM product_purchase WHERE id_package_template IN (
    SELECT product_id FROM {table} WHERE {column} IS NULL)) AS purchases
FROM {table}"""
        for table in ("stage_product", "core_product")
        for column in ("product_name", "product_type", "product_category")
    )


LAYER_LOOKUP_REFERENCES_SQL = LAYERS_CTE + _references_sql()
PRODUCT_ATTRIBUTE_GAPS_SQL = LAYERS_CTE + _attribute_gaps_sql()


def _raw_null_profile_sql() -> str:
    parts = []
    for table, ddl in RAW_DDL.items():
        for column in ddl.split(","):
            name = column.split()[0]
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows, "
                f'count(*) FILTER (WHERE "{name}" IS NULL) AS null_rows FROM {table}'
            )
    return "\nUNION ALL ".join(parts)


# NULL counts of every raw column, one SELECT per column.
RAW_NULL_PROFILE_SQL = _raw_null_profile_sql()


def _named() -> dict[str, str]:
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }


REFERENCE_SQL: dict[str, str] = _named()
