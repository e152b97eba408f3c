"""DuckDB SQL stating what the named queries return, over views named after the tables.

Each constant is the expected answer of the query of the same name
(with ``_SQL`` appended); the tests run it in DuckDB and compare it with
the Spark result.  Shared pieces are written once: the strict day parse,
the enriched transactions and the curated daily totals.
"""

# Money is summed exactly, as DECIMAL(38,10), and returned as DOUBLE.
MONEY_SUM = "sum(CAST({c} AS DECIMAL(38,10)))::DOUBLE"

# A day text is a day only in the exact yyyy-MM-dd shape naming a real calendar day.
DAY_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"

ENRICHED_CTE = f"""
enriched AS (
  SELECT t.transaction_id, t.amount, {DAY_SQL.format(c='t.date')} AS date, t.customer_id, t.category_id,
         c.name AS category_name, c.description AS category_description
  FROM transactions t JOIN categories c ON t.category_id = c.id
)"""

CURATED_CTE = f"""
{ENRICHED_CTE},
curated AS (
  SELECT date AS transaction_date, category_id, category_name,
         {MONEY_SUM.format(c='amount')} AS total_amount, count(transaction_id) AS transaction_count
  FROM enriched GROUP BY date, category_id, category_name
)"""

ENRICHED_TRANSACTIONS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

DAILY_CATEGORY_TOTALS_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"

CURATED_WITH_AVG_AMOUNT_SQL = f"""WITH {CURATED_CTE}
SELECT *, CASE WHEN transaction_count = 0 THEN NULL ELSE total_amount / transaction_count END AS avg_amount
FROM curated"""

CURATED_FROM_DATE_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated WHERE transaction_date >= DATE '2024-01-01'"

CURATED_SORTED_SQL = f"""WITH {CURATED_CTE}
SELECT * FROM curated ORDER BY transaction_date ASC NULLS FIRST, category_id ASC NULLS FIRST, category_name ASC NULLS FIRST"""

CURATED_PREVIEW_SQL = CURATED_SORTED_SQL + " LIMIT 10"

CURATED_2024_WINDOW_SQL = f"""WITH {CURATED_CTE}
SELECT * FROM curated WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

SALES_BY_CATEGORY_SQL = f"""WITH {CURATED_CTE}
SELECT category_name, {MONEY_SUM.format(c='total_amount')} AS total_sales, sum(transaction_count)::BIGINT AS total_transactions
FROM curated GROUP BY category_name ORDER BY total_sales DESC NULLS LAST, category_name ASC NULLS LAST"""

SALES_BY_CATEGORY_2024_SQL = f"""WITH {CURATED_CTE}
SELECT category_name, {MONEY_SUM.format(c='total_amount')} AS total_sales, sum(transaction_count)::BIGINT AS total_transactions
FROM curated WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY category_name ORDER BY total_sales DESC NULLS LAST, category_name ASC NULLS LAST"""

CATEGORY_TOTAL_SALES_SQL = f"""WITH {CURATED_CTE}
SELECT category_name, {MONEY_SUM.format(c='total_amount')} AS total_sales
FROM curated GROUP BY category_name ORDER BY total_sales DESC NULLS LAST, category_name ASC NULLS LAST"""

TOP_CATEGORIES_SQL = CATEGORY_TOTAL_SALES_SQL + " LIMIT 5"

DAILY_SALES_TREND_SQL = f"""WITH {CURATED_CTE}
SELECT transaction_date, {MONEY_SUM.format(c='total_amount')} AS daily_total, sum(transaction_count)::BIGINT AS daily_transactions
FROM curated WHERE transaction_date >= DATE '2024-01-01' GROUP BY transaction_date ORDER BY transaction_date"""

MONTHLY_CATEGORY_SALES_SQL = f"""WITH {CURATED_CTE}
SELECT date_trunc('month', transaction_date)::DATE AS month, category_name, {MONEY_SUM.format(c='total_amount')} AS monthly_sales
FROM curated GROUP BY 1, 2 ORDER BY month ASC NULLS LAST, monthly_sales DESC NULLS LAST, category_name ASC NULLS LAST"""

MONTHLY_CATEGORY_SALES_2024_SQL = f"""WITH {CURATED_CTE}
SELECT date_trunc('month', transaction_date)::DATE AS month, category_name, {MONEY_SUM.format(c='total_amount')} AS monthly_sales
FROM curated WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2 ORDER BY month ASC NULLS LAST, monthly_sales DESC NULLS LAST, category_name ASC NULLS LAST"""

TOP_CATEGORY_PER_MONTH_SQL = f"""WITH {CURATED_CTE},
monthly AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, category_name, {MONEY_SUM.format(c='total_amount')} AS monthly_sales
  FROM curated WHERE transaction_date IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month
      ORDER BY monthly_sales DESC NULLS LAST, category_name ASC NULLS LAST) AS rn
  FROM monthly
)
SELECT month, category_name, monthly_sales FROM ranked WHERE rn = 1 ORDER BY month"""

AVG_TRANSACTION_BY_CATEGORY_SQL = f"""WITH {CURATED_CTE}
SELECT category_name,
       avg(CASE WHEN transaction_count = 0 THEN NULL ELSE total_amount / transaction_count END) AS avg_transaction
FROM curated GROUP BY category_name"""

REPORT_TOTAL_RECONCILIATION_SQL = f"""WITH {CURATED_CTE}
SELECT {MONEY_SUM.format(c='total_amount')} AS curated_total, {MONEY_SUM.format(c='total_amount')} AS by_category, {MONEY_SUM.format(c='total_amount')} AS by_month,
       {MONEY_SUM.format(c='total_amount')} AS by_day, sum(transaction_count)::BIGINT AS curated_count
FROM curated"""

ROW_COUNTS_SQL = f"""WITH {CURATED_CTE}
SELECT 'raw' AS relation, count(*)::BIGINT AS row_count FROM transactions
UNION ALL SELECT 'dim', count(*)::BIGINT FROM categories
UNION ALL SELECT 'curated', count(*)::BIGINT FROM curated"""

JOIN_COVERAGE_CHECK_SQL = f"""WITH {ENRICHED_CTE},
ids AS (SELECT DISTINCT id FROM categories WHERE id IS NOT NULL),
m AS (SELECT count(*) AS matched FROM transactions t WHERE t.category_id IN (SELECT id FROM ids))
SELECT (SELECT count(*) FROM transactions)::BIGINT AS raw_rows,
       (SELECT matched FROM m)::BIGINT AS matched_rows,
       ((SELECT count(*) FROM transactions) - (SELECT matched FROM m))::BIGINT AS unmatched_rows,
       (SELECT count(*) FROM enriched)::BIGINT AS joined_rows"""

UNMATCHED_TRANSACTIONS_REPORT_SQL = f"""
SELECT CASE WHEN category_id IS NULL THEN 'null_category' ELSE 'unknown_category' END AS reason,
       category_id, count(*)::BIGINT AS rows, {MONEY_SUM.format(c='amount')} AS amount
FROM transactions t
WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
GROUP BY 1, 2"""

TRANSACTIONS_IN_CATEGORIES_SQL = "SELECT * FROM transactions WHERE category_id IN (1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20)"

DISTINCT_CUSTOMERS_BY_CATEGORY_SQL = f"""WITH {ENRICHED_CTE}
SELECT category_name, count(DISTINCT customer_id)::BIGINT AS customers FROM enriched GROUP BY category_name"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT customer_id, {MONEY_SUM.format(c='amount')} AS total_amount, count(*)::BIGINT AS transactions
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY total_amount DESC NULLS LAST, customer_id ASC LIMIT 10"""

CATEGORY_TREND_FIT_SQL = f"""WITH {CURATED_CTE},
daily AS (
  SELECT category_name, transaction_date, {MONEY_SUM.format(c='total_amount')} AS y,
         (transaction_date - DATE '2024-01-01')::DOUBLE AS x
  FROM curated WHERE transaction_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2
)
SELECT category_name, count(*)::BIGINT AS days,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM daily GROUP BY category_name"""

DATE_PARSE_AUDIT_SQL = f"""
SELECT 'valid' AS status, count(*) FILTER (WHERE {DAY_SQL.format(c='date')} IS NOT NULL)::BIGINT AS rows FROM transactions
UNION ALL SELECT 'invalid', count(*) FILTER (WHERE date IS NOT NULL AND {DAY_SQL.format(c='date')} IS NULL)::BIGINT FROM transactions
UNION ALL SELECT 'null', count(*) FILTER (WHERE date IS NULL)::BIGINT FROM transactions"""

INVALID_DATE_TEXTS_SQL = f"""
SELECT date AS date_text, count(*)::BIGINT AS rows FROM transactions
WHERE date IS NOT NULL AND {DAY_SQL.format(c='date')} IS NULL GROUP BY date"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT transaction_id, amount, date, category_id, customer_id FROM transactions"

TRANSACTION_ID_REPEATS_SQL = """
SELECT transaction_id, count(*)::BIGINT AS rows,
       count(DISTINCT (amount, date, category_id, customer_id))::BIGINT AS distinct_rows,
       count(DISTINCT amount)::BIGINT AS amounts
FROM transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

CUSTOMER_ID_VARIANTS_SQL = """
WITH forms AS (
  SELECT customer_id, upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS normal_id, count(*) AS n
  FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT normal_id, list_sort(list(customer_id)) AS variants, sum(n)::BIGINT AS rows
FROM forms GROUP BY normal_id HAVING count(*) >= 2"""

CHECK_CATEGORY_CONSTRAINTS_SQL = """
SELECT 'duplicate_id' AS rule,
       (SELECT count(*) FROM (SELECT id FROM categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'null_name', count(*) FILTER (WHERE name IS NULL)::BIGINT FROM categories
UNION ALL SELECT 'name_too_long', count(*) FILTER (WHERE length(name) > 100)::BIGINT FROM categories
UNION ALL SELECT 'description_too_long', count(*) FILTER (WHERE length(description) > 255)::BIGINT FROM categories"""

CATEGORY_NAME_COLLISIONS_SQL = """
SELECT name, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id)::BIGINT AS id_count
FROM categories WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2"""

CATEGORY_NAME_VARIANTS_SQL = """
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS normal_name,
       list_sort(list(DISTINCT name)) AS variants, list_sort(list(DISTINCT id)) AS ids
FROM categories WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT name) >= 2"""

CATEGORY_SEED_TABLE_SQL = "SELECT id::INT AS id, name, description FROM category_seed"

DELETE_CATEGORIES_BY_IDS_SQL = """
SELECT * FROM categories WHERE id IS NULL OR id NOT IN (1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20)"""

CATEGORY_SALES_SHARE_SQL = f"""WITH {CURATED_CTE},
by_name AS (
  SELECT transaction_date, category_name, {MONEY_SUM.format(c='total_amount')} AS sales FROM curated GROUP BY 1, 2
),
with_total AS (
  SELECT *, (sum(CAST(sales AS DECIMAL(38,10))) OVER (PARTITION BY transaction_date))::DOUBLE AS day_total FROM by_name
)
SELECT transaction_date, category_name, sales, day_total,
       CASE WHEN day_total = 0 THEN NULL ELSE sales / day_total END AS share
FROM with_total"""

MONTHLY_CATEGORY_GROWTH_SQL = f"""WITH {CURATED_CTE},
monthly AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, category_name,
         {MONEY_SUM.format(c='total_amount')} AS monthly_sales
  FROM curated WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.month, m.category_name, m.monthly_sales, p.monthly_sales AS previous_sales,
       m.monthly_sales - p.monthly_sales AS change,
       CASE WHEN p.monthly_sales = 0 THEN NULL ELSE (m.monthly_sales - p.monthly_sales) / p.monthly_sales END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.category_name IS NOT DISTINCT FROM m.category_name AND p.month = (m.month - INTERVAL 1 MONTH)::DATE"""

# The per-day customer count is exact, so it meets any relative error bound.
APPROX_DISTINCT_CUSTOMERS_BY_DAY_SQL = f"""
SELECT {DAY_SQL.format(c='date')} AS transaction_date, count(DISTINCT customer_id)::DOUBLE AS customers_estimate
FROM transactions GROUP BY 1"""

CUSTOMER_SPEND_BY_NORMAL_ID_SQL = f"""
WITH stored AS (
  SELECT customer_id, {MONEY_SUM.format(c='amount')} AS spend, count(*) AS n
  FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS normal_id,
       {MONEY_SUM.format(c='spend')} AS total_amount, sum(n)::BIGINT AS transactions, count(*)::BIGINT AS forms
FROM stored GROUP BY 1 ORDER BY total_amount DESC NULLS LAST, normal_id ASC LIMIT 10"""

FETCH_DIMENSION_JDBC_SQL = "SELECT id, name, description FROM categories"

# Landing lines typed with the fixed raw schema: one row per distinct non-blank
# (file_path, line_number); a field of the wrong JSON type is NULL and marks the line corrupt.
SCANNED_CTE = """
listed AS (SELECT DISTINCT file_path, line_number, arrived_at, line FROM txn_lines),
flagged AS (
  SELECT *, regexp_full_match(line, '\\s*') AS blank,
         coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS is_obj
  FROM listed
),
objects AS (SELECT *, CASE WHEN is_obj THEN line END AS obj FROM flagged),
kinds AS (
  SELECT *,
    json_type(obj, '$.transaction_id') AS k_tid,
    json_type(obj, '$.amount') AS k_amt,
    json_type(obj, '$.date') AS k_date,
    json_type(obj, '$.category_id') AS k_cat,
    json_type(obj, '$.customer_id') AS k_cust
  FROM objects WHERE NOT blank
),
scanned AS (
  SELECT file_path, line_number, arrived_at, line,
    CASE WHEN k_tid = 'VARCHAR' THEN json_extract_string(obj, '$.transaction_id') END AS transaction_id,
    CASE WHEN k_amt IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
         THEN CAST(json_extract(obj, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN k_date = 'VARCHAR' THEN json_extract_string(obj, '$.date') END AS date,
    CASE WHEN k_cat IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(obj, '$.category_id') AS INTEGER) END AS category_id,
    CASE WHEN k_cust = 'VARCHAR' THEN json_extract_string(obj, '$.customer_id') END AS customer_id,
    NOT is_obj AS malformed,
    is_obj AND (
      coalesce(k_tid NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(k_amt NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'NULL'), false)
      OR coalesce(k_date NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(k_cust NOT IN ('VARCHAR', 'NULL'), false)
      OR coalesce(k_cat NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
      OR (k_cat IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(obj, '$.category_id') AS INTEGER) IS NULL)
    ) AS bad_type
  FROM kinds
)"""

SCAN_RAW_JSON_SQL = f"""WITH {SCANNED_CTE}
SELECT file_path, line_number, transaction_id, amount, date, category_id, customer_id, malformed OR bad_type AS corrupt
FROM scanned"""

RAW_LINE_QUARANTINE_SQL = f"""WITH {SCANNED_CTE}
SELECT file_path, line_number, line,
  CASE WHEN malformed THEN 'malformed' WHEN bad_type THEN 'bad_type'
       WHEN date IS NOT NULL AND {DAY_SQL.format(c='date')} IS NULL THEN 'bad_date' END AS reason
FROM scanned
WHERE malformed OR bad_type OR (date IS NOT NULL AND {DAY_SQL.format(c='date')} IS NULL)"""

RAW_FILE_INVENTORY_SQL = f"""WITH {SCANNED_CTE}
SELECT f.file_path, min(f.arrived_at) AS arrived_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE f.blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE s.malformed OR s.bad_type)::BIGINT AS corrupt_lines,
       count(*) FILTER (WHERE NOT f.blank AND NOT (s.malformed OR s.bad_type))::BIGINT AS clean_lines
FROM flagged f LEFT JOIN scanned s USING (file_path, line_number)
GROUP BY f.file_path"""

LATE_LINE_REPORT_SQL = f"""WITH {SCANNED_CTE},
m AS (
  SELECT try_strptime(regexp_extract(file_path, '^(?:.*/)?raw/([0-9]{{4}})/([0-9]{{2}})/', 1) || '-' ||
                      regexp_extract(file_path, '^(?:.*/)?raw/([0-9]{{4}})/([0-9]{{2}})/', 2) || '-01', '%Y-%m-%d')::DATE AS month,
         {DAY_SQL.format(c='date')} AS day,
         (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day
  FROM scanned
)
SELECT month, count(*)::BIGINT AS lines, count(day)::BIGINT AS dated_lines,
       count(*) FILTER (WHERE day < month)::BIGINT AS late_lines,
       max(arrival_day - day)::INTEGER AS max_lag_days
FROM m GROUP BY month"""

# The curated totals of landing lines, as a full refresh writes them.
LINES_CURATED_CTE = f"""{SCANNED_CTE},
lines_curated AS (
  SELECT {DAY_SQL.format(c='s.date')} AS transaction_date, s.category_id, c.name AS category_name,
         {MONEY_SUM.format(c='s.amount')} AS total_amount, count(s.transaction_id) AS transaction_count
  FROM scanned s JOIN categories c ON s.category_id = c.id
  GROUP BY 1, 2, 3
)"""

DAILY_CATEGORY_REFRESH_SQL = f"WITH {LINES_CURATED_CTE} SELECT * FROM lines_curated"

INCREMENTAL_DAY_MERGE_SQL = DAILY_CATEGORY_REFRESH_SQL

STREAMING_DAILY_TOTALS_SQL = DAILY_CATEGORY_REFRESH_SQL

CURATED_OUTPUT_AUDIT_SQL = f"""WITH {LINES_CURATED_CTE}
SELECT transaction_date, count(*)::BIGINT AS rows, 1::BIGINT AS files FROM lines_curated GROUP BY transaction_date"""

# Curated totals of the lines that landed before 2024-07-01 00:00 UTC.
EARLY_CURATED_CTE = f"""{SCANNED_CTE},
early_curated AS (
  SELECT {DAY_SQL.format(c='s.date')} AS transaction_date, s.category_id, c.name AS category_name,
         {MONEY_SUM.format(c='s.amount')} AS total_amount, count(s.transaction_id) AS transaction_count
  FROM scanned s JOIN categories c ON s.category_id = c.id
  WHERE s.arrived_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY 1, 2, 3
),
lines_curated AS (
  SELECT {DAY_SQL.format(c='s.date')} AS transaction_date, s.category_id, c.name AS category_name,
         {MONEY_SUM.format(c='s.amount')} AS total_amount, count(s.transaction_id) AS transaction_count
  FROM scanned s JOIN categories c ON s.category_id = c.id
  GROUP BY 1, 2, 3
)"""

BACKFILL_DAY_RANGE_SQL = f"""WITH {EARLY_CURATED_CTE}
SELECT * FROM early_curated
WHERE transaction_date IS NULL OR transaction_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
UNION ALL
SELECT * FROM lines_curated WHERE transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""

LATE_RESTATEMENT_REPORT_SQL = f"""WITH {EARLY_CURATED_CTE}
SELECT coalesce(b.transaction_date, a.transaction_date) AS transaction_date,
       coalesce(b.category_id, a.category_id) AS category_id,
       coalesce(b.category_name, a.category_name) AS category_name,
       b.total_amount AS before_amount, b.transaction_count AS before_count,
       a.total_amount AS after_amount, a.transaction_count AS after_count
FROM early_curated b FULL OUTER JOIN lines_curated a
  ON b.transaction_date IS NOT DISTINCT FROM a.transaction_date
 AND b.category_id IS NOT DISTINCT FROM a.category_id
 AND b.category_name IS NOT DISTINCT FROM a.category_name
WHERE b.transaction_count IS NULL OR a.transaction_count IS NULL
   OR b.transaction_count <> a.transaction_count
   OR abs(b.total_amount - a.total_amount) > 0.000001
   OR (b.total_amount IS NULL) <> (a.total_amount IS NULL)"""

# Result pages taken once per (statement_id, page_number), with the body parsed.
PAGES_CTE = """
pages AS (SELECT DISTINCT ON (statement_id, page_number) * FROM result_pages ORDER BY statement_id, page_number),
parsed AS (
  SELECT statement_id, started_at, page_number, next_token,
         from_json(body, '{"ColumnMetadata": [{"name": "VARCHAR", "typeName": "VARCHAR"}],
                           "Records": [["JSON"]], "TotalNumRows": "BIGINT"}') AS b
  FROM pages
),
records AS (
  SELECT statement_id, page_number, b.ColumnMetadata AS meta,
         unnest(b.Records) AS record, unnest(generate_series(1, len(b.Records))) AS record_index
  FROM parsed
),
decoded AS (
  SELECT statement_id, page_number, record_index::INTEGER AS record_index,
    CASE WHEN meta[list_position(list_transform(meta, lambda m: m.name), 'id')].typeName = 'int4'
         THEN TRY_CAST(json_extract_string(record[list_position(list_transform(meta, lambda m: m.name), 'id')], '$.longValue') AS INTEGER) END AS id,
    CASE WHEN meta[list_position(list_transform(meta, lambda m: m.name), 'name')].typeName <> 'int4'
         THEN json_extract_string(record[list_position(list_transform(meta, lambda m: m.name), 'name')], '$.stringValue') END AS name,
    CASE WHEN meta[list_position(list_transform(meta, lambda m: m.name), 'description')].typeName <> 'int4'
         THEN json_extract_string(record[list_position(list_transform(meta, lambda m: m.name), 'description')], '$.stringValue') END AS description
  FROM records
),
completeness AS (
  SELECT statement_id, min(started_at) AS started_at, count(*)::BIGINT AS pages,
         sum(coalesce(len(b.Records), 0))::BIGINT AS records, max(b.TotalNumRows) AS total_rows,
         coalesce(min(page_number) = 1 AND max(page_number) = count(*)
           AND max(page_number) FILTER (WHERE next_token IS NULL) = max(page_number)
           AND count(*) FILTER (WHERE next_token IS NULL) = 1
           AND sum(coalesce(len(b.Records), 0)) = max(b.TotalNumRows), false) AS complete
  FROM parsed GROUP BY statement_id
),
latest AS (
  SELECT statement_id FROM completeness WHERE complete
  ORDER BY started_at DESC, statement_id DESC LIMIT 1
)"""

DECODE_RESULT_PAGES_SQL = f"WITH {PAGES_CTE} SELECT * FROM decoded"

RESULT_PAGE_COMPLETENESS_SQL = f"WITH {PAGES_CTE} SELECT * FROM completeness"

DIMENSION_FROM_LATEST_STATEMENT_SQL = f"""WITH {PAGES_CTE}
SELECT id, name, description FROM decoded WHERE statement_id IN (SELECT statement_id FROM latest)"""

RESULT_CELL_TAG_AUDIT_SQL = """
WITH pages AS (SELECT DISTINCT ON (statement_id, page_number) * FROM result_pages ORDER BY statement_id, page_number),
parsed AS (
  SELECT from_json(body, '{"ColumnMetadata": [{"name": "VARCHAR", "typeName": "VARCHAR"}], "Records": [["JSON"]]}') AS b
  FROM pages
),
records AS (SELECT b.ColumnMetadata AS meta, unnest(b.Records) AS record FROM parsed),
cells AS (
  SELECT meta[i].typeName AS type_name, record[i] AS cell
  FROM (SELECT meta, record, unnest(generate_series(1, len(record))) AS i FROM records)
),
tagged AS (
  SELECT type_name,
         CASE WHEN len(json_keys(cell)) = 0 THEN 'empty' ELSE array_to_string(list_sort(json_keys(cell)), ',') END AS tag
  FROM cells
)
SELECT type_name, tag, count(*)::BIGINT AS cells,
       coalesce(tag = CASE WHEN type_name = 'int4' THEN 'longValue' ELSE 'stringValue' END, false) AS usable
FROM tagged GROUP BY type_name, tag"""

DIMENSION_DRIFT_REPORT_SQL = f"""WITH {PAGES_CTE},
fetched AS (SELECT DISTINCT id, name, description FROM decoded WHERE statement_id IN (SELECT statement_id FROM latest) AND id IS NOT NULL),
stored AS (SELECT DISTINCT id, name, description FROM categories WHERE id IS NOT NULL),
f AS (SELECT id, list_sort(list((name, description))) AS pairs, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names FROM fetched GROUP BY id),
s AS (SELECT id, list_sort(list((name, description))) AS pairs, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names FROM stored GROUP BY id)
SELECT coalesce(f.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'added' WHEN f.id IS NULL THEN 'removed'
            WHEN f.pairs IS DISTINCT FROM s.pairs THEN 'changed' ELSE 'same' END AS status,
       coalesce(f.names, []::VARCHAR[]) AS fetched_names, coalesce(s.names, []::VARCHAR[]) AS stored_names
FROM f FULL OUTER JOIN s ON f.id = s.id"""

REFRESH_WITH_FETCHED_DIMENSION_SQL = f"""WITH {SCANNED_CTE}, {PAGES_CTE.strip()},
dim AS (SELECT id, name FROM decoded WHERE statement_id IN (SELECT statement_id FROM latest))
SELECT {DAY_SQL.format(c='s.date')} AS transaction_date, s.category_id, d.name AS category_name,
       {MONEY_SUM.format(c='s.amount')} AS total_amount, count(s.transaction_id) AS transaction_count
FROM scanned s JOIN dim d ON s.category_id = d.id
GROUP BY 1, 2, 3"""


CATEGORIES_BOUGHT_TOGETHER_SQL = f"""WITH {ENRICHED_CTE},
bought AS (SELECT DISTINCT customer_id, category_name FROM enriched WHERE customer_id IS NOT NULL AND category_name IS NOT NULL),
sizes AS (SELECT category_name, count(*) AS n FROM bought GROUP BY 1)
SELECT a.category_name AS first_category, b.category_name AS second_category, count(*)::BIGINT AS customers,
       count(*)::DOUBLE * (SELECT count(DISTINCT customer_id) FROM bought) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category_name < b.category_name
JOIN sizes x ON x.category_name = a.category_name JOIN sizes y ON y.category_name = b.category_name
GROUP BY 1, 2"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', {DAY_SQL.format(c='date')})::DATE AS month
  FROM transactions WHERE customer_id IS NOT NULL AND {DAY_SQL.format(c='date')} IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*)::BIGINT AS active_customers,
       cohort_size, count(*)::DOUBLE / cohort_size AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size"""

ONCE_COUNTED_REFRESH_SQL = f"""WITH {SCANNED_CTE},
versions AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, file_path DESC, line_number DESC) AS age
  FROM scanned
)
SELECT {DAY_SQL.format(c='v.date')} AS transaction_date, v.category_id, c.name AS category_name,
       {MONEY_SUM.format(c='v.amount')} AS total_amount, count(v.transaction_id) AS transaction_count
FROM versions v JOIN categories c ON v.category_id = c.id
WHERE v.age = 1 OR v.transaction_id IS NULL
GROUP BY 1, 2, 3"""

TOTALS_BY_NAME_OF_DAY_SQL = f"""WITH {PAGES_CTE},
listed AS (
  SELECT d.id, d.name, s.statement_id, s.started_at, (s.started_at AT TIME ZONE 'UTC')::DATE AS listed_day
  FROM decoded d JOIN completeness s USING (statement_id) WHERE s.complete
),
days AS (
  SELECT {DAY_SQL.format(c='date')} AS day, category_id, {MONEY_SUM.format(c='amount')} AS amount, count(transaction_id) AS n
  FROM transactions GROUP BY 1, 2
),
picked AS (
  SELECT day, category_id, amount, n, arg_max(statement_id, (started_at, statement_id)) AS statement_id
  FROM days JOIN listed ON id = category_id AND listed_day <= day GROUP BY ALL
)
SELECT p.day AS transaction_date, p.category_id, l.name AS category_name,
       {MONEY_SUM.format(c='p.amount')} AS total_amount, sum(p.n)::BIGINT AS transaction_count
FROM picked p JOIN listed l ON l.statement_id = p.statement_id AND l.id = p.category_id
GROUP BY 1, 2, 3"""

SALES_SUBTOTALS_SQL = f"""WITH {CURATED_CTE},
monthly AS (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM curated)
SELECT CASE grouping(month, category_name) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total' END AS level,
       month, category_name, {MONEY_SUM.format(c='total_amount')} AS total_sales, sum(transaction_count)::BIGINT AS total_transactions
FROM monthly GROUP BY GROUPING SETS ((month, category_name), (month), (category_name), ())"""

MONTHLY_SALES_MATRIX_SQL = f"""WITH {CURATED_CTE}
SELECT category_name, {', '.join(
    f"{MONEY_SUM.format(c='total_amount').removesuffix('::DOUBLE')} FILTER (WHERE month(transaction_date) = {m})::DOUBLE AS sales_2024_{m:02}"
    for m in range(1, 13)
)}
FROM curated WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY category_name"""

UNUSUAL_SALES_DAYS_SQL = f"""WITH {CURATED_CTE},
daily AS (
  SELECT category_name, transaction_date AS day, coalesce({MONEY_SUM.format(c='total_amount')}, 0) AS sales
  FROM curated WHERE transaction_date IS NOT NULL GROUP BY 1, 2
),
names AS (SELECT category_name, min(day) AS first FROM daily GROUP BY 1),
every AS (
  SELECT category_name, unnest(generate_series(first, (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day FROM names
),
filled AS (
  SELECT e.category_name, e.day, coalesce(d.sales, 0) AS sales
  FROM every e LEFT JOIN daily d ON d.day = e.day AND d.category_name IS NOT DISTINCT FROM e.category_name
),
usual AS (
  SELECT f.category_name, f.day, any_value(f.sales) AS sales, median(b.sales) AS usual, list(b.sales) AS recent
  FROM filled f JOIN filled b ON b.category_name IS NOT DISTINCT FROM f.category_name AND b.day BETWEEN f.day - 28 AND f.day - 1
  GROUP BY f.category_name, f.day HAVING count(*) = 28
),
spreads AS (SELECT *, list_median(list_transform(recent, lambda x: abs(x - usual))) AS spread FROM usual)
SELECT category_name, day AS transaction_date, sales, usual, spread FROM spreads
WHERE spread >= 0.01 AND abs(sales - usual) > 5 * spread"""

CUSTOMER_PURCHASE_STREAKS_SQL = f"""
WITH active AS (
  SELECT customer_id, {DAY_SQL.format(c='date')} AS day, count(*) AS n
  FROM transactions WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING day IS NOT NULL
),
breaks AS (
  SELECT *, CASE WHEN day - lag(day) OVER w <= 30 THEN 0 ELSE 1 END AS new_streak FROM active WINDOW w AS (PARTITION BY customer_id ORDER BY day)
),
numbered AS (SELECT *, sum(new_streak) OVER (PARTITION BY customer_id ORDER BY day) AS streak FROM breaks)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS active_days, sum(n)::BIGINT AS transactions
FROM numbered GROUP BY customer_id, streak"""

RESENT_FILE_DIFFERENCES_SQL = """
WITH lines AS (SELECT DISTINCT file_path, line_number, line FROM txn_lines),
copies AS (
  SELECT DISTINCT file_path, regexp_replace(file_path, '(^|/)resend/([^/]*)$', '\\1\\2') AS original
  FROM lines WHERE regexp_matches(file_path, '(^|/)resend/[^/]*$')
),
counted AS (
  SELECT c.file_path, l.line, count(*) FILTER (WHERE l.file_path = c.original) AS a, count(*) FILTER (WHERE l.file_path = c.file_path) AS b
  FROM copies c JOIN lines l ON l.file_path IN (c.file_path, c.original) GROUP BY 1, 2
)
SELECT file_path, sum(least(a, b))::BIGINT AS same_lines, sum(greatest(a - b, 0))::BIGINT AS missing_lines, sum(greatest(b - a, 0))::BIGINT AS added_lines
FROM counted GROUP BY file_path"""

CATEGORY_NAME_HISTORY_SQL = f"""WITH {PAGES_CTE},
statements AS (
  SELECT started_at, max(statement_id) AS statement_id, row_number() OVER (ORDER BY started_at) AS place
  FROM completeness WHERE complete GROUP BY started_at
),
listed AS (
  SELECT d.id, s.place, coalesce(list_sort(list(DISTINCT d.name) FILTER (WHERE d.name IS NOT NULL)), []::VARCHAR[]) AS names
  FROM decoded d JOIN statements s USING (statement_id) WHERE d.id IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, place - row_number() OVER (PARTITION BY id, names ORDER BY place) AS run FROM listed),
runs AS (SELECT id, names, min(place) AS first_place, max(place) AS last_place FROM numbered GROUP BY id, names, run)
SELECT r.id, f.started_at AS valid_from, n.started_at AS valid_to, r.names
FROM runs r JOIN statements f ON f.place = r.first_place LEFT JOIN statements n ON n.place = r.last_place + 1"""

# Two neighbouring ids may share the character between them, so the text is gone through twice.
_ERASED = "regexp_replace({c}, '(^|[^A-Za-z0-9])[Cc][Uu][Ss][Tt]9990000002($|[^A-Za-z0-9])', '\\1ERASED\\2', 'g')"

CUSTOMER_ERASURE_SQL = f"""
SELECT DISTINCT file_path, line_number, {_ERASED.format(c=_ERASED.format(c='line'))} AS line FROM txn_lines"""
