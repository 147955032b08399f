"""Expected results as SQL (DuckDB dialect) for the sales jobs, over the input tables
registered as views named ``sheet_files`` and ``sheet_rows``.

Each constant states what one job returns, written independently of the
DataFrame code, so tests can compare the two.
"""

# Discovered workbooks, first-sheet rows, cell rules, and the sales table.
SALES_TABLE_CTE = r"""
WITH discovered AS (
    SELECT * FROM sheet_files
    WHERE starts_with(path, 'drop/') AND NOT contains(substr(path, 6), '/')
      AND ends_with(path, '.xlsx')
),
read_rows AS (
    SELECT r.source_file, r.row_num, r.brand_id, r.brand, r.line_id, r.line, r.sale_date, r.quantity
    FROM sheet_rows r
    WHERE r.sheet_index = 0 AND r.source_file IN (SELECT path FROM discovered)
),
checked AS (
    SELECT *,
        (brand_id IS NULL OR brand_id = '') AS brand_id_missing,
        (brand IS NULL OR brand = '') AS brand_missing,
        (line_id IS NULL OR line_id = '') AS line_id_missing,
        (line IS NULL OR line = '') AS line_missing,
        (sale_date IS NULL OR sale_date = '') AS sale_date_missing,
        (quantity IS NULL OR quantity = '') AS quantity_missing,
        CASE WHEN regexp_full_match(brand_id, '-?[0-9]+(\.0+)?')
             THEN TRY_CAST(regexp_extract(brand_id, '^(-?[0-9]+)', 1) AS BIGINT) END AS brand_id_v,
        CASE WHEN regexp_full_match(line_id, '-?[0-9]+(\.0+)?')
             THEN TRY_CAST(regexp_extract(line_id, '^(-?[0-9]+)', 1) AS BIGINT) END AS line_id_v,
        CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.0+)?')
             THEN TRY_CAST(regexp_extract(quantity, '^(-?[0-9]+)', 1) AS BIGINT) END AS quantity_v,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(sale_date AS DATE) END AS sale_date_v
    FROM read_rows
),
flagged AS (
    SELECT *,
        (NOT brand_id_missing AND brand_id_v IS NULL) AS brand_id_invalid,
        FALSE AS brand_invalid,
        (NOT line_id_missing AND line_id_v IS NULL) AS line_id_invalid,
        FALSE AS line_invalid,
        (NOT sale_date_missing AND sale_date_v IS NULL) AS sale_date_invalid,
        (NOT quantity_missing AND quantity_v IS NULL) AS quantity_invalid
    FROM checked
),
valid AS (
    SELECT source_file, brand_id_v AS brand_id, brand, line_id_v AS line_id, line,
           sale_date_v AS sale_date, quantity_v AS quantity
    FROM flagged
    WHERE NOT (brand_id_missing OR brand_missing OR line_id_missing OR line_missing
               OR sale_date_missing OR quantity_missing OR brand_id_invalid
               OR line_id_invalid OR sale_date_invalid OR quantity_invalid)
),
sales AS (
    SELECT DISTINCT brand_id, brand, line_id, line, sale_date, quantity FROM valid
)
"""

FILE_DISCOVERY = SALES_TABLE_CTE + r"""
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, size_bytes, modified_at, sheet_count
FROM discovered
"""

FIRST_SHEET_ROWS = SALES_TABLE_CTE + "SELECT * FROM read_rows"

DISTINCT_SALES_ROWS = SALES_TABLE_CTE + r"""
SELECT DISTINCT brand_id, brand, line_id, line, sale_date, quantity FROM read_rows
"""

SALES_TABLE = SALES_TABLE_CTE + "SELECT * FROM sales"

SALES_BY_MONTH = SALES_TABLE_CTE + r"""
SELECT CAST(month(sale_date) AS BIGINT) AS sale_month, CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM sales GROUP BY ALL ORDER BY sale_year, sale_month
"""

SALES_BY_BRAND_LINE = SALES_TABLE_CTE + r"""
SELECT brand, line, CAST(SUM(quantity) AS BIGINT) AS units FROM sales GROUP BY ALL ORDER BY brand, line
"""

SALES_BY_BRAND_MONTH = SALES_TABLE_CTE + r"""
SELECT brand, CAST(month(sale_date) AS BIGINT) AS sale_month, CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM sales GROUP BY ALL ORDER BY brand, sale_year, sale_month
"""

SALES_BY_LINE_MONTH = SALES_TABLE_CTE + r"""
SELECT line, CAST(month(sale_date) AS BIGINT) AS sale_month, CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM sales GROUP BY ALL ORDER BY line, sale_year, sale_month
"""

SALES_BY_YEAR = SALES_TABLE_CTE + r"""
SELECT CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(SUM(quantity) AS BIGINT) AS units
FROM sales GROUP BY ALL
"""

SALES_BY_BRAND = SALES_TABLE_CTE + r"""
SELECT brand, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS sale_rows,
       COUNT(DISTINCT brand_id) AS brand_ids
FROM sales GROUP BY brand
"""

SALES_PREVIEW = SALES_TABLE_CTE + r"""
SELECT * FROM sales ORDER BY brand_id, brand, line_id, line, sale_date, quantity LIMIT 5
"""

RETURNS_BY_BRAND = SALES_TABLE_CTE + r"""
SELECT brand, COUNT(*) AS return_rows, CAST(-SUM(quantity) AS BIGINT) AS returned_units
FROM sales WHERE quantity < 0 GROUP BY brand
"""

SALES_ROW_COUNTS = SALES_TABLE_CTE + r"""
SELECT (SELECT COUNT(*) FROM discovered) AS workbooks,
       (SELECT COUNT(*) FROM discovered WHERE sheet_count IS NULL) AS undecodable,
       (SELECT COUNT(*) FROM read_rows) AS rows_read,
       (SELECT COUNT(*) FROM valid) AS rows_valid,
       (SELECT COUNT(*) FROM sales) AS rows_loaded
"""

SALES_CONTRACT_COUNTS = SALES_TABLE_CTE + r"""
SELECT 'brand_id' AS "column", COUNT_IF(brand_id_missing) AS missing, COUNT_IF(brand_id_invalid) AS invalid FROM flagged
UNION ALL SELECT 'brand', COUNT_IF(brand_missing), COUNT_IF(brand_invalid) FROM flagged
UNION ALL SELECT 'line_id', COUNT_IF(line_id_missing), COUNT_IF(line_id_invalid) FROM flagged
UNION ALL SELECT 'line', COUNT_IF(line_missing), COUNT_IF(line_invalid) FROM flagged
UNION ALL SELECT 'sale_date', COUNT_IF(sale_date_missing), COUNT_IF(sale_date_invalid) FROM flagged
UNION ALL SELECT 'quantity', COUNT_IF(quantity_missing), COUNT_IF(quantity_invalid) FROM flagged
UNION ALL SELECT '(file)', COUNT_IF(sheet_count IS NULL), 0 FROM discovered
"""

SALES_CONTRACT_VIOLATIONS = SALES_TABLE_CTE + r"""
SELECT * FROM (
    SELECT source_file, 'brand_id' AS "column", COUNT_IF(brand_id_missing) AS missing, COUNT_IF(brand_id_invalid) AS invalid FROM flagged GROUP BY source_file
    UNION ALL SELECT source_file, 'brand', COUNT_IF(brand_missing), COUNT_IF(brand_invalid) FROM flagged GROUP BY source_file
    UNION ALL SELECT source_file, 'line_id', COUNT_IF(line_id_missing), COUNT_IF(line_id_invalid) FROM flagged GROUP BY source_file
    UNION ALL SELECT source_file, 'line', COUNT_IF(line_missing), COUNT_IF(line_invalid) FROM flagged GROUP BY source_file
    UNION ALL SELECT source_file, 'sale_date', COUNT_IF(sale_date_missing), COUNT_IF(sale_date_invalid) FROM flagged GROUP BY source_file
    UNION ALL SELECT source_file, 'quantity', COUNT_IF(quantity_missing), COUNT_IF(quantity_invalid) FROM flagged GROUP BY source_file
) WHERE missing > 0 OR invalid > 0
"""

SALES_QUARANTINE = SALES_TABLE_CTE + r"""
SELECT source_file, row_num, brand_id, brand, line_id, line, sale_date, quantity,
       list_filter([
           CASE WHEN brand_id_missing OR brand_id_invalid THEN 'brand_id' END,
           CASE WHEN brand_missing OR brand_invalid THEN 'brand' END,
           CASE WHEN line_id_missing OR line_id_invalid THEN 'line_id' END,
           CASE WHEN line_missing OR line_invalid THEN 'line' END,
           CASE WHEN sale_date_missing OR sale_date_invalid THEN 'sale_date' END,
           CASE WHEN quantity_missing OR quantity_invalid THEN 'quantity' END], lambda x: x IS NOT NULL) AS reasons
FROM flagged
WHERE brand_id_missing OR brand_missing OR line_id_missing OR line_missing OR sale_date_missing
   OR quantity_missing OR brand_id_invalid OR line_id_invalid OR sale_date_invalid OR quantity_invalid
"""

WORKBOOK_ROW_COUNTS = SALES_TABLE_CTE + r"""
SELECT d.path,
       (SELECT COUNT(*) FROM read_rows r WHERE r.source_file = d.path) AS rows_read,
       (SELECT COUNT(*) FROM valid v WHERE v.source_file = d.path) AS rows_valid,
       COALESCE((SELECT CAST(SUM(quantity) AS BIGINT) FROM valid v WHERE v.source_file = d.path), 0) AS units_valid,
       (SELECT MIN(sale_date) FROM valid v WHERE v.source_file = d.path) AS first_sale,
       (SELECT MAX(sale_date) FROM valid v WHERE v.source_file = d.path) AS last_sale
FROM discovered d
"""

LATE_WORKBOOKS = SALES_TABLE_CTE + r"""
SELECT d.path, CAST(date_trunc('month', m.last_sale) AS DATE) AS last_sale_month, d.modified_at,
       CAST(date_diff('day', last_day(m.last_sale), CAST(timezone('UTC', d.modified_at) AS DATE)) AS BIGINT) AS days_late
FROM discovered d JOIN (SELECT source_file, MAX(sale_date) AS last_sale FROM valid GROUP BY 1) m
  ON m.source_file = d.path
WHERE date_diff('day', last_day(m.last_sale), CAST(timezone('UTC', d.modified_at) AS DATE)) > 31
"""

DUPLICATE_SALES_ROWS = SALES_TABLE_CTE + r"""
SELECT brand_id, brand, line_id, line, sale_date, quantity, COUNT(*) AS occurrences,
       COUNT(DISTINCT source_file) AS workbooks
FROM valid GROUP BY ALL HAVING COUNT(*) >= 2
"""

BRAND_MONTHS_CTE = r""", brand_months AS (
    SELECT brand, CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(month(sale_date) AS BIGINT) AS sale_month,
           CAST(SUM(quantity) AS BIGINT) AS units
    FROM sales GROUP BY ALL
)
"""

BRAND_RUNNING_UNITS = SALES_TABLE_CTE + BRAND_MONTHS_CTE + r"""
SELECT brand, sale_year, sale_month, units,
       CAST(SUM(units) OVER (PARTITION BY brand ORDER BY sale_year, sale_month) AS BIGINT) AS running_units
FROM brand_months
"""

BRAND_SHARE_BY_MONTH = SALES_TABLE_CTE + BRAND_MONTHS_CTE + r"""
SELECT brand, sale_year, sale_month, units, month_units,
       CASE WHEN month_units <> 0 THEN units / month_units END AS share
FROM (SELECT *, CAST(SUM(units) OVER (PARTITION BY sale_year, sale_month) AS BIGINT) AS month_units
      FROM brand_months)
"""

BRAND_MONTH_OVER_MONTH = SALES_TABLE_CTE + BRAND_MONTHS_CTE + r"""
SELECT b.brand, b.sale_year, b.sale_month, b.units, p.units AS prev_units, b.units - p.units AS change
FROM brand_months b LEFT JOIN brand_months p
  ON p.brand = b.brand AND p.sale_year * 12 + p.sale_month = b.sale_year * 12 + b.sale_month - 1
"""

BRAND_YEAR_OVER_YEAR = SALES_TABLE_CTE + r"""
, y AS (SELECT brand, CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(SUM(quantity) AS BIGINT) AS units
        FROM sales GROUP BY ALL)
SELECT a.brand, a.sale_year, a.units, p.units AS prior_units,
       CASE WHEN p.units IS NOT NULL AND p.units <> 0 THEN (a.units - p.units) / abs(p.units) END AS growth
FROM y a LEFT JOIN y p ON p.brand = a.brand AND p.sale_year = a.sale_year - 1
"""

TOP_BRANDS_PER_MONTH = SALES_TABLE_CTE + BRAND_MONTHS_CTE + r"""
SELECT sale_year, sale_month, brand, units, rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY sale_year, sale_month ORDER BY units DESC) AS BIGINT) AS rank
    FROM brand_months) WHERE rank <= 3
"""

TOP_LINES_PER_BRAND = SALES_TABLE_CTE + r"""
, bl AS (SELECT brand, line, CAST(SUM(quantity) AS BIGINT) AS units FROM sales GROUP BY ALL)
SELECT brand, line, units, line_count FROM (
    SELECT *, MAX(units) OVER (PARTITION BY brand) AS best, COUNT(*) OVER (PARTITION BY brand) AS line_count
    FROM bl) WHERE units = best
"""

MISSING_BRAND_MONTHS = SALES_TABLE_CTE + BRAND_MONTHS_CTE + r"""
, idx AS (SELECT brand, sale_year * 12 + sale_month - 1 AS i FROM brand_months),
span AS (SELECT brand, MIN(i) AS lo, MAX(i) AS hi FROM idx GROUP BY brand),
every AS (SELECT brand, unnest(range(lo, hi + 1)) AS i FROM span)
SELECT brand, CAST(i // 12 AS BIGINT) AS sale_year, CAST(i % 12 + 1 AS BIGINT) AS sale_month
FROM every WHERE (brand, i) NOT IN (SELECT brand, i FROM idx)
"""

SALES_DAILY_SERIES = SALES_TABLE_CTE + r"""
, d AS (SELECT sale_date, CAST(SUM(quantity) AS BIGINT) AS units FROM sales GROUP BY 1),
days AS (SELECT CAST(unnest(range(MIN(sale_date), MAX(sale_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM d)
SELECT days.sale_date, COALESCE(d.units, 0) AS units FROM days LEFT JOIN d USING (sale_date)
"""

UNITS_TREND_BY_BRAND = SALES_TABLE_CTE + BRAND_MONTHS_CTE + r"""
SELECT brand, COUNT(*) AS months,
       regr_slope(CAST(units AS DOUBLE), CAST((sale_year - 2017) * 12 + sale_month - 1 AS DOUBLE)) AS slope,
       regr_intercept(CAST(units AS DOUBLE), CAST((sale_year - 2017) * 12 + sale_month - 1 AS DOUBLE)) AS intercept
FROM brand_months GROUP BY brand HAVING COUNT(*) >= 3
"""

BRAND_ID_NAME_CONFLICTS = SALES_TABLE_CTE + r"""
SELECT 'id' AS kind, CAST(brand_id AS VARCHAR) AS value, list_sort(list(DISTINCT brand)) AS counterparts
FROM sales GROUP BY brand_id HAVING COUNT(DISTINCT brand) >= 2
UNION ALL
SELECT 'name', brand, list_sort(list(DISTINCT CAST(brand_id AS VARCHAR)))
FROM sales GROUP BY brand HAVING COUNT(DISTINCT brand_id) >= 2
"""

LINE_ID_NAME_CONFLICTS = SALES_TABLE_CTE + r"""
SELECT 'id' AS kind, CAST(line_id AS VARCHAR) AS value, list_sort(list(DISTINCT line)) AS counterparts
FROM sales GROUP BY line_id HAVING COUNT(DISTINCT line) >= 2
UNION ALL
SELECT 'name', line, list_sort(list(DISTINCT CAST(line_id AS VARCHAR)))
FROM sales GROUP BY line HAVING COUNT(DISTINCT line_id) >= 2
"""

BRAND_NAME_VARIANTS = SALES_TABLE_CTE + r"""
SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS folded,
       list_sort(list(DISTINCT brand)) AS names, CAST(SUM(quantity) AS BIGINT) AS units
FROM sales GROUP BY 1 HAVING COUNT(DISTINCT brand) >= 2
"""


def brand_mentions_vs_sales(mentions_by_brand_month: str) -> str:
    """Monthly mentions beside monthly units for every active pattern brand;
    ``mentions_by_brand_month`` is the SQL of that job."""
    return SALES_TABLE_CTE + f""",
brands AS (SELECT DISTINCT brand FROM mention_patterns WHERE active),
m AS (SELECT * FROM ({mentions_by_brand_month})),
s AS (SELECT brand, CAST(year(sale_date) AS BIGINT) AS y, CAST(month(sale_date) AS BIGINT) AS mo,
             CAST(SUM(quantity) AS BIGINT) AS units
      FROM sales WHERE brand IN (SELECT brand FROM brands) GROUP BY ALL)
SELECT COALESCE(m.brand, s.brand) AS brand, COALESCE(m.release_year, s.y) AS year,
       COALESCE(m.release_month, s.mo) AS month, COALESCE(m.episodes, 0) AS mentions,
       COALESCE(s.units, 0) AS units
FROM m FULL JOIN s ON m.brand = s.brand AND m.release_year = s.y AND m.release_month = s.mo
"""

DUPLICATE_WORKBOOKS = SALES_TABLE_CTE + r"""
, m AS (SELECT source_file, brand_id, brand, line_id, line, sale_date, quantity, COUNT(*) AS c
        FROM read_rows GROUP BY ALL),
files AS (SELECT source_file, COUNT(*) AS n FROM read_rows GROUP BY 1),
pairs AS (SELECT a.source_file AS file_a, b.source_file AS file_b, a.n
          FROM files a JOIN files b ON a.n = b.n AND a.source_file < b.source_file),
matched AS (
    SELECT p.file_a, p.file_b, SUM(ma.c) AS rows_matched
    FROM pairs p
    JOIN m ma ON ma.source_file = p.file_a
    JOIN m mb ON mb.source_file = p.file_b
     AND ma.brand_id IS NOT DISTINCT FROM mb.brand_id AND ma.brand IS NOT DISTINCT FROM mb.brand
     AND ma.line_id IS NOT DISTINCT FROM mb.line_id AND ma.line IS NOT DISTINCT FROM mb.line
     AND ma.sale_date IS NOT DISTINCT FROM mb.sale_date
     AND ma.quantity IS NOT DISTINCT FROM mb.quantity AND ma.c = mb.c
    GROUP BY 1, 2)
SELECT p.file_a, p.file_b, p.n AS rows
FROM pairs p JOIN matched x USING (file_a, file_b) WHERE x.rows_matched = p.n
"""

QUARANTINE_SUMMARY = r"""
WITH q AS (""" + SALES_QUARANTINE + r""")
SELECT source_file, reason, COUNT(*) AS rows, MIN(row_num) AS first_row, MAX(row_num) AS last_row
FROM (SELECT source_file, row_num, unnest(reasons) AS reason FROM q)
GROUP BY source_file, reason
"""

SALES_REPORT_REVISIONS = SALES_TABLE_CTE + r"""
, runs AS (SELECT path, date_trunc('hour', modified_at + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS run_at FROM discovered),
first_seen AS (SELECT v.brand_id, v.brand, v.line_id, v.line, v.sale_date, v.quantity, MIN(r.run_at) AS run_at
               FROM valid v JOIN runs r ON v.source_file = r.path GROUP BY ALL),
added AS (SELECT CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(month(sale_date) AS BIGINT) AS sale_month, run_at,
                 CAST(SUM(quantity) AS BIGINT) AS added_units FROM first_seen GROUP BY ALL)
SELECT a.*, CAST((SELECT SUM(b.added_units) FROM added b WHERE b.sale_year = a.sale_year
                  AND b.sale_month = a.sale_month AND b.run_at <= a.run_at) AS BIGINT) AS units
FROM added a
"""


def mention_sales_lift(brand_mentions: str, episodes: str, days: int = 28) -> str:
    """Units around each mention date; the arguments are the SQL of those jobs."""
    total = lambda test, start, end: (
        f"(SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) FROM sales s WHERE s.brand {test} d.brand "
        f"AND s.sale_date BETWEEN d.release_date + {start} AND d.release_date + {end})")
    return SALES_TABLE_CTE + f""",
m AS (SELECT * FROM ({brand_mentions})), e AS (SELECT * FROM ({episodes})),
d AS (SELECT m.brand, e.release_date, COUNT(DISTINCT m.id) AS episodes FROM m JOIN e ON m.id = e.id
      WHERE e.release_date IS NOT NULL GROUP BY ALL),
sums AS (SELECT d.*, {total('=', -days, -1)} AS units_before, {total('=', 0, days - 1)} AS units_after,
                {total('<>', -days, -1)} AS others_before, {total('<>', 0, days - 1)} AS others_after
         FROM d WHERE d.release_date - {days} >= (SELECT MIN(sale_date) FROM sales)
           AND d.release_date + {days - 1} <= (SELECT MAX(sale_date) FROM sales))
SELECT *, CASE WHEN LEAST(units_before, units_after, others_before, others_after) > 0
               THEN (units_after / units_before) / (others_after / others_before) END AS lift FROM sums
"""
