"""DuckDB SQL equivalents of the preparation queries, run against the raw tables."""

CLEANED_SALES = """
SELECT id, date, store_nbr, item_nbr,
       CASE WHEN unit_sales < 0 THEN 0 ELSE unit_sales END AS unit_sales,
       CASE WHEN onpromotion THEN 1 ELSE 0 END AS onpromotion
FROM daily_sales
"""

CUTOFF = "(SELECT max(date) - 56 FROM daily_sales)"

HOLIDAY_FLAGS = """
SELECT * FROM (
    SELECT date,
           bool_or(locale = 'National' AND NOT transferred)::INT AS is_national_holiday,
           bool_or(locale IN ('Local', 'Regional') AND NOT transferred)::INT AS is_local_holiday,
           bool_or(transferred)::INT AS is_transferred,
           bool_or(type = 'Bridge')::INT AS is_bridge
    FROM holiday_events GROUP BY date
) WHERE is_national_holiday + is_local_holiday + is_transferred + is_bridge > 0
"""

# Requires a preceding CTE numbered(series, date, i, v), where i is the row number within the series.
_INTERPOLATED = """
known AS (SELECT * FROM numbered WHERE v IS NOT NULL),
interpolated AS (
    SELECT n.series, n.date, n.v IS NULL AS was_missing,
           coalesce(n.v, a.v + (b.v - a.v) * (n.i - a.i) / nullif(b.i - a.i, 0), a.v, b.v) AS v
    FROM numbered n
    ASOF LEFT JOIN known a ON n.series = a.series AND n.i >= a.i
    ASOF LEFT JOIN known b ON n.series = b.series AND n.i <= b.i
)
"""

FILLED_OIL_PRICES = f"""
WITH numbered AS (SELECT 0 AS series, date, row_number() OVER (ORDER BY date) AS i, dcoilwtico AS v FROM oil_prices),
{_INTERPOLATED}
SELECT date, v AS oil_price, was_missing FROM interpolated
"""

FILLED_TRAFFIC = f"""
WITH numbered AS (
    SELECT store_nbr AS series, date, row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS i,
           transactions::DOUBLE AS v
    FROM (SELECT store_nbr, date FROM daily_sales UNION SELECT store_nbr, date FROM store_traffic)
    LEFT JOIN (SELECT DISTINCT * FROM store_traffic) USING (store_nbr, date)
),
{_INTERPOLATED}
SELECT series AS store_nbr, date, v AS transactions, was_missing FROM interpolated
"""

OIL_PRICE_BY_SALES_DATE = f"""
WITH days AS (SELECT DISTINCT date FROM daily_sales),
quoted AS (SELECT date, oil_price FROM days JOIN ({FILLED_OIL_PRICES}) USING (date))
SELECT days.date, coalesce(quoted.oil_price, (SELECT arg_min(oil_price, date) FROM quoted)) AS oil_price
FROM days ASOF LEFT JOIN quoted ON days.date >= quoted.date
"""

SALES_WITH_STORES = f"""
SELECT s.*, city, state, type, cluster FROM ({CLEANED_SALES}) s LEFT JOIN stores USING (store_nbr)
"""

SALES_WITH_PRODUCTS = f"SELECT s.*, family, perishable FROM ({CLEANED_SALES}) s LEFT JOIN products USING (item_nbr)"

SALES_BY_SEGMENT = f"SELECT s.*, family, perishable FROM ({SALES_WITH_STORES}) s LEFT JOIN products USING (item_nbr)"

_FLAGS_OR_ZERO = """
coalesce(is_national_holiday, 0) AS is_national_holiday, coalesce(is_local_holiday, 0) AS is_local_holiday,
coalesce(is_transferred, 0) AS is_transferred, coalesce(is_bridge, 0) AS is_bridge
"""

SALES_WITH_HOLIDAYS = f"SELECT s.*, {_FLAGS_OR_ZERO} FROM ({CLEANED_SALES}) s LEFT JOIN ({HOLIDAY_FLAGS}) USING (date)"

SALES_WITH_TRAFFIC = f"""
SELECT s.*, coalesce(transactions, 0) AS transactions
FROM ({CLEANED_SALES}) s LEFT JOIN (SELECT DISTINCT * FROM store_traffic) USING (date, store_nbr)
"""

SALES_WITH_OIL = f"SELECT s.*, oil_price FROM ({CLEANED_SALES}) s JOIN ({OIL_PRICE_BY_SALES_DATE}) USING (date)"

SALES_WITH_ALL_BUT_OIL = f"""
SELECT s.*, {_FLAGS_OR_ZERO}, coalesce(transactions, 0) AS transactions
FROM ({SALES_BY_SEGMENT}) s
LEFT JOIN ({HOLIDAY_FLAGS}) USING (date)
LEFT JOIN (SELECT DISTINCT * FROM store_traffic) USING (date, store_nbr)
"""

ENRICHED_SALES = f"""
SELECT s.*, oil_price FROM ({SALES_WITH_ALL_BUT_OIL}) s JOIN ({OIL_PRICE_BY_SALES_DATE}) USING (date)
"""

SERIES_DAYS = f"""
SELECT store_nbr, item_nbr, date, coalesce(sum(unit_sales), 0) AS unit_sales, max(onpromotion) AS onpromotion,
       count(*) AS n_rows
FROM ({CLEANED_SALES}) GROUP BY ALL
"""

DENSE_DAILY_PANEL = f"""
SELECT store_nbr, item_nbr, date, coalesce(unit_sales, 0) AS unit_sales, coalesce(onpromotion, 0) AS onpromotion,
       coalesce(n_rows, 0) AS n_rows
FROM (
    SELECT store_nbr, item_nbr, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_sales GROUP BY store_nbr, item_nbr
) LEFT JOIN ({SERIES_DAYS}) USING (store_nbr, item_nbr, date)
"""

SALES_FAULTS_BY_STORE = """
SELECT store_nbr, store_nbr IN (SELECT store_nbr FROM stores) AS store_listed, count(*) AS n_rows,
       count(*) FILTER (unit_sales < 0) AS n_negative,
       count(*) FILTER (unit_sales IS NULL) AS n_null_sales,
       count(*) FILTER (onpromotion IS NULL) AS n_null_flag,
       count(*) - count(DISTINCT (date, item_nbr)) AS n_repeated,
       count(*) FILTER (latest_so_far > date) AS n_late,
       count(*) FILTER (item_nbr NOT IN (SELECT item_nbr FROM products)) AS n_unlisted_item,
       count(*) FILTER (transactions IS NULL) AS n_no_traffic
FROM (SELECT *, max(date) OVER (PARTITION BY store_nbr ORDER BY id) AS latest_so_far FROM daily_sales)
LEFT JOIN (SELECT DISTINCT * FROM store_traffic) USING (date, store_nbr)
GROUP BY store_nbr
"""

_UPLOADS = r"""
split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n') AS parts
    FROM sales_files
),
lines AS (
    SELECT *, [
        regexp_replace(token, '^"(.*)"$', '\1', 's')
        FOR token IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line FROM split)
),
headers AS (
    SELECT file_id, fields AS names, 'sales' IN fields AND NOT 'unit_sales' IN fields AS renamed,
           [
               name FOR name IN ['date', 'item_nbr', 'onpromotion', 'store_nbr', 'unit_sales']
               IF NOT (name IN fields OR name = 'unit_sales' AND 'sales' IN fields)
           ] AS missing
    FROM lines WHERE line_no = 1
),
bound AS (
    SELECT file_id, line_no, fields[list_position(names, 'date')] AS day,
           fields[list_position(names, 'store_nbr')] AS store, fields[list_position(names, 'item_nbr')] AS item,
           fields[list_position(names, CASE WHEN renamed THEN 'sales' ELSE 'unit_sales' END)] AS units,
           fields[list_position(names, 'onpromotion')] AS flag
    FROM lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(missing) = 0 AND len(fields) = len(names)
),
good AS (
    SELECT * FROM (
        SELECT file_id, line_no, try_cast(day AS DATE) AS date, try_cast(store AS BIGINT) AS store_nbr,
               try_cast(item AS BIGINT) AS item_nbr,
               CASE WHEN units <> '' THEN greatest(try_cast(units AS DOUBLE), 0) END AS unit_sales,
               (flag IN ('True', '1', '1.0'))::INT AS onpromotion
        FROM bound
        WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND day >= '0001'
          AND regexp_full_match(store, '[+-]?\d+') AND regexp_full_match(item, '[+-]?\d+')
          AND regexp_full_match(units, '([+-]?(\d+\.?\d*|\.\d+))?')
          AND flag IN ('True', 'False', '1', '0', '1.0', '0.0', '')
    ) WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND item_nbr IS NOT NULL
)
"""

GOOD_UPLOADED_LINES = f"WITH {_UPLOADS} SELECT * FROM good"

UPLOAD_VERDICTS = f"""
WITH {_UPLOADS},
counts AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line <> '') AS n_lines, count(good.date) AS n_good
    FROM lines LEFT JOIN good USING (file_id, line_no) GROUP BY file_id
)
SELECT file_id, len(missing) = 0 AS accepted, renamed, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       n_lines, n_good, n_lines - n_good AS n_bad
FROM headers JOIN counts USING (file_id)
"""
