"""Plain SQL statements of what some feed queries return, for cross-checking.

They run on DuckDB over the raw feed tables registered as views under their table names.
"""

from __future__ import annotations


def _compact(col: str) -> str:
    """A valid ``yyyyMMdd`` text as a date (8 digits, real date, year >= 1753), else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
        f"AND year(try_strptime({col}, '%Y%m%d')) >= 1753 "
        f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END"
    )


CONVERTED_SALES = f"""
SELECT sls_ord_num, sls_prd_key,
       CASE WHEN regexp_full_match(trim(sls_cust_id), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(sls_cust_id) AS BIGINT) END AS sls_cust_id,
       {_compact('sls_order_dt')} AS sls_order_dt,
       {_compact('sls_ship_dt')} AS sls_ship_dt,
       {_compact('sls_due_dt')} AS sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_details
"""

STAGED_SALES_SQL = f"SELECT * FROM ({CONVERTED_SALES}) WHERE sls_order_dt IS NOT NULL"

SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *,
         CASE WHEN sls_order_dt IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(sls_order_dt, '[0-9]{8}') THEN 'format'
              WHEN try_strptime(sls_order_dt, '%Y%m%d') IS NULL
                   OR year(try_strptime(sls_order_dt, '%Y%m%d')) < 1753 THEN 'calendar'
         END AS reason
  FROM crm_sales_details)
WHERE reason IS NOT NULL
"""

CHECK_CUSTOMER_KEYS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_KEYS_SQL = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_CUSTOMER_KEY_WHITESPACE_SQL = "SELECT cst_key FROM crm_cust_info WHERE cst_key != trim(cst_key)"

CHECK_PRODUCT_NAME_WHITESPACE_SQL = "SELECT prd_id, prd_nm FROM crm_prd_info WHERE prd_nm != trim(prd_nm)"

CHECK_COMPACT_DATES_SQL = """
SELECT column_name, bad_value, count(*) AS rows FROM (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS bad_value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details)
WHERE bad_value IS NOT NULL
  AND (NOT regexp_full_match(bad_value, '[0-9]+') OR length(bad_value) != 8
       OR TRY_CAST(bad_value AS BIGINT) <= 0 OR TRY_CAST(bad_value AS BIGINT) > 20500101
       OR TRY_CAST(bad_value AS BIGINT) < 19000101)
GROUP BY column_name, bad_value
"""

CHECK_SENTINEL_DATES_SQL = """
SELECT prd_id, prd_start_dt, prd_end_dt FROM crm_prd_info
WHERE prd_end_dt IN (DATE '1900-01-01', DATE '1970-01-01', DATE '1899-12-30', DATE '9999-12-31')
"""

CHECK_SALES_REPEATS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

PROFILE_LINE_BREAKS_SQL = """
SELECT gen, CASE WHEN contains(gen, chr(13)) THEN 'Has CR' WHEN contains(gen, chr(10)) THEN 'Has LF'
                 ELSE 'Clean' END AS line_break_check
FROM erp_cust_az12
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
        "erp_loc_a101", "erp_px_cat_g1v2", "feed_lines",
    )
)

APPROX_VALUE_FREQUENCIES_SQL = """
WITH counted AS (
  SELECT 'sls_cust_id' AS column_name, sls_cust_id AS value, count(*) AS approx_rows
  FROM crm_sales_details GROUP BY sls_cust_id
  UNION ALL
  SELECT 'sls_prd_key', sls_prd_key, count(*) FROM crm_sales_details GROUP BY sls_prd_key)
SELECT column_name, value, approx_rows FROM counted
WHERE approx_rows * 20 > (SELECT count(*) FROM crm_sales_details)
"""


def _feed_line_reason(columns: list[tuple[str, str]]) -> str:
    """Reject reason of one data line of a feed with the given (name, type) columns."""
    n = len(columns)
    type_bad, too_long = [], []
    for i, (_, kind) in enumerate(columns, start=1):
        f = f"f[{i}]"
        if kind in ("int", "bigint"):
            sql_type = "INTEGER" if kind == "int" else "BIGINT"
            type_bad.append(
                f"({f} != '' AND NOT (regexp_full_match(trim({f}), '[+-]?[0-9]+') "
                f"AND TRY_CAST(trim({f}) AS {sql_type}) IS NOT NULL))"
            )
        elif kind == "date":
            type_bad.append(
                f"({f} != '' AND NOT (regexp_full_match(trim({f}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime(trim({f}), '%Y-%m-%d') IS NOT NULL))"
            )
        else:
            too_long.append(f"length({f}) > 50")
    return (
        f"CASE WHEN len(f) != {n} THEN 'field_count' "
        f"WHEN {' OR '.join(type_bad) or 'false'} THEN 'type' "
        f"WHEN {' OR '.join(too_long) or 'false'} THEN 'too_long' END"
    )


_FEED_FILE_COLUMNS = {
    "source_crm/cust_info.csv": ("crm_cust_info", [
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
        ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_created_date", "date")]),
    "source_crm/prd_info.csv": ("crm_prd_info", [
        ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "int"),
        ("prd_line", "string"), ("prd_start_dt", "date"), ("prd_end_dt", "date")]),
    "source_crm/sales_details.csv": ("crm_sales_details", [
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "string"),
        ("sls_order_dt", "string"), ("sls_ship_dt", "string"), ("sls_due_dt", "string"),
        ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int")]),
    "source_erp/cust_az12.csv": ("erp_cust_az12", [("cid", "string"), ("bdate", "date"), ("gen", "string")]),
    "source_erp/loc_a101.csv": ("erp_loc_a101", [("cid", "string"), ("cntry", "string")]),
    "source_erp/px_cat_g1v2.csv": ("erp_px_cat_g1v2", [
        ("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string")]),
}

_CLASSIFIED_LINES = (
    "WITH parsed AS (SELECT file_name, line_no, line, "
    "lower(regexp_extract(file_name, '^[^/]*/(.*)$', 1)) AS path, "
    "string_split(regexp_replace(line, '\\r$', ''), ',') AS f "
    "FROM feed_lines WHERE line_no > 1), "
    "classified AS (SELECT file_name, line_no, line, CASE path "
    + " ".join(f"WHEN '{p}' THEN {_feed_line_reason(cols)}" for p, (_, cols) in _FEED_FILE_COLUMNS.items())
    + " ELSE 'unknown_feed' END AS reason FROM parsed)"
)

CSV_REJECT_ROWS_SQL = _CLASSIFIED_LINES + (
    " SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
)

CSV_LOAD_SQL = _CLASSIFIED_LINES + """,
files AS (SELECT DISTINCT file_name FROM feed_lines),
counts AS (SELECT file_name, count(*) AS data_lines, count(reason) AS rejected_rows
           FROM classified GROUP BY file_name),
summary AS (SELECT fl.file_name, coalesce(c.data_lines, 0) AS data_lines,
                   coalesce(c.rejected_rows, 0) AS rejected_rows
            FROM files fl LEFT JOIN counts c ON fl.file_name = c.file_name)
SELECT file_name, data_lines,
       CASE WHEN rejected_rows > 10 THEN 0 ELSE data_lines - rejected_rows END AS loaded_rows,
       rejected_rows,
       CASE WHEN rejected_rows > 10 THEN 'failed' ELSE 'loaded' END AS status
FROM summary
"""

NULL_SENTINEL_DATES_SQL = """
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CASE WHEN prd_end_dt = DATE '1900-01-01' THEN NULL ELSE prd_end_dt END AS prd_end_dt
FROM crm_prd_info
"""

OVERDUE_FEEDS_SQL = f"""
WITH files AS (
    SELECT split_part(file_name, '/', 1) AS delivery, min(received_at) AS arrived_at,
           lower(regexp_extract(file_name, '^[^/]*/(.*)$', 1)) AS feed
    FROM feed_lines GROUP BY ALL),
expected AS (SELECT unnest({list(_FEED_FILE_COLUMNS)}) AS feed),
deliveries AS (
    SELECT delivery, min(arrived_at) + INTERVAL 30 MINUTE AS due_at
    FROM files JOIN expected USING (feed) GROUP BY delivery)
SELECT delivery, feed, due_at, arrived_at
FROM deliveries CROSS JOIN expected LEFT JOIN files USING (delivery, feed)
WHERE coalesce(arrived_at, (SELECT max(received_at) FROM feed_lines)) > due_at
"""
