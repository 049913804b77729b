"""Reference SQL (DuckDB) for the layout and raw-invoice queries, over views
``legacy_extract``, ``erp_extract`` and ``invoice_text``."""

READ_LEGACY_LAYOUT_SQL = """
SELECT extract_id, row_no, ship_location, bill_of_lading, order_number, pallets, ship_date
FROM legacy_extract WHERE row_no >= 3"""

READ_ERP_LAYOUT_SQL = "SELECT * FROM erp_extract WHERE row_no >= 5"

CLEAN_NAMES_SQL = """
SELECT raw_name,
  regexp_replace(regexp_replace(lower(raw_name), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
    AS clean_name
FROM (
  SELECT DISTINCT trim(unnest(string_split(regexp_replace(line, '\\r$', ''), ','))) AS raw_name
  FROM invoice_text WHERE line_no = 15) h
WHERE raw_name <> ''"""

DUPLICATE_INVOICE_DELIVERIES_SQL = """
SELECT file_name, CAST(count(*) AS INTEGER) AS deliveries, min(arrived_at) AS first_arrival,
  max(arrived_at) AS last_arrival
FROM (SELECT DISTINCT file_name, arrived_at FROM invoice_text) d
GROUP BY file_name HAVING count(*) >= 2"""

_HEADINGS = ", ".join(f"'{h}'" for h in (
    "UMI", "Product Code", "Sender Global Id", "Sender External Code", "Sender Name",
    "Sender Town", "Sender Country", "Receiver Global Id", "Receiver External Code",
    "Receiver Name", "Receiver Town", "Receiver Country", "Quantity", "Transaction Status",
    "Reason Code", "Reason Description", "Reference1", "Reference2", "Reference3",
    "Date of Notification", "Movement Date", "Pricing Date", "Transaction Type", "Corr/Rev"))

INVOICE_LAYOUT_CHECK_SQL = f"""
WITH t AS (
  SELECT file_name, arrived_at, line_no, line, regexp_replace(line, '\\r$', '') AS l
  FROM invoice_text)
SELECT file_name, arrived_at, CAST(count(*) AS INTEGER) AS lines,
  CAST(count(*) FILTER (WHERE line_no > 15 AND NOT regexp_full_match(l, ',*')) AS INTEGER)
    AS data_lines,
  coalesce(bool_or(line_no = 15
    AND len(string_split(l, ',')) >= 24
    AND string_split(l, ',')[1:24] = [{_HEADINGS}]
    AND len(list_filter(string_split(l, ',')[25:], lambda x: x <> '')) = 0), false) AS header_ok,
  coalesce(bool_or(suffix(line, chr(13))), false) AS crlf,
  coalesce(bool_or(line_no > 15 AND NOT regexp_full_match(l, ',*') AND contains(l, '"')), false)
    AS quoted
FROM t GROUP BY file_name, arrived_at"""

INVOICE_COLUMNS = [
    "umi", "product_code", "sender_global_id", "sender_external_code", "sender_name",
    "sender_town", "sender_country", "receiver_global_id", "receiver_external_code",
    "receiver_name", "receiver_town", "receiver_country", "quantity", "transaction_status",
    "reason_code", "reason_description", "reference1", "reference2", "reference3",
    "date_of_notification", "movement_date", "pricing_date", "transaction_type", "corr_rev",
]
_LANDED = ["umi", "sender_name", "receiver_name", "quantity", "reference2", "reference3",
           "movement_date", "transaction_type"]

# Fields of a line: a double-quoted field (quotes doubled inside) or a run of
# non-commas, each followed by the comma appended to the line.
FIELDS = """list_transform(
    regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                   THEN replace(f[2:-2], '""', '"') ELSE f END)"""

_CLEAN_NAME = ("regexp_replace(regexp_replace(lower(trim(n)), '[^a-z0-9]+', '_', 'g'), "
               "'^_+|_+$', '', 'g')")


def parsed(deliveries: str, columns: list[str]) -> str:
    picked = ",\n  ".join(
        f"nullif(trim(d.fields[list_position(h.names, '{c}')]), '') AS {c}" for c in columns)
    return f"""
WITH t AS (
  SELECT file_name, line_no, arrived_at, regexp_replace(line, '\\r$', '') AS l
  FROM ({deliveries}) x),
heads AS (
  SELECT file_name, arrived_at, list_transform({FIELDS}, lambda n: {_CLEAN_NAME}) AS names
  FROM t WHERE line_no = 15),
data AS (
  SELECT file_name, arrived_at, line_no, {FIELDS} AS fields
  FROM t WHERE line_no > 15 AND NOT regexp_full_match(l, ',*'))
SELECT d.file_name, d.line_no, d.arrived_at,
  {picked}
FROM data d JOIN heads h ON d.file_name = h.file_name AND d.arrived_at = h.arrived_at"""


PARSE_INVOICE_LINES_SQL = parsed("SELECT * FROM invoice_text", INVOICE_COLUMNS)

LATEST_DELIVERIES_SQL = """
SELECT i.* FROM invoice_text i
JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM invoice_text GROUP BY file_name) m
  ON i.file_name = m.file_name AND i.arrived_at = m.arrived_at"""

LOAD_INVOICE_FILES_SQL = parsed(LATEST_DELIVERIES_SQL, _LANDED)

UPSERT_POOL_MOVEMENTS_SQL = f"""
WITH landed AS ({LOAD_INVOICE_FILES_SQL}),
both_sides AS (
  SELECT umi, landed_at AS t, 0 AS src, sender_name, receiver_name, quantity, reference2,
    reference3, movement_date, source_file, line_no
  FROM pool_movements WHERE umi IS NOT NULL
  UNION ALL
  SELECT umi, arrived_at, 1, sender_name, receiver_name, quantity, reference2, reference3,
    movement_date, file_name, line_no
  FROM landed WHERE umi IS NOT NULL)
SELECT umi, sender_name, receiver_name, quantity, reference2, reference3, movement_date,
  source_file, line_no, t AS landed_at
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY umi ORDER BY t DESC, src DESC,
  sender_name DESC NULLS LAST, receiver_name DESC NULLS LAST, quantity DESC NULLS LAST,
  reference2 DESC NULLS LAST, reference3 DESC NULLS LAST, movement_date DESC NULLS LAST,
  source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1"""


def _plain(x: str) -> str:
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


INVOICE_BALANCE_CHECK_SQL = f"""
WITH t AS (
  SELECT file_name, line_no, arrived_at, regexp_replace(line, '\\r$', '') AS l
  FROM invoice_text),
bal AS (SELECT file_name, arrived_at, {FIELDS} AS f FROM t WHERE line_no = 12),
b AS (
  SELECT file_name, arrived_at, nullif(trim(f[2]), '') AS product_code,
    {_plain('f[3]')} AS opening_balance, {_plain('f[4]')} AS closing_balance
  FROM bal),
m AS (
  SELECT file_name, arrived_at, product_code, {_plain('quantity')} AS qty,
    transaction_type AS kind
  FROM ({PARSE_INVOICE_LINES_SQL}) p),
s AS (
  SELECT *, CASE WHEN kind IN ('Transfer In', 'Depot Issue') THEN qty
                 WHEN kind IN ('Transfer Out', 'Depot Return') THEN -qty END AS signed
  FROM m),
per AS (
  SELECT file_name, arrived_at, product_code, count(*) AS movement_lines,
    coalesce(sum(signed) FILTER (WHERE signed > 0), 0.0) AS pallets_in,
    coalesce(sum(-signed) FILTER (WHERE signed < 0), 0.0) AS pallets_out,
    count(*) FILTER (WHERE qty IS NULL OR signed IS NULL) AS unreadable_lines
  FROM s GROUP BY file_name, arrived_at, product_code)
SELECT b.file_name, b.arrived_at, b.product_code, b.opening_balance, b.closing_balance,
  coalesce(per.movement_lines, 0) AS movement_lines,
  coalesce(per.pallets_in, 0.0) AS pallets_in,
  coalesce(per.pallets_out, 0.0) AS pallets_out,
  coalesce(per.unreadable_lines, 0) AS unreadable_lines,
  b.closing_balance - b.opening_balance
    - (coalesce(per.pallets_in, 0.0) - coalesce(per.pallets_out, 0.0)) AS difference,
  (b.closing_balance - b.opening_balance
    - (coalesce(per.pallets_in, 0.0) - coalesce(per.pallets_out, 0.0))) = 0 AS balanced
FROM b LEFT JOIN per ON b.file_name = per.file_name AND b.arrived_at = per.arrived_at
  AND b.product_code = per.product_code"""
