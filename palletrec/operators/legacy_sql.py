"""Reference SQL (DuckDB) for the legacy feed queries, over a view named
``legacy_extract``."""

from palletrec.functions import sql_fragments as S

LEGACY_DATA_ROWS_SQL = """
SELECT extract_id, row_no, ship_location, bill_of_lading, order_number, pallets, ship_date
FROM legacy_extract WHERE row_no >= 3"""

LEGACY_LINES_SQL = f"""
SELECT extract_id, row_no,
  {S.clean_text('bill_of_lading')} AS bill_of_lading,
  {S.clean_text('ship_location')} AS ship_location,
  {S.mixed_date('ship_date')} AS ship_date,
  {S.strip_order_prefix(S.clean_text('order_number'))} AS order_number,
  pallets
FROM legacy_extract WHERE row_no >= 3"""

SUM_LENIENT_LEGACY_SQL = f"""
SELECT bill_of_lading, ship_location, ship_date, order_number,
  coalesce(sum(pallets), 0.0) AS plt_qty
FROM ({LEGACY_LINES_SQL}) lines
GROUP BY bill_of_lading, ship_location, ship_date, order_number"""

CLEAN_LEGACY_SQL = f"""
SELECT ship_location, order_number,
  {S.key_part('ship_location')} || {S.key_part(S.pad_left('bill_of_lading', 5))} AS bill_of_lading,
  ship_date, plt_qty
FROM (
  SELECT {S.pad_left('ship_location', 3)} AS ship_location, order_number, bill_of_lading,
    ship_date, plt_qty
  FROM ({SUM_LENIENT_LEGACY_SQL}) sums
) padded"""

STRIP_ORDER_PREFIX_SQL = f"""
SELECT extract_id, row_no, order_number,
  {S.strip_order_prefix(S.clean_text('order_number'))} AS order_clean
FROM legacy_extract WHERE row_no >= 3"""

PAD_LEGACY_KEYS_SQL = f"""
SELECT extract_id, row_no, ship_location_padded, bill_padded,
  {S.key_part('ship_location_padded')} || {S.key_part('bill_padded')} AS bill_key
FROM (
  SELECT extract_id, row_no,
    {S.pad_left(S.clean_text('ship_location'), 3)} AS ship_location_padded,
    {S.pad_left(S.clean_text('bill_of_lading'), 5)} AS bill_padded
  FROM legacy_extract WHERE row_no >= 3
) p"""

PARSE_LEGACY_DATES_SQL = f"""
SELECT extract_id, row_no, ship_date, {S.mixed_date('ship_date')} AS ship_date_parsed
FROM legacy_extract WHERE row_no >= 3"""

UNPARSED_LEGACY_DATES_SQL = f"""
SELECT extract_id, row_no, ship_date
FROM legacy_extract
WHERE row_no >= 3 AND {S.clean_text('ship_date')} IS NOT NULL
  AND {S.mixed_date('ship_date')} IS NULL"""

FILTER_LOCATIONS_SQL = f"""
SELECT * FROM ({CLEAN_LEGACY_SQL}) c WHERE ship_location IN ('041', '007')"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM ({CLEAN_LEGACY_SQL}) c
WHERE ship_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'"""

LEGACY_REPORT_SQL = f"""
SELECT * FROM ({CLEAN_LEGACY_SQL}) c
WHERE ship_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'"""
