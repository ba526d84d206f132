"""Shared pieces of the DuckDB statements that the queries are tested against. Each is a list of common tables."""

from __future__ import annotations


def finite_sql(value: str) -> str:
    """Null in place of NaN and the infinities."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def clip_sql(value: str, low: float = 0, high: float = 20) -> str:
    """A clamp that keeps nulls."""
    return f"(CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END)::DOUBLE"


IS_VALID_SALE_SQL = """
    date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
    AND item_price >= 0 AND item_price < 100000 AND item_cnt_day > -1000 AND item_cnt_day < 1000"""


def monthly_ctes_sql(sales: str = "daily_sales") -> str:
    """``kept`` sales, their ``monthly`` roll-up and the ``horizon``."""
    return f"""
kept AS (SELECT * FROM {sales} WHERE {IS_VALID_SALE_SQL}),
monthly AS (
    SELECT date_block_num, shop_id, item_id, {clip_sql("sum(item_cnt_day)")} AS y, avg(item_price) AS price_mean
    FROM kept GROUP BY ALL),
horizon AS (SELECT max(date_block_num) AS last_block FROM kept)"""


def panel_ctes_sql(
    sales: str = "daily_sales", requests: str = "forecast_requests"
) -> str:
    """The monthly tables, the requested ``pairs`` and their dense ``panel``."""
    return f"""{monthly_ctes_sql(sales)},
pairs AS (
    SELECT DISTINCT shop_id, item_id FROM {requests}
    WHERE id IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL),
grid AS (SELECT unnest(range((SELECT last_block + 2 FROM horizon)))::INT AS date_block_num, * FROM pairs),
panel AS (
    SELECT grid.*, coalesce(y, 0) AS y, price_mean,
        CASE sign(date_block_num - (SELECT last_block FROM horizon))
            WHEN -1 THEN 'train' WHEN 0 THEN 'valid' ELSE 'test' END AS split
    FROM grid LEFT JOIN monthly USING (date_block_num, shop_id, item_id))"""


OBSERVED_CTES = f"""
sales AS (
    SELECT * REPLACE ({finite_sql("item_price")} AS item_price, {finite_sql("item_cnt_day")} AS item_cnt_day)
    FROM daily_sales),
observed AS (
    SELECT date_block_num, shop_id, item_id, coalesce(sum(item_cnt_day), 0) AS net,
        {clip_sql("coalesce(sum(item_cnt_day), 0)")} AS y, avg(item_price) AS price_mean
    FROM sales WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
observed_pairs AS (
    SELECT shop_id, item_id, count(*) FILTER (net > 0) AS months_sold,
        max(date_block_num) FILTER (net > 0) AS last_sale_month
    FROM observed GROUP BY ALL),
idle_pairs AS (
    SELECT *, (SELECT max(date_block_num) FROM observed) - coalesce(last_sale_month, -1) AS recency
    FROM observed_pairs)"""
"""Unfiltered ``sales``, their ``observed`` pair-months, and those pairs with their selling and idle months."""

SCORE_CTES = f"""
finite_scores AS (
    SELECT * REPLACE ({finite_sql("p")} AS p, {finite_sql("mu")} AS mu, {finite_sql("baseline")} AS baseline)
    FROM outside_scores),
scores AS (SELECT *, {clip_sql("p * mu")} AS yhat FROM finite_scores),
latest_scores AS (SELECT * FROM scores WHERE date_block_num = (SELECT max(date_block_num) FROM scores))"""
"""The outside ``scores`` with their forecast, and the ``latest_scores``."""

VALIDATION_CTES = f"""{monthly_ctes_sql()}, {SCORE_CTES},
compared AS (
    SELECT scores.*, coalesce(now.y, 0) AS y, coalesce(earlier.y, 0) AS on_hand
    FROM scores
    LEFT JOIN monthly AS now USING (date_block_num, shop_id, item_id)
    LEFT JOIN monthly AS earlier ON earlier.date_block_num = scores.date_block_num - 1
        AND earlier.shop_id = scores.shop_id AND earlier.item_id = scores.item_id),
scored AS (SELECT * FROM compared WHERE date_block_num = (SELECT last_block FROM horizon))"""
"""The scores ``compared`` with actuals, and those of the last month as ``scored``."""


def histogram_sql(values: str, *labels: str) -> str:
    """A SELECT of the histograms of ``values``, a query for the columns ``v`` and ``bins`` and the labels."""
    group = ", ".join([*labels, "bins"])
    return f"""
SELECT * FROM (
    WITH points AS (SELECT * FROM ({values}) WHERE v IS NOT NULL),
    spans AS (
        SELECT {group}, min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
        FROM points GROUP BY ALL),
    counts AS (
        SELECT {group}, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin, count(*) AS n
        FROM points JOIN spans USING ({group}) GROUP BY ALL),
    slots AS (SELECT *, unnest(range(bins))::INT AS bin FROM spans)
    SELECT {", ".join([*labels, "bin"])}, lo + bin * (hi - lo) / bins AS bin_lo,
        lo + (bin + 1) * (hi - lo) / bins AS bin_hi, coalesce(n, 0) AS n
    FROM slots LEFT JOIN counts USING ({group}, bin))"""


SALE_DAY_SQL = r"""
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND sale_date NOT LIKE '%0000'
        THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END"""


def parse_number_sql(position: int) -> str:
    """The number in a field of ``csv_fields``, counted from 1."""
    text = f"trim(fields[{position}], ' ')"
    is_number = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_number} THEN {finite_sql(f'try_cast({text} AS DOUBLE)')} END"


def parse_key_sql(position: int, data_type: str = "BIGINT") -> str:
    """The number in a field, truncated toward zero."""
    number = parse_number_sql(position)
    digits = f"split_part(trim(fields[{position}], ' '), '.', 1)"
    return f"""CASE WHEN abs({number}) < 1e15 OR fields[{position}] ILIKE '%e%'
        THEN try_cast(trunc({number}) AS {data_type})
        WHEN {number} IS NOT NULL THEN try_cast({digits} AS {data_type}) END"""


def csv_fields_sql(lines: str, width: int) -> str:
    """A subquery with the unquoted ``fields`` of each record in a table of lines; null if there are too many."""
    return f"""(
    SELECT file_id, line_no, CASE WHEN len(raw) <= {width} THEN list_transform(
        raw, lambda text: CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END) END AS fields
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
        FROM {lines} WHERE line_no > 1 AND trim(line_text, ' ') <> ''))"""


RECORD_CTES = f"""
sales_records AS (
    SELECT file_id, line_no, nullif(fields[1], '') AS sale_date, {parse_key_sql(2, "INT")} AS date_block_num,
        {parse_key_sql(3)} AS shop_id, {parse_key_sql(4)} AS item_id, {parse_number_sql(5)} AS item_price, {parse_number_sql(6)} AS item_cnt_day
    FROM {csv_fields_sql("sales_csv", 6)}),
request_records AS (
    SELECT file_id, line_no, {parse_key_sql(1)} AS id, {parse_key_sql(2)} AS shop_id, {parse_key_sql(3)} AS item_id
    FROM {csv_fields_sql("requests_csv", 3)})"""
"""Every record of the archived files, typed: ``sales_records`` and ``request_records``."""
