"""Jobs over the chart-service replies (``chart_responses``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results as DuckDB statements over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurslake.operators import charts as CH
from kurslake.sources.tables import read_table

# Decoded replies: one row per distinct response_id with the first result's
# arrays as typed lists and a usability flag.
DECODED_CTE = """
distinct_replies AS (
    SELECT DISTINCT ON (response_id) * FROM chart_responses ORDER BY response_id
),
first_result AS (
    SELECT response_id, symbol, requested_at,
           (status BETWEEN 200 AND 299 AND body IS NOT NULL) IS TRUE AS fetched,
           CASE WHEN (status BETWEEN 200 AND 299 AND body IS NOT NULL) IS TRUE AND json_valid(body)
                THEN json_extract(body, '$.chart.result[0]') END AS r0
    FROM distinct_replies
),
shaped AS (
    SELECT *,
           json_extract(r0, '$.timestamp') AS ts_j,
           json_extract(r0, '$.indicators.quote[0]') AS q_j
    FROM first_result
),
decoded AS (
    SELECT response_id, symbol, requested_at, fetched,
           coalesce(json_type(r0) = 'OBJECT'
                AND json_type(ts_j) = 'ARRAY'
                AND json_type(q_j) = 'OBJECT'
                AND json_type(q_j, '$.high') = 'ARRAY' AND json_type(q_j, '$.low') = 'ARRAY'
                AND json_type(q_j, '$.open') = 'ARRAY' AND json_type(q_j, '$.close') = 'ARRAY'
                AND json_type(q_j, '$.volume') = 'ARRAY'
                AND json_array_length(q_j, '$.high') = json_array_length(ts_j)
                AND json_array_length(q_j, '$.low') = json_array_length(ts_j)
                AND json_array_length(q_j, '$.open') = json_array_length(ts_j)
                AND json_array_length(q_j, '$.close') = json_array_length(ts_j)
                AND json_array_length(q_j, '$.volume') = json_array_length(ts_j), FALSE) AS usable,
           r0, ts_j, q_j
    FROM shaped
),
usable AS (
    SELECT response_id, symbol, requested_at,
           from_json(ts_j, '["BIGINT"]') AS ts,
           from_json(q_j, '{"high":["DOUBLE"],"low":["DOUBLE"],"open":["DOUBLE"],"close":["DOUBLE"],"volume":["BIGINT"]}') AS q,
           json_extract(r0, '$.events.dividends') AS divs
    FROM decoded WHERE usable
)
"""

CHART_OUTCOMES_SQL = f"""
WITH {DECODED_CTE}
SELECT response_id, symbol, requested_at,
       CASE WHEN NOT fetched THEN 'fetch_failed' WHEN usable THEN 'ok' ELSE 'malformed' END AS outcome,
       CASE WHEN usable THEN CAST(json_array_length(ts_j) AS BIGINT) END AS n_bars
FROM decoded
"""

CHART_TO_PRICES_SQL = f"""
WITH {DECODED_CTE}
SELECT response_id, symbol, CAST(i - 1 AS INTEGER) AS pos, ts[i] AS timestamp,
       q.high[i] AS high, q.low[i] AS low, q.open[i] AS open, q.close[i] AS close,
       q.volume[i] AS volume
FROM usable, unnest(generate_series(1, len(ts))) AS u(i)
"""

CHART_TO_DIVIDENDS_SQL = f"""
WITH {DECODED_CTE},
keyed AS (
    SELECT response_id, symbol, divs, unnest(json_keys(divs)) AS dividend_key
    FROM usable WHERE json_type(divs) = 'OBJECT'
)
SELECT response_id, symbol, dividend_key,
       CASE WHEN regexp_matches(dividend_key, '^[+-]?[0-9]+$') THEN CAST(dividend_key AS BIGINT) END
           AS timestamp,
       CAST(json_extract(json_extract(divs, '$."' || dividend_key || '"'), '$.amount') AS DOUBLE) AS amount
FROM keyed
"""

LATEST_CHART_PER_SYMBOL_SQL = f"""
WITH {DECODED_CTE},
summary AS (
    SELECT d.response_id, d.symbol, d.requested_at, d.usable,
           CASE WHEN d.usable THEN CAST(json_array_length(d.ts_j) AS BIGINT) END AS n_bars,
           CASE WHEN d.usable THEN list_max(from_json(d.ts_j, '["BIGINT"]')) END AS last_timestamp
    FROM decoded d
),
chosen AS (
    SELECT symbol, arg_max(response_id, (requested_at, response_id)) AS response_id
    FROM summary WHERE usable GROUP BY symbol
)
SELECT s.symbol, count(*) AS n_requests, count(*) FILTER (WHERE s.usable) AS n_usable,
       max(c.response_id) AS chosen_response_id,
       max(CASE WHEN s.response_id = c.response_id THEN s.requested_at END) AS chosen_requested_at,
       max(CASE WHEN s.response_id = c.response_id THEN s.n_bars END) AS n_bars,
       max(CASE WHEN s.response_id = c.response_id THEN s.last_timestamp END) AS last_timestamp
FROM summary s LEFT JOIN chosen c ON s.symbol = c.symbol
GROUP BY s.symbol
"""


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chart_responses")


def chart_to_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per array position of every usable reply."""
    return CH.chart_to_prices(_responses(spark, tables_dir))


def chart_to_dividends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dividend entry of every usable reply."""
    return CH.chart_to_dividends(_responses(spark, tables_dir))


def chart_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply classified as fetch_failed, malformed or ok."""
    return CH.chart_outcomes(_responses(spark, tables_dir))


def latest_chart_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested symbol: the reply that counts and the requests behind it."""
    return CH.latest_chart_per_symbol(_responses(spark, tables_dir))
