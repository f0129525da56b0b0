"""Independent SQL statements of what the preparation, profiling and series jobs return.

Each constant is DuckDB SQL over the landing tables registered as views under
their own names (``survey_responses``, ``stores``, ``products``).  They are
written the straightforward way (calendar joins, window scans) rather than the
way the Spark jobs are planned, so comparing the two checks the jobs.
"""

from __future__ import annotations

# Leading/trailing Unicode white space for RE2 (separators, tab, line breaks).
_WS = r"[\s\pZ\x{0B}\x{85}]"

TYPED_CTE = rf"""
trimmed AS (
  SELECT response_id, received_at, source, store_id, customer_id, product_code,
         fecha_enc_vent AS raw_fecha, score AS raw_score, canal_venta AS raw_channel,
         regexp_replace(fecha_enc_vent, '^{_WS}+|{_WS}+$', '', 'g') AS f,
         regexp_replace(score, '^{_WS}+|{_WS}+$', '', 'g') AS s,
         regexp_replace(canal_venta, '^{_WS}+|{_WS}+$', '', 'g') AS c
  FROM survey_responses),
typed AS (
  SELECT response_id, received_at, source, store_id, customer_id, product_code,
    CASE WHEN regexp_full_match(f, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
           THEN TRY_CAST(replace(f, 'T', ' ') AS TIMESTAMP)
         WHEN regexp_full_match(f, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           THEN TRY_STRPTIME(f, '%d/%m/%Y') END AS ts,
    CASE WHEN regexp_full_match(s, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(s AS DOUBLE) END AS score,
    coalesce(upper(c), 'NAN') AS channel,
    raw_fecha, raw_score, raw_channel
  FROM trimmed),
current AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
clean AS (
  SELECT * FROM current
  WHERE ts IS NOT NULL AND score IS NOT NULL AND score >= 1 AND score <= 10
    AND channel IN ('WA', 'PRE', 'TEL', 'MAIL'))"""

_TYPED_OUT = ("response_id, received_at, source, store_id, customer_id, product_code, "
              "ts, score, channel")

TYPED_RESPONSES_SQL = f"WITH {TYPED_CTE} SELECT {_TYPED_OUT} FROM typed"
CURRENT_RESPONSES_SQL = f"WITH {TYPED_CTE} SELECT {_TYPED_OUT} FROM current"
CLEAN_RATINGS_SQL = f"WITH {TYPED_CTE} SELECT {_TYPED_OUT} FROM clean"

_LABEL = {
    "daily": "CAST(ts AS DATE)",
    "weekly": "CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER)",
    "monthly": "last_day(CAST(ts AS DATE))",
}

_CALENDAR = {
    "daily": "CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE)",
    "weekly": "CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE)",
    "monthly": "last_day(CAST(unnest(generate_series(date_trunc('month', lo), "
               "date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE))",
}


def _series_sql(keys: list[str], frequency: str, source: str = "clean") -> str:
    """Gap-free series per ``keys`` from the rows of CTE ``source``."""
    k = ", ".join(keys)
    kc = f"{k}, " if keys else ""
    part = f"PARTITION BY {k} " if keys else ""
    using = ", ".join([*keys, "period"])
    notnull = " AND ".join(f"{x} IS NOT NULL" for x in keys) or "TRUE"
    pre = f"({part}ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    fol = f"({part}ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    shares = ", ".join(
        f"count(*) FILTER (WHERE channel = '{c}') / count(*) AS share_{c.lower()}"
        for c in ("WA", "PRE", "TEL", "MAIL"))
    carried = ", ".join(f"last_value(share_{c} IGNORE NULLS) OVER {pre} AS carried_{c}"
                        for c in ("wa", "pre", "tel", "mail"))
    mas = ", ".join(
        f"avg(score_filled) OVER ({part}ORDER BY period ROWS BETWEEN {w - 1} PRECEDING "
        f"AND CURRENT ROW) AS ma_{w}" for w in (3, 7, 30))
    return f"""
labelled AS (
  SELECT {kc}{_LABEL[frequency]} AS period, score, channel FROM {source} WHERE {notnull}),
agg AS (
  SELECT {kc}period, avg(score) AS score_mean, count(*) AS n_obs, {shares}
  FROM labelled GROUP BY ALL),
bounds AS (SELECT {kc}min(period) AS lo, max(period) AS hi FROM agg GROUP BY ALL),
cal AS (SELECT {kc}{_CALENDAR[frequency]} AS period FROM bounds),
dense AS (
  SELECT cal.*, agg.score_mean, coalesce(agg.n_obs, 0) AS n_obs,
         agg.share_wa, agg.share_pre, agg.share_tel, agg.share_mail,
         agg.n_obs IS NOT NULL AS observed,
         row_number() OVER ({part}ORDER BY period) - 1 AS t
  FROM cal LEFT JOIN agg USING ({using})),
nbr AS (
  SELECT *,
    last_value(CASE WHEN observed THEN t END IGNORE NULLS) OVER {pre} AS t0,
    last_value(score_mean IGNORE NULLS) OVER {pre} AS y0,
    first_value(CASE WHEN observed THEN t END IGNORE NULLS) OVER {fol} AS t1,
    first_value(score_mean IGNORE NULLS) OVER {fol} AS y1,
    {carried}
  FROM dense),
filled AS (
  SELECT {kc}period, score_mean, n_obs, carried_wa AS share_wa, carried_pre AS share_pre,
    carried_tel AS share_tel, carried_mail AS share_mail, observed,
    CASE WHEN observed THEN score_mean ELSE y0 + (y1 - y0) * (t - t0) / (t1 - t0) END
      AS score_filled, t
  FROM nbr)
SELECT {kc}period, score_mean, n_obs, share_wa, share_pre, share_tel, share_mail, observed,
  score_filled, t, CAST(month(period) AS INTEGER) AS month,
  CAST(quarter(period) AS INTEGER) AS quarter, CAST(isodow(period) - 1 AS INTEGER) AS weekday,
  {mas}
FROM filled"""


WEEKLY_SERIES_SQL = f"WITH {TYPED_CTE},{_series_sql([], 'weekly')}"
DAILY_SERIES_SQL = f"WITH {TYPED_CTE},{_series_sql([], 'daily')}"
MONTHLY_SERIES_SQL = f"WITH {TYPED_CTE},{_series_sql([], 'monthly')}"
WEEKLY_SERIES_BY_STORE_SQL = f"WITH {TYPED_CTE},{_series_sql(['store_id'], 'weekly')}"
DAILY_SERIES_BY_STORE_SQL = f"WITH {TYPED_CTE},{_series_sql(['store_id'], 'daily')}"
MONTHLY_SERIES_BY_STORE_SQL = f"WITH {TYPED_CTE},{_series_sql(['store_id'], 'monthly')}"
DAILY_SERIES_BY_CUSTOMER_SQL = f"WITH {TYPED_CTE},{_series_sql(['customer_id'], 'daily')}"
ZONE_WEEKLY_SERIES_SQL = (
    f"WITH {TYPED_CTE}, zoned AS (SELECT s.zone, c.ts, c.score, c.channel FROM clean c "
    f"JOIN stores s ON c.store_id = s.store_id),{_series_sql(['zone'], 'weekly', 'zoned')}")
MONTHLY_SERIES_BY_PRODUCT_LINE_SQL = (
    f"WITH {TYPED_CTE}, lined AS (SELECT p.product_line, c.ts, c.score, c.channel FROM clean c "
    f"JOIN products p ON c.product_code = p.product_code),"
    f"{_series_sql(['product_line'], 'monthly', 'lined')}")


def _with(body: str) -> str:
    return f"WITH {TYPED_CTE} {body}"


_BAD_SCORE = "(score IS NOT NULL AND (score < 1 OR score > 10))"
_BAD_CHANNEL = "(channel NOT IN ('WA', 'PRE', 'TEL', 'MAIL'))"
_CLEAN = f"(ts IS NOT NULL AND score IS NOT NULL AND NOT {_BAD_SCORE} AND NOT {_BAD_CHANNEL})"

QUALITY_SUMMARY_SQL = _with(f"""
SELECT count(*) AS n_rows, 3 AS n_columns,
  count(*) FILTER (WHERE ts IS NULL) + count(*) FILTER (WHERE score IS NULL) AS null_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT ts, score, channel FROM typed)) AS duplicates,
  count(*) FILTER (WHERE ts IS NULL) AS invalid_dates,
  count(*) FILTER (WHERE {_BAD_SCORE}) AS invalid_scores,
  count(*) FILTER (WHERE {_BAD_CHANNEL}) AS invalid_channels
FROM typed""")

QUALITY_SUMMARY_BY_STORE_SQL = _with(f"""
, d AS (SELECT store_id, count(*) AS n_distinct
        FROM (SELECT DISTINCT store_id, ts, score, channel FROM typed) GROUP BY store_id)
SELECT t.store_id, count(*) AS n_rows,
  count(*) FILTER (WHERE ts IS NULL) + count(*) FILTER (WHERE score IS NULL) AS null_cells,
  count(*) - any_value(d.n_distinct) AS duplicates,
  count(*) FILTER (WHERE ts IS NULL) AS invalid_dates,
  count(*) FILTER (WHERE {_BAD_SCORE}) AS invalid_scores,
  count(*) FILTER (WHERE {_BAD_CHANNEL}) AS invalid_channels
FROM typed t JOIN d ON t.store_id IS NOT DISTINCT FROM d.store_id GROUP BY t.store_id""")

DUPLICATE_COUNT_SQL = _with("""
SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT ts, score, channel FROM typed)) AS distinct_triples,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT ts, score, channel FROM typed)) AS duplicates
FROM typed""")

SCORE_STATS_SQL = _with("""
SELECT count(score) AS n_scores, avg(score) AS mean, median(score) AS median,
  min(score) AS min, max(score) AS max FROM typed""")

SCORE_STATS_BY_STORE_SQL = _with("""
SELECT store_id, count(score) AS n_scores, avg(score) AS mean, median(score) AS median,
  min(score) AS min, max(score) AS max FROM typed GROUP BY store_id""")

CHANNEL_COUNTS_SQL = _with("""
SELECT channel, count(*) AS n_rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, encode(channel)) AS INTEGER) AS rank
FROM typed GROUP BY channel""")

CHANNEL_STATS_SQL = _with("""
SELECT channel, count(score) AS n_scores, avg(score) AS mean, min(score) AS min,
  max(score) AS max FROM typed GROUP BY channel""")

TIME_COVERAGE_BY_STORE_SQL = _with("""
SELECT store_id, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day,
  count(DISTINCT ts) AS distinct_timestamps, count(DISTINCT CAST(ts AS DATE)) AS distinct_days
FROM typed WHERE ts IS NOT NULL GROUP BY store_id""")

MONTHLY_MEAN_SQL = _with("""
SELECT strftime(ts, '%Y-%m') AS month, avg(score) AS mean_score, count(*) AS n_rows
FROM typed WHERE ts IS NOT NULL GROUP BY 1""")


MONTHLY_MEAN_BY_STORE_SQL = _with("""
SELECT store_id, strftime(ts, '%Y-%m') AS month, avg(score) AS mean_score, count(*) AS n_rows
FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2""")


def _histogram_sql(source: str, keys: list[str]) -> str:
    kc = "".join(f"{k}, " for k in keys)
    on = " AND ".join(f"g.{k} IS NOT DISTINCT FROM s.{k}" for k in keys) or "TRUE"
    return f"""
, s AS (SELECT {kc}score FROM {source} WHERE score IS NOT NULL),
r AS (SELECT {kc}min(score) AS lo0, max(score) AS hi0 FROM s GROUP BY ALL),
g AS (SELECT {kc}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
        CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM r)
SELECT {''.join(f'g.{k}, ' for k in keys)}g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lower,
  CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS upper,
  count(s.score) AS n
FROM g LEFT JOIN s ON {on}
  AND s.score >= g.lo + (g.bin - 1) * (g.hi - g.lo) / 10
  AND (s.score < g.lo + g.bin * (g.hi - g.lo) / 10 OR (g.bin = 10 AND s.score <= g.hi))
GROUP BY ALL"""


SCORE_HISTOGRAM_SQL = _with(_histogram_sql("typed", []))
CLEAN_SCORE_HISTOGRAM_BY_STORE_SQL = _with(_histogram_sql("clean", ["store_id"]))

IQR_FENCES_BY_STORE_SQL = _with("""
, q AS (SELECT store_id, count(*) AS n_clean, quantile_cont(score, 0.25) AS q1,
          quantile_cont(score, 0.75) AS q3 FROM clean GROUP BY store_id)
SELECT store_id, n_clean, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
  q3 + 1.5 * (q3 - q1) AS upper FROM q""")

BOX_STATS_BY_STORE_SQL = _with("""
, q AS (SELECT store_id, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
          quantile_cont(score, 0.75) AS q3 FROM clean GROUP BY store_id),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.store_id, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(score) FILTER (WHERE score >= lo) AS whisker_low,
  max(score) FILTER (WHERE score <= hi) AS whisker_high,
  count(*) FILTER (WHERE score < lo OR score > hi) AS n_beyond
FROM clean c JOIN f ON c.store_id IS NOT DISTINCT FROM f.store_id GROUP BY f.store_id""")

IQR_OUTLIERS_BY_STORE_SQL = _with("""
, q AS (SELECT store_id, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3
        FROM clean GROUP BY store_id),
f AS (SELECT store_id, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT c.response_id, c.store_id, c.ts, c.score, c.channel, f.lower, f.upper
FROM clean c JOIN f ON c.store_id IS NOT DISTINCT FROM f.store_id
WHERE c.score < f.lower OR c.score > f.upper""")

OUTLIER_COUNTS_WEEKLY_BY_STORE_SQL = _with("""
, q AS (SELECT store_id, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3
        FROM clean WHERE store_id IS NOT NULL GROUP BY store_id),
f AS (SELECT store_id, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT c.store_id, CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS period,
  count(*) AS n_clean, count(*) FILTER (WHERE score < lower OR score > upper) AS n_outliers,
  count(*) FILTER (WHERE score < lower) AS n_low
FROM clean c JOIN f USING (store_id) GROUP BY ALL""")

CLEANING_AUDIT_BY_STORE_SQL = _with(f"""
SELECT store_id, count(*) AS loaded, count(*) FILTER (WHERE {_CLEAN}) AS kept,
  count(*) - count(*) FILTER (WHERE {_CLEAN}) AS excluded,
  count(*) FILTER (WHERE ts IS NULL) AS no_ts, count(*) FILTER (WHERE score IS NULL) AS no_score,
  count(*) FILTER (WHERE {_BAD_SCORE}) AS score_out_of_range,
  count(*) FILTER (WHERE {_BAD_CHANNEL}) AS bad_channel
FROM current GROUP BY store_id""")

EXCLUDED_ROWS_QUARANTINE_SQL = _with(f"""
SELECT response_id, store_id, received_at, raw_fecha, raw_score, raw_channel,
  list_filter([CASE WHEN ts IS NULL THEN 'no_ts' END, CASE WHEN score IS NULL THEN 'no_score' END,
               CASE WHEN {_BAD_SCORE} THEN 'score_out_of_range' END,
               CASE WHEN {_BAD_CHANNEL} THEN 'bad_channel' END], lambda x: x IS NOT NULL) AS reasons
FROM current WHERE NOT {_CLEAN}""")

INVALID_VALUE_REPORT_SQL = _with(f"""
SELECT column_name, raw_value, count(*) AS n_rows FROM (
  SELECT 'fecha_enc_vent' AS column_name, raw_fecha AS raw_value FROM typed WHERE ts IS NULL
  UNION ALL
  SELECT 'score', raw_score FROM typed WHERE score IS NULL OR {_BAD_SCORE}
  UNION ALL
  SELECT 'canal_venta', raw_channel FROM typed WHERE {_BAD_CHANNEL})
GROUP BY ALL""")

CLEAN_PREVIEW_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY ts, response_id) AS INTEGER) AS rank,
  response_id, store_id, ts, score, channel
FROM clean ORDER BY ts, response_id LIMIT 30""")

SERIES_COVERAGE_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS periods, count(*) FILTER (WHERE observed) AS observed_periods,
  count(*) FILTER (WHERE NOT observed) AS interpolated_periods, min(period) AS first_period,
  max(period) AS last_period
FROM ({WEEKLY_SERIES_BY_STORE_SQL}) GROUP BY store_id"""

PROFILE_REPORT_BY_STORE_SQL = _with(f"""
, t AS (SELECT store_id, count(*) AS rows_loaded, avg(score) AS mean_score,
          count(DISTINCT ts) AS distinct_timestamps, CAST(min(ts) AS DATE) AS first_day,
          CAST(max(ts) AS DATE) AS last_day FROM typed GROUP BY store_id),
c AS (SELECT store_id, count(*) FILTER (WHERE {_CLEAN}) AS clean_rows,
        count(*) - count(*) FILTER (WHERE {_CLEAN}) AS excluded_rows
      FROM current GROUP BY store_id)
SELECT t.store_id, rows_loaded, mean_score, distinct_timestamps, first_day, last_day,
  coalesce(clean_rows, 0) AS clean_rows, coalesce(excluded_rows, 0) AS excluded_rows
FROM t LEFT JOIN c ON t.store_id IS NOT DISTINCT FROM c.store_id""")

COLUMN_PROFILE_SQL = """
SELECT CAST(p.position AS INTEGER) AS position, p.column_name, p.data_type, p.null_count,
  (SELECT count(*) FROM survey_responses) AS n_rows
FROM (
  SELECT 1 AS position, 'response_id' AS column_name, 'bigint' AS data_type,
         count(*) FILTER (WHERE response_id IS NULL) AS null_count FROM survey_responses
  UNION ALL SELECT 2, 'store_id', 'bigint', count(*) FILTER (WHERE store_id IS NULL) FROM survey_responses
  UNION ALL SELECT 3, 'customer_id', 'bigint', count(*) FILTER (WHERE customer_id IS NULL) FROM survey_responses
  UNION ALL SELECT 4, 'product_code', 'string', count(*) FILTER (WHERE product_code IS NULL) FROM survey_responses
  UNION ALL SELECT 5, 'fecha_enc_vent', 'string', count(*) FILTER (WHERE fecha_enc_vent IS NULL) FROM survey_responses
  UNION ALL SELECT 6, 'score', 'string', count(*) FILTER (WHERE score IS NULL) FROM survey_responses
  UNION ALL SELECT 7, 'canal_venta', 'string', count(*) FILTER (WHERE canal_venta IS NULL) FROM survey_responses
  UNION ALL SELECT 8, 'comentario', 'string', count(*) FILTER (WHERE comentario IS NULL) FROM survey_responses
  UNION ALL SELECT 9, 'source', 'string', count(*) FILTER (WHERE source IS NULL) FROM survey_responses
  UNION ALL SELECT 10, 'received_at', 'timestamp_ntz', count(*) FILTER (WHERE received_at IS NULL) FROM survey_responses
) p"""


_SER = f"ser AS ({WEEKLY_SERIES_BY_STORE_SQL})"
_SPLIT = f"""{_SER},
split AS (
  SELECT store_id, period, t, n AS n_periods,
    CASE WHEN t < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split, score_filled
  FROM (SELECT *, count(*) OVER (PARTITION BY store_id) AS n FROM ser) WHERE n >= 12)"""

CHRONOLOGICAL_SPLIT_BY_STORE_SQL = f"WITH {_SPLIT} SELECT * FROM split"

_LENGTHS = f"""{_SER},
len AS (SELECT store_id, count(*) AS n_periods, CAST(floor(count(*) * 0.8) AS BIGINT) AS n_train
        FROM ser GROUP BY store_id)"""

_ORDERS = """
orders(oi, p, d, q, sp, sd, sq, s) AS (VALUES (0, 1, 0, 1, 0, 0, 0, 0), (1, 1, 1, 1, 0, 0, 0, 0),
                                              (2, 1, 0, 1, 1, 0, 0, 4))"""

_GRID_SELECT = """
SELECT store_id,
  CAST(row_number() OVER (PARTITION BY store_id ORDER BY si, oi) AS INTEGER) AS candidate_id,
  {set_col}'SARIMAX(' || p || ', ' || d || ', ' || q || ')x(' || sp || ', ' || sd || ', ' || sq
    || ', ' || s || ') - ' || set_name AS model, 'sarimax' AS family,
  p, d, q, sp, sd, sq, s, regressors{n_train}
FROM len, sets, orders
WHERE n_periods >= 12 AND (s = 0 OR n_train >= 3 * s)"""

CANDIDATE_GRID_BY_STORE_SQL = f"""WITH {_LENGTHS}, {_ORDERS},
sets(si, set_name, regressors) AS (VALUES
  (0, 'sin variables externas', CAST([] AS VARCHAR[])),
  (1, 'volumen y canales', ['n_obs', 'share_wa', 'share_pre', 'share_tel', 'share_mail']))
{_GRID_SELECT.format(set_col='', n_train=', n_train')}"""

REGRESSOR_SET_GRID_BY_STORE_SQL = f"""WITH {_LENGTHS}, {_ORDERS},
sets(si, set_name, regressors) AS (VALUES
  (0, 'sin variables externas', CAST([] AS VARCHAR[])),
  (1, 'volumen de encuestas', ['n_obs']),
  (2, 'canales de venta', ['share_wa', 'share_pre', 'share_tel', 'share_mail']),
  (3, 'volumen y canales', ['n_obs', 'share_wa', 'share_pre', 'share_tel', 'share_mail']))
{_GRID_SELECT.format(set_col='set_name, ', n_train='')}"""

_FUTURE = f"""{_SER},
lastrow AS (SELECT * FROM ser QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY period DESC) = 1),
future AS (
  SELECT store_id, CAST(step AS INTEGER) AS step, CAST(period + CAST(7 * step AS INTEGER) AS DATE) AS period,
    CAST(n_obs AS DOUBLE) AS n_obs, share_wa, share_pre, share_tel, share_mail
  FROM lastrow, range(1, 13) r(step))"""

FUTURE_FRAME_BY_STORE_SQL = f"WITH {_FUTURE} SELECT * FROM future"

_MEANFC = f"""{_FUTURE},
m AS (SELECT store_id, avg(score_filled) AS m FROM ser GROUP BY store_id),
meanfc AS (SELECT f.store_id, f.step, f.period, least(greatest(m.m, 1), 10) AS predicted
           FROM future f JOIN m USING (store_id))"""

MEAN_FORECAST_BY_STORE_SQL = f"WITH {_MEANFC} SELECT * FROM meanfc"

TREND_LABEL_BY_STORE_SQL = f"""WITH {_MEANFC}
SELECT l.store_id, l.score_filled AS last_score, f.predicted AS final_forecast,
  f.predicted - l.score_filled AS diff,
  CASE WHEN f.predicted - l.score_filled > 0.10 THEN 'up'
       WHEN f.predicted - l.score_filled < -0.10 THEN 'down' ELSE 'stable' END AS trend
FROM lastrow l JOIN meanfc f ON l.store_id = f.store_id AND f.step = 12"""

_PREDS = f"""{_SPLIT},
tr AS (SELECT store_id, avg(score_filled) AS mean_v, arg_max(score_filled, t) AS last_v
       FROM split WHERE split = 'train' GROUP BY store_id),
cands AS (
  SELECT store_id, 1 AS candidate_id, 'mean' AS model, mean_v AS raw FROM tr
  UNION ALL SELECT store_id, 2, 'last', last_v FROM tr
  UNION ALL SELECT store_id, 3, 'last_plus_5', last_v + 5 FROM tr),
preds AS (
  SELECT s.store_id, CAST(c.candidate_id AS INTEGER) AS candidate_id, c.model, s.period,
    s.score_filled AS actual, c.raw, least(greatest(c.raw, 1), 10) AS predicted
  FROM split s JOIN cands c USING (store_id) WHERE s.split = 'test')"""

BASELINE_HOLDOUT_PREDICTIONS_BY_STORE_SQL = f"WITH {_PREDS} SELECT * FROM preds"

_METRICS = f"""{_PREDS},
met AS (
  SELECT store_id, candidate_id, model, count(*) AS n_test, avg(abs(actual - predicted)) AS mae,
    avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
    CASE WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
  FROM preds GROUP BY ALL),
board AS (
  SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY rmse, candidate_id)
    AS INTEGER) AS rank, candidate_id, model, mae, mse, rmse, r2 FROM met)"""

FORECAST_METRICS_BY_STORE_SQL = f"WITH {_METRICS} SELECT * FROM met"
MODEL_LEADERBOARD_BY_STORE_SQL = f"WITH {_METRICS} SELECT * FROM board"
BEST_MODEL_BY_STORE_SQL = (f"WITH {_METRICS} SELECT store_id, candidate_id, model, mae, mse, "
                           f"rmse, r2 FROM board WHERE rank = 1")

HOLDOUT_COMPARISON_BY_STORE_SQL = f"""WITH {_METRICS}
SELECT p.store_id, p.period, p.model, p.actual, p.predicted
FROM preds p JOIN board b ON p.store_id = b.store_id AND p.candidate_id = b.candidate_id
WHERE b.rank = 1"""

BASELINE_FORECAST_BY_STORE_SQL = f"""WITH {_METRICS}, {_FUTURE.replace(_SER + ',', '', 1)},
full_v AS (SELECT store_id, avg(score_filled) AS mean_v, arg_max(score_filled, t) AS last_v
           FROM ser GROUP BY store_id),
win AS (
  SELECT b.store_id, b.model,
    least(greatest(CASE b.candidate_id WHEN 1 THEN mean_v WHEN 2 THEN last_v ELSE last_v + 5 END,
                   1), 10) AS predicted
  FROM board b JOIN full_v USING (store_id) WHERE b.rank = 1)
SELECT f.store_id, f.step, f.period, w.model, w.predicted,
  CASE WHEN w.predicted - l.score_filled > 0.10 THEN 'up'
       WHEN w.predicted - l.score_filled < -0.10 THEN 'down' ELSE 'stable' END AS trend
FROM future f JOIN win w USING (store_id) JOIN lastrow l USING (store_id)"""

FORECAST_ELIGIBILITY_BY_STORE_SQL = f"""WITH {_LENGTHS}
SELECT store_id, n_periods, CASE WHEN n_periods < 12 THEN 'too_short' ELSE 'eligible' END AS status,
  CASE WHEN n_periods >= 12 THEN n_train END AS n_train,
  CASE WHEN n_periods >= 12 THEN n_periods - n_train END AS n_test,
  CAST(CASE WHEN n_periods >= 12 THEN CASE WHEN n_train >= 12 THEN 6 ELSE 4 END END AS INTEGER)
    AS n_candidates
FROM len"""
