"""DuckDB SQL that states what queries return, over the tables registered as views.

These statements are written from the definitions of the queries, without the
Spark code, and the test suite compares each query with its statement. They use
DuckDB's own functions (RE2 expressions, ``try_strptime``, ``generate_series``).
"""

from __future__ import annotations

RAW = [
    "RECORDED_DATE",
    "CLOSE_PRICE",
    "INDEX_CHANGE",
    "MACHED_VOLUME",
    "MACHED_AMOUNT",
    "SELF_DEALED_VOLUME",
    "SELF_DEALED_AMOUNT",
    "OPEN_PRICE",
    "HIGHEST_PRICE",
    "LOWEST_PRICE",
]
PLAIN = RAW[3:]
VALUES = [
    "INDEX_SCORE",
    "INDEX_CHANGE_VALUE",
    "INDEX_CHANGE_PERCENT",
    *PLAIN,
]
WAREHOUSE = ["index_code", "RECORDED_DATE", *VALUES]
WH = ", ".join(WAREHOUSE)
WINDOW = "DATE '2020-01-01' AND DATE '2022-12-31'"


def sql_date(x: str) -> str:
    """Strict dd/MM/yyyy."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({x}, '%d/%m/%Y')::DATE END)"


def sql_stamp_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END)"


def sql_double(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE)"
        f" WHEN lower({t}) = 'infinity' THEN 'inf'::DOUBLE"
        f" WHEN lower({t}) = '-infinity' THEN '-inf'::DOUBLE"
        f" WHEN lower({t}) = 'nan' THEN 'nan'::DOUBLE END)"
    )


def sql_change_value(x: str) -> str:
    before = f"replace(split_part({x}, '(', 1), ',', '')"
    return f"(CASE WHEN strpos({x}, '(') > 0 THEN {sql_double(before)} END)"


def sql_change_percent(x: str) -> str:
    m = f"regexp_extract({x}, '\\(\\s*([+-]?[0-9][0-9,]*(?:\\.[0-9]+)?)\\s*%\\s*\\)', 1)"
    return f"(CASE WHEN {m} <> '' THEN CAST(replace({m}, ',', '') AS DOUBLE) END)"


def sql_clean(prefix: str = "") -> str:
    p = prefix
    cols = [
        f"{sql_date(p + 'RECORDED_DATE')} AS RECORDED_DATE",
        f"{sql_double(p + 'CLOSE_PRICE')} AS INDEX_SCORE",
        f"{sql_change_value(p + 'INDEX_CHANGE')} AS INDEX_CHANGE_VALUE",
        f"{sql_change_percent(p + 'INDEX_CHANGE')} AS INDEX_CHANGE_PERCENT",
    ] + [f"{sql_double(p + c)} AS {c}" for c in PLAIN]
    return ", ".join(cols)


def sql_file_date(key: str) -> str:
    name = f"regexp_extract({key}, '[^/]*$')"
    stem = f"(CASE WHEN suffix({name}, '.csv') THEN {name}[1:length({name}) - 4] ELSE {name} END)"
    return sql_stamp_date(stem)


RAWS = ", ".join(RAW)

CURRENT_ZONE = f"""
SELECT object_key, {sql_file_date('object_key')} AS batch_date, landed_at, line_no, index_code, {RAWS}
FROM landed_quotes l
WHERE landed_at = (SELECT max(m.landed_at) FROM landed_quotes m WHERE m.object_key = l.object_key)
"""

CLEANED_ZONE = f"""
SELECT batch_date, object_key, line_no, index_code, {sql_clean()}
FROM ({CURRENT_ZONE}) z
"""

LATEST_LANDED = f"""
SELECT index_code, RECORDED_DATE AS recorded_date, {', '.join(VALUES)}, landed_at, object_key FROM (
  SELECT *, row_number() OVER (PARTITION BY index_code, RECORDED_DATE
                               ORDER BY landed_at DESC, object_key DESC, line_no ASC) AS rn
  FROM (SELECT object_key, landed_at, line_no, index_code, {sql_clean()} FROM landed_quotes) c
  WHERE RECORDED_DATE IS NOT NULL
) WHERE rn = 1
"""

INCOMING = f"SELECT * FROM ({CLEANED_ZONE}) WHERE batch_date BETWEEN {WINDOW}"

LOAD_CLEANED_DAYS = f"""
SELECT {WH} FROM index_history h
WHERE NOT EXISTS (SELECT 1 FROM ({INCOMING}) i WHERE i.index_code = h.index_code AND i.batch_date = h.RECORDED_DATE)
UNION ALL
SELECT {WH} FROM ({INCOMING}) WHERE RECORDED_DATE = batch_date
"""


def _distinct(cols: list[str]) -> str:
    arr = ", ".join(cols)
    return f"SELECT DISTINCT v AS text FROM landed_quotes, unnest([{arr}]) AS u(v) WHERE v IS NOT NULL"


def _business_date() -> str:
    return "CAST(timezone(time_zone, requested_at) AS DATE)"


RESOLVED_RUNS = f"""
SELECT *, coalesce(start_date, {_business_date()}) AS s, coalesce(end_date, {_business_date()}) AS e FROM load_runs
"""

SPINE = f"""
SELECT r.*, CAST(d AS DATE) AS batch_date
FROM ({RESOLVED_RUNS}) r, generate_series(r.s, r.e, INTERVAL 1 DAY) AS g(d)
WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.s <= r.e
"""

ZONE_PATHS = f"""
SELECT p.run_id, c.index_code, p.batch_date, p.on_missing, c.raw_prefix || strftime(p.batch_date, '%Y%m%d') || '.csv' AS object_key,
       c.bucket || '/' || c.raw_prefix || strftime(p.batch_date, '%Y%m%d') || '.csv' AS raw_path,
       c.bucket || '/cleaned/' || c.raw_prefix || strftime(p.batch_date, '%Y%m%d') || '.csv' AS cleaned_path
FROM ({SPINE}) p JOIN index_catalog c ON (p.index_code = c.index_code OR p.index_code IS NULL)
"""


def _nan_eq(a: str, b: str) -> str:
    return (
        f"(({a} IS NULL AND {b} IS NULL) OR (isnan({a}) AND isnan({b})) OR {a} = {b}"
        f" OR (isfinite({a}) AND isfinite({b}) AND abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b}))))"
    )


ORACLE_SQL: dict[str, str] = {
    "parse_date": f"SELECT text, {sql_date('text')} AS parsed FROM ({_distinct(['RECORDED_DATE'])})",
    "parse_double": f"SELECT text, {sql_double('text')} AS parsed FROM ({_distinct(['CLOSE_PRICE', *PLAIN])})",
    "change_value": f"SELECT text, {sql_change_value('text')} AS value FROM ({_distinct(['INDEX_CHANGE'])})",
    "change_percent": f"SELECT text, {sql_change_percent('text')} AS percent FROM ({_distinct(['INDEX_CHANGE'])})",
    "landing_stamp": f"SELECT text, array_to_string(list_reverse(string_split(text, '/')), '') AS stamp FROM ({_distinct(['RECORDED_DATE'])})",
    "normalize_cell": f"""
        SELECT text AS raw, CASE WHEN n IN ('', 'NA', 'N/A', 'NULL', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                            THEN NULL ELSE n END AS normalized
        FROM (SELECT text, CASE WHEN regexp_full_match(w, '[+-]?[0-9][0-9,]*(\\.[0-9]+)?') THEN replace(w, ',', '') ELSE w END AS n
              FROM (SELECT text, trim(regexp_replace(text, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+', ' ', 'g')) AS w FROM ({_distinct(RAW)})))""",
    "clean_quotes": f"SELECT object_key, landed_at, line_no, index_code, {sql_clean()} FROM landed_quotes",
    "scan_raw": f"SELECT object_key, batch_date, line_no, index_code, {RAWS} FROM ({CURRENT_ZONE})",
    "first_row_value": f"""
        SELECT object_key, line_no AS first_line_no, RECORDED_DATE AS first_date_text FROM (
          SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY line_no) AS rn FROM ({CURRENT_ZONE})) WHERE rn = 1""",
    "landing_rejects": f"""
        SELECT object_key, line_no, index_code, batch_date, RECORDED_DATE AS recorded_date,
          CASE WHEN batch_date IS NULL THEN 'bad_batch_date' WHEN RECORDED_DATE IS NULL THEN 'no_record_date' ELSE 'date_mismatch' END AS reason
        FROM ({CLEANED_ZONE}) WHERE batch_date IS NULL OR RECORDED_DATE IS NULL OR RECORDED_DATE <> batch_date""",
    "misnamed_landings": f"""
        SELECT * FROM (SELECT object_key, min(index_code) AS index_code, min(batch_date) AS batch_date, count(*) AS lines,
          count(*) FILTER (WHERE RECORDED_DATE = batch_date) AS on_day, count(*) FILTER (WHERE RECORDED_DATE IS NULL) AS undated
          FROM ({CLEANED_ZONE}) GROUP BY object_key) WHERE batch_date IS NULL OR on_day < lines""",
    "landing_delay": f"""
        SELECT index_code, count(*) AS landings, count(*) FILTER (WHERE delay > 48) AS late, max(delay) AS max_delay_hours FROM (
          SELECT index_code, (epoch_us(landed_at) - epoch_us(CAST(bd AS TIMESTAMP))) / 3600000000.0 AS delay FROM (
            SELECT DISTINCT index_code, object_key, landed_at, {sql_file_date('object_key')} AS bd FROM landed_quotes) WHERE bd IS NOT NULL)
        GROUP BY index_code""",
    "latest_landed_quotes": LATEST_LANDED,
    "quote_revisions": f"""
        SELECT * FROM (SELECT index_code, RECORDED_DATE AS recorded_date, count(*) AS lines,
          count(DISTINCT s) AS distinct_scores, min(s) AS min_score, max(s) AS max_score,
          min(landed_at) AS first_landed, max(landed_at) AS last_landed
          FROM (SELECT *, CASE WHEN NOT isnan(INDEX_SCORE) THEN INDEX_SCORE END AS s FROM (
                SELECT landed_at, index_code, {sql_clean()} FROM landed_quotes)) WHERE RECORDED_DATE IS NOT NULL
          GROUP BY ALL) WHERE distinct_scores > 1""",
    "approx_volume_quantiles": None,
    "monthly_ohlc": f"""
        SELECT index_code, date_trunc('month', recorded_date)::DATE AS month, min(recorded_date) AS first_date, max(recorded_date) AS last_date,
          (list(OPEN_PRICE ORDER BY recorded_date))[1] AS open, max(HIGHEST_PRICE) AS high, min(LOWEST_PRICE) AS low,
          (list(INDEX_SCORE ORDER BY recorded_date DESC))[1] AS close, sum(MACHED_VOLUME) AS volume, count(*) AS days
        FROM ({LATEST_LANDED}) GROUP BY ALL""",
    "out_of_listing_rows": f"""
        SELECT l.index_code, l.recorded_date, c.listed_on, c.delisted_on,
          CASE WHEN l.recorded_date < c.listed_on THEN 'before_listing' ELSE 'after_delisting' END AS side
        FROM ({LATEST_LANDED}) l JOIN index_catalog c USING (index_code)
        WHERE l.recorded_date < c.listed_on OR (c.delisted_on IS NOT NULL AND l.recorded_date > c.delisted_on)""",
    "clean_raw_zone": f"SELECT * FROM ({CLEANED_ZONE}) WHERE batch_date IS NOT NULL",
    "write_cleaned": f"SELECT * FROM ({CLEANED_ZONE}) WHERE batch_date IS NOT NULL",
    "scan_cleaned": f"SELECT * FROM ({CLEANED_ZONE}) WHERE batch_date BETWEEN {WINDOW}",
    "union_batches": f"SELECT {WH} FROM ({INCOMING})",
    "load_row_count": f"""
        SELECT count(*) FILTER (WHERE RECORDED_DATE = batch_date) AS rows_appended,
               count(*) FILTER (WHERE RECORDED_DATE IS NULL OR RECORDED_DATE <> batch_date) AS rows_rejected,
               count(DISTINCT (index_code, batch_date)) AS days_replaced FROM ({INCOMING})""",
    "delete_dates": f"SELECT {WH} FROM index_history WHERE RECORDED_DATE IS NULL OR NOT (RECORDED_DATE BETWEEN {WINDOW})",
    "replace_dates": f"""
        SELECT {WH} FROM index_history WHERE RECORDED_DATE IS NULL OR NOT (RECORDED_DATE BETWEEN {WINDOW})
        UNION ALL SELECT {WH} FROM ({INCOMING})""",
    "load_cleaned_days": LOAD_CLEANED_DAYS,
    "backfill": LOAD_CLEANED_DAYS,
    "preview": f"""
        SELECT row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in WAREHOUSE)})::INTEGER AS rank, {WH}
        FROM index_history ORDER BY rank LIMIT 20""",
    "warehouse_duplicates": f"""
        SELECT index_code, RECORDED_DATE, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM (
          SELECT {WH}, count(*) AS n FROM index_history WHERE RECORDED_DATE IS NOT NULL GROUP BY ALL)
        GROUP BY index_code, RECORDED_DATE HAVING sum(n) > 1""",
    "ohlc_violations": """
        SELECT index_code, RECORDED_DATE, OPEN_PRICE, INDEX_SCORE, HIGHEST_PRICE, LOWEST_PRICE FROM index_history
        WHERE OPEN_PRICE IS NOT NULL AND INDEX_SCORE IS NOT NULL AND HIGHEST_PRICE IS NOT NULL AND LOWEST_PRICE IS NOT NULL
          AND NOT isnan(OPEN_PRICE) AND NOT isnan(INDEX_SCORE) AND NOT isnan(HIGHEST_PRICE) AND NOT isnan(LOWEST_PRICE)
          AND (LOWEST_PRICE > least(OPEN_PRICE, INDEX_SCORE) OR HIGHEST_PRICE < greatest(OPEN_PRICE, INDEX_SCORE))""",
    "change_consistency": """
        WITH d AS (
          SELECT index_code, RECORDED_DATE, count(DISTINCT s) AS ns, max(s) AS score,
                 count(DISTINCT INDEX_CHANGE_VALUE) AS nc, max(INDEX_CHANGE_VALUE) AS change
          FROM (SELECT *, CASE WHEN NOT isnan(INDEX_SCORE) THEN INDEX_SCORE END AS s FROM index_history)
          WHERE RECORDED_DATE IS NOT NULL GROUP BY index_code, RECORDED_DATE HAVING count(DISTINCT s) = 1),
        p AS (SELECT *, lag(RECORDED_DATE) OVER w AS prev_date, lag(score) OVER w AS prev_score FROM d
              WINDOW w AS (PARTITION BY index_code ORDER BY RECORDED_DATE))
        SELECT index_code, RECORDED_DATE AS recorded_date, prev_date, score - prev_score AS implied_change, change AS reported_change,
               coalesce(abs((score - prev_score) - change) <= 0.005, false) AS consistent
        FROM p WHERE nc = 1 AND prev_date IS NOT NULL""",
    "warehouse_gaps": """
        SELECT * FROM (SELECT index_code, d AS gap_after, lead(d) OVER (PARTITION BY index_code ORDER BY d) AS gap_before,
          CAST(lead(d) OVER (PARTITION BY index_code ORDER BY d) - d AS INTEGER) AS gap_days
          FROM (SELECT DISTINCT index_code, RECORDED_DATE AS d FROM index_history WHERE RECORDED_DATE IS NOT NULL))
        WHERE gap_days > 4""",
    "reconcile_history_vs_landed": f"""
        WITH l AS ({LATEST_LANDED}),
        h AS (SELECT * FROM index_history WHERE RECORDED_DATE IS NOT NULL),
        hk AS (SELECT h.index_code, h.RECORDED_DATE AS recorded_date, count(*) AS history_rows,
                 bool_or(l.index_code IS NOT NULL) AS has_l,
                 bool_and({' AND '.join(_nan_eq('h.' + c, 'l.' + c) for c in VALUES)}) AS all_eq
               FROM h LEFT JOIN l ON l.index_code = h.index_code AND l.recorded_date = h.RECORDED_DATE GROUP BY ALL)
        SELECT index_code, recorded_date, history_rows,
               CASE WHEN NOT has_l THEN 'only_history' WHEN all_eq THEN 'equal' ELSE 'different' END AS status FROM hk
        UNION ALL
        SELECT index_code, recorded_date, 0, 'only_landed' FROM l
        WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.index_code = l.index_code AND h.RECORDED_DATE = l.recorded_date)""",
    "index_coverage": """
        SELECT c.index_code, coalesce(h.days, 0) AS history_days, h.first_day, h.last_day,
               coalesce(f.n, 0) AS raw_files, coalesce(p.n, 0) AS pages
        FROM index_catalog c
        LEFT JOIN (SELECT index_code, count(DISTINCT RECORDED_DATE) AS days, min(RECORDED_DATE) AS first_day, max(RECORDED_DATE) AS last_day
                   FROM index_history GROUP BY 1) h USING (index_code)
        LEFT JOIN (SELECT index_code, count(DISTINCT object_key) AS n FROM landed_quotes GROUP BY 1) f USING (index_code)
        LEFT JOIN (SELECT index_code, count(*) AS n FROM quote_pages GROUP BY 1) p USING (index_code)""",
    "business_date": f"SELECT run_id, {_business_date()} AS business_date FROM load_runs",
    "date_spine": f"SELECT run_id, batch_date FROM ({SPINE})",
    "format_date": """
        SELECT run_id, strftime(s, '%Y%m%d') AS file_stamp, strftime(s, '%Y-%m-%d') AS sql_date, strftime(s, '%d/%m/%Y') AS site_date,
               strftime(s, '%d/%m/%Y') || ' - ' || strftime(e, '%d/%m/%Y') AS range_text
        FROM (""" + RESOLVED_RUNS + ")",
    "zone_path": f"SELECT run_id, index_code, batch_date, raw_path, cleaned_path FROM ({ZONE_PATHS})",
    "missing_day_files": f"""
        SELECT run_id, index_code, batch_date, on_missing FROM ({ZONE_PATHS}) z
        WHERE NOT EXISTS (SELECT 1 FROM landed_quotes l WHERE l.object_key = z.object_key)""",
    "request_stamp": "SELECT page_id, replace(left(range_text, 10), '/', '') AS request_stamp FROM quote_pages",
}
ORACLE_SQL = {k: v for k, v in ORACLE_SQL.items() if v is not None}


def _finite_or_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}"


# A database without NaN or infinities stores non-finite doubles as NULL.
_STORED = ", ".join(["index_code", "RECORDED_DATE", *[_finite_or_null(c) for c in VALUES]])

ALL_DAYS_INCOMING = f"SELECT * FROM ({CLEANED_ZONE}) WHERE batch_date IS NOT NULL"

ORACLE_SQL.update(
    {
        "stream_clean_landings": ORACLE_SQL["clean_quotes"],
        "stream_changed_days": f"""
            SELECT index_code, bd AS batch_date, count(*) AS versions, max(landed_at) AS last_landed
            FROM (SELECT DISTINCT index_code, object_key, landed_at, {sql_file_date('object_key')} AS bd FROM landed_quotes)
            WHERE bd IS NOT NULL GROUP BY 1, 2""",
        "load_on_arrival": f"""
            SELECT {WH} FROM index_history h
            WHERE NOT EXISTS (SELECT 1 FROM ({ALL_DAYS_INCOMING}) i WHERE i.index_code = h.index_code AND i.batch_date = h.RECORDED_DATE)
            UNION ALL
            SELECT {WH} FROM ({ALL_DAYS_INCOMING}) WHERE RECORDED_DATE = batch_date""",
    }
)


# Arrival notices: envelope Records[i].Sns.Message is a JSON string holding Records[j] object events.
_NOTICE_PARTS = """
WITH n AS (
  SELECT notice_id, received_at,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
              THEN json_extract(body, '$.Records') END AS recs
  FROM arrival_notices),
m AS (
  SELECT notice_id, received_at, i AS sns_idx,
         json_extract_string(recs, '$[' || i || '].Sns.MessageId') AS message_id,
         json_extract_string(recs, '$[' || i || '].Sns.Message') AS msg
  FROM (SELECT *, unnest(generate_series(0, CAST(json_array_length(recs) AS BIGINT) - 1)) AS i FROM n WHERE recs IS NOT NULL)),
mm AS (
  SELECT *, CASE WHEN msg IS NOT NULL AND json_valid(msg) AND json_type(json_extract(msg, '$.Records')) = 'ARRAY'
                 THEN json_extract(msg, '$.Records') END AS inner_recs
  FROM m),
status AS (
  SELECT n.notice_id, n.received_at,
         CASE WHEN any_value(n.recs) IS NULL THEN 'bad_body'
              WHEN bool_or(mm.notice_id IS NOT NULL AND mm.inner_recs IS NULL) THEN 'bad_message'
              WHEN coalesce(sum(json_array_length(mm.inner_recs)), 0) = 0 THEN 'empty' END AS reason
  FROM n LEFT JOIN mm ON mm.notice_id = n.notice_id
  GROUP BY n.notice_id, n.received_at),
r AS (
  SELECT x.notice_id, x.received_at, x.sns_idx, x.message_id, x.j AS record_idx,
         json_extract(x.inner_recs, '$[' || x.j || ']') AS rec
  FROM (SELECT *, unnest(generate_series(0, CAST(json_array_length(inner_recs) AS BIGINT) - 1)) AS j FROM mm WHERE inner_recs IS NOT NULL) x),
unwrapped AS (
  SELECT r.notice_id, r.sns_idx::INTEGER AS sns_idx, r.record_idx::INTEGER AS record_idx, r.message_id,
         json_extract_string(rec, '$.eventName') AS event_name,
         json_extract_string(rec, '$.s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS object_key,
         TRY_CAST(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ) AS event_time, r.received_at
  FROM r JOIN status s ON s.notice_id = r.notice_id WHERE s.reason IS NULL),
accepted AS (
  SELECT u.notice_id, u.sns_idx, u.record_idx, u.message_id, c.index_code, u.bucket, u.object_key, u.event_time, u.received_at
  FROM unwrapped u JOIN index_catalog c ON u.bucket = c.bucket AND starts_with(u.object_key, c.raw_prefix)
  WHERE u.event_name = 'ObjectCreated:Put')
"""

_DEDUP = """
SELECT message_id, min({'r': received_at, 'n': notice_id})['n'] AS first_notice_id,
       min({'r': received_at, 'n': notice_id})['r'] AS first_received, count(*) AS deliveries
FROM (SELECT DISTINCT message_id, notice_id, received_at FROM unwrapped) GROUP BY message_id"""

NOTICE_SQL = {
    "unwrap_notifications": _NOTICE_PARTS + "SELECT * FROM unwrapped",
    "notice_rejects": _NOTICE_PARTS + "SELECT notice_id, received_at, reason FROM status WHERE reason IS NOT NULL",
    "filter_arrivals": _NOTICE_PARTS + "SELECT * FROM accepted",
    "stream_arrivals": _NOTICE_PARTS + "SELECT * FROM accepted",
    "arrival_dedup": _NOTICE_PARTS + _DEDUP,
    "stream_dedup_notices": _NOTICE_PARTS + f"SELECT message_id, first_notice_id, first_received FROM ({_DEDUP})",
    "arrival_trigger": _NOTICE_PARTS
    + f"""
        SELECT index_code, bd AS batch_date, min(received_at) AS first_received, max(event_time) AS last_event_time,
               count(DISTINCT message_id) AS notices
        FROM (SELECT *, {sql_file_date('object_key')} AS bd FROM accepted) WHERE bd IS NOT NULL GROUP BY 1, 2""",
    "stream_hourly_arrivals": _NOTICE_PARTS
    + """
        SELECT index_code, date_trunc('hour', event_time) AS window_start, count(*) AS records, count(DISTINCT message_id) AS messages
        FROM accepted GROUP BY 1, 2""",
}
ORACLE_SQL.update(NOTICE_SQL)


# Quote-service payloads: a column-oriented document, possibly encoded once more as a JSON string.
_PAYLOAD_PARTS = """
WITH p AS (
  SELECT payload_id, http_status, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN
              CASE WHEN json_type(payload::JSON) = 'VARCHAR' THEN payload::JSON->>'$' ELSE payload END END AS doc_text
  FROM quote_payloads),
q AS (SELECT *, CASE WHEN doc_text IS NOT NULL AND json_valid(doc_text) THEN doc_text::JSON END AS doc FROM p),
cols AS (SELECT q.payload_id, e.key AS col, e.type AS t, e.value AS v FROM q, json_each(q.doc) e WHERE json_type(q.doc) = 'OBJECT'),
shape AS (
  SELECT q.payload_id, json_type(q.doc) = 'OBJECT' AND coalesce(bool_and(c.t = 'OBJECT'), true) AS ok
  FROM q LEFT JOIN cols c ON c.payload_id = q.payload_id WHERE q.doc IS NOT NULL GROUP BY q.payload_id, q.doc),
row_keys AS (
  SELECT DISTINCT c.payload_id, k.key AS row_key
  FROM cols c, json_each(c.v) k
  WHERE c.t = 'OBJECT' AND regexp_full_match(k.key, '[0-9]+')),
status AS (
  SELECT q.payload_id, q.http_status,
         CASE WHEN q.payload IS NULL THEN 'no_payload'
              WHEN q.doc IS NULL THEN 'bad_json'
              WHEN NOT s.ok THEN 'bad_shape'
              WHEN NOT EXISTS (SELECT 1 FROM row_keys r WHERE r.payload_id = q.payload_id) THEN 'no_rows' END AS reason
  FROM q LEFT JOIN shape s ON s.payload_id = q.payload_id)
"""


def _payload_cell(c: str) -> str:
    return f"(SELECT json_extract_string(x.v, '$.\"' || r.row_key || '\"') FROM cols x WHERE x.payload_id = r.payload_id AND x.col = '{c}')"


PAYLOAD_SQL = {
}
ORACLE_SQL.update(PAYLOAD_SQL)


_DECODED_ROWS = (
    "SELECT r.payload_id, CAST(r.row_key AS INTEGER) AS row_idx, "
    + ", ".join(f"{_payload_cell(c)} AS {c}" for c in RAW)
    + " FROM row_keys r JOIN status s ON s.payload_id = r.payload_id WHERE s.reason IS NULL"
)

LAND_SQL = {
    "land_payloads": _PAYLOAD_PARTS
    + f""",
    decoded AS ({_DECODED_ROWS}),
    named AS (
      SELECT d.payload_id, 'stg_' || lower(qp.index_code) || '_history/'
             || array_to_string(list_reverse(string_split(d.RECORDED_DATE, '/')), '') || '.csv' AS object_key,
             qp.requested_at
      FROM decoded d JOIN quote_payloads qp ON qp.payload_id = d.payload_id
      WHERE d.row_idx = 0 AND d.RECORDED_DATE IS NOT NULL),
    winners AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY requested_at DESC, payload_id DESC) AS rn FROM named)
      WHERE rn = 1)
    SELECT w.object_key, d.payload_id, qp.index_code, d.row_idx, {', '.join('d.' + c for c in RAW)}
    FROM winners w JOIN decoded d ON d.payload_id = w.payload_id JOIN quote_payloads qp ON qp.payload_id = d.payload_id""",
    "land_raw": f"""
    WITH z AS (SELECT *, {sql_date('RECORDED_DATE')} AS rd FROM ({CURRENT_ZONE})),
    w AS (SELECT index_code, rd, max({{'l': landed_at, 'k': object_key}}) AS m FROM z WHERE rd IS NOT NULL GROUP BY 1, 2)
    SELECT z.index_code, z.rd AS batch_date, z.object_key, z.line_no, {', '.join('z.' + c for c in RAW)}
    FROM z JOIN w ON w.index_code = z.index_code AND w.rd = z.rd AND w.m['l'] = z.landed_at AND w.m['k'] = z.object_key""",
}
ORACLE_SQL.update(LAND_SQL)


# Series and audits of days. Landed quotes are found here by comparing every landing with all earlier ones.
_LINES = f"(SELECT object_key, landed_at, line_no, index_code, {sql_clean()} FROM landed_quotes)"
_QUOTE = "{" + ", ".join(f"'{c}': c.{c}" for c in VALUES) + "}"

QUOTE_TIMELINE = f"""
WITH c AS (SELECT * FROM {_LINES} WHERE RECORDED_DATE IS NOT NULL),
landings AS (SELECT DISTINCT index_code, RECORDED_DATE, landed_at AS t FROM c),
known AS (
  SELECT l.index_code, l.RECORDED_DATE, l.t, arg_max({_QUOTE}, {{'l': c.landed_at, 'k': c.object_key, 'n': -c.line_no}}) AS q
  FROM landings l JOIN c ON c.index_code = l.index_code AND c.RECORDED_DATE = l.RECORDED_DATE AND c.landed_at <= l.t GROUP BY 1, 2, 3),
marked AS (
  SELECT *, lag(q) OVER w AS before, row_number() OVER w AS n FROM known WINDOW w AS (PARTITION BY index_code, RECORDED_DATE ORDER BY t))
SELECT index_code, RECORDED_DATE AS recorded_date, t AS valid_from,
       lead(t) OVER (PARTITION BY index_code, RECORDED_DATE ORDER BY t) AS valid_to, {', '.join(f"q['{c}'] AS {c}" for c in VALUES)}
FROM marked WHERE n = 1 OR q IS DISTINCT FROM before"""

INDEX_INDICATORS = f"""
WITH c AS (SELECT index_code, recorded_date, INDEX_SCORE AS close FROM ({LATEST_LANDED}) WHERE isfinite(INDEX_SCORE) AND INDEX_SCORE > 0),
r AS (SELECT *, close / lag(close) OVER (PARTITION BY index_code ORDER BY recorded_date) - 1 AS daily_return,
             row_number() OVER (PARTITION BY index_code ORDER BY recorded_date) AS n FROM c)
SELECT index_code, recorded_date, close, daily_return, CASE WHEN n >= 20 THEN avg(close) OVER w END AS average_20,
       CASE WHEN n >= 21 THEN stddev_samp(daily_return) OVER w END AS volatility_20,
       close / max(close) OVER (PARTITION BY index_code ORDER BY recorded_date) - 1 AS drawdown
FROM r WINDOW w AS (PARTITION BY index_code ORDER BY recorded_date ROWS 19 PRECEDING)"""

MARKET_BETA = f"""
WITH q AS (SELECT index_code, recorded_date, INDEX_CHANGE_PERCENT AS p FROM ({LATEST_LANDED}) WHERE INDEX_CHANGE_PERCENT IS NOT NULL),
pairs AS (SELECT o.index_code, m.p AS x, o.p AS y FROM q o JOIN q m ON m.recorded_date = o.recorded_date
          WHERE m.index_code = 'MKTALL' AND o.index_code <> 'MKTALL')
SELECT index_code, count(*) AS days, CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN covar_pop(y, x) / var_pop(x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN covar_pop(y, x) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM pairs GROUP BY index_code"""

BOARD_COMPOSITES = f"""
WITH d AS (
  SELECT c.board, q.recorded_date, count(*) AS members, count(*) FILTER (INDEX_CHANGE_PERCENT > 0) AS advancers,
         count(*) FILTER (INDEX_CHANGE_PERCENT < 0) AS decliners, sum(MACHED_AMOUNT) FILTER (isfinite(MACHED_AMOUNT)) AS matched_amount,
         coalesce(avg(INDEX_CHANGE_PERCENT), 0) AS change
  FROM ({LATEST_LANDED}) q JOIN index_catalog c ON c.index_code = q.index_code GROUP BY 1, 2)
SELECT board, recorded_date, members, advancers, decliners, matched_amount,
       100 * product(1 + change / 100) OVER (PARTITION BY board ORDER BY recorded_date) AS level FROM d"""

WAREHOUSE_GAP_FILL = f"""
WITH trading AS (SELECT RECORDED_DATE AS d FROM index_history WHERE RECORDED_DATE IS NOT NULL
                 UNION SELECT recorded_date FROM ({LATEST_LANDED})),
stored AS (SELECT index_code, min(RECORDED_DATE) AS s, max(RECORDED_DATE) AS e FROM index_history GROUP BY 1)
SELECT s.index_code, t.d AS missing_date,
       EXISTS (SELECT 1 FROM ({CURRENT_ZONE}) z WHERE z.index_code = s.index_code AND z.batch_date = t.d) AS has_file
FROM stored s JOIN trading t ON t.d BETWEEN s.s AND s.e
WHERE NOT EXISTS (SELECT 1 FROM index_history h WHERE h.index_code = s.index_code AND h.RECORDED_DATE = t.d)"""

PAGE_FETCH_GAPS = f"""
WITH p AS (SELECT index_code, {sql_date('left(range_text, 10)')} AS s, {sql_date('substr(range_text, 14)')} AS e
           FROM quote_pages WHERE html IS NOT NULL AND regexp_full_match(range_text, '.{{10}} - .{{10}}')),
last AS (SELECT CAST(max(fetched_at) AS DATE) AS today FROM quote_pages),
days AS (
  SELECT index_code, CAST(g.d AS DATE) AS d
  FROM index_catalog, last, generate_series(listed_on, least(coalesce(delisted_on, today), today), INTERVAL 1 DAY) AS g(d))
SELECT index_code, d AS missing_date FROM days
WHERE isodow(d) < 6 AND NOT EXISTS (SELECT 1 FROM p WHERE p.index_code = days.index_code AND days.d BETWEEN p.s AND p.e)"""

LOAD_REJECTS_BY_REASON = f"""
WITH windows AS (
  SELECT DISTINCT c.index_code, r.s, r.e FROM ({RESOLVED_RUNS}) r JOIN index_catalog c ON r.index_code IS NULL OR r.index_code = c.index_code
  WHERE r.s <= r.e),
lines AS (
  SELECT index_code, coalesce(batch_date, CAST(landed_at AS DATE)) AS d,
         CASE WHEN batch_date IS NULL THEN 'bad_batch_date' WHEN {sql_date('RECORDED_DATE')} IS NULL THEN 'no_record_date'
              WHEN {sql_date('RECORDED_DATE')} <> batch_date THEN 'date_mismatch' END AS reason
  FROM ({CURRENT_ZONE}))
SELECT w.index_code, w.s AS window_start, w.e AS window_end, l.reason, count(*) AS lines
FROM windows w JOIN lines l ON l.index_code = w.index_code AND l.d BETWEEN w.s AND w.e WHERE l.reason IS NOT NULL GROUP BY ALL"""

LOAD_ANNOUNCED_FILES = f"""{_NOTICE_PARTS},
incoming AS (SELECT * FROM ({ALL_DAYS_INCOMING}) WHERE object_key IN (SELECT object_key FROM accepted))
SELECT {WH} FROM index_history h
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.index_code = h.index_code AND i.batch_date = h.RECORDED_DATE)
UNION ALL SELECT {WH} FROM incoming WHERE RECORDED_DATE = batch_date"""

REPAIR_WAREHOUSE = f"""
WITH latest AS ({LATEST_LANDED})
SELECT index_code, recorded_date AS RECORDED_DATE, {', '.join(VALUES)} FROM latest
UNION ALL
SELECT DISTINCT {WH} FROM index_history h
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.index_code = h.index_code AND l.recorded_date = h.RECORDED_DATE)
  AND (RECORDED_DATE IS NOT NULL OR coalesce({', '.join(VALUES)}) IS NOT NULL)"""

ORACLE_SQL.update(
    {
        "warehouse_gap_fill": WAREHOUSE_GAP_FILL,
        "page_fetch_gaps": PAGE_FETCH_GAPS,
        "load_rejects_by_reason": LOAD_REJECTS_BY_REASON,
        "load_announced_files": LOAD_ANNOUNCED_FILES,
        "repair_warehouse": REPAIR_WAREHOUSE,
    }
)
