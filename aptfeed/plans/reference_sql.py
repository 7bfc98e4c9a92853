"""Reference SQL for the named queries, written for DuckDB over the stored tables.

Each statement reads the five tables as views named ``legal_codes``,
``region_codes``, ``coverage_status``, ``feed_responses`` and ``apt_trades``
and states what its query returns, independently of the Spark code: items
are cut out with a plainer element pattern, and child text is read by pattern
and entity replacement instead of an XML parser, and a body counts as
well-formed when it ends with the closing tag of its root element (the
malformed bodies of the feed are documents cut short). The tests compare each
query with its statement.
"""

from __future__ import annotations

from aptfeed.functions.text import UNICODE_SPACE_CLASS
from aptfeed.schemas import ITEM_TAGS

# One item element, for a regular expression engine without look-ahead; blind to comments and CDATA.
ITEM_PATTERN = r"(?s)<item(?:\s[^>]*?)?(?:/>|>.*?</item\s*>)"

# Run parameters shared with the query catalog.
ENDPOINT = "https://trade-feed.example/v1/apt/deals?"
END_MONTH = "202612"
LOAD_TIME = "2027-01-01 00:00:00"


def _strip(x: str) -> str:
    ws = UNICODE_SPACE_CLASS
    return f"regexp_replace({x}, '\\A{ws}+|{ws}+\\z', '', 'g')"


def _int(x: str, to: str = "BIGINT") -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS {to}) END)"


def _decode(x: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
        f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    )


def _field(tag: str) -> str:
    raw = f"regexp_extract(item_xml, '(?s)<{tag}(?:\\s[^>]*)?(?:/>|>(.*?)</{tag}\\s*>)', 1)"
    return f"nullif({_decode(raw)}, '')"


def _date(y: str, m: str, d: str) -> str:
    yi, mi, di = _int(y), _int(m), _int(d)
    text = f"printf('%04d-%02d-%02d', {yi}, {mi}, {di})"
    ok = f"({yi} BETWEEN 1 AND 9999 AND {mi} BETWEEN 1 AND 12 AND {di} BETWEEN 1 AND 31)"
    return (
        f"(CASE WHEN {ok} AND TRY_CAST({text} AS DATE) IS NOT NULL "
        f"THEN printf('%04d%02d%02d', {yi}, {mi}, {di}) END)"
    )


_FIELDS = ",\n    ".join(f"{_field(tag)} AS {name}" for tag, name in ITEM_TAGS)

# Shared building blocks: responses once per resp_id, well-formedness, items,
# raw fields, first region row per code, and the classified items.
BASE_CTES = f"""
fr AS (SELECT DISTINCT * FROM feed_responses),
wf AS (
  SELECT *,
    (body IS NOT NULL
     AND regexp_extract(body, '^\\s*(?:<\\?xml[^>]*\\?>)?\\s*<([A-Za-z_][A-Za-z0-9_.-]*)', 1) <> ''
     AND regexp_matches(body, '</' || regexp_extract(body, '^\\s*(?:<\\?xml[^>]*\\?>)?\\s*<([A-Za-z_][A-Za-z0-9_.-]*)', 1) || '>\\s*$')
    ) AS well_formed,
    coalesce(http_status = 200, false) AS ok_status
  FROM fr
),
wf2 AS (
  SELECT *,
    CASE WHEN ok_status AND well_formed THEN regexp_extract_all(body, '{ITEM_PATTERN}', 0) ELSE [] END AS xs,
    (well_formed AND regexp_matches(body, '<items(?:\\s[^>]*)?/?>')) AS has_items_element,
    CASE WHEN regexp_matches(trim(regexp_extract(body, '<totalCount>([^<]*)</totalCount>', 1)), '^[0-9]+$')
         THEN TRY_CAST(trim(regexp_extract(body, '<totalCount>([^<]*)</totalCount>', 1)) AS BIGINT) END AS total_count
  FROM wf
),
facts AS (
  SELECT resp_id, req_code, deal_ymd, page_no, page_size, url, http_status, error, fetched_at,
    body IS NOT NULL AS has_body, ok_status, well_formed, coalesce(has_items_element, false) AS has_items_element,
    CASE WHEN well_formed THEN total_count END AS total_count, len(xs) AS n_items,
    ok_status AND coalesce(has_items_element, false) AS good
  FROM wf2
),
items AS (
  SELECT resp_id, req_code, deal_ymd, page_no,
    unnest(range(1, len(xs) + 1)) AS item_no, unnest(xs) AS item_xml
  FROM wf2 WHERE ok_status AND well_formed
),
fields AS (
  SELECT resp_id, req_code, deal_ymd, page_no, item_no, item_xml,
    {_FIELDS}
  FROM items
),
dim1 AS (
  SELECT code, state, district FROM (
    SELECT code, state, coalesce(district, '') AS district,
      row_number() OVER (PARTITION BY code ORDER BY state, coalesce(district, '')) AS rn
    FROM region_codes) WHERE rn = 1
),
cls AS (
  SELECT f.*, {_int('f.region_code')} AS code_big, c.state, c.district,
    {_date('f.y', 'f.m', 'f.d')} AS trade_date
  FROM fields f LEFT JOIN dim1 c ON c.code = {_int('f.region_code')}
),
cls2 AS (
  SELECT *,
    CASE WHEN code_big IS NULL THEN 'bad_region_code'
         WHEN state IS NULL THEN 'unknown_region'
         WHEN dong IS NULL THEN 'missing_dong'
         WHEN lot IS NULL THEN 'missing_lot'
         WHEN trade_date IS NULL THEN 'bad_date'
         WHEN amount IS NULL THEN 'missing_amount' END AS reject_reason
  FROM cls
)
"""


def _trade_select(source: str, stamp: bool = True, extra: str = "") -> str:
    dong = _strip("dong")
    stamp_col = f", '{LOAD_TIME}' AS insert_ymd" if stamp else ""
    return f"""
SELECT {extra}apt_name, state AS address_1, district AS address_2, {dong} AS address_3, lot AS address_4,
  state || ' ' || district || ' ' || {dong} || ' ' || lot AS address,
  built_year AS age, floor_no AS floor, area AS available_space, trade_date,
  replace({_strip('amount')}, ',', '') AS trade_amount{stamp_col}
FROM {source} WHERE reject_reason IS NULL"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes if c.strip()) + "\n"


def _dim_cte() -> str:
    return """
dim AS (
  SELECT DISTINCT CAST(substr(CAST(legal_code AS VARCHAR), 1, 5) AS INTEGER) AS code,
    split_part(legal_name, ' ', 1) AS state, split_part(legal_name, ' ', 2) AS district
  FROM legal_codes WHERE legal_status = '존재'
)"""


def _months_cte(end_month: str = END_MONTH) -> str:
    return f"""
months AS (
  SELECT strftime(m, '%Y%m') AS deal_ymd
  FROM unnest(CASE WHEN DATE '2006-01-01' <= strptime('{end_month}01', '%Y%m%d')::DATE
               THEN generate_series(DATE '2006-01-01', strptime('{end_month}01', '%Y%m%d')::DATE, INTERVAL 1 MONTH)
               ELSE [] END) AS t(m)
)"""


def _url(page: str = "1") -> str:
    return (
        f"'{ENDPOINT}' || 'pageNo=' || CAST({page} AS VARCHAR) || '&numOfRows=999&LAWD_CD=' || "
        f"CAST(req_code AS VARCHAR) || '&DEAL_YMD=' || deal_ymd"
    )


_PLAN = f"""
plan AS (
  SELECT c.req_code, m.deal_ymd, 1 AS page_no, 999 AS page_size,
    {_url()} AS url
  FROM (SELECT DISTINCT code AS req_code FROM region_codes) c, months m
)"""

_COV = """
cov AS (
  SELECT code, state, coalesce(district, '') AS district,
    CASE WHEN regexp_matches(trim(CAST(min_date AS VARCHAR)), '^[0-9]+(\\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(CAST(min_date AS VARCHAR)), '^([0-9]+)', 1) AS INTEGER) END AS min_date,
    CASE WHEN regexp_matches(trim(CAST(max_date AS VARCHAR)), '^[0-9]+(\\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(CAST(max_date AS VARCHAR)), '^([0-9]+)', 1) AS INTEGER) END AS max_date,
    CASE WHEN CAST(status AS VARCHAR) = 'True' THEN true WHEN CAST(status AS VARCHAR) = 'False' THEN false END AS status
  FROM coverage_status
)"""


def _merge(cov: str, bounds: str) -> str:
    return f"""
SELECT c.code, c.state, c.district,
  least(c.min_date, b.min_date) AS min_date, greatest(c.max_date, b.max_date) AS max_date,
  (least(c.min_date, b.min_date) IS NOT NULL AND greatest(c.max_date, b.max_date) IS NOT NULL) AS status
FROM {cov} c LEFT JOIN {bounds} b ON c.state = b.address_1 AND c.district = b.address_2"""


_STORED_BOUNDS = """
sb AS (
  SELECT address_1, address_2, min(CAST(trade_date AS INTEGER)) AS min_date, max(CAST(trade_date AS INTEGER)) AS max_date
  FROM apt_trades WHERE regexp_matches(trade_date, '^[0-9]{8}$') GROUP BY 1, 2
)"""

_RUN_BOUNDS = f"""
rt AS ({_trade_select('cls2')}),
rb AS (
  SELECT address_1, address_2, min(CAST(trade_date AS INTEGER)) AS min_date, max(CAST(trade_date AS INTEGER)) AS max_date
  FROM rt GROUP BY 1, 2
)"""

_LATEST = """
latest AS (
  SELECT resp_id FROM (
    SELECT resp_id, row_number() OVER (PARTITION BY req_code, deal_ymd, page_no ORDER BY fetched_at DESC, resp_id DESC) AS rn
    FROM facts WHERE good) WHERE rn = 1
)"""

_UPSERT_CLS = f"""
ucls AS (SELECT * FROM cls2 WHERE resp_id IN (SELECT resp_id FROM latest))"""

_VALUES = "apt_name, address_1, address_2, address_3, address_4, address, age, floor, available_space, trade_date, trade_amount"

ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["filter_active_codes"] = "SELECT legal_code, legal_name, legal_status FROM legal_codes WHERE legal_status = '존재'"
ORACLE_SQL["split_legal_names"] = """
SELECT legal_code, CAST(substr(CAST(legal_code AS VARCHAR), 1, 5) AS INTEGER) AS code5,
  split_part(legal_name, ' ', 1) AS state, split_part(legal_name, ' ', 2) AS district
FROM legal_codes"""
ORACLE_SQL["build_region_dim"] = _with(_dim_cte()) + "SELECT code, state, district FROM dim"
ORACLE_SQL["write_region_dim"] = ORACLE_SQL["build_region_dim"]
ORACLE_SQL["scan_code_master"] = """
SELECT legal_code, legal_name, legal_status,
  coalesce(legal_code BETWEEN 1000000000 AND 9999999999 AND legal_name <> '' AND legal_status IN ('존재', '폐지'), false) AS valid
FROM legal_codes"""
ORACLE_SQL["scan_region_dim"] = "SELECT code, state, coalesce(district, '') AS district FROM region_codes"
ORACLE_SQL["first_region"] = """
SELECT code, state, coalesce(district, '') AS district FROM region_codes
ORDER BY code, state, coalesce(district, '') LIMIT 1"""
ORACLE_SQL["dim_key_conflicts"] = """
WITH t AS (SELECT DISTINCT code, state, coalesce(district, '') AS district FROM region_codes)
SELECT 'code' AS kind, code, NULL::VARCHAR AS state, NULL::VARCHAR AS district, count(*) AS n FROM t GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'name', NULL::INTEGER, state, district, count(*) FROM t GROUP BY state, district HAVING count(*) > 1"""
ORACLE_SQL["dim_drift"] = _with(_dim_cte(), """
ship AS (SELECT DISTINCT code, state, CASE WHEN district IS NULL OR district = ' ' THEN '' ELSE district END AS district FROM region_codes)""") + """
SELECT code, state, district, 'shipped_only' AS side FROM (SELECT * FROM ship EXCEPT SELECT * FROM dim)
UNION ALL
SELECT code, state, district, 'fresh_only' FROM (SELECT * FROM dim EXCEPT SELECT * FROM ship)"""
ORACLE_SQL["region_month_grid"] = _with(_months_cte()) + """
SELECT code, state, coalesce(district, '') AS district, m.deal_ymd FROM region_codes, months m"""
ORACLE_SQL["plan_requests"] = _with(_months_cte(), _PLAN) + "SELECT * FROM plan"
ORACLE_SQL["plan_missing_requests"] = _with(BASE_CTES, _months_cte(), _PLAN) + """
SELECT p.* FROM plan p WHERE NOT EXISTS (
  SELECT 1 FROM facts f WHERE f.good AND f.page_no = 1 AND f.req_code = p.req_code AND f.deal_ymd = p.deal_ymd)"""
ORACLE_SQL["plan_next_pages"] = _with(BASE_CTES, """
firsts AS (SELECT req_code, deal_ymd, max(total_count) AS tc FROM facts WHERE good AND page_no = 1 GROUP BY 1, 2),
pages AS (SELECT req_code, deal_ymd, unnest(range(2, CAST(ceil(tc / 999.0) AS BIGINT) + 1)) AS page_no FROM firsts WHERE tc > 999)""") + f"""
SELECT req_code, deal_ymd, CAST(page_no AS INTEGER) AS page_no, 999 AS page_size, {_url('page_no')} AS url
FROM pages p WHERE NOT EXISTS (
  SELECT 1 FROM facts f WHERE f.good AND f.req_code = p.req_code AND f.deal_ymd = p.deal_ymd AND f.page_no = p.page_no)"""
ORACLE_SQL["request_status"] = _with(BASE_CTES, _months_cte(), _PLAN, """
p1 AS (SELECT * FROM facts WHERE page_no = 1),
summ AS (SELECT req_code, deal_ymd, count(DISTINCT resp_id) AS n_fetches FROM p1 GROUP BY 1, 2),
lg AS (SELECT req_code, deal_ymd, n_items FROM (
  SELECT *, row_number() OVER (PARTITION BY req_code, deal_ymd ORDER BY fetched_at DESC, resp_id DESC) AS rn
  FROM p1 WHERE good) WHERE rn = 1)""") + """
SELECT p.req_code, p.deal_ymd, coalesce(s.n_fetches, 0) AS n_fetches,
  CASE WHEN s.n_fetches IS NULL THEN 'never' WHEN lg.req_code IS NULL THEN 'failed'
       WHEN lg.n_items > 0 THEN 'items' ELSE 'empty' END AS state
FROM plan p LEFT JOIN summ s USING (req_code, deal_ymd) LEFT JOIN lg USING (req_code, deal_ymd)"""
ORACLE_SQL["seed_gated_requests"] = _with(BASE_CTES, _months_cte(), _PLAN, """
probe AS (SELECT code AS req_code FROM region_codes ORDER BY code, state, coalesce(district, '') LIMIT 1),
gate AS (SELECT count(*) > 0 AS open FROM facts f, probe p
         WHERE f.req_code = p.req_code AND f.deal_ymd = '200601' AND f.page_no = 1 AND f.ok_status AND f.n_items > 0)""") + f"""
SELECT * FROM plan WHERE (SELECT open FROM gate)
UNION ALL
SELECT req_code, '200601', 1, 999, {_url().replace('deal_ymd', "'200601'")} FROM probe WHERE NOT (SELECT open FROM gate)"""
ORACLE_SQL["explode_xml_items"] = _with(BASE_CTES) + "SELECT resp_id, req_code, deal_ymd, CAST(item_no AS INTEGER) AS item_no, item_xml FROM items"
ORACLE_SQL["drop_empty_responses"] = _with(BASE_CTES) + """
SELECT resp_id, req_code, deal_ymd, page_no, page_size, url, http_status, body, error, fetched_at
FROM wf2 WHERE ok_status AND len(xs) > 0"""
ORACLE_SQL["stamp_ingest_time"] = """
SELECT DISTINCT resp_id, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS insert_ymd FROM feed_responses"""
ORACLE_SQL["response_outcomes"] = _with(BASE_CTES) + """
SELECT outcome, count(*) AS responses, sum(n_items) AS items FROM (
  SELECT CASE WHEN http_status IS NULL THEN 'transport_error' WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT well_formed THEN 'malformed' WHEN NOT has_items_element THEN 'error_document'
              WHEN n_items = 0 THEN 'empty' WHEN coalesce(total_count > n_items, false) THEN 'truncated'
              ELSE 'complete' END AS outcome, n_items
  FROM facts) GROUP BY outcome"""
ORACLE_SQL["latest_response_per_request"] = _with(BASE_CTES, _LATEST) + """
SELECT resp_id, req_code, deal_ymd, page_no, page_size, url, http_status, body, error, fetched_at
FROM fr WHERE resp_id IN (SELECT resp_id FROM latest)"""
ORACLE_SQL["refetch_report"] = """
WITH fr AS (SELECT DISTINCT * FROM feed_responses)
SELECT req_code, deal_ymd, page_no, count(DISTINCT resp_id) AS n_fetches,
  count(DISTINCT coalesce(sha256(body), 'null')) AS n_bodies, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM fr GROUP BY 1, 2, 3 HAVING count(DISTINCT resp_id) > 1"""
ORACLE_SQL["validate_feed_responses"] = _with(BASE_CTES) + f"""
SELECT DISTINCT resp_id, rule FROM (
  SELECT resp_id, 'url_mismatch' AS rule FROM facts WHERE NOT coalesce(suffix(url,
    'pageNo=' || CAST(page_no AS VARCHAR) || '&numOfRows=' || CAST(page_size AS VARCHAR) || '&LAWD_CD=' || CAST(req_code AS VARCHAR) || '&DEAL_YMD=' || deal_ymd), false)
  UNION ALL SELECT resp_id, 'body_without_ok' FROM facts WHERE has_body AND NOT ok_status
  UNION ALL SELECT resp_id, 'ok_without_body' FROM facts WHERE ok_status AND NOT has_body
  UNION ALL SELECT resp_id, 'status_with_error' FROM facts WHERE ok_status AND error IS NOT NULL
  UNION ALL SELECT resp_id, 'malformed_body' FROM facts WHERE ok_status AND has_body AND NOT well_formed
  UNION ALL SELECT resp_id, 'bad_month' FROM facts WHERE NOT coalesce(regexp_matches(deal_ymd, '^[0-9]{{6}}$')
    AND TRY_CAST(substr(deal_ymd, 5, 2) AS INTEGER) BETWEEN 1 AND 12 AND deal_ymd BETWEEN '200601' AND '{END_MONTH}', false)
)"""
ORACLE_SQL["extract_item_fields"] = _with(BASE_CTES) + f"""
SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, {', '.join(n for _, n in ITEM_TAGS)} FROM fields"""
ORACLE_SQL["lookup_first_match"] = _with(BASE_CTES) + """
SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, TRY_CAST(code_big AS INTEGER) AS code, state, district FROM cls"""
ORACLE_SQL["compose_trade_date"] = _with(BASE_CTES) + "SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, trade_date FROM cls"
ORACLE_SQL["clean_amount"] = _with(BASE_CTES) + f"""
SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, replace({_strip('amount')}, ',', '') AS amount_clean FROM fields"""
ORACLE_SQL["strip_neighbourhood"] = _with(BASE_CTES) + f"""
SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, {_strip('dong')} AS dong_clean FROM fields"""
ORACLE_SQL["compose_address"] = _with(BASE_CTES) + f"""
SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, state || ' ' || district || ' ' || {_strip('dong')} || ' ' || lot AS address FROM cls"""
ORACLE_SQL["item_region_mismatch"] = _with(BASE_CTES) + f"""
SELECT req_code, region_code, count(*) AS n FROM fields
WHERE {_int('region_code')} IS NULL OR {_int('region_code')} <> req_code GROUP BY 1, 2"""
ORACLE_SQL["late_items"] = _with(BASE_CTES) + """
SELECT resp_id, CAST(item_no AS INTEGER) AS item_no, req_code, deal_ymd, trade_date FROM cls2
WHERE reject_reason IS NULL AND substr(trade_date, 1, 6) <> deal_ymd"""
ORACLE_SQL["reject_summary"] = _with(BASE_CTES) + """
SELECT req_code, reject_reason, count(*) AS n FROM cls2 WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""
ORACLE_SQL["ingest_trades"] = _with(BASE_CTES) + _trade_select("cls2")
ORACLE_SQL["ingest_rejects"] = _with(BASE_CTES) + f"""
SELECT resp_id, req_code, deal_ymd, CAST(item_no AS INTEGER) AS item_no, {', '.join(n for _, n in ITEM_TAGS)}, reject_reason
FROM cls2 WHERE reject_reason IS NOT NULL"""
ORACLE_SQL["ingest_trades_drop_response"] = _with(BASE_CTES, """
bad AS (SELECT DISTINCT resp_id FROM cls2 WHERE reject_reason IS NOT NULL),
good_cls AS (SELECT * FROM cls2 WHERE resp_id NOT IN (SELECT resp_id FROM bad))""") + _trade_select("good_cls")
ORACLE_SQL["label_from_request_trades"] = _with(BASE_CTES, f"""
rcls AS (
  SELECT f.*, c.state, c.district, {_date('f.y', 'f.m', 'f.d')} AS trade_date
  FROM fields f LEFT JOIN dim1 c ON c.code = f.req_code
),
rcls2 AS (
  SELECT *, CASE WHEN state IS NULL THEN 'unknown_region' WHEN dong IS NULL THEN 'missing_dong'
    WHEN lot IS NULL THEN 'missing_lot' WHEN trade_date IS NULL THEN 'bad_date'
    WHEN amount IS NULL THEN 'missing_amount' END AS reject_reason
  FROM rcls
)""") + _trade_select("rcls2", stamp=False)
ORACLE_SQL["append_trades"] = _with(BASE_CTES) + f"""
SELECT {_VALUES}, insert_ymd FROM apt_trades
UNION ALL
{_trade_select('cls2')}"""
ORACLE_SQL["read_trade_table"] = f"SELECT {_VALUES}, insert_ymd FROM apt_trades"
ORACLE_SQL["upsert_trades_by_request"] = _with(BASE_CTES, _LATEST, _UPSERT_CLS) + _trade_select(
    "ucls", extra="resp_id, req_code, deal_ymd, page_no, "
)
ORACLE_SQL["date_bounds"] = _with(_STORED_BOUNDS) + "SELECT * FROM sb"
ORACLE_SQL["scan_coverage"] = _with(_COV) + "SELECT * FROM cov"
ORACLE_SQL["reconcile_coverage"] = _with(_COV, _STORED_BOUNDS) + _merge("cov", "sb")
ORACLE_SQL["collect_trades_run"] = _with(BASE_CTES, _COV, _RUN_BOUNDS) + _merge("cov", "rb")
ORACLE_SQL["write_coverage"] = ORACLE_SQL["collect_trades_run"]
ORACLE_SQL["stream_coverage"] = ORACLE_SQL["collect_trades_run"]
ORACLE_SQL["fresh_coverage"] = _with(
    _dim_cte(),
    BASE_CTES.replace(
        "FROM region_codes) WHERE rn = 1",
        "FROM dim) WHERE rn = 1",
    ),
    _RUN_BOUNDS,
    """
fcov AS (SELECT code, state, district, NULL::INTEGER AS min_date, NULL::INTEGER AS max_date FROM dim)""",
) + _merge("fcov", "rb")
ORACLE_SQL["coverage_changes"] = _with(_COV, _STORED_BOUNDS, f"""
m AS ({_merge('cov', 'sb')})""") + """
SELECT c.code, c.state, c.district, c.min_date AS old_min, c.max_date AS old_max, m.min_date AS new_min, m.max_date AS new_max,
  c.status AS old_status, m.status AS new_status
FROM cov c JOIN m ON c.code = m.code AND c.state = m.state AND c.district = m.district
WHERE c.min_date IS DISTINCT FROM m.min_date OR c.max_date IS DISTINCT FROM m.max_date OR c.status IS DISTINCT FROM m.status"""
ORACLE_SQL["coverage_month_gaps"] = """
WITH v AS (
  SELECT address_1, address_2, date_trunc('month', TRY_CAST(strptime(trade_date, '%Y%m%d') AS DATE)) AS m
  FROM apt_trades WHERE regexp_matches(trade_date, '^[0-9]{8}$') AND TRY_STRPTIME(trade_date, '%Y%m%d') IS NOT NULL
),
months AS (SELECT DISTINCT address_1, address_2, m FROM v),
spans AS (SELECT address_1, address_2, min(m) AS lo, max(m) AS hi FROM months GROUP BY 1, 2),
every AS (SELECT address_1, address_2, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM spans)
SELECT address_1, address_2, strftime(m, '%Y%m') AS month FROM (
  SELECT address_1, address_2, CAST(m AS DATE) AS m FROM every
  EXCEPT SELECT address_1, address_2, CAST(m AS DATE) FROM months)"""
ORACLE_SQL["monthly_trade_counts"] = f"""
WITH d AS (SELECT *, substr(trade_date, 1, 6) AS month FROM apt_trades WHERE regexp_matches(trade_date, '^[0-9]{{8}}$'))
SELECT address_1, address_2, month, sum(c) AS n_rows, count(*) AS n_distinct FROM (
  SELECT {_VALUES}, month, count(*) AS c FROM d GROUP BY ALL)
GROUP BY address_1, address_2, month"""
ORACLE_SQL["repeated_trade_rows"] = f"""
SELECT {_VALUES}, count(*) AS n_rows, count(DISTINCT insert_ymd) AS n_loads
FROM apt_trades GROUP BY ALL HAVING count(*) > 1"""
ORACLE_SQL["nonnumeric_amounts"] = """
SELECT address_1, address_2, trade_amount, count(*) AS n FROM apt_trades
WHERE trade_amount = '' OR regexp_matches(trade_amount, '[^0-9]') GROUP BY 1, 2, 3"""
ORACLE_SQL["store_vs_feed_counts"] = _with(BASE_CTES, _LATEST, _UPSERT_CLS, f"""
ft AS ({_trade_select('ucls')}),
fs AS (SELECT address_1, address_2, substr(trade_date, 1, 6) AS month, count(*) AS feed_n FROM ft GROUP BY 1, 2, 3),
ss AS (SELECT address_1, address_2, month, count(*) AS store_n FROM (
  SELECT DISTINCT {_VALUES}, substr(trade_date, 1, 6) AS month FROM apt_trades WHERE regexp_matches(trade_date, '^[0-9]{{8}}$'))
  GROUP BY 1, 2, 3)""") + """
SELECT coalesce(fs.address_1, ss.address_1) AS address_1, coalesce(fs.address_2, ss.address_2) AS address_2,
  coalesce(fs.month, ss.month) AS month, coalesce(feed_n, 0) AS feed_n, coalesce(store_n, 0) AS store_n
FROM fs FULL OUTER JOIN ss ON fs.address_1 IS NOT DISTINCT FROM ss.address_1
  AND fs.address_2 IS NOT DISTINCT FROM ss.address_2 AND fs.month IS NOT DISTINCT FROM ss.month"""
