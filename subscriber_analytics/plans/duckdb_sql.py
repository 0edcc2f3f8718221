"""The jobs' results stated independently in DuckDB SQL, as a cross-check.

Each query runs over the five raw tables registered as views under their own names and
states, from the business rules alone, what the Spark job of the same name returns. They
share one prelude of clean tables written as plain SQL. Jobs whose result depends on a
fitted model or on an approximate sketch have no entry.
"""

from __future__ import annotations

BRANDS = "('珠江宽频', '数字电视', '互动电视', '甜果电视')"
STATUSES = "('正常', '主动暂停', '欠费暂停', '主动销户')"
BROADBAND = "'珠江宽频'"
AS_OF = "DATE '2024-02-01'"
ORDINARY = ("NOT regexp_matches(owner_name, '^E[ABCDE]级') "
            "AND owner_code NOT IN ('02', '09', '10')")
NUMBER_RE = r"'^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$'"
TIME_RE = r"'^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\s*$'"


def num(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {NUMBER_RE}) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def dec(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {NUMBER_RE}) THEN TRY_CAST(trim({c}) AS DECIMAL(18,4)) END)"


def ts(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {TIME_RE}) THEN TRY_CAST(trim({c}) AS TIMESTAMP) END)"


def exact_mean(total: str, n: str) -> str:
    """Exact decimal sum over a count, rounded once to double."""
    return (f"(CASE WHEN {n} > 0 THEN CAST(CAST({total} * 10000 AS HUGEINT) AS DOUBLE) "
            f"/ (CAST({n} AS DOUBLE) * 10000.0) END)")


def tenure(c: str) -> str:
    return f"(datediff('day', CAST({ts(c)} AS DATE), {AS_OF}) / 365.25::DOUBLE)"


SUB_COLS = "record_id, phone_no, owner_name, owner_code, sm_name, run_name, run_time, open_time, force, sm_code"
BILL_COLS = "phone_no, owner_name, owner_code, sm_name, fee_code, should_pay, favour_fee, bill_month"
ORDER_COLS = ("record_id, phone_no, owner_name, owner_code, sm_name, run_name, cost, offername, "
              "effdate, expdate, optdate, mode_time, offertype, prodstatus")
VIEW_COLS = "phone_no, owner_name, owner_code, sm_name, duration, res_type, origin_time, end_time"

PRELUDE = f"""
WITH
subs AS (
  SELECT {SUB_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_no
                                 ORDER BY run_time DESC NULLS LAST, record_id DESC NULLS LAST) AS rn
    FROM subscriber_versions
    WHERE {ORDINARY} AND sm_name IN {BRANDS} AND run_name IN {STATUSES}) WHERE rn = 1),
events AS (SELECT DISTINCT phone_no, run_name, run_time FROM status_changes WHERE run_name IN {STATUSES}),
bills AS (SELECT DISTINCT {BILL_COLS} FROM bill_lines WHERE {ORDINARY} AND sm_name IN {BRANDS}),
orders AS (SELECT DISTINCT {ORDER_COLS} FROM product_orders
           WHERE {ORDINARY} AND sm_name IN {BRANDS} AND run_name IN {STATUSES}),
views AS (
  SELECT {VIEW_COLS} FROM view_records
  WHERE {ORDINARY} AND sm_name IN {BRANDS}
    AND {num('duration')} BETWEEN 20000 AND 18000000
    AND NOT (res_type = '0' AND regexp_extract(origin_time, ':([0-9]{{2}})$', 1) = '00'
             AND regexp_extract(end_time, ':([0-9]{{2}})$', 1) = '00')
    AND phone_no IN (SELECT phone_no FROM subs WHERE phone_no IS NOT NULL)),
lines AS (
  SELECT phone_no, bill_month, sm_name, fee_code,
         CASE WHEN contains(sm_name, {BROADBAND}) THEN 'broadband' ELSE 'tv' END AS service,
         {dec('should_pay')} AS due, {dec('favour_fee')} AS discount,
         CAST({dec('should_pay')} - {dec('favour_fee')} AS DECIMAL(18,4)) AS net_pay
  FROM bills),
spend AS (
  SELECT phone_no,
         count(*) AS n_all, count(net_pay) AS paid_all, sum(net_pay) AS tot_all,
         count(*) FILTER (WHERE service = 'tv') AS tv_lines,
         count(net_pay) FILTER (WHERE service = 'tv') AS tv_paid,
         sum(net_pay) FILTER (WHERE service = 'tv') AS tv_total,
         count(*) FILTER (WHERE service = 'broadband') AS bb_lines,
         count(net_pay) FILTER (WHERE service = 'broadband') AS bb_paid,
         sum(net_pay) FILTER (WHERE service = 'broadband') AS bb_total
  FROM lines WHERE phone_no IS NOT NULL GROUP BY phone_no),
hours AS (
  SELECT phone_no, count(*) AS views,
         sum({num('duration')}) / 3600000.0::DOUBLE / 365.25::DOUBLE AS avg_daily_hours
  FROM views GROUP BY phone_no),
features AS (
  SELECT s.phone_no, s.run_name,
         coalesce({tenure('s.open_time')}, 0.0) AS tenure,
         coalesce({exact_mean('sp.tot_all', 'sp.paid_all')}, 0.0) AS avg_spend,
         coalesce(h.avg_daily_hours, 0.0) AS avg_daily_hours
  FROM subs s LEFT JOIN spend sp ON s.phone_no = sp.phone_no LEFT JOIN hours h ON s.phone_no = h.phone_no),
labelled AS (
  SELECT * FROM (
    SELECT phone_no, run_name, tenure, avg_spend, avg_daily_hours,
           CASE WHEN run_name IN ('主动暂停', '主动销户') THEN 0.0::DOUBLE
                WHEN run_name = '正常' AND avg_daily_hours > 0 THEN 1.0::DOUBLE ELSE -1.0::DOUBLE END AS label
    FROM features WHERE phone_no IS NOT NULL) WHERE label >= 0),
split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || phone_no), 1, 8))::UBIGINT % 100 < 80
                 THEN 'train' ELSE 'test' END AS split
  FROM labelled),
fixed AS (
  SELECT phone_no, label, 0.01 * avg_spend + 0.05 * tenure + 40.0 * avg_daily_hours - 1.25 AS margin
  FROM split WHERE split = 'test'),
predicted AS (SELECT phone_no, label, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM fixed),
lowest AS (
  SELECT phone_no, fee_code FROM (
    SELECT phone_no, fee_code, row_number() OVER (PARTITION BY phone_no ORDER BY fee_code ASC NULLS FIRST) AS rn
    FROM bills WHERE phone_no IS NOT NULL) WHERE rn = 1),
l_content AS (
  SELECT phone_no, CASE WHEN fee_code IN ('0J', '0B', 'OY') THEN '直播' WHEN fee_code = '0X' THEN '应用'
                        WHEN fee_code = '0T' THEN '付费频道' WHEN fee_code IN ('0W', '0L', '0Z', '0K') THEN '宽带'
                        WHEN fee_code = '0D' THEN '点播' WHEN fee_code = '0H' THEN '回看'
                        WHEN fee_code = '0U' THEN '有线电视收视费' ELSE '其他' END AS content_label
  FROM lowest),
l_tv AS (
  SELECT phone_no, CASE WHEN tv_paid = 0 THEN '未知' WHEN tv_total < 26.3 * tv_paid THEN '电视超低消费'
                        WHEN tv_total < 46.3 * tv_paid THEN '电视低消费'
                        WHEN tv_total < 66.3 * tv_paid THEN '电视中等消费' ELSE '电视高消费' END AS tv_spend_label
  FROM spend WHERE tv_lines > 0),
l_bb AS (
  SELECT phone_no, CASE WHEN bb_paid = 0 THEN '无宽带消费' WHEN bb_total <= 29 * bb_paid THEN '宽带低消费'
                        WHEN bb_total <= 48 * bb_paid THEN '宽带中消费' ELSE '宽带高消费' END AS bb_spend_label
  FROM spend WHERE bb_lines > 0),
l_brand AS (
  SELECT DISTINCT phone_no, CASE WHEN sm_name IN ('互动电视', '数字电视', '甜果电视', '珠江宽频') THEN sm_name
                                 ELSE '其他' END AS brand_label
  FROM subs WHERE sm_name NOT IN ('模拟有线电视', '番通')),
l_tvt AS (
  SELECT phone_no, CASE WHEN t IS NULL THEN '未知' WHEN t <= 9 THEN '新用户' WHEN t <= 13 THEN '中等用户'
                        ELSE '老用户' END AS tv_tenure_label
  FROM (SELECT phone_no, {tenure('open_time')} AS t FROM subs WHERE NOT contains(sm_name, {BROADBAND}))),
active_bb AS (
  SELECT * FROM subs WHERE contains(sm_name, {BROADBAND}) AND force = '宽带生效' AND sm_code = 'b0'),
l_bbt AS (
  SELECT phone_no, CASE WHEN t IS NULL THEN '未知' WHEN t <= 8 THEN '新用户' WHEN t <= 14 THEN '中等用户'
                        ELSE '老用户' END AS bb_tenure_label
  FROM (SELECT phone_no, {tenure('open_time')} AS t FROM active_bb)),
fixed_all AS (
  SELECT phone_no, CASE WHEN 0.01 * avg_spend + 0.05 * tenure + 40.0 * avg_daily_hours - 1.25 > 0
                        THEN 1.0 ELSE 0.0 END AS prediction
  FROM features WHERE phone_no IS NOT NULL),
l_retain AS (
  SELECT phone_no, CASE WHEN prediction = 1.0 THEN '挽留用户' WHEN prediction = 0.0 THEN '不挽留用户'
                        ELSE '未知' END AS retain_label
  FROM fixed_all),
valid_orders AS (
  SELECT record_id, phone_no, offername, {num('cost')} AS cost_value, {ts('effdate')} AS effdate_ts,
         {ts('expdate')} AS expdate_ts, {ts('optdate')} AS optdate_ts, optdate
  FROM orders
  WHERE {num('cost')} > 0 AND offername IS NOT NULL AND offername <> '空包'
    AND {ts('effdate')} <= CAST({AS_OF} AS TIMESTAMP) AND {ts('expdate')} >= CAST({AS_OF} AS TIMESTAMP)
    AND mode_time = 'Y' AND offertype = '0' AND prodstatus = 'YY'),
best_order AS (
  SELECT phone_no, record_id, offername, optdate FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_no
                                 ORDER BY optdate_ts DESC NULLS LAST, record_id DESC NULLS LAST) AS rn
    FROM valid_orders WHERE phone_no IS NOT NULL) WHERE rn = 1),
profile AS (
  SELECT s.phone_no,
         coalesce(c.content_label, '无消费') AS content_label,
         coalesce(tv.tv_spend_label, '无电视消费') AS tv_spend_label,
         coalesce(bb.bb_spend_label, '无宽带消费') AS bb_spend_label,
         coalesce(br.brand_label, '未知品牌') AS brand_label,
         coalesce(tt.tv_tenure_label, '未知') AS tv_tenure_label,
         coalesce(bt.bb_tenure_label, '无宽带') AS bb_tenure_label,
         coalesce(r.retain_label, '未知') AS retain_label,
         coalesce(o.offername, '无有效产品') AS product_label
  FROM (SELECT DISTINCT phone_no FROM subs) s
  LEFT JOIN l_content c ON s.phone_no = c.phone_no LEFT JOIN l_tv tv ON s.phone_no = tv.phone_no
  LEFT JOIN l_bb bb ON s.phone_no = bb.phone_no LEFT JOIN l_brand br ON s.phone_no = br.phone_no
  LEFT JOIN l_tvt tt ON s.phone_no = tt.phone_no LEFT JOIN l_bbt bt ON s.phone_no = bt.phone_no
  LEFT JOIN l_retain r ON s.phone_no = r.phone_no LEFT JOIN best_order o ON s.phone_no = o.phone_no)
"""


def _q(body: str) -> str:
    return PRELUDE + body


CLEAN_SUBSCRIBERS = _q("SELECT * FROM subs")
CLEAN_STATUS_CHANGES = _q("SELECT * FROM events")
CLEAN_BILL_LINES = _q("SELECT * FROM bills")
CLEAN_PRODUCT_ORDERS = _q("SELECT * FROM orders")
CLEAN_VIEW_RECORDS = _q("SELECT * FROM views")

CLEANING_AUDIT = _q("""
, counts AS (
  SELECT 'usermsg' AS table_name, (SELECT count(*) FROM subscriber_versions) AS raw_rows, (SELECT count(*) FROM subs) AS clean_rows
  UNION ALL SELECT 'userevent', (SELECT count(*) FROM status_changes), (SELECT count(*) FROM events)
  UNION ALL SELECT 'billevents', (SELECT count(*) FROM bill_lines), (SELECT count(*) FROM bills)
  UNION ALL SELECT 'order_index', (SELECT count(*) FROM product_orders), (SELECT count(*) FROM orders)
  UNION ALL SELECT 'media_index', (SELECT count(*) FROM view_records), (SELECT count(*) FROM views))
SELECT table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       CASE WHEN raw_rows > 0 THEN
         CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') || '%' END AS removed_pct
FROM (SELECT *, CASE WHEN raw_rows > 0 THEN (20000 * (raw_rows - clean_rows) + raw_rows) // (2 * raw_rows) END AS h
      FROM counts)
""")

NET_PAY_LINES = _q("SELECT * FROM lines")
AVG_SPEND = _q(f"SELECT phone_no, {exact_mean('tot_all', 'paid_all')} AS avg_spend FROM spend")
AVG_TV_SPEND = _q(f"SELECT phone_no, CAST(tv_lines AS BIGINT) AS tv_lines, {exact_mean('tv_total', 'tv_paid')} AS avg_tv_spend FROM spend WHERE tv_lines > 0")
AVG_BB_SPEND = _q(f"SELECT phone_no, CAST(bb_lines AS BIGINT) AS bb_lines, {exact_mean('bb_total', 'bb_paid')} AS avg_bb_spend FROM spend WHERE bb_lines > 0")
AVG_DAILY_HOURS = _q("SELECT phone_no, CAST(views AS BIGINT) AS views, avg_daily_hours FROM hours")
SERVICE_LINE_SPEND = _q(f"""
SELECT phone_no, service, CAST(count(*) AS BIGINT) AS lines, CAST(count(net_pay) AS BIGINT) AS paid_lines,
       CAST(sum(net_pay) AS DECIMAL(28,4)) AS total_net, {exact_mean('sum(net_pay)', 'count(net_pay)')} AS avg_net
FROM lines GROUP BY phone_no, service
""")
SUBSCRIBER_FEE_CODES = _q("SELECT phone_no, fee_code, CAST(count(*) AS BIGINT) AS lines FROM bills GROUP BY phone_no, fee_code")
BILLED_MONTHS = _q("""
SELECT phone_no, CAST(count(DISTINCT bill_month) AS BIGINT) AS months, min(bill_month) AS first_month,
       max(bill_month) AS last_month, CAST(count(*) AS BIGINT) AS lines
FROM bills WHERE phone_no IS NOT NULL GROUP BY phone_no
""")
LOWEST_FEE_CODE = _q("SELECT * FROM lowest")
SUBSCRIBER_TENURE = _q(f"""
SELECT phone_no, CASE WHEN contains(sm_name, {BROADBAND}) THEN 'broadband' ELSE 'tv' END AS service,
       {ts('open_time')} AS open_ts,
       CAST(datediff('day', CAST({ts('open_time')} AS DATE), {AS_OF}) AS INTEGER) AS tenure_days,
       {tenure('open_time')} AS tenure
FROM subs
""")
ACTIVE_BROADBAND_SUBSCRIBERS = _q("SELECT phone_no, record_id, open_time FROM active_bb")
BUILD_FEATURES = _q("SELECT phone_no, tenure, avg_spend, avg_daily_hours FROM features")
TRAINING_LABELS = _q("SELECT * FROM labelled")
SPLIT_TRAIN_TEST = _q("SELECT phone_no, label, split FROM split")
ASSEMBLE_FEATURES = _q("""
SELECT phone_no, split, label, [avg_spend, tenure, avg_daily_hours] AS features FROM split
WHERE NOT (isnan(avg_spend) OR isnan(tenure) OR isnan(avg_daily_hours))
""")
STANDARDIZE_FEATURES = _q("""
, stats AS (
  SELECT avg(avg_spend) AS m1, stddev_samp(avg_spend) AS s1, avg(tenure) AS m2, stddev_samp(tenure) AS s2,
         avg(avg_daily_hours) AS m3, stddev_samp(avg_daily_hours) AS s3
  FROM split WHERE split = 'train')
SELECT phone_no, split, label,
       [CASE WHEN s1 = 0 THEN 0.0 ELSE (avg_spend - m1) / s1 END,
        CASE WHEN s2 = 0 THEN 0.0 ELSE (tenure - m2) / s2 END,
        CASE WHEN s3 = 0 THEN 0.0 ELSE (avg_daily_hours - m3) / s3 END] AS z
FROM split, stats
""")
PREDICT_FIXED_MODEL = _q("SELECT * FROM predicted")
HOLDOUT_ACCURACY = _q("""
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*)::DOUBLE END AS accuracy
FROM predicted
""")
_CURVE = """
, pts AS (SELECT margin, sum(label) AS pos, count(*) - sum(label) AS neg FROM predicted GROUP BY margin),
cum AS (SELECT margin, sum(pos) OVER (ORDER BY margin DESC) AS tp, sum(neg) OVER (ORDER BY margin DESC) AS fp
        FROM pts),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM pts)
"""
HOLDOUT_AUROC = _q(_CURVE + """
SELECT sum((x - px) * (y + py) / 2.0) AS auroc FROM (
  SELECT fp / n AS x, tp / p AS y,
         lag(fp / n, 1, 0.0) OVER (ORDER BY margin DESC) AS px, lag(tp / p, 1, 0.0) OVER (ORDER BY margin DESC) AS py
  FROM cum, tot)
""")
HOLDOUT_AUPRC = _q(_CURVE + """
, pr AS (SELECT margin, tp / p AS r, tp / (tp + fp) AS pr FROM cum, tot)
SELECT sum((r - pr_r) * (pr + pr_p) / 2.0) AS auprc FROM (
  SELECT r, pr, lag(r, 1, 0.0) OVER (ORDER BY margin DESC) AS pr_r,
         coalesce(lag(pr) OVER (ORDER BY margin DESC), first_value(pr) OVER (ORDER BY margin DESC)) AS pr_p
  FROM pr)
""")

CONTENT_LABEL = _q("SELECT * FROM l_content")
TV_SPEND_LABEL = _q("SELECT * FROM l_tv")
BB_SPEND_LABEL = _q("SELECT * FROM l_bb")
BRAND_LABEL = _q("SELECT * FROM l_brand")
TV_TENURE_LABEL = _q("SELECT * FROM l_tvt")
BB_TENURE_LABEL = _q("SELECT * FROM l_bbt")
RETAIN_LABEL = _q("SELECT * FROM l_retain")
VALID_MAIN_ORDERS = _q("SELECT record_id, phone_no, offername, cost_value, effdate_ts, expdate_ts, optdate_ts FROM valid_orders")
LATEST_VALID_ORDER = _q("SELECT * FROM best_order")
PRODUCT_LABEL = _q("SELECT phone_no, offername AS product_label FROM best_order")
BUILD_PROFILE = _q("SELECT * FROM profile")

CLEANING_RULE_COUNTS = _q(f"""
, keyset AS (SELECT DISTINCT phone_no FROM subs WHERE phone_no IS NOT NULL),
r AS (
  SELECT 'subscriber_versions' AS table_name, 'special_account' AS rule,
         count(*) FILTER (WHERE ({ORDINARY}) IS NOT TRUE) AS n FROM subscriber_versions
  UNION ALL SELECT 'subscriber_versions', 'brand', count(*) FILTER (WHERE (sm_name IN {BRANDS}) IS NOT TRUE) FROM subscriber_versions
  UNION ALL SELECT 'subscriber_versions', 'status', count(*) FILTER (WHERE (run_name IN {STATUSES}) IS NOT TRUE) FROM subscriber_versions
  UNION ALL SELECT 'status_changes', 'status', count(*) FILTER (WHERE (run_name IN {STATUSES}) IS NOT TRUE) FROM status_changes
  UNION ALL SELECT 'bill_lines', 'special_account', count(*) FILTER (WHERE ({ORDINARY}) IS NOT TRUE) FROM bill_lines
  UNION ALL SELECT 'bill_lines', 'brand', count(*) FILTER (WHERE (sm_name IN {BRANDS}) IS NOT TRUE) FROM bill_lines
  UNION ALL SELECT 'product_orders', 'special_account', count(*) FILTER (WHERE ({ORDINARY}) IS NOT TRUE) FROM product_orders
  UNION ALL SELECT 'product_orders', 'brand', count(*) FILTER (WHERE (sm_name IN {BRANDS}) IS NOT TRUE) FROM product_orders
  UNION ALL SELECT 'product_orders', 'status', count(*) FILTER (WHERE (run_name IN {STATUSES}) IS NOT TRUE) FROM product_orders
  UNION ALL SELECT 'view_records', 'special_account', count(*) FILTER (WHERE ({ORDINARY}) IS NOT TRUE) FROM view_records
  UNION ALL SELECT 'view_records', 'brand', count(*) FILTER (WHERE (sm_name IN {BRANDS}) IS NOT TRUE) FROM view_records
  UNION ALL SELECT 'view_records', 'duration',
    count(*) FILTER (WHERE ({num('duration')} BETWEEN 20000 AND 18000000) IS NOT TRUE) FROM view_records
  UNION ALL SELECT 'view_records', 'whole_minute',
    count(*) FILTER (WHERE (NOT (res_type = '0' AND regexp_extract(origin_time, ':([0-9]{{2}})$', 1) = '00'
                                 AND regexp_extract(end_time, ':([0-9]{{2}})$', 1) = '00')) IS NOT TRUE)
    FROM view_records
  UNION ALL SELECT 'view_records', 'unknown_subscriber',
    count(*) FILTER (WHERE k.phone_no IS NULL) FROM view_records v LEFT JOIN keyset k ON v.phone_no = k.phone_no)
SELECT table_name, rule, CAST(n AS BIGINT) AS rejected_rows FROM r
""")


def _parse_counts(table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, kind in cols:
        parsed = num(c) if kind == "number" else ts(c)
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values, "
                     f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {parsed} IS NULL) AS BIGINT) AS bad_values "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


UNPARSEABLE_VALUES_REPORT = " UNION ALL ".join([
    _parse_counts("subscriber_versions", [("open_time", "time"), ("run_time", "time")]),
    _parse_counts("bill_lines", [("should_pay", "number"), ("favour_fee", "number")]),
    _parse_counts("product_orders", [("cost", "number"), ("effdate", "time"), ("expdate", "time"),
                                     ("optdate", "time")]),
    _parse_counts("view_records", [("duration", "number"), ("origin_time", "time"), ("end_time", "time")]),
])

VIEWING_BY_RES_TYPE = _q(f"""
SELECT substr(origin_time, 1, 7) AS month, res_type, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT phone_no) AS BIGINT) AS viewers, sum({num('duration')}) / 3600000.0::DOUBLE AS hours
FROM views GROUP BY 1, 2
""")
VIEWING_HOUR_OF_DAY = _q(f"""
SELECT CAST(hour({ts('origin_time')}) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS views,
       sum({num('duration')}) / 3600000.0::DOUBLE AS hours
FROM views GROUP BY 1
""")
DAILY_VIEWING_HOURS = _q(f"""
SELECT CAST({ts('origin_time')} AS DATE) AS view_date, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT phone_no) AS BIGINT) AS viewers, sum({num('duration')}) / 3600000.0::DOUBLE AS hours
FROM views GROUP BY 1
""")
TOP_VIEWERS = _q("""
SELECT CAST(row_number() OVER (ORDER BY avg_daily_hours DESC NULLS LAST, phone_no) AS INTEGER) AS rank,
       phone_no, avg_daily_hours
FROM features WHERE phone_no IS NOT NULL ORDER BY rank LIMIT 100
""")
TOP_SPENDERS = _q("""
SELECT CAST(row_number() OVER (ORDER BY avg_spend DESC NULLS LAST, phone_no) AS INTEGER) AS rank,
       phone_no, avg_spend
FROM features WHERE phone_no IS NOT NULL ORDER BY rank LIMIT 100
""")
TV_SPEND_BAND_COUNTS = _q("SELECT tv_spend_label, CAST(count(*) AS BIGINT) AS subscribers FROM l_tv GROUP BY 1")
PROFILE_LABEL_DISTRIBUTION = _q("""
, long AS (
  UNPIVOT profile ON content_label, tv_spend_label, bb_spend_label, brand_label, tv_tenure_label,
                     bb_tenure_label, retain_label, product_label INTO NAME label_name VALUE label_value)
SELECT label_name, label_value, CAST(count(*) AS BIGINT) AS subscribers,
       count(*) / (SELECT count(*) FROM profile)::DOUBLE AS share
FROM long GROUP BY 1, 2
""")
BRAND_STATUS_COUNTS = _q("SELECT sm_name, run_name, CAST(count(*) AS BIGINT) AS subscribers FROM subs GROUP BY 1, 2")
MONTHLY_BILLING_BY_BRAND = _q("""
SELECT bill_month, sm_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT phone_no) AS BIGINT) AS subscribers,
       CAST(count(*) FILTER (WHERE net_pay IS NULL) AS BIGINT) AS unpriced_lines,
       CAST(sum(net_pay) AS DECIMAL(28,4)) AS net_total
FROM lines GROUP BY 1, 2
""")
STATUS_CHANGE_MONTHLY = _q("""
SELECT substr(run_time, 1, 7) AS month, run_name, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(DISTINCT phone_no) AS BIGINT) AS subscribers
FROM events GROUP BY 1, 2
""")
STATUS_TRANSITIONS = _q(f"""
, placed AS (
  SELECT phone_no, run_name AS to_status, {ts('run_time')} AS ts FROM events
  WHERE phone_no IS NOT NULL AND {ts('run_time')} IS NOT NULL),
moves AS (
  SELECT phone_no, strftime(ts, '%Y-%m') AS month, to_status,
         lag(to_status) OVER (PARTITION BY phone_no ORDER BY ts, to_status) AS from_status
  FROM placed)
SELECT month, from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT phone_no) AS BIGINT) AS subscribers
FROM moves GROUP BY 1, 2, 3
""")
ARREARS_RECOVERY_DAYS = _q(f"""
, placed AS (
  SELECT phone_no, run_name AS to_status, {ts('run_time')} AS ts FROM events
  WHERE phone_no IS NOT NULL AND {ts('run_time')} IS NOT NULL),
episodes AS (
  SELECT phone_no, to_status, ts AS entry_ts,
         min(CASE WHEN to_status = '正常' THEN ts END) OVER (
           PARTITION BY phone_no ORDER BY ts, to_status
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovery_ts
  FROM placed),
banded AS (
  SELECT phone_no, strftime(entry_ts, '%Y-%m') AS month,
         CASE WHEN recovery_ts IS NULL THEN 'open'
              WHEN datediff('day', CAST(entry_ts AS DATE), CAST(recovery_ts AS DATE)) <= 7 THEN '0-7'
              WHEN datediff('day', CAST(entry_ts AS DATE), CAST(recovery_ts AS DATE)) <= 30 THEN '8-30'
              WHEN datediff('day', CAST(entry_ts AS DATE), CAST(recovery_ts AS DATE)) <= 90 THEN '31-90'
              ELSE '91+' END AS recovery_band
  FROM episodes WHERE to_status = '欠费暂停')
SELECT month, recovery_band, CAST(count(*) AS BIGINT) AS episodes,
       CAST(count(DISTINCT phone_no) AS BIGINT) AS subscribers
FROM banded GROUP BY 1, 2
""")
CHURN_AFTER_ARREARS = _q(f"""
, placed AS (
  SELECT phone_no, run_name AS to_status, {ts('run_time')} AS ts FROM events
  WHERE phone_no IS NOT NULL AND {ts('run_time')} IS NOT NULL),
episodes AS (
  SELECT phone_no, to_status, ts AS entry_ts,
         min(CASE WHEN to_status <> '欠费暂停' THEN struct_pack(ts := ts, s := to_status) END) OVER (
           PARTITION BY phone_no ORDER BY ts, to_status
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS outcome
  FROM placed),
entered AS (
  SELECT e.phone_no, strftime(e.entry_ts, '%Y-%m') AS month, e.outcome.s AS outcome, subs.sm_name
  FROM episodes e LEFT JOIN subs USING (phone_no) WHERE e.to_status = '欠费暂停')
SELECT month, sm_name, CAST(count(*) AS BIGINT) AS episodes,
       CAST(count(*) FILTER (WHERE outcome = '正常') AS BIGINT) AS recovered,
       CAST(count(*) FILTER (WHERE outcome = '主动暂停') AS BIGINT) AS paused,
       CAST(count(*) FILTER (WHERE outcome = '主动销户') AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE outcome IS NULL) AS BIGINT) AS still_open,
       CAST(count(DISTINCT phone_no) AS BIGINT) AS subscribers,
       CAST(count(*) FILTER (WHERE outcome IN ('主动暂停', '主动销户')) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_share
FROM entered GROUP BY 1, 2
""")
ARREARS_REPEAT_RATE = _q(f"""
, placed AS (
  SELECT phone_no, run_name AS to_status, {ts('run_time')} AS ts FROM events
  WHERE phone_no IS NOT NULL AND {ts('run_time')} IS NOT NULL),
looks AS (
  SELECT phone_no, to_status, ts,
         min(CASE WHEN to_status = '正常' THEN ts END) OVER w AS next_normal,
         min(CASE WHEN to_status = '欠费暂停' THEN ts END) OVER w AS next_arrears
  FROM placed
  WINDOW w AS (PARTITION BY phone_no ORDER BY ts, to_status
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
recoveries AS (
  SELECT DISTINCT phone_no, next_normal AS ts FROM looks
  WHERE to_status = '欠费暂停' AND next_normal IS NOT NULL),
next_entry AS (
  SELECT phone_no, ts, min(next_arrears) AS next_arrears FROM looks
  WHERE to_status = '正常' GROUP BY 1, 2),
per_sub AS (
  SELECT r.phone_no, strftime(r.ts, '%Y-%m') AS month, count(*) AS recoveries,
         count(*) FILTER (WHERE datediff('day', CAST(r.ts AS DATE), CAST(n.next_arrears AS DATE)) <= 90) AS repeats
  FROM recoveries r JOIN next_entry n USING (phone_no, ts) GROUP BY 1, 2)
SELECT month, sm_name, CAST(sum(recoveries) AS BIGINT) AS recoveries, CAST(sum(repeats) AS BIGINT) AS repeats,
       CAST(count(*) AS BIGINT) AS subscribers,
       CAST(count(*) FILTER (WHERE repeats > 0) AS BIGINT) AS repeat_subscribers,
       CAST(count(*) FILTER (WHERE repeats > 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_share
FROM per_sub LEFT JOIN subs USING (phone_no) GROUP BY 1, 2
""")
MONTHLY_ARPU_BY_SERVICE_LINE = _q(f"""
SELECT bill_month, service, CAST(count(DISTINCT phone_no) AS BIGINT) AS subscribers,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(net_pay) AS DECIMAL(28,4)) AS net_total,
       {exact_mean('sum(net_pay)', 'count(DISTINCT phone_no)')} AS arpu
FROM lines GROUP BY 1, 2
""")
RETENTION_CLASS_BY_TENURE_YEAR = _q("""
SELECT CAST(floor(tenure) AS BIGINT) AS tenure_year, CAST(count(*) AS BIGINT) AS subscribers,
       CAST(count(*) FILTER (WHERE label = 1.0) AS BIGINT) AS watching,
       CAST(count(*) FILTER (WHERE label = 0.0) AS BIGINT) AS "left",
       CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS watching_share
FROM labelled GROUP BY 1
""")
TENURE_BAND_BY_BRAND = _q("""
SELECT brand_label, tv_tenure_label, bb_tenure_label, CAST(count(*) AS BIGINT) AS subscribers FROM profile GROUP BY 1, 2, 3
""")
CONTENT_SPEND_CROSSTAB = _q("""
SELECT content_label, tv_spend_label, bb_spend_label, CAST(count(*) AS BIGINT) AS subscribers FROM profile GROUP BY 1, 2, 3
""")
TOP_PRODUCTS = _q("""
SELECT CAST(row_number() OVER (ORDER BY subscribers DESC, product_label) AS INTEGER) AS rank, product_label, subscribers
FROM (SELECT offername AS product_label, CAST(count(*) AS BIGINT) AS subscribers FROM best_order GROUP BY 1)
ORDER BY rank LIMIT 20
""")
RETAIN_BY_BRAND = _q("""
SELECT brand_label, retain_label, CAST(count(*) AS BIGINT) AS subscribers,
       count(*) / sum(count(*)) OVER (PARTITION BY brand_label)::DOUBLE AS share
FROM profile GROUP BY 1, 2
""")

VIEWING_HABITS = _q(f"""
SELECT t.phone_no, count(DISTINCT CAST(t.t AS DATE)) AS active_days, max(CAST(t.t AS DATE)) AS last_view,
       any_value(f.h) AS favourite_hour,
       coalesce(sum(ms) FILTER (WHERE res_type = '0'), 0) / sum(ms) AS live_share,
       coalesce(sum(ms) FILTER (WHERE isodow(t.t) >= 6), 0) / sum(ms) AS weekend_share
FROM (SELECT phone_no, res_type, {ts('origin_time')} AS t, {num('duration')} AS ms FROM views) t
JOIN (SELECT phone_no, CAST(h AS INTEGER) AS h, row_number() OVER (PARTITION BY phone_no ORDER BY ms DESC, h) AS rn
      FROM (SELECT phone_no, hour({ts('origin_time')}) AS h, sum({num('duration')}) AS ms
            FROM views WHERE {ts('origin_time')} IS NOT NULL GROUP BY ALL)) f
  ON f.phone_no = t.phone_no AND f.rn = 1
WHERE t.t IS NOT NULL GROUP BY t.phone_no
""")
# The number running can only peak where a session starts or a day begins.
PEAK_CONCURRENT_VIEWS = _q(f"""
SELECT view_date, res_type, n AS peak_views, moment AS peak_at FROM (
  SELECT *, row_number() OVER (PARTITION BY view_date, res_type ORDER BY n DESC, moment) AS rn FROM (
    SELECT CAST(c.moment AS DATE) AS view_date, c.res_type, c.moment,
           (SELECT count(*) FROM (SELECT res_type, {ts('origin_time')} AS a, {ts('origin_time')}
                                  + to_microseconds(CAST({num('duration')} * 1000 AS BIGINT)) AS b FROM views) s
            WHERE s.res_type IS NOT DISTINCT FROM c.res_type AND s.a <= c.moment AND s.b > c.moment) AS n
    FROM (SELECT DISTINCT res_type, unnest([a, date_trunc('day', b)]) AS moment
          FROM (SELECT res_type, {ts('origin_time')} AS a, {ts('origin_time')}
                       + to_microseconds(CAST({num('duration')} * 1000 AS BIGINT)) AS b FROM views)
          WHERE a IS NOT NULL) c) WHERE n > 0) WHERE rn = 1
""")
REVENUE_BRIDGE = _q("""
SELECT strftime(m, '%Y-%m') AS bill_month,
       CAST(coalesce(sum(old), 0) AS DECIMAL(28,4)) AS opening,
       CAST(coalesce(sum(now) FILTER (WHERE old IS NULL AND first = m), 0) AS DECIMAL(28,4)) AS new_net,
       CAST(coalesce(sum(now) FILTER (WHERE old IS NULL AND first < m), 0) AS DECIMAL(28,4)) AS returned_net,
       CAST(coalesce(sum(now - old) FILTER (WHERE now > old), 0) AS DECIMAL(28,4)) AS expansion,
       CAST(coalesce(sum(now - old) FILTER (WHERE now < old), 0) AS DECIMAL(28,4)) AS contraction,
       CAST(coalesce(sum(-old) FILTER (WHERE now IS NULL), 0) AS DECIMAL(28,4)) AS lost_net,
       CAST(coalesce(sum(now), 0) AS DECIMAL(28,4)) AS closing,
       count(now) FILTER (WHERE old IS NULL AND first = m) AS new_subscribers,
       count(now) FILTER (WHERE old IS NULL AND first < m) AS returned_subscribers,
       count(old) FILTER (WHERE now IS NULL) AS lost_subscribers
FROM (
  SELECT g.m, p.first, a.amount AS now, b.amount AS old
  FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m
        FROM (SELECT CAST(bill_month || '-01' AS TIMESTAMP) AS m FROM lines WHERE net_pay IS NOT NULL)) g
  CROSS JOIN (SELECT phone_no, min(CAST(bill_month || '-01' AS TIMESTAMP)) AS first
              FROM lines WHERE net_pay IS NOT NULL GROUP BY 1) p
  LEFT JOIN (SELECT phone_no, CAST(bill_month || '-01' AS TIMESTAMP) AS m, sum(net_pay) AS amount
             FROM lines WHERE net_pay IS NOT NULL GROUP BY 1, 2) a ON a.phone_no = p.phone_no AND a.m = g.m
  LEFT JOIN (SELECT phone_no, CAST(bill_month || '-01' AS TIMESTAMP) AS m, sum(net_pay) AS amount
             FROM lines WHERE net_pay IS NOT NULL GROUP BY 1, 2) b
    ON b.phone_no = p.phone_no AND b.m + INTERVAL 1 MONTH = g.m)
GROUP BY m
""")
BILLING_GAPS = _q(f"""
SELECT phone_no, strftime(min(m), '%Y-%m') AS first_month, strftime(max(m), '%Y-%m') AS last_month,
       count(DISTINCT m) AS months, count(DISTINCT record_id) AS orders
FROM (
  SELECT *, datediff('month', DATE '2000-01-01', m) - dense_rank() OVER (PARTITION BY phone_no ORDER BY m) AS run
  FROM (
    SELECT o.phone_no, o.record_id, CAST(g.m AS DATE) AS m
    FROM orders o, (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS m) g
    WHERE {num('o.cost')} > 0 AND o.offername <> '空包' AND o.mode_time = 'Y' AND o.offertype = '0'
      AND o.prodstatus = 'YY' AND {ts('o.effdate')} <= g.m
      AND {ts('o.expdate')} >= g.m + INTERVAL 1 MONTH - INTERVAL 1 DAY
      AND NOT EXISTS (SELECT 1 FROM bill_lines b
                      WHERE b.phone_no = o.phone_no AND b.bill_month = strftime(g.m, '%Y-%m'))))
GROUP BY phone_no, run
""")

# Orders that could be held at some time, whatever the date.
MAIN_ORDERS = f"""
, main_orders AS (
  SELECT phone_no, sm_name, offername, record_id, {ts('effdate')} AS eff, {ts('expdate')} AS exp, {ts('optdate')} AS opt
  FROM orders
  WHERE phone_no IS NOT NULL AND {num('cost')} > 0 AND offername IS NOT NULL AND offername <> '空包'
    AND mode_time = 'Y' AND offertype = '0' AND prodstatus = 'YY' AND {ts('effdate')} <= {ts('expdate')})
"""
VIEWING_BY_PRODUCT_HELD = _q(MAIN_ORDERS + f"""
, sessions AS (
  SELECT row_number() OVER () AS id, phone_no, {ts('origin_time')} AS start, {num('duration')} AS ms
  FROM views WHERE {ts('origin_time')} IS NOT NULL),
held AS (
  SELECT s.id, s.phone_no, s.ms, o.offername,
         row_number() OVER (PARTITION BY s.id ORDER BY o.opt DESC NULLS LAST, o.record_id DESC) AS rn
  FROM sessions s LEFT JOIN main_orders o ON s.phone_no = o.phone_no AND s.start BETWEEN o.eff AND o.exp)
SELECT offername, count(*) AS views, count(DISTINCT phone_no) AS viewers, sum(ms) / 3600000.0::DOUBLE AS hours
FROM held WHERE rn = 1 GROUP BY offername
""")
RENEWAL_OUTCOMES = _q(MAIN_ORDERS + f"""
, follow_ups AS (
  SELECT a.record_id, bool_or(b.offername = a.offername) AS same
  FROM main_orders a JOIN main_orders b ON a.phone_no = b.phone_no AND a.record_id <> b.record_id
    AND b.exp > a.exp AND b.eff <= a.exp + INTERVAL 30 DAY GROUP BY a.record_id)
SELECT strftime(exp, '%Y-%m') AS month, sm_name, count(*) AS ended, count(*) FILTER (WHERE same) AS renewed,
       count(*) FILTER (WHERE NOT same) AS moved, count(*) FILTER (WHERE same IS NULL) AS lapsed,
       (count(*) FILTER (WHERE same))::DOUBLE / count(*) AS renewed_share
FROM main_orders LEFT JOIN follow_ups USING (record_id)
WHERE exp + INTERVAL 30 DAY < CAST({AS_OF} AS TIMESTAMP) GROUP BY 1, 2
""")
SURVIVAL_BY_BRAND = _q(f"""
, versions AS (
  SELECT *, {ts('run_time')} AS seen, run_name IN ('主动暂停', '主动销户') AS gone FROM subscriber_versions
  WHERE {ORDINARY} AND sm_name IN {BRANDS} AND run_name IN {STATUSES}
    AND phone_no IS NOT NULL AND {ts('run_time')} < CAST({AS_OF} AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY phone_no, seen ORDER BY record_id DESC) = 1),
last_seen AS (
  SELECT phone_no, arg_max(sm_name, seen) AS brand, {{opened}} AS opened, coalesce(max(seen) FILTER (WHERE NOT gone), TIMESTAMP '0001-01-01') AS stayed
  FROM versions GROUP BY phone_no),
stays AS (
  SELECT brand, left_at IS NOT NULL AS gone, datediff('day', CAST(opened AS DATE), coalesce(CAST(left_at AS DATE), {AS_OF})) AS days
  FROM last_seen LEFT JOIN (SELECT v.phone_no, min(v.seen) AS left_at FROM versions v JOIN last_seen l USING (phone_no)
                            WHERE v.seen > l.stayed GROUP BY v.phone_no) USING (phone_no)),
days AS (SELECT brand, days, count(*) FILTER (WHERE gone) AS l FROM stays WHERE days >= 0 GROUP BY brand, days),
kept AS (
  SELECT d.brand, d.days, 1 - d.l::DOUBLE / (SELECT count(*) FROM stays s WHERE s.brand = d.brand AND s.days >= d.days) AS share
  FROM days d WHERE d.l > 0)
SELECT b.brand, CAST(y.year AS INTEGER) AS year,
       (SELECT count(*) FROM stays s WHERE s.brand = b.brand AND s.days >= 365.25 * y.year) AS at_risk,
       (SELECT count(*) FROM stays s WHERE s.brand = b.brand AND s.gone AND s.days BETWEEN 0 AND 365.25 * y.year) AS departures,
       coalesce((SELECT product(k.share) FROM kept k WHERE k.brand = b.brand AND k.days <= 365.25 * y.year), 1.0) AS survival
FROM (SELECT DISTINCT brand FROM stays) b, range(1, 100) y(year)
WHERE EXISTS (SELECT 1 FROM stays s WHERE s.brand = b.brand AND s.days >= 365.25 * y.year)
""".replace("{opened}", ts("(arg_max(struct_pack(o := open_time), seen)).o")))
UNUSUAL_BILLS = _q("""
, months AS (SELECT phone_no, bill_month, sum(net_pay) AS net FROM lines
             WHERE phone_no IS NOT NULL AND net_pay IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY phone_no ORDER BY net) AS i, count(*) OVER (PARTITION BY phone_no) AS n FROM months),
medians AS (SELECT phone_no, sum(CASE WHEN i = (n + 1) // 2 THEN net ELSE 0 END + CASE WHEN i = n // 2 + 1 THEN net ELSE 0 END) * 0.5 AS usual
            FROM ranked GROUP BY phone_no),
off AS (SELECT *, abs(net - usual) AS gap, row_number() OVER (PARTITION BY phone_no ORDER BY abs(net - usual)) AS j
        FROM ranked JOIN medians USING (phone_no)),
spreads AS (SELECT phone_no, sum(CASE WHEN j = (n + 1) // 2 THEN gap ELSE 0 END + CASE WHEN j = n // 2 + 1 THEN gap ELSE 0 END) * 0.5 AS spread
            FROM off GROUP BY phone_no)
SELECT phone_no, bill_month, net, usual, spread FROM off JOIN spreads USING (phone_no)
WHERE gap > 5 * spread AND gap > 0.2 * abs(usual)
""")
VIEWING_OUTLOOK = _q(f"""
, days AS (SELECT res_type, CAST({ts('origin_time')} AS DATE) AS d, sum({num('duration')}) / 3600000.0::DOUBLE AS h FROM views GROUP BY 1, 2),
series AS (
  SELECT r.res_type, t.t, ({AS_OF} + CAST(t.t AS INTEGER)) AS d, coalesce(days.h, 0.0) AS h
  FROM (SELECT DISTINCT res_type FROM days WHERE d >= {AS_OF} - 364 AND d < {AS_OF}) r CROSS JOIN range(-364, 0) t(t)
  LEFT JOIN days ON days.res_type IS NOT DISTINCT FROM r.res_type AND days.d = {AS_OF} + CAST(t.t AS INTEGER)),
centred AS (SELECT *, dayofweek(d) AS w, t - avg(t) OVER (PARTITION BY res_type, dayofweek(d)) AS ct,
                   h - avg(h) OVER (PARTITION BY res_type, dayofweek(d)) AS ch FROM series),
slopes AS (SELECT res_type, sum(ct * ch) / sum(ct * ct) AS slope FROM centred GROUP BY res_type),
errors AS (SELECT c.res_type, any_value(slope) AS slope, sqrt(sum((ch - slope * ct) ** 2) / (364 - 8)) AS s
           FROM centred c JOIN slopes l ON c.res_type IS NOT DISTINCT FROM l.res_type GROUP BY c.res_type),
fitted AS (
  SELECT e.res_type, {AS_OF} + CAST(f.t AS INTEGER) AS view_date, s,
         (SELECT avg(h) - e.slope * avg(t) FROM centred c WHERE c.res_type IS NOT DISTINCT FROM e.res_type
            AND c.w = dayofweek({AS_OF} + CAST(f.t AS INTEGER))) + e.slope * f.t AS x
  FROM errors e CROSS JOIN range(0, 28) f(t))
SELECT res_type, view_date, x AS expected_hours, x - 1.96 * s AS low_hours, x + 1.96 * s AS high_hours FROM fitted
""")

QUERIES: dict[str, str] = {
    "viewing_habits": VIEWING_HABITS,
    "peak_concurrent_views": PEAK_CONCURRENT_VIEWS,
    "revenue_bridge": REVENUE_BRIDGE,
    "billing_gaps": BILLING_GAPS,
    "avg_spend": AVG_SPEND,
    "avg_tv_spend": AVG_TV_SPEND,
    "avg_bb_spend": AVG_BB_SPEND,
    "avg_daily_hours": AVG_DAILY_HOURS,
    "net_pay_lines": NET_PAY_LINES,
    "subscriber_tenure": SUBSCRIBER_TENURE,
    "subscriber_fee_codes": SUBSCRIBER_FEE_CODES,
    "active_broadband_subscribers": ACTIVE_BROADBAND_SUBSCRIBERS,
    "valid_main_orders": VALID_MAIN_ORDERS,
    "service_line_spend": SERVICE_LINE_SPEND,
    "clean_subscribers": CLEAN_SUBSCRIBERS,
    "clean_status_changes": CLEAN_STATUS_CHANGES,
    "clean_bill_lines": CLEAN_BILL_LINES,
    "clean_product_orders": CLEAN_PRODUCT_ORDERS,
    "clean_view_records": CLEAN_VIEW_RECORDS,
    "cleaning_audit": CLEANING_AUDIT,
    "build_features": BUILD_FEATURES,
    "build_profile": BUILD_PROFILE,
    "content_label": CONTENT_LABEL,
    "tv_spend_label": TV_SPEND_LABEL,
    "bb_spend_label": BB_SPEND_LABEL,
    "brand_label": BRAND_LABEL,
    "tv_tenure_label": TV_TENURE_LABEL,
    "bb_tenure_label": BB_TENURE_LABEL,
    "retain_label": RETAIN_LABEL,
    "product_label": PRODUCT_LABEL,
    "lowest_fee_code": LOWEST_FEE_CODE,
    "latest_valid_order": LATEST_VALID_ORDER,
    "training_labels": TRAINING_LABELS,
    "split_train_test": SPLIT_TRAIN_TEST,
    "assemble_features": ASSEMBLE_FEATURES,
    "standardize_features": STANDARDIZE_FEATURES,
    "predict_fixed_model": PREDICT_FIXED_MODEL,
    "holdout_accuracy": HOLDOUT_ACCURACY,
    "holdout_auroc": HOLDOUT_AUROC,
    "holdout_auprc": HOLDOUT_AUPRC,
    "cleaning_rule_counts": CLEANING_RULE_COUNTS,
    "unparseable_values_report": UNPARSEABLE_VALUES_REPORT,
    "viewing_by_res_type": VIEWING_BY_RES_TYPE,
    "viewing_hour_of_day": VIEWING_HOUR_OF_DAY,
    "top_viewers": TOP_VIEWERS,
    "top_spenders": TOP_SPENDERS,
    "billed_months": BILLED_MONTHS,
    "tv_spend_band_counts": TV_SPEND_BAND_COUNTS,
    "profile_label_distribution": PROFILE_LABEL_DISTRIBUTION,
    "brand_status_counts": BRAND_STATUS_COUNTS,
    "monthly_billing_by_brand": MONTHLY_BILLING_BY_BRAND,
    "daily_viewing_hours": DAILY_VIEWING_HOURS,
    "status_change_monthly": STATUS_CHANGE_MONTHLY,
    "tenure_band_by_brand": TENURE_BAND_BY_BRAND,
    "content_spend_crosstab": CONTENT_SPEND_CROSSTAB,
    "top_products": TOP_PRODUCTS,
    "retain_by_brand": RETAIN_BY_BRAND,
    "status_transitions": STATUS_TRANSITIONS,
    "arrears_recovery_days": ARREARS_RECOVERY_DAYS,
    "churn_after_arrears": CHURN_AFTER_ARREARS,
    "arrears_repeat_rate": ARREARS_REPEAT_RATE,
    "monthly_arpu_by_service_line": MONTHLY_ARPU_BY_SERVICE_LINE,
    "retention_class_by_tenure_year": RETENTION_CLASS_BY_TENURE_YEAR,
    "viewing_by_product_held": VIEWING_BY_PRODUCT_HELD,
    "renewal_outcomes": RENEWAL_OUTCOMES,
    "survival_by_brand": SURVIVAL_BY_BRAND,
    "unusual_bills": UNUSUAL_BILLS,
    "viewing_outlook": VIEWING_OUTLOOK,
}

# Streaming and incremental jobs end in exactly the batch result of the same rules.
STREAM_EQUIVALENTS = {
    "stream_clean_view_records": "clean_view_records",
    "stream_viewing_hours": "avg_daily_hours",
    "stream_daily_viewers": "daily_viewing_hours",
    "stream_status_dedup": "clean_status_changes",
    "stream_bill_dedup": "clean_bill_lines",
    "incremental_subscriber_snapshot": "clean_subscribers",
    "incremental_profile_refresh": "build_profile",
}
QUERIES.update({name: QUERIES[batch] for name, batch in STREAM_EQUIVALENTS.items()})
