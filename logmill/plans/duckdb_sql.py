"""Independent DuckDB statements of what the jobs compute.

Each constant is a self-contained DuckDB query over the source tables,
registered as views under their table names.  They share no parser with the
Spark jobs -- log lines, URLs, addresses and JSON are taken apart with
DuckDB's own functions -- so agreement between the two is real evidence.
All times are UTC.  Jobs whose answer is an estimate or a stream position
(sketches, streams) have none.
"""

from __future__ import annotations

PREFIX = "http://www.learnhub.example/"

# ------------------------------------------------------------------ access logs

_INT = "'[+-]?[0-9]+'"

_RAW_FORMATTED = f"""
raw_tok AS (
  SELECT line_id, log_file, value, string_split(value, ' ') AS t FROM access_lines
),
raw_fmt AS (
  SELECT line_id, log_file, value, len(t) AS n_tok,
    coalesce(strftime(timezone('UTC', try_strptime(
        replace(replace(t[4] || ' ' || t[5], '[', ''), ']', ''), '%d/%b/%Y:%H:%M:%S %z')),
        '%Y-%m-%d %H:%M:%S'), '1970-01-01 00:00:00') AS time,
    replace(t[12], '"', '') AS url,
    t[10] AS traffic_text,
    t[1] AS ip
  FROM raw_tok
)"""


def _judged(src: str, name: str, extra: str = "") -> str:
    """CTE ``name``: rows of ``src`` with traffic, content and the first failing reason."""
    return f"""
{name}_c AS (
  SELECT *,
    CASE WHEN regexp_full_match(traffic_text, {_INT}) THEN TRY_CAST(traffic_text AS BIGINT) END AS traffic,
    starts_with(url, '{PREFIX}') AS on_site,
    string_split(regexp_replace(substr(url, {len(PREFIX) + 1}), '/+$', ''), '/') AS segs
  FROM {src}
),
{name} AS (
  SELECT *,
    CASE WHEN len(segs) < 2 THEN '' ELSE segs[1] END AS cms_type,
    CASE WHEN len(segs) < 2 THEN 0
         WHEN regexp_full_match(segs[2], {_INT}) THEN TRY_CAST(segs[2] AS BIGINT) END AS cms_id,
    CASE {extra}
         WHEN traffic_text IS NULL OR NOT regexp_full_match(traffic_text, {_INT})
              OR TRY_CAST(traffic_text AS BIGINT) IS NULL THEN 'bad_traffic'
         WHEN NOT coalesce(on_site, false) THEN 'foreign_url'
         WHEN len(segs) >= 2 AND (NOT regexp_full_match(segs[2], {_INT})
              OR TRY_CAST(segs[2] AS BIGINT) IS NULL) THEN 'bad_cms_id'
    END AS reason
  FROM {name}_c
)"""


_IP_NUM = """CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
       AND list_bool_and(list_transform(string_split({ip}, '.'), lambda x: TRY_CAST(x AS BIGINT) <= 255))
  THEN CAST(string_split({ip}, '.')[1] AS BIGINT) * 16777216 + CAST(string_split({ip}, '.')[2] AS BIGINT) * 65536
     + CAST(string_split({ip}, '.')[3] AS BIGINT) * 256 + CAST(string_split({ip}, '.')[4] AS BIGINT) END"""


def _ip_num(ip: str) -> str:
    return _IP_NUM.format(ip=ip)


RAW_JUDGED_CTES = (
    _RAW_FORMATTED + "," + _judged("raw_fmt", "raw_judged", "WHEN n_tok < 12 THEN 'too_few_fields'")
)

ACCESS_CTES = RAW_JUDGED_CTES + f""",
access_ip AS (
  SELECT *, {_ip_num('ip')} AS ipn FROM raw_judged WHERE reason IS NULL
),
access_placed AS (
  SELECT a.url, a.cms_type, a.cms_id, a.traffic, a.ip,
         coalesce(r.city, 'unknown') AS city,
         coalesce(r.province, 'unknown') AS province,
         coalesce(r.isp, 'unknown') AS isp,
         a.time, replace(substr(a.time, 1, 10), '-', '') AS day
  FROM access_ip a LEFT JOIN ip_ranges r ON a.ipn BETWEEN r.ip_start AND r.ip_end
),
access AS (
  SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM access_placed
),
videos AS (SELECT * FROM access WHERE cms_type = 'video')"""


def _with_access(body: str) -> str:
    return f"WITH {ACCESS_CTES}\n{body}"


FORMATTED_ACCESS_LOGS_SQL = f"""WITH {_RAW_FORMATTED}
SELECT time, url, traffic_text AS traffic, ip FROM raw_fmt WHERE n_tok >= 12"""

ACCESS_FACT_SQL = _with_access("SELECT * FROM access")

_TSV_FIELDS = """
tsv AS (
  SELECT value, log_file, string_split(value, chr(9)) AS f FROM access_tsv
),
tsv_fmt AS (
  SELECT value, len(f) AS n_f, f[1] AS time, f[2] AS url, f[3] AS traffic_text, f[4] AS ip FROM tsv
)"""

TSV_JUDGED_CTES = _TSV_FIELDS + "," + _judged(
    "tsv_fmt", "tsv_judged",
    "WHEN n_f < 4 THEN 'too_few_fields' WHEN length(time) < 10 THEN 'bad_time'",
)

CLEAN_ACCESS_SQL = f"""WITH {TSV_JUDGED_CTES}
SELECT a.url, a.cms_type, a.cms_id, a.traffic, a.ip, coalesce(r.city, 'unknown') AS city, a.time,
       replace(substr(a.time, 1, 10), '-', '') AS day
FROM (SELECT *, {_ip_num('ip')} AS ipn FROM tsv_judged WHERE reason IS NULL) a
LEFT JOIN ip_ranges r ON a.ipn BETWEEN r.ip_start AND r.ip_end"""

ACCESS_REJECTS_SQL = f"""WITH {TSV_JUDGED_CTES}
SELECT value, reason FROM tsv_judged WHERE reason IS NOT NULL"""

PARSED_ACCESS_TSV_SQL = f"""WITH {_TSV_FIELDS}
SELECT time, url,
       CASE WHEN regexp_full_match(traffic_text, {_INT}) THEN TRY_CAST(traffic_text AS BIGINT) END AS traffic,
       ip
FROM tsv_fmt"""

REDATED_ACCESS_SQL = f"""WITH {_TSV_FIELDS}
SELECT CASE WHEN len(string_split(time, ' ')) >= 2
            THEN '2024-03-10 ' || string_split(time, ' ')[2] END AS date,
       url,
       CASE WHEN regexp_full_match(traffic_text, {_INT}) THEN TRY_CAST(traffic_text AS BIGINT) END AS traffic,
       ip
FROM tsv_fmt WHERE n_f >= 4"""

ACCESS_CITY_SQL = f"""
SELECT l.line_id, l.ip, coalesce(r.city, 'unknown') AS city
FROM (SELECT line_id, split_part(value, ' ', 1) AS ip,
             {_ip_num("split_part(value, ' ', 1)")} AS ipn FROM access_lines) l
LEFT JOIN ip_ranges r ON l.ipn BETWEEN r.ip_start AND r.ip_end"""

IP_RANGE_PROBLEMS_SQL = """
SELECT a.ip_start, a.ip_end, a.city,
       CASE WHEN a.ip_start > a.ip_end THEN 'inverted' ELSE 'overlap' END AS problem,
       CASE WHEN a.ip_start > a.ip_end THEN NULL ELSE min(b.ip_start) END AS other_start
FROM ip_ranges a
LEFT JOIN ip_ranges b
  ON a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end AND b.ip_start <> a.ip_start
 AND b.ip_start <= a.ip_end AND b.ip_end >= a.ip_start
GROUP BY a.ip_start, a.ip_end, a.city
HAVING a.ip_start > a.ip_end OR count(b.ip_start) > 0"""

CONTENT_VIEWS_SQL = _with_access(
    "SELECT day, cms_id, count(*) AS times FROM videos GROUP BY day, cms_id")

CONTENT_TRAFFIC_SQL = _with_access(
    "SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM videos GROUP BY day, cms_id")

CITY_CONTENT_VIEWS_SQL = _with_access(
    "SELECT day, city, cms_id, count(*) AS times FROM videos GROUP BY day, city, cms_id")

_CITY_TOP_DAY = """
SELECT day, city, cms_id, times, CAST(rk AS INTEGER) AS times_rank FROM (
  SELECT day, city, cms_id, times,
         row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS rk
  FROM (SELECT day, city, cms_id, count(*) AS times FROM videos {where} GROUP BY day, city, cms_id)
) WHERE rk <= 3"""

CITY_TOP_CONTENT_SQL = _with_access(_CITY_TOP_DAY.format(where="WHERE day = '20240311'"))
CITY_TOP_EVERY_DAY_SQL = _with_access(_CITY_TOP_DAY.format(where=""))

CITY_TOP_ALL_DAYS_SQL = _with_access("""
SELECT day, city, cms_id, times, CAST(rk AS INTEGER) AS times_rank FROM (
  SELECT day, city, cms_id, times,
         row_number() OVER (PARTITION BY city ORDER BY times DESC, day, cms_id) AS rk
  FROM (SELECT day, city, cms_id, count(*) AS times FROM videos GROUP BY day, city, cms_id)
) WHERE rk <= 3""")

TOP_BY_VIEWS_SQL = _with_access("""
SELECT day, cms_id, count(*) AS times FROM videos WHERE day = '20240311'
GROUP BY day, cms_id ORDER BY times DESC, cms_id""")

TOP_BY_TRAFFIC_SQL = _with_access("""
SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM videos WHERE day = '20240311'
GROUP BY day, cms_id ORDER BY traffics DESC, cms_id""")

VIDEO_ROWS_SQL = _with_access("SELECT * FROM videos WHERE day = '20240311'")

EXPORTED_CITY_TOP_SQL = _with_access(
    "SELECT day, cms_id, city, times, times_rank FROM ("
    + _CITY_TOP_DAY.format(where="WHERE day = '20240311'") + ")")

DAILY_REPORTS_SQL = _with_access("""
SELECT 'views' AS report, day, CAST(NULL AS VARCHAR) AS city, cms_id, count(*) AS amount,
       CAST(NULL AS INTEGER) AS times_rank
FROM videos WHERE day = '20240311' GROUP BY day, cms_id
UNION ALL
SELECT 'traffic', day, NULL, cms_id, CAST(sum(traffic) AS BIGINT), NULL
FROM videos WHERE day = '20240311' GROUP BY day, cms_id
UNION ALL
SELECT 'city_top', day, city, cms_id, times, times_rank FROM ("""
    + _CITY_TOP_DAY.format(where="WHERE day = '20240311'") + ")")

ALL_DAYS_REPORTS_SQL = _with_access("""
SELECT 'views' AS report, day, CAST(NULL AS VARCHAR) AS city, cms_id, count(*) AS amount,
       CAST(NULL AS INTEGER) AS times_rank
FROM videos GROUP BY day, cms_id
UNION ALL
SELECT 'traffic', day, NULL, cms_id, CAST(sum(traffic) AS BIGINT), NULL
FROM videos GROUP BY day, cms_id
UNION ALL
SELECT 'city_top', day, city, cms_id, times, CAST(rk AS INTEGER) FROM (
  SELECT day, city, cms_id, times,
         row_number() OVER (PARTITION BY city ORDER BY times DESC, day, cms_id) AS rk
  FROM (SELECT day, city, cms_id, count(*) AS times FROM videos GROUP BY day, city, cms_id)
) WHERE rk <= 3""")

REPLACED_VIEWS_SQL = _with_access("""
, fresh AS (SELECT day, cms_id, count(*) AS times FROM videos GROUP BY day, cms_id)
SELECT day, cms_id, times FROM published_views WHERE day NOT IN (SELECT day FROM fresh)
UNION ALL
SELECT day, cms_id, times FROM fresh""")

CITY_DAILY_HITS_SQL = _with_access(
    "SELECT day, city, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic FROM access GROUP BY day, city")

CONTENT_TYPE_MIX_SQL = _with_access("""
SELECT day, cms_type, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(DISTINCT cms_id) AS items
FROM access GROUP BY day, cms_type""")

CITY_TOP_TRAFFIC_SQL = _with_access("""
SELECT day, city, cms_id, traffics, CAST(rk AS INTEGER) AS traffic_rank FROM (
  SELECT day, city, cms_id, traffics,
         row_number() OVER (PARTITION BY day, city ORDER BY traffics DESC, cms_id) AS rk
  FROM (SELECT day, city, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM videos
        GROUP BY day, city, cms_id)
) WHERE rk <= 3""")

HOURLY_HITS_SQL = _with_access("""
SELECT substr(time, 1, 13) AS hour, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(DISTINCT ip) AS ips
FROM access GROUP BY 1""")

WEEKLY_VIEWS_SQL = _with_access("""
SELECT epoch_ms(CAST(d - CAST(dayofweek(d) AS INTEGER) AS TIMESTAMP)) AS week_begin, cms_id,
       count(*) AS times
FROM (SELECT CAST(strptime(day, '%Y%m%d') AS DATE) AS d, cms_id FROM videos)
GROUP BY 1, 2""")

MONTHLY_CITY_TRAFFIC_SQL = _with_access("""
SELECT epoch_ms(CAST(date_trunc('month', CAST(strptime(day, '%Y%m%d') AS DATE)) AS TIMESTAMP)) AS month_begin,
       city, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic
FROM access GROUP BY 1, 2""")

REJECT_REASONS_DAILY_SQL = f"""WITH {RAW_JUDGED_CTES}
SELECT regexp_extract(log_file, 'access-([0-9]{{8}})', 1) AS file_day, reason, count(*) AS lines
FROM raw_judged WHERE reason IS NOT NULL GROUP BY 1, 2"""

UNKNOWN_CITY_SHARE_SQL = _with_access("""
SELECT day, count(*) AS rows, count(*) FILTER (WHERE city = 'unknown') AS unknown_rows,
       (count(*) FILTER (WHERE city = 'unknown'))::DOUBLE / count(*) AS share
FROM access GROUP BY day""")

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, count(DISTINCT log_file) AS files
FROM access_lines GROUP BY value HAVING count(*) >= 2"""

PROVINCE_DAILY_TRAFFIC_SQL = _with_access("""
SELECT day, province, isp, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic
FROM access_placed GROUP BY day, province, isp""")

TOP_CLIENT_ADDRESSES_SQL = _with_access("""
SELECT day, ip, city, hits, traffic, items, CAST(rk AS INTEGER) AS ip_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, ip) AS rk FROM (
    SELECT day, ip, city, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic,
           count(DISTINCT (cms_type, cms_id)) AS items
    FROM access GROUP BY day, ip, city)
) WHERE rk <= 10""")

# ------------------------------------------------------------------ app events


def _num(field: str, j: str = "j", cast: str = "BIGINT") -> str:
    """A JSON integer or quoted integer field as ``cast``; NULL otherwise."""
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type({j}, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({j}, {path}) AS {cast}) "
            f"WHEN json_type({j}, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string({j}, {path}), {_INT}) "
            f"THEN TRY_CAST(json_extract_string({j}, {path}) AS {cast}) END")


def _txt(field: str, j: str = "j") -> str:
    return f"json_extract_string({j}, '$.{field}')"


def _json_object(col: str) -> str:
    return (f"CASE WHEN json_valid({col}) AND json_type(CASE WHEN json_valid({col}) THEN {col}::JSON END) = 'OBJECT' "
            f"THEN {col}::JSON END")


_MSG = f"msg AS (SELECT *, {_json_object('value')} AS j FROM app_messages)"

LAUNCH_CTES = _MSG + f""",
launch_raw AS (
  SELECT *, {_num('startTimeInMs')} AS st FROM msg WHERE contains(value, 'appVersion') AND j IS NOT NULL
),
launches AS (
  SELECT record_id, ingest_ts, st AS start_time_in_ms,
         strftime(epoch_ms(st), '%Y-%m-%d') AS date,
         {_txt('city')} AS city, {_txt('userId')} AS user_id, {_txt('appId')} AS app_id,
         {_txt('appPlatform')} AS app_platform, {_txt('appVersion')} AS app_version,
         {_num('activeTimeInMs')} AS active_time_in_ms
  FROM launch_raw WHERE st IS NOT NULL
)"""

PAGE_CTES = _MSG + f""",
pages AS (
  SELECT record_id,
         strftime(epoch_ms(coalesce({_num('createTimeInMs')}, 0)), '%Y-%m-%d') AS date,
         {_txt('currentPage')} AS current_page, {_txt('nextPage')} AS next_page,
         coalesce({_num('stayDurationInSecs')}, 0) AS stay
  FROM msg WHERE j IS NOT NULL AND {_txt('type')} = '1'
)"""

ERROR_CTES = _MSG + f""",
errs AS (
  SELECT record_id, {_num('createTimeInMs')} AS ct, {_txt('appId')} AS app_id,
         {_txt('errorMajor')} AS error_major, {_txt('userId')} AS user_id
  FROM msg WHERE j IS NOT NULL AND {_txt('type')} = '2'
)"""

_KIND = f"""CASE WHEN {_txt('type')} = '0' THEN 'start_up_log' WHEN {_txt('type')} = '1' THEN 'page_visit_log'
     WHEN {_txt('type')} = '2' THEN 'error_log' ELSE 'unknown' END"""

LAUNCH_COUNTS_SQL = f"""WITH {LAUNCH_CTES}
SELECT date, city, date || '_' || coalesce(city, 'null') AS row_key, count(*) AS user_num
FROM launches GROUP BY date, city"""

MERGED_COUNTERS_SQL = f"""WITH {LAUNCH_CTES},
fresh AS (SELECT date || '_' || coalesce(city, 'null') AS row_key, count(*) AS n FROM launches GROUP BY 1)
SELECT coalesce(c.row_key, f.row_key) AS row_key,
       CAST(coalesce(c.user_num, 0) + coalesce(f.n, 0) AS BIGINT) AS user_num
FROM launch_counters c FULL OUTER JOIN fresh f ON c.row_key = f.row_key"""

LOOKED_UP_COUNTS_SQL = """
SELECT k.lookup_id, k.row_key, coalesce(c.user_num, 0) AS user_num
FROM counter_keys k LEFT JOIN launch_counters c ON k.row_key = c.row_key"""

ROUTED_EVENTS_SQL = f"""WITH {_MSG}
SELECT record_id, {_KIND} AS log_kind FROM msg WHERE value IS NOT NULL AND value <> ''"""

STARTUP_LINES_SQL = """
SELECT record_id, value FROM app_messages WHERE contains(value, 'appVersion')"""

VALID_EVENTS_SQL = f"""WITH {_MSG}
SELECT record_id, value FROM msg
WHERE (contains(value, 'appVersion') OR contains(value, 'currentPage') OR contains(value, 'errorMajor'))
  AND (NOT contains(value, 'appVersion')
       OR (j IS NOT NULL AND {_txt('userId')} IS NOT NULL AND {_txt('appId')} IS NOT NULL))"""

_UPLOAD = f"up AS (SELECT *, {_json_object('body')} AS j FROM upload_requests WHERE endpoint = '{{endpoint}}')"

STARTUP_UPLOADS_SQL = "WITH " + _UPLOAD.format(endpoint="/logs/startupLogs") + f"""
SELECT request_id, {_txt('userId')} AS user_id, {_txt('appId')} AS app_id,
       {_txt('appPlatform')} AS app_platform, {_txt('appVersion')} AS app_version,
       {_num('startTimeInMs')} AS start_time_in_ms, {_num('activeTimeInMs')} AS active_time_in_ms,
       {_txt('city')} AS city, coalesce({_num('type', cast='INTEGER')}, 0) AS type
FROM up WHERE j IS NOT NULL"""

PAGE_UPLOADS_SQL = "WITH " + _UPLOAD.format(endpoint="/logs/pageLogs") + f"""
SELECT request_id, {_txt('userId')} AS user_id, {_txt('appId')} AS app_id,
       {_txt('appPlatform')} AS app_platform, {_txt('currentPage')} AS current_page,
       {_txt('nextPage')} AS next_page,
       coalesce({_num('pageViewCntInSession', cast='INTEGER')}, 0) AS page_view_cnt_in_session,
       coalesce({_num('pageVisitIndex', cast='INTEGER')}, 0) AS page_visit_index,
       coalesce({_num('stayDurationInSecs')}, 0) AS stay_duration_in_secs,
       coalesce({_num('createTimeInMs')}, 0) AS create_time_in_ms,
       coalesce({_num('type', cast='INTEGER')}, 1) AS type
FROM up WHERE j IS NOT NULL"""

ERROR_UPLOADS_SQL = "WITH " + _UPLOAD.format(endpoint="/logs/errorLogs") + f"""
SELECT request_id, {_txt('userId')} AS user_id, {_txt('appId')} AS app_id,
       {_txt('appPlatform')} AS app_platform, {_txt('errorMajor')} AS error_major,
       {_txt('errorInDetail')} AS error_in_detail, {_num('createTimeInMs')} AS create_time_in_ms,
       coalesce({_num('type', cast='INTEGER')}, 2) AS type
FROM up WHERE j IS NOT NULL"""

UPLOAD_KIND_COUNTS_SQL = f"""
WITH r AS (
  SELECT *, strftime(timezone('UTC', received_ts), '%Y-%m-%d') AS day,
         row_number() OVER (PARTITION BY endpoint, body ORDER BY request_id) AS nth,
         {_json_object('body')} AS j
  FROM upload_requests
)
SELECT day, endpoint, count(*) AS requests, count(*) FILTER (WHERE j IS NULL) AS bad_bodies,
       count(*) FILTER (WHERE nth > 1) AS repeats
FROM r GROUP BY day, endpoint"""


def _period_ms(d: str, n: int) -> tuple[str, str, str]:
    day = f"epoch_ms(CAST({d} + INTERVAL ({n}) DAY AS TIMESTAMP))"
    week = f"epoch_ms(CAST({d} - CAST(dayofweek({d}) AS INTEGER) + INTERVAL ({7 * n}) DAY AS TIMESTAMP))"
    month = f"epoch_ms(CAST(date_trunc('month', {d}) + INTERVAL ({n}) MONTH AS TIMESTAMP))"
    return day, week, month


_d, _w, _m = _period_ms("CAST(timezone('UTC', ingest_ts) AS DATE)", 0)
MESSAGE_PERIOD_STARTS_SQL = f"""
SELECT record_id, {_d} AS day_begin, {_w} AS week_begin, {_m} AS month_begin FROM app_messages"""

_d, _w, _m = _period_ms("CAST(ts AS DATE)", 1)
ACCESS_PERIOD_STARTS_SQL = f"""
WITH t AS (
  SELECT split_part(value, chr(9), 1) AS time FROM access_tsv
), p AS (
  SELECT time, CASE WHEN regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                    THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM t
)
SELECT time, {_d} AS day_begin, {_w} AS week_begin, {_m} AS month_begin FROM p"""

_EVENT_MS = f"""ev AS (
  SELECT record_id, coalesce({_num('startTimeInMs')}, {_num('createTimeInMs')}) AS event_ms
  FROM msg WHERE j IS NOT NULL
)"""

EVENT_TIME_LABELS_SQL = f"""WITH {_MSG}, {_EVENT_MS}
SELECT record_id, event_ms, strftime(epoch_ms(event_ms), '%Y-%m-%d %H:%M') AS label
FROM ev WHERE event_ms IS NOT NULL"""

EVENT_WEEK_LABELS_SQL = f"""WITH {_MSG}, {_EVENT_MS}
SELECT record_id, event_ms,
       strftime(CAST(epoch_ms(event_ms) AS DATE) - CAST(dayofweek(CAST(epoch_ms(event_ms) AS DATE)) AS INTEGER),
                '%Y-%m-%d') AS week_label
FROM ev WHERE event_ms IS NOT NULL"""

WEEKLY_CITY_LAUNCHES_SQL = f"""WITH {LAUNCH_CTES}
SELECT epoch_ms(CAST(CAST(date AS DATE) - CAST(dayofweek(CAST(date AS DATE)) AS INTEGER) AS TIMESTAMP))
         AS week_begin,
       city, count(*) AS launches
FROM launches GROUP BY 1, 2"""

PAGE_FLOW_SQL = f"""WITH {PAGE_CTES}
SELECT date, current_page, next_page, count(*) AS visits FROM pages GROUP BY 1, 2, 3"""

PAGE_STAY_SQL = f"""WITH {PAGE_CTES}
SELECT current_page, count(*) AS visits, CAST(sum(stay) AS BIGINT) AS total_stay_secs,
       sum(stay)::DOUBLE / count(*) AS avg_stay_secs
FROM pages GROUP BY 1"""

ERROR_COUNTS_SQL = f"""WITH {ERROR_CTES}
SELECT strftime(epoch_ms(ct), '%Y-%m-%d') AS date, app_id, error_major, count(*) AS errors,
       count(DISTINCT user_id) AS users
FROM errs WHERE ct IS NOT NULL GROUP BY 1, 2, 3"""

LAUNCHES_BY_VERSION_SQL = f"""WITH {LAUNCH_CTES}
SELECT date, app_id, app_platform, app_version, count(*) AS launches FROM launches GROUP BY 1, 2, 3, 4"""

ACTIVE_TIME_SQL = f"""WITH {LAUNCH_CTES}
SELECT date, city, count(*) AS launches, CAST(sum(active_time_in_ms) AS BIGINT) AS active_ms
FROM launches GROUP BY 1, 2"""

ARCHIVE_MINUTES_SQL = f"""WITH {_MSG}
SELECT {_KIND} AS log_kind, strftime(timezone('UTC', ingest_ts), '%Y%m') AS ym,
       strftime(timezone('UTC', ingest_ts), '%d') AS day, strftime(timezone('UTC', ingest_ts), '%H%M') AS hm,
       count(*) AS messages
FROM msg WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2, 3, 4"""

LATE_LAUNCHES_SQL = f"""WITH {LAUNCH_CTES}
SELECT date, strftime(timezone('UTC', ingest_ts), '%Y-%m-%d') AS arrival_date, count(*) AS launches,
       max((epoch_us(ingest_ts) // 1000) - start_time_in_ms) AS max_delay_ms
FROM launches
WHERE strftime(timezone('UTC', ingest_ts), '%Y-%m-%d') > date
GROUP BY 1, 2"""

USER_DAILY_LAUNCHES_SQL = f"""WITH {LAUNCH_CTES}
SELECT date, user_id, count(*) AS launches,
       list_sort(coalesce(list(DISTINCT city) FILTER (WHERE city IS NOT NULL), [])) AS cities
FROM launches WHERE user_id IS NOT NULL GROUP BY 1, 2"""

LAUNCH_DAY_OVER_DAY_SQL = f"""WITH {LAUNCH_CTES},
c AS (SELECT CAST(date AS DATE) AS d, city, count(*) AS launches FROM launches GROUP BY 1, 2)
SELECT epoch_ms(CAST(a.d AS TIMESTAMP)) AS day_begin, a.city, a.launches,
       coalesce(b.launches, 0) AS prev_launches
FROM c a LEFT JOIN c b ON b.d = a.d - INTERVAL 1 DAY AND b.city IS NOT DISTINCT FROM a.city"""

LIVE_LAUNCH_TOTALS_SQL = f"""WITH {LAUNCH_CTES},
k AS (SELECT date, CASE WHEN city = 'null' THEN NULL ELSE city END AS city FROM launches)
SELECT date, city, date || '_' || coalesce(city, 'null') AS row_key, count(*) AS user_num
FROM k GROUP BY date, city"""

LIVE_ERROR_TOTALS_SQL = f"""WITH {ERROR_CTES}
SELECT strftime(epoch_ms(ct), '%Y-%m-%d') AS date, error_major, count(*) AS errors
FROM errs WHERE ct IS NOT NULL GROUP BY 1, 2"""

LIVE_PAGE_TOTALS_SQL = f"""WITH {PAGE_CTES}
SELECT date, current_page, count(*) AS visits, CAST(sum(stay) AS BIGINT) AS stay_secs
FROM pages GROUP BY 1, 2"""

ARCHIVED_MESSAGES_SQL = f"""WITH {_MSG}
SELECT value, {_KIND} AS log_kind, strftime(timezone('UTC', ingest_ts), '%Y%m') AS ym,
       strftime(timezone('UTC', ingest_ts), '%d') AS day, strftime(timezone('UTC', ingest_ts), '%H%M') AS hm
FROM msg WHERE value IS NOT NULL AND value <> ''"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {LAUNCH_CTES}
SELECT date, count(*) AS launches, count(DISTINCT user_id) AS users FROM launches GROUP BY date"""

ARCHIVE_BYTES_SQL = f"""WITH {_MSG}
SELECT {_KIND} AS log_kind, strftime(timezone('UTC', ingest_ts), '%Y-%m-%d') AS day,
       count(*) AS messages, CAST(sum(strlen(value)) AS BIGINT) AS bytes
FROM msg WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2"""

HOURLY_LAUNCHES_SQL = f"""WITH {LAUNCH_CTES}
SELECT CAST(hour(epoch_ms(start_time_in_ms)) AS INTEGER) AS hour, app_platform, count(*) AS launches
FROM launches GROUP BY 1, 2"""

# ------------------------------------------------------------------ users and site

_FIELDS = {
    "user_id": ("012", _txt("userId")), "app_id": ("012", _txt("appId")), "app_platform": ("012", _txt("appPlatform")),
    "app_version": ("0", _txt("appVersion")), "start_time_in_ms": ("0", _num("startTimeInMs")),
    "active_time_in_ms": ("0", _num("activeTimeInMs")), "city": ("0", _txt("city")),
    "current_page": ("1", _txt("currentPage")), "next_page": ("1", _txt("nextPage")),
    "page_view_cnt_in_session": ("1", f"coalesce({_num('pageViewCntInSession', cast='INTEGER')}, 0)"),
    "page_visit_index": ("1", f"coalesce({_num('pageVisitIndex', cast='INTEGER')}, 0)"),
    "stay_duration_in_secs": ("1", f"coalesce({_num('stayDurationInSecs')}, 0)"),
    "error_major": ("2", _txt("errorMajor")), "error_in_detail": ("2", _txt("errorInDetail")),
    "create_time_in_ms": ("12", f"coalesce({_num('createTimeInMs')}, CASE WHEN {_txt('type')} = '1' THEN 0 END)"),
}

EVENT_CTES = _MSG + f""",
events AS (
  SELECT min(record_id) AS record_id, CAST({_txt('type')} AS INTEGER) AS type,
         {", ".join(f"CASE WHEN contains('{kinds}', {_txt('type')}) THEN {value} END AS {name}" for name, (kinds, value) in _FIELDS.items())}
  FROM msg WHERE j IS NOT NULL AND {_txt('type')} IN ('0', '1', '2') GROUP BY value, j
)"""

EVENT_FACT_SQL = f"""WITH {EVENT_CTES}
SELECT *, strftime(epoch_ms(CASE WHEN type = 0 THEN start_time_in_ms ELSE create_time_in_ms END), '%Y-%m-%d') AS date
FROM events"""

PAGE_SESSIONS_SQL = f"""WITH {EVENT_CTES},
ordered AS (
  SELECT *, lag(page_visit_index) OVER w AS before FROM events WHERE type = 1 AND user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY create_time_in_ms, record_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN page_visit_index > before THEN 0 ELSE 1 END) OVER (
    PARTITION BY user_id ORDER BY create_time_in_ms, record_id ROWS UNBOUNDED PRECEDING) AS session_no FROM ordered
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(create_time_in_ms) AS start_time_in_ms, count(*) AS pages,
       CAST(sum(stay_duration_in_secs) AS BIGINT) AS stay_secs
FROM numbered GROUP BY user_id, session_no"""

LAUNCH_RETENTION_SQL = f"""WITH {LAUNCH_CTES},
days AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS d FROM launches WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(d) AS f FROM days GROUP BY user_id),
sizes AS (SELECT f, count(*) AS new_users FROM firsts GROUP BY f)
SELECT strftime(f, '%Y-%m-%d') AS first_date, CAST(d - f AS INTEGER) AS day_number, count(*) AS users, new_users,
       count(*) / new_users AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (f) GROUP BY f, d, new_users"""

WEEKLY_LIFECYCLE_SQL = f"""WITH {LAUNCH_CTES},
w AS (SELECT DISTINCT user_id, (start_time_in_ms // 86400000 + 4) // 7 AS n FROM launches WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(n) AS first_n FROM w GROUP BY user_id),
j AS (SELECT w.n, w.n = first_n AS fresh, b.n IS NOT NULL AS stayed
      FROM w JOIN f USING (user_id) LEFT JOIN w b ON b.user_id = w.user_id AND b.n = w.n - 1),
gone AS (SELECT a.n + 1 AS n, count(*) AS lost FROM w a ANTI JOIN w b ON b.user_id = a.user_id AND b.n = a.n + 1 GROUP BY 1)
SELECT (n * 7 - 4) * 86400000 AS week_begin, count(*) AS active_users, count(*) FILTER (fresh) AS new_users,
       count(*) FILTER (stayed) AS retained_users, count(*) FILTER (NOT fresh AND NOT stayed) AS returning_users,
       coalesce(any_value(lost), 0) AS lost_users
FROM j LEFT JOIN gone USING (n) GROUP BY n"""

ERRORS_BY_VERSION_SQL = f"""WITH {LAUNCH_CTES}{ERROR_CTES.removeprefix(_MSG)},
traced AS (
  SELECT e.record_id, e.app_id, e.user_id, max({{'t': l.start_time_in_ms, 'r': l.record_id, 'v': l.app_version}}).v AS app_version
  FROM errs e LEFT JOIN launches l ON l.user_id = e.user_id AND l.app_id = e.app_id AND l.start_time_in_ms <= e.ct
  WHERE e.ct IS NOT NULL GROUP BY e.record_id, e.app_id, e.user_id
),
both_kinds AS (
  SELECT app_id, app_version, NULL AS user_id, 1 AS l, 0 AS e FROM launches
  UNION ALL SELECT app_id, app_version, user_id, 0, 1 FROM traced
)
SELECT app_id, app_version, CAST(sum(l) AS BIGINT) AS launches, CAST(sum(e) AS BIGINT) AS errors,
       count(DISTINCT user_id) AS users, CASE WHEN sum(l) > 0 THEN sum(e) / sum(l) END AS errors_per_launch
FROM both_kinds GROUP BY app_id, app_version"""

SITE_FACT_SQL = f"""SELECT 'access_lines' AS source, * FROM ({ACCESS_FACT_SQL})
UNION ALL
SELECT 'access_tsv', url, cms_type, cms_id, traffic, ip, city, utc, replace(substr(utc, 1, 10), '-', '') FROM (
  SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  AND TRY_CAST(time AS TIMESTAMP) IS NOT NULL
            THEN strftime(TRY_CAST(time AS TIMESTAMP) - INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')
            ELSE '1970-01-01 00:00:00' END AS utc
  FROM ({CLEAN_ACCESS_SQL}))"""

SITE_VISITS_SQL = _with_access("""
, hits AS (SELECT *, epoch(CAST(time AS TIMESTAMP)) AS s FROM access WHERE time <> '1970-01-01 00:00:00'),
paused AS (SELECT *, s - lag(s) OVER (PARTITION BY ip ORDER BY s) AS pause FROM hits),
numbered AS (SELECT *, sum(CASE WHEN pause <= 1800 THEN 0 ELSE 1 END) OVER (
  PARTITION BY ip ORDER BY s RANGE UNBOUNDED PRECEDING) AS visit FROM paused)
SELECT ip, any_value(city) AS city, min(time) AS start_time, max(time) AS end_time, count(*) AS hits,
       CAST(sum(traffic) AS BIGINT) AS traffic,
       count(DISTINCT cms_type || '/' || cms_id) FILTER (cms_type <> '') AS items
FROM numbered GROUP BY ip, visit""")

AUDITED_VIEWS_SQL = _with_access("""
, now AS (SELECT day, cms_id, count(*) AS times FROM videos GROUP BY day, cms_id)
SELECT day, cms_id, coalesce(p.times, 0) AS published_times, coalesce(n.times, 0) AS current_times,
       coalesce(n.times, 0) - coalesce(p.times, 0) AS difference
FROM published_views p FULL JOIN now n USING (day, cms_id)
WHERE coalesce(n.times, 0) <> coalesce(p.times, 0)
  AND day IN (SELECT day FROM published_views) AND day IN (SELECT day FROM now)""")

CRASH_GROUPS_SQL = f"""WITH {_MSG},
e AS (
  SELECT record_id, {_txt('appId')} AS app_id, {_txt('userId')} AS user_id, {_num('createTimeInMs')} AS ct,
         list_filter(string_split(coalesce({_txt('errorInDetail')}, ''), chr(10)), lambda x: regexp_matches(x, '^[ \\t]*at ')) AS frames
  FROM msg WHERE j IS NOT NULL AND {_txt('type')} = '2'
),
t AS (SELECT *, array_to_string(list_transform(frames[1:5], lambda x: regexp_extract(x, '^[ \\t]*at ([^(]*)', 1)), chr(10)) AS trace FROM e)
SELECT app_id, coalesce(trace, '') AS trace, count(*) AS errors, count(DISTINCT user_id) AS users, min(ct) AS first_ms,
       max(ct) AS last_ms, arg_max(record_id, (ct, record_id)) AS last_record_id
FROM t WHERE ct IS NOT NULL GROUP BY 1, 2"""

TRENDING_CONTENT_SQL = _with_access("""
, v AS (SELECT strptime(day, '%Y%m%d')::DATE AS d, cms_id FROM videos WHERE time <> '1970-01-01 00:00:00'),
days AS (SELECT DISTINCT d FROM v WHERE d >= (SELECT min(d) FROM v) + 13),
r AS (
  SELECT days.d, cms_id, count(*) FILTER (WHERE v.d > days.d - 7) AS recent, count(*) FILTER (WHERE v.d <= days.d - 7) AS previous
  FROM days JOIN v ON v.d BETWEEN days.d - 13 AND days.d GROUP BY 1, 2
),
k AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY recent - previous DESC, cms_id) AS n FROM r WHERE recent > previous)
SELECT strftime(d, '%Y%m%d') AS day, cms_id, recent, previous, recent - previous AS rise, n AS rise_rank FROM k WHERE n <= 10""")

USER_PROFILES_SQL = f"""WITH e AS ({EVENT_FACT_SQL}),
t AS (SELECT *, nullif(CASE WHEN type = 0 THEN start_time_in_ms ELSE create_time_in_ms END, 0) AS time FROM e WHERE user_id IS NOT NULL),
c AS (
  SELECT user_id, city, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) AS n
  FROM t WHERE type = 0 AND city IS NOT NULL GROUP BY 1, 2
),
v AS (
  SELECT user_id, app_version, row_number() OVER (PARTITION BY user_id ORDER BY start_time_in_ms DESC, record_id DESC) AS n
  FROM t WHERE type = 0 AND start_time_in_ms IS NOT NULL
)
SELECT t.user_id, min(time) AS first_ms, max(time) AS last_ms, count(*) FILTER (WHERE type = 0) AS launches,
       count(*) FILTER (WHERE type = 1) AS page_visits, count(*) FILTER (WHERE type = 2) AS errors,
       CAST(coalesce(sum(active_time_in_ms), 0) AS BIGINT) AS active_ms, any_value(v.app_version) AS app_version, any_value(c.city) AS city
FROM t LEFT JOIN c ON c.user_id = t.user_id AND c.n = 1 LEFT JOIN v ON v.user_id = t.user_id AND v.n = 1 GROUP BY 1"""


# Query name -> DuckDB statement of its result.
ORACLES = {
    "format_access_logs": FORMATTED_ACCESS_LOGS_SQL,
    "build_access_fact": ACCESS_FACT_SQL,
    "clean_access_logs": CLEAN_ACCESS_SQL,
    "access_rejects": ACCESS_REJECTS_SQL,
    "parse_access_tsv": PARSED_ACCESS_TSV_SQL,
    "redate_access_logs": REDATED_ACCESS_SQL,
    "access_city_lookup": ACCESS_CITY_SQL,
    "ip_range_overlaps": IP_RANGE_PROBLEMS_SQL,
    "publish_daily_reports": DAILY_REPORTS_SQL,
    "publish_all_days_reports": ALL_DAYS_REPORTS_SQL,
    "replace_report_days": REPLACED_VIEWS_SQL,
    "video_access_rows": VIDEO_ROWS_SQL,
    "content_views": CONTENT_VIEWS_SQL,
    "content_traffic": CONTENT_TRAFFIC_SQL,
    "city_content_views": CITY_CONTENT_VIEWS_SQL,
    "city_top_content": CITY_TOP_CONTENT_SQL,
    "city_top_content_all_days": CITY_TOP_ALL_DAYS_SQL,
    "city_top_content_every_day": CITY_TOP_EVERY_DAY_SQL,
    "top_content_by_views": TOP_BY_VIEWS_SQL,
    "top_content_by_traffic": TOP_BY_TRAFFIC_SQL,
    "sql_content_reports": CITY_TOP_CONTENT_SQL,
    "sql_views_report": TOP_BY_VIEWS_SQL,
    "sql_traffic_report": TOP_BY_TRAFFIC_SQL,
    "export_city_top_to_database": EXPORTED_CITY_TOP_SQL,
    "city_daily_hits": CITY_DAILY_HITS_SQL,
    "content_type_mix": CONTENT_TYPE_MIX_SQL,
    "city_top_traffic": CITY_TOP_TRAFFIC_SQL,
    "hourly_hits": HOURLY_HITS_SQL,
    "weekly_content_views": WEEKLY_VIEWS_SQL,
    "monthly_city_traffic": MONTHLY_CITY_TRAFFIC_SQL,
    "reject_reasons_daily": REJECT_REASONS_DAILY_SQL,
    "unknown_city_share": UNKNOWN_CITY_SHARE_SQL,
    "duplicate_access_lines": DUPLICATE_LINES_SQL,
    "province_daily_traffic": PROVINCE_DAILY_TRAFFIC_SQL,
    "top_client_addresses": TOP_CLIENT_ADDRESSES_SQL,
    "city_launch_counts": LAUNCH_COUNTS_SQL,
    "merge_launch_counters": MERGED_COUNTERS_SQL,
    "lookup_launch_counts": LOOKED_UP_COUNTS_SQL,
    "route_app_events": ROUTED_EVENTS_SQL,
    "startup_lines": STARTUP_LINES_SQL,
    "filter_valid_events": VALID_EVENTS_SQL,
    "parse_startup_uploads": STARTUP_UPLOADS_SQL,
    "parse_page_uploads": PAGE_UPLOADS_SQL,
    "parse_error_uploads": ERROR_UPLOADS_SQL,
    "upload_kind_counts": UPLOAD_KIND_COUNTS_SQL,
    "message_period_starts": MESSAGE_PERIOD_STARTS_SQL,
    "access_period_starts": ACCESS_PERIOD_STARTS_SQL,
    "event_time_labels": EVENT_TIME_LABELS_SQL,
    "event_week_labels": EVENT_WEEK_LABELS_SQL,
    "sql_calendar_rollup": WEEKLY_CITY_LAUNCHES_SQL,
    "page_flow_counts": PAGE_FLOW_SQL,
    "page_stay_by_page": PAGE_STAY_SQL,
    "error_counts_by_major": ERROR_COUNTS_SQL,
    "launches_by_app_version": LAUNCHES_BY_VERSION_SQL,
    "active_time_by_city": ACTIVE_TIME_SQL,
    "archive_minute_counts": ARCHIVE_MINUTES_SQL,
    "late_launch_events": LATE_LAUNCHES_SQL,
    "user_daily_launches": USER_DAILY_LAUNCHES_SQL,
    "launch_day_over_day": LAUNCH_DAY_OVER_DAY_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "archive_bytes_by_kind": ARCHIVE_BYTES_SQL,
    "hourly_launches": HOURLY_LAUNCHES_SQL,
    "build_event_fact": EVENT_FACT_SQL,
    "page_sessions": PAGE_SESSIONS_SQL,
    "launch_retention": LAUNCH_RETENTION_SQL,
    "weekly_user_lifecycle": WEEKLY_LIFECYCLE_SQL,
    "errors_by_app_version": ERRORS_BY_VERSION_SQL,
    "build_site_fact": SITE_FACT_SQL,
    "site_visits": SITE_VISITS_SQL,
    "audit_published_views": AUDITED_VIEWS_SQL,
    "crash_groups": CRASH_GROUPS_SQL,
    "trending_content": TRENDING_CONTENT_SQL,
}
