"""The jobs' results stated in DuckDB SQL, to check the Spark plans against.

Each constant computes, over views named after the tables (``log_lines``,
``interval_count_lines``), the same rows as the job of the same name in
:mod:`logweave.jobs`. DuckDB's RE2 dialect differs from Java's: RE2's ``.``
accepts ``\\r``, U+0085, U+2028 and U+2029 and its ``\\s`` lacks ``\\x0B``, so the
whole-line layout test spells Java's classes out. Message and time groups can
hold no line terminator, so message patterns need no such rewrite.
"""

from __future__ import annotations

# Java's "." (anything but a line terminator) and "\s" (ASCII white space), as RE2 classes.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_WS = r"[ \t\n\x0B\f\r]"

# The log layout with Java's classes spelled out for RE2.
LOG_RE2 = (
    f"({_DOT}+){_WS}\\[({_DOT}+)\\]{_WS}+(WARN|ERROR|DEBUG|INFO){_WS}+({_DOT}+){_WS}+-{_WS}+({_DOT}+){_WS}*"
)
MESSAGE_RE2 = r"(.*)([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}(.*)"
COUNTS_RE2 = r"([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)"

_CLOCK = r"^[ \t]*([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)"


def _time_ms(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({col}, '{_CLOCK}', {i}) AS BIGINT)" for i in (1, 2, 3, 4)]
    return (
        f"CASE WHEN regexp_matches({col}, '{_CLOCK}') THEN "
        f"(({parts[0]} * 60 + {parts[1]}) * 60 + {parts[2]}) * 1000 + {parts[3]} END"
    )


def _label(ms: str) -> str:
    return f"printf('%02d:%02d:%02d', ({ms}) // 3600000, (({ms}) // 60000) % 60, (({ms}) // 1000) % 60)"


def _bucket(time_ms: str, width_s: int) -> str:
    w = width_s * 1000
    return f"((({time_ms}) - (({time_ms}) % {w})) % 86400000)"


def _interval(bucket: str, width_s: int) -> str:
    return f"{_label(bucket)} || '-' || {_label(f'(({bucket}) + {width_s * 1000}) % 86400000')}"


# Visible input lines, one per line_id, final CR removed; then well-formed records.
_BASE = f"""
WITH input AS (
  SELECT DISTINCT line_id,
         regexp_extract(file_path, '^([\\s\\S]*)/', 1) AS folder,
         regexp_extract(file_path, '[^/]*$', 0) AS file_name,
         byte_offset, ingest_ts,
         regexp_replace(line, '\\r\\z', '') AS line
  FROM log_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$', 0), '_')
          OR starts_with(regexp_extract(file_path, '[^/]*$', 0), '.'))
),
records AS (
  SELECT line_id, folder, byte_offset, ingest_ts, line,
         regexp_extract(line, '^{LOG_RE2}$', 1) AS time_text,
         regexp_extract(line, '^{LOG_RE2}$', 2) AS thread,
         regexp_extract(line, '^{LOG_RE2}$', 3) AS level,
         regexp_extract(line, '^{LOG_RE2}$', 4) AS logger,
         regexp_extract(line, '^{LOG_RE2}$', 5) AS message
  FROM input
  WHERE regexp_full_match(line, '{LOG_RE2}')
),
timed AS (
  SELECT *, {_time_ms('time_text')} AS time_ms,
         regexp_full_match(message, '{MESSAGE_RE2}') AS matches,
         CAST(length(line) AS BIGINT) AS line_length,
         CAST(length(message) AS BIGINT) AS message_length
  FROM records
)
"""

LOG_TEXT_SCAN_SQL = _BASE + "SELECT line_id, folder, file_name, byte_offset, line FROM input"

WELLFORMED_LINE_FILTER_SQL = _BASE + "SELECT line_id, line FROM records"

MALFORMED_LINE_QUARANTINE_SQL = (
    _BASE + f"SELECT line_id, folder, byte_offset, line FROM input WHERE NOT regexp_full_match(line, '{LOG_RE2}')"
)

LOG_RECORD_PARSE_SQL = _BASE + "SELECT line_id, line, time_text, thread, level, logger, message FROM records"

MESSAGE_PATTERN_FILTER_SQL = _BASE + "SELECT line_id, level, message FROM timed WHERE matches"

TIME_RANGE_FILTER_SQL = (
    _BASE + "SELECT line_id, level, time_ms FROM timed WHERE time_ms BETWEEN 84035679 AND 84823717"
)

LEVEL_FILTER_SQL = _BASE + "SELECT line_id, level, message FROM timed WHERE level = 'ERROR'"

LOG_TIME_OF_DAY_SQL = _BASE + "SELECT line_id, time_text, time_ms FROM timed"

LOG_TIME_OFFSET_SQL = _BASE + "SELECT line_id, time_ms - 47154942 AS offset_ms FROM timed"

LOG_INTERVAL_ASSIGN_SQL = (
    _BASE
    + f"""SELECT line_id, time_ms, {_bucket('time_ms', 60)} AS bucket_ms,
       {_interval(_bucket('time_ms', 60), 60)} AS time_interval
FROM timed WHERE time_ms IS NOT NULL"""
)

LOG_LENGTHS_SQL = _BASE + "SELECT line_id, level, line_length, message_length FROM timed"

BAD_TIME_RECORDS_SQL = _BASE + "SELECT line_id, folder, time_text, level FROM timed WHERE time_ms IS NULL"

REDELIVERED_LINE_DEDUP_SQL = "SELECT DISTINCT line_id, host, file_path, byte_offset, ingest_ts, line FROM log_lines"

LEVEL_COUNTS_SQL = _BASE + "SELECT level, COUNT(*) AS message_count FROM records GROUP BY level"

LEVEL_COUNTS_IN_RANGE_SQL = (
    _BASE
    + """SELECT level, COUNT(*) AS message_count FROM timed
WHERE matches AND time_ms BETWEEN 84035679 AND 84823717 GROUP BY level"""
)

_ERROR_BUCKETS = f"""
, buckets AS (
  SELECT {_bucket('time_ms', 60)} AS bucket_ms, COUNT(*) AS message_count
  FROM timed WHERE level = 'ERROR' AND matches AND time_ms IS NOT NULL
  GROUP BY 1
)
"""

ERROR_INTERVAL_COUNTS_SQL = (
    _BASE + _ERROR_BUCKETS + f"SELECT bucket_ms, {_interval('bucket_ms', 60)} AS time_interval, message_count FROM buckets"
)

ERROR_INTERVAL_RANKING_SQL = (
    _BASE
    + _ERROR_BUCKETS
    + f""", labelled AS (SELECT {_interval('bucket_ms', 60)} AS time_interval, message_count FROM buckets)
SELECT time_interval, message_count,
       row_number() OVER (ORDER BY message_count DESC, time_interval DESC) AS position
FROM labelled"""
)

ERROR_INTERVAL_RANKING_STAGED_SQL = ERROR_INTERVAL_RANKING_SQL

_LONGEST = """SELECT level, line_length FROM (
  SELECT level, line_length,
         row_number() OVER (PARTITION BY level ORDER BY message_length DESC, line_length DESC) AS rn
  FROM timed {where}
) WHERE rn = 1"""

LONGEST_MESSAGE_LINE_SQL = _BASE + _LONGEST.format(where="")

LONGEST_MATCHING_MESSAGE_LINE_SQL = _BASE + _LONGEST.format(where="WHERE matches")

REPORT_TEXT_SINK_SQL = (
    _BASE
    + """SELECT row_number() OVER (ORDER BY level) AS position, level || ':' || COUNT(*) AS report_line
FROM records GROUP BY level"""
)

LEVEL_INTERVAL_COUNTS_SQL = (
    _BASE
    + f"""SELECT level, {_interval(_bucket('time_ms', 60), 60)} AS time_interval, COUNT(*) AS message_count
FROM timed WHERE time_ms IS NOT NULL GROUP BY 1, 2"""
)

LEVEL_COUNTS_PER_FOLDER_SQL = (
    _BASE + "SELECT folder, level, COUNT(*) AS message_count FROM records GROUP BY folder, level"
)

ERROR_INTERVAL_RANKING_PER_FOLDER_SQL = (
    _BASE
    + f""", per_folder AS (
  SELECT folder, {_interval(_bucket('time_ms', 60), 60)} AS time_interval, COUNT(*) AS message_count
  FROM timed WHERE level = 'ERROR' AND matches AND time_ms IS NOT NULL GROUP BY 1, 2
)
SELECT folder, time_interval, message_count,
       row_number() OVER (PARTITION BY folder ORDER BY message_count DESC, time_interval DESC) AS position
FROM per_folder"""
)

MATCHING_SHARE_BY_LEVEL_SQL = (
    _BASE
    + """SELECT level, COUNT(*) AS record_count, COUNT(*) FILTER (WHERE matches) AS matching_count,
       CAST(COUNT(*) FILTER (WHERE matches) AS DOUBLE) / COUNT(*) AS matching_share
FROM timed GROUP BY level"""
)

ERROR_INTERVAL_COUNTS_MULTI_WIDTH_SQL = (
    _BASE
    + """, widths AS (SELECT unnest([7, 20, 60, 300, 3600]) AS w)
, bucketed AS (
  SELECT w, ((time_ms - time_ms % (w * 1000)) % 86400000) AS b
  FROM timed, widths WHERE level = 'ERROR' AND matches AND time_ms IS NOT NULL
)
SELECT CAST(w AS INTEGER) AS interval_seconds,
       printf('%02d:%02d:%02d', b // 3600000, (b // 60000) % 60, (b // 1000) % 60) || '-' ||
       printf('%02d:%02d:%02d', ((b + w * 1000) % 86400000) // 3600000,
              (((b + w * 1000) % 86400000) // 60000) % 60, (((b + w * 1000) % 86400000) // 1000) % 60)
         AS time_interval,
       COUNT(*) AS message_count
FROM bucketed GROUP BY w, b"""
)

FOLDER_PARSE_QUALITY_SQL = (
    _BASE
    + """SELECT i.folder, COUNT(*) AS input_lines, COUNT(t.line_id) AS records,
       COUNT(*) - COUNT(t.line_id) AS malformed_lines,
       COUNT(*) FILTER (WHERE t.line_id IS NOT NULL AND t.time_ms IS NULL) AS unreadable_time_records
FROM input i LEFT JOIN timed t ON i.line_id = t.line_id GROUP BY i.folder"""
)

LOG_RECORDS_TABLE_LOAD_SQL = (
    _BASE
    + """SELECT line_id, folder, byte_offset, ingest_ts, time_text, time_ms, thread, level, logger, message,
       line_length, message_length FROM timed"""
)

ALL_TASK_REPORTS_SQL = (
    _BASE
    + _ERROR_BUCKETS
    + f"""
, t1 AS (SELECT level AS k, COUNT(*) AS v FROM timed
         WHERE matches AND time_ms BETWEEN 84035679 AND 84823717 GROUP BY level)
, t2 AS (SELECT {_interval('bucket_ms', 60)} AS k, message_count AS v FROM buckets)
, t3 AS (SELECT level AS k, COUNT(*) AS v FROM records GROUP BY level)
, t4 AS ({_LONGEST.format(where="")})
SELECT 1 AS task_no, row_number() OVER (ORDER BY k) AS position, k AS report_key, v AS report_value FROM t1
UNION ALL
SELECT 2, row_number() OVER (ORDER BY v DESC, k DESC), k, v FROM t2
UNION ALL
SELECT 3, row_number() OVER (ORDER BY k), k, v FROM t3
UNION ALL
SELECT 4, row_number() OVER (ORDER BY level), level, line_length FROM t4"""
)

_STORED = f"""
WITH stored AS (
  SELECT run_id, file_path, line FROM interval_count_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$', 0), '_')
          OR starts_with(regexp_extract(file_path, '[^/]*$', 0), '.'))
), valid AS (
  SELECT run_id, file_path,
         regexp_extract(line, '^{COUNTS_RE2}$', 1) AS time_interval,
         TRY_CAST(regexp_extract(line, '^{COUNTS_RE2}$', 2) AS BIGINT) AS message_count
  FROM stored WHERE regexp_full_match(line, '{COUNTS_RE2}')
)
"""

INTERVAL_COUNTS_SCAN_SQL = (
    _STORED + "SELECT run_id, file_path, time_interval, message_count FROM valid WHERE message_count IS NOT NULL"
)

INTERVAL_COUNTS_DISTINCT_SQL = (
    _STORED + "SELECT DISTINCT run_id, time_interval, message_count FROM valid WHERE message_count IS NOT NULL"
)

STORED_INTERVAL_RANKING_SQL = (
    _STORED
    + """, pairs AS (SELECT DISTINCT run_id, time_interval, message_count FROM valid WHERE message_count IS NOT NULL)
SELECT run_id, time_interval, message_count,
       row_number() OVER (PARTITION BY run_id ORDER BY message_count DESC, time_interval DESC) AS position
FROM pairs"""
)

ERROR_INTERVAL_COUNTS_STREAM_SQL = (
    _BASE + _ERROR_BUCKETS + f"SELECT {_interval('bucket_ms', 60)} AS time_interval, message_count FROM buckets"
)

_REQUESTS = f"""
, req AS (
  SELECT request_id, task_no, host,
         COALESCE(range_start, '23:20:35.679') AS range_start,
         COALESCE(range_end, '23:33:43.717') AS range_end,
         COALESCE(interval_seconds, 60) AS w,
         COALESCE(level, 'ERROR') AS want_level,
         COALESCE(message_pattern, '{MESSAGE_RE2}') AS pattern,
         COALESCE(sep, ',') AS sep,
         COALESCE(on_bad_time, 'fail') AS on_bad_time
  FROM report_requests
  WHERE task_no IN (1, 3, 4) OR (task_no = 2 AND COALESCE(interval_seconds, 60) BETWEEN 1 AND 86400)
), req_ms AS (
  SELECT *, {_time_ms('range_start')} AS start_ms, {_time_ms('range_end')} AS end_ms FROM req
), sel AS (
  SELECT r.*, t.level, t.time_ms, t.message, t.line_length, t.message_length
  FROM req_ms r JOIN timed t ON r.host IS NULL OR t.folder = r.host
), t1 AS (
  SELECT request_id, sep, on_bad_time, level AS k,
         COUNT(*) FILTER (WHERE time_ms BETWEEN start_ms AND end_ms) AS v,
         SUM(COUNT(*) FILTER (WHERE time_ms IS NULL)) OVER (PARTITION BY request_id) AS bad
  FROM sel WHERE task_no = 1 AND regexp_full_match(message, pattern)
  GROUP BY request_id, sep, on_bad_time, level
), t2 AS (
  SELECT request_id, sep, on_bad_time, w,
         CASE WHEN time_ms IS NULL THEN NULL ELSE ((time_ms - time_ms % (w * 1000)) % 86400000) END AS b,
         COUNT(*) AS v
  FROM sel WHERE task_no = 2 AND level = want_level AND regexp_full_match(message, pattern)
  GROUP BY ALL
), t2b AS (
  SELECT *, SUM(CASE WHEN b IS NULL THEN v ELSE 0 END) OVER (PARTITION BY request_id) AS bad FROM t2
), t2l AS (
  SELECT request_id, sep, v,
         printf('%02d:%02d:%02d', b // 3600000, (b // 60000) % 60, (b // 1000) % 60) || '-' ||
         printf('%02d:%02d:%02d', ((b + w * 1000) % 86400000) // 3600000,
                (((b + w * 1000) % 86400000) // 60000) % 60, (((b + w * 1000) % 86400000) // 1000) % 60) AS k
  FROM t2b WHERE b IS NOT NULL AND NOT (on_bad_time = 'fail' AND bad > 0)
), t3 AS (
  SELECT request_id, sep, level AS k, COUNT(*) AS v FROM sel WHERE task_no = 3 GROUP BY ALL
), t4 AS (
  SELECT request_id, sep, level AS k, line_length AS v FROM (
    SELECT request_id, sep, level, line_length,
           row_number() OVER (PARTITION BY request_id, level ORDER BY message_length DESC, line_length DESC) AS rn
    FROM sel WHERE task_no = 4
  ) WHERE rn = 1
), lines AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY k) AS position, k, v, sep
  FROM t1 WHERE v > 0 AND NOT (on_bad_time = 'fail' AND bad > 0)
  UNION ALL
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY v DESC, k DESC), k, v, sep FROM t2l
  UNION ALL
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY k), k, v, sep FROM t3
  UNION ALL
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY k), k, v, sep FROM t4
)
"""

REQUESTED_REPORTS_SQL = (
    _BASE
    + _REQUESTS
    + """SELECT CAST(request_id AS BIGINT) AS request_id, CAST(position AS BIGINT) AS position,
       k AS report_key, CAST(v AS BIGINT) AS report_value, k || sep || CAST(v AS VARCHAR) AS report_line
FROM lines"""
)

MALFORMED_LINE_REASONS_SQL = (
    _BASE
    + f""", bad AS (
  SELECT line_id, folder, CASE
    WHEN regexp_full_match(line, '{_WS}*') THEN 'blank'
    WHEN regexp_matches(line, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]') THEN 'line_terminator'
    WHEN regexp_matches(line, '^(?:{_WS}+at{_WS}|Caused by:|{_WS}*\\.\\.\\.{_WS}[0-9]+{_WS}more)') THEN 'stack_trace'
    WHEN NOT regexp_matches(line, '{_WS}-{_WS}') THEN 'no_separator'
    WHEN regexp_matches(line, '^[^ \\t\\n\\x0B\\f\\r]+{_WS}\\[[^\\]]*\\]{_WS}+')
         AND NOT regexp_matches(line, '^[^ \\t\\n\\x0B\\f\\r]+{_WS}\\[[^\\]]*\\]{_WS}+(?:WARN|ERROR|DEBUG|INFO){_WS}')
      THEN 'unknown_level'
    WHEN regexp_matches(line, '^[^ \\t\\n\\x0B\\f\\r]+{_WS}\\[[^\\]]*\\]{_WS}+(?:WARN|ERROR|DEBUG|INFO){_WS}+-{_WS}')
      THEN 'no_logger'
    ELSE 'other' END AS reason
  FROM input WHERE NOT regexp_full_match(line, '{LOG_RE2}')
)
SELECT folder, reason, COUNT(*) AS line_count FROM bad GROUP BY folder, reason"""
)

ERROR_BURSTS_SQL = (
    _BASE
    + f""", per_folder AS (
  SELECT folder, {_interval(_bucket('time_ms', 60), 60)} AS time_interval, COUNT(*) AS message_count
  FROM timed WHERE level = 'ERROR' AND matches AND time_ms IS NOT NULL GROUP BY 1, 2
), medians AS (
  SELECT folder, CAST(quantile_cont(message_count, 0.5) AS DOUBLE) AS folder_median FROM per_folder GROUP BY folder
)
SELECT p.folder, p.time_interval, p.message_count, m.folder_median,
       p.message_count / m.folder_median AS ratio
FROM per_folder p JOIN medians m USING (folder)
WHERE p.message_count >= 3 AND p.message_count >= 3.0 * m.folder_median"""
)

LEVEL_COUNTS_FROM_RECORDS_SQL = LEVEL_COUNTS_SQL

_FILE_DATE = """TRY_CAST(list_filter(string_split(file_name, '.'),
  lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x AS DATE) IS NOT NULL)[1] AS DATE)"""

# Records with the date in their file's name and, where there is one, the time they were written.
_DATED = f"""
, dated AS (
  SELECT t.*, {_FILE_DATE} AS file_date, CAST({_FILE_DATE} AS TIMESTAMP) + to_milliseconds(time_ms) AS written
  FROM timed t JOIN (SELECT line_id, file_name FROM input) USING (line_id)
)
"""

LATE_LINE_REPORT_SQL = (
    _BASE
    + _DATED
    + """SELECT folder, COUNT(written) AS timed_lines,
       COUNT(*) FILTER (WHERE input.ingest_ts > written + INTERVAL 1 HOUR) AS late_lines
FROM input LEFT JOIN (SELECT line_id, written FROM dated) USING (line_id) GROUP BY folder"""
)

LONGEST_SILENCE_PER_FOLDER_SQL = (
    _BASE
    + _DATED
    + """, gaps AS (
  SELECT folder, written, LEAD(written) OVER (PARTITION BY folder ORDER BY written) AS next_written
  FROM dated WHERE file_date IS NOT NULL AND time_ms < 86400000
), sized AS (
  SELECT *, date_diff('millisecond', written, next_written) AS silence_ms,
         ROW_NUMBER() OVER (PARTITION BY folder ORDER BY next_written - written DESC NULLS LAST, written) AS place,
         MIN(written) OVER (PARTITION BY folder) AS first_time, MAX(written) OVER (PARTITION BY folder) AS last_time
  FROM gaps
)
SELECT folder, first_time, last_time, CASE WHEN silence_ms IS NOT NULL THEN written END AS silence_start, silence_ms
FROM sized WHERE place = 1"""
)

MESSAGE_SIGNATURES_SQL = (
    _BASE
    + _DATED
    + """SELECT level, regexp_replace(regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g'), '[ \\t\\n\\x0B\\f\\r]+$', '') AS signature,
       COUNT(*) AS record_count, COUNT(DISTINCT folder) AS folder_count,
       MIN(file_date) AS first_date, MAX(file_date) AS last_date
FROM dated GROUP BY 1, 2"""
)

STACK_TRACE_ASSEMBLY_SQL = (
    _BASE
    + f""", marked AS (
  SELECT *, regexp_full_match(line, '{LOG_RE2}') AS is_record,
         is_record OR regexp_matches(line, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} )?[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AS opens
  FROM input WHERE NOT regexp_full_match(line, '{_WS}*')
), numbered AS (
  SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY folder, file_name ORDER BY byte_offset, line_id) AS entry
  FROM marked
)
SELECT r.line_id, r.folder, r.level, r.message, COUNT(*) AS continuation_count,
       string_agg(c.line, chr(10) ORDER BY c.byte_offset, c.line_id) AS continuation
FROM numbered o JOIN records r USING (line_id)
JOIN numbered c ON c.folder = o.folder AND c.file_name = o.file_name AND c.entry = o.entry AND NOT c.opens
WHERE o.is_record GROUP BY ALL"""
)

# The records of the log files that hold each file_path's lines, one newline after each; no line may hold a line end itself.
LOG_FOLDER_LOAD_SQL = f"""
WITH stored AS (
  SELECT DISTINCT line_id, file_path, byte_offset, line FROM log_lines
), placed AS (
  SELECT regexp_extract(file_path, '^([\\s\\S]*)/', 1) AS folder, regexp_extract(file_path, '[^/]*$', 0) AS file_name,
         CAST(SUM(strlen(line) + 1) OVER (PARTITION BY file_path ORDER BY byte_offset, line_id) - strlen(line) - 1 AS BIGINT) AS byte_offset,
         regexp_extract(regexp_replace(line, '\\r\\z', ''), '^{LOG_RE2}$', [{", ".join(f"'{c}'" for c in ("time_text", "thread", "level", "logger", "message"))}]) AS f
  FROM stored
)
SELECT folder, file_name, byte_offset, f.time_text AS time_text, {_time_ms('f.time_text')} AS time_ms,
       f.thread AS thread, f.level AS level, f.logger AS logger, f.message AS message
FROM placed WHERE f.level <> '' AND NOT regexp_matches(file_name, '^[_.]')
"""

_WRITTEN = _BASE + _DATED + ", own AS (SELECT * FROM dated WHERE file_date IS NOT NULL AND time_ms < 86400000)"

REQUEST_TRACES_SQL = (
    _WRITTEN
    + """, held AS (
  SELECT folder, written, level, unnest(list_distinct(regexp_extract_all(message, '[A-Za-z0-9]+'))) AS trace_id FROM own
), per_folder AS (
  SELECT trace_id, folder, MIN(written) AS first_time, MAX(written) AS last_time, COUNT(*) AS record_count,
         COUNT(*) FILTER (WHERE level = 'ERROR') AS error_count
  FROM held WHERE length(trace_id) >= 5 AND regexp_matches(trace_id, '[0-9]') GROUP BY 1, 2
)
SELECT trace_id, folder, ROW_NUMBER() OVER (PARTITION BY trace_id ORDER BY first_time, folder) AS hop,
       first_time, last_time, record_count, error_count
FROM per_folder QUALIFY COUNT(*) OVER (PARTITION BY trace_id) > 1"""
)

ERROR_PRECURSORS_SQL = (
    _WRITTEN
    + """, pairs AS (
  SELECT e.line_id, e.folder, e.thread, e.written AS error_time, w.line_id AS warn_line_id, w.message AS warn_message,
         date_diff('millisecond', w.written, e.written) AS gap_ms,
         ROW_NUMBER() OVER (PARTITION BY e.line_id ORDER BY w.written DESC NULLS LAST, w.line_id DESC) AS place
  FROM (SELECT * FROM own WHERE level = 'ERROR') e LEFT JOIN (SELECT * FROM own WHERE level = 'WARN') w
    ON e.folder = w.folder AND e.thread = w.thread AND w.written <= e.written AND w.written >= e.written - INTERVAL 5 MINUTE
)
SELECT line_id, folder, thread, error_time, warn_line_id, warn_message, gap_ms FROM pairs WHERE place = 1"""
)

THREAD_SESSIONS_SQL = (
    _WRITTEN
    + """, marked AS (
  SELECT *, CASE WHEN written - LAG(written) OVER t <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS opens
  FROM own WINDOW t AS (PARTITION BY folder, thread ORDER BY written, line_id)
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY folder, thread ORDER BY written, line_id) AS session FROM marked
)
SELECT folder, thread, MIN(written) AS session_start, MAX(written) AS session_end, COUNT(*) AS record_count,
       COUNT(*) FILTER (WHERE level = 'ERROR') AS error_count
FROM numbered GROUP BY folder, thread, session"""
)

ERROR_RATE_SHIFTS_SQL = (
    _WRITTEN
    + """, spans AS (
  SELECT folder, date_trunc('minute', MIN(written)) AS start,
         date_diff('minute', date_trunc('minute', MIN(written)), date_trunc('minute', MAX(written))) + 1 AS n,
         COUNT(*) FILTER (WHERE level = 'ERROR') AS e
  FROM own GROUP BY folder
), errors AS (
  SELECT folder, date_trunc('minute', written) AS minute, COUNT(*) AS c FROM own WHERE level = 'ERROR' GROUP BY 1, 2
), series AS (
  SELECT folder, start, n, e, unnest(range(n)) AS i FROM spans WHERE e > 0
), splits AS (
  SELECT s.folder, s.start, s.n, s.e, s.i + 1 AS k, SUM(COALESCE(c, 0)) OVER (PARTITION BY s.folder ORDER BY s.i) AS c
  FROM series s LEFT JOIN errors r ON r.folder = s.folder AND r.minute = s.start + to_minutes(s.i)
), best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY folder ORDER BY ABS(n * c - k * e) DESC, k) AS place
  FROM splits WHERE k < n AND n * c <> k * e
)
SELECT folder, start + to_minutes(k) AS shift_minute, k AS minutes_before, CAST(c AS BIGINT) AS errors_before,
       n - k AS minutes_after, CAST(e - c AS BIGINT) AS errors_after
FROM best WHERE place = 1"""
)

MESSAGE_TEMPLATES_SQL = (
    _BASE
    + """, worded AS (
  SELECT line_id, folder, level, regexp_extract_all(message, '[^ \\t\\n\\x0B\\f\\r]+') AS words FROM records
), placed AS (
  SELECT line_id, len(words) AS size, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM worded
), fixed AS (
  SELECT size, place, word FROM placed GROUP BY ALL HAVING COUNT(*) >= 10 AND COUNT(*) >= 0.002 * (SELECT COUNT(*) FROM records)
), shown AS (
  SELECT line_id, string_agg(CASE WHEN fixed.word IS NULL THEN '<*>' ELSE placed.word END, ' ' ORDER BY place) AS template
  FROM placed LEFT JOIN fixed USING (size, place, word) GROUP BY line_id
)
SELECT COALESCE(template, '') AS template, COUNT(*) AS record_count, COUNT(*) FILTER (WHERE level = 'ERROR') AS error_count,
       COUNT(DISTINCT folder) AS folder_count, MIN(line_id) AS example_line_id
FROM worded LEFT JOIN shown USING (line_id) GROUP BY 1"""
)

REPORT_ROLLUP_SQL = (
    _BASE
    + f""", days AS (SELECT DISTINCT CAST(ingest_ts AS DATE) AS as_of_date FROM input),
seen AS (SELECT as_of_date, timed.* FROM days JOIN timed ON CAST(ingest_ts AS DATE) <= as_of_date),
longest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY as_of_date, level ORDER BY message_length DESC, line_length DESC) AS place FROM seen
)
SELECT as_of_date, 1 AS task_no, level AS report_key, COUNT(*) AS report_value
FROM seen WHERE matches AND time_ms BETWEEN 84035679 AND 84823717 GROUP BY ALL
UNION ALL
SELECT as_of_date, 2, {_interval(_bucket('time_ms', 60), 60)}, COUNT(*)
FROM seen WHERE matches AND level = 'ERROR' AND time_ms IS NOT NULL GROUP BY ALL
UNION ALL
SELECT as_of_date, 3, level, COUNT(*) FROM seen GROUP BY ALL
UNION ALL
SELECT as_of_date, 4, level, line_length FROM longest WHERE place = 1"""
)

MESSAGE_SEARCH_SQL = (
    _BASE
    + """, searches AS (
  SELECT unnest(['timeout lock', 'Ledger retrying', 'payload sku qty', 'Größe']) AS search
), asked AS (
  SELECT search, regexp_extract_all(translate(search, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS words
  FROM searches
), held AS (
  SELECT line_id, folder, level, message,
         regexp_extract_all(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS own
  FROM records
)
SELECT search, line_id, folder, level, message FROM asked JOIN held ON list_has_all(own, words)"""
)

LOST_LINE_AUDIT_SQL = """
WITH lines AS (
  SELECT DISTINCT line_id, file_path, byte_offset AS start, byte_offset + strlen(line) + 1 AS stop FROM log_lines
  WHERE NOT regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '^[_.]')
), gaps AS (
  SELECT *, COALESCE(MAX(stop) OVER (PARTITION BY file_path ORDER BY start, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered
  FROM lines
)
SELECT file_path, COUNT(*) AS line_count, MAX(stop) AS file_bytes, CAST(SUM(GREATEST(start - covered, 0)) AS BIGINT) AS missing_bytes,
       COUNT(*) FILTER (WHERE start > covered) AS gap_count,
       arg_max(covered, (start - covered, -covered)) FILTER (WHERE start > covered) AS longest_gap_start
FROM gaps GROUP BY file_path"""

MERGED_LOG_TIMELINE_SQL = (
    _WRITTEN
    + """, placed AS (
  SELECT input.*, CASE WHEN folder = '' THEN file_name ELSE folder || '/' || file_name END AS file_path, own.written FROM input LEFT JOIN (SELECT line_id, written FROM own) own USING (line_id)
), stamped AS (
  SELECT *, LAST_VALUE(written IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY byte_offset, line_id ROWS UNBOUNDED PRECEDING) AS log_time FROM placed
)
SELECT ROW_NUMBER() OVER (ORDER BY log_time NULLS LAST, file_path, byte_offset, line_id) AS position, line_id, folder, log_time, line FROM stamped"""
)
