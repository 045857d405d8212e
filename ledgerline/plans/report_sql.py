"""The reports stated as plain SQL over the input tables, for cross-checking.

Each constant is a self-contained statement over the tables ``applications``,
``load_log``, ``object_listing`` and ``code_labels``, written in portable SQL
(it runs on DuckDB). Tests compare the Spark jobs with these statements.
"""

from ..functions.codes import MONTH_NAMES, MONTH_ORDER
from ..schema import APPLICATION_SCHEMA, LABELLED_ATTRIBUTES, REQUIRED_COLUMNS

# The cleanse filter: every required column present and not the text NULL.
KEPT_PREDICATE = """(
  Purpose IS NOT NULL AND Purpose <> 'NULL'
  AND Existing_account IS NOT NULL AND Existing_account <> 'NULL'
  AND Property IS NOT NULL AND Property <> 'NULL'
  AND Personal_status IS NOT NULL AND Personal_status <> 'NULL'
  AND Credit_amount IS NOT NULL AND Credit_amount <> 'NULL'
  AND Installment_plans IS NOT NULL AND Installment_plans <> 'NULL')"""

_TRIMMED_AMOUNT = "regexp_replace(Credit_amount, '^\\s+|\\s+$', '', 'g')"
_NUMBER = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
AMOUNT_FLOAT = (
    f"CASE WHEN regexp_matches({_TRIMMED_AMOUNT}, {_NUMBER}) "
    f"THEN TRY_CAST({_TRIMMED_AMOUNT} AS FLOAT) END"
)


def _month(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MONTH_NAMES.items())
    return f"CASE substring({col}, 1, 1) {whens} ELSE substring({col}, 1, 1) END"


def _suffix(col: str) -> str:
    return f"CASE WHEN length({col}) >= 3 THEN substring({col}, 2, 2) END"


CLEANSED_COLUMNS_SQL = f"""
  Record_id, Customer_id, Duration, Credit_history, {AMOUNT_FLOAT} AS Credit_amount,
  Savings, Employment, Installment_rate, Personal_status, Other_debtors, Residence,
  Property, Age, Installment_plans, Housing, Existing_credits, Job, Dependents,
  Telephone, Foreign_worker, Risk, Remarks, Load_id, Load_day, Received_at, Source_file,
  {_month('Existing_account')} AS Month, {_suffix('Existing_account')} AS Days,
  {_month('Purpose')} AS File_month, {_suffix('Purpose')} AS Version"""

CLEANSE_CREDIT_SQL = f"""
SELECT {CLEANSED_COLUMNS_SQL}
FROM applications
WHERE {KEPT_PREDICATE}
"""

MONTHLY_CREDIT_TOTALS_SQL = f"""
WITH c AS ({CLEANSE_CREDIT_SQL})
SELECT Month, count(*) AS rows, count(Credit_amount) AS amount_rows,
       sum(CAST(Credit_amount AS DOUBLE)) AS total_amount,
       sum(CAST(Credit_amount AS DOUBLE)) / nullif(count(Credit_amount), 0) AS avg_amount
FROM c GROUP BY Month
"""

PURPOSE_VERSION_SUMMARY_SQL = f"""
WITH c AS ({CLEANSE_CREDIT_SQL})
SELECT File_month, Version, count(*) AS rows, sum(CAST(Credit_amount AS DOUBLE)) AS total_amount
FROM c GROUP BY File_month, Version
"""

BAD_RATE_BY_SEGMENT_SQL = f"""
WITH c AS ({CLEANSE_CREDIT_SQL})
SELECT File_month, Credit_history, count(*) AS labelled,
       count(*) FILTER (WHERE Risk = 2) AS bad,
       count(*) FILTER (WHERE Risk = 2) / count(*) AS bad_rate
FROM c WHERE Risk IS NOT NULL GROUP BY File_month, Credit_history
"""

AGE_BAND_SUMMARY_SQL = f"""
WITH c AS ({CLEANSE_CREDIT_SQL}),
a AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(Age, '^\\s+|\\s+$', '', 'g'), '^-?[0-9]+$')
                 THEN TRY_CAST(regexp_replace(Age, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS age_years
  FROM c)
SELECT CASE WHEN age_years BETWEEN 18 AND 25 THEN '18-25'
            WHEN age_years BETWEEN 26 AND 35 THEN '26-35'
            WHEN age_years BETWEEN 36 AND 50 THEN '36-50'
            WHEN age_years BETWEEN 51 AND 65 THEN '51-65'
            WHEN age_years BETWEEN 66 AND 120 THEN '66+' ELSE 'invalid' END AS age_band,
       count(*) AS rows, sum(CAST(Credit_amount AS DOUBLE)) AS total_amount,
       count(*) FILTER (WHERE Risk = 2) / nullif(count(Risk), 0) AS bad_rate
FROM a GROUP BY 1
"""

DAILY_LOAD_SUMMARY_SQL = f"""
SELECT Load_day, count(DISTINCT Load_id) AS loads, count(*) AS raw_rows,
       count(*) FILTER (WHERE {KEPT_PREDICATE}) AS kept_rows,
       count(*) - count(*) FILTER (WHERE {KEPT_PREDICATE}) AS dropped_rows,
       count(DISTINCT Record_id) AS distinct_records
FROM applications GROUP BY Load_day
"""

CUMULATIVE_ROWS_BY_DAY_SQL = f"""
WITH d AS (
  SELECT Load_day, count(*) AS raw_rows, count(*) FILTER (WHERE {KEPT_PREDICATE}) AS kept_rows
  FROM applications GROUP BY Load_day)
SELECT Load_day, raw_rows, kept_rows,
       CAST(sum(raw_rows) OVER (ORDER BY Load_day) AS BIGINT) AS cumulative_raw,
       CAST(sum(kept_rows) OVER (ORDER BY Load_day) AS BIGINT) AS cumulative_kept
FROM d
"""

CUSTOMER_FIRST_LAST_SEEN_SQL = """
SELECT Customer_id, count(*) AS rows, count(DISTINCT Record_id) AS records,
       count(DISTINCT Load_id) AS loads, min(Received_at) AS first_received,
       max(Received_at) AS last_received, min(Load_day) AS first_load_day,
       max(Load_day) AS last_load_day
FROM applications WHERE Customer_id IS NOT NULL GROUP BY Customer_id
"""

# Ties beyond load and receipt time are broken by the other columns in table
# order, larger first and nulls lowest.
_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in APPLICATION_SCHEMA.fieldNames() if c != "Record_id"
)

DEDUPE_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Record_id ORDER BY Load_id DESC, Received_at DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM applications)
WHERE rn = 1
"""

CUSTOMER_EXPOSURE_SQL = f"""
WITH d AS ({DEDUPE_RECORDS_SQL}),
c AS (SELECT Customer_id, {AMOUNT_FLOAT} AS amount, Risk, Received_at FROM d WHERE {KEPT_PREDICATE})
SELECT Customer_id, count(*) AS records, sum(CAST(amount AS DOUBLE)) AS total_amount,
       count(*) FILTER (WHERE Risk = 2) AS bad_records, count(Risk) AS labelled_records,
       min(Received_at) AS first_received, max(Received_at) AS last_received
FROM c GROUP BY Customer_id
"""

TOP_CUSTOMERS_BY_EXPOSURE_SQL = f"""
WITH e AS ({CUSTOMER_EXPOSURE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, Customer_id) AS INTEGER) AS rank,
       Customer_id, records, total_amount
FROM e WHERE Customer_id IS NOT NULL
ORDER BY total_amount DESC NULLS LAST, Customer_id LIMIT 20
"""

NEXT_LOAD_ID_SQL = """
SELECT CAST(coalesce(max(loadid), 0) + 1 AS BIGINT) AS next_loadid FROM load_log
"""

LEDGER_CURRENT_STATE_SQL = """
SELECT loadid, loaddate, raw_count, stage_count, final_count, dt, entries FROM (
  SELECT *, count(*) OVER (PARTITION BY loadid) AS entries,
         row_number() OVER (PARTITION BY loadid ORDER BY final_count DESC, raw_count DESC,
                            try_strptime(loaddate, '%d-%m-%Y') DESC NULLS LAST, dt DESC) AS rn
  FROM load_log)
WHERE rn = 1
"""

CURRENT_LEDGER_ENTRY_SQL = """
SELECT dt, loadid, loaddate, raw_count, stage_count, final_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY loadid DESC, final_count DESC,
                                                        raw_count DESC) AS rn
  FROM load_log)
WHERE rn = 1
"""

INCOMPLETE_LOADS_SQL = f"""
WITH s AS ({LEDGER_CURRENT_STATE_SQL})
SELECT loadid, loaddate, raw_count, stage_count, final_count, final_count = 0 AS open
FROM s WHERE final_count <> stage_count
"""

UNLOGGED_LOADS_SQL = """
SELECT Load_id, max(Load_day) AS Load_day, count(*) AS rows
FROM applications WHERE Load_id NOT IN (SELECT loadid FROM load_log)
GROUP BY Load_id
"""

LOADID_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT loadid FROM load_log),
n AS (SELECT loadid, lead(loadid) OVER (ORDER BY loadid) AS nxt FROM ids)
SELECT loadid + 1 AS gap_start, nxt - 1 AS gap_end, nxt - loadid - 1 AS missing
FROM n WHERE nxt > loadid + 1
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH s AS ({LEDGER_CURRENT_STATE_SQL}),
a AS (SELECT Load_id AS loadid, count(*) AS actual_raw,
             count(*) FILTER (WHERE {KEPT_PREDICATE}) AS actual_kept
      FROM applications GROUP BY Load_id)
SELECT coalesce(s.loadid, a.loadid) AS loadid, s.raw_count AS recorded_raw,
       s.stage_count AS recorded_stage, s.final_count AS recorded_final,
       coalesce(a.actual_raw, 0) AS actual_raw, coalesce(a.actual_kept, 0) AS actual_kept,
       coalesce(s.raw_count = coalesce(a.actual_raw, 0), false) AS raw_matches
FROM s FULL OUTER JOIN a ON s.loadid = a.loadid
"""

RESET_LEDGER_ENTRY_SQL = """
SELECT loadid, loaddate,
       CASE WHEN loadid = (SELECT min(loadid) FROM load_log) THEN 0 ELSE raw_count END AS raw_count,
       CASE WHEN loadid = (SELECT min(loadid) FROM load_log) THEN 0 ELSE stage_count END AS stage_count,
       CASE WHEN loadid = (SELECT min(loadid) FROM load_log) THEN 0 ELSE final_count END AS final_count,
       dt
FROM load_log
"""

DROP_REASONS_PER_LOAD_SQL = """
SELECT * FROM (
  SELECT Load_id, column_name,
         count(*) FILTER (WHERE v = 'NULL') AS sentinel_rows,
         count(*) FILTER (WHERE v IS NULL) AS null_rows
  FROM (""" + "\n    UNION ALL ".join(
    f"SELECT Load_id, '{c}' AS column_name, {c} AS v FROM applications" for c in REQUIRED_COLUMNS
) + """)
  GROUP BY Load_id, column_name)
WHERE sentinel_rows > 0 OR null_rows > 0
"""

AMOUNT_PARSE_AUDIT_SQL = f"""
SELECT Credit_amount AS raw_text, count(*) AS rows FROM applications
WHERE {KEPT_PREDICATE} AND NOT regexp_matches({_TRIMMED_AMOUNT}, {_NUMBER})
GROUP BY Credit_amount
"""

INVALID_DAY_CODES_SQL = f"""
WITH c AS ({CLEANSE_CREDIT_SQL})
SELECT Days, count(*) AS rows FROM c
WHERE Days IS NOT NULL AND NOT regexp_matches(Days, '^(0[1-9]|[12][0-9]|3[01])$')
GROUP BY Days
"""

REPEATED_ROWS_PER_LOAD_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM applications GROUP BY ALL)
SELECT Load_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       sum(n)::BIGINT - count(*) AS repeated
FROM v GROUP BY Load_id
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM applications GROUP BY ALL)
SELECT Record_id, sum(n)::BIGINT AS rows, count(*) AS versions,
       count(DISTINCT Load_id) AS loads, min(Load_id) AS first_load, max(Load_id) AS last_load,
       count(*) = 1 AS exact_only
FROM v GROUP BY Record_id HAVING sum(n) > 1
"""

LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT *, date_diff('day', CAST(Received_at AS DATE), strptime(Load_day, '%Y%m%d')::DATE) AS lag
  FROM applications)
SELECT Load_id, max(Load_day) AS Load_day, count(*) AS rows,
       count(*) FILTER (WHERE lag > 2) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE Received_at IS NULL) AS missing_received
FROM l GROUP BY Load_id
"""

CODE_SHAPE_AUDIT_SQL = """
WITH v AS (
  SELECT 'Existing_account' AS column_name, Existing_account AS v FROM applications
  UNION ALL SELECT 'Purpose', Purpose FROM applications)
SELECT column_name,
  CASE WHEN v IS NULL THEN 'null' WHEN v = 'NULL' THEN 'sentinel' WHEN v = '' THEN 'empty'
       WHEN regexp_matches(v, '^\\s|\\s$') THEN 'padded'
       WHEN regexp_matches(v, '^[a-z]') THEN 'lower'
       WHEN regexp_matches(v, '^[M-Z]') THEN 'unmapped'
       WHEN length(v) < 3 THEN 'short' WHEN length(v) > 3 THEN 'long'
       WHEN regexp_matches(v, '^[A-L][0-9]{2}$') THEN 'valid' ELSE 'other' END AS shape,
  count(*) AS rows
FROM v GROUP BY ALL
"""

QUARANTINE_DROPPED_ROWS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN Purpose IS NULL OR Purpose = 'NULL' THEN 'Purpose' END,
    CASE WHEN Existing_account IS NULL OR Existing_account = 'NULL' THEN 'Existing_account' END,
    CASE WHEN Property IS NULL OR Property = 'NULL' THEN 'Property' END,
    CASE WHEN Personal_status IS NULL OR Personal_status = 'NULL' THEN 'Personal_status' END,
    CASE WHEN Credit_amount IS NULL OR Credit_amount = 'NULL' THEN 'Credit_amount' END,
    CASE WHEN Installment_plans IS NULL OR Installment_plans = 'NULL' THEN 'Installment_plans' END
  ], lambda x: x IS NOT NULL) AS missing_fields
FROM applications WHERE NOT {KEPT_PREDICATE}
"""

_LEDGER_FILES = """
SELECT DISTINCT Object_key, regexp_replace(split_part(Object_key, '/', 1), '^dt', '') AS day
FROM object_listing
WHERE Bucket = 'credit-load-log' AND ends_with(Object_key, '.parquet')
"""

LEDGER_FILES_VS_ROWS_SQL = f"""
WITH f AS (SELECT day AS dt, count(*) AS files FROM ({_LEDGER_FILES}) GROUP BY day),
r AS (SELECT dt, count(*) AS rows, count(DISTINCT loadid) AS loads FROM load_log GROUP BY dt)
SELECT coalesce(f.dt, r.dt) AS dt, coalesce(files, 0) AS files, coalesce(rows, 0) AS rows,
       coalesce(loads, 0) AS loads
FROM f FULL OUTER JOIN r ON f.dt = r.dt
"""

LATEST_LEDGER_FILE_SQL = """
WITH o AS (
  SELECT DISTINCT ON (Bucket, Object_key) * FROM object_listing
  WHERE Bucket = 'credit-load-log' AND ends_with(Object_key, '.parquet')),
d AS (SELECT *, regexp_replace(split_part(Object_key, '/', 1), '^dt', '') AS day,
             row_number() OVER (PARTITION BY regexp_replace(split_part(Object_key, '/', 1), '^dt', '')
                                ORDER BY Object_key DESC) AS rn FROM o)
SELECT day, Object_key, regexp_replace(Object_key, '^.*/', '') AS file_name, Size_bytes,
       Last_modified
FROM d WHERE rn = 1
"""

_OBJECTS = "SELECT DISTINCT ON (Bucket, Object_key) * FROM object_listing"
_IS_DATA = (
    "CASE WHEN Bucket = 'credit-landing-in' THEN ends_with(Object_key, '.csv') "
    "ELSE ends_with(Object_key, '.parquet') END"
)

FILE_MANIFEST_SQL = f"""
WITH o AS (
  SELECT *, regexp_replace(split_part(Object_key, '/', 1), '^dt', '') AS day, {_IS_DATA} AS is_data
  FROM ({_OBJECTS}))
SELECT Bucket, day, count(*) FILTER (WHERE is_data) AS files,
       CAST(coalesce(sum(Size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE NOT is_data) AS strays,
       max(Last_modified) FILTER (WHERE is_data) AS last_modified
FROM o WHERE regexp_matches(day, '^[0-9]{{8}}$') GROUP BY Bucket, day
"""

STRAY_OBJECTS_SQL = f"""
SELECT Bucket, Object_key,
       CASE WHEN NOT ({_IS_DATA}) THEN 'wrong_type' ELSE 'old_folder' END AS kind,
       Size_bytes, Last_modified
FROM ({_OBJECTS})
WHERE NOT ({_IS_DATA}) OR regexp_matches(split_part(Object_key, '/', 1), '^dt[0-9]{{8}}$')
"""

CODE_LABEL_COVERAGE_SQL = """
WITH v AS (
  SELECT attribute, code, v FROM (
    SELECT 'Credit_history' AS attribute, Credit_history AS code, Credit_history AS v FROM applications
    UNION ALL SELECT 'Savings', Savings, Savings FROM applications
    UNION ALL SELECT 'Employment', Employment, Employment FROM applications
    UNION ALL SELECT 'Personal_status', Personal_status, Personal_status FROM applications
    UNION ALL SELECT 'Other_debtors', Other_debtors, Other_debtors FROM applications
    UNION ALL SELECT 'Property', Property, Property FROM applications
    UNION ALL SELECT 'Installment_plans', Installment_plans, Installment_plans FROM applications
    UNION ALL SELECT 'Housing', Housing, Housing FROM applications
    UNION ALL SELECT 'Job', Job, Job FROM applications
    UNION ALL SELECT 'month_letter', substring(Existing_account, 1, 1), Existing_account FROM applications
    UNION ALL SELECT 'month_letter', substring(Purpose, 1, 1), Purpose FROM applications)
  WHERE v IS NOT NULL AND v <> '' AND v <> 'NULL')
SELECT attribute, code, count(*) AS rows FROM v
WHERE NOT EXISTS (SELECT 1 FROM code_labels l WHERE l.Attribute = v.attribute AND l.Code = v.code)
GROUP BY attribute, code
"""

MONTH_BY_FILE_MONTH_PIVOT_SQL = f"""
WITH c AS ({CLEANSE_CREDIT_SQL})
SELECT Month,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE File_month = '{m}') AS {m}"
    for m in MONTH_ORDER
) + """
FROM c
WHERE Month IN (""" + ", ".join(f"'{m}'" for m in MONTH_ORDER) + """)
GROUP BY Month
"""

STAGE_LOAD_SQL = """
SELECT Load_id AS loadid,
       strftime(strptime(max(Load_day), '%Y%m%d'), '%d-%m-%Y') AS loaddate,
       count(*) AS raw_count, count(*) AS stage_count, CAST(0 AS BIGINT) AS final_count
FROM applications GROUP BY Load_id
"""

AUDITED_LOAD_CLEANSED_SQL = f"""
SELECT Load_id AS loadid,
       strftime(strptime(max(Load_day), '%Y%m%d'), '%d-%m-%Y') AS loaddate,
       count(*) AS raw_count,
       count(*) FILTER (WHERE {KEPT_PREDICATE}) AS stage_count,
       count(*) FILTER (WHERE {KEPT_PREDICATE}) AS final_count
FROM applications GROUP BY Load_id
"""

_STRING_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields if f.dataType.typeName() == "string"]

SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = 'NULL') AS sentinels,
       count(*) FILTER (WHERE regexp_matches({c}, '^\\s*(null|none)\\s*$', 'i') AND {c} <> 'NULL') AS other_null_text,
       count(*) FILTER (WHERE {c} = '') AS empty,
       count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s|\\s$')) AS padded
FROM applications"""
    for c in _STRING_COLUMNS
)

FLOAT_PRECISION_LOSS_SQL = f"""
WITH k AS (
  SELECT Record_id, Load_id, Credit_amount, {_TRIMMED_AMOUNT} AS t FROM applications
  WHERE {KEPT_PREDICATE} AND regexp_matches({_TRIMMED_AMOUNT}, {_NUMBER})),
v AS (
  SELECT Record_id, Load_id, Credit_amount, CAST(t AS FLOAT) AS amount_float,
         CAST(CAST(t AS DOUBLE) AS DECIMAL(24, 6)) AS exact
  FROM k)
SELECT Record_id, Load_id, Credit_amount, amount_float, exact,
       CAST(amount_float AS DOUBLE) - CAST(exact AS DOUBLE) AS difference
FROM v WHERE CAST(amount_float AS DOUBLE) <> CAST(exact AS DOUBLE)
"""

_LABELLED = LABELLED_ATTRIBUTES

DECODE_WITH_CODE_LABELS_SQL = (
    f"WITH c AS ({CLEANSE_CREDIT_SQL})\nSELECT c.Record_id, c.Load_id, "
    + ", ".join(f"l{i}.Label AS {a}_label" for i, a in enumerate(_LABELLED))
    + "\nFROM c\n"
    + "\n".join(
        f"LEFT JOIN (SELECT Code, min(Label) AS Label FROM code_labels WHERE Attribute = '{a}' "
        f"GROUP BY Code) l{i} ON c.{a} = l{i}.Code"
        for i, a in enumerate(_LABELLED)
    )
)

LEDGER_ANOMALIES_SQL = """
WITH r AS (SELECT loadid, loaddate, raw_count, stage_count, final_count, dt, count(*) AS n
           FROM load_log GROUP BY ALL),
f AS (
  SELECT loadid,
    bool_or(n > 1) AS repeated_rows,
    bool_or(final_count = 0) AND bool_or(final_count > 0) AS stale_open,
    bool_or(final_count = 2 * stage_count AND final_count > 0) AS doubled_final,
    bool_or(final_count > 0 AND final_count < stage_count) AS short_final,
    bool_or(coalesce(dt <> strftime(try_strptime(loaddate, '%d-%m-%Y'), '%Y%m%d'), true)) AS late_folder,
    bool_or(raw_count = 0 AND stage_count = 0 AND final_count = 0) AS empty_entry,
    count(DISTINCT loaddate) > 1 OR min(raw_count) <> max(raw_count)
      OR min(stage_count) <> max(stage_count) AS conflicting
  FROM r GROUP BY loadid)
SELECT * FROM f
WHERE repeated_rows OR stale_open OR doubled_final OR short_final OR late_folder
   OR empty_entry OR conflicting
"""

MERGE_LEDGER_COUNTS_SQL = f"""
WITH b AS (
  SELECT Load_id AS loadid,
         strftime(strptime(max(Load_day), '%Y%m%d'), '%d-%m-%Y') AS loaddate,
         count(*) AS raw_count,
         count(*) FILTER (WHERE {KEPT_PREDICATE}) AS stage_count,
         count(*) FILTER (WHERE {KEPT_PREDICATE}) AS final_count,
         max(Load_day) AS dt
  FROM applications GROUP BY Load_id)
SELECT loadid, loaddate, raw_count, stage_count, final_count, dt FROM load_log
WHERE loadid NOT IN (SELECT loadid FROM b)
UNION ALL
SELECT loadid, loaddate, raw_count, stage_count, final_count, dt FROM b
"""
