"""The histories stated as plain SQL over the input tables, for cross-checking (DuckDB)."""

from ..operators.history import CONTENT_COLUMNS

LEDGER_HISTORY_SQL = """
WITH changes AS (SELECT DISTINCT * FROM ledger_changes),
stated AS (
  SELECT Change_id, loadid, Action, Changed_at, Changed_by,
         CASE WHEN Action = 'reset' THEN 0 ELSE raw_count END AS r,
         CASE WHEN Action = 'reset' THEN 0 ELSE stage_count END AS s,
         CASE WHEN Action = 'reset' OR (Action = 'opened' AND final_count IS NULL) THEN 0 ELSE final_count END AS f
  FROM changes)
SELECT Change_id, loadid, row_number() OVER w AS version, Action, Changed_at, Changed_by,
       coalesce(last_value(r IGNORE NULLS) OVER w, 0) AS raw_count,
       coalesce(last_value(s IGNORE NULLS) OVER w, 0) AS stage_count,
       coalesce(last_value(f IGNORE NULLS) OVER w, 0) AS final_count
FROM stated
WINDOW w AS (PARTITION BY loadid ORDER BY Change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_CONTENT = ", ".join(CONTENT_COLUMNS)
_GREATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in CONTENT_COLUMNS)

RECORD_HISTORY_SQL = f"""
WITH states AS (
  SELECT Record_id, Load_id, {_CONTENT} FROM applications
  QUALIFY row_number() OVER (
    PARTITION BY Record_id, Load_id ORDER BY Received_at DESC NULLS LAST, {_GREATEST_FIRST}) = 1),
starts AS (
  SELECT * FROM states
  QUALIFY row({_CONTENT}) IS DISTINCT FROM lag(row({_CONTENT})) OVER (PARTITION BY Record_id ORDER BY Load_id))
SELECT Record_id, {_CONTENT}, Load_id AS valid_from,
       lead(Load_id) OVER (PARTITION BY Record_id ORDER BY Load_id) AS valid_to
FROM starts
"""
