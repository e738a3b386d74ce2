"""DuckDB SQL fragments shared by the ``_sql`` modules. They assume the default report settings."""

TRACKED_CONNECTIONS_CTE = """tracked AS (
    SELECT *, lower(name) AS channel FROM connections WHERE type = 'oauth2' AND lower(name) IN ('alpha', 'beta'))"""
MEMBERS_CTES = f"{TRACKED_CONNECTIONS_CTE}, members AS (SELECT DISTINCT user_id FROM tracked WHERE user_id IS NOT NULL)"
CHANNEL_MEMBERS_CTES = f"{TRACKED_CONNECTIONS_CTE}, members AS (SELECT DISTINCT channel, user_id FROM tracked WHERE user_id IS NOT NULL)"
SNAPSHOT_CTE = "snapshot AS (SELECT * FROM user_month WHERE month = DATE '2026-04-01')"
ORDERS_CTE = "placed AS (SELECT DISTINCT * FROM purchases)"

SEGMENT_ACTIONS_SOURCE = (
    "feature_actions WHERE action_type LIKE '%segment%' AND action_date"
)
# Source table and filter that define each user flag.
TRAIT_SOURCES = {
    "wau": "user_week WHERE wau AND week = DATE '2026-04-26'",
    "ever_wau": "user_week WHERE wau AND week >= DATE '2025-12-01'",
    "segment": f"{SEGMENT_ACTIONS_SOURCE} >= DATE '2025-12-01'",
    "segmented_lately": f"{SEGMENT_ACTIONS_SOURCE} >= DATE '2026-01-01'",
    "segmented_earlier": f"{SEGMENT_ACTIONS_SOURCE} BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'",
    "tried_email": "message_sends WHERE product = 'email' AND send_date >= DATE '2025-12-01'",
    "email": "message_sends WHERE product = 'email' AND send_date >= DATE '2025-12-01' AND sends.delivered > 0",
    "automation": "message_sends WHERE product = 'automation'",
    "sms": "message_sends WHERE product = 'sms' AND metrics.message.outbound.delivered > 0",
    "txn": "message_sends WHERE product = 'txn' AND sent > 0",
    "chat": "message_sends WHERE product = 'chat' AND is_chat AND delivery.delivered > 0",
    "converted": "purchases WHERE new_conversion AND ordered_at >= DATE '2025-12-01'",
    "churned": "churn",
    "member": "tracked",
    "disconnected": "tracked WHERE is_deleted",
    "free": "users WHERE primary_plan_type = 'free'",
    "treated": "snapshot WHERE treated",
    "paying": "snapshot WHERE monthly_plan IS NOT NULL",
    "premium": "snapshot WHERE monthly_plan = 'premium'",
    "eligible": "snapshot WHERE feature_eligible",
    "sells_online": "snapshot WHERE length(ecomm_level) > 0",
    "high_value": "snapshot WHERE is_high_value",
    "could_upgrade": "user_month WHERE month = DATE '2026-01-01' AND monthly_plan = 'standard' AND treated",
}

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def flag_columns(*names: str) -> str:
    """Build a select list with one boolean column per flag, keyed on the enclosing query's ``user_id``."""
    return ", ".join(
        f"coalesce(user_id IN (SELECT user_id FROM {TRAIT_SOURCES[name]}), false) AS {name}"
        for name in names
    )


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def percent(numerator: str, denominator: str = "count(*)", decimals: int = 1) -> str:
    """Return SQL for a percentage rounded half up, or null if it is undefined."""
    return f"round({numerator} / nullif({denominator}, 0) * 100, {decimals})"


def percent_with_flag(flag: str, condition: str = "true", decimals: int = 1) -> str:
    """Return SQL for the percentage of rows matching ``condition`` that have the flag set."""
    return percent(count_if(f"{flag} AND {condition}"), count_if(condition), decimals)


def rate(numerator: str, denominator: str = "count(*)", decimals: int = 1) -> str:
    """Return SQL for a percentage rounded half even, or 0 if it is undefined."""
    return f"coalesce(round_even({numerator} / nullif({denominator}, 0) * 100, {decimals}), 0)"


def exact_ratio(numerator: str, denominator: str) -> str:
    """Return SQL dividing two values with up to three decimals, rounded half even to one decimal, or 0 if undefined."""
    return f"coalesce(round_even(round(({numerator}) * 1000) * 10 / nullif(round(({denominator}) * 1000), 0), 0) / 10, 0)"


def is_non_blank(cell: str) -> str:
    """Return a SQL predicate that is true for a non-blank cell."""
    return f"coalesce(NOT regexp_full_match({cell}, '{WHITESPACE_PATTERN}*'), false)"


def number(cell: str) -> str:
    """Return SQL that parses a cell as a finite number, or null if it is not one."""
    pattern = rf"^{WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WHITESPACE_PATTERN}*$"
    parsed = f"try_cast(regexp_extract({cell}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


CELLS_CTES = f"""cells AS (
    SELECT row_id, column_name, cell, {is_non_blank("cell")} AS filled, {number("cell")} AS x
    FROM account_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))),
numeric_columns AS (
    SELECT column_name, min(x) AS low, max(x) AS high
    FROM cells GROUP BY 1 HAVING count(x) > 0.8 * {count_if("filled")})"""
BIN_INDEX_SQL = "CASE WHEN low = high THEN 0 WHEN x IS NOT NULL THEN least(9, floor((x - low) / ((high - low) / 10))) END::INT"
