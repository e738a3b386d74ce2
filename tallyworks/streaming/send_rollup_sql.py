"""DuckDB SQL that fully recomputes the table ``send_rollup`` maintains incrementally."""

WEEKLY_EMAIL_TOTALS = """
SELECT user_id, send_date - dayofweek(send_date)::INT AS week, count(*) AS batches,
       coalesce(sum(sends.delivered), 0)::BIGINT AS delivered, max(loaded_on) AS last_loaded_on
FROM message_sends WHERE product = 'email' AND user_id IS NOT NULL AND send_date IS NOT NULL GROUP BY 1, 2"""
