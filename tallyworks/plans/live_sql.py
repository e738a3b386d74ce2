"""DuckDB SQL for the expected results of the bounded-state streams once all input has been processed."""

from tallyworks.plans.inputs_sql import TRACKED_CONNECTIONS_CTE

SLIDING_SENDS = """
SELECT product, send_date - back::INT AS window_start,
       count(*) FILTER (loaded_on - send_date <= 3) AS batches,
       count(*) FILTER (loaded_on - send_date > 3) AS late_batches,
       coalesce(sum(CASE WHEN product = 'email' THEN sends.delivered
                         WHEN product = 'sms' THEN metrics.message.outbound.delivered
                         WHEN product = 'txn' THEN sent
                         WHEN product = 'chat' AND is_chat THEN delivery.delivered END)
                FILTER (loaded_on - send_date <= 3), 0)::BIGINT AS messages
FROM message_sends, range(7) AS days(back) WHERE send_date <= loaded_on GROUP BY 1, 2"""

INACTIVITY_ALERTS = """
WITH days AS (SELECT DISTINCT user_id, send_date FROM message_sends WHERE user_id IS NOT NULL AND send_date IS NOT NULL)
SELECT user_id, send_date AS last_send, send_date + 15 AS alert_on,
       lead(send_date) OVER (PARTITION BY user_id ORDER BY send_date) AS resumed_on,
       if(resumed_on IS NULL, 'silent', 'resumed') AS status
FROM days
QUALIFY coalesce(resumed_on >= alert_on, true) AND send_date + 15 <= (SELECT max(loaded_on) FROM message_sends)"""

CONNECTION_ORDERS = f"""
WITH {TRACKED_CONNECTIONS_CTE},
paid AS (SELECT DISTINCT user_id AS buyer, ordered_at::DATE AS day FROM purchases WHERE amount > 0)
SELECT user_id, channel, created_at::DATE AS connected_on, min(day) AS first_order_on,
       (first_order_on - connected_on)::INT AS days_to_order,
       CASE WHEN first_order_on IS NOT NULL THEN 'ordered'
            WHEN connected_on + 30 < DATE '2026-04-28' THEN 'lapsed' ELSE 'waiting' END AS status
FROM tracked LEFT JOIN paid ON buyer = user_id AND day BETWEEN created_at::DATE AND created_at::DATE + 30
WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2, 3"""
