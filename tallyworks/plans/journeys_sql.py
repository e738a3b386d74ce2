"""DuckDB SQL equivalents of the ``journeys`` plans."""

from tallyworks.plans.inputs_sql import ORDERS_CTE, TRACKED_CONNECTIONS_CTE

_LAST_TOUCH_CTES = f"""{ORDERS_CTE},
touches AS (
    SELECT DISTINCT ON (user_id, send_date) user_id, send_date, product, campaign_id FROM message_sends
    ORDER BY user_id, send_date, product, campaign_id NULLS LAST),
touched AS (
    SELECT DISTINCT ON (order_id) placed.*, send_date, product, campaign_id, ordered_at::DATE - send_date AS days_since
    FROM placed LEFT JOIN touches ON touches.user_id = placed.user_id AND send_date < ordered_at::DATE
    ORDER BY order_id, send_date DESC)"""

ORDER_LAST_TOUCH = f"""
WITH {_LAST_TOUCH_CTES}
SELECT order_id, user_id, amount::DOUBLE AS amount, send_date, product, campaign_id, days_since::INT AS days_since
FROM touched"""

REVENUE_BY_LAST_TOUCH = f"""
WITH {_LAST_TOUCH_CTES}
SELECT date_trunc('month', ordered_at)::DATE AS month, if(days_since <= 30, product, NULL) AS product,
       count(*) AS orders, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       revenue * 100 / nullif(sum(sum(amount)) OVER (PARTITION BY month), 0)::DOUBLE AS share_pct,
       avg(days_since) FILTER (days_since <= 30) AS mean_days_since
FROM touched WHERE ordered_at IS NOT NULL GROUP BY 1, 2"""

FIRST_SEND_AFTER_CONNECTING = f"""
WITH {TRACKED_CONNECTIONS_CTE},
connected AS (
    SELECT DISTINCT user_id, channel, created_at::DATE AS connected_on FROM tracked
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
days AS (SELECT user_id AS sender, send_date, min(product) AS product FROM message_sends GROUP BY 1, 2)
SELECT user_id, channel, connected_on, min(send_date) AS send_date, min_by(product, send_date) AS product,
       (min(send_date) - connected_on)::INT AS days_to_send
FROM connected LEFT JOIN days ON sender = user_id AND send_date >= connected_on GROUP BY 1, 2, 3"""

EVENT_SESSIONS = """
WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
paused AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM known),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts)::BIGINT AS session_number FROM paused)
SELECT user_id, session_number, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds, count(*) AS events,
       coalesce(bool_or(event_type = 'purchase'), false) AS converted
FROM numbered GROUP BY 1, 2"""

CONNECTION_USAGE = f"""
WITH {TRACKED_CONNECTIONS_CTE},
spans AS (
    SELECT DISTINCT user_id, channel, created_at::DATE AS start_day, deleted_at::DATE AS end_day FROM tracked
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT spans.*, count(send_date) AS batches, count(DISTINCT send_date) AS active_days,
       coalesce(sum(sends.delivered) FILTER (product = 'email'), 0)::BIGINT AS emails_delivered,
       min(send_date) AS first_send, max(send_date) AS last_send
FROM spans LEFT JOIN message_sends
    ON message_sends.user_id = spans.user_id AND send_date BETWEEN start_day AND coalesce(end_day, DATE 'infinity')
GROUP BY ALL"""

CHANNEL_OVERLAPS = f"""
WITH {TRACKED_CONNECTIONS_CTE},
spans AS (
    SELECT user_id, channel, created_at::DATE AS opens, max(coalesce(deleted_at::DATE, DATE 'infinity')) AS closes
    FROM tracked WHERE user_id IS NOT NULL GROUP BY ALL HAVING opens <= closes),
reached AS (
    SELECT *, max(closes) OVER (
        PARTITION BY user_id, channel ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM spans),
numbered AS (
    SELECT *, count(*) FILTER (opens - 1 > reach) OVER (PARTITION BY user_id, channel ORDER BY opens) AS stretch
    FROM reached),
live AS (SELECT user_id, channel, min(opens) AS opens, max(closes) AS closes FROM numbered GROUP BY 1, 2, stretch)
SELECT a.user_id, a.channel, b.channel AS other_channel, greatest(a.opens, b.opens) AS first_day,
       nullif(least(a.closes, b.closes), DATE 'infinity') AS last_day,
       greatest(least(a.closes, b.closes, DATE '2026-04-28') - first_day + 1, 0)::INT AS days,
       CASE WHEN a.opens < b.opens THEN a.channel WHEN b.opens < a.opens THEN b.channel END AS first_channel
FROM live a JOIN live b
    ON a.user_id = b.user_id AND a.channel < b.channel AND a.opens <= b.closes AND b.opens <= a.closes"""

SENDS_AROUND_ORDERS = f"""
WITH {ORDERS_CTE},
order_days AS (
    SELECT user_id, ordered_at::DATE AS ordered_on, count(*) AS orders FROM placed
    WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY 1, 2),
sent AS (SELECT user_id AS sender, send_date, if(product = 'email', sends.delivered, NULL) AS emails FROM message_sends)
SELECT order_days.*, count(*) FILTER (send_date < ordered_on) AS batches_before,
       count(*) FILTER (send_date > ordered_on) AS batches_after,
       coalesce(sum(emails) FILTER (send_date < ordered_on), 0)::BIGINT AS emails_before,
       coalesce(sum(emails) FILTER (send_date > ordered_on), 0)::BIGINT AS emails_after
FROM order_days LEFT JOIN sent ON sender = user_id AND send_date BETWEEN ordered_on - 7 AND ordered_on + 7
GROUP BY ALL"""
