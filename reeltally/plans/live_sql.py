"""DuckDB batch reference queries for the expected results of `reeltally.plans.live`."""

from reeltally.plans.shared_sql import (
    EVENTS,
    HISTORY,
    IS_VALID,
    decoded_events_cte,
    rule_alert_ctes,
    tumbling_window_start,
    utc_date,
    with_ctes,
)

_ALERTS = with_ctes(EVENTS, rule_alert_ctes("decoded"))

_HISTORY_AND_LIVE_RATINGS = f"""
valid AS (
    SELECT user_id, movie_id, rating, ts, 'history' AS origin FROM ratings WHERE {IS_VALID}
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 'live' FROM decoded WHERE {IS_VALID}
)
"""

FINAL_ALERTS = f"""{_ALERTS}
SELECT *, printf('Rule %s: id %d has %d events in one window', alert_rule, subject_id, n_events)
              AS alert_text
FROM alerts
"""

ALERTS_AFTER_RESTART = f"""{_ALERTS},
runs AS (
    SELECT *, max(ts) FILTER (in_first_run) OVER (PARTITION BY alert_rule) AS clock
    FROM (SELECT *, epoch(arrived_at) < epoch(TIMESTAMP '2020-01-02 12:00:06') AS in_first_run
          FROM rule_events)
)
SELECT alert_rule, subject_id, window_start, count(*) AS n_events
FROM runs WHERE in_first_run OR clock IS NULL OR window_start + 24 > clock
GROUP BY alert_rule, subject_id, window_start, threshold HAVING count(*) >= threshold
"""

SLIDING_ALERTS = f"""{_ALERTS}
SELECT movie_id, start AS window_start, start + 12 AS window_end, count(*) AS n_events
FROM (SELECT movie_id, {tumbling_window_start("ts", 4)} - unnest([0, 4, 8]) AS start
      FROM rule_events WHERE alert_rule = 'low_rating')
GROUP BY movie_id, start HAVING count(*) >= 3
"""

DISTINCT_RATER_ALERTS = f"""{_ALERTS}
SELECT movie_id, window_start, window_start + 12 AS window_end, count(DISTINCT user_id) AS n_users
FROM rule_events WHERE alert_rule = 'low_rating'
GROUP BY movie_id, window_start HAVING n_users >= 3
"""

FLOOD_SESSIONS = f"""{_ALERTS},
seconds AS (
    SELECT user_id, ts, count(*) AS n,
           if(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 12, 0, 1) AS opens
    FROM rule_events WHERE alert_rule = 'user_flood' GROUP BY user_id, ts
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS n_events
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM seconds)
GROUP BY user_id, session_no HAVING n_events >= 5
"""

COORDINATED_ATTACKS = f"""{_ALERTS}
SELECT DISTINCT vote.window_start, movie_id, user_id,
       attack.n_events AS n_movie_events, flood.n_events AS n_user_events
FROM rule_events AS vote
JOIN alerts AS attack ON attack.alert_rule = 'low_rating' AND attack.subject_id = movie_id
                     AND attack.window_start = vote.window_start
JOIN alerts AS flood ON flood.alert_rule = 'user_flood' AND flood.subject_id = user_id
                    AND flood.window_start = vote.window_start
WHERE vote.alert_rule = 'low_rating'
"""

DAILY_DROPS = f"""{with_ctes(EVENTS, HISTORY)}
SELECT movie_id, rating_date, title, n_ratings, day_avg, movie_avg,
       n_ratings * (movie_avg - day_avg) AS score
FROM (SELECT movie_id, {utc_date("ts")} AS rating_date, count(*) AS n_ratings,
             sum(rating::DOUBLE) / count(*) AS day_avg
      FROM decoded WHERE isfinite(rating) AND ts IS NOT NULL GROUP BY ALL)
JOIN (SELECT movie_id, sum(stars) / count(*) AS movie_avg FROM counted GROUP BY movie_id)
    USING (movie_id)
JOIN movies USING (movie_id)
WHERE n_ratings >= 30 AND movie_avg >= 3.3 AND movie_avg - day_avg >= 0.8
"""

DECODED_EVENTS = f"""{with_ctes(EVENTS)}
SELECT message_id, user_id, movie_id, rating, ts, make_timestamp(ts * 1000000) AS event_time
FROM decoded
"""

ARCHIVED_EVENTS = f"""{with_ctes(EVENTS)}
SELECT message_id, user_id, movie_id, rating, ts, {utc_date("ts")} AS rating_date
FROM decoded WHERE {IS_VALID} AND ts IS NOT NULL
"""

STORES_AFTER_ROLLOVER = f"""{with_ctes(EVENTS)}
SELECT store_name, coalesce({utc_date("ts")}::VARCHAR, 'undated') AS day_label,
       count(*) AS n_rows, count(*) FILTER (is_live) AS n_live,
       coalesce(sum(rating::DOUBLE) FILTER (isfinite(rating)), 0) AS rating_sum
FROM (
    SELECT 'warehouse' AS store_name, rating, ts, false AS is_live FROM ratings
    UNION ALL
    SELECT if(epoch(arrived_at) < epoch(DATE '2020-01-03'), 'warehouse', 'archive'),
           rating, ts, true
    FROM decoded WHERE {IS_VALID} AND ts IS NOT NULL
) GROUP BY store_name, day_label
"""

DISTINCT_EVENTS = f"""{with_ctes(EVENTS)}
SELECT DISTINCT user_id, movie_id, rating, ts
FROM decoded WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
"""

PARTITION_TOTALS = f"""{with_ctes(EVENTS)}
SELECT topic_partition, count(*) AS n_messages,
       count(rating) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL)
           AS n_complete,
       min(message_id) AS min_message_id, max(message_id) AS max_message_id
FROM decoded GROUP BY topic_partition
"""

LATEST_RATINGS = f"""{with_ctes(EVENTS, _HISTORY_AND_LIVE_RATINGS)}
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY ts DESC NULLS LAST, origin = 'live' DESC, rating DESC) = 1
"""

COMBINED_MOVIE_TOTALS = f"""{with_ctes(EVENTS, _HISTORY_AND_LIVE_RATINGS)}
SELECT movie_id,
       count(*) FILTER (origin = 'history') AS n_history,
       count(*) FILTER (origin = 'live') AS n_live,
       avg(rating::DOUBLE) FILTER (origin = 'history') AS history_avg,
       avg(rating::DOUBLE) FILTER (origin = 'live') AS live_avg,
       avg(rating::DOUBLE) AS avg_rating
FROM valid GROUP BY movie_id
"""

_ALERTS_OVER_BATCHES = """
SELECT alert_rule, subject_id, window_start, count(*) AS n_events
FROM (
    SELECT *, max(ts) OVER (PARTITION BY alert_rule ORDER BY backlog
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM rule_events
)
WHERE clock IS NULL OR window_start + 24 > clock
GROUP BY alert_rule, subject_id, window_start, threshold HAVING count(*) >= threshold
"""

_EVENTS_IN_THREE_BATCHES = """
thirds AS (
    SELECT *, (arrival - min(arrival) OVER ()) * 3
              // (max(arrival) OVER () - min(arrival) OVER () + 1) AS backlog
    FROM (SELECT *, floor(epoch(arrived_at))::BIGINT AS arrival FROM decoded)
)
"""

_NON_FUTURE_EVENTS = """
credible AS (
    SELECT *, floor(epoch(arrived_at) / 86400)::BIGINT AS backlog
    FROM decoded WHERE ts <= epoch(arrived_at) + 60
)
"""

ALERTS_OVER_THREE_TRIGGERS = (
    with_ctes(EVENTS, _EVENTS_IN_THREE_BATCHES, rule_alert_ctes("thirds"))
    + _ALERTS_OVER_BATCHES
)

ALERTS_AND_FUTURE_EVENTS = f"""
{with_ctes(decoded_events_cte("misdated_messages"), _NON_FUTURE_EVENTS, rule_alert_ctes("credible"))}
{_ALERTS_OVER_BATCHES}
UNION ALL
SELECT 'future_dated', message_id, {tumbling_window_start("ts")}, 1
FROM decoded WHERE ts > epoch(arrived_at) + 60
"""

DASHBOARD = f"""{_ALERTS},
traffic AS (
    SELECT {tumbling_window_start("ts")} AS window_start, count(*) AS n_events,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           avg(rating::DOUBLE) FILTER (rating BETWEEN 0.5 AND 5.0) AS avg_rating
    FROM decoded WHERE ts IS NOT NULL GROUP BY window_start
)
SELECT traffic.*, count(*) FILTER (alert_rule = 'low_rating') AS n_movie_alerts,
       count(*) FILTER (alert_rule = 'user_flood') AS n_user_alerts
FROM traffic LEFT JOIN alerts ON traffic.window_start = alerts.window_start GROUP BY ALL
"""

PARTITION_TRIGGERS = """
SELECT topic_partition, ((place - 1) // 1200 + 1)::INT AS trigger_no, count(*) AS n_taken,
       arg_min(message_id, place) AS first_message_id,
       arg_max(message_id, place) AS last_message_id, min(n_in_lane - place) AS n_waiting
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic_partition) AS n_in_lane,
           row_number() OVER (PARTITION BY topic_partition ORDER BY arrived_at, message_id) AS place
    FROM rating_messages
)
GROUP BY topic_partition, trigger_no
"""
