"""The expected results of `reeltally.plans.abuse`, in DuckDB SQL."""

from reeltally.plans.shared_sql import (
    EVENTS,
    HISTORY,
    rule_alert_ctes,
    tumbling_window_start,
    with_ctes,
)

_USER_DAYS = """
user_days AS (
    SELECT user_id, rating_date, count(*) AS n_ratings
    FROM history WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, rating_date
),
summary AS (
    SELECT count(*) AS n_user_days, quantile_cont(n_ratings, 0.5) AS median_size,
           quantile_cont(n_ratings, 0.95) AS p95_size, quantile_cont(n_ratings, 0.99) AS p99_size,
           max(n_ratings) AS max_size
    FROM user_days
)
"""

_BURSTS = """
bursts AS (
    SELECT movie_id, rating_date, title, n_ratings, day_avg, movie_avg,
           movie_avg - day_avg AS deviation, n_ratings / movie_count AS share,
           n_ratings * (movie_avg - day_avg) AS score
    FROM (SELECT movie_id, rating_date, count(*) AS n_ratings, sum(stars) / count(*) AS day_avg
          FROM counted WHERE ts IS NOT NULL GROUP BY movie_id, rating_date)
    JOIN (SELECT movie_id, count(*) AS movie_count, sum(stars) / count(*) AS movie_avg
          FROM counted GROUP BY movie_id) USING (movie_id)
    JOIN movies USING (movie_id)
    WHERE n_ratings >= 30 AND movie_avg >= 3.3 AND movie_avg - day_avg >= 0.8
),
votes AS (
    SELECT movie_id, rating_date, user_id, count(*) AS n_low
    FROM counted SEMI JOIN bursts USING (movie_id, rating_date)
    WHERE stars <= 1.0 AND user_id IS NOT NULL GROUP BY ALL
)
"""

_EVENTS_WITH_LATE_FLAG = f"""
judged AS (
    SELECT *, coalesce(window_start + 24 <= clock, false) AS is_late FROM (
        SELECT *, max(ts) OVER (PARTITION BY alert_rule ORDER BY trigger_start
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM (SELECT *, {tumbling_window_start("epoch(arrived_at)")} AS trigger_start FROM rule_events)
    )
)
"""

USER_DAYS = f"{with_ctes(HISTORY, _USER_DAYS)} SELECT * FROM user_days"

TOP_USER_DAYS = f"""{with_ctes(HISTORY, _USER_DAYS)}
SELECT row_number() OVER (ORDER BY n_ratings DESC, user_id, rating_date)::INT AS rank_no, *
FROM user_days QUALIFY rank_no <= 12
"""

ACTIVITY_SUMMARY = f"{with_ctes(HISTORY, _USER_DAYS)} SELECT * FROM summary"

ACTIVITY_HISTOGRAM = f"""{with_ctes(HISTORY, _USER_DAYS)},
bins AS (
    SELECT *, pow(max_size, (bin_no - 1) / 49) AS lo, pow(max_size, bin_no / 49) AS hi
    FROM (SELECT *, unnest(range(1, if(max_size = 1, 2, 50)))::INT AS bin_no
          FROM summary WHERE n_user_days > 0)
)
SELECT bin_no, lo, hi,
       (SELECT count(*) FROM user_days
        WHERE n_ratings >= lo - 1e-9 AND (n_ratings < hi - 1e-9 OR hi = max_size)) AS n_user_days,
       median_size, p99_size, max_size
FROM bins
"""

HEAVY_RATER_PROFILES = f"""{with_ctes(HISTORY, _USER_DAYS)}
SELECT user_id, rating_date, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       max(ts) - min(ts) AS span_seconds, count(DISTINCT stars) AS n_values,
       avg(stars) AS avg_rating
FROM history WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, rating_date HAVING count(*) > (SELECT p99_size FROM summary)
"""

BURSTS = f"{with_ctes(HISTORY, _BURSTS)} SELECT * FROM bursts"

TOP_BURSTS = f"""{with_ctes(HISTORY, _BURSTS)}
SELECT row_number() OVER (ORDER BY score DESC, movie_id, rating_date)::INT AS rank_no, *
FROM bursts QUALIFY rank_no <= 12
"""

BURST_TIMELINE = f"""{with_ctes(HISTORY, _BURSTS)}
SELECT movie_id, title, rating_date, count(stars) AS n_ratings, avg(stars) AS day_avg
FROM history
JOIN (SELECT movie_id, title FROM bursts ORDER BY score DESC, movie_id LIMIT 1) USING (movie_id)
WHERE ts IS NOT NULL GROUP BY movie_id, title, rating_date
"""

ANOMALY_REPORT = f"""
SELECT 'burst' AS section, rank_no, movie_id AS subject_id, title, rating_date, n_ratings, score
FROM ({TOP_BURSTS})
UNION ALL
SELECT 'user_day', rank_no, user_id, NULL, rating_date, n_ratings, NULL FROM ({TOP_USER_DAYS})
"""

BURST_PARTICIPANTS = f"""{with_ctes(HISTORY, _BURSTS)}
SELECT votes.*, n_user_rows, first_date = rating_date AS is_first_day
FROM votes
JOIN (SELECT user_id, count(*) AS n_user_rows, min(rating_date) AS first_date
      FROM history GROUP BY user_id) USING (user_id)
"""

ABUSE_RINGS = f"""{with_ctes(HISTORY, _BURSTS)},
members AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY movie_id, rating_date) AS crew FROM votes
),
shared AS (
    SELECT DISTINCT one.crew, other.crew AS other_crew
    FROM members AS one JOIN members AS other USING (user_id)
),
reached AS (
    SELECT crew, crew AS origin FROM shared
    UNION
    SELECT other_crew, origin FROM reached JOIN shared USING (crew) WHERE origin < other_crew
),
users AS (
    SELECT user_id, count(*) AS n_bursts, min(origin) AS ring_id
    FROM members JOIN (SELECT crew, min(origin) AS origin FROM reached GROUP BY crew) USING (crew)
    GROUP BY user_id
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM users
"""

ADJUSTED_MOVIE_RATINGS = f"""{with_ctes(HISTORY, _BURSTS, rule_alert_ctes("ratings"))},
marked AS (
    SELECT movie_id, stars, bursts.score IS NOT NULL OR alerts.n_events IS NOT NULL AS suspect
    FROM counted
    LEFT JOIN bursts USING (movie_id, rating_date)
    LEFT JOIN alerts ON alert_rule = 'user_flood' AND subject_id = user_id
                    AND window_start = {tumbling_window_start("ts")}
)
SELECT movie_id, count(*) AS n_ratings, avg(stars) AS avg_rating,
       count(*) FILTER (suspect) AS n_suspect, avg(stars) FILTER (NOT suspect) AS adjusted_avg
FROM marked SEMI JOIN movies USING (movie_id) GROUP BY movie_id
"""

HISTORY_ALERTS = f"{with_ctes(rule_alert_ctes('ratings'))} SELECT * FROM alerts"

THRESHOLD_SWEEP = f"""{with_ctes(EVENTS, rule_alert_ctes("decoded"))},
settings AS (
    SELECT *, unnest(range(2, 11))::INT AS min_count FROM (
        SELECT *, unnest([12, 60, 300]) AS window_seconds
        FROM (SELECT unnest(['low_rating', 'user_flood']) AS alert_rule)
    )
),
counts AS (
    SELECT alert_rule, window_seconds, subject_id, count(*) AS n_events
    FROM (SELECT *, unnest([12, 60, 300]) AS window_seconds FROM rule_events)
    GROUP BY alert_rule, window_seconds, subject_id, {tumbling_window_start("ts", "window_seconds")}
)
SELECT alert_rule, window_seconds, min_count,
       count(*) FILTER (n_events >= min_count) AS n_alerts,
       count(DISTINCT subject_id) FILTER (n_events >= min_count) AS n_subjects
FROM settings LEFT JOIN counts USING (alert_rule, window_seconds) GROUP BY ALL
"""

LATE_EVENTS = f"""{with_ctes(EVENTS, rule_alert_ctes("decoded"), _EVENTS_WITH_LATE_FLAG)}
SELECT alert_rule, message_id, subject_id, window_start, clock - ts AS behind_seconds
FROM judged WHERE is_late
"""

ALERT_HISTORY = f"""{with_ctes(EVENTS, rule_alert_ctes("decoded"), _EVENTS_WITH_LATE_FLAG)}
SELECT DISTINCT alert_rule, subject_id, window_start, trigger_start,
       count(*) OVER (PARTITION BY alert_rule, subject_id, window_start ORDER BY trigger_start)
           AS n_events
FROM judged WHERE NOT is_late QUALIFY n_events >= threshold
"""

LATENESS_SWEEP = f"""{with_ctes(EVENTS, rule_alert_ctes("decoded"), _EVENTS_WITH_LATE_FLAG)}
SELECT alert_rule, lateness_seconds,
       count(*) FILTER (window_start + 12 + lateness_seconds <= clock) AS n_late,
       count(*) AS n_events, n_late / n_events AS late_share
FROM (SELECT *, unnest([0, 12, 60, 300, 3600, 86400]) AS lateness_seconds FROM judged)
GROUP BY alert_rule, lateness_seconds
"""
