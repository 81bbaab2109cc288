"""DuckDB reference SQL for the ingest queries, used in tests to validate the Spark jobs."""

from larder.models.sql import KEYWORD_LIST
from larder.vocabulary import SEARCH_PHRASES

WITH_RESULTS = rf"""
WITH RECURSIVE responses AS (
    SELECT *, fetched_at::DATE AS fetch_date, count(*) AS deliveries,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
    FROM search_responses GROUP BY ALL
),
items AS (
    SELECT *, unnest(list) AS item, generate_subscripts(list, 1)::INT AS item_position
    FROM (
        SELECT * EXCLUDE (body, document), json_extract(document, '$.items[*]') AS list
        FROM responses
    )
),
results AS (
    SELECT response_id, item_position, search_phrase, fetched_at, fetch_date,
        item ->> '$.id.videoId' AS video_id, item ->> '$.snippet.title' AS title,
        ifnull(item ->> '$.snippet.description', '') AS description,
        item ->> '$.snippet.channelTitle' AS channel_title,
        try_strptime(
            regexp_extract(item ->> '$.snippet.publishedAt', '^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d'),
            '%Y-%m-%dT%H:%M:%S'
        ) AS published_at,
        video_id IS NOT NULL AND title IS NOT NULL AND channel_title IS NOT NULL
            AND published_at IS NOT NULL AS is_valid
    FROM items
),
food_results AS (
    SELECT *, array_to_string(hits, ',') AS mentioned_foods
    FROM (
        SELECT *, [k FOR k IN {KEYWORD_LIST} IF contains(text, k)] AS hits
        FROM (SELECT *, lower(title || ' ' || description) AS text FROM results WHERE is_valid)
    ) WHERE len(hits) > 0
),
handled AS (SELECT video_id FROM raw_videos UNION SELECT video_id FROM processed_videos),
mark AS (SELECT ifnull(max(published_at), '2026-12-28 02:00:00') FROM raw_videos),
batch AS (
    SELECT DISTINCT ON (video_id) video_id, title, description, channel_title, published_at,
        'https://video.example/watch?v=' || video_id AS url, mentioned_foods,
        year(published_at)::INT AS year
    FROM food_results WHERE published_at >= (FROM mark)
    ORDER BY fetched_at, response_id, item_position
),
loaded AS (
    SELECT * REPLACE (
        left(title, 500) AS title, left(description, 5000) AS description,
        left(channel_title, 200) AS channel_title
    ), TIMESTAMP '2027-01-04 02:00:00' AS loaded_at
    FROM batch ANTI JOIN handled USING (video_id)
)"""

SEARCH_RESULTS = f"{WITH_RESULTS} SELECT * EXCLUDE (fetch_date) FROM results"

EXTRACT_VIDEOS = f"{WITH_RESULTS} SELECT * FROM batch"

LOAD_RAW_VIDEOS = f"{WITH_RESULTS} SELECT * FROM loaded"

DAILY_LOAD_HISTORY = f"""{WITH_RESULTS},
nights AS MATERIALIZED (
    SELECT fetch_date, row_number() OVER (ORDER BY fetch_date) AS night
    FROM (SELECT DISTINCT fetch_date FROM responses)
),
offered AS MATERIALIZED (
    SELECT video_id, published_at, fetch_date, fetched_at, response_id, item_position,
        video_id NOT IN (FROM handled) AS is_new
    FROM food_results
),
history(night, run_date, mark, extracted_videos, inserted_videos, raw_rows, newest, added) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::TIMESTAMP, 0::BIGINT, 0::BIGINT, count(*),
        max(published_at), []::VARCHAR[]
    FROM raw_videos
    UNION ALL
    SELECT night, fetch_date, mark, count(video_id), count(*) FILTER (inserts),
        raw_rows + count(*) FILTER (inserts), greatest(newest, max(published_at) FILTER (inserts)),
        list_concat(any_value(added), list(video_id) FILTER (inserts))
    FROM (
        SELECT DISTINCT ON (video_id) tonight.*, video_id, published_at,
            is_new AND NOT list_contains(added, video_id) AS inserts
        FROM (
            SELECT nights.*, raw_rows, newest, added,
                ifnull(newest, fetch_date - INTERVAL 7 DAY + INTERVAL 2 HOUR) AS mark
            FROM history JOIN nights ON nights.night = history.night + 1
        ) tonight
        LEFT JOIN offered ON offered.fetch_date = tonight.fetch_date AND published_at >= mark
        ORDER BY fetched_at, response_id, item_position
    ) GROUP BY night, fetch_date, mark, raw_rows, newest
)
SELECT run_date, mark, extracted_videos, inserted_videos, raw_rows FROM history WHERE night > 0
"""

LEDGER_REPAIR = """
SELECT video_id,
    CASE WHEN l IS NULL THEN 'not_in_ledger' WHEN r IS NULL THEN 'not_in_raw'
        ELSE 'repeated_in_ledger' END AS problem,
    ifnull(r, 0) AS raw_rows, ifnull(l, 0) AS ledger_rows, ifnull(l, 1) AS ledger_rows_after
FROM (SELECT video_id, count(*) AS r FROM raw_videos GROUP BY 1)
FULL JOIN (SELECT video_id, count(*) AS l FROM processed_videos GROUP BY 1) USING (video_id)
WHERE l IS NULL OR r IS NULL OR l > 1
"""

RESPONSE_AUDIT = f"""{WITH_RESULTS}
SELECT fetch_date, count(*) AS responses, sum(deliveries - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (document IS NULL) AS unreadable, count(n) AS answered,
    count(*) FILTER (n IS NULL AND (document ->> '$.error') IS NOT NULL) AS failed,
    count(document) FILTER (n IS NULL AND (document ->> '$.error') IS NULL) AS no_results,
    ifnull(sum(valid), 0)::BIGINT AS valid_results,
    ifnull(sum(n - valid), 0)::BIGINT AS invalid_results
FROM responses LEFT JOIN (
    SELECT response_id, count(*) AS n, count(*) FILTER (is_valid) AS valid FROM results GROUP BY 1
) USING (response_id) GROUP BY 1
"""

NEXT_SEARCH_REQUESTS = f"""{WITH_RESULTS},
searches AS (
    SELECT search_phrase, fetched_at, response_id IN (SELECT response_id FROM results)
        OR (document IS NOT NULL AND (document ->> '$.error') IS NULL) AS succeeded
    FROM responses
    UNION ALL SELECT unnest({list(SEARCH_PHRASES)}), NULL, NULL
)
SELECT *, strftime(
    least(coalesce(last_success_at, first_failure_at - INTERVAL 7 DAYS), (FROM mark)),
    '%Y-%m-%dT%H:%M:%SZ'
) AS published_after, 50 AS max_results
FROM (
    SELECT search_phrase, max(fetched_at) FILTER (succeeded) AS last_success_at,
        min(fetched_at) FILTER (NOT succeeded) AS first_failure_at
    FROM searches GROUP BY 1
)
"""

FIRST_RESULTS_PER_SEARCH = f"""{WITH_RESULTS}
SELECT search_phrase, fetch_date,
    row_number() OVER (
        PARTITION BY search_phrase, fetch_date ORDER BY fetched_at, response_id, item_position
    )::INT AS result_rank,
    response_id, item_position, video_id, is_valid
FROM results QUALIFY result_rank <= 50
"""

KEYWORD_HITS = f"""{WITH_RESULTS}
SELECT response_id, item_position, video_id, mentioned_foods, len(hits)::INT AS hit_count
FROM food_results
"""

VIDEOS_MISSED_BY_MARK = f"""{WITH_RESULTS}
SELECT video_id, max(published_at) AS published_at, min(fetched_at) AS first_fetched_at
FROM food_results ANTI JOIN handled USING (video_id)
GROUP BY 1 HAVING max(food_results.published_at) < (SELECT max(published_at) FROM raw_videos)
"""

SEARCH_PHRASE_YIELD = f"""{WITH_RESULTS},
finds AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS phrases,
        video_id NOT IN (SELECT video_id FROM raw_videos) AS is_new
    FROM (SELECT DISTINCT search_phrase, video_id FROM food_results)
)
SELECT search_phrase,
    (SELECT count(*) FROM results r WHERE is_valid AND r.search_phrase = p.search_phrase)
        AS valid_results,
    count(video_id) AS food_videos, count(*) FILTER (is_new) AS new_videos,
    count(*) FILTER (phrases = 1) AS sole_videos
FROM (SELECT DISTINCT search_phrase FROM responses) p
LEFT JOIN finds USING (search_phrase) GROUP BY 1
"""
