"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from larder.ingest.sql import WITH_RESULTS
from larder.models.sql import WITH_MODELS
from larder.plans.sql import FACT_COLUMNS, LATEST_REVISIONS

STREAM_INGEST = f"""{WITH_RESULTS}
SELECT DISTINCT ON (video_id) video_id, left(title, 500) AS title,
    left(channel_title, 200) AS channel_title, published_at, mentioned_foods
FROM food_results ANTI JOIN handled USING (video_id) ORDER BY fetched_at, response_id, item_position
"""

# Surrogate keys are omitted: they depend on the batch in which a food or channel first arrives.
FACTS_WITHOUT_KEYS = f"{WITH_MODELS} SELECT {FACT_COLUMNS} FROM facts"

STREAM_NUTRITION_UPSERT = f"""
SELECT * FROM {LATEST_REVISIONS}
UNION ALL BY NAME SELECT DISTINCT * FROM raw_foods ANTI JOIN food_revisions USING (fdc_id)
"""

STREAM_FOOD_COUNTS = f"""{WITH_MODELS}
SELECT food_name, count(DISTINCT video_id) AS video_mention_count,
    min(published_date) AS first_mentioned, max(published_date) AS last_mentioned,
    (last_mentioned - first_mentioned)::INT AS days_active
FROM listed GROUP BY 1
"""

STREAM_WEEKLY_MENTIONS = f"""{WITH_MODELS}
SELECT week_start, food_name, count(*) AS video_count,
    count(*) FILTER (first_loaded_at >= week_start + 14) AS late_videos
FROM (
    SELECT date_trunc('week', published_at)::DATE AS week_start, food_name, video_id,
        min(loaded_at) AS first_loaded_at
    FROM listed GROUP BY ALL
) GROUP BY 1, 2
"""

STREAM_LOAD_QUALITY = """
SELECT loaded_at::DATE AS load_date, count(*) AS row_count, row_count - count(title) AS null_titles,
    row_count - count(published_at) AS null_published,
    row_count - count(channel_title) AS null_channels,
    count(*) FILTER (year(published_at) NOT BETWEEN 2020 AND 2026) AS years_out_of_range,
    row_count - count(DISTINCT video_id) AS repeated_rows,
    null_titles + null_published + null_channels + years_out_of_range + repeated_rows = 0 AS passed
FROM raw_videos GROUP BY 1
"""
