"""Reference data quality queries in DuckDB SQL. Tests compare the Spark jobs against them."""

from larder.models.sql import FOOD_MENTIONS, STAGE_VIDEOS, WITH_MODELS
from larder.plans import sql as stored
from larder.quality.checks import Check
from larder.quality.suite import declared_checks


def _failing_values_sql(check: Check) -> str:
    table, column = check.table, check.column
    if check.condition:
        from_clause = (
            f"{table} WHERE NOT ({check.condition.replace('`', '')}) GROUP BY 1"
        )
    elif check.parent:
        orphans = f"{table} ANTI JOIN {check.parent} USING ({column})"
        from_clause = f"{orphans} WHERE {column} IS NOT NULL GROUP BY 1"
    else:
        from_clause = f"{table} GROUP BY 1 HAVING count({column}) > 1"
    return f"SELECT {column}::VARCHAR AS offending_value, count(*) AS row_count FROM {from_clause}"


def _union_all_checks(columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{check.table}' AS table_name, '{check.column}' AS column_name,
            '{check.name}' AS check_name, {columns} FROM ({_failing_values_sql(check)})"""
        for check in declared_checks()
    )


_WITH_STORED_MODELS = f"""
WITH food_mentions AS MATERIALIZED ({FOOD_MENTIONS}),
dim_date AS MATERIALIZED ({stored.DATE_DIMENSION}),
dim_channels AS MATERIALIZED ({stored.DIM_CHANNELS}),
dim_foods AS MATERIALIZED ({stored.DIM_FOODS}),
fact_mentions AS MATERIALIZED ({stored.FACT_MENTIONS}),
food_mart AS MATERIALIZED ({stored.FOOD_MART})"""

DECLARED_TESTS = f"""{_WITH_STORED_MODELS}
SELECT table_name, column_name, check_name,
    if(check_name = 'unique', bad_values, ifnull(bad_rows, 0))::BIGINT AS failures,
    failures = 0 AS passed
FROM ({_union_all_checks("count(*) AS bad_values, sum(row_count) AS bad_rows")})
"""

DECLARED_TEST_FAILURES = (
    f"{_WITH_STORED_MODELS} {_union_all_checks('offending_value, row_count')}"
)

USER_DECLARED_TESTS = f"""{_WITH_STORED_MODELS},
stage_videos AS ({STAGE_VIDEOS}),
counted(test_name, severity, failures) AS (
    SELECT 'entry_known', 'error', count(usda_fdc_id)
    FROM dim_foods ANTI JOIN raw_foods ON usda_fdc_id = fdc_id
    UNION ALL SELECT 'day_known', 'warn', count(published_date)
    FROM food_mentions ANTI JOIN dim_date ON published_date = full_date
    UNION ALL SELECT 'name_known', 'warn', count(food_name)
    FROM food_revisions ANTI JOIN raw_foods USING (food_name)
    UNION ALL SELECT 'video_logged', 'error', count(video_id)
    FROM raw_videos ANTI JOIN processed_videos USING (video_id)
    UNION ALL SELECT 'ledger_once', 'warn', count(*)
    FROM (SELECT video_id FROM processed_videos GROUP BY 1 HAVING count(video_id) > 1)
    UNION ALL SELECT 'ledger_status', 'warn', count(*)
    FROM processed_videos WHERE processing_status <> 'SUCCESS'
    UNION ALL SELECT 'has_channel', 'error', count(*)
    FROM stage_videos WHERE channel_title_clean IS NULL
    UNION ALL SELECT 'year_agrees', 'warn', count(*) FROM stage_videos WHERE year <> year_int
    UNION ALL SELECT 'span_valid', 'warn', count(*) FROM food_mart WHERE days_active < 0
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
"""

RAW_VIDEO_QUARANTINE = """
SELECT video_id, loaded_at, concat_ws(',',
    if(title IS NULL, 'missing_title', NULL),
    if(published_at IS NULL, 'missing_published_at', NULL),
    if(channel_title IS NULL, 'missing_channel', NULL),
    if(year(published_at) NOT BETWEEN 2020 AND 2026, 'year_out_of_range', NULL),
    if(count(*) OVER (PARTITION BY video_id) > 1, 'repeated_id', NULL)
) AS reasons
FROM raw_videos QUALIFY reasons <> ''
"""

DUPLICATE_VIDEO_IDS = """
SELECT video_id, count(*) AS row_count, count(DISTINCT loaded_at) AS load_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT [published_at]) > 1 AS published_differs,
    count(DISTINCT [mentioned_foods]) > 1 AS foods_differ
FROM raw_videos GROUP BY 1 HAVING count(*) > 1
"""

SOURCE_FRESHNESS = """
SELECT table_name, last_arrival,
    (epoch_us(TIMESTAMP '2027-01-04 02:00:00') - epoch_us(last_arrival)) / 3.6e9 AS age_hours,
    recent_rows, recent_rows > 0 AS is_fresh
FROM (
    SELECT 'raw_videos', max(loaded_at), count(*) FILTER (loaded_at >= '2027-01-02 02:00:00')
    FROM raw_videos
    UNION ALL
    SELECT 'search_responses', max(fetched_at),
        count(*) FILTER (fetched_at >= '2027-01-02 02:00:00')
    FROM search_responses
) sources(table_name, last_arrival, recent_rows)
"""

NUTRITION_NAME_CONFLICTS = f"""{WITH_MODELS}
SELECT food_name AS food_name_normalized, count(*) AS entry_count, min(fdc_id) AS chosen_fdc_id,
    min(calories) AS min_calories, max(calories) AS max_calories, min(protein_g) AS min_protein_g,
    max(protein_g) AS max_protein_g
FROM entries WHERE food_name <> '' GROUP BY 1 HAVING count(*) > 1
"""

NUTRITION_VALUE_CHECKS = f"""{WITH_MODELS}
SELECT fdc_id, column_name,
    CASE WHEN bad_value IS NULL THEN 'missing' WHEN bad_value < 0 THEN 'negative'
        WHEN bad_value > if(column_name = 'calories', 900, 100) THEN 'too_large' END AS problem,
    bad_value
FROM entries
UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (protein_g, carbs_g, fat_g, calories))
WHERE problem IS NOT NULL
"""

FACT_REJECTS = f"""{WITH_MODELS}
SELECT video_id, food_name, published_date,
    CASE WHEN channel_title IS NOT NULL THEN 'outside_calendar'
        WHEN year(published_at) BETWEEN 2020 AND 2026 THEN 'no_channel' ELSE 'both' END AS reason
FROM mentions ANTI JOIN facts USING (video_id, food_name)
"""

CHANNEL_SPELLING_COLLISIONS = f"""{WITH_MODELS}
SELECT channel_title_normalized, channel_title, min(published_date) AS first_video_date,
    count(DISTINCT video_id) AS total_videos,
    count(*) OVER (PARTITION BY channel_title_normalized) AS spelling_count
FROM staged WHERE channel_title IS NOT NULL GROUP BY 1, 2 QUALIFY spelling_count > 1
"""

STALE_DIMENSION_ORPHANS = f"""{WITH_MODELS}
SELECT 'dim_foods' AS dimension_name, food_name AS missing_value, count(*) AS fact_count,
    min(published_date) AS first_published
FROM facts ANTI JOIN (FROM mentions_by_run WHERE run = 1) USING (food_name) GROUP BY 2
UNION ALL
SELECT 'dim_channels', channel_title_normalized, count(*), min(published_date)
FROM facts ANTI JOIN (FROM channels_by_run WHERE run = 1)
USING (channel_title_normalized) GROUP BY 2
"""

INCREMENTAL_DRIFT = f"""{WITH_MODELS}
SELECT food_name, count(kept.run) AS incremental_videos, count(facts.run) AS rebuilt_videos,
    count(*) - count(kept.run) AS missing_videos, count(*) - count(facts.run) AS stale_videos
FROM {stored.INCREMENTAL_FACTS} kept FULL JOIN facts USING (video_id, food_name) GROUP BY 1
"""
