"""Reference DuckDB SQL for the stored tables. Tests compare the Spark jobs' output against it."""

from larder.ingest.sql import WITH_RESULTS
from larder.models.sql import (
    ENTRY_VERSIONS,
    MEASURED_NUTRIENTS,
    MODEL_TABLES,
    WITH_MODELS,
)


def _with_surrogate_keys(
    relation: str, natural_key: str, surrogate_key: str, run: str = "1"
) -> str:
    """Return SQL that assigns surrogate keys to `relation` based on the run that adds each row."""
    bucket = f"('0x' || left(md5({natural_key}), 3))::INT"
    row_index = (
        f"row_number() OVER (PARTITION BY {run}, {bucket} ORDER BY {natural_key}) - 1"
    )
    return f"""(
    SELECT place + if({run} = 1, 0, ifnull(max(place) FILTER ({run} = 1) OVER (), 0)) AS {surrogate_key},
        * EXCLUDE (place)
    FROM (SELECT *, ({row_index}) * 4096 + {bucket} + 1 AS place FROM {relation})
)"""


def _channels_after_two_runs(values_from_run: str) -> str:
    subquery = f"""(
    SELECT * EXCLUDE (run), min(run) OVER (PARTITION BY channel_title_normalized) AS added_in_run
    FROM channels_by_run QUALIFY run = {values_from_run}
)"""
    return _with_surrogate_keys(
        subquery, "channel_title_normalized", "channel_key", "added_in_run"
    )


_CHANNELS = "(SELECT * EXCLUDE (run) FROM channels_by_run WHERE run = 2)"
_KEYED_CHANNELS = _with_surrogate_keys(
    _CHANNELS, "channel_title_normalized", "channel_key"
)
_KEYED_FOODS = _with_surrogate_keys("foods", "food_name", "food_key")
_KEYED_MART = f"SELECT food_key, mart.* FROM mart JOIN {_KEYED_FOODS} USING (food_name)"
_AFTER_DAILY_RUN = f"""{WITH_RESULTS},
videos AS (FROM raw_videos UNION ALL FROM loaded), {MODEL_TABLES}"""

FACT_COLUMNS = (
    "video_id, food_name, channel_title_normalized, date_key, video_title, published_at"
)

LATEST_REVISIONS = """(
    SELECT DISTINCT ON (fdc_id) fdc_id, food_name, protein_g, carbs_g, fat_g, calories, fiber_g,
        revision_id, revised_at
    FROM food_revisions ORDER BY revised_at DESC, revision_id DESC
)"""

DAILY_RUN = f"{_AFTER_DAILY_RUN} {_KEYED_MART}"

RUN_SUMMARY = f"""{_AFTER_DAILY_RUN}
SELECT (SELECT count(*) FROM batch) AS new_videos, (SELECT count(*) FROM videos) AS total_videos,
    (SELECT count(*) FROM facts) AS total_mentions,
    ifnull(string_agg(food_name, ', ' ORDER BY mention_rank), '') AS top_foods
FROM mart WHERE mention_rank <= 5
"""

DAILY_RUN_RESTART = f"""{_AFTER_DAILY_RUN}
SELECT video_id, (SELECT count(*) FROM videos v WHERE v.video_id = batch.video_id) AS raw_rows,
    greatest(1, (SELECT count(*) FROM processed_videos p WHERE p.video_id = batch.video_id))
        AS ledger_rows,
    (SELECT count(*) FROM facts f WHERE f.video_id = batch.video_id) AS fact_rows
FROM batch
"""

_MODEL_SIZES = """
    SELECT 'dim_date', 2557
    UNION ALL SELECT 'dim_channels', count(*) FROM channels_by_run WHERE run = 2
    UNION ALL SELECT 'dim_foods', count(*) FROM foods
    UNION ALL SELECT 'fact_mentions', count(*) FROM facts
    UNION ALL SELECT 'food_mart', count(*) FROM mart
"""

DAILY_RUN_TWICE = f"""{_AFTER_DAILY_RUN}
SELECT table_name, n AS rows_first, n AS rows_second, 0::BIGINT AS changed_rows
FROM (
    SELECT 'raw_videos' AS table_name, count(*) AS n FROM videos
    UNION ALL SELECT 'processed_videos', count(*) + (SELECT count(*) FROM processed_videos)
        FROM batch ANTI JOIN processed_videos USING (video_id)
    UNION ALL {_MODEL_SIZES}
)
"""

STAR_SCHEMA_BUILD = f"""{WITH_MODELS}
SELECT 'stage_videos' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'food_mentions', count(*) FROM mentions
UNION ALL {_MODEL_SIZES}
"""

DATE_DIMENSION = f"""{WITH_MODELS}
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date,
    count(DISTINCT video_id) AS video_count
FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days(day)
LEFT JOIN staged ON published_date = day GROUP BY day
"""

DIM_CHANNELS = f"{WITH_MODELS} SELECT * FROM {_KEYED_CHANNELS}"

DIM_FOODS = f"{WITH_MODELS} SELECT * EXCLUDE (added_in_run) FROM {_KEYED_FOODS}"

FACT_MENTIONS = f"""{WITH_MODELS}
SELECT {FACT_COLUMNS}, 1 AS mention_count, food_key, channel_key,
    concat(video_id, '_', food_key) AS mention_key
FROM facts JOIN {_KEYED_FOODS} f USING (food_name)
JOIN {_KEYED_CHANNELS} c USING (channel_title_normalized)
"""

FACT_CLUSTERED_READ = f"""{WITH_MODELS}
SELECT {FACT_COLUMNS} FROM facts WHERE published_at >= '2025-04-01' AND published_at < '2025-07-01'
"""

FOOD_MART = f"{WITH_MODELS} {_KEYED_MART}"

DIM_CHANNELS_INCREMENTAL = (
    f"{WITH_MODELS} SELECT * FROM {_channels_after_two_runs('added_in_run')}"
)

DIM_FOODS_INCREMENTAL = f"""{WITH_MODELS}
SELECT food_key, food_name, usda_fdc_id, protein_g, carbs_g, fat_g, calories, added_in_run
FROM {_with_surrogate_keys("foods", "food_name", "food_key", "added_in_run")}
"""

INCREMENTAL_FACTS = """(
    FROM facts_by_run QUALIFY run = min(run) OVER (PARTITION BY video_id)
)"""

FACT_MENTIONS_INCREMENTAL = f"""{WITH_MODELS}
SELECT {FACT_COLUMNS}, run AS added_in_run FROM {INCREMENTAL_FACTS}
"""

DIM_CHANNELS_OVERWRITE = f"""{WITH_MODELS}
SELECT later.* EXCLUDE (added_in_run),
    CASE WHEN added_in_run = 2 THEN 'inserted'
        WHEN later.channel_title = earlier.channel_title
            AND later.total_videos = earlier.total_videos
            AND later.first_video_date = earlier.first_video_date THEN 'unchanged'
        ELSE 'updated' END AS merge_action,
    if(added_in_run = 1, channel_key, NULL) AS first_run_key
FROM {_channels_after_two_runs("2")} later
LEFT JOIN (FROM channels_by_run WHERE run = 1) earlier USING (channel_title_normalized)
"""

DIM_FOODS_OVERWRITE = f"""{WITH_MODELS}
SELECT food_key, f.food_name, usda_fdc_id,
    if(revision_id IS NULL, f.protein_g, ifnull(r.protein_g, 0)) AS protein_g,
    if(revision_id IS NULL, f.carbs_g, ifnull(r.carbs_g, 0)) AS carbs_g,
    if(revision_id IS NULL, f.fat_g, ifnull(r.fat_g, 0)) AS fat_g,
    if(revision_id IS NULL, f.calories, ifnull(r.calories, 0)) AS calories,
    fiber_g, revision_id IS NOT NULL AS is_revised
FROM {_KEYED_FOODS} f LEFT JOIN (
    SELECT fdc_id, {MEASURED_NUTRIENTS}, fiber_g, revision_id FROM {LATEST_REVISIONS}
) r ON fdc_id = usda_fdc_id
"""

FACT_LATE_FOODS_MERGE = f"""{WITH_MODELS}
SELECT {FACT_COLUMNS},
    CASE WHEN min(run) OVER fact = 2 THEN 'inserted'
        WHEN count(DISTINCT (channel_title_normalized, video_title, published_at)) OVER fact > 1
        THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM facts_by_run WINDOW fact AS (PARTITION BY video_id, food_name) QUALIFY run = max(run) OVER fact
"""

NUTRITION_UPSERT = f"""
SELECT * EXCLUDE (revision_id, revised_at),
    if(fdc_id IN (SELECT fdc_id FROM raw_foods), 'updated', 'inserted') AS merge_action
FROM {LATEST_REVISIONS}
UNION ALL SELECT DISTINCT *, NULL, 'kept' FROM raw_foods ANTI JOIN food_revisions USING (fdc_id)
"""

NUTRITION_HISTORY = ENTRY_VERSIONS

SQL_ON_VIEWS = f"""{WITH_MODELS},
years AS (
    SELECT year(published_at)::INT AS year, count(*) AS staged_rows,
        count(DISTINCT video_id) AS video_count,
        count(DISTINCT video_id) FILTER (video_id NOT IN (SELECT video_id FROM mentions))
            AS videos_without_food
    FROM staged GROUP BY 1
)
SELECT years.*, count(food_name) AS mention_count, count(DISTINCT food_name) AS food_count
FROM years LEFT JOIN mentions ON year(published_at) = year GROUP BY 1, 2, 3, 4
"""

_OLD_AND_NEW_FOODS = """(
    SELECT food_name, min(run) AS run
    FROM (SELECT food_name, 1 AS run FROM foods UNION SELECT new_name, 2 FROM renamed) GROUP BY 1
)"""

SYNONYM_RESTATEMENT = f"""{WITH_MODELS},
moves AS (
    SELECT lower(trim(term, ' ')) AS name, min(lower(trim(food_name, ' '))) AS target
    FROM food_terms WHERE trim(term, ' ') <> '' AND trim(food_name, ' ') <> ''
    GROUP BY 1 HAVING target <> name
),
walks(food_name, name, path) AS (
    SELECT food_name, food_name, [food_name] FROM foods
    UNION ALL
    SELECT food_name, target, list_append(path, target) FROM walks JOIN moves USING (name)
    WHERE NOT list_contains(path, target)
),
renamed AS (
    SELECT food_name, coalesce(name, food_name) AS new_name
    FROM foods LEFT JOIN (FROM walks ANTI JOIN moves USING (name)) USING (food_name)
),
restated AS (
    SELECT new_name AS food_name, count(*) AS n, min(day) AS first_mentioned,
        max(day) AS last_mentioned, len(list_distinct(flatten(list(sources)))) AS source_foods
    FROM (
        SELECT video_id, new_name, max(published_date) AS day, list(food_name) AS sources
        FROM facts JOIN renamed USING (food_name) GROUP BY 1, 2
    ) GROUP BY 1
)
SELECT food_key, food_name, n AS video_mention_count, restated.first_mentioned,
    restated.last_mentioned, row_number() OVER (ORDER BY n DESC, food_name)::INT AS mention_rank,
    ifnull(calories, 0) AS usda_calories, source_foods,
    ifnull(mart.video_mention_count, 0) AS count_before, if(run = 1, food_key, NULL) AS key_before
FROM restated
JOIN {_with_surrogate_keys(_OLD_AND_NEW_FOODS, "food_name", "food_key", "run")} USING (food_name)
LEFT JOIN named_entries USING (food_name)
LEFT JOIN mart USING (food_name)
"""
