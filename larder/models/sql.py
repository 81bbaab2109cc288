"""Reference DuckDB SQL for the models, run on the input tables to verify Spark output in tests."""

from larder.functions.foods import NUTRIENTS
from larder.vocabulary import (
    KEYWORDS,
    MACRONUTRIENTS,
    SPORTS_NUTRITION,
    SYNONYMS,
    WHOLE_FOODS,
)

KEYWORD_LIST = str(list(KEYWORDS))

SYNONYM_ROWS = ", ".join(
    str((synonym, name)) for name, synonyms in SYNONYMS.items() for synonym in synonyms
)

# Use isnan: Parquet statistics exclude NaN, so a direct comparison could wrongly skip row groups.
MEASURED_NUTRIENTS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in NUTRIENTS
)

# CTEs over a `videos` relation. Those suffixed by_run hold the data visible to the earlier run as
# run 1 and the data visible to the later run as run 2.
MODEL_TABLES = f"""
synonyms(entry, canonical) AS (VALUES {SYNONYM_ROWS}),
staged AS (
    SELECT video_id, trim(title, ' ') AS video_title, trim(channel_title, ' ') AS channel_title,
        lower(trim(channel_title, ' ')) AS channel_title_normalized, published_at,
        published_at::DATE AS published_date, strftime(published_at, '%Y%m%d')::INT AS date_key,
        mentioned_foods, loaded_at, if(loaded_at < '2025-01-01', [1, 2], [2]) AS runs
    FROM videos WHERE title IS NOT NULL AND published_at IS NOT NULL
),
listed AS (
    SELECT *, coalesce(canonical, entry) AS food_name
    FROM (
        SELECT *, lower(trim(unnest(string_split(mentioned_foods, ',')), ' ')) AS entry FROM staged
    )
    LEFT JOIN synonyms USING (entry) WHERE entry <> ''
),
mentions_by_run AS (
    SELECT DISTINCT ON (run, video_id, food_name) * FROM (SELECT *, unnest(runs) AS run FROM listed)
    ORDER BY published_date DESC, loaded_at DESC
),
facts_by_run AS (
    FROM mentions_by_run
    WHERE channel_title IS NOT NULL AND year(published_at) BETWEEN 2020 AND 2026
),
mentions AS (FROM mentions_by_run WHERE run = 2),
facts AS (FROM facts_by_run WHERE run = 2),
channels_by_run AS (
    SELECT run, channel_title_normalized,
        first(channel_title ORDER BY published_date, channel_title) AS channel_title,
        min(published_date) AS first_video_date, count(DISTINCT video_id) AS total_videos
    FROM (SELECT *, unnest(runs) AS run FROM staged WHERE channel_title IS NOT NULL) GROUP BY 1, 2
),
entries AS (
    SELECT DISTINCT fdc_id, lower(trim(food_name, ' ')) AS food_name, {MEASURED_NUTRIENTS}
    FROM raw_foods
),
named_entries AS (
    SELECT DISTINCT ON (food_name) * FROM entries WHERE food_name <> '' ORDER BY fdc_id
),
foods AS (
    SELECT food_name, food_name AS food_name_normalized,
        food_name IN {MACRONUTRIENTS} AS is_macronutrient,
        food_name IN {SPORTS_NUTRITION} AS is_sports_nutrition,
        food_name IN {WHOLE_FOODS} AS is_whole_food, fdc_id AS usda_fdc_id,
        ifnull(protein_g, 0) AS protein_g, ifnull(carbs_g, 0) AS carbs_g, ifnull(fat_g, 0) AS fat_g,
        ifnull(calories, 0) AS calories, added_in_run
    FROM (SELECT food_name, min(run) AS added_in_run FROM mentions_by_run GROUP BY 1)
    LEFT JOIN named_entries USING (food_name)
),
mart AS (
    SELECT food_name, food_name_normalized, is_macronutrient, is_sports_nutrition, is_whole_food,
        n AS video_mention_count, total_mentions, first_mentioned, last_mentioned,
        (last_mentioned - first_mentioned)::INT AS days_active, protein_g AS usda_protein_g,
        carbs_g AS usda_carbs_g, fat_g AS usda_fat_g, calories AS usda_calories,
        row_number() OVER (ORDER BY n DESC, food_name)::INT AS mention_rank,
        row_number() OVER (PARTITION BY is_macronutrient ORDER BY n DESC, food_name)::INT
            AS rank_within_category
    FROM foods JOIN (
        SELECT food_name, count(DISTINCT video_id) AS n, count(*) AS total_mentions,
            min(published_date) AS first_mentioned, max(published_date) AS last_mentioned
        FROM facts GROUP BY 1
    ) USING (food_name)
)"""

WITH_MODELS = f"WITH RECURSIVE videos AS (FROM raw_videos), {MODEL_TABLES}"

STAGE_VIDEOS = """
SELECT video_id, trim(title, ' ') AS title_clean, trim(description, ' ') AS description_clean,
    trim(channel_title, ' ') AS channel_title_clean, published_at,
    published_at::DATE AS published_date, year(published_at)::INT AS year,
    quarter(published_at)::INT AS quarter, month(published_at)::INT AS month,
    strftime(published_at, '%b') AS month_name,
    strftime(published_at, '%w')::INT AS day_of_week, url,
    string_split(mentioned_foods, ',') AS extracted_foods, raw_videos.year AS year_int, loaded_at
FROM raw_videos WHERE title IS NOT NULL AND published_at IS NOT NULL
"""

FOOD_MENTIONS = f"""{WITH_MODELS}
SELECT video_id, food_name, video_title AS title_clean, published_date,
    year(published_at)::INT AS year, month(published_at)::INT AS month
FROM mentions
"""

MACRO_CALORIE_SHARES = f"""{WITH_MODELS}
SELECT fdc_id, food_name AS food_name_normalized,
    if(calories > 0, 400 * protein_g / calories, NULL) AS protein_pct,
    if(calories > 0, 400 * carbs_g / calories, NULL) AS carbs_pct,
    if(calories > 0, 900 * fat_g / calories, NULL) AS fat_pct
FROM entries
"""

ENTRY_VERSIONS = """
WITH states AS (
    SELECT DISTINCT fdc_id, protein_g, carbs_g, fat_g, calories, NULL::TIMESTAMP AS valid_from
    FROM raw_foods
    UNION ALL (
        SELECT DISTINCT ON (fdc_id, revised_at)
            fdc_id, protein_g, carbs_g, fat_g, calories, revised_at
        FROM food_revisions ORDER BY revision_id DESC
    )
),
changes AS (
    FROM states
    QUALIFY [protein_g, carbs_g, fat_g, calories] IS DISTINCT FROM
        lag([protein_g, carbs_g, fat_g, calories])
        OVER (PARTITION BY fdc_id ORDER BY valid_from NULLS FIRST)
)
SELECT fdc_id, (row_number() OVER entry)::INT AS version, protein_g, carbs_g, fat_g, calories,
    valid_from, lead(valid_from) OVER entry AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW entry AS (PARTITION BY fdc_id ORDER BY valid_from NULLS FIRST)
"""

NUTRITION_AS_OF_MENTIONS = f"""{WITH_MODELS},
versions AS (
    SELECT fdc_id, version, valid_from, valid_to, {MEASURED_NUTRIENTS} FROM ({ENTRY_VERSIONS})
)
SELECT video_id, food_name, published_at, usda_fdc_id, version, valid_from, valid_to,
    {", ".join(f"ifnull(versions.{name}, 0) AS {name}" for name in NUTRIENTS)}
FROM facts JOIN foods USING (food_name)
LEFT JOIN versions ON fdc_id = usda_fdc_id
    AND ifnull(valid_from <= published_at, true) AND ifnull(published_at < valid_to, true)
"""
