"""DuckDB reference SQL for the reports, used in tests to validate the Spark jobs."""

from larder.models.sql import WITH_MODELS

TOP_FOODS = f"""{WITH_MODELS}
SELECT mention_rank, food_name, video_mention_count, usda_protein_g, usda_calories
FROM mart WHERE mention_rank <= 5
"""

MACRONUTRIENT_MENTIONS = f"""{WITH_MODELS}
SELECT food_name, video_mention_count, rank_within_category FROM mart WHERE is_macronutrient
"""

TOP_REAL_FOODS = f"""{WITH_MODELS}
SELECT rank_within_category, food_name, video_mention_count, is_sports_nutrition
FROM mart WHERE NOT is_macronutrient AND rank_within_category <= 10
"""

OVERLOOKED_FOODS = f"""{WITH_MODELS}
SELECT food_name, video_mention_count, usda_protein_g, usda_calories,
    400 * usda_protein_g / usda_calories AS protein_calorie_pct
FROM mart WHERE usda_calories > 0 AND usda_calories <= 8 * usda_protein_g
    AND 20 * video_mention_count <= (SELECT max(video_mention_count) FROM mart)
"""

PROTEIN_MYTH = f"""{WITH_MODELS}
SELECT food_name, count(*) AS video_mention_count, usda_fdc_id IS NOT NULL AS has_nutrition,
    protein_g AS usda_protein_g, carbs_g AS usda_carbs_g,
    carbs_g > protein_g AS more_carbs_than_protein
FROM facts JOIN foods USING (food_name) WHERE contains(food_name, 'protein') GROUP BY ALL
"""

FOOD_TREND_BY_YEAR = f"""{WITH_MODELS},
yearly AS (
    SELECT grid.food_name, year::INT AS year, count(video_id) AS video_count
    FROM (SELECT food_name, unnest(range(2020, 2027)) AS year FROM mart) grid
    LEFT JOIN facts ON facts.food_name = grid.food_name AND year(published_at) = year GROUP BY 1, 2
)
SELECT *, video_count - lag(video_count) OVER food AS yoy_change,
    100 * yoy_change / nullif(lag(video_count) OVER food, 0) AS yoy_pct
FROM yearly WINDOW food AS (PARTITION BY food_name ORDER BY year)
"""

FASTEST_GROWING_FOODS = f"""
SELECT row_number() OVER (ORDER BY yearly_growth DESC, food_name)::INT AS growth_rank, *
FROM (
    SELECT food_name, sum((year - 2023) * video_count) / 28 AS yearly_growth,
        (count(*) FILTER (yoy_change > 0))::INT AS rising_years
    FROM ({FOOD_TREND_BY_YEAR}) GROUP BY 1
) QUALIFY growth_rank <= 10
"""

ROLLING_FOOD_MENTIONS = f"""{WITH_MODELS},
daily AS (SELECT food_name, published_date, count(*) AS video_count FROM facts GROUP BY ALL)
SELECT today.*,
    (sum(past.video_count) FILTER (today.published_date - past.published_date < 28))::BIGINT
        AS videos_28d,
    sum(past.video_count)::BIGINT AS videos_to_date
FROM daily today
JOIN daily past ON past.food_name = today.food_name AND past.published_date <= today.published_date
GROUP BY ALL
"""

CATEGORY_SHARE_BY_MONTH = f"""{WITH_MODELS}
SELECT *, mention_count / sum(mention_count) OVER (PARTITION BY month_start) AS mention_share
FROM (
    SELECT date_trunc('month', published_date)::DATE AS month_start,
        CASE WHEN is_macronutrient THEN 'macronutrient'
            WHEN is_sports_nutrition THEN 'sports_nutrition'
            WHEN is_whole_food THEN 'whole_food' ELSE 'other' END AS category,
        count(*) AS mention_count, count(DISTINCT video_id) AS video_count
    FROM facts JOIN foods USING (food_name) GROUP BY ALL
)
"""

PUBLISHING_ROLLUP = f"""{WITH_MODELS}
SELECT coalesce(m, q, y, 'all') AS period,
    CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter'
        WHEN y IS NOT NULL THEN 'year' ELSE 'all' END AS period_kind,
    count(*) AS mention_count, count(DISTINCT video_id) AS video_count,
    count(DISTINCT channel_title_normalized) AS channel_count,
    count(DISTINCT food_name) AS food_count
FROM (
    SELECT *, strftime(published_at, '%Y') AS y, y || '-Q' || quarter(published_at) AS q,
        strftime(published_at, '%Y-%m') AS m
    FROM facts
) GROUP BY ROLLUP (y, q, m)
"""

TOP_CHANNELS = f"""{WITH_MODELS}
SELECT row_number() OVER (ORDER BY video_count DESC, channel_title_normalized)::INT
    AS channel_rank, *
FROM (
    SELECT channel_title_normalized, count(DISTINCT video_id) AS video_count,
        count(*) AS total_mentions, count(DISTINCT food_name) AS food_count
    FROM facts GROUP BY 1 HAVING video_count >= 3
) QUALIFY channel_rank <= 15
"""

CHANNEL_TOP_FOODS = f"""{WITH_MODELS}
SELECT channel_title_normalized,
    row_number() OVER (channel ORDER BY count(*) DESC, food_name)::INT AS food_rank, food_name,
    count(*) AS video_count, count(*) / sum(count(*)) OVER channel AS mention_share
FROM facts GROUP BY channel_title_normalized, food_name
WINDOW channel AS (PARTITION BY channel_title_normalized) QUALIFY food_rank <= 3
"""

CHANNEL_NUTRITION_PROFILE = f"""{WITH_MODELS}
SELECT channel_title_normalized, count(*) AS mention_count, count(usda_fdc_id) AS matched_count,
    avg(protein_g) AS avg_protein_g, avg(carbs_g) AS avg_carbs_g, avg(fat_g) AS avg_fat_g,
    avg(calories) AS avg_calories
FROM facts LEFT JOIN (FROM foods WHERE usda_fdc_id IS NOT NULL) USING (food_name) GROUP BY 1
"""

CHANNEL_COHORTS = f"""{WITH_MODELS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM (SELECT *, year(first_video_date)::INT AS cohort_year FROM channels_by_run WHERE run = 2)
)
SELECT cohort_year, year(published_at)::INT AS active_year,
    count(DISTINCT channel_title_normalized) AS channel_count,
    count(DISTINCT video_id) AS video_count,
    channel_count / any_value(cohort_size) AS retention
FROM staged JOIN members USING (channel_title_normalized) GROUP BY 1, 2
"""

CHANNEL_RENAME_GROUPS = """
WITH RECURSIVE titled AS (
    SELECT DISTINCT video_id, lower(trim(channel_title, ' ')) AS channel FROM raw_videos
    WHERE channel <> ''
),
links AS (
    SELECT DISTINCT a.channel, b.channel AS other FROM titled a JOIN titled b USING (video_id)
),
reached AS (
    FROM links
    UNION SELECT reached.channel, links.other
    FROM reached JOIN links ON links.channel = reached.other
),
named AS (SELECT channel, min(other) AS group_name FROM reached GROUP BY 1)
SELECT channel AS channel_title_normalized, group_name, group_size, group_videos
FROM named JOIN (
    SELECT group_name, count(DISTINCT channel) AS group_size,
        count(DISTINCT video_id) AS group_videos
    FROM named JOIN titled USING (channel) GROUP BY 1
) USING (group_name)
"""

FOOD_PAIRS = f"""{WITH_MODELS},
counted AS (SELECT video_id, food_name, count(*) OVER (PARTITION BY food_name) AS n FROM mentions)
SELECT a.food_name AS food_a, b.food_name AS food_b, count(*) AS video_count,
    count(*) * (SELECT count(DISTINCT video_id) FROM mentions) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.food_name < b.food_name
GROUP BY 1, 2, a.n, b.n
"""

FREQUENT_FOOD_SETS = f"""{WITH_MODELS},
everyone AS (SELECT count(DISTINCT video_id) AS n FROM mentions),
grown(video_id, foods, last_food, set_size) AS (
    SELECT video_id, food_name, food_name, 1 FROM mentions
    UNION ALL
    SELECT grown.video_id, foods || ',' || food_name, food_name, set_size + 1
    FROM grown JOIN mentions ON mentions.video_id = grown.video_id AND food_name > last_food
    QUALIFY count(*) OVER (PARTITION BY foods, food_name)
        >= (SELECT greatest(2, n / 500) FROM everyone)
)
SELECT foods, set_size, count(*) AS video_count, count(*) / (FROM everyone) AS support
FROM grown WHERE set_size > 1 GROUP BY 1, 2
"""

# Exact baselines for validating the approximate queries.
EXACT_FOOD_REACH = f"""{WITH_MODELS}
SELECT food_name, count(DISTINCT video_id) AS videos,
    count(DISTINCT channel_title_normalized) AS channels
FROM listed GROUP BY 1
"""

EXACT_REACH_ROLLUP = f"""{WITH_MODELS}
SELECT food_name, period, count(*) AS mention_count,
    count(DISTINCT channel_title_normalized) AS channels
FROM (SELECT *, unnest([strftime(published_at, '%Y'), 'all']) AS period FROM facts) GROUP BY 1, 2
"""

EXACT_LOAD_LAGS = """
SELECT year(loaded_at) AS load_year, list_sort(list(date_diff('second', published_at, loaded_at)))
FROM raw_videos WHERE published_at IS NOT NULL GROUP BY 1
"""

EXACT_CHANNEL_ROWS = """
SELECT lower(trim(channel_title, ' ')) AS channel, count(*) AS row_count
FROM raw_videos WHERE channel_title IS NOT NULL GROUP BY 1
"""
