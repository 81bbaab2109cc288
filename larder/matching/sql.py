"""Brute-force DuckDB SQL for the text matching queries, used as a test reference for the Spark jobs."""

from larder.models.sql import KEYWORD_LIST, WITH_MODELS

_WITH_TEXTS = f"""
WITH RECURSIVE texts AS (
    SELECT DISTINCT *, lower(ifnull(title, '') || ' ' || ifnull(description, '')) AS text,
        [lower(trim(part, ' ')) FOR part IN string_split(ifnull(mentioned_foods, ''), ',')] AS parts
    FROM raw_videos
),
keywords AS (SELECT unnest({KEYWORD_LIST}) AS keyword),
terms AS (
    FROM (
        SELECT DISTINCT lower(trim(term, ' ')) AS term, lower(trim(food_name, ' ')) AS food_name
        FROM food_terms
    ) WHERE term <> '' AND food_name <> ''
)"""


def _has_whole_word(text: str, phrase: str) -> str:
    boundary = r"[^\p{L}\p{Nd}]"
    return f"regexp_matches({text}, '(^|{boundary})' || regexp_escape({phrase}) || '({boundary}|$)')"


KEYWORD_HITS_WHOLE_WORD = f"""{_WITH_TEXTS}
SELECT video_id, keyword,
    bool_or({_has_whole_word("lower(ifnull(title, ''))", "keyword")}) AS in_title
FROM texts JOIN keywords ON contains(text, keyword)
GROUP BY 1, 2 HAVING bool_or({_has_whole_word("text", "keyword")})
"""

KEYWORD_FALSE_HITS = f"""{_WITH_TEXTS}
SELECT keyword, count(DISTINCT video_id) AS substring_videos,
    count(DISTINCT video_id) FILTER ({_has_whole_word("text", "keyword")}) AS whole_word_videos,
    substring_videos - whole_word_videos AS inside_word_videos,
    inside_word_videos / nullif(substring_videos, 0) AS inside_word_share
FROM keywords LEFT JOIN texts ON contains(text, keyword) GROUP BY 1
"""

KEYWORD_BACKFILL = f"""{_WITH_TEXTS}
SELECT video_id, loaded_at, added_foods,
    concat_ws(',', nullif(mentioned_foods, ''), added_foods) AS mentioned_foods
FROM (
    SELECT *, array_to_string(
        [k FOR k IN {KEYWORD_LIST} IF contains(text, k) AND NOT list_contains(parts, k)], ','
    ) AS added_foods
    FROM texts
) WHERE added_foods <> ''
"""

VOCABULARY_MENTIONS = f"""{_WITH_TEXTS}
SELECT video_id, food_name,
    count(DISTINCT term) FILTER ({_has_whole_word("text", "term")}) AS term_count
FROM texts JOIN terms ON contains(text, term) GROUP BY 1, 2 HAVING term_count > 0
"""

RESOLVE_FOOD_TERMS = f"""{_WITH_TEXTS},
moves AS (SELECT term, min(food_name) AS target FROM terms GROUP BY 1 HAVING target <> term),
listed AS (
    SELECT listed_food, count(DISTINCT video_id) AS video_count
    FROM (SELECT video_id, unnest(parts) AS listed_food FROM texts)
    WHERE listed_food <> '' GROUP BY 1
),
walks(listed_food, term, path) AS (
    SELECT listed_food, listed_food, [listed_food] FROM listed
    UNION ALL
    SELECT listed_food, target, list_append(path, target) FROM walks JOIN moves USING (term)
    WHERE NOT list_contains(path, target)
)
SELECT listed_food, term AS food_name, (len(path) - 1)::INT AS hops, video_count
FROM listed LEFT JOIN (FROM walks ANTI JOIN moves USING (term)) USING (listed_food)
"""

NUTRITION_MATCH_SUGGESTIONS = f"""{WITH_MODELS},
unmatched AS (
    SELECT food_name, count(*) AS video_count
    FROM mentions ANTI JOIN named_entries USING (food_name)
    GROUP BY 1
),
distances AS (
    -- DuckDB counts edits in bytes, so each pair's characters are first mapped to one-byte ones.
    SELECT u.food_name, e.food_name AS suggested_name, fdc_id,
        array_to_string(list_distinct(string_split(u.food_name || e.food_name, '')), '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain,
        if(strlen(u.food_name || e.food_name) = length(u.food_name || e.food_name),
            levenshtein(u.food_name, e.food_name),
            levenshtein(translate(u.food_name, used, plain), translate(e.food_name, used, plain))
        )::INT AS edit_distance
    FROM unmatched u JOIN named_entries e ON abs(length(u.food_name) - length(e.food_name)) <= 2
)
SELECT * FROM unmatched LEFT JOIN (
    SELECT DISTINCT ON (food_name) food_name, suggested_name, edit_distance, fdc_id
    FROM distances WHERE edit_distance <= 2 ORDER BY edit_distance, suggested_name
) USING (food_name)
"""
