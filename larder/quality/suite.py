"""Data quality checks applied to the sources and models after every run."""

from __future__ import annotations

from larder.functions.foods import CLASS_FLAGS
from larder.models.calendar import CALENDAR, Calendar
from larder.quality.checks import (
    Check,
    accepted_values,
    expression_is_true,
    not_null,
    relationship,
    unique,
)


def declared_checks(calendar: Calendar = CALENDAR) -> list[Check]:
    """Return all checks, ordered by table from the sources to the mart."""
    return [
        *not_null("raw_videos", "video_id", "published_at"),
        *unique("raw_videos", "video_id"),
        *not_null("raw_foods", "fdc_id"),
        *unique("raw_foods", "fdc_id"),
        *not_null("dim_date", "date_key"),
        *unique("dim_date", "date_key"),
        *not_null("food_mentions", "video_id", "food_name", "title_clean"),
        *not_null("food_mentions", "published_date", "year", "month"),
        accepted_values("food_mentions", "year", calendar.years),
        accepted_values("food_mentions", "month", range(1, 13)),
        *not_null(
            "dim_channels", "channel_key", "channel_title", "channel_title_normalized"
        ),
        *not_null("dim_channels", "first_video_date", "total_videos"),
        *unique("dim_channels", "channel_key", "channel_title_normalized"),
        *not_null(
            "dim_foods", "food_key", "food_name", "food_name_normalized", *CLASS_FLAGS
        ),
        *not_null("dim_foods", "protein_g", "carbs_g", "calories"),
        *unique("dim_foods", "food_key", "food_name_normalized"),
        *[accepted_values("dim_foods", flag, [True, False]) for flag in CLASS_FLAGS],
        *not_null(
            "fact_mentions", "mention_key", "date_key", "food_key", "channel_key"
        ),
        *not_null(
            "fact_mentions", "video_id", "video_title", "published_at", "mention_count"
        ),
        *unique("fact_mentions", "mention_key"),
        relationship("fact_mentions", "date_key", "dim_date"),
        relationship("fact_mentions", "food_key", "dim_foods"),
        relationship("fact_mentions", "channel_key", "dim_channels"),
        *not_null("food_mart", "food_name", "video_mention_count", "total_mentions"),
        *not_null("food_mart", "first_mentioned", "last_mentioned", "mention_rank"),
        *unique("food_mart", "food_name", "mention_rank"),
        expression_is_true("food_mart", "video_mention_count", "<= total_mentions"),
        expression_is_true("food_mart", "first_mentioned", "<= last_mentioned"),
    ]
