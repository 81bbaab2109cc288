"""Build and write the star schema: three dimensions, the fact table and the mart."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from larder.functions.times import timestamp_ntz_literal
from larder.models.calendar import CALENDAR, Calendar
from larder.models.dimensions import (
    build_channel_members,
    build_food_members,
    build_revised_food_members,
)
from larder.models.facts import lookup_dimension_keys, denormalise_facts
from larder.models.mart import food_mart
from larder.models.nutrition import filter_entries_by_food
from larder.models.staging import (
    MENTION_ORDER,
    get_latest_mentions,
    explode_mentions,
    stage_raw_videos,
    build_views,
)
from larder.operators.keys import with_surrogate_keys
from larder.operators.merge import changed_rows, unseen, unseen_in_history
from larder.operators.skew import join_skewed, lookup
from larder.scratch import materialize
from larder.session import run_in_parallel
from larder.sources.table import IS_DELETED, Table
from larder.sources.warehouse import Warehouse
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

DIMENSIONS = ("dim_date", "dim_channels", "dim_foods")

# The stored models in dependency order. Each layer reads only the layers before it.
LAYERS = (DIMENSIONS, ("fact_mentions",), ("food_mart",))
MODELS = tuple(model for layer in LAYERS for model in layer)

# Table metadata entry for a dimension's highest deleted surrogate key, so keys are never reused.
HIGHEST_RETIRED_KEY = "highest_retired_key"


class Mode(Enum):
    """How a build handles existing rows. Surrogate keys are preserved in every mode."""

    REBUILD = "rebuild"
    """Replace the table."""

    INSERT = "insert"
    """Append new members, and facts for videos that have none. Existing rows are unchanged."""

    UPSERT = "upsert"
    """Insert new rows and update changed rows, without deleting any."""


class StarSchema:
    """Builds and writes the models derived from `raw_videos` for a single run.

    `arrivals` optionally holds the raw rows added since the models were last updated. An INSERT
    build then aggregates and shuffles only those rows instead of the full history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_videos: DataFrame,
        raw_foods: DataFrame,
        run_time: datetime,
        arrivals: DataFrame | None = None,
        vocabulary: Vocabulary = DEFAULT_VOCABULARY,
        calendar: Calendar = CALENDAR,
    ) -> None:
        self.warehouse = warehouse
        self.raw_videos = raw_videos
        self.raw_foods = raw_foods
        self.run_time = run_time
        self.arrivals = arrivals
        self.vocabulary = vocabulary
        self.calendar = calendar
        self.staged = stage_raw_videos(raw_videos)

    def views(self) -> dict[str, DataFrame]:
        """Return the models that are recomputed on every read instead of being materialized."""
        return build_views(self.staged, self.vocabulary)

    def tables(self) -> dict[str, DataFrame]:
        """Return the sources, views and models by name. The models must already be built."""
        sources = {"raw_videos": self.raw_videos, "raw_foods": self.raw_foods}
        return (
            sources
            | self.views()
            | {model: self.warehouse[model].read() for model in MODELS}
        )

    def build(
        self, models: Iterable[str] = MODELS, mode: Mode = Mode.REBUILD
    ) -> dict[str, int]:
        """Build the selected models in dependency order and return the rows written per model.

        Upstream models are also built if they do not exist yet.
        """
        selected = set(models)
        if unknown := selected - set(MODELS):
            raise ValueError(f"Unknown models {sorted(unknown)}; choose from {MODELS}.")
        steps = {
            "dim_date": lambda: self._store_calendar(mode),
            "dim_channels": lambda: self._store_channels(mode),
            "dim_foods": lambda: self._store_foods(mode),
            "fact_mentions": lambda: self._store_facts(mode),
            "food_mart": self._store_mart,
        }
        rows_written: dict[str, int] = {}
        for layer in LAYERS:
            downstream = selected - set(layer) - set(rows_written)
            to_build = [
                model
                for model in layer
                if model in selected
                or (downstream and not self.warehouse[model].exists())
            ]
            counts = run_in_parallel(
                self.warehouse.spark, *[steps[model] for model in to_build]
            )
            rows_written |= dict(zip(to_build, counts))
        log.info("Rows written in %s mode: %s", mode.value, rows_written)
        return rows_written

    def revise_foods(self, revisions: DataFrame) -> int:
        """Update existing foods with the nutrients from their latest revisions, adding fibre."""
        table = self.warehouse["dim_foods"]
        members = build_revised_food_members(table.read(), revisions)
        return self._store_dimension(table, members, "food_key", Mode.UPSERT)

    def add_foods(self, food_names: DataFrame) -> int:
        """Insert foods whose food_name is not in the dimension, with classes and nutrition."""
        table = self.warehouse["dim_foods"]
        # New foods are few, so filter to their nutrition entries before the shuffle.
        new_foods = materialize(
            unseen(food_names.distinct(), table.read(), "food_name"), "new-foods"
        )
        members = build_food_members(
            new_foods,
            filter_entries_by_food(new_foods, self.raw_foods),
            self.vocabulary,
        )
        return self._store_dimension(table, members, "food_key", Mode.INSERT)

    def merge_facts(self) -> int:
        """Merge facts from `raw_videos`, which may be any subset of the history, in any order.

        A mention is written only if it is newer than the stored one. A newer mention that is not a
        valid fact is written as a tombstone, which also stops an older row from restoring the fact.
        """
        table = self.warehouse["fact_mentions"]
        is_valid = col("date_key").isNotNull() & col("channel_key").isNotNull()
        df = self._keyed(self.staged, keep_unmatched=True).withColumn(
            IS_DELETED, ~is_valid
        )
        if table.exists():
            date_column = {"published_date": col("published_at").cast("date")}
            existing = table.read_for_merge(self.staged, "video_id").withColumns(
                date_column
            )
            df = changed_rows(
                df.withColumns(date_column), existing, "mention_key", MENTION_ORDER
            )
        return table.upsert(self._with_created_at(df.drop("published_date")))

    def _keyed(self, staged: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        return lookup_dimension_keys(
            get_latest_mentions(staged, self.vocabulary),
            self.warehouse["dim_foods"].read(),
            self.warehouse["dim_channels"].read(),
            self.warehouse["dim_date"].read(),
            keep_unmatched,
        )

    def _store_calendar(self, mode: Mode) -> int:
        table = self.warehouse["dim_date"]
        years = self.calendar.years
        if mode is not Mode.REBUILD and table.version().notes.get("years") == years:
            return 0
        return table.replace(self.calendar.days(self.warehouse.spark), years=years)

    def _store_channels(self, mode: Mode) -> int:
        table = self.warehouse["dim_channels"]
        members = build_channel_members(self._rows_to_search(table, mode))
        return self._store_dimension(table, members, "channel_key", mode)

    def _store_foods(self, mode: Mode) -> int:
        table = self.warehouse["dim_foods"]
        mentions = explode_mentions(self._rows_to_search(table, mode), self.vocabulary)
        if mode is Mode.INSERT and table.exists():
            return self.add_foods(mentions.select("food_name"))
        members = build_food_members(mentions, self.raw_foods, self.vocabulary)
        return self._store_dimension(table, members, "food_key", mode)

    def _rows_to_search(self, dimension: Table, mode: Mode) -> DataFrame:
        """Return the staged rows to scan. New members can only appear in newly loaded rows."""
        if mode is Mode.INSERT and self.arrivals is not None and dimension.exists():
            return stage_raw_videos(self.arrivals)
        return self.staged

    def _store_dimension(
        self, table: Table, members: DataFrame, surrogate_key: str, mode: Mode
    ) -> int:
        (natural_key,) = table.key
        existing = table.read() if table.exists() else None
        if existing is None:
            df, write = members, table.replace
        elif mode is Mode.REBUILD:
            existing_keys = existing.select(natural_key, surrogate_key, "created_at")
            df = members.join(existing_keys, natural_key, "left")
            write = table.replace
        elif mode is Mode.INSERT:
            df = unseen(members, existing, natural_key)
            write = table.append
        else:
            df = changed_rows(members, existing, natural_key)
            write = table.upsert
        max_retired = table.version().notes.get(HIGHEST_RETIRED_KEY, 0)
        keyed = self._with_created_at(
            with_surrogate_keys(
                df, surrogate_key, natural_key, existing, above=max_retired
            )
        )
        return write(
            keyed.withColumn("updated_at", timestamp_ntz_literal(self.run_time))
        )

    def _store_facts(self, mode: Mode) -> int:
        table = self.warehouse["fact_mentions"]
        if mode is Mode.REBUILD or not table.exists():
            df = self._keyed(self.staged)
            write = table.replace
        elif mode is Mode.INSERT:
            # These videos have no existing mention_key, so an append is equivalent to a merge.
            df = self._keyed(self._rows_of_videos_without_facts(table))
            write = table.append
        else:
            df = changed_rows(self._keyed(self.staged), table.read(), "mention_key")
            write = table.upsert
        return write(self._with_created_at(df))

    def _rows_of_videos_without_facts(self, facts: Table) -> DataFrame:
        existing_ids = facts.read().select("video_id")
        if self.arrivals is None:
            return lookup(self.staged, existing_ids.distinct(), "video_id", "left_anti")
        incoming_ids = self.arrivals.select("video_id").distinct()
        new_ids = materialize(
            unseen_in_history(incoming_ids, existing_ids, "video_id"), "new-videos"
        )
        # A previously loaded row may be an incoming video's latest version. Such rows are rare, so
        # find them by id alone and read the history's other columns only if any exist.
        raw_ids = _filter_by_videos(self.raw_videos.select("video_id"), new_ids)
        duplicate_ids = materialize(
            raw_ids.groupBy("video_id").count().filter("count > 1"), "repeated"
        )
        return _filter_by_videos(stage_raw_videos(self.arrivals), new_ids).union(
            _filter_by_videos(self.staged, duplicate_ids)
        )

    def _store_mart(self) -> int:
        inputs = ("fact_mentions", "dim_foods", "dim_date")
        mart = food_mart(*[self.warehouse[name].read() for name in inputs])
        return self.warehouse["food_mart"].replace(mart)

    def _with_created_at(self, df: DataFrame) -> DataFrame:
        now = timestamp_ntz_literal(self.run_time)
        created_at = coalesce("created_at", now) if "created_at" in df.columns else now
        return df.withColumn("created_at", created_at)


def _filter_by_videos(df: DataFrame, video_ids: DataFrame) -> DataFrame:
    return join_skewed(df, video_ids, "video_id", "left_semi")


def read_named_facts(warehouse: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Return the warehouse's facts, or the given subset, denormalised for reporting."""
    return denormalise_facts(
        warehouse["fact_mentions"].read() if facts is None else facts,
        warehouse["dim_foods"].read(),
        warehouse["dim_channels"].read(),
    )
