"""Factory helpers for test input rows. All ids, titles and values are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.sources.inputs import SCHEMAS, input_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def video(
    video_id,
    foods="rice",
    published="2024-01-15",
    loaded="2024-06-01",
    channel="Trail Notes",
    **overrides,
) -> dict:
    return {
        "video_id": video_id,
        "title": f"Video {video_id}",
        "channel_title": channel,
        "published_at": at(published),
        "mentioned_foods": foods,
        "loaded_at": at(loaded),
        **overrides,
    }


def make_ledger_row(video_id, status="SUCCESS") -> dict:
    return {"video_id": video_id, "processing_status": status}


def food(fdc_id, name, protein=1.0, carbs=2.0, fat=3.0, calories=40.0) -> dict:
    nutrients = {
        "protein_g": protein,
        "carbs_g": carbs,
        "fat_g": fat,
        "calories": calories,
    }
    return {"fdc_id": fdc_id, "food_name": name, **nutrients}


def make_revision_row(
    revision_id, fdc_id, revised, protein=1.0, fiber=None, name="revised", **nutrients
) -> dict:
    food_row = food(fdc_id, name, protein, **nutrients)
    return {
        "revision_id": revision_id,
        **food_row,
        "fiber_g": fiber,
        "revised_at": at(revised),
    }


def result(video_id, title="Rice", published="2026-11-03T10:00:00Z", **snippet) -> dict:
    fields = {
        "publishedAt": published,
        "title": title,
        "channelTitle": "Trail Notes",
        **snippet,
    }
    return {"id": {"videoId": video_id}, "snippet": fields}


def make_response_row(
    response_id, body, fetched="2026-11-05", phrase="race food"
) -> dict:
    """Build a search response row. `body` is a list of results or the raw response text."""
    body_text = json.dumps({"items": body}) if isinstance(body, list) else body
    return dict(
        response_id=response_id,
        fetched_at=at(fetched),
        search_phrase=phrase,
        body=body_text,
    )


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows=()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_inputs(input_dir: Path, **tables) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, input_path(input_dir, name), row_group_size=250)
    return str(input_dir)
