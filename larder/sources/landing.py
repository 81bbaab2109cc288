"""The landing directory, where the fetcher writes search service responses as JSON Lines.

Each line is an envelope with response_id, fetched_at, search_phrase and the raw body. The body is
stored as a string, so a malformed response can still be traced to its request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from larder.scratch import scratch_path
from larder.sources.folders import Folder
from larder.sources.inputs import SCHEMAS, read_input

ENVELOPE_SCHEMA = f"{SCHEMAS['search_responses']}, broken_line string"
ENVELOPE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "columnNameOfCorruptRecord": "broken_line",
}


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append archived responses to a landing directory as JSON files."""
    responses.write.mode("append").options(**ENVELOPE_OPTIONS).json(landing_dir)


def read_landing_dir(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all responses in a landing directory."""
    reader = spark.read.schema(ENVELOPE_SCHEMA).options(**ENVELOPE_OPTIONS)
    return _preserve_corrupt_records(reader.json(landing_dir))


def stream_landing_dir(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream responses from a landing directory, processing each file once, oldest first."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(
        **ENVELOPE_OPTIONS, **rate_limit
    )
    return _preserve_corrupt_records(reader.json(landing_dir))


def _preserve_corrupt_records(envelopes: DataFrame) -> DataFrame:
    """Use a corrupt record's raw line as its body, so it is also counted and quarantined."""
    return envelopes.withColumn("body", coalesce("body", "broken_line")).drop(
        "broken_line"
    )


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses from the JSON files in the `landing` subdirectory of `data_dir`.

    If only the archived table exists, it is first written to a scratch landing directory, so a
    rerun from the archive follows the same code path as the nightly files.
    """
    landing_dir = f"{data_dir}/landing"
    if not Folder(spark, landing_dir).exists():
        landing_dir = scratch_path(spark, "landing")
        land_responses(read_input(spark, data_dir, "search_responses"), landing_dir)
    return read_landing_dir(spark, landing_dir)
