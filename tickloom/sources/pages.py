"""Read and parse responses from the economic series API.

Each response is a row with request parameters (``series_code``, ``kind``, ``vintage_window``, ``page_offset``),
arrival metadata (``batch``, ``seq``) and a JSON ``body``. The body stays a string until it is parsed here, so a
malformed response can be reported instead of failing the scan. There are three kinds:

``latest``          a page of the latest values: ``{"count": ..., "observations": [{"date", "value"}]}``
``vintages``        a page of the revision history; observations add ``realtime_start`` and ``realtime_end``
``vintage_dates``   the release dates of the series: ``{"vintage_dates": [...]}``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import REVISED_SERIES_PREFIX
from tickloom.functions.parsing import parse_date, parse_number
from tickloom.operators.conform import ERROR_COLUMN, project_to_schema
from tickloom.operators.joins import fits_broadcast, lookup_join
from tickloom.sources.feeds import read_feed
from tickloom.spec import ARRIVAL_ORDER, Dataset, columns

LATEST = "latest"
VINTAGES = "vintages"
RELEASE_LIST = "vintage_dates"

RESPONSE_SCHEMA = columns(
    "seq bigint, batch int, series_code string, kind string, vintage_window int, page_offset bigint, body string"
)

# Ordering columns for deduplicating observations: for a given key, the highest values mark the latest one.
OBSERVATION_ORDER = (*ARRIVAL_ORDER, "position")

# Placeholder that the API returns for a missing or withdrawn value.
MISSING_VALUE_MARKER = "."

PAGE_LEVEL_POSITION = -1

# A single response body can reach half a megabyte.
PAGES_PER_TASK = 256

_OBSERVATION_SCHEMA = (
    "struct<date: string, value: string, realtime_start: string, realtime_end: string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(spark: SparkSession, source_dir: str, *kinds: str) -> DataFrame:
    """Read responses of the given kinds, with enough partitions to parse on every core."""
    responses = read_feed(
        spark, source_dir, "series_pages", RESPONSE_SCHEMA.names
    ).filter(F.col("kind").isin(*kinds))
    return repartition_for_parsing(responses)


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. JSON compresses well, so small files can be slow to parse."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses
        if responses.rdd.getNumPartitions() >= parallelism
        else responses.repartition(parallelism, "seq")
    )


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Write responses as JSON Lines partitioned by ``kind``, mimicking a downloader's output."""
    project_to_schema(responses, RESPONSE_SCHEMA).write.partitionBy("kind").json(
        landing_dir, mode="append"
    )


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read responses from JSON Lines files. A malformed record fails the read; a malformed ``body`` does not."""
    return spark.read.schema(RESPONSE_SCHEMA).json(landing_dir, mode="FAILFAST")


def read_response_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw responses stored one per file, with the request parameters encoded in the path.

    The layout is ``batch=0/kind=latest/series_code=007/vintage_window=0/page_offset=0/*.json``. These files
    have no sequence number, so ``seq`` is derived to order each batch by vintage window, then by page offset.
    """
    partition_ddl = "batch int, kind string, series_code string, vintage_window int, page_offset bigint"
    raw_df = spark.read.schema(f"value string, {partition_ddl}").text(
        landing_dir, wholetext=True
    )
    window, offset = (
        F.coalesce(name, F.lit(0)).cast("bigint")
        for name in ("vintage_window", "page_offset")
    )
    responses = raw_df.withColumns(
        {"seq": F.shiftleft(window, 40) + offset, "body": F.col("value")}
    )
    return responses.select(*RESPONSE_SCHEMA.fieldNames())


def filter_catalog_for_dataset(catalog: DataFrame, spec: Dataset) -> DataFrame:
    """Filter the catalog to the series that ``spec`` stores. Only macro series keep their revision history."""
    if spec.selector["kind"] == VINTAGES:
        return catalog.filter(F.col("dataset").startswith(REVISED_SERIES_PREFIX))
    return catalog


def join_pages_to_catalog(
    responses: DataFrame, catalog: DataFrame, spec: Dataset
) -> DataFrame:
    """Return the pages for ``spec``, enriched with ``dataset``, ``series_name`` and ``category``.

    Joining pages is cheaper than joining exploded observations, and avoids parsing unneeded series. Pages are not
    shuffled if the catalog can be broadcast, and pages of heavily skewed series are not shuffled in either case.
    """
    series_metadata = filter_catalog_for_dataset(catalog, spec).select(
        "series_code",
        "dataset",
        F.col("description").alias("series_name"),
        F.col("name").alias("category"),
    )
    pages = responses.filter(F.col("kind") == spec.selector["kind"])
    if fits_broadcast(series_metadata):
        return pages.join(F.broadcast(series_metadata), "series_code")
    return lookup_join(
        pages, series_metadata, "series_code", rows_per_task=PAGES_PER_TASK
    )


def parse_page_row_counts(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with row counts: ``announced`` (request total) and ``received`` (this page); null if malformed."""
    parsed_df = pages.select(
        "*",
        F.inline(F.array(_parse_body("count: string, observations: array<string>"))),
    )
    received = F.array_size("observations")
    return parsed_df.withColumns(
        {
            "announced": F.when(
                received.isNotNull(), F.col("count").try_cast("bigint")
            ),
            "received": received,
        }
    ).drop("body", "count", "observations")


def flatten(pages: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per observation, with its ``position`` and its four fields as strings.

    Every page produces at least one row. An empty page gives a row with a null position, and a body that isn't a
    JSON object with an array of observations gives a row at ``PAGE_LEVEL_POSITION``.
    """
    # A single non-object element fails the typed parse. Only those pages fall back to per-element parsing.
    typed_items = _parse_body(f"observations: array<{_OBSERVATION_SCHEMA}>")[
        "observations"
    ]
    raw_items = _parse_body("observations: array<string>")["observations"]
    observations = F.coalesce(
        typed_items,
        F.transform(raw_items, lambda item: F.from_json(item, _OBSERVATION_SCHEMA)),
    )
    page_columns = [name for name in pages.columns if name != "body"]
    return (
        pages.select(*page_columns, F.explode(F.array(observations)).alias("_listed"))
        .withColumn("_unreadable", F.when(F.isnull("_listed"), PAGE_LEVEL_POSITION))
        .select(
            *page_columns,
            "_unreadable",
            F.posexplode_outer("_listed").alias("_position", "_item"),
        )
        .select(
            *page_columns,
            F.coalesce("_position", "_unreadable").alias("position"),
            "_item.*",
        )
    )


def parse_observations(pages: DataFrame) -> DataFrame:
    """Flatten pages into typed observations, adding ``has_value`` and ``problem``.

    ``has_value`` is false for ``MISSING_VALUE_MARKER`` and for empty pages. ``problem`` is null for valid rows;
    otherwise it names what failed to parse: ``page``, ``date`` or ``value``.
    """
    raw_value = F.col("_text")
    is_empty_page = F.isnull("position")
    typed_df = flatten(pages).withColumns(
        {
            **{
                name: parse_date(F.col(name))
                for name in ("date", "realtime_start", "realtime_end")
            },
            "_text": F.col("value"),
            "value": parse_number(F.col("value")),
        }
    )
    missing_vintage_dates = (F.col("kind") == VINTAGES) & (
        F.isnull("realtime_start") | F.isnull("realtime_end")
    )
    parse_error = (
        F.when(is_empty_page, None)
        .when(F.col("position") == PAGE_LEVEL_POSITION, "page")
        .when(F.isnull("date") | missing_vintage_dates, "date")
        .when((raw_value != MISSING_VALUE_MARKER) & F.isnull("value"), "value")
    )
    has_value = ~(is_empty_page | raw_value.eqNullSafe(MISSING_VALUE_MARKER))
    return typed_df.withColumns(
        {"has_value": has_value, ERROR_COLUMN: parse_error}
    ).drop("_text")


def filter_valid_observations(parsed_df: DataFrame) -> DataFrame:
    """Keep observations that parsed successfully and aren't marked as missing. Null values are kept."""
    return parsed_df.filter(F.isnull(ERROR_COLUMN) & F.col("has_value")).drop(
        ERROR_COLUMN, "has_value"
    )


def parse_release_lists(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per parseable list: ``series_code`` and its sorted, distinct valid dates as ``releases``."""
    raw_dates = _parse_body("vintage_dates: array<string>")["vintage_dates"]
    release_lists = responses.filter(F.col("kind") == RELEASE_LIST).select(
        "series_code", *carry, F.explode(F.array(raw_dates)).alias("releases")
    )
    dates = F.sort_array(
        F.array_distinct(F.array_compact(F.transform("releases", parse_date)))
    )
    return release_lists.filter(F.isnotnull("releases")).withColumn("releases", dates)


def _parse_body(fields: str) -> Column:
    """Parse the given fields from ``body``, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content, so the body is wrapped in a two-element array to detect it.
    Callers pass the result through a generator, which stops Spark from duplicating the parse in later filters.
    """
    pair = F.from_json(
        F.concat(F.lit("["), "body", F.lit(",null]")),
        f"array<struct<{fields}>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(pair), lambda items: F.when(F.size(items) == 2, F.get(items, 0))
    )[0]
