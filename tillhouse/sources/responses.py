"""Parse recorded HTTP responses into documents, keeping only complete batches.

Only a batch's latest attempt is used. A paginated batch is read from page 1 through its first empty
page, and fails as a whole if any of those pages is missing or unusable. Bodies are parsed once,
without a shuffle, and each batch is validated from a few metrics per response.

Bodies are parsed with Spark's native parser. Those it cannot handle fall back to Python, so that no
valid array is lost to a parser limit. In `scan`, the fallback is a separate job that processes only
those bodies and is skipped if there are none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.feeds import DeclaredTable, Feed, LoadSpec
from tillhouse.functions import json_arrays
from tillhouse.functions import json_values as J
from tillhouse.operators.flatten import extract_table_rows, text_keys, parse_documents
from tillhouse.operators.joins import fits_broadcast
from tillhouse.sinks.scratch import materialize

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(json_arrays)

HTTP_OK = 200
HTTP_THROTTLED = 429

_SPLITS_PER_CORE = 4

ENVELOPE_COLUMNS = (
    "response_id",
    "batch_id",
    "location_id",
    "extract_date",
    "attempt",
    "page",
    "status",
    "fetched_at",
)

_ELEMENTS_SCHEMA = ArrayType(
    StructType().add("text", StringType()).add("document", VariantType())
)


def spread(responses: DataFrame) -> DataFrame:
    """Repartition responses to balance parsing across cores when the input has few partitions.

    Bodies compress so well that one file can hold most of the work. Input with several partitions
    per core balances itself and is returned unchanged. Streaming input is always repartitioned.
    """
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    num_partitions = 0 if responses.isStreaming else responses.rdd.getNumPartitions()
    if num_partitions >= _SPLITS_PER_CORE * num_cores:
        return responses
    return responses.repartition(max(num_partitions, num_cores), "response_id")


def with_page(responses: DataFrame, feed: Feed) -> DataFrame:
    """Ensure responses have a `page` column, set to 1 for unpaginated feeds."""
    return responses if feed.paged else responses.withColumn("page", lit(1))


def _elements_by_python(body_column: str) -> Column:
    """Extract each array element's `text` in Python, plus `document` if Spark cannot parse it."""
    arrow_type = to_arrow_type(_ELEMENTS_SCHEMA)

    def parse_elements(body: str) -> list[dict] | None:
        if (texts := json_arrays.split_json_array(body)) is None:
            return None
        return [
            {"text": text, "document": json_arrays.parse_variant_fallback(text)}
            for text in texts
        ]

    @arrow_udf(_ELEMENTS_SCHEMA)
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        encoded = bodies.dictionary_encode()
        return pa.array(
            list(map(parse_elements, encoded.dictionary.to_pylist())), arrow_type
        ).take(encoded.indices)

    return parse_bodies(body_column)


def _parse_with_spark(responses: DataFrame, with_text: bool) -> DataFrame:
    """Explode responses with Spark's parser. `unread` holds unparsed bodies that may be valid."""
    passthrough_columns = [name for name in responses.columns if name != "body"]
    use_native_parser = f"status = {HTTP_OK}"
    element_exprs = ["element AS document", "string(NULL) AS text"]
    if with_text:
        use_native_parser = (
            f"{use_native_parser} AND body NOT RLIKE r'{J.INEXACT_NUMBER_PATTERN}'"
        )
        element_exprs = ["element.*"]
    # `from_json` is a fast way to get an element's text, but it unquotes strings and drops nulls.
    is_lossy = f"NOT {J.is_object('document')} AND schema_of_variant(document) IN ('STRING', 'VOID')"
    elements_with_text = f"""zip_with(parsed, from_json(body, 'array<string>'), (document, text) ->
        struct(document, if({is_lossy}, to_json(document), text) AS text))"""
    needs_fallback = (
        f"parsed IS NULL AND status = {HTTP_OK} AND {J.is_bracketed('body')}"
    )
    return (
        responses.selectExpr(
            "*",
            f"if({use_native_parser}, {J.parse_json_array('body')}, NULL) AS parsed",
        )
        .selectExpr(
            *passthrough_columns,
            "array_size(parsed) AS record_count",
            f"if({needs_fallback}, body, NULL) AS unread",
            f"{elements_with_text if with_text else 'parsed'} AS elements",
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (place, element)"
        )
        .selectExpr(
            "* EXCEPT (place, element)", "place + 1 AS position", *element_exprs
        )
    )


def _parse_with_fallback(first_pass_df: DataFrame) -> DataFrame:
    """Parse and explode each `unread` body with the Python fallback, passing other rows through."""
    return (
        first_pass_df.withColumn("unread", _elements_by_python("unread"))
        .withColumn("record_count", expr("coalesce(record_count, array_size(unread))"))
        .selectExpr("* EXCEPT (unread)", "posexplode_outer(unread) AS (place, late)")
        .selectExpr(
            "* EXCEPT (position, document, text, place, late)",
            "coalesce(position, place + 1) AS position",
            "coalesce(document, late.document, try_parse_json(late.text)) AS document",
            "coalesce(text, late.text) AS text",
        )
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode each usable `body` into one row per element, keeping the response's other columns.

    Adds the response's `record_count`, and the element's `position` and VARIANT `document`.
    A response without elements keeps one row with a NULL position. `text` is the element's JSON at
    full numeric precision, and is set only for bodies parsed by the Python fallback.
    """
    return _parse_with_fallback(_parse_with_spark(responses, with_text=False))


def with_record_counts(responses: DataFrame) -> DataFrame:
    """Replace each response's body with its `record_count`, or NULL if the body is unusable."""
    counts_df = explode_responses(responses).where("position IS NULL OR position = 1")
    return counts_df.drop("position", "document", "text")


def count_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the envelope columns and `record_count` of each response."""
    return with_record_counts(
        with_page(responses, feed).select(*ENVELOPE_COLUMNS, "body")
    )


@dataclass(frozen=True)
class FeedReader:
    """Reads a feed by parsing the `body` expression and applying `describe` to exploded rows."""

    feed: Feed
    describe: Callable[[DataFrame], DataFrame]
    body: str = "body"
    with_text: bool = False

    def adding(self, name: str, column: Column) -> FeedReader:
        """Return a reader that also computes `column`, for example from the parsed `document`."""
        return replace(
            self, describe=lambda df: self.describe(df).withColumn(name, column)
        )

    def documents(self, responses: DataFrame) -> DataFrame:
        """Parse all responses into documents in a single plan that also supports streaming."""
        return self.describe(_parse_with_fallback(self._begin(responses)))

    def stage(self, responses: DataFrame, folder: str | None = None) -> DataFrame:
        """Materialize the parsed rows to scratch for reuse, without the `document` column."""
        first_pass_df = self.describe(self._begin(responses)).drop("document")
        first_pass_df = first_pass_df.withColumn("is_read", isnull("unread"))
        observation = Observation()
        first_pass_df = materialize(
            first_pass_df.observe(observation, count("unread").alias("n")), folder
        )
        parsed_df = first_pass_df.where("is_read").drop("unread", "is_read")
        if not observation.get["n"]:
            return parsed_df
        null_columns = ["cast(NULL AS variant) AS document", "string(NULL) AS text"]
        unparsed_df = first_pass_df.where("NOT is_read").selectExpr(
            *ENVELOPE_COLUMNS, "record_count", "unread", "position", *null_columns
        )
        fallback_df = self.describe(_parse_with_fallback(unparsed_df)).drop("document")
        return parsed_df.unionByName(materialize(fallback_df, folder))

    def _begin(self, responses: DataFrame) -> DataFrame:
        bodies = with_page(responses, self.feed).selectExpr(
            *ENVELOPE_COLUMNS, f"{self.body} AS body"
        )
        return _parse_with_spark(bodies, self.with_text)


def raw_reader(feed: Feed) -> FeedReader:
    """Build a reader that extracts each document's `guid`, and its JSON text as `payload`."""
    guid = f"{J.get_raw_string(J.get_field('document', 'guid'))} AS guid"

    def extract_guid_and_payload(df: DataFrame) -> DataFrame:
        return df.selectExpr("* EXCEPT (document, text)", guid, "text AS payload")

    return FeedReader(feed, extract_guid_and_payload, with_text=True)


def typed_reader(
    feed: Feed, tables: Sequence[LoadSpec | DeclaredTable] | None = None
) -> FeedReader:
    """Build a reader that validates each document and extracts its `guid` and rows for `tables`.

    `tables` defaults to all of the feed's tables. Rejected documents have a `reason` and a
    `payload`. `document` is the parsed VARIANT.
    """
    payload = J.restore_number_literals("coalesce(text, to_json(document))")

    def parse_and_validate(df: DataFrame) -> DataFrame:
        return parse_documents(
            df, feed, feed.tables if tables is None else tables
        ).selectExpr(
            "* EXCEPT (text)",
            f"{J.get_string(J.get_field('document', 'guid'))} AS guid",
            f"CASE WHEN reason IS NOT NULL THEN {payload} END AS payload",
        )

    return FeedReader(
        feed, parse_and_validate, J.preserve_number_literals("body", text_keys(feed))
    )


def _response_failure_reason() -> Column:
    return expr(f"""CASE WHEN status != {HTTP_OK} THEN concat('status ', status)
        WHEN record_count IS NULL THEN 'body is not a JSON array' END""")


def _expected_pages(pages: DataFrame) -> DataFrame:
    """Return every expected page, with `stops` set if it is empty, unusable or missing.

    Each page also emits rows for the next page and page 1. An expected page with no response is
    missing, which detects gaps without collecting all of a batch's pages in one task.
    """
    expected_df = pages.withColumn("slot", expr("explode(array(1L, page, page + 1L))"))
    is_fetched = col("slot") == col("page")
    page_statuses = (
        expected_df.where("slot >= 1")
        .groupBy("batch_id", "attempt", "slot")
        .agg(
            F.min("location_id").alias("location_id"),
            F.min("extract_date").alias("extract_date"),
            bool_or(is_fetched).alias("fetched"),
            F.min(when(is_fetched, col("record_count"))).alias("record_count"),
            F.min(when(is_fetched, _response_failure_reason())).alias("unusable"),
        )
    )
    failure_reason = when(col("fetched"), col("unusable")).otherwise("missing")
    return page_statuses.withColumns(
        {
            "page": col("slot"),
            "failure": concat(lit("page "), "slot", lit(": "), failure_reason),
            "stops": failure_reason.isNotNull() | (col("record_count") == 0),
        }
    )


def assess_batches(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per batch with its latest `attempt`, the `last_page` read and any `failure`.

    `has_surplus` flags batches with documents to discard. `pages` must contain the envelope
    columns and `record_count` of each response.
    """
    unpaged_columns = {"failure": _response_failure_reason(), "stops": lit(True)}
    first_terminal_page = """min(struct(-bigint(attempt) AS newest, page AS last_page,
        attempt, failure, location_id, extract_date)) FILTER (WHERE stops) AS stop"""
    last_nonempty_page = """max(struct(-bigint(attempt) AS newest, page AS last_page))
        FILTER (WHERE record_count > 0) AS farthest"""
    has_surplus = (
        "stop.failure IS NOT NULL OR farthest > struct(stop.newest, stop.last_page)"
    )
    return (
        (_expected_pages(pages) if feed.paged else pages.withColumns(unpaged_columns))
        .groupBy("batch_id")
        .agg(expr(first_terminal_page), expr(last_nonempty_page))
        .selectExpr(
            "batch_id",
            "stop.* EXCEPT (newest)",
            f"farthest IS NOT NULL AND ({has_surplus}) AS has_surplus",
        )
    )


@dataclass(frozen=True)
class Scan:
    """The status of every batch, and the documents from successful batches."""

    batches: DataFrame
    documents: DataFrame

    @property
    def failed_batches(self) -> DataFrame:
        """Batches that failed and produced no documents, with the reason in `failure`."""
        return self.batches.where("failure IS NOT NULL")


def scan(responses: DataFrame, reader: FeedReader, folder: str | None = None) -> Scan:
    """Parse the responses and keep the documents from complete batches.

    Documents are materialized to scratch first, so bodies are parsed once for all consumers.
    They are anti-joined only against the few batches with rows to discard, if any, which usually
    avoids a shuffle regardless of the total number of batches.
    """
    staged_df = reader.stage(responses, folder)
    batch_statuses = assess_batches(
        staged_df.where("position IS NULL OR position = 1"), reader.feed
    )
    observation = Observation()
    batches = materialize(
        batch_statuses.observe(observation, count_if("has_surplus").alias("n")), folder
    )
    documents = staged_df.where("position IS NOT NULL AND page >= 1")
    if not observation.get["n"]:
        return Scan(batches.drop("has_surplus"), documents)
    cutoffs = batches.where("has_surplus").selectExpr(
        "batch_id AS batch",
        "attempt AS newest",
        "if(failure IS NULL, last_page, 0) AS last_page",
    )
    if fits_broadcast(cutoffs, observation.get["n"]):
        cutoffs = broadcast(cutoffs)
    is_surplus = expr("batch_id = batch AND (attempt != newest OR page > last_page)")
    return Scan(
        batches.drop("has_surplus"), documents.join(cutoffs, is_surplus, "left_anti")
    )


def build_feed_rows(
    responses: DataFrame,
    feed: Feed,
    tables: Sequence[LoadSpec],
    locations: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the rows that `responses` would add to each of `tables`, without loading them."""
    documents = scan(spread(responses), typed_reader(feed, tables)).documents
    return {
        spec.table: extract_table_rows(documents, spec, locations) for spec in tables
    }
