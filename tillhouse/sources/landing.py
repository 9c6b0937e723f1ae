"""Landing zone for API responses, stored as JSON Lines partitioned by feed and extract date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.types import StructField, StructType

from tillhouse.feeds import Feed
from tillhouse.operators.sizing import repartition_by_length
from tillhouse.schemas import DATE, INT
from tillhouse.session import apply_defaults
from tillhouse.sinks.files import Folder
from tillhouse.sources.api import STATUS_UNUSABLE
from tillhouse.sources.responses import with_page, with_record_counts
from tillhouse.sources.tables import INCREMENT_SIZE

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    # Fail on a malformed line instead of producing a row of nulls.
    "mode": "FAILFAST",
    # An unpaginated response body can exceed the parser's default maximum string length.
    "maxStringLen": 2**31 - 1,
}

# Partition by a copy of `extract_date` so that each line still holds a complete response.
_DAY_FIELD = StructField("day", DATE)

# Record count from the API client, stored so that planning the next fetch need not parse the body.
RECORD_COUNT_FIELD = StructField("record_count", INT)


class LandingZone:
    """Stores raw responses. Storage is append-only, so any day can be reloaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")

    def _folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def prepare(self, feed: Feed) -> None:
        """Create the feed's directory so that it can be read before any data has landed."""
        Folder(self.spark, self._folder(feed)).create()

    def add(self, responses: DataFrame, feed: Feed) -> None:
        """Append responses unchanged, including `record_count` if present.

        The input is read twice: the writer sorts by day, so tasks are balanced by body length.
        """
        columns = [
            *feed.response_schema.names,
            *({RECORD_COUNT_FIELD.name} & set(responses.columns)),
        ]
        df = responses.select(*columns, col("extract_date").alias(_DAY_FIELD.name))
        envelope_columns = [name for name in columns if name != "body"]
        df = repartition_by_length(
            df, _DAY_FIELD.name, "body", split_by=envelope_columns
        )
        writer = df.write.mode("append").partitionBy(_DAY_FIELD.name)
        writer.options(**_JSON_OPTIONS).json(self._folder(feed))

    def responses(self, feed: Feed) -> DataFrame:
        """Read all landed responses for a feed. Filtering on `extract_date` prunes partitions."""
        return self._read(feed)

    def record_counts(self, feed: Feed) -> DataFrame:
        """Return landed responses with `record_count`, parsing only bodies with no stored count."""
        landed_df = self._read(feed, RECORD_COUNT_FIELD).withColumnRenamed(
            "record_count", "counted"
        )
        to_parse_df = landed_df.withColumn("body", when(isnull("counted"), col("body")))
        record_count = expr(
            f"coalesce(nullif(counted, {STATUS_UNUSABLE}), record_count)"
        )
        return with_record_counts(with_page(to_parse_df, feed)).withColumn(
            "record_count", record_count
        )

    def _read(self, feed: Feed, *extra_fields: StructField) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*feed.response_schema, *extra_fields, _DAY_FIELD])
        )
        df = reader.options(**_JSON_OPTIONS).json(self._folder(feed))
        return df.withColumn("extract_date", col(_DAY_FIELD.name)).drop(_DAY_FIELD.name)

    def stream(self, feed: Feed, increment_size: int = INCREMENT_SIZE) -> DataFrame:
        """Stream a feed's files as they land. The stream can start before any file exists."""
        self.prepare(feed)
        reader = self.spark.readStream.schema(feed.response_schema)
        reader = reader.option("maxBytesPerTrigger", increment_size)
        return reader.options(recursiveFileLookup=True, **_JSON_OPTIONS).json(
            self._folder(feed)
        )
