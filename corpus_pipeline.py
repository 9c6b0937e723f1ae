"""Turn raw documents into training tokens: filter, deduplicate documents and spans, mix, tokenize.

Each stage takes a Spark session, the previous stage's output and the input data directory. All but
the last preserve the input schema. Each result is written as Parquet to the shared checkpoint
directory, so losing an executor never forces an earlier stage to be recomputed.

Null and empty texts pass the quality filter, are treated as duplicates of each other in the second
stage, and contribute nothing to the mix. Rows with a null id are never treated as duplicates; other
identical rows are reduced to one. A null source is mixed like any other. Texts of any length are
processed in full, extra columns pass through unchanged regardless of name, and empty input produces
empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillhouse.llm import bpe, settings
from tillhouse.llm.mixing import mix
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.stages import run_stages
from tillhouse.llm.suffix_dedup import remove_duplicate_spans
from tillhouse.sinks.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return drop_low_quality(
        docs, settings.build_quality_model(spark, sf_dir), settings.MIN_QUALITY_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents emptied as a result."""
    deduped_df = remove_duplicate_spans(
        _to_operator_input(docs), settings.MIN_REPEAT_BYTES
    )
    return _restore_rows_with_updated_text(
        deduped_df.filter("size(repeats) = 0 OR text != ''")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words, with one row per document and epoch."""
    return _restore_rows_with_updated_text(
        mix(_to_operator_input(docs, "source"), settings.build_mix_config(docs))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text and return `doc_id`, `source`, `n_tokens` and the token `ids`."""
    encoded_df = bpe.encode(docs, settings.load_byte_pair_codec())
    return encoded_df.selectExpr(
        "doc_id", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = settings.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Prepare a corpus, saving each stage's output. Rerun the same command to resume."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.getOrCreate()
    for result in run_stages(spark, STAGES, args.data, args.output):
        print(f"{result.name}: {result.rows} rows in {result.path}")


def _to_operator_input(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the operator's input columns and nest the full row in `row` to avoid name clashes."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("row"))


def _restore_rows_with_updated_text(df: DataFrame) -> DataFrame:
    """Unpack the `row` struct from `_to_operator_input`, updating `text` and any `n_chars`."""
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        text_length = length("text").cast(row_schema["n_chars"].dataType)
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(text_length)
        )
    return df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
