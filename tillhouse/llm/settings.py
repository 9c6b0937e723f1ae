"""Inputs, thresholds and models shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm.bpe import BytePairCodec
from tillhouse.llm.frames import with_prefix_sums
from tillhouse.llm.mixing import MixConfig
from tillhouse.llm.quality import QualityModel, fit_quality_model
from tillhouse.session import apply_defaults

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_REPEAT_BYTES = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that has {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    return BytePairCodec.from_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the quality model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the documents in `data_dir`, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def build_mix_config(docs: DataFrame) -> MixConfig:
    """Cycle weights 1, 2, 3 over sources in code point order (NULL last), with up to 3 epochs."""
    sources = (
        docs.select("source").distinct().selectExpr("*", "isnull(source) last", "1 one")
    )
    ranked = with_prefix_sums(sources, ["last", "source"], "one", "position")
    return MixConfig(
        ranked.selectExpr("source", "position % 3 + 1 AS weight"), max_epochs=3
    )
