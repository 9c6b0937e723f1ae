"""Queries that run each corpus operator on a directory of tables with production settings.

The directory holds `documents`, `labels` and `embeddings` as Parquet. Vocabulary files are read
from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lower, lpad, sha2, size
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm import bpe, settings
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.neighbours import build_index
from tillhouse.llm.quality import score_quality
from tillhouse.llm.settings import read_table
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.suffix_dedup import mark_duplicate_spans, remaining_bytes
from tillhouse.llm.token_counts import UnigramCounter, count_tokens
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.sinks.scratch import scratch_folder


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, settings.build_mix_config(docs))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    codec = settings.load_byte_pair_codec(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), codec)
    return bpe.decode(encoded, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _digest_token_ids(lambda ids: sha256(ids).hexdigest(), pa.string()).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag which to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), 0.98, within="label"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    model = settings.build_quality_model(spark, sf_dir)
    return score_quality(read_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        settings.is_held_out().alias("held_out"),
        "score",
        (col("score") >= settings.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected license and all of its license notices."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.select("doc_id", "license", "coverage", "notices")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's optimal unigram segmentation."""
    model_path = settings.resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), UnigramCounter.from_file(model_path)
    )
    return counts.select("doc_id", "n_tokens")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose ID is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each back via the index and summarize it."""
    encoder = TextEncoder(
        settings.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    store_dir = scratch_folder(spark).until_exit()
    write_token_store(
        read_table(spark, sf_dir, "documents"), store_dir, encoder, end_id=2
    )
    store = TokenStore.open(spark, store_dir)
    return store.fetch(store.contents(spark)).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        _digest_token_ids(crc32, pa.int64()).alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's spans duplicated from earlier documents, and hash the remainder."""
    marked = mark_duplicate_spans(
        read_table(spark, sf_dir, "documents"), settings.MIN_REPEAT_BYTES
    )
    return marked.select(
        "doc_id",
        expr("bigint(zeroifnull(octet_length(text))) AS n_bytes"),
        expr(
            "aggregate(repeats, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(repeats)) AS n_spans"),
        sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def _digest_token_ids(
    digest_fn: Callable[[np.ndarray], object], return_type: pa.DataType
) -> Column:
    """Compute a digest of `ids`, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf(from_arrow_type(return_type))
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = sizes_to_offsets(id_lists.value_lengths())
        return pa.array(
            [digest_fn(ids[start:end]) for start, end in pairwise(offsets)], return_type
        )

    return compute_digests("ids")
