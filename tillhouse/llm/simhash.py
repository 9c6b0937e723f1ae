"""Detect near-duplicate texts by grouping SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from tillhouse.llm.hamming_trie import find_hamming_edges
from tillhouse.llm.workers import apply_text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sinks.scratch import materialize

_HASH_SEED = 42

# Long texts are processed in chunks that end at the first whitespace after 1 MiB.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of each text chunk. Lowercasing and splitting `bytes` is ASCII-only."""
    overlap: list[bytes] = []
    is_short = True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = overlap + chunk[0].lower().split()
        is_short &= len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if is_short and overlap:
        yield iter([b" ".join(overlap)])


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed integer: bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text shorter than a shingle forms a single shingle, and a text without words returns 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and near-duplicate `component_id` of each row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its smallest `doc_id`. Null and empty texts have fingerprint 0 and link normally;
    long texts are hashed in full. Duplicate rows are preserved. Rows with a null ID are never
    linked and get a NULL component. Texts are read once and never shuffled.
    """
    fingerprint_col = apply_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprints = materialize(docs.select("doc_id", fingerprint_col.alias("code")))
    with_ids = fingerprints.filter("doc_id IS NOT NULL")
    codes = materialize(with_ids.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(
        find_hamming_edges(codes, max_distance)
    ).withColumnRenamed("node", "code")
    with_roots = codes.join(roots, "code", "left").withColumn(
        "root", coalesce("root", "code")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup(with_roots, component_ids, ["root"]).select(
        "code", "component_id"
    )
    return fingerprints.join(components, "code", "left").selectExpr(
        "doc_id",
        "code AS fingerprint",
        "if(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows with the smallest ID in each group from `find_near_duplicate_groups`.

    Rows with the same ID and text are deduplicated. All rows with a null ID are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    hashed_docs = docs.select(
        "doc_id", xxhash64("text").alias("content"), struct("*").alias("row")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id", "content").orderBy("doc_id")
    )
    deduplicated = (
        hashed_docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))
