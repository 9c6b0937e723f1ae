"""Approximate nearest neighbour search by cosine similarity, using learned binary codes.

Vectors are hash-partitioned into shards by ID, so duplicate vectors do not cause skew. Each query
block searches each shard's multi-index in a separate task and returns only its top k per query.

The search has two passes. The first uses a small radius, which resolves queries with close
neighbours. The second retries the rest, using their current k-th score as a lower bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.types import StructType

from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.multi_index import BinaryQuantizer, Shard, SearchParams
from tillhouse.llm.vectors import as_matrix, filter_valid_vectors
from tillhouse.llm.workers import prepare
from tillhouse.session import empty_dataframe
from tillhouse.sinks.scratch import materialize

# Approximate number of vector components per shard and per query block.
VALUES_PER_TASK = 2**22
_MIN_SHARDS = 8

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A fitted quantizer (`coder`) and the indexed `rows` (`vec_id`, `embedding`, `code`)."""

    coder: BinaryQuantizer
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        values_per_task: int = VALUES_PER_TASK,
    ) -> DataFrame:
        """Return each query's top `k` as `query_id`, one-based `rank`, `vec_id` and exact `score`.

        Queries use the vector schema and never match their own ID. Ties go to the smaller ID. If
        there are fewer than `k` candidates, all are returned. Invalid query vectors yield no rows.
        Duplicate queries count once, and a duplicate ID is scored by its nearest vector. `recall`
        is the minimum probability of finding a true neighbour under the quantizer's model.
        """
        if k < 1 or not 0.5 <= recall < 1:
            raise ValueError("k must be positive, and recall from 0.5 to below 1")
        quantizer, (dimensions, num_bits) = self.coder, self.coder.rotation.shape
        narrow_params = SearchParams(k, recall, num_bits // 6)
        wide_params = SearchParams(k, recall, num_bits)

        @arrow_udf("boolean")
        def needs_second_pass(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
            required_radii = quantizer.radius(
                as_matrix(embeddings), min_scores.to_numpy(), recall
            )
            return pa.array(required_radii > narrow_params.widest)

        valid_queries = _select_valid_vectors(queries).filter(
            size("embedding") == dimensions
        )
        valid_queries = materialize(valid_queries.distinct())
        first_pass = self._pass(
            valid_queries.withColumn("floor", lit(-inf)), narrow_params, values_per_task
        )
        first_pass = materialize(_select_top_k(first_pass, k))
        kth_scores = first_pass.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = valid_queries.join(kth_scores, "vec_id", "left").fillna(
            {"floor": -inf}
        )
        unresolved = materialize(
            bounded_queries.filter(needs_second_pass("embedding", "floor"))
        )
        second_pass = self._pass(unresolved, wide_params, values_per_task)
        by_pair = second_pass.union(first_pass.drop("rank")).groupBy(
            "query_id", "vec_id"
        )
        return _select_top_k(by_pair.agg(F.max("score").alias("score")), k)

    def _pass(
        self, queries: DataFrame, params: SearchParams, values_per_task: int
    ) -> DataFrame:
        """Return each shard's top matches per query that score at least the query's `floor`."""
        quantizer = self.coder
        dimensions = len(self.coder.centre)
        num_shards = max(
            _MIN_SHARDS, self.rows.count() * dimensions // values_per_task + 1
        )
        num_blocks = -(-queries.count() * dimensions // values_per_task)
        if not num_blocks:
            return empty_dataframe(
                queries.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)
            )
        vector_shards = self.rows.withColumn("shard", _assign_partition(num_shards))
        query_blocks = queries.withColumn("block", _assign_partition(num_blocks))
        return (
            vector_shards.withColumn("block", _explode_partitions(num_blocks))
            .groupBy("shard", "block")
            .cogroup(
                query_blocks.withColumn(
                    "shard", _explode_partitions(num_shards)
                ).groupBy("shard", "block")
            )
            .applyInArrow(
                lambda shard, block: _search_shard(quantizer, shard, block, params),
                _RESULT_SCHEMA,
            )
        )


def build_index(
    vectors: DataFrame, num_bits: int = 128, sample_rows: int = 10_000, seed: int = 0
) -> VectorIndex:
    """Fit a quantizer on a hash-based sample of up to `sample_rows` rows and encode all vectors.

    Drops rows with a null ID, vectors that are null, zero or contain a null or non-finite
    component, and vectors whose length differs from the most common length in the sample.
    """
    if num_bits < 1 or num_bits % 64:
        raise ValueError("bits must be a multiple of 64")
    valid_vectors = _select_valid_vectors(vectors)
    sample = bounded_sample(valid_vectors, "vec_id", sample_rows, seed).toArrow()[
        "embedding"
    ]
    lengths = pc.list_value_length(sample).to_numpy()
    dimensions = int(np.bincount(lengths, minlength=1).argmax())
    quantizer = BinaryQuantizer.fit(
        as_matrix(sample.filter(lengths == dimensions)), num_bits, seed
    )

    @arrow_udf("array<long>")
    def encode(embeddings: pa.Array) -> pa.Array:
        words = quantizer.codes(as_matrix(embeddings)).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(words) + 1, num_bits // 64, np.int32), words
        )

    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
    return VectorIndex(
        quantizer, materialize(valid_vectors.withColumn("code", encode("embedding")))
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    prepare(vectors.sparkSession)
    return filter_valid_vectors(vectors.selectExpr("bigint(vec_id)", "embedding"))


def _assign_partition(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partitions(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_shard(
    quantizer: BinaryQuantizer,
    vectors: pa.Table,
    queries: pa.Table,
    params: SearchParams,
) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    if not len(ids) or not len(query_ids):
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})
    codes = pc.list_flatten(vectors["code"]).to_numpy().reshape(len(ids), -1)
    shard = Shard(quantizer, ids, as_matrix(vectors["embedding"]), codes)
    min_scores = queries["floor"].to_numpy()
    rows, scores = shard.nearest(
        query_ids, as_matrix(queries["embedding"]), min_scores, params
    )
    pairs = {"query_id": np.repeat(query_ids, params.k), "vec_id": ids[rows.ravel()]}
    is_match = np.isfinite(scores) & (scores >= min_scores[:, None])
    matches = pa.table(pairs | {"score": scores.ravel()}).filter(is_match.ravel())
    deduplicated = matches.group_by(list(pairs), use_threads=False).aggregate(
        [("score", "max")]
    )
    return deduplicated.rename_columns({"score_max": "score"})
