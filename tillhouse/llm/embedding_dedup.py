"""Embedding deduplication: find candidate pairs with LSH and verify them by cosine similarity.

Two vectors *collide* in a hash table if one probes the other's home bucket. Collisions are found by
shuffling bucket ids alone, and embeddings are then shuffled only to buckets with a collision.

A pair may collide in many tables but is verified only in the first. Tasks can therefore count links
without materializing an edge list, and return just the counts and a spanning forest. Exact
duplicates collapse into one weighted vector, and skewed buckets are split into tiles that are
verified by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, explode, expr, lit

from tillhouse.llm.arrays import (
    UnionFind,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    rebatch_by_group,
)
from tillhouse.llm.cross_polytope import CrossPolytopeHash
from tillhouse.llm.vectors import (
    CosineSimilarity,
    as_matrix,
    directions,
    filter_valid_vectors,
)
from tillhouse.llm.workers import prepare
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sinks.scratch import materialize

# Vectors are compared only within a `space`, a hash of their label and dimension.
_BUCKET_KEYS = ["space", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "host_slice", "guest_slice"]
_PAIRS_PER_BATCH = 2**17


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: CrossPolytopeHash | None = None,
    tile_side: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two vectors are linked only if they collide and their cosine similarity is at least `threshold`.
    `n_links` counts the other directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` marks the row with that id. `within` names a column that must
    match for two rows to be compared. By default `hashing` is tuned to the data and misses about
    one in a million pairs at the threshold, for any threshold and dataset size.

    A vector has no links if it is null or zero, has a null or non-finite element, or has a null in
    `within`. Vectors of different dimensions are never linked. Rows with a null id are excluded
    from matching and kept. Repeated rows count as duplicates of each other. `tile_side` does not
    affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepare(vectors.sparkSession)
    label = col(within) if within else lit(0)
    labeled_df = vectors.select(
        expr("bigint(vec_id)"), "embedding", label.alias("label")
    )
    digest_expr = "struct(xxhash64(0, label, embedding), xxhash64(1, label, embedding))"
    nodes = materialize(
        filter_valid_vectors(labeled_df.filter("label IS NOT NULL"))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "xxhash64(label, size(embedding)) AS space",
            f"{digest_expr} AS digest",
            *["first_id", "copies", "embedding"],
        )
    )
    if hashing is None:
        max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0]
        hashing = CrossPolytopeHash.suited_to(threshold, max_space_size or 0)
    verified_df = materialize(
        _assign_tiles(nodes, hashing, tile_side)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(
            partial(_verify_candidates, hashing, threshold),
            "node long, links long, first_id long, root long",
        )
    )
    link_counts = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(verified_df.select("first_id", "root")).toDF(
        "first_id", "root"
    )
    clustered_df = nodes.join(link_counts, "node", "left").join(
        roots, "first_id", "left"
    )
    return (
        labeled_df.selectExpr(
            "vec_id", f"if(vec_id IS NULL, NULL, {digest_expr}) AS digest"
        )
        .join(
            clustered_df.select("digest", "first_id", "copies", "links", "root"),
            "digest",
            "left",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(links) + zeroifnull(copies - 1) AS n_links",
            "coalesce(root, first_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _probe_buckets(hashing: CrossPolytopeHash) -> Column:
    """Return an array column of all bucket ids that `embedding` probes, ordered by table."""

    @arrow_udf("array<long>")
    def compute_probes(embeddings: pa.Array) -> pa.Array:
        unit_vectors = directions(as_matrix(embeddings))
        dims = embeddings.value_lengths().to_numpy()
        buckets = np.empty(
            (len(unit_vectors), hashing.tables, hashing.probes), np.int64
        )
        for dim in np.unique(dims).tolist():
            buckets[dims == dim] = hashing.buckets(unit_vectors[dims == dim, :dim])
        offsets = (
            np.arange(len(unit_vectors) + 1, dtype=np.int32)
            * hashing.tables
            * hashing.probes
        )
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    return compute_probes("embedding")


def _assign_tiles(
    nodes: DataFrame, hashing: CrossPolytopeHash, tile_side: int
) -> DataFrame:
    """Assign vectors to tiles. A bucket's hosts hash to it; its guests are all that probe it."""
    hashed_df = materialize(
        nodes.select("node", "space", _probe_buckets(hashing).alias("probes"))
    )
    probes = hashed_df.selectExpr(
        "node", "space", "posexplode(probes) AS (probe, bucket)"
    ).selectExpr("node", *_BUCKET_KEYS, f"probe % {hashing.probes} = 0 AS at_home")
    collision_buckets = (
        probes.groupBy(*_BUCKET_KEYS)
        .agg(count_if("at_home").alias("hosts"), count("*").alias("guests"))
        .filter("hosts > 0 AND guests > 1")
        .selectExpr(
            *_BUCKET_KEYS,
            f"ceil(hosts / {tile_side}) AS host_slices",
            f"ceil(guests / {tile_side}) AS guest_slices",
        )
    )
    host_slice = "pmod(hash(node), host_slices)"
    guest_slice = "pmod(hash(node), guest_slices)"
    guest_tiles = (
        f"transform(sequence(0, host_slices - 1), slice -> array(slice, {guest_slice}))"
    )
    host_tiles = (
        f"transform(sequence(0, guest_slices - 1), slice -> array({host_slice}, slice))"
    )
    tiles = f"array_union({guest_tiles}, if(at_home, {host_tiles}, array()))"
    payload_df = nodes.select("node", "first_id", "copies", "embedding")
    return (
        lookup(probes, collision_buckets, _BUCKET_KEYS)
        .join(hashed_df.drop("space"), "node")
        .join(payload_df, "node")
        .withColumn("tile", explode(expr(tiles)))
        .selectExpr(
            *_BUCKET_KEYS,
            "tile[0] AS host_slice",
            "tile[1] AS guest_slice",
            f"at_home AND tile[0] = {host_slice} AS is_host",
            f"tile[1] = {guest_slice} AS is_guest",
            "probes",
            *payload_df.columns,
        )
    )


def _verify_candidates(
    hashing: CrossPolytopeHash, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each linked vector's link count and local root id."""
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        matrix = as_matrix(tiles["embedding"])
        copies = tiles["copies"].to_numpy()
        similarity = CosineSimilarity(matrix, matrix)
        nodes, node_to_row, row_to_node = np.unique(
            tiles["node"].to_numpy(), True, True
        )
        forest = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for hosts, guests in _generate_unique_candidates(tiles, hashing):
            is_match = similarity(hosts, guests) >= threshold
            hosts, guests = hosts[is_match], guests[is_match]
            forest.link(row_to_node[hosts], row_to_node[guests])
            np.add.at(link_counts, row_to_node[hosts], copies[guests])
            np.add.at(link_counts, row_to_node[guests], copies[hosts])
        ids = tiles["first_id"].to_numpy()[node_to_row]
        columns = {
            "node": nodes,
            "links": link_counts,
            "first_id": ids,
            "root": ids[forest.roots],
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _generate_unique_candidates(
    tiles: pa.Table, hashing: CrossPolytopeHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (host, guest) row indices of candidate pairs, deduplicated across all tiles."""
    node_ids = tiles["node"].to_numpy()
    table_ids = tiles["bucket"].to_numpy() % hashing.tables
    probes = tiles["probes"].combine_chunks().flatten().to_numpy()
    probes = (
        probes.reshape(-1, hashing.tables, hashing.probes).transpose(1, 2, 0).copy()
    )

    def probes_home_bucket(
        sources: np.ndarray, targets: np.ndarray, table_id: int
    ) -> np.ndarray:
        home_buckets = probes[table_id, 0][targets]
        return np.logical_or.reduce(
            [probe[sources] == home_buckets for probe in probes[table_id]]
        )

    tile_offsets = find_run_offsets(*(tiles[name].to_numpy() for name in _TILE_KEYS))
    is_guest = tiles["is_guest"].to_numpy()
    all_hosts = np.flatnonzero(tiles["is_host"].to_numpy())
    all_guests = np.flatnonzero(is_guest)
    guest_offsets = sizes_to_offsets(is_guest)[tile_offsets]
    tile_idx = np.searchsorted(tile_offsets, all_hosts, "right") - 1
    for table_id in range(hashing.tables):
        in_table = table_ids[all_hosts] == table_id
        starts = guest_offsets[tile_idx[in_table]]
        sizes = np.diff(guest_offsets)[tile_idx[in_table]]
        for chunk in slice_by_size(sizes, _PAIRS_PER_BATCH):
            hosts = np.repeat(all_hosts[in_table][chunk], sizes[chunk])
            guests = all_guests[concat_ranges(starts[chunk], sizes[chunk])]
            # If each probes the other's home bucket, keep the pair whose host has the smaller id.
            is_new = (node_ids[hosts] < node_ids[guests]) | ~probes_home_bucket(
                hosts, guests, table_id
            )
            for prev_table in range(table_id):
                hosts, guests = hosts[is_new], guests[is_new]
                is_new = ~(
                    probes_home_bucket(hosts, guests, prev_table)
                    | probes_home_bucket(guests, hosts, prev_table)
                )
            yield hosts[is_new], guests[is_new]
