"""Sharded binary storage for token ids, with an index for constant-time document lookup.

    store.json          token id dtype and counts; written last, so it acts as the commit marker
    ids-NNNNNN.bin      raw little-endian token ids; rows are sorted by `doc_id` across shards
    index-NNNNNN.bin    one hash partition of the index: the key count, the minimal perfect hash
                        pilots, and then one slot per key
    contents/           Parquet manifest of every row's position, for listing and scanning

Each slot holds a key fingerprint and the document's position. The fingerprint detects missing keys,
which a perfect hash alone cannot. Executors read and write the files through `pyarrow.fs`. Files
are renamed to their final path only once complete, and a retried task writes identical bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import pairwise
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tillhouse.llm import perfect_hash
from tillhouse.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    find_run_offsets,
    mix64,
)
from tillhouse.llm.frames import with_prefix_sums
from tillhouse.llm.perfect_hash import PILOT_DTYPE
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.llm.workers import prepare, release_memory, text_bytes
from tillhouse.sinks.files import Folder
from tillhouse.sinks.scratch import materialize

# `offset` is a document's token offset within its shard; `start` is its global token offset.
_POSITION_COLUMNS = ["shard", "offset", "n_tokens", "start"]
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _POSITION_COLUMNS)]
)
_KEY_COUNT_DTYPE = np.dtype("<i8")

_KEYS_PER_PARTITION = 500_000
_TEXT_BYTES_PER_BATCH = 8 * 2**20
_IDS_PER_BATCH = 2**21
_IDS_PER_TASK = 2**24


@dataclass(frozen=True)
class TokenStore:
    """A token store written by `write_token_store` to the directory `address`."""

    address: str
    id_type: str
    index_parts: int = 0
    total_ids: int = 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the existing store at `path`."""
        folder = Folder(spark, path)
        return cls(folder.address(), **json.loads(folder.read_text("store.json")))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Uses four small reads and no Spark session."""
        key = np.array([doc_id], "<i8")
        with self._input(
            "index", _partition_for_key(key.tobytes(), self.index_parts)
        ) as index:
            num_keys = int(_read(index, _KEY_COUNT_DTYPE, 0)[0])
            if not num_keys:
                return None
            pilots_offset, slots_offset = _section_offsets(num_keys)
            bucket = perfect_hash.buckets(key, num_keys)[0]
            pilot = _read(
                index, PILOT_DTYPE, pilots_offset + bucket * PILOT_DTYPE.itemsize
            )
            slot_index = perfect_hash.displace(key, pilot, num_keys)[0]
            slot = _read(
                index, _SLOT_DTYPE, slots_offset + slot_index * _SLOT_DTYPE.itemsize
            )[0]
        if slot["fingerprint"] != _compute_fingerprints(key)[0]:
            return None
        with self._input("ids", slot["shard"]) as shard:
            return self._ids(shard, slot["offset"], slot["n_tokens"])

    def contents(self, spark: SparkSession) -> DataFrame:
        """Read the manifest: `doc_id`, `shard`, `offset`, `n_tokens` and `start` for every row."""
        return spark.read.parquet(f"{self.address}/contents")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `start` and `ids` for each distinct, indexed `doc_id` in `keys_df`."""
        prepare(keys_df.sparkSession)
        distinct_keys_df = keys_df.selectExpr("bigint(doc_id)").dropna().distinct()
        positions_df = (
            distinct_keys_df.withColumn("part", _partition_id_expr(self.index_parts))
            .groupBy("part")
            .applyInArrow(
                lambda group: self._locate(group),
                _long_columns_ddl("doc_id", *_POSITION_COLUMNS),
            )
        )
        return self._read_places(positions_df)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return `doc_id`, `start` and `ids` for all rows, including null and duplicate keys."""
        return self._read_places(self.contents(prepare(spark)))

    def _locate(self, group: pa.Table) -> pa.Table:
        keys = group["doc_id"].to_numpy()
        with self._input("index", group["part"][0].as_py()) as index:
            num_keys = int(_read(index, _KEY_COUNT_DTYPE, 0)[0])
            pilots_offset, slots_offset = _section_offsets(num_keys)
            pilots = _read(
                index, PILOT_DTYPE, pilots_offset, perfect_hash.pilot_count(num_keys)
            )
            keys = keys if num_keys else keys[:0]
            slots = _read(index, _SLOT_DTYPE, slots_offset, num_keys)[
                perfect_hash.lookup_slots(keys, pilots, num_keys)
            ]
        is_match = slots["fingerprint"] == _compute_fingerprints(keys)
        return pa.table(
            {"doc_id": keys[is_match]}
            | {name: slots[name][is_match] for name in _POSITION_COLUMNS}
        )

    def _read_places(self, positions_df: DataFrame) -> DataFrame:
        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
                    yield from self._read_shard(batch[start:end])

        min_partitions = positions_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(min_partitions, self.total_ids // _IDS_PER_TASK)
        partition_id = expr(f"int(start div {self.total_ids // num_partitions + 1})")
        return (
            positions_df.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("start")
            .mapInArrow(read_partition, "doc_id long, start long, ids array<int>")
        )

    def _read_shard(self, positions: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = positions["offset"].to_numpy()
        sizes = positions["n_tokens"].to_numpy()
        with self._input("ids", positions["shard"][0].as_py()) as shard:
            for chunk in slice_by_size(sizes, _IDS_PER_BATCH):
                bounds = sizes_to_offsets(sizes[chunk])
                # Coalesce contiguous documents into a single read.
                read_ranges = pairwise(find_run_offsets(offsets[chunk] - bounds[:-1]))
                ids = [
                    self._ids(shard, offsets[chunk][a], bounds[b] - bounds[a])
                    for a, b in read_ranges
                ]
                flat_ids = np.concatenate(ids).astype(np.int32)
                id_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), flat_ids)
                yield positions[chunk].select(["doc_id", "start"]).append_column(
                    "ids", id_lists
                )

    def _ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.id_type)
        return _read(shard, id_type, offset * id_type.itemsize, count)

    def _write_shard(
        self, batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
    ) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with self._output("ids", shard_id) as shard:
            for batch in batches:
                for chunk in slice_by_size(
                    pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
                ):
                    id_lists = encoder.encode(batch["text"][chunk])
                    sizes = id_lists.value_lengths().to_numpy()
                    ids = id_lists.flatten().to_numpy().astype(self.id_type)
                    shard.write(np.insert(ids, np.cumsum(sizes), end_id))
                    bounds = tokens_written + sizes_to_offsets(sizes + 1)
                    tokens_written = bounds[-1]
                    positions = [
                        np.full(len(sizes), shard_id),
                        bounds[:-1],
                        np.diff(bounds),
                    ]
                    yield pa.record_batch(
                        [batch["doc_id"][chunk], *positions],
                        ["doc_id", *_POSITION_COLUMNS[:3]],
                    )
                release_memory()

    def _write_index(self, partition: pa.Table, positions: pa.Table) -> pa.Table:
        keys = positions["doc_id"].to_numpy()
        pilots = perfect_hash.find_pilots(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        fields = [
            _compute_fingerprints(keys),
            *(positions[name].to_numpy() for name in _POSITION_COLUMNS),
        ]
        slots[perfect_hash.lookup_slots(keys, pilots, len(keys))] = np.rec.fromarrays(
            fields, _SLOT_DTYPE
        )
        with self._output("index", partition["part"][0].as_py()) as index:
            for section in (np.array([len(keys)], _KEY_COUNT_DTYPE), pilots, slots):
                index.write(section.tobytes())
        return partition

    def _file(self, prefix: str, file_id: int) -> tuple[fs.FileSystem, str]:
        uri = f"{self.address}/{prefix}-{file_id:06d}.bin"
        if urlsplit(uri).scheme == "file":
            return fs.LocalFileSystem(), uri.removeprefix("file:")
        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def _input(self, prefix: str, file_id: int) -> pa.NativeFile:
        filesystem, path = self._file(prefix, file_id)
        return filesystem.open_input_file(path)

    @contextmanager
    def _output(self, prefix: str, file_id: int) -> Iterator[pa.NativeFile]:
        filesystem, path = self._file(prefix, file_id)
        temp_path = f"{path}.{uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)


def write_token_store(
    docs_df: DataFrame, path: str, encoder: TextEncoder, end_id: int
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write the ids to a new or empty directory.

    Null or empty text is stored as just `end_id`. Every row is written, with null `doc_id` values
    last. The index excludes null keys and points to the first row written for a duplicate key.
    Each shuffle partition becomes one shard, so Spark's partition size determines the shard size.
    """
    spark = prepare(docs_df.sparkSession)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    store = TokenStore(folder.address(), id_type)

    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    written_df = materialize(
        docs_df.select(expr("bigint(doc_id)"), xxhash64("text"), text_bytes())
        .toDF("doc_id", "tie", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: store._write_shard(
                batches, broadcast_encoder.value, end_id
            ),
            _long_columns_ddl("doc_id", *_POSITION_COLUMNS[:3]),
        )
    )
    shard_sizes_df = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    positions_df = written_df.join(
        with_prefix_sums(shard_sizes_df, ["shard"], "size", "before"), "shard"
    )
    positions_df = positions_df.selectExpr(
        "doc_id", *_POSITION_COLUMNS[:3], "before + offset AS start"
    )
    positions_df.write.parquet(f"{store.address}/contents")

    manifest_df = store.contents(spark)
    num_rows, total_tokens = manifest_df.agg(
        F.count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-num_rows // _KEYS_PER_PARTITION)
    )
    store = replace(store, index_parts=num_partitions, total_ids=total_tokens)
    deduped_df = (
        manifest_df.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("place"))
    )
    index_df = deduped_df.select(
        "doc_id", "place.*", _partition_id_expr(num_partitions).alias("part")
    )
    cogrouped = (
        spark.range(num_partitions)
        .toDF("part")
        .groupBy("part")
        .cogroup(index_df.groupBy("part"))
    )
    cogrouped.applyInArrow(
        lambda partition, positions: store._write_index(partition, positions),
        "part long",
    ).count()

    metadata = {
        name: value for name, value in asdict(store).items() if name != "address"
    }
    folder.add_text("store.json", json.dumps(metadata))
    return store


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _partition_id_expr(num_partitions: int) -> Column:
    return shiftrightunsigned(xxhash64("doc_id"), 1) % num_partitions


def _partition_for_key(key: bytes, num_partitions: int) -> int:
    """Compute `_partition_id_expr` locally. Spark hashes longs as little-endian with seed 42."""
    return (xxh64_intdigest(key, 42) >> 1) % num_partitions


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return collision-free fingerprints, so a missing key never matches a stored one."""
    return mix64(~keys)


def _section_offsets(num_keys: int) -> tuple[int, int]:
    """Return the byte offsets of the pilots and slots in an index file with `num_keys` keys."""
    pilot_bytes = perfect_hash.pilot_count(num_keys) * PILOT_DTYPE.itemsize
    return _KEY_COUNT_DTYPE.itemsize, _KEY_COUNT_DTYPE.itemsize + pilot_bytes


def _read(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    """Read exactly `count` values, raising an error if the file is truncated."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )
