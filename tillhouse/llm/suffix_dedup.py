"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Texts are packed into blocks, and each block selects its anchored suffixes (`suffix_blocks`).
2. Hashes of the suffixes' first bytes (seeds) are shuffled into hash partitions (`district`).
   A suffix whose seed appears in no other document is pruned before the suffix shuffle. Hash
   collisions only cost extra work.
3. Each block sorts its remaining suffixes and emits one front-coded run per bucket. Suffixes with
   the same seed go to the same bucket, and identical suffixes are sent once.
4. Each bucket merges its runs with a loser tree (`suffix_runs`). The longest common prefixes (LCPs)
   of adjacent suffixes then identify exactly which windows occur in an earlier document.
5. The matches are grouped by source block and converted to document spans.

A hot seed, shared by very many suffixes, would skew one bucket. Those suffixes are instead expanded
into single windows and bucketed by a hash of the full window, so no bucket gets much more than one
row per run from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    length,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import suffix_runs
from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    reduce_over_runs,
    slice_by_size,
    get_string_buffers,
    find_run_offsets,
)
from tillhouse.llm.frames import left_join_null_safe, shuffles_released
from tillhouse.llm.suffix_blocks import (
    BLOCK_SCHEMA,
    PIECE_DTYPE,
    Block,
    WindowLayout,
    pack_blocks,
    get_piece_offsets,
    expand_suffix_windows,
)
from tillhouse.llm.suffix_runs import SortedRun, common_prefix_lengths, argsort_rows
from tillhouse.llm.workers import prepare, release_memory, text_bytes
from tillhouse.sinks.scratch import materialize, scratch_folder

# Control task memory: blocks' worth of seed hashes per partition, and suffixes per sort or merge.
_BLOCKS_PER_SEED_PARTITION = 6
_SUFFIXES_PER_SORT = 300_000
_SUFFIXES_PER_MERGE = 400_000

# Per-suffix metadata stored in a run alongside the tails.
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("suffix", "<i4"), ("common", "<u2")])
# A duplicate byte range in a block, found for the suffix that starts at `suffix`.
_SPAN_DTYPE = np.dtype([("suffix", "<i4"), ("start", "<i4"), ("end", "<i4")])
# Maps a skipped suffix to the identical one `sent` from the same document, whose matches it reuses.
_DUPLICATE_REF_DTYPE = np.dtype([("suffix", "<i4"), ("sent", "<i4")])

_RUN_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "block": pa.int64()}
    | dict.fromkeys(["entries", "tails", "spans", "echoes"], pa.binary())
)


def mark_duplicate_spans(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 * 2**20,
    crowd: int = 4096,
) -> DataFrame:
    """Add `repeats`, the maximal UTF-8 byte spans of each text that duplicate earlier documents.

    A byte is in a span (zero-based, `end` exclusive) if it is covered by a `min_length`-byte
    substring that also occurs in a document with a smaller `doc_id`. Matches never cross documents.

    Null, empty and short texts have no spans, and long texts are searched in full. Rows with the
    same ID are not matched against each other, so duplicate rows get identical results. Rows with
    a null ID are excluded from matching. `block_bytes` controls the work per task, and `crowd` is
    the skew threshold: the number of suffixes that may share a seed in one bucket. Neither affects
    the result. `docs` is read twice.
    """
    geometry = WindowLayout(min_length)
    spark = prepare(docs.sparkSession)
    join_keys = {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}
    texts = docs.where("doc_id IS NOT NULL").select(*join_keys.values(), text_bytes())
    packed = texts.toDF(*join_keys, "text").mapInArrow(
        partial(pack_blocks, geometry, block_bytes), BLOCK_SCHEMA
    )
    with scratch_folder(spark) as scratch_dir, shuffles_released(spark):
        blocks = materialize(
            packed.withColumn("block", monotonically_increasing_id()), scratch_dir
        )
        spans = materialize(
            _merge_overlapping_spans(
                _find_duplicate_spans(blocks, geometry, crowd, scratch_dir)
            )
        )
    return left_join_null_safe(docs, spans, join_keys).withColumn(
        "repeats", coalesce("repeats", array())
    )


def remove_duplicate_spans(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Run `mark_duplicate_spans` and remove the `repeats` spans from each `text`.

    A character that is partly covered by a span is removed entirely. Null texts stay null.
    """
    marked = mark_duplicate_spans(docs, min_length)
    deduplicated_text = remaining_bytes(whole_characters=True).cast("string")
    return marked.withColumn("text", when(col("text").isNotNull(), deduplicated_text))


def remaining_bytes(whole_characters: bool = False) -> Column:
    """Return the concatenated `text` bytes outside `repeats`, for `mark_duplicate_spans` output."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        parts = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        if whole_characters and spans:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    # Mark as nondeterministic so a filter on the result does not rerun the UDF in a second worker.
    return remove_spans_udf.asNondeterministic()(text_bytes(), "repeats")


def _find_duplicate_spans(
    blocks: DataFrame, geometry: WindowLayout, crowd: int, scratch_dir: str
) -> DataFrame:
    """Find duplicate spans by `doc_id` and `text_hash`. Spans from different blocks may overlap."""
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    seed_partitions = max(
        shuffle_partitions, blocks.count() // _BLOCKS_PER_SEED_PARTITION
    )
    seed_counts = blocks.mapInArrow(
        partial(_emit_seed_counts, geometry, seed_partitions),
        "district long, block long, seeds binary, counts binary, spread binary",
    )
    classified_seeds = seed_counts.groupBy("district").applyInArrow(
        lambda group: _classify_seeds(group, crowd),
        "block long, seeds binary, crowded binary",
    )
    shared_seeds = materialize(classified_seeds, scratch_dir)
    estimated_bytes = F.sum(length("seeds") + length("crowded") * geometry.reach)
    num_buckets = max(
        shuffle_partitions,
        (shared_seeds.agg(estimated_bytes).first()[0] or 0)
        // (8 * _SUFFIXES_PER_MERGE),
    )

    def sort_block(block: pa.Table, block_seeds: pa.Table) -> pa.Table:
        rows = list(
            _sort_block(
                block.to_pylist()[0],
                block_seeds,
                geometry,
                seed_partitions,
                num_buckets,
            )
        )
        release_memory()
        return pa.Table.from_pylist(rows, _RUN_ARROW_SCHEMA)

    def merge_bucket(runs: pa.Table) -> pa.Table:
        bucket_matches = _merge(runs, geometry)
        release_memory()
        return bucket_matches

    matches = (
        blocks.groupBy("block")
        .cogroup(shared_seeds.groupBy("block"))
        .applyInArrow(sort_block, from_arrow_schema(_RUN_ARROW_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(merge_bucket, "block long, spans binary, echoes binary")
    )
    return (
        blocks.select("block", "pieces")
        .groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(
            _to_document_spans, "doc_id long, text_hash long, start long, end long"
        )
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `repeats` array per text."""
    key_cols = ["doc_id", "text_hash"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("number", count_if("is_apart").over(window_spec))
        .groupBy(*key_cols, "number")
        .agg(expr("named_struct('start', min(start), 'end', max(`end`)) AS span"))
        .groupBy(*key_cols)
        .agg(sort_array(collect_list("span")).alias("repeats"))
    )


def _decode_records(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _hash_seeds(block: Block, suffixes: np.ndarray, districts: int) -> np.ndarray:
    """Hash each suffix's seed. The high 32 bits are its partition ID; the low 32 add hash bits."""
    hashes = block.hashes(suffixes["start"] + suffixes["lead"], block.geometry.seed)
    return (hashes % (districts << 32)).astype(np.int64)


def _emit_seed_counts(
    geometry: WindowLayout, districts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct seeds by partition, with counts and multi-document flags."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = Block(geometry, row["pieces"], row["text"])
        suffixes = block.suffixes()
        seeds = _hash_seeds(block, suffixes, districts)
        order = np.argsort(seeds)
        doc_ids = block.doc_ids(suffixes["start"])[order]
        seed_bounds = find_run_offsets(seeds[order])
        is_multi_doc = np.minimum.reduceat(
            doc_ids, seed_bounds[:-1]
        ) < np.maximum.reduceat(doc_ids, seed_bounds[:-1])
        seeds = seeds[order[seed_bounds[:-1]]]
        partition_bounds = find_run_offsets(seeds >> 32)
        yield pa.record_batch(
            {
                "district": seeds[partition_bounds[:-1]] >> 32,
                "block": np.full(len(partition_bounds) - 1, row["block"]),
                "seeds": to_binary_array(seeds.astype("<u4"), partition_bounds),
                "counts": to_binary_array(
                    np.diff(seed_bounds).astype("<u4"), partition_bounds
                ),
                "spread": to_binary_array(is_multi_doc, partition_bounds),
            }
        )


def _classify_seeds(seed_counts: pa.Table, crowd: int) -> pa.Table:
    """Return each block's seeds that may occur in another document, and which of those are hot."""
    data, row_offsets = get_string_buffers(seed_counts["seeds"].combine_chunks())
    seeds = data.view("<u4").astype(np.int64) | (
        seed_counts["district"][0].as_py() << 32
    )
    order = np.argsort(seeds, kind="stable")
    seed_bounds = find_run_offsets(seeds[order])

    def sum_by_seed(values: np.ndarray) -> np.ndarray:
        totals = np.empty(len(order), np.int64)
        totals[order] = reduce_over_runs(
            np.add, values[order].astype(np.int64), seed_bounds
        )
        return totals

    def pack_seeds(mask: np.ndarray) -> pa.Array:
        return to_binary_array(seeds[mask], sizes_to_offsets(mask)[row_offsets // 4])

    is_shared = sum_by_seed(_decode_records(seed_counts["spread"], "u1") + 1) > 1
    is_hot = is_shared & (
        sum_by_seed(_decode_records(seed_counts["counts"], "<u4")) > crowd
    )
    columns = {
        "block": seed_counts["block"],
        "seeds": pack_seeds(is_shared),
        "crowded": pack_seeds(is_hot),
    }
    return pa.table(columns).filter(
        np.logical_or.reduceat(is_shared, row_offsets[:-1] // 4)
    )


def _sort_block(
    row: dict,
    shared_seeds: pa.Table,
    geometry: WindowLayout,
    districts: int,
    num_buckets: int,
) -> Iterator[dict]:
    """Yield a block's sorted runs, plus its locally resolved matches in a dedicated bucket."""
    if not len(shared_seeds):
        return
    block = Block(geometry, row["pieces"], row["text"])
    suffixes = block.suffixes()
    seeds = _hash_seeds(block, suffixes, districts)
    is_shared = np.isin(seeds, _decode_records(shared_seeds["seeds"], "<i8"))
    suffixes = suffixes[is_shared]
    seeds = seeds[is_shared]
    is_hot = np.isin(seeds, _decode_records(shared_seeds["crowded"], "<i8"))

    for chunk in slice_by_size(
        np.where(is_hot, suffixes["windows"], 1), _SUFFIXES_PER_SORT
    ):
        hot_sort = _LocalSort(block, suffixes[chunk][is_hot[chunk]])
        expanded = expand_suffix_windows(hot_sort.suffixes[~hot_sort.is_repeat])
        local_sort = _LocalSort(
            block, np.concatenate([suffixes[chunk][~is_hot[chunk]], expanded])
        )
        spans = np.concatenate([hot_sort.spans(), local_sort.spans()]).tobytes()
        block_key = {"block": row["block"]}
        yield block_key | {
            "bucket": ~row["block"],
            "spans": spans,
            "echoes": local_sort.echoes().tobytes(),
        }
        yield from (
            block_key | run for run in local_sort.runs(expanded["start"], num_buckets)
        )


class _LocalSort:
    """One block's sorted suffixes. Among equal suffixes, the earliest document's is canonical."""

    def __init__(self, block: Block, suffixes: np.ndarray):
        suffixes = suffixes[np.argsort(block.doc_ids(suffixes["start"]), kind="stable")]
        keys = block.keys(suffixes)
        order = argsort_rows(keys)
        self.suffixes = suffixes[order]
        self._keys = keys[order]
        self._block = block
        self._doc_ids = block.doc_ids(self.suffixes["start"])
        self._leads = common_prefix_lengths(self._keys) < block.geometry.key
        self._leader = np.flatnonzero(self._leads)[np.cumsum(self._leads) - 1]
        self.is_repeat = self._doc_ids > self._doc_ids[self._leader]

    def spans(self) -> np.ndarray:
        """Return spans covering all windows of suffixes that also occur in an earlier document."""
        duplicates = self.suffixes[self.is_repeat]
        end = (
            duplicates["start"]
            + duplicates["windows"]
            + self._block.geometry.window
            - 1
        )
        return np.rec.fromarrays(
            [duplicates["start"], duplicates["start"], end], _SPAN_DTYPE
        )

    def echoes(self) -> np.ndarray:
        """Return references from duplicate suffixes to a canonical suffix in the same document."""
        starts = self.suffixes["start"]
        is_same_doc_dup = ~self._leads & ~self.is_repeat
        return np.rec.fromarrays(
            [starts[is_same_doc_dup], starts[self._leader[is_same_doc_dup]]],
            _DUPLICATE_REF_DTYPE,
        )

    def runs(self, expanded_starts: np.ndarray, num_buckets: int) -> Iterator[dict]:
        """Yield the canonical suffixes as one front-coded run per bucket."""
        geometry = self._block.geometry
        canonical_idx = np.flatnonzero(self._leads)
        starts = self.suffixes["start"][canonical_idx]
        hashes = self._block.hashes(
            starts + self.suffixes["lead"][canonical_idx], geometry.seed
        )
        is_expanded = np.isin(starts, expanded_starts)
        hashes[is_expanded] = self._block.hashes(starts[is_expanded], geometry.window)
        order = np.argsort(hashes % num_buckets, kind="stable")
        bucket_ids = hashes[order] % num_buckets
        canonical_idx = canonical_idx[order]

        keys = self._keys[canonical_idx]
        bounds = find_run_offsets(bucket_ids)
        lcps = common_prefix_lengths(keys)
        lcps[bounds[:-1]] = 0
        tails = suffix_runs.extract_tails(keys, lcps)
        tail_bounds = sizes_to_offsets(geometry.key - lcps)
        entries = np.rec.fromarrays(
            [self._doc_ids[canonical_idx], starts[order], lcps], _ENTRY_DTYPE
        )
        entries = np.asarray(entries)
        compress = zstandard.ZstdCompressor(level=1).compress
        for start, end in pairwise(bounds.tolist()):
            yield {
                "bucket": int(bucket_ids[start]),
                "entries": compress(entries[start:end].tobytes()),
                "tails": compress(tails[tail_bounds[start] : tail_bounds[end]]),
            }


def _merge(rows: pa.Table, geometry: WindowLayout) -> pa.Table:
    """Merge a bucket's runs and return each run's spans that duplicate an earlier document."""
    if rows["bucket"][0].as_py() < 0:
        return rows.select(["block", "spans", "echoes"])
    decompress = zstandard.ZstdDecompressor().decompress
    run_entries = [
        np.frombuffer(decompress(run), _ENTRY_DTYPE)
        for run in rows["entries"].to_pylist()
    ]
    tails = map(decompress, rows["tails"].to_pylist())
    runs = [
        SortedRun(entries["common"], tail)
        for entries, tail in zip(run_entries, tails, strict=True)
    ]
    order, lcps = suffix_runs.merge_runs(runs, geometry.key)
    entries = np.concatenate(run_entries)[order]
    context = suffix_runs.decode_runs(runs, geometry.key)[order, geometry.window :]

    first, last = _find_duplicate_windows(
        lcps, context, entries["doc_id"], geometry.window
    )
    suffix_starts = entries["suffix"]
    spans = np.empty(len(order), _SPAN_DTYPE)
    ends = np.where(last < 0, -1, suffix_starts + last + geometry.window)
    spans[order] = np.rec.fromarrays(
        [suffix_starts, suffix_starts + first, ends], _SPAN_DTYPE
    )
    has_match = spans["end"] >= 0
    bounds = sizes_to_offsets(has_match)[sizes_to_offsets(list(map(len, run_entries)))]
    columns = {
        "block": rows["block"],
        "spans": to_binary_array(spans[has_match], bounds),
    }
    return pa.table(columns | {"echoes": [b""] * len(rows)}).filter(np.diff(bounds) > 0)


def _find_duplicate_windows(
    lcps: np.ndarray, context: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's first and last window that occurs in an earlier document.

    Two windows starting `lead` bytes before their anchors are equal if they match on those `lead`
    bytes and on the `window - lead` bytes from the anchors. All windows of a suffix overlap, so the
    first and last duplicates bound a single span. Both indices are -1 if there are no duplicates.
    """
    left_context = context[:, :-2]
    min_lead = context[:, -2].copy()
    max_lead = context[:, -1].copy()
    left_order = argsort_rows(left_context)
    left_lcps = common_prefix_lengths(left_context[left_order])
    left_rank = np.argsort(left_order)
    first, last = np.full((2, len(lcps)), -1, np.int32)
    for lead in range(left_context.shape[1] + 1):
        indices = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        right_group_ids = np.cumsum(lcps < window - lead)[indices]
        window_keys = (right_group_ids << 32) | np.cumsum(left_lcps < lead)[
            left_rank[indices]
        ]
        order = np.argsort(window_keys, kind="stable")
        indices = indices[order]
        duplicates = indices[
            doc_ids[indices]
            > reduce_over_runs(
                np.minimum, doc_ids[indices], find_run_offsets(window_keys[order])
            )
        ]
        first[duplicates] = max_lead[duplicates] - lead
        last[duplicates] = np.maximum(last[duplicates], first[duplicates])
    return first, last


def _to_document_spans(block: pa.Table, findings: pa.Table) -> pa.Table:
    """Resolve duplicate references, merge a block's spans and convert them to document offsets."""
    spans, refs = _decode_records(findings["spans"], _SPAN_DTYPE), _decode_records(
        findings["echoes"], _DUPLICATE_REF_DTYPE
    )
    spans = spans[np.argsort(spans["suffix"])]
    refs = refs[np.isin(refs["sent"], spans["suffix"])]
    ref_spans = spans[np.searchsorted(spans["suffix"], refs["sent"])]
    starts, ends = (
        np.sort(
            np.concatenate(
                [spans[field], ref_spans[field] + refs["suffix"] - refs["sent"]]
            )
        )
        for field in ("start", "end")
    )
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]

    pieces = _decode_records(block["pieces"], PIECE_DTYPE)
    piece_idx = np.searchsorted(get_piece_offsets(pieces), starts, "right") - 1
    shift = (pieces["offset"] - get_piece_offsets(pieces))[piece_idx]
    doc_keys = {name: pieces[name][piece_idx] for name in ("doc_id", "text_hash")}
    return pa.table(doc_keys | {"start": starts + shift, "end": ends + shift})
