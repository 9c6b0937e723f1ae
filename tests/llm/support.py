"""Synthetic test data and simple reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sinks.scratch import materialize

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "it's they'll I'M  we've 'd ''s",
    "a  b   c\n\nd \n e f  g　　h\x1c\x85i ",
    "Grüße, señor! 日本語のテキスト Ελληνικά 🙂🙃 é",
    "12 345.678 ²³ ٣٤ x86_64\x00\x7f",
    "<|endoftext|> <s> </s> <unk> ▁ �",
    "a" * 3000,
    " " * 500 + "!" * 500,
]


def prose(seed: int, words: int) -> str:
    """Generate a sequence of synthetic words that is unique to the seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vu é ñor ßi pel dra on st qui".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, source)` rows, where `source` is optional."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(vec_id, embedding, label)` rows, where `label` is optional."""
    fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    records = [dict(zip(fields, row, strict=False)) for row in rows]
    return materialize(
        spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(fields)))
    )


def with_conflicting_columns(rows: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each space-separated name, plus one whose name needs quoting."""
    return rows.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "a.b c"]}
    )


def listed(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows lexicographically, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by `doc_id`."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def as_bytes(texts: Iterable[str | None]) -> pa.Array:
    """Encode texts as the Arrow binary array that operator tasks receive. Nulls become empty."""
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def reference_component_ids(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest id in each id's connected component. `adjacency` must be symmetric."""
    labels = np.array(ids)
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the unsigned SimHash fingerprint one bit at a time."""
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_counts = [(np.array(hashes, np.uint64) >> bit & 1).sum() for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_repeated_spans(
    rows: Sequence[Sequence], min_bytes: int = 50
) -> list[list[tuple[int, int]]]:
    """Return the maximal duplicate spans of each `(doc_id, text)` row by indexing all windows."""
    texts = [
        (row[0], (row[1] or "").encode() if row[0] is not None else b"") for row in rows
    ]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, text in texts:
        for window in (
            text[i : i + min_bytes] for i in range(len(text) - min_bytes + 1)
        ):
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    spans = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if min_id_by_window[text[i : i + min_bytes]] < doc_id:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans
