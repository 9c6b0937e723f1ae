"""Mix sources according to target weights using only DataFrame operations.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the
remainder, its documents are ordered by a seeded hash and selected until the prefix sum of their
sizes reaches the budget. The document at the cutoff is truncated at a word boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.frames import left_join_null_safe, with_prefix_sums
from tillhouse.sinks.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    `weights` has the columns `source` and `weight`. NULL is a valid source, weights of duplicate
    sources are summed, and sources without a positive weight contribute nothing. `total_words` is
    the overall budget and defaults to the corpus word count. Each target is capped at `max_epochs`
    times the source size; the excess is redistributed by weight to other sources, up to their caps.
    """

    weights: DataFrame
    total_words: int | None = None
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of words sampled from each row of `docs` across all epochs.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` and `source`. Per source, `taken`
    sums to the rounded target. Null or empty texts have size 0, and long texts are counted in full.
    IDs may be null or duplicated. Rows with the same source, ID and text are sampled equally, so if
    the cutoff falls on them, the source misses its target by less than one word per duplicate.
    """
    doc_sizes = _compute_doc_sizes(docs, config.seed)
    taken_expr = "epochs * size + CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN cut_words"
    return left_join_null_safe(
        doc_sizes, _compute_cutoffs(doc_sizes, config), {"source": col("source")}
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"{taken_expr} ELSE 0 END AS taken",
        "source",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents selected by `plan_mix`, one row per document and zero-based `epoch`.

    Each source's cutoff document is truncated to fit the budget. Texts without words are dropped.
    The joined table has one row per source, so texts are not shuffled when there are few sources.
    """
    cutoffs = _compute_cutoffs(_compute_doc_sizes(docs, config.seed), config)
    cutoffs = materialize(
        cutoffs.selectExpr("source", "struct(epochs, cut_key, cut_words) AS epoch")
    )
    cutoff = col("epoch")
    key = _order_key(config.seed)
    # One entry per epoch: the number of words to keep, or NULL for the full text.
    no_limit = lit(None).cast("long")
    partial_epoch = (
        when(key < cutoff["cut_key"], array(no_limit))
        .when(
            (key == cutoff["cut_key"]) & (cutoff["cut_words"] > 0),
            array(cutoff["cut_words"]),
        )
        .otherwise(array())
    )
    word_limits = concat(
        array_repeat(no_limit, cutoff["epochs"].cast("int")), partial_epoch
    )
    epochs = transform(
        word_limits, lambda limit, i: struct(i.alias("number"), limit.alias("words"))
    )
    epoch = col("epoch")
    text = when(epoch["words"].isNull(), col("text")).otherwise(
        _truncate_to_words(epoch["words"])
    )
    return (
        left_join_null_safe(
            docs.filter(col("text").rlike(_WORD_PATTERN)),
            cutoffs,
            {"source": col("source")},
        )
        .withColumn("epoch", explode(epochs))
        .withColumns({"text": text, "epoch": epoch["number"]})
    )


def _order_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _truncate_to_words(num_words: Column) -> Column:
    num_words = num_words.cast("int")
    return array_join(
        F.slice(split("text", lit(_WORD_END_PATTERN), num_words + 1), 1, num_words), ""
    )


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    key = _order_key(seed)
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), key.alias("key"))
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the `source_size` and `target` word counts for each `source`."""
    weights = config.weights.filter("weight > 0").groupBy("source")
    weights = weights.agg(expr("double(sum(weight)) AS weight"))
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        left_join_null_safe(source_sizes, weights, {"source": col("source")})
    )
    weight = zeroifnull("weight")
    cap = col("source_size") * config.max_epochs
    total = (
        F.sum("source_size") if config.total_words is None else lit(config.total_words)
    )

    # Water-filling: raise the level (words per unit weight) as sources hit their caps, until stable.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = total - F.sum(when(is_capped, cap).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(weight * level, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _compute_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, number of full `epochs` and partial-epoch cutoff.

    The partial epoch includes all documents below `cut_key`, plus `cut_words` words at that key.
    """
    budgets = _compute_source_targets(doc_sizes, config).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    join_keys = {"source": col("source")}
    key_totals = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), expr("count(*) n")
    )
    prefix_sums = with_prefix_sums(
        key_totals, ["key"], "words", "before", within=["source"]
    )
    cutoffs = (
        left_join_null_safe(prefix_sums, budgets.select("source", "rest"), join_keys)
        .filter("before <= rest AND rest < before + words")
        .selectExpr("source", "key AS cut_key", "(rest - before) div n AS cut_words")
    )
    return left_join_null_safe(budgets.drop("rest"), cutoffs, join_keys)
