"""Extract each order line's nested modifiers, which the flattened selection table omits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.feeds import ORDER_FEED
from tillhouse.functions import json_values as J
from tillhouse.functions.json_arrays import COLLAPSED_MARKER
from tillhouse.functions.measures import total
from tillhouse.schemas import MONEY
from tillhouse.sinks.scratch import materialize, scratch_folder
from tillhouse.sources.responses import (
    HTTP_OK,
    scan,
    spread,
    typed_reader,
    explode_responses,
)

# A modifier is keyed by its document and path; `response_id` distinguishes copies of a page.
_DOCUMENT_KEY = ("response_id", "batch_id", "page", "position")

# Each modifier takes two levels of JSON nesting, so no parsed document exceeds this modifier depth.
_LEVELS_PER_PASS = 500

_ORDERS_JSON_SCHEMA = (
    "array<struct<selections: array<struct<guid: variant, modifiers: array<variant>>>>>"
)
_MODIFIER_SCHEMA = f"""struct<steps: array<int>, selection_id: string, modifier_id: string,
    display_name: string, price: {MONEY.simpleString()}, folded: string>"""


def _child_nodes_sql(children: str, parent_path: str, selection_id: str) -> str:
    """Build SQL for the objects in `children`, each as `node` with `steps` and `selection_id`."""
    child_struct = f"""struct(concat({parent_path}, array(index + 1)) AS steps,
        {selection_id} AS selection_id, child AS node)"""
    child_nodes = (
        f"transform(coalesce({children}, array()), (child, index) -> {child_struct})"
    )
    return f"filter({child_nodes}, branch -> {J.is_object('branch.node')})"


def _flatten_tree_sql(roots: str) -> str:
    """Build SQL that collects the modifiers in `roots` and their descendants breadth-first."""
    modifier_struct = f"""struct(it.steps, it.selection_id,
        {J.get_string(J.get_field("it.node", "guid"))} AS modifier_id,
        {J.get_string(J.get_field("it.node", "displayName"))} AS display_name,
        {J.cast_scalar(J.get_field("it.node", "price"), MONEY)} AS price,
        {J.get_field("it.node", COLLAPSED_MARKER, "string")} AS folded)"""
    children = J.get_field("it.node", "modifiers", "array<variant>")
    child_nodes = _child_nodes_sql(children, "it.steps", "it.selection_id")
    next_state = f"""struct(concat(walk.found, transform(walk.next, it -> {modifier_struct})) AS found,
        flatten(transform(walk.next, it -> {child_nodes})) AS next)"""
    return f"""aggregate(array_repeat(0, {_LEVELS_PER_PASS}),
        struct(cast(array() AS array<{_MODIFIER_SCHEMA}>) AS found, {roots} AS next),
        (walk, level) -> if(size(walk.next) = 0, walk, {next_state}), walk -> walk.found)"""


def _flatten_selection_modifiers(pages: DataFrame) -> DataFrame:
    """Flatten the modifiers of valid documents down to leaves or collapsed (`folded`) subtrees."""
    roots = _child_nodes_sql(
        "line.modifiers", "array(c + 1, s + 1)", J.get_string("line.guid")
    )
    check_roots = (
        f"flatten(transform(coalesce(bill.selections, array()), (line, s) -> {roots}))"
    )
    checks = (
        f"coalesce({J.get_field('document', 'checks', _ORDERS_JSON_SCHEMA)}, array())"
    )
    modifiers = expr(
        _flatten_tree_sql(f"flatten(transform({checks}, (bill, c) -> {check_roots}))")
    )
    reader = typed_reader(ORDER_FEED, ()).adding("modifiers", modifiers)
    valid_documents = scan(spread(pages), reader).documents.filter("reason IS NULL")
    return valid_documents.selectExpr(*_DOCUMENT_KEY, "inline(modifiers)")


def _expand_folded_modifiers(modifiers: DataFrame) -> DataFrame:
    """Parse and flatten collapsed subtrees, roots included, down to the next collapsed nodes."""
    collapsed = modifiers.filter("folded IS NOT NULL").selectExpr(
        f"struct({', '.join(_DOCUMENT_KEY)}) AS origin",
        *[
            "steps",
            "selection_id",
            f"{HTTP_OK} AS status",
            "'[' || folded || ']' AS body",
        ],
    )
    parsed = explode_responses(collapsed).filter(J.is_object("document"))
    root = "array(struct(steps, selection_id, document AS node))"
    return parsed.selectExpr("origin.*", f"inline({_flatten_tree_sql(root)})")


def build_modifier_tree(pages: DataFrame) -> DataFrame:
    """Return one row per modifier at any depth, with its path and the total price of its subtree.

    Each document's trees are flattened within its row; only those too deep for Spark's parser need
    additional passes. A single aggregation then rolls up each modifier's price to itself and all
    of its ancestors.
    """
    spark = pages.sparkSession
    scratch = scratch_folder(spark).until_exit()
    current_pass = materialize(_flatten_selection_modifiers(pages), scratch)
    while not current_pass.filter("folded IS NOT NULL").isEmpty():
        current_pass = materialize(_expand_folded_modifiers(current_pass), scratch)
    all_passes = (
        spark.read.schema(current_pass.schema)
        .option("recursiveFileLookup", True)
        .parquet(scratch)
    )
    modifiers = all_passes.filter("folded IS NULL")

    # The first two path elements are the check and selection indexes.
    with_paths = modifiers.selectExpr(
        "*", "array_join(steps, '.') AS route", "size(steps) - 2 AS level"
    )
    exploded_by_depth = with_paths.selectExpr(
        "*", "explode(sequence(1, level)) AS depth"
    )
    price_contributions = exploded_by_depth.selectExpr(
        *_DOCUMENT_KEY,
        "substring_index(route, '.', depth + 2) AS path",
        "depth",
        "price",
        "if(depth = level, struct(selection_id, modifier_id, display_name, price), NULL) AS own",
    )
    return (
        price_contributions.groupBy(*_DOCUMENT_KEY, "path", "depth")
        .agg(F.max("own").alias("own"), total("price").alias("subtree_price"))
        .select(
            "batch_id", "page", "position", "path", "depth", "own.*", "subtree_price"
        )
    )
