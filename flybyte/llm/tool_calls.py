"""Format conversations with tool calls as canonical JSON using built-in Spark SQL functions.

A message has `conv_id`, `turn`, `role` and `text`. It may have `tool_calls`, each with an `id`, a `name`,
JSON `arguments` and the ids that it `depends_on`. A message with role `tool` is the result of the call
referenced by its `tool_call_id`. Logs typically record calls and results in completion order.

Linking and ranking use headers without texts or arguments. Those payloads are shuffled once, to their chat part.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from flybyte.llm.json_numbers import let, normalize_numbers
from flybyte.llm.json_schema import parse_json_strict, find_violations
from flybyte.llm.monoids import SumMonoid, with_running_product
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import skew_aware_join
from flybyte.sources.scratch import materialize, materialize_with_count

TOOL_CALLS = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)
PART_ITEMS = 1024

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"

_LAST_TURN = 2**63 - 1

ToolSchemas = Mapping[str, Mapping[str, Any]]


def format_chats(
    messages: DataFrame, tools: ToolSchemas, part_items: int = PART_ITEMS
) -> DataFrame:
    """Format each conversation as ordered JSON arrays of the distinct items from `link_tool_calls`.

    Part 0 has the first `part_items` items, part 1 the next, and so on. The columns are `conv_id`, `part`,
    `chat`, `n_items`, `n_calls` and the part's distinct `faults`.

    Rows are deduplicated, and rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    headers = materialize(_select_headers(_steps(messages)))
    links = _resolve_links(headers)

    def build_entries(chat_messages: DataFrame, chat_links: DataFrame) -> DataFrame:
        return _build_items(_steps(chat_messages), tools).unionByName(
            chat_links, allowMissingColumns=True
        )

    # Short chats fit entirely in part 0, so only long chats need to be ranked.
    chat_sizes = headers.groupBy("conv_id").agg(count("*").alias("n_items"))
    long_chats, n_long = materialize_with_count(
        chat_sizes.filter(col("n_items") > part_items).select("conv_id")
    )
    if not n_long:
        return _assemble_parts(
            build_entries(messages, links).withColumn("part", lit(0).cast("long"))
        )
    bloom = BloomFilter.of(long_chats, n_long)
    links = materialize(links)
    parts = _assign_parts(bloom.passing(headers), bloom.passing(links), part_items)
    long_entries = skew_aware_join(
        build_entries(bloom.passing(messages), bloom.passing(links)).select(
            "*", _dedup_key()
        ),
        parts,
        "key",
    )
    short_entries = build_entries(
        bloom.failing(messages), bloom.failing(links)
    ).withColumn("part", lit(0))
    return _assemble_parts(long_entries.drop("key").unionByName(short_entries))


def link_tool_calls(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return one row per message, call and result: `conv_id`, the sort key `place`, `type`, `json` and `faults`.

    A message is followed by its calls in dependency order, and each call by its result.
    `json` has sorted keys, no whitespace and numbers formatted by `normalize_numbers`, including in arguments.
    `tools` maps each tool to the JSON Schema of its arguments.

    No rows are dropped; errors are reported in `faults`. If an id is reused in a conversation, its first
    call and first result are linked. Other results keep their logged position. Null texts stay null, long
    texts are not truncated, null turns sort last, and ties are broken by message hash. Duplicate rows produce
    duplicate items. The two tool columns are optional, and other columns are ignored.
    """
    steps = _steps(messages)
    link_faults = sort_array(flatten(collect_set("faults"))).alias("link_faults")
    links = (
        _resolve_links(materialize(_select_headers(steps)))
        .groupBy(_dedup_key())
        .agg(F.max("moved").alias("moved"), link_faults)
    )
    return skew_aware_join(
        _build_items(steps, tools).select("*", _dedup_key()),
        links.hint("shuffle_hash"),
        "key",
    ).select(
        "conv_id",
        coalesce("moved", "logged").alias("place"),
        "type",
        "json",
        concat("faults", coalesce("link_faults", array())).alias("faults"),
    )


def _dedup_key() -> Column:
    """Return the key that identifies an item. Only duplicates share a key."""
    return struct("conv_id", "logged").alias("key")


def _steps(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per message and call, with the original position in `logged`.

    Calls get odd step numbers, reserving the next step for the result.
    """
    optional_columns = {"tool_calls": TOOL_CALLS, "tool_call_id": "string"}
    defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_columns.items()
        if name not in messages.columns
    }
    content_columns = ["role", "text", *optional_columns]
    turn = coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn")
    # xxhash64 skips nulls, so hash the JSON form, which includes the field names.
    digest = xxhash64(to_json(struct(*content_columns))).alias("message")
    calls = concat(array(lit(None)), _sort_by_dependency_depth(col("tool_calls")))
    step = greatest(2 * col("rank") - 1, lit(0)).alias("step")
    item_type = (
        when(col("rank") > 0, CALL)
        .when(col("role") == "tool", RESULT)
        .otherwise(MESSAGE)
    )
    return (
        messages.withColumns(defaults)
        .select("conv_id", turn, digest, *content_columns)
        .select("*", posexplode_outer(calls).alias("rank", "ordered"))
        .withColumns({"logged": struct("turn", "message", step), "type": item_type})
        .withColumn(
            "id",
            when(_is_type(RESULT), col("tool_call_id")).otherwise(
                col("ordered.call.id")
            ),
        )
        .select("conv_id", "logged", "type", "id", "role", "text", "ordered.*")
    )


def _sort_by_dependency_depth(calls: Column) -> Column:
    """Topologically sort a message's calls by longest dependency chain. Calls blocked by a cycle sort last."""
    ids = calls["id"]

    def get_dependency_indices(call: Column) -> Column:
        indices = transform(
            call["depends_on"],
            lambda dep_id: array_position(ids, dep_id).cast("int") - 1,
        )
        return coalesce(F.filter(indices, lambda index: index >= 0), array())

    def compute_levels(dependencies: Column) -> Column:
        def add_level(levels: Column, level: Column) -> Column:
            """Run one iteration of Kahn's algorithm, unless the previous one made no progress."""

            def resolve_level(dep_indices: Column, index: Column) -> Column:
                is_ready = forall(
                    dep_indices, lambda dep_index: levels[dep_index].isNotNull()
                )
                return coalesce(levels[index], when(is_ready, level))

            should_continue = zeroifnull(array_max(levels) + 1) == level
            return when(
                should_continue, transform(dependencies, resolve_level)
            ).otherwise(levels)

        initial_levels = transform(dependencies, lambda _: lit(None).cast("int"))
        return aggregate(
            transform(dependencies, lambda _, index: index), initial_levels, add_level
        )

    def annotate_call(level: Column, index: Column) -> Column:
        sort_keys = (
            level.isNull().alias("cyclic"),
            level.alias("level"),
            index.alias("number"),
        )
        external_deps = array_except(calls[index]["depends_on"], ids)
        return struct(
            *sort_keys, calls[index].alias("call"), external_deps.alias("outside_needs")
        )

    return sort_array(
        transform(
            let(transform(calls, get_dependency_indices), compute_levels), annotate_call
        )
    )


def _is_type(item_type: str) -> Column:
    return col("type") == item_type


def _select_headers(steps: DataFrame) -> DataFrame:
    return steps.select("conv_id", "logged", "type", "id", "outside_needs")


def _resolve_links(headers: DataFrame) -> DataFrame:
    """Match results to calls by id, returning each result's new position (`moved`) and any link `faults`."""
    logged, first_call, first_result = map(
        col, ("logged", "first_call", "first_result")
    )
    links = (
        headers.filter(isnotnull("id"))
        .groupBy(struct("conv_id", "id").alias("link"))
        .agg(
            *(F.min(when(_is_type(item_type), logged)) for item_type in (CALL, RESULT))
        )
        .toDF("link", "first_call", "first_result")
    )
    call_ids = posexplode(concat(array("id"), coalesce("outside_needs", array())))
    references = headers.filter(~_is_type(MESSAGE)).select(
        "conv_id", logged, "type", call_ids.alias("number", "id")
    )
    is_dependency = col("number") > 0
    is_first_result = first_result == logged
    call_fault = (
        when(
            is_dependency,
            when(~(first_call < logged).eqNullSafe(True), "unmet_dependency"),
        )
        .when(first_call != logged, "repeated_call_id")
        .when(first_result.isNull(), "unanswered_call")
    )
    fault = (
        when(_is_type(CALL), call_fault)
        .when(first_call.isNull(), "orphan_result")
        .when(~is_first_result, "repeated_result")
        .when(logged["turn"] < first_call["turn"], "result_before_call")
    )
    new_position = when(
        is_first_result, first_call.withField("step", first_call["step"] + 1)
    )
    return (
        skew_aware_join(
            references.withColumn("link", struct("conv_id", "id")),
            links.hint("shuffle_hash"),
            "link",
        )
        .filter(new_position.isNotNull() | fault.isNotNull())
        .select(
            "conv_id",
            logged,
            new_position.alias("moved"),
            array_compact(array(fault)).alias("faults"),
        )
    )


def _assign_parts(headers: DataFrame, links: DataFrame, part_items: int) -> DataFrame:
    """Assign each item's `key` to a `part` based on its rank within the chat."""
    positions = (
        headers.unionByName(links, allowMissingColumns=True)
        .groupBy(_dedup_key())
        .agg(F.max("moved").alias("moved"))
        .withColumns(
            {"chat": struct("key.conv_id"), "place": coalesce("moved", "key.logged")}
        )
        .withColumn("one", struct(lit(1).alias("n")))
    )
    ranked = with_running_product(
        positions, "chat", ["place"], "one", SumMonoid("n"), "rank"
    )
    return ranked.selectExpr("key", f"(rank.n - 1) div {part_items} as part")


def _assemble_parts(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one row per part. Sorting by `logged` puts each link entry just before its result."""
    entry = when(
        isnotnull("json") | isnotnull("moved"),
        struct("logged", "type", "json", "moved"),
    )
    sorted_entries = col("gathered")

    def resolve_position(current: Column, index: Column) -> Column:
        position = coalesce(get(sorted_entries, index - 1)["moved"], current["logged"])
        return when(current["moved"].isNull(), current.withField("logged", position))

    return (
        entries.groupBy("conv_id", "part")
        .agg(
            sort_array(collect_set(entry)).alias("gathered"),
            collect_set("faults").alias("faults"),
        )
        .withColumn(
            "items",
            sort_array(array_compact(transform(sorted_entries, resolve_position))),
        )
        .select(
            "conv_id",
            "part",
            concat(lit("["), array_join("items.json", ","), lit("]")).alias("chat"),
            size("items").alias("n_items"),
            size(F.filter("items", lambda item: item["type"] == CALL)).alias("n_calls"),
            sort_array(array_distinct(flatten("faults"))).alias("faults"),
        )
    )


def _build_items(steps: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Serialize each step to `json` and report the `faults` detectable within a single message."""
    parsed, name = col("parsed"), col("call.name")
    schema_violations = coalesce(
        *(
            when(name == tool, find_violations(parsed, schema))
            for tool, schema in tools.items()
        ),
        array(lit("unknown_tool")),
    )
    call_faults = array(
        when(col("cyclic"), "cyclic_dependency"),
        when(parsed.isNull(), "malformed_arguments").when(
            col("respelled.is_lost"), "inexact_number"
        ),
    )
    faults = when(
        _is_type(CALL), concat(array_compact(call_faults), schema_violations)
    ).otherwise(array())
    # Preserve malformed arguments as a JSON string.
    raw_arguments = try_variant_get(
        to_variant_object(array("call.arguments")), "$[0]", "variant"
    )
    item_json = (
        when(
            _is_type(CALL),
            _to_json(
                arguments=coalesce(parsed, raw_arguments), id=col("id"), name=name
            ),
        )
        .when(_is_type(RESULT), _to_json(content=col("text"), id=col("id")))
        .otherwise(_to_json(content=col("text"), role=col("role")))
    )
    return (
        steps.withColumn("respelled", normalize_numbers(col("call.arguments")))
        .withColumn("parsed", parse_json_strict(col("respelled.text")))
        .select(
            "conv_id", "logged", "type", item_json.alias("json"), faults.alias("faults")
        )
    )


def _to_json(**fields: Column) -> Column:
    fields["type"] = col("type")
    record = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(record, {"ignoreNullFields": "false"})
