"""Pure-Python reference chat formatter. Assumes unique turns and one tool, `add`, with numeric argument `a`."""

import json
from itertools import batched, groupby


def reference_chats(rows, part_items):
    for conv_id, messages in groupby(
        sorted(rows, key=lambda row: row[:2]), lambda row: row[0]
    ):
        for part_index, items in enumerate(
            batched(_link_tool_calls(list(messages)), part_items)
        ):
            records = [record for record, _ in items]
            records_json = json.dumps(
                records, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
            n_calls = sum(record["type"] == "tool_call" for record in records)
            errors = sorted(
                {
                    error
                    for _, error_flags in items
                    for error, is_set in error_flags.items()
                    if is_set
                }
            )
            yield conv_id, part_index, records_json, len(items), n_calls, errors


def _link_tool_calls(messages):
    """Match tool calls to their results and yield each chat item with its validation error flags."""
    first_calls, first_results = {}, {}
    for _, turn, role, text, calls, call_id in messages:
        for call in calls or ():
            first_calls.setdefault(call["id"], turn)
        if role == "tool":
            first_results.setdefault(call_id, (turn, text))
    first_calls.pop(None, None)
    first_results.pop(None, None)

    seen_ids = set()
    for _, turn, role, text, calls, call_id in messages:
        if role != "tool":
            yield {"type": "message", "role": role, "content": text}, {}
        elif call_id not in first_calls:
            yield _make_tool_result(call_id, text), {"orphan_result": True}
        elif first_results[call_id][0] != turn:
            yield _make_tool_result(call_id, text), {"repeated_result": True}
        turn_call_ids = {call["id"] for call in calls or ()}
        for call, is_cyclic in _order_calls(calls or []):
            current_id, (arguments, error_flags) = call["id"], _validate_call(call)
            error_flags["cyclic_dependency"] = is_cyclic
            error_flags["repeated_call_id"] = current_id in seen_ids
            error_flags["unanswered_call"] = (
                current_id not in seen_ids and current_id not in first_results
            )
            error_flags["unmet_dependency"] = (
                set(call["depends_on"] or ()) - turn_call_ids - seen_ids
            )
            yield {
                "type": "tool_call",
                "id": current_id,
                "name": call["name"],
                "arguments": arguments,
            }, error_flags
            if current_id not in seen_ids and current_id in first_results:
                result_turn, result_text = first_results[current_id]
                yield _make_tool_result(current_id, result_text), {
                    "result_before_call": result_turn < turn
                }
            seen_ids |= {current_id} - {None}


def _make_tool_result(call_id, text):
    return {"type": "tool_result", "id": call_id, "content": text}


def _order_calls(calls):
    call_ids, topo_order = [call["id"] for call in calls], []
    dependencies = [
        {
            call_ids.index(dep_id)
            for dep_id in call["depends_on"] or ()
            if dep_id in call_ids
        }
        for call in calls
    ]
    while ready := [
        i
        for i in range(len(calls))
        if i not in topo_order and dependencies[i] <= set(topo_order)
    ]:
        topo_order += ready
    return [(calls[i], False) for i in topo_order] + [
        (call, True) for i, call in enumerate(calls) if i not in topo_order
    ]


def _validate_call(call):
    error_flags = {"unknown_tool": call["name"] != "add"}
    try:
        arguments = json.loads(call["arguments"] or "", parse_float=_parse_number)
    except ValueError:
        return call["arguments"], error_flags | {"malformed_arguments": True}
    if error_flags["unknown_tool"]:
        return arguments, error_flags
    if not isinstance(arguments, dict):
        return arguments, {"$: type": True}
    return arguments, {
        "$: required a": "a" not in arguments,
        "$.a: type": isinstance(arguments.get("a"), str),
    }


def _parse_number(text):
    return int(float(text)) if float(text).is_integer() else float(text)
