"""Tests for tool call linking and chat formatting. All chat turns, tools and results are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from flybyte.llm.json_schema import parse_json_strict, find_violations
from flybyte.llm.queries import read_table
from flybyte.llm.tool_calls import TOOL_CALLS, format_chats, link_tool_calls
from flybyte.sources.scratch import create_small_df
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tests.llm.plain_chats import reference_chats

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}
RAW_ARGUMENTS = ' { "z" : {"y":[1.50, null], "x":"\\u00e9"}, "a":2.0 } '
NORMALIZED_ARGUMENTS = {"a": 2, "z": {"x": "é", "y": [1.5, None]}}


def call(call_id, *depends_on, name="add", arguments='{"a": 1}') -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def tool_call_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_message(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def tool_exchange(conv_id, turn, *calls) -> list[tuple]:
    return [
        tool_call_message(conv_id, turn, *calls),
        *(
            tool_result_message(conv_id, turn + 1, tool_call["id"])
            for tool_call in calls
        ),
    ]


def text_message(conv_id, turn, text, role="user") -> tuple:
    return conv_id, turn, role, text, None, None


def make_messages_df(spark, rows):
    tool_columns = f"tool_calls {TOOL_CALLS}, tool_call_id string"
    schema = f"conv_id long, turn long, role string, text string, {tool_columns}"
    return create_small_df(spark, rows, schema)


def test_formats_canonical_json_in_dependency_order_without_python_udfs(spark):
    rows = [
        tool_result_message(1, 2, "late", "4"),
        text_message(1, 4, "Vier.", "assistant"),
        tool_call_message(
            1, 1, call("late", "early"), call("early", arguments=RAW_ARGUMENTS)
        ),
        tool_result_message(1, 3, "early", "3"),
        text_message(1, 0, 'Add "these"\n'),
    ]
    chats_df = format_chats(make_messages_df(spark, rows), TOOLS)
    expected = [
        {"type": "message", "role": "user", "content": 'Add "these"\n'},
        {"type": "message", "role": "assistant", "content": None},
        {
            "type": "tool_call",
            "id": "early",
            "name": "add",
            "arguments": NORMALIZED_ARGUMENTS,
        },
        {"type": "tool_result", "id": "early", "content": "3"},
        {"type": "tool_call", "id": "late", "name": "add", "arguments": {"a": 1}},
        {"type": "tool_result", "id": "late", "content": "4"},
        {"type": "message", "role": "assistant", "content": "Vier."},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(chats_df)
    )
    assert "ShuffledHashJoin" in get_physical_plan(chats_df)
    assert [tuple(row) for row in chats_df.collect()] == [
        (1, 0, canonical_json, 7, 2, [])
    ]


def test_random_dependency_graphs_are_topologically_sorted(spark):
    rng = random.Random(0)
    graphs = [
        {f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.3] for n in range(12)}
        for _ in range(30)
    ]
    rows = [
        tool_call_message(
            conv_id,
            0,
            *(
                call(call_id, *graph[call_id])
                for call_id in rng.sample(list(graph), 12)
            ),
        )
        for conv_id, graph in enumerate(graphs)
    ]
    chats = sorted(format_chats(make_messages_df(spark, rows), TOOLS).collect())
    for chat, graph in zip(chats, graphs, strict=True):
        order = [item["id"] for item in json.loads(chat.chat)[1:]]
        assert all(
            order.index(dependency) < order.index(call_id)
            for call_id in graph
            for dependency in graph[call_id]
        )
        assert (len(order), chat.faults) == (12, ["unanswered_call"])


def test_reports_each_fault_type_without_dropping_items(spark, tmp_path):
    cases = {
        "unanswered_call": [tool_call_message(0, 0, call("a"))],
        "orphan_result": [
            tool_result_message(1, 0, "a"),
            tool_result_message(1, 1, None),
        ],
        "repeated_result": [
            tool_call_message(2, 0, call("a")),
            tool_result_message(2, 1, "a"),
            tool_result_message(2, 2, "a"),
        ],
        "repeated_call_id": [
            tool_call_message(3, 0, call("a"), call("a")),
            tool_result_message(3, 1, "a"),
        ],
        "result_before_call": [
            tool_result_message(4, 0, "a"),
            tool_call_message(4, 1, call("a")),
        ],
        "cyclic_dependency": tool_exchange(5, 0, call("a", "b"), call("b", "a")),
        "unmet_dependency": tool_exchange(6, 0, call("a", "b"))
        + tool_exchange(6, 2, call("b")),
        "unknown_tool": tool_exchange(7, 0, call("a", name=None)),
        "malformed_arguments": tool_exchange(
            8, 0, call("a", arguments='{"a": 1} and more')
        ),
        "$.a: type": tool_exchange(9, 0, call("a", arguments='{"a": "1"}')),
        None: tool_exchange(10, 0, call("a")) + tool_exchange(10, 2, call("b", "a")),
    }
    make_messages_df(
        spark, [row for rows in cases.values() for row in rows]
    ).write.parquet(str(tmp_path / "log"))
    chats = sorted(
        format_chats(spark.read.parquet(str(tmp_path / "log")), TOOLS).collect()
    )
    assert [chat.faults for chat in chats] == [
        [fault] if fault else [] for fault in cases
    ]
    n_items = [sum(1 + len(row[4] or ()) for row in rows) for rows in cases.values()]
    assert [chat.n_items for chat in chats] == n_items
    assert json.loads(chats[8].chat)[1]["arguments"] == '{"a": 1} and more'


def test_reports_faults_per_item(spark):
    rows = [
        tool_call_message(1, 0, call("a"), call("b", "gone", arguments="{}")),
        tool_result_message(1, 1, "a"),
        tool_result_message(1, 2, "c"),
    ]
    items_df = (
        link_tool_calls(make_messages_df(spark, rows), TOOLS)
        .orderBy("place")
        .select("type", "faults")
    )
    assert [tuple(item) for item in items_df.collect()] == [
        ("message", []),
        ("tool_call", []),
        ("tool_result", []),
        ("tool_call", ["$: required a", "unanswered_call", "unmet_dependency"]),
        ("tool_result", ["orphan_result"]),
    ]


def test_json_schema_validation(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
            "unit": {"enum": ["km", 2, None]},
            "a.b": {"type": ["string", "null"], "pattern": "^x", "maxLength": 2},
            "stops": {
                "minItems": 1,
                "items": {
                    "required": ["at"],
                    "additionalProperties": {"type": "boolean"},
                },
            },
        },
    }
    expected = {
        '{"n": 2.0, "unit": null, "a.b": null, "stops": [{"at": true}]}': [],
        '{"n": 1.5, "unit": "2"}': ["$.n: type", "$.unit: enum"],
        '{"n": null}': ["$.n: type"],
        '{"n": "0"}': ["$.n: type"],
        '{"n": 0, "a.b": "abc"}': [
            "$.n: minimum",
            "$.a.b: pattern",
            "$.a.b: maxLength",
        ],
        '{"n": 10, "stops": []}': ["$.n: exclusiveMaximum", "$.stops: minItems"],
        '{"n": 1, "stops": [{}, {}, {"at": 1}]}': [
            "$.stops[]: required at",
            "$.stops[].*: type",
        ],
        '{"other": 1}': ["$: required n", "$: additionalProperties"],
        "[1]": ["$: type"],
    }
    texts_df = create_small_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            texts_df.select(
                "text", find_violations(parse_json_strict(col("text")), schema)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"items": {"oneOf": []}})


def test_strict_parser_returns_null_for_invalid_json(spark):
    invalid_texts = None, "", "1,2", "{}]", '{"a":1,"a":2}', "{", "{'a':1}"
    texts_df = create_small_df(
        spark, [(text,) for text in invalid_texts], "text string"
    )
    assert texts_df.where(parse_json_strict(col("text")).isNotNull()).collect() == []


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        text_message(None, None, "last", None),
        text_message(None, 0, long_text),
        text_message(None, 1, ""),
        text_message(None, 1, None),
    ]
    rows += [tool_call_message(None, 2, call("a")), tool_result_message(None, 3, "a")]
    duplicated_df = with_conflicting_columns(
        make_messages_df(spark, rows * 2), "place", "id", "link", "faults"
    )
    (chat,) = format_chats(duplicated_df, TOOLS).collect()
    items = json.loads(chat.chat)
    assert (chat.conv_id, len(items), chat.faults) == (None, 7, [])
    assert items[0]["content"] == long_text
    assert items[-1] == {"content": "last", "role": None, "type": "message"}
    assert format_chats(make_messages_df(spark, rows[::-1]), TOOLS).collect() == [chat]
    assert format_chats(make_messages_df(spark, []), {}).collect() == []


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [text_message(1, turn, "next") for turn in range(300)] + [
        text_message(1, 70, f"tie {n}") for n in range(400)
    ]
    messages_df = make_messages_df(
        spark,
        [*rows, tool_call_message(1, 5, call("a")), tool_result_message(1, 290, "a")],
    )
    parts = sorted(format_chats(messages_df, TOOLS, part_items=50).collect())
    all_items = [
        json.loads(item.json)
        for item in link_tool_calls(messages_df, TOOLS).orderBy("place").collect()
    ]
    assert [item for part in parts for item in json.loads(part.chat)] == all_items
    assert [(part.part, part.n_items) for part in parts] == [
        *enumerate([50] * 14 + [3])
    ]


def test_random_traces_with_duplicates_and_gaps_match_reference(spark):
    rng = random.Random(4)
    call_ids = [*"abcdef", None]
    arguments = [
        '{"a": 1}',
        '{"b": [1.50, "x"], "a": 2e1}',
        '{"a": "1"}',
        "{}",
        "[]",
        '{"a"',
        None,
    ]

    def make_random_message(conv_id, turn):
        calls = [
            call(
                rng.choice(call_ids),
                *rng.sample(call_ids[:-1], rng.randrange(3)),
                **options,
            )
            for _ in range(rng.randrange(5))
            for options in [
                {
                    "name": rng.choice(["add", "add", "cut"]),
                    "arguments": rng.choice(arguments),
                }
            ]
        ]
        tool_messages = [
            tool_call_message(conv_id, turn, *calls),
            tool_result_message(conv_id, turn, rng.choice(call_ids), str(turn)),
        ]
        return rng.choice(
            [*tool_messages, text_message(conv_id, turn, rng.choice(["é\t", None]))]
        )

    turns = {
        conv_id: rng.sample(range(10**6), rng.randrange(1, 16)) for conv_id in range(80)
    }
    rows = [
        make_random_message(conv_id, turn)
        for conv_id in turns
        for turn in turns[conv_id]
    ]
    chats_df = format_chats(
        make_messages_df(spark, rows + rows[::2]), TOOLS, part_items=12
    )
    assert sorted(map(tuple, chats_df.collect())) == list(
        reference_chats(rows, part_items=12)
    )


def test_canonicalizes_numbers_and_reports_precision_loss(spark):
    literals_by_canonical = {
        "100": ["100", "100.0", "1e2", "0.001E+5", "1000e-1", f"100.{'0' * 60}"],
        "0.00001": ["0.00001", "1e-5"],
        "-12.5": ["-12.50", "-125e-1"],
        "0": ["-0", "-0.0", "0e99999999999"],
        "9" * 38: ["9" * 38, f"0.{'9' * 38}e38"],
        "1.5E300": ["15e299", f"15{'0' * 299}"],
        "1.0E-39": ["1e-39", f"0.{'0' * 38}1"],
        '"1e999"': ["1e999", "10.0e998"],
        '"-1e-999"': ["-1e-999"],
        f'"{"12" * 21}3e0"': [f"{'12' * 21}3"],
    }
    cases = [
        (literal, canonical)
        for canonical in literals_by_canonical
        for literal in literals_by_canonical[canonical]
    ]
    template = '{{"a":{},"b":"1e2 \\" 1e2"}}'
    rows = [
        tool_call_message(n, 0, call("c", arguments=template.format(literal)))
        for n, (literal, _) in enumerate(cases)
    ]
    items_df = (
        link_tool_calls(make_messages_df(spark, rows), TOOLS)
        .where("type = 'tool_call'")
        .orderBy("conv_id")
    )
    for item, (_, canonical) in zip(items_df.collect(), cases, strict=True):
        assert item.json.startswith(f'{{"arguments":{template.format(canonical)},')
        assert item.faults[:-1] == (
            ["inexact_number", "$.a: type"] if canonical.startswith('"') else []
        )


def test_sorts_long_reversed_dependency_chain(spark):
    chain = [call(str(n), str(n - 1)) for n in range(1, 1_500)]
    items = link_tool_calls(
        make_messages_df(spark, [tool_call_message(1, 0, *chain[::-1], call("0"))]),
        TOOLS,
    ).collect()
    assert [int(json.loads(item.json)["id"]) for item in sorted(items)[1:]] == list(
        range(1_500)
    )


def test_tool_columns_are_optional(spark, tiny_data):
    messages_df = read_table(spark, tiny_data, "conversations")
    chats = sorted(format_chats(messages_df, {}).collect())
    actual = [
        (item["role"], item["content"])
        for chat in chats
        for item in json.loads(chat.chat)
    ]
    assert actual == [(row.role, row.text) for row in sorted(messages_df.collect())]
