"""Tests for tool call ordering, formatting and validation. All conversations and tool calls are synthetic."""

import json
import random
from decimal import Decimal
from graphlib import CycleError, TopologicalSorter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vouchline.llm import call_order
from vouchline.llm.json_schema import conforms_to_schema
from vouchline.llm.tables import CORPUS_SCHEMAS
from vouchline.llm.tool_calls import CALL, RESULT, format_chats
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import STRING, schema

EVENT_SCHEMA = schema(
    CORPUS_SCHEMAS["conversations"],
    call_id=STRING,
    tool=STRING,
    depends_on=ArrayType(STRING),
)
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "description": "The weather in a city",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "units": {"type": "array", "maxItems": 2, "items": {"enum": ["C", 1, None]}},
        "at": {
            "properties": {"exact": {"type": "boolean"}},
            "additionalProperties": {"type": "number"},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_TOOL_SCHEMA, "anything": {}}


def make_message_event(turn, role="user", text="hello", conversation=1):
    return conversation, turn, role, text, None, None, None


def make_call_event(
    turn, key, *dependencies, arguments="{}", tool="anything", conversation=1
):
    return conversation, turn, CALL, arguments, key, tool, list(dependencies)


def result(turn, key, text="done", conversation=1):
    return conversation, turn, RESULT, text, key, None, None


def format_events(spark, events):
    events_df = create_local_df(spark, events, EVENT_SCHEMA).repartition(3)
    return format_chats(
        with_conflicting_columns(
            events_df, "link", "slot", "position", "message", "problem"
        ),
        TOOL_SCHEMAS,
    )


def test_orders_results_after_calls_and_calls_after_dependencies(spark):
    events = [
        make_message_event(0),
        result(1, "b"),
        make_call_event(2, "b", "a"),
        make_message_event(3),
        make_call_event(4, "a"),
        make_call_event(4, "c"),
        make_message_event(5, "assistant"),
    ]
    chat_df = format_events(
        spark,
        [
            *events,
            result(6, "c"),
            result(7, "a"),
            make_call_event(8, "d", "b", "c"),
            result(9, "d"),
        ],
    )
    assert [
        row[1:]
        for row in collect_rows(chat_df, "position", "role", "call_id", "problem")
    ] == [
        *[("user", None, None)] * 2,
        *((role, call_id, None) for role in (CALL, RESULT) for call_id in "ac"),
        *((role, "b", None) for role in (CALL, RESULT)),
        ("assistant", None, None),
        *((role, "d", None) for role in (CALL, RESULT)),
    ]
    assert not uses_python_worker(chat_df)


def test_messages_are_canonical_json(spark):
    arguments = ' { "z" : [ {"b": 1.50, "a": null} ], "a" : "\\u00e9\\n" } '
    events = [
        make_message_event(0, text='"é"\n'),
        make_call_event(1, "k", arguments=arguments),
        result(2, "k", None),
    ]
    assert collect_sorted_by_id(
        format_events(spark, events), "message", "position"
    ) == [
        '{"content":"\\"é\\"\\n","role":"user"}',
        '{"role":"assistant","tool_calls":[{"function":{"arguments":{"a":"é\\n","z":[{"a":null,"b":1.5}]},'
        '"name":"anything"},"id":"k","type":"function"}]}',
        '{"content":"","name":"anything","role":"tool","tool_call_id":"k"}',
    ]


def reference_format_number(number: Decimal) -> str:
    mantissa, exponent = f"{number:e}".split("e")
    digits, suffix = (
        (f"{number:f}", "") if -7 < int(exponent) < 21 else (mantissa, f"e{exponent}")
    )
    return (
        (digits.rstrip("0").rstrip(".") if "." in digits else digits) + suffix
        if number
        else "0"
    )


def reference_format_arguments(text: str) -> tuple[str, str | None]:
    """Return the arguments as serialized in a message and their validation error, if any."""
    numbers = []

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    def serialize(value) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{serialize(key)}:{serialize(value[key])}" for key in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        if isinstance(value, Decimal):
            numbers.append(value)
            return reference_format_number(value)
        return json.dumps(value, ensure_ascii=False, allow_nan=False).encode().decode()

    def is_portable(number: Decimal) -> bool:
        digits = "".join(map(str, number.as_tuple().digits)).strip("0")
        is_long = -(2**63) <= number < 2**63 and number == int(number)
        return is_long or len(digits) <= 17 and abs(number.adjusted()) <= 307

    try:
        canonical = serialize(
            json.loads(
                text,
                parse_int=Decimal,
                parse_float=Decimal,
                object_pairs_hook=reject_duplicate_keys,
            )
        )
    except ValueError:
        return json.dumps(text, ensure_ascii=False), "malformed_arguments"
    return canonical, None if all(map(is_portable, numbers)) else "unportable_number"


def test_random_and_corrupted_arguments_match_reference_formatter(spark):
    rng = random.Random(0)
    scalars = [
        *"100 1e2 100.0 1E+2 0.1e3 -0 -0.0e5 0.000001 1e-7 12.50 1e20 1e21 2e23 0.30000000000000004 1e007".split(),
        *"9223372036854775807 9223372036854775808 -9223372036854775808 1e307 1e400 1e-400 true null".split(),
        *(
            "1234567890" * 4 + "123",
            "7" * 2_000,
            '"1e2"',
            '"a\\"1.0"',
            '"\\\\"',
            '"\\u00e9\\ud83d\\ude42"',
            '""',
        ),
    ]

    def generate_json(depth: int) -> str:
        items = [
            generate_json(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        members = (f'"{rng.choice("abcdefg12")}" : {item}' for item in items)
        return rng.choice(
            [f"[{' , '.join(items)}]", f"{{{','.join(members)}}}"] if items else scalars
        )

    def corrupt_json(text: str) -> str:
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", *'[]{},:".-0 '])
            + text[index + rng.randrange(2) :]
        )

    texts = [*scalars, *(generate_json(3) for _ in range(400))]
    texts += [
        *map(corrupt_json, texts),
        '{"a":1}] junk',
        '{"a":1},"x"]',
        "1,2",
        "{1:2}",
        "01",
        "NaN",
        '"\\ud800"',
        "",
        " ",
    ]
    texts.append('{"arguments":null}')
    events = [
        make_call_event(0, "k", arguments=text, conversation=conv_id)
        for conv_id, text in enumerate(texts)
    ]
    chat_df = format_events(
        spark,
        events
        + [result(1, "k", conversation=conv_id) for conv_id in range(len(texts))],
    )
    prefix = '{"role":"assistant","tool_calls":[{"function":{"arguments":'
    suffix = ',"name":"anything"},"id":"k","type":"function"}]}'
    call_rows = collect_rows(
        chat_df.where(F.col("role") == CALL), "conv_id", "message", "problem"
    )
    for text, (_, message, problem) in zip(texts, call_rows, strict=True):
        arguments, expected_problem = reference_format_arguments(text)
        assert (message, problem) == (
            prefix + arguments + suffix,
            expected_problem,
        ), text


def test_random_dependencies_are_ordered_or_flagged_as_unresolved(spark):
    rng, events, graphs = random.Random(0), [], {}
    for conv_id in range(150):
        graph = graphs[conv_id] = {
            call_id: rng.sample("abcdefg", rng.choice([0, 0, 1, 2]))
            for call_id in "abcdef"
        }
        for call_id, dependencies in graph.items():
            events.append(
                make_call_event(
                    rng.randrange(5), call_id, *dependencies, conversation=conv_id
                )
            )
            events.append(result(rng.randrange(5), call_id, conversation=conv_id))
    rows = collect_rows(
        format_events(spark, events),
        "conv_id",
        "role",
        "call_id",
        "position",
        "problem",
    )
    positions, problems = ({row[:3]: row[column] for row in rows} for column in (3, 4))

    def is_resolvable(graph: dict, key: str) -> bool:
        reachable = {key}
        for _ in graph:
            reachable |= {
                dependency for node in reachable for dependency in graph.get(node, ())
            }
        try:
            return "g" not in list(
                TopologicalSorter(
                    {node: graph.get(node, ()) for node in reachable}
                ).static_order()
            )
        except CycleError:
            return False

    for conv_id, graph in graphs.items():
        for call_id, dependencies in graph.items():
            event_key = conv_id, CALL, call_id
            assert problems[event_key] == (
                None if is_resolvable(graph, call_id) else "unresolved_dependency"
            )
            assert positions[event_key] < positions[conv_id, RESULT, call_id]
            assert problems[event_key] or all(
                positions[conv_id, RESULT, dependency] < positions[event_key]
                for dependency in dependencies
            )


def test_invalid_events_are_retained_and_flagged(spark):
    cases = [
        (make_message_event(0, text=None), None),
        (make_message_event(1, role=None), "unknown_role"),
        (make_call_event(2, None), "missing_id"),
        (result(3, None), "missing_id"),
        *[(make_call_event(4, "twice"), "repeated_id")] * 2,
        (result(5, "elsewhere"), "orphan_result"),
        (make_call_event(6, "open", None), "unanswered_call"),
    ]
    call_cases = [
        ({"tool": None}, "unknown_tool"),
        ({"arguments": None}, "malformed_arguments"),
        ({"arguments": "{} {}"}, "malformed_arguments"),
        ({"arguments": '{"a": 1, "a": 2}'}, "malformed_arguments"),
        ({"tool": "weather"}, "invalid_arguments"),
        ({"arguments": json.dumps("long " * 500_000)}, None),
    ]
    for turn, (overrides, problem) in enumerate(call_cases, 10):
        cases += [
            (make_call_event(turn, str(turn), **overrides), problem),
            (result(None, str(turn)), None),
        ]
    cases.append((make_message_event(None, text="x" * 1_000_000), None))
    null_conv_events = [
        make_call_event(None, "elsewhere", conversation=None),
        result(0, "elsewhere", conversation=None),
    ]
    chat_df = format_events(spark, [*null_conv_events, *(event for event, _ in cases)])
    expected = [
        (1, position, event[1], problem)
        for position, (event, problem) in enumerate(cases, 1)
    ]
    expected += [(None, 1, None, None), (None, 2, 0, None)]
    assert collect_rows(chat_df, "conv_id", "position", "turn", "problem") == expected
    assert all(json.loads(message) for (message,) in collect_rows(chat_df, "message"))


def test_long_conversation_has_contiguous_positions(spark):
    events = [
        make_call_event(2 * step, f"c{step}", *[f"c{step - 1}"] * (step > 0))
        for step in range(3_000)
    ]
    events += [result(2 * step + 1, f"c{step}") for step in range(3_000)]
    assert collect_rows(format_events(spark, events), "turn", "position") == [
        (turn, turn + 1) for turn in range(6_000)
    ]


def test_long_reversed_broken_and_cyclic_dependency_chains_take_few_passes(
    spark, monkeypatch
):
    chain_length = 1_001
    passes = []
    original_push = call_order._push
    monkeypatch.setattr(
        call_order,
        "_push",
        lambda *arguments: passes.append(1) or original_push(*arguments),
    )
    events = [
        result(0, f"c{step}", conversation=conv_id)
        for step in range(chain_length)
        for conv_id in (1, 2, 3)
    ]
    for step in range(chain_length):
        events += [
            make_call_event(
                chain_length - step,
                f"c{step}",
                *["c0", f"c{step - 1}"] * (step > 0),
                conversation=1,
            ),
            make_call_event(step, f"c{step}", f"c{step - 1}", conversation=2),
            make_call_event(
                step, f"c{step}", f"c{(step - 1) % chain_length}", conversation=3
            ),
        ]
    calls_df = format_events(spark, events).where(F.col("role") == CALL)
    assert collect_rows(calls_df, "conv_id", "position", "call_id", "problem") == [
        (
            conv_id,
            2 * step + 1,
            f"c{step}",
            None if conv_id == 1 else "unresolved_dependency",
        )
        for conv_id in (1, 2, 3)
        for step in range(chain_length)
    ]
    assert len(passes) <= 15


def test_empty_table(spark):
    assert collect_rows(format_events(spark, [])) == []


def test_validates_arguments_against_every_schema_keyword(spark):
    valid = [
        {},
        {"days": None},
        {"days": 7.0},
        {"units": ["C", None]},
        {"at": {"exact": True, "x": 1e30}},
        {"at": 3},
    ]
    valid.append({"units": [1.0]})
    invalid = [
        *({"city": city} for city in (None, 12, "L", "lima")),
        *({"days": days} for days in (0, 8, 1.5, "3", True)),
        *({"units": units} for units in ("C", ["1"], ["C"] * 3)),
        *({"at": at} for at in ({"exact": 1}, {"x": "1"})),
        {"other": 1},
    ]
    texts = [json.dumps({"city": "Lima", **fields}) for fields in valid + invalid] + [
        "{}",
        "[]",
        "null",
    ]
    parsed_df = documents(spark, texts).withColumn("value", F.parse_json("text"))
    validation_results = collect_sorted_by_id(
        parsed_df.withColumn(
            "verdict", conforms_to_schema(F.col("value"), WEATHER_TOOL_SCHEMA)
        ),
        "verdict",
    )
    assert validation_results == [True] * len(valid) + [False] * (len(invalid) + 3)
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(F.col("value"), {"oneOf": []})
