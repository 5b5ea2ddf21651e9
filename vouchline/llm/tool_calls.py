"""Convert conversation logs with tool calls to ordered, validated messages in canonical JSON, using only Spark SQL.

Logs record calls and results in arrival order. For training, each result must follow its call, and each call must
follow the results it depends on. The data stays at one row per message throughout, so conversations can be any length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.call_order import topological_order
from vouchline.llm.canonical_json import (
    canonical_json,
    has_portable_numbers,
    with_lower_case_escapes,
)
from vouchline.llm.columns import null_to_empty
from vouchline.llm.json_schema import conforms_to_schema
from vouchline.operators.relational import lookup_join, union_all
from vouchline.operators.sequences import number_rows
from vouchline.sources.scratch import materialize

CALL, RESULT = "tool_call", "tool_result"
CHAT_ROLES = ("system", "user", "assistant")
MAX_TURN = 2**63 - 1
TURNS_PER_BLOCK_BITS = 8
ARGUMENTS_KEY = '{"arguments":'


def format_chats(events: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Order, validate and format conversation events as chat messages, returning one row per event.

    The output has ``conv_id``, ``position`` (1-based), ``turn``, ``role``, ``call_id``, ``message`` and ``problem``.

    ``events`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool`` and ``depends_on``; other columns
    are ignored. The role ``tool_call`` marks a call to ``tool`` with JSON arguments in ``text``, made after the results
    of the calls listed in ``depends_on``. The role ``tool_result`` marks the response with the same ``call_id``. Call
    IDs are scoped to their conversation. ``tool_schemas`` maps each tool name to its JSON Schema.

    Events are ordered by turn, except that a result is placed after its call, and a call after its dependencies. Null
    turns sort last; ties are broken by call ID, then by message. Events with a null ``conv_id`` form one conversation.
    ``message`` is in ``canonical_json`` form, with null text treated as empty. Empty input yields empty output.

    All events are kept, including duplicates. ``problem`` is null or the first applicable error of ``unknown_role``,
    ``missing_id``, ``repeated_id``, ``orphan_result``, ``unanswered_call``, ``unresolved_dependency`` (on an unknown
    call or a dependency cycle; the call keeps its turn), ``unknown_tool``, ``malformed_arguments`` (which are kept as
    a string), ``unportable_number`` (one that most JSON parsers would round; the message keeps full precision) and
    ``invalid_arguments``.
    """
    events = events.select(
        "conv_id", "turn", "role", "text", "call_id", "tool", "depends_on"
    ).withColumns(
        {
            "link": _call_key(F.col("call_id")),
            "logged_at": F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN)),
        }
    )
    is_call = F.col("role").eqNullSafe(CALL)
    is_result = F.col("role").eqNullSafe(RESULT)
    result_counts = (
        events.where(is_result & F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.count("*").alias("results"))
    )
    calls = _order_calls_topologically(
        events.where(is_call & F.col("link").isNotNull())
    )
    call_metadata = materialize(
        calls.join(result_counts.hint("shuffle_hash"), "link", "full")
    )

    tool_events = lookup_join(
        events.where(is_call | is_result),
        call_metadata.hint("shuffle_hash"),
        "link",
        "left",
    )
    step = F.when(
        is_call | is_result, 2 * F.zeroifnull("depth") + F.when(is_call, 1).otherwise(2)
    ).otherwise(0)
    messages = (
        union_all(events.where(~is_call & ~is_result), tool_events)
        .withColumn("canonical", F.when(is_call, canonical_json("text")))
        .withColumn("arguments", F.try_parse_json("canonical"))
        .select(
            *("conv_id", "turn", "role", "call_id"),
            with_lower_case_escapes(_build_message_json(is_call, is_result)).alias(
                "message"
            ),
            _validation_error(is_call, is_result, tool_schemas).alias("problem"),
            F.to_json(F.array("conv_id")).alias("conversation"),
            F.coalesce("slot", "logged_at").alias("slot"),
            step.alias("step"),
        )
    )
    sort_cols = ["slot", "step", "call_id", "message", "turn"]
    numbered = number_rows(
        messages,
        "conversation",
        sort_cols,
        F.shiftright("slot", TURNS_PER_BLOCK_BITS),
        "position",
    )
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "message", "problem"
    )


def _call_key(call_id: Column) -> Column:
    return F.when(
        call_id.isNotNull(),
        F.to_json(F.array(F.col("conv_id").cast("string"), call_id)),
    )


def _order_calls_topologically(calls: DataFrame) -> DataFrame:
    """Return the call count (``calls``), tool name (``called``) and ``topological_order`` position per ``link``."""
    nodes = calls.groupBy("link").agg(
        F.count("*").alias("calls"),
        F.min("tool").alias("called"),
        F.min("logged_at").alias("logged_at"),
    )
    edges = calls.select("conv_id", "link", F.explode("depends_on").alias("needed"))
    edges = (
        edges.select("link", _call_key(F.col("needed")).alias("needed"))
        .dropna()
        .distinct()
    )
    return topological_order(nodes, edges).drop("logged_at")


def _build_message_json(is_call: Column, is_result: Column) -> Column:
    """Serialize an event to JSON. Canonical arguments are already JSON, so they replace a null placeholder afterwards."""
    text = null_to_empty("text")
    call_id = F.col("call_id")
    function = _sorted_struct(
        name=F.col("tool"), arguments=F.when(F.isnull("canonical"), text)
    )
    call = _sorted_struct(id=call_id, type=F.lit("function"), function=function)
    result = _sorted_struct(
        role=F.lit("tool"), tool_call_id=call_id, name=F.col("called"), content=text
    )
    keep_nulls = {"ignoreNullFields": "false"}
    call_json = F.to_json(
        _sorted_struct(role=F.lit("assistant"), tool_calls=F.array(call)), keep_nulls
    )
    arguments = F.concat_ws("", F.lit(ARGUMENTS_KEY), "canonical")
    return (
        F.when(is_call, F.replace(call_json, F.lit(f"{ARGUMENTS_KEY}null"), arguments))
        .when(is_result, F.to_json(result, keep_nulls))
        .otherwise(
            F.to_json(_sorted_struct(role=F.col("role"), content=text), keep_nulls)
        )
    )


def _sorted_struct(**fields: Column) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))


def _validation_error(
    is_call: Column, is_result: Column, tool_schemas: Mapping[str, Mapping]
) -> Column:
    checks = (
        F.when(F.col("tool") == name, conforms_to_schema(F.col("arguments"), schema))
        for name, schema in tool_schemas.items()
    )
    return (
        F.when(F.col("role").isin(*CHAT_ROLES), None)
        .when(~is_call & ~is_result, "unknown_role")
        .when(F.col("call_id").isNull(), "missing_id")
        .when((F.col("calls") > 1) | (F.col("results") > 1), "repeated_id")
        .when(is_result, F.when(F.col("calls").isNull(), "orphan_result"))
        .when(F.col("results").isNull(), "unanswered_call")
        .when(F.col("unresolved"), "unresolved_dependency")
        .when(~F.col("tool").isin(list(tool_schemas)).eqNullSafe(True), "unknown_tool")
        .when(F.col("canonical").isNull(), "malformed_arguments")
        .when(~has_portable_numbers("canonical"), "unportable_number")
        .when(~F.coalesce(*checks, F.lit(False)), "invalid_arguments")
    )
