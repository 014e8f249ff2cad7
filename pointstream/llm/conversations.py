"""Repair conversations with the minimum-cost edits that make them well formed.

A well-formed conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. Roles are matched by first letter. The minimum-cost repair is the lightest
derivation in a hypergraph of turn spans; see `derivations`. Only one character per turn is sent to
Python.

Turns are shuffled once. A conversation too long for one task is instead sorted and split into
parts, and the hypergraph is distributed: each part derives its own items, blocks of parts are
merged level by level, and the best path is propagated back down. The result does not depend on the
part size.
"""

import hashlib
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    right,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from pointstream.arguments import require_at_least
from pointstream.llm.derivations import (
    Transition,
    compact_transitions,
    find_min_cost_transitions,
    find_min_cost_path,
)
from pointstream.llm.documents import let
from pointstream.plans.checkpoints import materialize, materialize_counted
from pointstream.plans.joins import lookup_join, salted_join
from pointstream.plans.ranking import with_positions

TURNS_PER_PART = 1_000
DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Automaton states, named after the role of the most recent turn.
_START, _SYSTEM, _USER, _ASSISTANT, _END = range(5)
_NEXT_STATE = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE_NAMES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}
_FINAL_TRANSITIONS = (
    Transition(_START, _END, 0, ""),
    Transition(_ASSISTANT, _END, 0, ""),
)

_REPAIR_CACHE_SIZE = 2_048
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: bigint, audit: string>>"
)
_REPAIR_SCHEMA = (
    "struct<cost: bigint, edits: array<struct<edit: string, row: int, role: string>>>"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; ``truncated`` is added for retained truncated turns."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        require_at_least(1, rerole=self.rerole, insert=self.insert)
        require_at_least(0, delete=self.delete, truncated=self.truncated)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair the conversations given as ``conv_id, turn, role, text`` rows.

    Returns one row per conversation, with ``is_whole`` set, or one row per ascending ``part`` for
    conversations with more than ``turns_per_part`` rows. ``messages`` is the repaired list of
    ``role, text``. ``edits`` lists the ``edit, turn, role, fault`` of each row that was kept (K),
    assigned another role (R), deleted (D) or inserted without text (I), and ``audit`` concatenates
    these edit codes. Cost ties are broken by the lexicographically smallest audit.

    The counts are additive across parts: ``gaps`` in the turn numbers, ``illegal`` role
    transitions, the ``cost``, and each row's first defect. A row is ``blank`` if it has only
    whitespace, ``duplicate`` if an earlier row has the same role and text, and ``truncated`` if it
    does not end in ``.!?``. Blank and duplicate rows are always deleted, so at most one copy of a
    repeated row is kept.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and all null ids form one conversation. Texts are compared in full. ``gaps`` is null if
    it overflows 64 bits. Other columns are ignored, and empty input produces empty output.
    """
    require_at_least(2, turns_per_part=turns_per_part)
    rows = turns.selectExpr(
        "struct(conv_id) AS conv",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_convs, n_long = materialize_counted(
        rows.groupBy("conv").count().where(f"count > {turns_per_part}").drop("count")
    )
    if not n_long:
        return _repair_parts(_as_single_parts(rows), costs)
    short_rows, long_rows = (
        lookup_join(rows, long_convs, ["conv"], how, rows=n_long)
        for how in ("left_anti", "left_semi")
    )
    parts = _split_long_conversations(
        materialize(long_rows), n_long, costs, turns_per_part
    )
    return _repair_parts(_as_single_parts(short_rows), costs).unionByName(
        _repair_parts(parts, costs)
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize `repair_conversations` per conversation: counts, ``audit``, ``repaired_sha256``.

    The digest covers the conversation's ``role:text`` lines. SHA-256 is sequential, so the parts of
    a long conversation are streamed through one task, which buffers only the audit (a byte per
    edit).
    """
    lines_sql = (
        "transform(messages, message -> concat(message.role, ':', message.text))"
    )
    parts = repaired.selectExpr(
        "*", f"binary(array_join({lines_sql}, '\\n')) AS content"
    )
    single_part_reports = parts.where("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(content, 256) AS repaired_sha256"
    )
    schema = single_part_reports.schema.toNullable()
    multi_part_reports = (
        parts.where("NOT is_whole")
        .select("conv_id", "part", *COUNT_COLUMNS, "audit", "content")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(partial(_merge_parts, schema=to_arrow_schema(schema)), schema)
    )
    return single_part_reports.union(multi_part_reports)


def _as_single_parts(rows: DataFrame) -> DataFrame:
    """Collect each conversation into one part that runs from the start state to the end state."""
    grouped = rows.groupBy("conv").agg(
        expr(
            "sort_array(collect_list(struct(turn, struct(role, text) AS said))) AS given"
        )
    )

    def validate_turns(messages: Column) -> Column:
        return transform(
            "given",
            lambda row, index: _validate_turn(
                row["turn"], row["said"], array_position(messages, row["said"]) <= index
            ),
        )

    return grouped.select(
        "conv", let(col("given.said"), validate_turns).alias("rows")
    ).selectExpr(
        "*",
        "0L AS part",
        "true AS is_whole",
        "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
        f"{_START} AS source",
        f"{_END} AS target",
    )


def _split_long_conversations(
    rows: DataFrame, n_convs: int, costs: EditCosts, part_size: int
) -> DataFrame:
    """Split long conversations into parts, adding the row ``before`` and ``source, target`` states."""
    keyed = rows.selectExpr(
        "*", "sha2(text, 256) AS digest", "monotonically_increasing_id() copy"
    )
    numbered, metrics = with_positions(keyed, ["conv", "turn", "role", "text", "copy"])
    numbered = numbered.selectExpr("*", f"pos DIV {part_size} AS part")
    dedup_keys = ["conv", "role", "digest"]
    first_positions = numbered.groupBy(*dedup_keys).agg(F.min("pos").alias("first"))
    row = _validate_turn(
        col("turn"), struct("role", "text"), expr("first < pos")
    ).alias("row")
    boundary_rows = numbered.where(f"pos % {part_size} = {part_size - 1}").selectExpr(
        "conv", "part + 1 AS part", "struct(turn, role) AS before"
    )
    grouped = (
        salted_join(numbered, first_positions, dedup_keys)
        .groupBy("conv", "part")
        .agg(sort_array(collect_list(struct("pos", row)))["row"].alias("rows"))
        .join(boundary_rows.hint("merge"), ["conv", "part"], "left")
    )
    last_parts = numbered.groupBy("conv").agg(F.max("part").alias("last_part"))
    parts = materialize(lookup_join(grouped, last_parts, ["conv"], rows=n_convs))

    def derive_transitions(shape: str, is_last: bool) -> list[Transition]:
        return compact_transitions(
            find_min_cost_transitions(
                _build_row_transitions(shape, is_last, costs),
                _build_insert_transitions(costs),
            ).values()
        )

    transitions = _apply_arrow_udf(
        derive_transitions,
        _TRANSITIONS_SCHEMA,
        _encode_turn_pattern(),
        expr("part = last_part"),
    ).alias("moves")
    paths = _find_min_cost_paths(
        parts.select("conv", "part", transitions),
        metrics["n_rows"] // part_size,
        part_size,
    )
    return parts.join(paths.hint("merge"), ["conv", "part"]).withColumn(
        "is_whole", lit(False)
    )


def _find_min_cost_paths(
    parts: DataFrame, last_part: int, block_size: int
) -> DataFrame:
    """Return ``conv, part, source, target`` along the minimum-cost path over all parts' ``moves``."""

    def parse_block(block: list[list[dict]]) -> list[list[Transition]]:
        return [[Transition(**record) for record in records] for records in block]

    def derive_transitions(block: list[list[dict]]) -> list[Transition]:
        return compact_transitions(
            find_min_cost_transitions(parse_block(block)).values()
        )

    def find_block_path(
        block: list[list[dict]], source: int, target: int
    ) -> list[Transition]:
        return find_min_cost_path(parse_block(block), source, target)

    blocks = (
        parts.selectExpr(
            "conv", f"part DIV {block_size} AS part", "struct(part, moves) AS member"
        )
        .groupBy("conv", "part")
        .agg(expr("sort_array(collect_list(member)) AS members"))
    )
    if last_part < block_size:
        with_endpoints = blocks.selectExpr(
            "*", f"{_START} AS source", f"{_END} AS target"
        )
    else:
        blocks = materialize(
            blocks.withColumn(
                "moves",
                _apply_arrow_udf(
                    derive_transitions, _TRANSITIONS_SCHEMA, "members.moves"
                ),
            )
        )
        parent_paths = _find_min_cost_paths(
            blocks.drop("members"), last_part // block_size, block_size
        )
        with_endpoints = blocks.join(parent_paths.hint("merge"), ["conv", "part"])
    path = _apply_arrow_udf(
        find_block_path, _TRANSITIONS_SCHEMA, "members.moves", "source", "target"
    ).alias("move")
    return (
        with_endpoints.select("conv", "members.part", path)
        .selectExpr("conv", "inline(arrays_zip(part, move))")
        .select("conv", "part", "move.source", "move.target")
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    repair = _apply_arrow_udf(
        partial(_compute_repair, costs),
        _REPAIR_SCHEMA,
        _encode_turn_pattern(),
        "source",
        "target",
        cached=True,
    )
    input_row = "get(rows, edit.row)"
    role = f"coalesce(edit.role, {input_row}.role) AS role"
    edit = f"struct(edit.edit, {input_row}.turn AS turn, {role}, {input_row}.fault AS fault)"
    message = f"struct({role}, coalesce({input_row}.text, '') AS text)"

    def lag_sql(field: str) -> str:
        return f"if(index = 0, before.{field}, rows[index - 1].{field})"

    def count_if_sql(condition: str) -> str:
        return f"bigint(size(filter(rows, (row, index) -> {condition})))"

    gap_size = f"greatest(CAST(row.turn AS decimal(20)) - {lag_sql('turn')} - 1, 0)"
    gaps = f"transform(rows, (row, index) -> try_cast({gap_size} AS bigint))"
    role_pair = f"concat(left({lag_sql('role')}, 1), left(row.role, 1))"
    return parts.withColumn("repair", repair).selectExpr(
        "conv.conv_id",
        "part",
        "is_whole",
        f"aggregate({gaps}, 0L, (total, gap) -> try_add(total, gap)) AS gaps",
        *[
            f"{count_if_sql(f'row.fault = {defect!r}')} AS {defect}"
            for defect in DEFECT_TYPES
        ],
        count_if_sql(f"{role_pair} NOT IN ('su', 'ua', 'au')") + " AS illegal",
        "repair.cost",
        "array_join(repair.edits.edit, '') AS audit",
        f"transform(repair.edits, edit -> {edit}) AS edits",
        f"transform(filter(repair.edits, edit -> edit.edit != 'D'), edit -> {message}) AS messages",
    )


def _validate_turn(turn: Column, message: Column, is_duplicate: Column) -> Column:
    last_char = right(rtrim(message["text"], lit(" \t\n\v\f\r")), lit(1))
    defect = let(
        last_char,
        lambda char: when(char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~char.isin(*".!?"), "truncated"),
    )
    fields = {
        "turn": turn,
        "role": message["role"],
        "text": message["text"],
        "fault": defect,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _encode_turn_pattern() -> Column:
    """Encode each row as its role's initial or x: uppercase if truncated, - if it must be deleted."""
    initial = "if(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), 'x')"
    symbol = (
        f"CASE WHEN row.fault IS NULL THEN {initial}"
        f" WHEN row.fault = 'truncated' THEN upper({initial}) ELSE '-' END"
    )
    return expr(f"array_join(transform(rows, row -> {symbol}), '')")


def _build_row_transitions(
    shape: str, is_last: bool, costs: EditCosts
) -> list[list[Transition]]:
    def iter_transitions(symbol: str) -> Iterator[Transition]:
        penalty = costs.truncated * symbol.isupper()
        initial = symbol.lower()
        for state, next_state in _NEXT_STATE.items():
            yield Transition(state, state, costs.delete, "D")
            if initial == _ROLE_NAMES[next_state][0]:
                yield Transition(state, next_state, penalty, "K")
            elif symbol != "-":
                yield Transition(state, next_state, penalty + costs.rerole, "R")
        if initial == "s":
            yield Transition(_START, _SYSTEM, penalty, "K")

    by_symbol = {symbol: list(iter_transitions(symbol)) for symbol in set(shape)}
    return [by_symbol[symbol] for symbol in shape] + [
        list(_FINAL_TRANSITIONS)
    ] * is_last


def _build_insert_transitions(costs: EditCosts) -> list[Transition]:
    return [
        Transition(state, next_state, costs.insert, "I")
        for state, next_state in _NEXT_STATE.items()
    ]


def _compute_repair(
    costs: EditCosts, shape: str, source: int, target: int
) -> tuple[int, list[tuple]]:
    """Return the cost and the edits, each with the row it consumes and the role it sets, if any."""
    goal = source, target
    best = find_min_cost_transitions(
        _build_row_transitions(shape, target == _END, costs),
        _build_insert_transitions(costs),
        goal,
    )[goal]
    edits = []
    state = source
    row_indices = iter(range(len(shape)))
    for edit in best.audit:
        row_index = None if edit == "I" else next(row_indices)
        if edit != "D":
            state = (
                _SYSTEM
                if edit == "K" and shape[row_index] in "sS"
                else _NEXT_STATE[state]
            )
        edits.append((edit, row_index, _ROLE_NAMES[state] if edit in "IR" else None))
    return best.cost, edits


def _apply_arrow_udf(
    function: Callable, result_ddl: str, *columns: Column | str, cached: bool = False
) -> Column:
    """Apply ``function`` to each row's values through an Arrow UDF."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = lru_cache(_REPAIR_CACHE_SIZE)(function) if cached else function
        for batch in batches:
            arguments = [field.to_pylist() for field in batch.flatten()]
            yield pa.array(list(map(row_func, *arguments)), arrow_type)

    return apply(struct(*columns))


def _merge_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals, audit = dict.fromkeys(COUNT_COLUMNS, 0), io.StringIO()
        digest, separator = hashlib.sha256(), b""
        for part in parts:
            for name in COUNT_COLUMNS:
                totals[name] += 2**63 if part[name] is None else part[name]
            audit.write(part["audit"])
            if part["content"]:
                digest.update(separator + part["content"])
                separator = b"\n"
        report = {name: total for name, total in totals.items() if total < 2**63}
        report.update(
            conv_id=conv_id, audit=audit.getvalue(), repaired_sha256=digest.hexdigest()
        )
        yield pa.RecordBatch.from_pylist([report], schema)
