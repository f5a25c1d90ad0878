"""Repair chat conversations with minimum-cost edits so that user and assistant turns alternate.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A repaired conversation is either
empty or an optional system turn followed by user/assistant pairs. Roles are identified by their first letter. A turn's
fault is the first that applies: ``blank``, ``duplicate`` (same role and text as an earlier turn), or ``truncated`` (not
ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. An auction algorithm finds the
minimum-cost path through the edit lattice (see :mod:`itemlake.llm.turn_lattice`), breaking ties lexicographically.

Conversations longer than ``part_turns`` are split into parts. Each part is reduced to its transition costs between all
pairs of states, an auction over those costs determines the boundary states, and the parts are repaired in parallel.
The result is the same as without splitting.

Turns are sorted by ``turn``, ``role`` and ``text``, nulls first, so a repeated row counts as a duplicate. Null text is
blank, a null role is invalid, and rows with a null ``conv_id`` form a single conversation. Text is never truncated.
Empty input yields no rows.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from itemlake.llm import turn_lattice
from itemlake.llm.auction import Arc
from itemlake.llm.turn_lattice import (
    DELETE,
    EMPTY,
    FAULTS,
    INSERT,
    KEEP,
    STATES,
    EditCosts,
    Kind,
    TurnLattice,
)
from itemlake.operators.skew import aggregate_for_join
from itemlake.scratch import materialize

PART_TURNS = 4096
ROWS_PER_BATCH = 2048
SHAPE_CACHE_SIZE = 4096
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
MAX_LONG = 2**63 - 1

_SORT_COLUMNS = ("turn", "role", "text")
_EDITS_SCHEMA = (
    "step long, edit string, cost long, turn long, role string, text string, fault string, "
    "new_turn long, new_role string"
)
_TRANSITIONS_SCHEMA = "part long, entry int, precedence int, leave int, cost long, n_steps long, n_turns long"
_ROUTES_SCHEMA = "part long, entry int, leave int, first_step long, first_turn long"
_REPORTS_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Return one row per ``edit`` (first letter of Keep, Rerole, Delete or Insert), with its ``step`` in ``conv_id``.

    Each row has the edit's ``cost``, the original ``turn``, ``role``, ``text`` and ``fault``, and, except for deletes,
    the ``new_turn`` and ``new_role``. Inserted turns have empty text and nulls in the other original columns.
    """
    lattice = TurnLattice(costs)
    turns = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
    )
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        turn_counts.where(F.col("count") > part_turns).select("long_id")
    )
    if long_ids.isEmpty():
        return _repair_parts(_as_single_part(turns), lattice)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    parts = _split_into_parts(
        turns.join(long_ids, is_long, "left_semi"), lattice, part_turns
    )
    return _repair_parts(
        _as_single_part(turns.join(long_ids, is_long, "left_anti")), lattice
    ).union(_repair_parts(parts, lattice))


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the turns that result from the edits of :func:`plan_repairs`, renumbered from 0."""
    return edits.where(F.col("edit") != DELETE).selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "text"
    )


def build_repair_reports(edits: DataFrame) -> DataFrame:
    """Summarize each conversation's faults and edits from the output of :func:`plan_repairs`.

    ``gaps`` counts missing turn numbers, capped at ``MAX_LONG``, and ``illegal`` counts invalid role transitions
    between adjacent turns. ``audit`` concatenates the edit codes. ``repaired_sha256`` hashes the result as
    ``role:text`` lines. Hashing is sequential, so a single task streams each conversation without buffering it.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    ordered = ordered.select(
        "conv_id", "edit", "cost", "turn", "role", "text", "fault", "new_role"
    )
    return _map_groups(
        ordered, 1, lambda key, rows: [(*key, *_summarize_edits(rows))], _REPORTS_SCHEMA
    )


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    return (
        F.when(F.coalesce(last_char, F.lit("")) == "", turn_lattice.BLANK)
        .when(is_duplicate, turn_lattice.DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), turn_lattice.TRUNCATED)
    )


def _as_single_part(turns: DataFrame) -> DataFrame:
    """Treat each short conversation as one part that starts in the empty state and must end in a valid final state."""
    row_num = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    ordered = (
        turns.repartition("conv_id")
        .withColumn("copy", row_num)
        .sortWithinPartitions("conv_id", *_SORT_COLUMNS, "copy")
    )
    default_route = {
        "part": 0,
        "entry": EMPTY,
        "leave": None,
        "first_step": 0,
        "first_turn": 0,
    }
    with_route = ordered.withColumns(
        {name: F.lit(value).cast("long") for name, value in default_route.items()}
    )
    return with_route.withColumn("fault", _classify_fault(F.col("copy") > 1))


def _split_into_parts(
    turns: DataFrame, lattice: TurnLattice, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit states on the minimum-cost repair path."""
    # Range partition boundaries are sampled, so materialize the row ids to keep them stable across reads.
    ordered = turns.repartitionByRange("conv_id", *_SORT_COLUMNS).sortWithinPartitions(
        "conv_id", *_SORT_COLUMNS
    )
    indexed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    indexed = indexed.withColumn(
        "content",
        F.struct("conv_id", "role", F.unhex(F.sha2("text", 256)).alias("digest")),
    )
    first_occurrences = aggregate_for_join(
        indexed, ["content"], F.min("place").alias("first_place")
    )
    classified = materialize(
        indexed.join(first_occurrences, "content").select(
            *("conv_id", *_SORT_COLUMNS, "place"),
            F.expr(f"place DIV {part_turns}").alias("part"),
            _classify_fault(F.col("place") > F.col("first_place")).alias("fault"),
        )
    )

    def get_transitions(part_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        for entry_state, arcs in enumerate(
            lattice.condense([Kind.of(*row) for row in rows])
        ):
            for precedence, (edits, cost, exit_state) in enumerate(arcs):
                yield *part_key, entry_state, precedence, exit_state, cost, len(
                    edits
                ), len(edits) - edits.count(DELETE)

    def find_route(conv_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        layers, entry_state, step, turn = {}, EMPTY, 0, 0
        for part, state, _, exit_state, cost, *sizes in rows:
            layers.setdefault(part, [[] for _ in STATES])[state].append(
                Arc(sizes, cost, exit_state)
            )
        last_part = max(layers)
        for part, ((n_steps, n_turns), _, exit_state) in zip(
            layers, lattice.chain(list(layers.values()))
        ):
            yield *conv_key, part, entry_state, (
                None if part == last_part else exit_state
            ), step, turn
            entry_state = exit_state
            step = step + n_steps
            turn = turn + n_turns

    transitions = _map_groups(
        _repartition_by_part(classified).select("conv_id", "part", "role", "fault"),
        2,
        get_transitions,
        _TRANSITIONS_SCHEMA,
    )
    transitions = transitions.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "entry", "precedence"
    )
    routes = _map_groups(transitions, 1, find_route, _ROUTES_SCHEMA).withColumnsRenamed(
        {"conv_id": "routed", "part": "routed_part"}
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("routed")) & (
        F.col("part") == F.col("routed_part")
    )
    return _repartition_by_part(classified.join(routes, join_condition))


def _repartition_by_part(df: DataFrame) -> DataFrame:
    return df.repartition("part").sortWithinPartitions("place")


def _repair_parts(parts: DataFrame, lattice: TurnLattice) -> DataFrame:
    """Apply the minimum-cost edits to each part. The rows of a part must be contiguous and sorted."""
    edit_cache = {}

    def repair_part(part_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        (conv_id, _, state, exit_state, first_step, new_turn), rows = part_key, list(
            rows
        )
        cache_key = (
            tuple(Kind.of(role, fault) for _, role, _, fault in rows),
            state,
            exit_state,
        )
        if cache_key not in edit_cache:
            if len(edit_cache) == SHAPE_CACHE_SIZE:
                edit_cache.clear()
            edit_cache[cache_key] = lattice.edits(*cache_key)
        row_iter = iter(rows)
        for step, edit in enumerate(edit_cache[cache_key], first_step):
            turn, role, text, fault = (
                (None, None, "", None) if edit == INSERT else next(row_iter)
            )
            base_row = (
                conv_id,
                step,
                edit,
                lattice.costs.of(edit, fault),
                turn,
                role,
                text,
                fault,
            )
            if edit == DELETE:
                yield *base_row, None, None
            else:
                new_role = role if edit == KEEP else turn_lattice.expected_role(state)
                yield *base_row, new_turn, new_role
                state = turn_lattice.state_after(new_role)
                new_turn = new_turn + 1

    key_columns = ("conv_id", "part", "entry", "leave", "first_step", "first_turn")
    return _map_groups(
        parts.select(*key_columns, *_SORT_COLUMNS, "fault"),
        len(key_columns),
        repair_part,
        _EDITS_SCHEMA,
    )


def _summarize_edits(edits: Iterator[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    prev_turn = prev_initial = None
    for edit, cost, turn, role, text, fault, new_role in edits:
        audit.append(ord(edit))
        counts["cost"] += cost
        if edit != DELETE:
            digest.update(f"{separator}{new_role}:{text}".encode())
            separator = "\n"
        if edit != INSERT:
            initial = (role or " ")[0]
            counts[fault] += 1
            counts["illegal"] += (
                prev_initial is not None
                and prev_initial + initial not in VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn, prev_initial = turn, initial
    metrics = (
        min(counts[name], MAX_LONG) for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    return *metrics, audit.decode(), digest.hexdigest()


def _map_groups(
    df: DataFrame,
    n_keys: int,
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with the same first ``n_keys`` columns through ``func``.

    ``func`` yields rows of ``conv_id`` followed by the columns in ``output_ddl``. Grouped map UDFs create one Arrow
    batch per group, which costs more than repairing a short conversation.
    """
    schema = StructType(
        [
            StructField("conv_id", df.schema["conv_id"].dataType),
            *StructType.fromDDL(output_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    get_key = itemgetter(slice(n_keys))
    get_values = itemgetter(slice(n_keys, None))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(_to_pylist, batch.columns))
        )
        output_rows = (
            row
            for key, group in groupby(input_rows, get_key)
            for row in func(key, map(get_values, group))
        )
        while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list via NumPy, which is much faster, except for integers with nulls, which would become floats."""
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
