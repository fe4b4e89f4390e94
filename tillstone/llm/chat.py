"""Repair conversation role sequences at minimum cost, and render them as training text.

A valid conversation has an optional leading system turn, then alternates between user and assistant,
and ends with the assistant. This is a state machine whose state is the last role. Dynamic programming
(Viterbi) decides for each turn whether to keep or relabel it, and whether to merge it into the
previous message or insert an empty message. No text is ever dropped.

A conversation that is too long for one row is split into parts, each summarized as a matrix of minimum
state-to-state costs. Running the same algorithm over these matrices gives each part its start and end
states, so the repair is still globally optimal. If the matrices do not fit in one row either, they
are aggregated recursively.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillstone.llm.frames import sanitized_text
from tillstone.operators.joins import lookup_join
from tillstone.operators.numbering import with_dense_ids_per_group
from tillstone.runtime.scratch import materialize

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
VALID_TRANSITIONS = {
    (START, SYSTEM),
    (START, USER),
    (SYSTEM, USER),
    (USER, ASSISTANT),
    (ASSISTANT, USER),
}

_PARTS_PER_BATCH = 256
_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"role": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(
            ["n_turns", "n_merged", "n_relabelled", "n_inserted"], pa.int64()
        ),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of a message, and the separator between turns merged into it."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit. By default, relabelling costs the most because it changes the speaker."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    def __post_init__(self):
        if not all(
            0 <= cost < math.inf for cost in (self.merge, self.insert, self.relabel)
        ):
            raise ValueError("the cost of an edit must be finite and not negative")

    def bridge(self, state: int, role: int) -> tuple[float, tuple[int, ...]]:
        """Return the minimum cost from `state` to `role`, and the roles of the messages opened (none for a merge)."""
        if (state, role) in VALID_TRANSITIONS:
            return 0.0, (role,)
        options = [
            (self.insert, (via, role))
            for via in STATES
            if {(state, via), (via, role)} <= VALID_TRANSITIONS
        ]
        return min(options + [(self.merge if state == role else math.inf, ())])

    def ending(self, state: int) -> tuple[float, tuple[int, ...]]:
        """Return the cost and roles of the empty messages needed to end the conversation with the assistant."""
        missing_roles = () if state == ASSISTANT else self.bridge(state, ASSISTANT)[1]
        return self.insert * len(missing_roles), missing_roles

    def step(self, role: str | None) -> np.ndarray:
        """Return the state transition cost matrix for a turn labelled with `role`."""
        return self._steps.get(role, self._steps[None])

    @cached_property
    def _steps(self) -> dict[str | None, np.ndarray]:
        transition_costs = np.array(
            [[self.bridge(state, role)[0] for role in STATES] for state in STATES]
        )
        transition_costs[:, START] = math.inf
        return {
            label: transition_costs
            + [self.relabel * (ROLE_NAMES.get(role) != label) for role in STATES]
            for label in (None, *ROLE_NAMES.values())
        }


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per `conv_id` and `part` of up to `part_turns` turns. Concatenating the parts' `text`
    in order gives the full conversation. For loss masking, `spans` holds the final `role` and the `start`
    and `end` code point offsets of every turn and inserted message. `n_turns`, `n_merged`,
    `n_relabelled`, `n_inserted` and `cost` describe the repair.

    Turns are ordered by `turn` (nulls last), then by role and text. Roles are trimmed and lowercased,
    and null or unknown roles are relabelled. Null text is treated as empty, and text is never truncated.
    Rows are deduplicated, rows with a null `conv_id` are dropped, and extra columns are ignored. Ties
    between equal-cost repairs are broken deterministically.
    """
    if part_turns < 1:
        raise ValueError(f"a part holds at least one turn, not {part_turns}")
    role = F.lower(F.trim(F.make_valid_utf8(F.col("role").cast("string"))))
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        sanitized_text().alias("text"),
    )
    turns_df = turns_df.where(F.isnotnull("conv_id")).select(
        "conv_id", turn.alias("turn")
    )
    long_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .select("conv_id")
    )

    short_turns_df = lookup_join(
        turns_df, long_ids_df, "conv_id", "left_anti"
    ).withColumn("part", F.lit(0).cast("long"))
    parts_df = _group_turns_by_part(short_turns_df).withColumns(
        _default_boundary_states()
    )
    if not long_ids_df.isEmpty():
        parts_df = parts_df.unionByName(
            _split_long_conversations(
                lookup_join(turns_df, long_ids_df, "conv_id", "left_semi"),
                costs,
                part_turns,
            )
        )

    @F.arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch[start : start + _PARTS_PER_BATCH].to_pylist()
                yield pa.array(
                    [
                        _repair_and_render(**part, costs=costs, template=template)
                        for part in chunk
                    ],
                    _RENDERED_TYPE,
                )

    rendered_df = parts_df.withColumn(
        "rendered", render_udf(F.struct("turns", "first_state", "last_state"))
    )
    return rendered_df.select("conv_id", "part", "rendered.*")


def min_cost_path(
    cost_matrices: Sequence[np.ndarray],
    first: int,
    last: int | None,
    costs: RepairCosts,
) -> list[int]:
    """Return the state after each step of the minimum-cost path from `first` to `last` (a valid ending if None)."""
    path_costs = np.where(np.array(STATES) == first, 0, math.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    path = [
        (
            min(STATES, key=lambda state: path_costs[state] + costs.ending(state)[0])
            if last is None
            else last
        )
    ]
    for prev_states in reversed(backpointers[1:]):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _group_turns_by_part(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )


def _default_boundary_states() -> dict[str, Column]:
    return {"first_state": F.lit(START), "last_state": F.lit(None).cast("int")}


def _split_long_conversations(
    turns_df: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into parts with their boundary states. The final part has a null `last_state`."""

    @F.arrow_udf("array<double>")
    def cost_matrix_udf(role_lists: pa.Array) -> pa.Array:
        return _compute_cost_matrices(
            map(costs.step, roles.as_py()) for roles in role_lists
        )

    numbered_df = with_dense_ids_per_group(
        turns_df.distinct(), "conv_id", ["turn"], "number"
    )
    parts_df = materialize(
        _group_turns_by_part(
            numbered_df.withColumn("part", F.expr(f"(number - 1) div {part_turns}"))
        )
    )
    summaries_df = parts_df.select(
        "conv_id", "part", cost_matrix_udf("turns.role").alias("summary")
    )
    return parts_df.join(
        _resolve_boundary_states(summaries_df, costs, max(part_turns, 2)),
        ["conv_id", "part"],
    )


def _resolve_boundary_states(
    summaries_df: DataFrame, costs: RepairCosts, group_size: int
) -> DataFrame:
    """Compute each part's `first_state` and `last_state`, recursively treating a group of parts as one part."""

    def to_matrices(matrix_list: pa.ListScalar) -> np.ndarray:
        return (
            matrix_list.values.flatten()
            .to_numpy()
            .reshape(-1, len(STATES), len(STATES))
        )

    @F.arrow_udf("array<double>")
    def cost_matrix_udf(matrix_lists: pa.Array) -> pa.Array:
        return _compute_cost_matrices(map(to_matrices, matrix_lists))

    @F.arrow_udf("array<int>")
    def boundary_states_udf(
        matrix_lists: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        groups = zip(
            map(to_matrices, matrix_lists),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        paths = [
            [first, *min_cost_path(matrices, first, last, costs)[:-1], last]
            for matrices, first, last in groups
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    grouped_df = summaries_df.groupBy("conv_id", F.expr(f"part div {group_size}")).agg(
        F.expr("sort_array(collect_list(struct(part, summary))).summary")
    )
    grouped_df = materialize(grouped_df.toDF("conv_id", "part", "steps"))
    if grouped_df.where("part > 0").isEmpty():
        resolved_df = grouped_df.withColumns(_default_boundary_states())
    else:
        group_summaries_df = grouped_df.select(
            "conv_id", "part", cost_matrix_udf("steps").alias("summary")
        )
        resolved_df = grouped_df.join(
            _resolve_boundary_states(group_summaries_df, costs, group_size),
            ["conv_id", "part"],
        )
    return resolved_df.withColumn(
        "borders", boundary_states_udf("steps", "first_state", "last_state")
    ).selectExpr(
        "conv_id",
        f"""inline(transform(steps, (step, n) ->
            struct(part * {group_size} + n AS part, borders[n] AS first_state, borders[n + 1] AS last_state)))""",
    )


def _compute_cost_matrices(matrix_lists: Iterable[Iterable[np.ndarray]]) -> pa.Array:
    return pa.array(
        [reduce(_min_plus_product, matrices).ravel() for matrices in matrix_lists],
        pa.list_(pa.float64()),
    )


def _min_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the min-plus matrix product, which gives the minimum costs of two consecutive steps."""
    return (first[:, :, None] + second).min(axis=1)


def _repair_and_render(
    turns: list[dict],
    first_state: int,
    last_state: int | None,
    costs: RepairCosts,
    template: ChatTemplate,
) -> dict:
    """Repair and render one part. Its last message is left open for the next part, unless this is the final part."""
    roles = min_cost_path(
        [costs.step(turn["role"]) for turn in turns], first_state, last_state, costs
    )
    # Each segment is a (role, text, opens_message) tuple.
    segments = []
    for state, role, turn in zip([first_state, *roles], roles, turns):
        _, opened_roles = costs.bridge(state, role)
        segments += [
            (inserted_role, "", True) for inserted_role in opened_roles[:-1]
        ] + [(role, turn["text"], bool(opened_roles))]
    if last_state is None:
        segments += [
            (inserted_role, "", True) for inserted_role in costs.ending(roles[-1])[1]
        ]

    fragments, spans, position = [], [], 0
    for role, text, opens_message in segments:
        closing = template.closing if fragments or first_state != START else ""
        prefix = (
            closing + template.opening.format(role=ROLE_NAMES[role])
            if opens_message
            else template.joint
        )
        fragments += [prefix, text]
        position += len(prefix) + len(text)
        spans.append(
            {"role": ROLE_NAMES[role], "start": position - len(text), "end": position}
        )

    n_merged = sum(not opens_message for *_, opens_message in segments)
    n_inserted = len(segments) - len(turns)
    n_relabelled = sum(
        ROLE_NAMES[role] != turn["role"] for role, turn in zip(roles, turns)
    )
    return {
        "text": "".join(fragments) + (template.closing if last_state is None else ""),
        "spans": spans,
        "n_turns": len(turns),
        "n_merged": n_merged,
        "n_relabelled": n_relabelled,
        "n_inserted": n_inserted,
        "cost": n_merged * costs.merge
        + n_relabelled * costs.relabel
        + n_inserted * costs.insert,
    }
