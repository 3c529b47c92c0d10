"""Convert chat logs to training text, dropping snapshots that are prefixes of longer conversations.

Services often log the full conversation history with every request. To detect these snapshots, each
turn gets a rolling hash of all turns up to it. A conversation whose final hash matches a non-final
hash of another is dropped by an anti-join. The remaining (maximal) conversations are then rendered.

The rolling hash is the sum of 120-bit hashes of position, role and text. Sums can be computed per
block, so no conversation has to fit in a single task until it is rendered. Deduplication runs on
digests; the text is shuffled only to group the turns of each conversation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import releasing_shuffles, text_or_empty
from erari.llm.ranking import with_position
from erari.operators.ordered import with_running_totals
from erari.operators.reshape import union_all
from erari.workspace import materialize

# Hashes are summed in blocks of 2**10.
_BLOCK_BITS = 10
_DIGEST_BYTES = 16
_HASH_LANES = ("low", "high")
_HEX_DIGITS_PER_LANE = 15
_TURN_KEY = ["conversation", "place"]
_PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``start``, the role, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)


def find_maximal_conversations(
    turns: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Return the conversations that are not a prefix of any other conversation.

    Output columns are ``conv_id``, ``part`` and ``turns``, an array of (role, text). By default each
    conversation is one row with ``part`` 0, regardless of length. Set ``turns_per_part`` to split logs
    that exceed the 2 GB limit on a single value; later parts then lose their preceding context.

    Input rows are ``(conv_id, turn, role, text)``; other columns are ignored. ``turn`` is used only for
    ordering, with nulls first and ties broken by role and text. Identical conversations keep the smallest id.
    Duplicate rows count once. Null text is treated as empty and a null role as ``unknown``. All turns with
    a null ``conv_id`` form one conversation, whose id sorts first. Empty input returns no rows.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("A part has at least one turn.")
    hashed_turns = _with_turn_digest(turns)
    with releasing_shuffles(turns.sparkSession):
        numbered = materialize(_number_turns(hashed_turns))
        maximal_ids = materialize(_find_maximal_ids(numbered))
        if turns_per_part is None:
            hashed_turns, maximal_parts = (
                df.withColumn("part", F.lit(0)) for df in (hashed_turns, maximal_ids)
            )
        else:
            numbered = numbered.withColumn(
                "part", F.floor(F.col("position") / turns_per_part).cast("int")
            )
            maximal_parts = materialize(
                numbered.select(*_PART_KEY)
                .distinct()
                .join(maximal_ids, "conversation", "left_semi")
            )
            # Only turns of long conversations need a part lookup, so this table is usually small or empty.
            part_lookup = materialize(
                numbered.filter(F.col("part") > 0).select(*_TURN_KEY, "digest", "part")
            )
            hashed_turns = hashed_turns.join(
                part_lookup, [*_TURN_KEY, "digest"], "left"
            ).fillna({"part": 0})
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("place.turn", "place.role", "text"))
    )
    return (
        hashed_turns.groupBy(*_PART_KEY)
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
                "turns"
            )
        )
        .join(maximal_parts, _PART_KEY, "left_semi")
        .select("conversation.conv_id", "part", "turns")
    )


def render_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply a chat template to the output of :func:`find_maximal_conversations`.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. The spans are zero-based code
    point offsets covering the text and end marker of each turn by a trained role. Template markers
    inside a turn are escaped by inserting a space, so that its content cannot inject another turn.
    """

    def escape_markers(value: Column) -> Column:
        for marker in (template.start, template.end):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return value

    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.start), escape_markers(turn.role), F.lit("\n")
            ).alias("head"),
            F.concat(escape_markers(turn.text), F.lit(f"{template.end}\n")).alias(
                "body"
            ),
            turn.role.isin(*template.trained_roles).alias("trained"),
        )

    def measure_turn(turn: Column) -> Column:
        return F.array(
            F.length(turn.head), F.length(turn.body), turn.trained.cast("int")
        )

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def compute_loss_spans(turn_stats: pa.Array) -> pa.Array:
        header_lengths, body_lengths, trained_flags = (
            turn_stats.flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        turn_counts = turn_stats.value_lengths().to_numpy()
        char_offsets = arrays.lengths_to_offsets(header_lengths + body_lengths)
        turn_offsets = arrays.lengths_to_offsets(turn_counts)
        trained_mask = trained_flags == 1
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[turn_offsets[:-1]], turn_counts)
        )[trained_mask]
        spans = pa.StructArray.from_arrays(
            [ends - body_lengths[trained_mask], ends - 1], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(trained_flags)[turn_offsets], spans
        )

    return conversations.select(
        "conv_id", "part", F.transform("turns", render_turn).alias("pieces")
    ).select(
        "conv_id",
        "part",
        F.size("pieces").cast("bigint").alias("n_turns"),
        F.array_join(
            F.transform("pieces", lambda turn: F.concat(turn.head, turn.body)), ""
        ).alias("text"),
        compute_loss_spans(F.transform("pieces", measure_turn)).alias("loss_spans"),
    )


def _with_turn_digest(turns: DataFrame) -> DataFrame:
    """Add a ``digest`` of each turn's role and text. The id and turn are wrapped in structs to make joins null-safe."""
    role = F.coalesce("role", F.lit("unknown"))
    text = text_or_empty()
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct("turn", role.alias("role")).alias("place"),
        F.substring(digest, 1, _DIGEST_BYTES).alias("digest"),
        text.alias("text"),
    )


def _number_turns(hashed_turns: DataFrame) -> DataFrame:
    """Deduplicate turns and assign each a ``position``. The text is used only to break ties and is not returned."""
    digests = materialize(hashed_turns.drop("text").distinct())
    tied_keys = materialize(
        digests.groupBy(*_TURN_KEY).count().filter(F.col("count") > 1)
    )
    tied_turns = materialize(
        hashed_turns.join(tied_keys, _TURN_KEY, "left_semi").distinct()
    )
    distinct_turns = materialize(
        union_all([digests.join(tied_keys, _TURN_KEY, "left_anti"), tied_turns])
    )
    is_last = F.col("position") + 1 == F.col("group_rows")
    numbered = with_position(distinct_turns, "conversation", ["place", "text"])
    return numbered.select(*_TURN_KEY, "digest", "position", is_last.alias("is_last"))


def _find_maximal_ids(numbered: DataFrame) -> DataFrame:
    """Return the smallest ``conversation`` id for each final rolling hash that no other conversation extends."""
    turn_hash = F.sha2(F.concat_ws(":", "position", F.hex("digest")), 256)
    lanes = {
        lane: F.conv(
            F.substring("placed", 1 + i * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE),
            16,
            10,
        ).cast("dec(19)")
        for i, lane in enumerate(_HASH_LANES)
    }
    hashed = numbered.select(
        "conversation", "position", "is_last", turn_hash.alias("placed")
    ).withColumns(lanes)
    block = F.shiftright("position", _BLOCK_BITS)
    summed = with_running_totals(
        hashed,
        ["conversation"],
        "position",
        block,
        {lane: F.col(lane) for lane in _HASH_LANES},
    )
    prefix_hash = F.struct(
        "position",
        *((F.col(f"{lane}_below") + F.col(lane)).alias(lane) for lane in _HASH_LANES),
    )
    prefixes = materialize(
        summed.select("conversation", "is_last", prefix_hash.alias("prefix"))
    )
    final_hashes = (
        prefixes.filter("is_last")
        .groupBy("prefix")
        .agg(F.min("conversation").alias("conversation"))
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select("prefix").distinct()
    return final_hashes.join(proper_prefixes, "prefix", "left_anti").select(
        "conversation"
    )
