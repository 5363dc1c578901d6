"""Render conversations as training text with round-trip validation, using native Spark expressions.

A message that contains the template's delimiters could inject a turn or terminate one early. To prevent this, each
turn is rendered, parsed and compared with its source, at increasing escape levels until the two match. Nearly all
turns have no conflict and are left unescaped.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.expressions import let, null_to_empty

#: Level 0 applies no escaping. Level 1 escapes the first character of each control string. Level 2 escapes every
#: character that could start a control string or an escape sequence, which guarantees a round trip.
ESCAPE_LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar ``(before_role role after_role text after_text)*``.

    Roles and texts must not contain unescaped ``controls``. Characters are escaped as HTML numeric character
    references, such as ``&#60;`` for ``<``.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(not marker or marker[0] in "&#;0123456789" for marker in self._markers):
            raise ValueError(
                "markers and controls must not be empty or begin with a character of an escape"
            )

    @property
    def _markers(self) -> tuple[str, ...]:
        return (self.before_role, self.after_role, self.after_text, *self.controls)

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (char, f"&#{ord(char)};")
            for char in dict.fromkeys(["&", *(marker[0] for marker in self._markers)])
        ]

    def escape(self, content: Column, level: int) -> Column:
        control_escapes = [
            (control, f"&#{ord(control[0])};{control[1:]}") for control in self.controls
        ]
        return _apply_replacements(content, ([], control_escapes, self._escapes)[level])

    def unescape(self, content: Column) -> Column:
        unescaped = _apply_replacements(
            content, [(escape, char) for char, escape in reversed(self._escapes)]
        )
        return F.when(content.contains("&#"), unescaped).otherwise(content)

    def head(self, role: Column) -> Column:
        return F.concat(F.lit(self.before_role), role, F.lit(self.after_role))

    def parse(self, formatted: Column) -> Column:
        """Return the unescaped ``role`` and ``text`` of each turn, or null unless the whole input matches the grammar.

        Each match is anchored to the end of the previous one and all quantifiers are possessive, so parsing is
        deterministic and runs in linear time with constant stack space.
        """

        def field_regex(terminator: str) -> str:
            delimiters = (terminator, *self.controls)
            first_chars = "".join(
                dict.fromkeys(re.escape(delimiter[0]) for delimiter in delimiters)
            )
            return f"((?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, delimiters))}).)*+){re.escape(terminator)}"

        pattern = F.lit(
            rf"(?s)\G{re.escape(self.before_role)}{field_regex(self.after_role)}{field_regex(self.after_text)}"
        )
        marker_bytes = len(
            (self.before_role + self.after_role + self.after_text).encode()
        )

        def validate_and_unescape(turns: Column) -> Column:
            def add_turn_bytes(acc: Column, turn: Column) -> Column:
                return (
                    acc
                    + F.octet_length(turn["role"])
                    + F.octet_length(turn["text"])
                    + marker_bytes
                )

            def unescape_turn(turn: Column) -> Column:
                return _turn_struct(
                    self.unescape(turn["role"]), self.unescape(turn["text"])
                )

            return F.when(
                F.aggregate(turns, F.lit(0), add_turn_bytes)
                == F.octet_length(formatted),
                F.transform(turns, unescape_turn),
            )

        return let(
            F.zip_with(
                *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
                _turn_struct,
            ),
            validate_and_unescape,
        )


CHATML = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 4_096,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text. Other columns are ignored.

    Output columns:

    - ``conv_id`` and ``part``: one row per range of ``turns_per_part`` turn numbers, so that no conversation has to
      fit in a single task. Concatenate the parts in order to get the full text; nearly all have only part 0.
    - ``formatted``: the rendered text, which :meth:`ChatTemplate.parse` parses back into the source turns.
    - ``loss_spans``: the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each text from ``loss_roles``.
    - ``n_turns`` and ``n_escaped``: the total number of turns and the number that needed escaping.

    A null role or text is treated as empty, and texts are never truncated. Every row is a turn, including
    duplicates. Ties on turn number are broken by role and text. Rows with a null turn number sort last, in a
    separate row with a null ``part``. Rows with a null ``conv_id`` form one conversation.
    """
    normalized_df = turns_df.select(
        "conv_id",
        F.call_function("div", F.col("turn").cast("long"), F.lit(turns_per_part)).alias(
            "part"
        ),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    role, text = F.col("role"), F.col("text")

    def try_render(level: int) -> Column:
        def check_round_trip(candidate: Column) -> Column:
            parsed = let(
                F.concat(
                    candidate["head"], candidate["body"], F.lit(template.after_text)
                ),
                template.parse,
            )
            return F.when(parsed == F.array(_turn_struct(role, text)), candidate)

        head = template.head(template.escape(role, level))
        body = template.escape(text, level)
        return let(
            F.struct(
                head.alias("head"), body.alias("body"), F.lit(level).alias("level")
            ),
            check_round_trip,
        )

    round_trip_error = F.raise_error(
        "a turn does not read back even when fully escaped; is its text valid UTF-8?"
    )
    validated_df = normalized_df.withColumn(
        "draft", F.coalesce(*map(try_render, ESCAPE_LEVELS), round_trip_error)
    )
    # Only escaped turns need a separate copy of the original text as a sort key.
    source_text = F.when(F.col("draft.level") > 0, text).alias("source")
    rendered_df = validated_df.select(
        "conv_id", "part", "turn", "role", source_text, "draft.*"
    )

    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", F.coalesce("source", "body")
    )
    n_bytes = (
        F.octet_length("head")
        + F.octet_length("body")
        + len(template.after_text.encode())
    )
    start = (
        F.sum(n_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - n_bytes
        + F.octet_length("head")
    )
    span = F.struct("start", F.octet_length("body").cast("long").alias("length"))
    rendered_turn = F.struct(
        "start", F.concat("head", "body", F.lit(template.after_text)).alias("text")
    )
    return (
        rendered_df.withColumn("start", start)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.collect_list(rendered_turn))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(
                F.collect_list(F.when(role.isin(list(loss_roles)), span))
            ).alias("loss_spans"),
            F.count("*").alias("n_turns"),
            F.count_if(F.col("level") > 0).alias("n_escaped"),
        )
    )


def parse_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and summarize the training input, one row per conversation.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a line feed. ``loss_sha256``
    hashes the unescaped text under the loss mask. The digests cannot be computed part by part, so each conversation
    must fit in a single row.
    """

    def extract_loss_text(data: Column) -> Column:
        texts = F.transform(
            "loss_spans",
            lambda span: data.substr(span["start"] + 1, span["length"]).cast("string"),
        )
        return F.array_join(
            F.transform(texts, lambda text: template.unescape(text)), ""
        )

    def serialize_turns(turns: Column) -> Column:
        lines = F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        return F.struct(
            F.size(turns).alias("n_turns"), F.array_join(lines, "").alias("lines")
        )

    loss_text = let(F.col("formatted").cast("binary"), extract_loss_text).alias("loss")
    serialized_turns = let(template.parse(F.col("formatted")), serialize_turns).alias(
        "read"
    )
    parsed_df = parts_df.select(
        "conv_id", "part", "formatted", loss_text, serialized_turns
    )
    part_struct = F.struct(
        F.isnull("part").alias("is_last"), "part", "read.lines", "loss"
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part_struct)).alias("pieces"),
        F.sum("read.n_turns").alias("n_turns"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.lines", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("pieces.loss", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("pieces.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
