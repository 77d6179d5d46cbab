"""Turning chat records of many layouts into one training format, with SQL functions alone.

The hash of a JSON record's nested field paths is its *fingerprint*. It selects a declared layout,
which says where the turns are. A template then writes the canonical turns as one text, with a loss
mask, in a way that can be read back exactly.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from siloweave.operators.joins import lookup_join, materialize_if_large

MAX_DEPTH = 4
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Turn:
    """One turn, from text fields that are joined by blank lines. Empty fields are left out."""

    role: str
    paths: Sequence[str]
    skip_if_empty: bool = False

    def read(self, record: Column) -> Column:
        """The record's turn, as an array."""
        fields = (try_variant_get(record, f"$.{path}", "string") for path in self.paths)
        text = concat_ws("\n\n", *(nullif(value, lit("")) for value in fields))
        turns = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class TurnList:
    """An array of messages, the names of their two fields, and roles that need renaming."""

    path: str
    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> Sequence[str]:
        """The fields that it reads."""
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def read(self, record: Column) -> Column:
        """The record's turns."""

        def canonical(message: Column) -> Column:
            role = message[self.role]
            renamed = (
                when(role == old, new) for old, new in self.renamed_roles.items()
            )
            return _turn_struct(coalesce(*renamed, role), message[self.text])

        shape = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
        return transform(try_variant_get(record, f"$.{self.path}", shape), canonical)


@dataclass(frozen=True)
class Layout:
    """Where records of one kind keep their turns, and which fields they may have or lack."""

    parts: Sequence[Turn | TurnList]
    optional: Sequence[str] = ("system",)

    def shapes(self) -> list[set[str]]:
        """Every set of paths that such a record can have."""
        required = {path for part in self.parts for path in part.paths}.difference(
            self.optional
        )
        sizes = range(len(self.optional) + 1)
        return [
            required.union(more)
            for n in sizes
            for more in combinations(self.optional, n)
        ]


_SYSTEM_TURN = Turn("system", ["system"], skip_if_empty=True)

# The field names of widespread chat and instruction formats.
LAYOUTS = {
    "messages": Layout(
        [_SYSTEM_TURN, TurnList("messages", "role", "content")], ["system", "prompt"]
    ),
    "speakers": Layout(
        [
            _SYSTEM_TURN,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ]
    ),
    "dialog": Layout([_SYSTEM_TURN, TurnList("dialog.turns", "speaker", "text")]),
    "instruction": Layout(
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
        ["system", "input"],
    ),
    "completion": Layout(
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])]
    ),
    "response": Layout(
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["response"])]
    ),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``<turn>role<text>text</turn>`` and a line break.

    Inside roles and texts, a marker gains a backslash after its ``<``, and so does a marker that
    already has some. Nothing else changes, and no text can open or close a turn.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = set(astuple(self))
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "A template needs three different markers of the form <name>"
            )

    def segments(self, turns: Column, trained_role: str) -> Column:
        """The formatted text in consecutive parts, each marked with whether it bears ``loss``."""

        def parts(turn: Column) -> Column:
            head = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.separator)
            )
            return array(
                _segment_struct(head, lit(False)),
                _segment_struct(
                    self.escape(turn["text"]), turn["role"] == trained_role
                ),
                _segment_struct(lit(self.closing + "\n"), lit(False)),
            )

        return flatten(transform(turns, parts))

    def parse(self, text: Column) -> Column:
        """The turns of a formatted text."""
        bodies = F.filter(
            split(text, re.escape(self.closing + "\n")), lambda body: body != ""
        )
        markers = f"{re.escape(self.opening)}|{re.escape(self.separator)}"
        fields = transform(bodies, lambda body: split(body, markers))
        return transform(
            fields, lambda f: _turn_struct(self.unescape(f[1]), self.unescape(f[2]))
        )

    def escape(self, text: Column) -> Column:
        """A text that holds no marker."""
        return regexp_replace(text, f"<{self._before_marker_name()}", r"<\\")

    def unescape(self, text: Column) -> Column:
        """The text that was escaped."""
        return regexp_replace(text, rf"<\\{self._before_marker_name()}", "<")

    def _before_marker_name(self) -> str:
        names = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        return rf"(?=\\*+(?:{names}))"


def group_turns(rows: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as an array of ``turns`` per ``part``.

    A part spans ``turns_per_part`` turn numbers, so a huge conversation is formatted by many tasks.
    Its formatted parts, in order, spell its text. ``is_whole`` marks a part 0 that has no others.

    Rows go by turn, null last, and ties by role and text. Repeated rows stay repeated, null roles
    and texts become empty, and the rows without an id are one conversation.
    """
    last = lit(2**63 - 1)
    rows = rows.select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_part), last).alias("part"),
        struct("turn", _turn_struct(col("role"), col("text")).alias("said")).alias(
            "entry"
        ),
    )
    turns = sort_array(collect_list("entry"))["said"].alias("turns")
    parts = rows.groupBy("conv_id", "part").agg(turns)
    divided = (
        rows.filter("part != 0").select("conv_id", lit(True).alias("cut")).distinct()
    )
    parts = lookup_join(
        parts, materialize_if_large(divided), ["conv_id"], "left", sample_from=rows
    )
    is_whole = isnull("cut") & col("conv_id").isNotNull()
    return parts.select("conv_id", "part", is_whole.alias("is_whole"), "turns")


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    key: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Per JSON ``record``: its ``key``, ``fingerprint``, ``layout``, ``turns`` and ``paths``.

    Fields that no layout names do not enter the fingerprint. A null, malformed or unknown record
    has a null layout and null turns; ``unknown_shapes`` lists those. Of equal layouts the first
    wins. Null roles and texts become empty. Repeated rows and null ids each get their own row.
    """
    known = {
        path
        for layout in layouts.values()
        for shape in layout.shapes()
        for path in shape
    }
    fingerprint = _schema_fingerprint(array_intersect("paths", lit(sorted(known))))
    names = (
        when(col("fingerprint") == _schema_fingerprint(lit(sorted(shape))), name)
        for name, layout in layouts.items()
        for shape in layout.shapes()
    )
    turns = (
        when(
            col("layout") == name,
            concat(*(p.read(col("record")) for p in layout.parts)),
        )
        for name, layout in layouts.items()
    )
    return (
        _add_field_paths(records, key)
        .withColumn("fingerprint", fingerprint)
        .withColumn("layout", coalesce(*names))
        .select(*key, "fingerprint", "layout", coalesce(*turns).alias("turns"), "paths")
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
    trained_role: str = "assistant",
    key: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Per record: its ``key``, ``layout``, the formatted ``text`` and its loss mask, ``segments``.

    The segments spell the text, and those with ``loss`` are exactly the texts of ``trained_role``.
    Texts are formatted whole. Both columns are null where ``canonical_turns`` finds no layout.
    """
    segments = template.segments(col("turns"), trained_role)
    masked = normalize_turns(records, layouts, key).withColumn("segments", segments)
    text = array_join("segments.text", "").alias("text")
    return masked.select(*key, "layout", text, "segments")


def compute_transcript_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read formatted parts of ``gather_turns`` back, and give each conversation's SHA-256 digests.

    One covers each turn's role and text, a line each, and one the unescaped text under the loss
    mask. SHA-256 cannot be taken in parts, so here a divided conversation meets in one task again.
    """

    def spelled(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def in_order(name: str) -> Column:
        texts = sort_array(collect_list(struct("part", name)))[name]
        return array_join(texts, "").alias(name)

    masked = F.filter("segments", lambda segment: segment["loss"])["text"]
    parts = chats.withColumn("turns", template.parse(col("text"))).select(
        *("conv_id", "part", "is_whole", "layout"),
        size("turns").cast("bigint").alias("n_turns"),
        array_join(transform("turns", spelled), "").alias("said"),
        array_join(transform(masked, template.unescape), "").alias("loss"),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    merged = (
        in_order("said"),
        in_order("loss"),
        min_by("layout", "part").alias("layout"),
        *sums,
    )
    rejoined = parts.filter("NOT is_whole").groupBy("conv_id").agg(*merged)
    return rejoined.unionByName(
        parts.filter("is_whole").drop("part", "is_whole")
    ).select(
        *("conv_id", "n_turns"),
        sha2("said", 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        *("formatted_chars", "layout"),
    )


def find_unknown_layouts(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """The sets of ``paths`` that no layout covers, with their ``records`` and an ``example`` id."""
    unknown = normalize_turns(records, layouts).filter("layout IS NULL")
    totals = count("*").alias("records"), F.min("conv_id").alias("example")
    return unknown.groupBy("paths").agg(*totals)


def _turn_struct(role: Column, text: Column) -> Column:
    role = coalesce(role, lit(""))
    text = coalesce(text, lit(""))
    return struct(role.alias("role"), text.alias("text"))


def _segment_struct(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _add_field_paths(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each parsed ``record`` with its sorted field ``paths``, such as ``messages[].role``."""
    children = """coalesce(
        transform(map_entries(try_variant_get(node.value, '$', 'map<string, variant>')),
                  pair -> named_struct('path', node.path || '.' || pair.key, 'value', pair.value)),
        transform(try_variant_get(node.value, '$', 'array<variant>'),
                  item -> named_struct('path', node.path || '[]', 'value', item)),
        array())"""
    level_by_level = f"""aggregate(
        sequence(1, {MAX_DEPTH}),
        named_struct('level', array(named_struct('path', '', 'value', record)), 'seen', array('')),
        (walk, depth) -> named_struct(
            'level', flatten(transform(walk.level, node -> {children})),
            'seen', array_union(walk.seen, walk.level.path)),
        walk -> array_remove(array_union(walk.seen, walk.level.path), ''))"""
    parsed = records.select(*key, try_parse_json("record").alias("record"))
    paths = transform(expr(level_by_level), lambda path: substr(path, lit(2)))
    return parsed.withColumn("paths", sort_array(paths))
