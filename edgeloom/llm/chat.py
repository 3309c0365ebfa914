"""Format conversations for training and compute their loss masks, using only native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.expressions import let, record
from edgeloom.operators.ordering import with_preceding_aggregates, with_row_number
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. A turn is rendered as ``opening role body text closing``.

    Consecutive rows with the same role are merged into one turn, with their texts separated by ``joint``.
    Within roles and texts, these four markers and the ``reserved`` strings are escaped by inserting a backslash
    after their first character, and backslashes are doubled. This prevents turn injection and keeps the
    formatting reversible.
    """

    opening: str = "<s>[INST]"
    body: str = "[/INST]"
    joint: str = "<sep>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        markers = self.controls[:4]
        has_overlap = any(
            a.endswith(b[:size])
            for a, b in product(markers, markers)
            for size in range(1, len(b))
        )
        if has_overlap or sum(a in b for a, b in product(markers, markers)) > len(
            markers
        ):
            raise ValueError(
                "The markers of a template must not overlap or contain each other"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.body, self.joint, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.body))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@scoped
def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    rows_per_part: int = 512,
    bytes_per_part: int = 8 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with ``loss_spans``.

    Each row whose role is in ``trained_roles`` gets one (start, length) span over its text, in zero-based code
    points. A conversation exceeding ``rows_per_part`` rows or roughly ``bytes_per_part`` bytes is never collected
    in a single task: it is split into ``n_parts`` rows numbered by ``part``. Concatenating the parts in order
    reproduces the unsplit text exactly. Span offsets are relative to their part, and ``open_role`` is the role
    of the turn in progress when a part starts mid-turn.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicates are kept. A null role or text
    is treated as an empty string. Rows with a null ``conv_id`` form one conversation. Other columns are
    dropped, and empty input produces empty output.
    """
    require_columns(turns, "turns", "conv_id", "turn", "role", "text")
    row = record(
        is_last=F.col("turn").isNull(),
        turn=F.col("turn"),
        role=F.coalesce("role", F.lit("")),
        text=F.coalesce("text", F.lit("")),
    )
    keyed_df = turns.select(F.struct("conv_id").alias("key"), row.alias("row"))
    parts_df = _split_into_parts(keyed_df, rows_per_part, bytes_per_part)
    grouped_df = parts_df.groupBy(parts_df.drop("row").columns).agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )

    def render(segments: Column) -> Column:
        return record(
            formatted=F.concat_ws("", segments["text"]),
            loss_spans=_compute_loss_spans(segments),
        )

    def build_segments(merged_turns: Column) -> Column:
        def segment_turn(turn: Column, index: Column) -> Column:
            is_continuation = (index == 0) & turn["role"].eqNullSafe(
                F.col("role_before")
            )
            has_continuation = (index == F.size(merged_turns) - 1) & turn[
                "role"
            ].eqNullSafe(F.col("role_after"))
            return _pieces(
                turn, is_continuation, has_continuation, template, trained_roles
            )

        return F.flatten(F.transform(merged_turns, segment_turn))

    rendered = F.inline(
        F.transform(
            F.array(let(_merge_consecutive_roles(F.col("rows")), build_segments)),
            render,
        )
    )
    open_role = F.expr("IF(rows[0].role = role_before, role_before, NULL) AS open_role")
    return grouped_df.select("key.conv_id", "part", "n_parts", open_role, rendered)


def parse_turns(
    formatted: Column, open_role: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted part back into its source rows, as an array of (role, text) structs."""

    def parse_turn(header_and_body: Column) -> Column:
        role = template.unescape(
            F.substr(header_and_body[0], F.lit(len(template.opening) + 1))
        )
        texts = F.split(header_and_body[1], _quote_regex(template.joint))
        return F.transform(
            texts, lambda text: record(role=role, text=template.unescape(text))
        )

    with_header = F.concat(
        template.header(open_role), F.substr(formatted, F.lit(len(template.joint) + 1))
    )
    turns = F.array_remove(
        F.split(F.coalesce(with_header, formatted), _quote_regex(template.closing)), ""
    )
    return F.flatten(
        F.transform(
            turns,
            lambda turn: let(F.split(turn, _quote_regex(template.body)), parse_turn),
        )
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by the loss spans, concatenated without a separator."""
    texts = F.transform(
        spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return template.unescape(F.concat_ws("", texts))


def _split_into_parts(
    df: DataFrame, rows_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Add ``part``, ``n_parts``, and the roles adjacent to each part (``role_before`` and ``role_after``).

    Each row counts once toward ``rows_per_part``, or several times if its text is long. Only multi-part
    conversations are assigned row numbers, using a distributed sort.
    """
    size_weight = F.ceil(F.octet_length("row.text") * (rows_per_part / bytes_per_part))
    weight = F.least(F.greatest(size_weight, F.lit(1)), F.lit(rows_per_part))
    oversized = materialize(
        df.groupBy("key")
        .agg(F.sum(weight).alias("n"))
        .where(F.col("n") > rows_per_part)
        .drop("n")
    )
    single_part_exprs = (
        "*",
        "0L AS part",
        "1L AS n_parts",
        "string(NULL) AS role_before",
        "string(NULL) AS role_after",
    )
    if not oversized.rows:
        return df.selectExpr(*single_part_exprs)

    numbered_df = with_row_number(
        skew_safe_join(df, oversized.frame, "key").withColumn("width", weight),
        ["key", "row"],
    )
    split_df = with_preceding_aggregates(numbered_df, ["key"], "place", width=F.sum)
    split_df = materialize(
        split_df.selectExpr(
            "key", "row", "place", f"nvl(earlier_width, 0) div {rows_per_part} AS part"
        )
    ).frame
    boundaries_df = split_df.groupBy("key", "part").agg(
        *(F.expr(f"{agg}_by(row.role, place) AS {agg}") for agg in ("min", "max"))
    )
    split_df = skew_safe_join(
        split_df.drop("place"),
        boundaries_df.groupBy("key").agg(F.count("*").alias("n_parts")),
        "key",
    )
    for neighbour_exprs in (
        ("part + 1 AS part", "max AS role_before"),
        ("part - 1 AS part", "min AS role_after"),
    ):
        split_df = split_df.join(
            boundaries_df.selectExpr("key", *neighbour_exprs), ["key", "part"], "left"
        )
    return (
        skew_safe_join(df, oversized.frame, "key", "left_anti")
        .selectExpr(*single_part_exprs)
        .unionByName(split_df)
    )


def _merge_consecutive_roles(rows: Column) -> Column:
    """Merge each run of consecutive rows with the same role into one (role, texts) turn."""

    def append_row(turns: Column, row: Column) -> Column:
        last_turn = F.get(turns, F.size(turns) - 1)
        extended_turn = record(
            role=row["role"], texts=F.concat(last_turn["texts"], F.array(row["text"]))
        )
        with_extended_turn = F.concat(
            F.slice(turns, 1, F.size(turns) - 1), F.array(extended_turn)
        )
        with_new_turn = F.concat(
            turns, F.array(record(role=row["role"], texts=F.array(row["text"])))
        )
        return F.when(last_turn["role"] == row["role"], with_extended_turn).otherwise(
            with_new_turn
        )

    return F.aggregate(
        rows,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_row,
    )


def _pieces(
    turn: Column,
    is_continuation: Column,
    has_continuation: Column,
    template: ChatTemplate,
    trained_roles: Sequence[str],
) -> Column:
    """Split a turn into output segments, each flagged with whether it contributes to the loss."""

    def make_marker(text: Column) -> Column:
        return record(text=text, is_trained=F.lit(False))

    def add_prefix(text: Column, index: Column) -> Column:
        prefix = F.when(
            (index == 0) & ~is_continuation, template.header(turn["role"])
        ).otherwise(template.joint)
        content = record(
            text=template.escape(text),
            is_trained=turn["role"].isin(list(trained_roles)),
        )
        return F.array(make_marker(prefix), content)

    closing = make_marker(F.when(has_continuation, "").otherwise(template.closing))
    return F.concat(F.flatten(F.transform(turn["texts"], add_prefix)), F.array(closing))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate(acc: Column, segment: Column) -> Column:
        span = F.array(record(start=acc["end"], length=F.length(segment["text"])))
        spans = F.when(segment["is_trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return record(end=acc["end"] + F.length(segment["text"]), spans=spans)

    initial = record(
        end=F.lit(0), spans=F.array().cast("array<struct<start: int, length: int>>")
    )
    return F.aggregate(segments, initial, accumulate)["spans"]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
