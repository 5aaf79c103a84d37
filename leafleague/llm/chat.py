r"""Format conversations as training text with a loss mask, using only native Spark expressions::

    <turn>user<text>Hello.<more>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Consecutive turns with the same role are merged into one block, with their texts separated by
`<more>`. A marker inside a role or text is escaped with a backslash after its `<`, even if it is
already escaped. Escaping is reversible and leaves all other text unchanged.

Turns are ordered by `turn` (nulls last), then by role and text. A null role or text is treated as
empty, duplicate rows are kept as separate turns, and rows with a null `conv_id` form a single
conversation. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from leafleague.llm.tables import broadcast_if_small, read_corpus
from leafleague.operators.joins import null_safe_join
from leafleague.operators.ordering import RunningSum, with_window_measures
from leafleague.sources.scratch import stage
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1024
PART_BYTES = 16 * 2**20

TRANSCRIPTS = Table(
    "transcripts",
    {
        "conv_id": "bigint",
        "part_no": "bigint",
        "is_whole": "boolean",
        "transcript": "string",
        "loss_spans": "array<struct<start: int, length: int>>",
    },
    compression="zstd",
)

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text|more)>)"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Build a `transcript` per conversation, with `loss_spans` marking the assistant's texts.

    Spans are zero-based and measured in code points. To bound task memory, a very long conversation
    is split into several well-formed transcripts, ordered by `part_no` and with `is_whole` false.
    Each part has at most `turns_per_part` turns, and `PART_BYTES` of text excluding its last turn.
    """
    parts_df = (
        _split_into_parts(turns_df, turns_per_part)
        .groupBy("conv_id", "part_no", "is_whole")
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
    )
    return parts_df.withColumn("blocks", _merge_consecutive_turns(col("turns"))).select(
        "conv_id",
        "part_no",
        "is_whole",
        array_join(transform("blocks", _render_block), "").alias("transcript"),
        _loss_spans(col("blocks")).alias("loss_spans"),
    )


def parse_turns(transcript: Column | str) -> Column:
    """Parse a transcript back into an array of (`role`, `text`) structs, one per turn."""

    def parse_block(block: Column) -> Column:
        return transform(
            split(block[1], MORE),
            lambda text: struct(
                _unescape(block[0]).alias("role"), _unescape(text).alias("text")
            ),
        )

    blocks = regexp_extract_all(transcript, lit(f"(?s){OPEN}(.*?){CLOSE}"))
    return flatten(transform(transform(blocks, lambda x: split(x, TEXT)), parse_block))


def extract_trained_text(transcript: Column | str, loss_spans: Column | str) -> Column:
    """Unescape the text in each loss span and concatenate it without a separator."""
    texts = transform(
        loss_spans,
        lambda s: _unescape(substring(transcript, s["start"] + 1, s["length"])),
    )
    return array_join(texts, "")


def digest_transcripts(transcripts_df: DataFrame) -> DataFrame:
    """Parse transcripts and compute counts and SHA-256 digests for each conversation.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. Partial
    digests cannot be merged, so this is the only step that collects all parts into a single row.
    """
    lines_sql = r"transform(turns, each -> concat(each.role, '\n', each.text, '\n'))"
    parts_df = transcripts_df.withColumn("turns", parse_turns("transcript")).select(
        "conv_id",
        "part_no",
        "is_whole",
        expr("bigint(size(turns)) AS n_turns"),
        expr("bigint(length(transcript)) AS formatted_chars"),
        expr(f"array_join({lines_sql}, '') AS spoken"),
        extract_trained_text("transcript", "loss_spans").alias("trained"),
    )
    ordered_concat_sql = (
        "array_join(sort_array(collect_list((part_no, {0}))).{0}, '') AS {0}"
    )
    reassembled_df = (
        parts_df.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(F.sum(column).alias(column) for column in ("n_turns", "formatted_chars")),
            *(
                expr(ordered_concat_sql.format(column))
                for column in ("spoken", "trained")
            ),
        )
    )
    combined_df = (
        parts_df.filter("is_whole")
        .drop("part_no", "is_whole")
        .unionByName(reassembled_df)
    )
    return combined_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def store_transcripts(turns_df: DataFrame, output: str | None = None) -> DataFrame:
    """Format and write conversations, and return digests of the stored transcripts."""
    store = Store(turns_df.sparkSession, output)
    store.commit(store.write(TRANSCRIPTS, format_conversations(turns_df)))
    return digest_transcripts(store.read(TRANSCRIPTS))


def format_chats(
    spark: SparkSession, data: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Write all conversations as training text with loss masks, and return their digests."""
    return store_transcripts(read_corpus(spark, data, "conversations"), output)


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    turns_df = turns_df.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    # A minimum size per turn lets a single byte limit also enforce the limit on turn count.
    min_bytes = PART_BYTES // turns_per_part
    size_sql = f"greatest(octet_length(text), {min_bytes})"
    limit = min_bytes * turns_per_part
    single_part_cols = {"part_no": expr("0L"), "is_whole": lit(True)}
    sizes_df = turns_df.groupBy("conv_id").agg(expr(f"sum({size_sql}) AS size"))
    oversized_ids_df = stage(sizes_df.filter(col("size") > limit).select("conv_id"))
    if oversized_ids_df.isEmpty():
        return turns_df.withColumns(single_part_cols)

    oversized_ids_df = broadcast_if_small(oversized_ids_df)
    unsplit_df = null_safe_join(turns_df, oversized_ids_df, ["conv_id"], "left_anti")
    split_df = with_window_measures(
        null_safe_join(turns_df, oversized_ids_df, ["conv_id"], "left_semi"),
        ["conv_id"],
        _TURN_ORDER,
        part_no=RunningSum(expr(size_sql)),
    ).withColumns(
        {"part_no": expr(f"(part_no - {size_sql}) DIV {limit}"), "is_whole": lit(False)}
    )
    return unsplit_df.withColumns(single_part_cols).unionByName(split_df)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of escaped `role` and `texts`."""

    def append_boundary(boundaries: Column, index: Column) -> Column:
        same_role = get(turns, index)["role"] == turns[index - 1]["role"]
        return when(same_role, boundaries).otherwise(array_append(boundaries, index))

    def build_blocks(boundaries: Column) -> Column:
        def build_block(block_no: Column) -> Column:
            start = boundaries[block_no - 1]
            end = boundaries[block_no]
            texts = transform(F.slice(turns, start + 1, end - start)["text"], _escape)
            return struct(
                _escape(turns[start]["role"]).alias("role"), texts.alias("texts")
            )

        return transform(sequence(lit(1), size(boundaries) - 1), build_block)

    return aggregate(
        sequence(lit(1), size(turns)), array(lit(0)), append_boundary, build_blocks
    )


def _render_block(block: Column) -> Column:
    texts = array_join(block["texts"], MORE)
    return concat(lit(OPEN), block["role"], lit(TEXT), texts, lit(CLOSE))


def _loss_spans(blocks: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("place"), spans.alias("spans"))

    def accumulate_block(block_acc: Column, block: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            span = struct(acc["place"].alias("start"), length(text).alias("length"))
            spans = when(
                block["role"] == TRAINED_ROLE, array_append(acc["spans"], span)
            )
            return make_state(
                acc["place"] + length(text) + len(MORE), spans.otherwise(acc["spans"])
            )

        text_offset = block_acc["place"] + len(OPEN) + length(block["role"]) + len(TEXT)
        return aggregate(
            block["texts"],
            make_state(text_offset, block_acc["spans"]),
            accumulate_text,
            lambda acc: make_state(acc["place"] - len(MORE) + len(CLOSE), acc["spans"]),
        )

    empty_spans = array().cast(TRANSCRIPTS.columns["loss_spans"])
    return aggregate(blocks, make_state(lit(0), empty_spans), accumulate_block)["spans"]


def _escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")
