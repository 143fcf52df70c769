"""Convert message threads into chat dialogues by resolving quotes, using only built-in Spark functions.

Lines that begin with `>` are quotes, and the number of markers is the nesting level. The sentences and lines of every
passage are normalised and hashed, and quoted ones are joined to the message where they first appeared, so partial and
re-wrapped quotes also match. A message's parent is the message it quotes most at the shallowest level, falling back
to the previous message.

Replies form a tree, which is split into dialogues: the first reply to a message continues that message's dialogue,
and each later reply starts a new one. No step collects a whole conversation, regardless of its length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.joins import with_group_aggregates
from panelcast.operators.ranking import with_row_index
from panelcast.sources.workspace import materialize

MESSAGES_PER_PART = 64

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*> ?"
_CODE_FENCE_PATTERN = r"\n(?=```)"
# Matches an attribution line ("... wrote:") directly before a quote, in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?m)^.{0,200}(wrote|writes|schrieb|écrit|escribió).{0,100}:\s*+\z"
)
_SENTENCE_TERMINATORS = ".!?。"
_TRIM_PATTERN = r"\A\s++|(?<!\s)\s++\z"


def split_passages(text: Column) -> Column:
    """Split text into passages of consecutive lines with the same quote level.

    Returns an array of structs with `level` (0 for unquoted text) and `text` (without quote markers). Lines inside a
    fenced code block are never treated as quotes.
    """

    def parse_segment(segment: Column, segment_index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            quote_prefix = when(
                segment_index % 2 == 0, regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            return _let(
                quote_prefix,
                lambda prefix: struct(
                    length(translate(prefix, " \t", "")).alias("level"),
                    substr(line, length(prefix) + 1).alias("text"),
                ),
            )

        return transform(split(segment, "\n"), parse_line)

    def group_lines(lines: Column) -> Column:
        def build_passage(start: Column, end: Column) -> Column:
            texts = transform(sequence(start, end - 1), lambda i: get(lines, i)["text"])
            return struct(
                get(lines, start)["level"].alias("level"),
                array_join(texts, "\n").alias("text"),
            )

        def is_boundary(index: Column) -> Column:
            return (index == 1) | ~get(lines, index)["level"].eqNullSafe(
                get(lines, index - 1)["level"]
            )

        boundaries = F.filter(sequence(lit(1), size(lines)), is_boundary)
        return _let(
            boundaries,
            lambda b: zip_with(
                F.slice(b, 1, size(b) - 1), F.slice(b, 2, size(b) - 1), build_passage
            ),
        )

    # Prepend an empty line so that a code fence on the first line also matches; `group_lines` skips the added line.
    segments = split(concat_ws("", lit("\n"), text), _CODE_FENCE_PATTERN)
    return _let(flatten(transform(segments, parse_segment)), group_lines)


def strip_quoted_passages(text: Column) -> Column:
    """Remove quoted passages and their attribution lines. Text without quotes is returned unchanged."""

    def extract_unquoted_text(passages: Column) -> Column:
        def clean_passage(passage: Column, index: Column) -> Column:
            stripped = when(
                index < size(passages) - 1,
                regexp_replace(passage["text"], _ATTRIBUTION_PATTERN, ""),
            )
            return when(
                passage["level"] == 0,
                regexp_replace(coalesce(stripped, passage["text"]), _TRIM_PATTERN, ""),
            )

        unquoted_text = array_join(
            array_remove(transform(passages, clean_passage), ""), "\n"
        )
        return when(array_max(passages["level"]) > 0, unquoted_text).otherwise(text)

    return _let(split_passages(text), extract_unquoted_text)


def thread_messages(messages: DataFrame) -> DataFrame:
    """Assign each message (`conv_id`, `turn`, `role`, `text`) to a dialogue and strip the quotes from its text.

    Adds `reply_to`, the parent's turn; `dialogue`, an id ordered by the dialogue's first message; `position`, the
    zero-based index within the dialogue; and `quotes`, the `level` and `source_turn` of each resolved quote. Quotes
    resolve only to earlier messages in the same conversation, and ties go to the latest source.

    Duplicate rows are dropped. Distinct messages with the same turn are all kept, in an arbitrary but deterministic
    order. Null ids form one conversation, null turns sort first, and null roles and texts are preserved.
    """
    digest = xxhash64("role", isnull("role"), "text", isnull("text"))
    messages = messages.select(
        struct("conv_id", "turn", digest.alias("digest")).alias("key"), "role", "text"
    )
    indexed_keys, _ = with_row_index(
        materialize(messages.select("key").distinct()), "number", "key"
    )
    replies = materialize(
        _resolve_reply_parents(
            indexed_keys,
            _resolve_quote_sources(
                _hash_text_units(messages, indexed_keys), indexed_keys
            ),
        )
    )
    cleaned = messages.select(
        "key", "role", strip_quoted_passages(col("text")).alias("text")
    ).dropDuplicates(["key"])
    threaded = cleaned.join(replies.join(_dialogue_positions(replies), "number"), "key")
    return threaded.select(
        "key.conv_id",
        "dialogue",
        "position",
        "key.turn",
        "reply_to",
        "role",
        "text",
        "quotes",
    )


def render_transcripts(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Render threaded messages as one row per dialogue part, with at most `messages_per_part` messages each.

    `turns` lists the part's turns, `reply_to` is the turn that its first message replies to, and `text` has one
    `role: text` paragraph per message.
    """
    paragraph = concat_ws(": ", "role", coalesce("text", lit(""))).alias("paragraph")
    part = floor(col("position") / messages_per_part).alias("part")
    parts = threaded.groupBy("conv_id", "dialogue", part).agg(
        sort_array(
            collect_list(struct("position", "turn", "reply_to", paragraph))
        ).alias("messages"),
        F.sum(size("quotes")).alias("n_quotes"),
    )
    return parts.select(
        *("conv_id", "dialogue", "part"),
        col("messages")[0]["reply_to"].alias("reply_to"),
        col("messages.turn").alias("turns"),
        "n_quotes",
        array_join("messages.paragraph", "\n\n").alias("text"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on every reference."""
    return transform(array(value), body)[0]


def _normalised_units(text: Column) -> Column:
    """Return a passage's distinct sentences and lines, lowercased and stripped of non-alphanumeric characters."""

    def split_units(normalised: Column) -> Column:
        sentences = split(replace(normalised, lit("\n")), f"[{_SENTENCE_TERMINATORS}]")
        lines = split(
            regexp_replace(normalised, f"[{_SENTENCE_TERMINATORS}]", ""), "\n"
        )
        return array_remove(array_union(sentences, lines), "")

    return _let(
        lower(
            regexp_replace(text, rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_TERMINATORS}]+", "")
        ),
        split_units,
    )


def _hash_text_units(messages: DataFrame, indexed_keys: DataFrame) -> DataFrame:
    """Return one row per sentence or line, with its hash (`unit`), length (`chars`), `passage` and message `number`."""

    def hash_passage(passage: Column) -> Column:
        def hash_units(units: Column) -> Column:
            hashes = transform(units, lambda unit: xxhash64("key.conv_id", unit))
            lengths = transform(units, length)
            return struct(
                passage["level"].alias("level"),
                hashes.alias("unit"),
                lengths.alias("chars"),
            )

        return _let(_normalised_units(passage["text"]), hash_units)

    # Downstream stages all reuse this shuffle, so each text is parsed once. A plain `posexplode` would defeat that:
    # Spark infers a filter for empty arrays from it and recomputes the arrays to evaluate the filter.
    parsed = messages.select(
        "key", transform(split_passages(col("text")), hash_passage).alias("parts")
    ).repartition("key")
    passages = parsed.join(indexed_keys, "key").select(
        "*", posexplode_outer("parts").alias("passage", "part")
    )
    units = inline(arrays_zip("part.unit", "part.chars")).alias("unit", "chars")
    return passages.select("key.conv_id", "number", "passage", "part.level", units)


def _resolve_quote_sources(units: DataFrame, indexed_keys: DataFrame) -> DataFrame:
    """Return, per message `number`, the resolved `quotes` and the `source` message it replies to."""
    is_quoted = col("level") > 0
    passage_keys = ("number", "passage", "level")
    source_aggs = {
        "quoted": F.min(when(~is_quoted, col("number"))),
        "was_quoted": F.max(is_quoted),
    }
    matches = with_group_aggregates(
        units, "unit", "number", source_aggs, having=col("was_quoted")
    )
    matches = matches.filter(is_quoted & (col("quoted") < col("number")))
    candidates = matches.groupBy("conv_id", *passage_keys, "quoted").agg(
        F.sum("chars").alias("chars")
    )
    candidates = candidates.join(
        indexed_keys.select(col("number").alias("quoted"), col("key").alias("source")),
        "quoted",
    )
    candidates = candidates.filter(col("source.conv_id").eqNullSafe(col("conv_id")))

    best_match = F.max(struct("chars", "quoted", "source.turn")).alias("best")
    sources = candidates.repartition("number").groupBy(*passage_keys).agg(best_match)
    quote = struct("level", col("best.turn").alias("source_turn")).alias("quote")
    return sources.groupBy("number").agg(
        sort_array(collect_list(struct("passage", quote)))["quote"].alias("quotes"),
        max_by("best", struct(-col("level"), "best")).alias("source"),
    )


def _resolve_reply_parents(
    indexed_keys: DataFrame, quote_sources: DataFrame
) -> DataFrame:
    """Add each message's `parent`, the parent's turn as `reply_to`, and the message's resolved `quotes`."""
    previous_keys = indexed_keys.select(
        (col("number") + 1).alias("number"), col("key").alias("previous")
    )
    joined = indexed_keys.join(quote_sources, "number", "left").join(
        previous_keys, "number", "left"
    )
    has_previous = isnotnull("previous") & col("previous.conv_id").eqNullSafe(
        col("key.conv_id")
    )
    return joined.select(
        "number",
        "key",
        coalesce("source.quoted", when(has_previous, col("number") - 1)).alias(
            "parent"
        ),
        when(isnotnull("source"), col("source.turn"))
        .when(has_previous, col("previous.turn"))
        .alias("reply_to"),
        coalesce("quotes", array()).alias("quotes"),
    )


def _dialogue_positions(replies: DataFrame) -> DataFrame:
    """Compute each message's `dialogue` and `position` by pointer jumping, doubling the distance on each iteration."""
    first_replies = (
        replies.filter(isnotnull("parent"))
        .groupBy("parent")
        .agg(F.min("number").alias("number"))
    )
    state = (
        replies.select("number")
        .join(first_replies, "number", "left")
        .select(
            "number",
            coalesce("parent", "number").alias("dialogue"),
            isnotnull("parent").cast("long").alias("position"),
            isnull("parent").alias("settled"),
        )
    )
    num_partitions = int(replies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = materialize(state)
    while state.filter(~col("settled")).count():
        ancestors = state.toDF("dialogue", "further", "steps", "arrived")
        updated = state.filter(~col("settled")).join(ancestors, "dialogue")
        updated = updated.select(
            "number", "further", col("position") + col("steps"), "arrived"
        )
        state = materialize(
            state.filter("settled").union(updated).coalesce(num_partitions)
        )
    return state.drop("settled")
