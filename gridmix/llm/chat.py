"""Convert conversations to training examples: one per assistant turn, including all prior turns.

A turn is formatted as ``<turn role>text</turn>`` followed by a newline. In roles and texts, ``&``,
``<`` and ``>`` are escaped as character references, which prevents marker injection and lets every
text round-trip exactly. Only built-in Spark SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.documents import text_or_empty

ASSISTANT = "assistant"
EXAMPLES_PER_TASK = 32

_OPEN = "<turn "
_AFTER_ROLE = ">"
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape_markers(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` so that the text cannot contain a turn marker."""
    for char, entity in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def unescape_markers(text: Column) -> Column:
    """Restore text escaped by ``escape_markers``."""
    for char, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def parse_turns(transcript: Column) -> Column:
    """Parse a formatted transcript into an array of structs with ``role`` and ``text``."""
    turn_pattern = F.lit(f"{_OPEN}([^>]*){_AFTER_ROLE}([^<]*){_CLOSE}")
    return F.zip_with(
        F.regexp_extract_all(transcript, turn_pattern, 1),
        F.regexp_extract_all(transcript, turn_pattern, 2),
        lambda role, text: F.struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        ),
    )


def trainable_text() -> Column:
    """Return the unescaped text in the loss span of a ``build_prefix_examples`` row."""
    length = F.col("loss_end") - F.col("loss_start")
    return unescape_markers(
        F.substring("text", (F.col("loss_start") + 1).cast("int"), length.cast("int"))
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each conversation's formatted ``transcript`` and the ``targets`` where examples end."""
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marker = F.concat(F.lit(_OPEN), escape_markers(F.col("role")), F.lit(_AFTER_ROLE))
    formatted_turns = (
        turns.withColumns(
            {
                "place": F.row_number().over(turn_window),
                "next": F.lead("role").over(turn_window),
            }
        )
        .withColumn("body", escape_markers(F.col("text")))
        .withColumn("formatted", F.concat(marker, "body", F.lit(_CLOSE)))
        .withColumn("end", F.sum(F.length("formatted")).over(cumulative_window))
    )
    is_reply = F.col("role") == ASSISTANT
    loss_end = F.col("end") - len(_CLOSE)
    loss_start = loss_end - F.when(is_reply, F.length("body")).otherwise(0)
    target = F.when(
        is_reply | (F.lit(keep_unanswered) & F.col("next").isNull()),
        F.struct(
            "place", "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
        ),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "formatted")))[
        "formatted"
    ]
    return formatted_turns.groupBy("conv_id").agg(
        F.array_join(sorted_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )


def _distribute_transcripts(transcripts: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each transcript once per chunk of ``chunk_size`` targets, then repartition."""
    chunk_starts = F.explode(F.sequence(F.lit(1), F.size("targets"), F.lit(chunk_size)))
    chunks = transcripts.withColumn("first", chunk_starts)
    chunks = chunks.withColumn(
        "targets", F.slice("targets", F.col("first"), chunk_size)
    )
    num_partitions = int(
        transcripts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return chunks.repartition(num_partitions, "conv_id", "first").drop("first")


def build_prefix_examples(
    turns: DataFrame,
    keep_unanswered: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, the example's ``n_turns``, its formatted ``text``, the code point span
    ``loss_start`` to ``loss_end`` (zero-based, end-exclusive) covering only the last reply, and
    ``is_whole``, which is true if the example is the full conversation. With ``keep_unanswered``,
    turns after the last reply are kept in one extra example with an empty loss span.

    Null texts and roles are treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples.

    A conversation must fit in one row, since its last example contains all of it. Output size is
    quadratic in conversation length, so long conversations are spread across multiple tasks.
    """
    transcripts = _build_transcripts(turns, keep_unanswered)
    is_long = F.size("targets") > examples_per_task
    rebalanced = transcripts.filter(~is_long).union(
        _distribute_transcripts(transcripts.filter(is_long), examples_per_task)
    )
    with_length = rebalanced.withColumn("length", F.length("transcript"))
    return with_length.select(
        "conv_id", "transcript", "length", F.inline("targets")
    ).select(
        "conv_id",
        F.col("place").cast("bigint").alias("n_turns"),
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        (F.col("end") == F.col("length")).alias("is_whole"),
    )
