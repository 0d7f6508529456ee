"""From physical lines to validated CSV records.

Input is a DataFrame of physical lines: ``stage, file_name, member, line_no,
line`` (``member`` is null outside archives, ``line_no`` is 1-based within a
file or archive member). A record normally fits on one line, but a quoted
field may hold line breaks, so whether a line starts a record depends on every
line before it in the same file.

That dependency is a prefix composition of per-line state transitions, and it
is computed as a parallel scan instead of one sequential pass per file:

1. Each line maps the state at its start (at a record boundary, or inside a
   quoted field) to the state at its end. There are four such maps: keep,
   flip, or force either state. A line without quotes keeps the state.
2. Lines are cut into blocks of ``block_lines`` consecutive line numbers. One
   aggregate over the lines that contain a quote gives each block's map, and
   a window over the small block table composes them per file: the start
   state of every block.
3. A block is *cold* when it starts outside a quoted field and no line in it
   can open one: each of its lines is then a whole record. Cold lines (the
   common case) meet only an anti join with the list of hot blocks, which is
   counted first and broadcast when small, so they are not shuffled or sorted.
4. Hot blocks take the exact scan: a window per (file, block) composes the
   maps line by line ("the last forcing line, flipped once per flipping line
   after it", which running ``last``/``sum`` windows express directly), and
   multi-line records are grouped by their first line.

No task ever holds a whole file: the largest unit is a block, so one file
holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.csvfields import decoded_text, ends_inside, null_if_tokens, split_record

# Lines per scan block. A block is the unit of work of the line-level windows.
DEFAULT_BLOCK_LINES = 1 << 14

# Internal key of a staged file or archive member.
FILE_KEYS = ("stage", "file_name", "member_k")

_UNBOUNDED = Window.unboundedPreceding


def _parity(n: Column) -> Column:
    return (n % 2) == 1


def _prefix_maps(df: DataFrame, part: Sequence[str], order: str, e0: str, e1: str,
                 prefix: str) -> DataFrame:
    """Exclusive prefix composition of state maps along ``order``.

    Each row carries a map given by its images of state 0 (``e0``) and state
    1 (``e1``). Adds ``{prefix}_const`` and ``{prefix}_val``: the composition
    of all earlier rows in the partition is the constant ``val`` when
    ``const``, else the identity (``val`` false) or the flip (``val`` true).
    """
    w = Window.partitionBy(*part).orderBy(order)
    is_const = F.col(e0) == F.col(e1)
    is_flip = (F.col(e0) & ~F.col(e1)).cast("int")
    flips = f"{prefix}_flips"
    last = f"{prefix}_last"
    df = df.withColumn(flips, F.sum(is_flip).over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))
    df = df.withColumn(
        last,
        F.last(F.when(is_const, F.struct(F.col(e0).alias("v"), F.col(flips).alias("n"))),
               ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, -1)),
    )
    flips_before = F.col(flips) - is_flip
    has_const = F.col(last).isNotNull()
    val = F.when(has_const, F.col(last)["v"] != _parity(flips_before - F.col(last)["n"])).otherwise(
        _parity(flips_before)
    )
    return df.withColumn(f"{prefix}_const", has_const).withColumn(f"{prefix}_val", val).drop(
        flips, last
    )


def _apply_prefix(const: Column, val: Column, state: Column) -> Column:
    return F.when(const, val).otherwise(state != val)


def block_states(qtext: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hot blocks with their start state: ``keys, block, block_start``.

    ``qtext`` holds only the lines that contain a quote (with ``e0``/``e1``);
    every other line keeps the state, so it changes no block's map. A plain
    aggregate gives each such block's map: the last forcing line (the greatest
    line number among them, with its value) and the flipping lines, which
    only lines with an odd number of quotes are, so the list is short and in
    any case bounded by the block size. A window over the small block table
    composes the blocks of each file.

    A block is hot when it starts inside a quoted field or one of its lines
    can open one. Blocks without quoted lines that lie inside a long quoted
    field (after a block that ends inside one) are hot too; ``spans`` gives
    each file's last block for a field left open to the end of its file.
    """
    is_const = F.col("e0") == F.col("e1")
    is_flip = F.col("e0") & ~F.col("e1")
    agg = qtext.groupBy(*keys, "block").agg(
        F.max(F.when(is_const, F.struct(F.col("line_no").alias("n"), F.col("e0").alias("v")))).alias(
            "last_const"
        ),
        F.collect_list(F.when(is_flip, F.col("line_no"))).alias("flips"),
        F.max(F.col("e0").cast("int")).alias("can_open"),
    )
    after = F.coalesce(F.col("last_const")["n"], F.lit(-1))
    flips_after = F.size(F.filter(F.col("flips"), lambda x: x > after))
    forced = F.col("last_const").isNotNull()
    forced_val = F.col("last_const")["v"] != _parity(flips_after)
    all_flips = _parity(F.size("flips"))
    maps = agg.select(
        *keys,
        "block",
        "can_open",
        F.when(forced, forced_val).otherwise(all_flips).alias("b0"),
        F.when(forced, forced_val).otherwise(~all_flips).alias("b1"),
    )
    states = _prefix_maps(maps, keys, "block", "b0", "b1", "s")
    states = states.select(
        *keys,
        "block",
        "can_open",
        F.col("s_val").alias("block_start"),
        F.when(F.col("s_val"), F.col("b1")).otherwise(F.col("b0")).alias("ends_inside"),
        F.lead("block").over(Window.partitionBy(*keys).orderBy("block")).alias("next_block"),
    )
    present = states.where(F.col("block_start") | (F.col("can_open") == 1)).select(
        *keys, "block", "block_start"
    )
    runs = states.where(F.col("ends_inside")).join(spans, on=keys, how="inner")
    first = F.col("block") + 1
    last = F.coalesce(F.col("next_block") - 1, F.col("last_block"))
    inside = runs.where(last >= first).select(
        *keys,
        F.explode(F.sequence(first, last)).alias("block"),
        F.lit(True).alias("block_start"),
    )
    return present.unionByName(inside)


def _hot_records(hot: DataFrame, keys: list[str]) -> DataFrame:
    """Records of hot blocks, from each line's exact start state."""
    scanned = _prefix_maps(hot, keys + ["block"], "line_no", "e0", "e1", "p")
    state = _apply_prefix(F.col("p_const"), F.col("p_val"), F.col("block_start"))
    lined = scanned.withColumn("inside", state).withColumn(
        "ends_inside", F.when(F.col("inside"), F.col("e1")).otherwise(F.col("e0"))
    )
    starts = ~F.col("inside") & (F.col("text") != F.lit(""))

    single = lined.where(starts & ~F.col("ends_inside")).select(
        *keys, "line_no", F.col("text").alias("record")
    )

    multi = lined.where(F.col("inside") | (starts & F.col("ends_inside"))).select(
        *keys, "block", "line_no", "text", F.col("inside")
    )
    multi = multi.withColumn("opener", F.when(~F.col("inside"), F.col("line_no")))
    w_in = Window.partitionBy(*keys, "block").orderBy("line_no").rowsBetween(
        _UNBOUNDED, Window.currentRow
    )
    multi = multi.withColumn("start_in_block", F.last("opener", ignorenulls=True).over(w_in))
    carried = (
        multi.groupBy(*keys, "block")
        .agg(F.max("opener").alias("last_opener"))
        .withColumn(
            "carried_start",
            F.last("last_opener", ignorenulls=True).over(
                Window.partitionBy(*keys).orderBy("block").rowsBetween(_UNBOUNDED, -1)
            ),
        )
        .select(*keys, "block", "carried_start")
    )
    multi = multi.join(carried, on=keys + ["block"], how="inner")
    multi = multi.withColumn("start", F.coalesce("start_in_block", "carried_start"))
    grouped = (
        multi.groupBy(*keys, "start")
        .agg(F.expr("listagg(text, '\\n') WITHIN GROUP (ORDER BY line_no)").alias("record"))
        .withColumnRenamed("start", "line_no")
    )
    return single.unionByName(grouped)


def assemble_records(
    lines: DataFrame, header_lines: int = 1, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records of the staged files: ``stage, file_name, member, line_no, record``.

    ``line_no`` is the line where the record starts; a multi-line record's
    text joins its lines with one line feed. Blank lines between records are
    ignored; an unclosed quote runs to the end of its file.

    Only lines that contain a quote are examined to find hot blocks. Lines of
    cold blocks (the common case) are complete records as they are: they are
    decoded and pass through an anti join with the hot-block list, whose size
    decides how Spark joins it. Hot blocks take the exact windowed scan.
    """
    keys = list(FILE_KEYS)
    body = lines.where(F.col("line_no") > F.lit(header_lines)).select(
        "stage",
        "file_name",
        F.coalesce(F.col("member"), F.lit("")).alias("member_k"),
        "line_no",
        "line",
        F.floor(F.col("line_no") / F.lit(block_lines)).cast("long").alias("block"),
    )
    # A quote byte never occurs inside a multi-byte UTF-8 sequence, so the raw
    # bytes can be tested before decoding.
    quoted = body.where(F.instr(F.col("line").cast("string"), '"') > 0)
    qtext = quoted.select(*keys, "block", "line_no", decoded_text(F.col("line")).alias("text"))
    qtext = qtext.withColumn("e0", ends_inside(F.col("text"), from_inside=False))
    qtext = qtext.withColumn("e1", ends_inside(F.col("text"), from_inside=True))
    spans = body.groupBy(*keys).agg(F.max("block").alias("last_block"))

    # Several branches below need the list, so it is worked out once.
    hot_blocks = block_states(qtext, spans, keys).checkpoint()

    text = body.select(*keys, "block", "line_no", decoded_text(F.col("line")).alias("text"))
    cold = (
        text.join(hot_blocks.select(*keys, "block"), on=keys + ["block"], how="left_anti")
        .where(F.col("text") != F.lit(""))
        .select(*keys, "line_no", F.col("text").alias("record"))
    )
    hot = text.join(hot_blocks, on=keys + ["block"], how="inner")
    hot = hot.withColumn("e0", ends_inside(F.col("text"), from_inside=False))
    hot = hot.withColumn("e1", ends_inside(F.col("text"), from_inside=True))
    records = cold.unionByName(_hot_records(hot, keys))
    return records.select(
        "stage",
        "file_name",
        F.when(F.col("member_k") != F.lit(""), F.col("member_k")).alias("member"),
        "line_no",
        "record",
    )


def validate_records(records: DataFrame, fields: Sequence[str], max_chars: int) -> DataFrame:
    """Split records into fields and classify them.

    Adds ``values`` (array), ``field_count``, ``accepted``, ``reason``
    (``FIELD_COUNT`` or ``TOO_LONG``) and ``error`` (a readable message).
    """
    n = len(fields)
    # Produced by a one-row generator: filters on the outcome are then not
    # pushed below it, so the tokenizer runs once per record instead of once
    # per use of its result.
    df = records.select("*", F.explode(F.array(split_record(F.col("record")))).alias("values"))
    df = df.withColumn("field_count", F.size("values").cast("int"))
    lengths = F.transform("values", lambda v: F.length(v))
    first_long = F.array_position(F.transform(lengths, lambda k: k > F.lit(max_chars)), True)
    df = df.withColumn("first_long", first_long.cast("int"))
    count_ok = F.col("field_count") == F.lit(n)
    df = df.withColumn("accepted", count_ok & (F.col("first_long") == 0))
    df = df.withColumn(
        "reason",
        F.when(~count_ok, F.lit("FIELD_COUNT")).when(F.col("first_long") > 0, F.lit("TOO_LONG")),
    )
    long_len = F.try_element_at(lengths, F.greatest(F.col("first_long"), F.lit(1)))
    df = df.withColumn(
        "error",
        F.when(
            ~count_ok,
            F.format_string("record has %d fields where %d are expected", F.col("field_count"),
                            F.lit(n)),
        ).when(
            F.col("first_long") > 0,
            F.format_string(
                "value of %d characters exceeds the %d-character limit in field %d",
                long_len, F.lit(max_chars), F.col("first_long"),
            ),
        ),
    )
    return df.drop("first_long")


def field_columns(fields: Sequence[str]) -> list[Column]:
    """The named field columns of an accepted record, null tokens applied."""
    return [
        null_if_tokens(F.try_element_at(F.col("values"), F.lit(i + 1))).alias(name)
        for i, name in enumerate(fields)
    ]
