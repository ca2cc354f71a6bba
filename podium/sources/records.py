"""Landed CSV read as whole records: quoted cells may span lines.

A record ends at a line end outside quotes. For each physical line a
regular expression works out where the quote state ends for either
start state; window sums per file then compose those steps to give each
line's start state, without a sequential pass on the driver. Lines are
grouped into records (small groups: one record's lines) and each record
is split into cells: commas outside quotes split; a cell opening with a
double quote runs to its closing quote, across line ends, losing the
outer quotes; inside, both "" and \\" stand for one double quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# The inside of a quoted cell: anything up to a double quote that is neither doubled nor after a backslash.
INSIDE = r'[^"\\]*+(?:(?:\\"?+|"")[^"\\]*+)*+'


def ends_in_quote(line: Column) -> Column:
    """Whether a line that starts outside quotes leaves a quoted cell open."""
    return F.regexp_replace(line, f'(^|,)"{INSIDE}"[^,]*+', "$1").rlike('(^|,)"')


def record_cells(record: Column) -> Column:
    """Cells of one record as an array; empty and "" cells are NULL."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f',("{INSIDE}(?:"[^,]*+)?+|[^,]*+)'), 1)

    def value(cell: Column) -> Column:
        inside = F.regexp_extract(cell, f'^"({INSIDE})', 1)
        after = F.regexp_extract(cell, f'^"{INSIDE}"([^,]*+)', 1)
        text = F.when(cell.startswith('"'), F.concat(F.regexp_replace(inside, r'\\"|""', '"'), after)).otherwise(cell)
        return F.nullif(text, F.lit(""))

    return F.transform(cells, value)


CHUNK_LINES = 100_000


def records_of_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(file_name, first_line_no, record) with line ends kept as newline characters.

    Each line's quote step is one of: keep, flip, or fix the state. Its
    start state is found by a two-level prefix: windows inside chunks of
    ``chunk_lines`` lines, and a window per file over the chunk summaries,
    so no task holds more than a chunk however large a file is.
    """
    # A line that starts inside quotes reads like one with the opening quote in front.
    ends = lines.select("file_name", "line_no", "line", ends_in_quote(F.col("line")).alias("if_out"), ends_in_quote(F.concat(F.lit('"'), "line")).alias("if_in"))
    out_, in_ = F.col("if_out"), F.col("if_in")
    step = ends.select(
        "file_name", "line_no", "line",
        F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
        (out_ == in_).alias("fixes"),      # the line fixes the state whatever came before
        out_.alias("fixed"),               # ... to this state
        (out_ & ~in_).cast("int").alias("flip"),
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    fixed_here = F.when(F.col("fixes"), F.struct(F.col("line_no"), F.col("fixed").alias("v"), F.col("_flips").alias("s")))
    step = step.withColumn("_flips", F.sum("flip").over(upto))
    step = step.withColumn("_last_fix", F.max(fixed_here).over(before)).withColumn("_flips_before", F.col("_flips") - F.col("flip"))

    # Chunk summaries: the state a chunk leaves, given that it starts outside quotes or not.
    summary = step.groupBy("file_name", "chunk").agg(
        F.max(fixed_here).alias("_fix"), F.sum("flip").alias("_total")
    ).select(
        "file_name", "chunk", "_total",
        F.col("_fix").isNotNull().alias("_has_fix"),
        (F.col("_fix.v") != (((F.col("_total") - F.col("_fix.s")) % 2) == 1)).alias("_fix_out"),
    )
    by_file = Window.partitionBy("file_name").orderBy("chunk")
    f_upto = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f_before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_cum", F.sum("_total").over(f_upto))
    last = F.max(F.when(F.col("_has_fix"), F.struct(F.col("chunk"), F.col("_fix_out").alias("v"), F.col("_cum").alias("c")))).over(f_before)
    cum_before = F.col("_cum") - F.col("_total")
    start_state = F.coalesce(last["v"], F.lit(False)) != (((cum_before - F.coalesce(last["c"], F.lit(0))) % 2) == 1)
    chunks = summary.select("file_name", "chunk", start_state.alias("_chunk_start"))

    placed = step.join(chunks, ["file_name", "chunk"])
    from_fix = F.col("_last_fix.v") != (((F.col("_flips_before") - F.col("_last_fix.s")) % 2) == 1)
    from_chunk = F.col("_chunk_start") != ((F.col("_flips_before") % 2) == 1)
    in_quote = F.when(F.col("_last_fix").isNotNull(), from_fix).otherwise(from_chunk)
    placed = placed.withColumn("_start", F.when(~in_quote, F.col("line_no")))

    # Each line's record is named by its first line: the latest start at or before it.
    placed = placed.withColumn("_rec", F.max("_start").over(upto))
    firsts = placed.groupBy("file_name", "chunk").agg(F.max("_start").alias("_last_start"))
    carried = firsts.withColumn("_carry", F.max("_last_start").over(f_before)).select("file_name", "chunk", "_carry")
    named = placed.join(carried, ["file_name", "chunk"]).withColumn("first_line_no", F.coalesce("_rec", "_carry"))
    return named.groupBy("file_name", "first_line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n").alias("record"),
    )


def parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whole records after the header parsed into text columns named ``columns``."""
    recs = records_of_lines(lines).where(F.col("first_line_no") > 1)
    cells = recs.select(record_cells(F.col("record")).alias("c"))
    return cells.select(*[F.get(F.col("c"), i).alias(name) for i, name in enumerate(columns)])
