"""CSV record structure recovered from a table of physical lines.

A line table holds one row per physical line of a file: (file key, line_no,
line).  Whether a line starts a new record depends on whether the previous lines
left a quoted field open.  Each line is read twice, as if it started outside and
inside a quoted field, giving two end states and two unquoted-comma counts.  The
state at the start of every line then follows from a running composition over
the file: the last line whose end state does not depend on its start state fixes
the state, and every later line that flips it toggles it.  The per-line reading
is plain Java regular expressions in the JVM.

A file may hold a large share of all lines, so the composition never runs as
one window over a whole file.  Lines are cut into fixed chunks of line numbers;
each chunk is composed in its own window for both possible start states, the
chunks' composed maps are composed per file over a table with one row per
chunk, and every line then picks the variant for its chunk's real start state.
The same carry gives each line the start of the record it belongs to.

Field rules: commas separate fields; a field that starts with '"' is quoted and
'""' inside it is one quote; text after a closing quote up to the next comma
belongs to the field; a '"' inside an unquoted field is an ordinary character;
an unclosed quote runs on to the following lines (to the end of the file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quoted content: runs of non-quotes or doubled quotes, matched possessively.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
# One field read from a field start outside quotes (atomic: a field that starts
# with '"' is never re-read as unquoted).
_FIELD = r'(?>"' + _QUOTED_BODY + r'(?:"[^,]*+)?|[^,]*+)'
# Keeps only the separating commas of a line read from outside quotes.
_COMMAS_ONLY = r"(?s)\G" + _FIELD + r"(,|$)"
# A line read from outside quotes whose last field is an unclosed quote.
_ENDS_OPEN = r'(?s)^(?:' + _FIELD + r',)*+"' + _QUOTED_BODY + r"$"
# A line read from inside a quoted field: the quote closes on this line.
_CLOSES = r'(?s)^' + _QUOTED_BODY + r'"'
# ... and a comma follows the closed field; group 1 is the rest of the line.
_CLOSES_THEN_COMMA = r'(?s)^' + _QUOTED_BODY + r'"[^,]*+,(.*)$'


def _commas_from_outside(line: Column) -> Column:
    return F.length(F.regexp_replace(line, _COMMAS_ONLY, "$1"))


def _ends_open_from_outside(line: Column) -> Column:
    return line.rlike(_ENDS_OPEN)


def line_transitions(line: Column) -> Column:
    """Struct of (out_open, out_commas, in_open, in_commas) for one line.

    out_* read the line from outside quotes, in_* from inside a quoted field;
    *_open is whether a quote is still open at the end, *_commas the number of
    field-separating commas on the line.
    """
    closes = line.rlike(_CLOSES)
    has_comma = line.rlike(_CLOSES_THEN_COMMA)
    rest = F.regexp_extract(line, _CLOSES_THEN_COMMA, 1)
    in_open = F.when(~closes, True).when(has_comma, _ends_open_from_outside(rest)).otherwise(False)
    in_commas = (
        F.when(~closes, 0).when(has_comma, _commas_from_outside(rest) + 1).otherwise(0)
    )
    return F.struct(
        _ends_open_from_outside(line).alias("out_open"),
        _commas_from_outside(line).alias("out_commas"),
        in_open.alias("in_open"),
        in_commas.alias("in_commas"),
    )


# Lines per chunk of the record-structure windows.
DEFAULT_CHUNK_LINES = 1 << 20


def _with_state_parts(df: DataFrame, keys: list[str], order: str, out_open: Column, in_open: Column, p: str) -> DataFrame:
    """For an ordered run of boolean maps (each row maps a start state False to
    ``out_open`` and True to ``in_open``), add ``{p}cv``: the end value of the
    last constant map before the row (NULL if none), and ``{p}odd``: whether an
    odd number of negating maps lies between it and the row.

    The state at the start of a row, for a run started in state s, is then
    ``coalesce({p}cv, s) != {p}odd``.
    """
    w_incl = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_prev = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    is_const = out_open == in_open
    flip = F.when(out_open & ~in_open, 1).otherwise(0)
    df = df.withColumn(f"{p}flips", F.sum(flip).over(w_incl))
    df = df.withColumn(f"{p}cv", F.last(F.when(is_const, out_open), ignorenulls=True).over(w_prev)).withColumn(
        f"{p}fc", F.last(F.when(is_const, F.col(f"{p}flips")), ignorenulls=True).over(w_prev)
    )
    toggles = F.col(f"{p}flips") - flip - F.coalesce(F.col(f"{p}fc"), F.lit(0))
    return df.withColumn(f"{p}odd", (toggles % 2) == 1).drop(f"{p}flips", f"{p}fc")


def line_states(
    lines: DataFrame, file_key: str = "export_id", chunk_lines: int = DEFAULT_CHUNK_LINES, chunk: Column | None = None
) -> DataFrame:
    """Add ``starts_open`` and ``ends_open`` (a quoted field is open at the start and at
    the end of the line), ``record_start`` (line_no of the record the line belongs to) and ``commas``
    (separating commas on this line).

    Windows run per (file, chunk of ``chunk_lines`` line numbers) and per file
    over one row per chunk, so no task holds more than a chunk of one file.  ``chunk``
    names other chunks, which must follow each other as their lines do.
    """
    if chunk is None:
        chunk = F.floor((F.col("line_no") - 1) / F.lit(chunk_lines))
    keys = [file_key, "_chunk"]
    t = lines.withColumn("_t", line_transitions(F.col("line"))).withColumn("_chunk", chunk)
    t = _with_state_parts(t, keys, "line_no", F.col("_t.out_open"), F.col("_t.in_open"), "_l")
    w_chunk = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    # Both readings of the chunk: started outside (_f) and inside (_t) a quote.
    for name, s0 in (("f", False), ("t", True)):
        so = F.coalesce(F.col("_lcv"), F.lit(s0)) != F.col("_lodd")
        t = t.withColumn(f"_so_{name}", so)
        t = t.withColumn(
            f"_rs_{name}", F.max(F.when(~F.col(f"_so_{name}"), F.col("line_no"))).over(w_chunk)
        ).withColumn(
            f"_end_{name}", F.when(F.col(f"_so_{name}"), F.col("_t.in_open")).otherwise(F.col("_t.out_open"))
        )
    chunks = t.groupBy(*keys).agg(
        F.max_by(F.struct("_end_f", "_end_t"), "line_no").alias("_e"),
        F.max(F.when(~F.col("_so_f"), F.col("line_no"))).alias("_mf"),
        F.max(F.when(~F.col("_so_t"), F.col("line_no"))).alias("_mt"),
    )
    chunks = _with_state_parts(chunks, [file_key], "_chunk", F.col("_e._end_f"), F.col("_e._end_t"), "_c")
    chunks = chunks.withColumn("_start", F.coalesce(F.col("_ccv"), F.lit(False)) != F.col("_codd"))
    w_before = Window.partitionBy(file_key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(
        "_carry_rs", F.max(F.when(F.col("_start"), F.col("_mt")).otherwise(F.col("_mf"))).over(w_before)
    ).select(*keys, "_start", "_carry_rs")

    t = t.join(chunks, keys)
    inside = F.col("_start")
    t = t.withColumn("starts_open", F.when(inside, F.col("_so_t")).otherwise(F.col("_so_f")))
    t = t.withColumn("ends_open", F.when(inside, F.col("_end_t")).otherwise(F.col("_end_f")))
    t = t.withColumn(
        "record_start",
        F.coalesce(F.when(inside, F.col("_rs_t")).otherwise(F.col("_rs_f")), F.col("_carry_rs")),
    ).withColumn(
        "commas",
        F.when(F.col("starts_open"), F.col("_t.in_commas")).otherwise(F.col("_t.out_commas")),
    )
    return t.drop(
        "_t", "_chunk", "_lcv", "_lodd", "_so_f", "_so_t", "_rs_f", "_rs_t", "_end_f", "_end_t", "_start", "_carry_rs"
    )


def _is_blank_line(line: Column) -> Column:
    return (line == "") | (line == "\r")


def csv_records(lines: DataFrame, file_key: str = "export_id", chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per record (header and blank lines excluded): file key,
    ``line_no`` where it starts, ``fields`` (unquoted commas + 1) and ``lines``."""
    s = line_states(lines, file_key, chunk_lines)
    s = s.withColumn("_blank", _is_blank_line(F.col("line")) & ~F.col("starts_open"))
    recs = s.groupBy(file_key, "record_start").agg(
        (F.sum("commas") + 1).cast("int").alias("fields"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == F.col("record_start"), F.col("_blank"))).alias("_blank"),
    )
    return recs.where((F.col("record_start") > 1) & ~F.col("_blank")).select(
        file_key, F.col("record_start").alias("line_no"), "fields", "lines"
    )


def record_texts(lines: DataFrame, file_key: str, chunk: Column | None = None) -> DataFrame:
    """The text of every record (header and blank lines excluded): file key and ``record``,
    its lines joined by \\n, without a \\r at the end.  One whose quote is never closed has
    the line break at the end of its file too."""
    s = line_states(lines, file_key, chunk=chunk).where((F.col("record_start") > 1) & (F.col("starts_open") | ~_is_blank_line(F.col("line"))))
    whole = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = F.array_join(whole["line"], "\n")
    record = F.when(F.max_by("ends_open", "line_no"), F.concat(joined, F.lit("\n"))).otherwise(F.rtrim(joined, F.lit("\r")))
    return s.groupBy(file_key, "record_start").agg(record.alias("record")).drop("record_start")


def malformed_records(
    lines: DataFrame, file_key: str = "export_id", expected_fields: int = 9, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Records whose field count is not ``expected_fields``, with their start line."""
    return csv_records(lines, file_key, chunk_lines).where(F.col("fields") != expected_fields).select(
        file_key, "line_no", "fields"
    )


def line_counts(lines: DataFrame, file_key: str = "export_id") -> DataFrame:
    """Physical lines per file."""
    return lines.groupBy(file_key).agg(F.count(F.lit(1)).alias("lines"))


def export_audit(
    lines: DataFrame, file_key: str = "export_id", expected_fields: int = 9, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Per file: lines, records, short and long records, and whether lines end in \\r.

    A file counts as \\r\\n when its first (header) line ends in \\r.
    """
    per_file = lines.groupBy(file_key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line").endswith("\r"))), F.lit(False)
        ).alias("crlf"),
    )
    recs = csv_records(lines, file_key, chunk_lines).groupBy(file_key).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("fields") < expected_fields).alias("short_records"),
        F.count_if(F.col("fields") > expected_fields).alias("long_records"),
    )
    return per_file.join(recs, file_key, "left").select(
        file_key,
        "lines",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("short_records", F.lit(0)).cast("bigint").alias("short_records"),
        F.coalesce("long_records", F.lit(0)).cast("bigint").alias("long_records"),
        "crlf",
    )
