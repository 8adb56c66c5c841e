"""Parallel parsing of CSV files of any size whose quoted fields contain separators, quotes and line breaks.

A task cannot know whether its file block starts inside quotes, so it speculatively parses from both initial states
and joins lines wherever both agree that the line break is quoted. One summary row per block then resolves the actual
state, and only the remaining record fragments at block boundaries are shuffled for reassembly.

Quoting follows Python's ``csv``: a quote opens a field only at its start, and is escaped by doubling inside it.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.clock import parse_time
from coilyard.functions.records import evaluate_once
from coilyard.operators.partitioning import join_lookup, join_materialised_lookup
from coilyard.sources import exports
from coilyard.spec import CsvFormat
from coilyard.workspace import checkpoint, materialize

UNCLOSED_QUOTE = "unclosed_quote"

# A multiline record larger than this is treated as having an unclosed quote.
MAX_RECORD_BYTES = 16 * 2**20

# A fragment holds whole lines, numbered from 0 per block. Suffix _0 assumes the block starts outside quotes, _1 inside.
_FRAGMENT_SCHEMA = """file string, block_start long, first_line long, next_line long, line string,
    opener_0 long, ends_inside_0 boolean, opener_1 long, ends_inside_1 boolean"""

# Sentinel opener value for a fragment whose record started in an earlier block.
_OPENED_IN_EARLIER_BLOCK = -1

_BLOCK = ["file", "block_start"]
_RECORD = ["file", "line_no"]


def parse_records(
    lines: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    csv_format: CsvFormat = CsvFormat(),
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Parse the unmodified output of ``exports.read_lines`` into one row per non-empty record, skipping headers.

    Each row has its ``file``, that file's ``labels``, its 1-based starting ``line_no``, a ``status`` and the raw record
    as ``line``. ``ts`` and the requested columns are populated only where the status is ``ok``; empty fields and
    missing columns are null. Each line of a record with an unclosed quote becomes a separate row, so no data is lost
    and no task has to hold the rest of the file in memory.
    """
    if len(csv_format.separator) != 1 or csv_format.separator in '"\r\n':
        raise ValueError(f"{csv_format.separator!r} cannot separate quoted fields")
    separator = rf"\x{{{ord(csv_format.separator):x}}}"
    records = assemble_records(lines, separator).withColumn(
        "line", exports.without_return("line")
    )
    field_pattern = rf'{separator}((?:"(?:[^"]++|"")*+"?)?+[^{separator}]*+)'
    fields = F.regexp_extract_all(
        F.concat(F.lit(csv_format.separator), "line"), F.lit(field_pattern)
    )

    headers = records.filter("line_no = 1").select(
        "file", evaluate_once(F.transform(fields, _unquote_column)).alias("titles")
    )
    field_positions = headers.select(
        "file",
        *labels,
        *exports.field_places(
            F.col("titles"), numeric_cols, categorical_cols, csv_format
        ),
    )
    data_rows = records.filter("NOT is_closed OR line_no > 1 AND line != ''")
    dtypes = ["string"] * (1 + len(categorical_cols)) + ["double"] * len(numeric_cols)
    number_parser = partial(
        _parse_numbers,
        exports.number_pattern(csv_format.decimal, exponents=True),
        csv_format.decimal,
    )
    parsers = [
        number_parser if dtype == "double" else _empty_to_null for dtype in dtypes
    ]

    def extract_fields(texts: pa.Array, field_indices: pa.Array) -> pa.Array:
        return _extract_fields(
            csv_format.separator, separator, parsers, texts, field_indices
        )

    extract_udf = F.arrow_udf(
        extract_fields,
        ", ".join(["width int", *(f"_{i} {dtype}" for i, dtype in enumerate(dtypes))]),
    )
    extracted_fields = extract_udf(
        F.when(F.col("is_closed"), F.col("line")).otherwise(""), "_places"
    )
    fields_df = join_lookup(data_rows, field_positions, ["file"]).withColumn(
        "_fields", evaluate_once(extracted_fields)
    )
    is_complete = F.expr("is_closed AND _fields.width = _width")
    is_valid = F.col("ts").isNotNull()
    error_status = (
        F.when(is_complete, exports.BAD_DATE)
        .when(F.col("is_closed"), exports.BAD_FIELDS)
        .otherwise(UNCLOSED_QUOTE)
    )
    parsed_df = fields_df.withColumn(
        "ts",
        evaluate_once(
            F.when(is_complete, parse_time(F.col("_fields._0"), csv_format.date_format))
        ),
    )
    return parsed_df.select(
        *field_positions.columns[: 1 + len(labels)],
        "line_no",
        F.when(is_valid, exports.OK).otherwise(error_status).alias("status"),
        "line",
        "ts",
        *(
            F.when(is_valid, F.col(f"_fields._{i}")).alias(name)
            for i, name in enumerate([*categorical_cols, *numeric_cols], 1)
        ),
    )


def _extract_fields(
    delimiter: str,
    separator: str,
    parsers: list[Callable],
    texts: pa.Array,
    field_indices: pa.Array,
) -> pa.Array:
    """Return each record's field count and its parsed values at ``field_indices``. All quotes must be closed.

    ``separator`` is the regex that matches the literal ``delimiter``.
    """
    token_lists = pc.split_pattern(texts, delimiter)
    tokens = token_lists.flatten()
    # A token between separators changes the quote state just as a line does. Tokens without quotes leave it unchanged.
    has_quotes = np.array(pc.match_substring(tokens, '"'))
    transitions = np.repeat([[False], [True]], len(tokens), axis=1)
    transitions[:, has_quotes] = _compute_quote_transitions(
        tokens.filter(has_quotes), separator
    )
    field_offsets = np.flatnonzero(
        ~_compute_quote_states(*transitions, begins_inside=False)
    )
    fields = pc.binary_join(
        pa.ListArray.from_arrays(field_offsets, tokens),
        pa.scalar(delimiter, tokens.type),
    )
    record_offsets = np.searchsorted(field_offsets, token_lists.offsets)
    columns = {"width": np.diff(record_offsets).astype(np.int32)}
    for i, (parse, indices) in enumerate(
        zip(parsers, np.reshape(field_indices.flatten(), (len(texts), len(parsers))).T)
    ):
        is_missing = (indices < 0) | (indices >= columns["width"])
        columns[f"_{i}"] = parse(
            _unquote_array(
                fields.take(pa.array(record_offsets[:-1] + indices, mask=is_missing))
            )
        )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _unquote_array(fields: pa.Array) -> pa.Array:
    """Unquote an Arrow array of fields, using the same rules as ``_unquote_column``."""
    is_quoted = pc.starts_with(fields, '"').fill_null(False)
    inner, suffix = pc.extract_regex(
        fields.filter(is_quoted), r'(?s)\A"(?P<a>(?:[^"]|"")*)"?(?P<b>.*)'
    ).flatten()
    unquoted = pc.binary_join_element_wise(
        pc.replace_substring(inner, '""', '"'), suffix, pa.scalar("", fields.type)
    )
    return (
        pc.replace_with_mask(fields, is_quoted, unquoted) if len(unquoted) else fields
    )


def _empty_to_null(texts: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(texts, ""), None, texts)


def _parse_numbers(pattern: str, decimal: str, texts: pa.Array) -> pa.Array:
    """Parse an Arrow array like ``exports.parse_number``, returning null for non-finite values."""
    valid_texts = pc.if_else(pc.match_substring_regex(texts, pattern), texts, None)
    numbers = pc.ascii_trim(
        pc.replace_substring(valid_texts, decimal or ".", "."), " "
    ).cast(pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, None)


def _unquote_column(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    inner, suffix = (
        F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def assemble_records(lines: DataFrame, separator: str) -> DataFrame:
    """Assemble lines into records with ``file``, ``line_no``, ``line`` and ``is_closed``. ``separator`` is a regex."""
    utf8_lines = lines.withColumn("line", F.make_valid_utf8("line"))
    fragments = materialize(
        utf8_lines.mapInArrow(partial(_join_lines, separator), _FRAGMENT_SCHEMA)
    )

    def select_by_quote_state(name: str) -> Column:
        return F.when(F.col("begins_inside"), F.col(f"{name}_1")).otherwise(
            F.col(f"{name}_0")
        )

    record_start = select_by_quote_state("opener")
    resolved_df = join_materialised_lookup(
        fragments, checkpoint(_resolve_block_states(fragments)), _BLOCK
    ).select(
        "file",
        F.when(record_start == _OPENED_IN_EARLIER_BLOCK, F.col("open_since"))
        .otherwise(F.col("first_no") + record_start)
        .alias("line_no"),
        (F.col("first_no") + F.col("first_line")).alias("piece_no"),
        "line",
        (~select_by_quote_state("ends_inside")).alias("closes"),
    )
    size_bytes = F.octet_length("line").cast("long") + 1
    passes_size_check = (size_bytes <= MAX_RECORD_BYTES) | ~F.col("line").contains("\n")
    is_complete = (
        (F.col("line_no") == F.col("piece_no")) & F.col("closes") & passes_size_check
    )

    incomplete_df = checkpoint(resolved_df.filter(~is_complete))
    is_closed = (F.bool_or("closes") & (F.sum(size_bytes) <= MAX_RECORD_BYTES)).alias(
        "is_closed"
    )
    incomplete_df = join_lookup(
        incomplete_df, incomplete_df.groupBy(_RECORD).agg(is_closed), _RECORD
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece_no", "line")))["line"], "\n"
    )
    reassembled_df = incomplete_df.filter("is_closed").groupBy(_RECORD).agg(record_text)
    unclosed_df = incomplete_df.filter("NOT is_closed").select(
        "file", "piece_no", F.posexplode(F.split("line", "\n"))
    )
    closed_df = (
        resolved_df.filter(is_complete)
        .select(*_RECORD, "line")
        .union(reassembled_df)
        .withColumn("is_closed", F.lit(True))
    )
    return closed_df.union(
        unclosed_df.selectExpr("file", "piece_no + pos", "col", "false")
    )


def _resolve_block_states(fragments: DataFrame) -> DataFrame:
    """Return each block's first line number, initial quote state and the start line of any record still open.

    A block that ends in the same state from both initial states resets the state. One that ends inside quotes only if
    it started outside toggles it, so a block's initial state follows from the parity of toggles since the last reset.
    """
    blocks = fragments.groupBy(_BLOCK).agg(
        F.max("next_line").alias("n_lines"),
        *(
            F.max(f"opener_{initial_state}").alias(f"opener_{initial_state}")
            for initial_state in (0, 1)
        ),
        *(
            F.max_by(f"ends_inside_{initial_state}", "next_line").alias(
                f"ends_inside_{initial_state}"
            )
            for initial_state in (0, 1)
        ),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = blocks.withColumns(
        {
            "first_no": 1
            + F.coalesce(F.sum("n_lines").over(preceding_window), F.lit(0)),
            "turns": F.count_if("ends_inside_0").over(preceding_window),
        }
    )
    toggles_at_reset = F.max(
        F.when(F.col("ends_inside_0") == F.col("ends_inside_1"), F.col("turns"))
    ).over(preceding_window)
    resolved_df = cumulative_df.withColumn(
        "begins_inside",
        (F.col("turns") - F.coalesce(toggles_at_reset, F.lit(0))) % 2 == 1,
    )
    record_start = F.when(F.col("begins_inside"), F.col("opener_1")).otherwise(
        F.col("opener_0")
    )
    open_since = F.max(
        F.when(
            record_start != _OPENED_IN_EARLIER_BLOCK, F.col("first_no") + record_start
        )
    ).over(preceding_window)
    return resolved_df.select(
        *_BLOCK, "first_no", "begins_inside", open_since.alias("open_since")
    )


def _compute_quote_transitions(
    lines: pa.Array, separator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the lines that end inside quotes: one when starting outside quotes, one when inside."""
    quoted = '(?:[^"]|"")*'
    unquoted = f'(?:[^"{separator}][^{separator}]*)?{separator}'
    unclosed = f'(?:(?:"{quoted}")?{unquoted})*"{quoted}'
    patterns = rf"\A{unclosed}\z", rf'\A{quoted}(?:"{unquoted}{unclosed})?\z'
    return tuple(
        np.array(pc.match_substring_regex(lines, pattern)) for pattern in patterns
    )


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, begins_inside: bool
) -> np.ndarray:
    """Return the in-quotes state before each line and after the last, using the same parity rule as for blocks."""
    toggles = np.append(begins_inside, from_outside)
    resets = np.append(True, from_outside == from_inside)
    toggle_counts = toggles.cumsum()
    return (
        toggle_counts - np.maximum.accumulate((toggle_counts - toggles) * resets)
    ) % 2 == 1


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = sum(
            np.array(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in _BLOCK
        )
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [0, *(1 + np.flatnonzero(key_changes)), len(batch)]
            )
        )


def _join_lines(
    separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join lines, given in file order, into fragments. A fragment's ``opener`` is the line where its record starts."""
    for _, block_batches in groupby(
        _split_batches_by_block(batches),
        lambda batch: [batch[key][0].as_py() for key in _BLOCK],
    ):
        n_lines, parser_states = 0, [
            (False, _OPENED_IN_EARLIER_BLOCK),
            (True, _OPENED_IN_EARLIER_BLOCK),
        ]
        for batch in block_batches:
            transitions, line_numbers = _compute_quote_transitions(
                batch["line"], separator
            ), n_lines + np.arange(len(batch) + 1)
            in_quotes = [
                _compute_quote_states(*transitions, begins_inside)
                for begins_inside, _ in parser_states
            ]
            offsets = np.array(
                [
                    0,
                    *(1 + np.flatnonzero(~(in_quotes[0] & in_quotes[1])[1:-1])),
                    len(batch),
                ]
            )
            line_break = pa.scalar("\n", batch["line"].type)
            columns = {key: batch[key].take(offsets[:-1]) for key in _BLOCK}
            columns |= {
                "first_line": line_numbers[offsets[:-1]],
                "next_line": line_numbers[offsets[1:]],
            }
            columns["line"] = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), line_break
            )
            for initial_state, states in enumerate(in_quotes):
                record_starts = np.maximum.accumulate(
                    np.where(states, parser_states[initial_state][1], line_numbers)[:-1]
                )
                columns |= {
                    f"opener_{initial_state}": record_starts[offsets[:-1]],
                    f"ends_inside_{initial_state}": states[offsets[1:]],
                }
                parser_states[initial_state] = states[-1], record_starts[-1]
            n_lines = line_numbers[-1]
            yield pa.record_batch(columns)
