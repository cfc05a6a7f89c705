"""Parallel, block-wise record parsing for CSV files with multiline quoted fields.

Spark's CSV source reads such a file in a single task, provides no line numbers and lets an unclosed quote
consume the rest of the file. A quote is special only at the start of a field and is literal elsewhere, so parsing
a line depends on whether it starts inside a quoted field. The first pass parses each block from both possible
start states. Chaining the resulting end states gives the second pass the actual start state of each block. Only
the few records that span a block or batch boundary are shuffled.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.scratch import checkpoint

# Fail on corrupt or missing files regardless of the session defaults, and preserve carriage returns.
LINE_SCAN_OPTIONS = {
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    "lineSep": "\n",
}
# Maximum number of blocks per load, since their start states are broadcast.
MAX_BLOCKS = 2_000_000

_BLOCK_END_STATES_SCHEMA = (
    "file_path string, block bigint, header string, ends array<array<bigint>>"
)
_FRAGMENTS_SCHEMA = "file_path string, record_no bigint, line_no bigint, record string, is_whole boolean, header_no bigint"


class Dialect(NamedTuple):
    """CSV dialect: whether spaces before a field, and thus before its opening quote, are skipped."""

    skips_spaces: bool

    def fields(self, record: Column) -> Column:
        """Split a record into its raw fields, keeping the quotes."""
        pattern = rf'\G{" *+" * self.skips_spaces}((?:"[^"]*+")*+[^,]*+),'
        return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(pattern), 1)

    def is_well_quoted(self, record: Column) -> Column:
        """Check that a record's quoting is valid. Text may follow a closing quote only in a single-line field."""
        field = (
            " *+" * self.skips_spaces
            + r'(?>(?:"[^"\n]*+")++[^,"\n]*+(?!")|(?:"[^"]*+")++ *+|(?!")[^,\n]*+)'
        )
        return ~record.contains('"') | record.rlike(rf"\A{field}(?:,{field})*+\z")

    def leaves_open(self, lines: pa.Array) -> list[np.ndarray]:
        """Return two masks of the lines that end inside a quoted field: if they start outside one, and if inside."""
        spaces = " *" * self.skips_spaces
        quoted = r'"(?:[^"]|"")*'
        field = rf'{spaces}(?:{quoted}"(?:[^,"][^,]*)?|[^,"{" " * self.skips_spaces}][^,]*)?'
        pattern = rf"\A(?:{field},)*{spaces}{quoted}\z"
        raw_lines = lines.cast(pa.binary())
        variants = raw_lines, pc.binary_join_element_wise(b'"', raw_lines, b"")
        return [
            np.asarray(pc.match_substring_regex(variant, pattern))
            for variant in variants
        ]


class _ParserState(NamedTuple):
    """State at a line boundary: the line and complete record counts so far, and whether a quoted field is open."""

    lines: int = 0
    records: int = 0
    is_open: bool = False


class _LineChunk:
    """Consecutive lines of a block that can be parsed from any start state."""

    def __init__(self, lines: pa.Array, dialect: Dialect):
        self.lines = lines
        self._from_outside, self._from_inside = dialect.leaves_open(lines)
        self._is_empty = np.asarray(pc.is_in(lines, pa.array(["", "\r"])))

    def follow(
        self, start_state: _ParserState
    ) -> tuple[np.ndarray, np.ndarray, _ParserState]:
        """Return a mask of the lines that belong to a record, a mask of those that end one, and the end state.

        Each line preserves, toggles or sets the quote state. The state after a line is therefore the last value
        set, flipped once for each toggling line since.
        """
        toggle_parity = np.cumsum(self._from_outside & ~self._from_inside) % 2 == 1
        line_numbers = np.arange(1, len(self.lines) + 1)
        last_set_index = np.maximum.accumulate(
            np.where(self._from_outside == self._from_inside, line_numbers, 0)
        )
        is_open = (
            np.append(start_state.is_open, self._from_outside ^ toggle_parity)[
                last_set_index
            ]
            ^ toggle_parity
        )
        ends_record = ~is_open & ~self._is_empty
        end_state = _ParserState(
            start_state.lines + len(ends_record),
            start_state.records + int(ends_record.sum()),
            bool(is_open[-1]),
        )
        return is_open | ends_record, ends_record, end_state


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each line of a batch or streaming read with :data:`LINE_SCAN_OPTIONS`."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def read_records(
    lines_df: DataFrame, dialect: Dialect
) -> tuple[DataFrame, dict[str, str]]:
    """Parse the output of :func:`with_file_metadata` into records, and map each distinct header to a file that has it.

    Each record has its ``file_path``, its 1-based ``record_no`` in that file, its starting ``line_no`` and the
    ``header_no`` of the file's header. Headers and empty lines are excluded. This runs eagerly: the parsed lines
    are checkpointed once, and malformed quoting raises an error.
    """
    start_states, headers = _compute_block_start_states(lines_df, dialect)
    start_states_bc = lines_df.sparkSession.sparkContext.broadcast(start_states)

    def parse_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_path, block), chunks in _group_lines_by_block(batches, dialect):
            *start_state, header_no = start_states_bc.value[file_path, block]
            state = _ParserState(*start_state)
            for _, chunk in chunks:
                fragments, state = _build_record_fragments(chunk, state)
                paths, header_nos = (
                    pa.repeat(value, len(fragments["record"]))
                    for value in (file_path, header_no)
                )
                yield pa.record_batch(
                    {"file_path": paths, **fragments, "header_no": header_nos}
                )

    fragments_df = checkpoint(lines_df.mapInArrow(parse_fragments, _FRAGMENTS_SCHEMA))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("line_no", "record")))[
        "record"
    ]
    merged_df = fragments_df.filter("NOT is_whole").groupBy(
        "file_path", "header_no", "record_no"
    )
    merged_df = merged_df.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_fragments, "\n").alias("record"),
    )
    record_without_cr = F.expr(
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    records_df = (
        fragments_df.filter("is_whole")
        .select(merged_df.columns)
        .union(merged_df)
        .withColumn("record", record_without_cr)
    )

    malformed_df = records_df.filter(~dialect.is_well_quoted(F.col("record")))
    first_malformed = malformed_df.agg(F.min(F.struct("file_path", "line_no"))).first()[
        0
    ]
    if first_malformed:
        raise ValueError(
            "{} has a misplaced or unclosed quote in line {}".format(*first_malformed)
        )
    return records_df.filter("record_no > 0"), headers


def _group_lines_by_block(
    batches: Iterator[pa.RecordBatch], dialect: Dialect
) -> itertools.groupby:
    """Group a task's lines by file and block. Relies on the task reading each block sequentially."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], _LineChunk]]:
        for batch in batches:
            paths, blocks = batch["file_path"], batch["block"]
            key_changed = pc.or_(
                pc.not_equal(paths[1:], paths[:-1]),
                pc.not_equal(blocks[1:], blocks[:-1]),
            )
            boundaries = [
                index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()
            ]
            for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
                yield (paths[start].as_py(), blocks[start].as_py()), _LineChunk(
                    batch["line"][start:end], dialect
                )

    return itertools.groupby(iter_chunks(), key=lambda item: item[0])


def _compute_block_start_states(
    lines_df: DataFrame, dialect: Dialect
) -> tuple[dict[tuple[str, int], tuple], dict[str, str]]:
    """Return each block's start state and header number, along with the distinct headers."""

    def compute_end_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file_path, block), chunks in _group_lines_by_block(batches, dialect):
            states, header = [
                _ParserState(is_open=False),
                _ParserState(is_open=True),
            ], ""
            for _, chunk in chunks:
                header = (
                    chunk.lines[0].as_py().removesuffix("\r")
                    if block == states[0].lines == 0
                    else header
                )
                states = [chunk.follow(state)[-1] for state in states]
            end_states = [list(map(int, state)) for state in states]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file_path": file_path,
                        "block": block,
                        "header": header,
                        "ends": end_states,
                    }
                ]
            )

    blocks = (
        lines_df.mapInArrow(compute_end_states, _BLOCK_END_STATES_SCHEMA)
        .orderBy("file_path", "block")
        .take(MAX_BLOCKS + 1)
    )
    if len(blocks) > MAX_BLOCKS:
        raise ValueError(
            f"These files have more than {MAX_BLOCKS} blocks; load them in several parts"
        )
    start_states, headers, header_nos = {}, {}, {}
    for file_path, (first_block, *other_blocks) in itertools.groupby(
        blocks, key=lambda block: block.file_path
    ):
        headers.setdefault(first_block.header, file_path)
        state, header_no = _ParserState(), header_nos.setdefault(
            first_block.header, len(header_nos)
        )
        for block in (first_block, *other_blocks):
            start_states[file_path, block.block] = (*state, header_no)
            n_lines, n_records, is_open = block.ends[state.is_open]
            state = _ParserState(
                state.lines + n_lines, state.records + n_records, bool(is_open)
            )
        if state.is_open:
            raise ValueError(f"{file_path} has a quote that is never closed")
    return start_states, headers


def _build_record_fragments(
    chunk: _LineChunk, start_state: _ParserState
) -> tuple[dict, _ParserState]:
    """Join a chunk's lines into records and return them with the end state. The first and last may be partial."""
    in_record, ends_record, end_state = chunk.follow(start_state)
    lines = chunk.lines.filter(in_record)
    ends_record = ends_record[in_record]
    offsets = np.union1d(np.flatnonzero(ends_record) + 1, [0, len(lines)])
    is_whole = ends_record[offsets[1:] - 1]
    is_whole[:1] &= not start_state.is_open
    fragments = {
        "record_no": start_state.records + np.arange(len(is_whole)),
        "line_no": start_state.lines + np.flatnonzero(in_record)[offsets[:-1]] + 1,
        "record": pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"),
        "is_whole": is_whole,
    }
    return fragments, end_state
