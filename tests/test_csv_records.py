"""Test quoting across lines and blocks against Python's CSV reader, and validation of input files.

The malformed lines and invalid files are synthetic test data.
"""

import csv
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftag.plans import voting
from shelftag.schemas import SCORE_FILE
from shelftag.sources.csv_files import read_csv, read_csv_in_blocks, write_csv
from shelftag.sources.csv_records import Dialect, _ParserState, _LineChunk
from tests.comparison import assert_same_rows
from tests.warehouses import EDGE_CASE_TEXTS, deliver, create_df

ZERO_FLAGS_CSV = ",0" * 9


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text('", a', max_size=7), min_size=1, max_size=12),
    st.integers(1, 5),
    st.booleans(),
)
def test_record_boundaries_match_sequential_reader(
    lines, chunk_size, skip_initial_space
):
    reader = csv.reader(
        (f"{line}\n" for line in [*lines, "end"]), skipinitialspace=skip_initial_space
    )
    expected = [reader.line_num for fields in reader if fields][:-1]
    state, end_flags = _ParserState(), []
    for chunk in itertools.batched(lines, chunk_size):
        _, chunk_end_flags, state = _LineChunk(
            pa.array(chunk), Dialect(skip_initial_space)
        ).follow(state)
        end_flags.extend(chunk_end_flags)
    assert [
        i for i, is_end in enumerate(end_flags, 1) if is_end
    ] == expected and state.records == len(expected)


def test_single_score_file_is_split_across_partitions(spark, tmp_path, configure):
    rows = [
        (f"{i:04}", f'{i}" tall,\nwide ', "NA", *[i / 7_000] * 9) for i in range(2_000)
    ]
    with open(tmp_path / "proto.csv", "w", newline="") as file:
        csv.writer(file).writerows([SCORE_FILE.names, *rows])
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    scores_df = voting.load_score_files(spark, {"proto": file.name})
    assert_same_rows(scores_df.drop("model").collect(), rows)
    assert (
        scores_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(rows) / 5
    )


def test_arbitrary_text_round_trips_when_file_spans_partitions(
    spark, tmp_path, configure
):
    rng, alphabet = random.Random(0), '",\\\n\r \t#a茶😀\0\N{BOM}\N{LINE SEPARATOR}'
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)
    ]
    rows = [(text, rng.random(), [text, ""], rng.choice(texts)) for text in texts] + [
        (None,) * 4
    ]
    input_df = create_df(spark, "a string, b double, c array<string>, d string", rows)
    write_csv(input_df.coalesce(1), str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    result_df = read_csv(spark, str(tmp_path), input_df.schema)
    assert_same_rows(result_df.collect(), rows)
    assert result_df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize(
    "content, message",
    [
        ("", "lacks"),
        ("a,c\n1,2\n", "lacks"),
        ('a,b\n1,"2\n', "never closed"),
        ("a,b\n1,2\n1,2,3\n", "in line 3"),
    ],
)
def test_block_reader_rejects_malformed_file(spark, tmp_path, content, message):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        read_csv_in_blocks(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()
