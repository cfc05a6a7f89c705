"""Helpers for building small test warehouses. All data is synthetic."""

import csv
import io
import math
import random
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftag.functions.tokens import SPECIAL_TOKENS, WINDOW_SIZE
from shelftag.labels import LABELS, N_LABELS
from shelftag.models.network import tensor_shapes
from shelftag.schemas import TABLES, TAGS

HEADER = ",".join(TAGS.names)

# Synthetic strings that exercise text-handling edge cases.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "  ",
        "NA",
        "null",
        "007",
        "#1",
        "\t茶",
        " 茶 ",
        "\N{IDEOGRAPHIC SPACE}",
        "😀",
        "𠮷野家",
    ],
    *[
        '"',
        '""',
        'a"b',
        '"茶",店',
        "a\\",
        '\\"',
        "两\n行",
        "回\r车",
        "a\r\nb",
        "café 7-11",
        "ｚ",
    ],
    *[
        "a(b(c)d)e",
        "茶(一\n店)铺",
        "茶（人民路店）",
        "茶(未完",
        "茶丨咖啡",
        "AxBxC",
        "AXB",
        "茶x咖X啡",
        "北京",
        "()",
    ],
    "北京便利店好运超市" * 130,
]
WORDS = [
    "北京",
    "便利",
    "便利店",
    "好运",
    "超市",
    "咖啡",
    "茶",
    "店",
    "大卖场",
    "KFC",
    "24h",
    "水果",
]
STORE_TYPES = [
    "超市",
    "超市 ",
    "便利店",
    "仓储大卖场",
    "ktv",
    "KTV",
    " ",
    "",
    None,
    "非常长的一种商店类型名称啊",
]
APPCODES = [
    "高德,腾讯",
    "other,百度地图",
    "高德,",
    "高德",
    "other,misc",
    "高德，腾讯",
    "",
    None,
]
FLAG_TEXTS = [
    "1.0",
    "0.9",
    "-1",
    "2",
    "",
    "nan",
    "yes",
    "1e0",
    " 1 ",
    "+1",
    ".5",
    "2147483648",
    "1.",
    "-",
]


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_warehouse(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all tables as Parquet, leaving unspecified ones empty. Return the source path for jobs."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(source: str, table_name: str) -> list[tuple]:
    """Read a warehouse table as tuples in schema column order."""
    table = pq.read_table(
        f"{source}/{table_name}.parquet", columns=TABLES[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def copy_with_transforms(
    source: str, output_dir: Path, **transforms: Callable[[list[tuple]], list[tuple]]
) -> str:
    """Copy a warehouse, applying each transform to the rows of the table it is keyed by."""
    return write_warehouse(
        output_dir,
        {
            name: transforms.get(name, list)(read_table_rows(source, name))
            for name in TABLES
        },
    )


def copy_with_shuffled_rows(source: str, output_dir: Path) -> str:
    """Copy a warehouse, shuffling each table's rows and splitting them across three files."""
    for name, schema in TABLES.items():
        rows = read_table_rows(source, name)
        random.Random(1).shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _to_arrow_table(schema, rows[part::3]),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def deliver(output_dir: Path, file_name: str, *lines: str) -> str:
    """Write a tags CSV file with a header and return its path."""
    (output_dir / file_name).write_text(
        "".join(f"{line}\n" for line in (HEADER, *lines)), "utf-8"
    )
    return str(output_dir / file_name)


def read_reviewed_labels(
    source: str, *, with_text: bool = True
) -> dict[int, np.ndarray]:
    """Return the nine ground-truth labels by row ID. By default, skip rows missing a name or store type."""
    return {
        row_id: np.array([flag == 1 for flag in flags])
        for row_id, _, name, storetype, *flags in read_table_rows(
            source, "reviewed_stores"
        )
        if not with_text or (name and storetype)
    }


def make_model_tables(embedding_size: int = 4) -> dict[str, list[tuple]]:
    """Build the vocabulary and weight tables for a randomly initialized classifier."""
    rng = np.random.default_rng(0)
    tokens = [*SPECIAL_TOKENS, *sorted(set("".join(WORDS))), "😀", "\n"]
    vocabulary = [
        (token, 3 * index + 5, rng.normal(size=embedding_size).tolist())
        for index, token in enumerate(tokens)
    ]
    weights = [
        (name, row_no, (np.abs(row) if name == "norm_var" else row).tolist())
        for name, shape in tensor_shapes(WINDOW_SIZE * embedding_size, True, 9).items()
        for row_no, row in enumerate(rng.normal(size=shape) / 5)
    ]
    return {"token_vocab": vocabulary[::-1], "model_weights": weights[::-1]}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, blanks, duplicate rows, duplicate keys and edge-case text."""
    rng = random.Random(7)
    choice = rng.choice
    ids = [f"{number:03d}" for number in range(60)] + ["7", "007 ", ""]
    codes = [f"{number:02d}" for number in range(40)] + ["", None]
    label_values = [label.value for label in LABELS] + ["", None, "啤酒", "碳酸饮料 "]

    def make_name() -> str | None:
        return (
            choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.4
            else "".join(rng.choices(WORDS, k=choice([1, 2, 4])))
        )

    def make_score() -> float | None:
        return (
            choice([None, math.nan, 0.0, 0.5, 1.0])
            if rng.random() < 0.3
            else round(rng.random(), 2)
        )

    def make_rows_with_duplicates(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_tag_line() -> str:
        texts = [
            choice(ids),
            (make_name() or "").replace("\n", "").replace("\r", ""),
            choice(STORE_TYPES) or "",
        ]
        flags = [
            choice(FLAG_TEXTS) if rng.random() < 0.1 else choice("01")
            for _ in range(choice([7, 9, 9, 10]))
        ]
        return choice([",", ",", ",  "]).join(
            _format_csv_field(text, rng.random() < 0.1) for text in texts + flags
        )

    def make_flags() -> list[int | None]:
        return rng.choices([0, 1, None, 11], [5, 4, 1, 1], k=N_LABELS - 1) + [0]

    keep_terms = [
        "北京",
        " 便利\t",
        "便利店",
        "便利店",
        "超市",
        "利店好",
        "7-11",
        "",
        None,
    ]
    stop_words = ["北京\r", "店", "KFC", "kfc", "\N{IDEOGRAPHIC SPACE}", "a b"]
    keywords = [("超市 ", "超市"), ("超市", "卖场"), ("茶", ""), ("便利", "小店")]
    terms = [(term, "keep", None) for term in keep_terms] + [
        (term, "stop", None) for term in stop_words
    ]
    terms += [(term, "keyword", category) for term, category in keywords]
    vectors = [
        (word, [rng.gauss(0, 3) for _ in range(32)])
        for word in ["北京", "超市", "茶", "好", "无关"]
    ]
    vectors += [
        ("店", [0.0] * 32),
        ("运", vectors[0][1]),
        ("KFC", [2 * component for component in vectors[0][1]]),
    ]
    locations = ["北京", "北京市", "", None]
    return {
        "store_skus": make_rows_with_duplicates(
            500,
            lambda: (choice([*ids, None, "001", "001"]), choice([*codes, "x", "y"])),
        ),
        "sku_labels": make_rows_with_duplicates(
            60,
            lambda: (
                choice(EDGE_CASE_TEXTS),
                "",
                choice(["茶", "", None]),
                choice(codes),
                choice(label_values),
            ),
        ),
        "stores": make_rows_with_duplicates(
            200,
            lambda: (
                choice(ids),
                make_name(),
                choice(APPCODES),
                choice(locations),
                choice(STORE_TYPES),
                "",
                choice(locations),
            ),
        ),
        "candidate_stores": make_rows_with_duplicates(
            200,
            lambda: (
                choice(ids),
                make_name(),
                choice(APPCODES),
                choice(STORE_TYPES),
                choice(locations),
                choice(locations),
            ),
        )
        + [("900", text, APPCODES[0], "超市", None, None) for text in EDGE_CASE_TEXTS],
        "store_categories": make_rows_with_duplicates(
            60, lambda: (choice([*ids, None]), choice(STORE_TYPES))
        ),
        "reviewed_stores": [
            (
                row_id,
                choice([*ids[:45], None, ""]),
                make_name(),
                choice(STORE_TYPES),
                *make_flags(),
            )
            for row_id in [*rng.sample(range(-50, 500), 156), 2**62, 2**62 + 1]
        ],
        "model_scores": make_rows_with_duplicates(
            300,
            lambda: (
                choice(ids),
                choice(["proto", "sim", "textcnn"]),
                make_name(),
                choice(STORE_TYPES),
            )
            + (
                *[make_score() for _ in range(N_LABELS - 2)],
                0.3,
                choice([None, math.nan]),
            ),
        ),
        "tag_file_lines": [
            (file_name, line_no, line)
            for file_name in ["tags_2.csv", "tags 1+.csv", "标签.csv"]
            for line_no, line in enumerate(
                [HEADER, *[make_tag_line() for _ in range(60)], HEADER, " "], start=1
            )
        ],
        "terms": terms,
        "word_vectors": vectors,
        **make_model_tables(),
    }


def _format_csv_field(text: str, always_quote: bool) -> str:
    if not text:
        return '""' if always_quote else ""
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if always_quote else csv.QUOTE_MINIMAL
    ).writerow([text])
    return buffer.getvalue().removesuffix("\r\n")


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
