"""Explicit schemas for the warehouse tables and the intermediate files passed between jobs.

Types are never inferred: ids and product codes are strings whose leading zeros are significant.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelftag.labels import PREDS, SCORES, SHEET_FLAGS


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _text(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


def _vector_fields(name: str) -> list[StructField]:
    return _fields(ArrayType(DoubleType()), name)


IDENTITY_COLUMNS = ("id", "name", "storetype")
STORE_COLUMNS = (
    "id",
    "name",
    "appcode",
    "channeltype_new",
    "category1_new",
    "state",
    "city",
)
CANDIDATE_COLUMNS = ("id", "name", "appcode", "category1_new", "state", "city")
PRODUCT_COLUMNS = ("brand_name", "series_name", "sku_name", "sku_code", "drink_label")

LABELLED_PRODUCTS = StructType(_text(*STORE_COLUMNS, *PRODUCT_COLUMNS))
CANDIDATE_EXTRACT = StructType(
    _text(*CANDIDATE_COLUMNS, "predict_category", "drink_label")
)
REVIEW_SHEET = StructType(
    _fields(LongType(), "row_id")
    + _text(*IDENTITY_COLUMNS)
    + _fields(IntegerType(), *SHEET_FLAGS)
)
SCORING_INPUT = StructType(_text(*IDENTITY_COLUMNS))
SCORE_FILE = StructType(_text(*IDENTITY_COLUMNS) + _fields(DoubleType(), *SCORES))
TAGS = StructType(_text(*IDENTITY_COLUMNS) + _fields(IntegerType(), *PREDS))
DELIVERED_TAGS = StructType(
    TAGS.fields + _text("file_name") + _fields(LongType(), "line_no")
)

TABLES = {
    "store_skus": StructType(_text("store_id", "sku_code")),
    "sku_labels": StructType(_text(*PRODUCT_COLUMNS)),
    "stores": StructType(_text(*STORE_COLUMNS)),
    "candidate_stores": StructType(_text(*CANDIDATE_COLUMNS)),
    "store_categories": StructType(_text("store_id", "predict_category")),
    "reviewed_stores": REVIEW_SHEET,
    "model_scores": StructType(
        _text("id", "model", "name", "storetype") + _fields(DoubleType(), *SCORES)
    ),
    "tag_file_lines": StructType(
        _text("file_name") + _fields(LongType(), "line_no") + _text("line")
    ),
    "terms": StructType(_text("term", "kind", "category")),
    "word_vectors": StructType(_text("word") + _vector_fields("vector")),
    "token_vocab": StructType(
        _text("token") + _fields(LongType(), "token_id") + _vector_fields("embedding")
    ),
    "model_weights": StructType(
        _text("tensor") + _fields(IntegerType(), "row_no") + _vector_fields("vals")
    ),
}
