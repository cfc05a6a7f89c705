"""The nine drink labels and the column names derived from them."""

from typing import NamedTuple


class Label(NamedTuple):
    """A drink category: its key, its value in ``sku_labels`` and its flag column in the sheet."""

    key: str
    value: str
    sheet_flag: str


# The drink categories, in the order used by every label vector, bitmask and model tensor.
LABELS = (
    Label("plant", "植物饮料", "plant_clean"),
    Label("juice", "果蔬汁类及其饮料", "fruit_vegetable_clean"),
    Label("protein", "蛋白饮料", "protein_clean"),
    Label("flavored", "风味饮料", "flavored_clean"),
    Label("tea", "茶（类）饮料", "tea_clean"),
    Label("carbonated", "碳酸饮料", "carbonated_clean"),
    Label("coffee", "咖啡（类）饮料", "coffee_clean"),
    Label("water", "包装饮用水", "water_clean"),
    Label("special", "特殊用途饮料", "special_uses_clean"),
)

N_LABELS = len(LABELS)
KEYS = tuple(label.key for label in LABELS)
SHEET_FLAGS = tuple(label.sheet_flag for label in LABELS)


def label_columns(prefix: str) -> tuple[str, ...]:
    """Return the nine per-label column names, ``<prefix>_plant`` to ``<prefix>_special``."""
    return tuple(f"{prefix}_{key}" for key in KEYS)


SCORES = label_columns("score")
PREDS = label_columns("pred")
