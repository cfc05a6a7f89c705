"""Records packed into few rows, for code that runs inside tasks.

A *parcel* is a row with all records that one ``source`` has for one ``target``, each column as packed values. A *crate*
is a row with several parcels end to end, which share their source or their target. Its ``manifest`` lists, for each
parcel, the end that they do not share and the bytes that it has in every column. A parcel's manifest is null.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftag.llm.arrays import sizes_to_offsets, run_offsets
from shelftag.llm.texts import Texts

_MANIFEST_DTYPE = np.dtype(np.uint32)


def message_schema(*columns: str) -> str:
    """The schema of parcels and crates with these packed columns."""
    return ", ".join(
        [
            "target bigint",
            "source bigint",
            *(f"{name} binary" for name in ("manifest", *columns)),
        ]
    )


def pack(source: int, targets: np.ndarray, **columns: np.ndarray | Texts) -> pa.Table:
    """Records as parcels, one for each target that occurs."""
    order = (
        np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    )
    runs = run_offsets(targets[order])
    parcels = {
        "target": targets[order[runs[:-1]]].astype(np.int64),
        "source": np.full(len(runs) - 1, source),
        "manifest": pa.nulls(len(runs) - 1, pa.binary()),
    }
    for name, column in columns.items():
        if isinstance(column, Texts):
            ordered = Texts.of(column.to_arrow().take(order))
            parcels[name] = Texts(ordered.data, ordered.offsets[runs]).to_arrow()
        else:
            parcels[name] = Texts(
                column[order].view(np.uint8), runs * column.itemsize
            ).to_arrow()
    return pa.table(parcels)


def unpack_column(parcels: pa.Table, column: str, dtype: type) -> np.ndarray:
    """One column of all records in the parcels or crates."""
    return Texts.of(parcels[column]).data.view(dtype)


def record_sources(delivered: pa.Table, column: str, dtype: type) -> np.ndarray:
    """The source of each record that :func:`unpack` returns, from whatever has reached its target."""
    parcels = (
        unbundle_messages(delivered, "source")
        if delivered["manifest"].null_count < delivered.num_rows
        else delivered
    )
    sizes = pc.binary_length(parcels[column]).to_numpy() // np.dtype(dtype).itemsize
    return np.repeat(parcels["source"].to_numpy(), sizes)


def bundle_messages(
    source: int, targets: np.ndarray, parcels: pa.Table, listed: str
) -> pa.Table:
    """Parcels as crates, one for each of ``targets`` that occurs. The manifests keep the parcels' end ``listed``."""
    contents = {name: Texts.of(parcels[name]) for name in _packed_columns(parcels)}
    entries = np.column_stack(
        [parcels[listed].to_numpy(), *(some.sizes for some in contents.values())]
    ).astype(_MANIFEST_DTYPE)
    lines = Texts(
        entries.ravel().view(np.uint8),
        np.arange(len(entries) + 1) * entries.shape[1] * _MANIFEST_DTYPE.itemsize,
    )
    return pack(source, targets, manifest=lines, **contents)


def unbundle_messages(crates: pa.Table, listed: str) -> pa.Table:
    """The parcels in the crates: their packed columns, and the end ``listed`` that :func:`crate` has kept."""
    names = _packed_columns(crates)
    ends, *sizes = (
        unpack_column(crates, "manifest", _MANIFEST_DTYPE)
        .reshape(-1, 1 + len(names))
        .T.astype(np.int64)
    )
    contents = (
        Texts(unpack_column(crates, name, np.uint8), sizes_to_offsets(some))
        for name, some in zip(names, sizes)
    )
    return pa.table([ends, *(some.to_arrow() for some in contents)], [listed, *names])


def messages_per_bundle(crates: pa.Table) -> np.ndarray:
    """How many of the parcels that :func:`uncrate` returns come from each crate."""
    return pc.binary_length(crates["manifest"]).to_numpy() // (
        (1 + len(_packed_columns(crates))) * _MANIFEST_DTYPE.itemsize
    )


def _packed_columns(parcels: pa.Table) -> list[str]:
    kinds = pa.binary(), pa.large_binary()
    return [
        field.name
        for field in parcels.schema
        if field.type in kinds and field.name != "manifest"
    ]
