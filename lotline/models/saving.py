"""Fitted models as a JSON description and one file of raw arrays. Loading runs no code that comes from the files."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from lotline.models.base import AnyModel, Model, TableModel
from lotline.models.binning import Bins
from lotline.models.labels import LabelRange
from lotline.models.scaling import Scaling
from lotline.models.trees import Tree
from lotline.sources.store import read_bytes, read_json, write_bytes, write_json

# What models may consist of, beside other models, arrays and plain values.
_COMPONENT_TYPES = (Bins, LabelRange, Scaling, Tree)


def save_models(
    spark: SparkSession, folder: str, models: Mapping[str, AnyModel]
) -> None:
    """Write named models into a folder that has none yet."""
    arrays = bytearray()
    write_json(spark, f"{folder}/models.json", _serialize_value(dict(models), arrays))
    write_bytes(spark, f"{folder}/arrays.zlib", zlib.compress(arrays, level=1))


def load_models(spark: SparkSession, folder: str) -> dict[str, AnyModel]:
    """Read back what ``save_models`` wrote."""
    arrays = zlib.decompress(read_bytes(spark, f"{folder}/arrays.zlib"))
    known = {
        kind.__name__: kind
        for kind in (
            *_COMPONENT_TYPES,
            *_iter_subclasses(Model),
            *_iter_subclasses(TableModel),
        )
    }

    def restored(value: Any) -> Any:
        match value:
            case {"type": str(name), "fields": dict(parts)}:
                return known[name](
                    **{field: restored(part) for field, part in parts.items()}
                )
            case {"dtype": str(dtype), "shape": list(shape), "offset": int(offset)}:
                return (
                    np.frombuffer(arrays, dtype, int(np.prod(shape)), offset)
                    .reshape(shape)
                    .copy()
                )
            case {"items": list(items)}:
                return {key: restored(item) for key, item in items}
            case list():
                return [restored(item) for item in value]
        return value

    return restored(read_json(spark, f"{folder}/models.json"))


def _serialize_value(value: Any, arrays: bytearray) -> Any:
    """A value as JSON. The bytes of its arrays are appended to ``arrays``."""
    if is_dataclass(value) or isinstance(value, _COMPONENT_TYPES):
        names = (
            [field.name for field in fields(value)]
            if is_dataclass(value)
            else value._fields
        )
        parts = {name: _serialize_value(getattr(value, name), arrays) for name in names}
        return {"type": type(value).__name__, "fields": parts}
    if isinstance(value, np.ndarray):
        arrays.extend(value.tobytes())
        return {
            "dtype": value.dtype.str,
            "shape": value.shape,
            "offset": len(arrays) - value.nbytes,
        }
    if isinstance(value, Mapping):
        return {
            "items": [
                [key, _serialize_value(item, arrays)] for key, item in value.items()
            ]
        }
    if isinstance(value, list | tuple):
        return [_serialize_value(item, arrays) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _iter_subclasses(kind: type) -> Iterator[type]:
    for child in kind.__subclasses__():
        yield child
        yield from _iter_subclasses(child)
