"""Model persistence, so a model trained once can later score unlabelled corpora.

Each model is a zip archive of its numpy arrays, with other values stored as JSON. Nothing is
pickled, so loading a model does not execute code from the file.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_type_hints
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from crossfoot.sources.files import Folder

Model = TypeVar("Model")


class ModelStore:
    """A directory on the cluster file system that stores at most one model per class.

    Supports `LanguageModel`, `QualityClassifier`, `QualityRules` and `ToxicityModel`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def save(self, model: Any) -> None:
        """Save a complete model. Raises `FileExistsError` if one of its class is already stored."""
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            _write(archive, "model", model)
        self._folder.publish_bytes(_file_name(type(model)), buffer.getvalue())

    def load(self, model_class: type[Model]) -> Model:
        """Load the stored model of the given class."""
        with ZipFile(
            io.BytesIO(self._folder.read_bytes(_file_name(model_class)))
        ) as archive:
            return _read(archive, "model", model_class)

    def load_or_fit(self, model_class: type[Model], fit: Callable[[], Model]) -> Model:
        """Load the model of the given class, first saving the result of `fit` if none exists."""
        if not self._folder.has(_file_name(model_class)):
            self.save(fit())
        return self.load(model_class)


def _file_name(model_class: type) -> str:
    return f"{model_class.__name__}.zip"


def _write(archive: ZipFile, name: str, value: Any) -> None:
    if is_dataclass(value):
        for field in fields(value):
            _write(archive, f"{name}/{field.name}", getattr(value, field.name))
    elif isinstance(value, np.ndarray):
        with archive.open(f"{name}.npy", "w") as entry:
            np.save(entry, value, allow_pickle=False)
    else:
        json_value = value.to_pylist() if isinstance(value, pa.Array) else value
        archive.writestr(f"{name}.json", json.dumps(json_value))


def _read(archive: ZipFile, name: str, value_type: Any) -> Any:
    if is_dataclass(value_type):
        hints = get_type_hints(value_type)
        return value_type(
            **{
                field: _read(archive, f"{name}/{field}", hints[field])
                for field in hints
            }
        )
    if value_type is np.ndarray:
        return np.load(io.BytesIO(archive.read(f"{name}.npy")), allow_pickle=False)
    json_value = json.loads(archive.read(f"{name}.json"))
    if value_type is pa.Array:
        return pa.array(json_value, pa.string())
    return tuple(json_value) if isinstance(json_value, list) else json_value
