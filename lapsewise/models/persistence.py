"""Saving fitted models and reusing them when they already exist."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from lapsewise.functions.stored import commit, current

T = TypeVar("T")


class ModelNotTrainedError(FileNotFoundError):
    """A saved model that a job needs does not exist."""


def require_saved(spark: SparkSession, path: str, what: str) -> str:
    """The folder of the current version of the model at ``path``."""
    folder = current(spark, path)
    if folder is None:
        raise ModelNotTrainedError(f"{what} has not been trained: nothing saved at {path}")
    return folder


def load_or_fit(
    spark: SparkSession, path: str, load: Callable[[str], T], fit: Callable[[], T], save: Callable[[T, str], None]
) -> T:
    """Load the model at ``path``, or fit and save one when nothing is there.

    Only a missing model leads to a refit; a model that exists but cannot be
    read raises, so a damaged model is never silently replaced.
    """
    folder = current(spark, path)
    if folder is not None:
        return load(f"{folder}/model")
    model = fit()
    commit(spark, path, lambda f: save(model, f"{f}/model"))
    return model
