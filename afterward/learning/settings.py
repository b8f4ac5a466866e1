"""The settings of a configured training run. ``training_settings.toml`` lists them with their defaults."""

import inspect
import tomllib
from collections.abc import Collection, Iterable, Mapping
from importlib.resources import files
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

from afterward.learning.classifiers import MODEL_FAMILIES
from afterward.operators import missing, outliers, significance

CHOICES = {
    "handle_missing": tuple(missing.POLICIES),
    "outlier_method": (*outliers.METHODS, "isolation", "none"),
    "encoding": ("onehot", "label", "target"),
    "selection_method": (*significance.SELECTION_METHODS, "none"),
    "split": ("stratified", "temporal"),
    "imbalance_method": (
        "smote",
        "adasyn",
        "random_oversample",
        "random_undersample",
        "none",
    ),
    "search": ("grid", "random"),
    "explanations": ("shap", "permutation"),
}


class Settings(SimpleNamespace):
    """A flat namespace with one attribute per setting, regardless of its TOML section."""


def load_settings(path: str | None = None, **changes) -> Settings:
    """Load the defaults, overridden by a TOML file and then by ``changes``. Reject unknown names and choices."""
    config = _flatten(
        tomllib.loads(files(__package__).joinpath("training_settings.toml").read_text())
    )
    overrides = (
        _flatten(tomllib.loads(Path(path).read_text() if path else "")) | changes
    )
    _validate_names("setting", overrides, config)
    config |= overrides

    for name, choices in CHOICES.items():
        _validate_names(
            name,
            config[name] if isinstance(config[name], list) else [config[name]],
            choices,
        )
    _validate_names(
        "factor of an interaction", chain(*config["interactions"]), config["numerical"]
    )
    _validate_names("model family", config["models"], MODEL_FAMILIES)
    for family, options in config["models"].items():
        _validate_names(
            f"option of {family}",
            options,
            list(inspect.signature(MODEL_FAMILIES[family]).parameters)[1:],
        )
    return Settings(**config)


def _flatten(document: Mapping) -> dict:
    flat = {}
    for name, value in document.items():
        flat |= value if isinstance(value, dict) and name != "models" else {name: value}
    return flat


def _validate_names(kind: str, names: Iterable[str], allowed: Collection[str]) -> None:
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed)}"
            )
