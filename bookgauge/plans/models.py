"""Registry of the nine models, with their names, layers and dependencies."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from bookgauge.plans import kpis, star


class Model(NamedTuple):
    """A table built by `compute` from the models in `inputs`, or from the source if it has none."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]


# A model reads only from earlier layers.
LAYERS = ("staging", "core", "intermediate", "kpis")
MODELS = (
    Model("staging", "staging", (), star.stage),
    Model("dim_customer", "core", ("staging",), star.dim_customer),
    Model("dim_account", "core", ("staging",), star.dim_account),
    Model("account_snapshot", "core", ("staging",), star.account_snapshot),
    Model(
        "account_metrics",
        "intermediate",
        ("account_snapshot", "dim_customer", "dim_account"),
        star.account_metrics,
    ),
    Model(
        "portfolio_by_risk",
        "kpis",
        ("account_snapshot", "dim_customer"),
        kpis.portfolio_by_risk,
    ),
    Model("leverage_by_risk", "kpis", ("account_metrics",), kpis.leverage_by_risk),
    Model("balance_deciles", "kpis", ("account_snapshot",), kpis.balance_deciles),
    Model(
        "wealth_concentration", "kpis", ("account_snapshot",), kpis.wealth_concentration
    ),
)
MODEL_NAMES = tuple(model.name for model in MODELS)


def get_models_in_layers(*layers: str) -> list[Model]:
    """Return the models in the given layers."""
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layer {', '.join(sorted(unknown_layers))}; choose from {LAYERS}"
        )
    return [model for model in MODELS if model.layer in layers]


def get_downstream_models(name: str) -> list[Model]:
    """Return the named model and all its direct and transitive dependents."""
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name}; choose from {MODEL_NAMES}")
    downstream = {}
    for model in MODELS:
        if model.name == name or downstream.keys() & set(model.inputs):
            downstream[model.name] = model
    return list(downstream.values())
