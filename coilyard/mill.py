"""Column names, operating limits and standard model specs for the seven-stand rolling mill."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from coilyard.spec import CATEGORICAL, Factor, ModelSpec


@dataclass(frozen=True)
class Stand:
    """A mill stand's operating limits and the names of its entry thickness, exit thickness and power columns."""

    number: int
    entry: str
    exit: str
    power: str
    least_reduction: float
    greatest_reduction: float
    power_cap: float


# Per-stand limits: allowed thickness reduction (as a fraction of entry thickness) and power cap (MW).
STANDS = (
    Stand(1, "epentr_1", "esort_1", "pf1", 0.27, 0.52, 10.5),
    Stand(2, "esort_1", "esort_2", "pf2", 0.20, 0.48, 12.0),
    Stand(3, "esort_2", "esort_3", "pf3", 0.17, 0.40, 12.5),
    Stand(4, "esort_3", "esort_4", "pf4", 0.20, 0.35, 11.0),
    Stand(5, "esort_4", "esort_5", "pf5", 0.18, 0.32, 12.9),
    Stand(6, "esort_5", "esort_6", "pf6", 0.15, 0.26, 10.6),
    Stand(7, "esort_6", "esort_7", "pf7", 0.06, 0.16, 5.5),
)
THICKNESSES = [STANDS[0].entry, *(stand.exit for stand in STANDS)]
STAND_POWERS = [stand.power for stand in STANDS]
ROLLING_MEASURES = ["larg", *THICKNESSES, *STAND_POWERS, "pftot"]

# The production day starts at 05:00; shift, week and month boundaries use the same offset.
DAY_START = timedelta(hours=5)

# Training period and valid width and thickness ranges (mm) for the standard models.
TRAINING_PERIOD = (datetime(2024, 1, 1, 9, 45), datetime(2024, 12, 31, 9, 45))
WIDTH_BOUNDS = {"low": 0.0, "high": 1800.0}
THICKNESS_BOUNDS = {"low": 1.0, "high": 35.0}


def build_standard_spec(
    target: str, numeric_cols: Iterable[str], categorical_cols: Iterable[str]
) -> ModelSpec:
    """Build a coil model spec with the standard training period and width and thickness bounds."""
    bounds = {"larg": WIDTH_BOUNDS} | dict.fromkeys(THICKNESSES, THICKNESS_BOUNDS)
    factors = [Factor(name, **bounds.get(name, {})) for name in numeric_cols]
    factors += [Factor(name, CATEGORICAL) for name in categorical_cols]
    return ModelSpec(target, Factor(target), tuple(factors), *TRAINING_PERIOD)


def build_rolling_spec(target: str, thickness_cols: list[str]) -> ModelSpec:
    """Build a standard spec that predicts ``target`` from width, the given thicknesses and steel grade."""
    return build_standard_spec(target, ["larg", *thickness_cols], ["metal"])


STAND_SPECS = [
    build_rolling_spec(stand.power, [stand.entry, stand.exit]) for stand in STANDS
]
FIRST_STAND, SECOND_STAND = STAND_SPECS[:2]
FIRST_STAND_WITH_CREW_SPEC = replace(
    FIRST_STAND, factors=(*FIRST_STAND.factors, Factor("crew", CATEGORICAL))
)
TOTAL_POWER_SPEC = build_rolling_spec("pftot", THICKNESSES)
POWER_SPECS = [*STAND_SPECS, TOTAL_POWER_SPEC]
SPECIFIC_ENERGY_SPEC = build_rolling_spec("specific_energy", ["esort_7"])
