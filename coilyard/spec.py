"""Model specs: the target, factors, training period and value bounds of a model."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import NumericType, StringType, StructType

NUMERIC, CATEGORICAL = "num", "cat"

# Factor type and model type identifiers used in config files.
FACTOR_KINDS = {"num": NUMERIC, "disc": CATEGORICAL, "cat": CATEGORICAL}
LINEAR = "RegressionLineaire"
QUADRATIC = "RegressionPolynomiale2"
POWER_LAW = "RegressionPuissance"
POWER_LAW_OFFSET = "RegressionExp"
FOREST = "RegressionRandomForest"
EARLY_STOP_BOOSTING = "RegressionLgbm"
WIDE_BOOSTING = "RegressionXGBoost"

_STRING_OR_COMMENT = re.compile(r'("(?:\\.|[^"\\])*")|(?://|#)[^\r\n]*')
_NUMBER_TYPES = (int, float)


class SpecError(ValueError):
    """Raised when a config cannot be parsed or does not match the table schema."""


@dataclass(frozen=True)
class Factor:
    """A modelled column. Numbers must lie in ``[low, high]`` and categories in ``levels``; None means unconstrained."""

    name: str
    kind: str = NUMERIC
    low: float | None = None
    high: float | None = None
    levels: tuple[str, ...] | None = None


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a plant's CSV files. ``date_format`` supports ``%d %m %Y %H %M %S``."""

    separator: str = ";"
    decimal: str = ","
    time_column: str = "Date"
    date_format: str = "%d/%m/%Y %H:%M:%S"


@dataclass(frozen=True)
class ModelSpec:
    """A model definition. The training period runs from ``start`` to ``end``, inclusive."""

    name: str
    target: Factor
    factors: tuple[Factor, ...]
    start: datetime
    end: datetime
    model_type: str = LINEAR
    holdout: bool = False
    csv_format: CsvFormat = CsvFormat()

    @property
    def numerics(self) -> list[str]:
        return [factor.name for factor in self.factors if factor.kind == NUMERIC]

    @property
    def categories(self) -> list[str]:
        return [factor.name for factor in self.factors if factor.kind == CATEGORICAL]

    @property
    def measures(self) -> list[str]:
        """Column names of the target and the numeric factors."""
        return list(dict.fromkeys([self.target.name, *self.numerics]))

    @property
    def columns(self) -> list[str]:
        return self.measures + self.categories


def get_spec_columns(specs: Iterable[ModelSpec]) -> list[str]:
    return list(dict.fromkeys(name for spec in specs for name in spec.columns))


def parse_spec(name: str, config: str, schema: StructType | None = None) -> ModelSpec:
    """Parse a JSON config with ``//`` and ``#`` line comments, and validate its columns against ``schema`` if given."""
    try:
        document = json.loads(
            _STRING_OR_COMMENT.sub(lambda match: match[1] or "", config),
            parse_constant=_reject_json_constant,
        )
    except ValueError as error:
        raise SpecError(f"not JSON: {error}") from error
    csv_format = _parse_csv_format(_get_typed_value(document, "dataformat", (dict,)))
    target_config = _get_typed_value(document, "y_config", (dict,))
    spec = ModelSpec(
        name=name,
        target=_parse_factor(
            _get_typed_value(target_config, "name", (str,)),
            target_config | {"type": "num"},
        ),
        factors=tuple(
            _parse_factor(*item)
            for item in _get_typed_value(document, "f_configs", (dict,)).items()
        ),
        start=_parse_timestamp(document, "debut", csv_format),
        end=_parse_timestamp(document, "fin", csv_format),
        model_type=_get_typed_value(document, "model_type", (str,)),
        holdout=_get_typed_value(document, "used_part_of_data_for_validation", (bool,)),
        csv_format=csv_format,
    )
    if schema is not None:
        _check_columns(spec, schema)
    return spec


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON number")


def _get_typed_value(section: object, key: str, allowed_types: tuple[type, ...] = ()):
    if not isinstance(section, dict) or key not in section:
        raise SpecError(f"key {key!r} is missing")
    if allowed_types and type(section[key]) not in allowed_types:
        raise SpecError(f"key {key!r} has a value of the wrong type")
    return section[key]


def _parse_csv_format(section: dict) -> CsvFormat:
    for key in ("type", "index_type"):
        _get_typed_value(section, key)
    return CsvFormat(
        *(
            _get_typed_value(section, key, (str,))
            for key in ("sep", "decimal", "index_name", "date_format")
        )
    )


def _parse_timestamp(document: dict, key: str, csv_format: CsvFormat) -> datetime:
    text = _get_typed_value(document, key, (str,))
    try:
        return datetime.strptime(text, csv_format.date_format)
    except (ValueError, re.error) as error:
        raise SpecError(
            f"{key} {text!r} does not fit {csv_format.date_format!r}"
        ) from error


def _parse_factor(name: str, section: object) -> Factor:
    kind = FACTOR_KINDS.get(_get_typed_value(section, "type", (str,)))
    if kind is None:
        raise SpecError(f"factor {name!r} has an unknown type")
    if kind == NUMERIC:
        return Factor(
            name,
            kind,
            float(_get_typed_value(section, "vmin", _NUMBER_TYPES)),
            float(_get_typed_value(section, "vmax", _NUMBER_TYPES)),
        )
    raw_levels = _get_typed_value(section, "modalites")
    if not isinstance(raw_levels, list):
        return Factor(name, kind)
    return Factor(
        name,
        kind,
        levels=tuple(
            level if isinstance(level, str) else json.dumps(level)
            for level in raw_levels
        ),
    )


def _check_columns(spec: ModelSpec, schema: StructType) -> None:
    column_types = {field.name: field.dataType for field in schema}
    for factor in (spec.target, *spec.factors):
        if not isinstance(
            column_types.get(factor.name),
            NumericType if factor.kind == NUMERIC else StringType,
        ):
            raise SpecError(f"the table has no {factor.kind} column {factor.name!r}")
