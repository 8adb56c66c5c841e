"""Tests for spec parsing and spec-driven cleaning, splitting and formulas."""

import csv
import json
import math
import re
from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import DoubleType, StringType, StructType
from pytest import approx

from coilyard.operators import domain, moments
from coilyard.spec import CATEGORICAL, CsvFormat, Factor, SpecError, parse_spec

SCHEMA = (
    StructType()
    .add("power", DoubleType())
    .add("width", DoubleType())
    .add("grade", StringType())
)

CONFIG = r"""{  # a "comment" with quotes
  "model_type": "RegressionLineaire",  // and another
  "used_part_of_data_for_validation": true,
  "debut": "01/02/2024", "fin": "03/04/2024",
  "y_config": {"name": "power", "vmin": 1, "vmax": 9},
  "f_configs": {
    "grade": {"type": "disc", "modalites": ["a#1", "b//\"2"]},
    "width": {"type": "num", "vmin": 0, "vmax": 1800.5}
  },
  "dataformat": {"type": ".csv", "sep": "|", "decimal": ".", "index_name": "At", "index_type": "date",
                 "date_format": "%d/%m/%Y"}
}"""


def test_parse_spec_preserves_comment_markers_inside_strings():
    spec = parse_spec("trial", CONFIG, SCHEMA)
    assert spec.factors == (
        Factor("grade", CATEGORICAL, levels=("a#1", 'b//"2')),
        Factor("width", low=0, high=1800.5),
    )
    assert (spec.start, spec.end, spec.holdout) == (
        datetime(2024, 2, 1),
        datetime(2024, 4, 3),
        True,
    )
    assert spec.csv_format == CsvFormat("|", ".", "At", "%d/%m/%Y")


@pytest.mark.parametrize(
    "good, bad",
    [
        ("}\n}", "}"),
        ('"fin"', '"end"'),
        ("03/04/2024", "31/04/2024"),
        ('"index_type": "date",', ""),
        ('"vmin": 0, ', ""),
        ("1800.5", "NaN"),
        ("true", '"yes"'),
        ('"num"', '"real"'),
        ('"width"', '"Width"'),
        ('"power"', '"grade"'),
    ],
)
def test_parse_spec_rejects_invalid_config(good, bad):
    with pytest.raises(SpecError):
        parse_spec("trial", CONFIG.replace(good, bad), SCHEMA)
