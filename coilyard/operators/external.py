"""Batch inference with supplier-provided ONNX models."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import finite
from coilyard.functions.records import make_struct
from coilyard.operators.partitioning import share
from coilyard.sources.specs import collect_definitions

# Maps ONNX input types to the corresponding Spark types.
INPUT_TYPES = {
    "tensor(float)": "float",
    "tensor(double)": "double",
    "tensor(int64)": "long",
    "tensor(string)": "string",
}


@dataclass(frozen=True)
class ExternalModel:
    """An ONNX model with one ``[n, 1]`` input per column. ``inputs`` maps their names to Spark types."""

    content: Broadcast
    inputs: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession, model_bytes: bytes) -> "ExternalModel":
        inputs = {
            tensor.name: INPUT_TYPES[tensor.type]
            for tensor in _open(bytes(model_bytes)).get_inputs()
        }
        return cls(share(spark, bytes(model_bytes)), inputs)

    @property
    def numerics(self) -> list[str]:
        return [name for name, dtype in self.inputs.items() if dtype != "string"]

    @property
    def categories(self) -> list[str]:
        return [name for name, dtype in self.inputs.items() if dtype == "string"]

    def prediction(self) -> Column:
        """Return the model's first output, or null where any input is null or non-finite."""
        broadcast_model = self.content
        names = list(self.inputs)

        @F.arrow_udf("double")
        def score(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            session = _open(broadcast_model.value)
            for columns in batches:
                yield _run(
                    session,
                    dict(
                        zip(names, columns if isinstance(columns, tuple) else [columns])
                    ),
                )

        values = [
            F.col(name) if name in self.categories else finite(name) for name in names
        ]
        return score(
            *(value.cast(dtype) for value, dtype in zip(values, self.inputs.values()))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())


def load_external_models(specs: DataFrame) -> dict[str, ExternalModel]:
    """Load the ONNX model of every spec that has one, keyed by spec name."""
    definitions = collect_definitions(specs, "onnx_model")
    return {
        name: ExternalModel.of(specs.sparkSession, model_bytes)
        for name, model_bytes in definitions
    }


def score_with_models(
    df: DataFrame, models: dict[str, ExternalModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with ``spec_name`` and ``prediction``. The input is scanned once."""
    scores = F.array(
        *(
            make_struct(spec_name=name, prediction=model.prediction())
            for name, model in models.items()
        )
    )
    scored = df.select(
        *keep_cols,
        scores.cast("array<struct<spec_name: string, prediction: double>>").alias(
            "scores"
        )
    )
    return scored.select(*keep_cols, F.inline_outer("scores")).filter(
        F.lit(bool(models))
    )


def _open(model_bytes: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def _run(session, columns: dict[str, pa.Array]) -> pa.Array:
    valid_mask = np.all(
        [
            column.is_valid().to_numpy(zero_copy_only=False)
            for column in columns.values()
        ],
        axis=0,
    )
    predictions = np.zeros(len(valid_mask))
    if valid_mask.any():
        input_feed = {
            name: column.filter(valid_mask).to_numpy(zero_copy_only=False)[:, None]
            for name, column in columns.items()
        }
        predictions[valid_mask] = np.reshape(
            session.run(None, input_feed)[0], (valid_mask.sum(), -1)
        )[:, 0]
    return pa.array(predictions, mask=~valid_mask)
