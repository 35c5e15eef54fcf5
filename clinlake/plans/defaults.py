"""Default encoder and diagnosis coder for jobs, selected from the Spark session config."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinlake import settings
from clinlake.operators.coding import DiagnosisCoder
from clinlake.operators.encoders import Encoder, ModelEncoder, WordVectorEncoder
from clinlake.sources.inputs import InputTables
from clinlake.sources.models import create_onnx_model_loader


def default_encoder(inputs: InputTables) -> Encoder:
    """Return an encoder for the configured ONNX sentence model, falling back to the ``word_vectors`` input."""
    if model_dir := inputs.spark.conf.get(settings.ONNX_MODEL, None):
        return ModelEncoder(create_onnx_model_loader(inputs.spark, model_dir))
    return WordVectorEncoder(inputs["word_vectors"])


def default_coder(
    inputs: InputTables, code_list: DataFrame | None = None
) -> DiagnosisCoder:
    """Return a coder using exact semantic search over ``code_list``, which defaults to the input table of that name."""
    return DiagnosisCoder.by_meaning(
        inputs["code_list"] if code_list is None else code_list, default_encoder(inputs)
    )
