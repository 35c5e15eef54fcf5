"""Load pretrained sentence embedding models for ``operators.encoders.ModelEncoder``.

The model dependencies are optional and are imported lazily on the executors when a model is loaded.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EmbeddingModel = Callable[[list[str]], np.ndarray]

MAX_BROADCAST_MODEL_BYTES = 512 * 1024 * 1024


def create_onnx_model_loader(
    spark: SparkSession, folder: str, window: int = 256, batch_size: int = 64
) -> Callable[[], EmbeddingModel]:
    """Create a loader for a mean-pooled transformer stored as ``model.onnx`` and ``tokenizer.json`` in a shared folder.

    Texts longer than ``window`` tokens are encoded in consecutive windows rather than truncated.
    """
    contents = [
        _read(spark, f"{folder}/{name}") for name in ("model.onnx", "tokenizer.json")
    ]
    broadcast_files = spark.sparkContext.broadcast(contents)
    return lambda: _OnnxModel(*broadcast_files.value, window, batch_size)


def _read(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    row = (
        file_df.filter(F.col("length") <= MAX_BROADCAST_MODEL_BYTES)
        .select("content")
        .first()
    )
    if row is None:
        raise ValueError(
            f"{path} is too large to broadcast: install it on the executors and load it from there"
        )
    return bytes(row.content)


class _OnnxModel:
    def __init__(
        self, model_bytes: bytes, tokenizer_bytes: bytes, window: int, batch_size: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = window - self._tokenizer.num_special_tokens_to_add(False)
        self._batch_size = batch_size

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        batches = (
            windows[start : start + self._batch_size]
            for start in range(0, len(windows), self._batch_size)
        )
        window_sums = np.concatenate(
            [self._token_sums([ids for _, ids in batch]) for batch in batches]
        )
        text_sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(text_sums, [text_index for text_index, _ in windows], window_sums)
        return text_sums

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window)
        encoding = self._tokenizer.post_process(encoding)
        return [encoding.ids, *(overflow.ids for overflow in encoding.overflowing)]

    def _token_sums(self, windows: list[list[int]]) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), dtype=np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        outputs = self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )
        return (outputs[0] * mask[:, :, None]).sum(axis=1)
