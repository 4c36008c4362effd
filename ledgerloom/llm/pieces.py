"""SentencePiece encoding and decoding in Arrow batches, with no shuffle. Ids are packed as little-endian uint32."""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, with_derived_columns
from ledgerloom.llm.kernels.fragment_cache import add_boundary_tokens
from ledgerloom.llm.kernels.piece_model import PieceModel
from ledgerloom.llm.kernels.ragged import from_binary, to_binary


class PieceCodec:
    """Encodes and decodes text with a SentencePiece BPE ``model_file``, without sampling.

    By default, every row is validated against the sentencepiece library, and any mismatch fails the job. This catches
    non-BPE models, models with user-defined symbols, and rare inputs on which the two implementations differ. Set
    ``check_every`` above 1 to validate only the first row of each batch and every ``check_every``-th row after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str,
        mark_ends: bool = True,
        check_every: int = 1,
    ):
        self._model: Broadcast = spark.sparkContext.broadcast(
            Path(model_file).read_bytes()
        )
        self._mark_ends = mark_ends
        self._check_every = check_every

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Tokenize ``text`` and add ``n_tokens`` and ``ids``, including BOS and EOS unless ``mark_ends`` is false.

        With ``decode_again``, the same pass also adds ``decoded``. Rows are encoded independently, so null and
        duplicate document ids have no effect. Null or empty text yields only the BOS and EOS tokens.
        """
        schema = "n_tokens long, ids binary" + (
            ", decoded string" if decode_again else ""
        )
        return with_derived_columns(
            docs, ["text"], partial(self._encode, decode_again), schema
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column. Null decodes to an empty string."""

        def decode_batch(batch):
            return self._decode(*from_binary(batch["text"], "<u4"))

        return with_derived_columns(
            df, [F.col("ids").alias("text")], decode_batch, "decoded string"
        )

    def _encode(self, decode_again: bool, batch: pa.RecordBatch) -> Columns:
        model = _get_cached_model(self._model.value)
        ids, offsets = model.encode(batch["text"])
        for row in range(0, len(batch), self._check_every):
            if ids[offsets[row] : offsets[row + 1]].tolist() != model.library.encode(
                batch["text"][row].as_py() or ""
            ):
                raise ValueError(
                    "the ids differ from those of the sentencepiece library"
                )
        if self._mark_ends:
            boundary_ids = (
                token_id if token_id >= 0 else None
                for token_id in (model.library.bos_id(), model.library.eos_id())
            )
            ids, offsets = add_boundary_tokens(ids, offsets, *boundary_ids)
        encoded = {
            "n_tokens": np.diff(offsets),
            "ids": to_binary(ids.astype("<u4", copy=False), offsets),
        }
        return encoded | self._decode(ids, offsets) if decode_again else encoded

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> dict[str, list[str]]:
        model = _get_cached_model(self._model.value)
        texts = model.decode(ids, offsets)
        for row in range(0, len(texts), self._check_every):
            if texts[row] != (
                model.library.decode(ids[offsets[row] : offsets[row + 1]].tolist())
                or ""
            ):
                raise ValueError(
                    "the decoded text differs from that of the sentencepiece library"
                )
        return {"decoded": texts}


@lru_cache(1)
def _get_cached_model(content: bytes) -> PieceModel:
    """Load the model once per Python worker, so that its BPE merge cache is reused across tasks."""
    return PieceModel(content)
