"""SentencePiece encoding and decoding, with token offsets into the original text."""

import os
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tickloom.llm.columns import whole_text, with_arrow_columns
from tickloom.llm.normaliser import Normaliser, disable_normalisation
from tickloom.llm.spans import to_list_array, counts_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """A SentencePiece tokenizer. It is serialised with each task, so executors do not need the model file."""

    def __init__(self, model: bytes):
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=disable_normalisation(model)
        )
        self._normaliser = Normaliser.of_model(model)
        # Length of each token in bytes of normalised text.
        self._widths = np.array(
            [
                (
                    1
                    if self._decoder.is_byte(token_id)
                    else len(self._decoder.id_to_piece(token_id).encode())
                )
                for token_id in range(self._decoder.vocab_size())
            ]
        )

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a model from the local file ``path``, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text, adding the token ``ids`` and their UTF-8 byte offsets ``starts`` and ``ends``.

        The ids match the sentencepiece library's, without BOS/EOS tokens or sampling. The text is normalised here to
        track the source offset of every byte, the library tokenizes the result, and the token boundaries are mapped
        back. Spans are contiguous and do not overlap. If one character produces several tokens, the last gets its
        span and the others get empty spans, as does an added space.

        A null or empty text has no tokens. Rows are encoded independently, regardless of id, with no shuffle.
        """
        result_schema = "ids array<int>, starts array<int>, ends array<int>"
        return with_arrow_columns(
            docs, self._encode_all, result_schema, whole_text().cast("binary")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the token ``ids`` of each row into a new ``decoded`` column.

        A null or empty list decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown token.
        """
        return with_arrow_columns(df, self._decode_all, "decoded string", col("ids"))

    def _encode_all(self, texts: pa.Array) -> list[pa.Array]:
        encoded = [self._encode_one(text) for text in texts.to_pylist()]
        offsets = counts_to_offsets([len(ids) for ids, _, _ in encoded])
        return [
            to_list_array(np.concatenate(column, dtype=np.int32), offsets)
            for column in zip(*encoded)
        ]

    def _encode_one(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalised, source_offsets = self._normaliser.normalise(text)
        ids = self._segmenter.encode(normalised, return_type="numpy")
        token_lengths = self._widths[ids]
        if (ids == self._segmenter.unk_id()).any():
            token_lengths = [
                len(piece)
                for piece in self._segmenter.encode(normalised, return_type=bytes)
            ]
        token_bounds = source_offsets[counts_to_offsets(token_lengths)]
        return ids, token_bounds[:-1], token_bounds[1:]

    def _decode_all(self, id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._widths)), ids, self._decoder.unk_id()
        ).astype(np.int32)
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = [
            self._decoder.decode(row) if len(row) else ""
            for row in np.split(ids, offsets[1:-1])
        ]
        return [pa.array(texts, pa.string())]
