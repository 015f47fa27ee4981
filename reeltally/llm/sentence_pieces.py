"""Encode documents to SentencePiece ids and decode ids to text. Neither requires a shuffle."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reeltally.llm.documents import TILE_BYTES, map_documents, broadcast_model
from reeltally.llm.kernels.arrays import Ragged, make_struct_array
from reeltally.llm.kernels.piece_codec import PieceCodec
from reeltally.llm.vocabularies import load_piece_codec


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trips``.

    No BOS or EOS id is added, and null or empty text produces no pieces. ``round_trips`` is false
    only when encoding is lossy, due to normalisation or an unknown character in a model without
    byte fallback. All models treat U+2581 as a space.
    """
    kernel = partial(_encode, codec=load_piece_codec(model_path))
    return map_documents(
        docs, kernel, "n_pieces bigint, piece_ids array<int>, round_trips boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control ids are skipped, and null or out-of-vocabulary
    ids are treated as the unknown piece.
    """
    codec = broadcast_model(encoded.sparkSession, load_piece_codec(model_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            ids = Ragged.of_lengths(batch.flatten().fill_null(-1).to_numpy(), lengths)
            for _, tile in ids.tiles(TILE_BYTES):
                yield pa.array(codec.value.decode(tile), pa.string())

    return encoded.select(
        "doc_id", arrow_udf(decode, "string")("piece_ids").alias("text")
    )


def _encode(texts: Ragged, codec: PieceCodec) -> pa.StructArray:
    originals = texts.to_strings().to_pylist()
    ids = codec.encode(originals)
    round_trips = [
        text == original for text, original in zip(codec.decode(ids), originals)
    ]
    return make_struct_array(
        n_pieces=ids.lengths, piece_ids=ids.to_lists(), round_trips=round_trips
    )
