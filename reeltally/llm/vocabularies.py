"""Locate and load tokenizer files. They are read on the driver and broadcast to executors."""

import os
from pathlib import Path

from reeltally.llm.kernels.byte_bpe import ByteBpe
from reeltally.llm.kernels.piece_codec import PieceCodec


def load_byte_bpe(path: str | None = None) -> ByteBpe:
    """A ``tokenizers`` JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return ByteBpe(_read_tokenizer_file(path, "byte_bpe_50k.json").decode())


def load_piece_codec(path: str | None = None) -> PieceCodec:
    """A SentencePiece model, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return PieceCodec(_read_tokenizer_file(path, "piece_bpe_32k.model"))


def _read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
