"""Tokenizer adapters that expose the bytes of each token and encode text chunks that start with a space."""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from itemlake.llm import arrays

DEFAULT_BYTE_LEVEL_FILE = "byte_bpe_50k.json"
DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"
CHUNKS_PER_CALL = 256

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"
# Bytes that a byte-level vocabulary maps to the Latin-1 character with the same code point.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Tokens(NamedTuple):
    """The concatenated token ``ids`` of a list of chunks, and the ``offsets`` at which each chunk starts."""

    ids: np.ndarray
    offsets: np.ndarray


class Tokenizer(Protocol):
    """Common tokenizer interface. ``pieces`` maps each token id to its bytes."""

    pieces: pa.Array

    def encode(self, chunks: list[str]) -> Tokens:
        """Encode each chunk without special tokens; special-token strings are treated as plain text."""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer backed by the ``tokenizers`` library."""

    library: tokenizers.Tokenizer
    pieces: pa.Array

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteLevelTokenizer":
        """Load a tokenizer JSON file, by default from the ``TOKENIZER_DIR`` directory."""
        tokenizer_json = _read_tokenizer_file(path, DEFAULT_BYTE_LEVEL_FILE).decode()
        pre_tokenizer = json.loads(tokenizer_json)["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
            "use_regex", True
        ):
            raise ValueError("the tokenizer must split texts by the byte-level pattern")
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        to_latin_1 = dict(enumerate(non_printable_bytes, start=256))
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        for piece, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
            pieces.setdefault(
                token_id,
                piece.translate(to_latin_1).encode("latin-1", errors="replace"),
            )
        return cls(
            tokenizer,
            pa.array(
                [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)]
            ),
        )

    def encode(self, chunks: list[str]) -> Tokens:
        # This setting is lost when the tokenizer is serialised and sent to an executor.
        self.library.encode_special_tokens = True
        ids, counts = [], []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = chunks[start : start + CHUNKS_PER_CALL]
            encoded = self.library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.extend(
                np.bincount(
                    np.array(encoded.word_ids, int), minlength=len(batch)
                ).tolist()
            )
        return Tokens(
            np.concatenate([np.empty(0, np.int32), *ids]),
            arrays.sizes_to_offsets(counts),
        )


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A tokenizer backed by a SentencePiece model that prepends a space to every text."""

    library: sentencepiece.SentencePieceProcessor
    pieces: pa.Array

    @classmethod
    def from_file(cls, path: str | None = None) -> "SentencePieceTokenizer":
        """Load a model file, by default from the ``TOKENIZER_DIR`` directory."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=_read_tokenizer_file(path, DEFAULT_SENTENCEPIECE_FILE)
        )
        vocab = processor.id_to_piece(list(range(len(processor))))
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in vocab):
            raise ValueError(
                "the model's pieces must not reach from one word into the next"
            )
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(vocab)
        ]
        return cls(processor, pa.array(pieces))

    def encode(self, chunks: list[str]) -> Tokens:
        ids, counts = [], []
        for i in range(0, len(chunks), CHUNKS_PER_CALL):
            encoded = self.library.encode(
                [chunk[1:] for chunk in chunks[i : i + CHUNKS_PER_CALL]], num_threads=1
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            counts.extend(map(len, encoded))
        return Tokens(
            np.concatenate([np.empty(0, np.int32), *ids]),
            arrays.sizes_to_offsets(counts),
        )


def _read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
