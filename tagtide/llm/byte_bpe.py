"""Byte-level BPE encoding and decoding with tiktoken and a rank file. Neither needs a shuffle."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagtide.llm.blocks import Batches, map_texts
from tagtide.llm.rows import pack_passthrough, or_empty, unpack_passthrough

# The pre-tokenisation pattern used to train the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no match or lookahead of that pattern crosses: the start of whitespace, and between
# a Latin letter, digit, hiragana or common Han character and a comma or full stop.
SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\n\r])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[,.，、。])"

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A rank file's contents, with its pre-tokenisation and safe chunk boundary patterns."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN
    safe_boundary: str = SAFE_BOUNDARY

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> Vocabulary:
        """Read a rank file, by default from `$TOKENIZER_DIR`. Executors don't need the file."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    and_decode: bool = False,
    keep: Sequence[str] = ("doc_id",),
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Encode `text` as `token_ids`. With `and_decode`, also add the round-trip bytes as `decoded`.

    Null and empty texts produce no tokens. Special tokens are treated as ordinary text. Long texts
    are encoded in chunks of about `piece_chars` characters, which doesn't affect the ids.
    Rows are encoded independently, so duplicate rows produce duplicate results.
    """

    def make_encoder():
        codec = _Codec(vocabulary, piece_chars)

        def encode_block(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode_all(texts)
            return [ids, codec.decode_all(ids)] if and_decode else [ids]

        return encode_block

    result_schema = "token_ids array<int>" + (", decoded binary" if and_decode else "")
    return map_texts(docs, or_empty("text"), make_encoder, result_schema, keep)


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `token_ids` to raw bytes in `decoded`, which may start or end mid-character.

    A null array decodes to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_batches(batches: Batches) -> Batches:
        codec = _Codec(vocabulary, PIECE_CHARS)
        for batch in batches:
            decoded = codec.decode_all(batch["token_ids"])
            yield pa.record_batch({"carried": batch["carried"], "decoded": decoded})

    ids = df.select(pack_passthrough(keep), "token_ids")
    schema = StructType([ids.schema["carried"]]).add("decoded", "binary")
    return unpack_passthrough(ids.mapInArrow(decode_batches, schema), "decoded")


class _Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary, piece_chars: int) -> None:
        fields = vocabulary.ranks.split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self.encoding = self._encoding(vocabulary.pattern)
        self.unsplit: tiktoken.Encoding | None = None
        self.pattern = regex.compile(vocabulary.pattern)
        self.boundary = regex.compile(vocabulary.safe_boundary)
        self.piece_chars = piece_chars

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            np.concatenate([self._encode(chunk) for chunk in self._pieces(text)])
            for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(encoded).astype(np.int32)
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        return pa.array(
            [self._decode(ids[a:b]) for a, b in pairwise([0, *ends])], pa.binary()
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while match := self.boundary.search(text, start + self.piece_chars):
            yield text[start : match.start()]
            start = match.start()
        yield text[start:]

    def _encode(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.piece_chars:
            return self.encoding.encode_to_numpy(chunk, disallowed_special=())
        # A long match can overflow tiktoken's regex backtracking, so use it only for BPE merges.
        self.unsplit = self.unsplit or self._encoding(r"(?s).+")
        matches = self.pattern.finditer(chunk)
        ids = (
            token
            for match in matches
            for token in self.unsplit.encode_ordinary(match[0])
        )
        return np.fromiter(ids, np.uint32)

    def _decode(self, ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), self.piece_chars)
        return b"".join(
            self.encoding.decode_bytes(ids[i : i + self.piece_chars].tolist())
            for i in starts
        )
