"""Byte-level BPE tokenization using a SentencePiece model built directly from a ranks file.

SentencePiece merges the highest-scoring pair of adjacent pieces, leftmost first. With each byte mapped to one
character, each token scored by its negative rank and no normalization, this is equivalent to merging by lowest rank.
"""

import base64
import codecs
import os
import struct
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import WHITESPACE, counts_to_bounds
from isohyet.llm.frames import with_arrow_columns, text_or_empty

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern of the public 50k vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. tiktoken uses that version, so it treats them as unassigned.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_UNASSIGNED = 0xFFFF
# Lookup tables: whether a byte is ASCII whitespace, and whether it can end a UTF-8 whitespace character.
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))
_IS_SPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)

# Map bytes to the letters U+0100 to U+01FF, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_ENCODED = "token_ids array<int>, n_tokens long"
_DECODED = "decoded binary"
# Each task caches token ids by text chunk, and clears the cache once it exceeds this memory limit.
_MEMO_BYTES, _ENTRY_BYTES = 96 * 2**20, 140


def load_model(ranks_file: str | None = None) -> bytes:
    """Build a model from a file with one base64 token and rank per line. Defaults to the one in ``TOKENIZER_DIR``."""
    path = (
        Path(ranks_file)
        if ranks_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    lines = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(
            f"The ranks in {path} must count up from 0 without gaps or repeats."
        )
    return serialize_model([token for _, token in ranked])


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize tokens, given in rank order, as a SentencePiece model that uses the ranks as token ids."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    # Field numbers and constants come from SentencePiece's published ModelProto message.
    pieces = [
        _encode_protobuf_field(1, _token_to_piece(token).encode())
        + _encode_protobuf_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
    bpe_trainer = _encode_protobuf_field(3, 2)
    identity_normalizer = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    vocabulary = b"".join(
        _encode_protobuf_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        vocabulary
        + _encode_protobuf_field(2, bpe_trainer)
        + _encode_protobuf_field(3, identity_normalizer)
    )


def encode(
    documents: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN, text: str = "text"
) -> DataFrame:
    """Tokenize the text, adding or replacing ``token_ids`` and ``n_tokens``. No special tokens are used.

    ``pattern`` must have no capturing groups, and its letter and digit classes follow Unicode 16.
    Null and empty texts produce no tokens, and texts are never truncated. Rows are encoded independently, so
    duplicate rows get identical results and empty input returns no rows.
    """
    return with_arrow_columns(
        documents, _Encoder(model, pattern), _ENCODED, text_or_empty(text)
    )


def decode(df: DataFrame, model: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    The result may not be valid UTF-8. An empty list gives empty bytes. A null list, null id or unknown id gives null.
    """
    return with_arrow_columns(df, _Decoder(model), _DECODED, F.col(token_ids))


def round_trip(
    documents: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN, text: str = "text"
) -> DataFrame:
    """Run ``encode`` then ``decode`` in a single UDF, using one Python worker per task instead of two."""
    encoder = _Encoder(model, pattern)
    decoder = _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> tuple:
        token_ids, counts = encoder(texts)
        return token_ids, counts, *decoder(token_ids)

    return with_arrow_columns(
        documents, encode_and_decode, f"{_ENCODED}, {_DECODED}", text_or_empty(text)
    )


class PreTokenizer:
    """Splits text into the matches of a regex, using Unicode 16 letter and digit classes."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or (masked := text.translate(self._mask)) == text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    @cached_property
    def _mask(self) -> dict[int, int]:
        spans = (
            [int(bound, 16) for bound in span.split("-")]
            for span in _NEWER_CHARACTERS.split()
        )
        return {
            code_point: _UNASSIGNED
            for bounds in spans
            for code_point in range(bounds[0], bounds[-1] + 1)
        }


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one message field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _split_into_chunks(
    texts: pa.Array, split_on_whitespace: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return chunks that can be pre-tokenized independently, and the chunk bounds of each text.

    With ``SPLIT_PATTERN``, whitespace after non-whitespace always starts a pre-token, so a chunk is roughly a word.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    content = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = counts_to_bounds(list(map(len, encoded)))
    is_boundary = np.zeros(len(content) + 1, bool)
    if split_on_whitespace:
        is_boundary[1:-1] = _IS_SPACE.take(content[1:]) & ~_IS_SPACE_LAST_BYTE.take(
            content[:-1]
        )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return chunks, np.searchsorted(offsets, text_offsets)


class _Encoder:
    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._split = PreTokenizer(pattern)
        self._cut_at_spaces = pattern == SPLIT_PATTERN
        # Cache of token ids by chunk, packed as 32-bit integers.
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        chunks, bounds = _split_into_chunks(texts, self._cut_at_spaces)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        if cache_misses := list(filterfalse(self._memo.__contains__, distinct_chunks)):
            self._learn(cache_misses)
        packed = list(map(self._memo.__getitem__, distinct_chunks))
        ids = pa.ListArray.from_arrays(
            counts_to_bounds(list(map(len, packed))) // 4,
            np.frombuffer(b"".join(packed), "i4"),
        )
        ids = ids.take(dict_encoded.indices)
        bounds = ids.offsets.to_numpy()[bounds]
        return pa.ListArray.from_arrays(bounds, ids.values), np.diff(bounds).astype(
            np.int64
        )

    def _learn(self, chunks: list[str]) -> None:
        pre_tokenized = list(map(self._split, chunks))
        ids = self._merged(list(set(chain.from_iterable(pre_tokenized))))
        packed = [
            b"".join(map(ids.__getitem__, pre_tokens)) for pre_tokens in pre_tokenized
        ]
        self._memo.update(zip(chunks, packed))
        self._memo_bytes += (
            sum(map(len, chunks)) + sum(map(len, packed)) + _ENTRY_BYTES * len(packed)
        )

    def _merged(self, pre_tokens: list[str]) -> dict[str, bytes]:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged = self._processor.encode(pieces, num_threads=1)
        vocab_ids = self._processor.piece_to_id(pieces)
        unk_id = self._processor.unk_id()
        # A pre-token found in the vocabulary is emitted as one token, even if no merge sequence produces it.
        packed = [
            array("i", ids if vocab_id == unk_id else [vocab_id]).tobytes()
            for ids, vocab_id in zip(merged, vocab_ids)
        ]
        return dict(zip(pre_tokens, packed))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)


class _Decoder:
    def __init__(self, model: bytes):
        self._model = model

    def __call__(self, id_lists: pa.Array) -> tuple[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        bounds = counts_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return (
            pc.binary_join(
                pa.ListArray.from_arrays(bounds, tokens, mask=id_lists.is_null()), b""
            ),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self._model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        return pa.array(
            [
                piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for piece in pieces
            ],
            pa.binary(),
        )
