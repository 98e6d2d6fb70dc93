"""Parse a SentencePiece model file and convert it to a `tokenizers` tokenizer."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    """Supported segmentation algorithms, numbered as in the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. A piece's id is its index in `pieces`."""

    proto: bytes
    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    eos_piece: str
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls.parse(model_path.read_bytes())

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialised model. Field numbers and defaults follow the protobuf schema."""
        model = _fields(proto)
        trainer, normaliser = (
            _parse_singular_fields(b"".join(model[number])) for number in (2, 3)
        )
        if trainer.get(24, False) or not normaliser.get(5, True):
            raise ValueError(
                "Only models that put a marker before each word are supported."
            )
        return cls(
            proto,
            pieces=[_parse_piece(message) for message in model[1]],
            algorithm=Algorithm(trainer.get(3, 1)),
            byte_fallback=bool(trainer.get(35, False)),
            eos_piece=trainer.get(47, b"</s>").decode(),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, True)),
            trims_spaces=bool(normaliser.get(4, True)),
        )

    def __reduce__(self):
        return PieceModel.parse, (self.proto,)

    @property
    def eos_id(self) -> int:
        return [piece.text for piece in self.pieces].index(self.eos_piece)

    @property
    def encodes_words_alone(self) -> bool:
        """Whether encoding each word independently gives the same ids as encoding the full text."""
        has_multiword_pieces = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        has_word_prefix = self.adds_prefix and SPACE_MARKER in self._texts_of(
            PieceType.NORMAL
        )
        return has_word_prefix and not (
            has_multiword_pieces or self.character_map or self.trims_spaces
        )

    def rebuild(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids as SentencePiece and can decode them."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == Algorithm.BPE else self._unigram()
        )
        tokenizer.normalizer = self._normaliser()
        if self.algorithm == Algorithm.UNIGRAM and (pattern := self._isolated_texts()):
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(pattern), "isolated")
        tokenizer.decoder = self._decoder()
        return tokenizer

    def _texts_of(self, piece_type: PieceType) -> list[str]:
        return [
            _vocab_token(piece) for piece in self.pieces if piece.kind == piece_type
        ]

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        steps.append(normalizers.Replace(" ", SPACE_MARKER))
        if self.trims_spaces:
            steps.append(normalizers.Replace(Regex(rf"{SPACE_MARKER}+\z"), ""))
        return normalizers.Sequence(steps)

    def _isolated_texts(self) -> str:
        """Build a regex that isolates user-defined symbols, which must not be split, and the opening
        `<` of literals such as `<0x41>`, which must not be mistaken for byte pieces."""
        symbols = sorted(self._texts_of(PieceType.USER_DEFINED), key=len, reverse=True)
        escaped = [
            "".join(f"\\x{{{ord(char):x}}}" for char in symbol) for symbol in symbols
        ]
        return "|".join(escaped + ["<(?=0x[0-9A-F]{2}>)"] * self.byte_fallback)

    def _unigram(self) -> models.Model:
        vocab = [(_vocab_token(piece), piece.score) for piece in self.pieces]
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, deriving its merge rules from the piece scores.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
        SentencePiece breaks ties leftmost first, so longer left parts take priority.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = sorted(
            (-score, -split_idx, text[:split_idx], text[split_idx:])
            for text, score in scores.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in scores and text[split_idx:] in scores
        )
        for symbol in self._texts_of(PieceType.USER_DEFINED):
            if len(symbol) > 1:
                raise ValueError(
                    f"A BPE model with a symbol such as {symbol!r} is not supported."
                )
        return models.BPE(
            {
                _vocab_token(piece): token_id
                for token_id, piece in enumerate(self.pieces)
            },
            [merge[2:] for merge in merges],
            unk_token=self._texts_of(PieceType.UNKNOWN)[0],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            cache_capacity=0,
        )

    def _decoder(self) -> decoders.Decoder:
        # Fuse the pieces first so that each later step runs once per text.
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        steps += [
            decoders.Replace(token, "") for token in self._texts_of(PieceType.CONTROL)
        ]
        if self.adds_prefix or self.trims_spaces:
            steps.append(
                decoders.Replace(
                    Regex(rf"\A{SPACE_MARKER}" + "+" * self.trims_spaces), ""
                )
            )
        steps.append(
            decoders.Replace(self._texts_of(PieceType.UNKNOWN)[0], self.unknown_surface)
        )
        return decoders.Sequence([*steps, decoders.Replace(SPACE_MARKER, " ")])


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_singular_fields(message)
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, PieceType(fields.get(3, PieceType.NORMAL)))


def _vocab_token(piece: Piece) -> str:
    """Return the vocabulary token for a piece. Reserved pieces are padded with spaces so that they
    never match the input, which contains no plain spaces after normalisation."""
    is_reserved = piece.kind in (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
    return f" {piece.text} " if is_reserved else piece.text


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        fields[field_number].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1
