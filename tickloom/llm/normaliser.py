"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tickloom.llm.spans import counts_to_offsets, differs_from_previous

_SPACE = 0x20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

# Protobuf field numbers in a model file, for the model, piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_USER_DEFINED_TYPE = 4
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def disable_normalisation(model: bytes) -> bytes:
    """Return ``model`` configured for pre-normalised text. Appended protobuf fields override earlier ones."""
    options = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALISER << 3 | 2, len(options)]) + options


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, followed by their replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4")
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Traverse the trie from all ``starts`` at once and yield the matching rules, shortest first.

        Each item holds the indices of the matching starts, the match length, and the replacement offsets and sizes.
        """
        if not len(self._units):
            return
        active, length = np.arange(len(starts)), 0
        nodes = np.full(len(starts), self._child_offsets(self._units[0]))
        while len(active):
            labels = data[starts[active] + length]
            nodes = nodes ^ labels
            units = self._units[nodes]
            # A unit holds its label in the low byte, and a flag in bit 8 if a rule ends there. Bit 31 marks a value.
            exists = ((units & 0x800000FF) == labels) & (labels != 0)
            active = active[exists]
            units = units[exists]
            length = length + 1
            nodes = nodes[exists] ^ self._child_offsets(units)
            is_terminal = (units & 0x100) != 0
            offsets = (self._units[nodes[is_terminal]] & 0x7FFFFFFF).astype(np.int64)
            sizes = (
                self._terminators[np.searchsorted(self._terminators, offsets)] - offsets
            )
            yield active[is_terminal], length, offsets, sizes
            has_more = starts[active] + length < len(data)
            active, nodes = active[has_more], nodes[has_more]

    @staticmethod
    def _child_offsets(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class Normaliser:
    """The normalisation that a SentencePiece model applies before tokenizing."""

    character_map: CharacterMap
    reserved: re.Pattern | None
    """Matches the model's user-defined pieces, which are never rewritten."""
    adds_space: bool
    space_goes_last: bool
    squeezes_spaces: bool
    space: bytes
    """The byte sequence that represents a space in the vocabulary."""

    @classmethod
    def of_model(cls, model: bytes) -> Self:
        """Build a normaliser from a serialised SentencePiece model."""
        model_fields: dict[int, list] = {_PIECES: [], _TRAINER: [], _NORMALISER: []}
        for number, value in _fields(model):
            model_fields.setdefault(number, []).append(value)
        trainer, options = (
            dict(_fields(b"".join(model_fields[number])))
            for number in (_TRAINER, _NORMALISER)
        )
        pieces = (dict(_fields(piece)) for piece in model_fields[_PIECES])
        reserved = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED_TYPE
        ]
        reserved_pattern = b"|".join(
            map(re.escape, sorted(reserved, key=len, reverse=True))
        )
        return cls(
            CharacterMap(options.get(_CHARACTER_MAP, b"")),
            reserved=re.compile(b"(?=(%b))" % reserved_pattern) if reserved else None,
            adds_space=bool(options.get(_DUMMY_SPACE, True)),
            space_goes_last=bool(trainer.get(_SPACE_AS_SUFFIX_FIELD, False)),
            squeezes_spaces=bool(options.get(_SQUEEZE_SPACES, True)),
            space=_SPACE_MARK if options.get(_MARK_SPACES, True) else b" ",
        )

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8. Return the result and an offset into ``text`` for each byte and for the end."""
        data, source_offsets, text_start = self._rewrite(text)
        if text_start == len(text):
            return b"", np.zeros(1, np.int32)
        if self.squeezes_spaces:
            keep_mask = ~_find_redundant_spaces(data, source_offsets)
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]
        normalised = data.tobytes().replace(b" ", self.space)
        source_offsets = np.repeat(
            source_offsets, np.where(data == _SPACE, len(self.space), 1)
        )
        prefix = self.space if self.adds_space and not self.space_goes_last else b""
        normalised = prefix + normalised
        source_offsets = np.concatenate(
            [np.full(len(prefix), text_start), source_offsets, [len(text)]]
        )
        size = len(normalised)
        while self.squeezes_spaces and normalised.endswith(self.space, 0, size):
            size -= len(self.space)
        suffix = self.space if self.adds_space and self.space_goes_last else b""
        source_offsets = np.concatenate(
            [source_offsets[:size], np.full(len(suffix) + 1, source_offsets[size])],
            dtype=np.int32,
        )
        return normalised[:size] + suffix, source_offsets

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply longest-prefix replacements. Return the bytes, their source offsets and the text's start offset."""
        data = np.frombuffer(text, np.uint8)
        char_bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        # Each character maps to itself by default. The buffer holds the text followed by the map's replacements.
        starts = char_bounds[:-1]
        consumed = char_bounds[1:] - char_bounds[:-1]
        buffer = np.concatenate([data, self.character_map.replacements])
        offsets = starts.copy()
        sizes = consumed.copy()
        for char_idx, length, rule_offsets, rule_sizes in self.character_map.matches(
            data, starts
        ):
            consumed[char_idx], offsets[char_idx], sizes[char_idx] = (
                length,
                len(data) + rule_offsets,
                rule_sizes,
            )
        for match in self.reserved.finditer(text) if self.reserved else ():
            char_idx = np.searchsorted(starts, match.start())
            consumed[char_idx], offsets[char_idx], sizes[char_idx] = (
                len(match[1]),
                match.start(),
                len(match[1]),
            )

        is_applied = np.ones(len(starts), bool)
        for multichar_idx in np.flatnonzero(starts + consumed > char_bounds[1:]):
            if is_applied[multichar_idx]:
                is_applied[
                    multichar_idx
                    + 1 : np.searchsorted(
                        starts, starts[multichar_idx] + consumed[multichar_idx]
                    )
                ] = False
        sizes *= is_applied
        if self.squeezes_spaces:
            is_applied &= (sizes != 1) | (buffer[offsets] != _SPACE)
        output_bounds = counts_to_offsets(sizes)
        rewritten = buffer[
            np.repeat(offsets - output_bounds[:-1], sizes)
            + np.arange(output_bounds[-1])
        ]
        return (
            rewritten,
            np.repeat(starts, sizes),
            char_bounds[np.append(is_applied, True).argmax()],
        )


def _find_redundant_spaces(data: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the leading spaces of replacements that start the text or follow another space."""
    positions = np.arange(len(data))
    is_space = data == _SPACE
    replacement_start = np.maximum.accumulate(
        positions * differs_from_previous(source_offsets)
    )
    run_start = np.maximum.accumulate(positions * differs_from_previous(is_space))
    return is_space & ((run_start == 0) | (run_start < replacement_start))
