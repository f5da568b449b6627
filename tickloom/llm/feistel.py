"""Keyed permutations of integer ranges of any size: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import hmac
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10


class Permutation:
    """A permutation of ``range(size)`` determined by ``key``. Each ``domain`` gives an independent permutation."""

    def __init__(self, key: bytes, domain: str, size: int):
        self._key = hmac.digest(key, f"{domain}:{size}".encode(), "sha256")
        self._size = size
        self._side = math.isqrt(size - 1) + 1

    def encrypt(self, value: int) -> int:
        """Encrypt ``value``. The network's range is rounded up to a perfect square, so cycle-walk until below ``size``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_NUM_ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        """Decrypt ``value``. Inverse of :meth:`encrypt`."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _noise(self, round_index: int, half_block: int) -> int:
        hasher = hashlib.shake_256(self._key + f"{round_index}:{half_block:x}".encode())
        return int.from_bytes(hasher.digest(self._side.bit_length() // 8 + 16))


class Cipher:
    """Map each value to its successor in a keyed ordering of its domain, or to its predecessor if ``reverse`` is set.

    Unlike the underlying permutation, this mapping has no fixed points.
    """

    def __init__(self, key: bytes, reverse: bool = False):
        self._key = key
        self._stride = -1 if reverse else 1

    def number(self, domain: str, value: int, size: int) -> int:
        """Return the replacement for ``value`` within ``range(size)``."""
        permutation = Permutation(self._key, domain, size)
        return permutation.decrypt((permutation.encrypt(value) + self._stride) % size)

    def choices(
        self, domain: str, values: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Replace ``values`` as a single mixed-radix number, keeping each element within its own alphabet."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(domain, rank, math.prod(map(len, alphabets)))
        replacements = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            replacements.append(alphabet[index])
        return replacements[::-1]
