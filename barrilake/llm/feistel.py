"""Keyed permutations of finite sets, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Maps each element of a set to its successor in a keyed cyclic order, or to its predecessor if ``reverse`` is set.

    The Feistel network defines the order. Applying it directly would occasionally map a value to itself, exposing the
    plaintext.
    """

    key: bytes = field(repr=False)
    reverse: bool = False

    def _network(self, value: int, domain_size: int, tweak: str, direction: int) -> int:
        """Apply the keyed permutation of ``range(domain_size)`` if ``direction`` is 1, or its inverse if it is -1."""
        modulus = math.isqrt(domain_size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )
        while True:
            halves = list(divmod(value, modulus))
            for round_index in range(_N_ROUNDS)[::direction]:
                target = round_index % 2
                round_hash = keyed_hash.copy()
                round_hash.update(
                    bytes([round_index]) + halves[1 - target].to_bytes(n_bytes, "big")
                )
                halves[target] = (
                    halves[target]
                    + direction * int.from_bytes(round_hash.digest(n_bytes + 8), "big")
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size:
                return value

    def permute(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] | None = None,
    ) -> list:
        """Map ``symbols`` to another sequence drawn from the per-position ``alphabets``.

        If ``is_valid`` is given, the input must satisfy it, and the result will too.
        """
        domain_size = math.prod(map(len, alphabets))
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        position = self._network(value, domain_size, tweak, 1)
        while True:
            position = (position + (-1 if self.reverse else 1)) % domain_size
            value = self._network(position, domain_size, tweak, -1)
            candidate = []
            for alphabet in reversed(alphabets):
                value, index = divmod(value, len(alphabet))
                candidate.insert(0, alphabet[index])
            if is_valid is None or is_valid(candidate):
                return candidate
