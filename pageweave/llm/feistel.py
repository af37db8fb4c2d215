"""Format-preserving encryption: keyed permutations of finite sets of integers or strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

ROUNDS = 10


class FeistelCipher:
    """A Feistel network over an integer domain, with cycle walking (Black and Rogaway, 2002).

    The round function is SHAKE-256 of the key, a tweak, the round index and one half of the value.
    Each tweak selects an independent permutation. With `inverse=True`, every method decrypts.
    """

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def number(self, value: int, size: int, tweak: str) -> int:
        """Map `value` through a keyed permutation of the integers from 0 to `size - 1`."""
        modulus = math.isqrt(size - 1) + 1
        # Eight extra bytes make the modulo bias negligible.
        n_bytes = modulus.bit_length() // 8 + 9
        prefix = self._key + f"{size:x}/{tweak}".encode()

        def round_function(round_index: int, half: int) -> int:
            message = prefix + bytes([round_index]) + half.to_bytes(n_bytes, "big")
            return int.from_bytes(hashlib.shake_256(message).digest(n_bytes), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encrypt a sequence, keeping each symbol within the alphabet for its position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]

    def text(
        self,
        text: str,
        classes: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], bool] = lambda _: True,
    ) -> str:
        """Encrypt `text` to a valid string with the same character class at each position.

        Characters outside `classes` are unchanged. `text` must itself satisfy `is_valid`, or cycle
        walking may never terminate.
        """
        alphabets = [
            next((char_class for char_class in classes if c in char_class), c)
            for c in text
        ]
        while not is_valid(text := "".join(self.symbols(text, alphabets, tweak))):
            pass
        return text
