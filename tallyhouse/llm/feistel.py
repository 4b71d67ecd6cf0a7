"""Format-preserving keyed permutations of bounded integers and formatted strings."""

import hashlib
import math
import string
from collections.abc import Callable
from dataclasses import dataclass, field

NUM_ROUNDS = 10
ALPHABETS = (string.digits, string.ascii_lowercase)


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network over two halves of arbitrary size. Set `inverse` to decrypt with the same key.

    A `tweak` selects an independent permutation, providing domain separation between different kinds of value.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute the valid integers below `domain_size`, cycle walking until the result is valid."""
        if not (0 <= value < domain_size and is_valid(value)):
            raise ValueError("Only valid values can be permuted")
        high_modulus = math.isqrt(domain_size - 1) + 1
        moduli = high_modulus, -(-domain_size // high_modulus)
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}|{domain_size}|".encode()
        )
        rounds, sign = (
            (range(NUM_ROUNDS)[::-1], -1) if self.inverse else (range(NUM_ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, moduli[1]))
            for round_idx in rounds:
                side = round_idx % 2
                round_hash = keyed_hash.copy()
                round_hash.update(f"{round_idx}|{halves[1 - side]}".encode())
                offset = int.from_bytes(
                    round_hash.digest(moduli[side].bit_length() // 8 + 9)
                )
                halves[side] = (halves[side] + sign * offset) % moduli[side]
            value = halves[0] * moduli[1] + halves[1]
            if value < domain_size and is_valid(value):
                return value

    def characters(self, text: str, tweak: str) -> str:
        """Permute the digits and lowercase ASCII letters of `text` as one mixed-radix integer.

        Each position keeps its character class, and all other characters are unchanged.
        """
        positions = [
            (pos, alphabet)
            for pos, char in enumerate(text)
            for alphabet in ALPHABETS
            if char in alphabet
        ]
        value, domain_size = 0, 1
        for pos, alphabet in positions:
            value = value * len(alphabet) + alphabet.index(text[pos])
            domain_size = domain_size * len(alphabet)
        value = self.number(value, domain_size, tweak)
        chars = list(text)
        for pos, alphabet in reversed(positions):
            value, index = divmod(value, len(alphabet))
            chars[pos] = alphabet[index]
        return "".join(chars)
