"""Invented words for tests."""

from __future__ import annotations

import random


def prose(rng: random.Random, words: int, alphabet: str = "abcdefghij") -> str:
    """Invented words."""
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(words))
