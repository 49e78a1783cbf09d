"""Texts that tests make up."""

from __future__ import annotations

import random


def words(seed: int, n: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> list[str]:
    """Words made up for the test."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]
