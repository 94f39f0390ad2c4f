"""Invented text for the tests."""

import random


def prose(rng: random.Random, words: int) -> str:
    """Invented words, with some white space of other kinds."""
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    return "".join(word() + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(words))
