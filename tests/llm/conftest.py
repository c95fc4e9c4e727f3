import random

import pytest

#: Values for the texts that tests build: none, blank, non-ASCII, repeated and very long ones.
ODD_TEXTS = [None, "", " \n\t", "Ünïcode—straße 漢字 café", "a", "A b", "\x00 nul", "x " * 30000, "y" * 70000]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    return list(ODD_TEXTS)


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of n words, the same for each seed."""
    vocabulary = [f"w{i}" for i in range(400)]

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    return make
