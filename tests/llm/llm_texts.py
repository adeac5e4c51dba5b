"""Made-up prose."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "light", "under", "market", "seven", "quiet", "Äpfel", "garden", "window", "paper", "north"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "s", "ed", "er"]) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))
