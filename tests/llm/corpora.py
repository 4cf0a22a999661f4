"""Synthetic test corpus generators and a brute-force reference implementation of connected components."""

import random

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words with a skewed frequency distribution, including long and non-ASCII words."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("tnéaiorsle"[int(digit)] + "u" * (rank % 3) for digit in str(rank * 7))
        for rank in ranks
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near duplicate of `text` with `n_edits` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
