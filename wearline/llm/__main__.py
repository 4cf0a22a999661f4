"""CLI for the corpus jobs, run with `python -m wearline.llm` or spark-submit."""

from wearline.__main__ import main
from wearline.llm import (
    alignment,
    chat,
    collisions,
    decontamination,
    jaccard,
    licenses,
    mixture,
    neighbours,
    pseudonyms,
    spelling,
    substrings,
    toxicity,
)

JOB_MODULES = [
    substrings,
    jaccard,
    neighbours,
    collisions,
    decontamination,
    toxicity,
    pseudonyms,
    licenses,
    spelling,
    chat,
    alignment,
    mixture,
]

if __name__ == "__main__":
    main(modules=JOB_MODULES)
