"""Command-line entry point for the corpus jobs: ``python -m tallyhouse.llm <job> --help``."""

from tallyhouse.__main__ import main
from tallyhouse.llm import (
    chat,
    classifiers,
    decontamination,
    near_duplicates,
    negative_mining,
    repeats,
    spelling,
    tokenization,
    toxicity,
    vector_search,
)

JOB_MODULES = [
    classifiers,
    toxicity,
    near_duplicates,
    repeats,
    spelling,
    decontamination,
    tokenization,
    chat,
    vector_search,
    negative_mining,
]

if __name__ == "__main__":
    main(JOB_MODULES)
