"""Synthetic text for tests. All words, insults, addresses and pages here are fictional."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Internal and output column names of the operators, used to test collisions with input columns.
CONFLICTING_COLUMNS = (
    "id doc rank digest content suspect row_key component size block slot start cell draw number"
    " name score kept host path query document rule verdict prompt"
).split()


def words(count: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [_word(rng.randrange(vocabulary)) for _ in range(count)]


def prose(count: int, seed: object, vocabulary: int = 5000) -> str:
    return " ".join(words(count, seed, vocabulary))


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    tokens = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}-{position}"
    return " ".join(tokens)


def _word(word_id: int) -> str:
    syllables = "ba de fi go ku la me ni po ré".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))
