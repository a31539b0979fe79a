"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su tä ve wi".split()
_STOP_WORDS = "the of and to a in is that".split()

# Names the operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *"doc row fingerprint group node size score position origin digest shard slot spans".split(),
    *"n_words kept text_hash line key order rank _input_0".split(),
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "\n\nÉcole  İstanbul ß 𝔘nicode 日本語 text wide \x00 nul\r\n",
    "x" * 3000,
    "word " * 3000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a line of random text that shares only common words with text from other seeds."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def numbered(texts: list[str | None], seed: int = 0) -> list[tuple[int, str | None]]:
    """Pair the texts with shuffled IDs, some negative and some outside the 32-bit range."""
    ids = [
        (index - 3) * (2**33 if index % 7 == 0 else 1) for index in range(len(texts))
    ]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted([find_root(left), find_root(right)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}
