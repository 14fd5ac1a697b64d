"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "One  Two\tthree",
    "one two three",
    "ÉCOLE école  no break\x85here \x1c\x00 ▁mark <s> </s> <unk> <0x41>",
    "日本語のテキスト 🙂🙂 𝔘𝔫𝔦 ไทย",
    "a " * 300,
    "a" * 700,
    " " * 150 + "x" + " " * 33,
    "line\r\nline\r\n\r\nline\nline\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "st", "ou", "é", "ß"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return edited


def generate_corpus_with_duplicates(
    seed: int, families: int = 12, num_docs: int = 220
) -> list[tuple[int, str | None]]:
    """Generate (doc_id, text) rows with unique texts, exact and near duplicates, excerpts and edge cases.

    IDs are non-contiguous and include very large and negative values.
    """
    rng = random.Random(seed)
    originals = [
        generate_random_words(rng, rng.randint(30, 140)) for _ in range(families)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    while len(texts) < num_docs:
        original = originals[
            min(
                rng.randrange(families),
                rng.randrange(families),
                rng.randrange(families),
            )
        ]
        start = rng.randrange(len(original))
        excerpt = [
            *generate_random_words(rng, rng.randint(0, 20)),
            *original[start : start + rng.randint(10, 60)],
            *generate_random_words(rng, 3),
        ]
        variants = [
            excerpt,
            excerpt * 2,
            generate_random_words(rng, 50),
            *(apply_random_edits(rng, original, n) for n in (0, 1, 2, 3, 6)),
        ]
        texts.append(
            "".join(
                word + rng.choice([" "] * 12 + ["\n", "  "])
                for word in rng.choice(variants)
            )
        )
    rng.shuffle(texts)
    return list(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-500, 100_000), num_docs - 2)],
            texts,
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted([component_ids[src], component_ids[dst]])
        component_ids.update(
            {
                node: min_label
                for node, label in component_ids.items()
                if label == max_label
            }
        )
    return component_ids
