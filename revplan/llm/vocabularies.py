"""Byte-level BPE vocabularies as ranks of byte strings, the form in which they encode fastest."""

from __future__ import annotations

import json


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 for itself, others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ranks(tokenizer_file: str, end_mark: str = "", end: bytes = b"") -> dict[bytes, int]:
    """Id of each token's bytes, without special tokens; a token that ends in ``end_mark`` has ``end`` in its place.

    In these vocabularies ids rise in the order of the merges, so they serve as ranks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    special, alphabet = {token["content"] for token in vocabulary["added_tokens"]}, byte_alphabet()
    ranks = {}
    for token, number in vocabulary["model"]["vocab"].items():
        if token not in special:
            plain = token.removesuffix(end_mark)
            ranks[bytes(map(alphabet.__getitem__, plain)) + (end if plain != token else b"")] = number
    return ranks
