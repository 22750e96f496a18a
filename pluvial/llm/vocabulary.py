"""Byte-pair vocabularies read from a ``tokenizers`` JSON file.

The file's path is always an argument; where a stored query needs a default, it
comes from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import json
import os

#: How byte-level vocabularies split text before merging: contractions, then runs of
#: letters, digits or other signs with one space before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = {}, 256
    for b in range(256):
        letters[chr(b if b in printable else spare)] = b
        spare += b not in printable
    return letters


def read_vocabulary(path: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """Token ids, merges in order of rank, and the strings that texts may hold as special tokens."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    return stored["model"]["vocab"], merges, {t["content"]: t["id"] for t in stored["added_tokens"]}


def encoder(path: str):
    """A fast encoder that gives the same ids as the ``tokenizers`` library for this file."""
    import tiktoken

    vocab, merges, special = read_vocabulary(path)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
