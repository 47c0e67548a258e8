"""Reading vocabularies of byte-level byte-pair encodings."""

from __future__ import annotations

import base64
import json
import re
from dataclasses import dataclass

import regex

from starmart.udf import ship_by_value

ship_by_value(__name__)

# How text is split before merging: contractions, words, numbers and marks with the space before them, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Python's \s takes in four control characters that tokenizer libraries don't count as white space.
SPLIT = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                      .replace(r"\S", r"\P{White_Space}"))
# The same rule for texts of common Latin letters, which the standard library's engine splits twice as fast.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f"
BEYOND_LATIN = re.compile(f"[^\t\n\r -~{LETTERS}]")
SPLIT_LATIN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^ \t\n\r0-9{LETTERS}]+|[ \t\n\r]+(?![^ \t\n\r])|[ \t\n\r]+")


def pre_tokens(text: str) -> list[str]:
    """The pieces of ``text`` inside which merges happen; joined, they give the text."""
    return (SPLIT if BEYOND_LATIN.search(text) else SPLIT_LATIN).findall(text)


@dataclass(frozen=True)
class ByteLevelBpe:
    """Ids by token bytes, merges as (left id, right id, merged id) from first to last, and special tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a JSON vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def read_json(path: str) -> ByteLevelBpe:
    """A vocabulary in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    stands_for = _byte_characters()
    by_name = content["model"]["vocab"]
    ids = {bytes(stands_for[c] for c in name): n for name, n in by_name.items() if name not in special}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"])
    return ByteLevelBpe(ids, [(by_name[a], by_name[b], by_name[a + b]) for a, b in pairs], special)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids, from lines of base64 and number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
