"""Byte-level BPE vocabularies as stored in the JSON files of public tokenizers."""

from __future__ import annotations

import json
from functools import lru_cache

# The split pattern of byte-level BPE tokenizers: contractions, words, numbers, other
# characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, as ``\s`` of the split pattern reads it. A white-space character
# after any other character always begins a new piece: no alternative of the pattern
# continues from a non-space into a space. Texts can be cut there without changing a token.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _byte_of_character() -> dict[str, int]:
    """How vocabulary files write bytes: visible Latin-1 characters stand for themselves,
    the other bytes take the characters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelVocabulary:
    """Tokens, merges and special tokens of one byte-level BPE file."""

    def __init__(self, text: str):
        data = json.loads(text)
        model, split = data["model"], data.get("pre_tokenizer") or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not data.get("normalizer")
                 and not model.get("ignore_merges") and not model.get("dropout"))
        if not plain:
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        byte = _byte_of_character()
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()
                    if token not in self.specials}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [tuple(self.ids[bytes(byte[c] for c in part)] for part in pair) for pair in pairs]
        self.made = [self.ids[bytes(byte[c] for c in a + b)] for a, b in pairs]
        if self.made != sorted(set(self.made)):
            raise ValueError("token ids must follow the order of the merges")
        self.bytes_of = {i: token for token, i in self.ids.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.specials.items()}


@lru_cache(maxsize=2)
def vocabulary(text: str) -> ByteLevelVocabulary:
    """The parsed vocabulary, kept per Python worker."""
    return ByteLevelVocabulary(text)


def read_vocabulary_file(path: str) -> str:
    """The text of a vocabulary file, read where the job is submitted."""
    with open(path, encoding="utf-8") as source:
        return source.read()
