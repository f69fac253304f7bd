"""Token ids of byte-level BPE vocabularies, and the bytes that tokens stand for."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern sees it, in runs too long for its look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{1000,}")


@dataclass
class Vocabulary:
    """A tokenizer file's ordinary tokens as bytes, and its special ones by name."""

    ranks: dict[bytes, int]
    special: dict[str, int]


def read_vocabulary(file: str) -> Vocabulary:
    """Read the JSON file of a byte-level BPE tokenizer.  It writes each byte as a
    visible character: itself where it is one, else the next free code point from 256 on."""
    with open(file, encoding="utf-8") as f:
        tokenizer = json.load(f)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    special = {token["content"]: token["id"] for token in tokenizer.get("added_tokens", [])}
    return Vocabulary({bytes(byte_of[c] for c in token): rank
                       for token, rank in tokenizer["model"]["vocab"].items() if token not in special}, special)


class Encoder:
    """Turns texts into ids; make one in each task.  The names of special tokens
    in a text give their ids if ``special`` is set, else they are ordinary text."""

    def __init__(self, vocabulary: Vocabulary, special: bool = False):
        import tiktoken
        self.special = vocabulary.special if special else {}
        self.names = re.compile("|".join(f"({re.escape(name)})" for name in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=vocabulary.ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for name in self.names.finditer(text):
            parts += [*self._plain(text[at:name.start()]), np.array([self.special[name[0]]], np.uint32)]
            at = name.end()
        parts += self._plain(text[at:])
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def _plain(self, text: str) -> list[np.ndarray]:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # A run is merged as one piece, but for a last character before other text.
            end = run.end() - (run.end() < len(text))
            parts += [self.split.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      self.whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        return [*parts, self.split.encode_to_numpy(text[at:], disallowed_special=())]
