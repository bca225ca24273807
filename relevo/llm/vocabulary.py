"""A byte-level BPE vocabulary, read from the .json file of a public tokenizer.

The file's own library is exact but slow on single words, so short strings go
through a second library's merge routine over the same entries.  Texts that
contain special strings or unclear white space always take the first.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Control characters that some libraries count as white space and others don't.
UNCLEAR = re.compile("[\x1c-\x1f\x85]")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    def __init__(self, path: str):
        self.path = path
        tokenizer = Tokenizer.from_file(path)
        if json.loads(tokenizer.to_str())["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level vocabulary")
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        letters = byte_letters()
        self.entries = {
            bytes(letters[c] for c in entry): i
            for entry, i in tokenizer.get_vocab().items()
            if entry not in self.special
        }
        self.merge = tiktoken.Encoding(
            "vocabulary", pat_str=PIECES, mergeable_ranks=self.entries, special_tokens={}
        ).encode_ordinary

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Loaded again when a text needs it: it is large, and few do."""
        return Tokenizer.from_file(self.path)

    def plain(self, text: str) -> bool:
        """Whether ``merge`` is exact for this text and its parts."""
        return not any(s in text for s in self.special) and not UNCLEAR.search(text)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
