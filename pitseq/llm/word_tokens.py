"""Token ids of whole texts under a word-level byte-pair vocabulary.

The vocabulary file is that of the ``tokenizers`` library, with lower-cased
words and an end-of-word mark. The ids are the ones its tokenizer gives;
merging runs on a rank table made from the same file, in which a line feed
stands for the mark, because that is several times as fast. White space always
ends a word, so the ids of short words are remembered.
"""

from __future__ import annotations

import json
import unicodedata
from array import array

import regex
import tiktoken

#: How the vocabulary's tokenizer splits lower-cased text into pieces; white space is dropped.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
REMEMBERED_WORDS, REMEMBERED_BYTES = 300_000, 64


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokens(dict):
    """Maps a word (UTF-8, without white space) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        file, letters = json.loads(vocabulary), byte_letters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {}
        for token, rank in file["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in word) + b"\n" * (word != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def plain(self, text: str) -> list[int]:
        # Lower-casing goes letter by letter, so a sigma at the end of a word gets no form of its own.
        folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.merge("\n".join([*PIECE.findall(folded), ""]))

    def __missing__(self, word: bytes) -> bytes:
        ids = array("I")
        for part in self.split(word.decode("utf-8", "replace")):
            ids.extend([self.special[part]] if part in self.special else self.plain(part))
        if len(word) <= REMEMBERED_BYTES and len(self) < REMEMBERED_WORDS:
            self[word] = ids.tobytes()
        return ids.tobytes()

    def text(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))
