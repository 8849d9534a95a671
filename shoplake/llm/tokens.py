"""Token ids of whole texts, with the ids of each word remembered between texts."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_000_000
_loaded: dict[str, CachedTokenizer] = {}


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = CachedTokenizer(path)
    return _loaded[path]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible ones for themselves, others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class CachedTokenizer(dict):
    """Maps a word to its ids as little-endian 32-bit numbers, filled as words turn up.

    Some vocabularies drop white space and never look across it; a text's ids
    are then those of its words in a row, and as most words recur, looking them
    up is many times faster than encoding every text. Other vocabularies, and
    texts that name a special token, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = kinds == ["NFC", "Replace", "Lowercase"] and steps[0].get("behavior") == "Removed" and steps[0].get("invert") is True
        if self.by_word:
            self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
            self.letters = _byte_letters()
            self.ends = tuple(".,:;!?")
            self.model = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in self.ends and word[-2:-1].isalpha():  # a letter and a mark are always apart
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", [t.id for p in self._pieces(word) for t in self.model(p)]).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _pieces(self, word: str) -> list[str]:
        if word.isascii():  # each visible ASCII letter stands for its own byte
            return self.split(word.lower())
        if max(word) < "ɐ":
            plain = self.split(unicodedata.normalize("NFC", word).lower())
            return [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in plain]
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text without special tokens around it; NULL is empty."""
        text = text or ""
        if not self.by_word or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        try:
            text.encode("latin-1")
            text = text.lower()  # in these letters case folds one by one, so fewer spellings need remembering
        except UnicodeEncodeError:
            pass
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), dtype="<u4")
