"""Encode texts word by word with a public tokenizer, remembering the words seen.

A byte-level tokenizer never joins characters across a plain space between two
visible characters: the space opens the next pre-token. So the ids of a text are
those of its space-separated words, one after the other, and a word met before
needs no merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
from tokenizers import Tokenizer

#: Words kept in one Python worker, and the longest that is kept. Both bound memory only, not results.
MAX_WORDS, MAX_LENGTH = 500_000, 64

PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: The letter that stands for each byte in a byte-level vocabulary: visible Latin-1 characters for themselves, then the rest from 256 on.
VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether a text may be encoded word by word: byte-level BPE with nothing that looks across a space."""
    config = json.loads(tokenizer_json)
    pre = config.get("pre_tokenizer") or {}
    return (
        pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not config.get("normalizer")
        and config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in config["added_tokens"])
    )


def load(tokenizer_json: str) -> Tokenizer:
    """The tokenizer, without truncation or padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer_json: str) -> dict[str, int]:
    """The words that, after a space, encode as one token, with its id.

    Proved by encoding every vocabulary string that starts with a space: a
    string of the vocabulary need not be what merging its bytes leads to.
    """
    if not splits_at_spaces(tokenizer_json):
        return {}
    tokenizer = load(tokenizer_json)
    strings = (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()))
    words = [s[1:] for s in strings if s[:1] == " " and len(s) > 1 and not re.search(r"\s", s[1:])]
    encoded = tokenizer.encode_batch([f" {w}" for w in words], add_special_tokens=False)
    return {w: e.ids[0] for w, e in zip(words, encoded) if len(e.ids) == 1}


class _Uneven(Exception):
    """A word begins or ends with white space, so its neighbours matter."""


class WordTable(dict):
    """For each word after a space, `value` of its token ids. Begins with `known` and learns the rest."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], Any], known: dict[str, Any]) -> None:
        super().__init__(known)
        self.known, self.value, self.tokenizer, self.by_word = known, value, load(tokenizer_json), splits_at_spaces(tokenizer_json)

        self.model, self.marks = self.tokenizer.model, {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ".,;:!?\n"}

    def encode(self, text: str) -> Any:
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids_of(self, text: str) -> list[int]:
        """Token ids of a word, or of a space and a word.

        Lines of a word are encoded apart, and so is a mark after Latin letters; such
        letters are one pre-token, which the model merges directly.
        """
        if self.by_word:
            head, line, tail = text.partition("\n")
            if line and head.strip() and tail and not head[-1].isspace() and not tail[0].isspace():
                return self.ids_of(head) + self.marks[line] + self.ids_of(tail)
            whole = text[:-1] if text[-1] in self.marks else text
            letters = whole[1:] if whole[:1] == " " else whole
            if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
                mapped = whole.replace(" ", BYTE_LETTERS[32]) if letters.isascii() else whole.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = [t.id for t in self.model.tokenize(mapped)]
                return ids if whole is text else ids + self.marks[text[-1]]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> Any:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        value = self.value(self.ids_of(f" {word}"))
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
                self.update(self.known)
            self[word] = value
        return value

    def values_of(self, text: str) -> Iterable[Any]:
        """Values of consecutive pieces of `text` whose ids, joined, are the ids of the text."""
        if not self.by_word:
            return [self.encode(text)]
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace() or not first and words:
                raise _Uneven
            return [self.value(self.ids_of(first)) if first else self.value([]), *map(self.__getitem__, words)]
        except _Uneven:
            first, *words = PLAIN_SPACE.split(text)
            return [self.encode(first), *(self.get(w) or self.encode(f" {w}") for w in words)]


_tables: dict[tuple[int, str | None], WordTable] = {}


def word_table(tokenizer_json: str, kind: str | None, known: dict[str, Any]) -> WordTable:
    """This worker's table of token counts, or of ids as bytes of the integer `kind`. Later tasks find the words of earlier ones."""
    key = (hash(tokenizer_json), kind)
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordTable(tokenizer_json, len if kind is None else lambda ids: np.array(ids, kind).tobytes(), known)
    return _tables[key]
