"""Byte-pair encoding of text fragments with the vocabulary of a tokenizer file.

A text is cut where no token can span the cut: at white space for vocabularies
with word ends, before a single space for byte-level ones. Most fragments are
common words, so a memo of fragments does most of the work; the merges of a
new fragment run in compiled code. A fragment with anything out of the
ordinary (special strings, control characters, scripts beyond Latin, great
length) goes to the tokenizer library itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken

BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
MEMO_ENTRIES = 800_000
LONGEST_PLAIN = 200
PLAIN = regex.compile(r"[\t\n\r\x20-\x7e¡-ɏ‐-‧]+")
SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids of text fragments, exactly as the tokenizer library gives them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = bool(spec["model"].get("end_of_word_suffix"))
        self.specials = [t["content"] for t in spec["added_tokens"]]
        pattern = BYTE_LEVEL_PATTERN
        if self.words:
            pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        self._load_merges(spec["model"])
        size, to_byte = self.library.get_vocab_size(), byte_characters()
        self.tokens = [self.library.id_to_token(i) for i in range(size)]
        if not self.words:
            self.tokens = [t.encode() if t in self.specials else bytes(to_byte[c] for c in t)
                           for t in self.tokens]

    def _load_merges(self, model: dict) -> None:
        """Ranks of byte strings; a zero byte marks the end of a word."""
        to_byte, suffix = byte_characters(), model.get("end_of_word_suffix") or ""

        def raw(token: str) -> bytes:
            ends = bool(suffix) and token.endswith(suffix)
            body = token[:-len(suffix)] if ends else token
            return bytes(to_byte[c] for c in body) + b"\0" * ends

        vocab = model["vocab"]
        ranks = {bytes([b]): b for b in range(256)}
        ids = {b: vocab[c] for c, b in to_byte.items() if c in vocab}
        if suffix:
            for char, byte in to_byte.items():
                if byte and char + suffix in vocab:
                    ids[len(ranks)] = vocab[char + suffix]
                    ranks[bytes([byte, 0])] = len(ranks)
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = raw(left + right) if not left.endswith(suffix or "\n") else None
            if token is not None and token not in ranks:
                ids[len(ranks)] = vocab[left + right]
                ranks[token] = len(ranks)
        self.ids = [ids.get(rank, -1) for rank in range(len(ranks))]
        self.merger = tiktoken.Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                        special_tokens={})

    def by_library(self, text: str) -> list[int]:
        """The ids the library gives for a whole text."""
        return self.library.encode(text, add_special_tokens=False).ids

    def fragment_ids(self, fragment: str) -> list[int]:
        """The ids of one fragment."""
        end = b"\0" if self.words else b""
        merge, ids = self.merger._encode_single_piece, self.ids
        if len(fragment) <= LONGEST_PLAIN and fragment.isascii() and fragment.removeprefix(" ").isalpha():
            word = fragment.lower() if self.words else fragment
            return [ids[rank] for rank in merge(word.encode() + end)]
        if (len(fragment) > LONGEST_PLAIN or not PLAIN.fullmatch(fragment)
                or any(s in fragment for s in self.specials)):
            return self.by_library(fragment)
        if self.words:
            fragment = unicodedata.normalize("NFC", fragment).lower()
        return [ids[rank] for part in self.pattern.findall(fragment)
                for rank in merge(part.encode() + end)]

    def decoded(self, ids: bytes) -> str:
        """The text that the library gives for packed ids, special tokens kept."""
        if self.words:
            return " ".join(map(self.tokens.__getitem__, array("I", ids)))
        return b"".join(map(self.tokens.__getitem__, array("I", ids))).decode("utf-8", "replace")

    def fragments(self, text: str) -> list[str]:
        """Fragments whose ids, one after the other, are the ids of the text."""
        if self.words:
            return text.split(" ") if SEPARATORS.search(text) else text.split()
        first, *rest = SINGLE_SPACE.split(text)
        return [first, *[" " + r for r in rest]]


class Memo(dict):
    """Ids of fragments seen before, as little-endian unsigned 32-bit integers.

    Keys are what ``text.split`` yields; a byte-level vocabulary puts the space
    before a fragment back. ``text_ids`` gives the ids of a whole text.
    """

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab, self.lead = vocab, "" if vocab.words else " "

    def __missing__(self, piece: str) -> bytes:
        if self.lead and (not piece or piece[0].isspace() or piece[-1].isspace()):
            raise ValueError("white space beside a cut")
        found = self[piece] = self.packed(self.lead + piece)
        return found

    def packed(self, fragment: str) -> bytes:
        """The ids of a fragment as bytes."""
        return array("I", self.vocab.fragment_ids(fragment)).tobytes()

    def text_ids(self, text: str) -> bytes:
        """The ids of a text as bytes."""
        if len(self) > MEMO_ENTRIES:
            self.clear()
        if self.vocab.words:
            return b"".join(map(self.__getitem__, self.vocab.fragments(text)))
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise ValueError("white space beside a cut")
            if not first and rest:
                return b"".join(map(self.__getitem__, rest))
            return self.packed(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return b"".join(map(self.packed, self.vocab.fragments(text)))


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each worker process."""
    return Vocabulary(path)


@lru_cache(maxsize=2)
def memo(path: str) -> Memo:
    """The memo of a worker process for a vocabulary; tasks in one process share it."""
    return Memo(vocabulary(path))
