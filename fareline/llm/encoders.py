"""Token ids and counts of whole texts, word by word.

Encoding a word takes microseconds and looking it up takes nanoseconds, so
each Python worker remembers the words it has met.  A text is cut only where
the tokenizer cuts as well, so the result is that of the whole text;
tokenizers and texts for which this is not certain are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache

import pyarrow.fs as fs

# Words of at most 64 characters that one Python worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 400_000
# Byte-level ids cost the most to find again.
REMEMBERED_IDS = 800_000

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# A word of letters, with ASCII punctuation other than apostrophes behind it.
LATIN_WORD = re.compile(rf"([{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=8)
def file_digest(path: str) -> str:
    """SHA-256 of a tokenizer file: the version that stored counts belong to."""
    with fs.LocalFileSystem().open_input_stream(path) as file:
        return hashlib.sha256(file.read()).hexdigest()


class Remembered(dict):
    """Values by word; starts anew when full, which bounds its memory."""

    def __init__(self, value, limit: int = REMEMBERED_WORDS) -> None:
        super().__init__()
        self._value, self._limit = value, limit

    def __missing__(self, word: str):
        value = self._value(word)
        if len(word) > 64:
            return value
        if len(self) >= self._limit:
            self.clear()
        self[word] = value
        return value


class JsonEncoder:
    """Ids of a ``tokenizers`` file, as little-endian unsigned 32-bit integers.

    Byte-level BPE starts a new piece at a blank before a non-blank character,
    whatever follows, so such texts are cut there.
    """

    _blanks = re.compile(r" \s")
    _cut = re.compile(r" (?=\S)")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        config = json.loads(self._tokenizer.to_str())
        split = config["pre_tokenizer"] or {}
        self._by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and config["model"]["type"] == "BPE"
            and not any(config[k] for k in ("normalizer", "truncation", "padding"))
            and not config["model"].get("dropout")
        )
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write bytes without a printable character as U+0100 and up.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        other = [b for b in range(256) if b not in printable]
        self._letters = {b: chr(256 + i) for i, b in enumerate(other)}
        self._words = Remembered(lambda word: self._piece(" ", word), REMEMBERED_IDS)
        self._starts = Remembered(lambda word: self._piece("", word))

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, blank: str, word: str) -> bytes:
        """Ids of a word with the blank before it, if any."""
        head, newline, tail = word.partition("\n")
        if newline and head and tail and not head[-1].isspace() and not tail[0].isspace():
            return (self._words if blank else self._starts)[head] + self._starts["\n"] + self._starts[tail]
        if not (found := LATIN_WORD.fullmatch(word)):
            return self._whole(blank + word)
        letters, marks = found.groups()
        if marks:
            return (self._words if blank else self._starts)[letters] + self._starts[marks]
        written = (blank + letters).encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def ids(self, text: str) -> bytes:
        if not self._by_word or any(special in text for special in self._specials):
            return self._whole(text)
        first, *rest = self._cut.split(text) if self._blanks.search(text) else text.split(" ")
        return self._starts[first] + b"".join(map(self._words.__getitem__, rest))

    def count(self, text: str) -> int:
        return len(self.ids(text)) // 4


class PieceEncoder:
    """Counts of a ``sentencepiece`` model.

    No piece of the usual models goes on behind a blank, so words are encoded
    apart from each other.  Only runs of blanks make pieces of their own.
    """

    _cut = re.compile(r"(?<=[^ ]) (?=[^ ])")

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        crossing = re.compile("[^▁]▁")
        probe = " Ａ  ﬁ\t"
        self._by_word = (
            self._model.encode("a", out_type=str)[0].startswith("▁")
            and self._model.normalize(probe) == "▁" + probe.replace(" ", "▁")
            and not any(crossing.search(self._model.id_to_piece(i)) for i in range(len(self._model)))
        )
        self._words = Remembered(self._whole)

    def _whole(self, text: str) -> int:
        return len(self._model.encode(text))

    def count(self, text: str) -> int:
        if not self._by_word or "▁" in text:
            return self._whole(text)
        plain = "  " not in text and text[:1] != " " and text[-1:] != " "
        return sum(map(self._words.__getitem__, text.split(" ") if plain else self._cut.split(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> JsonEncoder | PieceEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    return PieceEncoder(path) if path.endswith(".model") else JsonEncoder(path)
