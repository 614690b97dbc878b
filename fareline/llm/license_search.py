"""Licence notices in texts, exact and with small errors.

A notice with at most k errors holds one of k + 1 parts of the phrase without
any (the errors cannot lie in all of them).  So plain substring search for the
parts finds all candidates, and only their surroundings are matched with
errors allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Phrases whose exact places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices that are also found with errors, one for every ten characters.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "mit license": "mit",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
}
CHARACTERS_PER_ERROR = 10

# Words are ASCII letters and digits and whatever is not ASCII.
_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def seeds(phrase: str, errors: int) -> list[tuple[int, bytes]]:
    """The phrase in errors + 1 parts of about equal length, with their positions."""
    cuts = [len(phrase) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, phrase[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=64)
def _searches(notices: tuple[tuple[str, str], ...], per_error: int) -> list[tuple]:
    found = []
    for phrase, label in notices:
        errors = len(phrase) // per_error
        pattern = regex.compile(rf"(?<= )(?:{regex.escape(phrase, special_only=True)}){{e<={errors}}}(?= )", regex.BESTMATCH)
        found.append((phrase, label, errors, seeds(phrase, errors), pattern))
    return found


def normalised(text: str) -> bytes:
    """The words in lower case (A-Z only), each between single blanks, in UTF-8."""
    words = text.encode("utf-8", "surrogatepass").lower().translate(_SEPARATORS).split(b" ")
    return b" " + b" ".join(filter(None, words)) + b" "


def _places(words: bytes, part: bytes) -> Iterator[int]:
    at = words.find(part)
    while at >= 0:
        yield at
        at = words.find(part, at + 1)


def word_index(words: bytes) -> Callable[[int], int]:
    """Counts the words before a place; places that ascend cost one pass over the text."""
    at = n = 0

    def before(place: int) -> int:
        nonlocal at, n
        n = n + words.count(b" ", at, place) if place >= at else words.count(b" ", 0, place)
        at = place
        return n

    return before


def exact_places(words: bytes, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(word index, label) wherever the words of a phrase stand in a row."""
    found = [(at, label) for phrase, label in phrases.items() for at in _places(words, f" {phrase} ".encode())]
    index = word_index(words)
    return [(index(at), label) for at, label in sorted(found)]


def fuzzy_places(words: bytes, notices: dict[str, str], per_error: int = CHARACTERS_PER_ERROR) -> list[dict]:
    """Notices with at most one error per ``per_error`` characters: label, first and
    last word, errors, score (1 without errors) and the matched words."""
    found: dict[tuple, dict] = {}
    for phrase, label, errors, parts, pattern in _searches(tuple(notices.items()), per_error):
        tried, index = -1, word_index(words)
        for start in sorted({at - offset for offset, part in parts for at in _places(words, part)}):
            if start <= tried:
                continue
            # Characters outside ASCII take up to four bytes, and each error may be one.
            low = max(0, start - 4 * errors - 1)
            around = words[low : max(0, start) + len(phrase) + 4 * errors + 1].decode("utf-8", "ignore")
            if match := pattern.search(around):
                tried = start + errors
                first = index(low) + around.count(" ", 0, match.start()) - 1
                wrong = sum(match.fuzzy_counts)
                found[first, label] = {
                    "label": label,
                    "first_word": first,
                    "last_word": first + match[0].strip().count(" "),
                    "errors": wrong,
                    "score": 1 - wrong / len(phrase),
                    "found": match[0],
                }
    return [found[k] for k in sorted(found)]


NOTICE_TYPE = "struct<label: string, first_word: long, last_word: long, errors: long, score: double, found: string>"
SCAN_COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    f"score double, notices array<{NOTICE_TYPE}>"
)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document with its exact places and its notices.

    ``n_base`` counts exact places, ``first_word`` and ``last_word`` are the
    smallest and largest of their starts (null without any); ``labels`` joins
    those of both searches; ``score`` is that of the best match, 0 without one;
    ``notices`` lists the matches with their spans in words.  Null texts count
    as empty, repeated rows give a row each, and the time for a text grows with its
    length.  Texts are scanned where they are read: nothing is shuffled.
    """
    struct = pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()), ("score", pa.float64()), ("found", pa.string())]
    )
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(struct)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = normalised(text or "")
                exact = exact_places(words, phrases)
                fuzzy = fuzzy_places(words, notices)
                starts, base = [at for at, _ in exact] or [None], {label for _, label in exact}
                labels = base | {x["label"] for x in fuzzy}
                score = max([0.0, *(1.0 for _ in exact[:1]), *(x["score"] for x in fuzzy)])
                n_words = words.count(b" ") - 1 if len(words) > 2 else 0
                rows.append(
                    (doc_id, n_words, len(exact), starts[0], starts[-1], ",".join(sorted(base)), ",".join(sorted(labels)), score, fuzzy)
                )
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(scan, SCAN_COLUMNS)
