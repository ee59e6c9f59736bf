"""Token ids of long corpora, with constant memory however long the texts are."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How byte-level BPE parts a text before it merges: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts in which white-space characters stand alone; it needs no look ahead.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
SPACES = re.compile(r"\s\s")
#: The digits and the marks among common characters (see ``COMMON``), as parts of a character class.
DIGITS = "0-9¹²³¼½¾"
MARKS = ("\\0-\\x08\\x0e-\\x1b!-/:-@\\[-`{-\\x84\\x86-\\x9f\\xa1-\\xa9\\xab-\\xb1\\xb4\\xb6-\\xb8\\xbb\\xbf\\xd7\\xf7"
         "\\u2010-\\u2027\\u20ac\\u2122\\u3001-\\u3004\\u3008-\\u3020\\u30a0\\u30fb\\U0001f300-\\U0001f64f_")
#: What word-level BPE parts from the words around it: contractions, digits and runs of marks.  It starts with one
#: class, so that the search passes over letters quickly.
APART = re.compile(f"([{DIGITS}{MARKS}](?:(?<=')(?:[stmd]|re|ve|ll)|(?<![{DIGITS}])[{MARKS}]*|))")
#: Characters that all Unicode versions class and lower-case alike and that are already composed: Latin letters,
#: usual marks, kana, common Han characters, Hangul syllables and pictographs.
COMMON = re.compile("[\0-\n\r\x0e-\x1b\x20-\x84\x86-\x9f\xa1-\u012f\u0131-\u024f\u2010-\u2027\u20ac\u2122\u3001-\u3006\u3008-\u3020"
                    "\u3041-\u3096\u30a0-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\U0001f300-\U0001f64f]*")
#: A text may be cut before a space or newline that follows a visible character, or between a letter and a mark.
SPACE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
MARK_CUT = re.compile(r"""(?<=[^\W\d_])(?=[!"#$%&()*+,\-./:;<=>?@\[\\\]^`{|}~、。，！？：；])""")
#: Longer texts are cut into stretches of about so many characters.
STRETCH = 100_000
SLICE_BYTES = 1 << 20


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1 ones as they are, others from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def cut_text(text: str, cut: re.Pattern[str], size: int = STRETCH) -> Iterator[str]:
    """The text in stretches of about ``size`` characters, cut where ``cut`` allows it."""
    start = 0
    while len(text) - start > size and (place := cut.search(text, start + size)):
        yield text[start:place.start()]
        start = place.start()
    yield text[start:]


class TextEncoder:
    """Encodes whole texts with the ids that the library ``tokenizers`` gives for the vocabulary file.

    The ids of a BPE vocabulary follow the order of its merges, so they serve as
    ranks for a faster encoder.  It takes all texts of common characters; the
    library takes the others, and those that hold special strings, unless
    ``plain`` makes these ordinary text.  Neither merges across white space that
    follows a visible character, nor between a letter and the mark after it, so
    long texts are encoded stretch by stretch.

    A vocabulary with word ends lower-cases texts and drops white space.  It is
    spelled with a space behind each word, which no other token holds.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = plain
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        added = found["added_tokens"]
        self.special = [] if plain else [t["content"] for t in added]
        if any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError(f"{path}: an added token takes white space, so texts can't be cut there")
        model, symbols = found["model"], byte_symbols()
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != list(range(merged[0], merged[0] + len(merged))):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        end = model.get("end_of_word_suffix") or ""
        names = {t["content"] for t in added}
        self.tokens = {i: bytes(symbols[c] for c in t.removesuffix(end)) + b" " * t.endswith(end) * bool(end)
                       for t, i in model["vocab"].items() if t not in names}
        ranks = {token: i for i, token in sorted(self.tokens.items(), reverse=True)}
        self.words = bool(end)
        kinds = [r"[^ ]+ "] if end else [PLAIN_SPLIT, SPLIT]
        self.quick = [tiktoken.Encoding("ranks", pat_str=k, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for k in kinds]

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.special):
            return b"".join(self._library(part) for part in cut_text(text, SPACE_CUT))
        return b"".join(self._stretch(part) for half in cut_text(text, SPACE_CUT)
                        for part in cut_text(half, MARK_CUT, 2 * STRETCH))

    def _stretch(self, text: str) -> bytes:
        if not COMMON.fullmatch(text):
            return self._library(text)
        if self.words:
            apart = " ".join(APART.split(text.lower()))
            found = self.quick[0](apart.replace("\n", " ").replace("\t", " ").replace("\r", " ") + " ")
        else:
            try:
                found = self.quick[bool(SPACES.search(text))](text)
            except ValueError:  # too much white space in a row for the pattern
                return self._library(text)
        return struct.pack(f"<{len(found)}I", *found)

    def _library(self, text: str) -> bytes:
        found = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder of this file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def by_bytes(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def encode_column(batches: Iterator[pa.RecordBatch], path: str, column: str,
                  emit: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode a text column slice by slice; null texts are empty."""
    own = encoder(path)
    for batch in batches:
        for piece in by_bytes(batch, column):
            texts = [t or "" for t in piece.column(column).to_pylist()]
            yield emit(piece, [own.ids(t) for t in texts])
