"""Token ids of texts under a tokenizer file, encoded in tasks.

Byte-level BPE splits a text into words before it merges bytes, and a blank
belongs to the word after it.  So a text can be cut at its blanks, and the
ids of a word that was seen before need not be computed again.  ``Encoder``
does that when the tokenizer's own settings make it exact, and passes any
other text (unusual runs of white space, special tokens) to the library whole.
"""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

_JOINT = "\r"
_POINTS = string.punctuation
_INNER_BLANK = re.compile(r"\s (?!\S)")
_LATIN_END = "\u0250"  # letters ahead of it are letters to every version of Unicode


def read_tokenizer(spark: SparkSession, path: str):
    """Broadcast the text of a tokenizer file; its size is that of one vocabulary, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """This process's encoder; it keeps its words from task to task."""
    return Encoder(tokenizer_json)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering about ``remembered`` words."""

    def __init__(self, tokenizer_json: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.points: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        settings = json.loads(tokenizer_json)
        split = settings.get("pre_tokenizer") or {}
        joint = self._ids([_JOINT])[0]
        self.joint = joint[0] if len(joint) == 1 else None
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not settings.get("normalizer")
            and self.joint is not None
        )
        if self.by_word:
            # How the byte level spells a blank and each Latin letter.
            latin = [" ", *(c for c in map(chr, range(ord(_LATIN_END))) if c.isalpha())]
            self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in latin}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, text: str) -> bytes:
        return np.array(self._ids([text])[0], dtype="<u4").tobytes()

    def _new(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words not met before.  Points after letters are tokens apart, so such a word is looked up without them."""
        bare = {w: core for w in words if (core := w.rstrip(_POINTS)) != w and core.isalpha()}
        learned = self._encoded([w for w in (words - bare.keys()) | set(bare.values()) if w not in self.words])
        for word, core in bare.items():
            points = word[len(core) :]
            if points not in self.points:
                self.points[points] = self._whole(points)
            learned[word] = (learned.get(core) or self.words[core]) + self.points[points]
        return learned

    def _merged(self, words: list[str]) -> dict[str, bytes]:
        """Words of Latin letters alone: each is one piece to the tokenizer, so only its bytes have to be merged."""
        merge, spelling = self.tokenizer.model.tokenize, self.spelling
        blank = spelling[ord(" ")]
        found, ends = [], [0]
        for w in words:  # ASCII letters are spelled as they are
            found += [t.id for t in merge(blank + (w if w.isascii() else w.translate(spelling)))]
            ends.append(4 * len(found))
        ids = np.array(found, dtype="<u4").tobytes()
        return {w: ids[start:end] for w, start, end in zip(words, ends[:-1], ends[1:], strict=True)}

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """Plain words by ``_merged``, many others to one call: joined by a character that is always a token of its own."""
        plain = [w for w in words if w.isalpha() and (w.isascii() or max(w) < _LATIN_END)]
        learned = self._merged(plain)
        words = set(words).difference(plain)
        joined = [w for w in words if _JOINT not in w and w.strip() == w and w]
        learned |= {w: self._whole(" " + w) for w in words.difference(joined)}
        for i in range(0, len(joined), 2000):
            some = joined[i : i + 2000]
            ids = np.array(self._ids([_JOINT.join(" " + w for w in some)])[0], dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.joint), len(ids))
            if len(ends) != len(some):
                learned.update((w, self._whole(" " + w)) for w in some)
                continue
            start = 0
            for word, end in zip(some, ends.tolist(), strict=True):
                learned[word] = ids[start:end].tobytes()
                start = end + 1
        return learned

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [np.array(ids, dtype="<u4").tobytes() for ids in self._ids(texts)]
        split: list[list[str] | None] = []
        seen: set[str] = set()
        for text in texts:
            if _INNER_BLANK.search(text) or any(s in text for s in self.special):
                split.append(None)
                continue
            first, *rest = text.split(" ")
            split.append([first, *rest])
            seen.update(rest)
        new = self._new(seen.difference(self.words))
        if len(self.words) + len(new) > self.remembered:
            # Full: go on with the words of this call, which hold the frequent ones.
            self.words = {w: self.words[w] for w in seen if w in self.words}
        self.words.update(new)
        get = self.words.__getitem__
        out = []
        for text, words in zip(texts, split, strict=True):
            if words is None:
                out.append(self._whole(text))
            else:
                head = self._whole(words[0]) if words[0] else b""
                out.append(head + b"".join(map(get, words[1:])))
        return out
