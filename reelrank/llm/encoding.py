"""Fast exact encoding of many texts with a ``tokenizers`` file.

Running text repeats its words, so each worker remembers the ids of the words
it has met and asks the tokenizer only for new ones. Texts are cut at spaces,
and only where the tokenizer's own splitting rule is sure to cut as well, so the
ids equal those of encoding each whole text at once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Whitespace other than the plain space, tab and line ends.
_RARE_SPACE = "\x0b\x0c\x1c-\x1f\x85\xa0  -     　"
# A space that does not stand directly before a word: there a cut could part
# a run of whitespace that the tokenizer treats as one.
_UNSAFE = f"[ ](?:[ \t\r\n]|$)|[{_RARE_SPACE}]|\\A "

# A word of Latin letters (lower-case ones where the tokenizer changes case), and
# a mark that ends it; where line ends count, perhaps the next line's first word.
_LATIN_WORD = {
    "attached": re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?))?"),
    "dropped": re.compile("([a-zß-öø-ÿ]+)([.,]?)()()"),
}
# Byte-level models write each byte as a printable character: most bytes as the
# character of the same number, the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SYMBOLS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class TextEncoder:
    """Encodes batches of texts; remembers up to ``max_words`` words.

    ``path`` is a ``tokenizers`` JSON file. Strings of special tokens in a text
    are ordinary text, and no special tokens are added.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as handle:
            spec = json.load(handle)
        self._mode = _space_rule(spec)
        self._marks = {mark: self._encode([mark])[0] for mark in ("", ".", ",", "\n")}
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.empty(1 << 16, np.int32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._used = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, words: list[str]) -> list[list[int]]:
        """Ids of words met for the first time.

        A word of plain Latin letters goes straight to the tokenizer's merge
        model, which is most of them and saves the text handling around it; a
        full stop or comma after it is always a token of its own.
        """
        if self._mode == "whole":
            return self._encode(words)
        model, known = self._tokenizer.model.tokenize, self._slots.get
        word_of = _LATIN_WORD[self._mode].fullmatch
        out, rest = [], []
        for word in words:
            match = word_of(word)
            if match is None:
                rest.append(len(out))
                out.append(word)
                continue
            letters, mark, line, more = match.groups()
            ids = self._letters(letters, known, model) if mark or line else _ids(model, letters)
            ids = ids + self._marks[mark]
            if line:
                ids += self._marks["\n"] + self._letters(line, known, model) + self._marks[more]
            out.append(ids)
        for place, ids in zip(rest, self._encode([out[i] for i in rest]), strict=True):
            out[place] = ids
        return out

    def _letters(self, letters: str, known: Callable, model: Callable) -> list[int]:
        slot = known(letters)
        return _ids(model, letters) if slot is None else self._ids[self._starts[slot]:self._starts[slot + 1]].tolist()

    def _slots_of(self, words: list[str]) -> np.ndarray:
        """Slot of every word, encoding those not met before."""
        get = self._slots.get
        slots = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            first = len(self._slots)
            new = [words[i] for i in missing]
            encoded = self._encode_new(new)
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            total = int(lengths.sum())
            flat = np.fromiter(chain.from_iterable(encoded), np.int32, total)
            self._ids = _room(self._ids, self._used, total)
            self._ids[self._used:self._used + total] = flat
            self._starts = _room(self._starts, first + 1, len(new))
            self._starts[first + 1:first + 1 + len(new)] = self._used + np.cumsum(lengths)
            self._used += total
            slots[missing] = np.arange(first, first + len(new))
            self._slots.update(zip(new, range(first, first + len(new)), strict=True))
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids start and end
        (one more offset than texts). A null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(self._slots) > self._max_words:
            self._forget()
        if self._mode == "whole":
            plain = np.zeros(len(texts), bool)
        elif self._mode == "dropped":
            plain = np.ones(len(texts), bool)
        else:
            plain = ~pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        ids = np.empty(0, np.int32)
        if plain.any():
            ids, counts[plain] = self._encode_words(texts.filter(pa.array(plain)))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        if plain.all():
            return ids, offsets
        whole = self._encode(texts.filter(pa.array(~plain)).to_pylist())
        counts[~plain] = [len(x) for x in whole]
        merged, rest = [], iter(whole)
        for i, is_plain in enumerate(plain):
            merged.append(ids[offsets[i]:offsets[i + 1]] if is_plain else np.asarray(next(rest), np.int32))
        return np.concatenate(merged), np.concatenate(([0], np.cumsum(counts)))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._mode == "dropped":
            texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        parts = pc.split_pattern(texts, " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        words = parts.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._mode == "dropped":
            slots = self._slots_of(distinct)[codes]
        else:
            opening = bounds[:-1]
            first_codes, inverse = np.unique(codes[opening], return_inverse=True)
            slots = self._slots_of([" " + w for w in distinct])[codes]
            slots[opening] = self._slots_of([distinct[c] for c in first_codes])[inverse]
        begin, lengths = self._starts[slots], self._starts[slots + 1] - self._starts[slots]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(begin - (ends - lengths), lengths) + np.arange(total)]
        running = np.concatenate(([0], ends))
        return ids, running[bounds[1:]] - running[bounds[:-1]]


def _ids(model: Callable, letters: str) -> list[int]:
    if letters.isascii():
        return [t.id for t in model(letters.replace(" ", _BYTE_SYMBOLS[32]))]
    return [t.id for t in model(letters.encode().decode("latin-1").translate(_BYTE_SYMBOLS))]


def _room(array: np.ndarray, used: int, more: int) -> np.ndarray:
    if used + more <= len(array):
        return array
    grown = np.zeros(max(2 * len(array), used + more), array.dtype)
    grown[:used] = array[:used]
    return grown


def _space_rule(spec: dict) -> str:
    """How the tokenizer treats a space between words: ``attached`` to the next
    word, ``dropped``, or unknown (``whole``: such texts are never cut)."""
    splitter = spec.get("pre_tokenizer") or {}
    if (splitter.get("type") == "ByteLevel" and splitter.get("use_regex")
            and not splitter.get("add_prefix_space") and not spec.get("normalizer")):
        return "attached"
    parts = splitter.get("pretokenizers") or [{}]
    lowers = {"type": "Lowercase"} in (spec.get("normalizer") or {}).get("normalizers", [])
    if lowers and parts[0].get("type") == "Split" and parts[0].get("behavior") == "Removed" and parts[0].get("invert"):
        return "dropped"
    return "whole"


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``; it lives as long as the Python worker."""
    return TextEncoder(path)
