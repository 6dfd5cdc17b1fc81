"""Token ids of whole texts by a public tokenizer whose tokens never cross white space.

Running text repeats its words, so each distinct word is encoded once per
worker and texts are put together from the ids of their words.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARKS = ".,;:!?"


class Memo:
    """Ids of units of text that were met before, and how to get those of new ones.

    ``build`` takes a list of distinct units and returns all their ids in a row
    and how many each has.  ``most`` bounds the units kept in memory.
    """

    def __init__(self, build: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int):
        self._build, self._most = build, most
        self._forget()

    def _forget(self) -> None:
        self._slots: dict = {}
        self._begins, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._flat = np.zeros(0, np.uint32)

    def slots(self, units: pa.Array) -> np.ndarray:
        """A number for each unit, valid until the next call."""
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._slots) > self._most:
            self._forget()
        if new := [u for u in distinct if u not in self._slots]:
            flat, lengths = self._build(new)
            self._slots.update(zip(new, range(len(self._slots), len(self._slots) + len(new))))
            self._begins = np.concatenate([self._begins, len(self._flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self._flat = np.concatenate([self._flat, flat])
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        return slots[coded.indices.to_numpy()] if len(distinct) else slots

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the units in a row, and where each unit begins (one more than units)."""
        lengths = self.lengths[slots]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return self._flat[np.repeat(self._begins[slots] - totals[:-1], lengths) + np.arange(totals[-1])], totals


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens.

    The result equals encoding each text in one piece, which holds for
    tokenizers that split at white space and drop it; others are refused.
    ``most_words`` bounds the words kept in memory.  Where the tokenizer makes
    no difference between A-Z and a-z, or always parts a letter from the mark
    after it, words are remembered without either.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = {token.content: i for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._added = list(added)
        self._separator = max(added, key=added.get, default=None)
        self._separator_id = added.get(self._separator)
        whole, parts = self._ids("Ab c.\n d "), [self._ids(x) for x in ("Ab", "c.", "d")]
        if whole != sum(parts, []):
            raise ValueError("the tokenizer's tokens depend on white space")
        self._folds = all(self._ids(chr(c)) == self._ids(chr(c + 32)) for c in range(65, 91)) and self._ids("AbC") == self._ids("abc")
        self._parts_marks = all(self._ids(f"Ab{mark}") == self._ids("Ab") + self._ids(mark) for mark in _MARKS)
        model = json.loads(self._tokenizer.to_str())["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self._sizes = np.array([len((self._tokenizer.id_to_token(i) or "").removesuffix(suffix))
                                for i in range(self._tokenizer.get_vocab_size())])
        self._memo = Memo(self._learn, most_words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in a row, and how many each has.

        ASCII words go to the tokenizer joined by spaces: the lengths of the
        tokens tell where each word ends.  Others are joined by an added token,
        which always stands alone.
        """
        text = " ".join(words)
        if text.isascii() and not any(a in text for a in self._added):
            ids = np.asarray(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            reached, ends = np.cumsum(self._sizes[ids]), np.cumsum([len(w) for w in words])
            last = np.searchsorted(reached, ends)
            if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        joined = self._separator.join(words) if self._separator else ""
        if not self._separator or any(a in "\n".join(words) for a in self._added):
            parts = [e.ids for e in self._tokenizer.encode_batch(words, add_special_tokens=False)]
            return (np.fromiter((i for ids in parts for i in ids), np.uint32),
                    np.fromiter(map(len, parts), np.int64, len(parts)))
        ids = np.asarray(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self._separator_id)
        return ids[ids != self._separator_id], np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_ascii = np.fromiter(map(str.isascii, words), bool, len(words))
        ids, lengths = [], np.zeros(len(words), np.int64)
        begins = np.zeros(len(words), np.int64)
        done = 0
        for rows in (np.flatnonzero(is_ascii), np.flatnonzero(~is_ascii)):
            for at in range(0, len(rows), 500):
                part = rows[at:at + 500]
                own, lengths[part] = self._encode_words([words[i] for i in part])
                begins[part] = done + np.cumsum(lengths[part]) - lengths[part]
                done += len(own)
                ids.append(own)
        totals = np.cumsum(lengths) - lengths
        return np.concatenate(ids)[np.repeat(begins - totals, lengths) + np.arange(done)], lengths

    def word_counts(self, words: pa.Array) -> np.ndarray:
        """The number of ids of each word."""
        slots = self._memo.slots(words)
        return self._memo.lengths[slots]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text followed by ``end_id`` if given, and where each text begins."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if self._folds and not any(pc.any(pc.match_substring(texts, a, ignore_case=True)).as_py() for a in self._added):
            texts = pc.ascii_lower(texts)
        if self._parts_marks:
            texts = pc.replace_substring_regex(texts, f"([A-Za-z])([{_MARKS}])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        ids, totals = self._memo.gather(self._memo.slots(split.flatten()))
        begins = totals[split.offsets.to_numpy()]
        if end_id is None:
            return ids, begins
        return np.insert(ids, begins[1:], np.uint32(end_id)), begins + np.arange(len(begins))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)
