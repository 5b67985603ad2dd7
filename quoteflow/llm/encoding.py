"""Token ids of whole columns of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A mark at the end of a word, as in "word,".
_LAST_MARK = r"([\pL\pN])([.,;:!?])(\s|$)"


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, no special tokens added.

    With ``words_apart``, each distinct word is encoded once and its ids are reused, which gives
    the same ids several times faster. It is right for tokenizers that drop white space, so that
    a word's ids don't depend on its neighbours. Where the tokenizer drops case, or takes a mark
    off the end of a word, that is done first, so that fewer words are distinct. About
    ``max_words`` words are remembered; beyond that, those that the fewest batches had are forgotten.
    """

    def __init__(self, path: str, words_apart: bool = False, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.words_apart, self.max_words = words_apart, max_words
        normal, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.drops_case = normal is not None and normal.normalize_str("AZ") == "az"
        self.parts_marks = before is not None and all(
            [piece for piece, _ in before.pre_tokenize_str(word + mark)] == [word, mark] for word in ("a", "1") for mark in ".,;:!?")
        self.codes: dict[str, int] = {}
        self.ids, self.bounds, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each text's ids in them."""
        if not self.words_apart:
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
        if self.drops_case:
            texts = pc.ascii_lower(texts)
        if self.parts_marks:
            texts = pc.replace_substring_regex(texts, _LAST_MARK, r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.codes) + len(distinct) > self.max_words:
            self._forget()
        self._learn([w for w in distinct if w not in self.codes])
        known = np.fromiter((self.codes[w] for w in distinct), np.int64, len(distinct))
        self.uses[known] += 1
        code = known[words.indices.to_numpy()]
        at, ends = self._places(code)
        offsets = split.offsets.to_numpy()
        return self.ids[at], ends[offsets - offsets[0]]

    def _places(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the given words are, and the offsets of each word's among them."""
        lengths = np.diff(self.bounds)[code]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.arange(ends[-1]) + np.repeat(self.bounds[code] - ends[:-1], lengths), ends

    def _forget(self) -> None:
        """Keep the more used words, half of them at most."""
        kept = np.flatnonzero(self.uses > np.median(self.uses)) if len(self.uses) else np.zeros(0, np.int64)
        at, ends = self._places(kept)
        words = list(self.codes)
        self.codes = {words[code]: new for new, code in enumerate(kept.tolist())}
        self.ids, self.bounds, self.uses = self.ids[at], ends, self.uses[kept] // 2

    def _learn(self, words: list[str]) -> None:
        groups = [words[i:i + 500] for i in range(0, len(words), 500)]
        ids, counts = [self.ids], []
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            starts = np.cumsum([0, *(len(w) + 1 for w in group)])
            places = np.array([start for start, _ in found.offsets], dtype=np.int64)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.searchsorted(starts, places, "right") - 1, minlength=len(group)))
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words)), strict=True))
        if counts:
            self.ids = np.concatenate(ids)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(counts))])
            self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
