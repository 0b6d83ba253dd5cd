"""Token ids of texts by the public tokenizer files, computed once per distinct word.

The tokenizers never join characters across a space that follows a visible character, nor a letter or digit with a
punctuation mark after it. So a text's ids are those of its pieces between such places, one after another. Each
Python worker remembers the ids of the pieces that it has met, and whole batches are put together with array
operations.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces that a worker remembers; the first it meets hold all common words.
REMEMBERED = 400_000
AT_ONCE = 10_000

_CUT = "\x00"
_MARKS = r"([\pL\pN])([.,:;!?|*#$%&])"
# A space may belong with white space before it; the others are the cut itself and the start of special tokens.
_UNSAFE = r"[\pZ\pC] |\x00|<\|"


class PieceTokenizer:
    """Ids of whole texts from one tokenizer file, special tokens not added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self.vocabulary = self._library.get_vocab_size()
        # Capitals that the tokenizer drops anyway need not be remembered apart.
        self._lower = self._library.normalizer is not None and self._library.normalizer.normalize_str("AZ") == "az"
        self._known: dict = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int32)
        self._lengths = np.empty(0, np.int32)

    def _slots(self, pieces: list) -> np.ndarray:
        """The place of each piece in the remembered ids."""
        new = [p for p in pieces if p not in self._known]
        if new:
            ids = [e.ids for at in range(0, len(new), AT_ONCE)
                   for e in self._library.encode_batch_fast(new[at:at + AT_ONCE], add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), np.int32, len(ids))
            first = len(self._ids)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._starts = np.concatenate([self._starts, first + np.cumsum(lengths, dtype=np.int32) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum())])
        return np.fromiter(map(self._known.__getitem__, pieces), np.int32, len(pieces))

    def _forget_beyond(self, most: int) -> None:
        if len(self._known) > most:
            for _ in range(len(self._known) - most):
                self._known.popitem()
            self._ids = self._ids[:self._starts[most]].copy()
            self._starts, self._lengths = self._starts[:most].copy(), self._lengths[:most].copy()

    def encode(self, texts: list) -> list:
        """The ids of each text, as arrays."""
        cut = pa.array(texts, pa.large_string())
        unsafe = pc.match_substring_regex(cut, _UNSAFE)
        whole = {i: texts[i] for i in np.flatnonzero(unsafe.to_numpy(zero_copy_only=False))}
        cut = pc.if_else(unsafe, "", cut)
        if self._lower:
            cut = pc.ascii_lower(cut)
        cut = pc.replace_substring_regex(pc.replace_substring(cut, " ", _CUT + " "), _MARKS, rf"\1{_CUT}\2")
        parts = pc.split_pattern(cut, _CUT)
        flat = parts.flatten().dictionary_encode()
        slots = self._slots(flat.dictionary.to_pylist())[flat.indices.to_numpy(zero_copy_only=False)]
        lengths = self._lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int32)])
        at = np.repeat(self._starts[slots] - ends[:-1].astype(np.int32), lengths)
        at += np.arange(ends[-1], dtype=np.int32)
        ids = self._ids[at]
        self._forget_beyond(REMEMBERED)
        bounds = ends[parts.offsets.to_numpy()]
        found = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, e in zip(whole, self._library.encode_batch_fast(list(whole.values()), add_special_tokens=False)):
            found[i] = np.array(e.ids, np.uint32)
        return found


_loaded: dict = {}


def tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = PieceTokenizer(path)
    return _loaded[path]


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
