"""Turning batches of texts into token ids inside a task, with a tokenizer of the `tokenizers` library."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Encodes whole texts. `definition` is the content of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without added special tokens."""
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )


class CachedWordEncoder(TextEncoder):
    """Gives the same ids for a tokenizer that splits at white space, stops and commas, but encodes each word once.

    The first million words that it meets, which include all common ones, are remembered from batch to batch. A word
    of Latin letters goes straight to the tokenizer's model, each letter spelt as the steps before it would spell it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        probe = pa.array(
            [
                f" One two,\tthree's  4 5 . .\n\nSix., {_LATIN_LETTERS} {' '.join(_LATIN_LETTERS)} "
            ]
        )
        if self.encode(probe) != super().encode(probe):
            raise ValueError(
                "this tokenizer depends on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without added special tokens."""
        spaced = pc.replace_substring_regex(
            texts.cast(pa.string()), "([a-z])([.,])", r"\1 \2"
        )
        words = pc.ascii_split_whitespace(spaced)
        known = len(self._words)
        numbered = pa.concat_arrays([self._words, words.flatten()]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(numbered.dictionary[known:])]
        )
        self._words, self._ids = (
            numbered.dictionary[:_CACHED_WORDS],
            ids[:_CACHED_WORDS],
        )
        by_word = ids.take(numbered.indices[known:])
        return pa.ListArray.from_arrays(
            by_word.offsets.take(words.offsets), by_word.values
        )

    def _spelling(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in splitter.pre_tokenize_str(letter))
            if splitter is not None
            else letter
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+$")
        parts = [self._ids[:0]]
        for chosen, encode in (
            (pc.invert(is_latin), self._encode_any),
            (is_latin, self._encode_latin),
        ):
            parts += map(
                encode,
                batched(
                    words.filter(chosen).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
                ),
            )
        return pa.concat_arrays(parts).take(pc.sort_indices(pc.sort_indices(is_latin)))

    def _encode_latin(self, words: tuple[str, ...]) -> pa.ListArray:
        tokens = map(
            self.tokenizer.model.tokenize,
            " ".join(words).translate(self._spellings).split(" "),
        )
        return pa.array(
            [[token.id for token in word] for word in tokens], _TOKEN_IDS_TYPE
        )

    def _encode_any(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
