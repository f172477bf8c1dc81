"""A published BPE vocabulary, applied to many texts at once inside a task."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from milkshed.llm.tasks import sizes_to_offsets, to_list_array
from milkshed.llm.words import to_python_strings, split_words

MAX_CACHE_BYTES = 48 << 20
# New words are encoded many at a time, with a rare word of one token between them.
WORDS_PER_CALL = 256
WORD_SEPARATOR = "\x01"
# Every kind of ASCII white space, beside letters, digits, punctuation and a combining accent.
WHITE_SPACE_PROBE = " It's  a\ttest ,\n\n 'd 12 3\r\n!\x0b?\x0ce \u0301 end "


class CachedTokenizer:
    """Encodes and decodes as the ``tokenizers`` library does, without special tokens added.

    If the tokenizer drops white space, a word has the same tokens wherever it stands. Words are
    then encoded once and remembered, which is several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        apart = [
            token
            for word in WHITE_SPACE_PROBE.split()
            for token in self.encode_text(word)
        ]
        self._drops_white_space = apart == self.encode_text(WHITE_SPACE_PROBE)
        self._known_words, self._known_ids = pa.array(
            [], pa.string()
        ), self._encode_each([])
        highest = max(self._tokenizer.get_vocab().values())
        self._spellings = pa.array(
            list(map(self._tokenizer.id_to_token, range(highest + 1)))
        )

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_white_space:
            return self._encode_each(to_python_strings(texts))
        words = split_words(texts)
        by_word = self._recall(words.vocabulary.cast(pa.string())).take(words.codes)
        return to_list_array(by_word.values, by_word.offsets.to_numpy()[words.bounds])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self._tokenizer.decoder is not None:
            rows = [row.tolist() for row in ids.to_numpy(zero_copy_only=False)]
            return pa.array(self._tokenizer.decode_batch(rows, False), pa.string())
        # Without a decoder, the library puts a space between the tokens as they are spelled.
        bounds = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        return pc.binary_join(
            to_list_array(self._spellings.take(ids.flatten()), bounds), " "
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. A full memory keeps its older half, the commoner words."""
        if self._known_words.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        asked = pc.index_in(self._known_words, words)
        place = np.full(len(words), -1)
        place[asked.drop_null().to_numpy()] = np.flatnonzero(
            asked.is_valid().to_numpy(False)
        )
        new = words.filter(place < 0)
        place[place < 0] = len(self._known_words) + np.arange(len(new))
        learned = map(
            self._encode_words, batched(to_python_strings(new), WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *learned])
        self._known_words = pa.concat_arrays([self._known_words, new])
        return self._known_ids.take(place)

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        ids = np.array(
            self.encode_text(f" {WORD_SEPARATOR} ".join(["", *words, ""])), np.int32
        )
        is_divider = ids == ids[:1]
        if is_divider.sum() != len(words) + 1 or not is_divider[-1]:
            return self._encode_each(words)
        return to_list_array(
            ids[~is_divider], np.flatnonzero(is_divider) - np.arange(len(words) + 1)
        )

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(
            [self.encode_text(text) for text in texts], pa.list_(pa.int32())
        )
