"""Token ids of whole texts, encoded one distinct word at a time.

The public word-level BPE vocabularies never merge across white space, so a
text's ids are the ids of its white-space-separated words in order.  Arrow
splits the texts and numbers their distinct words, so Python handles a word
once for many texts.  Each Python worker keeps the ids of the words it has met;
only new words reach the tokenizer.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Word-level BPE vocabulary used when a caller names none.
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words remembered per worker, about 200 bytes each; beyond it the memory is emptied and refilled.
WORDS_KEPT = 1_000_000
#: Punctuation that always starts a piece of its own after a letter or digit (an apostrophe may not).
CLOSING = ".,;:!?%&$#*|)]}\""
#: The dotted capital I and its lower case, the only one of two characters.
DOTTED_CAPITAL, DOTTED_SMALL = "\u0130", "i\u0307"
#: Ends the last token of every piece in the vocabulary.
PIECE_END = "</w>"
#: New words that reach the tokenizer as one text.
WORDS_PER_LINE = 128
#: Characters of texts whose words are split and looked up together.
CHARACTERS_AT_ONCE = 2_000_000


def _ends_piece(character: str) -> bool:
    """Whether punctuation after it starts a new piece: not after a mark, and some letters become letter and mark."""
    return unicodedata.normalize("NFC", character.lower())[-1:].isalnum()


def _offsets(values: pa.Array) -> np.ndarray:
    """Where each value begins in the data of a large string or binary array, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]


def _cut(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The same data, cut at other offsets."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), values.buffers()[2]]
    return pa.Array.from_buffers(values.type, len(offsets) - 1, buffers)


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the word-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special-token strings count as plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith(PIECE_END)]] = True
        self.known: dict[str, bytes] = {}

    def _ids_each(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(ids.ids, dtype="<u4").tobytes() for ids in found]

    def _ids_of(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids.

        A word of letters is one piece, so many of them are encoded as one line
        and parted after each piece's last token.  A line with more pieces than
        words, and parts with other characters, are encoded one by one.
        """
        letters = [part for part in parts if part.isalpha()]
        single = [part for part in parts if not part.isalpha()]
        lines = [letters[i : i + WORDS_PER_LINE] for i in range(0, len(letters), WORDS_PER_LINE)]
        for line, found in zip(
            lines, self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        ):
            ids = np.array(found.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_piece[ids]) + 1)).tolist()
            if len(ends) == len(line):
                data = ids.tobytes()
                yield from zip(line, [data[a:b] for a, b in zip([0, *ends], ends)])
            else:
                single.extend(line)
        yield from zip(single, self._ids_each(single))

    def _looked_up(self, parts: pa.Array) -> pa.Array:
        """The ids of each part; new ones are learnt first."""
        numbered = parts.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        missing = [part for part, ids in zip(distinct, found) if ids is None]
        if missing:
            if len(self.known) + len(missing) > WORDS_KEPT:
                self.known.clear()
                missing = distinct
            self.known.update(self._ids_of(missing))
            found = list(map(self.known.__getitem__, distinct))
        return pa.array(found, pa.large_binary()).take(numbered.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, from those of its stem and of its closing punctuation.

        Stems of letters alone are looked up in lower case; elsewhere a mark
        may combine with a small letter and not with its capital.
        """
        stems = pc.ascii_rtrim(words, characters=CLOSING)
        last = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        parted = pa.array([_ends_piece(c) for c in last.dictionary.to_pylist()], pa.bool_()).take(last.indices)
        cuts = np.repeat(_offsets(words), 2)[:-1]
        cuts[1::2] += pc.binary_length(pc.if_else(parted, stems, words)).to_numpy()
        parts = _cut(words, cuts)
        small = pc.utf8_lower(pc.replace_substring(parts, DOTTED_CAPITAL, DOTTED_SMALL))
        ids = self._looked_up(pc.if_else(pc.utf8_is_alpha(parts), small, parts))
        return _cut(ids, _offsets(ids)[::2])

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null or blank text has none."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; texts of up to CHARACTERS_AT_ONCE together have their words looked up at once."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if waiting and size + len(text) > CHARACTERS_AT_ONCE:
                yield from self._joined(waiting)
                waiting, size = [], 0
            waiting.append(text)
            size += len(text)
        yield from self._joined(waiting)

    def _joined(self, texts: list[str]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return _cut(ids, _offsets(ids)[split.offsets.to_numpy()]).to_pylist()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(path)
