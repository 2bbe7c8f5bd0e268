"""Token ids of whole texts with a `tokenizers` vocabulary file, remembering the ids of words seen before.

Both supported vocabularies split a text at white space before they merge bytes, so a text's ids are the
ids of its space-separated words in a row.  Arrow splits the texts of a call into words and finds the different ones.
A worker process then asks the library only for words it has not met yet, many in one call, and joins the remembered
ids of the rest.  Closing punctuation is split from letters as well, so "end", "end." and "end," need one
new word.  Texts with runs of white space that a vocabulary treats as one token go to the library whole.
"""

from __future__ import annotations

import codecs
import os
import re
import string
from collections.abc import Iterator
from itertools import compress
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by one worker process (about 170 bytes each).
REMEMBERED_WORDS = 1_000_000
#: Texts that callers encode at once: up to so many, of about so many bytes together.
SLICE_TEXTS = 1000
SLICE_BYTES = 4 << 20

# Stands between words while texts are split; texts that hold it go to the library whole.
_BETWEEN = "\x01"
# Runs of white space can be one token, so only texts whose words stand one space or line break apart are split.
_RUNS = ("  ", " \n", "\n ", "\n\n")
_OTHER_SPACE = re.compile("[\x01\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SEPARATORS = re.compile(r"[\x01\x1c-\x1f]")
# Without the apostrophe, which can begin a contraction.
_CLOSING = string.punctuation.replace("'", "")
# Words of these letters are one piece for a vocabulary, and no letter is respelled.
_LETTERS = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_SMALL_LETTERS = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
# How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on.  The line break
# stays, as it only stands between words here.
_PRINTABLE = [*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)]
_OTHERS = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_BYTE_LETTERS = "".join(chr(byte) if byte in _PRINTABLE or byte == 0x0a else chr(0x100 + _OTHERS.index(byte))
                        for byte in range(0x100))
_encoders: dict[tuple, "TextEncoder"] = {}


def _pack(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the library encodes each whole text.

    That includes special tokens whose strings a text holds; such texts go to the library whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.special = tuple(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.keeps_spaces = self._whole("a b") != self._whole("a") + self._whole("b")
        self.mark = self._whole("\n" if self.keeps_spaces else "\x01")
        self.ignores_case = self._whole(string.ascii_uppercase) == self._whole(string.ascii_lowercase)
        # The same vocabulary for words that are known to be one piece each, and the bytes that each token stands for.
        self.pieces = Tokenizer(self.tokenizer.model)
        self.pieces.pre_tokenizer = CharDelimiterSplit("\n")
        vocabulary, suffix = self.pieces.get_vocab(), self.tokenizer.model.end_of_word_suffix or ""
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, at in vocabulary.items():
            self.sizes[at] = len(token.removesuffix(suffix))
        self.letters = _SMALL_LETTERS if self.ignores_case else _LETTERS
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return _pack(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [self._split(text) for text in texts]
        words = pc.split_pattern(pa.array([one for one in split if one is not None], pa.large_string()), _BETWEEN)
        numbered = words.flatten().dictionary_encode()
        ids = self._parted(numbered.dictionary).take(numbered.indices)
        joined = iter(pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids),
                                     pa.scalar(b"", pa.large_binary())).to_pylist())
        return [self._whole(text) if one is None else next(joined) for text, one in zip(texts, split)]

    def _split(self, text: str) -> str | None:
        """The text with a mark between words, or None if it can't be split."""
        if any(token in text for token in self.special):
            return None
        if not self.keeps_spaces:
            return None if _SEPARATORS.search(text) else _BETWEEN.join(text.split())
        if text and (text[0].isspace() or text[-1].isspace() or any(run in text for run in _RUNS)
                     or _OTHER_SPACE.search(text)):
            return None
        # A word keeps its leading space, and a line break is a word.
        return text.replace(" ", _BETWEEN + " ").replace("\n", f"{_BETWEEN}\n{_BETWEEN}")

    def _parted(self, words: pa.Array) -> pa.Array:
        """The packed ids of words, each looked up as a word and its closing punctuation where it has any."""
        stems = pc.utf8_rtrim(words, _CLOSING)
        # Some letters become a letter and a mark in a vocabulary's spelling, and the mark joins what follows.
        last = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        letter = [normalize("NFC", char.lower()).isalnum() for char in last.dictionary.to_pylist()]
        stems = pc.if_else(pa.array(letter, pa.bool_()).take(last.indices), stems, words)
        length = pc.utf8_length(stems).to_numpy()
        closed = np.flatnonzero(length < pc.utf8_length(words).to_numpy())
        ends = np.full(len(words), "", object)
        ends[closed] = [word[at:] for word, at in zip(_strings(words.take(pa.array(closed))), length[closed].tolist())]
        if self.ignores_case:
            stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        return pc.binary_join_element_wise(self._known(stems), self._known(pa.array(ends, pa.large_string())),
                                           pa.scalar(b"", pa.large_binary()))

    def _known(self, words: pa.Array) -> pa.Array:
        """The packed ids of words, from the library where they are new."""
        numbered = words.dictionary_encode()
        different = _strings(numbered.dictionary)
        found = list(map(self.words.get, different))
        new = [word for word, ids in zip(different, found) if ids is None]
        if new:
            if len(self.words) + len(new) > REMEMBERED_WORDS:
                self.words = {word: ids for word, ids in zip(different, found) if ids is not None}
            letters = list(map(self.letters.fullmatch, new))
            self._ask_letters(list(compress(new, letters)))
            self._ask([word for word, match in zip(new, letters) if not match])
            found = [self.words[word] if ids is None else ids for word, ids in zip(different, found)]
        return pa.array(found, pa.large_binary()).take(numbered.indices)

    def _ask_letters(self, words: list[str]) -> None:
        """Encode words of letters, in which the library need not look for pieces."""
        if not words:
            return
        data = "\n".join(words).encode()
        ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0a), len(data))
        spelled = codecs.charmap_decode(data, "strict", _BYTE_LETTERS)[0]
        packed = _pack(self.pieces.encode_batch_fast([spelled], add_special_tokens=False)[0].ids)
        # A word ends with the token that reaches its last byte.
        reached = np.cumsum(self.sizes[np.frombuffer(packed, "<u4")])
        ends = ((np.searchsorted(reached, ends - np.arange(len(ends))) + 1) * 4).tolist()
        self.words.update(zip(words, [packed[start:end] for start, end in zip([0, *ends], ends)]))

    def _ask(self, words: list[str]) -> None:
        """Encode words in one text, with a mark between them that is always a token of its own."""
        self.words.update((word, self._whole(word)) for word in words if not (word and word.isprintable()))
        words = [word for word in words if word and word.isprintable()]
        if not words:
            return
        packed = self._whole(("\n" if self.keeps_spaces else " \x01 ").join(words))
        ids = np.frombuffer(packed, "<u4")
        ends = np.append(np.flatnonzero(ids == np.frombuffer(self.mark, "<u4")[0]), len(ids)) * 4
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.words[word], start = packed[start:end], end + 4


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a vocabulary file."""
    key = (path, os.getpid())
    if key not in _encoders:
        _encoders[key] = TextEncoder(path)
    return _encoders[key]


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch to encode in one call each: the larger they are, the fewer words are looked up."""
    rows = max(1, min(SLICE_TEXTS, len(batch) * SLICE_BYTES // max(1, batch.nbytes)))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)
