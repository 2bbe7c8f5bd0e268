"""Token counts of texts by a tokenizer compiled to a finite-state transducer.

Byte-pair encoding can be followed from left to right.  The last token of a prefix is the one token that may stand
behind the encoding of what comes before it, so how the encoding goes on depends only on the places where a longer
token may still begin, and on the token that ends at each of them.  That is a state.  A transition reads a character
and is annotated with the tokens that it adds; a longer token that replaces shorter ones takes some away again.
Transitions are compiled when a text first needs them and kept in one table.

Texts are cut into chunks that run side by side, one character a step.  Each chunk maps the state before it to the state
after it.  A chunk with white space, a digit or a mark behind a letter maps every state to the same one, as nothing
before such a character matters after it.  A prefix scan composes the maps, which gives every chunk the state it
begins in, and then the characters before its first such place are counted as well.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.staging import read_documents

LIMIT = 2048
#: Characters that one chunk holds, and characters worked on at once.
CHUNK, SLICE = 192, 1 << 22
#: States kept by one worker process; beyond them it compiles anew (about 500 bytes each).
MOST_STATES = 1_000_000

WORD_END = "</w>"
SPACE, DIGIT, LETTER, MARK = range(4)
NOTHING_OPEN = (SPACE, "", b"", ())
_NEVER = 1 << 60
_SYMBOL_BITS = 21
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: How the pre-tokenizer of the supported vocabularies cuts texts, and its endings after an apostrophe.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(other)}


class Merges:
    """Which tokens a vocabulary has, and which may stand side by side.

    A token is its bytes, with ``True`` behind them if it ends a word.
    """

    def __init__(self, merges: list):
        letters = _byte_letters()

        def token(text: str) -> tuple[bytes, bool]:
            ends = text.endswith(WORD_END)
            return bytes(letters[c] for c in (text[:-len(WORD_END)] if ends else text)), ends

        self.ranks: dict[tuple, int] = {}
        self.parts: dict[tuple, tuple] = {}
        for rank, pair in enumerate(merges):
            left, right = map(token, pair.split(" ") if isinstance(pair, str) else pair)
            self.ranks[left, right] = rank
            self.parts[left[0] + right[0], right[1]] = (left, right)
        self.tokens = set(self.parts) | {(bytes([byte]), ends) for byte in range(256) for ends in (False, True)}
        self.beginnings = {text[:k] for text, _ in self.tokens for k in range(1, len(text) + 1)}
        self._edges: dict[tuple, list] = {}
        self._fits: dict[tuple, bool] = {}

    def _edge(self, token: tuple, side: int) -> list[tuple[tuple, int]]:
        """The pieces at one side of a token while it is merged, each with the rank of the merge that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, piece, until = [], token, _NEVER
            while True:
                edge.append((piece, until))
                if piece not in self.parts:
                    break
                until, piece = self.ranks[self.parts[piece]], self.parts[piece][side]
            edge.reverse()
            self._edges[token, side] = edge
        return edge

    def fits(self, left: tuple, right: tuple) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes before those inside them."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._fits[left, right] = self._stay_apart(self._edge(left, 1), self._edge(right, 0))
        return known

    def _stay_apart(self, lefts: list, rights: list) -> bool:
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = lefts[i], rights[j]
            across = self.ranks.get((left, right), _NEVER)
            # Of equal merges the one further left comes first.
            if across < left_until and across <= right_until and across < _NEVER:
                return False
            if left_until == right_until == _NEVER:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1


class CountingTransducer:
    """Counts the tokens of a `tokenizers` vocabulary file whose words end in ``</w>``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        if model.get("end_of_word_suffix") != WORD_END or cut.get("pattern", {}).get("Regex") != PIECES:
            raise ValueError(f"{path} isn't a byte-level vocabulary with word ends")
        self.merges = Merges(model["merges"])
        self.tokenizer = Tokenizer.from_file(path)
        self.composed = normalizers.NFC()
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.symbols = np.full(0x110000, -1, np.int32)
        self.spelled: list[str] = []
        self.symbol_of: dict[str, int] = {}
        self.kinds: dict[str, int] = {}
        self.settles = np.zeros(0, np.int8)  # by symbol: its kind if it is one character, else -1
        self._forget()

    def _forget(self) -> None:
        self.states, self.numbers = [NOTHING_OPEN], {NOTHING_OPEN: 0}
        self.used, self.bits = 0, 16
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64)

    # Single transitions, compiled once each.

    def _read(self, window: bytes, places: tuple, byte: bytes) -> tuple[bytes, tuple, int]:
        """One more byte of an open piece.

        ``places`` has, for each place where a longer token may begin: bytes back from the end, the token that ends
        there (none at the beginning of the piece), and the tokens up to there less those up to the end.
        """
        window, merges, last, kept = window + byte, self.merges, None, []
        for back, token, fewer in places:
            tail = window[len(window) - back - 1:]
            if last is None and (tail, False) in merges.tokens and (token is None or merges.fits(token, (tail, False))):
                last, added = (tail, False), fewer + 1
            if tail in merges.beginnings:
                kept.append((back + 1, token, fewer))
        places = tuple((back, token, fewer - added) for back, token, fewer in kept) + ((0, last, 0),)
        return window[len(window) - places[0][0]:], places, added

    def _finish(self, state: tuple) -> int:
        """Tokens added when the open piece ends."""
        _, _, window, places = state
        for back, token, fewer in places:
            tail = (window[len(window) - back:], True)
            if back and tail in self.merges.tokens and (token is None or self.merges.fits(token, tail)):
                return fewer + 1
        return 0

    def _open(self, kind: int, text: str, apostrophe: str = "") -> tuple[tuple, int]:
        window, places, total = b"", ((0, None, 0),), 0
        for byte in text.encode():
            window, places, added = self._read(window, places, bytes([byte]))
            total += added
        return (kind, apostrophe, window, places), total

    def _piece(self, text: str) -> int:
        state, total = self._open(LETTER, text)
        return total + self._finish(state)

    def _next(self, state: tuple, char: str) -> tuple[tuple, int]:
        kind, apostrophe, window, places = state
        new = self._kind(char)
        if apostrophe and new == LETTER:
            ending = apostrophe[1:] + char
            if ending in ENDINGS:  # what was counted as a mark and perhaps a letter is one piece
                counted = self._open(MARK, "'")[1] if len(ending) == 1 else \
                    self._piece("'") + self._open(LETTER, ending[0])[1]
                return NOTHING_OPEN, self._piece("'" + ending) - counted
            if len(ending) == 1 and any(full[0] == char for full in ENDINGS):
                opened, added = self._open(LETTER, char, "'" + char)
                return opened, added + self._finish(state)
        if new == kind and kind in (LETTER, MARK):
            total = 0
            for byte in char.encode():
                window, places, added = self._read(window, places, bytes([byte]))
                total += added
            return (kind, "", window, places), total
        ended = self._finish(state)
        if new == SPACE:
            return NOTHING_OPEN, ended
        if new == DIGIT:
            return NOTHING_OPEN, ended + self._piece(char)
        opened, added = self._open(new, char, "'" if char == "'" else "")
        return opened, ended + added

    def _kind(self, char: str) -> int:
        """How the library cuts texts at a character."""
        kind = self.kinds.get(char)
        if kind is None:
            behind_letter, behind_mark = ([text for text, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(first + char)]
                                          for first in "a!")
            kind = self.kinds[char] = LETTER if len(behind_letter) == 1 and len(behind_letter[0]) > 1 else \
                SPACE if len(behind_letter) == 1 else MARK if len(behind_mark) == 1 else DIGIT
        return kind

    def _learn_characters(self, codes: np.ndarray) -> None:
        for code in np.unique(codes).tolist():
            spelled = self.tokenizer.normalizer.normalize_str(chr(code))
            if spelled not in self.symbol_of:
                self.symbol_of[spelled] = len(self.spelled)
                self.spelled.append(spelled)
            self.symbols[code] = self.symbol_of[spelled]
        self.settles = np.array([self._kind(s) if len(s) == 1 else -1 for s in self.spelled], np.int8)

    # The table of transitions, and many chunks at once.

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MIX) >> np.uint64(64 - self.bits)).view(np.int64)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.used += len(keys)
        if self.used * 3 > len(self.keys):
            old = self.keys >= 0
            keys, values = np.append(self.keys[old], keys), np.append(self.values[old], values)
            while self.used * 3 > 1 << self.bits:
                self.bits += 1
            self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & (len(self.keys) - 1)
        # A slot that two keys wanted holds the last one's key and value, as both are written in the same order.

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The transition of each key (state and symbol), compiled if it is new: next state and tokens added."""
        slots = self._slots(keys)
        found = self.keys[slots]
        if np.array_equal(found, keys):
            return self.values[slots]
        left = np.flatnonzero(found != keys)
        new = []
        while len(left):
            empty = self.keys[slots[left]] < 0
            new.append(left[empty])
            left = left[~empty]
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)
            left = left[self.keys[slots[left]] != keys[left]]
        new = np.unique(keys[np.concatenate(new)])
        if not len(new):
            return self.values[slots]
        values = []
        for key in new.tolist():
            state, total = self.states[key >> _SYMBOL_BITS], 0
            for char in self.spelled[key & ((1 << _SYMBOL_BITS) - 1)]:
                state, added = self._next(state, char)
                total += added
            number = self.numbers.get(state)
            if number is None:
                number = self.numbers[state] = len(self.states)
                self.states.append(state)
            values.append((number << 16) + total + (1 << 15))
        self._insert(new, np.array(values, np.int64))
        return self._find(keys)

    def _run(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray,
             added: np.ndarray) -> np.ndarray:
        """Run chunks side by side from their states; writes the tokens each character adds, returns the last states."""
        order = np.argsort(-lengths, kind="stable")
        at, state = starts[order], states[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        for step, count in enumerate(running.tolist()):
            where = at[:count] + step
            found = self._find((state[:count] << _SYMBOL_BITS) | symbols[where])
            state[:count] = found >> 16
            added[where] = (found & 0xFFFF) - (1 << 15)
        last = np.empty_like(state)
        last[order] = state
        return last

    def _added(self, symbols: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Tokens that each character adds, from ``state`` on, and the state at the end."""
        kinds = self.settles[symbols]
        behind_letter = np.append(False, kinds[:-1] == LETTER)
        settling = np.flatnonzero((kinds == SPACE) | (kinds == DIGIT) | ((kinds == MARK) & behind_letter))
        starts = np.arange(0, len(symbols), CHUNK)
        ends = np.minimum(starts + CHUNK, len(symbols))
        first = np.append(settling, len(symbols))[np.searchsorted(settling, starts)]
        constant = first < ends
        added = np.zeros(len(symbols), np.int16)
        after = np.zeros(len(starts), np.int64)
        # Whatever came before, this is the state behind a settling character.
        settled = self._find(symbols[first[constant]]) >> 16
        after[constant] = self._run(symbols, first[constant] + 1, (ends - first - 1)[constant], settled, added)
        # Prefix scan: how many chunks lie between each one and the last constant map before it.
        number = np.arange(len(starts))
        steps = number - np.append(-1, np.maximum.accumulate(np.where(constant, number, -1))[:-1]) - 1
        lengths = np.where(constant, first + 1, ends) - starts
        order = np.argsort(steps, kind="stable")
        for chunks in np.split(order, np.flatnonzero(np.diff(steps[order])) + 1):
            before = np.where(chunks > 0, after[chunks - 1], state)
            reached = self._run(symbols, starts[chunks], lengths[chunks], before, added)
            after[chunks] = np.where(constant[chunks], after[chunks], reached)
        return added, int(after[-1])

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, as the library's ``encode`` gives them without begin, end or padding tokens."""
        if len(self.states) > MOST_STATES:
            self._forget()
        totals = np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0
        for k, text in enumerate(texts):
            if "<" in text:
                text, totals[k] = self.special.subn(" ", text)
            if not text.isascii() and not unicodedata.is_normalized("NFC", text):
                text = self.composed.normalize_str(text)
            parts.append(text + " ")
            owners.append(k)
            size += len(text) + 1
            if size >= SLICE or k == len(texts) - 1:
                totals[owners] += self._count_parts(parts)
                parts, owners, size = [], [], 0
        return totals

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        text, state = "".join(parts), 0
        ends = np.cumsum([len(part) for part in parts])
        totals = np.zeros(len(parts), np.int64)
        for start in range(0, len(text), SLICE):
            codes = np.frombuffer(text[start:start + SLICE].encode("utf-32-le"), np.uint32)
            symbols = self.symbols[codes]
            if symbols.min() < 0:
                self._learn_characters(codes[symbols < 0])
                symbols = self.symbols[codes]
            added, state = self._added(symbols.astype(np.int64), state)
            sums = np.append(0, np.cumsum(added, dtype=np.int64))
            reached = sums[np.clip(ends - start, 0, len(codes))]
            totals += np.diff(reached, prepend=0)
        return totals


_transducers: dict[str, CountingTransducer] = {}


def counting_transducer(path: str) -> CountingTransducer:
    """The transducer of this worker process for a vocabulary file."""
    if path not in _transducers:
        _transducers[path] = CountingTransducer(path)
    return _transducers[path]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with a column n_tokens: how many tokens its text has.

    ``tokenizer_path`` names a vocabulary file that every worker can read.  Null and empty texts have none.  Strings of
    special tokens inside a text count as one token each.  Rows are counted one by one, so repeated rows count alike;
    a column n_tokens of the input is replaced.
    """

    @F.pandas_udf("long")
    def tokens(texts):
        return pd.Series(counting_transducer(tokenizer_path).count(texts.tolist()))

    return docs.withColumn("n_tokens", tokens(F.coalesce("text", F.lit(""))))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
