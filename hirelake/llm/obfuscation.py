"""Undoing disguised spellings with a character language model.

A disguised word (``1d10t``, ``i d i o t``, ``idiooot``) is the output of a
noisy channel: letters became look-alikes, were spaced out or repeated. Every
observed character opens a few readings; Viterbi search finds the sequence of
readings that the character trigram model and the channel like best. Every
token but a frequent word is decoded, and the model then chooses between the
plain and the restored reading.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

TRIGRAM_BITS = 18
CONTEXT_BITS = 16
WORD_BITS = 18

# A word is frequent from so many times the mean count of a slot, and so many occurrences.
FREQUENT_SHARE, FREQUENT_FROM = 4, 10
REMEMBERED_COSTS = 200_000

# Letters that a digit or sign commonly stands for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = " .-_*~'"
LOOK_ALIKE_COST, REPEAT_COST, SEPARATOR_COST = 1.0, 0.5, 1.0

SPACED_OUT = re.compile(r"(?<!\S)(?:\S {1,3}){3,}\S(?!\S)")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_LETTERS = re.compile(r"[^\W\d_]+")
_OUTER_SIGNS = ".,;:!?\"()[]{}<>#%&*=/\\~^`'…«»„“”’-_"
_SIGN_RUN = re.compile(r"^[@$|+]{3,}|[@$|+]{3,}$")

_IS_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def _trigram_slot(a, b, c):
    mixed = (a * 0x9E3779B1 + b * 0x85EBCA77 + c * 0xC2B2AE3D) & 0xFFFFFFFF
    return ((mixed ^ (mixed >> 15)) * 0x27D4EB2F & 0xFFFFFFFF) >> (32 - TRIGRAM_BITS)


def _context_slot(a, b):
    mixed = (a * 0x9E3779B1 + b * 0x85EBCA77) & 0xFFFFFFFF
    return ((mixed ^ (mixed >> 15)) * 0x27D4EB2F & 0xFFFFFFFF) >> (32 - CONTEXT_BITS)


def count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of letter trigrams and their two-letter contexts; other characters count as a space."""
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes = np.where(_IS_LETTER[np.minimum(codes, 65535)], codes, np.uint64(32))
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    return (np.bincount(_trigram_slot(a, b, c).astype(np.int64), minlength=1 << TRIGRAM_BITS),
            np.bincount(_context_slot(a, b).astype(np.int64), minlength=1 << CONTEXT_BITS))


def _word_slot(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) >> (32 - WORD_BITS)


def count_words(text: str) -> np.ndarray:
    """Hashed counts of the words of letters in a text."""
    counts = Counter(_LETTERS.findall(text.lower()))
    return np.bincount([_word_slot(word) for word in counts], list(counts.values()), 1 << WORD_BITS).astype(np.int64)


class Restorer:
    """Turns a text into its words, disguised ones restored."""

    def __init__(self, trigrams: np.ndarray, contexts: np.ndarray, words: np.ndarray) -> None:
        self._trigrams, self._contexts = trigrams, contexts
        self._frequent = words >= max(FREQUENT_FROM, FREQUENT_SHARE * words.mean())
        self._costs: dict[str, float] = {}

    def _is_frequent(self, word: str) -> bool:
        return len(word) > 1 and bool(self._frequent[_word_slot(word)])

    def _cost(self, trigram: str) -> float:
        known = self._costs.get(trigram)
        if known is None:
            if len(self._costs) > REMEMBERED_COSTS:
                self._costs.clear()
            x, y, z = map(ord, trigram)
            known = math.log((self._contexts[_context_slot(x, y)] + 10.0) / (self._trigrams[_trigram_slot(x, y, z)] + 0.1))
            self._costs[trigram] = known
        return known

    @staticmethod
    def readings(observed: str, before: str) -> list[tuple[str, float]]:
        """Letters (or nothing, or a word end) that one observed character may stand for."""
        if observed in LOOK_ALIKES:
            found = [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES[observed]]
        elif observed in SEPARATORS:
            found = [("", SEPARATOR_COST), (" ", SEPARATOR_COST)]
        else:
            found = [(observed if observed.isalpha() else " ", 0.0)]
        return [*found, ("", REPEAT_COST)] if observed == before else found

    def decode(self, disguised: str) -> str:
        """The likeliest plain spelling of a disguised piece of text."""
        best = {"  ": (0.0, "")}
        before = ""
        for observed in [*disguised, None]:
            options = [(" ", 0.0)] if observed is None else self.readings(observed, before)
            reached: dict[str, tuple[float, str]] = {}
            for state, (cost, plain) in best.items():
                for letter, extra in options:
                    if letter:
                        new = (cost + extra + self._cost(state + letter), plain + letter)
                        to = state[1] + letter
                    else:
                        new, to = (cost + extra, plain), state
                    if to not in reached or new < reached[to]:
                        reached[to] = new
            best, before = reached, observed
        return min(best.values())[1].strip()

    def strangeness(self, plain: str) -> float:
        """Cost of some words under the language model, per letter, so that each further word counts against them."""
        padded = f"  {plain} "
        return sum(self._cost(padded[i : i + 3]) for i in range(len(padded) - 2)) / max(1, len(plain.replace(" ", "")))

    def words_of(self, token: str) -> tuple[str, ...]:
        """Plain words of one lower-case token without white space."""
        core = _SIGN_RUN.sub("", token.strip(_OUTER_SIGNS))
        if core.isalpha() and not _DOUBLED.search(core):
            return (core,)
        plain = tuple(_LETTERS.findall(core))
        stretched = _STRETCHED.search(core)
        if not plain or not stretched and all(map(self._is_frequent, plain)):
            return plain
        if not all(c.isalpha() or c in LOOK_ALIKES or c in SEPARATORS for c in core):
            return plain
        readings = [self.decode(core)]
        if any(c in SEPARATORS for c in core):
            readings.append(self.decode("".join(c for c in core if c not in SEPARATORS)))
        if not stretched:
            readings.append(" ".join(plain))
        return tuple(min(readings, key=self.strangeness).split())

    def join_spaced(self, text: str) -> str:
        """Lower-cased text with spaced-out words (``i d i o t``) joined."""
        return SPACED_OUT.sub(lambda run: self.decode(run.group()), text.lower())
