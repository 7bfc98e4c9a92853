"""A support vector machine on words with a gapped subsequence kernel, in NumPy.

Two words are alike if they share subsequences of four letters; each weighs
``DECAY`` to the power of the letters it spans, six at most, so a word still
matches with letters or marks put in. The kernel is normalised. Long words are
compared in overlapping pieces, with marks for the word's start and end, so that
every subsequence of a word lies in one of its pieces.

Nystroem landmarks give training words a short feature vector. As the machine is
linear in the kernel values to the landmarks, and these are sums over
subsequences, it folds into one weight for each subsequence, which makes scoring
cheap and exact.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np

DECAY = 0.7
SPAN = 6
PIECE = 8  # letters that are compared at a time
STEP = PIECE - SPAN + 1  # from one piece to the next
SYMBOLS = 32
_STEPS = np.array(list(combinations(range(1, SPAN), 3)))
_WEIGHTS = (DECAY ** (_STEPS[:, 2] + 1)).astype(np.float32)
_START, _END = "^", "$"
_PARTS = re.compile(r"[^\W_]+")
# Digits and signs that are written for letters.
_WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _symbols() -> np.ndarray:
    """A number below 32 for each character: a-z, the word start and end, and four groups of all other letters."""
    table = np.array([27 + c % 4 for c in range(0x10000)], np.int64)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord(_START)], table[ord(_END)] = 0, 31
    return table


_SYMBOL_OF = _symbols()


def symbols(text: str) -> np.ndarray:
    """The symbol number of each character."""
    return _SYMBOL_OF[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") & 0xFFFF]


def letters(word: str) -> str:
    """The letters of a word in lower case. Signs inside it count as the letters they stand for; others are dropped."""
    if word.isalpha():
        return word.lower()
    ends = "".join(c if c.isalnum() else " " for c in word).split()
    if len(ends) == 1 and ends[0].isalpha():  # a plain word in punctuation
        return ends[0].lower()
    if not any(c.isalpha() for c in word):
        return ""
    core = word.strip(".,;:!?\"'()[]{}#*&$-_")
    return "".join(c for c in (_WRITTEN_FOR.get(c, c) for c in core.lower()) if c.isalpha())


def pieces(word: str) -> set[str]:
    """All of a word in pieces as they are compared; none if it has under three letters.

    Signs in a word may be put into it or stand between two words, so it is read both ways.
    """
    found = {letters(word)}
    if not word.isalnum():
        parts = _PARTS.findall(word)
        if len(parts) > 1:
            found.update(map(letters, parts))
    out = set()
    for text in found:
        last = len(text) - PIECE
        if last <= 0:
            if len(text) > 2:
                out.add(_START + text + _END)
            continue
        out.add(_START + text[:PIECE])
        out.update(text[i : i + PIECE] for i in range(STEP, last, STEP))
        out.add(text[last:] + _END)
    return out


def subsequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all subsequences of all texts: their number, weight and text. The squared weights of a text add up to 1."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    code = np.append(symbols("".join(texts)), np.zeros(SPAN, np.int64))
    owner = np.repeat(np.arange(len(texts)), sizes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())  # letters from here to the end of the text
    at = np.arange(sizes.sum())[:, None]
    number = code[at]
    for k in range(3):
        number = number * SYMBOLS + code[at + _STEPS[:, k]]
    fits = _STEPS[:, 2] < room[:, None]
    weight = np.where(fits, _WEIGHTS, 0).astype(np.float32)
    length = np.bincount(owner, (weight**2).sum(1), len(texts))
    weight *= (1 / np.sqrt(np.maximum(length, 1e-9)))[owner, None].astype(np.float32)
    return number[fits], weight[fits], np.repeat(owner, fits.sum(1))


class SubsequenceSVM:
    """Weights of subsequences; ``score`` is above 0 for words like the positive ones."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def score(self, texts: list[str], chunk: int = 2_000) -> np.ndarray:
        """The score of each piece."""
        out = np.empty(len(texts))
        for first in range(0, len(texts), chunk):
            part = texts[first : first + chunk]
            number, weight, owner = subsequences(part)
            out[first : first + len(part)] = np.bincount(owner, self.weights[number] * weight, len(part)) + self.bias
        return out

    @classmethod
    def fit(cls, texts: list[str], label: np.ndarray, weight: np.ndarray, landmarks: list[str], cost: float = 10.0) -> SubsequenceSVM:
        """Train on the pieces ``texts`` with ``label`` 1 or -1, by Newton steps on the squared hinge loss."""
        number, value, owner = subsequences(landmarks)
        known, column = np.unique(number, return_inverse=True)
        table = np.zeros((len(known) + 1, len(landmarks)), np.float32)  # the last row is for subsequences no landmark has
        np.add.at(table, (column, owner), value)
        root = _inverse_root(table.T @ table)

        x = np.empty((len(texts), len(landmarks) + 1))
        for first in range(0, len(texts), 500):
            part = texts[first : first + 500]
            number, value, owner = subsequences(part)
            at = np.searchsorted(known, number)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != number)] = len(known)
            kept = at < len(known)
            kernel = np.zeros((len(part), len(landmarks)))
            starts = np.flatnonzero(np.diff(owner[kept], prepend=-1))
            if len(starts):
                kernel[owner[kept][starts]] = np.add.reduceat(table[at[kept]] * value[kept, None], starts)
            x[first : first + len(part), :-1] = kernel @ root
        x[:, -1] = 1
        w = np.zeros(x.shape[1])
        for _ in range(25):
            near = label * (x @ w) < 1
            a, c = x[near], weight[near] * cost
            step = np.linalg.solve(np.eye(len(w)) + a.T @ (a * c[:, None]), a.T @ (c * label[near]))
            if np.abs(step - w).max() < 1e-6:
                break
            w = step
        folded = np.zeros(SYMBOLS**4)
        folded[known] = table[:-1] @ (root @ w[:-1])
        return cls(folded, float(w[-1]))


def _inverse_root(kernel: np.ndarray) -> np.ndarray:
    value, vector = np.linalg.eigh(kernel.astype(float))
    keep = value > 1e-4 * value.max()
    return (vector[:, keep] / np.sqrt(value[keep])) @ vector[:, keep].T
