"""Words of a text: runs of characters other than the space and the five ASCII controls
from tab to carriage return. Other Unicode white space is part of a word."""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_numbers(words: list) -> tuple[np.ndarray, int]:
    """Each word's number in order of first appearance, and how many differ."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), len(numbers)
