"""License notices in texts, also misspelt ones.

A notice may hold a few wrong, missing or extra letters.  Split into one piece more than the
errors allowed, at least one of its pieces stands in the text unharmed (pigeonhole), so one
pass that looks for all pieces at once finds every place where a notice can be; the regex
library's bounded-error matching then verifies the place and counts its errors.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame

from lakestar.llm.batches import TextFunction, add_text_columns

#: Phrases that name a license if their words stand next to each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices searched with errors: their words, the label and the letters that may be wrong.
NOTICES = (
    ("gnu general public license", "gpl", 2),
    ("gnu lesser general public license", "lgpl", 2),
    ("gnu affero general public license", "agpl", 2),
    ("licensed under the apache license", "apache", 3),
    ("apache license", "apache", 1),
    ("released under the mit license", "mit", 2),
    ("mit license", "mit", 1),
    ("permission is hereby granted free of charge to any person", "mit", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("bsd 3 clause", "bsd", 1),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("gnu free documentation license", "gfdl", 2),
    ("isc license", "isc", 1),
    ("with or without fee is hereby granted provided that the above copyright notice", "isc", 4),
    ("this is free and unencumbered software released into the public domain", "unlicense", 4),
    ("cc0", "cc0", 0),
    ("creative commons zero", "cc0", 2),
    ("creative commons attribution", "cc-by", 2),
    ("creative commons attribution sharealike", "cc-by-sa", 3),
    ("creative commons attribution noderivatives", "cc-by-nd", 3),
    ("creative commons attribution noderivs", "cc-by-nd", 3),
    ("creative commons attribution noncommercial", "cc-by-nc", 3),
    ("creative commons attribution noncommercial sharealike", "cc-by-nc-sa", 4),
    ("creative commons attribution noncommercial noderivatives", "cc-by-nc-nd", 4),
    ("creative commons attribution noncommercial noderivs", "cc-by-nc-nd", 4),
    ("cc by sa", "cc-by-sa", 0),
    ("cc by nd", "cc-by-nd", 0),
    ("cc by nc", "cc-by-nc", 0),
    ("cc by nc sa", "cc-by-nc-sa", 0),
    ("cc by nc nd", "cc-by-nc-nd", 0),
    ("licensed under cc by sa", "cc-by-sa", 1),
    ("licensed under cc by nd", "cc-by-nd", 1),
    ("licensed under cc by nc", "cc-by-nc", 1),
    ("licensed under cc by nc sa", "cc-by-nc-sa", 1),
    ("licensed under cc by nc nd", "cc-by-nc-nd", 1),
)

#: Starts of notices that must be spelt right: one letter off, "mit license" is "it license".
EXACT_STARTS = ("mit ", "isc ")

#: Letters A-Z become small, digits and bytes of other characters stay, the rest are spaces.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


@dataclass(frozen=True)
class Match:
    """A notice at the words ``first`` to ``last`` (from 0), with so many wrong letters."""

    label: str
    first: int
    last: int
    errors: int
    similarity: float
    exact_phrase: bool


def _pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of almost one length, with their places."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _pattern(notice: str, errors: int) -> regex.Pattern:
    """Finds the notice with so many errors at most, none of them in one of ``EXACT_STARTS``."""
    start = next((s for s in EXACT_STARTS if notice.startswith(s)), "")
    rest = regex.escape(notice[len(start) :], literal_spaces=True)
    return regex.compile(rf"(?b) {start}(?:{rest}){{e<={errors}}}(?= )")


def _best(found: dict) -> dict:
    """Without the notices that overlap a better one.

    A notice that goes on where another ends is better, as the further words restrict the
    license; of others, the one with fewer errors, or as many in a longer stretch.
    """
    kept: list[tuple] = []
    for place in sorted(p for p in found if not p[3]):
        wrong, notice = found[place]
        rank = (wrong, place[0] - place[1])
        if not kept or place[0] >= kept[-1][0][1] - 1:
            kept.append((place, rank, notice))
            continue
        _, other_rank, other = kept[-1]
        longer = notice.startswith(f"{other} ")
        if longer or (rank < other_rank and not other.startswith(f"{notice} ")):
            kept[-1] = (place, rank, notice)
    return {p: found[p] for p in found if p[3]} | {p: found[p] for p, *_ in kept}


class NoticeScanner:
    """Finds phrases and notices in whole texts."""

    def __init__(self, phrases: dict = PHRASES, notices: tuple = NOTICES):
        self.notices = [
            (text, label, errors, _pattern(text, errors)) for text, label, errors in notices
        ]
        seeds: dict[str, list] = {}
        for phrase, label in phrases.items():
            seeds.setdefault(f" {phrase} ", []).append((None, 0, label))
        for number, (text, _, errors) in enumerate(notices):
            for place, piece in _pieces(text, errors):
                seeds.setdefault(piece, []).append((number, place, None))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[Match]]:
        """The number of words, and all matches in the order of their places."""
        words = (text or "").encode().translate(_WORD_BYTES).split()
        joined = f" {b' '.join(words).decode(errors='replace')} "
        found: dict[tuple, tuple] = {}
        beyond = [-1] * len(self.notices)  # where the last verified match of each notice ends
        for end, (length, uses) in self.seeds.iter(joined):
            begin = end - length + 1
            for number, place, label in uses:
                if number is None:
                    found[begin, end, label, True] = (0, "")
                    continue
                notice, label, errors, pattern = self.notices[number]
                start = max(begin - place - errors - 1, beyond[number], 0)
                match = pattern.search(joined, start, begin - place + len(notice) + errors + 1)
                if match:
                    found[match.start(), match.end(), label, False] = (sum(match.fuzzy_counts), notice)
                    beyond[number] = match.end()
        matches, at, word = [], 0, 0
        for (begin, end, label, exact), (wrong, notice) in sorted(_best(found).items()):
            word += joined.count(" ", at, begin)
            at = begin
            last = word + joined.count(" ", begin + 1, end)
            matches.append(Match(label, word, last, wrong, 1 - wrong / max(len(notice), 1), exact))
        return len(words), matches


def scan_licenses(df: DataFrame, text: str = "text", phrases: dict = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """``df`` with ``n_words`` and ``license_matches`` of each whole text.

    A match has its label, first and last word (from 0), wrong letters, similarity (1 if none)
    and whether it is one of the exact phrases.  A null text has no words and no matches.
    """

    def start() -> TextFunction:
        scanner = NoticeScanner(phrases, notices)

        def scan(texts: list) -> dict:
            results = [scanner.scan(text) for text in texts]
            return {"n_words": [n for n, _ in results], "license_matches": [[vars(m) for m in found] for _, found in results]}

        return scan

    kind = "array<struct<label:string,first:int,last:int,errors:int,similarity:double,exact_phrase:boolean>>"
    return add_text_columns(df, text, f"n_words long, license_matches {kind}", start)
