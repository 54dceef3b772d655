"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find what is written by the rules.  A linear-chain conditional random field
over the shapes of words finds more: numbers that stand side by side, so that a pattern takes
them for one, or phone numbers without a country code.  It is trained from the small labelled
table below and decoded by Viterbi's algorithm for many chains at once.

A chain is a run of words that hold a digit or an @, with the word on either side; no other
word can be part of such data.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from lakestar.llm.batches import TextFunction, add_text_columns
from lakestar.llm.columns import number_columns

KINDS = ("email", "ip", "card", "phone")

#: Invented examples; personal data stand in brackets after their kind.
LABELLED = """
call me at phone[+1 (555) 010-7713] today
phone: phone[+44 20 7946 0018]
tel phone[+49 (30) 901820] or phone[+49 (30) 901821]
my number is phone[+1 (017) 555-7713] card[4785380592391139]
ring phone[(555) 010-4477] after six
ring phone[(030) 555-0199] or write email[anna.b@mail.example.org]
fax phone[555-010-8891] only
phone[+1 (826) 555-4081] ip[190.137.223.204]
phone[+1 (382) 555-1177] phone[+1 (401) 555-0902]
ip[10.20.30.40] phone[+1 (233) 555-9034] said
card[7536784127813050] card[4845168114407329]
card number card[4283 6488 3209 2189] please
pay with card[4283-6488-3209-2189] now
card[5105105105105100] email[was.91@mail6.example.com]
word card[9807915762804490] word
word card[6011000990139424] ip[97.51.17.173] word
amex card[378282246310005] ends
card[4111111111111111] phone[+1 (150) 555-3321]
write to email[enpa.68@mail7.example.com] soon
email[a_b+c@example.net] email[und.34@mail7.example.com]
mail email[jo@example.org] card[4785380592391139]
word email[x.y@sub.example.com] word
server ip[192.168.0.17] is down
from ip[152.143.123.131] to ip[169.122.221.182]
word ip[170.116.163.254] word
word ip[8.8.4.4] card[4785380592391139]
under the license version 2.0. and
public license, version 3. end
licensed under cc 4.0. text
in 2024 there were 1200 people
on 2024-05-17 at 10:30 we met
on 17.05.2024 we met
from 1999-2004 it grew
between 1914 and 1918 there
it costs 1,299.50 or 12.99 now
about 1 200 000 people live here
order 55810 has 12 items
page 12 of 340 and
see section 4.2.1 and 4.2.2 below
token "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" word
key "9233A8ECF7C5B09FE5949719B6B82BC439E9329B" word
hash 04dbebab91ab85687d33eeaaf9ac699e1188f962 word
id 3f2504e0-4f89-11d3-9a0c-0305e82c3301 word
at 12:45:10 the 3rd run of 100m
win 3-2 or 10-12 in 2019
isbn 978-3-16-148410-0 book
population 83149300 in total
timestamp 1718035200 and 1718035260 here
follow @someone and @other2 there
room 101 on floor 3 at 5 pm
50% of 3/4 is 37.5
the values 12 15 18 21 24 27 rose
"""

WORD = re.compile("[^\\x20\\x09-\\x0D]+")
SIGN = re.compile("[0-9@]")
CHAIN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*)*")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits before the start would belong to the match, so none need be tried from inside a number.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # number of the kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, at, past = [], text.find("@"), 0
    while at >= 0:
        # The match starts where the run of allowed letters before the @ does.
        width = 64
        while (start := past + len(text[max(past, at - width) : at].rstrip(LOCAL)) + max(0, at - width - past)) == max(past, at - width) > past:
            width *= 8
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found.append((0, match.start(), match.end()))
            past = match.end()
        at = text.find("@", max(at + 1, past))
    return found


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")  # there may be more of them than ``int`` takes
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def pattern_spans(text: str) -> list[Span]:
    """Spans by plain patterns, leftmost first within a kind and without overlaps there."""
    spans = _emails(text)
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, m.start(), m.end()))
    spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def word_features(word: str) -> list[str]:
    """The shape of a word: letters as a, digits as 9, runs in short; how many digits it has."""
    core = word.strip("\"'!?,;:*$%&#|<>[]{}").rstrip(".")
    digits = sum("0" <= c <= "9" for c in core)
    size = next(name for most, name in ((0, "0"), (2, "1-2"), (3, "3"), (4, "4"), (6, "5-6"), (9, "7-9"), (12, "10-12"), (14, "13-14"), (19, "15-19"), (1 << 62, "20-")) if digits <= most)
    if not digits and "@" not in core:
        return ["plain"]
    shape = re.sub("9+", "9", re.sub("a+", "a", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", core))))
    shape = "mixed" if "9a9a" in shape or "a9a9" in shape and "@" not in shape else shape
    return [f"shape {shape}", f"digits {size}", f"shape {shape} digits {size}", "mail" if re.fullmatch(r"[^@]+@[^@]+\.[^@]+", core) else "no mail"]


class ShapeField:
    """Linear-chain conditional random field; label 0 is none, others begin or continue a kind."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.n_labels = 1 + 2 * len(KINDS)
        self.emit = np.zeros((0, self.n_labels))
        self.step = np.zeros((self.n_labels, self.n_labels))
        # A kind continues only after itself.
        for i in range(len(KINDS)):
            self.step[:, 2 + 2 * i] = -1e4
            self.step[1 + 2 * i : 3 + 2 * i, 2 + 2 * i] = 0
        self.open = self.step > -1e3

    def features(self, words: list[str]) -> list[list[int]]:
        """Known features of each word and of its neighbours."""
        own = [word_features(w) for w in words]
        near = [["edge"], *own, ["edge"]]
        named = [[*f, *(f"before {x}" for x in near[i][:2]), *(f"after {x}" for x in near[i + 2][:2])] for i, f in enumerate(own)]
        return [[self.number[x] for x in names if x in self.number] for names in named]

    def scores(self, words: list[str]) -> np.ndarray:
        return np.array([self.emit[f].sum(0) for f in self.features(words)])

    def train(self, rows: list[tuple[list[str], list[int]]], steps: int = 150, rate: float = 0.2, decay: float = 0.01) -> None:
        """Maximise the likelihood of the labels by gradient steps over the whole table."""
        for words, _ in rows:
            own = [["edge"], *map(word_features, words), ["edge"]]
            for i in range(1, len(own) - 1):
                for name in (*own[i], *(f"before {x}" for x in own[i - 1][:2]), *(f"after {x}" for x in own[i + 1][:2])):
                    self.number.setdefault(name, len(self.number))
        self.emit = np.zeros((len(self.number), self.n_labels))
        longest = max(len(words) for words, _ in rows)
        on = np.zeros((len(rows), longest, len(self.number)))
        gold = np.zeros((len(rows), longest, self.n_labels))
        for i, (words, labels) in enumerate(rows):
            for j, f in enumerate(self.features(words)):
                on[i, j, f] = 1
                gold[i, j, labels[j]] = 1
        there = gold.sum(2)
        weights, memory = (self.emit, self.step), [np.zeros_like(self.emit), np.zeros_like(self.step)]
        for _ in range(steps):
            score = on @ self.emit
            forward, backward = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                forward[:, t] += _log_sum(forward[:, t - 1, :, None] + self.step, 1)
            for t in range(longest - 2, -1, -1):
                onward = _log_sum(self.step + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(there[:, t + 1, None] > 0, onward, 0)
            ends = there.sum(1).astype(int) - 1
            total = _log_sum(forward[np.arange(len(rows)), ends], 1)
            belief = np.exp(forward + backward - total[:, None, None]) * there[:, :, None]
            emit = np.einsum("itf,itl->fl", on, gold - belief) - decay * self.emit
            step = np.zeros_like(self.step)
            for t in range(1, longest):
                pair = forward[:, t - 1, :, None] + self.step + (score[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
                step += np.einsum("il,im->lm", gold[:, t - 1], gold[:, t]) - (np.exp(np.minimum(pair, 0)) * there[:, t, None, None]).sum(0)
            for w, g, m in zip(weights, (emit, (step - decay * self.step) * self.open), memory, strict=True):
                m += g * g
                w += rate * g / (np.sqrt(m) + 1e-9)

    def decode(self, chains: list[list[str]]) -> list[list[int]]:
        """The most likely labels of each chain, by Viterbi over all chains of one length at once."""
        out: list[list[int]] = [[]] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        for length, group in groupby(order, key=lambda i: len(chains[i])):
            members = list(group)
            score = np.stack([self.scores(chains[i]) for i in members])
            best, back = score[:, 0], np.zeros((len(members), length, self.n_labels), dtype=np.int8)
            for t in range(1, length):
                ways = best[:, :, None] + self.step
                back[:, t] = ways.argmax(1)
                best = ways.max(1) + score[:, t]
            at = best.argmax(1)
            path = np.empty((len(members), length), dtype=np.int64)
            for t in range(length - 1, -1, -1):
                path[:, t] = at
                at = back[np.arange(len(members)), t, at]
            for i, labels in zip(members, path.tolist(), strict=True):
                out[i] = labels
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def labelled_rows(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    """Words and labels of a table whose rows mark data as kind[text]."""
    rows = []
    for line in table.strip().splitlines():
        words, labels = [], []
        for kind, inside, plain in re.findall(rf"\b({'|'.join(KINDS)})\[([^\]]*)\]|(\S+)", line):
            parts = (inside or plain).split()
            first = 1 + 2 * KINDS.index(kind) if kind else 0
            words += parts
            labels += [first + (kind > "" and i > 0) for i in range(len(parts))]
        rows.append((words, labels))
    return rows


def train_field(table: str = LABELLED) -> ShapeField:
    field = ShapeField()
    field.train(labelled_rows(table))
    return field


def chains_of(text: str) -> list[tuple[int, int]]:
    """Start and end of each chain of a text."""
    found, at = [], SIGN.search(text)
    while at:
        place, width = at.start(), 64
        floor = found[-1][1] if found else 0
        while True:  # the start of the word that holds the sign
            low = max(floor, place - width)
            gap = max(map(text[low:place].rfind, " \t\n\v\f\r"))
            if gap >= 0 or low == floor:
                break
            width *= 8
        run = CHAIN.match(text, low + gap + 1 if gap >= 0 else low)
        found.append((run.start(), run.end()))
        at = SIGN.search(text, run.end())
    return found


def _neighbours(text: str, start: int, end: int) -> tuple[str, str]:
    """The whole words before and after a span, or what of a word touches it."""
    width = 40
    while True:
        low, high = max(0, start - width), min(len(text), end + width)
        before, after = text[low:start].split(), text[end:high].split()
        # A word that fills its window may go on outside.
        if (low == 0 or len(before) > 1 or (before and text[low].isspace())) and (
            high == len(text) or len(after) > 1 or (after and text[high - 1].isspace())
        ):
            return before[-1] if before else "", after[0] if after else ""
        width *= 8


EDGES = "\"'!?,;:*$%&#|<>[]{}."


def add_field_spans(field: ShapeField, texts: list[str], spans: list[list[Span]]) -> list[list[Span]]:
    """The given spans of each text, and those of the field that touch none of them."""
    chains, places = [], []
    for number, text in enumerate(texts):
        for start, end in chains_of(text):
            words = [(m.start(), m.end()) for m in WORD.finditer(text, start, end)]
            before, after = _neighbours(text, start, end)
            chains.append([before or "-", *(text[a:b] for a, b in words), after or "-"])
            places.append((number, words))
    out = [list(s) for s in spans]
    for (number, words), labels in zip(places, field.decode(chains), strict=True):
        text, kinds = texts[number], labels[1:-1]
        for i, label in enumerate(kinds):
            if label % 2 == 0:
                continue
            last = i
            while last + 1 < len(kinds) and kinds[last + 1] == label + 1:
                last += 1
            start, end = words[i][0], words[last][1]
            start += len(text[start:end]) - len(text[start:end].lstrip(EDGES))
            end -= len(text[start:end]) - len(text[start:end].rstrip(EDGES))
            if end > start and not any(a < end and start < b for _, a, b in spans[number]):
                out[number].append((label // 2, start, end))
    return [sorted(s) for s in out]


def find_personal_data(df: DataFrame, text: str = "text", table: str = LABELLED) -> DataFrame:
    """``df`` with ``personal_data``: spans of each whole text, by kind and then start.

    A span has its kind, start and end (in characters, end exclusive) and whether a plain
    pattern found it.  A null text has none.
    """
    field = train_field(table)

    def start() -> TextFunction:
        def find(texts: list) -> dict:
            texts = [t or "" for t in texts]
            plain = [pattern_spans(t) for t in texts]
            every = add_field_spans(field, texts, plain)
            return {"personal_data": [
                [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": (k, a, b) in known} for k, a, b in all_spans]
                for all_spans, known in zip(every, map(set, plain), strict=True)
            ]}

        return find

    kind = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
    return add_text_columns(df, text, f"personal_data {kind}", start)


def mask_personal_data(df: DataFrame, text: str = "text", table: str = LABELLED) -> DataFrame:
    """``df`` with every span of personal data in its text replaced by its kind, as in <EMAIL>.

    Spans that overlap become one, named for the first.  Null texts stay null.
    """
    field = train_field(table)
    rows, name = number_columns(df)

    def start() -> TextFunction:
        def mask(texts: list) -> dict:
            whole = [t or "" for t in texts]
            out = []
            for given, t, spans in zip(texts, whole, add_field_spans(field, whole, [pattern_spans(t) for t in whole]), strict=True):
                parts, at = [], 0
                for k, a, b in sorted(spans, key=lambda s: s[1:]):
                    if a >= at:
                        parts += [t[at:a], f"<{KINDS[k].upper()}>"]
                    at = max(at, b)
                out.append(None if given is None else "".join([*parts, t[at:]]))
            return {name[text]: out}

        return mask

    masked = add_text_columns(rows, name[text], f"{name[text]} string", start)
    return masked.select(rows.columns).toDF(*df.columns)
