"""Personal data: plain patterns, completed by a skip-chain conditional random field."""

from __future__ import annotations

import functools
import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.private_patterns import KINDS, Span, digits_of, is_card, is_ip, passes_luhn, pattern_spans
from drivesense.llm.storage import spare_name, start_run

#: A token is outside, or the first (B) or a later (I) one of an entity.
LABELS = ("O", "B-email", "B-ip", "B-card", "I-card", "B-phone", "I-phone")
#: Composed texts to learn from, and the most rounds of message passing.
TRAINING_TEXTS, MOST_ROUNDS = 3000, 30

_TELLING = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_SHAPES = {
    "@": re.compile(r"@"), "address": re.compile(r"[^@]@[^@]+\.[A-Za-z]"), "dotted": re.compile(r"^\W*\d+(\.\d+){3}\W*$"),
    "plus": re.compile(r"^\W*\+"), "in brackets": re.compile(r"^\(?\d+\)"), "hyphen": re.compile(r"\d-\d"),
    "letters": re.compile(r"[A-Za-z]"), "slash or colon": re.compile(r"\d[/:]\d"), "decimal": re.compile(r"^\W*\d+[.,]\d+\W*$"),
    "sign": re.compile(r"[$€£%#]"),
}


class Token(NamedTuple):
    """A word with a digit or an @, and whether only a space parts it from the token before."""

    start: int
    end: int
    text: str
    joined: bool


def telling_tokens(text: str) -> list[Token]:
    """The words that can be part of an entity; all others are outside with certainty."""
    tokens: list[Token] = []
    end = 0
    for hit in _TELLING.finditer(text):
        if hit.start() < end:
            continue
        start = hit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        stop = _SPACE.search(text, hit.end())
        joined = bool(tokens) and start == end + 1 and text[end] == " "
        end = stop.start() if stop else len(text)
        tokens.append(Token(start, end, text[start:end], joined))
    return tokens


def _size(token: Token) -> str:
    n = len(digits_of(token.text))
    return str(n) if n < 5 else "5-6" if n < 7 else "7-8" if n < 9 else "9-12" if n < 13 else "13-19" if n < 20 else "20+"


def _features(tokens: list[Token]) -> list[list[str]]:
    """What each token looks like, and how many digits the tokens right before and after it have."""
    sizes, out = [_size(token) for token in tokens], []
    for k, token in enumerate(tokens):
        digits = digits_of(token.text)
        found = ["any", f"{sizes[k]} digits", *(name for name, shape in _SHAPES.items() if shape.search(token.text))]
        if token.joined:
            found.append(f"after {sizes[k - 1]}")
        if k + 1 < len(tokens) and tokens[k + 1].joined:
            found.append(f"before {sizes[k + 1]}")
        if 13 <= len(digits) < 20 and passes_luhn(digits):
            found.append("luhn")
        if len(digits) == len(token.text):
            found.append("all digits")
        out.append(found)
    return out


def _mentions(tokens: list[Token]) -> list[list[int]]:
    """Tokens with the same digits, or without digits the same address, where there are several."""
    found: dict[str, list[int]] = {}
    for k, token in enumerate(tokens):
        digits = digits_of(token.text)
        key = digits if len(digits) >= 7 and "@" not in token.text else token.text.lower().strip(".,;:()<>") if "@" in token.text else ""
        if key:
            found.setdefault(key, []).append(k)
    return [places for places in found.values() if len(places) > 1]


class EntityModel(NamedTuple):
    """Log potentials: of labels given a token's features, of neighbours and of linked distant tokens."""

    features: dict[str, int]
    weights: np.ndarray
    neighbours: np.ndarray
    linked: np.ndarray

    def label(self, texts: list[list[Token]]) -> list[list[int]]:
        """The labels of all tokens of some texts, by loopy max-product message passing.

        Chain and skip edges of all texts form one graph, and every round renews
        all messages at once, until they are stable. All mentions of a value are
        linked with one node of their own, so the number of rounds doesn't grow
        with the number of mentions.
        """
        groups = [[at + k for k in places] for at, tokens in zip(np.cumsum([0, *map(len, texts)]).tolist(), texts, strict=False)
                  for places in _mentions(tokens)]
        first = np.cumsum([0, *map(len, texts)])
        own = np.zeros((int(first[-1]) + len(groups), len(LABELS)))
        edges = [(int(first[-1]) + node, k, 1) for node, places in enumerate(groups) for k in places]
        for at, tokens in zip(first.tolist(), texts, strict=False):
            for k, (token, found) in enumerate(zip(tokens, _features(tokens), strict=True)):
                own[at + k] = self.weights[[self.features[f] for f in found if f in self.features]].sum(axis=0)
                if token.joined:
                    edges.append((at + k - 1, at + k, 0))
                else:
                    own[at + k, [4, 6]] = -30.0  # nothing to continue
        if edges:
            a, b, kind = np.array(edges).T
            tables = np.stack([self.neighbours, self.linked])[kind]
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
            back = np.roll(np.arange(2 * len(a)), len(a))
            messages = np.zeros((2 * len(a), len(LABELS)))
            for done in range(MOST_ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, messages)
                new = ((belief[source] - messages[back])[:, :, None] + tables).max(axis=1)
                new -= new.max(axis=1, keepdims=True)
                change = np.abs(new - messages).max()
                messages = 0.5 * (new + messages) if done > 8 else new
                if change < 1e-6:
                    break
            np.add.at(own, target, messages)
        labels = own.argmax(axis=1)
        return [labels[low:high].tolist() for low, high in zip(first[:-1], first[1:], strict=True)]


def compose_text(dice: random.Random) -> tuple[str, list[Span]]:
    """A made-up text with personal data and harmless numbers, and where the personal data is."""
    number = lambda n: "".join(dice.choices("0123456789", k=n))
    word = lambda: "".join(dice.choices("abcdefghijklmnoprstuvw", k=dice.randint(2, 8)))

    def card() -> str:
        digits = dice.choice("3456") + number(14)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return dice.choice(["", "", " ", "-"]).join(digits[k:k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return dice.choice([f"+{dice.randint(1, 99)} ({a}) {b}-{c}", f"+1 {a} {b} {c}", f"({a}) {b}-{c}", f"+{number(11)}", f"{a}-{b}-{c}"])

    make = {
        "email": lambda: f"{word()}.{number(2)}@{word()}.{dice.choice(['com', 'org', 'example.net'])}",
        "ip": lambda: ".".join(str(dice.randint(0, 255)) for _ in range(4)), "card": card, "phone": phone,
        "": lambda: dice.choice([number(dice.randint(1, 6)), str(dice.randint(1900, 2030)), f"{number(2)}.{number(2)}", f"v{number(1)}.{number(1)}.{number(1)}",
                                 f"{number(2)}:{number(2)}", f"{number(4)}-{number(2)}-{number(2)}", f"${number(3)}", word() + number(2), number(8), "@" + word(), number(24)])}
    text, spans, known = "", [], []
    for _ in range(dice.randint(1, 8)):
        kind = dice.choice([*KINDS, "", "", ""])
        kind, piece = dice.choice(known) if known and dice.random() < 0.2 else (kind, make[kind]())
        known.append((kind, piece))
        text += " ".join(word() for _ in range(dice.choice([0, 0, 1, 3]))) + " "
        if kind:
            spans.append((kind, len(text), len(text) + len(piece)))
        text += piece + dice.choice(["", "", ".", ","]) + " "
    return text, spans


def _true_labels(tokens: list[Token], spans: list[Span]) -> list[int]:
    labels = []
    for token in tokens:
        of = next((s for s in spans if s[1] < token.end and token.start < s[2]), None)
        labels.append(LABELS.index(("B-" if token.start <= of[1] else "I-") + of[0]) if of else 0)
    return labels


def learn_entity_model(texts: list[tuple[str, list[Span]]], rounds: int = 300) -> EntityModel:
    """Fit the field piece by piece to texts with known spans.

    Label potentials by logistic regression on each token's features, and pair
    potentials as the log of how much more often two labels meet than by chance.
    """
    tokens = [telling_tokens(text) for text, _ in texts]
    labels = [_true_labels(t, spans) for t, (_, spans) in zip(tokens, texts, strict=True)]
    found = [fs for t in tokens for fs in _features(t)]
    names = {f: k for k, f in enumerate(sorted({f for fs in found for f in fs}))}
    x = np.zeros((len(found), len(names)))
    for row, fs in zip(x, found, strict=True):
        row[[names[f] for f in fs]] = 1
    y = np.eye(len(LABELS))[[k for ks in labels for k in ks]]
    weights, speed = np.zeros((len(names), len(LABELS))), np.full((len(names), len(LABELS)), 1e-8)
    for _ in range(rounds):
        chance = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        slope = x.T @ (y - chance / chance.sum(axis=1, keepdims=True)) / len(x) - 1e-4 * weights
        speed += slope ** 2
        weights += 0.5 * slope / np.sqrt(speed)
    pairs = np.full((2, len(LABELS), len(LABELS)), 0.1)
    for ts, ks in zip(tokens, labels, strict=True):
        for k in range(1, len(ts)):
            if ts[k].joined:
                pairs[0, ks[k - 1], ks[k]] += 1
        for places in _mentions(ts):
            for a, b in zip(places, places[1:]):
                pairs[1, ks[a], ks[b]] += 1
    potentials = np.log(pairs * pairs.sum(axis=(1, 2), keepdims=True) / pairs.sum(axis=1, keepdims=True) / pairs.sum(axis=2, keepdims=True))
    return EntityModel(names, weights, *potentials)


_EDGES = {"email": (r"[A-Za-z0-9]", r"[A-Za-z0-9]"), "ip": ("[0-9]", "[0-9]"), "card": ("[0-9]", "[0-9]"), "phone": (r"[+(0-9]", "[0-9]")}


def entity_spans(text: str, tokens: list[Token], labels: list[int]) -> list[Span]:
    """The entities that labels mark, without punctuation around them, if they can be what they are called."""
    spans, k = [], 0
    while k < len(tokens):
        kind = LABELS[labels[k]][2:]
        first, k = k, k + 1
        if not kind or LABELS[labels[first]][0] == "I":
            continue
        while k < len(tokens) and LABELS[labels[k]] == f"I-{kind}" and tokens[k].joined:
            k += 1
        start, end = tokens[first].start, tokens[k - 1].end
        opening, closing = _EDGES[kind]
        begin = re.search(opening, text[start:end])
        while end > start and not re.match(closing, text[end - 1]):
            end -= 1
        start += begin.start() if begin else 0
        piece = text[start:end]
        fits = {"email": lambda: re.search(r"[^@\s]@[^@\s]+\.[^@\s]", piece), "ip": lambda: re.fullmatch(r"[0-9.]+", piece) and is_ip(piece),
                "card": lambda: re.fullmatch(r"[0-9 -]+", piece) and is_card(piece),
                "phone": lambda: re.fullmatch(r"[0-9 +().-]+", piece) and 7 <= len(digits_of(piece)) <= 15}
        if end > start and fits[kind]():
            spans.append((kind, start, end))
    return spans


@functools.cache
def default_model() -> EntityModel:
    """The model learned from composed texts, once in a process."""
    return learn_entity_model([compose_text(random.Random(k)) for k in range(TRAINING_TEXTS)])


def find_private_data(documents: DataFrame, model: EntityModel | None = None) -> DataFrame:
    """Add ``spans``, the personal data in each whole ``text``, to ``documents``.

    Each span has its ``kind`` (email, ip, card or phone), ``start`` and ``end``
    in code points, end exclusive, and ``by_pattern``. Plain patterns come first.
    The field adds entities that they miss, such as a card number next to a phone
    number, where these don't overlap a pattern's. Words with a digit or an @ are
    its tokens: neighbours share potentials, and so do distant tokens with the
    same digits or address, so a document's mentions get consistent labels.

    Spans are ordered by kind and start. Null and empty texts have none. An
    existing column ``spans`` is kept and the new one gets an underscore. Without
    a ``model``, one is learned from composed texts first.
    """
    start_run(documents.sparkSession, "private_data")
    model = model or default_model()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def find(column: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(column), 500):
            texts = [x.as_py() or "" for x in column[low:low + 500]]
            tokens = [telling_tokens(text) for text in texts]
            for text, own, labels in zip(texts, tokens, model.label(tokens), strict=True):
                plain = pattern_spans(text) if own else []
                taken = sorted(s[1:] for s in plain)
                added = [s for s in entity_spans(text, own, labels) if not any(a < s[2] and s[1] < b for a, b in taken)]
                spans = sorted([(KINDS.index(k), a, b, True) for k, a, b in plain] + [(KINDS.index(k), a, b, False) for k, a, b in added])
                out.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans])
        return pa.array(out, pa.list_(span))

    kind = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
    return documents.withColumn(spare_name(documents.columns, "spans"), F.arrow_udf(find, kind)(F.col("text").cast("string")))
