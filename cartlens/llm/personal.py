"""Finds personal data in texts: strict patterns, and looser ones judged by weak supervision.

Strict spans (e-mail and IP addresses, card and phone numbers that pass their
checks) are always reported.  Looser candidates, such as national phone numbers
or addresses written with "at" and "dot", are judged: three labelers vote for,
against or not at all, by the shape of the text (regex), by lists of known
values (gazetteer) and by the words before it (context).

Expectation-maximisation over the vote patterns of all candidates estimates how
reliable each labeler is, and with that the chance that a candidate is personal data.
A logistic span classifier is then trained on those chances and on the
candidate's features, and its verdict decides.  Both work on counts per feature
pattern, of which there are at most a few hundred, so every candidate of the corpus
takes part while the driver sees only those counts.

NULL texts are empty.  Spans are in code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import checkpointed

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit: a later start would fail the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"),
    "card": re.compile(r"(?<![0-9./_])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9./_])"),
    "phone": re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-]?[0-9])"),
}
# Known endings of mail domains, special address blocks, issuers' first digits and numbers kept for fiction.
GAZETTEER = {
    "email": (re.compile(r"(com|org|net|edu|gov|de|fr|es|uk|io)$", re.I), None),
    "ip": (re.compile(r"^(2[0-9a-f]{3}|fe80|fd)", re.I), re.compile(r"^(0+:){7}")),
    "card": (re.compile(r"^(4|5[1-5]|2[2-7]|3[47]|6)"), re.compile(r"^0")),
    "phone": (re.compile(r"^\(?[2-9][0-9]{2}\D{1,2}[2-9]"), re.compile(r"^\(?[01]")),
}
CONTEXT = {
    "email": re.compile(r"(mail|contact|write|reach|address)\W*(\w+\W+){0,2}$", re.I),
    "ip": re.compile(r"(\bip|address|host|client|server|from)\W*(\w+\W+){0,2}$", re.I),
    "card": re.compile(r"(card|visa|master|credit|debit|pay)\w*\W*(\w+\W+){0,2}$", re.I),
    "phone": re.compile(r"(phone|tel|call|mobile|cell|fax|contact|dial)\w*\W*(\w+\W+){0,2}$", re.I),
}
AGAINST = re.compile(r"(version|order|invoice|isbn|issn|part|serial|item|ref|page|build)\w*\W*(\w+\W+){0,1}$", re.I)
LABELERS = 3


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @: the run of allowed characters before it, then the longest domain after it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of every strict match, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _pattern(kind: int, text: str, start: int, end: int, strict: bool) -> int:
    """Packs kind, the labelers' votes (0 against, 1 none, 2 for) and two features of the shape into one number."""
    name, value, before = KINDS[kind], text[start:end], text[max(0, start - 40) : start]
    yes, no = GAZETTEER[name]
    shape = 2 if strict or (name == "card" and luhn(_digits(value))) else 0 if name == "card" else 1
    listed = 2 if yes.search(value) else 0 if no and no.search(value) else 1
    context = 0 if AGAINST.search(before) else 2 if CONTEXT[name].search(before) else 1
    code = kind
    for part, base in ((shape, 3), (listed, 3), (context, 3), (int(strict), 2), (int(" " in value), 2)):
        code = code * base + part
    return code


def _features(code: int) -> tuple[int, list[int], list[int]]:
    """(kind, votes, shape features) of a pattern."""
    code, spaced = divmod(code, 2)
    code, strict = divmod(code, 2)
    votes = []
    for _ in range(LABELERS):
        code, vote = divmod(code, 3)
        votes.append(vote)
    return code, votes[::-1], [strict, spaced]


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, kind's number, end) of looser candidates that touch no strict span."""
    for kind, name in enumerate(KINDS):
        for m in LOOSE[name].finditer(text):
            if all(m.end() <= start or m.start() >= end for start, _, end in strict):
                yield m.start(), kind, m.end()


def label_reliability(codes: list[int], counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Chance of each pattern to be personal data, by expectation-maximisation over the labelers' votes."""
    votes = np.array([_features(c)[1] for c in codes])
    chance = np.clip(votes.mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(turns):
        prior = np.clip((chance * counts).sum() / counts.sum(), 0.01, 0.99)
        score = np.full(len(codes), np.log(prior / (1 - prior)))
        for labeler in range(LABELERS):
            # One made-up vote each way keeps a labeler from counting as certain; votes for count as right by default.
            yes = np.bincount(votes[:, labeler], chance * counts, 3) + (0.5, 1, 2)
            no = np.bincount(votes[:, labeler], (1 - chance) * counts, 3) + (2, 1, 0.5)
            score += np.log((yes / yes.sum()) / (no / no.sum()))[votes[:, labeler]]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return chance


def span_classifier(codes: list[int], counts: np.ndarray, chance: np.ndarray, turns: int = 300) -> np.ndarray:
    """Trains a logistic classifier on the estimated chances and returns its verdict for each pattern."""
    rows = []
    for code in codes:
        kind, votes, shape = _features(code)
        rows.append([1.0, *(kind == k for k in range(len(KINDS))), *(v - 1 for v in votes), *shape])
    x, weight = np.array(rows, dtype=float), np.log1p(counts) / np.log1p(counts).sum()
    theta = np.zeros(x.shape[1])
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-x @ theta))
        theta -= 2.0 * (x.T @ (weight * (guess - chance)) + 1e-3 * theta)
    return x @ theta > 0


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, base, added) of every document: arrays of (start, kind, end), kinds numbered as in ``KINDS``."""
    span = "array<struct<start:int,kind:int,end:int,pattern:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end", "pattern")]))
        for batch in batches:
            base, loose = [], []
            for value in batch.column(1):
                content = value.as_py() or ""
                strict = strict_spans(content)
                for out, spans, sure in ((base, strict, True), (loose, loose_spans(content, strict), False)):
                    out.append([{"start": s, "kind": k, "end": e, "pattern": _pattern(k, content, s, e, sure)} for s, k, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(loose, kind)], ["id", "base", "loose"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(text)).mapInArrow(run, f"id {id_type}, base {span}, loose {span}"))
    patterns = found.select(F.explode(F.concat("base", "loose")).alias("s")).groupBy("s.pattern").count().orderBy("pattern").collect()
    accepted = []
    if patterns:
        codes, counts = [r["pattern"] for r in patterns], np.array([r["count"] for r in patterns], dtype=float)
        verdict = span_classifier(codes, counts, label_reliability(codes, counts))
        accepted = [code for code, yes in zip(codes, verdict) if yes]
    added = F.filter("loose", lambda s: s["pattern"].isin(accepted)) if accepted else F.slice("loose", 1, 0)
    return found.select("id", "base", added.alias("added"))


def described(spans):
    """Spans as text, kind:start:end by start and kind, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
