"""Secrets in texts, found through an inverted index of trigrams.

From every rule's regular expression a Boolean query is derived: the trigrams
that any match must contain, as alternatives of which one must be there in
full. Each block of texts gets an inverted index of the trigrams that any query
names; intersecting its postings leaves a few candidate texts, on which the
expression itself is run. Rules that imply no trigram read every text.

The index is split by text and lives only while its block is scanned: a text
is read once either way, and postings never have to cross the network.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.blocks import LOWER, runs, utf8_bytes
from logtally.sources.readers import load_table

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
# Character sets of at most this many members are tried one by one in a query.
MAX_SET = 8


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters, or the match is dropped.

    Expressions match ASCII only: flags always include ``re.ASCII``.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags | re.ASCII)


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        flags=re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # The same as runs of any length of which those below 24 are dropped.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of well-known credentials.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + PROVIDER_RULES


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-cased trigrams; every match holds all of at least one.

    None if some match need not hold any trigram.
    """
    # Each alternative: trigrams so far, and the literal text right before what follows.
    alternatives = _extend([(frozenset(), "")], sre_parser.parse(pattern, re.ASCII))
    found = {grams for grams, _ in alternatives}
    if frozenset() in found:
        return None
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def _extend(alternatives: list[tuple[frozenset[str], str]], parts) -> list[tuple[frozenset[str], str]]:
    for kind, value in parts:
        if kind is sre.LITERAL and value < 128:
            alternatives = [_with_character(a, chr(value)) for a in alternatives]
        elif kind is sre.IN and 0 < len(value) <= MAX_SET and all(k is sre.LITERAL and v < 128 for k, v in value):
            alternatives = [_with_character(a, chr(v)) for a in alternatives for _, v in value]
        elif kind is sre.SUBPATTERN:
            alternatives = _extend(alternatives, value[3])
        elif kind is sre.BRANCH:
            alternatives = [x for branch in value[1] for x in _extend(alternatives, branch)]
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, repeated = value
            absent = alternatives if not least else []
            present = _extend(alternatives, repeated)
            if most != 1:  # what follows comes after an unknown number of repeats
                present = [(grams, "") for grams, _ in present]
            alternatives = absent + present
        elif kind is not sre.AT:
            alternatives = [(grams, "") for grams, _ in alternatives]
        alternatives = list(dict.fromkeys(alternatives))
    return alternatives


def _with_character(alternative: tuple[frozenset[str], str], character: str) -> tuple[frozenset[str], str]:
    grams, before = alternative
    text = before + character.lower()
    return (grams | {text[-3:]} if len(text) >= 3 else grams), text[-2:]


class TrigramScanner:
    """The rules with their queries, ready to scan blocks of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        grams = sorted({g for _, _, query in self.rules for each in query or () for g in each})
        self.number = {g: i for i, g in enumerate(grams)}
        self.codes = np.array([int.from_bytes(g.encode(), "big") for g in grams], np.int64)

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each trigram of the queries, which texts of the block hold it."""
        n = len(offsets) - 1
        held = [np.zeros(n, bool) for _ in self.codes]
        if len(data) < 3 or not len(self.codes):
            return held
        low = LOWER[data].astype(np.int32)
        code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        wanted = np.zeros(1 << 24, bool)
        wanted[self.codes] = True
        at = np.flatnonzero(wanted[code])
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[text + 1]  # not across two texts
        which = np.searchsorted(self.codes, code[at[inside]])
        for i, t in zip(which, text[inside]):
            held[i][t] = True
        return held

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each rule, the texts that its query leaves."""
        held = self.postings(data, offsets)
        out = []
        for _, _, query in self.rules:
            fit = np.full(len(offsets) - 1, query is None)
            for each in query or ():
                fit |= np.logical_and.reduce([held[self.number[g]] for g in each])
            out.append(np.flatnonzero(fit))
        return out

    def scan(self, texts: pa.Array) -> pa.Array:
        """The spans of every text, by start, then in the order of the rules."""
        data, offsets = utf8_bytes(texts)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for begin, end in runs(offsets):
            at = offsets[begin : end + 1]
            own = data[at[0] : at[-1]]
            written: dict[int, str] = {}
            for order, ((rule, expression, _), fit) in enumerate(zip(self.rules, self.candidates(own, at - at[0]), strict=True)):
                for i in fit.tolist():
                    text = written.get(i)
                    if text is None:
                        text = written[i] = own[at[i] - at[0] : at[i + 1] - at[0]].tobytes().decode()
                    for match in expression.finditer(text):
                        if len(match[rule.group]) >= rule.least:
                            found.setdefault(begin + i, []).append((match.start(), order, match.end()))
        rows = [
            [{"kind": self.rules[order][0].kind, "start": a, "end": b} for a, order, b in sorted(found.get(i, ()))]
            for i in range(len(texts))
        ]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, out: str = "secrets") -> DataFrame:
    """``docs`` with ``out``: kind, start and end of every secret in the whole text.

    Matches of one kind do not overlap; positions count characters, the end is
    exclusive. A null or empty text has none. An input column named ``out`` is
    replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(TrigramScanner(rules))

    def scan(texts: pa.Array) -> pa.Array:
        return scanner.value.scan(texts)

    return docs.withColumn(out, F.arrow_udf(scan, SPANS).asNondeterministic()("text"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    spans, base = F.col("secrets"), [rule.kind for rule in BASE_RULES]

    def of_kind(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    return with_secrets(docs).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(written_spans(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written_spans(spans).alias("spans"),
    )
