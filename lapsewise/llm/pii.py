"""Personal data and secrets in texts: fixed patterns, plus candidates chosen by boosted trees.

Four patterns with exact checks give the certain spans: e-mail addresses, IPv4
addresses, card numbers that pass the Luhn check, and international phone numbers.

Other identifiers have no such pattern. A generator with high recall therefore
proposes every token that holds a digit, and every run of digit groups; proposals
may overlap. Boosted trees score each by its format (length, character classes,
variety, separators) and its context (marker words before it, neighbouring
characters). They are trained on proposals whose nature is known: certain spans,
keys with a telling prefix and values given to a marker word, as in ``token = "..."``,
against short words with digits, dates, versions and numbers that fail their check.
Other numbers, and parts of certain spans, stay out of the training. The threshold is
set on held-out proposals so that the chosen ones reach the wanted precision; the best
of overlapping ones is kept.

Null and empty texts hold nothing. Spans count in code points, ends exclusive.
Training and scoring both cover every text in full. Where there are too few training proposals for trees, the certain
spans and the known secrets are reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.functions.stored import written
from lapsewise.llm.columns import map_batches, spare_name, text_or_empty, with_fields

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone")
TREES, DEPTH, PRECISION = 12, 4, 0.98
#: Texts that a task rewrites at a time.
REDACTED_ROWS = 500

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
GROUPS = re.compile(r"\+?\(?[0-9]+(?:[ ().-]{1,2}[0-9]+)+")
BREAKS = frozenset(" \t\n\r\x0b\x0c\"'<>,;()|")
TOKEN_END = re.compile(r"[^ \t\n\r\x0b\x0c\"'<>,;()|]*")
MARKER = re.compile(r"(?i)(?:password|passwd|secret|token|key|auth)\W{0,6}$")
KNOWN_KEY = re.compile(r"(?:AKIA[0-9A-Z]{16}|(?i:password|passwd|secret|token|api_key)=\S{8,})$")
#: What stands before a secret that is given to a marker word, with or without spaces and quotes.
GIVEN_TO = re.compile(r"(?i)(?:password|passwd|secret|token|(?:api|access|private|auth)[ _-]?key)[\"']?\s{0,2}(?:=>|:=|[=:])\s{0,2}[\"']?$")
#: Dates with or without a time, spans of years, and versions.
PLAIN = re.compile(r"[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?:[T ][0-9:.]+Z?)?|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4}|[0-9]{4}-[0-9]{4}|v?[0-9]+(?:\.[0-9]+){2,}")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans of the four fixed patterns, by start and then kind."""
    spans: list[tuple[int, int, int]] = []
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append((start, 0, end))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return [(KINDS[k], s, e) for s, k, e in sorted(spans)]


def proposals(text: str) -> Iterator[tuple[int, int]]:
    """Tokens with a digit that are at least eight long, and runs of digit groups; they may overlap."""
    end = 0
    for m in DIGIT.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and text[start - 1] not in BREAKS:
            start -= 1
        end = TOKEN_END.match(text, m.start()).end()
        last = end
        while last > start and text[last - 1] in ".:!?":
            last -= 1
        if last - start >= 8:
            yield start, last
    for m in GROUPS.finditer(text):
        if m.end() - m.start() >= 8:
            yield m.span()


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of one proposal."""
    span = text[start:end]
    n = len(span)
    digits = DIGIT.findall(span)
    upper = sum("A" <= c <= "Z" for c in span)
    lower = sum("a" <= c <= "z" for c in span)
    return [
        min(n, 200), len(digits) / n, upper / n, lower / n, len(set(span)) / min(n, 64),
        sum(span.count(c) for c in " .-()"), span.count("."), float(span[0] == "+"), float("=" in span),
        float("@" in span), float("/" in span), float(13 < len(digits) < 20 and _luhn("".join(digits))),
        sum(a.isdigit() != b.isdigit() for a, b in zip(span[:64], span[1:65])) / min(n, 64),
        float(bool(MARKER.search(text, max(0, start - 20), start))),
        float(start > 0 and text[start - 1] in "\"'"), float(text[max(0, start - 1) : start] in ("", " ", "\n")),
    ]


def known_nature(text: str, start: int, end: int) -> int | None:
    """1: secret; 0: harmless; None: can't be told without the trees. For proposals apart from certain spans."""
    span = text[start:end]
    if KNOWN_KEY.match(span):
        return 1
    if PLAIN.fullmatch(span):
        return 0
    marked = MARKER.search(text, max(0, start - 20), start)
    if any(c.isalpha() for c in span):
        if marked and GIVEN_TO.search(text, max(0, start - 30), start):
            return 1
        return None if marked or len(span) >= 16 else 0
    digits = "".join(DIGIT.findall(span))
    return 0 if not marked and 14 <= len(digits) <= 19 and not _luhn(digits) else None


def known_proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and nature of the proposals whose nature is known."""
    certain = {(s, e) for _, s, e in certain_spans(text)}
    covered = np.zeros(len(text) if certain else 0, bool)
    for s, e in certain:
        covered[s:e] = True
    for s, e in dict.fromkeys(proposals(text)):
        nature = 1 if (s, e) in certain else None if covered[s:e].any() else known_nature(text, s, e)
        if nature is not None:
            yield s, e, nature


def _map_texts(docs: DataFrame, keep: list[str], text_col: str, schema, make: Callable) -> DataFrame:
    text = spare_name(docs, "searched_text")
    rows = docs.select(*(f"`{c}`" for c in keep), text_or_empty(text_col).alias(text))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield make(batch.select(range(len(keep))), (t.as_py() for t in batch.column(len(keep))))

    return map_batches(rows, mapped, schema)


@dataclass(frozen=True)
class Chooser:
    """Boosted trees as nested tuples, each with its weight, and the least score of a chosen span."""

    trees: tuple[tuple[float, tuple], ...]
    threshold: float

    def score(self, x: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while len(node) == 4:
                feature, cut, low, high = node
                node = low if x[feature] <= cut else high
            total += weight * node[0]
        return total

    def extra_spans(self, text: str, certain: list[Span]) -> list[Span]:
        """Chosen proposals that overlap neither a certain span nor a better one."""
        scored = [(self.score(features(text, s, e)), s, e) for s, e in dict.fromkeys(proposals(text))]
        chosen = sorted((x for x in scored if x[0] >= self.threshold), key=lambda x: (-x[0], x[1], -x[2]))
        covered, spans = np.zeros(len(text) if chosen else 0, bool), []
        for _, s, e in certain:
            covered[s:e] = True
        for _, s, e in chosen:
            if not covered[s:e].any():
                covered[s:e] = True
                spans.append(("secret" if any(c.isalpha() for c in text[s:e]) else "number", s, e))
        return spans


def _nested(node) -> tuple:
    """An MLlib tree node as (feature, threshold, low side, high side) or (prediction,)."""
    if node.getClass().getSimpleName() == "LeafNode":
        return (node.prediction(),)
    split = node.split()
    return split.featureIndex(), split.threshold(), _nested(node.leftChild()), _nested(node.rightChild())


def train_chooser(docs: DataFrame, text_col: str = "text", precision: float = PRECISION, seed: int = 7) -> Chooser | None:
    """Trees fitted on the proposals of known nature in all documents."""

    def labelled(_, texts) -> pa.RecordBatch:
        rows, labels = [], []
        for t in texts:
            for s, e, nature in known_proposals(t):
                rows.append(features(t, s, e))
                labels.append(float(nature))
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())],
                                          names=["x", "label"])

    table = written(_map_texts(docs, [], text_col, with_fields(StructType(), x="array<double>", label="double"), labelled), "proposals")
    table = table.select(array_to_vector("x").alias("features"), "label",
                         (F.pmod(F.xxhash64("x"), F.lit(5)) == 0).alias("held"))
    kinds = {r[0] for r in table.where("not held").select("label").distinct().collect()}
    if kinds != {0.0, 1.0}:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(table.where("not held"))
    trees = tuple((float(w), _nested(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees))
    margin = F.round(F.element_at(vector_to_array("rawPrediction"), 2), 2)
    scored = model.transform(table.where("held")).groupBy(margin.alias("score"))
    found = hits = 0
    threshold = float("inf")
    for row in sorted(scored.agg(F.count("*").alias("n"), F.sum("label").alias("p")).collect(), reverse=True):
        found, hits = found + row.n, hits + row.p
        if hits >= precision * found:
            threshold = row.score - 0.005
    return Chooser(trees, threshold) if threshold < float("inf") else None


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _both_spans(text: str, chooser: Chooser | None) -> tuple[list[Span], list[Span]]:
    certain = certain_spans(text)
    if chooser:
        extra = chooser.extra_spans(text, certain)
    else:
        known = {(s, e) for s, e, nature in known_proposals(text) if nature} - {(s, e) for _, s, e in certain}
        extra = [("secret", s, e) for s, e in known]
    order = {k: i for i, k in enumerate((*KINDS, "secret", "number"))}
    return certain, sorted([*certain, *extra], key=lambda s: (s[1], order[s[0]]))


def find_spans(docs: DataFrame, chooser: Chooser | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``certain`` and ``spans`` (the certain and the chosen ones), both by start."""

    def found(ids: pa.RecordBatch, texts) -> pa.RecordBatch:
        both = [_both_spans(t, chooser) for t in texts]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        arrays = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in b[k]] for b in both], kind) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([ids.column(0), *arrays], names=[id_col, "certain", "spans"])

    schema = with_fields(docs.select(id_col).schema, certain=SPAN_TYPE, spans=SPAN_TYPE)
    return _map_texts(docs, [id_col], text_col, schema, found)


def redact(docs: DataFrame, chooser: Chooser | None, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in capitals, as in ``[EMAIL]``; null texts stay null."""
    at = docs.columns.index(text_col)

    def cleaned(text: str) -> str:
        parts, end = [], 0
        for kind, s, e in _both_spans(text, chooser)[1]:
            if s >= end:
                parts += [text[end:s], f"[{kind.upper()}]"]
            end = max(end, e)
        return "".join([*parts, text[end:]])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts are long, so only some at a time are held twice.
            for rows in (batch.slice(start, REDACTED_ROWS) for start in range(0, len(batch), REDACTED_ROWS)):
                old = rows.column(at)
                new = pa.array([cleaned(t.as_py()) if t.is_valid else None for t in old], old.type)
                yield rows.set_column(at, rows.schema.field(at), new)

    return map_batches(docs, replaced, docs.schema)
