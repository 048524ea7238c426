"""Finding personal data: addresses, network addresses, card and phone numbers.

Fixed rules find what is written properly. A skip-chain conditional random
field then looks for what they miss: a number mistyped, a phone number without
its country code, the name of a mailbox alone. Its nodes are the words with a
digit or an @, as nothing else can be part of these kinds. Neighbouring words
share a potential, and so do distant words that are equal or alike (the
skips), so what is known about one mention carries over to the others. Words
within the rules' findings are observed; loopy message passing gives the
labels of the rest.

The field is trained on the rules' own findings, by pseudo-likelihood: how a
word is labelled given its shape and the labels beside it. Shapes and labels are
few, so Spark counts all their combinations over the whole corpus, and only
these counts reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import texts

KINDS = ("email", "ip", "card", "phone")
# Label of a word that is no personal data; kinds are numbered from 0 in their order.
OTHER = len(KINDS)
LABELS = OTHER + 1
# Stands for a neighbour that a word doesn't have.
NONE = LABELS

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Quantifiers that give nothing back keep these linear in the text; numbers can only start where their digits do.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]++")
UNSPOKEN = re.compile(r"[\W_]+")
# Characters that two words must share to count as alike, and the digits by which numbers are compared.
ALIKE = 5
LAST_DIGITS = 7
ROUNDS = 10
SURE = 0.5

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        end = at = found.end() if found else at + 1
        if found:
            yield start, end


def _valid_card(digits: str) -> bool:
    """14 to 19 digits whose check digit is right."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of what the rules find, in order; kinds may overlap each other."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _valid_card(DIGITS.sub("", m.group()))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGITS.sub("", m.group())) <= 15]
    return sorted(found)


def shape(word: str) -> int:
    """What a word looks like, as a number below 256: its count of digits, an @, dots, other signs, letters."""
    digits = len(DIGITS.sub("", word))
    size = sum(digits >= n for n in (1, 3, 4, 7, 10, 14, 20))
    dots = min(3, word.strip(".,;:!?").count("."))
    return size | ("@" in word) << 3 | dots << 4 | (not word[:1].isalnum()) << 6 | any(map(str.isalpha, word)) << 7


def shape_features(shapes: np.ndarray) -> np.ndarray:
    """One column for each value of each part of a shape, and one that is always 1."""
    parts = [(shapes & 7, 8), (shapes >> 3 & 1, 2), (shapes >> 4 & 3, 4), (shapes >> 6 & 1, 2), (shapes >> 7 & 1, 2)]
    columns = [np.eye(size)[part] for part, size in parts]
    return np.concatenate([*columns, np.ones((len(shapes), 1))], axis=1)


@dataclass
class Graph:
    """The words of many texts that may be personal data, with the links between them."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    shapes: list[int] = field(default_factory=list)
    observed: list[int] = field(default_factory=list)  # label by the rules, OTHER for none
    beside: list[tuple[int, int]] = field(default_factory=list)  # neighbours, left one first
    skips: list[tuple[int, int]] = field(default_factory=list)  # a word and the next one like it
    ends: list[int] = field(default_factory=list)  # number of words up to each text's end

    def add(self, text: str, rules: list[Span]) -> None:
        last: dict[str, int] = {}
        before, at = -2, 0
        for nth, m in enumerate(WORD.finditer(text) if TELLING.search(text) else ()):
            word = m.group()
            if not TELLING.search(word):
                continue
            node = len(self.spans)
            start, end = m.span()
            while at < len(rules) and rules[at][2] <= start:
                at += 1
            label = next((k for s, k, e in rules[at : at + len(KINDS)] if s < end and e > start), OTHER)
            self.spans.append((start, end))
            self.shapes.append(shape(word))
            self.observed.append(label)
            if before == nth - 1:
                self.beside.append((node - 1, node))
            before = nth
            digits = DIGITS.sub("", word)
            alike = {UNSPOKEN.sub("", part).lower() for part in (word, word.split("@")[0])}
            alike = {a for a in alike if len(a) >= ALIKE} | ({digits[-LAST_DIGITS:]} if len(digits) >= LAST_DIGITS else set())
            self.skips += sorted({(last[a], node) for a in alike if a in last})
            last.update(dict.fromkeys(alike, node))
        self.ends.append(len(self.spans))

    def neighbours(self) -> np.ndarray:
        """Labels by the rules to the left and right of each word, and of the words like it before and after."""
        observed = np.array(self.observed, np.int64)
        around = np.full((4, len(observed)), NONE)
        for row, links in ((0, self.beside), (2, self.skips)):
            one, other = np.array(links, np.int64).reshape(-1, 2).T
            around[row, other], around[row + 1, one] = observed[one], observed[other]
        return around


@dataclass
class Model:
    """Weights of shapes by label, of neighbouring labels, and of labels of words that are alike."""

    by_shape: np.ndarray
    beside: np.ndarray
    skips: np.ndarray

    def label(self, graph: Graph) -> np.ndarray:
        """The label of each word that the rules leave open, by loopy message passing; OTHER where none is likely."""
        observed = np.array(graph.observed, np.int64)
        own = shape_features(np.array(graph.shapes, np.int64)) @ self.by_shape
        known = observed != OTHER
        own[known] = np.where(np.eye(LABELS)[observed[known]] > 0, 0.0, -50.0)
        links, pair = [], []
        for found, weights in ((graph.beside, self.beside), (graph.skips, self.skips)):
            one, other = np.array(found, np.int64).reshape(-1, 2).T
            links += [(one, other), (other, one)]
            pair += [np.exp(weights)[None].repeat(len(one), 0), np.exp(weights.T)[None].repeat(len(one), 0)]
        sender, receiver = np.concatenate([np.stack(x) for x in links], axis=1)
        back = np.concatenate([np.arange(len(x[0])) + at for x, at in zip((links[1], links[0], links[3], links[2]), self._starts(links))])
        pair = np.concatenate(pair)
        message = np.zeros((len(sender), LABELS))
        for _ in range(ROUNDS if len(sender) else 0):
            belief = own.copy()
            np.add.at(belief, receiver, message)
            sent = belief[sender] - message[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ex,exy->ey", sent, pair))
            new -= new.max(axis=1, keepdims=True)
            message = (message + new) / 2
        np.add.at(own, receiver, message)
        share = np.exp(own - own.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return np.where((share.max(axis=1) >= SURE) & ~known, best, OTHER)

    @staticmethod
    def _starts(links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[int, int, int, int]:
        """Where the messages in the opposite direction start, for each part of the list."""
        beside, skips = len(links[0][0]), len(links[2][0])
        return beside, 0, 2 * beside + skips, 2 * beside


COUNTS = "shape int, left int, right int, before int, after int, label int, n long"


def count_labels(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often the rules give a word each label, by its shape and the labels around it, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in texts.text_runs(batches):
            graph = Graph()
            for value in values:
                if TELLING.search(value):
                    graph.add(value, rule_spans(value))
            seen = np.stack([np.array(graph.shapes, np.int64), *graph.neighbours(), np.array(graph.observed, np.int64)])
            found, n = np.unique(seen, axis=1, return_counts=True)
            columns = [pa.array(c.astype(np.int32)) for c in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["shape", "left", "right", "before", "after", "label", "n"])

    texts.small_batches(docs.sparkSession)
    counted = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, COUNTS)
    return counted.groupBy("shape", "left", "right", "before", "after", "label").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame, steps: int = 400, ridge: float = 1.0) -> Model:
    """Weights under which the counted labels are likeliest, each given its surroundings.

    The counts have at most one row for each combination of a shape and five
    labels, whatever the size of the corpus. Without any, all weights are 0 and
    nothing is added to what the rules find.
    """
    rows = np.array(sorted(map(tuple, counts.collect())), np.int64).reshape(-1, 7)
    shapes, left, right, before, after, label, n = rows.T
    x, y, none = shape_features(shapes), np.eye(LABELS)[label], np.eye(LABELS + 1)[:, :LABELS]
    weights = [np.zeros((x.shape[1], LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    share = (n / max(1, n.sum()))[:, None]
    for step in range(1, steps + 1):
        by_shape, beside, skips = weights
        score = x @ by_shape + none[left] @ beside + none[right] @ beside.T + none[before] @ skips + none[after] @ skips.T
        score = np.exp(score - score.max(axis=1, keepdims=True)) if len(score) else score
        off = share * (y - score / score.sum(axis=1, keepdims=True))
        slopes = [x.T @ off, none[left].T @ off + off.T @ none[right], none[before].T @ off + off.T @ none[after]]
        for w, (mean, square), slope in zip(weights, moments, slopes):
            slope = slope - ridge * w / max(1, n.sum())
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            w += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return Model(*weights)


def added_spans(graph: Graph, labels: np.ndarray, texts_of: list[str]) -> list[list[Span]]:
    """What the field adds in each text: neighbouring words with one label are one span, without marks around it."""
    out, first = [], 0
    beside = set(graph.beside)
    for text, end in zip(texts_of, graph.ends):
        found: list[Span] = []
        last = -2
        for node in (first + np.flatnonzero(labels[first:end] != OTHER)).tolist():
            start, stop = graph.spans[node]
            if last == node - 1 and (last, node) in beside and labels[last] == labels[node]:
                start = found.pop()[0]
            found.append((start, int(labels[node]), stop))
            last = node
        trimmed = []
        for start, kind, stop in found:
            word = text[start:stop]
            start += len(word) - len(word.lstrip(".,;:!?\"'"))
            stop -= len(word) - len(word.rstrip(".,;:!?\"'"))
            if start < stop:
                trimmed.append((start, kind, stop))
        out.append(trimmed)
        first = end
    return out


def find_personal_data(docs: DataFrame, model: Model, *, text_col: str = "text") -> DataFrame:
    """Every row with ``found`` in place of its text: ``(kind, start, end, by_rule)`` in code points, in order.

    Findings of different kinds may overlap. A null or empty text has none.
    Repeated rows are searched each, ids don't matter, and an empty table
    gives an empty result. Other columns are kept as they are; one already
    named ``found`` is replaced. Texts are searched whole.
    """
    texts.small_batches(docs.sparkSession)
    others = [docs[c] for c in docs.columns if c not in (text_col, "found")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), docs[text_col].cast("string").alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.text_runs(batches):
            graph = Graph()
            rules = [rule_spans(v) if TELLING.search(v) else [] for v in values]
            for value, known in zip(values, rules):
                graph.add(value, known)
            more = added_spans(graph, model.label(graph), values) if graph.spans else [[]] * len(values)
            found = [
                [
                    {"kind": KINDS[k], "start": s, "end": e, "by_rule": by_rule}
                    for s, k, e, by_rule in sorted([(*r, True) for r in known] + [(*a, False) for a in added])
                ]
                for known, added in zip(rules, more)
            ]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, kind)], ["row", "found"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}"
    schema += ", found array<struct<kind:string,start:bigint,end:bigint,by_rule:boolean>>"
    return rows.mapInArrow(search, schema).select("row.*", "found").drop("_")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of each kind the rules find, a digest of where, and all findings."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit(count_labels(docs)))
    by_rule = F.filter("found", lambda f: f["by_rule"])

    def number_of(kind: str):
        return F.size(F.filter(by_rule, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *(number_of(kind) for kind in KINDS),
        F.sha2(places(by_rule), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
    )
