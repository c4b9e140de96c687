"""Finds credentials in texts: fixed rules, and a character network for what they miss.

The rules know named assignments, access keys and long hexadecimal strings. Every
other long token is a candidate: a small convolutional network reads its characters
and those around it. The network learns from labelled findings; by default these are
the rules' own, all of them from all texts. They are varied, with the value drawn anew
from letters and digits or with the surroundings blanked, so that the network goes by
what a credential looks like and not only by the name before it. Where findings are few
or none, drawn values also stand in place of ordinary tokens. The network's scores are
calibrated on findings held back from training, and the threshold is the highest at which
the wanted share of those is still found, one half at most.

Null texts count as empty. Spans are in code points, the end exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import saved

#: Kinds of the fixed rules, in the order in which spans of one start are listed.
RULES = ["assign", "access", "hex"]
LEARNED = "learned"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIN_VALUE = 6

#: What the network judges: tokens of so many characters, with so many around them.
LEAST_TOKEN = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST_TOKEN},}}")
AROUND, INSIDE = 24, 48
_WINDOW = AROUND + INSIDE + AROUND
#: Longer tokens are judged in overlapping parts, so close that one holds all of a 40-character key.
STEP = 8
#: Parts are judged by so many at a time.
JUDGED = 8_192

#: Findings of either label that one task trains on; fewer than the least are made up to it by copies.
TRAINING_FINDINGS = 3_000
#: How often all tasks train the network further, and how far their steps go.
ROUNDS, FURTHER = 3, 0.001
LEAST_FINDINGS = 200
RECALL = 0.995
LEAST_STEPS = 600

SPANS = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules, by start and then kind; those of one kind do not overlap."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_VALUE]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], RULES.index(s[0])))


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Starts and ends of all tokens long enough to be a credential."""
    return (m.span() for m in _CANDIDATE.finditer(text))


def overlapping(tokens: Iterable[tuple[int, int]], spans: list[Span]) -> Iterator[tuple[int, int, list[Span]]]:
    """Each token with the spans that overlap it; tokens and spans are in order, so each is passed once."""
    near: list[Span] = []
    following = 0
    for at, end in tokens:
        near = [span for span in near if span[2] > at]
        while following < len(spans) and spans[following][1] < end:
            if spans[following][2] > at:
                near.append(spans[following])
            following += 1
        yield at, end, near


def uncovered(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Parts of the tokens that no span covers and that are long enough; ``spans`` are in order."""
    for at, end, near in overlapping(candidates(text), spans):
        for _, s, e in near:
            if at < e:
                if s - at >= LEAST_TOKEN:
                    yield at, s
                at = e
        if end - at >= LEAST_TOKEN:
            yield at, end


def parts(start: int, end: int) -> Iterator[tuple[int, int]]:
    """A token as one part, or a long one as overlapping parts of ``INSIDE`` characters."""
    last = max(start, end - INSIDE)
    return ((s, min(end, s + INSIDE)) for s in [*range(start, last, STEP), last])


def window(text: str, start: int, end: int) -> str:
    """The characters around and in a part of a token, padded to one length."""
    return text[max(0, start - AROUND) : start].rjust(AROUND, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end : end + AROUND].ljust(AROUND, "\0")


def _codes(windows: list[str]) -> np.ndarray:
    """Windows as rows of character codes; all characters beyond ASCII share one."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(codes, 127).astype(np.uint8).reshape(-1, _WINDOW)


@dataclass
class Network:
    """One convolution over characters, the highest response before, in and after the token, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    #: Calibration of the output, and the least probability that counts as a finding.
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    WIDTH, DEPTH, FILTERS = 5, 8, 16
    FITTED = ("embedding", "filters", "bias", "output", "offset")
    PARTS = (slice(0, AROUND), slice(AROUND, AROUND + INSIDE - 4), slice(AROUND + INSIDE - 4, None))

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        r = np.random.default_rng(seed)
        f = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(f(128, cls.DEPTH), f(cls.WIDTH * cls.DEPTH, cls.FILTERS), f(cls.FILTERS),
                   f(len(cls.PARTS) * cls.FILTERS), np.zeros(1, np.float32))

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outputs, pooled responses and the places that gave them."""
        places = codes.shape[1] - self.WIDTH + 1
        response = sum(self.embedding[codes[:, k : k + places]] @ self.filters[k * self.DEPTH : (k + 1) * self.DEPTH]
                       for k in range(self.WIDTH)) + self.bias
        at = np.stack([response[:, p].argmax(axis=1) + (p.start or 0) for p in self.PARTS], axis=1)
        pooled = np.maximum(np.take_along_axis(response, at.reshape(len(codes), -1, self.FILTERS), axis=1), 0)
        return pooled.reshape(len(codes), -1) @ self.output + self.offset[0], pooled, at

    def fitted(self) -> np.ndarray:
        """All numbers that training changes, in a row."""
        return np.concatenate([getattr(self, n).ravel() for n in self.FITTED])

    def with_fitted(self, numbers: np.ndarray) -> Network:
        """The same network with other such numbers."""
        old = [getattr(self, n) for n in self.FITTED]
        new = np.split(numbers.astype(np.float32), np.cumsum([x.size for x in old])[:-1])
        return replace(self, **{n: x.reshape(y.shape) for n, x, y in zip(self.FITTED, new, old, strict=True)})

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, seed: int = 7,
              least: int = LEAST_STEPS, rate: float = 0.01) -> None:
        """Fit by Adam on the logistic loss, with more rounds over few rows."""
        batches = max(1, len(codes) // batch)
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in self.FITTED} for _ in range(2))
        order, step = np.random.default_rng(seed), 0
        for _ in range(max(epochs, least // batches)):
            for rows in np.array_split(order.permutation(len(codes)), batches):
                x = codes[rows]
                out, pooled, at = self._forward(x)
                error = ((1 / (1 + np.exp(-out)) - labels[rows]) / len(rows)).astype(np.float32)
                back = error[:, None, None] * self.output.reshape(1, -1, self.FILTERS) * (pooled > 0)
                seen = x[np.arange(len(x))[:, None, None, None], at[..., None] + np.arange(self.WIDTH)]
                patches = self.embedding[seen].reshape(*at.shape, -1)
                grad = {"filters": np.einsum("npfd,npf->df", patches, back), "bias": back.sum(axis=(0, 1)),
                        "output": pooled.reshape(len(x), -1).T @ error, "offset": error.sum(keepdims=True)}
                grad["embedding"] = np.zeros_like(self.embedding)
                to_input = (back[..., None] * self.filters.T[None, None]).reshape(-1, self.DEPTH)
                np.add.at(grad["embedding"], seen.reshape(-1), to_input)
                step += 1
                for n in self.FITTED:
                    first[n] = 0.9 * first[n] + 0.1 * grad[n]
                    second[n] = 0.999 * second[n] + 0.001 * grad[n] ** 2
                    change = rate * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                    setattr(self, n, getattr(self, n) - change)

    def calibrate(self, out: np.ndarray, labels: np.ndarray, times: np.ndarray, recall: float = RECALL) -> None:
        """Fit probabilities to outputs for findings not trained on, each seen so many times, then set the threshold for ``recall``."""
        found, other = times @ labels, times @ (1 - labels)
        target = (labels * found + 1) / (np.where(labels > 0, found, other) + 2)
        middle = np.average(out, weights=times)
        spread = np.sqrt(np.average((out - middle) ** 2, weights=times)) + 1e-6
        x = np.stack([(out - middle) / spread, np.ones_like(out)], axis=1)
        loss = lambda w: times @ np.logaddexp(0, x @ w) - (times * target) @ (x @ w) + 5e-4 * w @ w
        w = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (times * (p - target)) + 1e-3 * w)
            # a full step can overshoot where both labels lie far apart
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
                step /= 2
            w -= step
        self.slope, self.shift = float(w[0] / spread), float(w[1] - w[0] * middle / spread)
        order = np.argsort(out[labels > 0])
        lowest = np.searchsorted(np.cumsum(times[labels > 0][order]), np.floor((found - 1) * (1 - recall)), side="right")
        self.threshold = min(0.5, float(self._probability(out[labels > 0][order][lowest])))

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(codes[i : i + 2048])[0] for i in range(0, len(codes), 2048)] or [np.zeros(0)]).astype(np.float64)

    def _probability(self, out: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * out + self.shift, -30, 30)))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self._probability(self.outputs(codes))

    def finds(self, windows: list[str]) -> np.ndarray:
        """Which of the windows hold a credential."""
        return self.probabilities(_codes(windows)) >= self.threshold if windows else np.zeros(0, bool)


def _place(window: str) -> tuple[int, str]:
    """Where a window stands in the order in which findings are used."""
    return zlib.crc32(window.encode()), window


def findings(docs: DataFrame) -> DataFrame:
    """Candidates of all texts with ``secret``: whether a fixed rule takes them for one.

    ``docs`` has ``text``. The same candidate can come several times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bool, set[str]] = {True: set(), False: set()}
            for text in batch["text"].to_pylist():
                spans = rule_spans(text)
                for *token, near in overlapping(candidates(text), spans):
                    secret = bool(near)
                    for s, e, inside in overlapping(parts(*token), near):
                        # what stands beside a finding in a long token is of neither label
                        if not secret or token == [s, e] or any(min(e, end) - max(s, start) >= min(LEAST_TOKEN, end - start) for _, start, end in inside):
                            found[secret].add(window(text, s, e))
            for label, windows in found.items():
                yield pa.RecordBatch.from_pydict({"window": pa.array(list(windows), pa.string()),
                                                  "secret": pa.array([label] * len(windows), pa.bool_())})

    return docs.select("text").filter("text IS NOT NULL").mapInArrow(run, "window string, secret boolean")


def _redrawn(codes: np.ndarray, seed: int = 7) -> np.ndarray:
    """The same surroundings with random letters and digits, of random length, as the token."""
    r = np.random.default_rng(seed)
    alphabet = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    drawn = codes.copy()
    value = alphabet[r.integers(0, len(alphabet), (len(codes), INSIDE))]
    value[np.arange(INSIDE) >= r.integers(20, INSIDE + 1, (len(codes), 1))] = 0
    drawn[:, AROUND : AROUND + INSIDE] = value
    return drawn


def _wordlike(codes: np.ndarray, seed: int = 7) -> np.ndarray:
    """The same surroundings with pronounceable words, joined by hyphens, as the token."""
    r = np.random.default_rng(seed)
    drawn = np.resize(codes, (max(LEAST_FINDINGS, len(codes)), _WINDOW)).copy()
    letters = [np.frombuffer(kind, np.uint8) for kind in (b"bcdfghklmnprstvw", b"aeiou")]
    value = np.stack([letters[i % 2][r.integers(0, len(letters[i % 2]), len(drawn))] for i in range(INSIDE)], axis=1)
    value[:, 6::7] = ord("-")
    value[np.arange(INSIDE) >= r.integers(LEAST_TOKEN, INSIDE + 1, (len(drawn), 1))] = 0
    drawn[:, AROUND : AROUND + INSIDE] = value
    return drawn


def _varied(secret: np.ndarray, ordinary: np.ndarray, held: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows to train on, or to hold back from it, and their labels.

    Where there is no ordinary token to learn from, made-up words stand in for it.
    """

    def part(codes: np.ndarray) -> np.ndarray:
        """A quarter is held back from training; a few findings serve for both."""
        return codes if len(codes) < LEAST_FINDINGS else codes[(np.arange(len(codes)) % 4 == 0) == held]

    own, other = part(secret), part(ordinary if len(ordinary) else _wordlike(secret))
    more = np.resize(other, (max(0, LEAST_FINDINGS - len(own)), _WINDOW))
    other = np.resize(other, (max(LEAST_FINDINGS, len(other)), _WINDOW))
    rows = np.concatenate([own, _redrawn(np.concatenate([own, more]), seed=7 + held), other])
    label = (np.arange(len(rows)) < len(rows) - len(other)).astype(float)
    blank = rows.copy()
    blank[:, :AROUND] = blank[:, AROUND + INSIDE :] = 0
    return np.concatenate([rows, blank]), np.tile(label, 2)


def learn(findings: DataFrame, most: int = TRAINING_FINDINGS) -> Network | None:
    """A network fitted to all findings; None if there are none, which leaves nothing to judge.

    A label with more than ``most`` findings is dealt into shares of about so many; one with fewer
    is part of every share. The first share gives a network to start from. In each round all shares
    train it further, each in a task of its own, and their mean goes on.
    """
    distinct = saved(findings.distinct())
    counts = {row["secret"]: row["n"] for row in distinct.groupBy("secret").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    split = [label for label, n in counts.items() if n > most]
    shares = -(-max(counts.values()) // most)
    share = F.expr(f"pmod(xxhash64(window), {shares})")
    dealt = distinct.withColumn("share", F.when(F.col("secret").isin(split), share).otherwise(0))
    first = {label: _codes([row["window"] for row in dealt.filter((F.col("secret") == label) & (F.col("share") == 0))
                            .orderBy(F.crc32(F.encode("window", "UTF-8")), "window").collect()])
             for label in (True, False)}
    network = Network.new()
    network.train(*_varied(first[True], first[False], held=False))
    if not split:
        codes, labels = _varied(first[True], first[False], held=True)
        network.calibrate(network.outputs(codes), labels, np.ones(len(labels)))
        return network

    def of_shares(work: Callable[[np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
        def run(rows: pa.Table) -> pa.Table:
            own = dict(first)
            windows = list(zip(rows["secret"].to_pylist(), rows["window"].to_pylist(), strict=True))
            for label in split:
                own[label] = _codes(sorted((w for secret, w in windows if secret == label), key=_place))
            return work(own[True], own[False])

        # a given number of partitions, as few bytes take long to train on
        return dealt.filter(F.col("secret").isin(split)).repartition(shares, "share").groupBy("share").applyInArrow(run, schema)

    def further(secret: np.ndarray, ordinary: np.ndarray) -> pa.Table:
        own = replace(network)
        own.train(*_varied(secret, ordinary, held=False), epochs=1, least=0, rate=FURTHER)
        numbers = own.fitted().astype(np.float64)
        return pa.table({"place": np.arange(len(numbers)), "value": np.rint(numbers * 2**24).astype(np.int64)})

    def judged(secret: np.ndarray, ordinary: np.ndarray) -> pa.Table:
        codes, labels = _varied(secret, ordinary, held=True)
        return pa.table({"label": labels, "output": np.floor(network.outputs(codes) * 64) / 64})

    for _ in range(ROUNDS):  # sums of whole numbers are the same in any order
        mean = of_shares(further, "place bigint, value bigint").groupBy("place").agg((F.sum("value") / F.count("*")).alias("value"))
        network = network.with_fitted(np.array([row["value"] for row in mean.orderBy("place").collect()]) / 2**24)
    outputs = of_shares(judged, "label double, output double").groupBy("label", "output").agg(F.count("*").alias("times"))
    label, output, times = np.array(outputs.orderBy("label", "output").collect(), float).T
    network.calibrate(output, label, times)
    return network


def scan(texts: Iterable[str | None], network: Network | None) -> list[list[Span]]:
    """All spans of each text, by start and then kind; the network's never overlap the rules'."""
    found: list[list[Span]] = []
    windows: list[str] = []
    where: list[tuple[int, int, int]] = []

    def judge() -> None:
        for i, s, e in (w for w, yes in zip(where, network.finds(windows), strict=True) if yes):
            if found[i] and found[i][-1][0] == LEARNED and s < found[i][-1][2]:
                s = found[i].pop()[1]
            found[i].append((LEARNED, s, e))
        windows.clear()
        where.clear()

    for i, text in enumerate(texts):
        text = text or ""
        rules = rule_spans(text)
        found.append(list(rules))
        for token in uncovered(text, rules) if network else ():
            for s, e in parts(*token):
                windows.append(window(text, s, e))
                where.append((i, s, e))
                if len(windows) == JUDGED:
                    judge()
    if windows:
        judge()
    kinds = [*RULES, LEARNED]
    return [sorted(spans, key=lambda s: (s[1], kinds.index(s[0]))) for spans in found]


def scanned(docs: DataFrame, network: Network | None) -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of kind, start and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in scan(batch["text"].to_pylist(), network)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans {SPANS}")


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with ``mark`` in place of each run of overlapping spans."""
    kept, end = [], 0
    for _, s, e in sorted(spans, key=lambda s: s[1]):
        if s >= end:
            kept += [text[end:s], mark]
        end = max(end, e)
    return "".join([*kept, text[end:]])


def redacted(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with all its columns, credentials in ``text`` replaced by a mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            clean = [t if not spans else redact(t, spans) for t, spans in zip(texts, scan(texts, network), strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def digests(scanned: DataFrame) -> DataFrame:
    """Counts per rule, a digest of the rules' spans and all spans as ``kind:start:end``, comma-joined."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return scanned.selectExpr(
        "doc_id",
        *(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in RULES),
        f"sha2({joined.format(f"filter(spans, s -> s.kind != '{LEARNED}')")}, 256) AS base_sha256",
        f"{joined.format('spans')} AS spans",
    )
