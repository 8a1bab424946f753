"""Personal data in texts: sure finds by format, and further ones by boosted trees.

Formats find e-mail addresses, IP addresses, payment cards and international
phone numbers; each kind has a check (parts of an address, the card's Luhn sum, the
number of digits), and what passes is always reported.

People also write such data in other ways, so generators with high recall
propose further spans, which may overlap.  Boosted trees score them by format
(length, digits, separators) and context (the characters and words around).  The
trees learn from the candidates of about ``sample_docs`` documents, half of them with
an at sign or a plus sign before a digit, so that rare finds are met too.  Personal are
the sure finds, and the same finds rewritten as people write them elsewhere: with
``(at)`` for the at sign, or without the plus sign or the country's number; so are codes
after words like ``password`` or ``api_key``.  Clean are dates, numbers that
fail the card check, and other codes.  Any other candidate may be personal data in
an unknown form, so nothing is learnt from it.  A threshold is calibrated on the candidates of
all texts that were held out, a quarter of the table: the lowest score above which at least
``precision`` of them are personal.  Candidates above it that touch no sure find are reported as
``other``; of overlapping ones, that with the highest score.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Signs of possible personal data: an at sign however written, a long number, any digits.
AT = re.compile(r"@|\(at\)|\[at\]")
AFTER_AT = re.compile(r" ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)*")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9]){5,}")
DIGITS = re.compile(r"[0-9]+")
HINTS = re.compile(r"mail|phone|tel|call|fax|card|contact|ip|address|mobile", re.I)
DATE = re.compile(r"(?:19|20)[0-9]{2}([-./])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([-./])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
HEX = re.compile(r"[0-9a-fA-F]{16,}")
#: Other ways to write a find of a known format.
REWRITES = {
    "email": [("@", " (at) "), ("@", "[at]")],
    "phone": [(r"\+", ""), (r"\+[0-9]{1,3}[ .-]?", ""),
              (r"\+[0-9]{1,3}[ .-]?\(?|[ ().-]+", lambda m: "" if m[0][0] == "+" else "-")],
}
#: A word that names a credential, and what may stand between it and the credential.
CREDENTIAL = re.compile(r"(?i)(password|passwd|pwd|secret|token|credential|(api|access|private)[ _-]?key)"
                        r"(\s+is)?[\s:='\"`>]{1,4}$")
SAMPLE_DOCS = 20_000
SCORE_STEPS = 1000
TREES, DEPTH = 20, 4


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def sure_finds(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of everything in a known format that passes its check, by kind and place."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _word(text: str, start: int, end: int, most: int = 40) -> tuple[int, int]:
    """``[start, end)`` widened to the letters and digits around it, ``most`` on each side."""
    first, last = max(0, start - most), min(len(text), end + most)
    while start > first and text[start - 1].isalnum():
        start -= 1
    while end < last and text[end].isalnum():
        end += 1
    return start, end


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data; they may overlap.

    Written-out addresses, long numbers, and words of 8 to 40 characters that
    mix letters and digits.
    """
    found = set()
    for m in AT.finditer(text):
        start = m.start() - text.startswith(" ", m.start() - 1) if m.start() else 0
        first = start
        while first > max(0, start - 64) and (text[first - 1] in LOCAL or text[first - 1].isalnum()):
            first -= 1
        after = AFTER_AT.match(text, m.end())
        if first < start and after:
            found.add((first, after.end()))
    for m in NUMBER.finditer(text):
        found.add((m.start() - (text[m.start() - 1:m.start()] in ("+", "(")), m.end()))
    done = 0
    for m in DIGITS.finditer(text):
        if m.start() >= done:
            start, end = _word(text, *m.span())
            done = end
            if 8 <= end - start <= 40 and not text[start:end].isdecimal():
                found.add((start, end))
    return sorted(found)


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, before, after = text[start:end], text[max(0, start - 25):start], text[end:end + 2]
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    groups = re.findall(r"[0-9]+", span)
    return [end - start, digits, letters, len(span) - digits - letters, len(groups), max(map(len, groups), default=0),
            span.count("."), span.count("-"), span.count(" "), span.count("@"), span.count("("), span.startswith("+"),
            before.endswith(" "), before.endswith(('"', "'", "=")), "=" in before[-4:], before[-1:].isalnum(),
            after[:1].isalnum(), after.startswith(('"', "'")), bool(CREDENTIAL.search(before)), bool(HINTS.search(before)), len(set(span)) / (end - start)]


def overlaps(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    return any(a < span[1] and span[0] < b for a, b in others)


def rewritten(text: str, finds: list[tuple[str, int, int]], around: int = 80) -> Iterator[tuple[str, tuple[int, int]]]:
    """Surroundings of each find with the find written in another way, and the candidates that touch it there."""
    for kind, start, end in finds:
        for old, new in REWRITES.get(kind, ()):
            before, find = text[max(0, start - around):start], re.sub(old, new, text[start:end])
            changed, place = before + find + text[end:end + around], (len(before), len(before) + len(find))
            yield from ((changed, span) for span in candidates(changed) if overlaps(span, [place]))


def is_credential(text: str, start: int, end: int) -> bool:
    """Whether a candidate is a code that the words before it call a credential."""
    return any(c.isalpha() for c in text[start:end]) and bool(CREDENTIAL.search(text[max(0, start - 25):start]))


def is_clean(text: str, start: int, end: int) -> bool:
    """Whether a candidate that touches no sure find is known to be no personal data.

    Words in capitals and digits may be account or passport numbers, and are not known.
    """
    span = text[start:end]
    if AT.search(span):
        return False
    if any(c.isalpha() for c in span):
        return span != span.upper() or bool(HEX.fullmatch(span))
    inside_word = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    return inside_word or sum(c.isdigit() for c in span) >= 16 or bool(DATE.match(span))


class Trees:
    """A fitted ensemble as arrays, to score many candidates at once inside a task."""

    def __init__(self, model):
        self.weights, self.nodes = list(model.treeWeights), []
        for tree in model.trees:
            nodes: list[tuple[int, float, int, int, float]] = []
            self._flatten(tree._call_java("rootNode"), nodes)
            self.nodes.append([np.array(column) for column in zip(*nodes)])

    def _flatten(self, node, nodes: list) -> int:
        place = len(nodes)
        nodes.append((0, 0.0, place, place, node.prediction()))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            left, right = self._flatten(node.leftChild(), nodes), self._flatten(node.rightChild(), nodes)
            nodes[place] = (split.featureIndex(), split.threshold(), left, right, node.prediction())
        return place

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.nodes):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return total


def labelled(text: str) -> Iterator[tuple[list[float], bool]]:
    """Features of the candidates of a text that are known to be personal or clean, and which they are."""
    finds = sure_finds(text)
    sure = [(a, b) for _, a, b in finds]
    for span in candidates(text):
        personal = overlaps(span, sure) or is_credential(text, *span)
        if personal or is_clean(text, *span):
            yield features(text, *span), personal
    for changed, span in rewritten(text, finds):
        yield features(changed, *span), True


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [pair for text in batch.column("text").to_pylist() for pair in labelled(text)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([[float(x) for x in numbers] for numbers, _ in found], pa.list_(pa.float64())),
             pa.array([float(personal) for _, personal in found], pa.float64())], ["numbers", "label"])


def fit_trees(docs: DataFrame, sample_docs: int) -> Trees | None:
    """Trees learnt from the candidates of a bounded sample, or None where they don't differ."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    likely = F.col("text").rlike(r"@|\+[0-9]")
    sizes = docs.agg(F.count_if(likely), F.count_if(~likely)).first()
    share = F.when(likely, F.lit(sample_docs / 2 / max(1, sizes[0]))).otherwise(F.lit(sample_docs / 2 / max(1, sizes[1])))
    sample = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < share * (1 << 30)).select("text")
    rows = written(sample.mapInArrow(_examples, "numbers array<double>, label double"),
                   run_folder(docs.sparkSession, "personal-data"), "candidates")
    if rows.select("label").distinct().count() < 2:
        return None
    return Trees(GBTClassifier(featuresCol="features", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        rows.select(array_to_vector("numbers").alias("features"), "label")))


def calibrate(docs: DataFrame, trees: Trees, precision: float) -> float | None:
    """The lowest score at which ``precision`` of the known candidates in ``docs`` are personal, or None.

    Scores are counted in steps, so what reaches the driver doesn't grow with the documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for text in batch.column("text").to_pylist() for pair in labelled(text)]
            scores = trees.score(np.array([numbers for numbers, _ in found], float)) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.floor(scores * SCORE_STEPS).astype(np.int64)),
                 pa.array([int(personal) for _, personal in found], pa.int64())], ["step", "personal"])

    steps = (docs.select("text").mapInArrow(count, "step long, personal long").groupBy("step")
             .agg(F.count(F.lit(1)).alias("known"), F.sum("personal").alias("personal")).orderBy(F.desc("step")).collect())
    known = personal = 0
    least = None
    for step in steps:
        known, personal = known + step["known"], personal + step["personal"]
        if personal >= precision * known:
            least = step["step"] / SCORE_STEPS
    return least


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, precision: float = 0.98) -> tuple[Trees, float] | None:
    """Trees and threshold learned from ``docs`` (``id``, ``text``), or None where the candidates don't differ."""
    docs = docs.where(F.col("text").isNotNull())
    held_out = F.md5(F.col("text").cast("binary")) < "4"  # copies of a text stay on one side
    trees = fit_trees(docs.where(~held_out), sample_docs)
    least = calibrate(docs.where(held_out), trees, precision) if trees else None
    return None if least is None else (trees, least)


def best_apart(scored: list[tuple[float, tuple[int, int]]]) -> list[tuple[int, int]]:
    """Spans in order of place, none overlapping another: the highest scores are chosen first."""
    chosen: list[tuple[int, int]] = []
    for _, span in sorted(scored, key=lambda s: (-s[0], s[1])):
        place = bisect(chosen, span)
        if not overlaps(span, chosen[max(0, place - 1):place + 1]):
            chosen.insert(place, span)
    return chosen


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **training) -> DataFrame:
    """One row per document: its id and ``found``, spans ``kind, start, end`` in characters, by kind and place.

    A null text counts as empty.  Repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    trained = train(rows, **training)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, open_spans = [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found.append(sure_finds(text))
                if trained:
                    sure = [(a, b) for _, a, b in found[-1]]
                    open_spans += [(row, span, features(text, *span)) for span in candidates(text) if not overlaps(span, sure)]
            if open_spans:
                trees, least = trained
                scores = trees.score(np.array([f for *_, f in open_spans], float))
                above: dict[int, list] = {}
                for score, (row, span, _) in zip(scores, open_spans):
                    if score >= least:
                        above.setdefault(row, []).append((score, span))
                for row, scored in above.items():
                    found[row] += [("other", *span) for span in best_apart(scored)]
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "found"])

    id_kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_kind}, found array<struct<kind:string,start:long,end:long>>").withColumnRenamed(
        "id", id_col)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data_at(spark, root: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("found", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id", *[F.expr(f"bigint(size(filter(found, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))
