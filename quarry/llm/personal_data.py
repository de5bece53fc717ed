"""Personal data in documents: strict formats, and candidates that boosted trees select.

Four strict formats always count: e-mail and IP addresses, payment-card numbers and
international phone numbers.  Generators with high recall propose further spans: national
phone and identity numbers, spelled-out e-mail addresses and access secrets.  Boosted trees
judge each by its format and by the words before it, and thresholds per kind, set on examples
that the trees have not seen, decide which are taken.

Documents are handled one by one inside the tasks; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boosting import fit, probability
from quarry.llm.columns import read_documents

Span = tuple[int, int, str]  # start, end, kind

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
# A match never begins inside a run of digits: the run's first digit would have matched too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser formats, each with strings of which a text must hold one before it is searched.
CANDIDATES = {
    "national_phone": (re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![\w-])"), ()),
    "identity_number": (re.compile(r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"), ()),
    "spelled_email": (re.compile(r"(?<!\w)[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?[(\[]dot[)\]] ?[\w-]{1,63})+", re.I), ("(at)", "[at]")),
    "secret": (re.compile(r"""(?<=["'=: ])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}(?![\w+/-])"""), ("=", ":")),
}
KINDS = ["email", "ip", "card", "phone", *CANDIDATES]
CUES = ["phone|tel|call|mobile|fax|ring", "ssn|social|insurance|identity|passport", "token|key|secret|passw|auth|bearer",
        "order|invoice|part|item|serial|ticket|ref|isbn|version|build|commit|page", "mail|contact|write|reach"]
CUE_PATTERNS = [re.compile(cue, re.I) for cue in CUES]
CONTEXT_CHARS = 24
TRAINING_EXAMPLES = 2000     # generated for the fit, and half as many for the thresholds
PRECISION = 0.95             # that each kind's threshold must reach on the latter


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Matches of the four strict formats, leftmost and without overlap within a kind."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                spans.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> Iterator[Span]:
    """Spans of the looser formats, which may overlap each other."""
    digits = bool(DIGIT.search(text))
    for kind, (pattern, needs) in CANDIDATES.items():
        if any(x in text for x in needs) if kind == "spelled_email" else digits and (not needs or any(x in text for x in needs)):
            for m in pattern.finditer(text):
                yield *m.span(), kind


def features(text: str, span: Span) -> list[float]:
    """Format of the span, and which cues stand shortly before it."""
    start, end, kind = span
    own, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
    digits = sum(c.isdigit() for c in own)
    return [KINDS.index(kind), end - start, digits / len(own), len(set(own)) / len(own), own.count("-"), own.count(" "),
            float("(" in own), float(before[-1:] in "\"'"), float("#" in before[-3:]), *(float(bool(cue.search(before))) for cue in CUE_PATTERNS)]


def examples(n: int, seed: int) -> tuple[list[list[float]], list[int], list[str]]:
    """``n`` made-up spans in context, about half of them personal: features, classes and kinds."""
    rnd = random.Random(seed)
    number = lambda k: "".join(rnd.choice("0123456789") for _ in range(k))
    chars = lambda k, of: "".join(rnd.choice(of) for _ in range(k))
    sep = lambda: rnd.choice(" -.")
    neutral = ["was seen near", "and then the", "in total", "of about", "", "between", "is"]
    other = ["order", "invoice no.", "part", "serial", "ticket #", "ref", "version", "item", "page"]
    makes = {
        "national_phone": (lambda: f"{rnd.choice(['({})', '{}'])} {{}}{sep()}{{}}".format(number(3), number(3), number(4)),
                           ["phone", "tel.", "call me at", "mobile", "fax", "ring"]),
        "identity_number": (lambda: f"{number(3)}-{number(2)}-{number(4)}", ["SSN", "social security", "identity no.", "insurance number"]),
        "spelled_email": (lambda: f"{chars(6, 'abcdeiorst')} (at) {chars(7, 'abcdeiorst')} (dot) com", ["mail", "contact", "write to", "", "is", "reach"]),
        "secret": (lambda: chars(rnd.randint(20, 48), rnd.choice(["0123456789abcdef", "abcdefghijkmnpqrstuvwxyzABCDEFGHJK2345678923456789"])),
                   ['token = "', 'api_key="', "password: ", 'secret = "', "auth_token="]),
    }
    x, y, kinds = [], [], []
    while len(y) < n:
        kind = rnd.choice(list(makes))
        make, cues = makes[kind]
        personal = rnd.random() < 0.5
        cue = rnd.choice(cues if personal else other + (neutral if kind != "spelled_email" else []))
        text = f"{chars(12, 'aeinrst ')} {cue}{'' if cue[-1:] in list(chr(34) + '= ') else ' '}{make()} {chars(8, 'aeinrst ')}"
        for span in candidates(text):
            if span[2] == kind:
                x.append(features(text, span))
                y.append(int(personal))
                kinds.append(kind)
    return x, y, kinds


@cache
def selector() -> tuple[list, dict[str, float]]:
    """The trees and each kind's threshold: the lowest that reaches ``PRECISION`` on unseen examples."""
    x, y, _ = examples(TRAINING_EXAMPLES, seed=1)
    trees = fit(np.array(x), np.array(y))
    x, y, kinds = examples(TRAINING_EXAMPLES // 2, seed=2)
    scores, thresholds = np.array([probability(trees, row) for row in x]), {}
    for kind in CANDIDATES:
        own = np.array([k == kind for k in kinds])
        s, right = scores[own], np.array(y)[own]
        fits = [t for t in np.linspace(0.5, 0.95, 10) if (s >= t).any() and right[s >= t].mean() >= PRECISION]
        thresholds[kind] = float(min(fits, default=1.1))
    return trees, thresholds


def find_spans(text: str, trees: list, thresholds: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all spans: selected candidates join where they overlap no other."""
    strict = strict_spans(text)
    scored = [(probability(trees, features(text, span)), span) for span in candidates(text)]
    spans = list(strict)
    taken = sorted(strict)
    chosen = sorted(((p, s) for p, s in scored if p >= thresholds[s[2]]), key=lambda c: (-c[0], c[1]))
    if chosen:
        covered = bytearray(len(text))
        for start, end, _ in taken:
            covered[start:end] = b"\1" * (end - start)
        for _, (start, end, kind) in chosen:
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))
    return strict, sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


COUNTS_DDL = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def scan(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in each row of ``docs`` (doc_id, text).

    Places are in code points, end exclusive.  A null or empty text has none.
    """
    trees, thresholds = selector()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                strict, spans = find_spans(text.as_py() or "", trees, thresholds)
                kinds = [kind for _, _, kind in strict]
                rows.append((*map(kinds.count, KINDS[:4]), hashlib.sha256(listed(strict).encode()).hexdigest(), listed(spans)))
            if rows:
                names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, COUNTS_DDL)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets; other columns stay.

    Overlapping spans are replaced together, under the first one's kind.  A column ``n_chars``
    is brought up to date.
    """
    trees, thresholds = selector()

    @F.pandas_udf("string")
    def redacted(texts):
        def one(text):
            if text is None:
                return None
            parts, end = [], 0
            for start, stop, kind in find_spans(text, trees, thresholds)[1]:
                if start >= end:
                    parts += [text[end:start], f"[{kind}]"]
                end = max(end, stop)
            return "".join(parts) + text[end:]
        return texts.map(one)

    out = docs.withColumn("text", redacted("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return scan(read_documents(spark, folder))
