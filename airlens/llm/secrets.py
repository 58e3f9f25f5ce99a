"""Secret scan: credential patterns plus sliding-window entropy over candidate strings.

Three patterns always report: an assignment to a password-like name, an access
key id and a long lower-case hex string. On top of them every run of at least
``WINDOW`` token characters is cut into runs of one character class (hex,
upper case and digits, base64). A window of ``WINDOW`` characters slides over
each run; its Shannon entropy follows from character counts that change by one
in and one out per step. Windows above their class's threshold are merged into
spans of kind ``entropy``.

The allow-list suppresses entropy spans only: strings without both a letter
and a digit, UUIDs, any text matching the caller's ``allow`` pattern, and the
words and numbers that make up addresses, file paths and titles. Only the
matching characters are passed over; what stands on either side of them is
scanned. Spans already covered by a pattern span are not repeated.

Null and empty texts have no spans; repeated rows are scanned and returned
like any other row; texts of any length are scanned whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import in_batches, read_documents, rows_of, texts_of

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Runs of one character class and the bits per character a random window of it exceeds.
CLASSES = (
    (re.compile(r"[0-9a-f]{20,}"), 3.0),
    (re.compile(r"[A-Z0-9]{20,}"), 3.4),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.8),
)
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Parts of a candidate, and the runs of one kind of character in them. Words and numbers have long
#: runs, ``WORD_RUN`` on average; the characters of a key change their kind every two or so, and
#: every three or four if it has letters of one case only, for which ``ONE_CASE_RUN`` holds.
PART = re.compile(r"[A-Za-z0-9]+")
SAME_KIND = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
WORD_RUN = 3.5
ONE_CASE_RUN = 5
SEPARATORS = "+/_=-"
SPANS = "array<struct<kind: string, start: int, end: int>>"
_TERM = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def high_entropy_runs(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged ``(start, end)`` of the windows whose entropy is at least ``threshold`` bits."""
    counts: dict[str, int] = {}
    total, runs = 0.0, []
    bits = math.log2(window)
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[new] = n + 1
        if i >= window - 1:
            if bits - total / window >= threshold:
                start = i - window + 1
                if runs and start <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], i + 1)
                else:
                    runs.append((start, i + 1))
            old = text[i - window + 1]
            n = counts[old]
            total += _TERM[n - 1] - _TERM[n]
            counts[old] = n - 1
    return runs


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _not_allowed(word: str, allow: re.Pattern | None) -> Iterator[tuple[int, str]]:
    """Start and text of what is left of ``word`` around UUIDs and matches of ``allow``."""
    at = 0
    for start, end in _merged([m.span() for p in (UUID, allow) if p for m in p.finditer(word) if m[0]]):
        yield at, word[at:start]
        at = end
    yield at, word[at:]


def _key_like(word: str) -> Iterator[tuple[int, str]]:
    """Start and text of the stretches of ``word`` that are not made up of words and numbers.

    A word of four letters or more ends a stretch. A shorter one may be
    chance, as keys hold ``/``, ``+``, ``-`` and ``_`` too, though rarely.
    Separators next to a stretch belong to it, the padding of base64 among them.
    """
    stretches, grows = [], False
    for part in PART.finditer(word):
        runs = len(SAME_KIND.findall(part[0]))
        one_case = len(part[0]) >= WINDOW and part[0] in (part[0].lower(), part[0].upper())
        if runs > 1 and len(part[0]) < (ONE_CASE_RUN if one_case else WORD_RUN) * runs:
            if grows:
                stretches[-1][1] = part.end()
            else:
                stretches.append([part.start(), part.end()])
            grows = True
        elif len(part[0]) >= WORD_RUN:
            grows = False
    for start, end in stretches:
        separators = sum(not c.isalnum() for c in word[start:end])
        if end - start >= WINDOW and 6 * separators <= end - start:
            start = len(word[:start].rstrip(SEPARATORS))
            yield start, word[start : end + len(word[end:]) - len(word[end:].lstrip(SEPARATORS))]


def scan_text(text: str, allow: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of one text by start, then kind; ends are exclusive."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, extra = list(found), []
    for m in CANDIDATE.finditer(text):
        if not re.search(r"[0-9]", m[0]) or not re.search(r"[A-Za-z]", m[0]):
            continue
        stretches = [(a + b, key) for a, word in _not_allowed(m[0], allow) for b, key in _key_like(word)]
        for left, key in stretches:
            for pattern, threshold in CLASSES:
                for run in pattern.finditer(key):
                    if re.search(r"[0-9]", run[0]) and re.search(r"[A-Za-z]", run[0]):
                        at = m.start() + left + run.start()
                        extra += [(at + a, at + b) for a, b in high_entropy_runs(run[0], threshold)]
    for start, end in _merged(extra):
        if not any(s <= start and end <= e for _, s, e in known):
            found.append(("entropy", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, allow: str | None = None) -> DataFrame:
    """``doc_id`` and the ``spans`` of every row's whole text (an empty list if none)."""
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(fields))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(allow) if allow else None
        rows = (
            (key, [{"kind": k, "start": s, "end": e} for k, s, e in scan_text(text, allowed)])
            for key, text in rows_of(batches)
        )
        return in_batches(rows, schema)

    return texts_of(docs).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span replaced by ``mark`` and ``n_chars`` made to fit; no row goes.

    All columns stay as they are but ``text`` and ``n_chars``. Rows without
    spans, null texts among them, are returned unchanged.
    """
    schema = docs.schema
    at = docs.columns.index("text")
    length_at = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(text: str | None) -> str | None:
        spans = scan_text(text) if text else []
        if not spans:
            return text
        parts, last = [], 0
        for start, end in _merged([(s, e) for _, s, e in spans]):
            parts += [text[last:start], mark]
            last = end
        return "".join([*parts, text[last:]])

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(at).to_pylist()
            after = [clean(t) for t in before]
            columns = list(batch.columns)
            columns[at] = pa.array(after, columns[at].type)
            if length_at is not None:
                lengths = batch.column(length_at).to_pylist()
                columns[length_at] = pa.array(
                    [n if a is b or a == b else len(a) for n, a, b in zip(lengths, after, before)],
                    columns[length_at].type,
                )
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(redact, schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of the three pattern kinds, a digest of them, and all spans as text."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )
