"""Secret scans: fixed patterns, and character Markov models for secrets that no pattern knows.

Two models of which character follows which are learnt from labelled strings: one from secrets that the
patterns found, one from ordinary long words and identifiers of the same texts.  A further string counts
as a secret if the log-likelihood ratio of the random model to the ordinary one is high enough.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.samples import bounded_sample
from wharf.session import read_table

SAMPLE_DOCS = 20_000
MIN_RATIO = 20.0
KEY_CHARACTERS = 66
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_=-]{20,}(?![^\W_])")
_ORDINARY = re.compile("[A-Za-z0-9_-]{6,}")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (by place in KINDS) and end of the secrets that patterns find, in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def apart(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    """Whether no span touches start to end."""
    return all(end <= a or b <= start for a, _, b in spans)


def steps(strings: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other one, as a 128 x 128 table."""
    found = np.zeros(128 * 128, np.int64)
    for s in strings:
        codes = np.frombuffer(s.encode(), np.uint8).astype(np.int64)
        np.add.at(found, codes[:-1] * 128 + codes[1:], 1)
    return found


def learn_ratio(docs: DataFrame, limit: int = SAMPLE_DOCS) -> np.ndarray:
    """Log-likelihood ratio of each character step, random to ordinary, from at most ``limit`` documents.

    Only sums of steps leave the tasks.  The random model starts from equally likely steps among the
    characters of encoded keys, so it works without any secret to learn from; the ordinary one falls back
    on how common each character is.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    spans = pattern_spans(text)
                    total[0] += steps([re.split(r"[\s:='\"]", text[a:b])[-1] or text[a:b].strip("\"'") for a, _, b in spans if text[a:b].isascii()])
                    total[1] += steps([m[0] for m in _ORDINARY.finditer(text) if apart(m.start(), m.end(), spans)])
        kind, step = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(step), pa.array(total[kind, step])], ["kind", "step", "n"])

    sample = bounded_sample(docs.select("doc_id", "text"), docs.select("doc_id").distinct(), limit).select("text")
    found = sample.mapInArrow(run, "kind long, step long, n long").groupBy("kind", "step").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, 128 * 128))
    np.add.at(counts, (found["kind"].to_numpy(np.int64), found["step"].to_numpy(np.int64)), found["n"].to_numpy(float))
    random, ordinary = counts.reshape(2, 128, 128)
    alone = (ordinary.sum(0) + 0.5) / (ordinary.sum() + 0.5 * KEY_CHARACTERS)  # how common a character is at all
    random = (random + 2) / (random.sum(1, keepdims=True) + 2 * KEY_CHARACTERS)
    ordinary = (ordinary + 20 * alone) / (ordinary.sum(1, keepdims=True) + 20)
    return np.log(random / ordinary)


def find_secrets(text: str, ratio: np.ndarray, least: float = MIN_RATIO) -> list[tuple[int, int, int]]:
    """All secrets of a text: those of the patterns, and random strings apart from them."""
    spans = pattern_spans(text)
    more = []
    for m in _LONG.finditer(text):
        codes = np.frombuffer(m[0].encode(), np.uint8)
        if ratio[codes[:-1], codes[1:]].sum() >= least and apart(m.start(), m.end(), spans):
            more.append((m.start(), 3, m.end()))
    return sorted(spans + more)


def spelled(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def secret_spans(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 (of the patterns' spans) and spans.

    Positions are code points, ends exclusive.  NULL and empty texts have no spans.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find_secrets(text or "", ratio)
                base = [s for s in spans if s[1] < 3]
                kinds = [k for _, k, _ in base]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(spelled(base).encode()).hexdigest(), spelled(spans)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in [pa.int64()] * 3 + [pa.string()] * 2]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, ratio: np.ndarray, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns and NULLs are unchanged."""
    place = docs.columns.index("text")

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = []
            for text in batch.column(place).to_pylist():
                parts, at = [], 0
                for a, _, b in find_secrets(text, ratio) if text else []:
                    if b > at:
                        parts += [text[at:a], mark] if a >= at else []
                        at = b
                clean.append("".join(parts) + text[at:] if parts else text)
            yield batch.set_column(place, batch.schema.field(place).name, pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents."""
    docs = read_table(spark, source_dir, "documents")
    return secret_spans(docs, learn_ratio(docs))
