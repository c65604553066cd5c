"""Byte-pair encoding and decoding with a pair occurrence index.

The distinct words of a partition's block stand in one symbol array.  An index maps every adjacent
pair that the vocabulary can merge to all its positions in the block.  Active ranks are applied in
ascending order: each one merges all its positions at once and moves the neighbouring pairs to their
new entries, so no word is scanned again.  Texts are then sequences of encoded words.

The vocabulary is a tokenizers JSON file of the kind with word ends: NFC, lower case, white space
dropped, byte-level symbols.  It is read once where the job starts and travels with the tasks; its
size is that of the file, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import threading
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wharf.session import read_table

VOCABULARY = "word_bpe_49k.json"
NEW_WORDS = 50_000
KEPT_WORDS = 1_200_000
IDLE_SECONDS = 15
TEXTS = 512
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SETTLED = "\u0250"  # below it, all versions of Unicode agree on letters, digits and cases
_GAPS = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself if it is
    visible in Latin-1, else the next free one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in seen else chr(next(rest)) for b in range(256)]


class PairIndexCoder:
    """Encodes words by the pair occurrence index; decodes identifiers to text.

    Tasks that follow each other in one Python worker share its coder, with the words coded so far.  A worker
    outlives its tasks, so :meth:`encode_batch` lets the words go once no texts have come for some seconds.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + end] for c in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.base = max(vocab.values()) + 3  # a pair is left * base + right, also next to the marks -1 and -2
        self.rank = {a * self.base + b: r for r, (a, b, _) in enumerate(self.merges)}
        self.pairs = np.array(sorted(self.rank))
        self.ranks = np.array([self.rank[p] for p in self.pairs.tolist()])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.special_pattern = "(" + "|".join(map(regex.escape, self.special)) + ")"
        self.library = Tokenizer.from_str(vocabulary)
        self.lock, self.idle = threading.Lock(), None
        self.forget()

    @classmethod
    def from_file(cls, path: str) -> PairIndexCoder:
        """The coder of a vocabulary file."""
        with open(path, encoding="utf-8") as f:
            return shared_coder(f.read())

    def __reduce__(self):
        return shared_coder, (self.vocabulary,)

    def forget(self) -> None:
        """Drop the encoded words, which bounds a long task's memory."""
        self.known: dict[str, bytes] = {}
        self.coded = {t: i.to_bytes(4, "little") for t, i in self.special.items()}

    def words(self, chunk: str) -> list[str]:
        """Normalised words of a text without white space."""
        if max(chunk) < _SETTLED:
            lower = chunk.lower()
            return [lower] if lower.isalpha() else _WORDS.findall(lower)
        normal = self.library.normalizer.normalize_str(chunk)  # the vocabulary's own tables
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def first_places(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """The positions of every pair that can be merged, by ascending rank."""
        pairs = symbols[:-1].astype(np.int64) * self.base + symbols[1:]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        at = np.flatnonzero(self.pairs[found] == pairs)
        ranks = self.ranks[found[at]]
        by = np.argsort(ranks, kind="stable")
        cuts = np.flatnonzero(np.diff(ranks[by], prepend=-1))
        at, own = at[by].tolist(), ranks[by][cuts].tolist()
        return {r: at[a:b] for r, a, b in zip(own, cuts.tolist(), [*cuts[1:].tolist(), len(at)])}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Identifiers of each word, as little-endian 32-bit numbers; all words share one pair index."""
        raw = np.frombuffer(b"\xff".join([*map(str.encode, words), b""]), np.uint8)
        last = np.append(raw[1:] == 0xFF, False)
        start = np.where(raw == 0xFF, -1, np.where(last, self.final[raw], self.inner[raw]))  # no pair reaches over -1
        symbols = start.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        rank, base, places = self.rank.get, self.base, self.first_places(start)
        active = list(places)  # in ascending order, which is a heap
        while active:
            r = heapq.heappop(active)
            left, right, merged = self.merges[r]
            for at in sorted(places.pop(r)):  # positions that merges added come last
                gone = after[at]
                if symbols[at] != left or symbols[gone] != right:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[gone] = merged, -2
                follower, leader = after[gone], before[at]
                after[at], before[follower] = follower, at
                for place, new in ((leader, rank(symbols[leader] * base + merged)), (at, rank(merged * base + symbols[follower]))):
                    if new is None:
                        continue
                    if new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heapq.heappush(active, new)
        final = np.array(symbols, np.int32)
        stay = final >= 0
        ends = (4 * np.cumsum(stay)[start == -1]).tolist()
        coded = final[stay].astype("<u4").tobytes()
        return [coded[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, chunks: list[str]) -> None:
        """Encode texts without white space; one whose words are all coded already costs no merges."""
        parts = {}
        for chunk in chunks:
            if "<|" in chunk:
                pieces = [p for p in regex.split(self.special_pattern, chunk) if p]
                parts[chunk] = [w for p in pieces for w in ([p] if p in self.special else self.words(p))]
            else:
                parts[chunk] = self.words(chunk)
        own = [w for w in dict.fromkeys(chain.from_iterable(parts.values())) if w not in self.coded]
        self.coded.update(zip(own, self.encode_words(own)))
        for chunk, words in parts.items():
            self.known[chunk] = self.coded[words[0]] if len(words) == 1 else b"".join(map(self.coded.__getitem__, words))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Identifiers of each text as little-endian 32-bit numbers; NULL counts as empty."""
        split = [(_GAPS.split(t) if _SEPARATORS.search(t) else t.split()) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for at in range(0, len(new), NEW_WORDS):
            self.learn(new[at:at + NEW_WORDS])
        for chunks in split:
            yield b"".join(map(self.known.__getitem__, chunks))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Identifiers of each text; the words coded for them are kept until the coder has been idle for a while."""
        with self.lock:
            if self.idle:
                self.idle.cancel()
            coded = list(self.encode(texts))
            self.idle = threading.Timer(IDLE_SECONDS, self.rest)
            self.idle.daemon = True
            self.idle.start()
            return coded

    def rest(self) -> None:
        """Give the memory of coded words and of read batches back to the system."""
        with self.lock:
            self.forget()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of identifiers: their tokens, special ones too, joined by single spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_coder(vocabulary: str) -> PairIndexCoder:
    """This process's coder of a vocabulary, given as JSON text."""
    return PairIndexCoder(vocabulary)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_batches(coder: PairIndexCoder, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Identifiers (first column) and encoded texts (second column) of a partition, some hundred at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            yield part.column(0).to_pylist(), coder.encode_batch(part.column(1).to_pylist())


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its identifier and ``ids``, an array of token numbers.

    NULL and empty texts have no tokens; repeated rows are encoded each.  Columns other than the two
    named are not read.
    """
    coder = PairIndexCoder.from_file(path)

    def run(batches):
        for keys, coded in encoded_batches(coder, batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([np.frombuffer(c, "<i4") for c in coded], pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    found = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, ids array<int>")
    return found.withColumnRenamed("doc_id", id_col)


def decode_documents(coded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document: its identifier and the decoded ``text``; NULL for NULL."""
    coder = PairIndexCoder.from_file(path)

    def run(batches):
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    found = coded.select(F.col(id_col).cast("long"), ids_col).mapInArrow(run, "doc_id long, text string")
    return found.withColumnRenamed("doc_id", id_col)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: n_tokens, and SHA-256 of the numbers written out and of the decoded text.

    Encoding and decoding run in one pass, so token lists never leave their task.
    """
    coder = PairIndexCoder.from_file(path)

    def run(batches):
        number = {i: str(i) for i in coder.tokens}
        for keys, coded in encoded_batches(coder, batches):
            counts, numbers, texts = [], [], []
            for ids in (np.frombuffer(c, "<u4").tolist() for c in coded):
                counts.append(len(ids))
                numbers.append(hashlib.sha256(" ".join(map(number.__getitem__, ids)).encode()).hexdigest())
                texts.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(numbers), pa.array(texts)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_decode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return encoding_digests(read_table(spark, source_dir, "documents"), vocabulary_path())
