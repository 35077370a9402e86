"""Byte-pair encoding and decoding with a published vocabulary file.

The distinct new words of a batch are merged together. An index maps each pair of adjacent
symbols to all its places in those words; the pair with the lowest rank is merged at every
place at once, and only the pairs beside those places are updated."""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pieces of text whose ids a task remembers, about 40 MB; then it keeps those of the latest texts.
REMEMBERED = 100_000
#: Characters of text encoded at once.
PART_CHARS = 1_000_000
#: Marks in the array of symbols: a word's edge, and a symbol merged into the one before.
STOP, GONE = -1, -2
CONTROLS = regex.compile("[\x1c-\x1f]")


def read_vocabulary(text: str) -> dict:
    """The parts of a tokenizer file, given as ``text``, that encoding needs: token ids, merges,
    the end-of-word mark, special tokens, and the pattern that splits a text into words. Supports
    files with a plain BPE model, lower-casing, byte-level symbols and no decoder."""
    data = json.loads(text)
    model = data["model"]
    steps = data["pre_tokenizer"]["pretokenizers"]
    assert model["type"] == "BPE" and steps[1]["type"] == "ByteLevel" and data["decoder"] is None, "another kind of tokenizer"
    return {"vocab": model["vocab"], "merges": [tuple(m) for m in model["merges"]], "end": model["end_of_word_suffix"] or "",
            "special": {t["content"]: t["id"] for t in data["added_tokens"]}, "pattern": steps[0]["pattern"]["Regex"]}


#: Letters that Unicode added in version 16.
UNICODE_16 = regex.compile("[\u1c89\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d85\U00010ec2-\U00010ec4\U00011380-\U000113d3"
                           "\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff\U0001e5d0-\U0001e5f0]")


@functools.cache
def later_letters() -> str:
    """Letters and digits that ``regex`` knows but Unicode 16 does not, as a character class. The
    tokenizers library takes them for marks."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    later = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn" and not UNICODE_16.match(c)]
    runs = [[at for _, at in run] for _, run in itertools.groupby(enumerate(later), lambda x: x[1] - x[0])]
    return "[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]" if runs else ""


def _byte_symbols() -> list[str]:
    """The visible character that stands for each byte: itself if printable, else the next
    one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Encoder:
    """Encodes texts with one vocabulary. A task keeps one for all its batches and no longer."""

    def __init__(self, vocabulary: dict):
        self.ids, self.end, self.special = vocabulary["vocab"], vocabulary["end"], vocabulary["special"]
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        symbols = _byte_symbols()
        self.byte_ids = np.array([self.ids[c] for c in symbols])
        self.last_ids = np.array([self.ids[c + self.end] for c in symbols])
        merges = np.array([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in vocabulary["merges"]])
        self.merges = merges.tolist()
        #: The pairs as single numbers in ascending order, and the rank of each.
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        # \s in the file's pattern means Unicode white space, as \p{White_Space} does here.
        pattern = vocabulary["pattern"].replace("\\s", "\\p{White_Space}")
        if later := later_letters():
            pattern = regex.sub(r"\\p\{[LN]\}", lambda kind: f"[{kind[0]}--{later}]", pattern)
        self.pattern = regex.compile(pattern, regex.VERSION1)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.fixed = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = dict(self.fixed)

    def _places(self, one: np.ndarray, two: np.ndarray, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The mergeable pairs among the places ``one`` and ``two``, by rank."""
        pairs = symbols[one] << 32 | symbols[two]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = np.flatnonzero(self.pairs[found] == pairs)
        if len(hit):
            rank = self.ranks[found[hit]]
            order = np.argsort(rank, kind="stable")
            rank, at = rank[order], one[hit[order]]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
            for start, end in zip(cuts, cuts[1:]):
                yield int(rank[start]), at[start:end]

    def merge(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers.

        All words lie in one array of symbols with a stop before, between and after them.
        ``index`` holds the places of every pair that can be merged."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(c) + 1 for c in coded])
        symbols = np.full(ends[-1] + 1, STOP)
        own = np.ones(len(symbols), bool)
        own[0], own[ends] = False, False
        raw = np.frombuffer(b"".join(coded), np.uint8)
        symbols[own] = self.byte_ids[raw]
        symbols[ends - 1] = self.last_ids[raw[np.cumsum([len(c) for c in coded]) - 1]]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index = defaultdict(list)
        for rank, at in self._places(np.arange(len(symbols) - 1), np.arange(1, len(symbols)), symbols):
            index[rank].append(at)
        active = list(index)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping places the first counts
                free, kept = -1, []
                for place in at.tolist():
                    if place != free:
                        kept.append(place)
                        free = after[place]
                at = np.array(kept)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = merged, GONE
            after[at] = after[gone]
            before[after[at]] = at
            for new, places in self._places(np.concatenate([before[at], at]), np.concatenate([at, after[at]]), symbols):
                if new not in index:
                    heapq.heappush(active, new)
                index[new].append(places)
        left = symbols >= 0
        counts = np.concatenate([[0], np.cumsum(left)])[np.concatenate([[0], ends])] * 4
        ids = symbols[left].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(counts, counts[1:])]

    def _learn(self, chunks: set[str]) -> None:
        """Encode pieces of text without white space that are not remembered."""
        split = {}
        for chunk in chunks:
            plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
            # Character by character: str.lower() would treat a final sigma in its own way.
            plain = "".join(map(str.lower, plain)) if "\u03a3" in plain else plain.lower()
            word = plain.rstrip(".,;:!?")
            if word.isalpha():  # letters, then at most one run of marks: the pattern's two commonest pieces
                split[chunk] = [word, plain[len(word):]] if len(word) < len(plain) else [word]
            else:
                split[chunk] = self.pattern.findall(plain)
        if new := list({w for words in split.values() for w in words} - self.words.keys()):
            self.words.update(zip(new, self.merge(new)))
        self.chunks.update((c, self.words[w[0]] if len(w) == 1 else b"".join([self.words[x] for x in w])) for c, w in split.items())

    def _chunks(self, text: str) -> list[str]:
        """The text cut at white space and around special tokens."""
        if self.specials and self.specials.search(text):
            return [c for i, part in enumerate(self.specials.split(text)) for c in ([part] if i % 2 else self._chunks(part))]
        # str.split also cuts at U+001C to U+001F, which Unicode does not count as white space.
        return text.split() if not CONTROLS.search(text) else regex.split(r"\p{White_Space}+", text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [self._chunks(t) for t in texts]
        needed = set().union(*cut)
        new = needed - self.chunks.keys()
        if len(self.chunks) + len(new) > REMEMBERED:
            self.chunks, self.words = self.fixed | {c: self.chunks[c] for c in needed - new}, {}
        self._learn(new)
        return [b"".join([self.chunks[c] for c in chunks]) for chunks in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens joined by spaces, as a tokenizer file without a decoder has it."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(texts: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``texts`` with ``token_ids`` (binary, little-endian unsigned 32-bit integers) and
    ``decoded``, the text those ids decode to, in place of the column ``text``.

    Special tokens written out in a text get their ids; none are added. A null text counts
    as empty: no ids, and an empty decoded text. Input columns named like a result column
    are replaced. The vocabulary file is read once and sent to every task."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = texts.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in texts.columns if c not in (text, "token_ids", "decoded")]
    texts = texts.select(text, *others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_vocabulary(vocabulary.value))
        for batch in batches:
            plain = [t or "" for t in batch.column(0).to_pylist()]
            part = np.cumsum([len(t) for t in plain]) // PART_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(plain)]
            for start, end in zip(cuts, cuts[1:]):
                ids = encoder.encode(plain[start:end])
                decoded = pa.array([encoder.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns[1:], pa.array(ids, pa.binary()), decoded],
                                                 names=[*others, "token_ids", "decoded"])

    schema = T.StructType([f for f in texts.schema if f.name != text]).add("token_ids", "binary").add("decoded", "string")
    return texts.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from
    them. The vocabulary defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return digests(encode(documents.select("doc_id", "text"), vocabulary_path or default_vocabulary()))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digests(encoded: DataFrame) -> DataFrame:
    """Narrow facts about encoded documents, to compare two runs without their texts."""
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
