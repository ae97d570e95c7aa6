"""SentencePiece BPE encoding by suffix-array matching, and decoding.

The distinct words of a block of text are written behind each other and their
suffixes sorted. A binary search then finds, for every piece of the vocabulary
at once, all places where it occurs. Each occurrence is an edge from its first
to its last byte. Edges are relaxed in order of their ends: a prefix's encoding
ends with the one piece that byte-pair merging would leave whole after the
piece before it. The path to the end of a word is its encoding, the same as
merging the best pair again and again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import blocks

MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text whose distinct words are encoded together.
TEXT_BYTES = 1 << 20
#: Bytes of distinct words that one suffix array covers.
INDEX_BYTES = 1 << 17
#: Distinct words whose encodings a task remembers from one block of text to the next.
REMEMBERED_WORDS = 1 << 19
#: Pairs of tokens whose fit a task remembers.
REMEMBERED_PAIRS = 1 << 19
_SPACE = "▁"
#: Bytes of the character that each byte begins.
_WIDTHS = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)


class Memory:
    """Encodings of words by the hash of the word, kept in flat arrays."""

    def __init__(self):
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the ``keys`` that are not known."""
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Takes in new words."""
        order = np.argsort(all_keys := np.concatenate((self.keys, keys)))
        begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(counts) - counts))
        self.keys, self.begins = all_keys[order], begins[order]
        self.counts, self.ids = np.concatenate((self.counts, counts))[order], np.concatenate((self.ids, ids))


class Vocabulary:
    """Pieces of a SentencePiece BPE model, with spaces in place of its space mark."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = len(model)
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        names = {i: model.id_to_piece(i).replace(_SPACE, " ") for i in plain}
        if any(" " in name.lstrip(" ") for name in names.values()):
            raise ValueError("pieces that go on after a space are not supported")
        self.size, self.texts = size, names
        self.scores = {name: (model.get_score(i), i) for i, name in names.items()}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        raw = [b""] * size
        for i, name in names.items():
            raw[i] = name.encode()
        for byte, i in enumerate(self.byte_ids):
            raw[i] = bytes([byte])
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
        self.ids = np.array([i for i in plain], np.int64)
        self.low = _head_keys([raw[i] for i in plain], b"\0")
        self.high = _head_keys([raw[i] for i in plain], b"\xff")
        self.lengths = np.diff(self.bounds)
        self.fitting: dict[int, bool] = {}
        self.memory = Memory()

    def _text(self, token: int) -> str:
        """Text of a piece, or of a character that is no piece: those count on from the last id."""
        return self.texts[token] if token < self.size else chr(token - self.size)

    def _fits(self, first: int, second: int) -> bool:
        """Whether merging the characters of both tokens leaves exactly the two."""
        left = self._text(first)
        parts, edge = [*left, *self._text(second)], len(left)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.scores.get(parts[i] + parts[i + 1])
                if found and (best is None or found[0] > best):
                    best, at = found[0], i
            if best is None:
                return len(parts) == 2
            if at + 1 == edge:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            edge -= at < edge - 1

    def fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs; each distinct one is worked out once."""
        pairs, place = np.unique(first << 32 | second, return_inverse=True)
        if len(self.fitting) > REMEMBERED_PAIRS:
            self.fitting.clear()
        known, answers = self.fitting, np.empty(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            answer = known.get(pair)
            if answer is None:
                answer = known[pair] = self._fits(pair >> 32, pair & 0xFFFFFFFF)
            answers[i] = answer
        return answers[place]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model file, read once in each process."""
    return Vocabulary(model_file)


def _head_keys(texts: list[bytes], filler: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The first sixteen bytes of each text as two big-endian numbers."""
    heads = np.frombuffer(b"".join(t[:16].ljust(16, filler) for t in texts), ">u8").astype(np.uint64).reshape(-1, 2)
    return heads[:, 0], heads[:, 1]


def _bound(keys: tuple[np.ndarray, np.ndarray], wanted: tuple[np.ndarray, np.ndarray], above: bool) -> np.ndarray:
    """Binary search of many two-part keys at once."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    for _ in range(len(keys[0]).bit_length()):
        half = (low + high) // 2
        at = np.minimum(half, len(keys[0]) - 1)
        a, b = keys[0][at], keys[1][at]
        tie = (b <= wanted[1]) if above else (b < wanted[1])
        right = ((a < wanted[0]) | ((a == wanted[0]) & tie)) & (low < high)
        low, high = np.where(right, half + 1, low), np.where(right | (low >= high), high, half)
    return low


def find_pieces(data: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(start, piece) for every occurrence of a piece; words in ``data`` end with a zero byte."""
    padded = np.append(data, np.zeros(24, np.uint8))
    word = np.zeros(len(data) + 9, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k : k + len(word)]
    keys = word[: len(data)], word[8 : len(data) + 8] if len(data) >= 8 else word[: len(data)] * 0
    order = np.lexsort((keys[1], keys[0]))
    keys = keys[0][order], keys[1][order]
    first, last = _bound(keys, vocab.low, False), _bound(keys, vocab.high, True)
    owner, place = blocks.spread(last - first)
    starts, pieces = order[first[owner] + place], vocab.ids[owner]
    long = np.flatnonzero(vocab.lengths[pieces] > 16)
    if len(long):
        owner, place = blocks.spread(vocab.lengths[pieces[long]])
        at = np.minimum(starts[long][owner] + place, len(data) - 1)
        differs = data[at] != vocab.bytes[vocab.bounds[pieces[long][owner]] + place]
        keep = np.ones(len(starts), bool)
        keep[long[np.unique(owner[differs])]] = False
        starts, pieces = starts[keep], pieces[keep]
    return starts, pieces


def encode_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and the bounds of each word in them. Words hold no zero byte."""
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    starts, pieces = find_pieces(data, vocab)
    # characters that are no piece are edges of their own
    lead = np.flatnonzero(((data & 0xC0) != 0x80) & (data != 0))
    width = _WIDTHS[data[lead]]
    covered = np.zeros(len(data) + 1, bool)
    lengths = vocab.lengths[pieces]
    covered[starts[_WIDTHS[data[starts]] == lengths]] = True
    alone = ~covered[lead]
    code = np.frombuffer("".join(w.decode() + "\0" for w in words).encode("utf-32-le"), np.uint32)
    code = code[code != 0].astype(np.int64)
    starts = np.concatenate((starts, lead[alone]))
    pieces = np.concatenate((pieces, vocab.size + code[alone]))
    until = starts + np.concatenate((lengths, width[alone]))
    offset = until - np.repeat(begins, ends - begins + 1)[starts]
    order = np.argsort(offset.astype(np.int32), kind="stable")
    starts, pieces, until = starts[order], pieces[order], until[order]
    steps = np.concatenate(([0], np.flatnonzero(np.diff(offset[order])) + 1, [len(order)]))
    last, back = np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int64)
    first = np.zeros(len(data) + 1, bool)
    first[begins] = True
    for a, b in zip(steps[:-1], steps[1:]):
        start, piece = starts[a:b], pieces[a:b]
        good = first[start].copy()
        inner = np.flatnonzero(~good & (last[start] >= 0))
        good[inner] = vocab.fits(last[start[inner]], piece[inner])
        last[until[a:b][good]], back[until[a:b][good]] = piece[good], start[good]
    on_path, at = np.zeros(len(data) + 1, bool), ends[ends > begins]
    while len(at):
        on_path[at] = True
        at = back[at]
        at = at[~first[at]]
    path = np.flatnonzero(on_path)
    tokens, own = last[path], path - back[path]
    # characters that are no piece are written byte by byte
    owner, place = blocks.spread(np.where(tokens < vocab.size, 1, own))
    ids = np.where(tokens[owner] < vocab.size, tokens[owner], vocab.byte_ids[data[back[path][owner] + place]])
    return ids.astype(np.int32), np.concatenate(([0], np.searchsorted(path[owner], ends, "right")))


def _units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of spaces with the word behind them, and row bounds in runs."""
    space = data == 0x20
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = space[1:] & ~space[:-1]
    start[bounds] = True
    start[-1] = False
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, bounds)


def encode_texts(texts: pa.Array, vocab: Vocabulary) -> Iterator[pa.Array]:
    """Lists of ids for consecutive runs of texts. A text starts as if a space stood before it."""
    for row, end, data, bounds in blocks.text_blocks(texts, TEXT_BYTES):
        filled = np.flatnonzero(np.diff(bounds))
        data = np.insert(data, bounds[:-1][filled], 0x20)
        bounds = bounds + np.concatenate(([0], np.cumsum(np.diff(bounds) > 0)))
        raw = data.tobytes()
        if _SPACE.encode() in raw:  # the mark itself is read as a space
            rows = [raw[a:b].replace(_SPACE.encode(), b" ") for a, b in zip(bounds[:-1], bounds[1:])]
            raw, bounds = b"".join(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))
            data = np.frombuffer(raw, np.uint8)
        starts, rows = _units(data, bounds)
        stops = np.append(starts[1:], len(data))
        hashes = blocks.span_hashes(blocks.prefix_hashes(blocks.byte_symbols(data)), starts, stops)
        keys, first, unit = np.unique(hashes, return_index=True, return_inverse=True)
        if len(vocab.memory.keys) > REMEMBERED_WORDS:
            vocab.memory = Memory()
        memory = vocab.memory
        new = memory.missing(keys)
        found, sizes, part, size = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], 0
        for number, (a, b) in enumerate(zip(starts[first[new]].tolist(), stops[first[new]].tolist()), 1):
            part.append(raw[a:b])
            size += b - a
            if size > INDEX_BYTES or number == len(new):
                ids, ends = _encode_with_zeros(part, vocab)
                found.append(ids)
                sizes.append(np.diff(ends))
                part, size = [], 0
        memory.add(keys[new], np.concatenate(sizes), np.concatenate(found))
        at = np.searchsorted(memory.keys, keys)[unit]
        counts = memory.counts[at]
        owner, place = blocks.spread(counts)
        tokens = memory.ids[memory.begins[at][owner] + place]
        totals = np.concatenate(([0], np.cumsum(counts)))[rows]
        yield pa.ListArray.from_arrays(pa.array(totals.astype(np.int32)), pa.array(tokens))


def _encode_with_zeros(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """``encode_words`` for words that may hold zero bytes, which no piece does."""
    if not any(b"\0" in word for word in words):
        return encode_words(words, vocab)
    pieces, owners = [], []
    for number, word in enumerate(words):
        for i, part in enumerate(word.split(b"\0")):
            pieces += [None, part] if i else [part]
            owners += [number] * (2 if i else 1)
    ids, ends = encode_words([p or b"" for p in pieces], vocab)
    runs = [vocab.byte_ids[:1] if p is None else ids[a:b] for p, a, b in zip(pieces, ends[:-1], ends[1:])]
    sizes = np.bincount(owners, [len(r) for r in runs], len(words)).astype(np.int64)
    return np.concatenate(runs), np.concatenate(([0], np.cumsum(sizes)))


def decode_ids(ids: pa.Array, vocab: Vocabulary) -> list[str]:
    """Texts of lists of ids; the space before the first word is taken off."""
    texts = []
    for row in ids:
        tokens = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
        owner, place = blocks.spread(vocab.lengths[tokens])
        text = vocab.bytes[vocab.bounds[tokens[owner]] + place].tobytes()
        texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
    return texts


def model_path(model_file: str | None = None) -> str:
    """The given model file, or the default one in the folder that TOKENIZER_DIR names."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(
    docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", model_file: str | None = None
) -> DataFrame:
    """Adds ``ids_col``, the token ids of the whole text, and ``restored`` to every row.

    ``restored`` says whether decoding the ids gives the text back; it does
    unless the text holds the model's own space mark. Null and empty texts have
    no tokens. Columns of these names are replaced. The model file must be
    readable under the same path on every executor.
    """
    path, kept = model_path(model_file), [c for c in docs.columns if c not in (ids_col, "restored")]
    place = kept.index(text_col)
    docs = docs.select(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            row = 0
            for ids in encode_texts(batch.column(place), vocab):
                part = batch.slice(row, len(ids))
                row += len(ids)
                texts = pc.fill_null(part.column(place), "")
                restored = pc.equal(texts, pa.array(decode_ids(ids, vocab), texts.type))
                yield pa.record_batch([*part.columns, ids, restored], [*kept, ids_col, "restored"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, `{ids_col}` array<int>, restored boolean")


def decode(
    rows: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", model_file: str | None = None
) -> DataFrame:
    """Adds ``text_col``, the text of the token ids, to every row; null lists give an empty text."""
    path, kept = model_path(model_file), [c for c in rows.columns if c != text_col]
    place = kept.index(ids_col)
    rows = rows.select(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array(decode_ids(part.column(place), vocab), pa.string())
                yield pa.record_batch([*part.columns, texts], [*kept, text_col])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kinds}, `{text_col}` string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its token ids, their number, and whether decoding gives the text back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")
