"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer. From its fields this module rebuilds the
normaliser, the metaspace marker for spaces, the unigram scores or pair merges,
and the fallback to bytes for unknown characters. Every distinct part of a text
is encoded by both libraries once per process, and any difference stops the job.
Texts that the model normalises are compared with that library's form as well.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers

from netsift.llm.tokens import UnitTokens
from netsift.llm.words import Spans, gather, text_bytes, text_slices

MARK = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
BPE = 2
#: A model file with these bytes added takes texts as they are: no character map, no space before them, all spaces kept.
AS_IS = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message; lengths-delimited values as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(wire) or varint()
        yield number, data[at : at + size]
        at += size


class PieceModel:
    """What a SentencePiece model file says: pieces as (text, score, kind) and its settings."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer, normaliser = {}, {}
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
            elif number in (2, 3):
                (trainer if number == 2 else normaliser).update(fields(value))
        self.is_bpe = trainer.get(3, 1) == BPE
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normaliser.get(2, b"")
        self.prefix = bool(normaliser.get(3, 1))
        self.trim = bool(normaliser.get(4, 1))
        self.unknown_text = trainer.get(44, " \u2047 ".encode())
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)

    def normalizer(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim:
            # Marks in the text itself only count as spaces at its end.
            steps += [normalizers.Replace(Regex(rf"\A +|[ {MARK}]+\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """The model alone, for text that is normalised and marks its spaces.

        A unigram model gives unknown characters as such, also where they fall back to bytes.
        """
        usable = {text: i for i, (text, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        if not self.is_bpe:
            # Marked text holds no spaces, so it never matches the stand-ins of control and byte pieces.
            pieces = [(t, s) if usable.get(t) == i else (f" {i}", 0.0) for i, (t, s, _) in enumerate(self.pieces)]
            return Tokenizer(models.Unigram(pieces, self.unknown, False))
        # Pairs join in the order of the joined piece's score.
        merges = [
            (-self.pieces[i][1], usable[text[:cut]], usable[text[cut:]], text[:cut], text[cut:])
            for text, i in usable.items()
            for cut in range(1, len(text))
            if text[:cut] in usable and text[cut:] in usable
        ]
        vocabulary = {text: i for i, (text, _, _) in enumerate(self.pieces)}
        unknown = self.pieces[self.unknown][0]
        return Tokenizer(models.BPE(vocabulary, [m[3:] for m in sorted(merges)], unk_token=unknown, fuse_unk=True, byte_fallback=self.byte_fallback))

    def cuts(self) -> np.ndarray:
        """Which pairs of neighbouring bytes no piece spans, so that a text may be cut there.

        A model without byte fallback joins unknown characters, so it has no cuts.
        """
        free = np.full((256, 256), self.byte_fallback)
        free[:, 0x80:0xC0] = False
        for text, _, kind in self.pieces:
            if kind in (NORMAL, USER_DEFINED):
                data = np.frombuffer(text.replace(MARK, " ").encode(), np.uint8)
                free[data[:-1], data[1:]] = False
        return free


class PieceTokens(UnitTokens):
    """Encodes and decodes texts with the SentencePiece model file at `path`."""

    def __init__(self, path: str, threads: int = 2):
        super().__init__()
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        with open(path, "rb") as file:
            data = file.read()
        self.model = PieceModel(data)
        self.tokenizer, self.cuts = self.model.tokenizer(), self.model.cuts()
        self.normalizer = self.model.normalizer() if self.model.trim or self.model.charsmap else None
        self.peer = sentencepiece.SentencePieceProcessor(model_proto=data + AS_IS)
        # The same without the space before a text, which is added later.
        self.peer_normalizer = sentencepiece.SentencePieceProcessor(model_proto=data + b"\x1a\x02\x18\x00") if self.normalizer else None
        byte_ids = {int(t[3:5], 16): i for i, (t, _, kind) in enumerate(self.model.pieces) if kind == BYTE}
        self.byte_ids = byte_ids if self.model.byte_fallback and not self.model.is_bpe else None
        fixed = {CONTROL: b"", UNKNOWN: self.model.unknown_text}
        texts = [bytes([int(t[3:5], 16)]) if kind == BYTE else fixed.get(kind, t.replace(MARK, " ").encode()) for t, _, kind in self.model.pieces]
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_data = np.frombuffer(b"".join(texts), np.uint8)
        self.spaced = np.array([t.startswith(MARK) and kind not in (UNKNOWN, CONTROL, BYTE) for t, _, kind in self.model.pieces])

    def units(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        texts = pc.fill_null(texts, "")
        if self.normalizer:
            texts = pa.array([self._normalized(t) for t in texts.to_pylist()], pa.string())
        # A text's own marks are spaces to the model.
        texts = pc.replace_substring(texts, MARK, " ")
        if self.model.prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
        found = Spans()
        found.data, offsets = text_bytes(texts)
        begins = np.ones(len(found.data), bool)
        begins[1:] = self.cuts[found.data[:-1], found.data[1:]]
        begins[offsets[:-1][offsets[:-1] < len(begins)]] = True
        found.starts = np.flatnonzero(begins)
        found.ends = np.append(found.starts[1:], len(begins))[: len(found.starts)]
        found.first = np.searchsorted(found.starts, offsets)
        return found, found.hashes()

    def _normalized(self, text: str) -> str:
        own, other = self.normalizer.normalize_str(text), self.peer_normalizer.normalize(text)
        if own.replace(" ", MARK) != other:
            raise ValueError(f"the two libraries normalise {text[:80]!r} differently")
        return own

    def _with_bytes(self, unit: str) -> list[int]:
        """A unigram model's ids of a marked unit, with unknown characters as their bytes."""
        found, ids = self.tokenizer.encode(unit, add_special_tokens=False), []
        for i, (start, end) in zip(found.ids, found.offsets):
            ids += [self.byte_ids[b] for b in unit[start:end].encode()] if i == self.model.unknown else [i]
        return ids

    def ids_of(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = [u.replace(" ", MARK) for u in units]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        if self.byte_ids:
            ids = [self._with_bytes(u) if self.model.unknown in x else x for u, x in zip(marked, ids)]
        for unit, own, other in zip(units, ids, self.peer.encode(units, num_threads=1)):
            if own != other:
                raise ValueError(f"the two libraries encode {unit[:80]!r} differently: {own[:20]} and {other[:20]}")
        return np.fromiter((i for x in ids for i in x), np.uint32), np.array([len(x) for x in ids])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.text_sizes[ids]
        data = self.text_data[gather(self.text_starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        skipped = [self._leading_spaces(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        return [data[a + skip : b].decode(errors="replace") for a, b, skip in zip(ends, ends[1:], skipped)]

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """How many spaces at the start of decoded ids are not the text's: one, or one of each leading piece if the model trims texts."""
        count = 0
        for i in ids if self.model.prefix or self.model.trim else ():
            count += int(self.spaced[i])
            if self.text_sizes[i] > int(self.spaced[i]) or (count and not self.model.trim):
                break
        return count


#: One encoder for each model file that this process has used.
_LOADED: dict[str, PieceTokens] = {}


def _loaded(path: str) -> PieceTokens:
    if path not in _LOADED:
        _LOADED[path] = PieceTokens(path)
    return _LOADED[path]


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """The whole text's piece ids of each document under the SentencePiece model file `model`.

    Returns doc_id, ids, ids_crc32 (checksum of the ids as little-endian
    unsigned 32-bit numbers) and same_text: whether the ids decode to the text,
    which fails for texts that hold the model's own space mark. `model` is a
    path that every executor can read. A null or empty text has no ids. Other
    columns are left out.
    """
    names = ["doc_id", "ids", "ids_crc32", "same_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _loaded(model)
        for batch in text_slices(batches):
            ids, bounds = tokens.encode(batch.column("text"))
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds, bounds[1:])]
            same = pc.equal(pa.array(tokens.decode(ids, bounds), batch.column("text").type), pc.fill_null(batch.column("text"), ""))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(sums, pa.int64()), same], names=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, ids_crc32 long, same_text boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of each row of `encoded` (doc_id, ids); null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                lists = pc.fill_null(part.column("ids"), [])
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
                texts = _loaded(model).decode(lists.flatten().to_numpy(), bounds)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
