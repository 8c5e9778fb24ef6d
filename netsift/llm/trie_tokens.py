"""Byte-pair token ids by a trie of words, and texts from token ids.

The last token of a word's beginning depends on that beginning alone, so words
with a common beginning share the work for it. A task sorts the distinct words
it has not met yet, which is the depth-first order of their trie, and keeps
the last token for every place of the current path. A token ends a beginning
if pair merging leaves it and the token before it apart; exactly one does.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import PreTokenizedString, Tokenizer

from netsift.llm.tokens import KINDS, TOGETHER, UnitTokens
from netsift.llm.words import LOWER_CODES, Spans, Words, text_slices

#: Added to the last letter of a word: letters at the end of a word merge by rules of their own.
LAST = 0x10000
#: So many decisions on pairs of tokens are remembered.
KEPT_PAIRS = 500_000
#: Token ids in one batch that a task returns.
BATCH_IDS = 1_000_000


class TrieEncoder:
    """Token ids of words by the merges of the tokenizer file at `path`, in which
    a token's parts have their own merges before it, as training leaves them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = {self._symbols(token): i for token, i in model["vocab"].items()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.ranks = {(self._symbols(a), self._symbols(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.beginnings = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self.endings: dict[str, list[tuple[str, int]]] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _symbols(self, token: str) -> str:
        if not self.suffix or not token.endswith(self.suffix):
            return token
        return self.word(token[: -len(self.suffix)])

    def word(self, text: str) -> str:
        """`text` with its last letter marked as the end of a word."""
        return text[:-1] + chr(ord(text[-1]) + LAST) if self.suffix else text

    def _edge(self, token: str, place: int) -> list[tuple[str, float]]:
        """How pair merging builds `token`, seen from its first (0) or last (-1) part:
        each form of that part and the rank of the merge that takes it up.
        Empty if the merges never build the token."""
        if (token, place) not in self.edges:
            parts, forms = [*token], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, math.inf), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                if at == (0 if place == 0 else len(parts) - 2):
                    forms.append((parts[place], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[token, place] = [*forms, (token, math.inf)] if len(parts) == 1 else []
        return self.edges[token, place]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether pair merging keeps `left` and `right` as two tokens.

        It joins them if the parts that touch at some time have a merge that comes before
        the next one inside either token. Of equal ranks, the leftmost merge comes first.
        """
        if len(self.apart) >= KEPT_PAIRS:
            self.apart.clear()
        ends, begins = self._edge(left, -1) if left else [("", math.inf)], self._edge(right, 0)
        found, i, j = bool(ends and begins), 0, 0
        while found:
            (a, until), (b, up_to) = ends[i], begins[j]
            rank = self.ranks.get((a, b), math.inf)
            if rank < until and rank <= up_to:
                found = False
            elif until == up_to == math.inf:
                break
            elif until <= up_to:
                i += 1
            else:
                j += 1
        self.apart[left, right] = found
        return found

    def _tokens_at_end(self, text: str) -> list[tuple[str, int]]:
        """Tokens that `text` ends with and their lengths, longest first."""
        found = self.endings[text] = [(text[i:], len(text) - i) for i in range(len(text)) if text[i:] in self.ids]
        return found

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each word; `words` are sorted and marked at their ends."""
        beginnings, endings, apart = self.beginnings, self.endings, self.apart
        # For each place of the path: the longest ending that begins a token, and the last token.
        open_at, last, before = [""], [""], ""
        for word in words:
            shared = len(commonprefix((before, word)))
            del open_at[shared + 1 :], last[shared + 1 :]
            ending = open_at[shared]
            for place, letter in enumerate(word[shared:], shared + 1):
                ending += letter
                while ending not in beginnings:
                    ending = ending[1:]
                for token, length in endings.get(ending) or self._tokens_at_end(ending):
                    left = last[place - length]
                    fits = apart.get((left, token))
                    if fits or fits is None and self._stay_apart(left, token):
                        break
                open_at.append(ending)
                last.append(token)
            ids, place = [], len(word)
            while place:
                ids.append(self.ids[last[place]])
                place -= len(last[place])
            yield ids[::-1]
            before = word


class TrieTokens(UnitTokens):
    """Encodes texts as the tokenizer file at `path` does, its special tokens included."""

    def __init__(self, path: str):
        super().__init__()
        self.words = TrieEncoder(path)
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")

    def units(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        words = Words(texts, KINDS)
        return words, words.hashes(LOWER_CODES)

    def ids_of(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, owners = [], []
        for low in range(0, len(units), TOGETHER):
            line = units[low : low + TOGETHER]
            text = PreTokenizedString(" ".join(line))
            text.normalize(self.normalizer.normalize)
            self.splitter.pre_tokenize(text)
            begins = np.cumsum([0, *(len(u) + 1 for u in line)])
            found = text.get_splits(offset_referential="original", offset_type="char")
            pieces += [self.words.word(piece) for piece, _, _ in found]
            owners.append(low + np.searchsorted(begins, [a for _, (a, _), _ in found], "right") - 1)
        order = sorted(set(pieces))
        ids = dict(zip(order, self.words.encode(order)))
        each = [ids[piece] for piece in pieces]
        counts = np.bincount(np.concatenate(owners), [len(x) for x in each], len(units)).astype(np.int64)
        return np.array([i for x in each for i in x], np.uint32), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (with the end last)."""
        if not self.special or not any(s in texts.buffers()[-1].to_pybytes() for s in map(str.encode, self.special)):
            return super().encode(texts)
        parts = [self.special_pattern.split(text or "") for text in texts.to_pylist()]
        plain, bounds = super().encode(pa.array([p for text in parts for p in text[::2]], pa.large_string()))
        out, ends, at = [], [0], 0
        for text in parts:
            for k, part in enumerate(text):
                if k % 2:
                    out.append(np.array([self.special[part]], np.uint32))
                else:
                    out.append(plain[bounds[at] : bounds[at + 1]])
                    at += 1
            ends.append(ends[-1] + sum(map(len, out[-len(text) :])))
        return np.concatenate(out), np.array(ends)


#: One encoder for each tokenizer file that this process has used, so later tasks find its words known.
_LOADED: dict[str, TrieTokens] = {}


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of each whole text, in the order of `documents`.

    `path` names a tokenizers file with a byte-pair model that drops white
    space. The ids equal those of the library without added start and end
    tokens. A null or empty text has no ids, and every row stays, repeated
    or null doc_ids included. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _LOADED:
            _LOADED[path] = TrieTokens(path)
        for batch in text_slices(batches):
            ids, bounds = _LOADED[path].encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Adds `text` to rows with `ids`: the text that the tokenizers library decodes
    them to, special tokens included. Null ids give a null text, no ids an empty one."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "text")
    kept = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        # Without a decoder of its own, a file's tokens are joined by spaces.
        tokens = None
        if not tokenizer.decoder:
            tokens = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)
            del tokenizer
        for batch in batches:
            lists = batch.column("ids")
            ends = np.asarray(lists.offsets)
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(ends, ends[low] + BATCH_IDS, "right")) - 1)
                texts = []
                for ids in lists.slice(low, high - low):
                    if not ids.is_valid:
                        texts.append(None)
                    elif tokens is None:
                        texts.append(tokenizer.decode(ids.as_py(), skip_special_tokens=False))
                    else:
                        texts.append(" ".join(tokens[np.asarray(ids.values)]))
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])
                low = high

    return kept.mapInArrow(decode, f"{fields}, text string")
