"""Helpers of the corpus tests: small document tables, odd rows included."""

import os
import re

import pyarrow.parquet as pq

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def stored(scale, table="documents"):
    """Rows of a shipped table as dictionaries."""
    return pq.read_table(f"{folder(scale)}/{table}.parquet").to_pylist()


def documents(spark, texts):
    """A documents table with doc_id 0, 1, ... for the given texts."""
    return spark.createDataFrame([(i, t, "en", "made up") for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def groups(nodes, links):
    """Smallest reachable node of each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


#: Texts that are easy to get wrong: null, empty, blank, very long, repeated, odd white space and letters.
ODD = [
    None, "", " \t\n ", "one", "one", "One two", "one\x0btwo", "one  two\nthree", "a b c d", "été İ ẞ",
    "it's 12,000 <|endoftext|> words--here!", "word " * 30_000, "﻿start of text", "tie tie tie", "x" * 50_000,
]
