"""Byte-level BPE: encode whole texts to token ids and decode them back.

A text is split into pre-tokens. Lookup has two tiers. A minimal perfect hash over the vocabulary
resolves a pre-token that is a token itself. Any other is merged from its bytes: neighbouring
tokens form a linked list, and a heap yields the pair of lowest rank. Ids are kept as little-endian
unsigned 32-bit integers in one binary value per text, four bytes per token.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snapdiff.llm.tables import pieces

# Alternatives begin with different characters, so the commonest, words, can come first.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens whose ids a worker remembers; it starts afresh when there are more.
REMEMBERED = 600_000
_MIX = 0x9E3779B97F4A7C15


def perfect_hash(keys: list[bytes]) -> tuple[list[int], list[bytes]]:
    """A minimal perfect hash of distinct ``keys``: displacements by bucket, and keys by slot.

    Buckets are placed from the largest down, each by the first displacement that sends its keys
    to free slots. A bucket of one key names its slot directly, as a negative number.
    """
    n, m = len(keys), len(keys) // 4 + 1
    buckets: dict[int, list[tuple[int, bytes]]] = {}
    for key in keys:
        h = xxhash.xxh3_64_intdigest(key)
        buckets.setdefault(h % m, []).append((h, key))
    moves, slots = [0] * m, [None] * n
    free = n
    for bucket, held in sorted(buckets.items(), key=lambda b: -len(b[1])):
        if len(held) == 1:
            while slots[free - 1] is not None:
                free -= 1
            moves[bucket], slots[free - 1] = -free, held[0][1]
            continue
        move = 0
        while True:
            at = [((h ^ (move * _MIX)) >> 17) % n for h, _ in held]
            if len(set(at)) == len(at) and all(slots[a] is None for a in at):
                break
            move += 1
        moves[bucket] = move
        for a, (_, key) in zip(at, held, strict=True):
            slots[a] = key
    return moves, slots


def find_slot(moves: list[int], slots: list[bytes], key: bytes) -> int:
    """The slot of ``key``, or -1 if it isn't one of the hashed keys."""
    if not slots:
        return -1
    h = xxhash.xxh3_64_intdigest(key)
    move = moves[h % len(moves)]
    at = -move - 1 if move < 0 else ((h ^ (move * _MIX)) >> 17) % len(slots)
    return at if slots[at] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``piece`` after merging the neighbours of lowest rank, leftmost first.

    ``after[i]`` is where the token that starts at ``i`` ends; 0 marks a start merged away.
    """
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, j, k = heapq.heappop(heap)
        if after[i] != j or after[j] != k:
            continue
        after[i], after[j], before[k] = k, 0, i
        if k < n and (r := ranks.get(piece[i : after[k]])) is not None:
            heapq.heappush(heap, (r, i, k, after[k]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:k])) is not None:
            heapq.heappush(heap, (r, h, i, k))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(df: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of ``text``, replacing a column of that name.

    Special tokens are ordinary text. A null or empty text has no ids (an empty value). Rows,
    their order within partitions and all other columns stay as they are.
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    moves, slots = perfect_hash(list(ranks))
    # Workers keep what they have resolved in "known" for their later tasks.
    shared = df.sparkSession.sparkContext.broadcast({"ranks": ranks, "moves": moves, "slots": slots, "known": {}})

    def resolve(words: Iterable[str], table: dict) -> None:
        ranks, moves, slots, known = table["ranks"], table["moves"], table["slots"], table["known"]
        for word in words:
            piece = word.encode()
            at = find_slot(moves, slots, piece)
            found = merge_bytes(piece, ranks) if at < 0 else [ranks[slots[at]]]
            known[word] = np.array(found, "<u4").tobytes()

    def encode_batches(batches):
        table, split = shared.value, regex.compile(SPLIT_PATTERN).findall
        known = table["known"]
        for batch in pieces(batches, text):
            found = []
            for value in batch.column(text).to_pylist():
                words = split(value or "")
                resolve({w for w in words if w not in known}, table)
                found.append(b"".join(map(known.__getitem__, words)))
                if len(known) > REMEMBERED:
                    known.clear()
            kept = [c for c in batch.schema.names if c != ids]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, pa.binary())], names=[*kept, ids]
            )

    schema = T.StructType([*(f for f in df.schema if f.name != ids), T.StructField(ids, T.BinaryType())])
    return df.mapInArrow(encode_batches, schema)


def decode(df: DataFrame, ranks_path: str | None = None, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the token ids in ``ids`` stand for; null ids give no bytes."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = df.sparkSession.sparkContext.broadcast(tokens)

    def decode_batches(batches):
        token = shared.value.__getitem__
        for batch in pieces(batches, ids):
            found = [b"".join(map(token, np.frombuffer(v or b"", "<u4").tolist())) for v in batch.column(ids).to_pylist()]
            kept = [c for c in batch.schema.names if c != out]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, pa.binary())], names=[*kept, out]
            )

    schema = T.StructType([*(f for f in df.schema if f.name != out), T.StructField(out, T.BinaryType())])
    return df.mapInArrow(decode_batches, schema)
