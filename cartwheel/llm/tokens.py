"""Byte-level BPE encoding and decoding with a given vocabulary.

The merging itself is SQL: inside each task a DuckDB connection runs a recursive query over
token-position rows, and an ordered aggregation puts decoded texts together. Spark deals out the
documents, and tasks look only at their own part of them.
"""

from __future__ import annotations

import base64
import gc
import os
import re
import sys
import tempfile

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern that goes with the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 512           # bytes from which a word is merged by ENCODE_LONG
ROWS = 8_000_000     # rows that the steps of one recursive query may leave
TOKENS = 1_000_000   # tokens in one decoding query
REMEMBERED = 300_000  # encoded words kept by a task

# One row per token. A place is the word's number and the byte position in it, packed in one
# integer. A step looks up every pair of neighbours, takes the leftmost pair of least rank in each
# word, writes the merged token in its first place and drops the second. A word without such a
# pair closes. Ranks are token ids, so the least number of (merged, first, second) is the choice.
ENCODE = """
WITH RECURSIVE state(place, token, open) AS (
    SELECT (word::BIGINT << 20) | pos, token, true FROM letters
    UNION ALL
    SELECT s.place, CASE WHEN s.place = b.place THEN b.merged ELSE s.token END, b.place IS NOT NULL
    FROM state s LEFT JOIN (
        SELECT word, (word << 20) | ((best >> 20) & 1048575) AS place, (word << 20) | (best & 1048575) AS gone,
               (best >> 40)::INTEGER AS merged
        FROM (
            SELECT place >> 20 AS word, min((m.merged::BIGINT << 40) | ((place & 1048575) << 20)
                                            | (next_place & 1048575)) AS best
            FROM (SELECT place, token, lead(place) OVER (ORDER BY place) AS next_place,
                         lead(token) OVER (ORDER BY place) AS next_token FROM state WHERE open) p
            JOIN merges m ON m.pair = CASE WHEN (next_place >> 20) = (place >> 20)
                                           THEN (token::BIGINT << 20) | next_token END
            GROUP BY ALL)
    ) b ON (s.place >> 20) = b.word
    WHERE s.open AND s.place IS DISTINCT FROM b.gone)
SELECT place >> 20 AS word, list(token ORDER BY place) AS ids FROM state WHERE NOT open GROUP BY ALL ORDER BY word
"""

# The same for long words: a step merges every occurrence of the least pair, from the left and
# without overlap (every other one in an unbroken series), so a long run needs few steps.
ENCODE_LONG = """
WITH RECURSIVE state(word, pos, token, open) AS (
    SELECT word, pos, token, true FROM letters
    UNION ALL
    SELECT word, pos, CASE WHEN hit THEN merged ELSE token END, best IS NOT NULL FROM (
        SELECT *, coalesce(lag(hit) OVER (PARTITION BY word ORDER BY pos), false) AS gone FROM (
            SELECT *, least_pair AND row_number() OVER (PARTITION BY word, least_pair, series ORDER BY pos) % 2 = 1 AS hit
            FROM (
                SELECT *, n - row_number() OVER (PARTITION BY word, least_pair ORDER BY pos) AS series FROM (
                    SELECT *, coalesce(merged = best, false) AS least_pair FROM (
                        SELECT p.*, m.merged, min(m.merged) OVER (PARTITION BY word) AS best
                        FROM (SELECT word, pos, token, lead(token) OVER w AS next_token, row_number() OVER w AS n
                              FROM state WHERE open WINDOW w AS (PARTITION BY word ORDER BY pos)) p
                        LEFT JOIN merges m ON m.pair = (p.token::BIGINT << 20) | p.next_token)))))
    WHERE NOT gone)
SELECT word, list(token ORDER BY pos) AS ids FROM state WHERE NOT open GROUP BY word ORDER BY word
"""

# Ids are put in order as numbers, and then looked up in the vocabulary, which is one long list.
DECODE = """
SELECT text, array_to_string(list_transform(ids, lambda id: v.bytes[id + 1]), '') AS bytes
FROM (SELECT text, list(token ORDER BY pos) AS ids FROM tokens GROUP BY text), vocabulary v ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every way to put a token together from two others, which are packed in one integer."""
    found = [(ranks[token[:i]] << 20 | ranks[token[i:]], rank) for token, rank in ranks.items()
             for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    pairs, merged = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"pair": pairs, "merged": merged.astype(np.int32)})


def _connect(spill: str, **tables: pa.Table) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": spill})
    for name, table in tables.items():
        con.register("given", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        con.unregister("given")
    return con


def _batches(words: list[str]):
    """Cut words, sorted by length, into lists for one recursive query each.

    A step may merge a single pair of a word, so a word leaves up to its squared length in rows
    over all steps. A list holds up to ``ROWS`` of them, or one word.
    """
    batch, rows = [], 0
    for word in words:
        size = len(word.encode()) ** 2
        if batch and rows + size > ROWS:
            yield batch
            batch, rows = [], 0
        batch.append(word)
        rows += size
    if batch:
        yield batch


class _Encoder:
    """Encodes texts with one connection and remembers words it has seen."""

    def __init__(self, con: duckdb.DuckDBPyConnection, single: np.ndarray):
        self.con, self.single = con, single
        self.pieces = regex.compile(PATTERN).findall
        self.close_spaces = re.compile(r"\s\s").search
        self.known: dict[str, bytes] = {}

    def parts(self, text: str) -> list[str]:
        """Parts that can be encoded on their own: ends of pieces are ends of pieces there too.

        A single space between other characters always starts a piece, so such texts are cut at
        spaces, which is faster than the pattern; others are cut by the pattern itself.
        """
        if self.close_spaces(text):
            return self.pieces(text)
        head, *rest = text.split(" ")
        return [head, *[" " + part for part in rest]]

    def merge(self, words: list[str], query: str) -> dict[str, bytes]:
        encoded = [w.encode() for w in words]
        letters = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        lengths = np.array([len(e) for e in encoded])
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.con.register("letters", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": (np.arange(len(letters)) - starts).astype(np.int32), "token": self.single[letters]}))
        ids = self.con.sql(query).to_arrow_table().column("ids").combine_chunks()
        flat, ends = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy() * 4
        self.con.unregister("letters")
        return {w: flat[a:b] for w, a, b in zip(words, ends[:-1], ends[1:])}

    def learn(self, parts: set[str]) -> None:
        """Encode the parts not seen before, each by its pieces."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # a space and ASCII letters match the pattern as they are
        cut = {part: [part] if part.isascii() and part.removeprefix(" ").isalpha() else self.pieces(part)
               for part in parts if part not in self.known}
        words = sorted({piece for pieces in cut.values() for piece in pieces}, key=len)
        long = next((i for i, w in enumerate(words) if len(w.encode()) >= LONG), len(words))
        ids: dict[str, bytes] = {}
        for query, chosen in ((ENCODE, words[:long]), (ENCODE_LONG, words[long:])):
            for batch in _batches(chosen):
                ids |= self.merge(batch, query)
        for part, pieces in cut.items():
            self.known[part] = b"".join([ids[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit numbers."""
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > 2_000_000 or end == len(texts):
                cut = [self.parts(t) for t in texts[start:end]]
                self.learn({part for parts in cut for part in parts})
                out += [b"".join([self.known[p] for p in parts]) for parts in cut]
                start, size = end, 0
        return out


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "ids") -> DataFrame:
    """Replace the text by ``out``: its token ids as packed little-endian unsigned 32-bit numbers.

    Each match of ``PATTERN`` is encoded by itself, without special tokens. Inside a task, every
    distinct word goes once through a recursive query. A null text counts as empty and has no
    ids. Other columns and repeated rows stay; a column already named ``out`` is replaced.
    """
    merges = merge_table(ranks)
    single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
    rest = [c for c in docs.columns if c not in (text_col, out)]
    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in rest)

    def encoded(batches):
        gc.disable()  # millions of small strings and no cycles: collections would only walk them
        with tempfile.TemporaryDirectory() as spill, _connect(spill, merges=merges) as con:
            encoder = _Encoder(con, single)
            for batch in batches:
                texts = [t or "" for t in batch.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest],
                                                  pa.array(encoder.encode(texts), pa.binary())], [*rest, out])

    return docs.select(*rest, text_col).mapInArrow(encoded, f"{kinds}`{out}` binary")


def decode_texts(coded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that packed token ids stand for. Null or no ids give no bytes.

    Ids outside the vocabulary stand for nothing. A column already named ``out`` is replaced.
    """
    # Bytes travel through SQL text as the characters 256 to 511, two bytes each in UTF-16.
    by_id = {rank: "".join(chr(256 + b) for b in token) for token, rank in ranks.items()}
    vocabulary = pa.table({"bytes": [[by_id.get(i) for i in range(max(by_id, default=-1) + 1)]]})
    rest = [c for c in coded.columns if c != out]
    kinds = "".join(f"`{c}` {coded.schema[c].dataType.simpleString()}, " for c in rest)

    def decode(con, packed):
        lengths = np.array([len(p) // 4 for p in packed])
        con.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(packed), dtype=np.int32), lengths),
            "pos": np.arange(lengths.sum(), dtype=np.int64),
            "token": np.frombuffer(b"".join(packed), dtype="<i4")}))
        found = con.sql(DECODE).to_arrow_table().to_pydict()
        con.unregister("tokens")
        texts = dict(zip(found["text"], found["bytes"]))
        return [texts.get(i, "").encode("utf-16-le")[::2] for i in range(len(packed))]

    def decoded(batches):
        with tempfile.TemporaryDirectory() as spill, _connect(spill, vocabulary=vocabulary) as con:
            for batch in batches:
                packed, texts, start, size = [p or b"" for p in batch.column(ids_col).to_pylist()], [], 0, 0
                for end, ids in enumerate(packed, 1):
                    size += len(ids) // 4
                    if size > TOKENS or end == len(packed):
                        texts += decode(con, packed[start:end])
                        start, size = end, 0
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(texts, pa.binary())],
                                                 [*rest, out])

    return coded.select(*rest).mapInArrow(decoded, f"{kinds}`{out}` binary")


def token_round_trip_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``vocabulary`` is the path of a rank file that the driver can read; unset, it is the
    multilingual one in the folder named by the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = encode_texts(read_corpus(spark, root).select("doc_id", "text"), ranks)
    return decode_texts(coded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
