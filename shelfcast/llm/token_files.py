"""Token ids as Parquet list columns that can be read selectively.

Documents are written in ``doc_id`` order with delta-encoded ids, small row groups and
page indexes, so a reader can fetch a range of documents, or only their lengths, without
decoding the rest.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root
from shelfcast.sources.tables import read_table

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PARTITION_BYTES = 64 << 20
_ENCODE_ROWS = 64
#: Memory for the ids of known words, and what a word takes besides its letters and ids.
CACHED_BYTES, WORD_BYTES = 120 << 20, 170
#: Parts of words whose ids are kept besides.
CACHED_PARTS = 1 << 16
_WORD_START = re.compile("(?= [^ ])")
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_MARKS = r"!-&(-/:-@\[-`{-~"
#: Runs of letters and of marks, which are tokens' outermost bounds, and single line breaks between them.
_PARTS = re.compile(rf"[{_LETTERS}]+|[{_MARKS}]+|(?<=\S)\n(?=\S)")
_CLIP_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def ids_by_word(tokenizer) -> bool:
    """Whether a text has the ids of its pieces, each cut off before a blank.

    That holds for the word splitting of GPT-2 and of CLIP, whose tokens never reach over the start
    of a blank and the word behind it, and for normal forms that look at no neighbouring word.
    """
    settings = json.loads(tokenizer.to_str())
    normal, split = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    normal = normal.get("normalizers", [normal] if normal else [])
    split = split.get("pretokenizers", [split])
    first = split[0]
    plain = all(n["type"] in ("NFC", "Lowercase") or (n["type"], n.get("pattern"), n.get("content")) == (
        "Replace", {"Regex": r"\s+"}, " ") for n in normal)
    gpt2 = not normal and len(split) == 1 and first.get("type") == "ByteLevel" and first["use_regex"]
    clip = first.get("type") == "Split" and first["pattern"] == {"Regex": _CLIP_WORDS} and first["invert"] and \
        first["behavior"] == "Removed" and all(s["type"] == "ByteLevel" and not s["use_regex"] for s in split[1:])
    return (plain and (gpt2 or clip) and not any(s.get("add_prefix_space") for s in split)
            and settings["model"]["type"] == "BPE" and not settings["model"]["dropout"]
            and not settings["truncation"] and not settings["padding"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in settings["added_tokens"]))


def word_keys(text: str) -> list[str]:
    """Pieces of a text, cut before every blank that a word follows.  The first has a blank put in
    front, the others have lost theirs, so the two never look alike."""
    words = text.split(" ")
    if "" in words:  # blanks side by side or at an end
        words = _WORD_START.split(text)
        words[1:] = [w[1:] for w in words[1:]]
    words[0] = " " + words[0]
    return words


class WordIds(dict):
    """Ids of the pieces that :func:`word_keys` gives, as bytes; each is encoded when it first comes.

    Most words consist of letters and marks, whose bounds every allowed tokenizer keeps, so their parts
    go straight to its model.  Other words and those with a control token take the whole tokenizer.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.held, self.earlier = 0, {}
        self.tokenizer, self.model = tokenizer, tokenizer.model
        added = json.loads(tokenizer.to_str())["added_tokens"]
        self.control = [t["content"] for t in added]
        self.plain = not any(t["normalized"] or t["content"].isalpha() for t in added)
        self.table = str.maketrans({c: self._written(c) for c in map(chr, range(256)) if c == " " or _PARTS.match(c) or c == "\n"})
        self.part_ids = lru_cache(maxsize=CACHED_PARTS)(self._model_ids)

    def _written(self, char: str) -> str:
        """The character as the model sees it."""
        normal = self.tokenizer.normalizer
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(char) if normal else char)
        return "".join(x for x, _ in shown)

    def _model_ids(self, part: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes() if part else b""

    def forget(self) -> None:
        """Drop the words that did not come again since the last call."""
        self.earlier, self.held = dict(self), 0
        self.clear()

    def __missing__(self, key: str) -> bytes:
        ids = self.earlier.get(key)
        if ids is None:
            ids = self._encoded(key)
        self[key] = ids
        self.held += WORD_BYTES + len(key) + len(ids)
        return ids

    def _encoded(self, key: str) -> bytes:
        if self.plain and key.isascii() and key.isalpha():
            return self._model_ids((" " + key).translate(self.table))
        parts = _PARTS.findall(key) if self.plain else []
        if "".join(parts) != key or any(c in key for c in self.control):
            text = key[1:] if key.startswith(" ") else " " + key
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join([self.part_ids((p if i else " " + p).translate(self.table)) for i, p in enumerate(parts)])


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str, end_id: int):
    """Function from texts to id arrays, each closed by ``end_id``; for use inside a task.

    Words come again and again, so each is encoded once and its ids are kept, also for the next
    task of the same worker.  Texts are encoded whole if the tokenizer does not allow that.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    known, end = WordIds(tokenizer) if ids_by_word(tokenizer) else None, array("I", [end_id]).tobytes()

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), _ENCODE_ROWS):
            part = texts[at:at + _ENCODE_ROWS]
            if known is None:
                for e in tokenizer.encode_batch_fast(part, add_special_tokens=False):
                    yield np.array(e.ids + [end_id], "<u4")
                continue
            for text in part:
                if known.held > CACHED_BYTES // 2:
                    known.forget()
                yield np.frombuffer(b"".join([*map(known.__getitem__, word_keys(text)), end]), "<u4")

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write ``part, first, doc_id, n_tokens, ids`` for every row of ``docs``.

    Rows are sorted by ``doc_id`` (nulls first; rows with the same id by their text) across
    the numbered parts; ``first`` counts the ids before a document within its part.  A null
    text is an empty one and holds only the end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, first = encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ENCODE_ROWS):
                rows = batch.slice(at, _ENCODE_ROWS)
                ids = list(ids_of(rows["text"].to_pylist()))
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(first + ends[:-1]), rows["doc_id"],
                     pa.array(np.diff(ends)), lists], ["part", "first", "doc_id", "n_tokens", "ids"])
                first += int(ends[-1])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism * 2, int(size // PARTITION_BYTES) + 1)
    (rows.repartitionByRange(parts, F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
     .mapInArrow(encode, "part int, first long, doc_id long, n_tokens long, ids array<int>")
     .write.option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "false")
     .option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return (files.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        lists = rows["ids"]
        flat, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], rows["start"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all ``documents``, write them, and describe what the files hold."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path)
    return read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
