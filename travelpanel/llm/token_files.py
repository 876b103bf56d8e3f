"""Token ids of a corpus in compact files that training jobs can memory-map.

Ids are ranked by how often the corpus uses them, and a rank is stored in as few
bytes as it needs, so most ids take one. The lengths stand apart from the values: a
control byte holds those of four ids. A reader thus finds all values of a block at once by
looking control bytes up in a table.

A store is a folder with one file for each stretch of documents, in ascending order of
``doc_id``, with ``ranks.npy``, the id of every rank, and with ``files.json``, what each file holds.
A file is a row of blocks. A block has seven little-endian unsigned 64-bit numbers (``BLOCK`` names
them) and as many bytes as they tell for each part: document ids, their null flags, lengths,
control bytes and values. The values end with rank 0 up to a multiple of four.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from travelpanel.llm.tasks import map_batches, shared_folder
from travelpanel.session import checkpoint_root

BLOCK = ("documents", "tokens", "doc_ids", "nulls", "lengths", "control", "values")
#: Bytes of each of the four values that a control byte describes, and the bits that a value of 1 to 4 bytes keeps.
SIZES = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.int64)
KEPT = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and values of a block."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    sizes = 1 + (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (sizes.reshape(-1, 4) - 1) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.astype(np.uint8).tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, values: np.ndarray) -> np.ndarray:
    """All ranks of a block, those that only fill it up included."""
    sizes = SIZES[control].ravel()
    at = np.cumsum(sizes) - sizes
    data = np.concatenate([values, np.zeros(3, np.uint8)]).astype(np.uint32)
    return (data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24) & KEPT[sizes]


class WordEncoder:
    """Encodes texts as the tokenizer does, each distinct word once.

    The file must be one whose tokens never cross white space and which keeps only what its
    split pattern finds. Printable ASCII words are then split by that pattern and go straight to
    the merges; all other ones pass through the whole tokenizer.
    """

    def __init__(self, path: str, known: int = 400_000):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s["invert"] and s["behavior"] == "Removed"]
        if len(patterns) != 1 or {"type": "Lowercase"} not in settings["normalizer"]["normalizers"]:
            raise ValueError(f"{path} is no lower-casing tokenizer that drops white space")
        self.pieces_of = regex.compile(patterns[0] + r"|\n").findall
        self.special = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "$^")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge, self.known = self.tokenizer.model.tokenize, known
        self.forget()

    def forget(self) -> None:
        self.words, self.ids_of_word = _Numbers(), _Lists()
        self.pieces, self.ids_of_piece = _Numbers(), _Lists()
        self.ids_of_piece.extend([[]])  # of the line end between two words
        assert self.pieces["\n"] == 0

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if len(self.words) > self.known:
            self.forget()
        split = pc.ascii_split_whitespace(pc.fill_null(pa.array(texts, pa.large_string()), ""))
        counts = np.append(0, pc.list_value_length(split).to_numpy())
        words = split.flatten().dictionary_encode()
        numbers = np.fromiter(map(self.words.__getitem__, words.dictionary.to_pylist()), np.int64, len(words.dictionary))
        new = list(islice(self.words, len(self.ids_of_word.sizes), None))
        if new:
            self._learn(new)
        ids, sizes = self.ids_of_word.take(numbers[words.indices.to_numpy()])
        return ids, np.diff(np.append(0, np.cumsum(sizes))[np.cumsum(counts)])

    def _learn(self, new: list[str]) -> None:
        """Encode words that came up for the first time."""
        plain = np.array(pc.match_substring_regex(pa.array(new, pa.large_string()), "^[!-~]+$"), bool)
        if self.special.search("\n".join(new)):
            plain &= [not self.special.search(w) for w in new]
        pieces = self.pieces_of("\n".join([*compress(new, plain.tolist()), ""]).lower())
        numbers = np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))
        self.ids_of_piece.extend([[t.id for t in self.merge(p)] for p in islice(self.pieces, len(self.ids_of_piece.sizes), None)])
        ids, sizes = self.ids_of_piece.take(numbers)
        ends = np.cumsum(sizes)[numbers == 0]
        whole = list(compress(new, (~plain).tolist()))
        others = [e.ids for e in self.tokenizer.encode_batch(whole, add_special_tokens=False)]

        lengths = np.zeros(len(new), np.int64)
        lengths[plain], lengths[~plain] = np.diff(ends, prepend=0), list(map(len, others))
        joined, of_plain = np.zeros(lengths.sum(), np.uint32), np.repeat(plain, lengths)
        joined[of_plain], joined[~of_plain] = ids, list(chain.from_iterable(others))
        self.ids_of_word.append(joined, lengths)


class _Lists:
    """Lists of ids one after another, taken by number."""

    def __init__(self):
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def append(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self.first = np.cumsum(self.sizes) - self.sizes

    def extend(self, lists: list[list[int]]) -> None:
        self.append(np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists)))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists with these numbers, joined, and their sizes."""
        sizes = self.sizes[numbers]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.first[numbers] - before, sizes) + np.arange(sizes.sum())], sizes


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer_file: str, end: int, kind: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids``, numbers of numpy type ``kind`` that end with ``end``. A null text is empty."""

    def start():
        encoder = word_encoder(tokenizer_file)

        def run(keys, texts):
            ids, sizes = encoder.encode(texts)
            cuts = np.cumsum(sizes)
            raw, at = np.insert(ids, cuts, end).astype(kind), (np.append(0, cuts + np.arange(1, len(cuts) + 1)) * np.dtype(kind).itemsize).tolist()
            raw = raw.tobytes()
            return {"doc_id": keys, "ids": [raw[a:b] for a, b in zip(at, at[1:], strict=False)]}

        return run

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, ids binary")


def ids_by_frequency(tokens: DataFrame, kind: str = "<u4") -> np.ndarray:
    """Every id that occurs, the most frequent first, ties by id. There are at most as many as the tokenizer has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


def write_tokens(tokens: DataFrame, kind: str = "<u4") -> str:
    """Store ``doc_id`` and ``ids`` in a new folder, in ascending order of ``doc_id``; returns the folder.

    ``kind`` is the numpy type of the ids. A null ``doc_id`` comes first; rows with the same one stand in an
    order fixed by their ids. The folder must be mounted on all machines. A task that runs again replaces its own file.
    """
    spark = tokens.sparkSession
    kept = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    tokens.write.option("compression", "zstd").parquet(kept)
    tokens = spark.read.parquet(kept)
    by_rank, folder = ids_by_frequency(tokens, kind), shared_folder(spark, "token-files")
    np.save(os.path.join(folder, "ranks.npy"), by_rank)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
        ranks[by_rank] = np.arange(len(by_rank))
        name = f"part-{TaskContext.get().partitionId():06d}.ids"
        written, documents, total = os.path.join(folder, f".{uuid.uuid4().hex}"), 0, 0
        with open(written, "wb") as file:
            for batch in batches:
                keys, ids = batch.column(0), batch.column(1).to_pylist()
                sizes = np.fromiter(map(len, ids), "<i8", len(ids)) // np.dtype(kind).itemsize
                parts = [
                    keys.fill_null(0).to_numpy().astype("<i8").tobytes(),
                    keys.is_null().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
                    sizes.tobytes(),
                    *pack(ranks[np.frombuffer(b"".join(ids), kind)]),
                ]
                file.write(np.array([len(keys), sizes.sum(), *map(len, parts)], "<u8").tobytes())
                file.writelines(parts)
                documents, total = documents + len(keys), total + int(sizes.sum())
        os.replace(written, os.path.join(folder, name))
        yield pa.RecordBatch.from_pydict({"file": [name], "documents": [documents], "tokens": [total]})

    tied = tokens.withColumn("tie", F.xxhash64("ids"))
    in_order = tied.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "ids")
    files = [r.asDict() for r in in_order.mapInArrow(save, "file string, documents long, tokens long").collect() if r["documents"]]
    with open(os.path.join(folder, "files.json"), "w", encoding="utf-8") as file:
        json.dump(sorted(files, key=lambda f: f["file"]), file)
    return folder


def blocks(path: str, by_rank: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Of each block of a file: document ids, how many tokens each has, and the ids of all."""
    with open(path, "rb") as file:
        while head := file.read(8 * len(BLOCK)):
            _, total, *sizes = np.frombuffer(head, "<u8").tolist()
            keys, nulls, lengths, control, values = (file.read(size) for size in sizes)
            ranks = unpack(np.frombuffer(control, np.uint8), np.frombuffer(values, np.uint8))[:total]
            names = [None if null else key for key, null in zip(np.frombuffer(keys, "<i8").tolist(), nulls, strict=True)]
            yield names, np.frombuffer(lengths, "<i8"), by_rank[ranks]


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (the tokens of all documents before it) and ``ids`` of every stored document.

    Each task reads one file, a block at a time.
    """
    with open(os.path.join(folder, "files.json"), encoding="utf-8") as file:
        files = json.load(file)
    first = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()
    names = [f["file"] for f in files]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = np.load(os.path.join(folder, "ranks.npy"))
        for batch in batches:
            for k in batch.column(0).to_pylist():
                start = first[k]
                for keys, lengths, ids in blocks(os.path.join(folder, names[k]), by_rank):
                    ends = np.cumsum(lengths)
                    raw, cuts = ids.astype("<u4").tobytes(), (4 * np.append(0, ends)).tolist()
                    own = [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start + ends - lengths), pa.array(own, pa.binary())], ["doc_id", "start", "ids"])
                    start += int(ends[-1])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(run, "doc_id long, start long, ids binary")
