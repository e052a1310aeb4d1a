"""Token ids in flat binary files that training jobs map into memory.

Documents are dealt out by ranges of their id, and each task writes three files:

* `part-NNNNN.ids`: the token ids of its documents, one after another, as little-endian
  unsigned integers of 16 bits if the vocabulary fits, else of 32;
* `part-NNNNN.offsets`: where each document begins, and the end, as 64-bit integers;
* `part-NNNNN.docs`: the documents' ids as 64-bit integers (the least one stands for null).

The Parquet table `parts` lists the files with the number of tokens before each: prefix
sums over the files, so that no task needs to know another's length while it writes.
"""

from __future__ import annotations

import os
import string
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstat.llm.words import LONGEST_REMEMBERED, by_bytes, worker_cache
from tillstat.session import work_path

END_ID = 2
NULL_ID = np.iinfo(np.int64).min
#: Words whose ids a worker remembers; it starts afresh when there are more.
REMEMBERED_WORDS = 600_000
#: Texts are encoded in groups of about this size: the larger, the more often a word repeats within one.
GROUP_CHARS = 1 << 22


def _only_letters(word: str) -> bool:
    """Whether the tokenizer sees nothing but letters; it splits some letters, such as U+09DF, into a letter and a mark."""
    return word.isalpha() and (_is_latin(word) or unicodedata.normalize("NFC", word).lower().isalpha())


def _is_latin(text: str) -> bool:
    """Whether all characters are below U+0100, where each letter has one lower case and none joins with its neighbours."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _encoder(tokenizer_file: str, dtype: str):
    """Encodes texts word by word, each distinct word once.

    The tokenizer drops white space and case and never joins what white space separates, nor letters and the
    punctuation after them, so the ids of a text are those of its words and their endings.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    worker = worker_cache(dtype, tokenizer_file)
    if not worker:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        worker.update(tokenizer=tokenizer, ends_word=ends_word, kept={})
    tokenizer, ends_word, kept = worker["tokenizer"], worker["ends_word"], worker["kept"]
    whole = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def learn(words: set[str]) -> None:
        """Runs of letters are encoded many at a time; each ends with the first token that ends a word."""
        plain = [w for w in words if _only_letters(w)]
        lines = [plain[i : i + 50] for i in range(0, len(plain), 50)]
        other = list(words.difference(plain))
        for line, found in zip(lines, tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype=dtype)
            size, data = ids.itemsize, ids.tobytes()
            ends = ((np.flatnonzero(ends_word[ids]) + 1) * size).tolist()
            if len(ends) == len(line):
                kept.update((w, data[a:b]) for w, a, b in zip(line, [0, *ends[:-1]], ends, strict=True))
            else:  # the tokenizer sees more than one word in some of them
                other.extend(line)
        kept.update((w, np.array(found.ids, dtype=dtype).tobytes()) for w, found in zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True))

    def folded(text: str) -> str:
        """The text with blanks between words, and in lower case if that surely changes no id: special tokens are matched by case."""
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        lower = text.lower() if _is_latin(text) else text
        return text if any(token.lower() in lower for token in whole) else lower

    def encode(texts: list[str]) -> list[bytes]:
        words = pc.split_pattern(pa.array(map(folded, texts), pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(kept) > REMEMBERED_WORDS:
            kept.clear()
        new = {w for w in distinct if w not in kept}
        parts = {w: (stem, w[len(stem) :]) for w in new if (stem := w.rstrip(string.punctuation)) != w and _only_letters(stem)}
        learn({part for pair in parts.values() for part in pair if part not in kept} | new.difference(parts))
        kept.update((w, kept[stem] + kept[ending]) for w, (stem, ending) in parts.items())
        ids = pa.array(map(kept.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        for w in {*new, *(part for pair in parts.values() for part in pair)}:
            if len(w) > LONGEST_REMEMBERED:
                del kept[w]
        _, starts, data = ids.buffers()
        ends = np.frombuffer(starts, "<i8")[words.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]

    return encode


def _write(uri: str, data: Iterator[bytes]) -> None:
    """A file that appears whole or not at all, also if its task runs twice."""
    files, path = pa.fs.FileSystem.from_uri(uri)
    part = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        for piece in data:
            out.write(piece)
    files.move(part, path)


def _read(uri: str, dtype: str) -> np.ndarray:
    files, path = pa.fs.FileSystem.from_uri(uri)
    if files.type_name == "local":
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.empty(0, dtype)
    return np.frombuffer(files.open_input_file(path).readall(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, wide: bool = False, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token files of `docs` below `folder` (a URI that all executors reach), in ascending id order.

    `wide` chooses 32-bit ids.  Each document ends with `end_id`; a null text has only that.  Null ids come first.
    """
    dtype = "<u4" if wide else "<u2"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer_file, dtype), np.array([end_id], dtype).tobytes()
        part, ids, lengths = TaskContext.get().partitionId(), [], []
        name = f"{folder}/part-{part:05d}"

        def encoded() -> Iterator[bytes]:
            for batch in batches:
                ids.append(np.array([NULL_ID if i is None else i for i in batch.column("id").to_pylist()], dtype="<i8"))
                for texts in by_bytes(batch.column("text").to_pylist(), GROUP_CHARS):
                    found = encode(texts)
                    lengths.extend(len(x) // len(end) + 1 for x in found)
                    yield b"".join(x + end for x in found)

        _write(f"{name}.ids", encoded())
        _write(f"{name}.offsets", iter([np.cumsum([0, *lengths], dtype="<i8").tobytes()]))
        _write(f"{name}.docs", (x.tobytes() for x in ids))
        yield pa.RecordBatch.from_pylist([{"part": part, "file": os.path.basename(name), "dtype": dtype, "tokens": sum(lengths)}])

    pa.fs.FileSystem.from_uri(folder)[0].create_dir(pa.fs.FileSystem.from_uri(folder)[1])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, "part long, file string, dtype string, tokens long").write.parquet(f"{folder}/written")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    docs.sparkSession.read.parquet(f"{folder}/written").withColumn("before", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids (little-endian, unsigned, 32 bits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            name = f"{folder}/{part['file']}"
            ids, offsets, docs = _read(f"{name}.ids", part["dtype"]), _read(f"{name}.offsets", "<i8"), _read(f"{name}.docs", "<i8")
            for first in range(0, len(docs), 1000):
                some = slice(first, first + 1000)
                ends = offsets[first : first + 1001]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs[some], mask=np.asarray(docs[some] == NULL_ID)),
                        pa.array(ends[:-1] + part["before"]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    parts = spark.read.parquet(f"{folder}/parts")
    # A number of partitions is given, or the planner takes the list of files for little work and reads all in one task.
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: doc_id, start, n_tokens and a checksum of the ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = work_path(spark, "tokens", uuid.uuid4().hex)
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, tokenizer)
    read = read_token_files(spark, files)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
