"""Token ids in Parquet files, written for selective reads.

One row holds a document's ids as a list column next to its id, length and place
in the whole token stream. Rows are in ascending id order, in files of bounded
row groups and pages. Ids are dictionary-encoded, which packs them into as many
bits as the vocabulary needs; page indexes let a reader of one document or of the
lengths alone skip everything else.

Defined cases: a null text counts as empty and has only the end id; equal ids are
all kept, next to each other; an empty table gives files without rows; other
input columns are not stored.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopledger.llm.byte_bpe import Remembered
from shopledger.llm.texts import slices, whole_text

END_ID = 1

# Bytes of text whose words are encoded together.
ENCODED_AT_ONCE = 8 << 20

# Row groups are what a task reads at once, pages what a selective read decodes.
LAYOUT = {
    "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20), "compression": "zstd",
}

ROW = "token_ids array<int>, n_tokens long, part int, part_start long"


# Latin letters, then perhaps ASCII marks: the tokenizer cuts such a word into these two pieces. The dotted capital I
# is left out, as it becomes two characters in lower case.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")

# The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordTokenizer:
    """A lower-casing tokenizer that drops white space, applied word by word, so that a repeated word is encoded once.

    Plain words go straight to the tokenizer's model, all others through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model, self.pieces = self.tokenizer.model, Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        characters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("i", [t.id for t in self.model.tokenize(characters)]).tobytes()

    def _word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            return self.pieces[letters.lower()] + (self.pieces[marks] if marks else b"")
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """The ids of each text, with the end id behind them. Each distinct word of the texts is encoded once."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = [self._word(w) for w in words.dictionary.to_pylist()]
        sizes = np.array([len(k) // 4 for k in known], "i8")
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.frombuffer(b"".join(known), "i4")))
        ids = lists.take(words.indices).flatten().to_numpy()
        upto = np.r_[0, np.cumsum(sizes[words.indices.to_numpy()])]
        ends = upto[np.cumsum(split.value_lengths().to_numpy(), dtype="i8")]
        offsets = np.r_[0, ends + np.arange(1, len(ends) + 1)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.insert(ids, ends, end_id)))


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file, through Spark's readers."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_tokens(docs: DataFrame, definition: str, folder: str, id_col: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every text, append the end id, and write the rows in id order to the new ``folder``."""
    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, {ROW}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # frees what an earlier task of this worker remembered, which refers to itself
        tokenizer, placed, part = WordTokenizer(definition), 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows in slices(batch, 1, ENCODED_AT_ONCE):
                ids = tokenizer.encode(rows.column(1), end_id)
                sizes = ids.value_lengths().to_numpy().astype("i8")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), ids, pa.array(sizes), pa.array(np.full(len(sizes), part, "i4")), pa.array(placed + ends - sizes)],
                    [id_col, "token_ids", "n_tokens", "part", "part_start"])
                placed += int(ends[-1])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(id_col, whole_text(text).alias(text)).repartitionByRange(parts, id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids in all rows before. Columns that are not used are not read."""
    rows = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("parts_before"))
    # One row per written partition.
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("parts_before") + F.col("part_start")).drop(
        "part", "parts_before", "part_start")


def with_checksum(rows: DataFrame, column: str = "ids_crc32") -> DataFrame:
    """Put ``column``, the CRC-32 of the ids as little-endian 32-bit integers, in place of the ids."""
    at = rows.columns.index("token_ids")
    kept = [f for f in rows.schema.fields if f.name != "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(at)
            values, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())
            sums = [crc32(part.tobytes()) for part in np.split(values.astype("<i4"), ends[:-1])] if len(ends) else []
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, pa.array(sums, pa.int64())], [*[f.name for f in kept], column])
    return rows.mapInArrow(run, T.StructType([*kept, T.StructField(column, T.LongType())]))
