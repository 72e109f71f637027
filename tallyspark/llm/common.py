"""Shared steps of the text operators: column choice, gapless numbering, word hashing, components."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_run_dir


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``table_dir`` with the schema stored in its files."""
    return spark.read.parquet(os.path.join(table_dir, f"{name}.parquet"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so that further input columns can't clash with an operator's own.

    Columns of the right type are taken as they are: a cast renames them, and Spark then may not see that two joins
    can read one shuffle of the texts.
    """
    types = dict(docs.dtypes)
    return docs.select(*[F.col(c) if types.get(c) == kind else F.col(c).cast(kind)
                         for c, kind in (("doc_id", "bigint"), ("text", "string"))])


def shuffle_width(spark: SparkSession) -> int:
    """Number of shuffle partitions of the session: how far hot groups are split."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table below the shared checkpoint folder and read again.

    Later steps then survive lost executors without repeating what came before.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def gapless_number(rows: DataFrame, by: list[str], order: Column, name: str) -> DataFrame:
    """Number the rows of each ``by`` group 0, 1, 2, ... in column ``name``, without one task per group.

    Each group is dealt into cells by the hash of ``order``. Cells are numbered on their own and start
    where the cells before them end, so a group that holds most rows is still spread over all tasks.
    """
    cells = shuffle_width(rows.sparkSession)
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(cells)).cast("int"))
    before = Window.partitionBy(*by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*by, "_cell").count()
              .select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_cell").alias("_of"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    same = F.col("_cell") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = F.row_number().over(Window.partitionBy(*by, "_cell").orderBy(order))
    return (dealt.withColumn("_inside", inside).join(starts, same)
            .withColumn(name, (F.col("_start") + F.col("_inside") - 1).cast("long"))
            .drop("_cell", "_of", "_start", "_inside", *[f"_{c}" for c in by]))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (``node``, ``component``) for ``edges`` (``a``, ``b``).

    Every pass takes the smallest label among the neighbours and then the label of that label, which
    halves long chains. Each pass is checkpointed in the shared folder, so a lost executor costs only
    the pass at hand.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = nodes.select("node", F.col("node").alias("component"))
    labels = labels.join(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")), "node", "left") \
        .select("node", F.least("component", "near").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        after = (labels.join(near, "node", "left").join(jump, "component", "left")
                 .select("node", F.least("component", "near", "far").alias("after"), "component").checkpoint())
        changed = after.where(F.col("after") < F.col("component")).limit(1).count()
        labels = after.select("node", F.col("after").alias("component"))
        if not changed:
            return labels


#: Size of a bit table (8 MB), whatever it holds.
TABLE_BITS = 1 << 26


def bit_table(codes: DataFrame) -> np.ndarray:
    """Bit table of the numbers in column ``code``, small enough to send to every task.

    It may take numbers for held that are not, the more the fuller it is, but never misses one.
    """
    bit = F.col("code").bitwiseAND(F.lit(TABLE_BITS - 1))
    cells = (codes.select(F.shiftright(bit, 5).alias("cell"), bit.alias("bit"))
             .select("cell", F.expr("shiftleft(1L, cast(bit & 31 as int))").alias("bits"))
             .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS >> 5, dtype=np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return table


def held_in(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes.astype(np.uint64) & np.uint64(TABLE_BITS - 1)
    return (table[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


# --- words of many texts at once, as numpy arrays ---------------------------------------------------

#: Bytes that end a word: space and the control characters tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are hashed in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes, from one pass over the sequence."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _power_table(len(codes))
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of codes[start:end] for each pair; equal ranges have equal hashes wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def byte_hash(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_CODES[data])


def blocks(sizes: np.ndarray, limit: int = BLOCK_BYTES):
    """Consecutive index ranges whose sizes add up to about ``limit``; a longer item stands alone."""
    start = 0
    while start < len(sizes):
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:start + 65536]), limit, "right")))
        yield start, min(end, len(sizes))
        start = min(end, len(sizes))


_is_blank = np.zeros(256, dtype=bool)
_is_blank[list(BLANKS)] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def word_hashes(texts: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of non-blank bytes) of some texts.

    Returns the words' hashes in order, the index of each text's first word (one more entry closes the
    last text), and the words' start and end in the texts joined by one blank.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = _is_blank[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    start, end = edge[0::2], edge[1::2]
    hashes = byte_hash(_lower[data] if lower else data).of(start, end)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(start, text_ends)]), start, end


_is_letter = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def word_parts(data: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the parts of words in ``data``, which begins and ends with a space.

    Parts end at a space or line feed, and where a Latin letter stands before an ASCII character that is no letter.
    With ``lower``, parts that differ only in the case of ASCII letters have equal hashes.
    """
    text = np.frombuffer(data, dtype=np.uint8)
    blank = (text == 0x20) | (text == 0x0A)
    letter = _is_letter[text]
    accented = (text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)  # À to ÿ without the signs × and ÷
    other = ~letter & (text < 0x80)
    letter[1:] |= accented
    cut = letter[:-1] & other[1:]
    start = np.flatnonzero(~blank[1:] & (blank[:-1] | cut)) + 1
    end = np.flatnonzero(~blank[:-1] & (blank[1:] | cut)) + 1
    return start, end, byte_hash(_lower[text] if lower else text).of(start, end)
