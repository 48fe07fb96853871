"""Group spelling variants: words one edit away from a far more frequent word.

The vocabulary is sorted, and each word is compared with the words after it that begin alike.
A band of three cells of the edit matrix tells whether two words are at most one edit apart.
Its rows depend only on the beginning of the listed word, so neighbours in the list share them up to
their longest common prefix; once every cell of a row exceeds one edit, all words with that
prefix are skipped at once.

Two words one edit apart share the first or the last half of their letters. So the vocabulary is
listed twice, once spelled backwards, and cut where these halves change. Each word enters a list once,
however often it is used, and a list sends on one row per word, not its pairs.

Null and empty texts have no words, and repeated rows count each time. Other columns may have any name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import portions, strings
from ferry.session import fresh_dir

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_USES = 2
#: A variant's usual form is used so many times more often.
LEAST_RATIO = 10
WORDS_AT_ONCE = 300_000
LISTED_AT_ONCE = 20_000


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word`` in lower case (A-Z only) and ``n``, how often it is used."""
    long_run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())],
                                              ["word", "n"])

        for batch in portions(batches):
            for text in strings(batch["text"]):
                known.update(long_run.findall(text.encode().lower().decode()))
            if len(known) > WORDS_AT_ONCE:
                yield rows()
                known.clear()
        yield rows()

    return (docs.select("text").mapInArrow(counted, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_uses))


def near_in_list(letters: np.ndarray, lengths: np.ndarray, shared: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(word, near word)``, as places in a sorted list, that are one edit apart and begin alike.

    ``letters`` has a row for each word, filled up with zeros, and ``shared`` how many letters each
    word has in common with the one before. Words belong together while they share ``half`` letters.
    All words walk down the list side by side. ``depth`` is how many letters of the listed word a
    walker has taken in; its rows of the matrix so far are kept for the words to come.
    """
    n, width = letters.shape
    # Where the words end that share `depth` letters with the one at a place.
    ends = np.empty((width + 2, n), np.int32)
    for depth in range(half, width + 2):
        borders = np.append(np.flatnonzero(shared < depth), n)
        ends[depth] = borders[np.searchsorted(borders, np.arange(n), side="right")]
    padded = np.zeros((n, width + 3), letters.dtype)
    padded[:, 1:width + 1] = letters
    # One row of the matrix for each walker and depth: the edits to turn the listed letters into one letter fewer, as many, and one more.
    rows = np.full((n, width + 2, 3), 2, np.uint8)
    rows[:, half] = (1, 0, 1)
    last, walker, depth = ends[half], np.arange(n), np.full(n, half)
    place = np.maximum.accumulate(np.where(shared < half, walker, 0))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(walker):
        letter, own = padded[place, depth + 1], padded[walker[:, None], depth[:, None] + np.arange(3)]
        before = rows[walker, depth]
        differ = own != letter[:, None]
        fewer = np.minimum(before[:, 0] + differ[:, 0], before[:, 1] + 1)
        same = np.minimum(np.minimum(before[:, 1] + differ[:, 1], before[:, 2] + 1), fewer + 1)
        more = np.minimum(before[:, 2] + differ[:, 2], same + 1)
        depth = depth + 1
        row = np.minimum(np.stack([fewer, same, more], axis=1), 2)
        rows[walker, depth] = row
        complete = depth == lengths[place]
        apart = lengths[walker] - depth + 1
        hit = complete & (np.abs(apart - 1) <= 1)
        hit[hit] = row[hit, apart[hit]] == 1
        found.append((walker[hit], place[hit]))
        dead = row.min(axis=1) > 1
        onward = np.where(dead, ends[depth, place], place + 1)
        moved = dead | complete
        place = np.where(moved, onward, place)
        going = place < last[walker]
        walker, place, depth, moved = walker[going], place[going], depth[going], moved[going]
        depth = np.where(moved, shared[place], depth)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_words(spelled: list[str], uses: np.ndarray, half: int, backwards: bool) -> pa.RecordBatch:
    """For each word of a sorted list that has near words in it: how many, and the most used one."""
    listed = np.array([w.encode("latin-1") for w in spelled])
    letters = listed.view(np.uint8).reshape(len(listed), -1)
    lengths = np.array([len(w) for w in spelled])
    shared = np.append(0, (letters[1:] != letters[:-1]).argmax(axis=1))
    word, near = near_in_list(letters, lengths, shared, half)
    words, order = spelled, np.arange(len(spelled))
    # Words of this length both stand, with the same near words, in the list for longer halves.
    wanted = np.minimum(lengths[word], lengths[near]) < 2 * half + 2
    if backwards:
        words = [w[::-1] for w in spelled]
        forwards = np.array([w.encode("latin-1") for w in words])
        order[np.argsort(forwards)] = np.arange(len(words))
        beginnings = forwards.astype(f"S{half}")
        wanted &= beginnings[word] != beginnings[near]
    word, near = word[wanted], near[wanted]
    by_use = np.lexsort((order[near], -uses[near], word))
    found, first, n_near = np.unique(word[by_use], return_index=True, return_counts=True)
    form = near[by_use][first]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in found], pa.string()), pa.array(n_near, pa.int64()),
         pa.array([words[i] for i in form], pa.string()), pa.array(uses[form], pa.int64())],
        ["word", "n_near", "form", "form_n"])


def near_forms(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most used of them as ``form`` with its ``form_n``."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares the rows in lists that end where a half of the letters changes."""
        rows: list[tuple[int, bool, str, int]] = []

        def lists(end: int) -> Iterator[pa.RecordBatch]:
            start = 0
            for i in range(1, end + 1):
                if i == end or rows[i][:2] != rows[start][:2]:
                    half, backwards = rows[start][:2]
                    yield near_words([r[2] for r in rows[start:i]], np.array([r[3] for r in rows[start:i]]), half, backwards)
                    start = i
            del rows[:end]

        for batch in batches:
            rows += zip(*(column.to_pylist() for column in batch.columns))
            if len(rows) > LISTED_AT_ONCE:
                half, backwards, spelled, _ = rows[-1]
                end = len(rows) - 1
                while end and rows[end - 1][:2] == (half, backwards) and rows[end - 1][2][:half] == spelled[:half]:
                    end -= 1
                yield from lists(end)
        yield from lists(len(rows))

    listed = words.selectExpr("explode(array_distinct(array(length(word) div 2, (length(word) - 1) div 2))) half", "word", "n")
    listed = listed.selectExpr("CAST(half AS INT) half", "explode(array(false, true)) backwards", "word", "n").selectExpr(
        "half", "backwards", "IF(backwards, reverse(word), word) spelled", "n")
    found = (listed.repartition("half", "backwards", F.expr("substring(spelled, 1, half)"))
             .sortWithinPartitions("half", "backwards", "spelled")
             .mapInArrow(compared, "word STRING, n_near BIGINT, form STRING, form_n BIGINT"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .selectExpr("word", "n_near", "best.form AS form", "-best.col1 AS form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead to. Each round doubles how far every word has looked."""
    spark = forms.sparkSession
    known = forms.selectExpr("word", "form AS root")
    while True:
        known.write.parquet(path := fresh_dir(spark, "spelling"))
        known = spark.read.parquet(path)
        onward = known.join(known.selectExpr("word AS root", "root AS further"), "root", "left")
        if onward.where("further IS NOT NULL").isEmpty():
            return known
        known = onward.selectExpr("word", "coalesce(further, root) AS root")


def variants(docs: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Every ``word`` with its ``form``, the ``root`` that forms lead to, ``n``, ``n_near`` and ``form_n``."""
    spark = docs.sparkSession
    vocabulary(docs).write.parquet(path := fresh_dir(spark, "spelling"))
    words = spark.read.parquet(path)
    usual = F.col("form_n") >= least_ratio * F.col("n")
    joined = words.join(near_forms(words), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n"))
    joined.write.parquet(path := fresh_dir(spark, "spelling"))
    found = spark.read.parquet(path)
    return found.join(last_forms(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
