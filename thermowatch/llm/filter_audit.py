"""How document filters overlap: what each one removes in every order they could run in.

The documents are read as a stream of files.  Most filters look at one text; the
copy filter fails a document whose text a smaller id already has, which no file can
tell alone.  So every distinct text has a state: its smallest id so far.  When a
smaller id turns up, the document that was thought to be the first is taken back
from the counters and counted again as a copy.  The stream writes only changes of
counters, and their sums are right after every micro-batch, so new files are added
without a look at old ones.

Counters are kept per part (language), set of failed filters and label.  What
filters do in each order follows from these few rows alone.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermowatch.llm.tables import exists, new_folder

#: Files in one micro-batch.
FILES = 100
#: Distinct texts whose states are kept together, and such groups that are worth a state store of their own.
GROUP, STORE = 500, 20
_CLASS = ["part", "mask", "good", "toxic"]
_ROW = ["key", "doc_id", *_CLASS, "n", "lowest"]
_CHANGE = "part string, mask int, good boolean, toxic boolean, change long"


def words_of(text: Column) -> Column:
    """The words of a text, which end at ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def failures(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions of the filters that look at one text, by letter.

    A: under 200 words; B: less than half of the words are distinct; C: over 3 % of
    the characters are capitals A-Z; D: holds one of ``#$%&*|``.
    """
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


#: Letters of those filters, and of the one that fails copies.
LETTERS, COPY = "ABCD", "E"


def _measured(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Few narrow columns per document: id, text key, part, failed filters as bits, and labels."""
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    docs = docs.select("doc_id", "lang", "text", words_of(F.col("text")).alias("words"))
    fails = failures(F.col("text"), F.col("words"))
    mask = sum((F.when(fails[letter], 1 << i).otherwise(0) for i, letter in enumerate(LETTERS)), F.lit(0))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.substring(F.sha2("text", 256), 1, 32).alias("key"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), mask.cast("int").alias("mask"))
    no = F.lit(False)
    return rows.join(known, "doc_id", "left").select(
        F.when(F.col("doc_id").isNull(), "").otherwise(F.col("key")).alias("key"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join equal rows of a batch, so that a text with very many copies sends few: counts and smallest ids."""
    for rows in batches:
        if rows["key"].is_unique:
            yield rows.assign(n=1, lowest=True)
            continue
        lowest = rows["doc_id"] == rows.groupby("key")["doc_id"].transform("min")
        groups = rows.assign(lowest=lowest).groupby(["key", *_CLASS, "lowest"], sort=False)["doc_id"]
        yield groups.agg(doc_id="min", n="size").reset_index()[_ROW]


def _take(known: dict, rows: Iterator[tuple], copy_bit: int) -> Counter:
    """Bring the known texts of a state group up to date and return the changes of counters.

    ``known`` maps each text key to its smallest id and the classes of the rows
    with that id: [id, [part, mask, good, toxic, count], ...].
    """
    changes = Counter()
    for key, doc_id, part, mask, good, toxic, n, lowest in rows:
        if not key:  # a row without an id is nobody's copy
            changes[part, mask, good, toxic] += n
            continue
        low, *first = known.get(key) or [doc_id]
        if doc_id < low:  # the first so far turns out to be a copy
            for old_part, old_mask, old_good, old_toxic, count in first:
                changes[old_part, old_mask, old_good, old_toxic] -= count
                changes[old_part, old_mask | copy_bit, old_good, old_toxic] += count
            low, first = doc_id, []
        if lowest and doc_id == low:
            changes[part, mask, good, toxic] += n
            known[key] = [low, *first, [part, mask, good, toxic, n]]
        else:
            changes[part, mask | copy_bit, good, toxic] += n
            known[key] = [low, *first]
    return changes


def _update(copy_bit: int):
    """State function of a group of texts."""
    def update(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {}
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in _ROW)))
        changes = _take(known, rows, copy_bit)
        state.update((json.dumps(known, separators=(",", ":")),))
        yield pd.DataFrame([(*cls, n) for cls, n in changes.items() if n], columns=[*_CLASS, "change"])
    return update


def count_changes(docs: DataFrame, labels: DataFrame, groups: int) -> DataFrame:
    """Changes of counters from a stream of documents (``doc_id``, ``text``, ``lang``).

    The states of texts are kept in so many ``groups``, as each state costs a
    round trip to Python; always give the same number for one checkpoint.
    """
    combined = _measured(docs, labels).mapInPandas(
        _combine, "key string, doc_id long, part string, mask int, good boolean, toxic boolean, n long, lowest boolean")
    grouped = combined.withColumn("state", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("state")
    return grouped.applyInPandasWithState(
        _update(1 << len(LETTERS)), _CHANGE, "texts string", "append", GroupStateTimeout.NoTimeout)


def outcomes(letters: str) -> list[tuple]:
    """What happens to a document, by the set of filters it fails, at each step of each order.

    Rows (mask, filter_order, step, kept, removed, redundant, unique_fails, shapley)
    of 0s and 1s.  A document that fails k filters is removed by each of them in
    one k-th of all orders, hence ``shapley``.
    """
    rows = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << letters.index(letter)
            for mask in range(1 << len(letters)):
                fails, gone = bool(mask & own), bool(mask & before)
                share = factorial(len(letters)) // mask.bit_count() if fails else 0
                rows.append((mask, "".join(order), step, int(not fails and not gone), int(fails and not gone),
                             int(fails and gone), int(mask == own), share))
            before |= own
    return rows


def interactions(changes: DataFrame) -> DataFrame:
    """Counts per part, order of filters and step, from changes of counters."""
    counters = changes.groupBy(*_CLASS).agg(F.sum("change").alias("n")).where("n != 0")
    counts = ["kept", "removed", "redundant", "unique_fails", "shapley"]
    table = changes.sparkSession.createDataFrame(
        outcomes(LETTERS + COPY),
        "mask int, filter_order string, step int, " + ", ".join(f"{c} int" for c in counts))
    lost = F.col("n") * F.col("removed")
    return counters.join(F.broadcast(table), "mask").groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in counts[:4]],
        F.sum(F.when(F.col("good"), lost).otherwise(0)).alias("good_lost"),
        F.sum(F.when(F.col("toxic"), lost).otherwise(0)).alias("toxic_lost"),
        F.sum(F.col("n") * F.col("shapley")).alias("shapley"))


def _state_groups(spark: SparkSession, run_folder: str, path: str) -> int:
    """Number of state groups: set by the size of the first run's table, and kept by later runs."""
    setting = f"{run_folder}/state-groups"
    if not exists(spark, setting):
        spark.range(1).select(F.lit(1 + spark.read.parquet(path).count() // GROUP).alias("n")).write.parquet(setting)
    return spark.read.schema("n long").parquet(setting).first()["n"]


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, run_folder: str | None = None,
                  files: int = FILES) -> DataFrame:
    """Overlaps of the filters of :func:`failures` and the copy filter over a table of documents.

    ``path`` is a Parquet file or folder with ``doc_id``, ``text`` and ``lang``;
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  All files are read, at most
    ``files`` at a time.  With the ``run_folder`` of an earlier run only new files are
    read, and their documents join the earlier ones.

    Returns a row per ``part`` (language; null: empty), ``filter_order`` and ``step``:
    documents ``kept`` after the step and ``removed`` in it, ``redundant`` (failing
    its filter, removed before), ``unique_fails`` (failing its filter only),
    ``good_lost`` and ``toxic_lost`` (removed ones with that label) and ``shapley``
    (removed by its filter, summed over all orders).

    About 100 bytes of state are kept per distinct text, in the executors' heap; a
    session set to RocksDB state (see ``session.build_session``) keeps them on disk.

    A null text counts as empty.  Rows that repeat an id and its text aren't copies
    of each other; a row without an id is never a copy and has none.  If labels
    repeat an id, the largest count.  An empty table gives no rows.
    """
    run_folder = run_folder or new_folder(spark, "filter-audit")
    groups = _state_groups(spark, run_folder, path)
    session = spark.newSession()  # for a setting of this stream only
    provider = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(provider, spark.conf.get(provider))
    schema = spark.read.parquet(path).schema
    pattern = f"{path[:-1]}[{path[-1]}]"  # matches the path itself: a single file is found by pattern only
    stores = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + groups // STORE)
    session.conf.set("spark.sql.shuffle.partitions", stores)
    docs = session.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(pattern)
    query = (count_changes(docs, labels, groups).writeStream.format("parquet").option("path", f"{run_folder}/changes")
             .option("checkpointLocation", f"{run_folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return interactions(spark.read.schema(_CHANGE).parquet(f"{run_folder}/changes"))
