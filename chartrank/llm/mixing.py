"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in shuffled order, again from the start when
it has sent all, up to a number of passes. A document's virtual finish time is
the words its source has sent so far divided by the source's weight. Sorted by
that time, sources advance in proportion to their weights; a source that has
nothing left to send leaves its share to the others. The queue is cut where the
total budget is reached.

Running totals are taken in slices: along a source by its shuffle hash, along
the queue by virtual time. Sources are served at a constant total rate, so
equal slices of time hold about equally many words, and no source or slice has
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartrank.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 4096
#: Above this many bytes, the cuts of all sources are joined by a shuffle instead of being sent to every task.
_SENT_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_key(doc_id: Column, text: Column) -> Column:
    """The place of a document in its source's shuffled order; equal rows share a place."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("order"), doc_id, F.xxhash64(text)), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, passes: int) -> DataFrame:
    """(source, source_size, weight, target) for each source.

    Sources in code point order, null last, get the weights in turn. Together
    the targets are ``budget`` times all words; none exceeds ``passes`` times
    its source, and what is left over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * passes
    queue = Window.orderBy("full", F.col("source").asc_nulls_last())
    before, everywhere = queue.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = totals.withColumn("weight", weight).withColumn("full", most / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(everywhere) * budget - F.coalesce(F.sum(most).over(before), F.lit(0)))
        / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.coalesce(F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everywhere)["level"], F.max("full").over(everywhere))
    return filled.withColumn("level", level).select(
        "source", "source_size", "weight", F.least(most.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _running(rows: DataFrame, along: list[str], part: str, order: list[str], value: str, to: str) -> DataFrame:
    """Running total of ``value`` by (part, order) within ``along``, with each part summed on its own first."""
    sums = rows.groupBy(*along, part).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*along).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("__before", F.coalesce(F.sum("__sum").over(before), F.lit(0))).drop("__sum")
    sums = sums.select(*[F.col(c).alias(f"__{c}") for c in [*along, part]], "__before")
    own = Window.partitionBy(*along, part).orderBy(*order)
    same = F.lit(True)
    for c in [*along, part]:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return rows.withColumn(to, F.sum(value).over(own)).join(sums, same).withColumn(to, F.col(to) + F.col("__before")).select(*rows.columns, to)


def plan_mix(docs: DataFrame, weights: tuple[float, ...], budget: float, passes: int) -> DataFrame:
    """One row per source: its size, weight, target, and how far each pass over it goes.

    ``reach`` holds, for each pass, the last shuffle key that is taken, or -1.
    """
    light = docs.select("source", word_count(F.col("text")).alias("size"), shuffle_key(F.col("doc_id"), F.col("text")).alias("key")).checkpoint()
    sources = source_targets(light, weights, budget, passes).checkpoint()
    light = light.withColumn("slice", F.shiftrightunsigned("key", 51))
    sent = _running(light, ["source"], "slice", ["key"], "size", "sent")
    known = sources.select(F.col("source").alias("__source"), "source_size", "weight")
    queue = sent.join(known, F.col("source").eqNullSafe(F.col("__source"))).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    queue = queue.select("source", "key", "size", "pass", ((F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("weight")).alias("finish"))
    end, total = sources.agg(F.max(F.col("source_size") * passes / F.col("weight")), F.sum("source_size")).first()
    queue = queue.withColumn("slice", F.floor(F.col("finish") / F.lit(float(end or 1) or 1.0) * _SLICES))
    queue = _running(queue, [], "slice", ["finish", "source", "key"], "size", "total")
    taken = queue.where(F.col("total") - F.col("size") / 2 <= F.lit(float((total or 0) * budget)))
    reach = [F.coalesce(F.max(F.when(F.col("pass") == i, F.col("key"))), F.lit(-1)) for i in range(passes)]
    reach = taken.groupBy("source").agg(F.array(*reach).alias("reach")).withColumnRenamed("source", "__source")
    none = F.array(*[F.lit(-1).cast("long")] * passes)
    return sources.join(reach, F.col("source").eqNullSafe(F.col("__source")), "left").withColumn("reach", F.coalesce("reach", none)).drop("__source").checkpoint()


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds each document's source_size and target, and ``copies``: how often the mix takes it."""
    held = plan.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    own = plan.select(F.col("source").alias("__source"), "source_size", "target", "reach")
    own = F.broadcast(own) if held <= _SENT_BYTES else own
    kept = [docs[c] for c in docs.columns if c not in ("source_size", "target", "copies")]
    key = shuffle_key(F.col("doc_id"), F.col("text"))
    joined = docs.select(*kept, key.alias("__key")).join(own, F.col("source").eqNullSafe(F.col("__source")))
    return joined.withColumn("copies", F.size(F.filter("reach", lambda x: x >= F.col("__key")))).drop("__key", "__source", "reach")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, passes: int = 2) -> DataFrame:
    """The mixed documents: each as many times as the mix takes it, with the columns of ``docs``.

    The same rows give the same mix. Equal rows are taken alike; texts without
    words cost nothing. No documents give no rows.
    """
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in ("source_size", "target", "copies")}
    mixed = with_copies(docs.withColumnsRenamed(own), plan_mix(docs, weights, budget, passes))
    repeated = mixed.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies")))).drop("source_size", "target", "copies")
    return repeated.withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes, by weights 3, 1 and 2 in turn."""
    docs = read_table(spark, data_dir, "documents")
    mixed = with_copies(docs, plan_mix(docs, (3, 1, 2), 1.5, 2)).withColumn("size", word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
