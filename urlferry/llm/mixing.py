"""Mixing document sources to target weights.

Every source gets a share of the token budget by its weight, but at most a
fixed number of epochs over its own documents; what it can't use goes to the
others by weight, until none is above its limit. Documents are then taken in
whole repetitions, and a seeded draw picks those that are taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.session import materialize
from urlferry.tables import read_table

#: The leading bits of a document's draw that pick its bin.
BIN_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(key: Column, seed: int) -> Column:
    """A document's lot, from 0 to 2**63 - 1: the same for every run with one seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the sources, by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, place % len(weights)))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to sources (source, source_size, weight).

    Sorted by how soon they reach their limit, the sources before one have
    their limits and the rest share what remains by weight. The share per
    weight grows from source to source while limits are exceeded and shrinks
    afterwards, so its maximum is the level at which all targets settle. The
    windows run over one row per source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    share = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("share", share)
        .withColumn("level", F.max("share").over(everything))
        .withColumn("target", F.least(limit, F.col("level") * F.col("weight")))
        .drop("share", "level")
    )


def plan_mixture(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float = 3.0) -> DataFrame:
    """One row per source: source_size, target, ``whole`` repetitions and ``cut``.

    ``sizes`` has one row per document: source, size and lot. Documents whose
    lot is below ``cut`` are taken once more; the cut is where their words come
    nearest to what whole repetitions leave of the target. Sizes are summed by
    bins of lots first, so that only the documents of one bin per source are
    sorted. The plan is stored, and the same on every run.
    """
    bin_no = F.shiftright("lot", 63 - BIN_BITS)
    bins = sizes.groupBy("source", bin_no.alias("bin")).agg(F.sum("size").alias("size"))
    sources = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = materialize(
        fill_targets(cyclic_weights(sources, weights), max_epochs)
        .withColumn("whole", F.floor(epochs))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "mixture-sources")

    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    edges = (
        bins.withColumn("reached", F.sum("size").over(so_far)).alias("b")
        .join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .where("reached >= rest and reached - size < rest")
        .select(F.col("b.source").alias("edge_source"), F.col("bin").alias("edge_bin"),
                (F.col("reached") - F.col("size")).alias("below"), "rest")
    )
    lots = (
        sizes.join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & (bin_no == F.col("edge_bin")))
        .groupBy("source", "lot", "below", "rest").agg(F.sum("size").alias("size"))
        .withColumn("reached", F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("lot")))
    )
    without = F.struct(F.abs(F.col("reached") - F.col("size") - F.col("rest")).alias("off"), F.col("lot").alias("cut"))
    including = F.struct(F.abs(F.col("reached") - F.col("rest")).alias("off"), (F.col("lot") + 1).alias("cut"))
    cuts = lots.groupBy(F.col("source").alias("cut_source")).agg(F.min(F.least(without, including))["cut"].alias("cut"))
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return materialize(plan.select("source", "source_size", "target", "whole", "cut"), "mixture-plan")


def _copies() -> Column:
    """How often the mix takes a document, by its lot and its source's plan."""
    return F.col("whole") + F.coalesce(F.col("lot") < F.col("cut"), F.lit(False)).cast("long")


def mixture_report(df: DataFrame, weights: tuple[float, ...], max_epochs: float = 3.0, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: its id, size, source_size, target and the words ``taken``.

    Sizes count words; a null text has none. A null source is a source of its
    own, the last. Rows with the same id share a lot. An empty table gives an
    empty report. Other columns of ``df`` are left out.
    """
    sizes = materialize(df.select(
        named(id_col).alias("id"), named(source_col).alias("source"),
        word_count(named(text_col)).alias("size"), draw(named(id_col), seed).alias("lot")), "mixture-sizes")
    plan = plan_mixture(sizes, weights, max_epochs).withColumnRenamed("source", "plan_source")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mix_sources(df: DataFrame, weights: tuple[float, ...], max_epochs: float = 3.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, with all columns.

    The rules are those of :func:`mixture_report`.
    """
    lots = df.select(F.struct("*").alias("row"), draw(named(id_col), seed).alias("lot"), named(source_col).alias("source"))
    sizes = df.select(named(source_col).alias("source"), word_count(named(text_col)).alias("size"),
                      draw(named(id_col), seed).alias("lot"))
    plan = plan_mixture(materialize(sizes, "mixture-sizes"), weights, max_epochs).withColumnRenamed("source", "plan_source")
    taken = lots.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("copies", _copies())
    return (
        taken.where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("row.*")
    )


#: The weights of the document mix: sources take them in turn.
DOCUMENT_WEIGHTS = (5.0, 2.0, 1.0)


def document_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixture_report(read_table(spark, tables_dir, "documents"), DOCUMENT_WEIGHTS)
