"""Mix the sources of a corpus to target weights, in DataFrame functions only.

The words of each source form one stream, cut into blocks of equal length. A
multinomial draw says how many blocks of each source every output shard gets. A
source's slots are numbered through all shards and mapped to its blocks by a
pseudorandom permutation, a new one for each pass over the source, so that a
source of which more than its size is wanted repeats evenly. Blocks then join
their slots by number.

Documents are laid out by a hash of their content, so a rerun gives the same mix
whatever the partitions. A source without a name is one of its own and comes
last. Null and wordless texts have size 0 and are never taken; equal rows are
separate documents; an empty table gives an empty mix. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.components import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix against those of the corpus, and of one source against its size at most.
TOTAL_SHARE, MOST_SHARE = 1.5, 2
#: Words in a block; a source of less than LEAST_BLOCKS such blocks has shorter ones, LEAST_BLOCKS in all.
BLOCK_WORDS, LEAST_BLOCKS = 256, 64
#: Blocks that an output shard holds on average.
SHARD_BLOCKS = 1 << 16
#: Documents laid out together.
RUN_ROWS = 2_000
#: Slots that one task maps to blocks, about.
TASK_SLOTS = 1 << 18
#: Rounds of the permutation; each one exchanges about half of all pairs.
ROUNDS = 24


def _measured(documents: DataFrame) -> DataFrame:
    """row_hash, doc_id, source and size (words) of every document."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return documents.select(_row_hash().alias("row_hash"), "doc_id", "source", size.alias("size"))


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Give every source of (source, source_size) a ``number`` in name order and a ``target`` in words.

    All targets add up to ``total`` of all sizes, in proportion to the weights,
    but no source gives more than ``most`` times its size; the others share what
    it can't give. Sources are taken by how soon they reach that limit.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    wanted = total * F.sum("source_size").over(everything)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0)) + F.col("limit") / F.col("weight") * free <= wanted
    rows = (
        sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumns({"weight": weight, "limit": most * F.col("source_size").cast("double")})
        .withColumns({"full": full, "wanted": wanted})
    )
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    share = left * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return rows.select("source", "source_size", "number", F.when(F.col("full"), F.col("limit")).otherwise(F.least(share, "limit")).alias("target"))


def _with_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's block length, number of blocks, blocks to take (``quota``) and the sum of earlier quotas (``low``)."""
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    return (
        targets.withColumns({"length": length, "passes": passes})
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
        .withColumn("quota", (F.col("passes") * F.col("blocks") + F.round(rest / F.col("length"))).cast("long"))
        .withColumn("low", F.sum("quota").over(Window.orderBy("number")) - F.col("quota"))
        .drop("passes")
    )


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1, another for each seed.

    Each round pairs all numbers by a random sum modulo n and exchanges a pair
    or not by a hash of the pair (a swap-or-not shuffle), so any n will do.
    """

    def exchanged(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, seed), n) - x, n)
        return F.when(F.xxhash64(r, seed, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, exchanged)


def _drawn(sources: DataFrame, total: int, shard_blocks: int) -> DataFrame:
    """Which block (number, block) every slot of the mix gets, with its shard.

    Draws beyond a source's quota are left out, and what it still lacks then is
    dealt over all shards, so that each source gives exactly its quota.
    """
    spark, shards = sources.sparkSession, -(-total // shard_blocks)
    count = sources.count()
    width = max(1, -(-total // max(count, 1)))  # of the cells in which a drawn number looks for its source
    ranges = sources.where("quota > 0").select("number", "low", (F.col("low") + F.col("quota")).alias("high"))
    ranges = ranges.withColumn("cell", F.explode(F.sequence(F.expr(f"low div {width}"), F.expr(f"(high - 1) div {width}"))))
    draws = spark.range(total).select(F.expr(f"id div {shard_blocks}").alias("shard"), F.pmod(F.xxhash64("id"), F.lit(total)).alias("drawn"))
    draws = draws.withColumn("cell", F.expr(f"drawn div {width}"))
    counts = draws.join(ranges, "cell").where("low <= drawn and drawn < high").groupBy("number", "shard").count()
    counts = counts.withColumn("upto", F.sum("count").over(Window.partitionBy("number").orderBy("shard")))
    quotas = sources.where("quota > 0").select("number", "blocks", "quota")
    taken = counts.join(quotas, "number").select("number", "blocks", "shard", (F.col("upto") - F.col("count")).alias("from"), F.least("upto", "quota").alias("to"))
    given = counts.groupBy("number").agg(F.max("upto").alias("from"))
    lacking = quotas.join(given, "number", "left").select("number", "blocks", F.lit(None).cast("long").alias("shard"), F.coalesce("from", F.lit(0)).alias("from"), F.col("quota").alias("to"))
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_SLOTS)
    slots = taken.unionByName(lacking).where("from < to").repartition(tasks, "number", "shard").withColumn("slot", F.explode(F.expr("sequence(from, to - 1)")))
    seed = F.struct("number", F.floor(F.col("slot") / F.col("blocks")).alias("pass"))
    return slots.select(
        "number",
        F.coalesce("shard", F.pmod(F.xxhash64("number", "slot"), F.lit(max(shards, 1)))).alias("shard"),
        F.xxhash64(F.lit("order"), "number", "slot").alias("position"),
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64(seed)).alias("block"),
    )


def _laid_out(measured: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """Give every document its source's figures and its ``start`` in the source's stream of words.

    Places add up in two steps, within runs of documents and over the runs, so a
    source that holds most of the corpus isn't one task's.
    """
    runs = max(1, rows // RUN_ROWS)
    names = sources.select(F.col("source").alias("name"), "number", "source_size", "target", "length")
    documents = measured.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("run", F.pmod("row_hash", F.lit(runs)))
    run = Window.partitionBy("number", "run")
    sums = documents.groupBy("number", "run").agg(F.sum("size").alias("run_size"))
    sums = sums.select("number", "run", (F.sum("run_size").over(Window.partitionBy("number").orderBy("run")) - F.col("run_size")).alias("before"))
    inside = run.orderBy("row_hash", "size")
    return (
        documents.withColumns({"place": F.row_number().over(inside), "upto": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))})
        .join(sums, ["number", "run"])
        .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
        .drop("before", "upto")
    )


def mixed_pieces(documents: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """The laid-out documents, and the mix as pieces of them.

    A piece has shard, position (its block's order in the shard), number and
    block, first_word (its place in the stream), n_words, and the run and place
    that tell its document.
    """
    measured = stored(_measured(documents), "measured")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(_with_blocks(source_targets(sizes), block_words), "sources")
    rows, total = measured.count(), sources.agg(F.sum("quota")).first()[0] or 0
    laid = stored(_laid_out(measured, sources, rows), "laid-out")
    blocks = F.sequence(F.expr("start div length"), F.expr("(start + size - 1) div length"))
    parts = laid.where("size > 0").withColumn("block", F.explode(blocks)).select(
        "number", "block", "run", "place", "row_hash", "start",
        F.greatest("start", F.col("block") * F.col("length")).alias("first_word"),
        F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length")).alias("end"),
    )
    drawn = _drawn(sources, total, shard_blocks)
    # both sides grow with the corpus, though the plan can't tell before the slots are counted out
    pieces = drawn.join(parts.hint("merge"), ["number", "block"]).withColumn("n_words", F.col("end") - F.col("first_word")).drop("end")
    return laid, pieces


def mixed_texts(documents: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix itself: the words of every block with its shard and position there."""
    pieces = mixed_pieces(documents, block_words, shard_blocks)[1]
    texts = documents.select(_row_hash().alias("row_hash"), "text").dropDuplicates(["row_hash"])
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice("words", (F.col("first_word") - F.col("start") + 1).cast("int"), F.col("n_words").cast("int")), " ")
    parts = pieces.join(texts.select("row_hash", words.alias("words")), "row_hash").select("shard", "position", "number", "block", "first_word", part.alias("part"))
    in_order = F.array_sort(F.collect_list(F.struct("first_word", "part")))
    blocks = parts.groupBy("shard", "position", "number", "block").agg(in_order.alias("parts"))
    return blocks.select("shard", "position", F.array_join(F.transform("parts", lambda p: p["part"]), "\n").alias("text"))


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    laid, pieces = mixed_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = pieces.groupBy("number", "run", "place").agg(F.sum("n_words").alias("taken"))
    return laid.join(taken, ["number", "run", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
