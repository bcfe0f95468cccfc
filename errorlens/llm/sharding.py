"""Shuffle a table into equal shards, as one would shuffle cards too many to hold.

Two passes: a seeded hash scatters whole records evenly over buckets that fit in
memory, then each bucket is shuffled by itself (Spark's `shuffle` swaps elements
as Fisher and Yates do) and written. The buckets, one after another, are the
shuffled table; it is cut into shards whose row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorlens.llm.stages import buckets_for, fresh_folder, small_side, stored

BUCKET_BYTES = 8 << 20
SHARDS = 24
#: Copies of one record that a task makes at most.
COPIES = 1 << 12
SEED = 20


def record_size(text: str) -> Column:
    """UTF-8 bytes of the text (none for null) plus 8 for the key."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def bucket_of(record: Column, buckets: int, seed: int = SEED) -> Column:
    """The bucket a record is scattered to: a seeded hash of all that `record` holds."""
    return F.pmod(F.xxhash64(F.lit(seed), record), F.lit(buckets)).cast("int")


def numbered_copies(records: DataFrame) -> DataFrame:
    """records (columns record and size) with copy: 0, or a number of its own for each of several equal records.

    Equal records are counted before they are shuffled and are made anew from
    their count, block by block, so no task holds all copies of one.
    """
    own = F.xxhash64("record")
    repeated = stored(records.groupBy(own.alias("own")).count().filter("count > 1").select("own"), "repeated-records")
    n = repeated.count()
    if not n:
        return records.withColumn("copy", F.lit(0).cast("long"))
    marked, side = records.withColumn("own", own), small_side(repeated, n, 16)
    blocks = marked.join(side, "own", "left_semi").groupBy("record", "size").count().select(
        "record", "size", "count", F.explode(F.expr(f"sequence(0, (count - 1) div {COPIES})")).alias("block"))
    first = F.col("block") * COPIES
    copies = blocks.repartition("record", "block").select("record", "size", F.explode(
        F.sequence(first, F.least(first + COPIES, F.col("count")) - 1)).alias("copy"))
    return marked.join(side, "own", "left_anti").select("record", "size", F.lit(0).cast("long").alias("copy")).unionByName(copies)


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED,
                 text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write docs to folder, one sub-folder for each shard, and return the table read back.

    Its columns are shard, slot (a record's place in its shard, from 0), size and
    record, a struct of all columns of docs, so that no name of theirs can clash.
    Exact repeats of a row are kept and spread like different rows. The same rows
    and seed give the same buckets; the order within them also depends on the
    number of shuffle partitions. An empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    sized = sized.withColumn("size", record_size(f"record.`{text}`"))
    total = sized.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).first()
    n, buckets = total["n"], buckets_for(total["size"] or 0, bucket_bytes)

    sized = numbered_copies(sized).withColumn("bucket", bucket_of(F.struct("record", "copy"), buckets, seed))
    counts = sized.groupBy("bucket").count()
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))

    scattered = sized.repartition("bucket").sortWithinPartitions("bucket", F.xxhash64("record"))
    shuffled = (scattered.groupBy("bucket").agg(F.collect_list(F.struct("record", "size")).alias("rows"))
                .join(small_side(starts, buckets, 16), "bucket")
                .select("start", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("nth", "row")))
    place = F.col("start") + F.col("nth")
    shuffled = (shuffled.withColumn("place", place)
                .withColumn("shard", F.expr(f"cast(place * {shards} div {max(n, 1)} as int)"))
                .withColumn("slot", F.expr(f"place - (cast(shard as long) * {n} + {shards - 1}) div {shards}")))
    out = shuffled.select("shard", "slot", "row.size", "row.record")
    out.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder).select("shard", "slot", "size", "record")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, read back from 24 written shards of equal row counts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    written = write_shards(docs, fresh_folder(spark, "shards"))
    return written.select(
        "record.doc_id", "size", F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
