"""Rearrange documents for fill-in-the-middle training.

A text is a row of units: runs of the letters A-Z, and single other characters.
Two drawn cut points part it into prefix, middle and suffix. One match of a
pattern built for the row, which counts units with possessive quantifiers,
captures all three and puts them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Shares of texts, in percent: those rearranged, and those of them with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

#: What each form puts where; groups 1 to 3 are prefix, middle and suffix.
LAYOUTS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _drawn(seed: int, key: str, number: int) -> Column:
    """The number-th draw of a row, from 0 up to 2**32, which only seed and key decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _counted(units: Column) -> Column:
    """A group of exactly so many units. It never gives back a part, so matching takes no stack."""
    return F.concat(F.lit(f"((?:{UNIT.replace('+', '++')}){{"), units, F.lit("}+)"))


def _chars_after(output: Column, marker: str) -> Column:
    """The place after a marker, in characters from 0."""
    return F.locate(marker, output) - 1 + len(marker)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    psm = f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z"
    spm = f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z"
    return (F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_units, form, prefix_chars, middle_chars and output of every row.

    The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain.
    Plain texts stay as they are and have no lengths: empty ones, those that hold a
    marker, and one in ten of the others. A null text is empty. Draws depend on the
    seed and the key alone, so rows that repeat a key are cut by the same draws, and
    a null key counts as an empty one. Other columns of docs are left out. An
    empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    drawn = rows.select("key", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"),
                        *[_drawn(seed, "key", i).alias(f"h{i}") for i in range(1, 5)])
    places = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    cut = drawn.select(
        "key", "text", "n", F.least(*places).alias("a"), F.greatest(*places).alias("b"),
        F.when((F.col("n") == 0) | marked | (F.col("h3") % 100 >= REARRANGED), "plain")
        .when(F.col("h4") % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"))
    pattern = F.concat(F.lit("(?s)\\A"), _counted(F.col("a")), _counted(F.col("b") - F.col("a")), F.lit("(.*)\\z"))
    layout = F.when(F.col("form") == "psm", LAYOUTS["psm"]).otherwise(LAYOUTS["spm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    made = cut.select("key", "n", "form", output.alias("output"))
    out, moved = F.col("output"), F.col("form") != "plain"
    next_marker = F.when(F.col("form") == "psm", F.locate(SUFFIX, out)).otherwise(F.locate(MIDDLE, out))
    return made.select(
        F.col("key").alias(key), F.col("n").alias("n_units"), "form",
        F.when(moved, next_marker - 1 - _chars_after(out, PREFIX)).cast("long").alias("prefix_chars"),
        F.when(moved, F.char_length(out) - _chars_after(out, MIDDLE)).cast("long").alias("middle_chars"), "output")


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut, with digests of the rearranged text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
