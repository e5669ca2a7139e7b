"""Fill-in-the-middle examples: texts cut in three and put in another order, to train infilling.

A text falls into units (a word with the white space before it). Their number and a hash of the
row's id give two cuts. The units before and between the cuts become counted quantifiers of a
pattern made for the row, so that one match captures prefix, middle and suffix, and its
replacement writes them in their new order. All quantifiers are possessive: the match never goes
back, and takes one pass and constant stack however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.shared import documents, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: A word with the white space before it, or white space at the text's end.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
#: Order of the captured groups in each form.
LAYOUTS = {PSM: f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", SPM: f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]


def _between(text: str, opening: str, closing: str) -> Column:
    """Characters between two markers, each of which occurs once."""
    return (F.instr(text, F.lit(closing)) - F.instr(text, F.lit(opening)) - len(opening)).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange about ``percent`` of the texts, of these ``spm_percent`` with the suffix first.

    Returns one row per input row: ``id_col``, ``n`` (units), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``. A text that is null, empty
    or holds a marker stays plain, null as empty. Cuts depend on seed and id alone, so rows that
    repeat an id are drawn alike; a null id is drawn as an empty one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), *_draws(id_col, seed))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= percent)
    rows = rows.withColumn("form", F.when(plain, PLAIN).when(F.col("h4") % 100 < spm_percent, SPM).otherwise(PSM))
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    rows = rows.select("id", "text", "n", "form", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\z", F.col("a"), F.col("b") - F.col("a"))
    layout = F.when(F.col("form") == SPM, LAYOUTS[SPM]).otherwise(LAYOUTS[PSM])
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    prefix = F.when(F.col("form") == PSM, _between("output", PREFIX, SUFFIX)).when(F.col("form") == SPM, _between("output", PREFIX, MIDDLE))
    middle = F.when(F.col("form") != PLAIN, F.length("output") - F.instr("output", F.lit(MIDDLE)) - len(MIDDLE) + 1).cast("long")
    return rows.select("id", "n", "form", output.alias("output")).select(
        F.col("id").alias(id_col), "n", "form", prefix.alias("prefix_chars"), middle.alias("middle_chars"), "output")


def restored(output: str, form: str) -> Column:
    """The text that an output of the given form was made from."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\\z", "$2$3$1")
    return F.when(F.col(form) == PSM, psm).when(F.col(form) == SPM, spm).otherwise(F.col(output))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: their sizes, and digests of each output and of the text restored from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
