"""Quality rules whose cutoffs come from the data of each language and source.

A fixed cutoff that suits news text throws away code or tables. Here every measure of a text
(symbols per word, letters per word, repeated lines) is summarised by a mergeable quantile
sketch per language and source. The upper fence of a measure lies well outside the middle
half of its group, so a clean group loses nothing and a group with junk loses the junk. The
middle half is taken from the median and the lower quartile, which junk doesn't move until it is
half of the group. The fewer documents a group has, the more its fence leans on that of its
language, and this on that of the whole corpus, so a fence never rests on a few documents.

Everything runs as DataFrame functions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import WORD, broadcast_up_to, checkpointed, read_table, row_and, with_results

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each measure is a count per word; with it, the least distance of its fence from the middle half of a group.
MEASURES = {"n_symbols": 0.15, "word_chars": 4.0, "n_dup_lines": 0.05}
# A fence lies this many times the width of the middle half above it.
FENCE = 4.0
# The fence of a group of this many documents counts as much as that of the level above it.
EVEN_GROUP = 10
SKETCH_SIZE = 800
MAX_BROADCAST_GROUPS = 200_000


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules rest on to a table with columns `row` and `text`.

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines, lines with a word
    that equal an earlier line; n_repeat_words, words inside five-word windows that occur
    more than once in the text. A null or empty text has 0 of each.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))
    df = df.withColumns(
        {
            "words": F.regexp_extract_all(content, F.lit(f"({WORD})"), F.lit(1)),
            "word_chars": F.length(F.translate(content, WHITE_SPACE, "")).cast("long"),
            "n_symbols": (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long"),
            "lines": lines,
        }
    )
    window = F.transform(
        "words", lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WINDOW)])
    )
    df = df.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.slice(window, F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        }
    ).drop("words", "lines")
    # Most texts repeat no window and end here; the others sort theirs to find equal neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    df = df.withColumn("in_order", F.when(repeats, in_order)).drop("windows")
    repeated = F.filter(
        "in_order",
        lambda w, i: (F.get("in_order", i + 1)["hash"].eqNullSafe(w["hash"]))
        | (F.when(i > 0, F.get("in_order", i - 1)["hash"]).eqNullSafe(w["hash"])),
    )
    df = df.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["at"]))).drop("in_order")
    new_words = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(new_words, F.lit(0), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def group_fences(counted: DataFrame) -> DataFrame:
    """One row per language and source: the upper fence of every measure.

    `counted` has columns lang, source and the base counts. Documents without words tell
    nothing about a group and are left out; a group of only such documents gets the fences
    of its language.
    """
    sketches = counted.where(F.col("n_words") > 0).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(name) / F.col("n_words"), SKETCH_SIZE).alias(name) for name in MEASURES],
    )
    sketches = checkpointed(sketches)

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def fence(name: str, least: float) -> Column:
        def own(level: str) -> Column:
            low, median = (F.kll_sketch_get_quantile_double(F.col(f"{level}.{name}"), F.lit(q)) for q in (0.25, 0.5))
            return median + (median - low) + F.greatest(2 * FENCE * (median - low), F.lit(least))

        def blended(level: str, above: Column) -> Column:
            n = F.col(f"{level}.n").cast("double")
            weight = n * n / (n * n + EVEN_GROUP**2)
            return weight * own(level) + (1 - weight) * above

        return blended("own", blended("language", own("corpus"))).alias(name)

    whole = merged().select(F.struct("*").alias("corpus"))
    by_lang = merged("lang").select(F.col("lang").alias("of_lang"), F.struct("n", *MEASURES).alias("language"))
    return (
        sketches.select("lang", "source", F.struct("n", *MEASURES).alias("own"))
        .join(F.broadcast(by_lang), F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(whole))
        .select(
            "lang",
            "source",
            F.struct(*[fence(name, least) for name, least in MEASURES.items()]).alias("fence"),
        )
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Adds the base counts, `base_failed` and `kept` to documents with text, lang and source.

    `base_failed`: fewer than 10 words, or more than a fifth of the words in repeated
    windows. `kept`: the document passes that and lies within every fence of its language
    and source (null is a language or source of its own). Null and empty texts fail the
    base rule. Equal rows get equal verdicts, an empty table stays empty, and input columns
    of the added names are replaced.
    """
    packed = row_and(docs, text=F.col("text"), lang=F.col("lang").cast("string"), source=F.col("source").cast("string"))
    counted = checkpointed(text_counts(packed).drop("text"))
    fences = checkpointed(group_fences(counted)).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = counted.join(broadcast_up_to(fences, MAX_BROADCAST_GROUPS), same_group, "left")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.coalesce(F.col(name) <= F.col(f"fence.{name}") * F.col("n_words"), F.lit(True))
    judged = judged.withColumn("base_failed", base_failed).withColumn("kept", F.when(base_failed, False).otherwise(within))
    return with_results(judged, [*BASE_COUNTS, "base_failed", "kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and the verdict of the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", *BASE_COUNTS, "base_failed", "kept")
