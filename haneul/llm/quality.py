"""Quality rules for documents: fixed limits first, then outliers among documents of one language and source.

Typical documents of a group are described by the minimum covariance determinant: the half of the
group whose statistics have the smallest spread. A document too far from it, by Mahalanobis distance,
is rejected. All of it is Spark expressions; matrices are columns of their lower triangle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haneul.operators.joins import broadcast_if_small
from haneul.session import checkpoint_dir

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
POSITION_BITS = 26  # for texts of up to 67 million words
# The statistics compared, each with the least standard deviation that counts as spread.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + 100 * n_symbols / n_words)": 0.3,
    "ln(1 + 10 * n_dup_lines / n_lines)": 0.5,
    "ln(1 + 10 * n_repeat_words / n_words)": 0.4,
}
N = len(FEATURES)
GROUP = ["lang_pool", "source_pool"]
# Chi-squared with 4 degrees of freedom exceeds this once in a million, and the covariance of the
# central half of normal data is this much too small.
CUTOFF, HALF_TO_FULL = 33.4, 2.11
SMALLEST_GROUP = 40
LEAST_GAIN = 1e-3


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words of every whole text.

    Words are runs of characters other than ASCII white space, lines hold at least one word. A line is
    a duplicate if an earlier one equals it. Repeated words lie in a run of three that the text has
    elsewhere too. Null and empty texts have none of these.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        F.split(F.btrim(text, F.lit(WHITE)), "[ \\t\\n\\x0B\\f\\r]+").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))

    # Runs of three words as hash and position in one number, sorted, so that equal runs are neighbours.
    position = (1 << POSITION_BITS) - 1

    def both(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    n_runs = F.greatest(F.size("words") - 2, F.lit(0))
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).withColumn("runs", F.sort_array(F.transform(
        F.zip_with(F.zip_with(F.slice("hashes", F.lit(1), n_runs), F.slice("hashes", F.lit(2), n_runs), both), F.slice("hashes", F.lit(3), n_runs), both),
        lambda key, i: F.shiftleft(key, POSITION_BITS).bitwiseOR(i.cast("long")))))

    def start(run: Column) -> Column:
        return run.bitwiseAND(position).cast("int")

    def same_words(pair: Column) -> Column:
        i, j = start(pair[0]), start(pair[1])
        return (F.get("words", i) == F.get("words", j)) & (F.get("words", i + 1) == F.get("words", j + 1)) & (F.get("words", i + 2) == F.get("words", j + 2))

    neighbours = F.zip_with("runs", F.slice("runs", F.lit(2), F.greatest(F.size("runs"), F.lit(1))),
                            lambda a, b: F.when(a.bitwiseXOR(b).between(0, position), F.array(a, b)))
    pairs = F.transform(F.filter(F.array_compact(neighbours), same_words), lambda pair: F.transform(pair, start))
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, at: F.struct(
        (done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n"), (at + 3).alias("end")))["n"]
    n_words = F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words"))
    return rows.select(
        "doc_id", "lang", "source", n_words.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"))


def _triangle() -> list[tuple[int, int]]:
    return [(i, j) for i in range(N) for j in range(i + 1)]


def _with_root(stats: DataFrame) -> DataFrame:
    """Replaces the covariance columns c_ij by its Cholesky root r_ij and the logarithm of its determinant."""
    for i, j in _triangle():
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"r_{i}_{k}") * F.col(f"r_{j}_{k}") for k in range(j)), F.lit(0.0))
        stats = stats.withColumn(f"r_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"r_{j}_{j}"))
    size = sum((2 * F.log(f"r_{i}_{i}") for i in range(N)), F.lit(0.0))
    return stats.select(*GROUP, *(f"m_{i}" for i in range(N)), *(f"r_{i}_{j}" for i, j in _triangle()), size.alias("log_det"))


def _measured(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds each row's squared Mahalanobis distance from its group's centre."""
    joined = rows.join(broadcast_if_small(stats), GROUP)
    for i in range(N):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"r_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"r_{i}_{i}"))
    return joined.withColumn("distance", sum((F.col(f"z_{i}") ** 2 for i in range(N)), F.lit(0.0))).select(*rows.columns, "distance")


def _spread(rows: DataFrame, factor: float) -> DataFrame:
    """Centre and covariance of each group, never below the least spread that counts."""
    floors = list(FEATURES.values())
    return _with_root(rows.groupBy(*GROUP).agg(
        *(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(N)),
        *((factor * F.covar_pop(f"x_{i}", f"x_{j}") + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in _triangle())))


def typical_documents(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group of ``rows`` (GROUP, x_0, x_1, ...).

    Starts from the half of each group closest to its medians and moves to the half closest to the
    last estimate for as long as that makes a group's determinant smaller.
    """
    medians = broadcast_if_small(rows.groupBy(*GROUP).agg(*(F.percentile_approx(f"x_{i}", 0.5, 10_000).alias(f"m_{i}") for i in range(N))))
    scale = list(FEATURES.values())
    near = rows.join(medians, GROUP).withColumn(
        "distance", sum((((F.col(f"x_{i}") - F.col(f"m_{i}")) / scale[i]) ** 2 for i in range(N)), F.lit(0.0))).select(*rows.columns, "distance")
    best = None
    while True:
        halves = broadcast_if_small(near.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, 10_000).alias("half")))
        new = _spread(near.join(halves, GROUP).where("distance <= half"), HALF_TO_FULL).checkpoint()
        if best is None:
            best = new
        else:
            old = best.select(*GROUP, F.struct(*best.columns).alias("old"))
            both = new.select(*GROUP, F.struct(*new.columns).alias("new")).join(old, GROUP).withColumn("gained", F.col("new.log_det") < F.col("old.log_det") - LEAST_GAIN)
            both = both.checkpoint()
            if both.where("gained").isEmpty():
                return best
            best = both.select(F.when(F.col("gained"), F.col("new")).otherwise(F.col("old")).alias("s")).select("s.*").checkpoint()
        near = _measured(rows, best)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The text statistics of every row with base_failed, distance and kept.

    The base limits reject texts of under 50 words and those with over half their words repeated. The
    others are measured against their language and source; sources with few documents of a language
    are pooled. Null languages and sources are groups of their own. Each row is judged by its own text,
    also where its doc_id is null or repeated. Repeated lines or words alone do not reach the cutoff;
    they add to what else is unusual about a text.
    """
    checkpoint_dir(docs.sparkSession)
    rows = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).checkpoint()
    passed = rows.where(~F.col("base_failed")).withColumn("lang_pool", F.coalesce("lang", F.lit(""))).withColumn("source_pool", F.coalesce("source", F.lit("")))
    large = passed.groupBy(*GROUP).count().where(F.col("count") >= SMALLEST_GROUP).select(*GROUP, F.lit(True).alias("large"))
    measured = (passed.join(broadcast_if_small(large), GROUP, "left").withColumn("source_pool", F.when(F.col("large"), F.col("source_pool")).otherwise("(few)"))
                .select(*rows.columns, *GROUP, *(F.expr(x).alias(f"x_{i}") for i, x in enumerate(FEATURES))).checkpoint())
    typical = typical_documents(measured.select(*GROUP, *(f"x_{i}" for i in range(N))))
    judged = _measured(measured, typical).select(*rows.columns, "distance", (F.col("distance") <= CUTOFF).alias("kept"))
    failed = rows.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(failed)
