"""Quality rules: fixed limits, then robust multivariate outliers.

Counts over each text give a short vector of transformed statistics. For every
language and source the minimum covariance determinant describes the bulk of
the vectors: starting from the rows nearest the medians, mean and covariance are
taken over the closest three quarters, distances are measured anew, and so on
until the subset settles. Texts whose Mahalanobis distance from that bulk is too
large are rejected. The outliers themselves never shape the estimate.

Everything is column expressions and aggregations. A language or source of any
size is a few sums per task before anything is shuffled.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Transformed statistics, each with the least spread it is given, so that a
#: statistic that is nearly constant in a group does not reject on a trifle.
STATISTICS = {"word_length": 0.08, "symbols": 0.25, "repeated_lines": 0.15, "repeated_words": 0.15, "capitals": 0.15}


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of ``WINDOW`` words that occur again in the text."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(
        F.expr("cast(array() as array<int>)")
    )
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    runs = let(F.struct(hashed.alias("h"), starts.alias("at")), lambda v: F.transform(v["at"], lambda i: F.xxhash64(F.slice(v["h"], i, WINDOW))))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        again = let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: F.coalesce(F.get(p, i - 1)["run"] == x["run"], F.lit(False))
                | F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False)),
            ),
        )
        return let(
            F.array_sort(F.transform(again, lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)))),
                F.lit(0).cast("bigint"),
                lambda total, n: total + n,
            ),
        )

    return let(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0).cast("bigint"))
    )


def text_counts(docs: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts that the limits and statistics use."""
    table = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text"))
    table = table.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    table = table.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return table.select(
        *keep,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )


def _statistics() -> dict[str, Column]:
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.log1p(F.lit(100.0) * F.col("n_symbols") / chars),
        "repeated_lines": F.asin(F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))),
        "repeated_words": F.asin(F.sqrt(F.col("n_repeat_words") / words)),
        "capitals": F.asin(F.sqrt(F.least(F.col("n_capitals") / chars, F.lit(1.0)))),
    }


def _factorised(groups: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance, column by column."""
    names = list(STATISTICS)
    for j, column in enumerate(names):
        for i, row in enumerate(names[j:], j):
            rest = F.col(f"cov_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            if i == j:
                # The added spread keeps this positive but for rounding.
                groups = groups.withColumn(f"l_{i}_{i}", F.sqrt(F.greatest(rest, F.lit(STATISTICS[column] ** 2 / 4))))
            else:
                groups = groups.withColumn(f"l_{i}_{j}", rest / F.col(f"l_{j}_{j}"))
    return groups


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``distance``: squared Mahalanobis distance of each row from its group's bulk."""
    names = list(STATISTICS)
    measured = rows.join(groups, "group", "left")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        measured = measured.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"y_{i}") ** 2 for i in range(len(names))), F.lit(0.0))
    return measured.select(*rows.columns, total.alias("distance"))


def bulk_estimates(rows: DataFrame, share: float = 0.75, steps: int = 4) -> DataFrame:
    """Mean and factorised covariance of each ``group``'s closest ``share`` of rows."""
    names = list(STATISTICS)
    quartiles = rows.groupBy("group").agg(
        *[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, n in enumerate(names)]
    )
    apart = sum(
        (
            ((F.col(n) - F.col(f"q_{i}")[1]) / (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0] + STATISTICS[n])) ** 2
            for i, n in enumerate(names)
        ),
        F.lit(0.0),
    )
    measured = rows.join(quartiles, "group").select(*rows.columns, apart.alias("distance"))
    for _ in range(steps):
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        closest = measured.join(limits, "group").filter(F.col("distance") <= F.col("limit"))
        sums = closest.groupBy("group").agg(
            *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
            *[
                (F.covar_pop(names[i], names[j]) + (STATISTICS[names[i]] ** 2 if i == j else 0.0)).alias(f"cov_{i}_{j}")
                for i, j in combinations_with_replacement(range(len(names)), 2)
            ],
        )
        # One row per group; stored, so that steps do not pile up in one plan.
        groups = materialize(_factorised(sums))
        measured = _distances(rows, groups)
    return groups


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_words: int = 20,
    most_repeated_percent: int = 30,
    least_group: int = 100,
    farthest: float = 60.0,
) -> DataFrame:
    """Judge every row of ``docs``.

    Returns the id, the counts, ``base_failed`` (too few words, or too many in
    repeated runs), ``distance`` (squared, from the bulk of its group) and ``kept``.
    Languages and sources with under ``least_group`` rows are judged together by
    language, and what is still too small all together. NULL texts have no words
    and fail; a NULL language or source is a group of its own; repeated rows
    are each judged; other columns are left out.
    """
    plain = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
    )
    counts = materialize(text_counts(plain, F.col("text"), ["id", "lang", "source"]))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    counts = counts.withColumns({"base_failed": failed, **_statistics()})
    passed = counts.filter(~F.col("base_failed"))
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    own = F.to_json(F.array("lang", "source"))
    by_lang = sizes.withColumn("group", F.when(F.col("n") >= least_group, own).otherwise(F.to_json(F.array("lang"))))
    pooled = by_lang.groupBy("group").agg(F.sum("n").alias("pooled"))
    named = by_lang.join(pooled, "group").select(
        "lang", "source", F.when(F.col("pooled") >= least_group, F.col("group")).otherwise("").alias("group")
    )
    grouped = counts.join(materialize(named), ["lang", "source"], "left")
    groups = bulk_estimates(grouped.filter(~F.col("base_failed")).select("group", *STATISTICS))
    judged = _distances(grouped, groups)
    return judged.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)).alias("kept"),
        "distance",
    )
