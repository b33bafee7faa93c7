"""Quality rules for texts: fixed limits, and outliers among texts of the same kind.

The statistics of texts of one language and source form a cloud. Its centre and
spread are estimated by the minimum covariance determinant: from the most
compact half of the texts, so that junk can't shift them. Texts whose
statistics lie too far from the centre, by the Mahalanobis distance, are
rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root

SPACES = r"[ \t-\r]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Percent of words in repeated three-word windows.
MAX_REPEATED = 50

#: So many texts are enough for an estimate, whatever the size of the whole input.
GROUP_ROWS = 50
#: A table of up to so many groups is sent to every task. The texts are joined to a larger one in
#: so many parts for each group, so that a large group isn't left to one task.
SENT_GROUPS = 100_000
PARTS = 32
#: Rounds of re-estimating from the half of the texts that is closest to the last estimate.
ROUNDS = 3
#: What the chi-square distribution of 4 degrees of freedom exceeds once in a million, and its median.
FARTHEST = 33.38
MEDIAN = 3.357


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window that the text has twice or more."""
    def of(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(order: Column) -> Column:
            again = F.filter(order, lambda w, i: (w["h"] == F.get(order, i - 1)["h"])
                             | (w["h"] == F.get(order, i + 1)["h"]))
            return F.size(F.array_distinct(F.flatten(F.transform(
                again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                      _let(numbered, covered)).otherwise(0)

    # 64-bit hashes stand for the windows: equal ones of different words are practically excluded
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(windows, of)


def text_statistics(text: Column) -> Column:
    """Counts of a whole text as a struct of longs; all 0 for null.

    Words are runs of characters other than space and U+0009 to U+000D; only lines with a word count.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.regexp_replace(text, rf"\A{SPACES}+|{SPACES}+\z", "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACES}+"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))

    def count(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])

    return _let(words, count)


#: Transformed statistics, and the least spread that each is taken to have: a group whose texts
#: all lack symbols would else reject a text for its first one. Where no text repeats words, one is rejected
#: with 48 percent of them repeated, and where none repeats lines, with 85 percent of them.
FEATURES: dict[str, tuple[Callable[[Column], Column], float]] = {
    "word_length": (lambda s: F.log(s["word_chars"] / s["n_words"]), 0.06),
    "symbols": (lambda s: F.sqrt(s["n_symbols"] / s["word_chars"]), 0.04),
    "repeats": (lambda s: F.sqrt(s["n_repeat_words"] / s["n_words"]), 0.12),
    "repeated_lines": (lambda s: F.sqrt(s["n_dup_lines"] / s["n_lines"]), 0.16),
}
_SIZE = range(len(FEATURES))
_PAIRS = [(i, j) for i in _SIZE for j in range(i + 1)]


def _squared_distance() -> Column:
    """From a row's ``x`` to its group's centre ``m``, through the factor ``f`` of the covariance."""
    solved: list[Column] = []
    for i in _SIZE:
        left = F.col(f"x{i}") - F.col(f"m{i}")
        for j, y in enumerate(solved):
            left = left - F.col(f"f{i}{j}") * y
        solved.append(left / F.col(f"f{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _factored(clouds: DataFrame) -> DataFrame:
    """Replace the covariances ``c`` by their Cholesky factor ``f``, after adding the least spread."""
    f: dict[tuple[int, int], Column] = {}
    floors = [least for _, least in FEATURES.values()]
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}") + (floors[i] ** 2 if i == j else 0)
        for k in range(j):
            rest = rest - f[i, k] * f[j, k]
        # the least spread keeps this positive but for rounding
        f[i, j] = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 2))) if i == j else rest / f[j, j]
    return clouds.select("group", *[F.col(f"m{i}") for i in _SIZE],
                         *[f[i, j].alias(f"f{i}{j}") for i, j in _PAIRS])


def _with_group(rows: DataFrame, groups: DataFrame, n_groups: int, how: str = "inner") -> DataFrame:
    """Join what ``groups`` has for each row's ``group``. Rows have a ``part`` from 0 to ``PARTS`` - 1."""
    if n_groups <= SENT_GROUPS:
        return rows.join(F.broadcast(groups), "group", how)
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<long>"))
    return rows.join(groups.withColumn("part", parts), ["group", "part"], how)


def estimate_clouds(points: DataFrame, n_groups: int) -> DataFrame:
    """Centre and spread of each ``group`` of points by the minimum covariance determinant.

    Starts from quartiles and re-estimates from the closest half of the points ``ROUNDS``
    times; each round makes the determinant smaller. The rows of a group are never brought
    together: each round adds up sums. ``points`` are read several times.
    """
    quartiles = points.groupBy("group").agg(
        *[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _SIZE])
    clouds = _factored(quartiles.select(
        "group", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in _SIZE],
        *[(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0))
          .alias(f"c{i}{j}") for i, j in _PAIRS])).checkpoint()
    middle = F.percentile_approx("d", 0.5, 1000).alias("middle")
    for _ in range(ROUNDS):
        measured = _with_group(points, clouds, n_groups).withColumn("d", _squared_distance())
        half = measured.groupBy("group").agg(middle)
        closest = _with_group(measured, half, n_groups).where("d <= middle")
        clouds = _factored(closest.groupBy("group").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in _SIZE],
            *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in _PAIRS])).checkpoint()
    # The closest half is narrower than the whole. Its median distance tells by how much.
    half = (_with_group(points, clouds, n_groups).withColumn("d", _squared_distance())
            .groupBy("group").agg(middle))
    return clouds.join(half, "group").withColumn(
        "scale", F.greatest(F.col("middle") / MEDIAN, F.lit(1.0))).drop("middle").checkpoint()


def with_verdicts(counted: DataFrame, statistics: str = "statistics", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have :func:`text_statistics`.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED`` percent of them in repeated windows. Of the others, those are kept
    whose squared distance from their group's centre is at most ``FARTHEST``. The group is
    the texts of the same language and source, or all of the language if the source has fewer than
    ``GROUP_ROWS``. Where the language has fewer as well, the base rules alone decide. A null
    language or source is one of its own. Repeated rows count and are judged
    alike. All rows and other columns stay; columns named like the added ones are replaced.
    The input is written to the checkpoint folder once, so leave out what isn't needed.
    """
    checkpoint_root(counted.sparkSession)
    s = F.struct(*[F.col(statistics)[c].alias(c) for c in
                   ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_dup_lines", "n_lines")])
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED * s["n_words"])
    language, kind = [F.to_json(F.array(*[F.col(c).cast("string") for c in names]))
                      for names in ([lang], [lang, source])]
    rows = counted.select(
        F.struct(*counted.columns).alias("row"), failed.alias("failed"),
        language.alias("language"), kind.alias("kind"),
        (F.monotonically_increasing_id() % PARTS).alias("part"),
        *[F.when(~failed, feature(s)).alias(f"x{i}")
          for i, (feature, _) in enumerate(FEATURES.values())]).checkpoint()

    points = rows.where(~F.col("failed")).drop("row", "failed")
    sizes = points.groupBy("language", "kind").agg(F.count("*").alias("n")).checkpoint()
    own = sizes.where(F.col("n") >= GROUP_ROWS).select(F.col("kind").alias("group"))
    whole = (sizes.groupBy("language").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
             .where((F.col("n") >= GROUP_ROWS) & (F.col("least") < GROUP_ROWS))
             .select(F.col("language").alias("group")))
    groups = own.union(whole)
    n_groups = groups.count()
    members = points.withColumn("group", F.explode(F.array("kind", "language"))).drop("kind", "language")
    clouds = estimate_clouds(_with_group(members, groups, n_groups).checkpoint(), n_groups)

    kept = ~F.col("failed") & F.coalesce(_squared_distance() / F.col("scale") <= FARTHEST, F.lit(True))
    columns = [c for c in counted.columns if c.lower() not in ("base_failed", "kept")]
    grouped = (_with_group(rows.withColumn("group", F.col("kind")), own.withColumn("own", F.lit(True)),
                           n_groups, "left")
               .withColumn("group", F.when(F.col("own"), F.col("kind")).otherwise(F.col("language"))))
    return (_with_group(grouped, clouds, n_groups, "left")
            .select(*[F.col("row")[c].alias(c) for c in columns],
                    F.col("failed").alias("base_failed"), kept.alias("kept")))
