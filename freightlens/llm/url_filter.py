"""Allow or block page addresses: by rules where one fits, by a trained model elsewhere.

The model is a set of gradient-boosted trees on features of the address alone:
lengths, depth, share of digits, entropy, number of parameters, and how often
addresses of the same suffix are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root

#: At most about so many labelled addresses train the model.
TRAINING_ROWS = 20_000
#: A table of up to so many suffixes is sent to every task.
SENT_SUFFIXES = 100_000
#: Addresses of a suffix that weigh as much as the share over all suffixes.
SUFFIX_PRIOR = 20

FEATURES = ["n_chars", "host_chars", "path_chars", "n_labels", "depth", "digit_share",
            "entropy", "n_parameters", "n_marks", "suffix_blocked"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return (((host == self.host) | host.endswith("." + self.host))
                & path.startswith(self.path))


def parse_rules(text: str) -> list[Rule]:
    """Rules from lines such as ``block example.org/es/``."""
    rules = []
    for line in filter(str.strip, text.splitlines()):
        verdict, place = line.split()
        host, _, path = place.partition("/")
        rules.append(Rule(verdict, host, "/" + path))
    return rules


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (in lower case) and ``path``; both empty without ``://`` or address."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})


def _with_features(pages: DataFrame, url: str) -> DataFrame:
    """Add the features that need the address alone, and ``suffix``."""
    address = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(address), F.lit(1))

    def count(pattern: str) -> Column:
        return F.regexp_count(address, F.lit(pattern)).cast("double")

    def share_times_log(letter: Column) -> Column:
        p = (F.length(address) - F.length(F.replace(address, letter, F.lit("")))) / length
        return -p * F.log2(p)

    letters = F.array_distinct(F.filter(F.split(address, ""), lambda c: c != ""))
    return pages.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "n_chars": F.length(address).cast("double"),
        "host_chars": F.length("host").cast("double"),
        "path_chars": F.length("path").cast("double"),
        "n_labels": F.size(F.split("host", r"\.")).cast("double"),
        "depth": F.regexp_count("path", F.lit("/+[^/]")).cast("double"),
        "digit_share": count("[0-9]") / length,
        "entropy": F.aggregate(letters, F.lit(0.0), lambda s, c: s + share_times_log(c)),
        "n_parameters": count("[?&][^=&#]+="),
        "n_marks": count("[-_%~@]"),
    })


def classify_urls(pages: DataFrame, rules: list[Rule], url: str = "url",
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    The longest rule that fits gives the verdict; where none does, ``rule``
    is null and the trees decide. They learn from the addresses that the rules
    label: from an even sample of about ``training_rows`` where there are more. How often a suffix is
    blocked is counted over all of them. If
    the labelled addresses all have one verdict, the others get the same; without
    any, they are allowed. A null address, or one without ``://``, has an empty host
    and path and is judged by the model as well. Repeated rows stay. Other
    columns stay too, except that those named like the added ones are replaced.
    """
    kept = [F.col(f"page.{c}") for c in pages.columns
            if c.lower() not in ("host", "path", "rule", "verdict")]
    pages = with_host_and_path(
        pages.select(F.struct(*pages.columns).alias("page"), F.col(url).alias("address")), "address")
    rule = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.text))
                        for r in sorted(rules, key=lambda r: -len(r.text))], F.lit(None).cast("string"))
    blocking = [r.text for r in rules if r.verdict == "block"]
    pages = _with_features(pages.withColumn("rule", rule), "address")

    labelled = (pages.where("rule is not null")
                .withColumn("label", F.col("rule").isin(blocking).cast("double")))
    checkpoint_root(pages.sparkSession)
    counts = labelled.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).checkpoint()
    n, blocked, n_suffixes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0)),
                                        F.count("*")).first()
    if blocked in (0, n):
        judged = pages.withColumn("prediction", F.lit(float(n > 0 and blocked == n)))
    else:
        steps = 1 << 30
        share = min(steps, steps * training_rows // n)
        sample = labelled.where(F.pmod(F.xxhash64("address", "page"), F.lit(steps)) < share)
        overall = blocked / n
        suffixes = counts.select("suffix", (
            (F.col("blocked") + SUFFIX_PRIOR * overall) / (F.col("n") + SUFFIX_PRIOR)).alias("suffix_blocked"))
        if n_suffixes <= SENT_SUFFIXES:
            suffixes = F.broadcast(suffixes)
        judged = _trained(sample.drop("page"), suffixes, overall).transform(pages)
    verdict = F.when(F.col("rule").isin(blocking), "block").when(
        F.col("rule").isNotNull() | (F.col("prediction") == 0), "allow").otherwise("block")
    return judged.select(*kept, "host", "path", "rule", verdict.alias("verdict"))


class _UrlModel:
    """The trees, and the share of blocked addresses by suffix."""

    def __init__(self, suffixes: DataFrame, overall: float, trees: PipelineModel):
        self.suffixes, self.overall, self.trees = suffixes, overall, trees

    def transform(self, pages: DataFrame) -> DataFrame:
        known = pages.join(self.suffixes, "suffix", "left")
        return self.trees.transform(known.fillna(self.overall, ["suffix_blocked"]))


def _trained(sample: DataFrame, suffixes: DataFrame, overall: float) -> _UrlModel:
    sample = sample.select("suffix", "label", *FEATURES[:-1]).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(sample.join(suffixes, "suffix"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7, labelCol="label").fit(rows)
    return _UrlModel(suffixes, overall, PipelineModel([assembler, trees]))
