"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text gets four ratios from its word and line counts. For every language
and source the minimum covariance determinant estimate gives the centre and
spread of the three quarters of its texts that lie closest together; a text
far from that centre, by Mahalanobis distance, is rejected. Few texts tell little
about their source, so its estimate leans towards that of the whole language, the
more the fewer they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.annotate import annotate
from sessionflow.llm.staging import free_name, staged
from sessionflow.llm.text_statistics import STATISTICS, text_statistics
from sessionflow.sources.tables import load_table

#: The transformed statistics, and the least standard deviation assumed for each:
#: log of the mean word length, symbols, repeated lines and repeated words by word.
RATIOS = {
    "log({s}.word_chars / {s}.n_words)": 0.08,
    "sqrt({s}.n_symbols / {s}.n_words)": 0.06,
    "sqrt({s}.n_dup_lines / {s}.n_words)": 0.10,
    "{s}.n_repeat_words / {s}.n_words": 0.15,
}
SIZE = len(RATIOS)

#: A fit uses this share of a group's texts.
SHARE = 0.75

#: Mahalanobis distance beyond which a text is rejected.
CUTOFF = 6.0

#: The language's estimate counts as much as so many texts of a source.
PRIOR = 20

BASE_FAILED = "({s}.n_words < 50 or 100 * {s}.n_repeat_words > 50 * {s}.n_words)"


def measured(docs: DataFrame, keep: list[str], name: str = "statistics") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the word and line counts of its texts."""
    return annotate(docs, text_statistics, name, STATISTICS, keep)


def _distance() -> str:
    """Squared Mahalanobis distance of the ratios ``x`` from ``centre`` under ``precision``."""
    off = [f"(x[{i}] - centre[{i}])" for i in range(SIZE)]
    return " + ".join(f"precision[{i * SIZE + j}] * {off[i]} * {off[j]}" for i in range(SIZE) for j in range(SIZE))


def _widening(share: float) -> float:
    """How much larger a normal covariance is than that of its innermost ``share`` in four dimensions."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        half = (low + high) / 2
        low, high = (half, high) if 1 - exp(-half) * (1 + half) < share else (low, half)
    return share / (1 - exp(-low) * (1 + low + low * low / 2))


def _invert(moments: DataFrame, widening: float) -> DataFrame:
    """Centre, precision matrix and log determinant from each group's means and mean products."""
    least = np.diag(np.square(list(RATIOS.values())))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            mean = np.array(frame["mean"].tolist()).reshape(-1, SIZE)
            product = np.array(frame["product"].tolist()).reshape(-1, SIZE, SIZE)
            cov = (product - mean[:, :, None] * mean[:, None, :]) * widening + least
            precision = np.linalg.inv(cov).reshape(-1, SIZE * SIZE)
            yield frame[["lang", "source"]].assign(centre=list(mean), precision=list(precision), log_det=np.linalg.slogdet(cov)[1])

    return moments.mapInPandas(invert, "lang string, source string, centre array<double>, precision array<double>, log_det double")


def _moments(rows: DataFrame) -> DataFrame:
    mean = F.array(*[F.avg(F.col("x")[i]) for i in range(SIZE)])
    product = F.array(*[F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(SIZE) for j in range(SIZE)])
    return rows.groupBy("lang", "source").agg(mean.alias("mean"), product.alias("product"))


def _same_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on language and source, where null equals null."""
    right = right.withColumnsRenamed({"lang": "lang_", "source": "source_"})
    return left.join(right, F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")), "left").drop("lang_", "source_")


def fit(rows: DataFrame, share: float = SHARE) -> DataFrame:
    """Minimum covariance determinant estimates of the ratios ``x`` per ``lang`` and ``source``.

    Starts from the medians and repeats concentration steps over all rows:
    measure distances, keep the nearest ``share`` of each group, estimate anew.
    No step can raise a determinant, and the search ends when none falls.
    """
    middle = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(SIZE)])
    square = F.transform(F.sequence(F.lit(0), F.lit(SIZE * SIZE - 1)), lambda k: F.get("mean", (k / SIZE).cast("int")) * F.get("mean", k % SIZE))
    current = staged(_invert(rows.groupBy("lang", "source").agg(middle.alias("mean")).withColumn("product", square), 1.0), "estimates")
    total = None
    while True:
        far = _same_group(rows, current).withColumn("far", F.expr(_distance()))
        limit = far.groupBy("lang", "source").agg(F.percentile_approx("far", share, 1000).alias("limit"))
        near = _same_group(far.select("lang", "source", "x", "far"), limit).where("far <= limit")
        current = staged(_invert(_moments(near), _widening(share)), "estimates")
        before, total = total, current.agg(F.sum("log_det")).first()[0]
        if total is None or before is not None and total > before - 1e-3:
            return current


def _lean(groups: DataFrame, prior: float) -> DataFrame:
    """Estimates of sources, with ``n`` texts each, moved towards their language's (``centre_``, ``precision_``)."""

    def lean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = (frame["n"] / (frame["n"] + prior)).to_numpy()[:, None]
            centre, centre_ = (np.array(frame[c].tolist()).reshape(-1, SIZE) for c in ("centre", "centre_"))
            cov, cov_ = (np.linalg.inv(np.array(frame[c].tolist()).reshape(-1, SIZE, SIZE)) for c in ("precision", "precision_"))
            precision = np.linalg.inv(own[:, :, None] * cov + (1 - own[:, :, None]) * cov_).reshape(-1, SIZE * SIZE)
            yield frame[["lang", "source"]].assign(centre=list(own * centre + (1 - own) * centre_), precision=list(precision))

    return groups.mapInPandas(lean, "lang string, source string, centre array<double>, precision array<double>")


def quality_estimates(rows: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Estimates for each language and source of the staged ``lang, source, statistics``."""
    x = F.array(*[F.expr(r.format(s="statistics")) for r in RATIOS])
    usable = staged(rows.where("not " + BASE_FAILED.format(s="statistics")).select("lang", "source", x.alias("x")), "ratios")
    whole = fit(usable.withColumn("source", F.lit(None).cast("string")))
    whole = whole.select(F.col("lang").alias("lang_"), F.col("centre").alias("centre_"), F.col("precision").alias("precision_"))
    groups = _same_group(fit(usable), usable.groupBy("lang", "source").agg(F.count("*").alias("n")))
    return staged(_lean(groups.join(whole, F.col("lang").eqNullSafe(F.col("lang_"))), prior), "estimates")


def judge(rows: DataFrame, estimates: DataFrame, name: str = "statistics", cutoff: float = CUTOFF) -> DataFrame:
    """``rows`` with their struct ``name`` widened by ``base_failed`` and ``kept``."""
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    keyed = rows.select(row.alias("row"), F.col("lang"), F.col("source"))
    s = f"row.`{name}`"
    failed = F.expr(BASE_FAILED.format(s=s))
    x = F.when(~failed, F.array(*[F.expr(r.format(s=s)) for r in RATIOS]))
    found = _same_group(keyed, estimates).withColumn("x", x).withColumn("failed", failed)
    kept = ~F.col("failed") & (F.expr(_distance()) <= cutoff * cutoff)
    verdict = F.col(s).withField("base_failed", F.col("failed")).withField("kept", kept)
    return found.select(*[verdict.alias(c) if c == name else F.col(f"row.`{c}`") for c in rows.columns])


def quality_filter(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any others) that pass the quality rules.

    Rejected are texts of fewer than 50 words (null: none), texts of which more
    than half the words repeat in three-word windows, and outliers among the
    texts of their language and source. Null is a language or source like any
    other. Equal rows share one verdict; an empty table gives an empty one.
    """
    estimates = quality_estimates(staged(measured(docs, ["lang", "source"]), "statistics"))
    name = free_name(docs, "statistics")
    return judge(measured(docs, docs.columns, name), estimates, name).where(f"`{name}`.kept").select(*[f"`{c}`" for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of the documents table."""
    rows = staged(measured(load_table(spark, data_dir, "documents"), ["doc_id", "lang", "source"]), "statistics")
    return judge(rows, quality_estimates(rows)).select("doc_id", "statistics.*")
