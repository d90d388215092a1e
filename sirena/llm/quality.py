"""Text quality from a document's own features and from the site that it comes from.

Labelled documents give each feature's value a log likelihood ratio; together
they are a document's evidence.  A site's quality is the mean probability of its
documents, shrunk towards the mean of all by an empirical Bayes prior; a section's is
shrunk towards its site's.  The document's score joins its evidence with the
odds of its section.  Everything is grouped aggregation in Spark.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirena.llm.storage import stage


def features(text: Column) -> dict[str, Column]:
    """Features of a text, each a whole number from 0 to 10."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    length, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))

    def share(count: Column, of: Column) -> Column:
        """Finer for small shares: steps of the square root."""
        return F.floor(F.sqrt(count / of) * 10).cast("int")

    return {
        "signs": share(F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")), length),
        "capitals": share(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), length),
        "distinct_words": F.floor(F.size(F.array_distinct(words)) / n * 10).cast("int"),
        "words": F.least(F.floor(F.log2(n.cast("double")) / 2), F.lit(10)).cast("int"),
        "word_length": F.least(F.floor(length / n), F.lit(10)).cast("int"),
    }


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(children: DataFrame, name: str) -> DataFrame:
    """Posterior mean of each group with sums ``n`` and ``total`` around its ``prior``.

    The prior's weight, in documents, follows from how much groups differ beyond
    chance (method of moments); it lies between 1 and 1,000.
    """
    p = F.col("total") / F.col("n")
    spread = children.agg(
        F.avg(F.col("prior") * (1 - F.col("prior")) / F.col("n")).alias("chance"),
        F.avg((p - F.col("prior")) ** 2).alias("all"),
        F.avg(F.col("prior") * (1 - F.col("prior"))).alias("one"),
    ).first()
    beyond = max((spread["all"] or 0) - (spread["chance"] or 0), 1e-9)
    weight = min(1000.0, max(1.0, (spread["one"] or 0) / beyond))
    return children.withColumn(name, (F.col("total") + weight * F.col("prior")) / (F.col("n") + weight))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    section_column: str = "lang",
    label_column: str = "quality",
    temper: float = 0.7,
) -> DataFrame:
    """One row per row of ``docs``: its id column, ``evidence`` (log likelihood ratio), ``site_quality``,
    ``section_quality`` and ``score``, all but the first from 0 to 1.

    ``temper`` weakens the evidence, as features are not independent.  A null or
    empty text has the features of no words; documents with a null site or section
    form a group of their own; labels without id or value are ignored and
    repeated ones count once.  Without labels, evidence is 0 and every score 0.5.
    No rows give no rows; other columns are not read.
    """
    values = features(F.col(text_column))
    known = stage(
        docs.select(
            F.col(id_column).alias("id"), F.col(site_column).alias("site"), F.col(section_column).alias("section"),
            *(v.alias(k) for k, v in values.items()),
        ),
        "features",
    )
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")).dropna()
    pairs = F.explode(F.create_map(*(x for k in values for x in (F.lit(k), F.col(k))))).alias("feature", "value")
    counts = (
        known.join(marked.dropDuplicates(["id"]), "id").select("good", pairs)
        .groupBy("feature", "value").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .collect()  # 11 values of each feature at most
    )
    good = sum(r.good for r in counts) / len(values) + 1
    bad = sum(r.bad for r in counts) / len(values) + 1
    ratio = F.create_map(
        F.lit(""), F.lit(0.0),
        *(F.lit(x) for r in counts for x in (f"{r.feature} {r.value}", _log_ratio(r.good, good, r.bad, bad))),
    )
    evidence = reduce(
        Column.__add__,
        (F.coalesce(ratio[F.concat_ws(" ", F.lit(k), F.col(k))], F.lit(0.0)) for k in values),
    )
    overall = good / (good + bad)
    judged = known.select("id", "site", "section", (temper * evidence).alias("evidence")).withColumn(
        "p", 1 / (1 + F.exp(-F.col("evidence") - _logit(F.lit(overall))))
    )
    sections = judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total"))
    sums = sections.agg(F.sum("total"), F.sum("n")).first()
    mean = min(max((sums[0] or 0.5) / (sums[1] or 1), 0.001), 0.999)
    sites = _shrunk(
        sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("prior", F.lit(mean)),
        "site_quality",
    ).select(F.col("site").alias("of"), "site_quality")
    of_sections = _shrunk(
        sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).withColumn("prior", F.col("site_quality")),
        "section_quality",
    ).select(F.col("site").alias("of"), F.col("section").alias("part"), "site_quality", "section_quality")
    return judged.join(
        of_sections, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")), "left"
    ).select(
        F.col("id").alias(id_column), "evidence", "site_quality", "section_quality",
        (1 / (1 + F.exp(-F.col("evidence") - _logit(F.col("section_quality"))))).alias("score"),
    )


def _log_ratio(good: int, all_good: float, bad: int, all_bad: float) -> float:
    return log((good + 0.5) / all_good) - log((bad + 0.5) / all_bad)
