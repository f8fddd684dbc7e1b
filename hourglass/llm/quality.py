"""Quality rules for texts and for the sites they come from.

A text fails by itself if it is too short or repeats itself. On top of that
the failures of every rule are added up by site. A site's plain failure rate
says little when it has few documents, so rates are shrunk towards what is
usual: a beta prior, fitted to the rates of all sites by the method of
moments, is added to each site's counts. Documents of a site whose shrunk
rate is too high for any rule are not kept.

Everything is a native expression over one document; only counts by site are
shuffled. Repeated word windows are found by sorting a document's own window
hashes, and only where its hashes are not all different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import cut_lineage, text_of, words_of

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"

# Rule name -> does a document with these counts fail it?
RULES: dict[str, str] = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "5 * n_symbols > n_words",
}
# The rules that decide about a document by itself.
DOCUMENT_RULES = ("short", "repetitive")
# A site is turned down when it is likelier than not to fail a rule.
MAX_SITE_RATE = 0.5


def counts(docs: DataFrame, id_column: str = "doc_id", site_column: str = "source", text_column: str = "text") -> DataFrame:
    """Id, site and the counts that the rules use, for every row; a NULL text counts as empty.

    n_repeat_words counts the words inside any window of five words that the
    text holds twice or more, each word once.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(site_column).alias("site"), text_of(text_column).alias("text"))
    rows = rows.select("id", "site", "text", words_of(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"))

    def window(i):
        return F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])

    rows = rows.select(
        "id", "site", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window)).alias("windows"))
    # Equal windows are neighbours once sorted; each entry remembers where it stood.
    places = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("window"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, places)).drop("windows")
    twice = F.filter("sorted", lambda x, i: (x["window"] == F.get("sorted", i - 1)["window"]) | (x["window"] == F.get("sorted", i + 1)["window"]))
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("sorted")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n"), (at + WINDOW).alias("end")))
    return rows.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("starts")


def site_rates(counted: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """For each site its documents and, by rule, the shrunk failure rate."""
    sites = cut_lineage(counted.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.expr(test)).alias(rule) for rule, test in rules.items()]))
    rates = []
    for rule in rules:
        a, b = _beta_prior(sites, rule)
        rates.append(((F.col(rule) + a) / (F.col("n") + a + b)).alias(rule))
    return sites.select("site", "n", *rates)


def _beta_prior(sites: DataFrame, rule: str) -> tuple[float, float]:
    """Beta parameters with the mean and spread of the sites' failure rates.

    The spread expected from counting alone is taken off. If nothing is left,
    the sites are alike and the prior is as strong as the documents of an
    average site; no sites give a flat prior.
    """
    total = sites.agg(F.sum("n").alias("n"), F.sum(rule).alias("bad"), F.count(F.lit(1)).alias("sites")).first()
    if not total["n"]:
        return 1.0, 1.0
    mean = (total["bad"] + 0.5) / (total["n"] + 1)
    off = F.col(rule) / F.col("n") - mean
    spread = sites.agg(F.sum(F.col("n") * off * off)).first()[0] / total["n"]
    between = spread - mean * (1 - mean) * total["sites"] / total["n"]
    average = total["n"] / total["sites"]
    strength = min(average, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else average
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, id_column: str = "doc_id", site_column: str = "source", text_column: str = "text",
          rules: dict[str, str] = RULES, max_site_rate: float = MAX_SITE_RATE) -> DataFrame:
    """A row for every row of ``docs``: id, site, its counts, ``failed``, ``site_ok`` and ``kept``.

    Documents without a site are judged as one site's. An empty table gives an empty result.
    """
    counted = cut_lineage(counts(docs, id_column, site_column, text_column))
    fine = site_rates(counted, rules).select(
        F.col("site").alias("of"), F.greatest(*rules, F.lit(0.0)).alias("site_rate")).withColumn("site_ok", F.col("site_rate") <= max_site_rate)
    failed = F.expr(" OR ".join(f"({rules[r]})" for r in DOCUMENT_RULES))
    judged = counted.withColumn("failed", failed).join(fine, F.col("site").eqNullSafe(F.col("of")), "left").drop("of")
    return judged.withColumn("kept", ~F.col("failed") & F.col("site_ok"))
