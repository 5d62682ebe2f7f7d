"""Quality rules whose cutoffs carry a guarantee.

Fixed base rules reject texts that are too short or repeat themselves. On top,
each measure in ``MEASURES`` gets a cutoff per stratum (by default, the
language), learned from labelled documents:

1. One half of the clean labelled documents proposes cutoffs: high quantiles.
2. The other half tests each. A cutoff passes if so few clean documents exceed
   it that a true false-rejection rate above ``risk`` (shared out among the
   measures) would show that few with a probability below ``doubt``, by the
   exact binomial tail. ``doubt`` is divided by the number of all tests.
3. The lowest passing cutoff holds; without one, the measure rejects nothing.

So with probability 1 - ``doubt``, at most ``risk`` of the clean documents of
every stratum are lost to the learned rules together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.llm.common import WHITE, stored, words

SYMBOLS, MARKS = "[#*$%&|<>]", r"""[!?=_~^@+/\\{}\[\]"]"""
WINDOW_WORDS = 5
LEAST_WORDS, REPEATED_PERCENT = 10, 20
#: Cutoffs are multiples of 1 / STEPS, so however many documents are labelled,
#: a stratum has few different values to sort.
STEPS = 10_000
RISK, DOUBT = 0.02, 0.05
QUANTILES = (0.9, 0.95, 0.98, 0.99, 0.995, 0.998, 1.0)
#: Share of symbols and of other marks in the words' characters, of repeated lines
#: and of repeated words: the higher, the worse.
MEASURES = ("symbol_share", "mark_share", "dup_line_share", "repeat_share")


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(s):
        same = lambda x, at: F.get(s, at)["h"].eqNullSafe(x["h"])
        places = F.sort_array(F.transform(F.filter(s, lambda x, at: same(x, at - 1) | same(x, at + 1)), lambda x: x["i"]))
        total = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, p: F.struct(
            (a["n"] + p + WINDOW_WORDS - F.greatest(a["end"], p)).alias("n"), (p + WINDOW_WORDS).alias("end")))
        return total["n"]

    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, F.transform(F.array(ordered), covered)[0]).otherwise(0)


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the text's counts, base verdict and measures.
    A null text counts as empty; a text without words has measures of 0."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda t, chars: F.length(t) - F.length(F.regexp_replace(t, chars, ""))
    df = docs.select(*keep, text.alias("_text"), words(text).alias("_words"))
    # ``w`` is bound once: a filter that Spark moves below this step would else cut the text for every window.
    df = df.withColumn("_windows", F.transform(F.array("_words"), lambda w: F.when(F.size(w) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(w) - WINDOW_WORDS + 1), lambda i: F.xxhash64(*[F.get(w, i + k - 1) for k in range(WINDOW_WORDS)])))
        .otherwise(F.array().cast("array<bigint>")))[0])
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    df = df.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        count(F.col("_text"), MARKS).cast("long").alias("_marks"),
        F.transform(F.array(lines), lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))[0].alias("_lines"),
        _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return df.select(
        *keep, "n_words", "word_chars", "n_symbols", (F.col("_lines.all") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("_marks"), F.col("word_chars")).alias("mark_share"),
        share(F.col("_lines.all") - F.col("_lines.distinct"), F.col("_lines.all")).alias("dup_line_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
    )


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), exactly, if k is at most n * rate;
    else 1, which no test passes. Terms are carried on as logarithms, so the
    first ones may underflow for a large ``n`` without those after them."""
    first = n * F.log1p(F.lit(-rate))
    term = lambda a, i: a["log"] + F.log((n - i + 1) / i * (rate / (1 - rate)))
    step = lambda a, i: F.struct(term(a, i).alias("log"), (a["sum"] + F.exp(term(a, i))).alias("sum"))
    total = F.aggregate(F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>")),
                        F.struct(first.alias("log"), F.exp(first).alias("sum")), step)
    return F.when(k <= n * rate, total["sum"]).otherwise(1.0)


def _stepped(measure: str) -> Column:
    """The measure, rounded up to the next possible cutoff."""
    return F.ceil(F.col(measure) * STEPS) / F.lit(float(STEPS))


def cutoffs(rows: DataFrame, labels: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """(stratum, measure, cutoff) that hold, from the measured documents with
    their ``doc_id`` and ``stratum``, and all of ``labels(doc_id, quality)``."""
    clean = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    rows = rows.join(clean, "doc_id").select(
        "stratum", "base_failed", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _stepped(m).alias("value")) for m in MEASURES])).alias("m")) \
        .select("stratum", "base_failed", "proposes", "m.*")
    # Equal values once: few rows, however many documents.
    rows = stored(rows.groupBy("stratum", "measure", "value").agg(
        F.count_if(~F.col("base_failed") & F.col("proposes")).alias("proposing"),
        F.count_if(~F.col("base_failed") & ~F.col("proposes")).alias("testing")))
    tests = rows.select("stratum").distinct().count() * len(MEASURES) * len(QUANTILES)
    upto = Window.partitionBy("stratum", "measure").orderBy("value")
    whole = Window.partitionBy("stratum", "measure")
    rows = rows.select("*", F.sum("proposing").over(upto).alias("below"), F.sum("proposing").over(whole).alias("all"),
                       (F.sum("testing").over(whole) - F.sum("testing").over(upto)).alias("k"), F.sum("testing").over(whole).alias("n"))
    reaches = lambda q: F.col("below") >= F.ceil(F.col("all") * q)
    proposed = F.exists(F.array(*map(F.lit, QUANTILES)), lambda q: reaches(q) & (F.col("below") - F.col("proposing") < F.ceil(F.col("all") * q)))
    tried = rows.where("all > 0 and n > 0").where(proposed)
    passed = tried.where(binomial_tail(F.col("k"), F.col("n"), risk / len(MEASURES)) <= doubt / max(1, tests))
    return passed.groupBy("stratum", "measure").agg(F.min("value").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every document.

    Repeated rows are judged each; a null stratum is one of its own. Without
    enough labels (about 2,500 clean ones, more with more strata) only the base rules reject.
    """
    rows = stored(measured(docs.select("doc_id", "text", F.col(f"`{stratum}`").cast("string").alias("stratum")), "doc_id", "stratum"))
    held = cutoffs(rows, labels, risk, doubt).groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("_cutoffs"))
    # Only strata with thousands of labels have cutoffs: a few rows.
    rows = rows.join(F.broadcast(held), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    exceeds = F.lit(False)
    for m in MEASURES:
        exceeds = exceeds | F.coalesce(_stepped(m) > F.try_element_at("_cutoffs", F.lit(m)), F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~exceeds).drop("stratum", "_stratum", "_cutoffs")
