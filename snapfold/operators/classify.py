"""Keyword classification: label text by the best-priority keyword it contains.

Semantics: of the rules whose keyword occurs (as a substring) in the
lower-cased text, the one with the smallest priority wins, NULL priorities
last; equal priorities are broken by keyword. Rules without a keyword or a
label are left out. Rows whose text matches nothing, or is NULL, get NULL
and are kept; no row is ever multiplied.

Two physical strategies give the same answer:

* **Inline rules** (the normal case): when the rule table is at most
  ``inline_limit`` rows, it is read once (its size checked first) and
  written into the plan as a priority-ordered chain of
  ``when(contains(keyword), label)``. The chain compiles into the same
  generated code as the rest of the projection, and the large side is
  never shuffled.
* **N-gram join** beyond that bound: distinct lower-cased texts are exploded
  into their n-grams, equi-joined to each rule's leading n-gram, verified
  with ``contains`` and reduced to the best rule per text, then joined back
  on the text. Nothing is broadcast whose size is unchecked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_LIMIT = 256
_GRAM = 3


def _inline_rules(rules: DataFrame, lowered: Column, key_col: str, label_col: str, priority_col: str) -> Column:
    """First matching rule in priority order, as one CASE chain (stays in generated code)."""
    rows = (rules.select(key_col, label_col, priority_col)
            .orderBy(F.col(priority_col).asc_nulls_last(), F.col(key_col).asc_nulls_last())
            .collect())
    return F.coalesce(*[F.when(lowered.contains(F.lit(r[key_col])), F.lit(r[label_col]).cast("string"))
                        for r in rows], F.lit(None).cast("string"))


def keyword_classify(df: DataFrame, text: Column, rules: DataFrame, out_col: str,
                     key_col: str = "keyword", label_col: str = "district",
                     priority_col: str = "priority", inline_limit: int = INLINE_LIMIT) -> DataFrame:
    """Add ``out_col`` holding the label of the best keyword inside ``lower(text)``.

    ``rules`` must already hold lower-cased keywords.
    """
    rules = rules.where(F.col(key_col).isNotNull() & F.col(label_col).isNotNull())
    n_rules = rules.count()
    lowered = F.lower(text)
    if n_rules <= inline_limit:
        if n_rules == 0:
            return df.withColumn(out_col, F.lit(None).cast("string"))
        # As a column of its own the text is lower-cased once per row, not once per rule.
        found = _inline_rules(rules, F.col("_lowered"), key_col, label_col, priority_col)
        return df.withColumn("_lowered", lowered).withColumn(out_col, found).drop("_lowered")
    return _classify_by_join(df, lowered, rules, out_col, key_col, label_col, priority_col)


def _classify_by_join(df: DataFrame, lowered: Column, rules: DataFrame, out_col: str,
                      key_col: str, label_col: str, priority_col: str) -> DataFrame:
    text_col = "_classify_text"
    keyed = df.withColumn(text_col, lowered)
    rule_rows = (rules.select(F.col(key_col).alias("k"), F.col(label_col).alias("v"),
                              F.struct(F.col(priority_col).isNull().alias("none"), F.col(priority_col).alias("value")).alias("p"))
                 .withColumn("g_len", F.least(F.length("k"), F.lit(_GRAM)))
                 .withColumn("gram", F.substring("k", 1, _GRAM)))
    texts = keyed.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    # Every n-gram of every length a rule's leading gram can have (1..3).
    grams = (texts
             .withColumn("g_len", F.explode(F.array(*[F.lit(n) for n in range(1, _GRAM + 1)])))
             .withColumn("pos", F.explode(F.sequence(F.lit(1), F.greatest(F.length(text_col), F.lit(1)))))
             .withColumn("gram", F.substring(text_col, F.col("pos"), F.col("g_len")))
             .where(F.length("gram") == F.col("g_len"))
             .select(text_col, "g_len", "gram").distinct())
    matched = (grams.join(rule_rows, ["g_len", "gram"])
               .where(F.col(text_col).contains(F.col("k")))
               .groupBy(text_col)
               .agg(F.min(F.struct("p", "k", "v")).alias("best")))
    # A rule with an empty keyword matches every non-NULL text.
    empty = (rule_rows.where(F.length("k") == 0)
             .agg(F.min(F.struct("p", "k", "v")).alias("best_empty")))
    best_empty = empty.collect()[0]["best_empty"]
    labelled = keyed.join(matched, text_col, "left")
    if best_empty is not None:
        priority = F.struct(F.lit(best_empty["p"]["none"]).alias("none"),
                            F.lit(best_empty["p"]["value"]).cast(rules.schema[priority_col].dataType).alias("value"))
        fallback = F.struct(priority.alias("p"), F.lit(best_empty["k"]).alias("k"),
                            F.lit(best_empty["v"]).alias("v"))
        labelled = labelled.withColumn(
            "best", F.when(F.col(text_col).isNull(), None)
            .otherwise(F.least(F.coalesce(F.col("best"), fallback), fallback)))
    return labelled.withColumn(out_col, F.col("best.v")).drop("best", text_col).select(*df.columns, out_col)
