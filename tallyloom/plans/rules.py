"""How well the merchant text rules do: what each one changes, and what they miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import apply_rules
from tallyloom.plans.merchants import MERCHANT_CTE


def postings_per_description(ledger: DataFrame) -> DataFrame:
    """(description, postings): distinct ledger ids per raw text; re-delivered copies count once."""
    return ledger.where(F.col("description").isNotNull()).groupBy("description").agg(F.count_distinct("ledger_id").alias("postings"))


def merchant_rule_coverage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule the descriptions that it changes and how many different texts it makes of them.

    Every distinct description goes through the chain once.  Each step's text
    is a column that the next step reads, so no rule runs twice on a text.
    """
    chain = sorted(rules.select("rule_seq", "pattern", "replacement").collect())  # written by hand, and part of the plan
    traced = postings_per_description(ledger).withColumn("text_0", F.col("description"))
    for step, rule in enumerate(chain, 1):
        changed = apply_rules(f"text_{step - 1}", [(rule["pattern"], rule["replacement"] or "")])
        traced = traced.withColumn(f"text_{step}", changed)
    steps = F.array(*[
        F.struct(F.lit(rule["rule_seq"]).alias("rule_seq"), F.col(f"text_{i}").alias("before"), F.col(f"text_{i + 1}").alias("after"))
        for i, rule in enumerate(chain)
    ]) if chain else F.array().cast("array<struct<rule_seq: int, before: string, after: string>>")
    changes = traced.select("postings", F.inline(F.filter(steps, lambda step: step["before"] != step["after"])))
    counted = (
        changes.groupBy("rule_seq", "after", "before").agg(F.count("*").alias("descriptions"), F.sum("postings").alias("postings"))
        .groupBy("rule_seq", "after").agg(F.sum("descriptions").alias("descriptions"), F.sum("postings").alias("postings"), F.count("*").alias("texts_in"))
        .groupBy("rule_seq").agg(F.sum("descriptions").alias("descriptions"), F.sum("postings").alias("postings"),
                                 F.sum("texts_in").alias("texts_in"), F.count("*").alias("texts_out"))
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("descriptions", "postings", "texts_in", "texts_out")]
    return rules.join(counted, "rule_seq", "left").select("rule_seq", "pattern", "replacement", *numbers)


def merchant_rule_candidates(ledger: DataFrame, merchant_map: DataFrame) -> DataFrame:
    """Groups of cleaned texts that only differ in digits, case, spaces or signs.

    The key keeps a text's letters A to Z; the variant with the most postings
    leads its group.
    """
    letters = F.translate("clean_description", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    variants = (
        postings_per_description(ledger).join(merchant_map, "description")
        .groupBy("clean_description").agg(F.sum("postings").alias("postings"))
        .withColumn("merchant_key", F.regexp_replace(letters, "[^A-Z]", ""))
        .where("merchant_key != ''")
    )
    main = F.min(F.struct((-F.col("postings")).alias("order"), F.col("clean_description").alias("text")))
    return (
        variants.groupBy("merchant_key")
        .agg(F.count("*").alias("variants"), F.sum("postings").alias("postings"), main.alias("main"))
        .where("variants >= 2")
        .select("merchant_key", "variants", "postings", F.col("main.text").alias("main_text"), (-F.col("main.order")).alias("main_postings"))
    )


# Reference SQL (DuckDB dialect) over the raw extracts.
_POSTINGS_CTE = """
posted AS (SELECT description, count(DISTINCT ledger_id) AS postings FROM points_ledger WHERE description IS NOT NULL GROUP BY 1)"""

MERCHANT_RULE_COVERAGE_SQL = f"""
WITH RECURSIVE {MERCHANT_CTE.strip()}, {_POSTINGS_CTE.strip()},
steps AS (
  SELECT a.description, a.pos + 1 AS pos, a.clean AS before, b.clean AS after
  FROM chain a JOIN chain b ON b.description = a.description AND b.pos = a.pos + 1 WHERE a.clean <> b.clean
)
SELECT m.rule_seq, m.pattern, m.replacement, count(s.description) AS descriptions, CAST(coalesce(sum(p.postings), 0) AS BIGINT) AS postings,
       count(DISTINCT s.before) AS texts_in, count(DISTINCT s.after) AS texts_out
FROM (SELECT *, row_number() OVER (ORDER BY rule_seq) AS pos FROM merchant_rules) m
LEFT JOIN steps s ON s.pos = m.pos LEFT JOIN posted p ON p.description = s.description
GROUP BY 1, 2, 3"""

MERCHANT_RULE_CANDIDATES_SQL = f"""
WITH RECURSIVE {MERCHANT_CTE.strip()}, {_POSTINGS_CTE.strip()},
variants AS (
  SELECT clean_description AS text, sum(postings) AS n,
         regexp_replace(translate(clean_description, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z]', '', 'g') AS merchant_key
  FROM merchant_map JOIN posted USING (description) GROUP BY 1
)
SELECT merchant_key, count(*) AS variants, CAST(sum(n) AS BIGINT) AS postings,
       list(text ORDER BY n DESC, text)[1] AS main_text, CAST(max(n) AS BIGINT) AS main_postings
FROM variants WHERE merchant_key <> '' GROUP BY 1 HAVING count(*) >= 2"""
