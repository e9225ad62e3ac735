import re


from tallyloom.plans.merchants import normalize_merchants
from tallyloom.sources.loaders import load_merchant_rules

# A made-up rule table in the delivered shape, exercising literal
# replacements, anchors, alternation order and a rule that never matches.
RULES = [
    (10, r"\\d", "", "matches a literal backslash and d"),
    (20, r"[-#'._/\\]", "", "punctuation"),
    (30, r" (AB|ON|QC)$", "", "trailing province"),
    (40, r" +", " ", "runs of spaces"),
    (50, r"^ +| +$", "", "outer spaces"),
    (60, r"ACME STORE.*|ACMESTORE.*", "ACME STORE", "chain, first alternative wins"),
    (70, r"PRICE \$[0-9]+", "COST $1", "replacement taken literally"),
    (80, r"NEVER MATCHES XYZ", "X", "dead rule"),
    (90, r"ZED [0-9]+ ", "ZED", "needs a trailing space"),
]

# Made-up merchant descriptions, including odd characters.
TEXTS = [
    "ACME STORE #123 TORONTO ON",
    "ACMESTORE 99",
    "  CAFÉ CORNER  QC ",
    "BACK\\dSLASH",
    "PRICE $45 ITEM",
    "ZED 12 MAIN",
    "ZED 12",
    "O'NEIL'S PUB / BAR.",
    "",
]


def brute_force(text, rules):
    out = text
    for _, pattern, repl, _ in sorted(rules):
        out = re.sub(pattern, lambda m: repl, out)
    return out


def test_rules_match_brute_force(spark):
    rules = spark.createDataFrame(RULES, "rule_seq int, pattern string, replacement string, note string")
    texts = spark.createDataFrame([(t,) for t in TEXTS] + [(None,), (TEXTS[0],)], "description string")
    got = {r["description"]: r["clean_description"] for r in normalize_merchants(texts, rules).collect()}
    assert set(got) == set(TEXTS)
    for t in TEXTS:
        assert got[t] == brute_force(t, RULES), t
    assert got["PRICE $45 ITEM"] == "COST $1 ITEM"
    assert got[""] == ""


def test_rule_table_positions_and_validity(spark):
    rows = [(30, "a(b", "", "broken"), (10, "[0-9]+", "", "ok"), (20, "x{2,", "", "broken repeat")]
    rules = spark.createDataFrame(rows, "rule_seq int, pattern string, replacement string, note string")
    got = [tuple(r) for r in load_merchant_rules(rules).orderBy("position").collect()]
    assert [(g[0], g[1]) for g in got] == [(1, 10), (2, 20), (3, 30)]
    assert got[0][4] is True and got[2][4] is False
