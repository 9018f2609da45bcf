"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and
one bit per failed rule, so a policy is a bit mask: applying another policy, or
asking what a policy would do without one of its rules, reads the ledger and never
the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import SPACES, let, words

WINDOW = 5

#: Rule name and the condition on the measurements under which a document fails it.
#: A rule's bit is its place in this list: append new rules, never reorder them.
RULES: list[tuple[str, str]] = [
    ("too_few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("symbol_noise", "100 * n_symbols > 25 * n_words"),
    ("stuttered_words", "100 * n_stutters > 20 * n_words"),
]

#: Policies by version. Published versions stay as they are, so old decisions can be repeated.
POLICIES: dict[str, list[str]] = {
    "base": ["too_few_words", "repeated_passages"],
    "v1": ["too_few_words", "repeated_passages", "symbol_noise", "stuttered_words"],
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters"]


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = {name: bit for bit, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def _repeat_words(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more.

    Sorting (hash, position) puts equal windows side by side; the positions of the
    repeated ones, in order, then say how many new words each window covers.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(ordered, lambda s: F.filter(s, lambda x, k: (
        (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))))
    positions = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(positions, start, lambda acc, p: F.struct(
        p.alias("last"), (acc["covered"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("covered")),
        lambda acc: acc["covered"])


def _word_measures(tokens: Column) -> Column:
    """Measurements taken from the word array, as one struct."""
    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[hashes[i + k] for k in range(1, WINDOW)]))
        return F.struct(
            F.size(F.filter(hashes, lambda h, i: F.get(hashes, i - 1) == h)).cast("long").alias("n_stutters"),
            let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(_repeat_words(w))).alias("n_repeat_words"))

    return let(tokens, lambda t: F.struct(
        F.size(t).cast("long").alias("n_words"),
        F.length(F.array_join(t, "")).cast("long").alias("word_chars"),
        let(F.transform(t, lambda w: F.xxhash64(w)), of_hashes).alias("repeats")))


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, the bits of the rules that each document fails.

    n_words and word_chars count words and the code points in them; n_symbols counts
    ``# * $ % & | < >``; n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts words inside five-word windows that occur twice or more;
    n_stutters counts words equal to the word before them. Windows are compared by
    64-bit hash within one document.

    A NULL or blank text has zero in every measurement, and so fails too_few_words. Every
    row is judged by itself: repeated rows get equal ledgers and an empty table an empty
    one. Columns of ``docs`` named like a ledger column are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    measured = F.struct(
        _word_measures(words(body)).alias("w"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    kept = [c for c in docs.columns if c.lower() not in {*MEASURES, "failed_rules"}]
    # Exploding a one-element array keeps the struct from being computed again for each of its fields.
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.explode(F.array(measured)).alias("_measured"))
    m = F.col("_measured")
    rows = rows.select(
        *[F.col(f"`{c}`") for c in kept],
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["w"]["repeats"]["n_repeat_words"].alias("n_repeat_words"),
        m["w"]["repeats"]["n_stutters"].alias("n_stutters"))
    bits = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                for bit, (_, rule) in enumerate(RULES)), F.lit(0).cast("long"))
    return rows.withColumn("failed_rules", bits)


def fails(policy: str) -> Column:
    """True where a ledger row fails a rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) != 0


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that only it rejects.

    The second figure is what dropping the rule would let back in. Rows are first counted
    per combination of failed bits, of which there are at most two to the number of rules.
    Rules that nothing fails are reported with zeros, also over an empty ledger.
    """
    mask = rule_mask(POLICIES[policy])
    combinations = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    totals = []
    for name in POLICIES[policy]:
        bit = F.lit(rule_mask([name])).cast("long")
        totals.append(F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias("only_this_rule")))
    return combinations.agg(F.array(*totals).alias("r")).select(F.inline("r"))
