"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so that a policy, which is a set of rules that
reject, is a bitwise test, and comparing policies or leaving one rule out
(an ablation) needs neither the texts nor a second pass over the rules.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import table_path

WORD_SPLIT = r"[\x20\x09-\x0D]+"

#: Each rule's name and the measurements with which a document fails it, in the order of their bits.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    ("too_few_words", lambda m: m["n_words"] < 50),
    ("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbol_heavy", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("shouted", lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"]),
    ("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    ("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
)
BASE_RULES = ("too_few_words", "repeated_phrases")

#: The rules that reject under each version of the policy.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbol_heavy"),
    "v2": (*BASE_RULES, "symbol_heavy", "shouted", "odd_word_length"),
    "strict": tuple(name for name, _ in RULES),
}
CURRENT = "v2"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    Equal windows are found by sorting, in two passes. The first sorts single
    numbers, 32 bits of a window's hash above its position, and keeps the few
    neighbours that share those bits; the second compares full hashes among
    them.
    """
    n = F.size(words)
    position = F.lit((1 << 31) - 1).cast("long")

    def full_hash(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))

    def near_pairs(codes: Column) -> Column:
        """Positions of windows that share their 32 bits with another."""
        pairs = F.zip_with(
            codes, F.slice(codes, 2, n), lambda a, b: F.when(a.bitwiseXOR(b) <= position, F.array(a, b))
        )
        return F.transform(
            F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))),
            lambda v: v.bitwiseAND(position).cast("int"),
        )

    def repeats(keyed: Column) -> Column:
        """Ascending positions of the windows next to an equal one in hash order."""
        same = F.filter(
            keyed,
            lambda v, i: v["key"].eqNullSafe(F.get(keyed, i + 1)["key"])
            | v["key"].eqNullSafe(F.get(keyed, i - 1)["key"]),
        )
        return F.sort_array(F.transform(same, lambda v: v["at"]))

    def covered(starts: Column) -> Column:
        """Words under windows of three at these ascending positions."""
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"],
        )

    def exact(near: Column) -> Column:
        keyed = F.transform(near, lambda i: F.struct(full_hash(F.get(words, i), i).alias("key"), i.alias("at")))
        return F.when(F.size(near) == 0, F.lit(0)).otherwise(covered(_let(F.sort_array(keyed), repeats)))

    hash_bits = F.lit((1 << 63) - (1 << 31))
    codes = F.transform(words, lambda word, i: full_hash(word, i).bitwiseAND(hash_bits).bitwiseOR(i.cast("long")))
    found = _let(F.sort_array(F.slice(codes, 1, F.greatest(n - 2, F.lit(0)))), lambda c: _let(near_pairs(c), exact))
    return F.when(n < 4, F.lit(0)).otherwise(found)


def measures(text: Column) -> Column:
    """A struct of what the rules look at; a null text measures as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_SPLIT), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(
        words,
        lambda w: _let(
            lines,
            lambda rows: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]{2,}", ""))).cast("long").alias("n_capitals"),
                F.size(rows).cast("long").alias("n_lines"),
                (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
                repeated_window_words(w).cast("long").alias("n_repeat_words"),
            ),
        ),
    )


def failure_bits(m: Column) -> Column:
    """One bit for each rule that a document with these measures fails."""
    bits = F.lit(0)
    for bit, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(fails(m), 1 << bit).otherwise(0))
    return bits


def rule_ledger(df: DataFrame, text_col: str = "text", column: str = "ledger") -> DataFrame:
    """``df`` with a struct column of the measurements and ``failures``, one bit per failed rule."""
    return df.withColumn(
        column, _let(measures(F.col(text_col)), lambda m: m.withField("failures", failure_bits(m)))
    )


def policy_mask(version: str) -> int:
    """The bits of the rules that reject under a policy."""
    names = POLICIES[version]
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in names)


def passes(failures: Column, version: str = CURRENT) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failures.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str = CURRENT, column: str = "ledger") -> DataFrame:
    """For each rule of a policy, how many documents fail it and how many only it rejects.

    Works on the stored bits alone: documents are first counted per distinct
    set of failures, of which there are at most two to the number of rules.
    """
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col(column)["failures"].bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("documents")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
            for bit, (name, _) in enumerate(RULES)
            if mask >> bit & 1
        )
    )
    return (
        patterns.select("bits", "documents", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and say whether the base rules and the current policy keep it."""
    ledger = rule_ledger(spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text"))
    at = F.col("ledger")
    return ledger.select(
        "doc_id",
        *(at[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(at["failures"], "base")).alias("base_failed"),
        passes(at["failures"]).alias("kept"),
        at["failures"].alias("failures"),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current policy, with their columns unchanged."""
    return docs.where(passes(_let(measures(F.col("text")), failure_bits)))
