"""Map raw trade codes to industries and raw state spellings to regions.

Neither lookup duplicates or drops rows; unmatched rows get nulls.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import constant, evaluate_once
from tillscope.functions.text import code_tokens, lookup_key, trimmed
from tillscope.settings import TOTAL_RETAIL
from tillscope.skew import skew_join

_MAX_TOKEN_LENGTH = 5


def map_industry(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the ``priority`` and ``industry`` of the first rule that matches the trade code in ``naics``.

    A rule matches if any token of the code starts with its prefix; ``44-45`` expands to the prefixes 44
    and 45. Precedence follows rule order, not token order or prefix length.

    Tokens have at most five digits, so a crosswalk of any size reduces to a bounded lookup table with an
    entry for each possible prefix. Each line needs one lookup per token, in both batch and streaming.
    """
    prefix_rules = (
        _explode_prefix_rules(crosswalk)
        .groupBy("prefix")
        .agg(F.min(F.struct("priority", "industry")))
        .collect()
    )
    rules = sorted({rule for _, rule in prefix_rules})
    max_prefix_len = max((len(prefix) for prefix, _ in prefix_rules), default=0)
    rule_to_index = {rule: index for index, rule in enumerate(rules)}
    lookup_table = _build_prefix_lookup(
        {prefix: rule_to_index[rule] for prefix, rule in prefix_rules},
        max_prefix_len,
        no_rule=len(rules),
    )

    def get_rule_index(token: Column) -> Column:
        return F.get(
            constant(lookup_table, "ARRAY<INT>"),
            F.concat(F.lit("1"), F.left(token, F.lit(max_prefix_len))).cast("int"),
        )

    rules_array = constant(
        [rule.asDict() for rule in rules],
        "ARRAY<STRUCT<priority BIGINT, industry STRING>>",
    )
    matched = lines.withColumn(
        "_rule",
        evaluate_once(F.array_min(F.transform(code_tokens("naics"), get_rule_index))),
    )
    rule = F.get(rules_array, "_rule")
    return matched.withColumns(
        {"priority": rule["priority"], "industry": rule["industry"]}
    ).drop("_rule")


def map_industry_or_total(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Apply :func:`map_industry`, assigning ``TOTAL_RETAIL`` to lines where ``has_codes`` is false."""
    industry = F.when(F.col("has_codes"), F.col("industry")).otherwise(TOTAL_RETAIL)
    return map_industry(lines, crosswalk).withColumn("industry", industry)


def target_industries(crosswalk: DataFrame) -> Column:
    """Return the crosswalk's distinct industries as an array. Its size is independent of the fact tables."""
    return crosswalk.agg(F.collect_set("industry_group")).scalar()


def _explode_prefix_rules(crosswalk: DataFrame) -> DataFrame:
    """Return one row per rule and prefix, dropping prefixes that can never match (non-numeric or over five digits)."""
    complete_rules = crosswalk.filter(
        (F.col("naics_prefix") != "") & (F.col("industry_group") != "")
    )
    endpoints = F.array(
        F.substring_index("naics_prefix", "-", 1),
        F.substring_index("naics_prefix", "-", -1),
    )
    return complete_rules.select(
        "priority",
        F.explode(F.array_distinct(endpoints)).alias("prefix"),
        F.col("industry_group").alias("industry"),
    ).filter(F.col("prefix").rlike(rf"\A[0-9]{{0,{_MAX_TOKEN_LENGTH}}}\z"))


def _build_prefix_lookup(
    prefix_to_rule_index: dict[str, int], max_prefix_len: int, no_rule: int
) -> list[int]:
    """Map every prefix of up to ``max_prefix_len`` digits to its first matching rule, at index ``int("1" + prefix)``."""
    lookup_table = np.full(2 * 10**max_prefix_len, no_rule)
    for prefix, rule_index in prefix_to_rule_index.items():
        lookup_table[int(f"1{prefix}")] = rule_index
    for length in range(1, max_prefix_len + 1):
        indexes = np.arange(10**length, 2 * 10**length)
        lookup_table[indexes] = np.minimum(
            lookup_table[indexes], lookup_table[indexes // 10]
        )
    return lookup_table.tolist()


def build_state_lookup_keys(states: DataFrame) -> DataFrame:
    """Explode the state lookup into one row per non-empty abbreviation or name, as ``key_kind`` and ``lookup_key``."""
    keys_by_kind = F.create_map(
        F.lit("abbr"), lookup_key("state_abbr"), F.lit("name"), lookup_key("state_name")
    )
    keyed = states.select("*", F.explode(keys_by_kind).alias("key_kind", "lookup_key"))
    return keyed.filter(F.col("lookup_key") != "")


def join_state_lookup(df: DataFrame, states: DataFrame, attribute: str) -> DataFrame:
    """Join the state lookup on each row's ``state``, adding ``attribute`` and ``matched_by``.

    States are matched within their market, ignoring case and surrounding whitespace. Abbreviations take
    precedence over names, and ties resolve to the minimum value. Lookup rows with a null attribute are ignored.
    """
    deduped_lookup = (
        build_state_lookup_keys(states.filter(F.col(attribute).isNotNull()))
        .groupBy("market_id", "lookup_key")
        .agg(
            F.min(F.struct(F.col("key_kind").alias("matched_by"), attribute)).alias(
                "best"
            )
        )
        .select("market_id", "lookup_key", "best.*")
    )
    keyed = df.withColumn("lookup_key", evaluate_once(lookup_key("state")))
    return skew_join(keyed, deduped_lookup, ["market_id", "lookup_key"]).drop(
        "lookup_key"
    )


def map_region(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Trim each line's ``state`` and add its ``region``. The spelling is otherwise unchanged."""
    return join_state_lookup(lines, states, "region").withColumn(
        "state", trimmed("state")
    )
