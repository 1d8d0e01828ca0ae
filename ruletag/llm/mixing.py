"""Sampling documents so that sources, languages and topics meet target shares.

Token counts per cell of the three attributes are raked by iterative
proportional fitting: scaled to the targets of one attribute after the other
until all hold.  The weights are then scaled to a budget of tokens, and each
document comes back as often as the weight of its cell says.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ruletag.llm.expressions import word_count
from ruletag.llm.scratch import saved

ATTRIBUTES = ("source", "lang", "topic")
#: Stands for all values that given targets don't name.
REST = "(other)"


def text_topic() -> Column:
    """A coarse topic from the form of a text: table, markup, list, long or short prose."""
    text = F.coalesce("text", F.lit(""))
    marks = lambda pattern: F.regexp_count(text, F.lit(pattern)) * 40 > F.length(text)
    return (
        F.when(marks(r"\|"), "table").when(marks(r"[#*$%&<>]"), "markup").when(marks(r"\n"), "list")
        .when(F.length(text) > 4000, "long prose").otherwise("short prose")
    )


def rake(cells: DataFrame, shares: dict[str, DataFrame], rounds: int = 200, close: float = 1e-6) -> DataFrame:
    """``cells`` with a weight each, so that weighted tokens have the target share of every value.

    ``cells`` has a row for each combination of values, with its tokens in n;
    ``shares`` has a table of value and share for each attribute.  Targets of
    values without tokens are spread over the others.  Where the targets
    contradict each other, the last attribute's hold, and a warning says so.
    """
    state, bound = cells.withColumn("weight", F.lit(1.0)), []
    for name, table in shares.items():
        present = table.join(cells.select(name).distinct(), name, "left_semi")
        total = present.agg(F.sum("share")).first()[0]
        if total:
            bound.append(f"{name}_share")
            state = state.join(present.select(name, (F.col("share") / total).alias(bound[-1])), name, "left").fillna(0.0, bound[-1:])
    state = saved(state)
    tokens = F.col("n") * F.col("weight")
    for _ in range(rounds if bound else 0):
        state = state.withColumn("before", F.col("weight"))
        for share in bound:
            name = share.removesuffix("_share")
            held = state.groupBy(name).agg(F.sum(tokens).alias("held"))
            scaled = F.when(F.col("held") > 0, F.col("weight") * F.col(share) / F.col("held")).otherwise(F.col("weight"))
            moved = Observation()
            # What a cell gained or lost, against the least share that it counts for.
            change = F.try_divide(F.abs(tokens - F.col("n") * F.col("before")), F.array_min(F.array(*bound)))
            state = saved(state.join(held, name).withColumn("weight", scaled).drop("held").observe(moved, F.max(change).alias("most")))
        if (moved.get["most"] or 0.0) < close:
            break
    else:
        if bound:
            warnings.warn(f"not all target shares can be met: after {rounds} rounds a cell still moves by {moved.get['most']:.2g} of its share")
    return state.select(*cells.columns, "weight")


def tempered(cells: DataFrame, name: str, power: float) -> DataFrame:
    """Target shares that follow token counts to the given power: below 1, small values gain."""
    return cells.groupBy(name).agg(F.pow(F.sum("n"), F.lit(power)).alias("share"))


def copied(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as many times as ``times`` says."""
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), times.cast("int")))).drop("_copy")


def mix(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    powers: dict[str, float] | None = None,
    seed: int = 7,
    budget: float | None = None,
) -> DataFrame:
    """Draw documents so that their tokens meet the target shares of source, lang and topic.

    ``targets`` has shares by attribute and value; an attribute without any gets
    its present shares to the power in ``powers`` (0.7 unless given).  The sample
    has about ``budget`` tokens, as many as ``documents`` unless given.  Where an
    attribute has targets, documents with values that they don't name are drawn
    only if the targets have a share for "(other)".  Returns
    the drawn rows with topic, n_tokens, weight and probability added (columns
    of those names are replaced): the expected number of copies, and the chance
    of at least one.  A document of weight 2.3 comes back as two or three equal
    rows.  The draw depends on doc_id and seed alone, so equal rows are drawn
    together.  A null attribute is a value of its own; texts without words count
    as one token.
    """
    targets, powers = targets or {}, powers or {}
    base = documents.drop("topic", "n_tokens", "weight", "probability")
    counted = base.withColumn("topic", text_topic()).withColumn("n_tokens", F.greatest(word_count(F.col("text")), F.lit(1)))
    groups = {}
    for name in ATTRIBUTES:
        value = F.coalesce(F.col(name).cast("string"), F.lit("(none)"))
        groups[f"_{name}"] = F.when(value.isin(*targets[name]), value).otherwise(REST) if targets.get(name) else value
    cells = saved(counted.groupBy(*[c.alias(g) for g, c in groups.items()]).agg(F.sum("n_tokens").alias("n")))
    make = documents.sparkSession.createDataFrame
    shares = {
        g: make([(v, float(s)) for v, s in targets[a].items()], f"{g} string, share double") if targets.get(a) else tempered(cells, g, powers.get(a, 0.7))
        for a, g in zip(ATTRIBUTES, groups)
    }
    weights = rake(cells, shares)
    total, held = weights.agg(F.sum("n"), F.sum(F.col("n") * F.col("weight"))).first()
    scale = (total if budget is None else budget) / held if held else 0.0
    table = weights.select(*groups, (F.col("weight") * scale).alias("weight"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    weighed = counted.withColumns(groups).join(table, list(groups)).drop(*groups)
    return copied(weighed.withColumn("probability", F.least("weight", F.lit(1.0))), F.floor("weight") + (drawn < F.col("weight") % 1).cast("long"))
