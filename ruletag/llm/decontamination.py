"""Finding benchmark items in documents, also with other numbers, names and units.

Words become templates: a number, a name or a unit is replaced by a placeholder
of its type.  Windows of five such words are joined by hash.  A name shows only
by its capital, so each window is also joined with its names as plain,
lower-cased words, and with nothing replaced; a match by any form counts.  All
windows of a match together must have at least five different words in common
beside what is replaced, or all words of an item that has fewer: "Who wrote Pride
and Prejudice" isn't "Tom wrote Ben and Carla".  A word of the item may
stand for itself or for one other word of the document; where it was replaced by
several, the windows with those replacements are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.llm.tokens import Hasher, owners, plain_words, text_blocks

WINDOW = 5
#: A window with fewer words of its own says too little.
LEAST_WORDS = 2
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g gram grams kg kilogram kilograms lb lbs pound "
    "pounds oz ounce ounces ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros usd eur percent degree degrees meter meters metre "
    "metres kilometer kilometers kilometre kilometres"
).split()
#: Bits of the filter that keeps windows of no benchmark item from the join; its size never grows.
FILTER_BITS = 1 << 20


def own_words(kind: np.ndarray) -> np.ndarray:
    """How many words of each window aren't replaced."""
    own = np.concatenate(([0], np.cumsum(kind == 0)))
    return own[WINDOW:] - own[:-WINDOW]


def windows(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Template windows: key, template, at (first word), general, fillers (what is replaced) and own (what isn't).

    Each place has up to three rows: with names, numbers and units replaced, with
    names left, and with nothing replaced.  The first two need enough words of
    their own; ``general`` places have enough for the first.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        unit_text = np.frombuffer("".join(UNITS).encode(), np.uint8)
        ends = np.cumsum([len(u) for u in UNITS])
        units = np.sort(plain_words(hasher, np.insert(unit_text, ends[:-1], 32), np.array([0, len(unit_text) + len(ends) - 1]))[0])
        for batch in batches:
            for low, high, data, bounds in text_blocks(batch.column("text")):
                words, first, number, name = plain_words(hasher, data, bounds)
                unit = units[np.minimum(np.searchsorted(units, words), len(units) - 1)] == words
                kind = np.where(number, 1, np.where(unit, 2, np.where(name, 3, 0)))
                places, text = owners(first, WINDOW)
                cased = np.where(kind == 3, 0, kind)
                general, enough = (own_words(k)[places] >= LEAST_WORDS for k in (kind, cased))
                named = own_words(kind)[places] < own_words(cased)[places]
                for form, chosen in ((kind, general), (cased, enough & named), (np.zeros_like(kind), own_words(cased)[places] < WINDOW)):
                    templates = hasher.windows(hasher.sums(np.where(form > 0, form.astype(np.uint64), words)), WINDOW)
                    if wanted is not None:
                        chosen = chosen & wanted[(templates[places] % np.uint64(FILTER_BITS)).astype(np.int64)]
                    at, owner = places[chosen], text[chosen]
                    spots = (at[:, None] + np.arange(WINDOW)).ravel()
                    replaced, starts = form[spots] > 0, pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW)
                    fillers, own = (pa.array(words[spots].view(np.int64), mask=mask) for mask in (~replaced, replaced))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(key).take(pa.array(owner + low)),
                            pa.array(templates[at].view(np.int64)),
                            pa.array((at - first[owner]).astype(np.int64)),
                            pa.array(general[chosen]),
                            pa.ListArray.from_arrays(starts, fillers),
                            pa.ListArray.from_arrays(starts, own),
                        ],
                        names=[key, "template", "at", "general", "fillers", "own"],
                    )

    schema = T.StructType(
        [
            T.StructField(key, texts.schema[key].dataType),
            T.StructField("template", T.LongType()),
            T.StructField("at", T.LongType()),
            T.StructField("general", T.BooleanType()),
            T.StructField("fillers", T.ArrayType(T.LongType())),
            T.StructField("own", T.ArrayType(T.LongType())),
        ]
    )
    return texts.select(key, "text").mapInArrow(cut, schema)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Documents that hold at least ``share`` of a benchmark item's template windows with agreeing fillers.

    ``benchmark`` has item_id and text.  Returns doc_id, item_id and share, one
    row for each pair.  The share is that of all windows, or of those with enough
    words beside names, numbers and units, whichever is greater.  Case and ASCII
    punctuation don't matter.  Short items match by their plain words alone, as
    too few are left beside placeholders.  Items under five words match nothing, as do null
    and empty texts and rows without doc_id or item_id.  Repeated rows change
    nothing.  Other columns are ignored.
    """
    items = windows(benchmark.where("item_id is not null"), "item_id").dropDuplicates(["item_id", "template", "at"])
    slots = items.select(F.expr(f"int(pmod(template, {FILTER_BITS}))").alias("bit")).distinct().toArrow()["bit"]
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[slots.to_numpy()] = True
    count = lambda name: [
        F.countDistinct("at").alias(name),
        F.countDistinct(F.when(F.col("general"), F.col("at"))).alias(f"{name}_general"),
        F.size(F.array_compact(F.array_distinct(F.flatten(F.collect_set("own"))))).alias(f"{name}_words"),
    ]
    sizes = items.groupBy("item_id").agg(*count("n"))
    ours = items.withColumnsRenamed({"at": "item_at", "fillers": "item_fillers"})
    found = windows(documents.where("doc_id is not null"), "doc_id", wanted).drop("general", "own").join(ours, "template")
    swaps = F.filter(F.arrays_zip("item_fillers", "fillers"), lambda p: p["item_fillers"] != p["fillers"])
    lined = found.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct(F.col("item_at").alias("at"), "general", "own", swaps.alias("swaps"))).alias("places")
    )
    replaced = lined.withColumn("replaced", F.array_distinct(F.flatten("places.swaps"))["item_fillers"])
    unsure = replaced.withColumn("unsure", F.filter("replaced", lambda x: F.size(F.filter("replaced", lambda y: y == x)) > 1))
    agreeing = unsure.select("doc_id", "item_id", "unsure", F.inline("places")).where(~F.arrays_overlap(F.col("swaps")["item_fillers"], "unsure"))
    held = agreeing.groupBy("doc_id", "item_id").agg(*count("held"))
    found_share = F.greatest(F.col("held") / F.col("n"), F.try_divide("held_general", "n_general"))
    enough = F.col("held_words") >= F.least(F.col("n_words"), F.lit(WINDOW))
    return held.join(sizes, "item_id").where(enough).select("doc_id", "item_id", found_share.alias("share")).where(F.col("share") >= share)
