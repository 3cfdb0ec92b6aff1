"""Find benchmark items inside training documents by spaced-seed hashing.

A seed is a fixed mask over neighbouring words; words under its gaps may
differ. Hashes of masked words from the benchmark are joined with those of the
documents, so a passage is found although some of its words were replaced. Two
masks hit every stretch of 13 words in which up to two differ. Shorter items have
masks of their own, which hit them with up to two words replaced from 10 words
on and one from 5 words on. Documents are hashed by those only if
the benchmark has such items. Items of fewer than 5 words, such as a bare "Yes", are
common speech: they are found only in documents that consist of nothing else.
Around each hit, item and document are laid side by side and compared word by
word: a document counts as contaminated if in some stretch of ``window`` words
(or the whole item, if shorter) at least ``similarity`` of them agree.

All of it is DataFrame expressions. The benchmark's hashes are sent to every
task only if there are few of them; else both sides are shuffled.

Defined results: words are runs of letters and digits, without regard to case.
Null and empty texts match nothing, and neither do documents without an id. Rows
that repeat an id or an item count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.sources.sinks import materialise

#: Word offsets that each seed compares.
MASKS = ((0, 1, 3, 5, 6, 7), (0, 1, 2, 3, 6, 8))
#: The same for items of fewer than 13 words, with the fewest and most words of the items that need them.
SHORT_MASKS = {
    (0, 1, 2, 3): (5, 12),
    (0, 1, 3, 4): (5, 12),
    (0, 1, 2, 4): (5, 5),
    (0, 2, 3, 4): (5, 5),
}
#: Items of fewer words must make up a whole document.
LEAST_WORDS = 5
#: Up to this many benchmark hashes (about 100 MB) are sent to every task.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column | str) -> Column:
    """The hashes of a text's words, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """An array of (hash, position) for every place of every mask in an array of words."""

    def of_mask(mask: tuple[int, ...]) -> Column:
        places = F.when(F.size(words) > mask[-1], F.sequence(F.lit(0), F.size(words) - 1 - mask[-1]))
        number = (*MASKS, *SHORT_MASKS).index(mask)
        found = F.transform(
            places,
            lambda i: F.struct(F.xxhash64(F.lit(number), *(F.get(words, i + o) for o in mask)).alias("seed"), i.alias("at")),
        )
        return F.coalesce(found, F.array().cast("array<struct<seed:bigint,at:int>>"))

    whole = F.array(F.struct(F.xxhash64(F.lit(-1), words).alias("seed"), F.lit(0).alias("at")))
    return F.when(F.size(words) < LEAST_WORDS, whole).otherwise(F.concat(*map(of_mask, masks)))


def _masks_for(sizes: set[int]) -> tuple[tuple[int, ...], ...]:
    """The masks that items of these numbers of words need."""
    return MASKS + tuple(mask for mask, (least, most) in SHORT_MASKS.items() if any(least <= size <= most for size in sizes))


def _best_stretch(item: Column, words: Column, shift: Column, window: Column) -> tuple[Column, Column]:
    """The most equal words in any stretch of ``window`` words with the item laid at ``shift``, and where it starts."""
    same = F.transform(item, lambda word, i: F.when(F.get(words, i + shift) == word, 1).otherwise(0))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size(item) - window),
        lambda i: F.struct(
            F.aggregate(F.slice(same, i + 1, window), F.lit(0), lambda total, one: total + one).alias("equal"),
            (-i).alias("start"),
        ),
    )
    best = F.array_max(stretches)
    return best["equal"], shift - best["start"]


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's id, the item's id, ``equal_words`` of
    ``compared_words`` in the best stretch, and ``first_word``, the stretch's
    place in the document.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    items = (
        benchmark.select(F.col(item_id_col).alias("item"), word_hashes(item_text_col).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .distinct()
    )
    item_size = F.size("item_words")
    short = {row[0] for row in items.select(item_size).filter(item_size < 13).distinct().collect()}
    item_seeds = reduce(
        lambda chain, size: chain.when(item_size == size, _seeds(F.col("item_words"), _masks_for({size}))),
        sorted(short),
        F.when(item_size >= 13, _seeds(F.col("item_words"), MASKS)),
    )
    seeds = materialise(items.select("item", F.explode(item_seeds).alias("s")).select("s.seed", "item", F.col("s.at").alias("item_at")))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = materialise(
        texts.select("doc", word_hashes("text").alias("words"))
        .select("doc", F.explode(_seeds(F.col("words"), _masks_for(short))).alias("s"))
        .select("doc", "s.seed", "s.at")
        .join(seeds, "seed")
        .select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    size = F.least(F.lit(window), F.size("item_words"))
    equal, start = _best_stretch(F.col("item_words"), F.col("words"), F.col("shift"), size)
    wanted = hits.join(items, "item").groupBy("doc").agg(F.collect_list(F.struct("item", "shift", "item_words")).alias("hits"))
    return (
        texts.join(wanted, "doc")
        .select("doc", word_hashes("text").alias("words"), "hits")
        .select("doc", "words", F.explode("hits").alias("hit"))
        .select("doc", "words", "hit.*")
        .select("doc", "item", equal.alias("equal_words"), size.alias("compared_words"), start.alias("first_word"))
        .filter(F.col("equal_words") >= F.ceil(F.lit(similarity) * F.col("compared_words") - 1e-9))
        .groupBy("doc", "item")
        .agg(F.max(F.struct("equal_words", "compared_words", (-F.col("first_word")).alias("back"))).alias("best"))
        .select(
            F.col("doc").alias(id_col),
            F.col("item").alias("benchmark_item"),
            "best.equal_words",
            "best.compared_words",
            (-F.col("best.back")).alias("first_word"),
        )
    )
