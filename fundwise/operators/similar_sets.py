"""Exact similarity join of word sets within groups.

Two sets are similar if their common words are at least a given share of all their words.
Comparing all pairs of a large group is avoided by a prefix filter. The words of a set are
ordered from the rarest to the most frequent of the group; two similar sets, which have many
words in common, must have two of them near the start of that order. So each set is filed
under the pairs of its first words, and only sets that meet under a pair are compared. As
the rarest words come first, few sets meet by chance, however large their group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def are_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays without repeats have at least `percent` of all their words in common."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (shorter * 100 >= longer * percent) & (common * 100 >= (shorter + longer - common) * percent)


def similar_sets(sets: DataFrame, group: Sequence[str], node: str, words: str, percent: int = 80) -> DataFrame:
    """Links `a, b` between the nodes of similar sets of one group, each link once.

    `sets` has a row per node, with different sets in each group; `words` is an array without
    repeats. Nodes are of any type with an order. `percent` is above 50, so that different
    sets that are similar have two words in common at least. Null groups and sets link to
    nothing, nor do empty sets.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    sets = sets.select(*group, F.col(node).alias("node"), F.col(words).alias("words"))
    sets = sets.where(" and ".join(f"{c} is not null" for c in [*group, "words"]))
    spread = sets.select(*group, "node", F.explode("words").alias("word"))
    frequency = spread.groupBy(*group, "word").agg(F.count("*").alias("n"))
    ordered = spread.join(frequency, [*group, "word"]).groupBy(*group, "node").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"]).alias("words")
    )
    # Of `size` words, a similar set has at least `least`, so two of them are among the first.
    least = F.expr(f"(size(words) * {percent} + 99) div 100").cast("int")
    first = F.slice("words", 1, F.size("words") - least + 2)
    pairs = F.flatten(F.transform(first, lambda x, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda y: F.xxhash64(*group, x, y))))
    # Filed under a hash and without their words: most sets meet no other. Those that do are compared in full.
    filed = ordered.select(F.explode(pairs).alias("pair"), "node", F.size("words").alias("size"))
    left, right = (filed.withColumnsRenamed({"node": n, "size": f"{n}_size"}) for n in "ab")
    alike = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    met = left.join(right, "pair").where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()
    left, right = (sets.withColumnsRenamed({"node": n, "words": f"{n}_words"}) for n in "ab")
    met = met.join(left, "a").join(right, [*group, "b"])
    return met.where(are_similar(F.col("a_words"), F.col("b_words"), percent)).select("a", "b")
