"""Document fingerprints from spot signatures.

A common word anchors a signature: the chain of the next content words. Boilerplate, markup and lists have
few common words, so prose weighs most. A document's fingerprint is its set of signatures; two fingerprints
are compared by the Jaccard similarity of the sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish that anchor signatures.
ANCHORS = (
    "a an and are as at be by for from have he in is it not of on or that the this to was which with you "
    "au avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui sur un une "
    "als auch auf das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "al como con del el es las lo los más no para pero por se su una y").split()
#: Content words in a chain.
CHAIN = 3
#: After so many content words without an anchor, the next one starts a chain all the same.
GAP = 6


def add_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the sorted set of 32-bit signature hashes of column ``text`` in column ``name``.

    The first content word always starts a chain, so every text with a content word has a signature. A text
    of common words or symbols alone has one signature, made from the whole text. Null and empty texts have
    none.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(whole), r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    # "^" marks a content word that follows an anchor
    marked = F.regexp_replace(plain, r"(?<= )(?:(?:%s) )++" % "|".join(sorted(set(ANCHORS))), "^")
    marked = F.regexp_replace(marked, r"((?<=[\^ ])(?:[^\^ ]++ ){%d})(?=[^\^ ])" % GAP, "$1^")
    content = f"_{name}_words"
    rows = rows.withColumn(content, F.filter(F.split(marked, " "), lambda w: (w != "") & (w != "^")))
    chains = F.transform(content, lambda w, i: F.when(
        (i == 0) | w.startswith("^"), F.hash(F.slice(content, i + 1, F.lit(CHAIN)))))
    found = F.array_sort(F.array_distinct(F.array_compact(chains)))
    return rows.withColumn(name, F.when(F.size(content) > 0, found).when(whole != "", F.array(F.hash(whole)))
                           .otherwise(F.array().cast("array<int>"))).drop(content)


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: eight hexadecimal digits a signature."""
    return F.array_join(F.transform(signatures, lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty sets have 1.

    Sets whose sizes alone keep the similarity below ``least`` are not compared and give 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, F.lit(1.0)).when((small == 0) | (small < large * F.lit(least)), F.lit(0.0))
            .otherwise(common / (small + large - common)))
