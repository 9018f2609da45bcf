"""Different spellings of the same city, and one standard spelling for each."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import cut_lineage

#: How many times more frequent a spelling must be to correct another.
LEAST_RATIO = 10
#: Corrections lead to ten times more frequent spellings each, so chains end long before 2 to this power of steps.
JUMPS = 5
#: Latin letters with an accent, and the same letters without it.
ACCENTED = {c: base for c in map(chr, range(0xC0, 0x250)) if (base := unicodedata.normalize("NFD", c)[0]) != c}


def plain_form(city: Column) -> Column:
    """``city`` in lower case, without accents and outer white space, inner white space as single blanks."""
    bare = F.regexp_replace(F.translate(F.lower(city), "".join(ACCENTED), "".join(ACCENTED.values())), r"\p{M}", "")
    return F.btrim(F.regexp_replace(bare, r"(?U)\s+", " "))


def city_spellings(places: DataFrame) -> DataFrame:
    """Per state and spelling of ``places`` (state, city, zip): its rows and the standard spelling.

    Spellings with the same plain form are one city. A plain form is corrected to another of
    its state that is one edit away, shares a zip prefix and is ``LEAST_RATIO`` times as
    frequent. Two texts one edit apart are equal after at most one character is left out of
    each, so they meet under such a shortened text, and no zip prefix compares all its cities.
    """
    # A struct is equal to another also where the state is NULL.
    named = places.filter("city IS NOT NULL").select(F.struct("state").alias("at"), "city", "zip", plain_form(F.col("city")).alias("plain"))
    spellings = cut_lineage(named.groupBy("at", "plain", "city").agg(F.count(F.lit(1)).alias("rows")))
    forms = cut_lineage(spellings.groupBy("at", "plain").agg(
        F.sum("rows").alias("n"), F.min_by("city", F.struct(-F.col("rows"), "city")).alias("standard")))

    shorter = F.transform(F.sequence(F.lit(1), F.length("plain")), lambda i: F.concat(
        F.substring(F.col("plain"), F.lit(1), i - 1), F.substring(F.col("plain"), i + 1, F.length("plain"))))
    keys = named.filter("zip IS NOT NULL").select("at", "zip", "plain").distinct().join(forms.select("at", "plain", "n"), ["at", "plain"])
    keys = keys.withColumn("key", F.explode(F.array_distinct(F.concat(F.array("plain"), F.when(F.length("plain") > 0, shorter).otherwise(F.array())))))
    other = keys.select("at", "zip", "key", F.col("plain").alias("other"), F.col("n").alias("more"))
    near = keys.join(other, ["at", "zip", "key"]).filter(
        (F.col("more") >= LEAST_RATIO * F.col("n")) & (F.levenshtein("plain", "other") == 1))
    fixes = near.groupBy("at", "plain").agg(F.min_by("other", F.struct(-F.col("more"), "other")).alias("to"))
    for _ in range(JUMPS):
        fixes = cut_lineage(fixes)
        further = fixes.select("at", F.col("plain").alias("to"), F.col("to").alias("on"))
        fixes = fixes.join(further, ["at", "to"], "left").select("at", "plain", F.coalesce("on", "to").alias("to"))
    ends = forms.select("at", F.col("plain").alias("to"), "standard")
    return spellings.join(fixes, ["at", "plain"], "left").withColumn("to", F.coalesce("to", "plain")).join(ends, ["at", "to"]).select(
        "at.state", "city", "rows", F.col("standard").alias("standard_city"))
