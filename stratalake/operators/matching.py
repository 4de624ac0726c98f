"""Records of one person found in spite of misspelt names, without comparing all pairs.

Two names differ by at most two edits exactly if both become the same text
after replaced characters are masked in both and added ones are taken out of
the name that has them.  So every name is written in all its forms with up to
two characters masked or taken out, and records that share a form are linked
to one of them instead of to each other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.operators.graph import connected_components

EDITS = 2
_MASK = "\0"


def edited_forms(name: str) -> list[tuple[str, int, int]]:
    """All forms (text, masked, taken out) of a name with up to two characters masked or taken out."""
    forms = {(name, 0, 0)}
    for size in range(1, EDITS + 1):
        for places in combinations(range(len(name)), size):
            for masked in range(2 ** size):
                text, end, masks = [], 0, 0
                for k, at in enumerate(places):
                    text.append(name[end:at])
                    if masked >> k & 1:
                        text.append(_MASK)
                        masks += 1
                    end = at + 1
                forms.add(("".join(text) + name[end:], masks, size - masks))
    return list(forms)


def person_groups(records: DataFrame, key: str, name: str, facts: list[str]) -> DataFrame:
    """``key``, person_id and records: linked records, directly or through others, are one person.

    Two records are linked when at least two of their ``facts`` are equal and
    their names, ignoring case, differ by at most two inserted, deleted or
    replaced characters.  Null equals nothing.  person_id is the person's
    smallest key.
    """
    known = records.select(F.col(key).alias("id"), F.lower(name).alias("name"), *[F.col(f).cast("string").alias(f"fact_{i}") for i, f in enumerate(facts)])
    alike = None
    for i, j in combinations(range(len(facts)), 2):
        both = known.where(F.col("name").isNotNull() & F.col(f"fact_{i}").isNotNull() & F.col(f"fact_{j}").isNotNull()).select(
            "id", "name", F.struct(F.lit(f"{i} {j}").alias("which"), F.col(f"fact_{i}").alias("a"), F.col(f"fact_{j}").alias("b")).alias("block"))
        alike = both if alike is None else alike.union(both)
    # equal names of a block are one form; only blocks with different names need more
    same = alike.groupBy("block", "name").agg(F.min("id").alias("hub"))
    equal = alike.join(same, ["block", "name"]).where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    mixed = same.groupBy("block").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("block")
    forms = F.udf(lambda text: edited_forms(text), "array<struct<text:string,masked:int,out:int>>")
    form = (same.join(mixed, "block").select("hub", "block", F.explode(forms("name")).alias("form"))
            .select("hub", F.xxhash64("block", "form.text", "form.masked").alias("place"), "form.masked", "form.out"))
    centre = form.groupBy("place").agg(F.min(F.struct("out", "hub")).alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = (form.join(centre, "place").where((F.col("hub") != F.col("centre.hub")) & (F.col("masked") + F.col("out") + F.col("centre.out") <= EDITS))
            .select(F.col("hub").alias("a"), F.col("centre.hub").alias("b")).distinct())
    # forms were compared by a hash, so links are held against the rule itself
    one, other = known.select([F.col(c).alias(f"a_{c}") for c in known.columns]), known.select([F.col(c).alias(f"b_{c}") for c in known.columns])
    equal_facts = sum((F.coalesce((F.col(f"a_fact_{i}") == F.col(f"b_fact_{i}")).cast("int"), F.lit(0)) for i in range(len(facts))), F.lit(0))
    near = (near.join(one, F.col("a") == F.col("a_id")).join(other, F.col("b") == F.col("b_id"))
            .where((equal_facts >= 2) & (F.levenshtein("a_name", "b_name") <= EDITS)).select("a", "b"))
    person = connected_components(known.select("id"), equal.union(near).distinct())
    sizes = person.groupBy("comp").agg(F.count(F.lit(1)).alias("records"))
    return person.join(sizes, "comp").select(F.col("id").alias(key), F.col("comp").alias("person_id"), "records")
