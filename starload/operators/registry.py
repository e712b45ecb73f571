"""A register of surrogate keys that keeps every member's key for good.

A key is normally derived from a member's attributes, and two members can get the same
one. The register settles that once: the first member keeps the proposed key and
the others get free keys. What is registered never changes, so facts that were
written with a key stay right, whatever members come later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.operators.joins import null_safe_join
from starload.session import stored


def register_members(
    register: DataFrame | None, members: DataFrame, attributes: Sequence[str], proposed: Column | None = None, key: str = "member_key"
) -> DataFrame:
    """The register after all ``members`` have a key: the attributes and ``key``.

    ``proposed`` is a key from the attributes, by default their surrogate key. A
    new member gets it unless another has it. Those left over get the surrogate
    key of their attributes and a number instead, which rises until no two keys are
    equal. Attributes are compared exactly, nulls being equal.
    """
    attributes = list(attributes)
    proposed = surrogate_key(*attributes) if proposed is None else proposed
    members = members.select(*attributes).distinct()
    if register is None:
        register = members.where("false").withColumn(key, F.lit(0).cast("long"))
    known = register.select(*attributes, F.lit(True).alias("__known"))
    waiting = stored(
        null_safe_join(members, known, attributes, "left").where("__known IS NULL").select(*attributes), "members"
    )
    tries = 0
    while not waiting.isEmpty():
        wanted = proposed if tries == 0 else surrogate_key(*attributes, F.lit(str(tries)))
        waiting = waiting.withColumn("__wanted", wanted.cast("long"))
        # One member per wanted key, the least in the order of its attributes, if the key is still free.
        member = F.struct(*attributes)
        first = waiting.groupBy("__wanted").agg(F.min(member).alias("__first"))
        free = first.where("__wanted IS NOT NULL").join(register.select(F.col(key).alias("__wanted")), "__wanted", "left_anti")
        settled = stored(free.select("__first.*", F.col("__wanted").alias(key)), "keys")
        register = stored(register.unionByName(settled), "register")
        done = settled.select(*attributes, F.lit(True).alias("__done"))
        waiting = stored(null_safe_join(waiting, done, attributes, "left").where("__done IS NULL").select(*attributes), "members")
        tries += 1
    return register
